"""Data-quality profiling of the ledger: missing values, copies, key coverage, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.calendar import days_between
from ledgerflow.operators.ledger import account_dim, daily_totals

# Log2 of the register count of the HyperLogLog sketches used for approximate
# distinct counts: 2^18 registers give a relative standard error near 0.2%,
# so estimates stay far inside a 2% band, and a sketch is a fixed 128 KB
# binary value that tasks merge without shuffling any key.
SKETCH_LG_K = 18


def _missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: row count, missing count (null, or NaN in a float column)."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(_missing(f)).alias(f.name) for f in fields])
        stack = ", ".join(f"'{f.name}', `{f.name}`" for f in fields)
        long = counts.selectExpr("__rows AS row_count",
                                 f"stack({len(fields)}, {stack}) AS (column_name, null_count)")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "row_count",
                                 "null_count", (F.col("null_count") > 0).alias("any_missing")))
    return reduce(DataFrame.unionByName, parts)


def _row_counts(df: DataFrame, name: str) -> DataFrame:
    """n_rows and distinct rows; grouping treats nulls and NaN as equal to themselves."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.sum("copies").alias("n_rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0).cast("long")).alias("n_rows"), "distinct_rows")


def duplicate_stats(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Whole-row copies per table: count, whether any, and truncated percentage."""
    both = _row_counts(accounts, "bank_accounts").unionByName(
        _row_counts(transactions, "bank_transactions"))
    dup = F.col("n_rows") - F.col("distinct_rows")
    return both.select(
        "table_name", "n_rows", "distinct_rows", dup.alias("duplicates"),
        (dup > 0).alias("has_duplicates"),
        F.coalesce(F.floor(F.try_divide(100 * dup, F.col("n_rows"))), F.lit(0))
        .cast("int").alias("duplicate_percent"))


def duplicate_rows(transactions: DataFrame) -> DataFrame:
    """Each transaction row that occurs more than once, with its extra copies."""
    g = transactions.groupBy("account_id", "date", "amount").agg(F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") > 1).select("account_id", "date", "amount",
                                          (F.col("n") - 1).alias("extra_copies"))


def _key_sides(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per transaction account: its row count and whether it is a known account.

    Each task counts its own rows first, so a busy account is one row per task.
    """
    per = transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = account_dim(accounts).select("account_id", F.lit(True).alias("known"))
    return per.join(ids, "account_id", "left")


def key_coverage(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Account ids of both tables compared: covered, without transactions, orphaned."""
    sides = _key_sides(accounts, transactions)
    known = F.coalesce(F.col("known"), F.lit(False))
    stats = sides.agg(
        F.count(F.lit(1)).alias("transaction_accounts"),
        F.count_if(known).alias("covered_accounts"),
        F.count_if(~known).alias("orphan_accounts"),
        F.coalesce(F.sum(F.when(~known, F.col("n_rows"))), F.lit(0).cast("long")).alias("orphan_rows"))
    account_rows = accounts.agg(F.count(F.lit(1))).scalar()
    return stats.select(
        account_rows.alias("account_rows"), "transaction_accounts", "covered_accounts",
        (account_rows - F.col("covered_accounts")).alias("accounts_without_transactions"),
        "orphan_accounts", "orphan_rows")


def approx_key_coverage(accounts: DataFrame, transactions: DataFrame,
                        lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct transaction accounts and orphaned accounts, estimated with HyperLogLog.

    The distinct estimate merges one sketch per task and never shuffles keys.
    Orphan rows must be exact, so they come from an anti-join of the per-day
    totals (not raw rows) against the account ids; the orphan-account
    estimate is a sketch over that anti-join's output.
    """
    est_all = transactions.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).cast("double")).scalar()
    daily = daily_totals(transactions, keep_null_dates=True)
    orphans = daily.join(account_dim(accounts).select("account_id"), "account_id", "left_anti")
    return orphans.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)), F.lit(0))
        .cast("double").alias("orphan_accounts_est"),
        F.coalesce(F.sum("n_rows"), F.lit(0).cast("long")).alias("orphan_rows"),
    ).select(est_all.alias("transaction_accounts_est"), "orphan_accounts_est", "orphan_rows")


def preview(transactions: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in key order: account, date, amount; nulls last, NaN before null.

    A top-n sort (each task keeps its n best rows), then numbering of those n.
    """
    order = [F.col("account_id").asc_nulls_last(), F.col("date").asc_nulls_last(),
             F.col("amount").asc_nulls_last()]
    top = transactions.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
                      "account_id", "date", "amount")


def transaction_lookup(transactions: DataFrame, account_id: int, date: str,
                       amount: float | None = None) -> DataFrame:
    """All rows of one account on one day, optionally with exactly one amount."""
    cond = (F.col("account_id") == F.lit(account_id)) & (F.col("date") == F.lit(date).cast("date"))
    if amount is not None:
        cond = cond & (F.col("amount") == F.lit(float(amount))) & ~F.isnan("amount")
    return transactions.where(cond)


def data_quality_report(accounts: DataFrame, transactions: DataFrame,
                        config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """The exploration summary, one metric per row, from a single scan of the transactions.

    Metrics: account_rows, transaction_rows, account_columns_missing,
    transaction_columns_missing, duplicate_transactions, duplicate_percent,
    transaction_accounts, long_history_accounts, long_history_percent,
    covered_accounts, eligible_accounts.

    The transactions are grouped once by whole row (map-side partial counts,
    so copies and busy accounts collapse before the shuffle).  Row counts,
    duplicates and missing columns come from those groups; the groups are
    then summed per (account, day), joined to the accounts and summed per
    account for coverage, spans and eligibility.
    """
    fields = transactions.schema.fields
    rows = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_row = rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0).cast("long")).alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.max(_missing(f).cast("int")).alias(f"miss_{f.name}") for f in fields])
    days = rows.groupBy("account_id", "date").agg(F.sum("copies").alias("n"))
    ids = account_dim(accounts).select("account_id", "update_date", F.lit(1).alias("listed"))
    per_account = days.join(ids, "account_id", "left").groupBy("account_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min(F.when(F.col("date") <= F.col("update_date"), F.col("date"))).alias("first_clean"),
        F.max("update_date").alias("update_date"), F.max("listed").alias("listed"))
    acct = per_account.agg(
        F.count(F.lit(1)).alias("tx_accounts"),
        F.count_if(F.col("listed") == 1).alias("covered"),
        F.count_if(days_between("last_date", "first_date") > config.explore_min_span_days)
        .alias("long"),
        F.count_if(days_between("update_date", "first_clean") > config.min_history_days)
        .alias("eligible"))
    acc_fields = accounts.schema.fields
    acc_stats = accounts.agg(F.count(F.lit(1)).alias("n"), *[
        F.max(_missing(f).cast("int")).alias(f"miss_{f.name}") for f in acc_fields])

    def total(names):
        return reduce(lambda a, b: a + b, [F.coalesce(F.col(n), F.lit(0)) for n in names])

    tx = per_row.select(F.struct(
        F.col("n_rows").alias("n_rows"), (F.col("n_rows") - F.col("distinct_rows")).alias("dups"),
        total([f"miss_{f.name}" for f in fields]).alias("missing"))).scalar()
    acc = acc_stats.select(F.struct(
        F.col("n").alias("n"), total([f"miss_{f.name}" for f in acc_fields]).alias("missing"))).scalar()
    cnt = acct.select(F.struct("tx_accounts", "covered", "long", "eligible")).scalar()

    def pct(num, den):
        return F.coalesce(F.floor(F.try_divide(100 * num, den)), F.lit(0))

    metrics = [
        ("account_rows", acc["n"]),
        ("transaction_rows", tx["n_rows"]),
        ("account_columns_missing", acc["missing"]),
        ("transaction_columns_missing", tx["missing"]),
        ("duplicate_transactions", tx["dups"]),
        ("duplicate_percent", pct(tx["dups"], tx["n_rows"])),
        ("transaction_accounts", cnt["tx_accounts"]),
        ("long_history_accounts", cnt["long"]),
        ("long_history_percent", pct(cnt["long"], cnt["tx_accounts"])),
        ("covered_accounts", cnt["covered"]),
        ("eligible_accounts", cnt["eligible"]),
    ]
    one = accounts.sparkSession.range(1)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.coalesce(value, F.lit(0)).cast("double").alias("value"))
        for name, value in metrics])).alias("m")).select("m.metric", "m.value")
