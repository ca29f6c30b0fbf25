"""Scoring requests: JSON documents validated and flattened with Spark's VARIANT type.

A request body is {"account": {"update_date", "balance"}, "transactions":
[{"amount", "date"}, ...]} and carries the whole history of one account.
Bodies are parsed once per row with try_parse_json; every check and every
per-request sum is a column or higher-order-function expression over that
row, so validating, flattening and featurising need no shuffle.  Copies of a
resent request are identical, so duplicates are dropped on compact results.

Checks, first failure wins:
  malformed      body null, or not one JSON object after trimming white space
  missing_field  account, update_date, balance or transactions absent or
                 null, transactions not a list, or an element without a
                 non-null amount and date
  bad_value      a date that is not a real yyyy-M-d date, or a number that is
                 neither a JSON number nor a string holding a decimal number
and, when serving, the history rules of the accounts table:
  no_transactions, future_transaction, short_history
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR
from ledgerflow.functions.money import MONEY

WHITE_SPACE = " \t\r\n"
# A decimal written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A calendar date: four-digit year, one- or two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
END_OF_BODY = "end of request body"


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _number_ok(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (kind.rlike(NUMERIC_VARIANT)
            | ((kind == "STRING") & F.coalesce(_text(v).rlike(DECIMAL_TEXT), F.lit(False))))


def _as_date(v: Column) -> Column:
    s = _text(v)
    return F.when((F.schema_of_variant(v) == "STRING") & s.rlike(DATE_TEXT),
                  F.try_to_date(s, "yyyy-M-d"))


def _as_money(v: Column) -> Column:
    return F.trim(_text(v)).try_cast(MONEY)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate every request row and type its fields.

    Columns: request_id, received_at, schema_reason, n_transactions,
    update_date, balance (DECIMAL), transactions (array of position, date,
    amount DECIMAL), all typed columns null when schema_reason is set.  A number
    too large for DECIMAL(18,2) is accepted but becomes null; sums count it as 0.

    Repeated fields are legal JSON, so this allows them for the session's VARIANT
    parser (spark.sql.variant.allowDuplicateKeys).
    """
    trimmed = F.btrim(F.col("body"), F.lit(WHITE_SPACE))
    # The parser ignores what follows a value, so the body goes into a list whose last
    # element must turn up right behind it, as the second and last of the list.
    listed = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f',"{END_OF_BODY}"]')))
    doc = F.when(trimmed.startswith("{") & trimmed.endswith("}")
                 & (F.try_variant_get(listed, "$[1]", "string") == END_OF_BODY)
                 & F.try_variant_get(listed, "$[2]", "variant").isNull(),
                 F.try_variant_get(listed, "$[0]", "variant"))
    # Of repeated fields the last one counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    step = requests.select("request_id", "received_at", doc.alias("doc"))
    v = F.col("doc")
    items = F.try_variant_get(v, "$.transactions", "array<variant>")
    step = step.select(
        "request_id", "received_at", "doc",
        F.try_variant_get(v, "$.account", "variant").alias("account"),
        F.try_variant_get(v, "$.account.update_date", "variant").alias("ud"),
        F.try_variant_get(v, "$.account.balance", "variant").alias("bal"),
        F.try_variant_get(v, "$.transactions", "variant").alias("txv"),
        F.transform(items, lambda t: F.struct(
            F.try_variant_get(t, "$.amount", "variant").alias("a"),
            F.try_variant_get(t, "$.date", "variant").alias("d"))).alias("items"),
    )
    items = F.col("items")
    missing = (~_present(F.col("account")) | ~_present(F.col("ud")) | ~_present(F.col("bal"))
               | ~_present(F.col("txv")) | items.isNull()
               | F.exists(items, lambda e: ~_present(e["a"]) | ~_present(e["d"])))
    bad = (_as_date(F.col("ud")).isNull() | ~_number_ok(F.col("bal"))
           | F.exists(items, lambda e: ~_number_ok(e["a"]) | _as_date(e["d"]).isNull()))
    reason = (F.when(F.col("doc").isNull(), F.lit("malformed"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_value")))
    typed_items = F.transform(items, lambda e, i: F.struct(
        i.alias("position"), _as_date(e["d"]).alias("date"), _as_money(e["a"]).alias("amount")))
    checked = step.select(
        "request_id", "received_at", reason.alias("schema_reason"),
        F.when(F.col("doc").isNotNull(), F.size(items)).cast("int").alias("n_transactions"),
        _as_date(F.col("ud")).alias("ud_date"), _as_money(F.col("bal")).alias("bal_money"),
        typed_items.alias("typed"))
    ok = F.col("schema_reason").isNull()
    return checked.select(
        "request_id", "received_at", "schema_reason", "n_transactions",
        F.when(ok, F.col("ud_date")).alias("update_date"),
        F.when(ok, F.col("bal_money")).alias("balance"),
        F.when(ok, F.col("typed")).alias("transactions"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Parsed requests, one row per request_id.

    Copies of a resent request are identical, so any copy will do.  The
    de-duplication runs on the parsed rows, right after parsing: it is the
    only shuffle of request data, and as an aggregate it also keeps later
    filters from re-evaluating the checks below it.
    """
    return parse_requests(requests).dropDuplicates(["request_id"])


def with_history_reason(parsed: DataFrame, config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Add `reason` (schema, then history rules) and `status` to parsed requests."""
    tx = F.col("transactions")
    u = F.col("update_date")
    oldest = F.array_min(F.transform(tx, lambda e: e["date"]))
    reason = (F.when(F.col("schema_reason").isNotNull(), F.col("schema_reason"))
              .when(F.size(tx) == 0, F.lit("no_transactions"))
              .when(F.exists(tx, lambda e: e["date"] > u), F.lit("future_transaction"))
              .when(F.datediff(u, oldest) <= config.serve_min_history_days, F.lit("short_history")))
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def schema_check(requests: DataFrame) -> DataFrame:
    """One row per distinct request: shape_ok, first schema fault and list length."""
    p = parse_requests(requests).select("request_id", "schema_reason", "n_transactions")
    return p.dropDuplicates(["request_id"]).select(
        "request_id", F.col("schema_reason").isNull().alias("shape_ok"),
        F.col("schema_reason").alias("reason"), "n_transactions")


def accepted_requests(requests: DataFrame, config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Parsed requests that pass every check, one row per request_id."""
    p = with_history_reason(distinct_requests(requests), config)
    return p.where(F.col("reason").isNull())


def flatten(requests: DataFrame, config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """One row per transaction of each accepted request, keyed by request id and position."""
    acc = accepted_requests(requests, config)
    return acc.select("request_id", "update_date", "balance", F.inline("transactions")).select(
        "request_id", "position", "update_date", "balance", "date", "amount")


def features_of(parsed: DataFrame, config: FlowConfig = DEFAULT_CALENDAR, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 features of each parsed request from its own transactions, beside the columns to keep.

    One pass over the transaction list adds up all sums: exact in cents, periods
    anchored on the request's update date.
    """
    L, P = config.lookback, config.period_days
    zero = F.lit(0).cast("long")
    names = [f"in_{k}" for k in range(1, L + 1)] + [f"out_{k}" for k in range(1, L + 1)] + ["recent"]

    def add(sums, entry):
        cents = F.coalesce((entry["amount"] * 100).cast("long"), zero)
        age = F.floor((F.datediff(F.col("update_date"), entry["date"]) - config.edge_shift) / P)
        parts = {f"in_{k}": F.when((age == L - k) & (cents > 0), cents) for k in range(1, L + 1)}
        parts |= {f"out_{k}": F.when((age == L - k) & (cents < 0), cents) for k in range(1, L + 1)}
        parts["recent"] = F.when(age <= L - 1, cents)
        return F.struct(*[(sums[n] + F.coalesce(parts[n], zero)).alias(n) for n in names])

    sums = F.aggregate("transactions", F.struct(*[zero.alias(n) for n in names]), add)
    step = parsed.select("request_id", *keep, "balance", sums.alias("sums"))
    return step.select(
        "request_id", *keep,
        *[(F.col(f"sums.in_{k}") / 100.0).alias(f"inflow_{k}") for k in range(1, L + 1)],
        *[(F.col(f"sums.out_{k}") / 100.0).alias(f"outflow_{k}") for k in range(1, L + 1)],
        (((F.col("balance") * 100).cast("long") - F.col("sums.recent")) / 100.0).alias("initial_balance"))


def request_features(requests: DataFrame, config: FlowConfig = DEFAULT_CALENDAR) -> DataFrame:
    """Features of each accepted request, one row per request_id.

    Copies are removed before anything else: without that aggregate between them, the
    optimizer would repeat the parsing in every expression that uses its result.
    """
    return features_of(accepted_requests(requests, config), config)
