"""Typed records from the raw lines of delivered CSV exports.

Exports arrive as pairs of files, accounts_X.csv (id,balance,update_date)
and transactions_X.csv (account_id,date,amount), stored one line per row.
Parsing is a projection per line, so it runs wherever the lines are and
never shuffles.  Lines that fail the schema are kept with a reason so that
they can be written to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY

# The header lines of the two export kinds.
ACCOUNT_HEADER = "id,balance,update_date"
TRANSACTION_HEADER = "account_id,date,amount"
BYTE_ORDER_MARK = "\ufeff"
# A field and the comma that ends it.  Commas within quotes belong to the field, also
# when the closing quote is missing.
FIELD = r'\G((?:[^",]|"[^"]*(?:"|$))*+),'
FIELD_MARK = "\x1f"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _unquote(field: Column) -> Column:
    trimmed = F.trim(field)
    return F.regexp_replace(trimmed, r'^"(.*)"$', "$1")


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per data line: typed account_id, event_date, amount or a reject reason.

    Columns: line_id, file_name, record, account_id, event_date,
    amount DECIMAL(18,2), reject_reason.
    """
    text = F.col("line")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")) \
        .otherwise(text)
    text = F.regexp_replace(text, "\r$", "")
    is_accounts = F.col("file_name").startswith("accounts_")
    header = F.when(is_accounts, F.lit(ACCOUNT_HEADER)).otherwise(F.lit(TRANSACTION_HEADER))
    step = lines.select("line_id", "file_name", is_accounts.alias("is_accounts"),
                        text.alias("text"), header.alias("header"))
    step = step.where((F.trim(F.col("text")) != "") & (F.col("text") != F.col("header")))
    fields = F.split(F.regexp_replace("text", FIELD, f"$1{FIELD_MARK}"), FIELD_MARK)
    step = step.select("line_id", "file_name", "is_accounts", fields.alias("f"))
    f0, f1, f2 = (_unquote(F.col("f")[i]) for i in range(3))
    # accounts_*.csv: id, balance, update_date; transactions_*.csv: account_id, date, amount
    date_text = F.when(F.col("is_accounts"), f2).otherwise(f1)
    number_text = F.when(F.col("is_accounts"), f1).otherwise(f2)
    three = F.size("f") == 3
    id_ok = f0.rlike(INTEGER_TEXT) & f0.try_cast("long").isNotNull()
    day = F.when(date_text.rlike(ISO_DATE_TEXT), F.try_to_date(date_text, "yyyy-MM-dd"))
    num_ok = (number_text == "") | number_text.rlike(DECIMAL_TEXT)
    reason = (F.when(~three, F.lit("field_count"))
              .when(~id_ok, F.lit("bad_id"))
              .when(day.isNull(), F.lit("bad_date"))
              .when(~num_ok, F.lit("bad_number")))
    ok = reason.isNull()
    return step.select(
        "line_id", "file_name",
        F.when(F.col("is_accounts"), F.lit("account")).otherwise(F.lit("transaction")).alias("record"),
        F.when(ok, f0.try_cast("long")).alias("account_id"),
        F.when(ok, day).alias("event_date"),
        F.when(ok & (number_text != ""), number_text.try_cast(MONEY)).alias("amount"),
        reason.alias("reject_reason"),
    )


def typed_accounts(parsed: DataFrame) -> DataFrame:
    """Accepted account lines as id, balance, update_date."""
    return parsed.where((F.col("record") == "account") & F.col("reject_reason").isNull()).select(
        F.col("account_id").alias("id"), F.col("amount").alias("balance"),
        F.col("event_date").alias("update_date"))


def typed_transactions(parsed: DataFrame) -> DataFrame:
    """Accepted transaction lines as account_id, date, amount."""
    return parsed.where((F.col("record") == "transaction") & F.col("reject_reason").isNull()).select(
        "account_id", F.col("event_date").alias("date"), "amount")


def quarantine(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected lines with their original text and reason."""
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "reject_reason")
    return rejected.join(lines.select("line_id", "line_no", "line"), "line_id")


def ingest_summary(parsed: DataFrame) -> DataFrame:
    """Parsed and rejected lines per file and reason (null reason: accepted)."""
    return parsed.groupBy("file_name", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))
