"""Exact money arithmetic.

Amounts arrive as doubles with at most two decimals.  They are turned into
whole cents (BIGINT) once, summed as integers, which is exact and independent
of partition order, and turned back into DECIMAL(18,2) or DOUBLE at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def cents(amount: Column | str) -> Column:
    """Whole cents of a double amount; null and NaN count as 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(a.isNull() | F.isnan(a), F.lit(0).cast("long"))
            .otherwise(F.rint(a * 100).cast("long")))


def cents_or_null(amount: Column | str) -> Column:
    """Whole cents of a double amount, null when it is null or NaN."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a.isNull() | F.isnan(a), F.lit(None).cast("long")).otherwise(
        F.rint(a * 100).cast("long"))


def positive_part(c: Column) -> Column:
    return F.when(c > 0, c).otherwise(F.lit(0).cast("long"))


def negative_part(c: Column) -> Column:
    return F.when(c < 0, c).otherwise(F.lit(0).cast("long"))


def to_money(cents_col: Column | str) -> Column:
    """Cents as exact DECIMAL(18,2)."""
    c = F.col(cents_col) if isinstance(cents_col, str) else cents_col
    return (c.cast(T.DecimalType(18, 0)) * F.lit(Decimal("0.01"))).cast(MONEY)


def to_double(cents_col: Column | str) -> Column:
    """Cents as the nearest double in currency units."""
    c = F.col(cents_col) if isinstance(cents_col, str) else cents_col
    return c.cast("double") / F.lit(100.0)
