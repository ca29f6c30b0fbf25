"""Period arithmetic anchored on each account's update date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import FlowConfig


def period_age(update_date: Column | str, date: Column | str, config: FlowConfig) -> Column:
    """Periods between a date and its anchor, 0 newest.

    Default calendar: floor((U - date) / P), so the update day is in age 0.
    Left-closed calendar: floor((U - date - 1) / P); the update day is age -1.
    """
    days = F.datediff(F.col(update_date) if isinstance(update_date, str) else update_date,
                      F.col(date) if isinstance(date, str) else date)
    return F.floor((days - config.edge_shift) / F.lit(config.period_days)).cast("int")


def period_end(update_date: Column | str, age: Column | str, config: FlowConfig) -> Column:
    """Label day of a period: U - P * age."""
    u = F.col(update_date) if isinstance(update_date, str) else update_date
    a = F.col(age) if isinstance(age, str) else age
    return F.date_sub(u, a * config.period_days)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)
