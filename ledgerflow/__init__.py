"""ledgerflow: cash-flow analytics and outflow forecasting on Apache Spark.

From a table of account balances and a table of signed transactions the
library profiles and validates the ledger, sums money in and out over 30-day
periods anchored on each account's update date, rewinds balances, builds
chronologically split training samples, fits MLlib regressors and forecasts
every account's next-period outflow, in batch or from a stream of requests.

Every function maps DataFrames to DataFrames; only model coefficients and
metrics ever reach the Spark driver.
"""

from ledgerflow.config import FlowConfig, DEFAULT_CALENDAR, LEFT_CLOSED_CALENDAR

__all__ = ["FlowConfig", "DEFAULT_CALENDAR", "LEFT_CLOSED_CALENDAR"]
