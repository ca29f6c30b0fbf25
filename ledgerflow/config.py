"""Calendar and windowing parameters shared by every flow operator."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FlowConfig:
    """Frozen settings for period bucketing, sample windows and history rules.

    period_days     length of one period (P).
    lookback        feature periods per sample (L); the label is period L + 1.
    holdout         periods held out for test, and again for validation (T).
    min_history_days    training eligibility: update_date - first date > this.
    serve_min_history_days  serving rule: update_date - first date > this.
    explore_min_span_days   exploration rule: last - first date > this.
    left_closed     False: a period labelled E covers E-P+1 .. E, so the update
                    day U sits in age 0.  True: the original left-closed
                    calendar, E-P .. E-1, which puts a transaction on U at age -1.
    trim            False: every account's grid runs from age 0 up to the oldest
                    occupied age of the table.  True: the grid starts at the
                    newest occupied age of the whole table instead of 0.
    """

    period_days: int = 30
    lookback: int = 6
    holdout: int = 2
    min_history_days: int = 180
    serve_min_history_days: int = 183
    explore_min_span_days: int = 180
    left_closed: bool = False
    trim: bool = False

    @property
    def edge_shift(self) -> int:
        """Days subtracted before dividing by the period length."""
        return 1 if self.left_closed else 0


DEFAULT_CALENDAR = FlowConfig()
# An alternative calendar: left-closed periods and a
# grid trimmed to the newest occupied period of the table.
LEFT_CLOSED_CALENDAR = FlowConfig(left_closed=True, trim=True)
