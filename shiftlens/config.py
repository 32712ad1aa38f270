"""Periods and thresholds of a period-over-period comparison.

Every operator takes these as parameters; the defaults below describe the
biweekly comparison the report was built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default compared periods: previous 2026-06-14..06-27, current 2026-06-28..07-11.
DEFAULT_PREV_START = dt.date(2026, 6, 14)
DEFAULT_PREV_END = dt.date(2026, 6, 27)
DEFAULT_CURR_START = dt.date(2026, 6, 28)
DEFAULT_CURR_END = dt.date(2026, 7, 11)
# Default Monday run date of the weekly report.
DEFAULT_RUN_DATE = dt.date(2026, 7, 13)

# A change of this many percent (or points) or more, either way, is a move.
CHANGE_PCT = 10.0
# A segment must spend at least this much in each period to be judged.
MIN_SEGMENT_SPEND = 100.0
# A breakdown member must spend at least this much in one period to be shown.
MIN_MEMBER_SPEND = 30.0
# Segments broken down per run, members kept per segment and kind, members displayed.
TOP_SEGMENTS = 100
TOP_MEMBERS = 12
SHOWN_MEMBERS = 10

PREVIOUS = "previous"
CURRENT = "current"

SEGMENT = ("region", "os", "app_id")
DIMS = ("dim_name", "dim_sub", "dim_extra")
KINDS = ("campaign", "media", "creative", "bundle")


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Periods:
    """Two inclusive date ranges compared with each other."""

    prev_start: dt.date = DEFAULT_PREV_START
    prev_end: dt.date = DEFAULT_PREV_END
    curr_start: dt.date = DEFAULT_CURR_START
    curr_end: dt.date = DEFAULT_CURR_END

    def __post_init__(self) -> None:
        for name in ("prev_start", "prev_end", "curr_start", "curr_end"):
            object.__setattr__(self, name, _as_date(getattr(self, name)))
        if self.prev_start > self.prev_end or self.curr_start > self.curr_end:
            raise ValueError(f"empty period in {self}")

    @classmethod
    def weekly(cls, run_date: dt.date | str = DEFAULT_RUN_DATE) -> "Periods":
        """The last full Sunday-to-Saturday week before a Monday run date, and the week before it."""
        run = _as_date(run_date)
        day = dt.timedelta(days=1)
        return cls(run - 15 * day, run - 9 * day, run - 8 * day, run - 2 * day)

    @property
    def first_day(self) -> dt.date:
        return min(self.prev_start, self.curr_start)

    @property
    def last_day(self) -> dt.date:
        return max(self.prev_end, self.curr_end)

    def covers(self, date_col: Column | str) -> Column:
        """True on days inside either period; a plain range test that reaches the Parquet scan."""
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        in_prev = c.between(F.lit(self.prev_start), F.lit(self.prev_end))
        in_curr = c.between(F.lit(self.curr_start), F.lit(self.curr_end))
        if self.prev_end >= self.curr_start - dt.timedelta(days=1) and self.curr_end >= self.prev_start - dt.timedelta(days=1):
            return c.between(F.lit(self.first_day), F.lit(self.last_day))
        return in_prev | in_curr

    def tag(self, date_col: Column | str) -> Column:
        """'current', 'previous' or NULL; the current period wins an overlap."""
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return (
            F.when(c.between(F.lit(self.curr_start), F.lit(self.curr_end)), F.lit(CURRENT))
            .when(c.between(F.lit(self.prev_start), F.lit(self.prev_end)), F.lit(PREVIOUS))
        )
