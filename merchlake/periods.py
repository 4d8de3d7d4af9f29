"""Business date ranges and their filter predicates."""

import calendar
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from merchlake.functions.days import BUSINESS_UTC_OFFSET_HOURS

ISO_DATE_FORMAT = "%Y-%m-%d"
COMPACT_DATE_FORMAT = "%Y%m%d"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. A bound of ``None`` leaves that side unbounded.

    Every filter compares the raw column with literals to allow predicate pushdown. Filters for adjacent
    periods leave no gaps between them.
    """

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Read ``2026-03-23..2026-03-29`` (either end optional), a day, or a month like ``2026-03``."""
        if ".." in text:
            first, last = (
                date.fromisoformat(bound) if bound else None
                for bound in text.split("..")
            )
            return cls(first, last)
        if text.count("-") == 1:
            first = date.fromisoformat(f"{text}-01")
            return cls(
                first,
                first.replace(day=calendar.monthrange(first.year, first.month)[1]),
            )
        return cls(date.fromisoformat(text), date.fromisoformat(text))

    @classmethod
    def week_of(cls, day: date) -> "Period":
        """Return the Monday-to-Sunday week containing ``day``."""
        monday = day - timedelta(days=day.weekday())
        return cls(monday, monday + timedelta(days=6))

    def widened(self, days: int) -> "Period":
        """Return the period extended by ``days`` on each side."""
        margin = timedelta(days=days)
        return Period(
            self.first and self.first - margin, self.last and self.last + margin
        )

    def includes(self, day: date) -> bool:
        """Return whether ``day`` falls within the period."""
        return (self.first or date.min) <= day <= (self.last or date.max)

    def has_day(self, column: str) -> Column:
        """Build a predicate for a date column."""
        return self._filter(column, lit)

    def has_day_text(self, column: str, date_format: str = ISO_DATE_FORMAT) -> Column:
        """Build a predicate for a date string column, such as a partition column."""
        return self._filter(column, lambda day: lit(day.strftime(date_format)))

    def has_instant(self, column: str) -> Column:
        """Build a predicate that filters a UTC timestamp column by business date."""
        return self._filter(column, start_of)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for whether the interval between two UTC timestamp columns overlaps the period."""
        return Period(last=self.last).has_instant(start_col) & Period(
            self.first
        ).has_instant(end_col)

    def _filter(self, column: str, to_bound: Callable[[date], Column]) -> Column:
        condition = lit(True)
        if self.first:
            condition &= col(column) >= to_bound(self.first)
        if self.last:
            condition &= col(column) < to_bound(self.last + timedelta(days=1))
        return condition


@dataclass(frozen=True)
class ScatteredDays(Period):
    """The union of the date ranges in ``runs``, which lets one job process non-contiguous dates."""

    runs: tuple[Period, ...] = ()

    def __str__(self) -> str:
        return ", ".join(map(str, self.runs))

    @classmethod
    def of(cls, days: Iterable[date]) -> "ScatteredDays":
        """Build a period covering exactly the given dates. ``days`` must not be empty."""
        consecutive_groups = groupby(
            enumerate(sorted(set(days))), key=lambda pair: pair[1].toordinal() - pair[0]
        )
        runs = [[day for _, day in run] for _, run in consecutive_groups]
        return cls(
            runs[0][0], runs[-1][-1], tuple(Period(run[0], run[-1]) for run in runs)
        )

    def widened(self, days: int) -> "ScatteredDays":
        """Return a copy with every range extended by ``days`` on each side."""
        runs = tuple(run.widened(days) for run in self.runs)
        return ScatteredDays(runs[0].first, runs[-1].last, runs)

    def includes(self, day: date) -> bool:
        """Return whether ``day`` falls within any of the ranges."""
        return any(run.includes(day) for run in self.runs)

    def _filter(self, column: str, to_bound: Callable[[date], Column]) -> Column:
        return reduce(or_, (run._filter(column, to_bound) for run in self.runs))


def start_of(day: date) -> Column:
    """Return the start of a business day as a UTC timestamp literal."""
    start_utc = datetime.combine(day, time()) - timedelta(
        hours=BUSINESS_UTC_OFFSET_HOURS
    )
    return lit(start_utc.isoformat()).cast("timestamp_ntz")


ALL_DAYS = Period()
