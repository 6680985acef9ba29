"""Pay periods (year, month) and day ranges inside a month."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as printed in period labels.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


@dataclass(frozen=True)
class Period:
    """A monthly fiscal period."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month out of range: {self.month}")

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Read a ``YYYYMM`` code."""
        text = text.strip()
        if len(text) != 6 or not text.isdigit():
            raise ValueError(f"period must be YYYYMM: {text!r}")
        return cls(int(text[:4]), int(text[4:]))

    @property
    def code(self) -> str:
        return f"{self.year:04d}{self.month:02d}"

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    @property
    def last_day(self) -> dt.date:
        return dt.date(self.year, self.month, calendar.monthrange(self.year, self.month)[1])

    def previous(self) -> "Period":
        return Period(self.year - 1, 12) if self.month == 1 else Period(self.year, self.month - 1)

    def next(self) -> "Period":
        return Period(self.year + 1, 1) if self.month == 12 else Period(self.year, self.month + 1)

    def __str__(self) -> str:
        return self.code


DEFAULT_PERIOD = Period(2025, 5)


def period_code(year: Column, month: Column) -> Column:
    """``YYYYMM`` text of integer year and month columns."""
    return F.format_string("%04d%02d", year, month)


def month_start(year: Column, month: Column) -> Column:
    """First date of the month; null when the month is not 1-12."""
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def month_label(year: Column, month: Column) -> Column:
    """Spanish label such as ``Enero 2025``."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.concat(F.try_element_at(names, month), F.lit(" "), year.cast("string"))


def clamp_start_day(start: Column, first: dt.date) -> Column:
    """Day of month of ``max(start, first)``; a null start reads as ``first``."""
    return F.dayofmonth(F.greatest(F.coalesce(start, F.lit(first)), F.lit(first)))


def clamp_end_day(end: Column, last: dt.date) -> Column:
    """Day of month of ``min(end, last)``; a null end reads as ``last``."""
    return F.dayofmonth(F.least(F.coalesce(end, F.lit(last)), F.lit(last)))


def overlaps_month(start: Column, end: Column, period: Period) -> Column:
    """Interval ``[start, end]`` (null end: open) meets the period's month."""
    return (start <= F.lit(period.last_day)) & (end.isNull() | (end >= F.lit(period.first_day)))


def period_in_force(year: Column, month: Column, as_of: "dt.date") -> Column:
    """Whether a period may still be declared on ``as_of``: not in a later year, at most one
    month ahead in the same year, and at most two years back."""
    y0, m0 = as_of.year, as_of.month
    ahead = (year > y0) | ((year == y0) & (month > m0 + 1))
    return ~ahead & (year >= y0 - 2) & month.between(1, 12)
