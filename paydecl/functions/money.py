"""Money arithmetic in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Working type of declaration amounts: sums of 2-decimal amounts, and half caps
# with a third decimal.
WORK = T.DecimalType(28, 3)
WORK_SQL = "decimal(28,3)"
def zero() -> Column:
    """Money zero in the working type."""
    return F.lit(Decimal("0")).cast(WORK_SQL)


def money(c: Column | str) -> Column:
    """Cast to the working money type."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(WORK_SQL)


def lit_money(value: Decimal | float | int | str) -> Column:
    """A money literal (exact; floats go through their text form)."""
    return F.lit(Decimal(str(value))).cast(WORK_SQL)


def half(value: Decimal | float | int | str | None) -> Decimal | None:
    """Half of a cap, exact."""
    return None if value is None else Decimal(str(value)) / 2


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero, as money is printed and stored."""
    return F.round(c, scale)


def floor_zero(c: Column) -> Column:
    return F.greatest(c, zero())
