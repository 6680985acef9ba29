"""Employee identity and pension-regime expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tax_id(prefix: Column, number: Column, check: Column) -> Column:
    """11-character tax id: prefix digits, the number zero-padded to 8, the check digit.

    ``concat`` is null when any part is null, which is the rule.
    """
    return F.concat(prefix.cast("string"), F.lpad(number.cast("string"), 8, "0"), check.cast("string"))


def display_name(surname: Column, given: Column) -> Column:
    """Surname, one space, given names, exactly as stored; null if either is null."""
    return F.concat(surname, F.lit(" "), given)


def pension_regime(scheme: Column, forced: Column, code: str = "REPA") -> Column:
    """``'1'`` for the public scheme, else ``'0'``.

    Public when the scheme equals ``code`` exactly, or the scheme is forced, or
    ``code`` is empty and the scheme is null. A null ``forced`` is not forced.
    """
    cond = (scheme == F.lit(code)) | (forced == F.lit(True))
    if code == "":
        cond = cond | scheme.isNull()
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("1")).otherwise(F.lit("0"))
