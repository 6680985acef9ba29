"""Tag lists given in any of the shapes callers use.

A tag list may arrive as an integer array, as text such as ``{1,2}`` or ``[1,2]``,
or as a single number. All become ``array<int>``: null gives an empty array, and
text tokens that are not all digits are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_tags(dtype: T.DataType, c: Column) -> Column:
    """Normalises a tag column of type ``dtype`` to a non-null ``array<int>``."""
    empty = F.array().cast("array<int>")
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.filter(F.transform(c, lambda x: x.cast("string").try_cast("int")),
                                   lambda x: x.isNotNull()), empty)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.DecimalType, T.DoubleType, T.FloatType)):
        return F.when(c.isNull(), empty).otherwise(F.array(c.cast("int")))
    text = F.btrim(c.cast("string"), F.lit("{}[] "))
    tokens = F.transform(F.split(text, ","), lambda x: F.trim(x))
    digits = F.filter(tokens, lambda x: x.rlike("^[0-9]+$"))
    return F.coalesce(F.transform(digits, lambda x: x.cast("int")), empty)


def explode_tags(lines, tags_col: str = "tipos_grupos"):
    """One row per (line, tag); untagged lines vanish."""
    return lines.select("*", F.explode(tags_col).alias("tag"))
