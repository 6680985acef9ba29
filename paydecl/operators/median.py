"""The exact median of any number of values, without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBES = 32


def exact_median(counted: DataFrame, value: str, times: str, few: int = 100_000) -> float | None:
    """The median of a numeric column whose distinct values come with how often each occurs.

    Probes cut the values into parts of about equal size, one pass counts what lies below each
    probe, and only the part around the middle is kept, until at most ``few`` distinct values
    (two or more) are left to sort. With an even number of values it is the mean of the middle
    two. Nulls don't count; without any value the median is None.
    """
    v, n = F.col("v"), F.col("n")
    left = counted.select(F.col(value).cast("double").alias("v"), F.col(times).alias("n")).where(v.isNotNull())
    distinct, total = left.agg(F.count("*"), F.sum("n")).first()
    if not total:
        return None
    lower, upper, before = (total + 1) // 2, total // 2 + 1, 0
    while distinct > few:
        shares = [i / PROBES for i in range(1, PROBES)]
        probes = sorted(set(left.agg(F.percentile_approx("v", shares)).first()[0]))
        upto = left.agg(*[F.sum(F.when(v <= p, n).otherwise(0)) for p in probes]).first()
        under = [(p, c) for p, c in zip(probes, upto) if before + c < lower]
        over = [p for p, c in zip(probes, upto) if before + c >= upper]
        if over:
            left = left.where(v <= over[0])
        if under:
            left = left.where(v > under[-1][0])
            before += under[-1][1]
        distinct = left.count()
    placed = left.select("v", F.sum("n").over(Window.orderBy("v")).alias("place"))
    middle = placed.agg(*[F.min(F.when(F.col("place") >= rank - before, v)) for rank in (lower, upper)]).first()
    return (middle[0] + middle[1]) / 2
