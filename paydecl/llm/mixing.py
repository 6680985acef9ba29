"""Mixing sources by temperature.

The share of a source in the mixture is its share of the tokens raised to an exponent between
0 (all sources equal) and 1 (as they come), then normalised. The exponent is found by
bisection: the mixture becomes as even as a target entropy asks for, or as a limit on
repetition allows. Sources then run through the mixture in passes. Each pass is a new
permutation of the source's documents in blocks, and the last pass stops where the source's
token budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydecl.llm.common import WORD, saved, sized

BLOCKS = 1024


def token_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, most_passes: float, entropy: float | None = None, rounds: int = 5, probes: int = 16) -> float:
    """The exponent for rows of (tokens), one for each source.

    Each round measures a row of exponents in one job and keeps the gap between the last one
    that is even enough, or repeats too much, and the next.
    """
    largest, smallest = totals.agg(F.max("tokens"), F.min("tokens")).first()
    if largest is None or largest == smallest:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(rounds):
        points = [low + (high - low) * k / probes for k in range(probes + 1)]
        log_share = F.log(F.col("tokens") / largest)
        sums = totals.agg(*(f(F.exp(log_share * a)) for a in points for f in (F.sum, lambda w, a=a: F.sum(w * log_share * a)))).first()
        even = [math.log(sums[2 * k]) - sums[2 * k + 1] / sums[2 * k] for k in range(len(points))]
        reached = [(largest / smallest) ** (1 - a) > most_passes or entropy is not None and even[k] >= entropy for k, a in enumerate(points)]
        if not reached[0]:
            return points[0]
        if reached[-1]:
            return points[-1]
        first = reached.index(False)
        low, high = points[first - 1], points[first]
    return high


def mix(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", most_passes: float = 2.0, entropy: float | None = None, budget: int | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """Rows of the mixture: all columns, plus n_tokens, weight, pass and stream_block.

    Tokens are words. No source runs more than `most_passes` times. Without a `budget` in
    tokens the largest source runs once, so every document appears; with one, all sources
    shrink or grow alike. `entropy`, in nats, stops the levelling early. `weight` is the
    source's share (0 for one without words), `pass` counts the repeats of a document from 0, and reading the stream
    blocks in order gives the mixture, each block with nearly the weights of the whole.
    A null source is a source of its own, and sources without words run once. The new columns
    replace those of the same name.
    """
    name = F.concat(F.when(F.col(source).isNull(), "-").otherwise("+"), F.coalesce(F.col(source).cast("string"), F.lit("")))
    marked = docs.withColumns({"n_tokens": token_words(text), "_source": name, "_hash": F.xxhash64(key, text)})
    slim = saved(marked.select("_source", "_hash", "n_tokens"))
    totals = saved(slim.groupBy("_source").agg(F.sum("n_tokens").alias("tokens")))
    worded = totals.where("tokens > 0")
    exponent = find_exponent(worded, most_passes, entropy)
    largest, everything = worded.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    if largest is None:
        largest, everything = 1, 1.0
    natural = largest ** (1 - exponent) * everything  # tokens of the mixture if the largest source runs once
    scale = 1.0 if budget is None else budget / natural
    passes = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / largest, F.lit(exponent - 1)) * scale).otherwise(1.0)
    plan = totals.withColumns({"weight": F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent)) / everything).otherwise(0.0), "_passes": passes}).withColumn("_whole", F.floor(F.col("_passes") + 1e-9).cast("int"))

    def place(turn: Column) -> Column:
        """Where in a pass a document stands, from 0 to 1."""
        return F.shiftrightunsigned(F.xxhash64("_hash", turn), 11) / float(1 << 53)

    # the last pass of each source: the tokens of its blocks in order tell where the budget ends
    plan = sized(saved(plan), 10_000)
    blocks = slim.join(plan.select("_source", "_whole"), "_source").groupBy("_source", F.floor(place(F.col("_whole")) * BLOCKS).alias("block")).agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_source").orderBy("block")) - F.col("n")
    left = (F.col("_passes") - F.col("_whole")) * F.col("tokens") - F.col("before")
    ends = (
        blocks.withColumn("before", before).join(plan, "_source")
        .groupBy("_source").agg(F.max(F.when((left > 0) & (F.col("n") > 0), (F.col("block") + F.least(F.lit(1.0), left / F.col("n"))) / BLOCKS)).alias("_end"))
    )
    full = sized(saved(plan.join(ends, "_source", "left").drop("tokens")), 10_000)
    stream_blocks = max(1, math.ceil(natural * scale / block_tokens))
    turns = F.sequence(F.lit(0), F.col("_whole"))
    within = (F.col("pass") < F.col("_whole")) | (place(F.col("pass")) < F.coalesce("_end", F.lit(0.0)))
    position = (F.col("pass") + place(F.col("pass"))) / F.greatest("_passes", F.lit(1e-9))
    return (
        marked.drop("weight", "pass", "stream_block").join(full, "_source")
        .withColumn("pass", F.explode(turns)).where(within)
        .withColumn("stream_block", F.least(F.lit(stream_blocks - 1), F.floor(position * stream_blocks)).cast("long"))
        .drop("_source", "_hash", "_passes", "_whole", "_end")
    )
