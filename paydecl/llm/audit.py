"""How the filters of a corpus interact: what each removes, alone and after others, in every order.

Five filters are judged once for each document and kept as a bit mask. Everything the report
says about an order of the filters is a sum over the counts of the masks, so the 120 orders
cost no further pass over the documents.

The fifth filter is exact duplication. A counting Bloom filter over the hashes of all texts
comes first: a text with a counter that nothing else has raised is unique for certain. Only
the others are shuffled and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import saved

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
SPACE = r"[\x20\x09-\x0D]+"
#: Counters that one text raises, and counters for each text.
PROBES, ROOM = 3, 16


def text_filters(text: Column) -> Column:
    """The mask of the filters A to D that a text fails.

    A: under 200 words. B: under half of the words are different ones. C: over 2 % of the
    characters are A-Z. D: one of the characters #$%&*| occurs.
    """

    def mask(words: Column) -> Column:
        n, capitals = F.size(words), F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
        fails = [n < 200, 100 * F.size(F.array_distinct(words)) < 50 * n, 100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]")]
        return sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(fails)), F.lit(0))

    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    return F.transform(F.array(words), mask)[0]  # the words are found once for all filters


def counters_of(text_hash: pa.Array, counters: int) -> np.ndarray:
    """The counters that each 64-bit hash raises, a row for each probe; `counters` is a power of two."""
    start = text_hash.to_numpy().view(np.uint64)
    step = (start >> np.uint64(32)) | np.uint64(1)
    return np.stack([(start + np.uint64(k) * step) & np.uint64(counters - 1) for k in range(PROBES)]).astype(np.int64)


def crowded_counters(hashes: DataFrame, counters: int) -> np.ndarray:
    """Whether each counter reaches two over all rows of (text_hash).

    Tasks count their own rows, and Spark adds up the counts. The driver gets a bit for each
    counter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, n = np.unique(counters_of(batch["text_hash"], counters), return_counts=True)
            yield pa.RecordBatch.from_pydict({"counter": place + 1, "n": n})  # Spark's bitmaps begin at 1

    raised = hashes.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1")
    bitmaps = raised.groupBy(F.bitmap_bucket_number("counter").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits"))
    crowded = np.zeros(max(1 << 15, counters), bool)
    for row in bitmaps.toLocalIterator():
        crowded[(row["bucket"] - 1) << 15 : row["bucket"] << 15] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return np.packbits(crowded, bitorder="little")


def maybe_repeated(crowded: np.ndarray, counters: int) -> Column:
    """Whether a text with this hash may occur twice; false is certain."""

    def look(hashes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in hashes:
            place = counters_of(column, counters)
            yield pa.array(((crowded[place >> 3] >> (place & 7)) & 1).all(axis=0))

    return F.arrow_udf(look, "boolean")(F.col("text_hash"))


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source", most_counters: int = 1 << 28) -> DataFrame:
    """Rows (doc_id, part, mask): the filters that each document fails, as bits from A up.

    A document fails E if a row with a smaller id has an identical text. The Bloom filter has
    16 counters for each document, but no more than `most_counters` (32 MB as bits); beyond
    that more texts are compared in full, with the same result. Null texts and parts are
    empty. A row without an id comes after all others; rows with one id and one text are all
    kept or all repeats.
    """
    clean = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    hashed = clean.withColumn("text_hash", F.xxhash64("text"))
    counters = min(most_counters, 1 << (ROOM * max(1, clean.count()) - 1).bit_length())
    crowded = crowded_counters(hashed.select("text_hash"), counters)
    repeated = maybe_repeated(crowded, counters)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")).alias("first")
    firsts = hashed.where(repeated).groupBy("text").agg(first, F.first("text_hash").alias("text_hash")).select(F.col("first.doc_id").alias("doc_id"), "text_hash", F.lit(True).alias("is_first"))
    judged = hashed.select("doc_id", "part", "text_hash", text_filters(F.col("text")).alias("mask"), repeated.alias("repeated"))
    same = (F.col("a.text_hash") == F.col("b.text_hash")) & F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
    duplicate = F.col("a.repeated") & F.col("b.is_first").isNull()
    return judged.alias("a").join(firsts.distinct().alias("b"), same, "left").select("a.doc_id", "a.part", (F.col("a.mask") + F.when(duplicate, DUPLICATE).otherwise(0)).alias("mask"))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones for each part and mask.

    `labels` has doc_id, quality and toxic. Of several labels of one document the highest
    count; documents without a label are neither good nor toxic.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*((F.max(name) == 1).cast("long").alias(name) for name in ("quality", "toxic")))
    labelled = masks.join(known, "doc_id", "left")
    return labelled.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum(F.coalesce("quality", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))


def interactions(counts: DataFrame) -> DataFrame:
    """A row for each part, order of the five filters and step, from the output of mask_counts.

    What a step does depends on the set of filters before it, not on their order, so counts are
    summed for the 80 pairs of a set and a filter. A filter follows a set of k others in
    k! (4 - k)! orders; these weights turn the sums of all pairs into the sum of all orders.
    """
    spark = counts.sparkSession
    bits = range(len(FILTERS))
    pairs = F.array(*(F.struct(F.lit(before).alias("before"), F.lit(1 << k).alias("own")) for before in range(1 << len(FILTERS)) for k in bits if not before >> k & 1))
    met = counts.select("*", F.inline(pairs))
    arrived, fails = F.col("mask").bitwiseAND(F.col("before")) == 0, F.col("mask").bitwiseAND(F.col("own")) != 0
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0))
    sums = met.groupBy("part", "before", "own").agg(
        total(arrived & ~fails).alias("kept"),
        total(arrived & fails).alias("removed"),
        total(~arrived & fails).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(arrived & fails, "good").alias("good_lost"),
        total(arrived & fails, "toxic").alias("toxic_lost"),
    )
    orders_of = [factorial(k) * factorial(len(FILTERS) - 1 - k) for k in bits]
    weight = F.array(*map(F.lit, orders_of))[F.bit_count("before")]
    sums = saved(sums)
    overall = sums.groupBy("part", "own").agg(F.sum(F.col("removed") * weight).alias("shapley"))
    steps = [
        ("".join(order), step + 1, sum(1 << FILTERS.index(name) for name in order[:step]), 1 << FILTERS.index(name))
        for order in permutations(FILTERS) for step, name in enumerate(order)
    ]
    plan = spark.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return (
        sums.join(overall, ["part", "own"]).join(F.broadcast(plan), ["before", "own"])
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The whole report; an empty table gives no rows. Other columns of `docs` are ignored."""
    return interactions(mask_counts(failed_filters(docs), labels))
