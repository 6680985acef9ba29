"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches. The runs hold, for each line seen so far, its hash, how many
documents of its first batch had it, and the largest of their ids. A new batch is anti-joined
with the runs: lines that they lack become a run of their own, the others are written down as
repeats. Two runs of one level are merged into one of the next, so a batch meets only a few
runs, however many batches there were. In the end runs and repeats together tell which lines
are shared widely enough to go.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import saved

HASH = ["hash_a", "hash_b"]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def in_lower_case(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def without_space(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))


def key_hash(key: Column) -> Column:
    """128 bits, as two lines of a large corpus may well agree in 64."""
    return F.struct(F.xxhash64(key).alias(HASH[0]), F.xxhash64(F.lit(1), key).alias(HASH[1]))


def sorted_run(lines: DataFrame) -> DataFrame:
    return saved(lines.repartitionByRange(*HASH).sortWithinPartitions(*HASH))


def add_batch(levels: dict[int, DataFrame], batch: DataFrame) -> DataFrame:
    """Add a batch of (hash, doc) rows to the runs by level; returns the lines that they had."""
    lines = batch.groupBy(*HASH).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"))
    if not levels:
        levels[0] = sorted_run(lines)
        return levels[0].limit(0)
    lines = saved(lines)
    known = reduce(DataFrame.union, [run.select(*HASH) for run in levels.values()])
    run, level = lines.join(known, HASH, "left_anti"), 0
    repeats = saved(lines.join(known, HASH, "left_semi"))
    while level in levels:
        run = run.union(levels.pop(level))
        level += 1
    levels[level] = sorted_run(run)
    return repeats


def shared_lines(sightings: DataFrame, least_docs: int, batches: int) -> DataFrame:
    """Hashes of lines in at least `least_docs` documents, with the largest id that has them."""
    levels: dict[int, DataFrame] = {}
    repeats = [add_batch(levels, sightings.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == k)) for k in range(batches)]
    every = reduce(DataFrame.union, [*levels.values(), *repeats])
    return every.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last").alias("last")).where(F.col("docs") >= least_docs)


def without_places(items: Column, places: Column) -> Column:
    """An array without the elements at some places, ascending from 0.

    The gaps between the places become one array of flags, so each element needs one look.
    """
    starts, ends = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(items)))
    gaps = F.zip_with(starts, ends, lambda start, end: F.concat(F.array_repeat(F.lit(True), end - start - 1), F.array(F.lit(False))))
    return F.transform(F.array(F.flatten(gaps)), lambda stays: F.filter(items, lambda _, place: stays[place]))[0]


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 20, least_docs: int = 3, batches: int = 4) -> DataFrame:
    """Documents without the lines that many share, plus the columns n_lines and n_dropped.

    Lines are equal if they agree but for white space around them and the case of A-Z. A line
    of at least `least_chars` characters in at least `least_docs` documents stays only in the
    document with the largest id. Others stay as they are. Rows with one id count as one
    document and lose the same lines; rows without an id lose none and count for nothing. A
    null text becomes an empty one. The other columns stay; n_lines and n_dropped replace
    columns of that name.
    """
    keys = F.transform(split_lines(in_lower_case(F.col(text))), without_space)
    marked = F.transform(keys, lambda line, place: F.when(F.length(line) >= least_chars, F.struct(key_hash(line).alias("key"), place.alias("place"))))
    found = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.array_compact(marked).alias("lines"))
    # the text stays behind before its lines become rows
    sightings = saved(found.select("doc", "version", F.explode("lines").alias("line")).select("doc", "version", "line.key.*", "line.place"))
    shared = shared_lines(sightings, least_docs, batches)
    losses = (
        sightings.join(shared, HASH).where("doc < last")
        .groupBy("doc", "version").agg(F.sort_array(F.collect_set("place")).alias("lost"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("version"))
    joined = rows.join(losses, (F.col(f"row.{key}") == F.col("doc")) & (rows["version"] == losses["version"]), "left")
    every = split_lines(F.col(f"row.{text}"))
    kept = F.when(F.col("lost").isNull(), every).otherwise(without_places(every, F.col("lost")))
    split = joined.select("row", F.size(every).cast("long").alias("n_lines"), kept.alias("kept"))
    others = [F.array_join("kept", "\n").alias(text) if name == text else F.col(f"row.`{name}`") for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return split.select(*others, "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
