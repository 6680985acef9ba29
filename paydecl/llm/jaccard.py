"""Exact similarity join on word n-grams, by vertical partitioning.

All distinct n-grams have one global order, rare ones first. Two sets that are similar enough
share some of the first n-grams of both, so only those are compared: they are cut into
fragments by n-gram, each fragment counts the overlaps of its own pairs, and the counts are
summed per pair. Pairs with enough overlap form clusters, and so do members of long lists, but
only sets with so many common n-grams that these alone could make them similar to another. In a
cluster the full overlaps are counted, again fragment by fragment of the n-gram order, and
only the links that hold its groups together are written. Large clusters are compared in blocks;
the largest group that this finds in a cluster is not compared with itself again.

Documents with equal sets are one node from the start, so copies make no pairs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import WORD, row_slices, saved, sized
from paydecl.llm.components import connected_components

WORDS = re.compile(WORD.encode())
SIZE = 5
PERCENT = 80
SLOT_BITS = 22  # of the table of n-gram frequencies
BLOCK_BITS = 16
LONG_LIST = 32
CLUSTER_ROWS = 512  # sets that one task compares
BLOCK_ROWS = 256
VISITORS = 64
HELD_BYTES = 1 << 25
FRAGMENT = 2048  # n-grams whose overlaps are counted at once


class WordHashes(dict):
    """64-bit hashes of words, remembered until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word runs; of a shorter text, one of all its words."""
    words = WORDS.findall((text or "").encode().lower())  # bytes: only A-Z change
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SIZE, len(values))
    if not size:
        return values
    mixed = np.full(len(values) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + values[k : k + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def node_of(grams: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def describe(docs: DataFrame) -> DataFrame:
    """A row for each document with its set's size and name, and each task's n-gram counts.

    The counts go by hashed slot; blocks of slots are compressed, with `block` set.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "node", "block", "counts"]
        hashes, counts = WordHashes(), np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in row_slices(batches):
            sizes, nodes, slots = [], [], []
            for text in batch["text"].to_pylist():
                grams = shingles(text, hashes)
                sizes.append(len(grams))
                nodes.append(node_of(grams) if len(grams) else None)
                slots.append(grams >> np.uint64(64 - SLOT_BITS))
            slots, n = np.unique(np.concatenate(slots), return_counts=True)
            counts[slots] += n.astype(np.uint32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
        for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [pa.array([block], pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)])], names)

    return saved(docs.mapInArrow(build, "doc_id long, n long, node long, block int, counts binary"))


def frequencies(described: DataFrame) -> np.ndarray:
    """How often n-grams of each slot occur, on a scale of 0 to 255 in quarters of powers of two.

    The table has 2^22 bytes at any corpus size.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()))
        for block, parts in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(1 << BLOCK_BITS, np.uint64)
            for _, part in parts:
                total += np.frombuffer(zlib.decompress(part), np.uint32)
            scale = np.minimum(255, 4 * np.log2(total + 1.0)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "scale": [zlib.compress(scale.tobytes(), 1)]})

    blocks = described.where("block is not null").select("block", "counts").repartition("block").sortWithinPartitions("block")
    table = np.zeros((1 << (SLOT_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for row in blocks.mapInArrow(add, "block int, scale binary").collect():
        table[row["block"]] = np.frombuffer(zlib.decompress(row["scale"]), np.uint8)
    return table.reshape(-1)


def first_grams(docs: DataFrame, scale: np.ndarray) -> DataFrame:
    """The first n-grams of each set in the global order, as rows (gram, node, least).

    A similar set lacks at most a fifth of a set's n-grams. So of the first fifth and `least`
    more, the two share the smaller `least` at least.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in row_slices(batches):
            grams_of, nodes, leasts = [np.zeros(0, np.uint64)], [], []
            for text in batch["text"].to_pylist():
                grams = shingles(text, hashes)
                node = node_of(grams)
                if not len(grams) or node in seen:
                    continue
                if len(seen) > 500_000:
                    seen.clear()
                seen.add(node)
                least = 1 + len(grams) // 20
                order = np.argsort(scale[grams >> np.uint64(64 - SLOT_BITS)], kind="stable")
                grams_of.append(grams[order[: len(grams) * (100 - PERCENT) // 100 + least]])
                nodes.append(node)
                leasts.append(least)
            sizes = [len(grams) for grams in grams_of[1:]]
            yield pa.RecordBatch.from_pydict({"gram": np.concatenate(grams_of).view(np.int64), "node": np.repeat(np.array(nodes, np.int64), sizes), "least": np.repeat(np.array(leasts, np.int32), sizes)})

    return docs.select("text").mapInArrow(build, "gram long, node long, least int")


def pairs_in_lists(rows: np.ndarray, longest: int) -> pa.RecordBatch:
    """Pairs (a, b, least) of nodes with an n-gram in common, from sorted rows (gram, node, least).

    A list of over `longest` nodes gives no pairs but a row (gram, node, -least) for each node.
    """
    gram, node, least = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[: rows.shape[1]]]
    starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[: len(gram)])
    sizes = np.diff(np.append(starts, len(gram)))
    size = np.repeat(sizes, sizes)
    long = size > longest
    a, b, needed = [gram[long]], [node[long]], [-least[long]]
    short = (size > 1) & ~long
    gram, node, least = gram[short], node[short], least[short]
    for step in range(1, longest):
        left = np.flatnonzero(gram[:-step] == gram[step:])
        if not len(left):
            break
        low, high = np.minimum(least[left], least[left + step]), np.maximum(least[left], least[left + step])
        near = 100 * low > PERCENT * (high - 1)  # else one set is too small for the other
        a.append(node[left[near]])
        b.append(node[left[near] + step])
        needed.append(low[near])
    return pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b), "least": np.concatenate(needed).astype(np.int32)})


def candidate_pairs(first: DataFrame) -> DataFrame:
    """Pairs (a, b) whose overlaps, counted in each fragment of the n-grams, sum up to enough.

    The overlaps in lists of over 32 nodes are not counted, but how many such lists a node is on
    bounds them. A node on too few of them to be similar to another by these alone meets all
    similar ones in short lists. The others are tied to the first such node of each list: they go
    into one cluster, where every pair is compared. So a phrase that many texts share does not
    bring them together, however large the corpus.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])], axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            yield pairs_in_lists(rows[:, :whole], LONG_LIST)
            rest = rows[:, whole:]  # the last list may go on in the next batch
            if rest.shape[1] > 4 * LONG_LIST:
                yield pairs_in_lists(rest, LONG_LIST)
                distinct = np.unique(rest[1], return_index=True)[1]
                rest = rest[:, distinct[: LONG_LIST + 1]]  # enough to know that the list is long
        yield pairs_in_lists(rest, LONG_LIST)

    lists = first.repartition("gram").sortWithinPartitions("gram", "node")
    counted = saved(lists.mapInArrow(build, "a long, b long, least int").groupBy("a", "b").agg(F.count("*").alias("n"), F.min("least").alias("least")))
    on_long = counted.where("least < 0")
    common = saved(on_long.groupBy("b").agg(F.count("*").alias("common"), F.max(-F.col("least")).alias("least")))
    # a similar set may be smaller by a fifth, and its `least` with it
    tied = common.where(100 * F.col("common") > PERCENT * (F.col("least") - 1)).select("b")
    ties = saved(on_long.join(tied, "b", "left_semi").select("a", "b"))
    to_first = ties.join(ties.groupBy("a").agg(F.min("b").alias("first")), "a").select("first", "b").distinct()
    pairs, bound = counted.where("least > 0"), common.select("b", "common")
    few = pairs.where("n < least").join(bound, "b").join(bound.toDF("a", "more"), "a").where(F.col("n") + F.least("common", "more") >= F.col("least"))
    return pairs.where("n >= least").select("a", "b").union(few.select("a", "b")).union(to_first)


def groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it is linked with, over any number of links.

    Overlaps are counted in one fragment of the n-gram order after the other and summed.
    """
    sizes = np.array([len(grams) for grams in sets])
    grams, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1
    column, owner = (np.cumsum(shared) - 1)[place], np.repeat(np.arange(len(sets)), sizes)
    column, owner = column[shared[place]], owner[shared[place]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), FRAGMENT):
        low, high = np.searchsorted(column, [start, start + FRAGMENT])
        has = np.zeros((len(sets), column[high - 1] - start + 1), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        overlap += has @ has.T
    linked = 100 * overlap >= PERCENT * (sizes[:, None] + sizes - overlap)
    label = np.arange(len(sets))
    while True:
        least = np.minimum(label, np.where(linked, label, len(sets)).min(axis=1))
        if (least == label).all():
            return label
        label = least


def links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that hold together the groups among sets that meet.

    `members` has one document for each node: doc_id, node, cluster and `meetings`, numbers of
    those meetings of the cluster that the node takes part in. Each meeting is compared by one
    task, which links a set with the first of its group, nodes of several meetings before others.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, schema = WordHashes(), pa.schema([("cluster", pa.int64()), ("meeting", pa.int64()), ("single", pa.bool_()), ("node", pa.int64()), ("grams", pa.binary())])
        out, held = [], 0
        for batch in row_slices(batches):
            for text, node, cluster, meetings in zip(*(batch[name].to_pylist() for name in ("text", "node", "cluster", "meetings"))):
                grams = shingles(text, hashes)
                if node_of(grams) != node:
                    continue  # another text under the same id
                packed = grams.tobytes()
                for meeting in meetings:
                    out.append({"cluster": cluster, "meeting": meeting, "single": len(meetings) == 1, "node": node, "grams": packed})
                    held += len(packed)
                    if held > HELD_BYTES:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, held = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(rows, key=lambda row: row[:2]):
            found = {row[3]: np.frombuffer(row[4], np.uint64) for row in group}  # repeated rows count once
            nodes = np.array(list(found), np.int64)
            label = groups(list(found.values()))
            other = label != np.arange(len(label))
            yield pa.RecordBatch.from_pydict({"a": nodes[other], "b": nodes[label[other]]})

    keys = ["cluster", "meeting"]
    # only ids are sent to all tasks, as `meetings` may be long
    few = docs.join(sized(members.select("doc_id"), 1_000_000), "doc_id", "left_semi")
    sets = few.join(members, "doc_id").select("text", "node", "cluster", "meetings").mapInArrow(build, "cluster long, meeting long, single boolean, node long, grams binary")
    return saved(sets.repartition(*keys).sortWithinPartitions(*keys, "single", "node").mapInArrow(compare, "a long, b long"))


def first_meetings(members: DataFrame) -> DataFrame:
    """Small clusters meet as a whole, large ones in blocks, which some of the nodes visit all.

    So each set is read once but for the visitors, about 64 in a cluster, through whom the
    groups of different blocks find together.
    """
    blocks = F.when(F.col("size") > CLUSTER_ROWS, F.ceil(F.col("size") / BLOCK_ROWS)).otherwise(1)
    visits = F.pmod(F.xxhash64("node"), "size") < VISITORS
    return members.withColumn("meetings", F.when(visits, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod("node", blocks))))


def later_meetings(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Meetings of what may still be linked in large clusters, after the links (a, b) of the first.

    The sets linked with the node that most are linked with are one group, which has no need to
    meet itself again. It is dealt into blocks, and so are all other sets; their blocks meet each
    other and those of the group.
    """
    large = members.where(F.col("size") > CLUSTER_ROWS)
    followed = large.join(linked, F.col("node") == F.col("a")).groupBy("cluster", "b").agg(F.count("*").alias("n"))
    leaders = followed.groupBy("cluster").agg(F.max(F.struct("n", "b"))["b"].alias("leader")).select("leader")
    group = linked.join(leaders, F.col("b") == F.col("leader")).select(F.explode(F.array("a", "b")).alias("node")).distinct()
    large = saved(large.join(group.withColumn("inside", F.lit(True)), "node", "left"))
    counted = large.groupBy("cluster").agg(F.count_if(F.col("inside").isNull()).alias("others"), F.count("inside").alias("in_group")).where("others > 0")
    parts = counted.select("cluster", F.ceil(F.col("others") / BLOCK_ROWS).alias("others"), F.ceil(F.col("in_group") / BLOCK_ROWS).alias("more"))
    own = F.when(F.col("inside"), F.col("others") + F.pmod("node", "more")).otherwise(F.pmod("node", "others"))
    met = F.when(F.col("inside"), F.col("others")).otherwise(F.col("others") + F.col("more"))
    left = large.join(parts, "cluster").withColumns({"own": own, "met": F.sequence(F.lit(0).cast("long"), met - 1)})
    meeting = lambda block: F.least(block, "own") * (F.col("others") + F.col("more")) + F.greatest(block, "own")
    return left.select("doc_id", "node", "cluster", F.transform(F.filter("met", lambda block: block != F.col("own")), meeting).alias("meetings"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Two documents are linked if their sets of lower-cased five-word runs have a Jaccard
    similarity of 0.8 or more. A text of one to four words has one run; a null text or one
    without words has none and is linked with nothing. Copies belong together, repeated rows
    stay, and a null id is never the smallest while there is another. A text that only rows
    without an id have is linked with nothing. Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = describe(texts)
    candidates = candidate_pairs(first_grams(texts, frequencies(described)))
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")
    rows = described.where("block is null").select("doc_id", F.col("n").alias("n_shingles"), "node")
    one_each = rows.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = saved(one_each.join(clusters, "node").join(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "cluster"))
    linked = links(texts, first_meetings(members))
    later = saved(later_meetings(members, linked))
    found = connected_components(linked if later.isEmpty() else linked.unionByName(links(texts, later)))
    named = saved(rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that are the smallest of their group, from what `similar_groups` returns.

    Rows that are equal in id and text count once. An id that stands for several texts goes
    only if each of them has a smaller one in its group.
    """
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.every(F.col("doc_id") != F.col("component_id")).alias("gone"))
    ids = saved(ids.where("doc_id is not null and (gone or rows > 1)"))
    repeated = ids.where("not gone").select("doc_id")
    single = docs.join(sized(ids.select("doc_id"), 1_000_000), "doc_id", "left_anti")
    if not repeated.isEmpty():
        single = single.unionByName(docs.join(sized(repeated, 1_000_000), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return single.select(*docs.columns)
