"""Ranked lexical search: the best documents for each item of a query set, by a BM25 score in integers.

Documents lie in blocks, items in bundles. Terms belong to owners by how common they are. A
bundle passes the owners of its terms one after the other, rare terms first, and carries the
scores that it has so far for the documents of a block. Each owner adds what its terms
contribute. Scores that the remaining terms can no longer lift into the best k are dropped
on the way, so a bundle stays small until the common terms, which come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydecl.llm.common import saved
from paydecl.llm.words import PUNCTUATION, WordHasher

BLOCK = 4096  # documents of a block
BUNDLE = 256  # items of a bundle
#: A term belongs to the first owner whose share of the documents it does not exceed.
OWNERS = [0.001, 0.05, 1.0]
MOST_IMPACT = 1_000_000  # no term adds more than this times its weight
POSTINGS = "block long, ids binary, lengths binary, terms binary, docs binary, times binary"
OWNED = "bundle int, block long, ids binary, terms binary, docs binary, impacts binary"
CARRIED = "bundle int, block long, items binary, docs binary, scores binary"


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (item, term, times): how often each item has each term, as a hash."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            for row, term in hasher.words(batch["text"]):
                yield pa.RecordBatch.from_pydict({"item": batch["item"].take(pa.array(row)), "term": term.view(np.int64)})

    found = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text")).where("item is not null").mapInArrow(find, "item long, term long")
    return found.groupBy("item", "term").agg(F.count("*").alias("times"))


def find_postings(docs: DataFrame, key: str, text: str, terms: np.ndarray) -> DataFrame:
    """For each block its documents, their lengths in terms, and where the sorted `terms` occur how often."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                lengths, found = np.zeros(part.num_rows, np.int64), []
                for row, term in hasher.words(part["text"]):
                    lengths += np.bincount(row, minlength=len(lengths))
                    place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                    own = terms[place] == term
                    found.append(np.unique(place[own] * BLOCK + row[own], return_counts=True))
                at, pair = np.unique(np.concatenate([[], *(f[0] for f in found)]).astype(np.int64), return_inverse=True)
                times = np.bincount(pair, np.concatenate([[], *(f[1] for f in found)]), len(at))
                arrays = [part["doc"].to_numpy(), lengths, (at // BLOCK).astype(np.int32), (at % BLOCK).astype(np.int16), times.astype(np.int64)]
                yield pa.RecordBatch.from_pydict({name: [a.tobytes()] for name, a in zip(["ids", "lengths", "terms", "docs", "times"], arrays)})

    clean = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    found = clean.mapInArrow(build, POSTINGS.removeprefix("block long, "))
    return saved(found.select(F.monotonically_increasing_id().alias("block"), "*"))


def document_counts(postings: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and how many documents have each of the query terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lengths, terms in zip(batch["lengths"].to_pylist(), batch["terms"].to_pylist()):
                lengths, term = np.frombuffer(lengths, np.int64), np.frombuffer(terms, np.int32)
                place, n = np.unique(term, return_counts=True)
                yield pa.RecordBatch.from_pydict({"term": np.concatenate([[-2, -1], place]).astype(np.int32), "n": np.concatenate([[np.count_nonzero(lengths), lengths.sum()], n]).astype(np.int64)})

    counts = postings.select("lengths", "terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(n_terms + 2, np.int64)
    found[counts["term"] + 2] = counts["n"]
    return int(found[0]), int(found[1]), found[2:]


def rank_items(postings: DataFrame, terms: np.ndarray, pairs: np.ndarray, k: int) -> DataFrame:
    """The k best documents of each item; `pairs` has the columns item id, term place and times, by item."""
    n_docs, n_all, df = document_counts(postings, len(terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    owners = np.searchsorted(np.array(OWNERS) * max(1, n_docs), df)
    ids, item = np.unique(pairs[:, 0], return_inverse=True)
    weight = np.maximum(0, weights[pairs[:, 1]]) * pairs[:, 2]
    order = np.lexsort((item, pairs[:, 1], item // BUNDLE))
    item, term, weight = item[order], pairs[order, 1], weight[order]
    bundles = np.searchsorted(item // BUNDLE, np.arange(-(-len(ids) // BUNDLE) + 1))

    def owned(owner: int) -> DataFrame:
        """The postings of an owner's terms, for each bundle that has some of them."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, doc_ids, lengths, places, docs, times in zip(*(column.to_pylist() for column in batch.columns)):
                    lengths, places, docs, times = (np.frombuffer(a, kind) for a, kind in ((lengths, np.int64), (places, np.int32), (docs, np.int16), (times, np.int64)))
                    own = owners[places] == owner
                    places, docs, times = places[own], docs[own], times[own]
                    spread = 25 + 75 * lengths[docs] * n_docs // max(1, n_all)
                    impacts = (1_000_000_000 * times // (1000 * times + 8 * spread)).astype(np.int32)
                    for bundle, start in enumerate(bundles[:-1]):
                        mine = np.isin(places, term[start : bundles[bundle + 1]])
                        yield pa.RecordBatch.from_pydict({"bundle": pa.array([bundle], pa.int32()), "block": [block], "ids": [doc_ids], "terms": [places[mine].tobytes()], "docs": [docs[mine].tobytes()], "impacts": [impacts[mine].tobytes()]})

        return postings.mapInArrow(deal, OWNED)

    def add(carried: pa.Table, own: pa.Table, owner: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Scores of a bundle (items x documents of the block) with an owner's contributions, the ids of the documents, and the first of its items."""
        row = own.to_pylist()[0]
        bundle, doc_ids = row["bundle"], np.frombuffer(row["ids"], np.int64)
        places, docs, impacts = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["docs"], np.int16), np.frombuffer(row["impacts"], np.int32)
        first = bundle * BUNDLE
        scores = np.zeros((min(BUNDLE, len(ids) - first), len(doc_ids)), np.int64)
        for before in carried.to_pylist():
            scores[np.frombuffer(before["items"], np.int16), np.frombuffer(before["docs"], np.int16)] = np.frombuffer(before["scores"], np.int64)
        mine = slice(bundles[bundle], bundles[bundle + 1])
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], len(places))):
            users = slice(*np.searchsorted(term[mine], [places[start], places[start] + 1]))
            scores[np.ix_(item[mine][users] - first, docs[start:stop])] += weight[mine][users][:, None] * impacts[start:stop].astype(np.int64)
        return scores, doc_ids, first

    def pass_on(owner: int):
        rest = np.bincount(item, weight * (owners[term] > owner) * float(MOST_IMPACT), len(ids))

        def stage(key: tuple, carried: pa.Table, own: pa.Table) -> pa.Table:
            scores, _, first = add(carried, own, owner)
            keep = scores > 0
            if scores.shape[1] > k:
                reached = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
                keep &= scores + rest[first : first + len(scores), None] >= reached[:, None]
            items, docs = np.nonzero(keep)
            return pa.table({"bundle": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()), "items": [items.astype(np.int16).tobytes()], "docs": [docs.astype(np.int16).tobytes()], "scores": [scores[items, docs].tobytes()]})

        return stage

    def select(key: tuple, carried: pa.Table, own: pa.Table) -> pa.Table:
        scores, doc_ids, first = add(carried, own, len(OWNERS) - 1)
        best = []
        for at, row in enumerate(scores):
            docs = np.flatnonzero(row)
            docs = docs[np.lexsort((doc_ids[docs], -row[docs]))[:k]]
            best.append(np.stack([np.full(len(docs), ids[first + at]), doc_ids[docs], row[docs]]))
        item_id, doc_id, score = np.concatenate(best, axis=1)
        return pa.table({"item_id": item_id, "doc_id": doc_id, "score": score})

    keys = ["bundle", "block"]
    carried = postings.sparkSession.createDataFrame([], CARRIED)
    for owner in range(len(OWNERS) - 1):
        carried = carried.groupBy(*keys).cogroup(owned(owner).groupBy(*keys)).applyInArrow(pass_on(owner), CARRIED)
    return carried.groupBy(*keys).cogroup(owned(len(OWNERS) - 1).groupBy(*keys)).applyInArrow(select, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id", text: str = "text", most_pairs: int = 2_000_000) -> DataFrame:
    """For each item the k documents with the highest scores above 0: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A term
    of an item adds its weight, which falls with the number of documents that have it, times a
    share that grows with its occurrences in the document and shrinks with the document's
    length; a repeated term adds that each time. Ties go to the smaller id.

    Null texts have no terms. Rows without an id are left out on both sides. Item rows with
    one id form one item; document rows with one id are ranked each on its own. Other columns
    are ignored. Items are searched in groups of about `most_pairs` pairs of item and term, the
    most that the driver and the tasks hold of them at a time.
    """
    wanted = saved(item_terms(items, item_key, text))
    groups = -(-wanted.count() // most_pairs)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        pairs = wanted.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toPandas().to_numpy()
        terms, place = np.unique(pairs[:, 1].view(np.uint64), return_inverse=True)
        postings = find_postings(docs, key, text, terms)
        found = found.unionByName(rank_items(postings, terms, np.stack([pairs[:, 0], place, pairs[:, 2]], axis=1), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
