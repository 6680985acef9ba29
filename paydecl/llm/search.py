"""Exact top-k search by inner product, dimension block by dimension block.

Vectors are stored in column layout in blocks of rows. For each query, partial products
grow by some dimensions at a time. What the remaining dimensions can still add is at most
the product of the lengths of the remaining parts, so a candidate that cannot reach the
query's k-th best score any more is dropped and the arrays are compacted. Vectors are
scaled to integers, so scores are exact. Sums that double precision could not hold exactly
are rare; they are computed in integers of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydecl.llm.common import saved

SCALE = 1024
#: Vectors with larger integers are stored apart, as doubles.
MOST = 1 << 22
EXACT = 1 << 53  # integers below it are exact in double precision
DIMENSIONS = 16


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, v) without null ids and without vectors that are null or hold a null or a non-finite number."""
    clean = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).dropna()
    return clean.where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x * SCALE) < float("inf"))))


def pack(clean: DataFrame, rows: int = 4096) -> DataFrame:
    """Blocks of up to `rows` vectors (id, v) with equal dimensions: their ids and integers by column."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["v"].value_lengths())
            large = np.zeros(len(sizes), bool)
            filled = np.flatnonzero(sizes)
            if len(filled):
                starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                large[filled] = np.maximum.reduceat(np.abs(batch["v"].flatten().to_numpy()), starts) >= MOST / SCALE - 1
            for size, wide in np.unique(np.stack([sizes, large], axis=1), axis=0):
                own = batch.filter(pa.array((sizes == size) & (large == wide)))
                for start in range(0, own.num_rows, rows):
                    part = own.slice(start, rows)
                    matrix = np.floor(SCALE * part["v"].flatten().to_numpy()).reshape(part.num_rows, size)
                    yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [part["id"].to_numpy().tobytes()], "columns": [matrix.T.astype(np.float64 if wide else np.int32).tobytes()]})

    return saved(clean.mapInArrow(build, "size int, ids binary, columns binary"))


def unpack(columns: bytes, size: int, rows: int) -> np.ndarray:
    kind = np.int32 if len(columns) == 4 * size * rows else np.float64
    return np.frombuffer(columns, kind).reshape(size, rows).astype(np.float64)


def remaining(columns: np.ndarray) -> np.ndarray:
    """The length of what is left of each vector from the start of each dimension block on."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), DIMENSIONS), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def best_of_block(query: np.ndarray, query_left: np.ndarray, columns: np.ndarray, left: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that may be among the query's k best, and their scores.

    `floor` is a score that k rows already reach; ties with it are kept.
    """
    alive = np.arange(columns.shape[1])
    scores = np.zeros(len(alive))
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        dims = slice(start, start + DIMENSIONS)
        scores = scores + query[dims] @ columns[dims][:, alive]
        reach = query_left[block + 1] * left[block + 1][alive] + 0.5 if block + 1 < len(left) else 0
        if len(alive) > k:
            lower = scores - reach
            floor = max(floor, np.partition(lower, len(lower) - k)[len(lower) - k])
        stay = scores + reach >= floor
        alive, scores = alive[stay], scores[stay]
    return alive, scores


def best_in_integers(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows and their scores, in integers of any size; a score beyond 64 bits becomes the nearest that fits."""
    whole = [int(x) for x in query]
    scores = [sum(a * int(b) for a, b in zip(whole, row)) for row in columns.T]
    best = sorted(range(len(ids)), key=lambda row: (-scores[row], ids[row]))[:k]
    return np.array(best, np.int64), np.array([max(-(1 << 63), min((1 << 63) - 1, scores[row])) for row in best], np.int64)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the k rows with the highest scores: query_id, rank, vec_id, score.

    The score is the inner product of the vectors, each component times 1024 rounded down. Ties
    go to the smaller id. Rows with the query's own id and vectors of other dimensions are no
    candidates; with fewer than k candidates, all are returned. Of several query rows with one
    id the smallest usable vector counts, while repeated candidates each take a rank. Vectors
    that are null or hold a null or a non-finite number take no part.
    """
    one_each = usable(queries, key, vector).groupBy("id").agg(F.min("v").alias("v"))
    asked = pack(one_each, 512).select("size", F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"))
    pairs = pack(usable(vectors, key, vector)).crossJoin(asked.withColumnRenamed("size", "query_size")).where("size = query_size and size > 0")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, columns, query_ids, query_columns = (batch[name][row].as_py() for name in ("size", "ids", "columns", "query_ids", "query_columns"))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                columns, asked = unpack(columns, size, len(ids)), unpack(query_columns, size, len(query_ids))
                with np.errstate(over="ignore"):
                    left, asked_left = remaining(columns), remaining(asked)
                    inexact = asked_left[0] * left[0].max() >= EXACT
                found = []
                for q, query_id in enumerate(query_ids):
                    if inexact[q]:
                        others = np.flatnonzero(ids != query_id)
                        rows, scores = best_in_integers(asked[:, q], columns[:, others], ids[others], k)
                        found.append(np.stack([np.full(len(rows), query_id), ids[others[rows]], scores]))
                        continue
                    reached = floors.get(int(query_id), np.zeros(0))
                    others = np.flatnonzero(ids != query_id)
                    own = len(others) < len(ids)
                    rows, scores = best_of_block(asked[:, q], asked_left[:, q], columns[:, others] if own else columns, left[:, others] if own else left, k, reached[-1] if len(reached) == k else -np.inf)
                    rows = others[rows] if own else rows
                    best = np.lexsort((ids[rows], -scores))[:k]
                    floors[int(query_id)] = np.sort(np.concatenate([reached, scores[best]]))[::-1][:k]
                    found.append(np.stack([np.full(len(best), query_id), ids[rows[best]], scores[best].astype(np.int64)]))
                query_id, vec_id, score = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_pydict({"query_id": query_id, "vec_id": vec_id, "score": score})

    scored = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
