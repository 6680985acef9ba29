"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The name for a new folder in the session's `spark.checkpoint.dir`.

    A local session without one gets a temporary folder; on a cluster that raises ValueError,
    as executors would not see each other's files.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4()}"


def remove_at_end(spark: SparkSession, folder: str) -> None:
    """Remove a folder that exists when the session's process ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)


def saved(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared folder and go on from the files.

    Later steps survive the loss of an executor, never recompute what led here, and plan by
    the real size. The files go when the session's process ends.
    """
    spark = df.sparkSession
    folder = shared_folder(spark)
    df.write.parquet(folder)
    remove_at_end(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def sized(df: DataFrame, most_rows: int) -> DataFrame:
    """Mark a saved side of a join for broadcast if it has at most `most_rows` rows.

    A larger side is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches, so that only a few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ngram_slots(data: bytes, bits: int) -> np.ndarray:
    """The hashed slot of every run of four bytes, in order; shorter data give none."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < 4:
        return np.zeros(0, np.int64)
    grams = np.zeros(len(raw) - 3, np.uint32)
    for place in range(4):
        grams |= raw[place : len(grams) + place].astype(np.uint32) << np.uint32(8 * place)
    return ((grams * np.uint32(2654435761)) >> np.uint32(32 - bits)).astype(np.int64)


def merge_counts(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Add up (keys, slot, n) rows that tasks counted apart."""
    return counted.groupBy(*keys, "slot").agg(F.sum("n").alias("n"))
