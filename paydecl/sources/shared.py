"""Folders for intermediate data that every machine of a cluster can reach."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint directory, the cluster's shared folder.

    A local session without one gets a temporary directory; on a cluster that raises ValueError,
    as the executors would write to disks of their own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="paydecl-")
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[5:]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, read from files that several jobs can use; they go when the process ends."""
    spark = df.sparkSession
    folder = shared_dir(spark, name)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
