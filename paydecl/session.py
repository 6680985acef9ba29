"""A SparkSession configured for declaration jobs.

Callers on a cluster normally bring their own session; this helper gives the
settings the jobs are tuned for (adaptive execution, skew handling, UTC) and is
what the command line and local runs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "paydecl",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # after the shuffle by employee each narrow row grows into a wide,
        # expression-heavy declaration row (and a reconciliation fans it out into
        # one cell per field), so a small floor keeps every core busy on a small
        # month; large months are still cut by the advisory partition size
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # plans are built from many column expressions; skip capturing a Python
        # call site for each of them
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Rows of a large table for each shuffle partition. Shuffled rows are compressed, so their size
#: says little about the memory that they need; their number does.
ROWS_PER_PARTITION = 400_000


def partitions_for(rows: DataFrame) -> int:
    """How many shuffle partitions a table read from files needs; its rows are counted from the file footers."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_PARTITION + 1)


def session_for_wide_rows(rows: DataFrame) -> SparkSession:
    """A session like that of ``rows``, for jobs that turn them into wide rows.

    A declared row has a hundred columns that are mostly zero. By their compressed size, Spark
    would put millions of them into one task; here tasks stay small, however many rows there are.
    The caller's session keeps its settings.
    """
    spark = rows.sparkSession
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.shuffle.partitions", max(int(spark.conf.get("spark.sql.shuffle.partitions")), partitions_for(rows)))
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    own.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    return own
