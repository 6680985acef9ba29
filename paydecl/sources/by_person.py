"""Stored declarations kept by person, so that comparing two such tables needs no shuffle.

The table is a catalog table: each period is a partition, and in it the rows are dealt into a
fixed number of buckets by person and period. Spark then groups and joins two tables with as
many buckets bucket by bucket, without moving a row. A catalog that outlives the session keeps
the table for later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.operators.reconcile import stored_person

BUCKETS = 64


def store_by_person(rows: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Puts stored declarations into the table in place of the periods they hold.

    The table is made if it doesn't exist; an existing one keeps its number of buckets. Choose it
    so that a bucket of one period fits a task. ``periodo`` repeats the period as the partition.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"persona": stored_person(), "periodo": F.col("periodo_fiscal").cast("string")})
    rows = rows.select(*[c for c in rows.columns if c != "periodo"], "periodo")
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                  f"PARTITIONED BY (periodo) CLUSTERED BY (persona, periodo_fiscal) SORTED BY (persona) INTO {buckets} BUCKETS")
    # dealt as the buckets are, so each task writes one file for each period
    rows.select(*spark.table(table).columns).repartition(buckets, "persona", "periodo_fiscal").write.insertInto(table, overwrite=True)


def read_by_person(spark: SparkSession, table: str, periods: list[str] | None = None) -> DataFrame:
    """The stored rows with ``persona``; other periods' files are not read."""
    rows = spark.table(table)
    return (rows if periods is None else rows.where(F.col("periodo").isin(periods))).drop("periodo")
