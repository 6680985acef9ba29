"""Writing declarations: stored table, fixed-width text, CSV and JSON.

Writers are plain DataFrame writes, so every task writes its own part file and a
lost executor only reruns its tasks; the committed output appears at job commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.sources.versions import PeriodTable

# Options for a one-column text file with exact bytes: Latin-1, CRLF, no quoting,
# no trimming.
FIXED_WIDTH_OPTIONS = {
    "encoding": "ISO-8859-1", "lineSep": "\r\n", "sep": "\u0001", "quote": "", "escape": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "header": "false",
}


def write_fixed_width(records: DataFrame, path: str, order_by: str | None = "nro_legaj", check: bool = True) -> None:
    """Writes the ``registro`` column as Latin-1 lines ending in CRLF, ordered by ``order_by``.

    Rows with overflowing fields (non-empty ``desbordes``) are refused: with
    ``check`` the write fails before any file is produced if one exists (callers
    that already filtered them pass ``check=False``). The folder must not exist
    yet; an earlier export is never replaced.
    """
    bad = (records.where(F.size("desbordes") > 0).limit(1).count()
           if check and "desbordes" in records.columns else 0)
    if bad:
        raise ValueError("records with overflowing fields; see their 'desbordes' column")
    out = records.orderBy(order_by) if order_by else records
    out.select("registro").write.mode("errorifexists").options(**FIXED_WIDTH_OPTIONS).csv(path)


def read_fixed_width(spark: SparkSession, path: str) -> DataFrame:
    """Reads a fixed-width file back, one string per record."""
    schema = T.StructType([T.StructField("registro", T.StringType())])
    return spark.read.schema(schema).options(**FIXED_WIDTH_OPTIONS).csv(path)


CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": ""}
CSV_EMPTY_TEXT = '""'


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row; null is an empty field, text keeps its blanks. The folder
    must not exist yet."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue=CSV_EMPTY_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads such a folder back; empty text, null and line breaks come back as they were."""
    mark = "\u0001"  # the reader takes an empty text for null, so it gets another one for the moment
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=mark, multiLine="true", enforceSchema="false").csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == mark, "").otherwise(F.col(c)) for c in texts})


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines keeping null fields. The folder must not exist yet."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_table(df: DataFrame, path: str, mode: str = "replace", partition_by: str = "periodo_fiscal") -> None:
    """Writes a partitioned Parquet table.

    ``replace`` overwrites only the partitions present in ``df`` (dynamic partition
    overwrite, committed at job end), so rerunning a period leaves one copy of it;
    ``append`` adds rows; ``fail`` refuses to write into an existing table. ``switch``
    replaces the same partitions in a table that :class:`~paydecl.sources.versions.PeriodTable`
    keeps, so that readers never meet a missing or half-written one.
    """
    if mode == "switch":
        PeriodTable(df.sparkSession, path, partition_by).write(df)
        return
    writer = df.write.partitionBy(partition_by)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "fail":
        writer.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown mode {mode!r}")
