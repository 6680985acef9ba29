"""Exports and publication of a period's declarations.

Every export writes with Spark's own writers (one part file per task) and
returns the written data read back, so a caller sees exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.functions.fixed_width import record_columns
from paydecl.functions.identity import display_name, tax_id
from paydecl.functions.periods import Period
from paydecl.operators import bases as B
from paydecl.operators.extract import declaration_codes, dependant_counts
from paydecl.operators.layouts import (
    STORED_COLUMNS, complete_record, overflowing_columns, stored_overflows, table_layout, valid_key_filter,
)
from paydecl.operators.reports import control_totals
from paydecl.plans import declarations as D
from paydecl.sources import sinks
from paydecl.sources.tables import Sources
from paydecl.sources.versions import PeriodTable


# ---------------------------------------------------------------- fixed width

def declaration_records(valid: DataFrame) -> DataFrame:
    """Fixed-width records of reportable declarations: ``nro_legaj, registro, desbordes``.

    A tag-profile declaration first gets its status slots, spouse flag and
    complete record; a complete record passes through unchanged.
    """
    df = valid
    if "codigorevista1" not in df.columns:
        df = B.status_slots(df)
        df = B.spouse_flag(df)
    df = complete_record(df)
    record, overflow = record_columns(df.columns)
    return df.select("nro_legaj", record.alias("registro"), overflow.alias("desbordes"))


def fixed_width_export(src: Sources, period: Period, out_dir: str, opts: B.RunOptions | None = None,
                       profile: str = "by_tag", refused_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Writes the period's reportable declarations as fixed-width Latin-1 records.

    Rows whose values overflow a field are refused: kept out of the file and
    written with their overflowing fields to ``refused_dir`` (default
    ``<out_dir>-rechazados``; neither folder may exist yet). The records are
    computed once and released after both writes. Returns the file and the
    refused rows, both read back.
    """
    refused_dir = refused_dir or out_dir.rstrip("/") + "-rechazados"
    decl = (D.declaration_by_code(src, period, opts) if profile == "by_code"
            else D.declaration_by_tag(src, period, opts))
    records = declaration_records(decl.valid).persist()
    try:
        records.where(F.size("desbordes") > 0).write.mode("errorifexists").parquet(refused_dir)
        sinks.write_fixed_width(records.where(F.size("desbordes") == 0), out_dir, check=False)
    finally:
        records.unpersist()
    return sinks.read_fixed_width(src.spark, out_dir), src.spark.read.parquet(refused_dir)


# ---------------------------------------------------------------- JSON records

JSON_RECORD_SCHEMA = T.StructType([
    T.StructField("nro_legaj", T.LongType()), T.StructField("cuil", T.StringType()),
    T.StructField("apnom", T.StringType()), T.StructField("bruto", T.DecimalType(28, 3)),
    T.StructField("imponible", T.DecimalType(28, 2)), T.StructField("sac", T.DecimalType(28, 2)),
    T.StructField("cod_situacion", T.IntegerType()), T.StructField("cod_actividad", T.IntegerType()),
])


def flat_json_records(src: Sources, period: Period, opts: B.RunOptions | None = None) -> DataFrame:
    """One record per reportable employee of the flat declaration, with identity and codes."""
    flat = D.declaration_flat(src, period, opts)
    ident = src.dh01.select("nro_legaj", tax_id(F.col("nro_cuil1"), F.col("nro_cuil"), F.col("nro_cuil2")).alias("cuil"),
                            display_name(F.col("desc_appat"), F.col("desc_nombr")).alias("apnom"))
    codes = declaration_codes(src.dha8).select("nro_legaj", "codigosituacion", "codigoactividad")
    j = flat.join(ident, "nro_legaj", "left").join(codes, "nro_legaj", "left")
    return j.select("nro_legaj", F.coalesce("cuil", F.lit("")).alias("cuil"), F.coalesce("apnom", F.lit("")).alias("apnom"),
                    F.col("gross").alias("bruto"), F.col("b1").alias("imponible"), "sac",
                    F.coalesce("codigosituacion", F.lit(0)).alias("cod_situacion"),
                    F.coalesce("codigoactividad", F.lit(0)).alias("cod_actividad"))


# Detail fields of a wide declaration record, present when the declaration has them.
DETAIL_FIELDS = ["ImporteNoRemun", "ImporteImponiblePatronal", "Remuner78805", "AsignacionesFliaresPagadas",
                 "ImporteImponible_4", "ImporteImponible_5", "ImporteImponible_6", "ImporteImponible_8",
                 "importeimponible_9"]


def declaration_json_records(valid: DataFrame, include_details: bool = True) -> DataFrame:
    """JSON-shaped records of a wide declaration: eight base fields, nulls as 0 or empty, and
    optionally a nested ``detalles`` with the detail fields it has (nulls kept)."""
    cols = set(valid.columns)
    base = [
        F.col("nro_legaj"),
        F.coalesce(F.col("cuil") if "cuil" in cols else F.col("cuit"), F.lit("")).alias("cuil"),
        F.coalesce(F.col("apnom") if "apnom" in cols else F.col("apyno"), F.lit("")).alias("apnom"),
        F.coalesce("IMPORTE_BRUTO", F.lit(0)).alias("bruto"),
        F.coalesce("IMPORTE_IMPON", F.lit(0)).alias("imponible"),
        F.coalesce("ImporteSAC", F.lit(0)).alias("sac"),
        F.coalesce("codigosituacion", F.lit(0)).alias("cod_situacion"),
        F.coalesce("TipoDeActividad", F.lit(0)).alias("cod_actividad"),
    ]
    if include_details:
        present = [f for f in DETAIL_FIELDS if f in cols]
        if present:
            base.append(F.struct(*[F.col(f) for f in present]).alias("detalles"))
    return valid.select(*base)


def json_records_export(src: Sources, period: Period, out_dir: str, opts: B.RunOptions | None = None) -> DataFrame:
    """Writes the flat declaration's records as JSON lines keeping null fields; returns them read back."""
    sinks.write_json(flat_json_records(src, period, opts), out_dir)
    return sinks.read_json(src.spark, out_dir, JSON_RECORD_SCHEMA)


# ---------------------------------------------------------------- CSV

CSV_EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("nro_legaj", T.LongType()), T.StructField("cuit", T.StringType()),
    T.StructField("apyno", T.StringType()), T.StructField("estado", T.StringType()),
    T.StructField("conyugue", T.IntegerType()), T.StructField("hijos", T.IntegerType()),
])


def employee_csv_rows(src: Sources) -> DataFrame:
    counts = dependant_counts(src.dh01, src.dh02)
    return (src.dh01.join(counts, "nro_legaj", "left")
            .select("nro_legaj", tax_id(F.col("nro_cuil1"), F.col("nro_cuil"), F.col("nro_cuil2")).alias("cuit"),
                    display_name(F.col("desc_appat"), F.col("desc_nombr")).alias("apyno"),
                    F.col("tipo_estad").alias("estado"),
                    F.coalesce("conyugue", F.lit(0)).cast("int").alias("conyugue"),
                    F.coalesce("hijos", F.lit(0)).cast("int").alias("hijos")))


def csv_employee_export(src: Sources, out_dir: str) -> DataFrame:
    """Writes the employee master as UTF-8 CSV with a header; returns it read back through the header."""
    sinks.write_csv(employee_csv_rows(src), out_dir)
    return sinks.read_csv(src.spark, out_dir, CSV_EMPLOYEE_SCHEMA)


# ---------------------------------------------------------------- stored table

def stored_rows(valid: DataFrame, period: Period, load_id: int, include_inactive: bool = False,
                as_written: bool = False, record_bases: bool = False) -> DataFrame:
    """Reportable declarations in the stored layout, stamped with the load id."""
    df = valid_key_filter(valid, include_inactive)
    if "codigorevista1" not in df.columns:
        df = B.status_slots(df)
    df = complete_record(df)
    return table_layout(df, period.code, as_written, record_bases).withColumn("id", F.lit(load_id).cast("bigint"))


def check_stored(stored: DataFrame) -> dict:
    """Constraint counts of rows about to be stored; empty input or a null period is fatal."""
    row = stored_overflows(stored).first().asDict()
    if row["filas"] == 0:
        raise ValueError("nothing to store")
    if row["periodo_nulo"]:
        raise ValueError(f"rows without a period: {row}")
    return row


def flat_outputs(src: Sources, period: Period, out_dir: str, opts: B.RunOptions | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Runs the flat declaration once and writes its three outputs.

    ``<out_dir>/legajos`` has every employee, with the reported and the rejected ones in
    folders of their own, and ``<out_dir>/totales`` the control totals. Returns the reported
    rows, the rejected rows and the totals, as read back.
    """
    rows = D.declaration_flat_rows(src, period, opts).rows.select(*D.flat_columns(), "reportable")
    rows.write.partitionBy("reportable").parquet(f"{out_dir}/legajos")
    written = src.spark.read.schema(rows.schema).parquet(f"{out_dir}/legajos")
    valid, rejected = (written.where(F.col("reportable") == kept).drop("reportable") for kept in (True, False))
    control_totals(valid).write.parquet(f"{out_dir}/totales")
    return valid, rejected, src.spark.read.parquet(f"{out_dir}/totales")


def publish_period(src: Sources, period: Period, table_dir: str, load_id: int,
                   opts: B.RunOptions | None = None, mode: str = "replace", profile: str = "by_tag",
                   include_inactive: bool = False, refused_dir: str | None = None,
                   record_bases: bool = False) -> DataFrame:
    """Computes and stores a period's declaration; see :func:`publish_period_counted`."""
    return publish_period_counted(src, period, table_dir, load_id, opts, mode, profile, include_inactive,
                                  refused_dir, record_bases)[0]


def publish_period_counted(src: Sources, period: Period, table_dir: str, load_id: int,
                           opts: B.RunOptions | None = None, mode: str = "replace", profile: str = "by_tag",
                           include_inactive: bool = False,
                           refused_dir: str | None = None, record_bases: bool = False) -> tuple[DataFrame, dict]:
    """Computes and stores a period's declaration, replacing that period by default.

    The stored rows (one per reportable employee, so far smaller than the pay
    lines) are computed once and kept while they are checked and written. Rows
    with an amount too wide for its column are refused: they are left out of the
    table and stored by period in ``refused_dir`` (``<table_dir>-rechazados`` by default,
    read with :class:`~paydecl.sources.versions.PeriodTable`) with the overflowing columns.
    ``mode`` is one of :func:`~paydecl.sources.sinks.write_table`; ``switch`` replaces the period
    without a gap. ``record_bases`` stores the bases as submitted files have them.
    The written period is returned as read back from the table, with the counts
    of the rows computed for it (``filas``, ``desbordes``, ...), taken from the
    kept rows, so checking a load needs no second run of the month.
    """
    opts = opts or B.RunOptions()
    decl = {"by_tag": D.declaration_by_tag, "by_code": D.declaration_by_code}[profile](src, period, opts)
    rows = stored_rows(decl.valid, period, load_id, include_inactive, opts.as_written, record_bases)
    rows = rows.withColumn("_desbordes", overflowing_columns()).persist()
    try:
        counts = check_stored(rows)
        refused = PeriodTable(src.spark, refused_dir or f"{table_dir}-rechazados", "periodo_fiscal")
        if counts["desbordes"] or refused.exists():
            refused.write(rows.where(F.size("_desbordes") > 0).select("nro_legaj", "periodo_fiscal", "_desbordes"),
                          [period.code], append=mode == "append")
        sinks.write_table(rows.where(F.size("_desbordes") == 0).drop("_desbordes"), table_dir, mode)
    finally:
        rows.unpersist()
    return read_stored_period(src.spark, table_dir, period), counts


def read_stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """A stored declaration table, however it was written."""
    table = PeriodTable(spark, table_dir, "periodo_fiscal")
    return table.read() if table.exists() else spark.read.parquet(table_dir)


def read_stored_period(spark: SparkSession, table_dir: str, period: Period) -> DataFrame:
    """A stored period; the partition filter prunes the other periods' files."""
    return read_stored(spark, table_dir).where(F.col("periodo_fiscal") == period.code)


def stored_period_stats(stored: DataFrame) -> DataFrame:
    """Rows, distinct tax ids, gross sum, mean, min and max, base 1 and SAC totals and type-2 count."""
    return stored.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("cuil").alias("cuils"),
        F.coalesce(F.sum("rem_total"), F.lit(0)).alias("rem_total"),
        F.avg(F.col("rem_total").cast("double")).alias("rem_total_medio"),
        F.min("rem_total").alias("rem_total_min"), F.max("rem_total").alias("rem_total_max"),
        F.coalesce(F.sum("rem_impo1"), F.lit(0)).alias("rem_impo1"),
        F.coalesce(F.sum("sac"), F.lit(0)).alias("sac"),
        F.count_if(F.col("tipo_oper") == 2).alias("tipo_oper_2"),
    )


def stored_period_inventory(stored: DataFrame) -> DataFrame:
    """Rows and tax id range per stored period, newest first."""
    return (stored.groupBy("periodo_fiscal")
            .agg(F.count(F.lit(1)).alias("filas"), F.min("cuil").alias("cuil_min"), F.max("cuil").alias("cuil_max"))
            .orderBy(F.desc("periodo_fiscal")))


def verify_load(stored_period: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Checks of a stored period read back: row count, unique tax ids, positive total gross and
    value ranges. One row of figures and boolean checks. Employees without a tax id repeat none."""
    s = stored_period.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("cuil").alias("cuils_distintos"),
        F.count_if(F.col("cuil").isNull()).alias("cuils_nulos"),
        F.coalesce(F.sum("rem_total"), F.lit(0)).alias("rem_total"),
        F.count_if((F.col("rem_total") < 0) | (F.col("rem_total") > 2000000)).alias("rem_total_fuera_rango"),
        F.count_if(~F.col("tipo_oper").isin(1, 2)).alias("tipo_oper_invalido"),
        F.count_if(F.col("sac") < 0).alias("sac_negativo"),
    )
    checks = [
        (F.col("filas") > 0).alias("hay_filas"),
        (F.col("cuils_distintos") + F.col("cuils_nulos") == F.col("filas")).alias("cuils_unicos"),
        (F.col("rem_total") > 0).alias("total_positivo"),
        (F.col("tipo_oper_invalido") == 0).alias("tipos_validos"),
    ]
    if expected_rows is not None:
        checks.append((F.col("filas") == expected_rows).alias("filas_esperadas"))
    return s.select("*", *checks)


__all__ = ["STORED_COLUMNS"]


# ---------------------------------------------------------------- run response

# Response formats: every record with details, the first records without details, or totals only.
RESPONSE_FORMATS = {"completo": (None, True), "resumen": (100, False), "solo_totales": (0, False)}


def run_response(decl: D.Declaration, formato: str = "completo", slow: bool = False) -> DataFrame:
    """The run as JSON lines: one ``resumen`` line (counts, totals, mean gross, status and alerts),
    then one ``legajo`` line per record the format includes.

    The records stay distributed, one line each; no line holds the whole run.
    """
    limit, details = RESPONSE_FORMATS[formato]
    valid = decl.valid
    ok = F.col("reportable")
    agg = decl.rows.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("validos"),
        *[F.coalesce(F.sum(F.when(ok, F.col(c))), F.lit(0)).alias(n) for n, c in (
            ("bruto", "IMPORTE_BRUTO"), ("imponible_1", "IMPORTE_IMPON"), ("imponible_2", "ImporteImponiblePatronal"),
            ("imponible_4", "ImporteImponible_4"), ("imponible_5", "ImporteImponible_5"), ("sac", "ImporteSAC"))])
    rechazados = F.col("total") - F.col("validos")
    alerts = F.array_compact(F.array(
        F.when(rechazados > 0, F.lit("legajos_rechazados")),
        F.lit("procesamiento_lento") if slow else F.lit(None).cast("string")))
    summary = agg.select(
        F.lit("resumen").alias("tipo"),
        F.to_json(F.struct("total", "validos", rechazados.alias("rechazados"),
                           "bruto", "imponible_1", "imponible_2", "imponible_4", "imponible_5", "sac",
                           (F.col("bruto").cast("double") / F.greatest(F.col("validos"), F.lit(1))).alias("promedio_bruto"),
                           F.when(rechazados == 0, "exitoso").otherwise("con_observaciones").alias("estado"),
                           alerts.alias("alertas"))).alias("json"))
    if limit == 0:
        return summary
    records = declaration_json_records(valid, include_details=details)
    if limit is not None:
        records = records.orderBy("nro_legaj").limit(limit)
    lines = records.select(F.lit("legajo").alias("tipo"),
                           F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("json"))
    return summary.unionByName(lines)
