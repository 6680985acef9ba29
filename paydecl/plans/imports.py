"""Loading submitted fixed-width declaration files into the stored layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.functions.fixed_width import RECORD_WIDTH, read_field
from paydecl.functions.periods import Period
from paydecl.operators.layouts import truthy
from paydecl.sources.versions import PeriodTable

# Stored columns in order: (column, number of the record field, type). Wider types read the
# fields that a file pads more generously than the table stores.
SUBMITTED_LAYOUT: list[tuple[str, int, str]] = [
    ("cuil", 1, "string"), ("apnom", 2, "string"), ("conyuge", 3, "int"), ("cant_hijos", 4, "int"),
    ("cod_situacion", 5, "int"), ("cod_cond", 6, "int"), ("cod_act", 7, "int"), ("cod_zona", 8, "int"),
    ("porc_aporte", 9, "decimal(5,2)"), ("cod_mod_cont", 10, "int"), ("cod_os", 11, "string"), ("cant_adh", 12, "int"),
    ("rem_total", 13, "decimal(12,2)"), ("rem_impo1", 14, "decimal(12,2)"), ("asig_fam_pag", 15, "decimal(9,2)"),
    ("aporte_vol", 16, "decimal(9,2)"), ("imp_adic_os", 17, "decimal(9,2)"), ("rem_impo2", 21, "decimal(12,2)"),
    ("rem_impo3", 22, "decimal(12,2)"), ("rem_impo4", 23, "decimal(12,2)"), ("rem_impo5", 42, "decimal(12,2)"),
    ("rem_impo6", 44, "decimal(12,2)"), ("rem_imp7", 49, "decimal(12,2)"), ("rem_imp9", 54, "decimal(12,2)"),
    ("prov", 20, "string"), ("cod_siniestrado", 24, "int"), ("marca_reduccion", 25, "int"), ("recomp_lrt", 26, "decimal(9,2)"),
    ("tipo_empresa", 27, "int"), ("aporte_adic_os", 28, "decimal(9,2)"), ("regimen", 29, "int"), ("sit_rev1", 30, "int"),
    ("dia_ini_sit_rev1", 31, "int"), ("sit_rev2", 32, "int"), ("dia_ini_sit_rev2", 33, "int"), ("sit_rev3", 34, "int"),
    ("dia_ini_sit_rev3", 35, "int"), ("sueldo_adicc", 36, "decimal(12,2)"), ("sac", 37, "decimal(12,2)"),
    ("horas_extras", 38, "decimal(12,2)"), ("zona_desfav", 39, "decimal(12,2)"), ("vacaciones", 40, "decimal(12,2)"),
    ("cant_dias_trab", 41, "int"), ("convencionado", 43, "string"), ("tipo_oper", 45, "int"),
    ("adicionales", 46, "decimal(12,2)"), ("premios", 47, "decimal(12,2)"), ("rem_dec_788", 48, "decimal(12,2)"),
    ("nro_horas_ext", 50, "int"), ("cpto_no_remun", 51, "decimal(12,2)"), ("maternidad", 52, "decimal(12,2)"),
    ("rectificacion_remun", 53, "decimal(9,2)"), ("contrib_dif", 55, "decimal(9,2)"), ("hstrab", 56, "int"),
    ("seguro", 57, "int"), ("ley", 58, "decimal(12,2)"), ("incsalarial", 59, "decimal(12,2)"), ("remimp11", 60, "decimal(12,2)"),
]


def read_submitted(spark: SparkSession, path: str, period: Period) -> tuple[DataFrame, DataFrame]:
    """The records of a submitted Latin-1 file, and the lines that are none.

    Records come in the stored layout; text that was blank is empty, but for the tax id, which
    is null. A refused line keeps its text and its reasons: ``largo`` for another length than
    the record's, else the columns whose number can't be read. Repeated lines each count.
    """
    line = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    lines = spark.read.text(path).select(line.alias("linea"))
    values = [read_field(F.col("linea"), number, kind).alias(name) for name, number, kind in SUBMITTED_LAYOUT]
    unread = [F.when(F.col(name).isNull(), F.lit(name)) for name, _, kind in SUBMITTED_LAYOUT if kind != "string"]
    reasons = F.when(F.length("linea") != RECORD_WIDTH, F.array(F.lit("largo"))).otherwise(F.array_compact(F.array(*unread)))
    read = lines.select("linea", *values).withColumn("motivos", reasons)
    good = F.size("motivos") == 0
    stored = read.where(good).withColumns({
        "conyuge": F.col("conyuge") != 0, "convencionado": truthy(F.col("convencionado")).cast("int"),
        **{name: F.coalesce(name, F.lit("")) for name in ("apnom", "cod_os", "prov")}})
    stamp = F.lit(period.code).alias("periodo_fiscal")
    return stored.select(stamp, *(name for name, _, _ in SUBMITTED_LAYOUT)), read.where(~good).select(stamp, "linea", "motivos")


def submitted_file_import(spark: SparkSession, path: str, period: Period, table_dir: str) -> DataFrame:
    """Loads a submitted file in place of what the table has for its period; returns that period.

    Refused lines are stored in ``<table_dir>-rechazados``, by period as well.
    """
    records, refused = read_submitted(spark, path, period)
    PeriodTable(spark, f"{table_dir}-rechazados", "periodo_fiscal").write(refused, [period.code])
    table = PeriodTable(spark, table_dir, "periodo_fiscal")
    table.write(records, [period.code])
    return table.read([period.code])
