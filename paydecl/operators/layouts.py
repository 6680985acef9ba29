"""Record and table layouts of the declaration.

``complete_record`` guarantees the declaration record's fields; ``table_layout``
maps a declaration to the stored table; ``table_constraints`` counts what would
break the stored table's constraints before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.functions.money import WORK

# Fields of the complete declaration record with their defaults, in record order.
RECORD_DEFAULTS: list[tuple[str, object]] = [
    ("cuit", ""), ("apyno", ""), ("conyugue", 0), ("hijos", 0), ("codigosituacion", 1),
    ("codigocondicion", 1), ("TipoDeActividad", 0), ("codigozona", 0), ("aporteadicional", 0.0),
    ("codigocontratacion", 0), ("codigo_os", "000000"), ("adherentes", 0), ("regimen", "1"),
    ("provincialocalidad", ""), ("IMPORTE_BRUTO", 0.0), ("IMPORTE_IMPON", 0.0),
    ("AsignacionesFliaresPagadas", 0.0), ("IMPORTE_VOLUN", 0.0), ("IMPORTE_ADICI", 0.0),
    ("ImporteSICOSSDec56119", 0.0), ("ImporteImponiblePatronal", 0.0), ("ImporteImponible_4", 0.0),
    ("AporteAdicionalObraSocial", 0.0), ("codigorevista1", 1), ("fecharevista1", 1), ("codigorevista2", 0),
    ("fecharevista2", 0), ("codigorevista3", 0), ("fecharevista3", 0), ("dias_trabajados", 30),
    ("ImporteSueldoMasAdicionales", 0.0), ("ImporteSAC", 0.0), ("ImporteHorasExtras", 0.0),
    ("ImporteZonaDesfavorable", 0.0), ("ImporteVacaciones", 0.0), ("ImporteAdicionales", 0.0),
    ("ImportePremios", 0.0), ("ImporteImponible_6", 0.0), ("TipoDeOperacion", 1), ("CantidadHorasExtras", 0.0),
    ("ImporteNoRemun", 0.0), ("ImporteMaternidad", 0.0), ("ImporteRectificacionRemun", 0.0),
    ("importeimponible_9", 0.0), ("ContribTareaDif", 0.0), ("SeguroVidaObligatorio", 0),
    ("ImporteSICOSS27430", 0.0), ("IncrementoSolidario", 0.0), ("trabajadorconvencionado", "S"),
]


def _typed(value: object) -> tuple[T.DataType, Column]:
    if isinstance(value, str):
        return T.StringType(), F.lit(value)
    if isinstance(value, float):
        return WORK, F.lit(value).cast(WORK)
    return T.IntegerType(), F.lit(value)


def complete_record(df: DataFrame) -> DataFrame:
    """Adds absent record fields with their defaults, fills nulls by type and fixes the types.

    Numbers that cannot be read become 0; text keeps its value, and a null text
    field takes its default.
    """
    present = set(df.columns)
    out = {}
    for name, default in RECORD_DEFAULTS:
        dtype, lit = _typed(default)
        if name not in present:
            out[name] = lit
        elif isinstance(dtype, T.StringType):
            out[name] = F.coalesce(F.col(name).cast("string"), lit)
        elif isinstance(dtype, T.DecimalType):
            out[name] = F.coalesce(F.col(name).try_cast(dtype), lit)
        else:
            out[name] = F.coalesce(F.col(name).try_cast("decimal(38,6)").try_cast("int"), lit)
    return df.withColumns(out)


RECORD_FIELDS = [name for name, _ in RECORD_DEFAULTS]


def valid_key_filter(df: DataFrame, include_inactive: bool = False) -> DataFrame:
    """Keeps rows with a positive employee number unless inactive rows are asked for."""
    if include_inactive:
        return df
    return df.where(F.col("nro_legaj").isNotNull() & (F.col("nro_legaj") > 0))


# Stored table: (column, source field, type, default when the field is absent).
# Text columns carry their length.
STORED_LAYOUT: list[tuple[str, str | None, str, object]] = [
    ("periodo_fiscal", None, "string(6)", ""),
    ("cuil", "cuit", "string(11)", None),
    ("apnom", "apyno", "string(40)", ""),
    ("conyuge", "conyugue", "boolean", False),
    ("cant_hijos", "hijos", "int", 0),
    ("cod_situacion", "codigosituacion", "int", 1),
    ("cod_cond", "codigocondicion", "int", 1),
    ("cod_act", "TipoDeActividad", "int", 0),
    ("cod_zona", "codigozona", "int", 0),
    ("porc_aporte", "aporteadicional", "decimal(5,2)", 0),
    ("cod_mod_cont", "codigocontratacion", "int", 0),
    ("cod_os", "codigo_os", "string(6)", "000000"),
    ("cant_adh", "adherentes", "int", 0),
    ("rem_total", "IMPORTE_BRUTO", "decimal(12,2)", 0),
    ("rem_impo1", "IMPORTE_IMPON", "decimal(12,2)", 0),
    ("asig_fam_pag", "AsignacionesFliaresPagadas", "decimal(9,2)", 0),
    ("aporte_vol", "IMPORTE_VOLUN", "decimal(9,2)", 0),
    ("imp_adic_os", "IMPORTE_ADICI", "decimal(9,2)", 0),
    ("prov", "provincialocalidad", "string(50)", ""),
    ("rem_impo2", "ImporteImponible_4", "decimal(12,2)", 0),
    ("rem_impo3", "ImporteImponible_5", "decimal(12,2)", 0),
    ("rem_impo4", "ImporteImponible_6", "decimal(12,2)", 0),
    ("cod_siniestrado", "codigosiniestrado", "int", 0),
    ("marca_reduccion", "marcareduccion", "int", 0),
    ("recomp_lrt", "recompensalrt", "decimal(9,2)", 0),
    ("tipo_empresa", "tipoempresa", "int", 0),
    ("aporte_adic_os", "AporteAdicionalObraSocial", "decimal(9,2)", 0),
    ("regimen", "regimen", "int", 1),
    ("sit_rev1", "codigorevista1", "int", 1),
    ("dia_ini_sit_rev1", "fecharevista1", "int", 1),
    ("sit_rev2", "codigorevista2", "int", 0),
    ("dia_ini_sit_rev2", "fecharevista2", "int", 0),
    ("sit_rev3", "codigorevista3", "int", 0),
    ("dia_ini_sit_rev3", "fecharevista3", "int", 0),
    ("sueldo_adicc", "ImporteSueldoMasAdicionales", "decimal(12,2)", 0),
    ("sac", "ImporteSAC", "decimal(12,2)", 0),
    ("horas_extras", "ImporteHorasExtras", "decimal(12,2)", 0),
    ("zona_desfav", "ImporteZonaDesfavorable", "decimal(12,2)", 0),
    ("vacaciones", "ImporteVacaciones", "decimal(12,2)", 0),
    ("cant_dias_trab", "dias_trabajados", "int", 30),
    ("rem_impo5", "ImporteImponibleBecario", "decimal(12,2)", 0),
    ("convencionado", "trabajadorconvencionado", "flag", 1),
    ("rem_impo6", "ImporteImponible_9", "decimal(12,2)", 0),
    ("tipo_oper", "TipoDeOperacion", "int", 1),
    ("adicionales", "ImporteAdicionales", "decimal(12,2)", 0),
    ("premios", "ImportePremios", "decimal(12,2)", 0),
    ("rem_dec_788", "Remuner78805", "decimal(12,2)", 0),
    ("rem_imp7", "ImporteTipo91", "decimal(12,2)", 0),
    ("nro_horas_ext", "CantidadHorasExtras", "int", 0),
    ("cpto_no_remun", "ImporteNoRemun", "decimal(12,2)", 0),
    ("maternidad", "ImporteMaternidad", "decimal(12,2)", 0),
    ("rectificacion_remun", "ImporteRectificacionRemun", "decimal(9,2)", 0),
    ("rem_imp9", "ImporteNoRemun96", "decimal(12,2)", 0),
    ("contrib_dif", "ContribTareaDif", "decimal(9,2)", 0),
    ("hstrab", None, "int", 0),
    ("seguro", "SeguroVidaObligatorio", "int", 0),
    ("ley", "ImporteSICOSS27430", "decimal(12,2)", 0),
    ("incsalarial", "IncrementoSolidario", "decimal(12,2)", 0),
    ("remimp11", "ImporteImponible_11", "decimal(12,2)", 0),
]

STORED_COLUMNS = [c for c, _, _, _ in STORED_LAYOUT]

# Another mapping in use for the stored bases: those of the submitted record instead of the
# fields that the columns are named for.
RECORD_BASES = {
    "rem_impo2": "ImporteImponiblePatronal", "rem_impo3": "ImporteImponiblePatronal", "rem_impo4": "ImporteImponible_4",
    "rem_impo5": "ImporteImponible_4", "rem_impo6": "ImporteImponible_6", "rem_imp7": "ImporteImponible_6",
    "rem_imp9": "importeimponible_9",
}

# Text read as true in flag columns (after trimming and upper-casing).
TRUE_WORDS = ["TRUE", "1", "S", "SÍ", "SI", "YES", "Y"]


def truthy(c: Column) -> Column:
    """A flag read from text or numbers: non-zero, or one of the true words."""
    text = F.upper(F.trim(c.cast("string")))
    number = text.try_cast("decimal(38,6)")
    return F.coalesce((number.isNotNull() & (number != 0)) | text.isin(TRUE_WORDS), F.lit(False))


def _exact_column(df: DataFrame, name: str) -> str | None:
    """The frame's column spelled exactly ``name`` (the layout matches names by exact case)."""
    for c in df.columns:
        if c == name:
            return c
    return None


def table_layout(df: DataFrame, periodo_fiscal: str, as_written: bool = False, record_bases: bool = False) -> DataFrame:
    """Maps declaration fields to the stored columns.

    With ``record_bases`` the stored bases are those of :data:`RECORD_BASES`, as in tables
    loaded from submitted files. Text is cut to its column length; a blank tax id becomes null;
    a null or unreadable number becomes 0; a field the frame does not have takes the column's default. Values too wide for
    their decimal column become null here and are counted by
    :func:`table_constraints`, which the publisher checks before writing.
    """
    cols = [F.lit(periodo_fiscal).alias("periodo_fiscal")]
    for column, field, kind, default in STORED_LAYOUT[1:]:
        field = RECORD_BASES.get(column, field) if record_bases else field
        src = _exact_column(df, field) if field else None
        if src is None:
            if kind.startswith("string"):
                cols.append(F.lit(default).cast("string").alias(column))
            elif kind in ("flag", "int"):
                cols.append(F.lit(int(default)).alias(column))
            elif kind == "boolean":
                cols.append(F.lit(bool(default)).alias(column))
            else:
                cols.append(F.lit(default).cast(kind).alias(column))
            continue
        c = F.col(f"`{src}`")
        if kind.startswith("string"):
            length = int(kind[7:-1])
            text = F.nullif(F.rtrim(c.cast("string")), F.lit("")) if default is None else F.coalesce(c.cast("string"), F.lit(default))
            cols.append(F.substring(text, 1, length).alias(column))
        elif kind == "boolean":
            cols.append(truthy(c).alias(column))
        elif kind == "flag":
            value = F.coalesce(c.try_cast("decimal(38,6)").try_cast("int"), F.lit(0)) if as_written \
                else truthy(c).cast("int")
            cols.append(value.alias(column))
        elif kind == "int":
            cols.append(F.coalesce(c.try_cast("decimal(38,6)").try_cast("int"), F.lit(0)).alias(column))
        else:
            wide = F.coalesce(c.try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
            cols.append(F.round(wide, 2).try_cast(kind).alias(column))
    keep = [F.col("nro_legaj")] if "nro_legaj" in df.columns else []
    return df.select(*keep, *cols)


def table_constraints(df: DataFrame) -> DataFrame:
    """Counts of constraint breaches of declaration rows before storing.

    ``df`` has ``cuit``, ``apyno`` and the flat short fields ``sac`` and ``gross``.
    """
    return df.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("cuit").isNull()).alias("cuit_nulo"),
        F.count_if(F.char_length("cuit") > 11).alias("cuit_largo"),
        F.count_if(F.char_length("apyno") > 40).alias("nombre_largo"),
        F.count_if((F.col("sac") < 0) | (F.col("gross") < 0)).alias("negativos"),
    )


def overflowing_columns() -> Column:
    """Names of the stored decimal columns a row could not hold (null after the layout's cast)."""
    money_cols = [c for c, _, kind, _ in STORED_LAYOUT if kind.startswith("decimal")]
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in money_cols]))


def stored_overflows(stored: DataFrame) -> DataFrame:
    """Counts of stored rows: all, with a null period, with a decimal too wide for its column,
    and with negative amounts."""
    return stored.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("periodo_fiscal").isNull()).alias("periodo_nulo"),
        F.count_if(F.size(overflowing_columns()) > 0).alias("desbordes"),
        F.count_if((F.col("rem_total") < 0) | (F.col("sac") < 0) | (F.col("asig_fam_pag") < 0)
                   | (F.col("aporte_vol") < 0)).alias("negativos"),
    )
