"""Conforming caller-supplied declaration inputs.

A caller may hand the declaration its own employees, pay lines and side inputs
instead of the extracted ones, in thinner or differently typed shapes. One
projection per input checks the required columns, casts what is present (a value
that cannot be read becomes null, then the column's default) and adds absent
columns with their defaults. An absent input becomes a typed empty frame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (column, type, default) of each declaration input.
EMPLOYEE_INPUT: list[tuple[str, str, object]] = [
    ("nro_legaj", "bigint", None), ("cuit", "string", None), ("apyno", "string", None), ("estado", "string", None),
    ("conyugue", "int", 0), ("hijos", "int", 0), ("provincialocalidad", "string", None),
    ("codigosituacion", "int", None), ("codigocondicion", "int", None), ("codigozona", "int", None),
    ("codigoactividad", "int", None), ("aporteadicional", "decimal(5,2)", None),
    ("trabajadorconvencionado", "string", None), ("codigocontratacion", "int", None), ("regimen", "string", None),
    ("adherentes", "int", None), ("licencia", "int", 0), ("importeimponible_9", "decimal(18,3)", Decimal("0")),
]
LINE_INPUT: list[tuple[str, str, object]] = [
    ("id_liquidacion", "bigint", None), ("impp_conce", "decimal(18,3)", Decimal("0")), ("ano_retro", "int", None),
    ("mes_retro", "int", None), ("nro_legaj", "bigint", None), ("codn_conce", "int", None),
    ("tipo_conce", "string", None), ("nro_cargo", "bigint", None), ("nov1_conce", "decimal(18,3)", Decimal("0")),
    ("nro_orimp", "int", None), ("tipos_grupos", "array<int>", None), ("codigoescalafon", "string", None),
]
OTHER_JOB_INPUT: list[tuple[str, str, object]] = [
    ("nro_legaj", "bigint", None), ("ImporteBrutoOtraActividad", "decimal(18,3)", Decimal("0")),
    ("ImporteSACOtraActividad", "decimal(18,3)", Decimal("0")),
]
EXEMPT_INPUT: list[tuple[str, str, object]] = [("nro_legaj", "bigint", None)]
HEALTH_PLAN_INPUT: list[tuple[str, str, object]] = [("nro_legaj", "bigint", None), ("codigo_os", "string", "000000")]

# Other spellings callers use for some columns.
ALIASES = {"apnom": "apyno", "cuil": "cuit", "situacion_revista": "codigosituacion", "codigo_obra_social": "codigo_os"}


def conform(df: DataFrame, spec: list[tuple[str, str, object]], required: tuple[str, ...] = ("nro_legaj",)) -> DataFrame:
    """Checks ``required`` columns and returns exactly the columns of ``spec``, typed, with defaults.

    Column names match whatever their case.
    """
    given = {c.lower(): c for c in df.columns}
    present = {name: given[name.lower()] for name, _, _ in spec if name.lower() in given}
    for alias, name in ALIASES.items():
        if alias in given and name not in present:
            present[name] = given[alias]
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    cols = []
    for name, dtype, default in spec:
        fallback = F.lit(default).cast(dtype) if default is not None else F.lit(None).cast(dtype)
        if dtype == "array<int>":
            if name in present:
                from paydecl.operators.tags import parse_tags
                cols.append(parse_tags(df.schema[present[name]].dataType, F.col(present[name])).alias(name))
            else:
                cols.append(F.array().cast(dtype).alias(name))
            continue
        if name in present:
            src = F.col(present[name])
            if dtype in ("int", "bigint"):
                value = src.try_cast("decimal(38,6)").try_cast(dtype) if not isinstance(
                    df.schema[present[name]].dataType, (T.IntegerType, T.LongType)) else src.cast(dtype)
            else:
                value = src.try_cast(dtype)
            cols.append(F.coalesce(value, fallback).alias(name))
        else:
            cols.append(fallback.alias(name))
    return df.select(*cols)


def empty_input(spark: SparkSession, spec: list[tuple[str, str, object]]) -> DataFrame:
    """A typed empty input."""
    ddl = ", ".join(f"`{n}` {t}" for n, t, _ in spec)
    return spark.createDataFrame([], ddl)
