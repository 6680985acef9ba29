"""Source tables of the HR system, read with declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Declaring the schema
means a scan never infers types, the employee key is always ``bigint``, and money
is always ``decimal(18,2)``; filters and column pruning still reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paydecl.session import session_for_wide_rows

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    # employees, with pension scheme and health-plan members
    "dh01": T.StructType([
        T.StructField("nro_legaj", T.LongType()),
        T.StructField("nro_cuil1", T.IntegerType()),
        T.StructField("nro_cuil", T.IntegerType()),
        T.StructField("nro_cuil2", T.IntegerType()),
        T.StructField("desc_appat", T.StringType()),
        T.StructField("desc_nombr", T.StringType()),
        T.StructField("tipo_estad", T.StringType()),
        T.StructField("codc_bprev", T.StringType()),
        T.StructField("fuerza_reparto", T.BooleanType()),
        T.StructField("cant_cargo", T.IntegerType()),
    ]),
    # relatives
    "dh02": T.StructType([
        T.StructField("nro_legaj", T.LongType()),
        T.StructField("codc_paren", T.StringType()),
        T.StructField("sino_cargo", T.StringType()),
    ]),
    # declaration codes; the key is spelled nro_legajo
    "dha8": T.StructType([
        T.StructField("nro_legajo", T.LongType()),
        T.StructField("provincialocalidad", T.StringType()),
        T.StructField("codigosituacion", T.IntegerType()),
        T.StructField("codigocondicion", T.IntegerType()),
        T.StructField("codigozona", T.IntegerType()),
        T.StructField("codigoactividad", T.IntegerType()),
        T.StructField("porcaporteadicss", T.DecimalType(5, 2)),
        T.StructField("trabajador_convencionado", T.StringType()),
        T.StructField("codigomodalcontrat", T.IntegerType()),
    ]),
    # income from another job, by effective month
    "dhe9": T.StructType([
        T.StructField("nro_legaj", T.LongType()),
        T.StructField("importe", MONEY),
        T.StructField("importe_sac", MONEY),
        T.StructField("vig_ano", T.IntegerType()),
        T.StructField("vig_mes", T.IntegerType()),
    ]),
    # pay runs
    "dh22": T.StructType([
        T.StructField("nro_liqui", T.LongType()),
        T.StructField("per_liano", T.IntegerType()),
        T.StructField("per_limes", T.IntegerType()),
        T.StructField("sino_genimp", T.BooleanType()),
        T.StructField("desc_liqui", T.StringType()),
    ]),
    # pay lines: the fact table
    "dh21": T.StructType([
        T.StructField("id_liquidacion", T.LongType()),
        T.StructField("nro_liqui", T.LongType()),
        T.StructField("nro_legaj", T.LongType()),
        T.StructField("nro_cargo", T.LongType()),
        T.StructField("codn_conce", T.IntegerType()),
        T.StructField("tipo_conce", T.StringType()),
        T.StructField("impp_conce", MONEY),
        T.StructField("nov1_conce", MONEY),
        T.StructField("ano_retro", T.IntegerType()),
        T.StructField("mes_retro", T.IntegerType()),
        T.StructField("codigoescalafon", T.StringType()),
    ]),
    # concepts
    "dh12": T.StructType([
        T.StructField("codn_conce", T.IntegerType()),
        T.StructField("nro_orimp", T.IntegerType()),
        T.StructField("desc_conce", T.StringType()),
    ]),
    # concept groups with the group's type (the tag)
    "dh16": T.StructType([
        T.StructField("codn_conce", T.IntegerType()),
        T.StructField("codn_grupo", T.IntegerType()),
        T.StructField("codn_tipogrupo", T.IntegerType()),
    ]),
    # positions
    "dh03": T.StructType([
        T.StructField("nro_cargo", T.LongType()),
        T.StructField("nro_legaj", T.LongType()),
        T.StructField("codc_categ", T.StringType()),
        T.StructField("fec_alta", T.DateType()),
        T.StructField("fec_baja", T.DateType()),
    ]),
    # leaves, on an employee or on a position
    "dh05": T.StructType([
        T.StructField("nro_licencia", T.LongType()),
        T.StructField("nro_legaj", T.LongType()),
        T.StructField("nro_cargo", T.LongType()),
        T.StructField("nrovarlicencia", T.IntegerType()),
        T.StructField("fec_desde", T.DateType()),
        T.StructField("fec_hasta", T.DateType()),
    ]),
    # leave variants
    "dl02": T.StructType([
        T.StructField("nrovarlicencia", T.IntegerType()),
        T.StructField("es_maternidad", T.BooleanType()),
        T.StructField("es_remunerada", T.BooleanType()),
        T.StructField("porcremuneracion", T.DecimalType(5, 2)),
        T.StructField("desc_varlic", T.StringType()),
    ]),
    # stored settings, key/value
    "rrhhini": T.StructType([
        T.StructField("nombre_seccion", T.StringType()),
        T.StructField("nombre_parametro", T.StringType()),
        T.StructField("dato_parametro", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """Lazy handles on every source table under one folder.

    A table is scanned only when a plan uses it; the same handle is reused so
    Spark can share the scan within one plan.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def for_wide_rows(self) -> Sources:
        """The same tables in a session whose tasks stay small when all pay lines are declared."""
        return Sources(session_for_wide_rows(self.dh21), self.base_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
