"""Stored run settings: the key/value settings table as one typed row.

The settings table is a small configuration table (tens of rows at any payroll
size); its one pivoted row is the only thing the jobs bring to the driver, to
turn into literal run options.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.operators.bases import RunOptions


def _value(section: str, name: str) -> Column:
    return F.max(F.when((F.col("nombre_seccion") == section) & (F.col("nombre_parametro") == name),
                        F.col("dato_parametro"))).alias(f"{section}.{name}")


def _int_list(text: Column) -> Column:
    items = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s", ""), ",")
    return F.filter(F.transform(items, lambda x: x.try_cast("int")), lambda x: x.isNotNull())


def _text_list(text: Column) -> Column:
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


# (section, name) of every setting the pivot reads.
SETTINGS = [
    ("Topes", "TopeJubilatorioPatronal"), ("Topes", "TopeJubilatorioPersonal"),
    ("Topes", "TopeOtrosAportesPersonales"), ("Porcentaje", "PorcAporteDiferencialJubilacion"),
    ("Declaracion", "ARTconTope"), ("Declaracion", "ConceptosNoRemuEnART"), ("Declaracion", "InformarBecario"),
    ("Declaracion", "CategoriaDiferencial"), ("Licencias", "VariantesVacaciones"),
    ("Licencias", "VariantesProtecIntegral"), ("Datos Universidad", "TrabajadorConvencionado"),
    ("Datos Universidad", "Cod.Régimen de Reparto"),
]


def settings_pivot(rrhhini: DataFrame) -> DataFrame:
    """One typed row of run settings with defaults and half caps."""
    raw = rrhhini.agg(*[_value(s, n) for s, n in SETTINGS])

    def v(section: str, name: str) -> Column:
        return F.col(f"`{section}.{name}`")

    def cap(name: str) -> Column:
        return F.trim(v("Topes", name)).try_cast(T.DecimalType(18, 2))

    return raw.select(
        cap("TopeJubilatorioPatronal").alias("tope_patronal"),
        cap("TopeJubilatorioPersonal").alias("tope_personal"),
        cap("TopeOtrosAportesPersonales").alias("tope_otros"),
        (cap("TopeJubilatorioPatronal") / 2).cast("decimal(18,3)").alias("tope_patronal_sac"),
        (cap("TopeJubilatorioPersonal") / 2).cast("decimal(18,3)").alias("tope_personal_sac"),
        (cap("TopeOtrosAportesPersonales") / 2).cast("decimal(18,3)").alias("tope_otros_sac"),
        F.coalesce(F.trim(v("Porcentaje", "PorcAporteDiferencialJubilacion")).try_cast(T.DecimalType(5, 2)),
                   F.lit(0).cast("decimal(5,2)")).alias("porc_diferencial"),
        F.coalesce(F.trim(v("Declaracion", "ARTconTope")).try_cast(T.IntegerType()), F.lit(1)).alias("art_con_tope"),
        _int_list(v("Licencias", "VariantesVacaciones")).alias("variantes_vacaciones"),
        _int_list(v("Licencias", "VariantesProtecIntegral")).alias("variantes_protec"),
        _text_list(v("Declaracion", "CategoriaDiferencial")).alias("categorias_diferenciales"),
        F.coalesce(F.trim(v("Declaracion", "ConceptosNoRemuEnART")).try_cast(T.IntegerType()), F.lit(0))
        .alias("conceptos_no_remun_en_art"),
        F.coalesce(F.trim(v("Declaracion", "InformarBecario")).try_cast(T.IntegerType()), F.lit(0))
        .alias("informar_becario"),
        F.nullif(F.trim(v("Datos Universidad", "TrabajadorConvencionado")), F.lit("")).alias("trabajador_convencionado"),
        F.nullif(F.trim(v("Datos Universidad", "Cod.Régimen de Reparto")), F.lit("")).alias("codigo_reparto"),
    )


SETTINGS_PIVOT_COLUMNS = ["tope_patronal", "tope_personal", "tope_otros", "tope_patronal_sac", "tope_personal_sac",
                          "tope_otros_sac", "porc_diferencial", "art_con_tope", "variantes_vacaciones",
                          "variantes_protec", "categorias_diferenciales"]


def run_options(rrhhini: DataFrame, **overrides) -> RunOptions:
    """Run options from the stored settings (one small row to the driver), with explicit overrides.

    A cap that is absent or not a number keeps the built-in default.
    """
    row = settings_pivot(rrhhini).first()
    base = RunOptions()
    values: dict = {}
    if row is not None:
        for name in ("tope_patronal", "tope_personal", "tope_otros"):
            if row[name] is not None:
                values[name] = Decimal(row[name])
        values["porc_diferencial"] = Decimal(row["porc_diferencial"])
        values["art_con_tope"] = bool(row["art_con_tope"])
        values["conceptos_no_remun_en_art"] = bool(row["conceptos_no_remun_en_art"])
        values["informar_becarios"] = bool(row["informar_becario"])
        if row["categorias_diferenciales"] is not None:
            values["categorias_diferenciales"] = tuple(row["categorias_diferenciales"])
        if row["trabajador_convencionado"]:
            values["trabajador_convencionado"] = row["trabajador_convencionado"]
    values.update(overrides)
    return RunOptions(**{**base.__dict__, **values})


def leave_variants(rrhhini: DataFrame) -> tuple[list[int], list[int]]:
    """Holiday and protection leave variants from the stored settings."""
    row = settings_pivot(rrhhini).select("variantes_vacaciones", "variantes_protec").first()
    if row is None:
        return [], []
    return list(row[0] or []), list(row[1] or [])
