"""Declarations under short, typed column names, for reports and for callers with their own inputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.functions.periods import DEFAULT_PERIOD, Period
from paydecl.operators.bases import RunOptions
from paydecl.operators.conform import EXEMPT_INPUT, empty_input
from paydecl.plans import declarations as D
from paydecl.sources.settings import run_options
from paydecl.sources.tables import Sources

AMOUNT, FINE_AMOUNT = "decimal(28,2)", "decimal(28,3)"

# (short name, declaration field, type) of a tag-profile declaration.
TAG_VIEW: list[tuple[str, str, str]] = [
    ("nro_legaj", "nro_legaj", "bigint"), ("cuit", "cuit", "string"), ("apyno", "apyno", "string"),
    ("conyugue", "conyugue", "bigint"), ("hijos", "hijos", "bigint"), ("provincialocalidad", "provincialocalidad", "string"),
    ("codigosituacion", "codigosituacion", "int"), ("codigocondicion", "codigocondicion", "int"), ("codigozona", "codigozona", "int"),
    ("aporteadicional", "aporteadicional", "decimal(5,2)"), ("trabajadorconvencionado", "trabajadorconvencionado", "string"),
    ("codigocontratacion", "codigocontratacion", "int"), ("regimen", "regimen", "string"), ("adherentes", "adherentes", "int"),
    ("tipo_actividad", "TipoDeActividad", "int"), ("seguro_vida", "SeguroVidaObligatorio", "int"),
    ("horas_extras", "ImporteHorasExtras", AMOUNT), ("zona_desfavorable", "ImporteZonaDesfavorable", AMOUNT),
    ("vacaciones", "ImporteVacaciones", AMOUNT), ("adicionales", "ImporteAdicionales", AMOUNT), ("premios", "ImportePremios", AMOUNT),
    ("cantidad_horas_extras", "ImporteCantidadHorasExtras", AMOUNT), ("no_remun", "ImporteNoRemun", AMOUNT),
    ("rectificacion_remun", "ImporteRectificacionRemun", AMOUNT), ("maternidad", "ImporteMaternidad", AMOUNT),
    ("aporte_adicional_os", "AporteAdicionalObraSocial", AMOUNT), ("imponible_becario", "ImporteImponibleBecario", AMOUNT),
    ("ley_27430", "ImporteSICOSS27430", AMOUNT), ("dec_56119", "ImporteSICOSSDec56119", AMOUNT), ("no_remun_4y8", "NoRemun4y8", AMOUNT),
    ("incremento_solidario", "IncrementoSolidario", AMOUNT), ("tipo_91", "ImporteTipo91", AMOUNT), ("no_remun_96", "ImporteNoRemun96", AMOUNT),
    ("sac", "ImporteSAC", AMOUNT), ("remuneracion", "Remuner78805", AMOUNT), ("bruto", "IMPORTE_BRUTO", FINE_AMOUNT),
    ("base1", "IMPORTE_IMPON", FINE_AMOUNT), ("base2", "ImporteImponiblePatronal", FINE_AMOUNT), ("base4", "ImporteImponible_4", FINE_AMOUNT),
    ("base5", "ImporteImponible_5", AMOUNT), ("base6", "ImporteImponible_6", AMOUNT), ("base9", "importeimponible_9", AMOUNT),
    ("tipo_operacion", "TipoDeOperacion", "int"),
]

# The same of a code-profile declaration, in the order of its record.
CODE_VIEW: list[tuple[str, str, str]] = [
    ("nro_legaj", "nro_legaj", "bigint"), ("cuit", "cuit", "string"), ("apyno", "apyno", "string"), ("conyugue", "conyugue", "int"),
    ("hijos", "hijos", "int"), ("codigosituacion", "codigosituacion", "int"), ("codigocondicion", "codigocondicion", "int"),
    ("tipo_actividad", "TipoDeActividad", "int"), ("codigozona", "codigozona", "int"), ("aporteadicional", "aporteadicional", "decimal(5,2)"),
    ("codigocontratacion", "codigocontratacion", "int"), ("codigo_os", "codigo_os", "string"), ("adherentes", "adherentes", "int"),
    ("bruto", "IMPORTE_BRUTO", FINE_AMOUNT), ("base1", "IMPORTE_IMPON", FINE_AMOUNT), ("asignaciones", "AsignacionesFliaresPagadas", AMOUNT),
    ("importe_voluntario", "IMPORTE_VOLUN", AMOUNT), ("importe_adicional", "IMPORTE_ADICI", AMOUNT), ("dec_56119", "ImporteSICOSSDec56119", AMOUNT),
    ("provincialocalidad", "provincialocalidad", "string"), ("base2", "ImporteImponiblePatronal", FINE_AMOUNT),
    ("base4", "ImporteImponible_4", FINE_AMOUNT), ("aporte_adicional_os", "AporteAdicionalObraSocial", AMOUNT), ("regimen", "regimen", "string"),
    ("codigorevista1", "codigorevista1", "int"), ("fecharevista1", "fecharevista1", "int"), ("codigorevista2", "codigorevista2", "int"),
    ("fecharevista2", "fecharevista2", "int"), ("codigorevista3", "codigorevista3", "int"), ("fecharevista3", "fecharevista3", "int"),
    ("sueldo_y_adicionales", "ImporteSueldoMasAdicionales", AMOUNT), ("sac", "ImporteSAC", AMOUNT), ("horas_extras", "ImporteHorasExtras", AMOUNT),
    ("zona_desfavorable", "ImporteZonaDesfavorable", AMOUNT), ("vacaciones", "ImporteVacaciones", AMOUNT), ("dias_trabajados", "dias_trabajados", "int"),
    ("trabajadorconvencionado", "trabajadorconvencionado", "string"), ("base6", "ImporteImponible_6", AMOUNT),
    ("tipo_operacion", "TipoDeOperacion", "int"), ("adicionales", "ImporteAdicionales", AMOUNT), ("premios", "ImportePremios", AMOUNT),
    ("remuneracion", "Remuner78805", AMOUNT), ("cantidad_horas_extras", "CantidadHorasExtras", AMOUNT), ("no_remun", "ImporteNoRemun", AMOUNT),
    ("maternidad", "ImporteMaternidad", AMOUNT), ("rectificacion_remun", "ImporteRectificacionRemun", AMOUNT),
    ("base9", "importeimponible_9", FINE_AMOUNT), ("contribucion_tarea_dif", "ContribTareaDif", AMOUNT), ("seguro_vida", "SeguroVidaObligatorio", "int"),
    ("ley_27430", "ImporteSICOSS27430", AMOUNT), ("incremento_solidario", "IncrementoSolidario", AMOUNT), ("licencia", "licencia", "int"),
]


def view(names: list[tuple[str, str, str]]) -> list[Column]:
    return [F.col(field).cast(kind).alias(short) for short, field, kind in names]


def declaration_own_inputs(legajos: DataFrame, conceptos: DataFrame, otra_actividad: DataFrame | None = None,
                           exentos: DataFrame | None = None, obra_social: DataFrame | None = None,
                           opts: RunOptions | None = None) -> DataFrame:
    """The tag-profile declaration of the caller's own employees and pay lines.

    Column names match in any case and order. Tags may be an array, text in braces or
    brackets, a single number or null. A missing optional input is empty; a missing required
    column raises ValueError with its name.
    """
    exentos = empty_input(legajos.sparkSession, EXEMPT_INPUT) if exentos is None else exentos
    given = D.given_inputs(legajos, conceptos, otra_actividad, obra_social, exentos)
    return D.declaration_by_tag(None, None, opts, inputs=given).valid.select(*view(TAG_VIEW))


def retro_declaration(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The retroactive code-profile declaration of a month: employees with a leave in it are
    always reported, with status 13 and no days worked."""
    src = Sources(spark, base_dir)
    opts = replace(run_options(src.rrhhini), check_lic=True)
    return D.declaration_by_code(src, period, opts, retro=True).valid.select(*view(CODE_VIEW))
