"""The code-class profile and its stages against amounts worked out by hand from the rules."""

import dataclasses
from decimal import Decimal

from pyspark.sql import functions as F

from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.operators import bases as B
from paydecl.operators.layouts import table_layout
from paydecl.plans import declarations as D
from paydecl.sources.tables import Sources

# employee, concept, amount, quantity, imputation order, staff class
LINES = [
    (1, 100, 100000, 1, 1, "DOCE"), (1, 1001, 50000, 1, 1, "DOCE"), (1, 1002, 9000, 1, 1, "INV"),
    (1, 2001, 20000, 12, 1, "DOCE"), (1, 3001, 5000, 1, 1, "DOCE"), (1, 4001, 8000, 1, 1, "DOCE"),
    (1, 5001, 3000, 1, 1, "DOCE"), (1, 6001, 7000, 1, 1, "DOCE"), (1, 7001, 4000, 1, 1, "DOCE"),
    (1, 200, 6000, 1, 0, "DOCE"),
    (2, 1001, 2000000, 1, 1, "DOCE"), (2, 100, 2000000, 1, 1, "DOCE"),
    (3, 1001, 500000, 1, 1, "DOCE"), (3, 100, 1500000, 1, 1, "DOCE"),
]
FIELDS = ["Remuner78805", "ImporteSAC", "ImporteNoRemun", "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal",
          "ImporteImponible_4", "importeimponible_9", "ImporteSueldoMasAdicionales", "CantidadHorasExtras"]
EXPECTED = {
    # items 93000 + other 100000 + grant 4000; SAC less researcher SAC; nothing reaches a cap
    1: [197000, 41000, 6000, 203000, 197000, 197000, 197000, 197000, 113000, 12],
    # SAC is 575000 over half of the employer cap and 699999.75 over half of the other-contribution cap
    2: [4000000, 2000000, 0, 3425000, 3425000, 3425000, Decimal("3300000.25"), Decimal("3300000.25"), 2000000, 0],
    # the other job leaves room for 850000 of pay and 425000 of SAC in base 1
    3: [2000000, 500000, 0, 2000000, 1275000, 2000000, 2000000, 2000000, 1500000, 0],
    4: [0] * 10,
}


def inputs(spark):
    people = spark.createDataFrame([(k, f"2000000000{k}", 1, 2 if k == 1 else 0) for k in EXPECTED], "NRO_LEGAJ long, cuit string, codigosituacion int, conyugue int")
    lines = spark.createDataFrame([(k, *row) for k, row in enumerate(LINES)], "id_liquidacion long, nro_legaj long, codn_conce int, impp_conce int, nov1_conce int, nro_orimp int, codigoescalafon string")
    other = spark.createDataFrame([(3, 2000000, 1000000)], "nro_legaj long, ImporteBrutoOtraActividad int, ImporteSACOtraActividad int")
    return D.given_inputs(people, lines, other)


def test_declaration_by_code(spark, sf001):
    run = D.declaration_by_code(Sources(spark, sf001), DEFAULT_PERIOD, inputs=inputs(spark))
    rows = {r.nro_legaj: r for r in run.rows.collect()}
    assert {k: [r[field] for field in FIELDS] for k, r in rows.items()} == EXPECTED
    assert {k for k, r in rows.items() if r.reportable} == {1, 2, 3}
    first = rows[1]
    assert (first.conyugue, first.codigo_os, first.dias_trabajados, first.codigorevista1, first.trabajadorconvencionado, first.apyno) == (1, "000000", 30, 1, "S", "")


def money_row(spark, **values):
    return spark.range(1).select(*(F.lit(value).cast("decimal(28,3)" if isinstance(value, (int, float)) else "string").alias(name) for name, value in values.items()))


def test_settings_fill_only_empty_flags(spark):
    flags = spark.createDataFrame([("N",), (" ",), (None,)], "trabajadorconvencionado string")
    found = B.apply_settings(flags, dataclasses.replace(B.RunOptions(), trabajador_convencionado="X", art_con_tope=False)).collect()
    assert [r.trabajadorconvencionado for r in found] == ["N", "X", "X"]
    assert not any(r.ConfigARTConTope for r in found)


def test_injury_base_follows_its_options(spark):
    row = money_row(spark, ImporteImponible_4=70, Remuner78805=100, ImporteNoRemun=5)
    found = [B.injury_base(row, B.RunOptions(art_con_tope=cap, conceptos_no_remun_en_art=extra)).first().importeimponible_9 for cap in (True, False) for extra in (False, True)]
    assert found == [70, 75, 100, 105]


def test_range_corrections(spark):
    schema = "ImporteImponible_4 double, ImporteImponible_5 double, importeimponible_9 double, ImporteImponible_6 double, TipoDeOperacion int, PorcAporteDiferencialJubilacion double"
    rows = spark.createDataFrame([(-5.0, -1.0, 3.0, 0.0, 2, 250.0), (100.0, 90.0, 100.005, 10.0, 2, -1.0), (100.0, 90.0, 100.02, 10.0, 1, 50.0)], schema)
    found = [tuple(map(float, (r.ImporteImponible_4, r.ImporteImponible_5, r.importeimponible_9, r.TipoDeOperacion, r.PorcAporteDiferencialJubilacion))) for r in B.range_corrections(rows).collect()]
    assert found == [(0, 0, 0, 1, 200), (100, 90, 100.005, 2, 0), (100, 90, 100, 1, 50)]


def test_final_adjustments(spark):
    row = money_row(spark, Remuner78805=100, ImporteImponible_4=50, IMPORTE_BRUTO=200, NoRemun4y8=10, ImporteTipo91=5, ImporteNoRemun96=7, AsignacionesFliaresPagadas=30, licencia=1)
    fields = ["Remuner78805", "ImporteImponible_4", "IMPORTE_BRUTO", "AsignacionesFliaresPagadas", "SeguroVidaObligatorio"]
    plain = B.final_adjustments(row, B.RunOptions()).select(*fields).first()
    assert tuple(plain) == (110, 65, 207, 30, 0)
    full = B.final_adjustments(row, B.RunOptions(asignacion_familiar=True, seguro_vida_patronal=True, check_lic=True)).select(*fields).first()
    assert tuple(full) == (110, 65, 237, 0, 1)


def test_stored_layout(spark):
    row = money_row(spark, IMPORTE_BRUTO=1.005, ImporteImponible_4=4, ImporteImponible_5=5, ImporteImponible_6=6, conyugue=1, apyno="x" * 50, trabajadorconvencionado="S", CantidadHorasExtras=12.5, AporteAdicionalObraSocial=10**8)
    found = table_layout(row, "202505").first()
    assert (found.periodo_fiscal, found.cuil, found.apnom, found.conyuge, found.convencionado) == ("202505", None, "x" * 40, True, 1)
    assert (found.rem_total, found.rem_impo2, found.rem_impo3, found.rem_impo4, found.nro_horas_ext) == (Decimal("1.01"), 4, 5, 6, 12)
    assert (found.cod_os, found.cant_dias_trab, found.aporte_adic_os) == ("000000", 30, None)
    assert table_layout(row, "202505", as_written=True).first().convencionado == 0
