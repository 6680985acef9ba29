"""Reports and look-ups against values worked out by hand or picked from whole results."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from paydecl.operators import reconcile as R
from paydecl.operators.reports import calculation_stats
from paydecl.plans import jobs as J


def test_line_drilldown(spark, sf001):
    lines = J.period_pay_lines(spark, sf001).where("tipo_conce = 'C' and array_contains(tipos_grupos, 9)").collect()
    counts = {}
    for r in lines:
        counts[r.nro_legaj] = counts.get(r.nro_legaj, 0) + 1
    most = min(counts, key=lambda k: (-counts[k], k))
    expected = sorted((r.id_liquidacion, r.impp_conce) for r in lines if r.nro_legaj == most)
    for found in (J.line_drilldown(spark, sf001), J.line_drilldown(spark, sf001, legajo=most)):
        assert sorted((r.id_liquidacion, r.impp_conce) for r in found.collect()) == expected


def test_extracted_inputs_are_whole(spark, sf001):
    found = {(r.entrada, r.n) for r in J.extract_inputs(spark, sf001).groupBy("entrada").agg(F.count("fila").alias("n")).collect()}
    people = J.employee_master(spark, sf001)
    assert found == {("legajos", people.count()), ("obra_social", people.count()), ("conceptos", J.period_pay_lines(spark, sf001).count()),
                     ("otra_actividad", J.latest_other_job(spark, sf001).count())}
    first = people.where("cuit is null").first()
    row = json.loads(J.extract_inputs(spark, sf001).where(f"entrada = 'legajos' and nro_legaj = {first.nro_legaj}").first().fila)
    assert row["cuit"] is None and row["apyno"] == first.apyno and list(row) == people.columns


def test_calculation_stats(spark):
    rows = spark.createDataFrame([(1, 0, 10, 5), (2, 7, 20, 6), (2, 0, None, None), (None, -1, 1, 1)], "TipoDeOperacion int, ImporteImponible_6 int, ImporteImponible_4 int, importeimponible_9 int")
    assert tuple(calculation_stats(rows).first()) == (1, 2, 1, 31, 12)
    assert tuple(calculation_stats(rows.limit(0)).first()) == (0, 0, 0, 0, 0)


def stored(spark, *rows):
    return spark.createDataFrame([(*r[:2], r[2], Decimal(r[3]), Decimal(r[4])) for r in rows], "periodo_fiscal string, cuil string, id long, rem_total decimal(12,2), sac decimal(12,2)")


def test_common_periods_and_stored_totals(spark):
    new = stored(spark, ("202504", "a", 1, 100, 5), ("202505", "a", 1, 100, 5), ("202505", "b", 1, 50, 0))
    old = stored(spark, ("202505", "a", 1, 1200, 5), ("202504", "a", 1, 1099, 5), ("202506", "a", 1, 1, 0))
    assert sorted(map(tuple, R.common_periods(new, old).collect())) == [("202504", False), ("202505", True)]
    found = {r.periodo_fiscal: (r.filas_nuevo, r.filas_anterior, r.bruto_nuevo, r.bruto_anterior, r.equivalentes) for r in R.compare_stored_totals(new, old).collect()}
    # totals may differ by less than 1000, row counts by 5
    assert found == {"202504": (1, 1, 100, 1099, True), "202505": (2, 1, 150, 1200, False), "202506": (0, 1, 0, 1, True)}


def test_tax_ids_resolve_to_every_holder(spark):
    people = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "c")], "nro_legaj long, cuit string")
    rows = stored(spark, ("202505", "a", 1, 10, 0), ("202505", None, 1, 20, 0), ("202505", "z", 1, 30, 0))
    assert sorted((r.legajo_resuelto, r.rem_total) for r in R.resolve_tax_id(rows, people).collect()) == [(1, 10), (2, 10)]


def test_worst_fields(spark):
    misses = {"a": 1, "b": 3, "c": 3, "d": 0, "e": 2, "f": 1, "g": 1}
    cells = [(name, False) for name, n in misses.items() for _ in range(n)] + [(name, True) for name in misses]
    found = R.reconcile_worst_fields(spark.createDataFrame(cells, "campo string, coincide boolean")).collect()
    assert [tuple(r) for r in found] == [("b", 3), ("c", 3), ("e", 2), ("a", 1), ("f", 1)]
