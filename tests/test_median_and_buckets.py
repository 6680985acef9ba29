"""The exact median of differences, and stored tables that are compared without a shuffle."""

import random
import statistics
import uuid

import pytest
from pyspark.sql import functions as F

from paydecl.operators.median import exact_median
from paydecl.operators.reconcile import compare_stored_rows, reconcile_cells, reconcile_summary
from paydecl.sources.by_person import read_by_person, store_by_person


@pytest.mark.parametrize("size", [1, 2, 3, 400, 1001])
@pytest.mark.parametrize("few", [2, 50, 100_000])
def test_median_equals_the_sorted_middle(spark, size, few):
    draw = random.Random(size)
    values = [draw.choice([0.0, 0.0, round(draw.uniform(-5, 900), 2), draw.random() * 1e9]) for _ in range(size)]
    counted = spark.createDataFrame([(v,) for v in [*values, None]], "v double").groupBy("v").agg(F.count("*").alias("n"))
    assert exact_median(counted, "v", "n", few) == statistics.median(values)


def test_median_of_nothing_is_none(spark):
    assert exact_median(spark.createDataFrame([(None, 3)], "v double, n long"), "v", "n") is None


def test_summary_equals_the_figures_of_its_cells(spark):
    schema = "nro_legaj bigint, IMPORTE_BRUTO double, TipoDeOperacion int, nota string"
    left = spark.createDataFrame([(i, 100.0 + i, 1, None if i % 5 else "a") for i in range(40)], schema)
    right = spark.createDataFrame([(i, 100.0 + i * (i % 3), 1 + i % 2, "a") for i in range(3, 45)], schema)
    cells = reconcile_cells(left, right).collect()
    found = reconcile_summary(left, right).first()
    differences = [c.diferencia for c in cells if c.diferencia is not None]
    percentages = [c.porcentaje for c in cells if c.porcentaje is not None]
    assert (found.celdas, found.coincidencias, found.errores) == (len(cells), sum(c.coincide for c in cells), sum(not c.coincide for c in cells))
    assert (found.solo_a, found.solo_b, found.diferencia_maxima) == (3, 5, max(differences))
    assert found.diferencia_mediana == statistics.median(differences)
    assert found.diferencia_media == pytest.approx(statistics.mean(differences))
    assert found.porcentaje_medio == pytest.approx(statistics.mean(percentages))


def test_summary_of_runs_without_a_common_employee(spark):
    schema = "nro_legaj bigint, IMPORTE_BRUTO double"
    found = reconcile_summary(spark.createDataFrame([(1, 1.0)], schema), spark.createDataFrame([(2, 1.0)], schema)).first()
    assert (found.celdas, found.solo_a, found.solo_b, found.diferencia_mediana, found.veredicto) == (0, 1, 1, None, "critico")


def stored(spark, load, amounts, period):
    rows = [(load, i, None if i % 4 == 0 else f"20{i:04d}", period, float(a)) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "id long, nro_legaj long, cuil string, periodo_fiscal string, rem_total double")


def test_tables_stored_by_person_are_compared_without_a_shuffle(spark):
    names = [f"por_persona_{uuid.uuid4().hex}" for _ in range(2)]
    new = stored(spark, 2, range(50), "202505").unionByName(stored(spark, 2, range(50), "202506"))
    old = stored(spark, 1, [a + (a == 7) for a in range(50)], "202505")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        store_by_person(new, names[0], 4)
        store_by_person(old, names[1], 4)
        plain = compare_stored_rows(new, old)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of real size
        cells = compare_stored_rows(*[read_by_person(spark, name) for name in names])
        plan = cells._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert sorted(map(str, cells.collect())) == sorted(map(str, plain.collect()))
        assert cells.where("not coincide").count() == 1

        store_by_person(stored(spark, 3, [5, 6], "202505"), names[0])
        assert read_by_person(spark, names[0], ["202505"]).count() == 2
        assert read_by_person(spark, names[0]).count() == 52
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
