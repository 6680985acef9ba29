"""Runs over all periods against runs of single months, reference SQL and hand-made rows."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of
from paydecl.functions.periods import Period
from paydecl.operators import accrual
from paydecl.operators.measures import TAG_RULES, changed_rules, read_rules
from paydecl.plans import declarations as D
from paydecl.plans import history as H
from paydecl.plans import history_jobs as J
from paydecl.sources.settings import run_options
from paydecl.sources.tables import Sources
from paydecl.sources.versions import PeriodTable


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, request.param)
    table = str(tmp_path_factory.mktemp("historia") / "t")
    return folder, table, J.declaration_history(spark, folder, table).persist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accrued_pay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = J.accrued_pay(spark, base)
    assert rows_of(found.collect()) == rows_of(duck(base).execute(accrual.ACCRUED_PAY_SQL).fetchall())
    assert found.where("atraso_max > 0").count()


def test_every_period_equals_its_own_run(spark, stored):
    folder, _, history = stored
    src = Sources(spark, folder)
    periods = H.declared_periods(src.dh22)
    assert {r.periodo for r in history.select("periodo").distinct().collect()} <= {p.code for p in periods}
    for period in (periods[0], periods[-2], periods[-1]):
        alone = D.declaration_by_tag(src, period, run_options(src.rrhhini)).valid.select("nro_legaj", *H.history_columns())
        assert rows_of(history.where(F.col("periodo") == period.code).select(*alone.columns).collect()) == rows_of(alone.collect())


def test_the_lines_are_read_once(spark, sf001):
    src = Sources(spark, sf001)
    plan = H.declaration_history(src, run_options(src.rrhhini))._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "dh21" in line for line in plan.splitlines()) == 1


def test_one_period_is_replaced_alone(spark, sf001, tmp_path):
    table = str(tmp_path / "t")
    two = [Period(2025, 4), Period(2025, 5)]
    before = J.declaration_history(spark, sf001, table, two)
    assert {r.periodo for r in before.select("periodo").distinct().collect()} == {"202504", "202505"}
    again = J.declaration_history(spark, sf001, table, two[:1])
    assert rows_of(again.collect()) == rows_of(before.collect())
    versions = PeriodTable(spark, table).manifest()["periods"]
    assert versions["202504"] != versions["202505"]


def test_rule_change(spark, sf001):
    same = J.rule_change_impact(spark, sf001, rules={})
    assert [r.cambio for r in same.select("cambio").distinct().collect()] == ["igual"]
    found = {r.nro_legaj: r for r in J.rule_change_impact(spark, sf001).collect()}
    src, opts = Sources(spark, sf001), run_options(Sources(spark, sf001).rrhhini)
    rules = changed_rules({"adicionales": [1, 4, *TAG_RULES["ImporteAdicionales"]]})
    runs = [{r.nro_legaj: r for r in D.declaration_by_tag(src, Period(2025, 5), opts, rules=given).valid.collect()} for given in (None, rules)]
    assert set(found) == set(runs[0]) | set(runs[1])
    for key, row in found.items():
        for run, suffix in zip(runs, ("actual", "nuevo")):
            assert row[f"bruto_{suffix}"] == (run[key].IMPORTE_BRUTO if key in run else 0)
            assert row[f"base4_{suffix}"] == (run[key].ImporteImponible_4 if key in run else 0)
        assert (row.cambio == "alta") == (key not in runs[0]) and (row.cambio == "baja") == (key not in runs[1])
    assert {"alta", "cambia"} <= {r.cambio for r in found.values()}


def test_rules_come_from_a_table(spark):
    table = spark.createDataFrame([("premios", 5), ("premios", 7), ("vacaciones", None)], "medida string, tag int")
    rules = read_rules(table)
    assert rules["ImportePremios"] == [5, 7] and rules["ImporteVacaciones"] == [] and rules["ImporteMaternidad"] == TAG_RULES["ImporteMaternidad"]
    with pytest.raises(ValueError, match="otra"):
        changed_rules({"otra": [1]})


def test_rectified_history(spark, stored, tmp_path):
    folder, _, history = stored
    found = J.rectified_history(spark, folder, str(tmp_path / "r"))
    declared = found.where("bruto_declarado != 0").select("periodo", "nro_legaj", F.col("bruto_declarado").alias("bruto"))
    assert rows_of(declared.collect()) == rows_of(history.where("bruto != 0").select("periodo", "nro_legaj", "bruto").collect())
    assert found.where("rectificar").count() and found.where("not rectificar").count()
    accrued = J.accrued_pay(spark, folder).where("posterior = 0 and en_fecha = devengado")
    late = found.where("rectificar").join(accrued, ["periodo", "nro_legaj"])
    # such a month changes only because some of its pay was earned before it
    paid_late = accrual.dated_lines(Sources(spark, folder).dh21, Sources(spark, folder).dh22, ["nro_legaj"]).where("atraso > 0").select("nro_legaj", F.col("pagado").alias("periodo")).distinct()
    assert late.join(paid_late, ["periodo", "nro_legaj"], "left_anti").count() == 0


def test_period_changes(spark):
    rows = [("202412", 1, 100), ("202501", 1, 130), ("202412", 2, 100), ("202501", 2, 131), ("202412", 3, 5), ("202501", 4, 5), ("202503", 1, 9)]
    history = spark.createDataFrame(rows, "periodo string, nro_legaj long, bruto int").withColumn("base1", F.col("bruto"))
    periods = [Period(2024, 12), Period(2025, 1), Period(2025, 3)]
    found = H.period_changes(history, periods).select("periodo", "nro_legaj", "bruto_anterior", "bruto", "cambio").collect()
    assert sorted(map(tuple, found)) == [("202501", 1, 100, 130, "normal"), ("202501", 2, 100, 131, "alerta"), ("202501", 3, 5, 0, "baja"), ("202501", 4, 0, 5, "alta")]
    assert H.period_changes(history, periods[2:]).count() == 0


def test_refresh_equals_the_whole_history(spark, stored, tmp_path):
    folder, _, history = stored
    src = Sources(spark, folder)
    opts = run_options(src.rrhhini)
    last = {}
    for run in sorted(accrual.counting_runs(src.dh22).collect()):
        last[run.per_liano, run.per_limes] = run.nro_liqui
    steps = [list(last.values())[:5], list(last.values())[5:]]
    table = PeriodTable(spark, str(tmp_path / "t"))
    table.write(H.declaration_history(src, opts, arrived=~F.col("nro_liqui").isin(list(last.values()))))
    before = {(r.periodo, r.nro_legaj): r for r in table.read().collect()}
    after = {(r.periodo, r.nro_legaj): r for r in history.collect()}
    changed = []
    for arriving in steps:
        changed += J.history_refresh(spark, folder, table.path, arriving).collect()
    assert rows_of(table.read().select(*history.columns).collect()) == rows_of(history.collect())
    kinds = {key: "alta" if key not in before else "baja" if key not in after else "cambia" for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    assert {(r.periodo, r.nro_legaj): r.cambio for r in changed} == kinds
    assert all(r.bruto == (after[r.periodo, r.nro_legaj].bruto if r.cambio != "baja" else 0) for r in changed)
    assert J.history_refresh(spark, folder, table.path, steps[0]).count() == 0


def test_a_stopped_write_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    table = PeriodTable(spark, str(tmp_path / "t"))
    rows = lambda *found: spark.createDataFrame(found, "periodo string, n int")
    table.write(rows(("202501", 1), ("202502", 2)))
    reader = table.read()
    with monkeypatch.context() as stop:
        stop.setattr(PeriodTable, "_switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.write(rows(("202502", 3)))
    assert sorted(r.n for r in table.read().collect()) == [1, 2]
    assert len(table.unused_versions()) == 1
    table.write(rows(("202502", 4)), ["202501", "202502"])
    assert [tuple(r) for r in table.read().collect()] == [("202502", 4)]
    assert sorted(r.n for r in reader.collect()) == [1, 2]  # it had begun before
    table.write(rows(("202502", 5)), append=True)
    assert sorted(r.n for r in table.read(["202502"]).collect()) == [4, 5]
    with pytest.raises(ValueError):
        table.write(rows(("202502", 6)), ["202501"])
    table.write(rows(), ["202502"])
    assert table.read().count() == 0 and set(table.read().columns) == {"periodo", "n"}
