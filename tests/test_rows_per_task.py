"""The rows that one task holds stay the same however large the tables are."""

import re

import pytest

from paydecl import session
from paydecl.functions.periods import Period
from paydecl.operators import accrual
from paydecl.operators import reports as R
from paydecl.plans import history as H
from paydecl.plans import history_jobs as J
from paydecl.sources.tables import SCHEMAS, Sources


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)


@pytest.fixture(scope="module")
def tables(spark):
    """5,000 made-up pay lines of 500 employees, each stored twice, in two runs of two months."""
    lines = spark.range(10000).selectExpr("id % 5000 as id_liquidacion", "id % 2 as nro_liqui", "id % 500 as nro_legaj", "int(id % 5 + 1) as codn_conce")
    runs = spark.createDataFrame([(0, 2025, 4), (1, 2025, 5)], "nro_liqui long, per_liano int, per_limes int")
    return spark.range(1000).withColumnRenamed("id", "nro_legaj"), lines, runs


def dealt(frame) -> set[int]:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_wide_rows_get_a_session_of_their_own(spark, sf001, small_tasks):
    lines = Sources(spark, sf001).dh21
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        own = session.session_for_wide_rows(lines)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert int(own.conf.get("spark.sql.shuffle.partitions")) == lines.count() // 100 + 1
    assert own.conf.get("spark.sql.ansi.enabled") == "false" and own.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("job", [J.declaration_history, J.rectified_history])
def test_histories_are_declared_in_small_tasks(spark, sf001, tmp_path, monkeypatch, job):
    used = []
    monkeypatch.setattr("paydecl.sources.tables.session_for_wide_rows", lambda rows: used.append(rows.columns) or session.session_for_wide_rows(rows))
    assert job(spark, sf001, str(tmp_path / "t")).sparkSession is spark
    assert used == [SCHEMAS["dh21"].names]


def test_latest_usable_period_deals_the_lines_by_their_number(tables, small_tasks):
    assert dealt(R.latest_usable_period(R.period_coverage(*tables))) == {101}


def test_coverage_deals_the_lines_by_their_number(tables, small_tasks):
    found = R.period_coverage(*tables)
    assert dealt(found) == {101}
    assert sorted(map(tuple, found.collect())) == [(2025, 4, 1000, 250, 25.0), (2025, 5, 1000, 250, 25.0)]


def test_coverage_gives_no_task_all_employees(tables, small_tasks):
    plan = R.period_coverage(*tables)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(nro_legaj#\w+, 101\), REPARTITION_BY_NUM", plan)) == 2
    assert re.findall(r"(\w+Join) \[nro_legaj", plan) == ["ShuffledHashJoin"]


def test_profile_deals_the_lines_by_their_number(tables, small_tasks):
    found = R.source_period_profile(*tables[1:])
    assert dealt(found) == {101}
    assert sorted(map(tuple, found.collect())) == [(2025, 4, 2500, 250, 5, 0, 498), (2025, 5, 2500, 250, 5, 1, 499)]


def test_refresh_deals_the_rows_by_their_number(spark, sf001, tmp_path, small_tasks):
    table, dh22 = str(tmp_path / "t"), Sources(spark, sf001).dh22
    stored = J.declaration_history(spark, sf001, table, [Period(2025, 5)]).count()
    run = accrual.counting_runs(dh22).where("per_liano = 2025 and per_limes = 5").first().nro_liqui
    found = J.history_refresh(spark, sf001, table, [run])
    assert dealt(found) == {max(spark.sparkContext.defaultParallelism, 2 * stored // 100 + 1)} and found.count() == 0


def test_month_comparison_deals_the_rows_by_their_number(spark, small_tasks):
    history = spark.range(10000).selectExpr("id as nro_legaj", "'202504' as periodo", "cast(1 as decimal(28,3)) as bruto", "cast(1 as decimal(28,3)) as base1")
    found = H.period_changes(history, [Period(2025, 4), Period(2025, 5)])
    assert dealt(found) == {101} and [tuple(r) for r in found.groupBy("periodo", "cambio").count().collect()] == [("202505", "baja", 10000)]
