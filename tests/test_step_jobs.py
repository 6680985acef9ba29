"""Single-operator jobs checked against brute-force versions, the whole run, or each other."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.operators.measures import TAG_MEASURES
from paydecl.plans import jobs as J
from paydecl.sources.settings import run_options
from paydecl.sources.tables import Sources


def _key_rows(df, key="nro_legaj"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_last_cap_step_equals_the_whole_cap_chain(spark, sf001):
    opts = run_options(Sources(spark, sf001).rrhhini)
    if not opts.trunca_tope:
        pytest.skip("the stored settings switch the caps off")
    chained = J.gross_after_caps(spark, sf001)
    whole = J.capped_bases(spark, sf001)
    common = [c for c in chained.columns if c in whole.columns]
    got = sorted(map(tuple, chained.select(*common).collect()))
    want = sorted(map(tuple, whole.select(*common).collect()))
    assert got == want


def test_exempt_and_other_job_steps_follow_their_rules(spark, sf001):
    opts = run_options(Sources(spark, sf001).rrhhini)
    exempt_step = _key_rows(J.cap_exempt_category(spark, sf001))
    if opts.categorias_diferenciales:
        exempt = J.exempt_employees(spark, sf001, categories=tuple(opts.categorias_diferenciales))
        for r in exempt.select("nro_legaj").distinct().collect():
            if r["nro_legaj"] in exempt_step:
                assert exempt_step[r["nro_legaj"]]["IMPORTE_IMPON"] == 0
    other = {r["nro_legaj"] for r in J.latest_other_job(spark, sf001)
             .where((F.col("ImporteBrutoOtraActividad") != 0) | (F.col("ImporteSACOtraActividad") != 0)).collect()}
    other_step = _key_rows(J.cap_other_job(spark, sf001))
    assert set(other_step) == set(exempt_step)
    for k, row in other_step.items():
        if k not in other:
            assert row["IMPORTE_IMPON"] == exempt_step[k]["IMPORTE_IMPON"]


def test_classified_lines_add_up_to_the_tag_measures(spark, sf001):
    lines = J.classify_by_tag(spark, sf001).toPandas()
    lines["valor"] = lines["impp_conce"].fillna(Decimal(0)) * lines["veces"]
    per = lines.groupby(["nro_legaj", "medida"])["valor"].sum()
    measures = J.attach_measures(spark, sf001).toPandas().set_index("nro_legaj")
    # the declared overtime quantity is in hours; its amount is a tag measure only
    amounts = J.measures_by_tag(spark, sf001).toPandas().set_index("nro_legaj")["cantidad_horas_extras"]
    measures["CantidadHorasExtras"] = amounts.reindex(measures.index, fill_value=Decimal(0))
    fields = [f for f, _, _ in TAG_MEASURES if f in measures.columns]
    assert fields
    for (legajo, medida), total in per.items():
        # lines of employees absent from the master are not declared
        if medida in fields and legajo in measures.index:
            assert measures.loc[legajo, medida] == total
    for f in fields:
        with_value = set(measures.index[measures[f] != 0])
        assert with_value <= {k for k, m in per.index if m == f}


def test_parse_tags_wraps_the_group_type(spark, odd):
    rows = J.parse_tags(spark, odd).collect()
    raw = pd.read_parquet(f"{odd}/dh16.parquet")
    assert len(rows) == len(raw)
    for r in rows:
        assert len(r["tags"]) <= 1
    nulls = int(raw["codn_tipogrupo"].isna().sum())
    assert sum(1 for r in rows if r["tags"] == []) == nulls


def test_side_input_keeps_one_row_per_employee(spark, odd):
    out = J.dedupe_side_input(spark, odd).toPandas()
    raw = pd.read_parquet(f"{odd}/dha8.parquet")
    assert out["nro_legajo"].is_unique
    assert set(out["nro_legajo"].dropna()) == set(raw["nro_legajo"].dropna())


def test_valid_keys_are_positive(spark, odd):
    out = J.valid_key_filter(spark, odd).toPandas()
    master = J.employee_master(spark, odd).toPandas()
    want = master[master["nro_legaj"].notna() & (master["nro_legaj"] > 0)]
    assert len(out) == len(want)


def test_spouse_flag_is_zero_or_one(spark, odd):
    for r in J.spouse_flag(spark, odd).collect():
        assert r["conyugue"] == (1 if (r["conyuges"] or 0) > 0 else 0)


def test_retro_slots_follow_the_leave_mark(spark, sf001):
    rows = J.status_slots_retro(spark, sf001).collect()
    on_leave = [r for r in rows if r["licencia"] == 1]
    assert on_leave
    assert all(r["codigorevista1"] == 13 and r["dias_trabajados"] == 0 for r in on_leave)
    assert all(r["dias_trabajados"] == 30 for r in rows if r["licencia"] is None)


def test_clamped_intervals_match_a_brute_force(spark, odd):
    p = DEFAULT_PERIOD
    raw = pd.read_parquet(f"{odd}/dh05.parquet")
    want = []
    for r in raw.itertuples():
        start, end = r.fec_desde, r.fec_hasta
        if pd.isna(start) or start > p.last_day or (not pd.isna(end) and end < p.first_day):
            continue
        end = p.last_day if pd.isna(end) else min(end, p.last_day)
        want.append((max(start, p.first_day).day, end.day))
    got = [(r["inicio"], r["final"]) for r in J.clamp_intervals(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_leave_parts_add_up(spark, sf001):
    paid = J.paid_leaves(spark, sf001).count()
    assert J.employee_paid_leaves(spark, sf001).count() + J.position_paid_leaves(spark, sf001).count() == paid
    everything = J.all_leaves(spark, sf001)
    assert everything.where(F.col("remunerada")).count() == paid
    assert everything.where(~F.col("remunerada")).where(F.col("condicion").isNotNull()).count() == 0


def test_cohort_lines_belong_to_the_cohort(spark, sf001):
    cohort = {r["nro_legaj"] for r in J.researcher_cohort(spark, sf001).collect()}
    lines = J.cohort_lines(spark, sf001)
    all_lines = J.period_pay_lines(spark, sf001)
    assert {r["nro_legaj"] for r in lines.select("nro_legaj").distinct().collect()} <= cohort
    assert lines.count() == all_lines.where(F.col("nro_legaj").isin(list(cohort))).count()


def test_active_restriction_keeps_active_rows_only(spark, sf001):
    active = {r["nro_legaj"] for r in J.active_employees(spark, sf001).select("nro_legaj").collect()}
    restricted = J.employee_filter(spark, sf001)
    whole = J.declaration_by_tag(spark, sf001)
    assert {r["nro_legaj"] for r in restricted.select("nro_legaj").collect()} <= active
    assert restricted.count() == whole.where(F.col("nro_legaj").isin(list(active))).count()


def test_reportable_flag_splits_the_run(spark, sf001):
    flags = J.reportable_filter(spark, sf001)
    assert flags.where(F.col("reportable")).count() == J.declaration_by_tag(spark, sf001).count()
    assert flags.count() == J.attach_measures(spark, sf001).count()


def test_aligned_runs_cover_both_sides(spark, sf001):
    a, b = J._profile_runs(spark, sf001, DEFAULT_PERIOD)
    keys = {r[0] for r in a.select("nro_legaj").union(b.select("nro_legaj")).distinct().collect()}
    aligned = J.reconcile_align(spark, sf001)
    assert aligned.count() == len(keys)


def test_rendered_records_are_499_characters(spark, sf001):
    rows = J.fixed_width_records(spark, sf001).where(F.size("desbordes") == 0).collect()
    assert rows
    assert all(len(r["registro"]) == 499 for r in rows)


def test_other_job_and_health_plan_cover_every_employee(spark, odd):
    employees = J.employee_master(spark, odd).count()
    other = J.attach_other_job(spark, odd)
    assert other.count() == employees
    assert other.where(F.col("ImporteBrutoOtraActividad").isNull()).count() == 0
    plans = J.attach_health_plan(spark, odd)
    assert plans.count() == employees and plans.where(F.col("codigo_os").isNull()).count() == 0


def test_period_bounds_are_dates():
    assert isinstance(DEFAULT_PERIOD.first_day, dt.date)
