"""Sinks round-trip exactly; plans stay in the JVM and never pair rows."""

import glob
import os

from pyspark.sql import functions as F

from paydecl.functions.fixed_width import RECORD_WIDTH
from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.plans import declarations as D
from paydecl.plans import exports as E
from paydecl.plans import jobs as J
from paydecl.sources.settings import run_options
from paydecl.sources.tables import Sources

from helpers import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fixed_width_file_is_latin1_crlf_499(spark, sf001):
    out = J.shared_dir(spark, "test-registros")
    src = Sources(spark, sf001)
    written, refused = E.fixed_width_export(src, DEFAULT_PERIOD, out, run_options(src.rrhhini))
    n = written.count()
    assert n > 0
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    lines = raw.split(b"\r\n")
    assert lines[-1] == b"" and len(lines) - 1 == n
    assert all(len(line) == RECORD_WIDTH for line in lines[:-1])
    assert b"\n" not in raw.replace(b"\r\n", b"")
    text = raw.decode("latin-1")
    assert "Ñ" in text or "Ó" in text or "É" in text  # accented names keep one byte each
    assert all(r["desbordes"] for r in refused.collect())


def test_overflow_is_listed_not_cut(spark):
    from paydecl.operators.layouts import complete_record
    from paydecl.functions.fixed_width import record_columns
    # made-up row for the test: a name with a control character and an amount too wide for its field
    df = spark.createDataFrame([(1, "20123456783", "PEÑA\tJUAN", 12345678901.5)],
                               "nro_legaj bigint, cuit string, apyno string, IMPORTE_BRUTO double")
    full = complete_record(df)
    rec, bad = record_columns(full.columns)
    r = full.select(rec.alias("r"), bad.alias("b")).first()
    assert r["b"] == ["13:IMPORTE_BRUTO"]
    assert r["r"].startswith("20123456783PEÑA JUAN")


def test_csv_round_trip(spark, sf001):
    src = Sources(spark, sf001)
    back = E.csv_employee_export(src, J.shared_dir(spark, "test-csv"))
    assert rows_of(back.collect()) == rows_of(E.employee_csv_rows(src).collect())


def test_json_keeps_fields_and_round_trips(spark, sf001):
    src = Sources(spark, sf001)
    out = J.shared_dir(spark, "test-json")
    back = E.json_records_export(src, DEFAULT_PERIOD, out)
    assert rows_of(back.collect()) == rows_of(E.flat_json_records(src, DEFAULT_PERIOD).collect())
    first = open(sorted(glob.glob(os.path.join(out, "part-*")))[0], encoding="utf-8").readline()
    for key in ("nro_legaj", "cuil", "apnom", "bruto", "imponible", "sac", "cod_situacion", "cod_actividad"):
        assert f'"{key}"' in first


def test_publishing_twice_keeps_one_copy(spark, sf001):
    table = J.shared_dir(spark, "test-tabla")
    first = J.publish_period(spark, sf001, DEFAULT_PERIOD, table, load_id=1).count()
    J.publish_period(spark, sf001, DEFAULT_PERIOD, table, load_id=2)
    stored = spark.read.parquet(table)
    assert stored.count() == first
    assert stored.select("nro_legaj").distinct().count() == first
    assert [r[0] for r in stored.select("id").distinct().collect()] == [2]


def test_plans_have_no_python_or_pairs(spark, sf001):
    src = Sources(spark, sf001)
    opts = run_options(src.rrhhini)
    for df in (D.declaration_by_tag(src, DEFAULT_PERIOD, opts).valid,
               D.declaration_by_code(src, DEFAULT_PERIOD, opts).valid,
               J.reconcile_cells(spark, sf001), J.period_coverage(spark, sf001)):
        plan = _plan(df)
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(J.measures_by_tag(spark, sf001))
    assert "PushedFilters: [IsNotNull(codn_conce), GreaterThan(codn_conce,0)" in plan
    scan = [line for line in plan.splitlines() if "dh21.parquet" in line][0]
    assert "tipo_conce" not in scan and "nov1_conce" not in scan


def test_employee_result_does_not_depend_on_other_rows(spark, sf001):
    src = Sources(spark, sf001)
    opts = run_options(src.rrhhini)
    full = D.declaration_by_tag(src, DEFAULT_PERIOD, opts).rows
    some = src.dh01.where(F.col("nro_legaj") % 7 == 3)
    alone = D.declaration_by_tag(src, DEFAULT_PERIOD, opts, employees=some).rows
    cols = ["nro_legaj", "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal", "ImporteImponible_4",
            "importeimponible_9", "TipoDeOperacion", "reportable"]
    want = full.join(some.select("nro_legaj"), "nro_legaj", "left_semi").select(cols)
    assert rows_of(alone.select(cols).collect()) == rows_of(want.collect())


def test_employer_cap_bounds_the_base(spark, sf001):
    src = Sources(spark, sf001)
    opts = run_options(src.rrhhini)
    rows = D.declaration_by_tag(src, DEFAULT_PERIOD, opts).rows
    limit = float(opts.tope_patronal) * 1.5
    assert rows.where(F.col("ImporteImponiblePatronal") > limit).count() == 0
