"""No employee goes missing between a declaration, the stored table and its comparisons."""

import dataclasses
import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.operators import bases as B
from paydecl.operators.conform import EMPLOYEE_INPUT, OTHER_JOB_INPUT, conform
from paydecl.operators.reconcile import compare_stored_rows, latest_stored_row
from paydecl.operators.tags import parse_tags
from paydecl.plans import declarations as D
from paydecl.plans import exports as E
from paydecl.plans import jobs as J
from paydecl.sources import sinks
from paydecl.sources.tables import Sources


def stored(spark, rows):
    return spark.createDataFrame(rows, "id long, nro_legaj long, cuil string, periodo_fiscal string, total int, seguro int").withColumn("rem_total", F.col("total").cast("decimal(12,2)")).drop("total")


def test_employees_without_a_tax_id_stay_apart(spark):
    old = stored(spark, [(1, 1, None, "202505", 10, 0), (1, 2, None, "202505", 20, 0), (1, 3, "", "202505", 30, 0), (1, 4, "20", "202505", 40, 0)])
    new = stored(spark, [(2, 1, None, "202505", 10, 1), (2, 2, None, "202505", 21, 0), (2, 3, None, "202505", 30, 0), (2, 4, "20", "202505", 40, 0)])
    both = latest_stored_row(old.unionByName(new))
    assert sorted((r.nro_legaj, r.id) for r in both.collect()) == [(1, 2), (2, 2), (3, 2), (4, 2)]
    cells = compare_stored_rows(new, old, fields=["rem_total", "seguro"])
    assert cells.count() == 8
    assert cells.where("not coincide").count() == 2


def test_a_good_load_without_some_tax_ids_passes(spark):
    rows = stored(spark, [(1, 1, None, "202505", 10, 0), (1, 2, None, "202505", 20, 0), (1, 4, "20", "202505", 40, 0)]).withColumns({"tipo_oper": F.lit(1), "sac": F.lit(0)})
    checks = E.verify_load(rows, 3).first()
    assert checks.cuils_unicos and checks.filas_esperadas and checks.cuils_nulos == 2


def test_refused_rows_are_always_written(spark, sf001, tmp_path, monkeypatch):
    wide = F.when(F.col("nro_legaj") % 7 == 0, F.array(F.lit("rem_total"))).otherwise(F.array().cast("array<string>"))
    monkeypatch.setattr(E, "overflowing_columns", lambda: wide)
    table = str(tmp_path / "declaraciones")
    kept, counts = E.publish_period_counted(Sources(spark, sf001), DEFAULT_PERIOD, table, 1)
    assert glob.glob(f"{table}-rechazados/**/*.parquet", recursive=True) or not counts["desbordes"]
    if counts["desbordes"]:
        assert kept.count() + spark.read.parquet(f"{table}-rechazados").count() == counts["filas"]


def test_life_insurance_reaches_the_stored_row(spark, sf001, tmp_path):
    flagged = {r.nro_legaj for r in J.life_insurance_flag(spark, sf001).where("seguro_vida = 1").collect()}
    kept = J.publish_period(spark, sf001, table_dir=str(tmp_path / "t")).select("nro_legaj", "seguro").collect()
    assert {r.nro_legaj for r in kept if r.seguro} == flagged & {r.nro_legaj for r in kept} != set()


def test_leaves_count_inside_a_retroactive_run(spark, sf001):
    src = Sources(spark, sf001)
    opts = dataclasses.replace(B.RunOptions(), check_lic=True)
    on_leave = {r.nro_legaj for r in J.leave_flag(spark, sf001).collect()}
    rows = D.declaration_by_code(src, DEFAULT_PERIOD, opts, retro=True).rows.select("nro_legaj", "licencia", "codigorevista1").collect()
    found = {r.nro_legaj for r in rows if r.licencia == 1}
    assert found == on_leave & {r.nro_legaj for r in rows} != set()
    assert {r.codigorevista1 for r in rows if r.licencia == 1} == {13}


def test_the_month_reaches_the_scan_of_pay_lines(spark, sf001, capsys):
    J.period_pay_lines(spark, sf001).explain("formatted")
    assert "In(nro_liqui" in capsys.readouterr().out


def test_response_holds_every_record_by_default(spark, sf001):
    lines = J.run_response(spark, sf001).groupBy("tipo").count().collect()
    assert dict(map(tuple, lines))["legajo"] == J.declaration_by_tag(spark, sf001).count() > 100


def test_given_columns_match_in_any_case(spark):
    given = spark.createDataFrame([(1, "5.00")], "NRO_LEGAJ long, importebrutootraactividad string")
    assert float(conform(given, OTHER_JOB_INPUT).first().ImporteBrutoOtraActividad) == 5
    assert conform(given.withColumnRenamed("importebrutootraactividad", "CUIL"), EMPLOYEE_INPUT).first().cuit == "5.00"


@pytest.mark.parametrize("text, tags", [("{1,2}", [1, 2]), ("[1, 2]", [1, 2]), ("7", [7]), (None, []), ("a,3", [3])])
def test_tags_in_text(spark, text, tags):
    row = spark.createDataFrame([(text,)], "t string").select(parse_tags(T.StringType(), F.col("t")).alias("t")).first()
    assert row.t == tags


def test_csv_keeps_empty_text_nulls_and_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "a\nb"), (4, ' "x", y ')], "n int, t string")
    sinks.write_csv(rows, str(tmp_path / "csv"))
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect())) == sorted(map(tuple, rows.collect()))
