"""Declarations from inputs that the caller hands over, and outputs beside the declared rows."""

from pyspark.sql import functions as F

from helpers import rows_of
from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.plans import declarations as D
from paydecl.plans import exports as E
from paydecl.plans import jobs as J
from paydecl.sources.tables import Sources


def test_given_inputs_give_the_declaration_of_the_tables(spark, sf001):
    src = Sources(spark, sf001)
    found = D.extract_inputs(src, DEFAULT_PERIOD)
    given = D.given_inputs(found.legajos.toDF(*map(str.upper, found.legajos.columns)), found.conceptos, found.otra_actividad)
    for declare in (D.declaration_by_tag, D.declaration_by_code):
        tables, own = declare(src, DEFAULT_PERIOD).valid, declare(src, DEFAULT_PERIOD, inputs=given).valid
        assert rows_of(own.select(*tables.columns).collect()) == rows_of(tables.collect())


def test_overtime_hours_fit_the_record(spark, sf001):
    hours = J._lines(Sources(spark, sf001), DEFAULT_PERIOD, ["nro_legaj", "codn_conce", "nov1_conce"])
    overtime = Sources(spark, sf001).dh16.where("codn_tipogrupo = 24").select("codn_conce").distinct()
    expected = {r.nro_legaj: r.n for r in hours.join(overtime, "codn_conce").groupBy("nro_legaj").agg(F.sum("nov1_conce").alias("n")).collect()}
    declared = D.declaration_by_tag(Sources(spark, sf001), DEFAULT_PERIOD).rows.select("nro_legaj", "CantidadHorasExtras").collect()
    assert expected and all(r.CantidadHorasExtras == (expected.get(r.nro_legaj) or 0) for r in declared)


def test_flat_declaration_writes_rejects_and_totals(spark, odd, tmp_path):
    valid, rejected, totals = E.flat_outputs(Sources(spark, odd), DEFAULT_PERIOD, str(tmp_path / "plana"))
    whole = D.declaration_flat_rows(Sources(spark, odd), DEFAULT_PERIOD).rows
    assert rows_of(valid.collect()) == rows_of(J.D.declaration_flat(Sources(spark, odd), DEFAULT_PERIOD).collect())
    assert rejected.count() and valid.count() + rejected.count() == whole.count()
    assert rows_of(totals.collect()) == rows_of(J.control_totals(spark, odd).collect())


def test_both_profiles_share_one_set_of_lines(spark, sf001):
    a, b = J._profile_runs(spark, sf001, DEFAULT_PERIOD)
    both = a.select("nro_legaj", "IMPORTE_BRUTO").join(b.select("nro_legaj", F.col("IMPORTE_BRUTO").alias("b")), "nro_legaj")
    both.collect()
    plan = both._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert sum("FileScan" in line and "dh21" in line for line in plan.splitlines()) == 1
