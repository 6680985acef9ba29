"""Submitted files read back, retroactive runs, own inputs, and rules worked out by hand."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from paydecl.functions.periods import DEFAULT_PERIOD, Period
from paydecl.operators import layouts
from paydecl.operators import measures as M
from paydecl.operators.bases import RunOptions, family_allowance_amount
from paydecl.plans import declaration_views as V
from paydecl.plans import exports as E
from paydecl.plans import imports as I
from paydecl.plans import jobs as J
from paydecl.sources.sinks import FIXED_WIDTH_OPTIONS
from paydecl.sources.versions import PeriodTable


def test_a_submitted_file_comes_back(spark, sf001, tmp_path):
    path, table = str(tmp_path / "presentado"), str(tmp_path / "t")
    lines = J.fixed_width_export(spark, sf001, out_dir=path).count()
    found = I.submitted_file_import(spark, path, DEFAULT_PERIOD, table)
    assert found.count() == lines > 100
    assert PeriodTable(spark, f"{table}-rechazados", "periodo_fiscal").read().count() == 0
    published = J.publish_period(spark, sf001, table_dir=str(tmp_path / "p"), profile="by_code")
    same = ["cuil", "conyuge", "cant_hijos", "cod_situacion", "porc_aporte", "cod_os", "rem_total", "rem_impo1", "prov", "sit_rev1", "sac",
            "vacaciones", "cant_dias_trab", "convencionado", "tipo_oper", "rem_dec_788", "cpto_no_remun", "seguro"]
    tidy = lambda df: df.select(*same, F.rtrim(F.substring("apnom", 1, 30)).alias("apnom")).withColumn("prov", F.rtrim("prov"))
    assert rows_of(tidy(found).collect()) == rows_of(tidy(published).collect())
    own = E.publish_period(J.Sources(spark, sf001), DEFAULT_PERIOD, str(tmp_path / "b"), 1, profile="by_code", record_bases=True)
    bases = ["cuil", "rem_impo2", "rem_impo3", "rem_impo4", "rem_impo5", "rem_impo6", "rem_imp7", "rem_imp9"]
    assert rows_of(found.select(*bases).collect()) == rows_of(own.select(*bases).collect())


def test_bad_lines_are_kept_with_their_reasons(spark, sf001, tmp_path):
    good = J.fixed_width_export(spark, sf001, out_dir=str(tmp_path / "a")).first().registro
    # made-up damage: a short line, letters in the gross amount, and the same good line twice
    damaged = good[:101] + "x" + good[102:]
    path = str(tmp_path / "b")
    spark.createDataFrame([(good,), (good,), (good[:-1],), (damaged,)], "registro string").write.options(**FIXED_WIDTH_OPTIONS).csv(path)
    table = str(tmp_path / "t")
    for _ in range(2):
        assert I.submitted_file_import(spark, path, DEFAULT_PERIOD, table).count() == 2
    refused = {r.linea: r.motivos for r in PeriodTable(spark, f"{table}-rechazados", "periodo_fiscal").read().collect()}
    assert refused[good[:-1]] == ["largo"] and len(refused) == 2 and len(refused[damaged]) == 1


def test_retro_declaration(spark, sf001):
    found = {r.nro_legaj: r for r in V.retro_declaration(spark, sf001).collect()}
    plain = {r.nro_legaj: r for r in J.declaration_by_code(spark, sf001).collect()}
    on_leave = {r.nro_legaj for r in J.leave_flag(spark, sf001).collect()} & {r.nro_legaj for r in J.employee_master(spark, sf001).collect()}
    assert {k for k, r in found.items() if r.licencia} == on_leave and set(found) == set(plain) | on_leave
    assert all((r.codigosituacion, r.codigorevista1, r.dias_trabajados) == (13, 13, 0) for r in found.values() if r.licencia)
    for key in set(plain) - on_leave:
        assert (found[key].bruto, found[key].codigosituacion, found[key].dias_trabajados) == (plain[key].IMPORTE_BRUTO, plain[key].codigosituacion, 30)


def test_own_inputs(spark):
    people = spark.createDataFrame([(1, "A"), (2, "B")], "NRO_LEGAJ long, Apyno string")
    tagged = lambda value, kind: spark.createDataFrame([(1, 10, 500, value), (9, 10, 5, value)], f"codn_conce_x long, Codn_Conce int, impp_conce int, tipos_grupos {kind}").withColumnRenamed("codn_conce_x", "nro_legaj")
    results = [rows_of(V.declaration_own_inputs(people, tagged(value, kind)).collect())
               for value, kind in (("{5}", "string"), ("[5]", "string"), (5, "int"), ([5], "array<int>"))]
    assert results[0] == results[1] == results[2] == results[3] and len(results[0]) == 1
    assert V.declaration_own_inputs(people, tagged(None, "string")).count() == 0
    with pytest.raises(ValueError, match="impp_conce"):
        V.declaration_own_inputs(people, tagged(5, "int").drop("impp_conce"))


def test_a_spouse_counts_once(spark):
    rows = spark.createDataFrame([(0, 0), (1, 0), (2, 3), (None, None)], "conyugue int, hijos int")
    amounts = [r[0] for r in rows.select(family_allowance_amount(F.col("hijos"), F.col("conyugue"), RunOptions())).collect()]
    assert amounts == [0, 500, 3500, 0]


def test_researcher_sac(spark):
    rows = spark.createDataFrame([(1001, "C", "INV "), (1001, "C", "INV"), (1001, "C", "inv "), (500, "SAC", "INV "), (500, "C", "INV "), (1001, "C", None)], "code int, kind string, staff string")
    found = [r[0] for r in rows.select(M.code_class(F.col("code"), F.col("kind"), F.lit(1), F.col("staff"))).collect()]
    assert found == ["SAC_INVESTIGADOR", "SAC_INVESTIGADOR", "SAC", "SAC_INVESTIGADOR", "OTROS", "SAC"]


def test_missing_tax_ids_are_stored_as_null(spark, sf001, tmp_path):
    without = J.employee_identity(spark, sf001).where("cuit is null").select("nro_legaj")
    kept = J.publish_period(spark, sf001, table_dir=str(tmp_path / "t"))
    missing = kept.where("cuil is null")
    assert missing.count() == kept.join(without, "nro_legaj").count() > 0 and kept.where("trim(cuil) = ''").count() == 0
    checks = J.verify_load(spark, sf001).first()
    assert checks.cuils_unicos and checks.cuils_nulos == missing.count()
    stats = J.stored_statistics(spark, str(tmp_path / "t")).first()
    assert stats.cuils == kept.count() - missing.count()


def test_publishing_without_a_gap_and_rerunning_refusals(spark, sf001, tmp_path, monkeypatch):
    table, src = str(tmp_path / "t"), J.Sources(spark, sf001)
    wide = F.when(F.col("nro_legaj") % 7 == 0, F.array(F.lit("rem_total"))).otherwise(F.array().cast("array<string>"))
    with monkeypatch.context() as patch:
        for module in (E, layouts):
            patch.setattr(module, "overflowing_columns", lambda: wide)
        for load in (1, 2):
            kept = E.publish_period(src, DEFAULT_PERIOD, table, load, mode="switch")
        refused = PeriodTable(spark, f"{table}-rechazados", "periodo_fiscal")
        first = refused.read().count()
        assert first == refused.read().select("nro_legaj").distinct().count() > 0
        assert {r.id for r in kept.select("id").distinct().collect()} == {2}
    E.publish_period(src, DEFAULT_PERIOD, table, 3, mode="switch")
    assert refused.read().count() < first and J.stored_period_inventory(spark, table).first().filas == E.read_stored(spark, table).count()


def test_both_audited_runs_declare_an_activity(spark, sf001):
    same = J.activity_code_audit(spark, sf001, other=DEFAULT_PERIOD).first()
    assert same.tasa_acuerdo == 100 and same.comparados == J.declaration_by_tag(spark, sf001).count()
    months = [{r.nro_legaj: r.TipoDeActividad for r in J.declaration_by_tag(spark, sf001, p).collect()} for p in (DEFAULT_PERIOD, Period(2025, 4))]
    both = months[0].keys() & months[1].keys()
    audit = J.activity_code_audit(spark, sf001).first()
    assert (audit.comparados, audit.coinciden) == (len(both), sum(months[0][k] == months[1][k] for k in both))
    assert len(set(months[1].values())) > 1
