"""Declaration rules on small inputs built here, with hand-derived expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paydecl.functions.periods import Period
from paydecl.operators import bases as B
from paydecl.operators import caps as C
from paydecl.operators import leaves as L
from paydecl.operators.measures import tag_measures
from paydecl.operators.reconcile import Tolerances, reconcile_cells, reconcile_summary


def d(x) -> Decimal:
    return Decimal(str(x))


def test_multi_tag_lines_count_once_per_tag(spark):
    tag_sets = [[4, 29, 89], [4, 25, 89], [4, 30, 89], [4, 6, 30, 89], [4, 33, 68], [4, 5], [4, 58], [4, 77], [4]]
    dh16 = spark.createDataFrame([(100 + i, g, t) for i, tags in enumerate(tag_sets) for g, t in enumerate(tags)],
                                 "codn_conce int, codn_grupo int, codn_tipogrupo int")
    lines = spark.createDataFrame([(i, 1, 100 + i, d("1000.00"), "DOCE") for i in range(len(tag_sets))],
                                  "id_liquidacion bigint, nro_legaj bigint, codn_conce int, impp_conce decimal(18,2), "
                                  "codigoescalafon string")
    m = tag_measures(lines, dh16).first()
    assert m["ImporteAdicionales"] == 8000
    assert m["ImporteHorasExtras"] == m["ImporteZonaDesfavorable"] == m["ImportePremios"] == m["ImporteNoRemun"] == 1000
    assert m["SeguroVidaObligatorio"] == 1
    df = B.base_amounts(tag_measures(lines, dh16).withColumn("SACInvestigador", F.lit(0)), B.RunOptions()).first()
    assert df["Remuner78805"] == 11000 and df["IMPORTE_BRUTO"] == 12000


REAL = B.RunOptions(tope_patronal=d("3245240.49"), tope_personal=d("3245240.49"), tope_otros=d("3245240.49"),
                    categorias_diferenciales=())

# employee, SAC, extras, overtime, NR, OG, OS, B6 -> B1, B2, B4, GROSS, DSAC, DIMP
CAP_CASES = [
    (1, 5000000, 1000000, 500000, 100000, 0, 0, 0, "3122620.245", "3122620.245", "-254759.51", "3222620.245", "3377379.755", "0"),
    (2, 2000000, 3000000, 500000, 200000, 0, 0, 0, "4867860.735", "4867860.735", "4490480.98", "5067860.735", "377379.755", "254759.51"),
    (3, 1000000, 800000, 200000, 150000, 2000000, 800000, 0, "1822620.245", "2000000", "1822620.245", "2150000", "0", "0"),
    (4, 500000, 2000000, 300000, 100000, 0, 0, 0, "2800000", "2800000", "2800000", "2900000", "0", "0"),
    (5, 800000, 1200000, 400000, 120000, 0, 0, 1500000, "0", "2400000", "900000", "2520000", "0", "0"),
    (110830, 5000000, 500000, 200000, 100000, 0, 0, 0, "2322620.245", "2322620.245", "-1054759.51", "2422620.245", "3377379.755", "0"),
    (110831, 1000000, 5000000, 200000, 100000, 0, 0, 0, "4245240.49", "4245240.49", "4245240.49", "4345240.49", "0", "1954759.51"),
    (110832, 500000, 800000, 200000, 100000, 0, 0, 0, "1500000", "1500000", "1500000", "1600000", "0", "0"),
]


def test_caps_in_order(spark):
    rows = [(c[0], d(c[1]), d(c[2]), d(c[3]), d(c[4]), d(c[5]), d(c[6]), d(c[7])) for c in CAP_CASES]
    df = spark.createDataFrame(rows, "nro_legaj bigint, ImporteSAC decimal(28,3), extras decimal(28,3), "
                                     "ImporteHorasExtras decimal(28,3), ImporteNoRemun decimal(28,3), "
                                     "ImporteBrutoOtraActividad decimal(28,3), ImporteSACOtraActividad decimal(28,3), "
                                     "ImporteImponible_6 decimal(28,3)")
    b2 = F.col("ImporteSAC") + F.col("extras") + F.col("ImporteHorasExtras")
    df = B.step(df, {"ImporteImponiblePatronal": b2, "IMPORTE_IMPON": b2, "ImporteSACPatronal": F.col("ImporteSAC"),
                     "ImporteSACNoDocente": F.col("ImporteSAC"), "ImporteImponibleSinSAC": b2 - F.col("ImporteSAC"),
                     "IMPORTE_BRUTO": b2 + F.col("ImporteNoRemun"), "TipoDeOperacion": F.lit(1)})
    out = {r["nro_legaj"]: r for r in C.capped_bases(df, REAL).collect()}
    for c in CAP_CASES:
        r = out[c[0]]
        got = [r["IMPORTE_IMPON"], r["ImporteImponiblePatronal"], r["ImporteImponible_4"], r["IMPORTE_BRUTO"],
               r["DiferenciaSACImponibleConTope"], r["DiferenciaImponibleConTope"]]
        assert got == [d(x) for x in c[8:]], c[0]


def test_differential_split_and_salary_plus_extras(spark):
    df = spark.createDataFrame([(1001, d(80000), d(21000), d(0)), (1002, d(60000), d(9000), d(20000))],
                               "nro_legaj bigint, rem decimal(28,3), ImporteAdicionales decimal(28,3), "
                               "ImporteImponible_6 decimal(28,3)")
    opts = B.RunOptions(porc_diferencial=d(100))
    df = B.base_amounts(df, opts, remuneration=F.col("rem"))
    df = B.salary_plus_extras_stage(B.differential_split(df, opts))
    out = {r["nro_legaj"]: r for r in df.collect()}
    assert (out[1001]["TipoDeOperacion"], out[1001]["IMPORTE_IMPON"], out[1001]["ImporteImponible_4"],
            out[1001]["ImporteSueldoMasAdicionales"]) == (1, 80000, 80000, 59000)
    assert (out[1002]["TipoDeOperacion"], out[1002]["IMPORTE_IMPON"], out[1002]["ImporteImponible_4"],
            out[1002]["ImporteSueldoMasAdicionales"]) == (2, 40000, 60000, 51000)


def test_reportable_filter_with_leave_check(spark):
    df = spark.createDataFrame(
        [(1001, d(100000), d(80000), 1, 0), (1002, d(0), d(0), 1, 0), (1003, d(50000), d(40000), 5, 0),
         (1004, d(0), d(0), 13, 1), (1005, d(30000), d(25000), 14, 0)],
        "nro_legaj bigint, IMPORTE_BRUTO decimal(28,3), IMPORTE_IMPON decimal(28,3), codigosituacion int, licencia int")
    df = df.withColumn("ImporteImponiblePatronal", F.col("IMPORTE_IMPON")).withColumn("ImporteSAC", F.lit(0))
    kept = df.where(B.reportable_flag(df, "by_tag", check_lic=True)).select("nro_legaj").collect()
    assert sorted(r[0] for r in kept) == [1001, 1003, 1004, 1005]


def test_leaves_and_positions_in_may(spark):
    import datetime as dt
    D = dt.date
    dh03 = spark.createDataFrame([(1, 1, "ABC", D(2020, 1, 1), None), (2, 2, "ABC", D(2025, 5, 10), D(2025, 5, 20)),
                                  (3, 3, "ABC", D(2020, 1, 1), None), (4, 4, "ABC", D(2020, 1, 1), None)],
                                 "nro_cargo bigint, nro_legaj bigint, codc_categ string, fec_alta date, fec_baja date")
    dh05 = spark.createDataFrame([(1, 1, None, 10, D(2025, 4, 20), D(2025, 5, 5)), (2, None, 2, 20, D(2025, 5, 12), None),
                                  (3, None, 3, 30, D(2025, 5, 15), D(2025, 5, 18)), (4, None, 4, 30, D(2025, 4, 1), D(2025, 5, 10))],
                                 "nro_licencia bigint, nro_legaj bigint, nro_cargo bigint, nrovarlicencia int, "
                                 "fec_desde date, fec_hasta date")
    dl02 = spark.createDataFrame([(10, False, True, d(100), "v10"), (20, False, True, d(100), "v20"),
                                  (30, False, False, d(0), "v30")],
                                 "nrovarlicencia int, es_maternidad boolean, es_remunerada boolean, "
                                 "porcremuneracion decimal(5,2), desc_varlic string")
    may = Period(2025, 5)
    paid = sorted(tuple(r) for r in L.paid_leaves(dh05, dl02, dh03, may, [10], [20]).collect())
    assert paid == [(1, 1, 5, True, 12), (2, 12, 31, False, 51)]
    assert sorted(r[0] for r in L.blocked_positions(dh05, dl02, may).collect()) == [3, 4]
    assert sorted(r["nro_cargo"] for r in L.positions_without_leave(dh03, dh05, dl02, may).collect()) == [1, 2]
    held = [tuple(r) for r in L.positions_with_leave(dh03, dh05, dl02, may).select(
        "nro_cargo", "inicio_lic", "final_lic", "condicion").collect()]
    assert held == [(3, 15, 18, 13)]
    limits = {r["nro_legaj"]: (r["minimo"], r["maximo"]) for r in L.position_limits(dh03, may).collect()}
    assert limits == {1: (1, 31), 2: (10, 20), 3: (1, 31), 4: (1, 31)}
    assert L.position_timeline(dh03, dh05, dl02, may).count() == 7


@pytest.mark.parametrize("tol,matches,rate,verdict", [(Tolerances(0.01, 0), 6, 66.67, "critico"),
                                                      (Tolerances(0.10, 1), 9, 100.0, "excelente")])
def test_reconciliation_cells(spark, tol, matches, rate, verdict):
    schema = "nro_legaj bigint, IMPORTE_BRUTO decimal(12,2), TipoDeOperacion int"
    left = spark.createDataFrame([(1, d("100.00"), 1), (2, d("200.00"), 1), (3, d("300.00"), 2)], schema)
    right = spark.createDataFrame([(1, d("100.02"), 1), (2, d("199.99"), 2), (3, d("300.05"), 2)], schema)
    cells = reconcile_cells(left, right, tol=tol)
    assert cells.count() == 9
    assert cells.where(F.col("clase") == "exacto").count() == 5
    s = reconcile_summary(left, right, tol=tol).first()
    assert (s["coincidencias"], s["tasa_coincidencia"], s["veredicto"]) == (matches, rate, verdict)
    assert (s["solo_a"], s["solo_b"]) == (0, 0)
