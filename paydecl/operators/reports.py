"""Reports over declarations and source data: totals, statistics, profiles, top-k.

Every report is one or a few grouped aggregates. Global figures (the number of
employees, a whole-run total) enter other rows as scalar subqueries, never as a
cross join. Top-k reports sort by the measure and then by the key, so ties are
always broken the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.functions.identity import display_name, tax_id
from paydecl.functions.periods import Period, period_code
from paydecl.operators.bases import RunOptions
from paydecl.operators.caps import cap_employer, gross_after_caps
from paydecl.operators.extract import (
    empty_tags, concept_tag_pairs, employee_identity, period_lines, period_runs,
)
from paydecl.operators.measures import SUM_TYPE
from paydecl.session import partitions_for


def _zero_sum(c: str, dtype: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


# ---------------------------------------------------------------- over flat declarations
# These take the short-named flat declaration (nro_legaj, sac, b1, b2, dsac, gross).

def control_totals(valid: DataFrame) -> DataFrame:
    """Row count and sums of gross, base 1, base 2 and SAC; 0 when there are no rows."""
    return valid.agg(
        F.count(F.lit(1)).alias("filas"),
        _zero_sum("gross", "decimal(38,3)").alias("bruto"),
        _zero_sum("b1", "decimal(38,2)").alias("imponible_1"),
        _zero_sum("b2", "decimal(38,3)").alias("imponible_2"),
        _zero_sum("sac", "decimal(38,2)").alias("sac"),
    )


def approval_stats(rows: DataFrame, reportable: Column | None = None) -> DataFrame:
    """Employees kept and rejected by the reportable test, and the approval percentage."""
    ok = reportable if reportable is not None else (F.col("gross") + F.col("b1") + F.col("b2")) > 0
    stats = rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.coalesce(ok, F.lit(False))).alias("validos"))
    pct = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.round(F.col("validos") * 100 / F.col("total"), 2))
    return stats.select("total", "validos", (F.col("total") - F.col("validos")).alias("rechazados"),
                        pct.cast("decimal(5,2)").alias("porcentaje"))


def cap_impact(valid: DataFrame) -> DataFrame:
    """Employees hit by the employer SAC cap and the amount it removed; base before and after."""
    return valid.agg(
        F.count_if(F.col("dsac") > 0).alias("topados"),
        _zero_sum("dsac", "decimal(38,3)").alias("excedente"),
        _zero_sum("sac", "decimal(38,2)").alias("base_antes"),
        _zero_sum("b2", "decimal(38,3)").alias("base_despues"),
    )


# Plausibility rules: name and the condition that raises a finding.
def audit_rules() -> list[tuple[str, Column]]:
    return [
        ("bruto_menor_imponible", F.col("gross") < F.col("b1")),
        ("sac_no_positivo", (F.col("sac") <= 0) & (F.col("gross") > 0)),
        ("bruto_fuera_rango", (F.col("gross") < 0) | (F.col("gross") > 2000000)),
    ]


def business_rule_audit(valid: DataFrame, critical_share: float = 0.10) -> DataFrame:
    """One row per (rule, employee) finding; ``critico`` when employees with findings exceed the share of rows."""
    findings = valid.select(
        "nro_legaj",
        F.explode(F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                           for name, cond in audit_rules()]))).alias("regla"))
    flagged = findings.select("nro_legaj").distinct().agg(F.count(F.lit(1))).scalar()
    rows = valid.agg(F.count(F.lit(1))).scalar()
    return findings.select("regla", "nro_legaj", (flagged > rows * F.lit(critical_share)).alias("critico"))


def run_summary(rows: DataFrame, reportable: Column | None = None, slow_seconds: float | None = None) -> DataFrame:
    """One row: counts, totals of the reportable rows, mean gross and status."""
    ok = F.coalesce(reportable if reportable is not None else (F.col("gross") + F.col("b1") + F.col("b2")) > 0,
                    F.lit(False))
    s = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("validos"),
        F.coalesce(F.sum(F.when(ok, F.col("gross"))), F.lit(0)).cast("decimal(38,3)").alias("bruto"),
        F.coalesce(F.sum(F.when(ok, F.col("b1"))), F.lit(0)).cast("decimal(38,2)").alias("imponible_1"),
        F.coalesce(F.sum(F.when(ok, F.col("b2"))), F.lit(0)).cast("decimal(38,3)").alias("imponible_2"),
        F.coalesce(F.sum(F.when(ok, F.col("sac"))), F.lit(0)).cast("decimal(38,2)").alias("sac"),
    )
    rech = F.col("total") - F.col("validos")
    return s.select(
        "total", "validos", rech.alias("rechazados"), "bruto", "imponible_1", "imponible_2", "sac",
        (F.col("bruto").cast("double") / F.greatest(F.col("validos"), F.lit(1))).alias("promedio_bruto"),
        F.when(rech == 0, F.lit("exitoso")).otherwise(F.lit("con_observaciones")).alias("estado"),
    )


def declaration_period_stats(valid_with_cuit: DataFrame) -> DataFrame:
    """Rows, distinct tax ids, gross distribution, base and SAC totals of one period's declarations."""
    return valid_with_cuit.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("cuit").alias("cuits"),
        _zero_sum("gross", "decimal(38,3)").alias("bruto_total"),
        F.avg(F.col("gross").cast("double")).alias("bruto_medio"),
        F.min("gross").cast("decimal(28,3)").alias("bruto_min"),
        F.max("gross").cast("decimal(28,3)").alias("bruto_max"),
        _zero_sum("b1", "decimal(38,2)").alias("imponible_total"),
        _zero_sum("sac", "decimal(38,2)").alias("sac_total"),
    )


def flat_all_periods(dh01: DataFrame, dh21: DataFrame, dh22: DataFrame, opts: RunOptions | None = None) -> DataFrame:
    """Reportable flat declarations of every period with runs, in one job.

    Grouping by (period, employee) instead of employee alone computes all months
    at once. Employees without lines in a period are never reportable there, so
    only the lines' employees (present in the employee table) are considered.
    """
    opts = opts or RunOptions()
    runs = dh22.where(F.col("sino_genimp") == F.lit(True)).select("nro_liqui", "per_liano", "per_limes")
    lines = (dh21.where(F.col("codn_conce") > 0)
             .select("id_liquidacion", "nro_liqui", "nro_legaj", "impp_conce").distinct()
             .join(runs, "nro_liqui")
             .join(dh01.select("nro_legaj"), "nro_legaj", "left_semi"))
    sums = lines.groupBy("per_liano", "per_limes", "nro_legaj").agg(
        F.coalesce(F.sum("impp_conce"), F.lit(0)).cast(SUM_TYPE).alias("sac"))
    from paydecl.functions.money import WORK, lit_money
    ce_sac = lit_money(opts.sac_cap("patronal"))
    dsac = F.greatest(F.col("sac").cast(WORK) - ce_sac, F.lit(0).cast(WORK)) if opts.trunca_tope \
        else F.lit(0).cast(WORK)
    out = sums.withColumn("dsac", dsac.cast("decimal(28,3)"))
    out = out.withColumns({"b1": F.col("sac"), "b2": (F.col("sac") - F.col("dsac")).cast("decimal(28,3)")})
    out = out.withColumn("gross", F.col("b2"))
    return out.where(F.col("gross") + F.col("b1") + F.col("b2") > 0)


def declaration_period_inventory(dh01: DataFrame, dh21: DataFrame, dh22: DataFrame,
                                 opts: RunOptions | None = None) -> DataFrame:
    """Per period with reportable declarations: row count and tax id range, newest first."""
    flat = flat_all_periods(dh01, dh21, dh22, opts)
    ids = employee_identity(dh01).select("nro_legaj", "cuit")
    return (flat.join(ids, "nro_legaj", "left")
            .groupBy("per_liano", "per_limes")
            .agg(F.count(F.lit(1)).alias("filas"), F.min("cuit").alias("cuit_min"), F.max("cuit").alias("cuit_max"))
            .select(period_code(F.col("per_liano"), F.col("per_limes")).alias("periodo"),
                    "filas", "cuit_min", "cuit_max")
            .orderBy(F.desc("periodo")))


# ---------------------------------------------------------------- source profiles

# Declaration codes counted by code_distributions, with the master column they come from.
DISTRIBUTION_FIELDS = ["codigoactividad", "codigosituacion", "codigocondicion", "codigozona", "regimen", "estado"]


def code_distributions(master: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Frequencies of code values across employees, one row per (field, value); nulls left out."""
    fields = fields or DISTRIBUTION_FIELDS
    long = master.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("campo"), F.col(f).cast("string").alias("valor")) for f in fields])).alias("kv"))
    return (long.where(F.col("kv.valor").isNotNull())
            .groupBy(F.col("kv.campo").alias("campo"), F.col("kv.valor").alias("valor"))
            .agg(F.count(F.lit(1)).alias("cantidad")))


def extraction_profile(dh01: DataFrame, lines: DataFrame) -> DataFrame:
    """Two rows: the employee input (rows, employees) and the period lines (rows, employees,
    lines per employee, total amount)."""
    emp = dh01.agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("nro_legaj").alias("legajos"))
    emp = emp.select(F.lit("legajos").alias("entrada"), "filas", "legajos",
                     F.lit(None).cast("double").alias("lineas_media"), F.lit(None).cast("bigint").alias("lineas_min"),
                     F.lit(None).cast("bigint").alias("lineas_max"), F.lit(None).cast(SUM_TYPE).alias("importe_total"))
    per = lines.groupBy("nro_legaj").agg(F.count(F.lit(1)).alias("n"), F.sum("impp_conce").alias("imp"))
    lin = per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("filas"),
        F.count(F.lit(1)).alias("legajos"),
        F.avg(F.col("n").cast("double")).alias("lineas_media"),
        F.min("n").cast("bigint").alias("lineas_min"), F.max("n").cast("bigint").alias("lineas_max"),
        F.sum("imp").cast(SUM_TYPE).alias("importe_total"),
    ).select(F.lit("conceptos").alias("entrada"), "filas", "legajos", "lineas_media", "lineas_min",
             "lineas_max", "importe_total")
    return emp.unionByName(lin)


def source_period_profile(dh21: DataFrame, dh22: DataFrame) -> DataFrame:
    """Per period with lines (any run): distinct lines, employees, concepts and the employee key range.

    Copies of a line share its id, so few columns tell lines apart. The lines are dealt by
    employee once, a bounded number to each task, and counted there by employee and concept;
    both distinct counts start from those counts.
    """
    period = ["per_liano", "per_limes"]
    dealt = dh21.select("id_liquidacion", "nro_liqui", "nro_legaj", "codn_conce").repartition(partitions_for(dh21), "nro_legaj")
    lines = dealt.distinct().join(dh22.select("nro_liqui", *period), "nro_liqui")
    counts = lines.groupBy(*period, "nro_legaj", "codn_conce").agg(F.count(F.lit(1)).alias("n"))
    people = counts.groupBy(*period, "nro_legaj").agg(F.sum("n").alias("n")).groupBy(*period).agg(
        F.sum("n").alias("lineas"), F.count("nro_legaj").alias("legajos"), F.min("nro_legaj").alias("legajo_min"), F.max("nro_legaj").alias("legajo_max"))
    concepts = counts.groupBy(*period, "codn_conce").agg(F.sum("n").alias("n")).groupBy(*period).agg(F.count_if(F.col("n") > 0).alias("conceptos"))
    return people.join(concepts, period).select(*period, "lineas", "legajos", "conceptos", "legajo_min", "legajo_max")


def period_coverage(dh01: DataFrame, dh21: DataFrame, dh22: DataFrame) -> DataFrame:
    """Per period, the share of employees with at least one line in any of its runs.

    The lines are dealt by employee, a bounded number to each task, where they shrink to the
    employee's periods before they meet the employee table. That table is dealt in the same way:
    a broadcast would put all employees into the memory of every task.
    """
    tasks = partitions_for(dh21)
    employees = dh01.select("nro_legaj").repartition(tasks, "nro_legaj").distinct()
    total = dh01.agg(F.count(F.lit(1))).scalar()
    runs = dh22.select("nro_liqui", "per_liano", "per_limes")
    present = (dh21.select("nro_liqui", "nro_legaj").repartition(tasks, "nro_legaj").join(runs, "nro_liqui")
               .select("per_liano", "per_limes", "nro_legaj").distinct()
               .join(employees.hint("shuffle_hash"), "nro_legaj"))
    cov = present.groupBy("per_liano", "per_limes").agg(F.count(F.lit(1)).alias("con_lineas"))
    return cov.select("per_liano", "per_limes", total.alias("empleados"), "con_lineas",
                      (F.col("con_lineas") * 100.0 / total).cast("double").alias("cobertura"))


def latest_usable_period(coverage: DataFrame, recent: int = 5, threshold: float = 50.0) -> DataFrame:
    """Of the ``recent`` newest periods, the newest whose coverage is above ``threshold``."""
    newest = coverage.orderBy(F.desc("per_liano"), F.desc("per_limes")).limit(recent)
    return (newest.where(F.col("cobertura") > threshold)
            .orderBy(F.desc("per_liano"), F.desc("per_limes")).limit(1)
            .select("per_liano", "per_limes", "cobertura"))


def key_integrity(dh01: DataFrame, lines: DataFrame) -> DataFrame:
    """Employee keys only in the employee table, only in the period lines, and in both."""
    a = dh01.select("nro_legaj").distinct().withColumn("_a", F.lit(True))
    b = lines.select("nro_legaj").distinct().withColumn("_b", F.lit(True))
    both = a.join(b, "nro_legaj", "full_outer")
    return both.agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("solo_legajos"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNotNull()).alias("solo_conceptos"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("ambos"),
    )


# ---------------------------------------------------------------- top-k

def first_employees(dh01: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` employees with the smallest employee numbers, with tax id and name."""
    return employee_identity(dh01).orderBy("nro_legaj").limit(n)


def top_concepts(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` concepts with the largest total pay; ties to the smaller code."""
    per = lines.groupBy("codn_conce").agg(F.count(F.lit(1)).alias("lineas"),
                                          _zero_sum("impp_conce", "decimal(28,2)").alias("total"))
    return per.orderBy(F.desc("total"), F.asc("codn_conce")).limit(k)


def top_employees(lines: DataFrame, n: int = 10, min_lines: int = 2) -> DataFrame:
    """Employees with the most positive lines (at least ``min_lines``), then larger total, then key."""
    per = (lines.where(F.col("impp_conce") > 0).groupBy("nro_legaj")
           .agg(F.count(F.lit(1)).alias("lineas"), _zero_sum("impp_conce", "decimal(28,2)").alias("total")))
    return (per.where(F.col("lineas") >= min_lines)
            .orderBy(F.desc("lineas"), F.desc("total"), F.asc("nro_legaj")).limit(n))


def top_tags(lines: DataFrame, dh16: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` tags carried by most period lines; ties to the smaller tag.

    Lines are counted per concept first, so only one row per concept meets the tags.
    """
    per_concept = lines.groupBy("codn_conce").agg(F.count(F.lit(1)).alias("n"))
    per_tag = (per_concept.join(concept_tag_pairs(dh16), "codn_conce")
               .groupBy("tag").agg(F.sum("n").cast("bigint").alias("lineas")))
    return per_tag.orderBy(F.desc("lineas"), F.asc("tag")).limit(k)


# ---------------------------------------------------------------- over wide declarations

def declaration_control_totals(valid: DataFrame) -> DataFrame:
    """Totals of reportable wide declarations: gross and bases 1, 2, 4, 5, 6, 8 (REM), 9 and SAC."""
    fields = {"bruto": "IMPORTE_BRUTO", "imponible_1": "IMPORTE_IMPON", "imponible_2": "ImporteImponiblePatronal",
              "imponible_4": "ImporteImponible_4", "imponible_5": "ImporteImponible_5",
              "imponible_6": "ImporteImponible_6", "imponible_8": "Remuner78805",
              "imponible_9": "importeimponible_9", "sac": "ImporteSAC"}
    return valid.agg(F.count(F.lit(1)).alias("filas"),
                     *[_zero_sum(src, "decimal(38,3)").alias(name) for name, src in fields.items()])


def declaration_approval_stats(rows: DataFrame) -> DataFrame:
    """Kept and rejected counts of a wide declaration run (``reportable`` column) and reasons."""
    ok = F.col("reportable")
    amounts = (F.coalesce(F.col("IMPORTE_BRUTO"), F.lit(0)) + F.coalesce(F.col("IMPORTE_IMPON"), F.lit(0))
               + F.coalesce(F.col("ImporteImponiblePatronal"), F.lit(0))) > 0
    special = F.coalesce(F.col("codigosituacion").isin(5, 11, 14), F.lit(False))
    stats = rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("validos"),
                     F.count_if(ok & amounts).alias("por_importes"), F.count_if(ok & ~amounts & special)
                     .alias("por_situacion"))
    pct = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.round(F.col("validos") * 100 / F.col("total"), 2))
    return stats.select("total", "validos", (F.col("total") - F.col("validos")).alias("rechazados"),
                        pct.cast("decimal(5,2)").alias("porcentaje"), "por_importes", "por_situacion")


def calculation_stats(rows: DataFrame) -> DataFrame:
    """Counts by operation type, rows with a differential base, totals of bases 4 and 9."""
    return rows.agg(
        F.count_if(F.col("TipoDeOperacion") == 1).alias("tipo_1"),
        F.count_if(F.col("TipoDeOperacion") == 2).alias("tipo_2"),
        F.count_if(F.col("ImporteImponible_6") > 0).alias("con_imponible_6"),
        _zero_sum("ImporteImponible_4", "decimal(38,3)").alias("total_imponible_4"),
        _zero_sum("importeimponible_9", "decimal(38,3)").alias("total_imponible_9"),
    )


def wide_cap_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Employees whose base 1 or employer base the caps reduced, and by how much."""
    b = before.select("nro_legaj", F.col("IMPORTE_IMPON").alias("b1_antes"),
                      F.col("ImporteImponiblePatronal").alias("b2_antes"), F.col("IMPORTE_BRUTO").alias("bruto_antes"))
    a = after.select("nro_legaj", F.col("IMPORTE_IMPON").alias("b1_despues"),
                     F.col("ImporteImponiblePatronal").alias("b2_despues"),
                     F.col("IMPORTE_BRUTO").alias("bruto_despues"))
    j = b.join(a, "nro_legaj")
    return j.agg(
        F.count_if(F.col("b2_despues") < F.col("b2_antes")).alias("topados_patronal"),
        F.count_if(F.col("b1_despues") < F.col("b1_antes")).alias("topados_personal"),
        _zero_sum(F.col("b2_antes") - F.col("b2_despues"), "decimal(38,3)").alias("excedente_patronal"),
        _zero_sum(F.col("b1_antes") - F.col("b1_despues"), "decimal(38,3)").alias("cambio_imponible_1"),
        _zero_sum(F.col("bruto_antes") - F.col("bruto_despues"), "decimal(38,3)").alias("cambio_bruto"),
    )
