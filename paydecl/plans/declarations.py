"""The monthly declaration jobs.

Three profiles classify pay differently:

``by_tag``   lines classified by the tags of their concept's groups (the canonical profile);
``by_code``  lines classified by concept-code ranges, with status slots, final
             adjustments and the complete 49-field record;
``flat``     all counting pay of an employee taken as thirteenth salary, employer cap only.

Each returns a :class:`Declaration`: every employee's row with a ``reportable``
flag, from which the reported rows, the rejects and the control totals are all
derived lazily. The plan shuffles the pay lines twice (de-duplication, then the
per-employee aggregate, both with map-side combining) and joins everything else
on the employee key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.functions.money import zero, money
from paydecl.functions.periods import Period
from paydecl.operators import bases as B
from paydecl.operators import caps as C
from paydecl.operators.conform import (
    EMPLOYEE_INPUT, EXEMPT_INPUT, HEALTH_PLAN_INPUT, LINE_INPUT, OTHER_JOB_INPUT, conform, empty_input,
)
from paydecl.operators.extract import (
    employee_master, health_plan_codes, latest_other_job, period_lines, period_pay_lines,
)
from paydecl.operators.leaves import leave_flag
from paydecl.operators.measures import (
    DECLARATION_LINE_COLUMNS, attach_measures, code_class_pivot, tag_measures,
)
from paydecl.sources.tables import Sources


@dataclass
class Inputs:
    """The four declaration inputs of a period."""

    legajos: DataFrame
    conceptos: DataFrame
    otra_actividad: DataFrame
    obra_social: DataFrame
    exentos: DataFrame | None = None  # employees without personal contributions; by default from the positions


def extract_inputs(src: Sources, period: Period, regime_code: str = "REPA",
                   employees: DataFrame | None = None) -> Inputs:
    """Employee master, the period's pay lines with tags, latest other-job income and health-plan codes.

    ``employees`` restricts the run to a cohort (any subset of the employee table);
    the other inputs follow it through semi-joins.
    """
    dh01 = employees if employees is not None else src.dh01
    legajos = employee_master(dh01, src.dh02, src.dha8, regime_code)
    lines = period_pay_lines(src.dh21, src.dh22, src.dh12, src.dh16, period)
    other = latest_other_job(src.dhe9, period)
    if employees is not None:
        keys = dh01.select("nro_legaj")
        lines = lines.join(keys, "nro_legaj", "left_semi")
        other = other.join(keys, "nro_legaj", "left_semi")
    return Inputs(legajos, lines, other, health_plan_codes(dh01))


def given_inputs(legajos: DataFrame, conceptos: DataFrame, otra_actividad: DataFrame | None = None,
                 obra_social: DataFrame | None = None, exentos: DataFrame | None = None) -> Inputs:
    """Declaration inputs from the caller's own frames.

    Columns match whatever their case and are cast to the types a declaration needs; absent
    columns take their defaults and absent frames are empty. Pay lines are taken as they
    are, so they must be those of one period, without repeats.
    """
    spark = legajos.sparkSession
    return Inputs(
        conform(legajos, EMPLOYEE_INPUT), conform(conceptos, LINE_INPUT, ("nro_legaj", "codn_conce", "impp_conce")),
        empty_input(spark, OTHER_JOB_INPUT) if otra_actividad is None else conform(otra_actividad, OTHER_JOB_INPUT),
        empty_input(spark, HEALTH_PLAN_INPUT) if obra_social is None else conform(obra_social, HEALTH_PLAN_INPUT),
        None if exentos is None else conform(exentos, EXEMPT_INPUT))


@dataclass
class Declaration:
    """Result of a declaration run."""

    rows: DataFrame          # every employee, with the boolean column ``reportable``
    profile: str

    @property
    def valid(self) -> DataFrame:
        return self.rows.where(F.col("reportable")).drop("reportable")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where(~F.col("reportable")).drop("reportable")

    def control_totals(self) -> DataFrame:
        from paydecl.operators.reports import declaration_control_totals
        return declaration_control_totals(self.valid)

    def approval_stats(self) -> DataFrame:
        from paydecl.operators.reports import declaration_approval_stats
        return declaration_approval_stats(self.rows)


def _employees(src: Sources, employees: DataFrame | None, regime_code: str,
               leaves_in: Period | None = None) -> DataFrame:
    """The employee master; ``licencia`` is 1 for those with a leave in the month ``leaves_in``."""
    master = employee_master(employees if employees is not None else src.dh01, src.dh02, src.dha8, regime_code)
    if leaves_in is None:
        return master
    flags = leave_flag(src.dh05, src.dh03, leaves_in)
    return master.drop("licencia").join(flags, "nro_legaj", "left").fillna(0, ["licencia"])


def _restrict(lines: DataFrame, employees: DataFrame | None) -> DataFrame:
    return lines if employees is None else lines.join(employees.select("nro_legaj"), "nro_legaj", "left_semi")


def by_tag_stages(src: Sources | None, period: Period | None, opts: B.RunOptions | None = None,
                  employees: DataFrame | None = None, regime_code: str = "REPA",
                  inputs: Inputs | None = None, rules: dict[str, list[int]] | None = None) -> dict[str, DataFrame]:
    """Every stage of the tag profile, in order, as lazy frames (all employees).

    Keys: ``measures``, ``base_amounts``, ``other_job``, ``differential_split``,
    ``settings``, ``family_allowance``, ``injury_base``, ``salary_plus_extras``,
    ``range_corrections``, ``capped_bases``.
    """
    opts = opts or B.RunOptions()
    if inputs is None:
        legajos = _employees(src, employees, regime_code, period if opts.check_lic else None)
        measures = tag_measures(_restrict(period_lines(src.dh21, src.dh22, period, DECLARATION_LINE_COLUMNS), employees), src.dh16, rules)
    else:
        legajos, measures = inputs.legajos, tag_measures(inputs.conceptos, rules=rules)
    exempt = inputs.exentos if inputs else None
    if exempt is None and opts.categorias_diferenciales:
        exempt = C.exempt_employees(src.dh03, period, opts.categorias_diferenciales)
    other_job = inputs.otra_actividad if inputs else latest_other_job(src.dhe9, period)
    return tag_stages(attach_measures(legajos, declared_measures(measures, opts)), opts, other_job, exempt,
                      inputs.obra_social if inputs else None)


def declared_measures(measures: DataFrame, opts: B.RunOptions) -> DataFrame:
    """The measures as the declaration has them: overtime in hours, its amount beside it."""
    if not opts.as_written:
        measures = measures.withColumns({"ImporteCantidadHorasExtras": F.col("CantidadHorasExtras"), "CantidadHorasExtras": F.col("HorasExtras")})
    return measures.drop("HorasExtras", "lineas_inv")


def tag_stages(df: DataFrame, opts: B.RunOptions, other_job: DataFrame, exempt: DataFrame | None,
               health_plans: DataFrame | None = None) -> dict[str, DataFrame]:
    """The stages of :func:`by_tag_stages` from employees with their measures.

    The rows may belong to several periods or runs at once; side inputs then join on the
    row keys that they share with them.
    """
    st: dict[str, DataFrame] = {}
    df = df.withColumns({"SACInvestigador": zero(), "IMPORTE_VOLUN": zero(), "IMPORTE_ADICI": zero(),
                         "PrioridadTipoDeActividad": F.coalesce("PrioridadTipoDeActividad", F.lit(0))})
    st["measures"] = df
    df = st["base_amounts"] = B.base_amounts(df, opts)
    if not opts.as_written:
        df = B.attach_other_job(df, other_job)
    df = st["other_job"] = B.attach_health_plan(df, health_plans)
    df = st["differential_split"] = B.differential_split(df, opts)
    df = st["settings"] = B.apply_settings(df, opts)
    df = st["family_allowance"] = B.family_allowance(df, opts)
    df = st["injury_base"] = B.injury_base(df, opts)
    df = st["salary_plus_extras"] = B.salary_plus_extras_stage(df)
    df = st["range_corrections"] = B.range_corrections(df)
    st["capped_bases"] = C.capped_bases(df, opts, exempt)
    return st


def declaration_by_tag(src: Sources | None, period: Period | None, opts: B.RunOptions | None = None,
                       employees: DataFrame | None = None, regime_code: str = "REPA",
                       inputs: Inputs | None = None, rules: dict[str, list[int]] | None = None) -> Declaration:
    """Declaration with pay classified by concept-group tags, all bases and caps.

    ``inputs`` replace the employees, pay lines, other-job income and health plans of ``src``,
    and its exempt employees if given; then ``src`` and ``period`` are not needed. ``rules`` replace the tag rules
    (:func:`paydecl.operators.measures.changed_rules`).
    """
    opts = opts or B.RunOptions()
    df = by_tag_stages(src, period, opts, employees, regime_code, inputs, rules)["capped_bases"]
    return Declaration(df.withColumn("reportable", B.reportable_flag(df, "by_tag", opts.check_lic)), "by_tag")


# Code classes and the declaration fields they fill.
CODE_CLASS_FIELDS = {
    "ImporteSAC": "SAC", "SACInvestigador": "SAC_INVESTIGADOR", "ImporteHorasExtras": "HORAS_EXTRAS",
    "CantidadHorasExtras": "CantidadHORAS_EXTRAS", "ImporteZonaDesfavorable": "ZONA_DESFAVORABLE",
    "ImporteVacaciones": "VACACIONES", "ImportePremios": "PREMIOS", "ImporteAdicionales": "ADICIONALES",
    "ImporteNoRemun": "NO_REMUNERATIVO", "ImporteImponibleBecario": "BECARIOS",
}

# Measures the code-class profile has no rule for; they stay 0.
CODE_ZERO_FIELDS = ["ImporteMaternidad", "ImporteRectificacionRemun", "IncrementoSolidario", "NoRemun4y8",
                    "ImporteTipo91", "ImporteNoRemun96", "AporteAdicionalObraSocial", "ImporteSICOSS27430",
                    "ImporteSICOSSDec56119", "IMPORTE_VOLUN", "IMPORTE_ADICI", "ImporteImponible_6",
                    "AsignacionesFliaresPagadas"]


def class_amounts(df: DataFrame) -> DataFrame:
    """Names the class sums as measures and derives remunerative pay from them.

    ``REM = ITEMS + OTROS + max(grant pay, 0)``, then SAC loses researcher SAC.
    """
    df = df.withColumns({f: money(F.col(c)) for f, c in CODE_CLASS_FIELDS.items()})
    df = df.withColumns({f: zero() for f in CODE_ZERO_FIELDS})
    df = df.withColumn("ImporteSACDoce", F.col("ImporteSAC"))
    items = sum((F.col(f) for f in B.ITEM_FIELDS[1:]), F.col(B.ITEM_FIELDS[0]))
    df = df.withColumn("Remuner78805", money(items + F.col("OTROS") + F.greatest(F.col("ImporteImponibleBecario"), zero())))
    df = df.withColumn("ImporteSAC", money(F.col("ImporteSAC") - F.greatest(F.col("SACInvestigador"), zero())))
    return df.drop(*set(CODE_CLASS_FIELDS.values()), "OTROS", "SAC_INVESTIGADOR")


def by_code_stages(src: Sources, period: Period, opts: B.RunOptions | None = None,
                   employees: DataFrame | None = None, regime_code: str = "REPA",
                   retro: bool = False, inputs: Inputs | None = None) -> dict[str, DataFrame]:
    """Every stage of the code-class profile as lazy frames (all employees).

    Keys: ``class_amounts``, ``base_amounts``, ``differential_split``,
    ``salary_plus_extras``, ``capped_bases``, ``other_job``, ``injury_base``,
    ``final_adjustments``, ``complete_record``.
    """
    from paydecl.operators.layouts import complete_record
    opts = opts or B.RunOptions()
    st: dict[str, DataFrame] = {}
    if inputs is None:
        df = _employees(src, employees, regime_code, period if opts.check_lic else None)
        lines = _restrict(period_lines(src.dh21, src.dh22, period, DECLARATION_LINE_COLUMNS), employees)
    else:
        df, lines = inputs.legajos, inputs.conceptos
    df = B.attach_health_plan(df, inputs.obra_social if inputs else None)
    df = B.status_slots(df, opts.check_lic, retro)
    if retro and opts.check_lic:
        df = df.withColumn("codigosituacion", F.when(F.col("licencia") == 1, F.col("codigorevista1")).otherwise(F.col("codigosituacion")))
    df = B.spouse_flag(df)
    df = attach_measures(df, code_class_pivot(lines, src.dh12))
    df = st["class_amounts"] = class_amounts(df)
    df = st["base_amounts"] = B.base_amounts(df, opts, remuneration=F.col("Remuner78805"), adjust_sac=False)
    df = st["differential_split"] = B.differential_split(df, opts)
    df = B.apply_settings(df, opts)
    df = st["salary_plus_extras"] = B.salary_plus_extras_stage(df)
    if opts.trunca_tope:
        df = C.cap_employer(df, opts)
        df = C.cap_personal(df, opts)
        df = C.cap_other_contributions(df, opts)
        df = C.cap_differential_only(df)
    df = st["capped_bases"] = C.gross_after_caps(df)
    df = B.attach_other_job(df, inputs.otra_actividad if inputs else latest_other_job(src.dhe9, period))
    df = st["other_job"] = C.cap_other_job(df, opts)
    df = st["injury_base"] = B.injury_base(df, opts)
    df = st["final_adjustments"] = B.final_adjustments(df, opts)
    st["complete_record"] = complete_record(df)
    return st


def declaration_by_code(src: Sources, period: Period, opts: B.RunOptions | None = None,
                        employees: DataFrame | None = None, regime_code: str = "REPA",
                        retro: bool = False, inputs: Inputs | None = None) -> Declaration:
    """Declaration with pay classified by concept-code ranges, status slots, final adjustments
    and the complete record. ``inputs`` are those of :func:`declaration_by_tag`."""
    opts = opts or B.RunOptions()
    df = by_code_stages(src, period, opts, employees, regime_code, retro, inputs)["complete_record"]
    return Declaration(df.withColumn("reportable", B.reportable_flag(df, "by_code", opts.check_lic)), "by_code")


def declaration_flat_rows(src: Sources, period: Period, opts: B.RunOptions | None = None,
                          employees: DataFrame | None = None, regime_code: str = "REPA") -> Declaration:
    """Flat profile: all counting pay of an employee is thirteenth salary; employer cap; gross rebuilt."""
    opts = opts or B.RunOptions()
    df = _employees(src, employees, regime_code)
    lines = _restrict(period_lines(src.dh21, src.dh22, period, ["id_liquidacion", "nro_legaj", "impp_conce"]),
                      employees)
    totals = lines.groupBy("nro_legaj").agg(F.sum("impp_conce").alias("ImporteSAC"))
    df = attach_measures(df, totals)
    df = B.base_amounts(df, opts)
    df = B.attach_other_job(df, latest_other_job(src.dhe9, period))
    df = B.attach_health_plan(df)
    if opts.trunca_tope:
        df = C.cap_employer(df, opts)
    df = C.gross_after_caps(df)
    return Declaration(df.withColumn("reportable", B.reportable_flag(df, "flat", opts.check_lic)), "flat")


FLAT_TYPES = {"sac": "decimal(28,2)", "b1": "decimal(28,2)", "b2": "decimal(28,3)", "dsac": "decimal(28,3)",
              "gross": "decimal(28,3)"}


def flat_columns() -> list[Column]:
    """The flat declaration's short output columns, from declaration fields."""
    return [
        F.col("nro_legaj"),
        F.col("ImporteSAC").cast(FLAT_TYPES["sac"]).alias("sac"),
        F.col("IMPORTE_IMPON").cast(FLAT_TYPES["b1"]).alias("b1"),
        F.col("ImporteImponiblePatronal").cast(FLAT_TYPES["b2"]).alias("b2"),
        F.col("DiferenciaSACImponibleConTope").cast(FLAT_TYPES["dsac"]).alias("dsac"),
        F.col("IMPORTE_BRUTO").cast(FLAT_TYPES["gross"]).alias("gross"),
    ]


def declaration_flat(src: Sources, period: Period, opts: B.RunOptions | None = None) -> DataFrame:
    """Reportable rows of the flat profile: nro_legaj, sac, b1, b2, dsac, gross."""
    return declaration_flat_rows(src, period, opts).valid.select(*flat_columns())


DECLARATION_FLAT_SQL = """
with lines as ({lines_sql}),
tot as (select nro_legaj, sum(coalesce(impp_conce, 0)) as sac from lines group by nro_legaj),
d as (
    select e.nro_legaj, cast(coalesce(t.sac, 0) as decimal(28,2)) as sac from dh01 e left join tot t on t.nro_legaj = e.nro_legaj
), c as (
    select nro_legaj, sac,
           cast(greatest(sac - 1425000.000, 0) as decimal(28,3)) as dsac
    from d
)
select nro_legaj, sac, sac as b1, cast(sac - dsac as decimal(28,3)) as b2, dsac, cast(sac - dsac as decimal(28,3)) as gross
from c
where (sac - dsac) + sac + (sac - dsac) > 0
"""
