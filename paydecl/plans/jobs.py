"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Every job reads the whole source tables under ``base_dir`` and returns a lazy
DataFrame; parameters default to the period May 2025 and the stored settings
where the job uses them. Jobs that write (publication, exports) write under
``out_dir``; when none is given they use a folder inside the session's
checkpoint directory, which on a cluster is the shared folder it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.functions.periods import DEFAULT_PERIOD, Period
from paydecl.operators import extract as X
from paydecl.operators import leaves as L
from paydecl.operators import measures as M
from paydecl.operators import reports as R
from paydecl.operators.bases import RunOptions
from paydecl.operators.caps import exempt_employees as _exempt
from paydecl.plans import declarations as D
from paydecl.plans.exports import read_stored
from paydecl.sources.settings import run_options, settings_pivot as _settings_pivot
from paydecl.sources.shared import shared_dir
from paydecl.sources.tables import Sources


def render_sql(template: str, period: Period = DEFAULT_PERIOD) -> str:
    """Fills a reference SQL template for a period."""
    text = template.replace("{lines_sql}", X.PERIOD_LINES_SQL)
    return text.format(year=period.year, month=period.month, first=period.first_day.isoformat(),
                       last=period.last_day.isoformat())


def _src(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(spark, base_dir)


# ---------------------------------------------------------------- employees

def employee_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.employee_identity(_src(spark, base_dir).dh01)


def pension_regime(spark: SparkSession, base_dir: str, code: str = "REPA") -> DataFrame:
    return X.pension_regimes(_src(spark, base_dir).dh01, code)


def dependant_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return X.dependant_counts(s.dh01, s.dh02)


def employee_master(spark: SparkSession, base_dir: str, regime_code: str = "REPA") -> DataFrame:
    s = _src(spark, base_dir)
    return X.employee_master(s.dh01, s.dh02, s.dha8, regime_code)


def active_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.active_employees(_src(spark, base_dir).dh01)


def first_employees(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    return R.first_employees(_src(spark, base_dir).dh01, n)


def status_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    from paydecl.operators.bases import status_slots as slots
    s = _src(spark, base_dir)
    codes = X.declaration_codes(s.dha8).select("nro_legaj", "codigosituacion")
    df = slots(s.dh01.select("nro_legaj").join(codes, "nro_legaj", "left"))
    return df.select("nro_legaj", "codigorevista1", "fecharevista1", "codigorevista2", "fecharevista2",
                     "codigorevista3", "fecharevista3", "dias_trabajados")


STATUS_SLOTS_SQL = """
select e.nro_legaj, coalesce(c.codigosituacion, 1) as codigorevista1, 1 as fecharevista1, 0 as codigorevista2,
       0 as fecharevista2, 0 as codigorevista3, 0 as fecharevista3, 30 as dias_trabajados
from dh01 e left join (select distinct nro_legajo, codigosituacion from dha8) c on c.nro_legajo = e.nro_legaj
"""


def family_allowance(spark: SparkSession, base_dir: str, per_child: int = 1000, per_spouse: int = 500,
                     enabled: bool = True) -> DataFrame:
    from decimal import Decimal
    from paydecl.operators.bases import family_allowance_amount
    s = _src(spark, base_dir)
    counts = X.dependant_counts(s.dh01, s.dh02)
    opts = RunOptions(rate_per_child=Decimal(per_child), rate_per_spouse=Decimal(per_spouse))
    amount = family_allowance_amount(F.col("hijos"), F.col("conyugue"), opts) if enabled else F.lit(0)
    return counts.select("nro_legaj", amount.cast("decimal(18,2)").alias("asignaciones"))


FAMILY_ALLOWANCE_SQL = """
select nro_legaj, cast(1000 * hijos + case when conyugue > 0 then 500 else 0 end as decimal(18,2)) as asignaciones
from (""" + X.DEPENDANT_COUNTS_SQL + """)
"""


def activity_type(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    from paydecl.operators.bases import activity_type as act
    s = _src(spark, base_dir)
    prio = M.researcher_measures(s.dh21, s.dh22, s.dh16, period).select("nro_legaj", "prioridad")
    codes = X.declaration_codes(s.dha8).select("nro_legaj", "codigoactividad")
    df = s.dh01.select("nro_legaj").join(prio, "nro_legaj", "left").join(codes, "nro_legaj", "left")
    return df.select("nro_legaj", F.coalesce("prioridad", F.lit(0)).cast("int").alias("prioridad"),
                     act(F.col("prioridad"), F.col("codigoactividad")).alias("tipo_actividad"))


ACTIVITY_TYPE_SQL = """
with p as (""" + M.RESEARCHER_MEASURES_SQL + """),
c as (select distinct nro_legajo, codigoactividad from dha8),
j as (select e.nro_legaj, coalesce(p.prioridad, 0) as p, coalesce(c.codigoactividad, 0) as c
      from dh01 e left join p on p.nro_legaj = e.nro_legaj left join c on c.nro_legajo = e.nro_legaj)
select nro_legaj, cast(p as int) as prioridad,
       cast(case when p in (0, 38) then c when p in (34, 35, 36, 37, 87, 88) then p else 0 end as int) as tipo_actividad
from j
"""


def code_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.code_distributions(employee_master(spark, base_dir))


CODE_DISTRIBUTIONS_SQL = """
with m as (""" + X.EMPLOYEE_MASTER_SQL + """),
u as (
    select 'codigoactividad' as campo, cast(codigoactividad as varchar) as valor from m
    union all select 'codigosituacion', cast(codigosituacion as varchar) from m
    union all select 'codigocondicion', cast(codigocondicion as varchar) from m
    union all select 'codigozona', cast(codigozona as varchar) from m
    union all select 'regimen', regimen from m
    union all select 'estado', estado from m
)
select campo, valor, count(*) as cantidad from u where valor is not null group by campo, valor
"""


# ---------------------------------------------------------------- pay lines

def period_pay_lines(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return X.period_pay_lines(s.dh21, s.dh22, s.dh12, s.dh16, period)


def concept_tag_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.concept_tag_sets(_src(spark, base_dir).dh16)


def line_tag_rows(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return X.line_tag_rows(s.dh21, s.dh22, s.dh16, period)


def latest_other_job(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return X.latest_other_job(_src(spark, base_dir).dhe9, period)


def line_drilldown(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, legajo: int | None = None,
                   tag: int = 9, kind: str = "C") -> DataFrame:
    """Lines of one employee with a tag and kind. Without an employee number it takes the employee
    with the most lines carrying the tag in the period (ties to the smaller number)."""
    s = _src(spark, base_dir)
    if legajo is None:
        tagged = (X.period_lines(s.dh21, s.dh22, period, ["id_liquidacion", "nro_legaj", "codn_conce", "tipo_conce"])
                  .where(F.col("tipo_conce") == kind)
                  .join(X.concept_tag_pairs(s.dh16).where(F.col("tag") == tag), "codn_conce", "left_semi"))
        best = (tagged.groupBy("nro_legaj").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc("nro_legaj")).limit(1).select("nro_legaj"))
        lines = X.period_pay_lines(s.dh21.join(best, "nro_legaj", "left_semi"), s.dh22, s.dh12, s.dh16, period)
        return (lines.where(F.array_contains("tipos_grupos", tag) & (F.col("tipo_conce") == kind))
                .select("id_liquidacion", "codn_conce", "tipo_conce", "impp_conce", "tipos_grupos"))
    return X.line_drilldown(s.dh21, s.dh22, s.dh12, s.dh16, period, legajo, tag, kind)


def measures_by_tag(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.measures_by_tag(s.dh21, s.dh22, s.dh16, period)


def sac_by_staff_class(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.sac_by_staff_class(s.dh21, s.dh22, s.dh16, period)


def researcher_measures(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.researcher_measures(s.dh21, s.dh22, s.dh16, period)


def life_insurance_flag(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.life_insurance_flag(s.dh21, s.dh22, s.dh16, period)


def researcher_cohort(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.researcher_cohort(s.dh21, s.dh22, s.dh16, period)


def line_class_by_code(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.line_class_by_code(s.dh21, s.dh22, s.dh12, period)


def measures_by_code(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.measures_by_code(s.dh21, s.dh22, s.dh12, period)


def employee_line_totals(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return M.employee_line_totals(s.dh21, s.dh22, s.dh16, period)


def retro_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.retro_totals(_src(spark, base_dir).dh21)


def _lines(s: Sources, period: Period, cols: list[str]) -> DataFrame:
    return X.period_lines(s.dh21, s.dh22, period, cols)


def top_concepts(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, k: int = 5) -> DataFrame:
    s = _src(spark, base_dir)
    return R.top_concepts(_lines(s, period, ["id_liquidacion", "codn_conce", "impp_conce"]), k)


TOP_CONCEPTS_SQL = """
with lines as ({lines_sql})
select codn_conce, count(*) as lineas, cast(coalesce(sum(impp_conce), 0) as decimal(28,2)) as total
from lines group by codn_conce order by total desc, codn_conce limit 5
"""


def top_employees(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, n: int = 10) -> DataFrame:
    s = _src(spark, base_dir)
    return R.top_employees(_lines(s, period, ["id_liquidacion", "nro_legaj", "impp_conce"]), n)


TOP_EMPLOYEES_SQL = """
with lines as ({lines_sql})
select nro_legaj, count(*) as lineas, cast(sum(impp_conce) as decimal(28,2)) as total
from lines where impp_conce > 0 group by nro_legaj having count(*) >= 2
order by lineas desc, total desc, nro_legaj limit 10
"""


def top_tags(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    s = _src(spark, base_dir)
    return R.top_tags(_lines(s, period, ["id_liquidacion", "codn_conce"]), s.dh16, k)


TOP_TAGS_SQL = """
with lines as ({lines_sql})
select t.tag, count(*) as lineas
from lines l join (select distinct codn_conce, codn_tipogrupo as tag from dh16) t on t.codn_conce = l.codn_conce
group by t.tag order by lineas desc, t.tag limit 15
"""


def key_integrity(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return R.key_integrity(s.dh01, _lines(s, period, ["id_liquidacion", "nro_legaj"]))


KEY_INTEGRITY_SQL = """
with lines as ({lines_sql}),
a as (select distinct nro_legaj from dh01), b as (select distinct nro_legaj from lines)
select (select count(*) from a where nro_legaj not in (select nro_legaj from b)) as solo_legajos,
       (select count(*) from b where nro_legaj not in (select nro_legaj from a)) as solo_conceptos,
       (select count(*) from a where nro_legaj in (select nro_legaj from b)) as ambos
"""


def extraction_profile(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return R.extraction_profile(s.dh01, _lines(s, period, ["id_liquidacion", "nro_legaj", "impp_conce"]))


EXTRACTION_PROFILE_SQL = """
with lines as ({lines_sql}),
per as (select nro_legaj, count(*) as n, sum(impp_conce) as imp from lines group by nro_legaj)
select 'legajos' as entrada, count(*) as filas, count(distinct nro_legaj) as legajos, cast(null as double) as lineas_media,
       cast(null as bigint) as lineas_min, cast(null as bigint) as lineas_max, cast(null as decimal(28,2)) as importe_total
from dh01
union all
select 'conceptos', coalesce(sum(n), 0)::bigint, count(*), avg(n)::double, min(n)::bigint, max(n)::bigint,
       cast(sum(imp) as decimal(28,2))
from per
"""


def source_period_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return R.source_period_profile(s.dh21, s.dh22)


SOURCE_PERIOD_PROFILE_SQL = """
select r.per_liano, r.per_limes, count(*) as lineas, count(distinct l.nro_legaj) as legajos,
       count(distinct l.codn_conce) as conceptos, min(l.nro_legaj) as legajo_min, max(l.nro_legaj) as legajo_max
from (select distinct * from dh21) l join dh22 r on r.nro_liqui = l.nro_liqui
group by r.per_liano, r.per_limes
"""


def period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return R.period_coverage(s.dh01, s.dh21, s.dh22)


PERIOD_COVERAGE_SQL = """
with e as (select count(*) as n from dh01),
c as (select r.per_liano, r.per_limes, count(distinct l.nro_legaj) as con_lineas
      from dh21 l join dh22 r on r.nro_liqui = l.nro_liqui
      where l.nro_legaj in (select nro_legaj from dh01)
      group by r.per_liano, r.per_limes)
select c.per_liano, c.per_limes, e.n as empleados, c.con_lineas, 100.0 * c.con_lineas / e.n as cobertura
from c, e
"""


def latest_usable_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.latest_usable_period(period_coverage(spark, base_dir))


LATEST_USABLE_PERIOD_SQL = """
with cov as (""" + PERIOD_COVERAGE_SQL + """),
recent as (select * from cov order by per_liano desc, per_limes desc limit 5)
select per_liano, per_limes, cobertura from recent where cobertura > 50
order by per_liano desc, per_limes desc limit 1
"""


def period_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    from paydecl.functions import periods as P
    s = _src(spark, base_dir)
    y, m = F.col("per_liano"), F.col("per_limes")
    start = P.month_start(y, m)
    prev = F.add_months(start, -1)
    nxt = F.add_months(start, 1)
    valid = y.between(2000, 2050) & m.between(1, 12)
    return (s.dh22.select("per_liano", "per_limes").distinct()
            .select(P.period_code(y, m).alias("periodo"), P.month_label(y, m).alias("etiqueta"),
                    start.alias("primer_dia"), F.last_day(start).alias("ultimo_dia"),
                    P.period_code(F.year(prev), F.month(prev)).alias("anterior"),
                    P.period_code(F.year(nxt), F.month(nxt)).alias("siguiente"),
                    F.coalesce(valid, F.lit(False)).alias("valido")))


PERIOD_CALENDAR_SQL = """
with p as (select distinct per_liano as y, per_limes as m from dh22),
d as (select y, m, make_date(y, m, 1) as d from p)
select printf('%04d%02d', y, m) as periodo,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][m]
         || ' ' || cast(y as varchar) as etiqueta,
       d as primer_dia, last_day(d) as ultimo_dia,
       strftime(d - interval 1 month, '%Y%m') as anterior,
       strftime(d + interval 1 month, '%Y%m') as siguiente,
       (y between 2000 and 2050 and m between 1 and 12) as valido
from d
"""


# ---------------------------------------------------------------- settings

def settings_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    from paydecl.sources.settings import SETTINGS_PIVOT_COLUMNS
    return _settings_pivot(_src(spark, base_dir).rrhhini).select(*SETTINGS_PIVOT_COLUMNS)


def stored_options(spark: SparkSession, base_dir: str, **overrides) -> RunOptions:
    return run_options(_src(spark, base_dir).rrhhini, **overrides)


# ---------------------------------------------------------------- leaves and positions

def exempt_employees(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                     categories: tuple[str, ...] = ("INV1", "INV2", "DEDX")) -> DataFrame:
    return _exempt(_src(spark, base_dir).dh03, period, categories)


def paid_leaves(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                holiday: list[int] | None = None, protection: list[int] | None = None) -> DataFrame:
    s = _src(spark, base_dir)
    return L.paid_leaves(s.dh05, s.dl02, s.dh03, period, holiday, protection)


def blocked_positions(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return L.blocked_positions(s.dh05, s.dl02, period)


def positions_without_leave(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return L.positions_without_leave(s.dh03, s.dh05, s.dl02, period)


def positions_with_leave(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return L.positions_with_leave(s.dh03, s.dh05, s.dl02, period)


def position_limits(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return L.position_limits(_src(spark, base_dir).dh03, period)


def position_timeline(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return L.position_timeline(s.dh03, s.dh05, s.dl02, period)


def leave_flag(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return L.leave_flag(s.dh05, s.dh03, period)


# ---------------------------------------------------------------- declarations

def declaration_flat(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                     opts: RunOptions | None = None, out_dir: str | None = None) -> DataFrame:
    """The reported rows of the flat declaration; the rejected ones and the control totals are
    written beside them in ``out_dir``."""
    from paydecl.plans.exports import flat_outputs
    return flat_outputs(_src(spark, base_dir), period, out_dir or shared_dir(spark, "declaracion-plana"), opts)[0]


def _flat(spark: SparkSession, base_dir: str, period: Period, opts: RunOptions | None = None) -> D.Declaration:
    return D.declaration_flat_rows(_src(spark, base_dir), period, opts)


def _flat_all(decl: D.Declaration) -> DataFrame:
    return decl.rows.select(*D.flat_columns(), "reportable")


def control_totals(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return R.control_totals(D.declaration_flat(_src(spark, base_dir), period))


def approval_stats(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return R.approval_stats(_flat_all(_flat(spark, base_dir, period)))


def cap_impact(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return R.cap_impact(D.declaration_flat(_src(spark, base_dir), period))


def business_rule_audit(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return R.business_rule_audit(D.declaration_flat(_src(spark, base_dir), period))


def run_summary(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return R.run_summary(_flat_all(_flat(spark, base_dir, period)))


def _flat_with_identity(spark: SparkSession, base_dir: str, period: Period) -> DataFrame:
    s = _src(spark, base_dir)
    return D.declaration_flat(s, period).join(X.employee_identity(s.dh01), "nro_legaj", "left")


def declaration_period_stats(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return R.declaration_period_stats(_flat_with_identity(spark, base_dir, period))


def table_constraints(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    from paydecl.operators.layouts import table_constraints as tc
    return tc(_flat_with_identity(spark, base_dir, period))


def declaration_period_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return R.declaration_period_inventory(s.dh01, s.dh21, s.dh22)


def declaration_by_tag(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                       opts: RunOptions | None = None) -> DataFrame:
    s = _src(spark, base_dir)
    opts = opts or run_options(s.rrhhini)
    return D.declaration_by_tag(s, period, opts).valid


def declaration_by_code(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                        opts: RunOptions | None = None) -> DataFrame:
    s = _src(spark, base_dir)
    opts = opts or run_options(s.rrhhini)
    return D.declaration_by_code(s, period, opts).valid


def extract_inputs(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The rows of a period's four inputs: the input's name, the employee, and the row as JSON with its nulls."""
    inputs = D.extract_inputs(_src(spark, base_dir), period)
    parts = []
    for name, df in (("legajos", inputs.legajos), ("conceptos", inputs.conceptos),
                     ("otra_actividad", inputs.otra_actividad), ("obra_social", inputs.obra_social)):
        parts.append(df.select(F.lit(name).alias("entrada"), "nro_legaj",
                               F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("fila")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- declaration stages

def _tag_stage(spark: SparkSession, base_dir: str, stage: str, columns: list[str],
               period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    return D.by_tag_stages(s, period, run_options(s.rrhhini))[stage].select("nro_legaj", *columns)


def base_amounts(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Remunerative pay, gross and starting bases of every employee (tag profile)."""
    return _tag_stage(spark, base_dir, "base_amounts", [
        "Remuner78805", "ImporteSAC", "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal",
        "ImporteSACPatronal", "ImporteImponibleSinSAC", "ImporteImponible_4", "ImporteImponible_5",
        "ImporteImponible_6", "TipoDeOperacion", "PrioridadTipoDeActividad", "TipoDeActividad"], period)


def differential_split(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Base 1, grossed-up base 6, operation type and bases 4/5 after the differential split."""
    return _tag_stage(spark, base_dir, "differential_split", [
        "IMPORTE_IMPON", "ImporteImponible_4", "ImporteImponible_5", "ImporteImponible_6", "TipoDeOperacion",
        "ImporteSACNoDocente", "PorcAporteDiferencialJubilacion"], period)


def salary_plus_extras(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Employer base less the itemised measures (less the solidarity increase when positive)."""
    return _tag_stage(spark, base_dir, "salary_plus_extras", [
        "ImporteImponiblePatronal", "ImporteSAC", "ImporteHorasExtras", "ImporteZonaDesfavorable",
        "ImporteVacaciones", "ImportePremios", "ImporteAdicionales", "IncrementoSolidario",
        "ImporteSueldoMasAdicionales"], period)


def range_corrections(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases 4, 5 and 9, operation type and percentage after the range corrections."""
    return _tag_stage(spark, base_dir, "range_corrections", [
        "ImporteImponible_4", "ImporteImponible_5", "importeimponible_9", "TipoDeOperacion",
        "PorcAporteDiferencialJubilacion"], period)


def capped_bases(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after all caps, with the recorded excesses."""
    return _tag_stage(spark, base_dir, "capped_bases", [
        "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal", "ImporteSACPatronal",
        "ImporteSACNoDocente", "ImporteImponibleSinSAC", "ImporteImponible_4", "ImporteSACOtroAporte",
        "DiferenciaSACImponibleConTope", "DiferenciaImponibleConTope", "DifSACImponibleConOtroTope",
        "DifImponibleConOtroTope", "ImporteBrutoOtraActividad", "ImporteSACOtraActividad"], period)


def _code_stage(spark: SparkSession, base_dir: str, stage: str, columns: list[str] | None,
                period: Period = DEFAULT_PERIOD) -> DataFrame:
    s = _src(spark, base_dir)
    df = D.by_code_stages(s, period, run_options(s.rrhhini))[stage]
    return df if columns is None else df.select("nro_legaj", *columns)


def final_adjustments(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Remunerative pay, base 4, gross, allowances and life-insurance mark after the final adjustments."""
    return _code_stage(spark, base_dir, "final_adjustments", [
        "Remuner78805", "ImporteImponible_4", "IMPORTE_BRUTO", "AsignacionesFliaresPagadas",
        "SeguroVidaObligatorio"], period)


def complete_record(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The 49 record fields of every employee's code-profile declaration."""
    from paydecl.operators.layouts import RECORD_FIELDS
    return _code_stage(spark, base_dir, "complete_record", RECORD_FIELDS, period)


def table_layout(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Reportable tag-profile declarations mapped to the stored layout (not written)."""
    from paydecl.plans.exports import stored_rows
    s = _src(spark, base_dir)
    opts = run_options(s.rrhhini)
    return stored_rows(D.declaration_by_tag(s, period, opts).valid, period, load_id=0, as_written=opts.as_written)


def conform_inputs(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The period's pay lines conformed to the declaration's line input (typed, absent columns filled)."""
    from paydecl.operators.conform import LINE_INPUT, conform
    s = _src(spark, base_dir)
    return conform(X.period_pay_lines(s.dh21, s.dh22, s.dh12, s.dh16, period), LINE_INPUT)


# ---------------------------------------------------------------- exports and publication

def fixed_width_export(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                       out_dir: str | None = None, profile: str = "by_code") -> DataFrame:
    """Writes the period's fixed-width records and returns the written records read back.

    The code profile is the one that fills the complete record.
    """
    from paydecl.plans.exports import fixed_width_export as export
    s = _src(spark, base_dir)
    written, _refused = export(s, period, out_dir or shared_dir(spark, "registros"), run_options(s.rrhhini), profile)
    return written


def json_records_export(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                        out_dir: str | None = None) -> DataFrame:
    from paydecl.plans.exports import json_records_export as export
    return export(_src(spark, base_dir), period, out_dir or shared_dir(spark, "registros-json"))


def csv_employee_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    from paydecl.plans.exports import csv_employee_export as export
    return export(_src(spark, base_dir), out_dir or shared_dir(spark, "legajos-csv"))


def publish_period(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                   table_dir: str | None = None, load_id: int = 1, mode: str = "replace",
                   profile: str = "by_tag") -> DataFrame:
    """Stores the period's declarations (replacing the period) and returns the stored period."""
    from paydecl.plans.exports import publish_period as publish
    s = _src(spark, base_dir)
    return publish(s, period, table_dir or shared_dir(spark, "declaraciones"), load_id, run_options(s.rrhhini),
                   mode, profile)


def verify_load(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                table_dir: str | None = None) -> DataFrame:
    """Publishes the period, reads it back and checks count, unique ids, positive total and ranges.

    The expected count is the number of rows the publication computed for the
    period (refused rows included, so a refusal shows as a missing row); it comes
    from the publication itself, not from a second run of the declaration.
    """
    from paydecl.plans.exports import publish_period_counted, verify_load as verify
    s = _src(spark, base_dir)
    stored, counts = publish_period_counted(s, period, table_dir or shared_dir(spark, "declaraciones"), 1,
                                            run_options(s.rrhhini))
    return verify(stored, counts["filas"])


def stored_statistics(spark: SparkSession, table_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    from paydecl.plans.exports import read_stored_period, stored_period_stats
    return stored_period_stats(read_stored_period(spark, table_dir, period))


# ---------------------------------------------------------------- reconciliation of two runs

def _profile_runs(spark: SparkSession, base_dir: str, period: Period) -> tuple[DataFrame, DataFrame]:
    s = _src(spark, base_dir)
    opts = run_options(s.rrhhini)
    return D.declaration_by_tag(s, period, opts).valid, D.declaration_by_code(s, period, opts).valid


def reconcile_cells(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Field-by-field cells of the tag profile (a) against the code profile (b) for the period."""
    from paydecl.operators.reconcile import reconcile_cells as cells
    a, b = _profile_runs(spark, base_dir, period)
    return cells(a, b)


def reconcile_declarations(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Summary of the comparison of the tag and code profiles: rates, differences, verdict."""
    from paydecl.operators.reconcile import reconcile_summary
    a, b = _profile_runs(spark, base_dir, period)
    return reconcile_summary(a, b)


def reconcile_worst_fields(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    from paydecl.operators.reconcile import reconcile_cells as cells, reconcile_worst_fields as worst
    a, b = _profile_runs(spark, base_dir, period)
    return worst(cells(a, b))


def activity_code_audit(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                        other: Period | None = None) -> DataFrame:
    """Agreement of the activity codes that the tag profile declares in a period and in another
    one, by default the month before."""
    from paydecl.operators.reconcile import activity_code_audit as audit
    return audit(declaration_by_tag(spark, base_dir, period), declaration_by_tag(spark, base_dir, other or period.previous()))


def compare_stored_rows(spark: SparkSession, new_dir: str, old_dir: str, quick: bool = False) -> DataFrame:
    from paydecl.operators.reconcile import compare_stored_rows as cmp
    return cmp(read_stored(spark, new_dir), read_stored(spark, old_dir), quick=quick)


def keep_by_person(spark: SparkSession, table_dir: str, table: str) -> None:
    """Copies a stored declaration table into a catalog table that is compared without a shuffle."""
    from paydecl.sources.by_person import store_by_person
    store_by_person(read_stored(spark, table_dir), table)


def compare_by_person(spark: SparkSession, new: str, old: str, periods: list[str] | None = None) -> DataFrame:
    """Field by field, two catalog tables that :func:`keep_by_person` fills."""
    from paydecl.operators.reconcile import compare_stored_rows as cmp
    from paydecl.sources.by_person import read_by_person
    return cmp(read_by_person(spark, new, periods), read_by_person(spark, old, periods))


def compare_stored_totals(spark: SparkSession, new_dir: str, old_dir: str) -> DataFrame:
    from paydecl.operators.reconcile import compare_stored_totals as cmp
    return cmp(read_stored(spark, new_dir), read_stored(spark, old_dir))


def common_periods(spark: SparkSession, new_dir: str, old_dir: str) -> DataFrame:
    from paydecl.operators.reconcile import common_periods as common
    return common(read_stored(spark, new_dir), read_stored(spark, old_dir))


def latest_stored_row(spark: SparkSession, table_dir: str) -> DataFrame:
    from paydecl.operators.reconcile import latest_stored_row as latest
    return latest(read_stored(spark, table_dir))


def resolve_tax_id(spark: SparkSession, base_dir: str, table_dir: str) -> DataFrame:
    from paydecl.operators.reconcile import resolve_tax_id as resolve
    return resolve(read_stored(spark, table_dir), X.employee_identity(_src(spark, base_dir).dh01))


# ---------------------------------------------------------------- run reports of the tag profile

def calculation_stats(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Counts by operation type, employees with a differential base, totals of bases 4 and 9."""
    s = _src(spark, base_dir)
    return R.calculation_stats(D.declaration_by_tag(s, period, run_options(s.rrhhini)).rows)


def declaration_cap_impact(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Employees whose base 1 or employer base the caps reduced, and the amounts removed."""
    s = _src(spark, base_dir)
    st = D.by_tag_stages(s, period, run_options(s.rrhhini))
    return R.wide_cap_impact(st["range_corrections"], st["capped_bases"])


def declaration_json_records(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """JSON-shaped records of the reportable tag-profile declarations, with nested detail amounts."""
    from paydecl.plans.exports import declaration_json_records as records
    s = _src(spark, base_dir)
    return records(D.declaration_by_tag(s, period, run_options(s.rrhhini)).valid, include_details=True)


def stored_period_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and tax id range per stored period, newest first."""
    from paydecl.plans.exports import stored_period_inventory as inventory
    return inventory(read_stored(spark, table_dir))


def run_response(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD,
                 formato: str = "completo") -> DataFrame:
    """The tag-profile run as JSON lines in one of the response formats."""
    from paydecl.plans.exports import run_response as response
    s = _src(spark, base_dir)
    return response(D.declaration_by_tag(s, period, run_options(s.rrhhini)), formato)


# ---------------------------------------------------------------- single operators of a run

CAP_COLUMNS = [
    "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal", "ImporteSACPatronal", "ImporteSACNoDocente",
    "ImporteImponibleSinSAC", "ImporteImponible_4", "ImporteSACOtroAporte", "DiferenciaSACImponibleConTope",
    "DiferenciaImponibleConTope", "DifSACImponibleConOtroTope", "DifImponibleConOtroTope", "ImporteImponible_6",
    "TipoDeOperacion",
]


def _caps_through(spark: SparkSession, base_dir: str, last: str, period: Period) -> DataFrame:
    """The tag profile's bases after the caps in their fixed order, up to and including ``last``
    (the excess columns a later cap adds are absent)."""
    from paydecl.operators import caps as C
    s = _src(spark, base_dir)
    opts = run_options(s.rrhhini)
    df = D.by_tag_stages(s, period, opts)["range_corrections"]
    exempt = (C.exempt_employees(s.dh03, period, opts.categorias_diferenciales)
              if opts.categorias_diferenciales else None)
    order = [
        ("cap_employer", lambda d: C.cap_employer(d, opts)),
        ("cap_personal", lambda d: C.cap_personal(d, opts)),
        ("cap_exempt_category", lambda d: C.cap_exempt_category(d, exempt)),
        ("cap_other_job", lambda d: C.cap_other_job(d, opts)),
        ("cap_other_contributions", lambda d: C.cap_other_contributions(d, opts)),
        ("cap_differential_only", C.cap_differential_only),
        ("cap_final", lambda d: C.cap_final(d, opts)),
        ("gross_after_caps", C.gross_after_caps),
    ]
    for name, apply in order:
        df = apply(df)
        if name == last:
            break
    present = set(df.columns)
    return df.select("nro_legaj", *[c for c in CAP_COLUMNS if c in present])


def cap_employer(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after the employer cap (SAC and non-SAC parts, with both excesses)."""
    return _caps_through(spark, base_dir, "cap_employer", period)


def cap_personal(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after the employer and personal caps."""
    return _caps_through(spark, base_dir, "cap_personal", period)


def cap_exempt_category(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after the exempt-category rule (base 1 is 0 for holders of a configured category)."""
    return _caps_through(spark, base_dir, "cap_exempt_category", period)


def cap_other_job(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after base 1 is limited to the headroom another job leaves."""
    return _caps_through(spark, base_dir, "cap_other_job", period)


def cap_other_contributions(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after the cap of base 4."""
    return _caps_through(spark, base_dir, "cap_other_contributions", period)


def cap_differential_only(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after base 1 is cleared for employees contributing only on the differential base."""
    return _caps_through(spark, base_dir, "cap_differential_only", period)


def cap_final(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after the final cap of the non-SAC part of base 1."""
    return _caps_through(spark, base_dir, "cap_final", period)


def gross_after_caps(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bases after every cap, with gross recomputed from the capped employer base."""
    return _caps_through(spark, base_dir, "gross_after_caps", period)


def attach_measures(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every employee with the period's summed measures (zeros without pay lines), tag profile."""
    s = _src(spark, base_dir)
    return D.by_tag_stages(s, period, run_options(s.rrhhini))["measures"]


def attach_other_job(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every employee with the other-job gross and SAC in force for the period (0 without one)."""
    from paydecl.operators.bases import attach_other_job as attach
    s = _src(spark, base_dir)
    return attach(X.employee_master(s.dh01, s.dh02, s.dha8).select("nro_legaj"), X.latest_other_job(s.dhe9, period))


def attach_health_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with a health-plan code, the default code when none is known."""
    from paydecl.operators.bases import attach_health_plan as attach
    s = _src(spark, base_dir)
    return attach(X.employee_master(s.dh01, s.dh02, s.dha8).select("nro_legaj"), X.health_plan_codes(s.dh01))


def apply_settings(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The run options stamped on every employee's declaration, with the agreement flag defaulted."""
    return _tag_stage(spark, base_dir, "settings", [
        "InformarBecarios", "ConfigARTConTope", "ConfigConceptosNoRemuEnART", "trabajadorconvencionado"], period)


def injury_base(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Work-injury base 9 of every employee, with the amounts it is taken from."""
    return _tag_stage(spark, base_dir, "injury_base", [
        "ImporteImponible_4", "Remuner78805", "ImporteNoRemun", "importeimponible_9"], period)


def class_amounts(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every employee's code-class sums named as declaration measures (code profile)."""
    return _code_stage(spark, base_dir, "class_amounts", None, period)


def classify_by_tag(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each period pay line with the measures its concept's tags map it to, and how many times it counts."""
    s = _src(spark, base_dir)
    factors = M.concept_factors(s.dh16)
    lines = X.period_lines(s.dh21, s.dh22, period, M.MEASURE_LINE_COLUMNS)
    per_measure = F.filter(F.array(*[
        F.struct(F.lit(field).alias("medida"), F.col(f"k_{field}").alias("veces"))
        for field, _, _ in M.TAG_MEASURES]), lambda m: m["veces"] > 0)
    return (lines.join(factors, "codn_conce")
            .select("id_liquidacion", "nro_legaj", "codn_conce", "impp_conce", F.inline(per_measure)))


# The period's distinct pay lines, each with the measures its concept's distinct tags map it to.
CLASSIFY_BY_TAG_SQL = """
with lines as (
    select distinct id_liquidacion, nro_legaj, codn_conce, impp_conce, codigoescalafon from dh21
    where codn_conce > 0
      and nro_liqui in (select nro_liqui from dh22 where per_liano = {year} and per_limes = {month} and sino_genimp)
), pairs as (select distinct codn_conce, codn_tipogrupo as tag from dh16),
measure_tags(medida, tag) as (values MEASURE_TAGS),
factors as (
    select p.codn_conce, m.medida, count(*) as veces
    from pairs p join measure_tags m on m.tag = p.tag group by p.codn_conce, m.medida
)
select l.id_liquidacion, l.nro_legaj, l.codn_conce, l.impp_conce, f.medida, f.veces
from lines l join factors f on f.codn_conce = l.codn_conce
""".replace("MEASURE_TAGS", ", ".join(f"('{field}', {tag})" for field, _, tags in M.TAG_MEASURES for tag in tags))


def parse_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every concept-group row with its group type read as a tag array (empty when absent)."""
    from paydecl.operators.tags import parse_tags as parse
    dh16 = _src(spark, base_dir).dh16
    kind = dh16.schema["codn_tipogrupo"].dataType
    return dh16.select("codn_conce", "codn_grupo", parse(kind, F.col("codn_tipogrupo")).alias("tags"))


PARSE_TAGS_SQL = """
select codn_conce, codn_grupo,
       case when codn_tipogrupo is null then []::int[] else [codn_tipogrupo] end as tags
from dh16
"""


def cohort_lines(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The period pay lines of the researcher cohort only (a semi-join on the cohort)."""
    s = _src(spark, base_dir)
    cohort = M.researcher_cohort(s.dh21, s.dh22, s.dh16, period)
    return X.cohort_lines(X.period_pay_lines(s.dh21, s.dh22, s.dh12, s.dh16, period), cohort)


def dedupe_side_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of declaration codes per employee, whatever the table repeats."""
    return X.dedupe_side_input(_src(spark, base_dir).dha8, key="nro_legajo")


def employee_filter(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The tag-profile declaration restricted to active staff."""
    s = _src(spark, base_dir)
    active = X.employee_filter(s.dh01, active_only=True)
    return D.declaration_by_tag(s, period, run_options(s.rrhhini), employees=active).valid


def reportable_filter(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every employee of the tag-profile run with whether the row is reported."""
    s = _src(spark, base_dir)
    return D.declaration_by_tag(s, period, run_options(s.rrhhini)).rows.select(
        "nro_legaj", "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal", "reportable")


def valid_key_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee master less rows without a positive employee number."""
    from paydecl.operators.layouts import valid_key_filter as keep
    s = _src(spark, base_dir)
    return keep(X.employee_master(s.dh01, s.dh02, s.dha8))


VALID_KEY_FILTER_SQL = "select * from (" + X.EMPLOYEE_MASTER_SQL + ") where nro_legaj > 0"


def spouse_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee's dependent-spouse count and the 0/1 flag the record declares."""
    from paydecl.operators.bases import spouse_flag as flag
    s = _src(spark, base_dir)
    master = X.employee_master(s.dh01, s.dh02, s.dha8).select("nro_legaj", F.col("conyugue").alias("conyuges"))
    return flag(master.withColumn("conyugue", F.col("conyuges")))


SPOUSE_FLAG_SQL = ("select nro_legaj, conyugue as conyuges, case when coalesce(conyugue, 0) > 0 then 1 else 0 end "
                   "as conyugue from (" + X.EMPLOYEE_MASTER_SQL + ")")


def status_slots_retro(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Status slots for a retroactive run with the leave check: an employee on leave in the month
    gets status 13 and 0 days worked."""
    from paydecl.operators.bases import status_slots as slots
    s = _src(spark, base_dir)
    codes = X.declaration_codes(s.dha8).select("nro_legaj", "codigosituacion")
    on_leave = L.leave_flag(s.dh05, s.dh03, period)
    df = s.dh01.select("nro_legaj").join(codes, "nro_legaj", "left").join(on_leave, "nro_legaj", "left")
    return slots(df, check_lic=True, retro=True).select(
        "nro_legaj", "licencia", "codigorevista1", "fecharevista1", "codigorevista2", "fecharevista2",
        "codigorevista3", "fecharevista3", "dias_trabajados")


STATUS_SLOTS_RETRO_SQL = """
with lv as (select * from dh05 where fec_desde <= date '{last}' and (fec_hasta is null or fec_hasta >= date '{first}')),
flag as (
    select distinct nro_legaj from (
        select nro_legaj from lv where nro_legaj is not null
        union all
        select c.nro_legaj from lv join dh03 c on c.nro_cargo = lv.nro_cargo where lv.nro_cargo is not null)
), codes as (select distinct nro_legajo, codigosituacion from dha8)
select e.nro_legaj, case when f.nro_legaj is not null then 1 end as licencia,
       case when f.nro_legaj is not null then 13 else coalesce(c.codigosituacion, 1) end as codigorevista1,
       1 as fecharevista1, 0 as codigorevista2, 0 as fecharevista2, 0 as codigorevista3, 0 as fecharevista3,
       case when f.nro_legaj is not null then 0 else 30 end as dias_trabajados
from dh01 e
left join codes c on c.nro_legajo = e.nro_legaj
left join flag f on f.nro_legaj = e.nro_legaj
"""


def clamp_intervals(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Leaves overlapping the month with their dates clipped to it as day numbers (open end: last day)."""
    from paydecl.functions.periods import clamp_end_day, clamp_start_day
    s = _src(spark, base_dir)
    return L.leaves_in_month(s.dh05, period).select(
        "nro_licencia", "nro_legaj", "nro_cargo", "nrovarlicencia",
        clamp_start_day(F.col("fec_desde"), period.first_day).alias("inicio"),
        clamp_end_day(F.col("fec_hasta"), period.last_day).alias("final"))


CLAMP_INTERVALS_SQL = """
select nro_licencia, nro_legaj, nro_cargo, nrovarlicencia,
       cast(day(greatest(fec_desde, date '{first}')) as int) as inicio,
       cast(day(least(coalesce(fec_hasta, date '{last}'), date '{last}')) as int) as final
from dh05
where fec_desde <= date '{last}' and (fec_hasta is null or fec_hasta >= date '{first}')
"""


def employee_paid_leaves(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paid holiday and protection leaves recorded on the employee."""
    return paid_leaves(spark, base_dir, period).where(F.col("es_legajo"))


def position_paid_leaves(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paid holiday and protection leaves recorded on an active position, under its holder."""
    return paid_leaves(spark, base_dir, period).where(~F.col("es_legajo"))


EMPLOYEE_PAID_LEAVES_SQL = "select * from (" + L.PAID_LEAVES_SQL + ") where es_legajo"
POSITION_PAID_LEAVES_SQL = "select * from (" + L.PAID_LEAVES_SQL + ") where not es_legajo"


def all_leaves(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paid leaves of the month followed by its unpaid employee-level leaves, duplicates kept.

    Unpaid leaves carry no status code; ``remunerada`` tells the two apart.
    """
    s = _src(spark, base_dir)
    paid = paid_leaves(spark, base_dir, period).withColumn("remunerada", F.lit(True))
    unpaid_variants = s.dl02.where(~F.coalesce(F.col("es_remunerada"), F.lit(False))).select("nrovarlicencia")
    unpaid = (clamp_intervals(spark, base_dir, period).where(F.col("nro_legaj").isNotNull())
              .join(unpaid_variants, "nrovarlicencia", "left_semi")
              .select("nro_legaj", "inicio", "final", F.lit(True).alias("es_legajo"),
                      F.lit(False).alias("remunerada")))
    return L.all_leaves(paid, unpaid)


def fixed_width_records(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The reportable tag-profile declarations rendered as 499-character records (not written),
    with the fields that overflow."""
    from paydecl.plans.exports import declaration_records
    s = _src(spark, base_dir)
    return declaration_records(D.declaration_by_tag(s, period, run_options(s.rrhhini)).valid)


def reconcile_align(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The tag and code profiles of the period side by side, one row per employee in either run."""
    from paydecl.operators.reconcile import reconcile_align as align
    a, b = _profile_runs(spark, base_dir, period)
    return align(a, b, how="full_outer")[0]


def scan_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pay-line table read with its declared schema."""
    return _src(spark, base_dir).dh21


# ---------------------------------------------------------------- reference SQL of the flat reports

FLAT_ALL_SQL = """
with lines as ({lines_sql}),
tot as (select nro_legaj, sum(coalesce(impp_conce, 0)) as sac from lines group by nro_legaj),
d as (select e.nro_legaj, cast(coalesce(t.sac, 0) as decimal(28,2)) as sac
      from dh01 e left join tot t on t.nro_legaj = e.nro_legaj),
c as (select nro_legaj, sac, cast(greatest(sac - 1425000.000, 0) as decimal(28,3)) as dsac from d)
select nro_legaj, sac, sac as b1, cast(sac - dsac as decimal(28,3)) as b2, dsac,
       cast(sac - dsac as decimal(28,3)) as gross
from c
"""

FLAT_VALID_SQL = "select * from (" + FLAT_ALL_SQL + ") where gross + b1 + b2 > 0"

CONTROL_TOTALS_SQL = """
select count(*) as filas, cast(coalesce(sum(gross), 0) as decimal(38,3)) as bruto,
       cast(coalesce(sum(b1), 0) as decimal(38,2)) as imponible_1, cast(coalesce(sum(b2), 0) as decimal(38,3)) as imponible_2,
       cast(coalesce(sum(sac), 0) as decimal(38,2)) as sac
from (""" + FLAT_VALID_SQL + ")"

APPROVAL_STATS_SQL = """
with s as (select count(*) as total, count(*) filter (where gross + b1 + b2 > 0) as validos from (""" + FLAT_ALL_SQL + """))
select total, validos, total - validos as rechazados,
       cast(case when total = 0 then 0 else round(100.0 * validos / total, 2) end as decimal(5,2)) as porcentaje
from s
"""

CAP_IMPACT_SQL = """
select count(*) filter (where dsac > 0) as topados, cast(coalesce(sum(dsac), 0) as decimal(38,3)) as excedente,
       cast(coalesce(sum(sac), 0) as decimal(38,2)) as base_antes, cast(coalesce(sum(b2), 0) as decimal(38,3)) as base_despues
from (""" + FLAT_VALID_SQL + ")"

BUSINESS_RULE_AUDIT_SQL = """
with v as (""" + FLAT_VALID_SQL + """),
f as (
    select 'bruto_menor_imponible' as regla, nro_legaj from v where gross < b1
    union all select 'sac_no_positivo', nro_legaj from v where sac <= 0 and gross > 0
    union all select 'bruto_fuera_rango', nro_legaj from v where gross < 0 or gross > 2000000
)
select regla, nro_legaj,
       (select count(distinct nro_legaj) from f) > (select count(*) from v) * 0.10 as critico
from f
"""

RUN_SUMMARY_SQL = """
with a as (""" + FLAT_ALL_SQL + """),
s as (select count(*) as total, count(*) filter (where gross + b1 + b2 > 0) as validos,
             cast(coalesce(sum(gross) filter (where gross + b1 + b2 > 0), 0) as decimal(38,3)) as bruto,
             cast(coalesce(sum(b1) filter (where gross + b1 + b2 > 0), 0) as decimal(38,2)) as imponible_1,
             cast(coalesce(sum(b2) filter (where gross + b1 + b2 > 0), 0) as decimal(38,3)) as imponible_2,
             cast(coalesce(sum(sac) filter (where gross + b1 + b2 > 0), 0) as decimal(38,2)) as sac
      from a)
select total, validos, total - validos as rechazados, bruto, imponible_1, imponible_2, sac,
       cast(bruto as double) / greatest(validos, 1) as promedio_bruto,
       case when total - validos = 0 then 'exitoso' else 'con_observaciones' end as estado
from s
"""

_FLAT_IDENTITY_SQL = """
select v.*, cast(e.nro_cuil1 as varchar) || lpad(cast(e.nro_cuil as varchar), 8, '0') || cast(e.nro_cuil2 as varchar) as cuit,
       e.desc_appat || ' ' || e.desc_nombr as apyno
from (""" + FLAT_VALID_SQL + """) v left join dh01 e on e.nro_legaj = v.nro_legaj
"""

DECLARATION_PERIOD_STATS_SQL = """
select count(*) as filas, count(distinct cuit) as cuits, cast(coalesce(sum(gross), 0) as decimal(38,3)) as bruto_total,
       avg(cast(gross as double)) as bruto_medio, cast(min(gross) as decimal(28,3)) as bruto_min,
       cast(max(gross) as decimal(28,3)) as bruto_max, cast(coalesce(sum(b1), 0) as decimal(38,2)) as imponible_total,
       cast(coalesce(sum(sac), 0) as decimal(38,2)) as sac_total
from (""" + _FLAT_IDENTITY_SQL + ")"

TABLE_CONSTRAINTS_SQL = """
select count(*) as filas, count(*) filter (where cuit is null) as cuit_nulo,
       count(*) filter (where length(cuit) > 11) as cuit_largo, count(*) filter (where length(apyno) > 40) as nombre_largo,
       count(*) filter (where sac < 0 or gross < 0) as negativos
from (""" + _FLAT_IDENTITY_SQL + ")"

DECLARATION_PERIOD_INVENTORY_SQL = """
with lines as (
    select distinct l.id_liquidacion, l.nro_liqui, l.nro_legaj, l.impp_conce, r.per_liano, r.per_limes
    from dh21 l join dh22 r on r.nro_liqui = l.nro_liqui
    where l.codn_conce > 0 and r.sino_genimp and l.nro_legaj in (select nro_legaj from dh01)
), s as (
    select per_liano, per_limes, nro_legaj, cast(sum(coalesce(impp_conce, 0)) as decimal(28,2)) as sac
    from lines group by all
), f as (
    select *, cast(greatest(sac - 1425000.000, 0) as decimal(28,3)) as dsac from s
), v as (select * from f where (sac - dsac) * 2 + sac > 0)
select printf('%04d%02d', per_liano, per_limes) as periodo, count(*) as filas,
       min(cast(e.nro_cuil1 as varchar) || lpad(cast(e.nro_cuil as varchar), 8, '0') || cast(e.nro_cuil2 as varchar)) as cuit_min,
       max(cast(e.nro_cuil1 as varchar) || lpad(cast(e.nro_cuil as varchar), 8, '0') || cast(e.nro_cuil2 as varchar)) as cuit_max
from v join dh01 e on e.nro_legaj = v.nro_legaj
group by per_liano, per_limes
"""

FIRST_EMPLOYEES_SQL = """
select nro_legaj,
       cast(nro_cuil1 as varchar) || lpad(cast(nro_cuil as varchar), 8, '0') || cast(nro_cuil2 as varchar) as cuit,
       desc_appat || ' ' || desc_nombr as apyno
from dh01 order by nro_legaj limit 100
"""

SETTINGS_PIVOT_SQL = """
with v as (
    select max(dato_parametro) filter (where nombre_seccion = 'Topes' and nombre_parametro = 'TopeJubilatorioPatronal') as pat,
           max(dato_parametro) filter (where nombre_seccion = 'Topes' and nombre_parametro = 'TopeJubilatorioPersonal') as per,
           max(dato_parametro) filter (where nombre_seccion = 'Topes' and nombre_parametro = 'TopeOtrosAportesPersonales') as otr,
           max(dato_parametro) filter (where nombre_seccion = 'Porcentaje' and nombre_parametro = 'PorcAporteDiferencialJubilacion') as pct,
           max(dato_parametro) filter (where nombre_seccion = 'Declaracion' and nombre_parametro = 'ARTconTope') as art,
           max(dato_parametro) filter (where nombre_seccion = 'Licencias' and nombre_parametro = 'VariantesVacaciones') as vac,
           max(dato_parametro) filter (where nombre_seccion = 'Licencias' and nombre_parametro = 'VariantesProtecIntegral') as pro,
           max(dato_parametro) filter (where nombre_seccion = 'Declaracion' and nombre_parametro = 'CategoriaDiferencial') as cat
    from rrhhini
), t as (select try_cast(trim(pat) as decimal(18,2)) as p1, try_cast(trim(per) as decimal(18,2)) as p2,
                try_cast(trim(otr) as decimal(18,2)) as p3, * from v)
select p1 as tope_patronal, p2 as tope_personal, p3 as tope_otros,
       cast(p1 / 2 as decimal(18,3)) as tope_patronal_sac, cast(p2 / 2 as decimal(18,3)) as tope_personal_sac,
       cast(p3 / 2 as decimal(18,3)) as tope_otros_sac,
       coalesce(try_cast(trim(pct) as decimal(5,2)), 0) as porc_diferencial,
       coalesce(try_cast(trim(art) as integer), 1) as art_con_tope,
       list_filter(list_transform(string_split(regexp_replace(coalesce(vac, ''), '\\s', '', 'g'), ','), lambda x: try_cast(x as integer)), lambda x: x is not null) as variantes_vacaciones,
       list_filter(list_transform(string_split(regexp_replace(coalesce(pro, ''), '\\s', '', 'g'), ','), lambda x: try_cast(x as integer)), lambda x: x is not null) as variantes_protec,
       list_filter(list_transform(string_split(coalesce(cat, ''), ','), lambda x: trim(x)), lambda x: x <> '') as categorias_diferenciales
from t
"""

JSON_RECORDS_SQL = """
select v.nro_legaj,
       coalesce(cast(e.nro_cuil1 as varchar) || lpad(cast(e.nro_cuil as varchar), 8, '0') || cast(e.nro_cuil2 as varchar), '') as cuil,
       coalesce(e.desc_appat || ' ' || e.desc_nombr, '') as apnom,
       v.gross as bruto, v.b1 as imponible, v.sac,
       coalesce(c.codigosituacion, 0) as cod_situacion, coalesce(c.codigoactividad, 0) as cod_actividad
from (""" + FLAT_VALID_SQL + """) v
left join dh01 e on e.nro_legaj = v.nro_legaj
left join (select distinct nro_legajo, codigosituacion, codigoactividad from dha8) c on c.nro_legajo = v.nro_legaj
"""

CSV_EMPLOYEE_SQL = """
select e.nro_legaj,
       cast(e.nro_cuil1 as varchar) || lpad(cast(e.nro_cuil as varchar), 8, '0') || cast(e.nro_cuil2 as varchar) as cuit,
       e.desc_appat || ' ' || e.desc_nombr as apyno, e.tipo_estad as estado,
       cast(coalesce(r.conyugue, 0) as int) as conyugue, cast(coalesce(r.hijos, 0) as int) as hijos
from dh01 e left join (
    select nro_legaj,
           count(*) filter (where sino_cargo is not null and sino_cargo <> 'N' and codc_paren = 'CONY') as conyugue,
           count(*) filter (where sino_cargo is not null and sino_cargo <> 'N'
                            and codc_paren in ('HIJO', 'HIJN', 'HINC', 'HINN')) as hijos
    from dh02 group by nro_legaj) r on r.nro_legaj = e.nro_legaj
"""
