"""Extraction: employees, dependants, declaration codes, period pay lines, tags.

These build the four declaration inputs from the source tables. All joins are
equi-joins on the employee key (or on the concept code for the small concept
tables), so Spark co-partitions the employee-keyed inputs and broadcasts the
small concept side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.functions.identity import display_name, pension_regime, tax_id
from paydecl.functions.periods import Period

def empty_tags() -> Column:
    """An empty ``array<int>``."""
    return F.array().cast(T.ArrayType(T.IntegerType()))

# Relation codes of dependants: spouse, and the four kinds of child.
SPOUSE_CODES = ["CONY"]
CHILD_CODES = ["HIJO", "HIJN", "HINC", "HINN"]

# Health-plan code given to every employee when no plan table is supplied.
DEFAULT_HEALTH_PLAN = "000000"

# What tells the rows of a declaration apart: the employee and, where several runs or periods are
# declared at once, the run and the period.
ROW_KEYS = ["corrida", "periodo", "nro_legaj"]


def shared_keys(*frames: DataFrame) -> list[str]:
    """The row keys that all frames have, to join or group them on."""
    return [key for key in ROW_KEYS if all(key in frame.columns for frame in frames)]


# Columns of a pay line as stored.
LINE_COLUMNS = [
    "id_liquidacion", "nro_legaj", "nro_cargo", "codn_conce", "tipo_conce", "impp_conce",
    "nov1_conce", "ano_retro", "mes_retro", "codigoescalafon",
]


# ---------------------------------------------------------------- employees

def employee_identity(dh01: DataFrame) -> DataFrame:
    """Tax id and display name of every employee."""
    return dh01.select(
        "nro_legaj",
        tax_id(F.col("nro_cuil1"), F.col("nro_cuil"), F.col("nro_cuil2")).alias("cuit"),
        display_name(F.col("desc_appat"), F.col("desc_nombr")).alias("apyno"),
    )


EMPLOYEE_IDENTITY_SQL = """
select nro_legaj,
       cast(nro_cuil1 as varchar) || lpad(cast(nro_cuil as varchar), 8, '0') || cast(nro_cuil2 as varchar) as cuit,
       desc_appat || ' ' || desc_nombr as apyno
from dh01
"""


def pension_regimes(dh01: DataFrame, code: str = "REPA") -> DataFrame:
    """Public pension scheme flag (``'1'``/``'0'``) per employee."""
    return dh01.select("nro_legaj", pension_regime(F.col("codc_bprev"), F.col("fuerza_reparto"), code).alias("regimen"))


PENSION_REGIME_SQL = """
select nro_legaj,
       case when coalesce(codc_bprev = 'REPA' or fuerza_reparto, false) then '1' else '0' end as regimen
from dh01
"""


def active_employees(dh01: DataFrame) -> DataFrame:
    """Employees whose state is exactly ``'A'``."""
    return dh01.where(F.col("tipo_estad") == "A").select(
        "nro_legaj", display_name(F.col("desc_appat"), F.col("desc_nombr")).alias("apyno"))


ACTIVE_EMPLOYEES_SQL = """
select nro_legaj, desc_appat || ' ' || desc_nombr as apyno from dh01 where tipo_estad = 'A'
"""


def employee_filter(dh01: DataFrame, legajos: list[int] | None = None, where: Column | None = None,
                    active_only: bool = False) -> DataFrame:
    """Restrict a run to one employee, a list, any predicate, or active staff."""
    out = dh01
    if legajos is not None:
        out = out.where(F.col("nro_legaj").isin(list(legajos)))
    if where is not None:
        out = out.where(where)
    if active_only:
        out = out.where(F.col("tipo_estad") == "A")
    return out


def relative_counts(dh02: DataFrame) -> DataFrame:
    """Dependent spouses and children per employee that has relatives.

    Only rows whose dependant flag is non-null and not ``'N'`` count; codes are
    compared exactly as stored. Repeated rows each count.
    """
    dependant = F.col("sino_cargo").isNotNull() & (F.col("sino_cargo") != "N")
    return dh02.groupBy("nro_legaj").agg(
        F.count_if(dependant & F.col("codc_paren").isin(SPOUSE_CODES)).alias("conyugue"),
        F.count_if(dependant & F.col("codc_paren").isin(CHILD_CODES)).alias("hijos"),
    )


def dependant_counts(dh01: DataFrame, dh02: DataFrame) -> DataFrame:
    """Spouses and children of every employee (0 and 0 without relatives)."""
    return (dh01.select("nro_legaj")
            .join(relative_counts(dh02), "nro_legaj", "left")
            .select("nro_legaj",
                    F.coalesce("conyugue", F.lit(0).cast("bigint")).alias("conyugue"),
                    F.coalesce("hijos", F.lit(0).cast("bigint")).alias("hijos")))


DEPENDANT_COUNTS_SQL = """
select e.nro_legaj,
       coalesce(r.conyugue, 0)::bigint as conyugue,
       coalesce(r.hijos, 0)::bigint as hijos
from dh01 e
left join (
    select nro_legaj,
           count(*) filter (where sino_cargo is not null and sino_cargo <> 'N' and codc_paren = 'CONY') as conyugue,
           count(*) filter (where sino_cargo is not null and sino_cargo <> 'N'
                            and codc_paren in ('HIJO', 'HIJN', 'HINC', 'HINN')) as hijos
    from dh02 group by nro_legaj
) r on r.nro_legaj = e.nro_legaj
"""


def declaration_codes(dha8: DataFrame) -> DataFrame:
    """One row of declaration codes per employee, renamed to declaration fields.

    Repeated rows of an employee are copies, so one is kept.
    """
    return (dha8.distinct()
            .select(F.col("nro_legajo").alias("nro_legaj"), "provincialocalidad", "codigosituacion",
                    "codigocondicion", "codigozona", "codigoactividad",
                    F.col("porcaporteadicss").alias("aporteadicional"),
                    F.col("trabajador_convencionado").alias("trabajadorconvencionado"),
                    F.col("codigomodalcontrat").alias("codigocontratacion")))


def employee_master(dh01: DataFrame, dh02: DataFrame, dha8: DataFrame, regime_code: str = "REPA") -> DataFrame:
    """One declaration-ready row per employee.

    Identity, dependants, declaration codes, pension regime and health-plan
    members; ``licencia`` and ``importeimponible_9`` start at 0.
    """
    base = dh01.select(
        "nro_legaj",
        tax_id(F.col("nro_cuil1"), F.col("nro_cuil"), F.col("nro_cuil2")).alias("cuit"),
        display_name(F.col("desc_appat"), F.col("desc_nombr")).alias("apyno"),
        F.col("tipo_estad").alias("estado"),
        pension_regime(F.col("codc_bprev"), F.col("fuerza_reparto"), regime_code).alias("regimen"),
        F.col("cant_cargo").alias("adherentes"),
    )
    joined = (base.join(relative_counts(dh02), "nro_legaj", "left")
              .join(declaration_codes(dha8), "nro_legaj", "left"))
    return joined.select(
        "nro_legaj", "cuit", "apyno", "estado",
        F.coalesce("conyugue", F.lit(0).cast("bigint")).alias("conyugue"),
        F.coalesce("hijos", F.lit(0).cast("bigint")).alias("hijos"),
        "provincialocalidad", "codigosituacion", "codigocondicion", "codigozona", "codigoactividad",
        "aporteadicional", "trabajadorconvencionado", "codigocontratacion", "regimen", "adherentes",
        F.lit(0).alias("licencia"),
        F.lit(0).cast(T.DecimalType(18, 3)).alias("importeimponible_9"),
    )


EMPLOYEE_MASTER_SQL = """
with rel as (
    select nro_legaj,
           count(*) filter (where sino_cargo is not null and sino_cargo <> 'N' and codc_paren = 'CONY') as conyugue,
           count(*) filter (where sino_cargo is not null and sino_cargo <> 'N'
                            and codc_paren in ('HIJO', 'HIJN', 'HINC', 'HINN')) as hijos
    from dh02 group by nro_legaj
), codes as (select distinct * from dha8)
select e.nro_legaj,
       cast(e.nro_cuil1 as varchar) || lpad(cast(e.nro_cuil as varchar), 8, '0') || cast(e.nro_cuil2 as varchar) as cuit,
       e.desc_appat || ' ' || e.desc_nombr as apyno,
       e.tipo_estad as estado,
       coalesce(r.conyugue, 0)::bigint as conyugue,
       coalesce(r.hijos, 0)::bigint as hijos,
       c.provincialocalidad, c.codigosituacion, c.codigocondicion, c.codigozona, c.codigoactividad,
       c.porcaporteadicss as aporteadicional,
       c.trabajador_convencionado as trabajadorconvencionado,
       c.codigomodalcontrat as codigocontratacion,
       case when coalesce(e.codc_bprev = 'REPA' or e.fuerza_reparto, false) then '1' else '0' end as regimen,
       e.cant_cargo as adherentes,
       0 as licencia,
       cast(0 as decimal(18,3)) as importeimponible_9
from dh01 e
left join rel r on r.nro_legaj = e.nro_legaj
left join codes c on c.nro_legajo = e.nro_legaj
"""


def health_plan_codes(dh01: DataFrame) -> DataFrame:
    """Health-plan code per employee; without a plan table every employee has the default."""
    return dh01.select("nro_legaj", F.lit(DEFAULT_HEALTH_PLAN).alias("codigo_os"))


# ---------------------------------------------------------------- pay lines

def period_runs(dh22: DataFrame, period: Period, counting_only: bool = True) -> DataFrame:
    """Run numbers of a period; by default only runs that count (``sino_genimp`` true)."""
    cond = (F.col("per_liano") == period.year) & (F.col("per_limes") == period.month)
    if counting_only:
        cond = cond & (F.col("sino_genimp") == F.lit(True))
    return dh22.where(cond).select("nro_liqui")


def period_lines(dh21: DataFrame, dh22: DataFrame, period: Period,
                 columns: list[str] | None = None) -> DataFrame:
    """Distinct pay lines of a period's counting runs with a positive concept code.

    ``columns`` prunes the scan; the line id is always kept so distinct lines stay
    apart. A period has a handful of runs; their numbers go into the scan as a
    filter, so files and row groups of other months are skipped where the table is
    partitioned or sorted by run. The de-duplication shuffles on the line columns,
    which spreads any hot employee.
    """
    cols = list(columns or LINE_COLUMNS)
    if "id_liquidacion" not in cols:
        cols = ["id_liquidacion", *cols]
    runs = [row["nro_liqui"] for row in period_runs(dh22, period).dropna().distinct().collect()]
    return (dh21.where((F.col("codn_conce") > 0) & F.col("nro_liqui").isin(runs))
            .select(*cols)
            .distinct())


PERIOD_LINES_SQL = """
select distinct l.* exclude (nro_liqui)
from dh21 l
where l.codn_conce > 0
  and l.nro_liqui in (select nro_liqui from dh22 where per_liano = {year} and per_limes = {month} and sino_genimp)
"""


def concept_tag_sets(dh16: DataFrame) -> DataFrame:
    """Distinct group-type tags of each concept that has groups, ascending."""
    return dh16.groupBy("codn_conce").agg(F.sort_array(F.collect_set("codn_tipogrupo")).alias("tags"))


CONCEPT_TAG_SETS_SQL = """
select codn_conce, list_sort(list(distinct codn_tipogrupo)) as tags from dh16 group by codn_conce
"""


def concept_tag_pairs(dh16: DataFrame) -> DataFrame:
    """Distinct (concept, tag) pairs."""
    return dh16.select("codn_conce", F.col("codn_tipogrupo").alias("tag")).distinct()


def period_pay_lines(dh21: DataFrame, dh22: DataFrame, dh12: DataFrame, dh16: DataFrame,
                     period: Period) -> DataFrame:
    """Period lines with the concept's imputation order and its tag set."""
    lines = period_lines(dh21, dh22, period)
    tags = concept_tag_sets(dh16).withColumnRenamed("tags", "tipos_grupos")
    return (lines.join(dh12.select("codn_conce", "nro_orimp"), "codn_conce", "left")
            .join(tags, "codn_conce", "left")
            .select(*LINE_COLUMNS, "nro_orimp",
                    F.coalesce("tipos_grupos", empty_tags()).alias("tipos_grupos")))


PERIOD_PAY_LINES_SQL = """
with lines as (""" + PERIOD_LINES_SQL + """),
tags as (select codn_conce, list_sort(list(distinct codn_tipogrupo)) as tipos_grupos from dh16 group by codn_conce)
select l.id_liquidacion, l.nro_legaj, l.nro_cargo, l.codn_conce, l.tipo_conce, l.impp_conce, l.nov1_conce,
       l.ano_retro, l.mes_retro, l.codigoescalafon, c.nro_orimp,
       coalesce(t.tipos_grupos, []::int[]) as tipos_grupos
from lines l
left join dh12 c on c.codn_conce = l.codn_conce
left join tags t on t.codn_conce = l.codn_conce
"""


def line_tag_rows(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """One row per (period line, distinct tag of its concept); untagged lines vanish."""
    lines = period_lines(dh21, dh22, period, ["id_liquidacion", "nro_legaj", "codn_conce", "impp_conce"])
    return (lines.join(concept_tag_pairs(dh16), "codn_conce")
            .select("id_liquidacion", "nro_legaj", "codn_conce", "tag", "impp_conce"))


LINE_TAG_ROWS_SQL = """
with lines as (""" + PERIOD_LINES_SQL + """)
select l.id_liquidacion, l.nro_legaj, l.codn_conce, t.tag, l.impp_conce
from lines l
join (select distinct codn_conce, codn_tipogrupo as tag from dh16) t on t.codn_conce = l.codn_conce
"""


def cohort_lines(lines: DataFrame, cohort: DataFrame, key: str = "nro_legaj") -> DataFrame:
    """Keep only the lines of the employees in ``cohort`` (a semi-join, never a collected key list)."""
    return lines.join(cohort.select(key), key, "left_semi")


def line_drilldown(dh21: DataFrame, dh22: DataFrame, dh12: DataFrame, dh16: DataFrame, period: Period,
                   legajo: int, tag: int, kind: str) -> DataFrame:
    """One employee's period lines that carry ``tag`` and whose concept kind is ``kind``."""
    lines = period_pay_lines(dh21.where(F.col("nro_legaj") == legajo), dh22, dh12, dh16, period)
    return (lines.where(F.array_contains("tipos_grupos", tag) & (F.col("tipo_conce") == kind))
            .select("id_liquidacion", "codn_conce", "tipo_conce", "impp_conce", "tipos_grupos"))


# ---------------------------------------------------------------- other job

def latest_other_job(dhe9: DataFrame, period: Period) -> DataFrame:
    """Other-job income in force for the period: each employee's latest row not after it.

    Ties on the effective month go to the larger amount, then the larger SAC part,
    nulls read as 0. Taking the maximum of a struct is a plain aggregate with
    map-side combining, so an employee with very many rows costs no more than one
    with few.
    """
    not_after = (F.col("vig_ano") < period.year) | (
        (F.col("vig_ano") == period.year) & (F.col("vig_mes") <= period.month))
    best = F.max(F.struct(
        F.col("vig_ano"), F.col("vig_mes"),
        F.coalesce("importe", F.lit(0).cast("decimal(18,2)")).alias("importe"),
        F.coalesce("importe_sac", F.lit(0).cast("decimal(18,2)")).alias("importe_sac"),
    )).alias("best")
    return (dhe9.where(not_after).groupBy("nro_legaj").agg(best)
            .select("nro_legaj",
                    F.col("best.importe").cast("decimal(18,2)").alias("ImporteBrutoOtraActividad"),
                    F.col("best.importe_sac").cast("decimal(18,2)").alias("ImporteSACOtraActividad")))


LATEST_OTHER_JOB_SQL = """
select nro_legaj,
       cast(coalesce(importe, 0) as decimal(18,2)) as ImporteBrutoOtraActividad,
       cast(coalesce(importe_sac, 0) as decimal(18,2)) as ImporteSACOtraActividad
from (
    select *, row_number() over (partition by nro_legaj
             order by vig_ano desc, vig_mes desc, coalesce(importe, 0) desc, coalesce(importe_sac, 0) desc) as rn
    from dhe9
    where vig_ano < {year} or (vig_ano = {year} and vig_mes <= {month})
) where rn = 1
"""


def dedupe_side_input(side: DataFrame, key: str = "nro_legaj", order: list[Column] | None = None) -> DataFrame:
    """Keep one row per key of a side input: the greatest by ``order`` (default: the value columns).

    Expressed as a max over a struct so it aggregates map-side.
    """
    values = [c for c in side.columns if c != key]
    if not values:
        return side.select(key).distinct()
    order = order or [F.col(c) for c in values]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in values])
    return side.groupBy(key).agg(F.max(packed).alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in values])
