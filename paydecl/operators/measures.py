"""Classifying pay lines and summing them into per-employee measures.

Tag rules: a line counts once for every tag of its concept that belongs to a
measure, so a line whose concept carries two tags of one measure adds twice.
The rules are folded into a small per-concept table of multiplicities, computed
once from the concept groups and joined to the lines by concept code; the lines
are never exploded. One grouped aggregate on the employee key then computes
every measure, with map-side partial sums so a hot employee does not gather its
lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paydecl.operators.extract import concept_tag_sets, empty_tags, period_lines, shared_keys
from paydecl.functions.periods import Period

SUM_TYPE = T.DecimalType(28, 2)

# Tag rules of the declaration measures: (declaration field, short name, tags).
TAG_MEASURES: list[tuple[str, str, list[int]]] = [
    ("ImporteHorasExtras", "horas_extras", [6]),
    ("ImporteZonaDesfavorable", "zona_desfavorable", [7, 68, 69]),
    ("ImporteVacaciones", "vacaciones", [8]),
    ("ImporteAdicionales", "adicionales", [21, 25, 29, 30, 36, 50, 51, 89]),
    ("ImportePremios", "premios", [5, 22]),
    ("CantidadHorasExtras", "cantidad_horas_extras", [24]),
    ("ImporteNoRemun", "no_remun", [45, 77]),
    ("ImporteRectificacionRemun", "rectificacion_remun", [46]),
    ("ImporteMaternidad", "maternidad", [47]),
    ("AporteAdicionalObraSocial", "aporte_adicional_os", [16]),
    ("ImporteImponibleBecario", "imponible_becario", [67]),
    ("ImporteSICOSS27430", "ley_27430", [81]),
    ("ImporteSICOSSDec56119", "dec_56119", [83]),
    ("NoRemun4y8", "no_remun_4y8", [84]),
    ("IncrementoSolidario", "incremento_solidario", [86]),
    ("ImporteTipo91", "tipo_91", [91]),
    ("ImporteNoRemun96", "no_remun_96", [96]),
]

#: The same rules by declaration field: a measure sums the lines that carry one of its tags.
TAG_RULES: dict[str, list[int]] = {field: tags for field, _, tags in TAG_MEASURES}


def changed_rules(changes: dict[str, list[int]]) -> dict[str, list[int]]:
    """The tag rules with other tags for some measures, named by field or short name."""
    fields = {short: field for field, short, _ in TAG_MEASURES}
    changes = {fields.get(name, name): list(tags) for name, tags in changes.items()}
    if unknown := set(changes) - set(TAG_RULES):
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    return TAG_RULES | changes


def read_rules(table: DataFrame) -> dict[str, list[int]]:
    """Tag rules from a table (medida, tag); measures without a row keep their tags.

    A rule table has a few dozen rows. It comes to the driver, since its tags go into the plan.
    A row without a tag gives a measure that sums nothing.
    """
    rows = table.select("medida", F.col("tag").cast("int").alias("tag")).distinct().collect()
    return changed_rules({name: sorted(r.tag for r in rows if r.medida == name and r.tag is not None) for name in {r.medida for r in rows}})


# Thirteenth-salary tag, and the staff classes it is split by.
SAC_TAG = 9
SAC_STAFF_CLASSES = {"ImporteSACNodo": "NODO", "ImporteSACAuto": "AUTO", "ImporteSACDoce": "DOCE"}

# Researcher tags and the activity priority each one carries.
RESEARCHER_PRIORITIES = {11: 38, 12: 34, 13: 35, 14: 36, 15: 37, 48: 87, 49: 88}

# Life-insurance tag.
LIFE_INSURANCE_TAG = 58


def concept_factors(dh16: DataFrame, rules: dict[str, list[int]] = TAG_RULES) -> DataFrame:
    """Per concept: how many times a line of it counts for each measure.

    Columns ``k_<field>`` (int), ``k_sac`` and ``k_seguro`` (0/1), ``k_inv`` (number
    of researcher tags) and ``prio_inv`` (highest researcher priority, null if none).
    The table has one row per concept with groups; its size is bounded by the
    concept catalogue, not by the pay lines.
    """
    pairs = dh16.select("codn_conce", F.col("codn_tipogrupo").alias("tag")).distinct()
    tag = F.col("tag")
    prio_map = F.create_map(*[x for k, v in RESEARCHER_PRIORITIES.items() for x in (F.lit(k), F.lit(v))])
    aggs = [F.count_if(tag.isin(tags)).cast("int").alias(f"k_{field}") for field, tags in rules.items()]
    aggs += [
        F.max((tag == SAC_TAG).cast("int")).alias("k_sac"),
        F.max((tag == LIFE_INSURANCE_TAG).cast("int")).alias("k_seguro"),
        F.count_if(tag.isin(list(RESEARCHER_PRIORITIES))).cast("int").alias("k_inv"),
        F.max(F.try_element_at(prio_map, tag)).alias("prio_inv"),
    ]
    return pairs.groupBy("codn_conce").agg(*aggs)


def line_factors(tags: Column, rules: dict[str, list[int]] = TAG_RULES) -> dict[str, Column]:
    """The columns of :func:`concept_factors` for lines that carry their own tag arrays."""
    def hits(wanted: list[int]) -> Column:
        return F.array_intersect(tags, F.array(*map(F.lit, wanted)).cast("array<int>"))
    prio_map = F.create_map(*[F.lit(x) for pair in RESEARCHER_PRIORITIES.items() for x in pair])
    researcher = hits(list(RESEARCHER_PRIORITIES))
    out = {f"k_{field}": F.size(hits(wanted)) for field, wanted in rules.items()}
    out |= {"k_sac": F.size(hits([SAC_TAG])), "k_seguro": F.size(hits([LIFE_INSURANCE_TAG])), "k_inv": F.size(researcher)}
    out = {k: F.greatest(F.coalesce(n, F.lit(0)), F.lit(0)) for k, n in out.items()}
    return out | {"prio_inv": F.array_max(F.transform(researcher, lambda tag: F.try_element_at(prio_map, tag)))}


def _weighted(amount: Column, k: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col(k) > 0, amount * F.col(k))), F.lit(0)).cast(SUM_TYPE)


def tag_measures(lines: DataFrame, dh16: DataFrame | None = None, rules: dict[str, list[int]] | None = None) -> DataFrame:
    """Every tag-rule measure per employee that has at least one line.

    Lines of several periods or runs (columns ``periodo``, ``corrida``) give a row for each.
    ``rules`` are those of :data:`TAG_RULES` by default.

    ``lines`` needs ``nro_legaj, codn_conce, impp_conce, codigoescalafon``; without
    the concept groups ``dh16`` each line brings its tags in ``tipos_grupos``. Output
    columns use the declaration field names, plus ``ImporteImponible_6``
    (researcher pay), ``PrioridadTipoDeActividad`` (null without researcher lines),
    ``lineas_inv`` (researcher line-tag pairs) and ``SeguroVidaObligatorio`` (0/1).
    Lines with ``nov1_conce`` also give ``HorasExtras``, the hours behind the amount in
    ``CantidadHorasExtras``.
    """
    amount = F.coalesce(F.col("impp_conce"), F.lit(0).cast("decimal(18,2)"))
    rules = TAG_RULES if rules is None else rules
    if dh16 is None:
        joined = lines.withColumns(line_factors(F.col("tipos_grupos"), rules))
    else:
        factors = concept_factors(dh16, rules)
        joined = lines.join(factors, "codn_conce", "left").fillna(0, subset=[c for c in factors.columns if c.startswith("k_")])
    sac_line = F.col("k_sac") > 0
    aggs = [_weighted(amount, f"k_{field}").alias(field) for field in rules]
    aggs.append(F.coalesce(F.sum(F.when(sac_line, amount)), F.lit(0)).cast(SUM_TYPE).alias("ImporteSAC"))
    for field, staff in SAC_STAFF_CLASSES.items():
        aggs.append(F.coalesce(F.sum(F.when(sac_line & (F.col("codigoescalafon") == staff), amount)),
                               F.lit(0)).cast(SUM_TYPE).alias(field))
    aggs += [
        _weighted(amount, "k_inv").alias("ImporteImponible_6"),
        F.max(F.when(F.col("k_inv") > 0, F.col("prio_inv"))).alias("PrioridadTipoDeActividad"),
        F.sum("k_inv").cast("bigint").alias("lineas_inv"),
        F.max("k_seguro").cast("int").alias("SeguroVidaObligatorio"),
    ]
    if "nov1_conce" in lines.columns:
        hours = F.coalesce(F.col("nov1_conce"), F.lit(0).cast("decimal(18,2)"))
        aggs.append(_weighted(hours, "k_CantidadHorasExtras").alias("HorasExtras"))
    return joined.groupBy(*shared_keys(lines)).agg(*aggs)


# What the tag and the code profile read of a line. Both read the same columns, so a job
# with both de-duplicates the lines once.
DECLARATION_LINE_COLUMNS = ["id_liquidacion", "nro_legaj", "codn_conce", "tipo_conce", "impp_conce", "nov1_conce",
                            "codigoescalafon"]
MEASURE_LINE_COLUMNS = ["id_liquidacion", "nro_legaj", "codn_conce", "impp_conce", "codigoescalafon"]


def period_tag_measures(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    return tag_measures(period_lines(dh21, dh22, period, MEASURE_LINE_COLUMNS), dh16)


def measures_by_tag(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """Per-employee sums of the tag-rule measures, under their short names."""
    m = period_tag_measures(dh21, dh22, dh16, period)
    return m.select("nro_legaj", *[F.col(field).alias(short) for field, short, _ in TAG_MEASURES])


def _measure_sql() -> str:
    cols = ",\n       ".join(
        f"cast(coalesce(sum(coalesce(l.impp_conce, 0)) filter (where t.tag in ({', '.join(map(str, tags))})), 0)"
        f" as decimal(28,2)) as {short}"
        for _, short, tags in TAG_MEASURES)
    return ("with lines as ({lines}),\npairs as (select distinct codn_conce, codn_tipogrupo as tag from dh16)\n"
            "select l.nro_legaj,\n       " + cols +
            "\nfrom lines l left join pairs t on t.codn_conce = l.codn_conce\ngroup by l.nro_legaj")


MEASURES_BY_TAG_SQL = _measure_sql().replace("{lines}", "{lines_sql}")


def sac_by_staff_class(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """Thirteenth-salary pay per employee, in total and by staff class."""
    m = period_tag_measures(dh21, dh22, dh16, period)
    return m.select("nro_legaj", F.col("ImporteSAC").alias("sac"), F.col("ImporteSACNodo").alias("sac_nodo"),
                    F.col("ImporteSACAuto").alias("sac_auto"), F.col("ImporteSACDoce").alias("sac_doce"))


SAC_BY_STAFF_CLASS_SQL = """
with lines as ({lines_sql}),
sac as (select distinct codn_conce from dh16 where codn_tipogrupo = 9)
select l.nro_legaj,
       cast(coalesce(sum(coalesce(l.impp_conce, 0)) filter (where s.codn_conce is not null), 0) as decimal(28,2)) as sac,
       cast(coalesce(sum(coalesce(l.impp_conce, 0)) filter (where s.codn_conce is not null and l.codigoescalafon = 'NODO'), 0) as decimal(28,2)) as sac_nodo,
       cast(coalesce(sum(coalesce(l.impp_conce, 0)) filter (where s.codn_conce is not null and l.codigoescalafon = 'AUTO'), 0) as decimal(28,2)) as sac_auto,
       cast(coalesce(sum(coalesce(l.impp_conce, 0)) filter (where s.codn_conce is not null and l.codigoescalafon = 'DOCE'), 0) as decimal(28,2)) as sac_doce
from lines l left join sac s on s.codn_conce = l.codn_conce
group by l.nro_legaj
"""


def researcher_measures(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """Researcher pay (differential base) and activity priority per employee with researcher lines."""
    m = period_tag_measures(dh21, dh22, dh16, period)
    return m.where(F.col("lineas_inv") > 0).select(
        "nro_legaj", F.col("ImporteImponible_6").alias("importe_imponible_6"),
        F.col("PrioridadTipoDeActividad").cast("int").alias("prioridad"))


RESEARCHER_MEASURES_SQL = """
with lines as ({lines_sql}),
pairs as (select distinct codn_conce, codn_tipogrupo as tag from dh16),
prio as (select * from (values (11, 38), (12, 34), (13, 35), (14, 36), (15, 37), (48, 87), (49, 88)) v(tag, prioridad))
select l.nro_legaj,
       cast(sum(coalesce(l.impp_conce, 0)) as decimal(28,2)) as importe_imponible_6,
       cast(max(p.prioridad) as int) as prioridad
from lines l join pairs t on t.codn_conce = l.codn_conce join prio p on p.tag = t.tag
group by l.nro_legaj
"""


def life_insurance_flag(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """1 when any of the employee's period lines carries the life-insurance tag."""
    m = period_tag_measures(dh21, dh22, dh16, period)
    return m.select("nro_legaj", F.col("SeguroVidaObligatorio").alias("seguro_vida"))


LIFE_INSURANCE_FLAG_SQL = """
with lines as ({lines_sql}),
t58 as (select distinct codn_conce from dh16 where codn_tipogrupo = 58)
select l.nro_legaj, cast(max(case when t.codn_conce is not null then 1 else 0 end) as int) as seguro_vida
from lines l left join t58 t on t.codn_conce = l.codn_conce
group by l.nro_legaj
"""


def researcher_cohort(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """Employees with any period line carrying a researcher tag (also those absent from the employee table)."""
    researcher_concepts = (dh16.where(F.col("codn_tipogrupo").isin(list(RESEARCHER_PRIORITIES)))
                           .select("codn_conce").distinct())
    lines = period_lines(dh21, dh22, period, ["id_liquidacion", "nro_legaj", "codn_conce"])
    return lines.join(researcher_concepts, "codn_conce", "left_semi").select("nro_legaj").distinct()


RESEARCHER_COHORT_SQL = """
with lines as ({lines_sql})
select distinct nro_legaj from lines
where codn_conce in (select codn_conce from dh16 where codn_tipogrupo in (11, 12, 13, 14, 15, 48, 49))
"""


# ---------------------------------------------------------------- code classes

# Code classes, in precedence order: the first rule that holds gives the class.
CODE_CLASSES = [
    "SAC_INVESTIGADOR", "BECARIOS", "NO_REMUNERATIVO", "ADICIONALES", "PREMIOS", "VACACIONES",
    "ZONA_DESFAVORABLE", "HORAS_EXTRAS", "SAC", "OTROS",
]


def code_class(code: Column, kind: Column, orimp: Column, staff: Column) -> Column:
    """Declaration class of a line from its concept code, kind, imputation order and staff class.

    Ranges are inclusive; a null attribute never matches. Trailing blanks of the staff class
    don't count.
    """
    sac = code.between(1001, 1003) | (kind == "SAC")
    rules = [
        ("SAC_INVESTIGADOR", sac & (F.rtrim(staff) == "INV")),
        ("BECARIOS", code.between(7000, 7099)),
        ("NO_REMUNERATIVO", orimp == 0),
        ("ADICIONALES", code.between(6000, 6099)),
        ("PREMIOS", code.between(5000, 5099)),
        ("VACACIONES", code.between(4000, 4099)),
        ("ZONA_DESFAVORABLE", code.between(3000, 3099)),
        ("HORAS_EXTRAS", code.between(2000, 2099)),
        ("SAC", sac),
    ]
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("OTROS"))


def classify_lines_by_code(lines: DataFrame, dh12: DataFrame) -> DataFrame:
    """Adds ``clase`` to period lines, and ``nro_orimp`` from the concept table unless they have it."""
    known = lines if "nro_orimp" in lines.columns else lines.join(dh12.select("codn_conce", "nro_orimp"), "codn_conce", "left")
    return (known
            .withColumn("clase", code_class(F.col("codn_conce"), F.col("tipo_conce"), F.col("nro_orimp"),
                                            F.col("codigoescalafon"))))


CODE_LINE_COLUMNS = ["id_liquidacion", "nro_legaj", "nro_cargo", "codn_conce", "tipo_conce", "impp_conce",
                     "nov1_conce", "codigoescalafon"]


def line_class_by_code(dh21: DataFrame, dh22: DataFrame, dh12: DataFrame, period: Period) -> DataFrame:
    """One declaration class per period line."""
    lines = period_lines(dh21, dh22, period, CODE_LINE_COLUMNS)
    return classify_lines_by_code(lines, dh12).select("id_liquidacion", "nro_legaj", "codn_conce", "clase")


_CLASS_CASE_SQL = """case
         when (l.codn_conce between 1001 and 1003 or l.tipo_conce = 'SAC') and rtrim(l.codigoescalafon) = 'INV' then 'SAC_INVESTIGADOR'
         when l.codn_conce between 7000 and 7099 then 'BECARIOS'
         when c.nro_orimp = 0 then 'NO_REMUNERATIVO'
         when l.codn_conce between 6000 and 6099 then 'ADICIONALES'
         when l.codn_conce between 5000 and 5099 then 'PREMIOS'
         when l.codn_conce between 4000 and 4099 then 'VACACIONES'
         when l.codn_conce between 3000 and 3099 then 'ZONA_DESFAVORABLE'
         when l.codn_conce between 2000 and 2099 then 'HORAS_EXTRAS'
         when l.codn_conce between 1001 and 1003 or l.tipo_conce = 'SAC' then 'SAC'
         else 'OTROS' end"""

LINE_CLASS_BY_CODE_SQL = """
with lines as ({lines_sql})
select l.id_liquidacion, l.nro_legaj, l.codn_conce, """ + _CLASS_CASE_SQL + """ as clase
from lines l left join dh12 c on c.codn_conce = l.codn_conce
"""


def measures_by_code(dh21: DataFrame, dh22: DataFrame, dh12: DataFrame, period: Period) -> DataFrame:
    """Per employee and class: summed amount, summed quantity and lines with a position."""
    lines = classify_lines_by_code(period_lines(dh21, dh22, period, CODE_LINE_COLUMNS), dh12)
    return lines.groupBy("nro_legaj", "clase").agg(
        F.coalesce(F.sum("impp_conce"), F.lit(0)).cast(SUM_TYPE).alias("importe"),
        F.coalesce(F.sum("nov1_conce"), F.lit(0)).cast(SUM_TYPE).alias("cantidad"),
        F.count("nro_cargo").alias("lineas"),
    )


MEASURES_BY_CODE_SQL = """
with lines as ({lines_sql}),
classed as (select l.*, """ + _CLASS_CASE_SQL + """ as clase from lines l left join dh12 c on c.codn_conce = l.codn_conce)
select nro_legaj, clase,
       cast(coalesce(sum(impp_conce), 0) as decimal(28,2)) as importe,
       cast(coalesce(sum(nov1_conce), 0) as decimal(28,2)) as cantidad,
       count(nro_cargo) as lineas
from classed group by nro_legaj, clase
"""


def code_class_pivot(lines: DataFrame, dh12: DataFrame) -> DataFrame:
    """Per employee, one amount column per code class plus the overtime quantity.

    A pivot with a fixed value list: a single aggregate, no join between the two sums.
    """
    classed = classify_lines_by_code(lines, dh12)
    amount = F.coalesce(F.col("impp_conce"), F.lit(0).cast("decimal(18,2)"))
    qty = F.coalesce(F.col("nov1_conce"), F.lit(0).cast("decimal(18,2)"))
    aggs = [F.coalesce(F.sum(F.when(F.col("clase") == c, amount)), F.lit(0)).cast(SUM_TYPE).alias(c)
            for c in CODE_CLASSES]
    aggs.append(F.coalesce(F.sum(F.when(F.col("clase") == "HORAS_EXTRAS", qty)), F.lit(0)).cast(SUM_TYPE)
                .alias("CantidadHORAS_EXTRAS"))
    return classed.groupBy("nro_legaj").agg(*aggs)


# ---------------------------------------------------------------- line totals

def employee_line_totals(dh21: DataFrame, dh22: DataFrame, dh16: DataFrame, period: Period) -> DataFrame:
    """Per employee: total pay, line count, distinct concepts and the distinct tags of its lines.

    Lines are first reduced to (employee, concept) so the tag arrays collected per
    employee are bounded by the concept catalogue.
    """
    lines = period_lines(dh21, dh22, period, ["id_liquidacion", "nro_legaj", "codn_conce", "impp_conce"])
    per_concept = lines.groupBy("nro_legaj", "codn_conce").agg(
        F.sum("impp_conce").alias("total"), F.count(F.lit(1)).alias("lineas"))
    tagged = per_concept.join(concept_tag_sets(dh16), "codn_conce", "left")
    return tagged.groupBy("nro_legaj").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_TYPE).alias("total"),
        F.sum("lineas").cast("bigint").alias("lineas"),
        F.count(F.lit(1)).alias("conceptos"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("tags", empty_tags()))))).alias("tags"),
    )


EMPLOYEE_LINE_TOTALS_SQL = """
with lines as ({lines_sql}),
pairs as (select distinct codn_conce, codn_tipogrupo as tag from dh16),
tags as (select l.nro_legaj, list_sort(list(distinct t.tag)) as tags
         from lines l join pairs t on t.codn_conce = l.codn_conce group by l.nro_legaj)
select l.nro_legaj,
       cast(coalesce(sum(l.impp_conce), 0) as decimal(28,2)) as total,
       count(*) as lineas,
       count(distinct l.codn_conce) as conceptos,
       coalesce(any_value(t.tags), []::int[]) as tags
from lines l left join tags t on t.nro_legaj = l.nro_legaj
group by l.nro_legaj
"""


def retro_totals(dh21: DataFrame) -> DataFrame:
    """Per employee: total and count of retroactive lines (both retro marks set, a year of 0 included)."""
    retro = (dh21.where(F.col("ano_retro").isNotNull() & F.col("mes_retro").isNotNull())
             .select("id_liquidacion", "nro_liqui", "nro_legaj", "nro_cargo", "codn_conce", "tipo_conce",
                     "impp_conce", "nov1_conce", "ano_retro", "mes_retro", "codigoescalafon").distinct())
    return retro.groupBy("nro_legaj").agg(
        F.coalesce(F.sum("impp_conce"), F.lit(0)).cast(SUM_TYPE).alias("importe_retro"),
        F.count(F.lit(1)).alias("lineas_retro"))


RETRO_TOTALS_SQL = """
select nro_legaj, cast(coalesce(sum(impp_conce), 0) as decimal(28,2)) as importe_retro, count(*) as lineas_retro
from (select distinct * from dh21 where ano_retro is not null and mes_retro is not null)
group by nro_legaj
"""


def attach_measures(employees: DataFrame, measures: DataFrame, how: str = "left") -> DataFrame:
    """Employees left-joined to their measures; employees without lines get zero measures."""
    keys = shared_keys(employees, measures)
    cols = [c for c in measures.columns if c not in keys]
    out = employees.join(measures, keys, how)
    fill = {}
    for f in measures.schema.fields:
        if f.name in cols and isinstance(f.dataType, (T.DecimalType, T.IntegerType, T.LongType)):
            fill[f.name] = 0
    return out.fillna(fill) if fill else out
