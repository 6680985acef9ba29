"""Reconciliation of two declaration runs and of two stored declaration tables.

Two runs are aligned with one inner join on the key; each row then fans out into
one cell per compared field (a generator over a fixed array of structs), and the
summaries are plain aggregates over the cells. Nothing is quadratic, and no cells
are collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.operators.layouts import truthy
from paydecl.operators.median import exact_median
from paydecl.sources.shared import written_once

# Fields compared as money, as integers and as flags; any other field is compared
# as a number when both sides read as numbers, else as text.
MONEY_FIELDS = [
    "IMPORTE_BRUTO", "IMPORTE_IMPON", "ImporteImponiblePatronal", "ImporteSAC", "ImporteImponible_4",
    "ImporteImponible_5", "ImporteImponible_6", "importeimponible_9", "Remuner78805", "ImporteNoRemun",
    "ImporteSueldoMasAdicionales", "ImporteHorasExtras", "ImporteZonaDesfavorable", "ImporteVacaciones",
    "ImportePremios", "ImporteAdicionales", "AsignacionesFliaresPagadas", "ImporteImponibleBecario",
    "ImporteSACPatronal", "DiferenciaSACImponibleConTope", "DiferenciaImponibleConTope",
]
INTEGER_FIELDS = ["nro_legaj", "TipoDeOperacion", "PrioridadTipoDeActividad"]
FLAG_FIELDS = ["SeguroVidaObligatorio", "trabajadorconvencionado"]

# Fields never compared: audit stamps and run options.
AUDIT_FIELDS = {"FechaProcesamiento", "VersionCalculosProcessor", "InformarBecarios", "ConfigARTConTope",
                "ConfigConceptosNoRemuEnART", "reportable"}


@dataclass(frozen=True)
class Tolerances:
    money: float = 0.01
    integer: float = 0.0
    other: float = 0.001


def compared_fields(left: DataFrame, right: DataFrame, fields: list[str] | None = None) -> list[str]:
    """Fields present on both sides (in the left side's order), less audit fields."""
    if fields is not None:
        return list(fields)
    right_cols = set(right.columns)
    return [c for c in left.columns if c in right_cols and c not in AUDIT_FIELDS]


def _kind(field: str) -> str:
    if field in MONEY_FIELDS:
        return "money"
    if field in INTEGER_FIELDS:
        return "integer"
    if field in FLAG_FIELDS:
        return "flag"
    return "other"


def reconcile_align(left: DataFrame, right: DataFrame, key: str = "nro_legaj",
                    fields: list[str] | None = None, how: str = "inner") -> tuple[DataFrame, list[str]]:
    """Both runs side by side: ``key, <field>_a, <field>_b`` (plus ``_en_a``/``_en_b`` side flags
    for an outer alignment). A key repeated on the right keeps one row (the greatest by its values)."""
    fields = compared_fields(left, right, fields)
    cols = [f for f in fields if f != key]
    # Each aligned row fans out into one cell per field, so the rows are spread by key before
    # the join, which reuses this partitioning; adaptive execution sizes it.
    l = left.select(key, *[F.col(f).alias(f"{f}_a") for f in cols], F.lit(True).alias("_en_a")).repartition(key)
    r = right.select(key, *[F.col(f).alias(f"{f}_b") for f in cols]).repartition(key)
    r = (r.groupBy(key).agg(F.max(F.struct(*[F.col(f"{f}_b") for f in cols])).alias("_r"))
         .select(key, "_r.*", F.lit(True).alias("_en_b")))
    return l.join(r, key, how), fields


NUMERIC_TYPES = ("decimal", "integer", "long", "short", "byte", "double", "float")


def _pairs(aligned: DataFrame, fields: list[str], key: str, with_text: bool = True) -> Column:
    """The aligned row as an array of cells ``(campo, tipo, valor_a, valor_b, num_a, num_b)``.

    Numbers travel as ``decimal(38,6)`` straight from their column type, so no cell
    converts a number to text and back; the text values are built only when asked
    for (or when the field is compared as text).
    """
    types = {f.name: f.dataType.typeName() for f in aligned.schema.fields}
    dec = "decimal(38,6)"
    items = []
    for f in fields:
        ca = key if f == key else f"{f}_a"
        cb = key if f == key else f"{f}_b"
        a, b = F.col(ca), F.col(cb)
        kind = _kind(f)
        numeric = types.get(ca) in NUMERIC_TYPES
        na = (a.try_cast(dec) if numeric else a.cast("string").try_cast(dec)) if kind != "flag" else None
        nb = (b.try_cast(dec) if numeric else b.cast("string").try_cast(dec)) if kind != "flag" else None
        text = with_text or kind == "flag" or not numeric
        items.append(F.struct(
            F.lit(f).alias("campo"), F.lit(kind).alias("tipo"),
            (a.cast("string") if text else F.lit(None).cast("string")).alias("valor_a"),
            (b.cast("string") if text else F.lit(None).cast("string")).alias("valor_b"),
            (na if na is not None else F.lit(None).cast(dec)).alias("num_a"),
            (nb if nb is not None else F.lit(None).cast(dec)).alias("num_b"),
            F.lit(numeric or kind in ("money", "integer")).alias("_es_numero"),
            a.isNull().alias("_nulo_a"), b.isNull().alias("_nulo_b")))
    return F.array(*items)


def _assess(tol: Tolerances) -> list[Column]:
    """Difference, percentage, match and class of a cell.

    One expression serves every field, switching on the field's kind: money and
    integers compare as exact decimals (unreadable or null as 0), flags by the
    true words, anything else as numbers when both sides read as numbers, else as
    text. Two nulls match; one null is an error with no difference.
    """
    kind, xs, ys = F.col("tipo"), F.col("valor_a"), F.col("valor_b")
    dec = "decimal(38,6)"
    zero = F.lit(0).cast(dec)
    xm, ym = F.coalesce(F.col("num_a"), zero), F.coalesce(F.col("num_b"), zero)
    xi = F.coalesce(F.col("num_a").try_cast("bigint"), F.lit(0).cast("bigint")).cast(dec)
    yi = F.coalesce(F.col("num_b").try_cast("bigint"), F.lit(0).cast("bigint")).cast(dec)
    xf, yf = truthy(xs).cast("int").cast(dec), truthy(ys).cast("int").cast(dec)
    xo, yo = F.col("num_a"), F.col("num_b")
    numeric = xo.isNotNull() & yo.isNotNull()
    na, nb = F.col("_nulo_a"), F.col("_nulo_b")
    one_null = na != nb
    x = F.when(kind == "money", xm).when(kind == "integer", xi).when(kind == "flag", xf).otherwise(xo)
    y = F.when(kind == "money", ym).when(kind == "integer", yi).when(kind == "flag", yf).otherwise(yo)
    other_diff = (F.when(na & nb, zero).when(one_null, F.lit(None).cast(dec))
                  .when(numeric, F.abs(xo - yo)).otherwise(F.when(xs == ys, zero).otherwise(F.lit(1).cast(dec))))
    diff = F.when(kind == "other", other_diff).otherwise(F.abs(x - y))
    limit = (F.when(kind == "money", F.lit(str(tol.money)).cast(dec))
             .when(kind == "integer", F.lit(str(tol.integer)).cast(dec))
             .when(kind == "flag", zero).otherwise(F.lit(str(tol.other)).cast(dec)))
    other_match = F.coalesce(F.when(numeric, F.abs(xo - yo) <= limit).when(na & nb, F.lit(True))
                             .when(one_null, F.lit(False)).otherwise(xs == ys), F.lit(False))
    match = F.when(kind == "other", other_match).otherwise(diff <= limit)
    cls = (F.when(kind.isin("integer", "flag"), F.when(diff == 0, "exacto").otherwise("error"))
           .when((kind == "other") & one_null, "error")
           .when(diff == 0, "exacto").when(match, "tolerancia").otherwise("error"))
    top = F.greatest(F.abs(x), F.abs(y)).cast("double")
    pct = F.when(diff.isNull(), F.lit(None).cast("double")).when(F.coalesce(top, F.lit(0.0)) == 0, F.lit(0.0)) \
        .otherwise(100 * diff.cast("double") / top)
    return [diff.cast("double").alias("diferencia"), pct.alias("porcentaje"), match.alias("coincide"),
            cls.alias("clase")]


def reconcile_cells(left: DataFrame, right: DataFrame, key: str = "nro_legaj", fields: list[str] | None = None,
                    tol: Tolerances = Tolerances()) -> DataFrame:
    """One row per (employee, field) of the common keys: both values, difference, percentage,
    match flag and class (``exacto``, ``tolerancia`` or ``error``). The key itself is compared too."""
    aligned, fields = reconcile_align(left, right, key, fields)
    pairs = aligned.select(key, F.inline(_pairs(aligned, fields, key)))
    return pairs.select(key, "campo", "valor_a", "valor_b", *_assess(tol))


def reconcile_summary(left: DataFrame, right: DataFrame, key: str = "nro_legaj", fields: list[str] | None = None,
                      tol: Tolerances = Tolerances()) -> DataFrame:
    """Match counts and rate, mean, max and median difference, mean percentage, verdict, and the
    keys found on one side only.

    One pass over both runs counts the cells by outcome and difference and writes the counts;
    all figures come from them. The median is exact, and no task ever holds all the differences.
    """
    aligned, fields = reconcile_align(left, right, key, fields, "full_outer")
    ina, inb = F.coalesce(F.col("_en_a"), F.lit(False)), F.coalesce(F.col("_en_b"), F.lit(False))
    every = aligned.select(key, ina.alias("_en_a"), inb.alias("_en_b"),
                           F.explode_outer(F.when(ina & inb, _pairs(aligned, fields, key, with_text=False))).alias("_p"))
    judged = every.select("_en_a", "_en_b", F.col("_p").isNotNull().alias("_celda"), "_p.*")
    judged = judged.select("_en_a", "_en_b", "_celda", *_assess(tol))
    counted = written_once(
        judged.groupBy("_en_a", "_en_b", "_celda", "coincide", "clase", "diferencia")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("porcentaje").alias("porcentajes"), F.count("porcentaje").alias("con_porcentaje")),
        "diferencias")
    cells, n, diff = counted.where("_celda"), F.col("n"), F.col("diferencia")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    s = counted.agg(
        total(F.col("_celda")).alias("celdas"),
        total(F.col("_celda") & F.col("coincide")).alias("coincidencias"),
        total(F.col("_celda") & (F.col("clase") == "exacto")).alias("exactas"),
        total(F.col("_celda") & F.col("coincide")).alias("en_tolerancia"),
        total(F.col("_celda") & ~F.col("coincide")).alias("errores"),
        (F.sum(F.when(F.col("_celda"), diff * n)) / F.sum(F.when(F.col("_celda") & diff.isNotNull(), n))).alias("diferencia_media"),
        F.max(F.when(F.col("_celda"), diff)).alias("diferencia_maxima"),
        F.lit(exact_median(cells, "diferencia", "n")).cast("double").alias("diferencia_mediana"),
        (F.sum(F.when(F.col("_celda"), F.col("porcentajes"))) / F.sum(F.when(F.col("_celda") & (F.col("con_porcentaje") > 0), F.col("con_porcentaje")))).alias("porcentaje_medio"),
        total(F.col("_en_a") & ~F.col("_en_b")).alias("solo_a"),
        total(F.col("_en_b") & ~F.col("_en_a")).alias("solo_b"),
    )
    rate = F.when(F.col("celdas") == 0, F.lit(0.0)).otherwise(F.col("coincidencias") * 100.0 / F.col("celdas"))
    s = s.withColumn("tasa_coincidencia", F.round(rate, 2))
    return s.withColumn("veredicto", F.when(F.col("tasa_coincidencia") >= 99.5, "excelente")
                        .when(F.col("tasa_coincidencia") >= 95, "bueno").otherwise("critico"))


def reconcile_worst_fields(cells: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` fields with the most mismatches; ties to the field name."""
    return (cells.where(~F.col("coincide")).groupBy("campo").agg(F.count(F.lit(1)).alias("discrepancias"))
            .orderBy(F.desc("discrepancias"), F.asc("campo")).limit(k))


def activity_code_audit(left: DataFrame, right: DataFrame, key: str = "nro_legaj") -> DataFrame:
    """Agreement of the declared activity code between two runs, and whether the left run
    follows its own rule (stored code for priority 0 or 38; the priority for 34-37, 87, 88)."""
    from paydecl.operators.bases import activity_type
    l = left.select(key, F.col("TipoDeActividad").alias("a"), "PrioridadTipoDeActividad", "codigoactividad")
    r = right.select(key, F.col("TipoDeActividad").alias("b"))
    j = l.join(r, key)
    p = F.coalesce(F.col("PrioridadTipoDeActividad"), F.lit(0))
    expected = activity_type(F.col("PrioridadTipoDeActividad"), F.col("codigoactividad"))
    return j.agg(
        F.count(F.lit(1)).alias("comparados"),
        F.count_if(F.col("a").eqNullSafe(F.col("b"))).alias("coinciden"),
        F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("discrepancias"),
        F.coalesce(F.bool_and(F.when(p.isin(0, 38), F.col("a") == expected)), F.lit(True)).alias("rama_codigo_ok"),
        F.coalesce(F.bool_and(F.when(p.isin(34, 35, 36, 37, 87, 88), F.col("a") == expected)), F.lit(True))
        .alias("rama_prioridad_ok"),
    ).withColumn("tasa_acuerdo", F.when(F.col("comparados") == 0, F.lit(0.0))
                 .otherwise(F.round(F.col("coinciden") * 100.0 / F.col("comparados"), 2)))


def activity_code_mismatches(left: DataFrame, right: DataFrame, key: str = "nro_legaj") -> DataFrame:
    l = left.select(key, F.col("TipoDeActividad").alias("actividad_a"), "PrioridadTipoDeActividad", "codigoactividad")
    r = right.select(key, F.col("TipoDeActividad").alias("actividad_b"))
    return l.join(r, key).where(~F.col("actividad_a").eqNullSafe(F.col("actividad_b")))


# ---------------------------------------------------------------- stored tables

# Stored fields compared between two stored tables.
STORED_COMPARED = [
    "cuil", "apnom", "conyuge", "cant_hijos", "cod_situacion", "cod_cond", "cod_act", "cod_zona", "porc_aporte",
    "cod_mod_cont", "cod_os", "cant_adh", "rem_total", "rem_impo1", "rem_impo2", "rem_impo3", "rem_impo4",
    "rem_impo5", "rem_impo6", "rem_imp7", "rem_dec_788", "rem_imp9", "sac", "horas_extras", "zona_desfav",
    "vacaciones", "adicionales", "premios", "cpto_no_remun", "maternidad", "rectificacion_remun", "asig_fam_pag",
    "aporte_vol", "regimen", "convencionado", "tipo_empresa", "seguro",
]
# The quick comparison's three fields.
STORED_QUICK = ["rem_total", "rem_impo1", "sac"]


def stored_person() -> Column:
    """Whom a stored row is about: the tax id or, where it is missing, the employee number."""
    return F.coalesce(F.nullif(F.trim("cuil"), F.lit("")), F.concat(F.lit("legajo "), F.col("nro_legaj")))


def _latest_by_person(stored: DataFrame) -> DataFrame:
    """The latest rows with `_persona`. A table that has the person as a column is grouped by it,
    so that one stored by person needs no shuffle."""
    person = F.col("persona") if "persona" in stored.columns else stored_person()
    others = [c for c in stored.columns if c not in ("id", "nro_legaj", "periodo_fiscal", "persona")]
    best = F.max(F.struct("id", "nro_legaj", *others)).alias("_best")
    return (stored.groupBy(person.alias("_persona"), "periodo_fiscal").agg(best)
            .select("_persona", "_best.cuil", "periodo_fiscal", "_best.id", "_best.nro_legaj",
                    *[f"_best.{c}" for c in others if c != "cuil"]))


def latest_stored_row(stored: DataFrame) -> DataFrame:
    """The row with the highest load id per (person, period); ties to the larger employee number.

    Employees without a tax id are told apart by their number. A max over a struct led by the
    id is an aggregate that tasks combine before the shuffle.
    """
    return _latest_by_person(stored).drop("_persona")


def compare_stored_rows(new: DataFrame, old: DataFrame, fields: list[str] | None = None,
                        quick: bool = False, tolerance: float = 0.01) -> DataFrame:
    """Compares stored fields of two stored tables by (person, period).

    Numbers match when they differ by less than the tolerance; text and flags must be
    equal (nulls equal each other). The quick form compares three amounts reading null as 0.
    """
    fields = fields or (STORED_QUICK if quick else STORED_COMPARED)
    fields = [f for f in fields if f in new.columns and f in old.columns]
    a = _latest_by_person(new).select("_persona", "cuil", "periodo_fiscal", *[F.col(f).alias(f"{f}_a") for f in fields])
    b = _latest_by_person(old).select("_persona", "periodo_fiscal", *[F.col(f).alias(f"{f}_b") for f in fields])
    j = a.join(b, ["_persona", "periodo_fiscal"])
    numeric = {f.name for f in new.schema.fields if f.dataType.typeName() in ("decimal", "integer", "long", "double")}
    cells = []
    for f in fields:
        x, y = F.col(f"{f}_a"), F.col(f"{f}_b")
        if f in numeric:
            if quick:
                x, y = F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))
            match = F.coalesce(F.abs(x.cast("decimal(38,6)") - y.cast("decimal(38,6)")) < tolerance, x.isNull() & y.isNull())
        else:
            match = x.eqNullSafe(y)
        cells.append(F.struct(F.lit(f).alias("campo"), x.cast("string").alias("valor_nuevo"),
                              y.cast("string").alias("valor_anterior"), match.alias("coincide")))
    return j.select("cuil", "periodo_fiscal", F.inline(F.array(*cells)))


def compare_stored_totals(new: DataFrame, old: DataFrame, max_row_gap: int = 5, max_amount_gap: float = 1000.0) -> DataFrame:
    """Per period present in either table: rows, gross and SAC totals side by side and a verdict
    (equivalent when rows differ by at most ``max_row_gap`` and both totals by less than ``max_amount_gap``)."""
    labelled = (new.select("periodo_fiscal", "rem_total", "sac", F.lit("nuevo").alias("tabla"))
                .unionByName(old.select("periodo_fiscal", "rem_total", "sac", F.lit("anterior").alias("tabla"))))
    is_new = F.col("tabla") == "nuevo"
    t = labelled.groupBy("periodo_fiscal").agg(
        F.count_if(is_new).alias("filas_nuevo"), F.count_if(~is_new).alias("filas_anterior"),
        F.coalesce(F.sum(F.when(is_new, F.col("rem_total"))), F.lit(0)).alias("bruto_nuevo"),
        F.coalesce(F.sum(F.when(~is_new, F.col("rem_total"))), F.lit(0)).alias("bruto_anterior"),
        F.coalesce(F.sum(F.when(is_new, F.col("sac"))), F.lit(0)).alias("sac_nuevo"),
        F.coalesce(F.sum(F.when(~is_new, F.col("sac"))), F.lit(0)).alias("sac_anterior"),
    )
    equivalent = ((F.abs(F.col("filas_nuevo") - F.col("filas_anterior")) <= max_row_gap)
                  & (F.abs(F.col("bruto_nuevo") - F.col("bruto_anterior")) < max_amount_gap)
                  & (F.abs(F.col("sac_nuevo") - F.col("sac_anterior")) < max_amount_gap))
    return t.withColumn("equivalentes", equivalent).orderBy(F.desc("periodo_fiscal"))


def common_periods(new: DataFrame, old: DataFrame) -> DataFrame:
    """Periods present in both stored tables, each flagged when it is the newest of them."""
    both = new.select("periodo_fiscal").distinct().intersect(old.select("periodo_fiscal").distinct())
    newest = both.agg(F.max("periodo_fiscal")).scalar()
    return both.select("periodo_fiscal", (F.col("periodo_fiscal") == newest).alias("es_mas_reciente"))


def resolve_tax_id(stored: DataFrame, identities: DataFrame) -> DataFrame:
    """Stored declarations linked back to employee numbers through the tax id.

    ``identities`` has ``nro_legaj`` and ``cuit``; a tax id shared by several
    employees links to each of them.
    """
    ids = identities.where(F.col("cuit").isNotNull()).select(F.col("nro_legaj").alias("legajo_resuelto"), "cuit")
    return (stored.select("periodo_fiscal", "cuil", "id", "rem_total")
            .join(ids, F.col("cuil") == F.col("cuit")).drop("cuit"))
