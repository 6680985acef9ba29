"""Declarations of many periods or runs at once.

The pay lines are read once. Their sums carry the period (and, where two runs are compared,
the run) as part of the key, and from there on the stages of the tag profile work on all
rows together, exactly as they do on one month. What differs between months joins on the
period too: the other-job income in force and the positions active in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydecl.functions.periods import Period, period_code
from paydecl.operators import bases as B
from paydecl.operators.accrual import counting_runs, dated_lines
from paydecl.operators.caps import exempt_employees
from paydecl.operators.extract import employee_master, latest_other_job, period_lines
from paydecl.operators.measures import TAG_RULES, attach_measures, tag_measures
from paydecl.plans.declarations import DECLARATION_LINE_COLUMNS, declared_measures, tag_stages
from paydecl.session import partitions_for
from paydecl.sources.tables import Sources
from paydecl.sources.versions import PeriodTable

#: Stored columns of a declared row, with the declaration field and type of each.
HISTORY_COLUMNS = {
    "sac": ("ImporteSAC", "decimal(28,2)"), "remuneracion": ("Remuner78805", "decimal(28,2)"),
    "bruto": ("IMPORTE_BRUTO", "decimal(28,3)"), "base1": ("IMPORTE_IMPON", "decimal(28,3)"),
    "base2": ("ImporteImponiblePatronal", "decimal(28,3)"), "base4": ("ImporteImponible_4", "decimal(28,3)"),
    "base6": ("ImporteImponible_6", "decimal(28,2)"), "base9": ("importeimponible_9", "decimal(28,2)"),
    "tipo_operacion": ("TipoDeOperacion", "int"),
}
#: The amounts that comparisons of two runs show.
COMPARED = ["bruto", "base1", "base2", "base4"]


def history_columns() -> list[Column]:
    return [F.col(field).cast(kind).alias(name) for name, (field, kind) in HISTORY_COLUMNS.items()]


def declared_periods(dh22: DataFrame) -> list[Period]:
    """The periods with a counting run, oldest first: one short row for each month on record."""
    rows = counting_runs(dh22).where("per_liano > 0 and per_limes between 1 and 12").select("per_liano", "per_limes").distinct().collect()
    return sorted((Period(*row) for row in rows), key=lambda p: p.code)


# ---------------------------------------------------------------- side inputs of all periods

def other_job_by_period(dhe9: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """The other-job income in force in each period: the latest row of each employee that is not after it.

    Each employee's months are put in order, so a row is in force until the next one begins,
    and is then dealt to the periods in between. Rows of one month are first reduced to one.
    """
    amounts = F.struct(*(F.coalesce(name, F.lit(0).cast("decimal(18,2)")).alias(name) for name in ("importe", "importe_sac")))
    monthly = dhe9.groupBy("nro_legaj", (F.col("vig_ano") * 100 + F.col("vig_mes")).alias("desde")).agg(F.max(amounts).alias("mejor"))
    until = F.lead("desde").over(Window.partitionBy("nro_legaj").orderBy("desde"))
    all_periods = F.array(*(F.lit(int(p.code)) for p in periods))
    in_force = F.filter(all_periods, lambda p: (p >= F.col("desde")) & (F.col("hasta").isNull() | (p < F.col("hasta"))))
    return (monthly.withColumn("hasta", until)
            .select("nro_legaj", F.explode(in_force.cast("array<string>")).alias("periodo"),
                    F.col("mejor.importe").alias("ImporteBrutoOtraActividad"), F.col("mejor.importe_sac").alias("ImporteSACOtraActividad")))


def exempt_by_period(dh03: DataFrame, periods: Sequence[Period], categories: Sequence[str]) -> DataFrame:
    """Employees with a position of an exempt category, for each period in which it is active."""
    months = F.array(*(F.struct(F.lit(p.code).alias("periodo"), F.lit(p.first_day).alias("primero"), F.lit(p.last_day).alias("ultimo")) for p in periods))
    active = F.filter(months, lambda m: (F.col("fec_alta") <= m.ultimo) & (F.col("fec_baja").isNull() | (F.col("fec_baja") >= m.primero)))
    held = dh03.where(F.rtrim("codc_categ").isin([c for c in categories if c]))
    return held.select("nro_legaj", F.explode(active).alias("mes")).select("nro_legaj", "mes.periodo").distinct()


# ---------------------------------------------------------------- declaring

def declare_all(src: Sources, measures: DataFrame, runs: list[dict[str, str]], opts: B.RunOptions,
                other_job: DataFrame, exempt: DataFrame | None) -> DataFrame:
    """The reported rows of several runs of the tag profile.

    ``measures`` are sums by employee and by the keys of ``runs``, which lists every run: its
    period, or its name, or both. Only employees with pay lines, or with a status that is
    always declared, can be reported; no other rows are made.
    """
    if opts.check_lic:
        raise ValueError("a history is declared without the leave check")
    master = employee_master(src.dh01, src.dh02, src.dha8)
    every_run = F.inline(F.array(*(F.struct(*(F.lit(value).alias(key) for key, value in run.items())) for run in runs)))
    always = master.where(F.col("codigosituacion").isin(B.REPORTED_STATUSES)).select("nro_legaj", every_run)
    rows = attach_measures(always, declared_measures(measures, opts), "full").join(master, "nro_legaj")
    declared = tag_stages(rows, opts, other_job, exempt)["capped_bases"]
    return declared.where(B.reportable_flag(declared, "by_tag")).select(*runs[0], "nro_legaj", *history_columns())


def declaration_history(src: Sources, opts: B.RunOptions, periods: Sequence[Period] | None = None, arrived: Column | None = None) -> DataFrame:
    """Declares every period on record, or the given ones, in one run.

    The rows of a period equal :func:`~paydecl.plans.declarations.declaration_by_tag` for it
    alone. ``arrived`` restricts the pay runs (a condition on ``dh22``), to declare as if the
    others had not arrived yet.
    """
    dh22 = src.dh22 if arrived is None else src.dh22.where(arrived)
    on_record = declared_periods(dh22)
    periods = on_record if periods is None else [p for p in periods if p in on_record]
    if not periods:
        return src.spark.createDataFrame([], "periodo string, nro_legaj long, " + ", ".join(f"{name} {kind}" for name, (_, kind) in HISTORY_COLUMNS.items()))
    runs = counting_runs(dh22).select("nro_liqui", period_code(F.col("per_liano"), F.col("per_limes")).alias("periodo"))
    runs = runs.where(F.col("periodo").isin([p.code for p in periods]))
    lines = src.dh21.where("codn_conce > 0")
    if len(periods) < len(on_record):  # the scan then skips the files of other months
        lines = lines.where(F.col("nro_liqui").isin([r.nro_liqui for r in runs.collect()]))
    lines = lines.select("nro_liqui", *DECLARATION_LINE_COLUMNS).join(runs, "nro_liqui").drop("nro_liqui").distinct()
    return declare_all(src, tag_measures(lines, src.dh16), [{"periodo": p.code} for p in periods], opts,
                       other_job_by_period(src.dhe9, periods), exempt_by_period(src.dh03, periods, opts.categorias_diferenciales))


def store_history(src: Sources, table: PeriodTable, opts: B.RunOptions, periods: Sequence[Period] | None = None) -> DataFrame:
    """Declares periods and stores them in place of what the table has for them; returns the table.

    Without ``periods`` the whole history is rebuilt, and periods that no longer have a
    counting run go. A run that stops leaves the table as it was.
    """
    replaced = [p.code for p in periods] if periods is not None else None
    if replaced is None:
        replaced = sorted({p.code for p in declared_periods(src.dh22)} | set(table.manifest()["periods"]))
    table.write(declaration_history(src.for_wide_rows(), opts, periods), replaced)
    return table.read()


# ---------------------------------------------------------------- comparisons

def compared(runs: DataFrame, first: str, second: str, keys: list[str], amounts: list[str] = COMPARED) -> DataFrame:
    """Two runs side by side: amounts as ``<name>_<run>``, 0 where a run lacks the row.

    ``runs`` has the column ``corrida`` with both names. The rows meet in one aggregate by key;
    ``en_<run>`` says which runs have it.
    """
    def of(run: str, name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("corrida") == run, F.col(name))), F.lit(0)).cast("decimal(28,3)").alias(f"{name}_{run}")

    present = [F.bool_or(F.col("corrida") == run).alias(f"en_{run}") for run in (first, second)]
    return runs.groupBy(*keys).agg(*(of(run, name) for name in amounts for run in (first, second)), *present)


def differs(first: str, second: str, amounts: list[str] = COMPARED) -> Column:
    """Whether any compared amount differs between the runs."""
    return F.greatest(*((F.col(f"{name}_{first}") != F.col(f"{name}_{second}")).cast("int") for name in amounts)) == 1


def rule_change_impact(src: Sources, period: Period, opts: B.RunOptions, rules: dict[str, list[int]]) -> DataFrame:
    """What other tag rules would do to a month's declaration, employee by employee.

    One row per employee whom the current or the proposed rules report; ``cambio`` is ``alta``
    or ``baja`` if only the proposed or the current ones do, ``cambia`` if an amount differs,
    else ``igual``. One pass over the lines sums both rule sets: measures whose tags change are
    summed twice.
    """
    changed = {field: tags for field, tags in rules.items() if set(tags) != set(TAG_RULES[field])}
    lines = period_lines(src.dh21, src.dh22, period, DECLARATION_LINE_COLUMNS)
    sums = tag_measures(lines, src.dh16, TAG_RULES | {f"{field}_nuevo": tags for field, tags in changed.items()})
    fields = [name for name in sums.columns if name != "nro_legaj" and not name.endswith("_nuevo")]
    run_of = lambda run: F.struct(F.lit(run).alias("corrida"), *(F.col(f"{f}_nuevo" if run == "nuevo" and f in changed else f).alias(f) for f in fields))
    measures = sums.select("nro_legaj", F.inline(F.array(run_of("actual"), run_of("nuevo"))))
    exempt = exempt_employees(src.dh03, period, opts.categorias_diferenciales)
    declared = declare_all(src, measures, [{"corrida": "actual"}, {"corrida": "nuevo"}], opts, latest_other_job(src.dhe9, period), exempt)
    both = compared(declared, "actual", "nuevo", ["nro_legaj"])
    change = (F.when(~F.col("en_actual"), "alta").when(~F.col("en_nuevo"), "baja").when(differs("actual", "nuevo"), "cambia").otherwise("igual"))
    return both.withColumn("cambio", change).drop("en_actual", "en_nuevo")


def rectified_history(src: Sources, opts: B.RunOptions) -> DataFrame:
    """Every declared period beside what it would be by the month in which pay was earned.

    ``_declarado`` columns come from the lines paid in the period, ``_devengado`` ones from the
    lines earned in it, whenever paid; ``rectificar`` says whether they differ. Each line goes
    into the sums of both months. Pay earned before the first period on record counts only
    where it was paid.
    """
    periods = declared_periods(src.dh22)
    if not periods:
        names = [f"{name}_{run} decimal(28,3)" for name in COMPARED for run in ("declarado", "devengado")]
        return src.spark.createDataFrame([], f"periodo string, nro_legaj long, {', '.join(names)}, rectificar boolean")
    lines = dated_lines(src.dh21, src.dh22, DECLARATION_LINE_COLUMNS)
    both = F.array(*(F.struct(F.lit(run).alias("corrida"), F.col(month).alias("periodo")) for run, month in (("declarado", "pagado"), ("devengado", "devengado"))))
    dealt = lines.select(*DECLARATION_LINE_COLUMNS, F.inline(both)).where(F.col("periodo").isin([p.code for p in periods]))
    runs = [{"corrida": run, "periodo": p.code} for run in ("declarado", "devengado") for p in periods]
    declared = declare_all(src, tag_measures(dealt, src.dh16), runs, opts, other_job_by_period(src.dhe9, periods),
                           exempt_by_period(src.dh03, periods, opts.categorias_diferenciales))
    return (compared(declared, "declarado", "devengado", ["periodo", "nro_legaj"])
            .withColumn("rectificar", differs("declarado", "devengado")).drop("en_declarado", "en_devengado"))


def period_changes(history: DataFrame, periods: Sequence[Period], threshold: float = 30) -> DataFrame:
    """Each period of a stored history against the month before it.

    ``cambio`` is ``alta`` or ``baja`` for who joined or left, ``alerta`` where gross pay moved
    by more than ``threshold`` percent, else ``normal``. A period whose month before is not
    declared gives no rows. Every row meets its neighbours in one aggregate.
    """
    codes = {p.code for p in periods}
    after = {p.code: p.next().code for p in periods if p.next().code in codes}
    if not after:
        after = {"": ""}
    following = F.create_map(*(F.lit(code) for pair in after.items() for code in pair))
    own = F.struct(F.lit("actual").alias("corrida"), F.col("periodo").alias("mes"))
    before = F.struct(F.lit("anterior").alias("corrida"), F.try_element_at(following, F.col("periodo")).alias("mes"))
    dealt = history.select("nro_legaj", "bruto", "base1", F.inline(F.array(own, before))).withColumnRenamed("mes", "periodo")
    dealt = dealt.where(F.col("periodo").isin(list(after.values()))).repartition(partitions_for(history), "periodo", "nro_legaj")
    both = compared(dealt, "anterior", "actual", ["periodo", "nro_legaj"], ["bruto", "base1"])
    moved = F.abs(F.col("bruto_actual") - F.col("bruto_anterior")) * 100 > F.abs("bruto_anterior") * F.lit(threshold).cast("decimal(9,3)")
    change = F.when(~F.col("en_anterior"), "alta").when(~F.col("en_actual"), "baja").when(moved, "alerta").otherwise("normal")
    return both.select("periodo", "nro_legaj", "bruto_anterior", F.col("bruto_actual").alias("bruto"), "base1_anterior",
                       F.col("base1_actual").alias("base1"), change.alias("cambio"))


def history_refresh(src: Sources, table: PeriodTable, opts: B.RunOptions, arriving: list[int]) -> DataFrame:
    """Brings a stored history up to date after pay runs arrived; returns what that changed.

    Only the periods of the arriving runs are declared again, and only they are replaced. One
    row per changed declaration: ``cambio`` is ``alta``, ``baja`` or ``cambia``, with the amounts
    now stored. Refreshing again with the same runs gives no rows.
    """
    hit = period_code(F.col("per_liano"), F.col("per_limes"))
    codes = {r[0] for r in counting_runs(src.dh22).where(F.col("nro_liqui").isin(arriving)).select(hit).distinct().collect()}
    periods = [p for p in declared_periods(src.dh22) if p.code in codes]
    before = table.read([p.code for p in periods])
    after = store_history(src, table, opts, periods).where(F.col("periodo").isin([p.code for p in periods]))
    names = list(HISTORY_COLUMNS)
    rows = before.withColumn("corrida", F.lit("antes")).unionByName(after.withColumn("corrida", F.lit("despues")))
    side = lambda run: F.max(F.when(F.col("corrida") == run, F.struct(*names))).alias(run)
    dealt = rows.repartition(partitions_for(rows), "periodo", "nro_legaj")
    both = dealt.groupBy("periodo", "nro_legaj").agg(side("antes"), side("despues")).where(~F.col("antes").eqNullSafe(F.col("despues")))
    change = F.when(F.col("antes").isNull(), "alta").when(F.col("despues").isNull(), "baja").otherwise("cambia")
    return both.select("periodo", "nro_legaj", *(F.coalesce(f"despues.{name}", F.lit(0)).cast("decimal(28,3)").alias(name) for name in COMPARED), change.alias("cambio"))
