"""Runnable jobs over all periods on record; see :mod:`paydecl.plans.jobs` for their arguments.

Jobs that store a table take its folder; without one they use a new folder inside the session's
checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.functions.periods import DEFAULT_PERIOD, Period
from paydecl.operators import accrual, quarantine, status
from paydecl.operators.measures import TAG_RULES, changed_rules
from paydecl.plans import history as H
from paydecl.plans.jobs import shared_dir
from paydecl.sources.settings import run_options
from paydecl.sources.tables import Sources
from paydecl.sources.versions import PeriodTable
from paydecl.streaming import live_totals


def accrued_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's pay by the month in which it was earned, with what was paid late."""
    src = Sources(spark, base_dir)
    return accrual.accrued_pay(src.dh21, src.dh22)


def declaration_history(spark: SparkSession, base_dir: str, table_dir: str | None = None, periods: Sequence[Period] | None = None) -> DataFrame:
    """Declares every period on record, or those given, stores them by period and returns the stored table."""
    src = Sources(spark, base_dir)
    return H.store_history(src, PeriodTable(spark, table_dir or shared_dir(spark, "historia")), run_options(src.rrhhini), periods)


def rule_change_impact(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD, rules: dict[str, list[int]] | None = None) -> DataFrame:
    """What proposed tag rules would change in a month; by default basic pay (tags 1 and 4) joins ``adicionales``."""
    src = Sources(spark, base_dir)
    rules = changed_rules({"adicionales": [1, 4, *TAG_RULES["ImporteAdicionales"]]} if rules is None else rules)
    return H.rule_change_impact(src, period, run_options(src.rrhhini), rules)


def rectified_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every declared period beside its restatement by the month earned, stored by period."""
    src = Sources(spark, base_dir)
    table = PeriodTable(spark, table_dir or shared_dir(spark, "rectificaciones"))
    table.write(H.rectified_history(src.for_wide_rows(), run_options(src.rrhhini)), sorted({p.code for p in H.declared_periods(src.dh22)} | set(table.manifest()["periods"])))
    return table.read()


def period_changes(spark: SparkSession, base_dir: str, threshold: float = 30, out_dir: str | None = None) -> DataFrame:
    """Who joined, left or changed pay sharply from month to month.

    Writes the changes to ``<out_dir>/cambios`` and their counts per period and kind to
    ``<out_dir>/conteo``; returns the changes.
    """
    src, out_dir = Sources(spark, base_dir), out_dir or shared_dir(spark, "cambios")
    history = declaration_history(spark, base_dir, f"{out_dir}/historia")
    H.period_changes(history, H.declared_periods(src.dh22), threshold).write.parquet(f"{out_dir}/cambios")
    changes = spark.read.parquet(f"{out_dir}/cambios")
    changes.groupBy("periodo", "cambio").count().write.parquet(f"{out_dir}/conteo")
    return changes


def history_refresh(spark: SparkSession, base_dir: str, table_dir: str, arriving: list[int]) -> DataFrame:
    """Updates the stored history in ``table_dir`` after the runs ``arriving`` came in; returns the changed declarations."""
    src = Sources(spark, base_dir)
    return H.history_refresh(src, PeriodTable(spark, table_dir), run_options(src.rrhhini), arriving)


def status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-exact employment status of every employee, over all dates."""
    src = Sources(spark, base_dir)
    return status.status_history(src.dh03, src.dh05, src.dl02)


def pay_line_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sets aside the pay lines with faults and returns them.

    ``<out_dir>/lineas`` has all lines, the sound and the faulty ones in folders of their own,
    and ``<out_dir>/conteo`` the number of lines per fault and period.
    """
    src, out_dir = Sources(spark, base_dir), out_dir or shared_dir(spark, "observadas")
    judged = quarantine.line_faults(src.dh21, src.dh22, src.dh01, src.dh12, src.dh03).withColumn("observada", F.size("motivos") > 0)
    judged.write.partitionBy("observada").parquet(f"{out_dir}/lineas")
    faulty = spark.read.schema(judged.schema).parquet(f"{out_dir}/lineas").where("observada")
    faulty.select("periodo", F.explode("motivos").alias("motivo")).groupBy("periodo", "motivo").count().write.parquet(f"{out_dir}/conteo")
    return faulty.select("id_liquidacion", "nro_legaj", "motivos")


def live_pay_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Takes in the pay lines that arrived since the last call with this ``out_dir``; returns the totals per period and employee."""
    lines = f"{base_dir}/dh21.parque[t]"  # a pattern, since a stream can't follow the path of a single file
    return live_totals.live_pay_totals(spark, lines, Sources(spark, base_dir).dh22, out_dir or shared_dir(spark, "totales"))
