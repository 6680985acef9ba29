"""Day-exact employment status of employees from their positions and leaves, over all dates.

Nothing is expanded into days, and no leave meets the positions of its employee one by one.
Each interval adds to a count on its first day and takes from it after its last. Running sums
of these changes say, between any two days of change, how many positions are open, how many of
them are blocked, and whether a maternity leave covers one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORKING, MATERNITY, ON_LEAVE = 1, 5, 13
COUNTS = ["open", "blocked", "maternity", "all_blocked", "all_maternity"]


def changes(intervals: DataFrame, key: str, count: str | Column) -> DataFrame:
    """Rows (key, day, count, n): +1 on the first day of each interval, -1 on the day after its last."""
    name = F.lit(count) if isinstance(count, str) else count
    ends = F.array(F.struct(F.col("desde").alias("dia"), F.lit(1).alias("n")), F.struct(F.date_add("hasta", 1).alias("dia"), F.lit(-1).alias("n")))
    valid = intervals.where("desde is not null and (hasta is null or hasta >= desde)")
    return valid.select(key, name.alias("cuenta"), F.inline(ends)).where("dia is not null")


def leaves_with_effect(dh05: DataFrame, dl02: DataFrame) -> DataFrame:
    """Leaves that block a position (maternity, unpaid, or paid at 0 percent), and whether they are for maternity."""
    maternity = F.coalesce("es_maternidad", F.lit(False))
    blocks = maternity | F.coalesce(~F.col("es_remunerada"), F.lit(False)) | F.coalesce(F.col("porcremuneracion") == 0, F.lit(False))
    variants = dl02.where(blocks).select("nrovarlicencia", maternity.alias("maternidad"))
    return dh05.join(variants, "nrovarlicencia").select("nro_legaj", "nro_cargo", F.col("fec_desde").alias("desde"), F.col("fec_hasta").alias("hasta"), "maternidad")


def blocked_stretches(leaves: DataFrame) -> DataFrame:
    """The changes in blocked positions from (nro_cargo, nro_legaj, desde, hasta), where a
    position counts once however many leaves overlap."""
    daily = changes(leaves.withColumn("posicion", F.struct("nro_cargo", "nro_legaj")), "posicion", "blocked").groupBy("posicion", "dia").agg(F.sum("n").alias("n"))
    running = F.sum("n").over(Window.partitionBy("posicion").orderBy("dia"))
    active = daily.withColumn("despues", running).withColumn("antes", F.col("despues") - F.col("n"))
    turned = (F.col("despues") > 0).cast("int") - (F.col("antes") > 0).cast("int")
    return active.select("posicion.nro_legaj", F.lit("blocked").alias("cuenta"), "dia", turned.alias("n")).where("n != 0")


def status_history(dh03: DataFrame, dh05: DataFrame, dl02: DataFrame) -> DataFrame:
    """One row per employee and longest run of days with one status: 1 while an open position
    isn't blocked, else 5 if a maternity leave covers an open one, else 13.

    ``hasta`` is null for a status that never ends. Days without an open position have none.
    """
    positions = dh03.where("nro_legaj is not null").select("nro_cargo", "nro_legaj", F.col("fec_alta").alias("desde"), F.col("fec_baja").alias("hasta"))
    leaves = leaves_with_effect(dh05, dl02)
    held = positions.select("nro_cargo", "nro_legaj", F.col("desde").alias("alta"), F.col("hasta").alias("baja")).where("alta is not null")
    on_position = (leaves.where("nro_cargo is not null").drop("nro_legaj").join(held, "nro_cargo")
                   .withColumns({"desde": F.greatest("desde", "alta"), "hasta": F.least("hasta", "baja")}))
    on_employee = leaves.where("nro_cargo is null and nro_legaj is not null")
    events = (changes(positions, "nro_legaj", "open")
              .unionByName(blocked_stretches(on_position))
              .unionByName(changes(on_position.where("maternidad"), "nro_legaj", "maternity"))
              .unionByName(changes(on_employee, "nro_legaj", "all_blocked"))
              .unionByName(changes(on_employee.where("maternidad"), "nro_legaj", "all_maternity")))
    daily = events.groupBy("nro_legaj", "dia").agg(*(F.sum(F.when(F.col("cuenta") == name, F.col("n")).otherwise(0)).alias(name) for name in COUNTS))
    by_day = Window.partitionBy("nro_legaj").orderBy("dia")
    sums = daily.select("nro_legaj", "dia", *(F.sum(name).over(by_day).alias(name) for name in COUNTS))
    status = (F.when(F.col("open") == 0, None).when((F.col("all_blocked") == 0) & (F.col("open") > F.col("blocked")), WORKING)
              .when((F.col("all_maternity") > 0) | (F.col("maternity") > 0), MATERNITY).otherwise(ON_LEAVE))
    marked = sums.select("nro_legaj", "dia", status.alias("situacion"))
    turns = marked.withColumn("anterior", F.lag("situacion").over(by_day)).where(~F.col("situacion").eqNullSafe(F.col("anterior")))
    ended = turns.withColumn("hasta", F.date_sub(F.lead("dia").over(by_day), 1))
    return ended.where("situacion is not null").select("nro_legaj", F.col("dia").alias("desde"), "hasta", F.col("situacion").cast("int").alias("situacion"))
