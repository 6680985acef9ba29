"""Leaves and positions inside a month.

Interval overlap with the month is a filter against the month's bounds, not a
range join; every join is an equi-join on the position, the employee or the
leave variant (a small catalogue). The correlated "no earlier blocking leave"
condition is an anti-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.functions.periods import Period, clamp_end_day, clamp_start_day, overlaps_month
from paydecl.operators.caps import active_position

DEFAULT_HOLIDAY_VARIANTS = [2, 3, 9]
DEFAULT_PROTECTION_VARIANTS = [5, 6, 12, 23]


def _blocking(variant_alias: str = "") -> Column:
    p = f"{variant_alias}." if variant_alias else ""
    return (F.coalesce(F.col(f"{p}es_maternidad") == F.lit(True), F.lit(False))
            | F.coalesce(F.col(f"{p}es_remunerada") == F.lit(False), F.lit(False))
            | F.coalesce(F.col(f"{p}porcremuneracion") == 0, F.lit(False)))


def leaves_in_month(dh05: DataFrame, period: Period) -> DataFrame:
    return dh05.where(overlaps_month(F.col("fec_desde"), F.col("fec_hasta"), period))


def paid_leaves(dh05: DataFrame, dl02: DataFrame, dh03: DataFrame, period: Period,
                holiday: list[int] | None = None, protection: list[int] | None = None) -> DataFrame:
    """Paid holiday and protection leaves overlapping the month, per employee.

    Employee-level leaves give ``es_legajo`` true; position-level leaves count when
    the position is active and take its holder. ``condicion`` is 5 for maternity,
    12 for a holiday variant, else 51. Identical rows appear once.
    """
    holiday = DEFAULT_HOLIDAY_VARIANTS if holiday is None else list(holiday)
    protection = DEFAULT_PROTECTION_VARIANTS if protection is None else list(protection)
    variants = holiday + protection
    if not variants:
        return dh05.sparkSession.createDataFrame(
            [], "nro_legaj bigint, inicio int, final int, es_legajo boolean, condicion int")
    first, last = period.first_day, period.last_day
    ok = (leaves_in_month(dh05, period).where(F.col("nrovarlicencia").isin(variants))
          .join(dl02.where(F.col("es_remunerada") == F.lit(True))
                .select("nrovarlicencia", "es_maternidad"), "nrovarlicencia"))
    cond = (F.when(F.col("es_maternidad") == F.lit(True), F.lit(5))
            .when(F.col("nrovarlicencia").isin(holiday), F.lit(12)).otherwise(F.lit(51)))

    def shape(df: DataFrame, on_employee: bool) -> DataFrame:
        return df.select("nro_legaj",
                         clamp_start_day(F.col("fec_desde"), first).alias("inicio"),
                         clamp_end_day(F.col("fec_hasta"), last).alias("final"),
                         F.lit(on_employee).alias("es_legajo"), cond.alias("condicion"))

    by_employee = shape(ok.where(F.col("nro_legaj").isNotNull()), True)
    holders = dh03.where(active_position(period)).select("nro_cargo", F.col("nro_legaj").alias("_holder"))
    by_position = shape(ok.where(F.col("nro_cargo").isNotNull()).drop("nro_legaj")
                        .join(holders, "nro_cargo").withColumnRenamed("_holder", "nro_legaj"), False)
    return by_employee.unionByName(by_position).distinct()


PAID_LEAVES_SQL = """
with ok as (
    select l.*, v.es_maternidad from dh05 l join dl02 v on v.nrovarlicencia = l.nrovarlicencia
    where l.fec_desde <= date '{last}' and (l.fec_hasta is null or l.fec_hasta >= date '{first}')
      and v.es_remunerada and l.nrovarlicencia in (2, 3, 9, 5, 6, 12, 23)
), shaped as (
    select nro_legaj, fec_desde, fec_hasta, true as es_legajo, es_maternidad, nrovarlicencia from ok where nro_legaj is not null
    union all
    select c.nro_legaj, ok.fec_desde, ok.fec_hasta, false, ok.es_maternidad, ok.nrovarlicencia
    from ok join dh03 c on c.nro_cargo = ok.nro_cargo
    where c.fec_alta <= date '{last}' and (c.fec_baja is null or c.fec_baja >= date '{first}')
)
select distinct nro_legaj,
       cast(day(greatest(fec_desde, date '{first}')) as int) as inicio,
       cast(day(least(coalesce(fec_hasta, date '{last}'), date '{last}')) as int) as final,
       es_legajo,
       case when es_maternidad then 5 when nrovarlicencia in (2, 3, 9) then 12 else 51 end as condicion
from shaped
"""


def all_leaves(paid: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Caller-supplied unpaid leaves appended to the paid ones, duplicates kept."""
    return paid.unionByName(unpaid, allowMissingColumns=True)


def blocked_positions(dh05: DataFrame, dl02: DataFrame, period: Period) -> DataFrame:
    """Positions with a leave in the month that is maternity, unpaid or paid at 0%."""
    return (leaves_in_month(dh05, period).where(F.col("nro_cargo").isNotNull())
            .join(dl02.where(_blocking()).select("nrovarlicencia"), "nrovarlicencia", "left_semi")
            .select("nro_cargo").distinct())


BLOCKED_POSITIONS_SQL = """
select distinct l.nro_cargo from dh05 l join dl02 v on v.nrovarlicencia = l.nrovarlicencia
where l.nro_cargo is not null
  and l.fec_desde <= date '{last}' and (l.fec_hasta is null or l.fec_hasta >= date '{first}')
  and (v.es_maternidad or v.es_remunerada = false or v.porcremuneracion = 0)
"""


def _open_in_month(period: Period) -> Column:
    return F.col("fec_baja").isNull() | (F.col("fec_baja") >= F.lit(period.first_day))


def _position_days(period: Period) -> list[Column]:
    first, last = period.first_day, period.last_day
    start = F.when(F.col("fec_alta").isNull() | (F.col("fec_alta") <= F.lit(first)), F.lit(1)) \
        .otherwise(F.dayofmonth("fec_alta"))
    return [start.alias("inicio"), clamp_end_day(F.col("fec_baja"), last).alias("final")]


def positions_without_leave(dh03: DataFrame, dh05: DataFrame, dl02: DataFrame, period: Period) -> DataFrame:
    """Positions open in the month without a blocking leave, with the days they cover."""
    return (dh03.where(_open_in_month(period))
            .join(blocked_positions(dh05, dl02, period), "nro_cargo", "left_anti")
            .select("nro_legaj", "nro_cargo", *_position_days(period)))


POSITIONS_WITHOUT_LEAVE_SQL = """
select nro_legaj, nro_cargo,
       case when fec_alta is null or fec_alta <= date '{first}' then 1 else cast(day(fec_alta) as int) end as inicio,
       cast(day(least(coalesce(fec_baja, date '{last}'), date '{last}')) as int) as final
from dh03
where (fec_baja is null or fec_baja >= date '{first}')
  and nro_cargo not in (""" + BLOCKED_POSITIONS_SQL + """)
"""


def position_limits(dh03: DataFrame, period: Period) -> DataFrame:
    """First and last day of the month covered by each employee's positions."""
    first, last = period.first_day, period.last_day
    g = dh03.where(_open_in_month(period)).groupBy("nro_legaj").agg(
        F.min("fec_alta").alias("_alta"),
        F.max(clamp_end_day(F.col("fec_baja"), last)).alias("maximo"))
    return g.select("nro_legaj",
                    F.when(F.col("_alta") > F.lit(first), F.dayofmonth("_alta")).otherwise(F.lit(1)).alias("minimo"),
                    F.col("maximo").cast("int").alias("maximo"))


POSITION_LIMITS_SQL = """
select nro_legaj,
       case when min(fec_alta) > date '{first}' then cast(day(min(fec_alta)) as int) else 1 end as minimo,
       cast(max(day(least(coalesce(fec_baja, date '{last}'), date '{last}'))) as int) as maximo
from dh03 where fec_baja is null or fec_baja >= date '{first}'
group by nro_legaj
"""


def positions_with_leave(dh03: DataFrame, dh05: DataFrame, dl02: DataFrame, period: Period) -> DataFrame:
    """Open positions paired with leaves that overlap the month (open-ended leaves excluded),
    less positions with a blocking leave that started before the day before the month.

    Position and leave day ranges are clamped to the month; ``condicion`` is 5 for
    maternity, 1 if paid, else 13.
    """
    first, last = period.first_day, period.last_day
    positions = dh03.where(_open_in_month(period)).select("nro_cargo", "nro_legaj", "fec_alta", "fec_baja")
    leaves = (dh05.where(F.col("nro_cargo").isNotNull() & (F.col("fec_desde") <= F.lit(last))
                         & (F.col("fec_hasta") >= F.lit(first)))
              .select("nro_cargo", "nrovarlicencia", "fec_desde", "fec_hasta")
              .join(dl02.select("nrovarlicencia", "es_maternidad", "es_remunerada"), "nrovarlicencia", "left"))
    earlier_block = (leaves_in_month(dh05, period)
                     .where(F.col("nro_cargo").isNotNull()
                            & (F.col("fec_desde") < F.lit(first - dt.timedelta(days=1))))
                     .join(dl02.where(_blocking()).select("nrovarlicencia"), "nrovarlicencia", "left_semi")
                     .select("nro_cargo").distinct())
    cond = (F.when(F.col("es_maternidad") == F.lit(True), F.lit(5))
            .when(F.col("es_remunerada") == F.lit(True), F.lit(1)).otherwise(F.lit(13)))
    start = F.when(F.col("fec_alta") <= F.lit(first), F.lit(1)).otherwise(F.dayofmonth("fec_alta"))
    return (positions.join(leaves, "nro_cargo")
            .join(earlier_block, "nro_cargo", "left_anti")
            .select("nro_legaj", "nro_cargo", start.alias("inicio"),
                    clamp_end_day(F.col("fec_baja"), last).alias("final"),
                    clamp_start_day(F.col("fec_desde"), first).alias("inicio_lic"),
                    clamp_end_day(F.col("fec_hasta"), last).alias("final_lic"),
                    cond.alias("condicion")))


def position_timeline(dh03: DataFrame, dh05: DataFrame, dl02: DataFrame, period: Period) -> DataFrame:
    """Position limits, positions without leave and positions with leave, stacked and sorted."""
    limits = position_limits(dh03, period).select(
        F.lit("limites").alias("tipo_dato"), "nro_legaj", F.lit(None).cast("bigint").alias("nro_cargo"),
        F.col("minimo").alias("inicio"), F.col("maximo").alias("final"))
    free = positions_without_leave(dh03, dh05, dl02, period).select(
        F.lit("cargo_sin_licencia").alias("tipo_dato"), "nro_legaj", "nro_cargo", "inicio", "final",
        F.lit(True).alias("sin_licencia"))
    held = positions_with_leave(dh03, dh05, dl02, period).select(
        F.lit("cargo_con_licencia").alias("tipo_dato"), "nro_legaj", "nro_cargo", "inicio", "final",
        "inicio_lic", "final_lic", "condicion")
    stacked = limits.unionByName(free, allowMissingColumns=True).unionByName(held, allowMissingColumns=True)
    return stacked.select("tipo_dato", "nro_legaj", "nro_cargo", "inicio", "final", "inicio_lic", "final_lic",
                          "condicion", "sin_licencia").orderBy("nro_legaj", "tipo_dato", "nro_cargo",
                                                               "inicio_lic", "final_lic")


def leave_flag(dh05: DataFrame, dh03: DataFrame, period: Period) -> DataFrame:
    """``licencia = 1`` for each employee with a leave overlapping the month, on the employee or on
    one of their positions; employees without one get no row."""
    leaves = leaves_in_month(dh05, period)
    direct = leaves.where(F.col("nro_legaj").isNotNull()).select("nro_legaj")
    via_position = (leaves.where(F.col("nro_cargo").isNotNull()).select("nro_cargo")
                    .join(dh03.select("nro_cargo", "nro_legaj"), "nro_cargo").select("nro_legaj"))
    return direct.unionByName(via_position).distinct().withColumn("licencia", F.lit(1))
