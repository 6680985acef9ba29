"""Pay by the month in which it was earned, beside the month in which it was paid.

A pay line belongs to the period of its run. A retroactive line also names the earlier month
that it pays for; marks that name no real earlier month count for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.functions.periods import period_code
from paydecl.operators.measures import SUM_TYPE


def month_number(year: Column, month: Column) -> Column:
    """Months since year 0, so that a difference is a number of months."""
    return year * 12 + month - 1


def pays_late(year: Column, month: Column, retro_year: Column, retro_month: Column) -> Column:
    """Whether a line paid in a month names a real month before it; never null."""
    earlier = month_number(retro_year, retro_month) < month_number(year, month)
    return F.coalesce(retro_month.between(1, 12) & (retro_year > 0) & earlier, F.lit(False))


def counting_runs(dh22: DataFrame) -> DataFrame:
    """Run number, year and month of the runs that count for a declaration."""
    return dh22.where("sino_genimp").select("nro_liqui", "per_liano", "per_limes").distinct()


def dated_lines(dh21: DataFrame, dh22: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct counting lines of all periods, with the months in which they were paid and earned.

    Adds ``pagado`` and ``devengado`` (``YYYYMM``), and ``atraso``, the months between them. The
    runs are a small table, which Spark broadcasts by its size; the lines are read once.
    """
    marks = ["ano_retro", "mes_retro"]
    read = list(dict.fromkeys(["id_liquidacion", "nro_liqui", *columns, *marks]))
    lines = dh21.where("codn_conce > 0").select(*read).join(counting_runs(dh22), "nro_liqui").distinct()
    paid, earned = (F.col("per_liano"), F.col("per_limes")), (F.col("ano_retro"), F.col("mes_retro"))
    late = pays_late(*paid, *earned)
    return lines.select(
        *columns, period_code(*paid).alias("pagado"), F.when(late, period_code(*earned)).otherwise(period_code(*paid)).alias("devengado"),
        F.when(late, month_number(*paid) - month_number(*earned)).otherwise(0).cast("int").alias("atraso"))


def accrued_pay(dh21: DataFrame, dh22: DataFrame) -> DataFrame:
    """Per employee and month earned: what was paid in that month, what was paid later, both
    together, and the longest delay in months."""
    lines = dated_lines(dh21, dh22, ["nro_legaj", "impp_conce"])

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("impp_conce"))), F.lit(0)).cast(SUM_TYPE)

    return lines.groupBy("nro_legaj", F.col("devengado").alias("periodo")).agg(
        total(F.col("atraso") == 0).alias("en_fecha"), total(F.col("atraso") > 0).alias("posterior"),
        total(F.lit(True)).alias("devengado"), F.max("atraso").alias("atraso_max"))


ACCRUED_PAY_SQL = """
with lines as (
    select l.nro_legaj, coalesce(l.impp_conce, 0) as importe, r.per_liano * 12 + r.per_limes as pagado,
           case when l.mes_retro between 1 and 12 and l.ano_retro > 0 then l.ano_retro * 12 + l.mes_retro end as marca
    from (select distinct * from dh21 where codn_conce > 0) l
    join (select distinct nro_liqui, per_liano, per_limes from dh22 where sino_genimp) r on r.nro_liqui = l.nro_liqui
), earned as (select *, case when marca < pagado then marca else pagado end as mes from lines)
select nro_legaj, printf('%04d%02d', (mes - 1) // 12, (mes - 1) % 12 + 1) as periodo,
       cast(coalesce(sum(importe) filter (where mes = pagado), 0) as decimal(28,2)) as en_fecha,
       cast(coalesce(sum(importe) filter (where mes < pagado), 0) as decimal(28,2)) as posterior,
       cast(sum(importe) as decimal(28,2)) as devengado,
       cast(max(pagado - mes) as int) as atraso_max
from earned group by nro_legaj, mes
"""
