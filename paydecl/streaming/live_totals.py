"""Each employee's counted pay per period, kept up to date while pay lines arrive.

Structured Streaming reads the files of the pay-line table as they appear. Its state remembers
the id of every counted line, so a line that is delivered again counts once, however late. New
lines go to a folder by period, each exactly once also if the job stops and resumes; totals
are sums over that folder, so a period's totals read only that period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydecl.functions.periods import period_code
from paydecl.operators.accrual import counting_runs, pays_late
from paydecl.sources.tables import SCHEMAS


def counted_lines(lines: DataFrame, dh22: DataFrame) -> DataFrame:
    """Rows (periodo, nro_legaj, importe, tardia) of the lines that count, once for each line id."""
    counted = lines.where("codn_conce > 0").join(counting_runs(dh22), "nro_liqui").dropDuplicates(["id_liquidacion"])
    paid = F.col("per_liano"), F.col("per_limes")
    return counted.select(period_code(*paid).alias("periodo"), "nro_legaj", F.coalesce("impp_conce", F.lit(0)).cast("decimal(18,2)").alias("importe"),
                          pays_late(*paid, F.col("ano_retro"), F.col("mes_retro")).alias("tardia"))


def totals(counted: DataFrame) -> DataFrame:
    return counted.groupBy("periodo", "nro_legaj").agg(
        F.sum("importe").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("lineas"), F.count_if("tardia").alias("tardias"))


def live_pay_totals(spark: SparkSession, lines_path: str, dh22: DataFrame, out_dir: str, files_at_once: int = 100) -> DataFrame:
    """Takes in all files that are new since the last call and returns the totals so far.

    ``<out_dir>/lineas`` holds the counted lines and ``<out_dir>/avance`` what has been read, so
    the next call, also one after a stop, goes on from there.
    """
    lines = spark.readStream.schema(SCHEMAS["dh21"]).option("maxFilesPerTrigger", files_at_once).parquet(lines_path)
    counted = counted_lines(lines, dh22)
    query = (counted.writeStream.partitionBy("periodo").option("checkpointLocation", f"{out_dir}/avance")
             .trigger(availableNow=True).format("parquet").start(f"{out_dir}/lineas"))
    query.awaitTermination()
    return totals(spark.read.schema(counted.schema).parquet(f"{out_dir}/lineas"))


LIVE_PAY_TOTALS_SQL = """
select printf('%04d%02d', r.per_liano, r.per_limes) as periodo, l.nro_legaj,
       cast(sum(coalesce(l.impp_conce, 0)) as decimal(28,2)) as total, count(*) as lineas,
       count(*) filter (where l.mes_retro between 1 and 12 and l.ano_retro > 0
                        and l.ano_retro * 12 + l.mes_retro < r.per_liano * 12 + r.per_limes) as tardias
from (select distinct * from dh21 where codn_conce > 0) l join dh22 r on r.nro_liqui = l.nro_liqui and r.sino_genimp
group by all
"""
