"""Pay lines that a declaration can't trust, with their faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydecl.functions.periods import period_code
from paydecl.operators.accrual import pays_late


def line_faults(dh21: DataFrame, dh22: DataFrame, dh01: DataFrame, dh12: DataFrame, dh03: DataFrame) -> DataFrame:
    """All distinct lines with ``motivos``, their faults in alphabetical order, and ``periodo``.

    ``cargo``: the position isn't one that the employee holds; ``concepto``, ``legajo`` and
    ``liquidacion``: the concept, employee or run is unknown; ``importe``: no amount;
    ``retro``: the marks are neither empty nor a real month before the run's. A line of an
    unknown run has no period.
    """
    known = lambda table, *keys: table.select(*keys).dropna().distinct().withColumn(f"_{keys[0]}", F.lit(True))
    runs = dh22.select("nro_liqui", "per_liano", "per_limes").dropDuplicates(["nro_liqui"]).withColumn("_nro_liqui", F.lit(True))
    lines = (dh21.distinct().join(runs, "nro_liqui", "left").join(known(dh12, "codn_conce"), "codn_conce", "left")
             .join(known(dh01, "nro_legaj"), "nro_legaj", "left").join(known(dh03, "nro_cargo", "nro_legaj"), ["nro_cargo", "nro_legaj"], "left"))
    year, month = F.col("ano_retro"), F.col("mes_retro")
    real = F.coalesce(month.between(1, 12) & (year > 0), F.lit(False))
    earlier = F.when(F.col("_nro_liqui"), pays_late(F.col("per_liano"), F.col("per_limes"), year, month)).otherwise(real)
    unmarked = (year.isNull() & month.isNull()) | F.coalesce((year == 0) & (month == 0), F.lit(False))
    faults = {
        "cargo": F.col("nro_cargo").isNotNull() & F.col("_nro_cargo").isNull(), "concepto": F.col("_codn_conce").isNull(),
        "importe": F.col("impp_conce").isNull(), "legajo": F.col("_nro_legaj").isNull(),
        "liquidacion": F.col("_nro_liqui").isNull(), "retro": ~unmarked & ~earlier,
    }
    listed = F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in faults.items())))
    return lines.select(*dh21.columns, period_code(F.col("per_liano"), F.col("per_limes")).alias("periodo"), listed.alias("motivos"))


PAY_LINE_QUARANTINE_SQL = """
select id_liquidacion, nro_legaj, motivos from (
    select l.id_liquidacion, l.nro_legaj, list_filter([
        case when l.nro_cargo is not null and not exists (select 1 from dh03 c where c.nro_cargo = l.nro_cargo and c.nro_legaj = l.nro_legaj) then 'cargo' end,
        case when l.codn_conce not in (select codn_conce from dh12) then 'concepto' end,
        case when l.impp_conce is null then 'importe' end,
        case when l.nro_legaj not in (select nro_legaj from dh01) then 'legajo' end,
        case when r.nro_liqui is null then 'liquidacion' end,
        case when not (l.ano_retro is null and l.mes_retro is null) and not coalesce(l.ano_retro = 0 and l.mes_retro = 0, false)
              and not coalesce(l.mes_retro between 1 and 12 and l.ano_retro > 0
                               and (r.nro_liqui is null or l.ano_retro * 12 + l.mes_retro < r.per_liano * 12 + r.per_limes), false) then 'retro' end
    ], lambda x: x is not null) as motivos
    from (select distinct * from dh21) l left join dh22 r on r.nro_liqui = l.nro_liqui
) where len(motivos) > 0
"""
