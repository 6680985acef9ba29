"""Legal contribution caps, applied in their fixed order.

Later caps read what earlier ones wrote, so each is its own projection. The SAC
caps are half of each cap unless given. The exempt-category cap is a semi-join
of the employees against the active positions of configured categories; it is
never a per-employee lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.functions.money import zero, floor_zero, lit_money
from paydecl.functions.periods import Period
from paydecl.operators.bases import RunOptions, ensure_fields, step
from paydecl.operators.extract import shared_keys


def _c(name: str) -> Column:
    return F.col(name)


def cap_employer(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Caps the SAC and non-SAC parts of the employer base and records both excesses."""
    df = ensure_fields(df, {"DiferenciaSACImponibleConTope": zero(), "DiferenciaImponibleConTope": zero(),
                            "ImporteSACPatronal": _c("ImporteSAC")})
    ce, ce_sac = lit_money(opts.tope_patronal), lit_money(opts.sac_cap("patronal"))
    df = step(df, {
        "DiferenciaSACImponibleConTope": F.when(_c("ImporteSAC") > ce_sac, _c("ImporteSAC") - ce_sac)
                                          .otherwise(_c("DiferenciaSACImponibleConTope")),
        "ImporteSACPatronal": F.when(_c("ImporteSAC") > ce_sac, ce_sac).otherwise(_c("ImporteSACPatronal")),
        "DiferenciaImponibleConTope": F.when(_c("ImporteImponibleSinSAC") > ce, _c("ImporteImponibleSinSAC") - ce)
                                       .otherwise(_c("DiferenciaImponibleConTope")),
    })
    reduce_sac = F.when(_c("ImporteSAC") > ce_sac, _c("DiferenciaSACImponibleConTope")).otherwise(zero())
    reduce_rest = F.when(_c("ImporteImponibleSinSAC") > ce, _c("DiferenciaImponibleConTope")).otherwise(zero())
    return step(df, {"ImporteImponiblePatronal": _c("ImporteImponiblePatronal") - reduce_sac - reduce_rest})


def personal_limit(opts: RunOptions) -> Column:
    """Personal cap, raised by the SAC cap when the employee has SAC."""
    cp, cp_sac = lit_money(opts.tope_personal), lit_money(opts.sac_cap("personal"))
    return F.when(_c("ImporteSAC") > 0, cp + cp_sac).otherwise(cp)


def cap_personal(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Caps base 1, with a separate branch when the non-teaching SAC exceeds the limit.

    Absent inputs are refilled: the non-teaching SAC from SAC, base 1 from the employer base.
    """
    df = ensure_fields(df, {"ImporteSACNoDocente": _c("ImporteSAC"), "IMPORTE_IMPON": _c("ImporteImponiblePatronal"),
                            "ImporteImponible_6": zero(), "ImporteNoRemun": zero()})
    cp, cp_sac = lit_money(opts.tope_personal), lit_money(opts.sac_cap("personal"))
    over = _c("ImporteSACNoDocente") > personal_limit(opts)
    excess = _c("ImporteSACNoDocente") - cp_sac
    rest = _c("IMPORTE_BRUTO") - _c("ImporteImponible_6") - _c("ImporteSACNoDocente") - _c("ImporteNoRemun")
    return step(df, {
        "DiferenciaSACImponibleConTope": F.when(over, excess).otherwise(_c("DiferenciaSACImponibleConTope")),
        "IMPORTE_IMPON": F.when(over, _c("IMPORTE_IMPON") - excess)
                          .otherwise(F.least(rest, cp) + F.least(_c("ImporteSACNoDocente"), cp_sac)),
        "ImporteSACNoDocente": F.when(over, cp_sac).otherwise(_c("ImporteSACNoDocente")),
    })


def active_position(period: Period) -> Column:
    """A position is active in the month: started by its last day, not ended before its first."""
    return ((F.col("fec_alta") <= F.lit(period.last_day))
            & (F.col("fec_baja").isNull() | (F.col("fec_baja") >= F.lit(period.first_day))))


def exempt_employees(dh03: DataFrame, period: Period,
                     categories: tuple[str, ...] | list[str] = ("INV1", "INV2", "DEDX")) -> DataFrame:
    """Employees holding an active position whose category (trailing blanks removed) is configured."""
    cats = [c for c in categories if c]
    return (dh03.where(active_position(period) & F.rtrim(F.col("codc_categ")).isin(cats))
            .select("nro_legaj").distinct())


EXEMPT_EMPLOYEES_SQL = """
select distinct nro_legaj from dh03
where fec_alta <= date '{last}' and (fec_baja is null or fec_baja >= date '{first}')
  and rtrim(codc_categ) in ('INV1', 'INV2', 'DEDX')
"""


def cap_exempt_category(df: DataFrame, exempt: DataFrame | None) -> DataFrame:
    """Base 1 is 0 for exempt employees."""
    if exempt is None:
        return df
    keys = shared_keys(df, exempt)
    flagged = df.join(exempt.select(*keys).distinct().withColumn("_exento", F.lit(True)), keys, "left")
    return (flagged.withColumn("IMPORTE_IMPON", F.when(F.col("_exento"), zero()).otherwise(_c("IMPORTE_IMPON")))
            .drop("_exento"))


def cap_other_job(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Limits base 1 to the headroom another job leaves under the caps."""
    df = ensure_fields(df, {"ImporteBrutoOtraActividad": zero(), "ImporteSACOtraActividad": zero()})
    ce = lit_money(opts.tope_patronal)
    cp_sac = lit_money(opts.sac_cap("personal"))
    og, os_ = _c("ImporteBrutoOtraActividad"), _c("ImporteSACOtraActividad")
    has_other = (og != 0) | (os_ != 0)
    headroom = (F.least(_c("ImporteImponibleSinSAC"), floor_zero(ce - og))
                + F.least(_c("ImporteSACPatronal"), floor_zero(cp_sac - os_)))
    new_b1 = F.when(og + os_ >= ce + cp_sac, zero()).otherwise(headroom)
    return step(df, {"IMPORTE_IMPON": F.when(F.coalesce(has_other, F.lit(False)), new_b1)
                                .otherwise(_c("IMPORTE_IMPON"))})


def cap_other_contributions(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Caps the SAC and non-SAC parts of base 4.

    Absent inputs are refilled: the other-contribution SAC from SAC, base 4 from base 1 as it stands.
    """
    df = ensure_fields(df, {"ImporteSACOtroAporte": _c("ImporteSAC"), "ImporteImponible_4": _c("IMPORTE_IMPON")})
    co, co_sac = lit_money(opts.tope_otros), lit_money(opts.sac_cap("otros"))
    over_sac = _c("ImporteSACOtroAporte") > co_sac
    df = step(df, {
        "DifSACImponibleConOtroTope": F.when(over_sac, _c("ImporteSACOtroAporte") - co_sac).otherwise(zero()),
        "ImporteImponible_4": F.when(over_sac, _c("ImporteImponible_4") - (_c("ImporteSACOtroAporte") - co_sac))
                               .otherwise(_c("ImporteImponible_4")),
        "ImporteSACOtroAporte": F.when(over_sac, co_sac).otherwise(_c("ImporteSACOtroAporte")),
    })
    df = step(df, {"OtroImporteImponibleSinSAC": _c("ImporteImponible_4") - _c("ImporteSACOtroAporte")})
    over = _c("OtroImporteImponibleSinSAC") > co
    df = step(df, {
        "DifImponibleConOtroTope": F.when(over, _c("OtroImporteImponibleSinSAC") - co).otherwise(zero()),
        "ImporteImponible_4": F.when(over, _c("ImporteImponible_4") - (_c("OtroImporteImponibleSinSAC") - co))
                               .otherwise(_c("ImporteImponible_4")),
    })
    return df


def cap_differential_only(df: DataFrame) -> DataFrame:
    """Base 1 is 0 when base 6 is non-zero and the operation type is 1."""
    df = ensure_fields(df, {"ImporteImponible_6": zero(), "TipoDeOperacion": F.lit(1)})
    return df.withColumn("IMPORTE_IMPON", F.when((_c("ImporteImponible_6") != 0) & (_c("TipoDeOperacion") == 1), zero())
                         .otherwise(_c("IMPORTE_IMPON")))


def cap_final(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Recomputes the non-SAC part of base 1 and caps it again."""
    cp = lit_money(opts.tope_personal)
    df = step(df, {"ImporteImponibleSinSAC": _c("IMPORTE_IMPON") - _c("ImporteSACNoDocente")})
    over = _c("ImporteImponibleSinSAC") > personal_limit(opts)
    df = step(df, {"DiferenciaImponibleConTope": F.when(over, _c("ImporteImponibleSinSAC") - cp).otherwise(_c("DiferenciaImponibleConTope"))})
    return step(df, {"IMPORTE_IMPON": F.when(over, _c("IMPORTE_IMPON") - _c("DiferenciaImponibleConTope"))
                                .otherwise(_c("IMPORTE_IMPON"))})


def gross_after_caps(df: DataFrame) -> DataFrame:
    """Gross is the capped employer base plus non-remunerative pay."""
    return step(df, {"IMPORTE_BRUTO": _c("ImporteImponiblePatronal") + _c("ImporteNoRemun")})


def capped_bases(df: DataFrame, opts: RunOptions, exempt: DataFrame | None = None) -> DataFrame:
    """All caps in order: employer, personal, exempt category, other job, other contributions,
    differential only, final, then gross. Nothing changes when ``trunca_tope`` is off."""
    if not opts.trunca_tope:
        return df
    df = cap_employer(df, opts)
    df = cap_personal(df, opts)
    df = cap_exempt_category(df, exempt)
    df = cap_other_job(df, opts)
    df = cap_other_contributions(df, opts)
    df = cap_differential_only(df)
    df = cap_final(df, opts)
    return gross_after_caps(df)
