"""Contribution bases of the declaration, stage by stage.

Each function takes the wide per-employee declaration frame and returns it with
some fields derived or replaced. Later stages read what earlier ones wrote, so
every stage is one projection over the previous one; money is cast back to the
working type after each stage so decimal types do not widen.

Field names are those of the declaration record (``IMPORTE_BRUTO`` gross,
``IMPORTE_IMPON`` base 1, ``ImporteImponiblePatronal`` employer base 2, ...).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.functions.money import WORK, zero, floor_zero, lit_money, money
from paydecl.operators.extract import shared_keys

# The six itemised measures that make up remunerative pay.
ITEM_FIELDS = ["ImporteSAC", "ImporteHorasExtras", "ImporteZonaDesfavorable", "ImporteVacaciones",
               "ImportePremios", "ImporteAdicionales"]

# Money fields of the declaration that are carried in the working type.
MONEY_FIELDS = [
    "ImporteSAC", "ImporteHorasExtras", "ImporteZonaDesfavorable", "ImporteVacaciones", "ImportePremios",
    "ImporteAdicionales", "CantidadHorasExtras", "ImporteNoRemun", "ImporteRectificacionRemun",
    "ImporteMaternidad", "AporteAdicionalObraSocial", "ImporteImponibleBecario", "ImporteSICOSS27430",
    "ImporteSICOSSDec56119", "NoRemun4y8", "IncrementoSolidario", "ImporteTipo91", "ImporteNoRemun96",
    "SACInvestigador", "ImporteSACNodo", "ImporteSACAuto", "ImporteSACDoce", "IMPORTE_VOLUN", "IMPORTE_ADICI",
    "Remuner78805", "ImporteImponiblePatronal", "ImporteSACPatronal", "ImporteImponibleSinSAC",
    "IMPORTE_BRUTO", "IMPORTE_IMPON", "DiferenciaSACImponibleConTope", "DiferenciaImponibleConTope",
    "ImporteSACNoDocente", "ImporteImponible_4", "ImporteImponible_5", "ImporteImponible_6",
    "ImporteSueldoMasAdicionales", "ImporteSACOtraActividad", "ImporteSACOtroAporte",
    "ImporteBrutoOtraActividad", "importeimponible_9", "AsignacionesFliaresPagadas",
]

# Employment statuses that are declared whatever the amounts.
REPORTED_STATUSES = [5, 11, 14]

# Activity priorities that replace the stored activity code.
PRIORITY_ACTIVITIES = [34, 35, 36, 37, 87, 88]


@dataclass(frozen=True)
class RunOptions:
    """Run settings of a declaration.

    Caps are the employer (``tope_patronal``), personal (``tope_personal``) and
    other-contribution (``tope_otros``) caps; their SAC caps default to half.
    ``as_written`` reproduces three known defects of the original pipeline
    (researcher base reset to 0, other-job income ignored by the caps, and the
    stored ``convencionado`` flag coerced to 0) for comparisons with its output.
    """

    tope_patronal: Decimal = Decimal("2850000.00")
    tope_personal: Decimal = Decimal("2850000.00")
    tope_otros: Decimal = Decimal("2600000.50")
    tope_patronal_sac: Decimal | None = None
    tope_personal_sac: Decimal | None = None
    tope_otros_sac: Decimal | None = None
    trunca_tope: bool = True
    check_lic: bool = False
    asignacion_familiar: bool = False
    trabajador_convencionado: str = "S"
    porc_diferencial: Decimal = Decimal("0")
    art_con_tope: bool = True
    conceptos_no_remun_en_art: bool = False
    informar_becarios: bool = False
    seguro_vida_patronal: bool = False
    rate_per_child: Decimal = Decimal("1000")
    rate_per_spouse: Decimal = Decimal("500")
    categorias_diferenciales: tuple[str, ...] = ("INV1", "INV2", "DEDX")
    as_written: bool = False

    def sac_cap(self, which: str) -> Decimal:
        explicit = getattr(self, f"tope_{which}_sac")
        return Decimal(explicit) if explicit is not None else Decimal(getattr(self, f"tope_{which}")) / 2

    @property
    def effective_pct(self) -> Decimal:
        """Differential percentage; 0 or unset means 100."""
        pct = Decimal(self.porc_diferencial or 0)
        return Decimal("100") if pct == 0 else pct


def _c(name: str) -> Column:
    return F.col(name)


MONEY_SET = frozenset(MONEY_FIELDS) | {"DifSACImponibleConOtroTope", "OtroImporteImponibleSinSAC",
                                       "DifImponibleConOtroTope", "ContribTareaDif"}


def recast(df: DataFrame) -> DataFrame:
    """Cast every money field present to the working type (once, on entry)."""
    present = set(df.columns)
    return df.withColumns({f: money(f) for f in MONEY_FIELDS if f in present})


def step(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """One projection that sets the given fields; money fields are cast back to the working type."""
    return df.withColumns({k: money(v) if k in MONEY_SET else v for k, v in exprs.items()})


def ensure_fields(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add absent fields with their defaults; present fields are left as they are."""
    missing = {k: v for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def activity_type(priority: Column, stored_code: Column) -> Column:
    """Declared activity: the stored code for priority 0 or 38, the priority for 34-37, 87, 88, else 0."""
    p = F.coalesce(priority, F.lit(0))
    c = F.coalesce(stored_code, F.lit(0))
    return (F.when(p.isin(0, 38), c).when(p.isin(PRIORITY_ACTIVITIES), p).otherwise(F.lit(0))).cast("int")


def salary_plus_extras(employer_base: Column, items: Column, solidarity: Column) -> Column:
    """Employer base less the six itemised measures; less the solidarity increase when that is positive."""
    x = employer_base - items
    return F.when(x > 0, x - solidarity).otherwise(x)


def _items() -> Column:
    total = None
    for f in ITEM_FIELDS:
        total = _c(f) if total is None else total + _c(f)
    return total


def base_amounts(df: DataFrame, opts: RunOptions, remuneration: Column | None = None,
                 adjust_sac: bool = True) -> DataFrame:
    """Remunerative pay, gross and the starting bases from the measures.

    ``remuneration`` overrides remunerative pay (the code-class profile passes its
    own); by default it is the itemised measures plus grant pay. With
    ``adjust_sac`` SAC is then reduced by researcher SAC (the code-class profile
    has done that already).
    """
    df = ensure_fields(recast(df), {f: zero() for f in MONEY_FIELDS if f in (
        ITEM_FIELDS + ["ImporteImponibleBecario", "SACInvestigador", "ImporteNoRemun", "IncrementoSolidario",
                       "ImporteImponible_6"])})
    rem = remuneration if remuneration is not None else _items() + _c("ImporteImponibleBecario")
    df = step(df, {
        "Remuner78805": rem,
        "ImporteSAC": (_c("ImporteSAC") - F.greatest(_c("SACInvestigador"), zero())) if adjust_sac else _c("ImporteSAC"),
    })
    researcher = zero() if opts.as_written else _c("ImporteImponible_6")
    stage = {
        "ImporteImponiblePatronal": _c("Remuner78805"),
        "ImporteSACPatronal": _c("ImporteSAC"),
        "ImporteImponibleSinSAC": _c("Remuner78805") - _c("ImporteSAC"),
        "IMPORTE_BRUTO": _c("Remuner78805") + _c("ImporteNoRemun"),
        "IMPORTE_IMPON": _c("Remuner78805"),
        "DiferenciaSACImponibleConTope": zero(),
        "DiferenciaImponibleConTope": zero(),
        "ImporteSACNoDocente": _c("ImporteSAC"),
        "ImporteImponible_4": _c("Remuner78805"),
        "ImporteImponible_5": _c("Remuner78805"),
        "ImporteImponible_6": researcher,
        "TipoDeOperacion": F.lit(1),
        "ImporteSueldoMasAdicionales": salary_plus_extras(_c("Remuner78805"), _items(), _c("IncrementoSolidario")),
        "ImporteSACOtroAporte": _c("ImporteSAC"),
    }
    if "PrioridadTipoDeActividad" in df.columns and "codigoactividad" in df.columns:
        stage["PrioridadTipoDeActividad"] = F.coalesce(_c("PrioridadTipoDeActividad"), F.lit(0)).cast("int")
        stage["TipoDeActividad"] = activity_type(_c("PrioridadTipoDeActividad"), _c("codigoactividad"))
    df = step(df, stage)
    return ensure_fields(df, {"ImporteBrutoOtraActividad": zero(), "ImporteSACOtraActividad": zero()})


def attach_other_job(df: DataFrame, other_job: DataFrame) -> DataFrame:
    """Adds other-job gross and SAC (0 when absent), replacing any placeholder columns."""
    base = df.drop("ImporteBrutoOtraActividad", "ImporteSACOtraActividad")
    keys = shared_keys(base, other_job)
    out = base.join(other_job.select(*keys, "ImporteBrutoOtraActividad", "ImporteSACOtraActividad"), keys, "left")
    return out.withColumns({
        "ImporteBrutoOtraActividad": money(F.coalesce(_c("ImporteBrutoOtraActividad"), zero())),
        "ImporteSACOtraActividad": money(F.coalesce(_c("ImporteSACOtraActividad"), zero())),
    })


def attach_health_plan(df: DataFrame, plans: DataFrame | None = None, default: str = "000000") -> DataFrame:
    """Adds ``codigo_os``; employees without a plan get the default code."""
    base = df.drop("codigo_os")
    if plans is None:
        return base.withColumn("codigo_os", F.lit(default))
    out = base.join(plans.select("nro_legaj", "codigo_os"), "nro_legaj", "left")
    return out.withColumn("codigo_os", F.coalesce(_c("codigo_os"), F.lit(default)))


def differential_split(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Grosses up the researcher base 6 and takes it out of base 1 (operation type 2).

    Where base 6 is positive it becomes ``round(B6 * 100 / pct, 2)``. If it is more
    than 5 away from base 1 and below it, the operation type becomes 2, base 1 loses
    it and the non-teaching SAC loses researcher SAC; within 5, base 6 takes base 1.
    Base 4 and 5 keep base 1 as it was before the split.
    """
    pct = lit_money(opts.effective_pct)
    b1 = _c("IMPORTE_IMPON")
    has6 = _c("ImporteImponible_6") > 0
    df = step(df, {
        "PorcAporteDiferencialJubilacion": F.lit(opts.effective_pct).cast("decimal(5,2)"),
        "ImporteImponible_4": b1,
        "_b6g": money(F.when(has6, F.bround(_c("ImporteImponible_6") * 100 / pct, 2))
                      .otherwise(_c("ImporteImponible_6"))),
    })
    d = F.abs(_c("_b6g") - b1)
    type2 = has6 & (d > 5) & (_c("_b6g") < b1)
    within = has6 & (d <= 5)
    df = step(df, {
        "TipoDeOperacion": F.when(type2, F.lit(2)).otherwise(_c("TipoDeOperacion")),
        "IMPORTE_IMPON": F.when(type2, b1 - _c("_b6g")).otherwise(b1),
        "ImporteSACNoDocente": F.when(type2, _c("ImporteSAC") - F.coalesce(_c("SACInvestigador"), zero()))
                                .otherwise(_c("ImporteSAC")),
        "ImporteImponible_6": F.when(within, b1).otherwise(_c("_b6g")),
        "ImporteImponible_5": _c("ImporteImponible_4"),
        "ImporteSACOtroAporte": _c("ImporteSAC"),
    }).drop("_b6g")
    return df


def apply_settings(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Stamps the run options; ``trabajadorconvencionado`` is trimmed, and a null or empty one
    takes the default."""
    conv = (F.coalesce(F.nullif(F.trim(_c("trabajadorconvencionado")), F.lit("")), F.lit(opts.trabajador_convencionado))
            if "trabajadorconvencionado" in df.columns else F.lit(opts.trabajador_convencionado))
    return df.withColumns({
        "InformarBecarios": F.lit(opts.informar_becarios),
        "ConfigARTConTope": F.lit(opts.art_con_tope),
        "ConfigConceptosNoRemuEnART": F.lit(opts.conceptos_no_remun_en_art),
        "trabajadorconvencionado": conv,
    })


def family_allowance_amount(children: Column, spouses: Column, opts: RunOptions) -> Column:
    """``rate_per_child`` for each child, and ``rate_per_spouse`` once if there is any spouse."""
    return (F.coalesce(children, F.lit(0)) * lit_money(opts.rate_per_child)
            + F.when(spouses > 0, lit_money(opts.rate_per_spouse)).otherwise(zero()))


def family_allowance(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Family allowance from dependants; a positive allowance measure replaces it; 0 when the option is off."""
    if not opts.asignacion_familiar:
        return df.withColumn("AsignacionesFliaresPagadas", zero())
    amount = family_allowance_amount(_c("hijos"), _c("conyugue"), opts)
    if "ASIGNACIONES_FAMILIARES" in df.columns:
        amount = F.when(_c("ASIGNACIONES_FAMILIARES") > 0, _c("ASIGNACIONES_FAMILIARES")).otherwise(amount)
    return df.withColumn("AsignacionesFliaresPagadas", money(amount))


def injury_base(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Work-injury base 9: base 4 when capped, else remunerative pay; optionally plus non-remunerative pay."""
    b9 = _c("ImporteImponible_4") if opts.art_con_tope else _c("Remuner78805")
    if opts.conceptos_no_remun_en_art:
        b9 = b9 + _c("ImporteNoRemun")
    return df.withColumn("importeimponible_9", money(b9))


def salary_plus_extras_stage(df: DataFrame) -> DataFrame:
    return step(df, {"ImporteSueldoMasAdicionales": salary_plus_extras(_c("ImporteImponiblePatronal"), _items(),
                                                   _c("IncrementoSolidario"))})


def range_corrections(df: DataFrame) -> DataFrame:
    """Floors bases 4 and 5 at 0, aligns base 9 with base 4 beyond a cent, repairs the operation type,
    clips the differential percentage to 0-200 and floors base 9."""
    df = step(df, {
        "ImporteImponible_4": floor_zero(_c("ImporteImponible_4")),
        "ImporteImponible_5": floor_zero(_c("ImporteImponible_5")),
    })
    df = step(df, {"importeimponible_9": F.when(
        F.abs(_c("importeimponible_9") - _c("ImporteImponible_4")) > F.lit(Decimal("0.01")),
        _c("ImporteImponible_4")).otherwise(_c("importeimponible_9"))})
    df = step(df, {
        "TipoDeOperacion": F.when((_c("TipoDeOperacion") == 2) & (_c("ImporteImponible_6") == 0), F.lit(1))
                            .otherwise(_c("TipoDeOperacion")),
        "PorcAporteDiferencialJubilacion": F.least(F.greatest(_c("PorcAporteDiferencialJubilacion"), F.lit(0)),
                                                   F.lit(200)).cast("decimal(5,2)"),
        "importeimponible_9": floor_zero(_c("importeimponible_9")),
    })
    return df


def status_slots(df: DataFrame, check_lic: bool = False, retro: bool = False) -> DataFrame:
    """Employment-status slots: slot 1 is (status, day 1), slots 2 and 3 are (0, 0), 30 days worked.

    The status defaults to 1. In retro mode with the leave check, an employee on
    leave gets status 13 and 0 days worked.
    """
    status = F.coalesce(_c("codigosituacion"), F.lit(1)).cast("int") if "codigosituacion" in df.columns else F.lit(1)
    days = F.lit(30)
    if retro and check_lic and "licencia" in df.columns:
        on_leave = F.coalesce(_c("licencia") == 1, F.lit(False))
        status = F.when(on_leave, F.lit(13)).otherwise(status)
        days = F.when(on_leave, F.lit(0)).otherwise(days)
    return df.withColumns({
        "codigorevista1": status, "fecharevista1": F.lit(1),
        "codigorevista2": F.lit(0), "fecharevista2": F.lit(0),
        "codigorevista3": F.lit(0), "fecharevista3": F.lit(0),
        "dias_trabajados": days.cast("int"),
    })


def spouse_flag(df: DataFrame) -> DataFrame:
    """Spouse count becomes 0 or 1."""
    return df.withColumn("conyugue", F.when(F.coalesce(_c("conyugue"), F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0)))


def final_adjustments(df: DataFrame, opts: RunOptions) -> DataFrame:
    """Adds the special non-remunerative amounts to the bases and gross, folds in family allowances
    and sets the life-insurance mark."""
    df = ensure_fields(df, {"NoRemun4y8": zero(), "ImporteTipo91": zero(), "ImporteNoRemun96": zero(),
                            "AsignacionesFliaresPagadas": zero()})
    df = step(df, {
        "Remuner78805": _c("Remuner78805") + _c("NoRemun4y8"),
        "ImporteImponible_4": _c("ImporteImponible_4") + _c("NoRemun4y8") + _c("ImporteTipo91"),
        "IMPORTE_BRUTO": _c("IMPORTE_BRUTO") + _c("ImporteNoRemun96"),
    })
    if opts.asignacion_familiar:
        df = step(df, {"IMPORTE_BRUTO": _c("IMPORTE_BRUTO") + _c("AsignacionesFliaresPagadas")})
        df = step(df, {"AsignacionesFliaresPagadas": zero()})
    on_leave = F.coalesce(_c("licencia") == 1, F.lit(False)) if "licencia" in df.columns else F.lit(False)
    insured = on_leave if (opts.seguro_vida_patronal and opts.check_lic) else F.lit(False)
    return df.withColumn("SeguroVidaObligatorio", F.when(insured, F.lit(1)).otherwise(F.lit(0)))


def reportable_flag(df: DataFrame, profile: str = "by_tag", check_lic: bool = False) -> Column:
    """Whether a declaration row is reported: it has amounts, or status 5, 11 or 14, or a leave
    under the leave check. ``by_code`` counts any non-zero amount among five fields; ``by_tag``
    needs gross + base 1 + base 2 > 0; ``flat`` keeps rows on that amount test alone. Null-safe:
    never null."""
    def z(name: str) -> Column:
        return F.coalesce(_c(name), zero()) if name in df.columns else zero()
    if profile == "flat":
        return F.coalesce((z("IMPORTE_BRUTO") + z("IMPORTE_IMPON") + z("ImporteImponiblePatronal")) > 0, F.lit(False))
    if profile == "by_code":
        amounts = (F.abs(z("IMPORTE_BRUTO")) + F.abs(z("IMPORTE_IMPON")) + F.abs(z("ImporteImponiblePatronal"))
                   + F.abs(z("ImporteSAC")) + F.abs(z("AsignacionesFliaresPagadas"))) > 0
    else:
        amounts = (z("IMPORTE_BRUTO") + z("IMPORTE_IMPON") + z("ImporteImponiblePatronal")) > 0
    flag = amounts
    if "codigosituacion" in df.columns:
        flag = flag | F.coalesce(_c("codigosituacion").isin(REPORTED_STATUSES), F.lit(False))
    if check_lic and "licencia" in df.columns:
        flag = flag | F.coalesce(_c("licencia") == 1, F.lit(False))
    return F.coalesce(flag, F.lit(False))
