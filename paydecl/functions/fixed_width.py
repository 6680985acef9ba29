"""The 499-character fixed-width declaration record.

Each field has a format and a width:

``Z``  integer, zero-padded on the left;
``M``  amount with two decimals and a comma, space-padded on the left;
``L``  text, cut and space-padded on the right;
``V``  text as it is, a shorter one space-padded on the right;
``K``  a constant.

A value wider than its field is not cut: the row's ``desbordes`` lists the
fields that overflow, and the writer refuses such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The record layout: (value, format, width), in record order. Values are
# declaration fields; "-" marks a constant or an expression given separately.
RECORD_LAYOUT: list[tuple[str, str, int]] = [
    ("cuit", "V", 11), ("apyno", "L", 30), ("conyugue", "Z", 1), ("hijos", "Z", 2),
    ("codigosituacion", "Z", 2), ("codigocondicion", "Z", 2), ("TipoDeActividad", "Z", 3), ("codigozona", "Z", 2),
    ("aporteadicional", "M", 5), ("codigocontratacion", "Z", 3), ("codigo_os", "Z", 6), ("adherentes", "Z", 2),
    ("IMPORTE_BRUTO", "M", 12), ("IMPORTE_IMPON", "M", 12), ("AsignacionesFliaresPagadas", "M", 9),
    ("IMPORTE_VOLUN", "M", 9), ("IMPORTE_ADICI", "M", 9), ("abs:ImporteSICOSSDec56119", "M", 9), ("zero", "M", 9),
    ("provincialocalidad", "L", 50), ("ImporteImponiblePatronal", "M", 12), ("ImporteImponiblePatronal", "M", 12),
    ("ImporteImponible_4", "M", 12), ("00", "K", 2), ("0", "K", 1), ("000000,00", "K", 9), ("1", "K", 1),
    ("AporteAdicionalObraSocial", "M", 9), ("regimen", "V", 1), ("codigorevista1", "Z", 2),
    ("fecharevista1", "Z", 2), ("codigorevista2", "Z", 2), ("fecharevista2", "Z", 2), ("codigorevista3", "Z", 2),
    ("fecharevista3", "Z", 2), ("ImporteSueldoMasAdicionales", "M", 12), ("ImporteSAC", "M", 12),
    ("ImporteHorasExtras", "M", 12), ("ImporteZonaDesfavorable", "M", 12), ("ImporteVacaciones", "M", 12),
    ("dias_trabajados", "Z", 9), ("base4_sin_tipo91", "M", 12), ("trabajadorconvencionado", "V", 1),
    ("ImporteImponible_6", "M", 12), ("TipoDeOperacion", "Z", 1), ("ImporteAdicionales", "M", 12),
    ("ImportePremios", "M", 12), ("Remuner78805", "M", 12), ("ImporteImponible_6", "M", 12),
    ("ceil:CantidadHorasExtras", "Z", 3), ("ImporteNoRemun", "M", 12), ("ImporteMaternidad", "M", 12),
    ("ImporteRectificacionRemun", "M", 9), ("importeimponible_9", "M", 12), ("ContribTareaDif", "M", 9),
    ("000", "K", 3), ("SeguroVidaObligatorio", "Z", 1), ("ImporteSICOSS27430", "M", 12),
    ("IncrementoSolidario", "M", 12), ("zero", "M", 12),
]

RECORD_WIDTH = sum(w for _, _, w in RECORD_LAYOUT)


def latin1_text(c: Column) -> Column:
    """Text safe for a Latin-1 file: control characters become blanks, others outside Latin-1 ``?``."""
    return F.regexp_replace(F.regexp_replace(c, r"[\p{Cntrl}]", " "), r"[^\x{20}-\x{FF}]", "?")


def _value(name: str, columns: frozenset[str]) -> Column:
    if name == "zero":
        return F.lit(0)
    if name == "base4_sin_tipo91":
        if "ImporteTipo91" not in columns:
            return F.col("ImporteImponible_4")
        return F.col("ImporteImponible_4") - F.coalesce(F.col("ImporteTipo91"), F.lit(0))
    base = name.split(":", 1)[-1]
    if base not in columns:
        return F.lit(None)
    if name.startswith("abs:"):
        return F.abs(F.col(base))
    if name.startswith("ceil:"):
        return F.ceil(F.col(base))
    return F.col(name)


def render_field(name: str, fmt: str, width: int, columns: frozenset[str]) -> tuple[Column, Column]:
    """(rendered text, overflows) of one field."""
    if fmt == "K":
        return F.lit(name), F.lit(False)
    v = _value(name, columns)
    if fmt == "L":
        text = F.rpad(latin1_text(F.coalesce(v.cast("string"), F.lit(""))), width, " ")
        return text, F.lit(False)
    if fmt == "V":
        text = latin1_text(F.coalesce(v.cast("string"), F.lit("")))
        return F.rpad(text, width, " "), F.length(text) > width
    elif fmt == "Z":
        text = F.format_string(f"%0{width}d", F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint")))
    else:
        amount = F.coalesce(v.cast("decimal(38,3)"), F.lit(0).cast("decimal(38,3)"))
        raw = F.translate(F.round(amount, 2).cast("decimal(38,2)").cast("string"), ".", ",")
        # lpad would cut a value that is too wide; the overflow test reads the unpadded text
        return F.lpad(raw, width, " "), F.length(raw) > width
    return text, F.length(text) != width


def record_columns(columns: list[str]) -> tuple[Column, Column]:
    """(record text, array of overflowing field names) of a complete declaration row with ``columns``."""
    cols = frozenset(columns)
    parts, overflow = [], []
    for i, (name, fmt, width) in enumerate(RECORD_LAYOUT, start=1):
        text, bad = render_field(name, fmt, width, cols)
        parts.append(text)
        overflow.append(F.when(bad, F.lit(f"{i}:{name}")))
    return F.concat(*parts), F.array_compact(F.array(*overflow))


def read_field(line: Column, number: int, kind: str) -> Column:
    """Field ``number`` (from 1) of a record line, as a value of SQL type ``kind``.

    Text loses its trailing blanks, and a blank text is null. A number that can't be read is
    null: an integer has digits only, an amount a comma and two decimals.
    """
    start = 1 + sum(width for _, _, width in RECORD_LAYOUT[: number - 1])
    text = F.substring(line, start, RECORD_LAYOUT[number - 1][2])
    if kind == "string":
        return F.nullif(F.rtrim(text), F.lit(""))
    pattern = r"^ *-?[0-9]+,[0-9]{2}$" if kind.startswith("decimal") else r"^-?[0-9]+ *$"
    return F.when(text.rlike(pattern), F.translate(F.trim(text), ",", ".").try_cast(kind))
