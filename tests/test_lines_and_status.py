"""Quarantined lines, live totals and employment status, against SQL or a plain version."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from helpers import duck, rows_of
from paydecl.operators.quarantine import PAY_LINE_QUARANTINE_SQL
from paydecl.operators.status import status_history
from paydecl.plans import history_jobs as J
from paydecl.sources.tables import Sources
from paydecl.streaming import live_totals as T

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    found = J.pay_line_quarantine(spark, base, str(tmp_path / "q"))
    assert rows_of(found.collect()) == rows_of(duck(base).execute(PAY_LINE_QUARANTINE_SQL).fetchall())
    assert spark.read.parquet(str(tmp_path / "q/lineas")).count() == Sources(spark, base).dh21.distinct().count()
    counts = {r.motivo: r.n for r in spark.read.parquet(str(tmp_path / "q/conteo")).groupBy("motivo").agg({"count": "sum"}).toDF("motivo", "n").collect()}
    assert sum(counts.values()) == sum(len(r.motivos) for r in found.collect()) and "legajo" in counts


def test_live_totals_resume_and_count_each_line_once(spark, odd, tmp_path):
    src, arrived, out = Sources(spark, odd), str(tmp_path / "dh21"), str(tmp_path / "t")
    parts = src.dh21.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[0].repartition(3).write.parquet(arrived)
    first = T.live_pay_totals(spark, arrived, src.dh22, out, files_at_once=1)
    assert rows_of(first.collect()) == rows_of(T.totals(T.counted_lines(parts[0], src.dh22)).collect())
    for part in (parts[1], parts[0].limit(200), parts[2]):  # some lines come again
        part.write.mode("append").parquet(arrived)
    everything = rows_of(duck(odd).execute(T.LIVE_PAY_TOTALS_SQL).fetchall())
    for _ in range(2):
        assert rows_of(T.live_pay_totals(spark, arrived, src.dh22, out).collect()) == everything
    assert rows_of(J.live_pay_totals(spark, odd).collect()) == everything


def status_on(day, positions, leaves):
    """The status rule for one day of one employee; leaves are (position or None, from, to, maternity)."""
    covers = lambda start, end: start is not None and start <= day and (end is None or day <= end)
    open_now = [key for key, start, end in positions if covers(start, end)]
    on = lambda key, only: any(covers(start, end) and (own is None or own == key) and (maternity or not only) for own, start, end, maternity in leaves)
    if not open_now:
        return None
    if any(not on(key, False) for key in open_now):
        return 1
    return 5 if any(on(key, True) for key in open_now) else 13


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_history(spark, data_root, folder):
    src = Sources(spark, os.path.join(data_root, folder))
    found, positions, leaves = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in status_history(src.dh03, src.dh05, src.dl02).collect():
        found[r.nro_legaj].append((r.desde, r.hasta, r.situacion))
    holder = {}
    for r in src.dh03.collect():
        positions[r.nro_legaj].append((r.nro_cargo, r.fec_alta, r.fec_baja))
        holder[r.nro_cargo] = r.nro_legaj
    variants = {r.nrovarlicencia: r for r in src.dl02.collect()}
    for r in src.dh05.collect():
        v = variants.get(r.nrovarlicencia)
        if v and (v.es_maternidad or v.es_remunerada is False or v.porcremuneracion == 0):
            leaves[r.nro_legaj if r.nro_cargo is None else holder.get(r.nro_cargo)].append((r.nro_cargo, r.fec_desde, r.fec_hasta, bool(v.es_maternidad)))
    assert {s for rows in found.values() for _, _, s in rows} == {1, 5, 13} or folder == "odd"
    for key, own in positions.items():
        runs = sorted(found[key])
        assert all(b[0] > a[1] and (b[0] > a[1] + DAY or b[2] != a[2]) for a, b in zip(runs, runs[1:]))
        days = {d for _, start, end, *_ in [*((0, s, e) for _, s, e in own), *leaves[key]] for d in (start, end) if d}
        for day in {d + k * DAY for d in days for k in (-1, 0, 1)}:
            listed = [s for start, end, s in runs if start <= day and (end is None or day <= end)]
            expected = status_on(day, own, leaves[key])
            assert listed == ([] if expected is None else [expected]), (key, day)
