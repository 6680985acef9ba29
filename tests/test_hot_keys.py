"""Results stay whole and exact when one employee holds a third of the pay lines.

The test builds its own copy of the tables: the busiest employee's period lines
are repeated under new line ids until they are a third of the table, and some of
them are also stored twice as exact repeats, which a run must drop.
"""

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.operators import extract as X
from paydecl.operators import measures as M
from paydecl.plans import declarations as D
from paydecl.plans import jobs as J

from helpers import TABLES, duck, rows_of


@pytest.fixture(scope="module")
def hot(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot-employee"))
    for t in TABLES:
        if t != "dh21":
            source, target = os.path.join(sf001, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet")
            if os.path.isdir(source):
                shutil.copytree(source, target)
            else:
                shutil.copy(source, target)
    lines = pq.read_table(os.path.join(sf001, "dh21.parquet")).to_pandas()
    runs = pq.read_table(os.path.join(sf001, "dh22.parquet")).to_pandas()
    p = DEFAULT_PERIOD
    counting = set(runs[(runs.per_liano == p.year) & (runs.per_limes == p.month) & runs.sino_genimp.eq(True)]
                   .nro_liqui)
    in_period = lines[lines.nro_liqui.isin(counting) & (lines.codn_conce > 0)]
    busiest = in_period.nro_legaj.value_counts().idxmax()
    own = in_period[in_period.nro_legaj == busiest]
    copies, next_id = [], int(lines.id_liquidacion.max()) + 1
    total = len(lines)
    while sum(len(c) for c in copies) + len(own) < (total + sum(len(c) for c in copies)) / 3:
        c = own.copy()
        c["id_liquidacion"] = range(next_id, next_id + len(c))
        next_id += len(c)
        copies.append(c)
    repeats = own.head(50)
    hot_lines = pd.concat([lines, *copies, repeats], ignore_index=True)
    share = (hot_lines.nro_legaj == busiest).mean()
    assert share >= 1 / 3
    table = pa.Table.from_pandas(hot_lines, schema=pq.read_schema(os.path.join(sf001, "dh21.parquet")),
                                 preserve_index=False)
    pq.write_table(table, os.path.join(folder, "dh21.parquet"))
    return folder


CASES = [
    (J.period_pay_lines, X.PERIOD_PAY_LINES_SQL),
    (J.measures_by_tag, M.MEASURES_BY_TAG_SQL),
    (J.employee_line_totals, M.EMPLOYEE_LINE_TOTALS_SQL),
    (J.measures_by_code, M.MEASURES_BY_CODE_SQL),
    (J.declaration_flat, D.DECLARATION_FLAT_SQL),
    (J.control_totals, J.CONTROL_TOTALS_SQL),
    (J.classify_by_tag, J.CLASSIFY_BY_TAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_employee_results_match_sql(spark, hot, job, sql):
    got = rows_of(job(spark, hot).collect())
    want = rows_of(duck(hot).execute(J.render_sql(sql, DEFAULT_PERIOD)).fetchall())
    assert got == want


def test_hot_employee_sums_are_combined_before_the_shuffle(spark, hot):
    plan = J.measures_by_tag(spark, hot)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
