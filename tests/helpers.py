from decimal import Decimal

import duckdb

TABLES = ["dh01", "dh02", "dha8", "dhe9", "dh22", "dh21", "dh12", "dh16", "dh03", "dh05", "dl02", "rrhhini"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in values)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con
