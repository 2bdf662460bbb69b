"""Each job equals its reference SQL statement, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from latelens import jobs
from latelens.reference_sql import oracle_statements

TABLES = ["shop_orders", "warehouses", "inventory", "couriers", "delivery_history", "incoming_orders"]
STATEMENTS = oracle_statements()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck(folder, STATEMENTS[name])
    assert cols == df.columns
    got = df.collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
