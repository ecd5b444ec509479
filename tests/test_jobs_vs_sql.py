"""Each job that has reference SQL returns the same rows as DuckDB over the same Parquet tables.

The SQL reads only the tables (it never parses HTML), so it is an independent statement of each
job's result. Rows are compared as multisets after normalizing nulls, floats and dates.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from matchsheet.plans import matches, pages, reports, squads, standings, star
from matchsheet.plans.oracle import ORACLE_SQL
from matchsheet.streaming import page_fetch

MODULES = (pages, squads, standings, matches, star, reports, page_fetch)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("corpus", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, corpus, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], corpus)
    df = job(name)(spark, folder)
    expected = duck(folder).execute(ORACLE_SQL[name]).fetchdf()
    assert list(expected.columns) == df.columns
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected.itertuples(index=False, name=None))
    assert got == want
