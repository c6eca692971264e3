"""Jobs with reference SQL return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from entitylog import jobs
from entitylog.sql import load, names


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", [n for n in names() if hasattr(jobs, n)])
def test_job_matches_reference_sql(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, want = _duck(odd_dir, load(name))
    assert df.columns == cols
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == Counter(tuple(_norm(x) for x in r) for r in want)
