"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from cohortlab.plans import reference_sql
from tests.conftest import TABLE_NAMES


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of(records, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def assert_matches_sql(df, tables_dir: str, name: str, digits: int = 6):
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [r.asDict(recursive=True) for r in df.collect()]
    got_rows = rows_of(got, df.columns, digits)
    exp_rows = rows_of(expected, cols, digits)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    mismatch = [(g, e) for g, e in zip(got_rows, exp_rows) if g != e]
    assert not mismatch, mismatch[:5]
