"""Comparison helpers: Spark results against DuckDB statements."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

from demandcast.sources import feed as src


def feed_rows(spark, rows):
    """A feed DataFrame from tuples in feed column order (values made up for the test)."""
    return spark.createDataFrame(rows, src.FEED_SCHEMA)


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("hourly_usage", "stations", "cities"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchdf()


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "N"
    if isinstance(v, float) and math.isnan(v):
        return "N"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        return str(int(v)) if float(v).is_integer() else f"{float(v):.6f}"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        s = pd.Timestamp(v).isoformat(sep=" ")
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def rows_of(pdf):
    return sorted("|".join(canon(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def assert_matches(df, folder, sql, tolerance_rows=0):
    got = df.toPandas()
    want = duck(folder, sql)[list(got.columns)]
    assert len(got) == len(want)
    a, b = rows_of(got), rows_of(want)
    diffs = [(x, y) for x, y in zip(a, b) if x != y and not _close(x, y)]
    assert len(diffs) <= tolerance_rows, diffs[:3]


def _close(x, y):
    xs, ys = x.split("|"), y.split("|")
    if len(xs) != len(ys):
        return False
    for p, q in zip(xs, ys):
        if p == q:
            continue
        try:
            if abs(float(p) - float(q)) > 1e-6 * max(1.0, abs(float(q))):
                return False
        except ValueError:
            return False
    return True
