import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.operators import clean
from demandcast.sources import feed as src
from tests.helpers import assert_matches, feed_rows

T0 = dt.datetime(2025, 1, 1, 1, 0)


def row(day, hr, guest=1, reg=2, weather="clear", temp=70.0, station=1, received=T0):
    return (station, "AAA", day, hr, weather, temp, temp, 50.0, 1.0, 10.0, guest, reg, received)


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-2,), (0,), (5,), (None,)], "x long")
    got = [r[0] for r in df.select(C.clamp_negative("x")).collect()]
    assert got == [0, 0, 5, None]


def test_rows_differing_only_in_negative_counts_merge(spark):
    feed = feed_rows(spark, [row("2025-01-01", 0, guest=-1), row("2025-01-01", 0, guest=-2)])
    out = clean.dedupe_raw_rows(feed).collect()
    assert len(out) == 1 and out[0]["guest_users"] == 0


def test_conflicting_rows_both_stay_in_value_order(spark):
    rows = [row("2025-01-01", h) for h in range(24)]
    rows[5] = row("2025-01-01", 5, guest=4)
    rows.append(row("2025-01-01", 5, guest=3))
    out = clean.clean_series(feed_rows(spark, rows)).orderBy("pos").collect()
    assert len(out) == 25
    same_hour = [r for r in out if r["hr"] == 5]
    assert [r["guest_users"] for r in same_hour] == [3, 4]
    assert [r["pos"] for r in out] == list(range(25))


def test_sparse_days_removed_empty_days_kept(spark):
    days = {"2025-01-01": 24, "2025-01-02": 24, "2025-01-03": 22, "2025-01-04": 21, "2025-01-05": 0, "2025-01-06": 24}
    rows = [row(d, h) for d, n in days.items() for h in range(n)]
    out = clean.drop_sparse_days(feed_rows(spark, rows))
    per_day = {r["date"].isoformat(): r["count"] for r in out.groupBy("date").count().collect()}
    assert per_day == {"2025-01-01": 24, "2025-01-02": 24, "2025-01-03": 24, "2025-01-05": 24, "2025-01-06": 24}


def test_forward_fill_then_drop_incomplete(spark):
    full = [row("2025-01-02", h) for h in range(24)]
    values = [None, 1, None, None, 4]
    rows = [row("2025-01-01", h, guest=v) for h, v in enumerate(values)] + [
        row("2025-01-01", h) for h in range(5, 24)] + full
    out = clean.forward_fill_gaps(feed_rows(spark, rows)).orderBy("pos").collect()
    assert [r["guest_users"] for r in out[:4]] == [1, 1, 1, 4]
    assert out[0]["hr"] == 1


def test_weather_rule_is_reversed_substring(spark):
    raw = ["lear", "loudy", "cl", "snow", "heavy snow/rain", "clearr", "fog", "", "clear "]
    df = spark.createDataFrame([(w,) for w in raw], "w string")
    got = [r[0] for r in df.select(C.normalize_weather("w")).collect()]
    assert got == ["CLEAR", "CLOUDY", "CLOUDY", "RAIN", "RAIN", "CLEARR", "FOG", "CLOUDY", "CLEAR "]


def test_invalid_rows_are_ignored(spark):
    rows = [row("2025-01-01", h) for h in range(24)] + [row(None, 3), row("2025-01-01", 24), row("2025-1-1", 2)]
    feed = feed_rows(spark, rows)
    assert clean.dedupe_raw_rows(feed).count() == 24
    assert clean.hourly_spine(feed).count() == 24
    valid, info = src.ingest_raw_feed(feed)
    assert valid.count() == 24 and info["quarantine"].count() == 3


def test_series_do_not_affect_each_other(spark):
    a = [row("2025-01-01", h, station=1) for h in range(24)]
    b = [row("2025-01-01", h, station=2, guest=9) for h in range(0, 24, 2)]
    alone = clean.clean_series(feed_rows(spark, a)).collect()
    both = clean.clean_series(feed_rows(spark, a + b)).where(F.col("station_id") == 1).collect()
    assert sorted(map(tuple, alone)) == sorted(map(tuple, both))


@pytest.mark.parametrize("name", ["HOURLY_SPINE", "DEDUPE_RAW_ROWS", "DENSIFY_HOURLY", "DROP_SPARSE_DAYS",
                                  "FORWARD_FILL_GAPS", "CLEAN_SERIES", "CLEANING_AUDIT", "NORMALIZE_WEATHER",
                                  "CLAMP_NEGATIVE_COUNTS"])
def test_repair_matches_duckdb(spark, small, odd, name):
    fn = {
        "HOURLY_SPINE": clean.hourly_spine, "DEDUPE_RAW_ROWS": clean.dedupe_raw_rows,
        "DENSIFY_HOURLY": clean.densify_hourly, "DROP_SPARSE_DAYS": clean.drop_sparse_days,
        "FORWARD_FILL_GAPS": clean.forward_fill_gaps, "CLEAN_SERIES": clean.clean_series,
        "CLEANING_AUDIT": clean.cleaning_audit, "NORMALIZE_WEATHER": clean.normalize_weather_values,
        "CLAMP_NEGATIVE_COUNTS": clean.clamp_negative_counts,
    }[name]
    for folder in (small, odd):
        assert_matches(fn(src.read_feed(spark, folder)), folder, getattr(clean, f"{name}_SQL"))


def test_repair_shuffles_twice_at_most(spark, small):
    plan = clean.clean_series(src.read_feed(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_missing_hours_are_filled_in_by_compiled_code(spark):
    # Two made-up reports of the first hour, then nothing until the fourth.
    feed = feed_rows(spark, [row("2025-01-01", 0), row("2025-01-01", 0, guest=5), row("2025-01-01", 3)])
    dense = clean.densify_hourly(feed)
    got = sorted((r["hr"], r["observed"], r["guest_users"] or 0) for r in dense.collect())
    assert got == [(0, True, 1), (0, True, 5), (1, False, 0), (2, False, 0), (3, True, 1)]
    assert "lambda" not in dense._jdf.queryExecution().executedPlan().toString()  # Spark interprets lambdas for each row
