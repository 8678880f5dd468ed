"""Current versions of hours, registry coverage, and the forecasting run's bookkeeping."""

import datetime as dt
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.operators import profile
from demandcast.plans import jobs

DAY = dt.datetime(2025, 1, 2)


def report(station, hour, guest, registered, minutes, city="AAA", day="2025-01-01"):
    return (station, city, day, hour, "clear", 50.0, 50.0, 40.0, 1.0, 20.0, guest, registered, DAY + dt.timedelta(minutes=minutes))


def test_curves_and_temperature_boxes_cover_the_series(spark, small):
    n = jobs.clean_series(spark, small).count()
    curves = jobs.demand_curves(spark, small).where("measure = 'guest_users'")
    assert {r[0]: r[1] for r in curves.groupBy(F.startswith("grouping", F.lit("day"))).agg(F.sum("n")).collect()} == {True: n, False: n}
    boxes = jobs.temperature_box_stats(spark, small)
    assert dict(boxes.dtypes)["value"] == "string"
    assert {r[0]: r[1] for r in boxes.groupBy("grouping").agg(F.sum("n")).collect()} == {"weather": n, "month": n}
    series = jobs.clean_series(spark, small).where(F.month("date_time") == 1).toPandas()["temperature"]
    january = boxes.where("grouping = 'month' AND value = '1'").first()
    assert [january[c] for c in ("q1", "median", "q3")] == pytest.approx(np.quantile(series, [0.25, 0.5, 0.75]))


def test_trend_on_a_constant_measure_is_null(spark):
    rows = spark.createDataFrame([(h, 1.0, float(h), h) for h in range(6)], "hr int, x double, y double, z int")
    line = profile.group_trend(rows, ys=("y",), xs=("x",)).where("grp = 'all'").first()
    assert line["n"] == 6 and line["slope"] is None and line["slope_se"] is None


def test_a_day_with_a_line_break_is_no_day(spark):
    rows = spark.createDataFrame([("2025-01-01",), ("2025-01-01\n",)], "date string")
    assert [r[0] is None for r in rows.select(C.iso_day("date")).collect()] == [False, True]


def test_split_positions_are_long(spark, small):
    assert dict(jobs.chronological_split(spark, small).dtypes)["pos"] == "bigint"


def test_ingest_accounts_for_every_row(spark, small):
    valid = jobs.ingest_raw_feed(spark, small)
    assert valid.count() == jobs._feed(spark, small).where(C.is_valid_row()).count()
    assert dict(valid.dtypes)["date"] == "date" and "ingest" in valid.inputFiles()[0]
