import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import clean, profile
from demandcast.plans import jobs
from tests.helpers import assert_matches


@pytest.mark.parametrize("name", ["null_counts", "negative_counts", "summary_stats", "day_coverage_histogram",
                                  "daily_totals", "seasonal_profile", "log_demand_slot_stats",
                                  "temperature_gap_counts", "weather_value_counts", "city_hourly_demand",
                                  "attach_slot_stats", "standardized_profile"])
def test_reports_match_duckdb(spark, small, odd, name):
    for folder in (small, odd):
        assert_matches(getattr(jobs, name)(spark, folder), folder, getattr(profile, f"{name.upper()}_SQL"))


def test_profile_example(spark):
    rows = [(1, "2025-01-06", 8, g) for g in (1, 2, 4, 9)]
    df = spark.createDataFrame(rows, "station_id long, d string, hr int, guest_users long").select(
        "station_id", F.to_date("d").alias("date"), "hr", "guest_users", F.col("guest_users").alias("registered_users"))
    r = profile.seasonal_profile(df).first()
    assert (r["guest_mean"], r["guest_median"], r["guest_25th"], r["guest_75th"]) == (4, 3, 1.75, 5.25)
    assert r["guest_std"] == pytest.approx(3.559026, abs=1e-6)
    assert r["day"] == 0


def _clean_pdf(spark, folder):
    return jobs.clean_series(spark, folder).toPandas()


def test_box_stats_brute_force(spark, small):
    pdf = _clean_pdf(spark, small)
    got = jobs.box_stats(spark, small).toPandas()
    pdf["month"] = pdf["date_time"].dt.month
    for _, r in got[got["grouping"] == "month"].iterrows():
        x = np.sort(pdf.loc[pdf["month"] == r["value"], r["measure"]].to_numpy(float))
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        lower, upper = x[x >= lo].min(), x[x <= hi].max()
        assert (r["lower"], r["upper"]) == (lower, upper)
        assert r["outliers"] == int(((x < lower) | (x > upper)).sum())


def test_approx_quartiles_within_rank_error(spark, small):
    got = jobs.approx_summary_stats(spark, small).toPandas().set_index("column")
    feed = jobs._feed(spark, small).toPandas()
    for col in ("temperature", "guest_users"):
        x = feed[col].dropna().to_numpy(float)
        n = len(x)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got.loc[col, name]
            assert (x < v).sum() <= (q + 0.01) * n and (x <= v).sum() >= (q - 0.01) * n


def test_histogram_laws(spark, small):
    got = jobs.histogram(spark, small).toPandas()
    n = len(_clean_pdf(spark, small))
    for col, g in got.groupby("column"):
        assert len(g) == 10 and g["rows"].sum() == n
        if g["density"].notna().all():
            assert (g["density"] * (g["hi_edge"] - g["lo_edge"])).sum() == pytest.approx(1.0)


def test_kernel_density_brute_force(spark, small):
    pdf = _clean_pdf(spark, small)
    got = jobs.kernel_density(spark, small).toPandas()
    sid = got["station_id"].iloc[0]
    y = np.log(pdf.loc[pdf["station_id"] == sid, "registered_users"].to_numpy(float) + 0.1)
    h = y.std(ddof=1) * len(y) ** -0.2
    g = got[got["station_id"] == sid].sort_values("i")
    for x, d in zip(g["x"].to_numpy()[::25], g["density"].to_numpy()[::25]):
        want = np.mean(np.exp(-((x - y) / h) ** 2 / 2)) / (h * math.sqrt(2 * math.pi))
        assert d == pytest.approx(want, rel=1e-9)


def test_correlation_and_trend_brute_force(spark, small):
    dedup = jobs.dedupe_raw_rows(spark, small).toPandas()
    corr = jobs.correlation_matrix(spark, small).toPandas()
    sid = corr["station_id"].iloc[0]
    sub = dedup[dedup["station_id"] == sid][["temperature", "psi"]].dropna()
    r = corr[(corr["station_id"] == sid) & (corr["col_a"] == "psi") & (corr["col_b"] == "temperature")].iloc[0]
    assert r["n"] == len(sub) and r["r"] == pytest.approx(np.corrcoef(sub["psi"], sub["temperature"])[0, 1])
    pdf = _clean_pdf(spark, small)
    trend = jobs.group_trend(spark, small).toPandas()
    t = trend[(trend["y"] == "registered_users") & (trend["x"] == "temperature") & (trend["grp"] == "all")].iloc[0]
    slope, intercept = np.polyfit(pdf["temperature"], pdf["registered_users"], 1)
    assert (t["slope"], t["intercept"]) == pytest.approx((slope, intercept))
    assert len(trend) == 2 * 5 * 6


def test_feed_quality_laws(spark, small):
    got = jobs.feed_quality_report(spark, small).toPandas()
    feed = jobs._feed(spark, small).toPandas()
    assert got["rows"].sum() == len(feed)
    assert got["repeat_rows"].sum() == len(feed) - len(feed.drop_duplicates())
    assert (got["invalid_rows"] <= got["rows"]).all()


def test_value_counts_rank_and_share(spark, small):
    got = jobs.weather_value_counts(spark, small).orderBy("rank").toPandas()
    assert got["share"].sum() == pytest.approx(1.0)
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    assert (got["rows"].diff().dropna() <= 0).all()


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(1, h, 5.0, float(h)) for h in range(4)], "station_id long, hr int, psi double, windspeed double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(rows, cols=("hr", "psi", "windspeed")).collect()}
    assert got["psi", "hr"] is None and got["windspeed", "psi"] is None and got["windspeed", "hr"] == pytest.approx(1)
