"""Reports over the repaired series against plain versions in pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from demandcast.plans import jobs

COUNTS = ("guest_users", "registered_users")
MEASURES = ("temperature", "feels_like_temperature", "relative_humidity", "windspeed", "psi")


@pytest.fixture(scope="module")
def series(spark, small):
    return jobs.clean_series(spark, small).toPandas()


def daypart(hr):
    return pd.cut((hr + 23) % 24, [-1, 4, 9, 14, 19, 23], labels=["postmid", "morn", "aftern", "eve", "night"]).astype(str)


def test_group_means_have_normal_intervals(spark, small, series):
    found = jobs.group_mean_ci(spark, small).toPandas()
    series = series.assign(daypart=daypart(series["hr"]))
    groups = {k: g for k, g in series.groupby(["daypart", "weather"])}
    assert len(found) == 2 * len(groups)
    for r in found.itertuples():
        x = groups[r.daypart, r.weather][r.measure]
        half = 1.96 * x.std() / math.sqrt(len(x)) if len(x) > 1 else math.nan
        assert (r.n, r.mean, r.ci_low, r.ci_high) == pytest.approx((len(x), x.mean(), x.mean() - half, x.mean() + half), nan_ok=True)


def test_pair_density_counts_every_row_in_its_cell(spark, small, series):
    found = jobs.pair_density(spark, small).toPandas()
    bins = {}
    for m in MEASURES:
        lo, hi = series[m].min(), series[m].max()
        bins[m] = np.minimum(np.floor((series[m] - lo) / ((hi - lo) / 10)), 9).astype(int)
    for (a, b), part in found.groupby(["measure_a", "measure_b"]):
        wanted = pd.DataFrame({"w": series["weather"], "a": bins[a], "b": bins[b]}).value_counts().to_dict()
        assert {(r.weather, r.bin_a, r.bin_b): r.rows for r in part.itertuples()} == wanted


def test_naive_scores_compare_with_the_row_a_day_earlier(spark, small):
    test = jobs.test_clean(spark, small).toPandas().sort_values("pos")
    found = jobs.naive_holdout_metrics(spark, small).toPandas().set_index("station_id")
    for station, rows in test.groupby("station_id"):
        y = (rows["guest_users"] + rows["registered_users"]).to_numpy(float)
        error, scored = y[24:] - y[:-24], y[24:]
        got = found.loc[station]
        assert got["rmse"] == pytest.approx(math.sqrt((error**2).mean()), abs=0.006)
        assert got["r2"] == pytest.approx(1 - (error**2).sum() / ((scored - scored.mean()) ** 2).sum(), abs=0.0006)
        assert got["y_mean"] == pytest.approx(y.mean(), abs=0.006)


def test_daily_rolling_means_cover_seven_days(spark, small):
    daily = jobs.daily_totals(spark, small).toPandas().sort_values(["station_id", "date"])
    found = jobs.daily_rolling_stats(spark, small).toPandas().sort_values(["station_id", "date"])
    for measure in ("registered", "guest"):
        logs = daily[f"lg_{measure}"].astype(float).groupby(daily["station_id"])
        changes = logs.diff().groupby(daily["station_id"])
        got = found[found["measure"] == measure]
        for column, wanted in {"mean7": logs.rolling(7).mean(), "std7": logs.rolling(7).std(), "dmean7": changes.rolling(7).mean()}.items():
            assert np.allclose(got[column].to_numpy(float), wanted.to_numpy(float), equal_nan=True), column


def test_approximate_boxes_stay_close_to_the_exact_ones(spark, small):
    keys = ["grouping", "value", "measure"]
    exact, rough = (q(spark, small).toPandas().set_index(keys).sort_index() for q in (jobs.box_stats, jobs.approx_box_stats))
    assert (exact["n"] == rough["n"]).all() and np.allclose(exact["mean"], rough["mean"])
    assert ((exact["median"] - rough["median"]).abs() <= 1 + 0.05 * exact["median"]).all()


def test_the_report_stacks_every_section(spark, small):
    found = jobs.explore_demand_report(spark, small).toPandas()
    nulls = jobs.null_counts(spark, small).toPandas().set_index("column")
    part = found[(found["section"] == "nulls") & (found["metric"] == "nulls")].set_index("item")["value"]
    assert part.to_dict() == nulls["nulls"].astype(float).to_dict()
    assert {"cleaning", "correlation", "weather_trend", "autocorrelation", "stationarity"} <= set(found["section"])
    assert not found.duplicated(["section", "item", "metric"]).any()
