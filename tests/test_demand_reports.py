"""Reports on distributions and movements of demand against plain versions in pandas."""

import numpy as np
import pandas as pd
import pytest

from demandcast.operators import profile
from demandcast.plans import jobs

COUNTS = ("guest_users", "registered_users")


@pytest.fixture(scope="module")
def series(spark, small):
    return jobs.clean_series(spark, small).toPandas()


def test_bins_follow_from_the_data(spark, odd):
    rows = jobs.clamp_negative_counts(spark, odd).toPandas()
    found = jobs.demand_distribution(spark, odd).toPandas().sort_values("bin")
    for user in COUNTS:
        for scale in ("count", "log"):
            x = rows[user].astype(float)
            x = (x.dropna() if scale == "count" else np.log(x + 0.1).fillna(0)).to_numpy()
            q1, q3 = np.percentile(x, [25, 75])
            k = min(50, int(np.ceil((x.max() - x.min()) / (2 * (q3 - q1) / len(x) ** (1 / 3)))))
            width = (x.max() - x.min()) / k
            places = np.minimum(np.floor((x - x.min()) / width), k - 1).astype(int)
            got = found[(found["user"] == user) & (found["scale"] == scale)]
            assert got["rows"].tolist() == np.bincount(places, minlength=k).tolist()
            assert (got["density"] * (got["hi_edge"] - got["lo_edge"])).sum() == pytest.approx(1)


def test_bins_of_equal_and_missing_counts(spark):
    rows = spark.createDataFrame([(3, None)] * 4 + [(3, 1)] * 6 + [(3, 9)], "guest_users long, registered_users long")
    found = {(r["user"], r["scale"], r["bin"]): (r["rows"], r["density"]) for r in profile.demand_distribution(rows).collect()}
    assert found["guest_users", "count", 0] == (11, None) and ("guest_users", "count", 1) not in found
    # The middle half is 1, so there are floor(sqrt(7)) bins.
    assert found["registered_users", "count", 0][0] == 6 and found["registered_users", "count", 1][0] == 1
    assert profile.demand_distribution(rows.limit(0)).count() == 0


def test_slot_lines_are_weighted_least_squares(spark, small):
    slots = jobs.log_demand_slot_stats(spark, small).toPandas()
    parts = pd.cut(slots["hr"], [0, 5, 10, 15, 20, 23], labels=["postmid", "morn", "aftern", "eve", "night"]).astype(object).fillna("night")
    found = jobs.slot_mean_vs_spread(spark, small).toPandas()
    for row in found.itertuples():
        p = {"registered_users": "reg", "guest_users": "gs"}[row.user]
        own = slots[(slots["station_id"] == row.station_id) & (parts == row.daypart)].dropna(subset=f"{p}_std")
        assert (len(own), own["n"].sum()) == (row.slots, row.n)
        if own[f"{p}_std"].round(9).nunique() > 2:
            slope, intercept = np.polyfit(own[f"{p}_std"], own[f"{p}_mean"], 1, w=np.sqrt(own["n"]))
            assert (row.slope, row.intercept) == pytest.approx((slope, intercept), rel=1e-4, abs=1e-5)


def test_unusual_days_are_deviations_from_the_same_weekday(spark, small, series):
    stations = pd.read_parquet(f"{small}/stations.parquet").set_index("station_id")["city_code"]
    days = series.groupby(["station_id", "date"]).agg(observed=("observed", "any"), **{c: (c, "sum") for c in COUNTS}).reset_index()
    days = days[days["observed"]]
    deviations = {}
    for user in COUNTS:
        y = {(r.station_id, pd.Timestamp(r.date)): np.log(getattr(r, user)) for r in days.itertuples() if getattr(r, user) > 0}
        for (station, date), value in y.items():
            usual = [y[station, d] for k in (7, 14, 21, 28) for s in (1, -1) if (station, d := date + pd.Timedelta(days=s * k)) in y]
            if usual and station in stations:
                deviations.setdefault((stations[station], date.date(), user), []).append(value - np.median(usual))
    found = {(r["city_code"], r["date"], r["user"]): r for r in jobs.unusual_demand_days(spark, small).collect()}
    assert found.keys() == deviations.keys() and len(found) > 10
    for key, values in deviations.items():
        assert found[key]["stations"] == len(values) and found[key]["deviation"] == pytest.approx(np.median(values), abs=2e-6)
    for (city, _, user), row in found.items():
        stranger = [r for (c, _, u), r in found.items() if (c, u) == (city, user) and abs(r["deviation"]) > abs(row["deviation"])]
        assert row["rank"] > len(stranger)
