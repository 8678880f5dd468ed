"""Model features and the forecast of the next day."""

import math

import numpy as np
import pytest

from demandcast.operators import features
from demandcast.plans import jobs


@pytest.fixture(scope="module")
def table(spark, small):
    return jobs.build_features(spark, small).cache()


def test_features_of_a_row_follow_from_its_series(spark, small, table):
    train, test = (part(spark, small).toPandas() for part in (jobs.train_clean, jobs.test_clean))
    scaler = {(r["station_id"], r["column"]): (r["mean"], r["std"]) for r in jobs.fit_scaler(spark, small).collect()}
    slots = {(r["station_id"], r["day"], r["hr"]): r for r in jobs._train_profile(spark, small).collect()}
    rows = table.toPandas()
    assert len(rows) == len(train) + len(test) and not rows.duplicated(["split", "station_id", "pos"]).any()
    clean = {(s, r.station_id, r.pos): r for s, part in (("train", train), ("test", test)) for r in part.itertuples()}
    for row in rows.sample(300, random_state=1).to_dict("records"):
        place = row["split"], row["station_id"], row["pos"]
        own, earlier = clean[place], clean.get((*place[:2], row["pos"] - 24))

        def scaled(value, column):
            mean, std = scaler[row["station_id"], column]
            return (value - mean) / std

        assert row["temperature"] == pytest.approx(scaled(own.temperature, "temperature"))
        assert row["wind"] == (scaled(own.windspeed, "windspeed") > 0) and row["target"] == own.guest_users + own.registered_users
        eve, weekend = 16 <= own.hr <= 20, own.date_time.weekday() >= 5
        assert (row["daypart_eve_temp"], row["daypart_eve_weekend"]) == pytest.approx((eve * row["temperature"], eve * weekend))
        slot = slots.get((row["station_id"], own.date_time.weekday(), own.hr))
        assert row["guest_median"] == pytest.approx(slot["guest_median"]) if slot else math.isnan(row["guest_median"])
        if earlier:
            assert row["gs_user_lag"] == pytest.approx(scaled(earlier.guest_users, "guest_users"))
            assert row["diff_lg_reg_user"] == pytest.approx(np.log(own.registered_users + 0.1) - np.log(earlier.registered_users + 0.1))
        else:
            assert math.isnan(row["gs_user_lag"]) and math.isnan(row["diff_lg_reg_user"])


def test_profiles_and_interactions_match_the_feature_table(spark, small):
    slots = {(r["station_id"], r["day"], r["hr"]): r["register_mean"] for r in jobs._train_profile(spark, small).collect()}
    attached = jobs.attach_profile(spark, small).collect()
    assert len(attached) == jobs.clean_series(spark, small).count()
    assert all(r["register_mean"] == slots.get((r["station_id"], r["day"], r["hr"])) for r in attached)
    hours = {(r["station_id"], r["pos"]): r["hr"] for r in jobs.clean_series(spark, small).collect()}
    for r in jobs.interaction_features(spark, small).collect():
        morning = 6 <= hours[r["station_id"], r["pos"]] <= 10
        assert (r["daypart_morn_humd"] != 0) <= morning and (r["daypart_eve_humd"] == 0 or not morning)


def weathers(spark, notes):
    rows = [(h % 24, h % 7, 1 + h % 2, note, "eve", float(h)) for h, note in enumerate(notes)]
    return spark.createDataFrame(rows, "hr int, day int, month int, weather string, daypart string, y double")


def test_every_level_has_its_own_number_in_order(spark):
    notes = [f"NOTE {i:04d}" for i in range(900)]
    levels = features.number_levels(features.one_hot_vocabulary(weathers(spark, notes).repartition(7))).collect()
    numbered = {f: [r["level"] for r in sorted(levels, key=lambda r: r["number"]) if r["feature"] == f] for f in features.ONE_HOT_FEATURES}
    assert numbered["weather"] == notes[1:] and numbered["hr"] == [str(h) for h in range(1, 24)] and numbered["month"] == ["2"]
    assert numbered["daypart"] == [] and len({(r["feature"], r["number"]) for r in levels}) == len(levels)
