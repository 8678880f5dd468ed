import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.operators import features, splits
from demandcast.plans import jobs
from tests.helpers import feed_rows


def test_split_of_200_rows(spark):
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(200):
        t = start + dt.timedelta(hours=i)
        rows.append((1, "AAA", t.date().isoformat(), t.hour, "clear", 70.0, 70.0, 50.0, 1.0, 10.0, 1, 2, t))
    out = splits.chronological_split(feed_rows(spark, rows)).toPandas()
    train = out[out["split"] == "train"]["pos"]
    test = out[out["split"] == "test"]["pos"]
    assert (train.min(), train.max()) == (0, 159) and (test.min(), test.max()) == (136, 199)


def test_folds_of_ten_rows(spark):
    df = spark.createDataFrame([(1, i) for i in range(10)], "station_id long, pos long")
    got = [(r["val_start"], r["val_end"], r["train_end"]) for r in splits.expanding_folds(df, 3).orderBy("fold").collect()]
    assert got == [(4, 6, 4), (6, 8, 6), (8, 10, 8)]


def test_every_fold_trains_before_it_validates(spark, small):
    folds = jobs.expanding_folds(spark, small).toPandas()
    assert (folds["train_end"] <= folds["val_start"]).all() and (folds["val_start"] < folds["val_end"]).all()


def test_inversion_cases(spark):
    df = spark.createDataFrame([(10, math.log(2)), (0, -1.0)], "c long, d double")
    got = [r[0] for r in df.select(C.invert_log_difference(F.col("d"), C.log_demand("c"))).collect()]
    assert got == [20, 0]


def test_scaler_example_and_constant_column(spark):
    rows = [(1, float(v), 5.0) for v in (1, 1, 2, 4, 9)]
    df = spark.createDataFrame(rows, "station_id long, temperature double, psi double")
    sc = features.fit_scaler(df, cols=("temperature", "psi")).toPandas().set_index("column")
    # The distinct tuples are 1, 2, 4 and 9 (the repeated 1 counts once).
    assert sc.loc["temperature", "mean"] == pytest.approx(4.0)
    assert sc.loc["temperature", "std"] == pytest.approx(3.082207, abs=1e-6)
    assert sc.loc["psi", "std"] == 1.0
    applied = features.apply_scaler(spark.createDataFrame([(1, 1.0), (1, 4.0), (1, 9.0)], "station_id long, temperature double"),
                                    features.fit_scaler(df, cols=("temperature",)), mapping={"temperature": "temperature"})
    assert [r["temperature"] for r in applied.collect()] == pytest.approx([-0.973329, 0.0, 1.622214], abs=1e-6)


def test_vocabulary_uses_training_levels(spark, small):
    vocab = jobs.one_hot_vocabulary(spark, small).toPandas()
    assert "month_1" not in set(vocab["dummy"]) and "hr_0" not in set(vocab["dummy"])
    assert "daypart_aftern" not in set(vocab["dummy"])


def test_seasonal_naive_backtest_scores(spark, small):
    got = jobs.seasonal_naive_backtest(spark, small).toPandas()
    assert set(got["user"]) <= {"guest_users", "registered_users"}
    assert got[["station_id", "fold", "user"]].drop_duplicates().shape[0] == len(got)


def test_align_columns_adds_typed_zeros_and_drops_extras(spark):
    like = spark.createDataFrame([(1, 2.0, 3)], "a long, b double, c int")
    df = spark.createDataFrame([(5, 9)], "a long, z long")
    out = features.align_columns(df, like)
    assert out.dtypes == like.dtypes and tuple(out.first()) == (5, 0.0, 0)


def test_row_slice_and_warmup(spark):
    df = spark.createDataFrame([(1, i) for i in range(30)], "station_id long, pos long")
    assert splits.row_slice(df, 5, 10).count() == 5 and splits.drop_warmup(df).count() == 6


@pytest.mark.parametrize("name,module", [("chronological_split", splits), ("calendar_features", features),
                                         ])
def test_split_calendar_naive_match_duckdb(spark, small, odd, name, module):
    from tests.helpers import assert_matches

    for folder in (small, odd):
        assert_matches(getattr(jobs, name)(spark, folder), folder, getattr(module, f"{name.upper()}_SQL"))


def test_only_rows_of_days_where_the_parts_meet_are_sorted(spark):
    hours = [("2025-01-%02d" % (1 + i // 24), i % 24) for i in range(240)]
    rows = [(1, "AAA", day, hr, "clear", 1.0, 1.0, 1.0, 1.0, 1.0, i, i, dt.datetime(2025, 2, 1)) for i, (day, hr) in enumerate(hours)]
    numbered, number = [], splits._numbered
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(splits, "_numbered", lambda part, keys: numbered.append(part) or number(part, keys))
        found = splits.split_feed(feed_rows(spark, rows)).groupBy("split").agg(F.min("guest_users"), F.max("guest_users"), F.count("*")).collect()
    assert sorted(map(tuple, found)) == [("test", 168, 239, 72), ("train", 0, 191, 192)]
    assert numbered[0].count() == 48
