import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandcast.operators import  splits
from demandcast.plans import jobs
from demandcast.session import stored, stored_by


@pytest.fixture(scope="module")
def tables(spark, small):
    run = jobs.forecast_run(spark, small, ("lasso",))
    run.prepare()
    return run.table(splits.TRAIN), run.table(splits.TEST)


def test_fold_starts_are_joined_without_a_shuffle_of_the_rows(spark):
    series = stored(spark.range(40_000).select((F.col("id") % 4).alias("station_id"), F.floor(F.col("id") / 4).alias("pos")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)  # less than the series, more than its folds
    try:
        plan = splits.fold_blocks(series, splits.expanding_folds(series))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_stored_by_a_key_need_no_shuffle(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 7).alias("station_id"), "id")
    kept = stored_by(rows, "station_id", str(tmp_path / "kept"))
    last = Window.partitionBy("station_id").orderBy("id")
    found = kept.withColumn("before", F.lag("id").over(last))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("id - before = 7").count() == 993 and spark.read.parquet(str(tmp_path / "kept")).count() == 1000
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stored_")]
