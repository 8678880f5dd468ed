import numpy as np
import pytest
from pyspark.sql import functions as F
from demandcast.plans import jobs


def series_of(spark, regs, station=1):
    rows = [(station, i, int(r), 0) for i, r in enumerate(regs)]
    df = spark.createDataFrame(rows, "station_id long, pos long, registered_users long, guest_users long")
    return df.withColumns({"date_time": F.timestamp_add("HOUR", F.col("pos"), F.lit("2025-01-06").cast("timestamp_ntz")),
                           "hr": (F.col("pos") % 24).cast("int")})


def test_autocorrelation_uses_one_mean(spark, small):
    got = jobs.autocorrelation(spark, small).toPandas()
    pdf = jobs.clean_series(spark, small).toPandas()
    sid = got["station_id"].iloc[0]
    x = np.log(pdf[pdf["station_id"] == sid].sort_values("pos")["registered_users"].to_numpy(float) + 0.1)
    d = x - x.mean()
    want = [np.sum(d[k:] * d[: len(d) - k]) / np.sum(d * d) for k in range(49)]
    g = got[got["station_id"] == sid].sort_values("lag")
    assert g["r"].to_numpy() == pytest.approx(want)
    assert g["band"].iloc[0] is None or np.isnan(g["band"].iloc[0])
    assert g["band"].iloc[1] == pytest.approx(1.96 / np.sqrt(len(x)))


def test_adf_job_runs_per_station(spark, small):
    got = jobs.adf_test(spark, small).toPandas()
    assert got["station_id"].is_unique and len(got) > 0
