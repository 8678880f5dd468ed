"""The feed read from CSV files."""

from demandcast.sources import feed as src

HEADER = "station_id,city_code,date,hr,weather,temperature,feels-like-temperature,relative-humidity,windspeed,psi,guest-users,registered-users,received_at\n"


def test_written_csv_is_read_back(spark, small, tmp_path):
    feed = src.read_feed(spark, small).where("weather IS NOT NULL").drop("received_at").limit(50)
    src.csv_sink(feed.withColumnsRenamed({v: k for k, v in src.HYPHENATED_NAMES.items()}), str(tmp_path / "out"))
    back = src.rename_columns(spark.read.csv(str(tmp_path / "out"), header=True))
    assert back.columns == feed.columns and back.count() == feed.count()
