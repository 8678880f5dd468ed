"""Streaming ingest, deduplication and continuously updated reports.

The feed is read as a file stream from a landing folder in arrival order.
Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off:

* ingest and dedupe write to the exactly-once file sink; deduplication keeps
  the distinct value rows in the state store (late rows however late, so no
  watermark can expire them);
* the aggregate reports run in update mode and append each micro-batch's
  changed keys, tagged with the batch id, to a change log.  The result table
  is the latest row per key, so a replayed batch writes identical rows and
  upserts stay idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandcast.functions import columns as C
from demandcast.operators import clean
from demandcast.sources import feed as src

BATCH = "_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: State lies in RocksDB. All stores of an executor share one bounded memory, where each
#: would take its own; a batch saves its changes, not whole files, and rows aren't looked up to count them.
STATE_SETTINGS = {
    STATE_STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def feed_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The feed as a stream of landing files with the declared schema.

    A batch takes files up to a size. Each batch has a fixed cost, so small
    files are read together.
    """
    return (
        spark.readStream.schema(src.FEED_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _start(df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, on disk, as the distinct rows of a large feed don't fit in memory.

    A query reads the settings when it starts. One that goes on from a
    checkpoint keeps the store that it began with.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return _start(
        df,
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True),
    )


def _await(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _quarantine(stream: DataFrame) -> DataFrame:
    return stream.withColumn("reason", src.invalid_reason()).where(F.col("reason").isNotNull())


def run_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append valid rows (typed, untouched) and quarantine invalid ones, exactly once."""
    valid = stream.where(src.invalid_reason().isNull()).withColumn("date", C.iso_day("date")).select(*src.FEED_COLUMNS)
    _await([
        _file_sink(valid, f"{out_dir}/valid", f"{checkpoint_dir}/valid", "ingest_valid"),
        _file_sink(_quarantine(stream), f"{out_dir}/quarantine", f"{checkpoint_dir}/quarantine", "ingest_quarantine"),
    ])


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a file sink (its metadata log lists only committed files)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def distinct_rows_stream(stream: DataFrame) -> DataFrame:
    """Valid, clamped rows, each distinct value row once however late it arrives."""
    rows = clean.clamp_negative_counts(stream.where(src.invalid_reason().isNull()).withColumn("date", C.iso_day("date")))
    return rows.select(*clean.DEDUPED_COLUMNS).dropDuplicates(list(clean.DEDUPED_COLUMNS))


def run_dedupe(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Merge arriving rows into the table of distinct clamped valid rows."""
    _await([
        _file_sink(distinct_rows_stream(stream), f"{out_dir}/distinct", f"{checkpoint_dir}/distinct", "dedupe"),
        _file_sink(_quarantine(stream), f"{out_dir}/quarantine", f"{checkpoint_dir}/quarantine", "dedupe_quarantine"),
    ])


def _change_log(agg: DataFrame, log_dir: str, checkpoint: str, name: str) -> StreamingQuery:
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(log_dir)

    return _start(
        agg,
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(append)
        .trigger(availableNow=True),
    )


def latest(spark: SparkSession, log_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current result table: for each key, its row from the latest batch."""
    try:
        log = spark.read.parquet(log_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH)


DAILY_SCHEMA = "station_id long, date date, rows long, guest_users long, registered_users long"


def run_daily_totals(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep daily counts per station current; late rows update earlier days."""
    agg = distinct_rows_stream(stream).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("guest_users").alias("guest_users"),
        F.sum("registered_users").alias("registered_users"),
    )
    _await([_change_log(agg, f"{out_dir}/daily_changes", f"{checkpoint_dir}/daily", "daily_totals")])


def daily_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(spark, f"{out_dir}/daily_changes", ["station_id", "date"], DAILY_SCHEMA)


STATION_HOUR_SCHEMA = ("city_code string, date_time timestamp_ntz, station_id long, rows long, "
                       "guest_users long, registered_users long")


def run_city_hourly(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep per station-hour sums current; city-hour totals are rolled up from them.

    A streaming aggregate cannot count distinct stations, so the stream keeps
    one row per (city, hour, station) and the city totals are one grouped read.
    """
    rows = distinct_rows_stream(stream).withColumn("date_time", C.hour_start("date", "hr"))
    agg = rows.groupBy("city_code", "date_time", "station_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("guest_users").alias("guest_users"),
        F.sum("registered_users").alias("registered_users"),
    )
    _await([_change_log(agg, f"{out_dir}/station_hour_changes", f"{checkpoint_dir}/city_hourly", "city_hourly")])


def city_hourly_table(spark: SparkSession, out_dir: str, cities: DataFrame) -> DataFrame:
    per_station = latest(spark, f"{out_dir}/station_hour_changes", ["city_code", "date_time", "station_id"],
                         STATION_HOUR_SCHEMA)
    city = per_station.groupBy("city_code", "date_time").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("rows").alias("rows"),
        F.sum("guest_users").alias("guest_users"), F.sum("registered_users").alias("registered_users"),
    )
    return city.join(cities.select("city_code", "city_name", "region_name"), "city_code", "left").select(
        "city_code", "date_time", "city_name", "region_name", "stations", "rows", "guest_users", "registered_users"
    )


RAW_QUALITY_SCHEMA = ("station_id long, rows long, invalid_rows long, negative_guest long, negative_registered long, "
                      "null_weather long, late_rows long, first_hour timestamp_ntz, last_hour timestamp_ntz")


def run_feed_quality(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep per-station defect counts current with three update-mode aggregates."""
    valid = C.is_valid_row()
    hour = F.when(valid, C.hour_start(C.iso_day("date"), "hr"))
    late = valid & (F.col("received_at") > F.timestamp_add("HOUR", F.lit(25), hour))
    raw = stream.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~valid).alias("invalid_rows"),
        F.count_if(F.col("guest_users") < 0).alias("negative_guest"),
        F.count_if(F.col("registered_users") < 0).alias("negative_registered"),
        F.count_if(F.col("weather").isNull()).alias("null_weather"),
        F.count_if(late).alias("late_rows"), F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"),
    )
    distinct_all = stream.dropDuplicates(list(src.FEED_COLUMNS)).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    per_hour = distinct_rows_stream(stream).groupBy("station_id", "date", "hr").agg(F.count(F.lit(1)).alias("n"))
    _await([
        _change_log(raw, f"{out_dir}/raw_changes", f"{checkpoint_dir}/raw", "quality_raw"),
        _change_log(distinct_all, f"{out_dir}/distinct_changes", f"{checkpoint_dir}/distinct", "quality_distinct"),
        _change_log(per_hour, f"{out_dir}/hour_changes", f"{checkpoint_dir}/hours", "quality_hours"),
    ])


def feed_quality_table(spark: SparkSession, out_dir: str, stations: DataFrame) -> DataFrame:
    raw = latest(spark, f"{out_dir}/raw_changes", ["station_id"], RAW_QUALITY_SCHEMA)
    distinct = latest(spark, f"{out_dir}/distinct_changes", ["station_id"], "station_id long, distinct_rows long")
    hours = latest(spark, f"{out_dir}/hour_changes", ["station_id", "date", "hr"],
                   "station_id long, date date, hr int, n long")
    conflicts = hours.groupBy("station_id").agg(F.count_if(F.col("n") >= 2).alias("conflict_hours"))
    registry = stations.select("station_id").distinct().withColumn("in_registry", F.lit(True))
    out = raw.join(distinct, "station_id", "left").join(conflicts, "station_id", "left").join(registry, "station_id", "left")
    return out.select(
        "station_id", "rows", "invalid_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"),
        F.coalesce("conflict_hours", F.lit(0)).cast("bigint").alias("conflict_hours"),
        "negative_guest", "negative_registered", "null_weather", "late_rows",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"), "first_hour", "last_hour",
    )
