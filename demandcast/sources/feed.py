"""The raw hourly feed: declared schema, readers, validation and sinks.

The feed is read with an explicit schema (never inferred), so a malformed file
fails loudly instead of silently changing column types.  ``ingest_raw_feed``
splits it into typed valid rows and a quarantine of invalid rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions import columns as C

FEED_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hr", T.IntegerType()),
        T.StructField("weather", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like_temperature", T.DoubleType()),
        T.StructField("relative_humidity", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("psi", T.DoubleType()),
        T.StructField("guest_users", T.LongType()),
        T.StructField("registered_users", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)
# Valid rows carry ``date`` as a DATE.
VALID_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()) if f.name == "date" else f for f in FEED_SCHEMA.fields]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city_code", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("climate", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

# Hyphenated headers of the original CSV export and their snake-case names.
HYPHENATED_NAMES = {
    "feels-like-temperature": "feels_like_temperature",
    "relative-humidity": "relative_humidity",
    "guest-users": "guest_users",
    "registered-users": "registered_users",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed table ``hourly_usage`` of a folder, with the declared schema."""
    return read_table(spark, folder, "hourly_usage", FEED_SCHEMA)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations", STATIONS_SCHEMA)


def read_cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cities", CITIES_SCHEMA)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Snake-case the hyphenated headers of a CSV export; other names stay."""
    mapping = HYPHENATED_NAMES if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as headed CSV (no index column)."""
    df.write.mode(mode).option("header", True).csv(path)


def invalid_reason() -> Column:
    """Why a feed row cannot be used, or null when it can."""
    return (
        F.when(F.col("date").isNull(), F.lit("date missing"))
        .when(C.iso_day("date").isNull(), F.lit("date not an ISO day"))
        .when(F.col("hr").isNull(), F.lit("hour missing"))
        .when(~F.col("hr").between(0, 23), F.lit("hour outside 0-23"))
    )


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid feed rows, every column as delivered except ``date`` typed as DATE."""
    return feed.where(C.is_valid_row()).withColumn("date", C.iso_day("date"))


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Invalid feed rows, untouched, with the reason they were set aside."""
    return feed.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def ingest_raw_feed(feed: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Split the feed into typed valid rows and a quarantine table.

    With ``out_dir`` the valid rows are written as Parquet partitioned by
    ``date`` under ``out_dir/valid`` and the quarantine under
    ``out_dir/quarantine``; the returned counts report rows in and out.
    """
    tagged = feed.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("date", C.iso_day("date"))
    valid = valid.select(*FEED_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull())
    counts: dict = {}
    if out_dir is not None:
        base = out_dir.rstrip("/")
        # Days are gathered into few files, and a day too large for one task is split.
        valid.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(f"{base}/valid")
        quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
        spark = feed.sparkSession
        valid = spark.read.schema(VALID_SCHEMA).parquet(f"{base}/valid").select(*FEED_COLUMNS)
        quarantine = spark.read.parquet(f"{base}/quarantine")
        totals = feed.agg(F.count(F.lit(1)).alias("n"), F.count_if(invalid_reason().isNull()).alias("v")).first()
        counts = {"rows_in": totals["n"], "valid_rows": totals["v"], "quarantined_rows": totals["n"] - totals["v"]}
    return valid, {"quarantine": quarantine, **counts}
