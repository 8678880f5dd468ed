"""Repair the raw feed into regular hourly series.

The repair runs per series (``keys``, by default ``("station_id",)``) in this
order: keep valid rows, clamp negative counts, drop exact repeats, lay the rows
on an hourly spine, remove sparse days, carry values forward, drop rows that
are still incomplete and normalise the weather text.

At scale the chain costs one hash aggregate that merges exact repeats
map-side (so a flood of re-sent copies never reaches one task), one hash
exchange on ``keys`` and two sorts inside each partition: gaps are found by
comparing each row with its predecessor in one ordered window, the missing
hours are generated from those gaps, and the day counts, forward fill and
positions share one sort order.  A series is bounded by its hours (8,760 a year), so a
partition holds whole series and no window ever needs all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.sources.feed import valid_rows

DEFAULT_KEYS = ("station_id",)
MIN_DAY_ROWS = 22


def _one_hour():
    return F.make_dt_interval(F.lit(0), F.lit(1))

DEDUPED_COLUMNS = (
    "station_id",
    "city_code",
    "date",
    "hr",
    *C.VALUE_COLUMNS,
)
DENSE_COLUMNS = ("station_id", "date_time", "date", "hr", "observed", *C.VALUE_COLUMNS)
SERIES_COLUMNS = ("station_id", "pos", "date_time", "date", "hr", "observed", *C.VALUE_COLUMNS)


def _key_list(keys: Sequence[str]) -> list[str]:
    keys = list(keys)
    return keys if "station_id" in keys else [*keys, "station_id"]


def clamp_negative_counts(feed: DataFrame, cols: Sequence[str] = C.COUNT_COLUMNS) -> DataFrame:
    """Every feed row with negative counts replaced by 0; nothing else changes."""
    return feed.withColumns({c: C.clamp_negative(c) for c in cols})


def valid_rows_only(feed: DataFrame) -> DataFrame:
    """Valid feed rows with their raw values (no clamping)."""
    return valid_rows(feed)


def clamped_valid_rows(feed: DataFrame) -> DataFrame:
    """Valid rows (typed ``date``) with clamped counts and their ``date_time``."""
    rows = clamp_negative_counts(valid_rows(feed))
    return rows.withColumn("date_time", C.hour_start("date", "hr"))


def dedupe_raw_rows(feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Valid, clamped rows with exact repeats (ignoring ``received_at``) removed.

    A hash aggregate on every column: repeats are merged map-side before the
    exchange, so the shuffle carries distinct rows only.
    """
    extra = [k for k in _key_list(keys) if k not in DEDUPED_COLUMNS]
    return clamped_valid_rows(feed).select(*extra, *DEDUPED_COLUMNS).distinct()


def hourly_spine(feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every hour from each series' first to last valid hour, inclusive."""
    keys = _key_list(keys)
    bounds = clamped_valid_rows(feed).groupBy(*keys).agg(
        F.min("date_time").alias("lo"), F.max("date_time").alias("hi")
    )
    spine = bounds.select(*keys, F.explode(F.sequence("lo", "hi", _one_hour())).alias("date_time"))
    return spine.withColumns({"date": F.to_date("date_time"), "hr": F.hour("date_time")})


def series_frame(
    feed: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    min_rows: int = MIN_DAY_ROWS,
) -> DataFrame:
    """Every densified row of every series, annotated with the repair decisions.

    Columns: the keys, ``date_time``, ``date``, ``hr``, ``observed``, the raw
    values, ``city_code``, ``day_rows`` (distinct observed rows on the day),
    ``sparse`` (day removed), ``fill_<col>`` (value after carrying forward),
    ``kept`` (row survives) and ``pos`` (position among kept rows, else null).
    """
    keys = _key_list(keys)
    # 1. Exact repeats are merged by a hash aggregate first: its map-side
    #    combine shrinks any flood of re-sent copies before a shuffle, so no
    #    series task ever receives them.
    rows = clamped_valid_rows(feed).select(*keys, "city_code", "date_time", *C.VALUE_COLUMNS).distinct()
    rank_cols = ["date_time", *C.VALUE_COLUMNS, "city_code"]

    # 2. Gaps: compare each distinct row's hour with its predecessor's.
    w_rows = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in rank_cols])
    rows = rows.withColumn("_prev_hour", F.lag("date_time").over(w_rows))

    # 3. One output row for the observation plus one per missing hour before it.
    after_previous = F.col("_prev_hour") + _one_hour()
    missing = F.sequence(after_previous, "date_time", _one_hour())
    hours = F.when(after_previous < F.col("date_time"), missing).otherwise(F.array("date_time"))
    dense = rows.select(*keys, "city_code", "date_time", *C.VALUE_COLUMNS, F.explode(hours).alias("_t"))
    observed = F.col("_t") == F.col("date_time")
    dense = dense.select(
        *keys,
        F.col("_t").alias("date_time"),
        F.to_date("_t").alias("date"),
        F.hour("_t").alias("hr"),
        observed.alias("observed"),
        *[F.when(observed, F.col(c)).alias(c) for c in [*C.VALUE_COLUMNS, "city_code"]],
    )

    # 4. Sparse days, forward fill and positions share one sort order.
    order = ["date", *rank_cols]
    dense = dense.sortWithinPartitions(*keys, *[F.col(c).asc_nulls_first() for c in order])
    w_day = Window.partitionBy(*keys, "date")
    dense = dense.withColumn("day_rows", F.count_if("observed").over(w_day))
    dense = dense.withColumn("sparse", F.col("day_rows").between(1, min_rows - 1))
    w_fill = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dense = dense.withColumns(
        {
            f"fill_{c}": F.last(F.when(~F.col("sparse"), F.col(c)), ignorenulls=True).over(w_fill)
            for c in C.VALUE_COLUMNS
        }
    )
    complete = None
    for c in C.VALUE_COLUMNS:
        ok = F.col(f"fill_{c}").isNotNull()
        complete = ok if complete is None else complete & ok
    dense = dense.withColumn("kept", ~F.col("sparse") & complete)
    dense = dense.withColumn(
        "pos", F.when(F.col("kept"), F.sum(F.col("kept").cast("long")).over(w_fill) - 1)
    )
    return dense


def densify_hourly(feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Distinct observed rows on the hourly spine; missing hours as null rows."""
    keys = _key_list(keys)
    extra = [k for k in keys if k != "station_id"]
    return series_frame(feed, keys).select(*extra, *DENSE_COLUMNS)


def drop_sparse_days(
    feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, min_rows: int = MIN_DAY_ROWS
) -> DataFrame:
    """Densified rows minus the days with 1 to ``min_rows - 1`` observed rows."""
    keys = _key_list(keys)
    extra = [k for k in keys if k != "station_id"]
    return series_frame(feed, keys, min_rows).where(~F.col("sparse")).select(*extra, *DENSE_COLUMNS)


def _kept_rows(frame: DataFrame, keys: Sequence[str], normalize: bool) -> DataFrame:
    extra = [k for k in keys if k != "station_id"]
    values = []
    for c in C.VALUE_COLUMNS:
        v = F.col(f"fill_{c}")
        if c == "weather" and normalize:
            v = C.normalize_weather(v)
        values.append(v.alias(c))
    return frame.where("kept").select(
        *extra, "station_id", "pos", "date_time", "date", "hr", "observed", *values
    )


def forward_fill_gaps(
    feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, min_rows: int = MIN_DAY_ROWS
) -> DataFrame:
    """Rows after sparse-day removal with nulls carried forward; incomplete rows dropped."""
    keys = _key_list(keys)
    return _kept_rows(series_frame(feed, keys, min_rows), keys, normalize=False)


def clean_series(
    feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, min_rows: int = MIN_DAY_ROWS
) -> DataFrame:
    """The repaired regular hourly series, one row per kept hour (and conflict)."""
    keys = _key_list(keys)
    return _kept_rows(series_frame(feed, keys, min_rows), keys, normalize=True)


def normalize_weather_values(feed: DataFrame) -> DataFrame:
    """Each distinct raw weather text with its category and row count."""
    return (
        feed.where(F.col("weather").isNotNull())
        .groupBy("weather")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("weather", C.normalize_weather("weather").alias("category"), "rows")
    )


def cleaning_audit(feed: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, min_rows: int = MIN_DAY_ROWS) -> DataFrame:
    """Per series, row counts through each repair stage, from raw to cleaned."""
    keys = _key_list(keys)
    hour = F.when(C.is_valid_row(), C.hour_start(C.iso_day("date"), "hr"))
    raw = feed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(C.is_valid_row()).alias("valid_rows"),
        (F.timestamp_diff("HOUR", F.min(hour), F.max(hour)) + 1).alias("spine_hours"),
    )
    stages = series_frame(feed, keys, min_rows).groupBy(*keys).agg(
        F.count_if("observed").alias("distinct_rows"),
        F.count_if("sparse").alias("removed_rows"),
        F.count_if(F.col("kept") & ~F.col("observed")).alias("filled_rows"),
        F.count_if("kept").alias("clean_rows"),
    )
    out = raw.join(stages, keys, "left")
    counts = ["distinct_rows", "spine_hours", "removed_rows", "filled_rows", "clean_rows"]
    return out.select(
        *keys, "raw_rows", "valid_rows", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


# DuckDB statements that state the repair independently, used by the tests.
# They read a view ``hourly_usage`` with the feed's columns.
REPAIR_CTES_SQL = """
WITH valid AS (
  SELECT station_id, city_code, CAST(date AS DATE) AS date, hr, weather, temperature,
         feels_like_temperature, relative_humidity, windspeed, psi,
         CASE WHEN guest_users < 0 THEN 0 ELSE guest_users END AS guest_users,
         CASE WHEN registered_users < 0 THEN 0 ELSE registered_users END AS registered_users
  FROM hourly_usage
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(date AS DATE) IS NOT NULL AND hr BETWEEN 0 AND 23
), deduped AS (
  SELECT DISTINCT * FROM valid
), obs AS (
  SELECT *, CAST(date AS TIMESTAMP) + hr * INTERVAL 1 HOUR AS date_time FROM deduped
), bounds AS (
  SELECT station_id, min(date_time) AS lo, max(date_time) AS hi FROM obs GROUP BY station_id
), spine AS (
  SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS date_time FROM bounds
), dense AS (
  SELECT s.station_id, s.date_time, CAST(s.date_time AS DATE) AS date, hour(s.date_time) AS hr,
         o.station_id IS NOT NULL AS observed, o.city_code, o.weather, o.temperature,
         o.feels_like_temperature, o.relative_humidity, o.windspeed, o.psi, o.guest_users, o.registered_users
  FROM spine s LEFT JOIN obs o ON o.station_id = s.station_id AND o.date_time = s.date_time
), day_rows AS (
  SELECT station_id, date, count(*) AS n FROM obs GROUP BY station_id, date
), unsparse AS (
  SELECT d.* FROM dense d LEFT JOIN day_rows r USING (station_id, date)
  WHERE coalesce(r.n, 0) = 0 OR r.n >= 22
), filled AS (
  SELECT station_id, date_time, date, hr, observed,
         row_number() OVER w AS ord,
         last_value(weather IGNORE NULLS) OVER w AS weather,
         last_value(temperature IGNORE NULLS) OVER w AS temperature,
         last_value(feels_like_temperature IGNORE NULLS) OVER w AS feels_like_temperature,
         last_value(relative_humidity IGNORE NULLS) OVER w AS relative_humidity,
         last_value(windspeed IGNORE NULLS) OVER w AS windspeed,
         last_value(psi IGNORE NULLS) OVER w AS psi,
         last_value(guest_users IGNORE NULLS) OVER w AS guest_users,
         last_value(registered_users IGNORE NULLS) OVER w AS registered_users
  FROM unsparse
  WINDOW w AS (PARTITION BY station_id ORDER BY date_time, weather NULLS FIRST, temperature NULLS FIRST,
               feels_like_temperature NULLS FIRST, relative_humidity NULLS FIRST, windspeed NULLS FIRST,
               psi NULLS FIRST, guest_users NULLS FIRST, registered_users NULLS FIRST, city_code NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), complete AS (
  SELECT * FROM filled
  WHERE weather IS NOT NULL AND temperature IS NOT NULL AND feels_like_temperature IS NOT NULL
    AND relative_humidity IS NOT NULL AND windspeed IS NOT NULL AND psi IS NOT NULL
    AND guest_users IS NOT NULL AND registered_users IS NOT NULL
), filled_rows AS (
  SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY ord) - 1 AS pos,
         date_time, date, hr, observed, weather, temperature, feels_like_temperature,
         relative_humidity, windspeed, psi, guest_users, registered_users
  FROM complete
), clean AS (
  SELECT station_id, pos, date_time, date, hr, observed,
         CASE WHEN contains('CLOUDY', upper(weather)) THEN 'CLOUDY'
              WHEN contains('CLEAR', upper(weather)) THEN 'CLEAR'
              WHEN contains('LIGHT SNOW/RAIN', upper(weather)) OR contains('HEAVY SNOW/RAIN', upper(weather)) THEN 'RAIN'
              ELSE upper(weather) END AS weather,
         temperature, feels_like_temperature, relative_humidity, windspeed, psi, guest_users, registered_users
  FROM filled_rows
)
"""

HOURLY_SPINE_SQL = REPAIR_CTES_SQL + """
SELECT station_id, date_time, CAST(date_time AS DATE) AS date, hour(date_time) AS hr FROM spine
"""

DEDUPE_RAW_ROWS_SQL = REPAIR_CTES_SQL + "SELECT * FROM deduped"

DENSIFY_HOURLY_SQL = REPAIR_CTES_SQL + """
SELECT station_id, date_time, date, hr, observed, weather, temperature, feels_like_temperature,
       relative_humidity, windspeed, psi, guest_users, registered_users FROM dense
"""

DROP_SPARSE_DAYS_SQL = REPAIR_CTES_SQL + """
SELECT station_id, date_time, date, hr, observed, weather, temperature, feels_like_temperature,
       relative_humidity, windspeed, psi, guest_users, registered_users FROM unsparse
"""

FORWARD_FILL_GAPS_SQL = REPAIR_CTES_SQL + "SELECT * FROM filled_rows"

CLEAN_SERIES_SQL = REPAIR_CTES_SQL + "SELECT * FROM clean"

CLAMP_NEGATIVE_COUNTS_SQL = """
SELECT station_id, city_code, date, hr, weather, temperature, feels_like_temperature, relative_humidity,
       windspeed, psi,
       CASE WHEN guest_users < 0 THEN 0 ELSE guest_users END AS guest_users,
       CASE WHEN registered_users < 0 THEN 0 ELSE registered_users END AS registered_users,
       received_at
FROM hourly_usage
"""

NORMALIZE_WEATHER_SQL = """
SELECT weather,
       CASE WHEN contains('CLOUDY', upper(weather)) THEN 'CLOUDY'
            WHEN contains('CLEAR', upper(weather)) THEN 'CLEAR'
            WHEN contains('LIGHT SNOW/RAIN', upper(weather)) OR contains('HEAVY SNOW/RAIN', upper(weather)) THEN 'RAIN'
            ELSE upper(weather) END AS category,
       count(*) AS rows
FROM hourly_usage WHERE weather IS NOT NULL GROUP BY weather
"""

CLEANING_AUDIT_SQL = REPAIR_CTES_SQL + """
, raw AS (
  SELECT station_id, count(*) AS raw_rows,
         count(*) FILTER (WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_cast(date AS DATE) IS NOT NULL AND hr BETWEEN 0 AND 23) AS valid_rows
  FROM hourly_usage GROUP BY station_id
)
SELECT r.station_id, r.raw_rows, r.valid_rows,
       coalesce((SELECT count(*) FROM obs o WHERE o.station_id = r.station_id), 0) AS distinct_rows,
       coalesce((SELECT count(*) FROM spine s WHERE s.station_id = r.station_id), 0) AS spine_hours,
       coalesce((SELECT count(*) FROM dense d WHERE d.station_id = r.station_id), 0)
         - coalesce((SELECT count(*) FROM unsparse u WHERE u.station_id = r.station_id), 0) AS removed_rows,
       coalesce((SELECT count(*) FROM clean c WHERE c.station_id = r.station_id AND NOT c.observed), 0) AS filled_rows,
       coalesce((SELECT count(*) FROM clean c WHERE c.station_id = r.station_id), 0) AS clean_rows
FROM raw r
"""
