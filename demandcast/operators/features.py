"""Model features: calendar attributes, fitted scaler, profile, dummies, interactions.

State (scaler, seasonal profile, vocabulary) is fitted on the training split
only and applied to both splits.  Scaler and profile are per series and are
joined on the series keys.  A category is one column with the number of its
level, marked as nominal: linear models expand it into sparse dummies, and
trees split on it as it is.  So the table is as wide for free-text weather
notes as for three kinds of weather, and the notes never reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.operators import clean, diagnostics, profile
from demandcast.session import stored

SCALED_COLUMNS = ("temperature", "feels_like_temperature", "relative_humidity", "windspeed", "psi")
SCALER_COLUMNS = (*SCALED_COLUMNS, "guest_users", "registered_users")
# Lag columns borrow the statistics of the count they lag.
LAG_SCALE_SOURCE = {"gs_user_lag": "guest_users", "reg_user_lag": "registered_users"}
ONE_HOT_FEATURES = ("hr", "day", "month", "weather", "daypart")
NUMERIC_ONE_HOT = ("hr", "day", "month")
INTERACTION_DAYPARTS = ("eve", "morn", "night", "postmid")
LABELS = (
    "guest_users",
    "registered_users",
    "target",
    "lg_reg_user",
    "lg_gs_user",
    "diff_lg_reg_user",
    "diff_lg_gs_user",
)


def calendar_features(series: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Weekday (Monday 0), month, daypart, weekend flag and calm/windy flag per row."""
    day = C.weekday("date_time")
    return series.select(
        *keys,
        "pos",
        "date_time",
        "hr",
        day.alias("day"),
        F.month("date_time").alias("month"),
        C.daypart("hr").alias("daypart"),
        C.weekend_flag(day).alias("weekend"),
        C.threshold_flag("windspeed", 0.0).alias("wind"),
    )


def fit_scaler(train_rows: DataFrame, keys: Sequence[str] = ("station_id",), cols: Sequence[str] = SCALER_COLUMNS) -> DataFrame:
    """Per series mean and population std over the distinct raw training tuples.

    Long form ``keys, column, n, mean, std``; a zero or missing std becomes 1
    and a missing mean 0, so applying the scaler never divides by zero.
    """
    tuples = train_rows.select(*keys, *cols).distinct()
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n__{c}"), F.avg(c).alias(f"m__{c}"), F.stddev_pop(c).alias(f"s__{c}")]
    wide = tuples.groupBy(*keys).agg(*aggs)
    structs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("n"),
                     F.col(f"m__{c}").alias("mean"), F.col(f"s__{c}").alias("std"))
            for c in cols
        ]
    )
    long = wide.select(*keys, F.inline(structs))
    return long.select(
        *keys,
        "column",
        "n",
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std")).alias("std"),
    )


def _wide_scaler(scaler: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return scaler.groupBy(*keys).agg(
        *[F.first(F.when(F.col("column") == c, F.col("mean")), ignorenulls=True).alias(f"_m_{c}") for c in cols],
        *[F.first(F.when(F.col("column") == c, F.col("std")), ignorenulls=True).alias(f"_s_{c}") for c in cols],
    )


def apply_scaler(rows: DataFrame, scaler: DataFrame, keys: Sequence[str] = ("station_id",),
                 mapping: dict[str, str] | None = None) -> DataFrame:
    """Standardise measures and lags with their series' training statistics.

    ``mapping`` names, for each column to scale, the scaler column whose
    statistics it uses.  Rows of series without statistics get nulls.
    """
    mapping = mapping or {**{c: c for c in SCALED_COLUMNS}, **LAG_SCALE_SOURCE}
    sources = sorted(set(mapping.values()))
    joined = rows.join(_wide_scaler(scaler, keys, sources), list(keys), "left")
    scaled = {c: (F.col(c) - F.col(f"_m_{src}")) / F.col(f"_s_{src}") for c, src in mapping.items()}
    out = joined.withColumns(scaled)
    return out.drop(*[f"_m_{s}" for s in sources], *[f"_s_{s}" for s in sources])


def scaled_rows(series: DataFrame, scaler: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Cleaned rows with scaled measures and lags plus the above-mean wind flag."""
    order = Window.partitionBy(*keys).orderBy("pos")
    lags = [F.lag(count, diagnostics.SEASON).over(order).alias(name) for name, count in LAG_SCALE_SOURCE.items()]
    rows = series.select(*keys, "pos", *SCALED_COLUMNS, *lags)
    out = apply_scaler(rows, scaler, keys)
    wind = F.when(F.col("windspeed").isNotNull(), F.when(F.col("windspeed") > 0, 1).otherwise(0))
    return out.withColumn("wind", wind.cast("int"))


def categories(series: DataFrame) -> DataFrame:
    """The calendar and weather categories of each row."""
    day, month = C.weekday("date_time").alias("day"), F.month("date_time").alias("month")
    return series.select("hr", day, month, "weather", C.daypart("hr").alias("daypart"))


def one_hot_vocabulary(train_calendar: DataFrame, features: Sequence[str] = ONE_HOT_FEATURES) -> DataFrame:
    """Sorted distinct levels of each feature with the lowest dropped, and dummy names.

    One pass: every row yields its ``(feature, level)`` pairs, which are
    reduced map-side to the distinct pairs. These few are written, as looking
    for the lowest would sort the pairs of all rows otherwise.
    """
    pairs = F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).cast("string").alias("level"),
            (F.col(f).cast("bigint") if f in NUMERIC_ONE_HOT else F.lit(None).cast("bigint")).alias("_num"),
        )
        for f in features
    ])
    levels = stored(train_calendar.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct())
    lowest = levels.groupBy("feature").agg(F.min(F.struct("_num", "level")).alias("lowest"))
    kept = levels.join(lowest, "feature").where(F.struct("_num", "level") > F.col("lowest"))
    return kept.select("feature", "level", F.concat(F.col("feature"), F.lit("_"), F.col("level")).alias("dummy"))


def number_levels(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` with the ``number`` of each level among those of its feature, from 0.

    Levels are sorted into ranges, numbered in each range, and moved on by the
    sizes of the ranges before it, so no task has to see all of them.
    """
    order = [F.col("feature"), F.expr("try_cast(level AS INT)"), F.col("level")]
    ranges = stored(vocabulary.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("feature", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("feature").orderBy("_range")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy("feature", "_range").orderBy(*order[1:])) - 1
    numbered = ranges.withColumn("_within", within).join(sizes.withColumn("_before", before), ["feature", "_range"])
    return numbered.select("feature", "level", "dummy", (F.col("_before") + F.col("_within")).alias("number"))


def _nominal(number: Column, levels: int, name: str) -> Column:
    """A category column for MLlib. All levels without a dummy share the last number, which gets none either."""
    levels = max(levels, 1)  # a feature with a single level still needs a dummy
    attribute = {"ml_attr": {"type": "nominal", "num_vals": levels + 1}}
    return F.coalesce(number, F.lit(levels)).cast("double").alias(name, metadata=attribute)


def one_hot(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """``rows`` with a nominal column for each category, such as ``hr_level``.

    ``levels`` is a numbered vocabulary. Its calendar levels, 48 at most, are
    looked up in the plan; weather, which may be free text, is joined.
    """
    sizes = {r["feature"]: r["count"] for r in levels.groupBy("feature").count().collect()}
    known = {f: [] for f in ONE_HOT_FEATURES}
    for r in levels.where(F.col("feature") != "weather").collect():
        known[r["feature"]] += [F.lit(r["level"]), F.lit(r["number"])]
    weather = levels.where(F.col("feature") == "weather").select(F.col("level").alias("weather"), F.col("number").alias("_weather"))
    numbers = {f: F.create_map(*pairs)[F.col(f).cast("string")] if pairs else F.lit(None) for f, pairs in known.items()}
    numbers["weather"] = F.col("_weather")
    nominal = [_nominal(number, sizes.get(f, 0), f"{f}_level") for f, number in numbers.items()]
    return rows.join(weather, "weather", "left").select(*rows.columns, *nominal)


def interactions(df: DataFrame, dayparts: Sequence[str] = INTERACTION_DAYPARTS) -> DataFrame:
    """Each daypart dummy times scaled humidity, scaled temperature and the weekend flag."""
    cols = {}
    for d in dayparts:
        dummy = F.when(F.col("daypart") == F.lit(d), 1.0).otherwise(0.0)
        cols[f"daypart_{d}_humd"] = dummy * F.col("relative_humidity")
        cols[f"daypart_{d}_temp"] = dummy * F.col("temperature")
        cols[f"daypart_{d}_weekend"] = dummy * F.col("weekend").cast("double")
    return df.withColumns(cols)


def interaction_columns(dayparts: Sequence[str] = INTERACTION_DAYPARTS) -> list[str]:
    return [f"daypart_{d}_{k}" for d in dayparts for k in ("humd", "temp", "weekend")]


def with_profile(rows: DataFrame, std_profile: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """``rows`` with the profile of their weekday-hour slot (``day`` and ``hr``).

    The slots of a series are gathered into one row, so the join is on the
    series keys alone. Rows that already lie together by series, as after its
    windows, are neither shuffled nor sorted again. A slot has one profile row.
    """
    slot = F.struct((F.col("day") * 24 + F.col("hr")).alias("slot"), F.struct(*profile.PROFILE_COLUMNS).alias("stats"))
    by_slot = std_profile.groupBy(*keys).agg(F.map_from_entries(F.collect_list(slot)).alias("_by_slot"))
    slots = by_slot.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(7 * 24 - 1)), lambda i: F.col("_by_slot")[i]).alias("_slots"))
    own = F.get("_slots", F.col("day") * 24 + F.col("hr"))
    return rows.join(slots, list(keys), "left").select(*rows.columns, *[own[c].alias(c) for c in profile.PROFILE_COLUMNS])


def attach_profile(series: DataFrame, std_profile: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Rows with the standardized training profile of their weekday-hour slot."""
    rows = series.select(*keys, "pos", C.weekday("date_time").alias("day"), "hr")
    prof = std_profile.select(*keys, "day", "hr", *profile.PROFILE_COLUMNS)
    out = rows.join(prof, [*keys, "day", "hr"], "left")
    return out.select(*keys, "pos", "day", "hr", *profile.PROFILE_COLUMNS)


@dataclass(frozen=True)
class FittedState:
    """Training-split state needed to build features for any split: scaler, profile and numbered vocabulary."""

    scaler: DataFrame
    std_profile: DataFrame
    levels: DataFrame


def fit_state(split_rows: DataFrame, train_clean: DataFrame) -> FittedState:
    """Scaler, standardized profile and vocabulary from the training split.

    They are written, so that they are computed once and Spark knows how small they are.
    """
    train_raw = split_rows.where(F.col("split") == "train").drop("split")
    scaler = fit_scaler(clean.valid_rows_only(train_raw))
    prof = profile.standardize_profile(profile.seasonal_profile(clean.dedupe_raw_rows(train_raw)))
    return FittedState(stored(scaler), stored(prof), stored(number_levels(one_hot_vocabulary(categories(train_clean)))))


#: Model inputs in a fixed order: numbers (profile, scaled measures, wind, interactions), then categories.
NUMERIC_FEATURES = (*profile.PROFILE_COLUMNS, *SCALED_COLUMNS, *LAG_SCALE_SOURCE, "wind", *interaction_columns())
NOMINAL_FEATURES = tuple(f"{f}_level" for f in ONE_HOT_FEATURES)
FEATURES = (*NUMERIC_FEATURES, *NOMINAL_FEATURES)


def build_features(series: DataFrame, state: FittedState, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Model table: cleaned rows with features and the seven labels.

    Also carries ``date_time`` and the 24-row lagged logs used to invert
    forecasts.  All steps are joins on the series keys and windows over them.
    """
    keys = list(keys)
    others = [k for k in keys if k != "station_id"]
    if others:  # so that the state, which is kept by station, joins without a second shuffle
        series = series.repartition("station_id")
    w = Window.partitionBy("station_id", *others).orderBy("pos")
    day = C.weekday("date_time")
    rows = series.withColumns(
        {"day": day, "month": F.month("date_time"), "daypart": C.daypart("hr"), "weekend": C.weekend_flag(day)}
    )
    lg_reg, lg_gs = C.log_demand("registered_users"), C.log_demand("guest_users")
    rows = rows.withColumns(
        {
            "gs_user_lag": F.lag("guest_users", 24).over(w).cast("double"),
            "reg_user_lag": F.lag("registered_users", 24).over(w).cast("double"),
            "target": F.col("guest_users") + F.col("registered_users"),
            "lg_reg_user": lg_reg,
            "lg_gs_user": lg_gs,
            "lag_lg_reg_user": F.lag(lg_reg, 24).over(w),
            "lag_lg_gs_user": F.lag(lg_gs, 24).over(w),
        }
    )
    rows = rows.withColumns(
        {
            "diff_lg_reg_user": F.col("lg_reg_user") - F.col("lag_lg_reg_user"),
            "diff_lg_gs_user": F.col("lg_gs_user") - F.col("lag_lg_gs_user"),
        }
    )
    rows = with_profile(rows, state.std_profile)  # after the windows, so that these sort narrow rows
    rows = rows.withColumns({c: F.col(c).cast("double") for c in SCALED_COLUMNS})
    rows = apply_scaler(rows, state.scaler, ["station_id"])
    rows = rows.withColumn("wind", F.when(F.col("windspeed") > 0, 1).otherwise(0))
    rows = interactions(one_hot(rows, state.levels))
    return rows.select(*keys, "pos", "date_time", *FEATURES, *LABELS, "lag_lg_reg_user", "lag_lg_gs_user")


def align_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with ``like``'s columns in ``like``'s order: missing ones as typed 0, extras dropped.

    With one training vocabulary both splits already share a schema; this
    aligns tables built elsewhere (an older model table, say).
    """
    have = set(df.columns)
    cols = []
    for name, dtype in like.dtypes:
        cols.append(F.col(name) if name in have else F.lit(0).cast(dtype).alias(name))
    return df.select(*cols)


def _clean_sql(select: str) -> str:
    return clean.REPAIR_CTES_SQL + select


# DuckDB statement of the calendar attributes, for the tests.
CALENDAR_FEATURES_SQL = _clean_sql("""
SELECT station_id, pos, date_time, hr, isodow(date_time) - 1 AS day, month(date_time) AS month,
       CASE WHEN hr BETWEEN 6 AND 10 THEN 'morn' WHEN hr BETWEEN 11 AND 15 THEN 'aftern'
            WHEN hr BETWEEN 16 AND 20 THEN 'eve' WHEN hr BETWEEN 21 AND 23 OR hr = 0 THEN 'night'
            WHEN hr BETWEEN 1 AND 5 THEN 'postmid' END AS daypart,
       CASE WHEN isodow(date_time) - 1 IN (5, 6) THEN 1 ELSE 0 END AS weekend,
       CASE WHEN windspeed > 0 THEN 1 ELSE 0 END AS wind
FROM clean
""")
