"""Time-ordered splits: the chronological train/test cut and expanding folds.

Positions are 0-based per series.  The cut is taken on the raw valid rows
before any cleaning, so repeats count towards it; the test part reaches
``overlap`` rows back into the training part so its first day has lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.session import stored
from demandcast.sources.feed import FEED_COLUMNS, valid_rows

TRAIN, TEST = "train", "test"
ORDER_COLUMNS = ("date_time", "received_at", "city_code", *C.VALUE_COLUMNS)


def _numbered(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in time order among those of equal ``keys``, whose number is ``n``.

    Identical rows are merged before a group is sorted and dealt out again
    afterwards, so a flood of re-sent rows doesn't meet in one task.
    """
    merged = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("date_time", C.hour_start("date", "hr"))
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy(*[F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]).rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumns({"_end": F.sum("_copies").over(so_far), "n": F.sum("_copies").over(whole)})
    places = F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1))
    return merged.withColumn("pos", places).drop("_copies", "_end")


def _cut(n: Column, frac: float) -> Column:
    return F.rint(n * F.lit(frac)).cast("bigint")


def split_positions(feed: DataFrame, frac: float = 0.8, overlap: int = 24, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Valid raw rows with ``pos``, ``n`` and ``cut`` per series, in time order."""
    return _numbered(valid_rows(feed), keys).withColumn("cut", _cut(F.col("n"), frac))


def split_membership(positions: DataFrame, overlap: int = 24) -> DataFrame:
    """One row per row and split it belongs to (overlap rows belong to both)."""
    member = F.array_compact(
        F.array(
            F.when(F.col("pos") < F.col("cut"), F.lit(TRAIN)),
            F.when(F.col("pos") >= F.greatest(F.col("cut") - overlap, F.lit(0)), F.lit(TEST)),
        )
    )
    return positions.withColumn("split", F.explode(member))


def chronological_split(feed: DataFrame, frac: float = 0.8, overlap: int = 24) -> DataFrame:
    """``station_id, pos, split, date_time, cut`` for every valid row and its split."""
    out = split_membership(split_positions(feed, frac, overlap), overlap)
    return out.select("station_id", "pos", "split", "date_time", "cut")


def _split_days(rows: DataFrame, frac: float, overlap: int) -> DataFrame:
    """Per station, the day on which the training part ends and the day on which the test part starts.

    ``cut`` and ``start`` are the positions at which they do, and ``cut_before``
    and ``start_before`` the numbers of rows before these days. A part that
    ends with the series has no such day.
    """
    days = rows.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("_rows"))
    station = Window.partitionBy("station_id")
    end = F.sum("_rows").over(station.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumns({"_end": end, "cut": _cut(F.sum("_rows").over(station), frac)})
    days = days.withColumns({"_before": F.col("_end") - F.col("_rows"), "start": F.greatest(F.col("cut") - overlap, F.lit(0))})
    found = []
    for place in ("cut", "start"):
        holds = (F.col("_before") <= F.col(place)) & (F.col(place) < F.col("_end"))
        found += [F.max(F.when(holds, F.col(c))).alias(f"{place}_{name}") for c, name in (("date", "day"), ("_before", "before"))]
    return days.groupBy(F.col("station_id").alias("_station"), "cut", "start").agg(*found)


def split_feed(feed: DataFrame, frac: float = 0.8, overlap: int = 24) -> DataFrame:
    """The valid raw feed rows of each split, as feed rows plus a ``split`` column.

    Passing the result to ``clean_series(..., keys=("split", "station_id"))``
    repairs both splits in one pass, each on its own rows alone.

    Only the rows of the two days on which a station's parts meet are sorted.
    All others belong to a part by their date, so they aren't shuffled.
    """
    rows = valid_rows(feed)
    days = stored(_split_days(rows, frac, overlap))  # one row per station, which Spark then knows to be small
    rows = rows.join(days, F.col("station_id").eqNullSafe(F.col("_station")))
    meets = F.coalesce(F.col("date").isin(F.col("cut_day"), F.col("start_day")), F.lit(False))

    train = F.col("cut_day").isNull() | (F.col("date") < F.col("cut_day"))
    parts = F.array_compact(F.array(F.when(train, F.lit(TRAIN)), F.when(F.col("date") > F.col("start_day"), F.lit(TEST))))
    by_date = rows.where(~meets).withColumn("split", F.explode(parts))
    before = F.when(F.col("date") == F.col("cut_day"), F.col("cut_before")).otherwise(F.col("start_before"))
    by_place = _numbered(rows.where(meets), ["station_id", "date"]).withColumn("pos", F.col("pos") + before)
    by_place = split_membership(by_place, overlap)
    return by_date.select("split", *FEED_COLUMNS).unionByName(by_place.select("split", *FEED_COLUMNS)).withColumn("date", F.col("date").cast("string"))


def expanding_folds(series: DataFrame, k: int = 3, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per series, ``k`` expanding-window folds over positions ``0..n-1``.

    With ``s = n // (k + 1)``, fold ``i`` validates ``[n - (k - i + 1)s, +s)``
    and trains on every earlier row.
    """
    sizes = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("s", F.floor(F.col("n") / (k + 1)))
    folds = sizes.where(F.col("s") > 0).select(*keys, "n", "s", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    start = F.col("n") - (F.lit(k) - F.col("fold") + 1) * F.col("s")
    return folds.select(
        *keys,
        F.col("fold").cast("int").alias("fold"),
        start.cast("bigint").alias("train_end"),
        start.cast("bigint").alias("val_start"),
        (start + F.col("s")).cast("bigint").alias("val_end"),
    )


def fold_rows(series: DataFrame, folds: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Rows tagged with each fold they serve: ``role`` is 'train' or 'validate'.

    A row joins the folds of its own series (a handful per series), and only
    the folds whose ranges contain it are kept.
    """
    joined = series.join(folds, list(keys))
    role = F.when(F.col("pos") < F.col("train_end"), F.lit("train")).when(
        (F.col("pos") >= F.col("val_start")) & (F.col("pos") < F.col("val_end")), F.lit("validate")
    )
    return joined.withColumn("role", role).where(F.col("role").isNotNull())


def fold_blocks(series: DataFrame, folds: DataFrame, keys: Sequence[str] = ("station_id",), short: int | None = None) -> DataFrame:
    """Rows with their ``block``: 0 before the first fold's validation rows, then the fold that validates them.

    So fold ``i`` trains on the blocks before ``i``, and no row is repeated.
    Series too short for folds are left out, or get ``short`` as their block. The
    starts are written, so that Spark knows how small they are and needn't
    shuffle ``series`` to join them.
    """
    starts = stored(folds.groupBy(*keys).agg(F.collect_list("val_start").alias("_starts")))
    begun = F.size(F.filter("_starts", lambda start: start <= F.col("pos")))
    if short is not None:
        begun = F.when(F.col("_starts").isNull(), F.lit(short)).otherwise(begun)
    return series.join(starts, list(keys), "inner" if short is None else "left").withColumn("block", begun).drop("_starts")


def row_slice(df: DataFrame, start: int, stop: int | None = None, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Rows at positions ``[start, stop)`` of each series (``pos`` must be present)."""
    cond = F.col("pos") >= start
    if stop is not None:
        cond = cond & (F.col("pos") < stop)
    return df.where(cond)


def drop_warmup(df: DataFrame, n: int = 24, position: str = "pos") -> DataFrame:
    """Rows from the ``n``-th position of their slice on (lags need ``n`` earlier rows)."""
    return df.where(F.col(position) >= n)


# DuckDB statement of the chronological split, for the tests.
CHRONOLOGICAL_SPLIT_SQL = """
WITH v AS (
  SELECT *, CAST(CAST(date AS DATE) AS TIMESTAMP) + hr * INTERVAL 1 HOUR AS date_time FROM hourly_usage
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
    AND hr BETWEEN 0 AND 23
), p AS (
  SELECT station_id, date_time,
         row_number() OVER (PARTITION BY station_id ORDER BY date_time, received_at, city_code NULLS FIRST,
           weather NULLS FIRST, temperature NULLS FIRST, feels_like_temperature NULLS FIRST,
           relative_humidity NULLS FIRST, windspeed NULLS FIRST, psi NULLS FIRST, guest_users NULLS FIRST,
           registered_users NULLS FIRST) - 1 AS pos,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM v
), c AS (SELECT *, CAST(round_even(0.8::DOUBLE * n, 0) AS BIGINT) AS cut FROM p)
SELECT station_id, pos, 'train' AS split, date_time, cut FROM c WHERE pos < cut
UNION ALL
SELECT station_id, pos, 'test' AS split, date_time, cut FROM c WHERE pos >= greatest(cut - 24, 0)
"""
