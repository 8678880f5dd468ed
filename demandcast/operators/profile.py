"""Profiles of the feed and of the repaired series.

Column-wise reports unpivot the measures into ``(column, value)`` rows so one
aggregate serves every column; grouped reports aggregate with partial
(map-side) combination before the shuffle.  Exact quantiles come from the
frequency tables of ``demandcast.operators.stats``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.operators.stats import exact_quantiles, frequency_table, quantile_column
from demandcast.sources.feed import FEED_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)
PROFILE_STATS = ("mean", "median", "std", "min", "max", "25th", "75th")
PROFILE_PREFIXES = (("guest_users", "guest"), ("registered_users", "register"))
PROFILE_COLUMNS = tuple(f"{p}_{s}" for _, p in PROFILE_PREFIXES for s in PROFILE_STATS)
CORRELATION_COLUMNS = ("hr",) + C.VALUE_COLUMNS[1:]


def unpivot_measures(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column") -> DataFrame:
    """Long form ``ids + (name, value)`` with every measure cast to DOUBLE."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), name, "value"
    )


def summary_stats(feed: DataFrame, cols: Sequence[str] = C.NUMERIC_FEED_COLUMNS, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column's non-null values.

    Quartiles are exact by default; ``approx_accuracy`` switches them to
    ``percentile_approx`` (rank error about ``1 / accuracy``) for feeds whose
    columns have too many distinct values for a frequency table.
    """
    long = unpivot_measures(feed, [], cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = [
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approx_accuracy:
        stats = long.groupBy("column").agg(
            *moments, F.percentile_approx("value", list(QUARTILES), approx_accuracy).alias("_q")
        )
        stats = stats.withColumns({f"p{int(q * 100)}": F.col("_q")[i] for i, q in enumerate(QUARTILES)})
    else:
        stats = long.groupBy("column").agg(*moments)
        quart = exact_quantiles(frequency_table(long, ["column"], "value"), ["column"], "value", QUARTILES)
        quart = quart.select(
            "column", *[F.col(quantile_column(q)).alias(f"p{int(q * 100)}") for q in QUARTILES]
        )
        stats = stats.join(quart, "column", "left")
    present = feed.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = present.join(stats, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def null_counts(feed: DataFrame) -> DataFrame:
    """Null and non-null counts of every column; a floating NaN counts as null."""
    dtypes = dict(feed.dtypes)
    aggs = []
    for c in feed.columns:
        missing = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(c))
    totals = feed.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = totals.unpivot(["_rows"], list(feed.columns), "column", "nulls")
    return long.select("column", "nulls", (F.col("_rows") - F.col("nulls")).alias("non_nulls"))


def negative_counts(feed: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per series: rows, rows with negative guest or registered counts, smallest counts."""
    return feed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("guest_users") < 0).alias("negative_guest"),
        F.count_if(F.col("registered_users") < 0).alias("negative_registered"),
        F.min("guest_users").alias("min_guest"),
        F.min("registered_users").alias("min_registered"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each distinct value, with its share of all rows and its rank.

    The grouped table has one row per distinct value, so the share and rank
    windows run over that small table only.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    ranking = Window.orderBy(F.desc("rows"), F.col(col).asc())
    return counts.select(
        col,
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.row_number().over(ranking).cast("int").alias("rank"),
    )


def day_coverage_histogram(deduped: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """How many days of each series have k distinct observed rows, and their share."""
    per_day = deduped.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("k"))
    hist = per_day.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("days"))
    return hist.withColumn("share", F.col("days") / F.sum("days").over(Window.partitionBy(*keys)))


def daily_totals(series: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Daily sums of the hourly counts with their natural logs (null for a zero day)."""
    daily = series.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("guest_users").alias("guest_users"),
        F.sum("registered_users").alias("registered_users"),
    )
    return daily.withColumns(
        {
            "total": F.col("guest_users") + F.col("registered_users"),
            "lg_guest": C.positive_log("guest_users"),
            "lg_registered": C.positive_log("registered_users"),
        }
    )


def seasonal_profile(deduped: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per series, weekday and hour: mean, median, sample std, min, max and quartiles.

    A slot holds one value per week of the span, so its exact percentiles are
    computed in place.
    """
    rows = deduped.withColumn("day", C.weekday("date"))
    aggs = []
    for src, prefix in PROFILE_PREFIXES:
        x = F.col(src).cast("double")
        pct = F.percentile(x, [0.5, 0.25, 0.75])
        aggs += [
            F.avg(x).alias(f"{prefix}_mean"),
            pct.alias(f"_{prefix}_pct"),
            F.stddev_samp(x).alias(f"{prefix}_std"),
            F.min(x).alias(f"{prefix}_min"),
            F.max(x).alias(f"{prefix}_max"),
        ]
    prof = rows.groupBy(*keys, "day", "hr").agg(*aggs)
    out = [*keys, "day", "hr"]
    for _, prefix in PROFILE_PREFIXES:
        pct = F.col(f"_{prefix}_pct")
        out += [
            F.col(f"{prefix}_mean"),
            pct[0].alias(f"{prefix}_median"),
            F.col(f"{prefix}_std"),
            F.col(f"{prefix}_min"),
            F.col(f"{prefix}_max"),
            pct[1].alias(f"{prefix}_25th"),
            pct[2].alias(f"{prefix}_75th"),
        ]
    return prof.select(*out)


def standardize_profile(profile: DataFrame, keys: Sequence[str] = ("station_id",), cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Z-score each statistic across the series' own slots (population std; 0 becomes 1)."""
    w = Window.partitionBy(*keys)
    scaled = {}
    for c in cols:
        sd = F.stddev_pop(c).over(w)
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        scaled[c] = (F.col(c) - F.avg(c).over(w)) / sd
    return profile.withColumns(scaled)


def log_demand_slot_stats(series: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Mean, sample std, min and max of log demand per series, weekday and hour."""
    rows = series.withColumns(
        {
            "day": C.weekday("date_time"),
            "_y_reg": C.log_demand("registered_users"),
            "_y_gs": C.log_demand("guest_users"),
        }
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    for y, p in (("_y_reg", "reg"), ("_y_gs", "gs")):
        aggs += [
            F.avg(y).alias(f"{p}_mean"),
            F.stddev_samp(y).alias(f"{p}_std"),
            F.min(y).alias(f"{p}_min"),
            F.max(y).alias(f"{p}_max"),
        ]
    return rows.groupBy(*keys, "day", "hr").agg(*aggs)


def attach_slot_stats(series: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Each row with its weekday-hour slot's log-demand statistics (a window, no join)."""
    rows = series.withColumns({"day": C.weekday("date_time"), "y": C.log_demand("registered_users")})
    w = Window.partitionBy(*keys, "day", "hr")
    return rows.select(
        *keys,
        "pos",
        "day",
        "hr",
        C.daypart("hr").alias("daypart"),
        "y",
        F.avg("y").over(w).alias("slot_mean"),
        F.stddev_samp("y").over(w).alias("slot_std"),
        F.min("y").over(w).alias("slot_min"),
        F.max("y").over(w).alias("slot_max"),
    )


def correlation_matrix(deduped: DataFrame, keys: Sequence[str] = ("station_id",), cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Per series, Pearson r of each column pair over pair-complete rows (lower triangle).

    All 28 pairs are computed in one aggregate per series; r is null for fewer
    than two rows or a constant column.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[:i]:
            tag = f"{a}__{b}"
            xa = F.when(F.col(b).isNotNull(), F.col(a).cast("double"))
            xb = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
            const = (F.min(xa) == F.max(xa)) | (F.min(xb) == F.max(xb))
            n = F.count(xa)
            r = F.when((n >= 2) & ~const, F.least(F.greatest(C.correlation(xa, xb), F.lit(-1.0)), F.lit(1.0)))
            aggs += [n.alias(f"n__{tag}"), r.alias(f"r__{tag}")]
            pairs.append((a, b, tag))
    wide = deduped.groupBy(*keys).agg(*aggs)
    structs = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                F.col(f"n__{tag}").alias("n"), F.col(f"r__{tag}").alias("r"),
            )
            for a, b, tag in pairs
        ]
    )
    return wide.select(*keys, F.inline(structs))


def _bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Global min and max of each column: one aggregate row, read on the driver."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def _bin_expr(c: str, lo: float | None, hi: float | None, bins: int):
    if lo is None:
        return F.lit(None).cast("int"), None
    width = (float(hi) - float(lo)) / bins
    if width == 0:
        return F.when(F.col(c).isNotNull(), F.lit(0)), 0.0
    b = F.floor((F.col(c).cast("double") - F.lit(float(lo))) / F.lit(width))
    return F.least(b, F.lit(bins - 1)).cast("int"), width


def histogram(series: DataFrame, cols: Sequence[str] = C.VALUE_COLUMNS[1:], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column over all rows; empty bins included."""
    bounds = _bounds(series, cols)
    binned = []
    for c in cols:
        expr, _ = _bin_expr(c, *bounds[c], bins)
        binned.append(F.struct(F.lit(c).alias("column"), expr.alias("bin")))
    counts = (
        series.select(F.inline(F.array(*binned)))
        .where(F.col("bin").isNotNull())
        .groupBy("column", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spark = series.sparkSession
    grid_rows = []
    for c in cols:
        lo, hi = bounds[c]
        width = None if lo is None else (float(hi) - float(lo)) / bins
        grid_rows.append((c, None if lo is None else float(lo), width))
    grid = spark.createDataFrame(grid_rows, "column string, lo double, w double").select(
        "column", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    out = grid.join(counts, ["column", "bin"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    n = F.sum("rows").over(Window.partitionBy("column"))
    return out.select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lo_edge"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("hi_edge"),
        "rows",
        F.when(F.col("w") > 0, F.col("rows") / (n * F.col("w"))).alias("density"),
    )


def demand_distribution(rows: DataFrame, most_bins: int = 50) -> DataFrame:
    """Histograms of hourly guest and registered rentals, plain and as ln(count + 0.1), in bins chosen from the data.

    Bins are ``2 iqr / n^(1/3)`` wide (Freedman and Diaconis' rule), and
    ``most_bins`` at most. On the log scale a missing count is 0. Rows are
    reduced to distinct values first, from which quartiles and bins follow.
    """
    scales = F.array(*[
        F.struct(F.lit(c).alias("user"), F.lit(scale).alias("scale"), x.cast("double").alias("x"))
        for c in C.COUNT_COLUMNS
        for scale, x in (("count", F.col(c)), ("log", F.coalesce(C.log_demand(c), F.lit(0.0))))
    ])
    by = ["user", "scale"]
    reduced = rows.groupBy(*C.COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    values = reduced.select("rows", F.inline(scales)).where("x IS NOT NULL").groupBy(*by, "x").agg(F.sum("rows").alias("cnt"))
    quartiles = exact_quantiles(values, by, "x", (0.0, 0.25, 0.75, 1.0))
    lo, q1, q3, hi = [F.col(quantile_column(q)) for q in (0.0, 0.25, 0.75, 1.0)]
    by_width = F.ceil((hi - lo) / (2 * (q3 - q1) / F.pow("n", F.lit(1 / 3))))
    bins = F.when(hi == lo, 1).when(q3 == q1, F.floor(F.sqrt("n"))).otherwise(by_width)
    shape = quartiles.select(*by, "n", lo.alias("lo"), hi.alias("hi"), F.least(bins, F.lit(most_bins)).cast("int").alias("k"))
    shape = shape.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("k"))
    place = F.when(F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.col("k") - 1)).otherwise(0)
    counts = values.join(shape, by).groupBy(*by, place.cast("int").alias("bin")).agg(F.sum("cnt").alias("rows"))
    grid = shape.select("*", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin")).join(counts, [*by, "bin"], "left")
    filled = F.coalesce("rows", F.lit(0)).cast("bigint")
    return grid.select(
        *by, "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lo_edge"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("hi_edge"),
        filled.alias("rows"),
        F.when(F.col("w") > 0, filled / (F.col("n") * F.col("w"))).alias("density"),
    )


def slot_mean_vs_spread(slots: DataFrame) -> DataFrame:
    """Per station, user and daypart, the line of a slot's mean log demand on its standard deviation.

    ``slots`` has the rows of :func:`log_demand_slot_stats`; each weighs as
    many rows as it sums up. Means and deviations are rounded to 9 decimals.
    """
    users = F.array(*[
        F.struct(F.lit(user).alias("user"), F.round(f"{p}_std", 9).alias("x"), F.round(f"{p}_mean", 9).alias("y"))
        for user, p in (("registered_users", "reg"), ("guest_users", "gs"))
    ])
    by = ["station_id", "user", "daypart"]
    rows = slots.select("station_id", C.daypart("hr").alias("daypart"), "n", F.inline(users)).where("x IS NOT NULL")
    group = Window.partitionBy(*by)
    centred = {f"d{v}": F.col(v) - F.sum(F.col("n") * F.col(v)).over(group) / F.sum("n").over(group) for v in ("x", "y")}
    varied = {f"{v}_varies": F.min(v).over(group) < F.max(v).over(group) for v in ("x", "y")}
    sums = rows.withColumns({**centred, **varied}).groupBy(*by).agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("n").alias("rows"),
        *[F.sum(F.col("n") * F.col(f"d{a}") * F.col(f"d{b}")).alias(f"s{a}{b}") for a, b in ("xx", "xy", "yy")],
        *[(F.sum(F.col("n") * F.col(v)) / F.sum("n")).alias(f"mean_{v}") for v in ("x", "y")],
        *[F.first(f"{v}_varies").alias(f"{v}_varies") for v in ("x", "y")],
    )
    slope = F.when(F.col("x_varies"), F.col("sxy") / F.col("sxx"))
    r2 = F.when(F.col("x_varies") & F.col("y_varies"), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return sums.select(
        *by, "slots", F.col("rows").alias("n"), slope.alias("slope"), (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"), r2.alias("r2")
    )


def pair_density(series: DataFrame, cols: Sequence[str] = C.MEASURE_COLUMNS, hue: str = "weather", bins: int = 10) -> DataFrame:
    """Joint bin counts of each pair of measures per category.

    Rows are first reduced to counts per category and bin tuple, and only that
    reduced table is expanded into the pairs.
    """
    bounds = _bounds(series, cols)
    binned = series.select(hue, *[_bin_expr(c, *bounds[c], bins)[0].alias(f"b_{c}") for c in cols])
    cells = binned.groupBy(hue, *[f"b_{c}" for c in cols]).agg(F.count(F.lit(1)).alias("cnt"))
    pairs = [
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                 F.col(f"b_{a}").alias("bin_a"), F.col(f"b_{b}").alias("bin_b"))
        for i, a in enumerate(cols) for b in cols[i + 1:]
    ]
    exploded = cells.select(hue, "cnt", F.inline(F.array(*pairs)))
    return exploded.groupBy(hue, "measure_a", "measure_b", "bin_a", "bin_b").agg(F.sum("cnt").alias("rows"))


def kernel_density(series: DataFrame, keys: Sequence[str] = ("station_id",), points: int = 101) -> DataFrame:
    """Per series, Gaussian kernel density of log registered demand on an even grid.

    Bandwidth ``s * n^(-1/5)``.  Rows are reduced to the distinct counts of a
    series with their multiplicities (an hourly count takes few values), and
    each grid point folds over that short list with a higher-order function,
    so no row-by-grid pairs are materialised.
    """
    y = C.log_demand("registered_users")
    freq = series.groupBy(*keys, "registered_users").agg(F.count(F.lit(1)).alias("cnt"))
    freq = freq.select(*keys, F.struct(y.alias("y"), F.col("cnt").cast("double").alias("cnt")).alias("v"))
    values = freq.groupBy(*keys).agg(F.collect_list("v").alias("vals"))
    stats = series.withColumn("y", y).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("y").alias("s"), F.min("y").alias("lo"), F.max("y").alias("hi")
    )
    grid = stats.join(values, list(keys)).select(
        *keys, "n", "s", "lo", "hi", "vals", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    )
    grid = grid.withColumns(
        {"x": F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(points - 1),
         "h": F.col("s") * F.pow(F.col("n"), F.lit(-0.2))}
    )

    def add(acc, v):
        z = (F.col("x") - v["y"]) / F.col("h")
        return acc + v["cnt"] * F.exp(-z * z / 2)

    total = F.aggregate("vals", F.lit(0.0), add)
    return grid.select(
        *keys,
        F.col("i").cast("int").alias("i"),
        "x",
        F.when(F.col("s").isNotNull() & (F.col("s") > 0),
               total / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def box_stats(series: DataFrame, groupings: Sequence[str] = ("month", "day", "hr"), measures: Sequence[str] = C.COUNT_COLUMNS, approx_accuracy: int | None = None, value_type: str = "int") -> DataFrame:
    """Box-plot numbers per grouping value and measure; ``value_type`` is the type of ``value``.

    Exact mode uses the frequency table of each (grouping, value, measure);
    ``approx_accuracy`` uses ``percentile_approx`` instead.  Whiskers and
    outliers follow exactly from the returned quartiles.
    """
    rows = series.withColumns({"month": F.month("date_time"), "day": C.weekday("date_time"), "hr": F.col("hr")})
    tagged = rows.select(
        F.inline(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).cast(value_type).alias("value")) for g in groupings])),
        *measures,
    )
    long = tagged.unpivot(["grouping", "value"], list(measures), "measure", "x")
    groups = ["grouping", "value", "measure"]
    freq = frequency_table(long, groups, "x")
    if approx_accuracy:
        q = long.groupBy(*groups).agg(F.percentile_approx("x", list(QUARTILES), approx_accuracy).alias("_q"))
        q = q.select(*groups, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("q1", "median", "q3"))])
    else:
        q = exact_quantiles(freq, groups, "x", QUARTILES).select(
            *groups,
            F.col(quantile_column(0.25)).alias("q1"),
            F.col(quantile_column(0.5)).alias("median"),
            F.col(quantile_column(0.75)).alias("q3"),
        )
    # Values below ``lower`` are exactly those below the lower fence (and
    # likewise above), so moments, whiskers and outliers share one aggregate.
    # Fences are rounded, so that a value lying on one counts as inside.
    lo = F.round(F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), 6)
    hi = F.round(F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")), 6)
    out = freq.join(q, groups).groupBy(*groups, "q1", "median", "q3").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("cnt") * F.col("x")) / F.sum("cnt")).alias("mean"),
        F.min(F.when(F.col("x") >= lo, F.col("x"))).cast("double").alias("lower"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).cast("double").alias("upper"),
        F.sum(F.when((F.col("x") < lo) | (F.col("x") > hi), F.col("cnt")).otherwise(0)).alias("outliers"),
    )
    return out.select(
        *groups, F.col("n").cast("bigint").alias("n"), "mean", "q1", "median", "q3", "lower", "upper",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def group_mean_ci(series: DataFrame, by: Sequence[str] = ("daypart", "weather"), measures: Sequence[str] = C.COUNT_COLUMNS, z: float = 1.96) -> DataFrame:
    """Mean with a normal interval ``mean ± z·s/√n`` per group and measure."""
    rows = series.withColumn("daypart", C.daypart("hr")) if "daypart" in by and "daypart" not in series.columns else series
    long = rows.select(*by, *measures).unpivot(list(by), list(measures), "measure", "x")
    g = long.groupBy(*by, "measure").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("_s")
    )
    std = F.when(F.col("n") > 1, F.col("_s"))
    half = F.lit(z) * std / F.sqrt(F.col("n"))
    return g.select(*by, "measure", "n", "mean", std.alias("std"),
                    (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))


def demand_curves(series: DataFrame) -> DataFrame:
    """Mean rentals with a 95% interval, by hour for each weekday and for calm against windy hours."""
    curves = F.array(
        F.struct(F.concat(F.lit("day_"), C.weekday("date_time").cast("string")).alias("grouping"), F.col("hr").alias("value")),
        F.struct(F.lit("wind").alias("grouping"), C.threshold_flag("windspeed").alias("value")),
    )
    rows = series.select(F.inline(curves), *C.COUNT_COLUMNS).where(F.col("value").isNotNull())
    return group_mean_ci(rows, by=("grouping", "value"))


def group_trend(series: DataFrame, ys: Sequence[str] = C.COUNT_COLUMNS, xs: Sequence[str] = C.MEASURE_COLUMNS, by: str = "daypart") -> DataFrame:
    """Least-squares line of each y on each x, over all rows and per ``by`` group.

    One cube over ``by`` yields the per-group and the overall sums in a single
    aggregate with partial combination.
    """
    rows = series.withColumn("daypart", C.daypart("hr")) if by == "daypart" and "daypart" not in series.columns else series
    aggs = []
    for y in ys:
        for x in xs:
            t = f"{y}__{x}"
            yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
            aggs += [
                F.regr_count(yy, xx).alias(f"n__{t}"),
                F.regr_sxx(yy, xx).alias(f"sxx__{t}"),
                F.regr_syy(yy, xx).alias(f"syy__{t}"),
                F.regr_sxy(yy, xx).alias(f"sxy__{t}"),
                F.regr_avgx(yy, xx).alias(f"ax__{t}"),
                F.regr_avgy(yy, xx).alias(f"ay__{t}"),
            ]
    wide = rows.cube(by).agg(F.grouping(by).alias("_all"), *aggs)
    wide = wide.withColumn("grp", F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col(by)))
    structs = F.array(
        *[
            F.struct(
                F.lit(y).alias("y"), F.lit(x).alias("x"),
                F.col(f"n__{y}__{x}").alias("n"), F.col(f"sxx__{y}__{x}").alias("sxx"),
                F.col(f"syy__{y}__{x}").alias("syy"), F.col(f"sxy__{y}__{x}").alias("sxy"),
                F.col(f"ax__{y}__{x}").alias("ax"), F.col(f"ay__{y}__{x}").alias("ay"),
            )
            for y in ys for x in xs
        ]
    )
    long = wide.where(F.col("grp").isNotNull()).select("grp", F.inline(structs))
    slope = F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx"))
    resid = F.col("syy") - slope * F.col("sxy")
    return long.select(
        "y", "x", "grp", F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("ay") - slope * F.col("ax")).alias("intercept"),
        F.when(F.col("sxx") * F.col("syy") != 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
        F.when((F.col("n") >= 3) & (F.col("sxx") != 0), F.sqrt(F.greatest(resid, F.lit(0.0)) / ((F.col("n") - 2) * F.col("sxx")))).alias("slope_se"),
    )


def temperature_gap_counts(series: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per series, rows whose feels-like temperature is far from the air temperature."""
    rows = series.withColumns(
        {"category": C.gap_category("feels_like_temperature", "temperature"),
         "_gap": F.col("feels_like_temperature") - F.col("temperature")}
    )
    return rows.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("rows"), F.avg("_gap").alias("mean_gap"))


def city_hourly_demand(deduped: DataFrame, cities: DataFrame) -> DataFrame:
    """Hourly rentals per city over its stations' distinct observed rows.

    Rows are reduced per (city, hour, station) first, so the station count
    needs no distinct aggregate; the fixed city list joins last.
    """
    rows = deduped.withColumn("date_time", C.hour_start("date", "hr"))
    per_station = rows.groupBy("city_code", "date_time", "station_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("guest_users").alias("g"), F.sum("registered_users").alias("r")
    )
    city = per_station.groupBy("city_code", "date_time").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("rows").alias("rows"),
        F.sum("g").alias("guest_users"), F.sum("r").alias("registered_users"),
    )
    names = cities.select("city_code", "city_name", "region_name")
    return city.join(names, "city_code", "left").select(
        "city_code", "date_time", "city_name", "region_name", "stations", "rows", "guest_users", "registered_users"
    )


def feed_quality_report(feed: DataFrame, deduped: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, the defects of the raw feed and its registry membership."""
    valid = C.is_valid_row()
    hour = F.when(valid, C.hour_start(C.iso_day("date"), "hr"))
    late = valid & (F.col("received_at") > F.timestamp_add("HOUR", F.lit(25), hour))
    raw = feed.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(F.col("guest_users") < 0).alias("negative_guest"),
        F.count_if(F.col("registered_users") < 0).alias("negative_registered"),
        F.count_if(F.col("weather").isNull()).alias("null_weather"),
        F.count_if(late).alias("late_rows"),
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
    )
    distinct = feed.select(*FEED_COLUMNS).distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("_distinct"))
    per_hour = deduped.groupBy("station_id", "date", "hr").agg(F.count(F.lit(1)).alias("_n"))
    conflicts = per_hour.groupBy("station_id").agg(F.count_if(F.col("_n") >= 2).alias("conflict_hours"))
    registry = stations.select("station_id").distinct().withColumn("in_registry", F.lit(True))
    out = raw.join(distinct, "station_id", "left").join(conflicts, "station_id", "left").join(registry, "station_id", "left")
    return out.select(
        "station_id", "rows", "invalid_rows",
        (F.col("rows") - F.col("_distinct")).alias("repeat_rows"),
        F.coalesce("conflict_hours", F.lit(0)).cast("bigint").alias("conflict_hours"),
        "negative_guest", "negative_registered", "null_weather", "late_rows",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        "first_hour", "last_hour",
    )


# DuckDB statements stating the reports independently, used by the tests.
# The feed-level ones read a view ``hourly_usage``; the others extend the
# repair statements of ``demandcast.operators.clean``.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('temperature', 'feels_like_temperature', 'relative_humidity', 'windspeed', 'psi') else ''}) AS nulls, "
    f"count(*) FILTER (WHERE NOT ({c} IS NULL{' OR isnan(' + c + ')' if c in ('temperature', 'feels_like_temperature', 'relative_humidity', 'windspeed', 'psi') else ''})) AS non_nulls FROM hourly_usage"
    for c in FEED_COLUMNS
)

NEGATIVE_COUNTS_SQL = """
SELECT station_id, count(*) AS rows,
       count(*) FILTER (WHERE guest_users < 0) AS negative_guest,
       count(*) FILTER (WHERE registered_users < 0) AS negative_registered,
       min(guest_users) AS min_guest, min(registered_users) AS min_registered
FROM hourly_usage GROUP BY station_id
"""

SUMMARY_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM hourly_usage"""
    for c in C.NUMERIC_FEED_COLUMNS
)


def _clean_sql(select: str) -> str:
    from demandcast.operators.clean import REPAIR_CTES_SQL

    return REPAIR_CTES_SQL + select


DAY_COVERAGE_HISTOGRAM_SQL = _clean_sql("""
, per_day AS (SELECT station_id, date, count(*) AS k FROM deduped GROUP BY station_id, date)
SELECT station_id, k, count(*) AS days,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM per_day GROUP BY station_id, k
""")

DAILY_TOTALS_SQL = _clean_sql("""
SELECT station_id, date, count(*) AS hours, sum(guest_users) AS guest_users,
       sum(registered_users) AS registered_users, sum(guest_users) + sum(registered_users) AS total,
       CASE WHEN sum(guest_users) > 0 THEN ln(sum(guest_users)) END AS lg_guest,
       CASE WHEN sum(registered_users) > 0 THEN ln(sum(registered_users)) END AS lg_registered
FROM clean GROUP BY station_id, date
""")

_SLOT_PROFILE_SELECT = """
SELECT station_id, isodow(date) - 1 AS day, hr,
       avg(guest_users::DOUBLE) AS guest_mean, quantile_cont(guest_users::DOUBLE, 0.5) AS guest_median,
       stddev_samp(guest_users::DOUBLE) AS guest_std, min(guest_users)::DOUBLE AS guest_min,
       max(guest_users)::DOUBLE AS guest_max, quantile_cont(guest_users::DOUBLE, 0.25) AS guest_25th,
       quantile_cont(guest_users::DOUBLE, 0.75) AS guest_75th,
       avg(registered_users::DOUBLE) AS register_mean, quantile_cont(registered_users::DOUBLE, 0.5) AS register_median,
       stddev_samp(registered_users::DOUBLE) AS register_std, min(registered_users)::DOUBLE AS register_min,
       max(registered_users)::DOUBLE AS register_max, quantile_cont(registered_users::DOUBLE, 0.25) AS register_25th,
       quantile_cont(registered_users::DOUBLE, 0.75) AS register_75th
FROM deduped GROUP BY station_id, isodow(date) - 1, hr
"""

SEASONAL_PROFILE_SQL = _clean_sql(_SLOT_PROFILE_SELECT)

LOG_DEMAND_SLOT_STATS_SQL = _clean_sql("""
SELECT station_id, isodow(date_time) - 1 AS day, hr, count(*) AS n,
       avg(ln(registered_users + 0.1::DOUBLE)) AS reg_mean, stddev_samp(ln(registered_users + 0.1::DOUBLE)) AS reg_std,
       min(ln(registered_users + 0.1::DOUBLE)) AS reg_min, max(ln(registered_users + 0.1::DOUBLE)) AS reg_max,
       avg(ln(guest_users + 0.1::DOUBLE)) AS gs_mean, stddev_samp(ln(guest_users + 0.1::DOUBLE)) AS gs_std,
       min(ln(guest_users + 0.1::DOUBLE)) AS gs_min, max(ln(guest_users + 0.1::DOUBLE)) AS gs_max
FROM clean GROUP BY station_id, isodow(date_time) - 1, hr
""")

TEMPERATURE_GAP_COUNTS_SQL = _clean_sql("""
SELECT station_id,
       CASE WHEN feels_like_temperature - temperature < -20 OR feels_like_temperature - temperature > 40
            THEN 'high_diff' ELSE 'low_diff' END AS category,
       count(*) AS rows, avg(feels_like_temperature - temperature) AS mean_gap
FROM clean GROUP BY ALL
""")

WEATHER_VALUE_COUNTS_SQL = _clean_sql("""
SELECT weather, count(*) AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, weather) AS rank
FROM clean GROUP BY weather
""")

CITY_HOURLY_DEMAND_SQL = _clean_sql("""
SELECT o.city_code, o.date_time, c.city_name, c.region_name, count(DISTINCT o.station_id) AS stations,
       count(*) AS rows, sum(o.guest_users) AS guest_users, sum(o.registered_users) AS registered_users
FROM obs o LEFT JOIN cities c ON c.city_code = o.city_code
GROUP BY o.city_code, o.date_time, c.city_name, c.region_name
""")

ATTACH_SLOT_STATS_SQL = _clean_sql("""
SELECT station_id, pos, isodow(date_time) - 1 AS day, hr,
       CASE WHEN hr BETWEEN 6 AND 10 THEN 'morn' WHEN hr BETWEEN 11 AND 15 THEN 'aftern'
            WHEN hr BETWEEN 16 AND 20 THEN 'eve' WHEN hr BETWEEN 21 AND 23 OR hr = 0 THEN 'night'
            WHEN hr BETWEEN 1 AND 5 THEN 'postmid' END AS daypart,
       ln(registered_users + 0.1::DOUBLE) AS y,
       avg(ln(registered_users + 0.1::DOUBLE)) OVER w AS slot_mean,
       stddev_samp(ln(registered_users + 0.1::DOUBLE)) OVER w AS slot_std,
       min(ln(registered_users + 0.1::DOUBLE)) OVER w AS slot_min,
       max(ln(registered_users + 0.1::DOUBLE)) OVER w AS slot_max
FROM clean WINDOW w AS (PARTITION BY station_id, isodow(date_time) - 1, hr)
""")

STANDARDIZED_PROFILE_SQL = _clean_sql(
    ", prof AS (" + _SLOT_PROFILE_SELECT + ")\nSELECT station_id, day, hr, "
    + ", ".join(
        f"({c} - avg({c}) OVER s) / CASE WHEN stddev_pop({c}) OVER s IS NULL OR stddev_pop({c}) OVER s = 0 "
        f"THEN 1 ELSE stddev_pop({c}) OVER s END AS {c}"
        for c in PROFILE_COLUMNS
    )
    + " FROM prof WINDOW s AS (PARTITION BY station_id)"
)
