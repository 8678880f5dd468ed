"""Batch jobs over a folder holding ``hourly_usage``, ``stations`` and ``cities``.

Each job takes ``(spark, folder)``, reads the tables it needs with their
declared schemas and returns a lazy DataFrame; nothing is collected except
calendar levels and histogram bounds.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions import columns as C
from demandcast.operators import clean, coverage, diagnostics, evaluate, feature_value, features, models, monitoring, profile, splits
from demandcast.session import stored, work_dir
from demandcast.sources import feed as src


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_feed(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_series(_feed(spark, folder))


def _split_clean(spark: SparkSession, folder: str, which: str) -> DataFrame:
    rows = splits.split_feed(_feed(spark, folder)).where(F.col("split") == which).drop("split")
    return clean.clean_series(rows)


def train_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _split_clean(spark, folder, splits.TRAIN)


def test_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _split_clean(spark, folder, splits.TEST)


# Repair chain -------------------------------------------------------------

def hourly_spine(spark: SparkSession, folder: str) -> DataFrame:
    return clean.hourly_spine(_feed(spark, folder))


def clamp_negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clamp_negative_counts(_feed(spark, folder))


def dedupe_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedupe_raw_rows(_feed(spark, folder))


def densify_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return clean.densify_hourly(_feed(spark, folder))


def drop_sparse_days(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_sparse_days(_feed(spark, folder))


def forward_fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return clean.forward_fill_gaps(_feed(spark, folder))


def normalize_weather(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_weather_values(_feed(spark, folder))


def clean_series(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaning_audit(_feed(spark, folder))


def ingest_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows, written by date; rejected rows are written beside them with a reason."""
    valid, _ = src.ingest_raw_feed(_feed(spark, folder), f"{work_dir(spark)}/ingest/{uuid4().hex}")
    return valid


def corrected_hourly_usage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.corrected_hourly_usage(_feed(spark, folder))


def station_registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    stations = src.read_table(spark, folder, "stations", src.STATIONS_SCHEMA)
    return coverage.station_registry_coverage(_feed(spark, folder), stations, src.read_cities(spark, folder))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each station sent nothing, to tell faults of stations from faults of the feed."""
    return coverage.feed_outages(_feed(spark, folder), src.read_stations(spark, folder))


def demand_curves(spark: SparkSession, folder: str) -> DataFrame:
    return profile.demand_curves(_clean(spark, folder))


def monthly_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rentals at every level of the network, and whether guests become registered users."""
    return monitoring.monthly_demand_report(corrected_hourly_usage(spark, folder), src.read_cities(spark, folder))


def unusual_demand_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a city's rentals leave their usual level, such as holidays."""
    series = stored(_clean(spark, folder))
    return monitoring.unusual_demand_days(series, profile.daily_totals(series), src.read_stations(spark, folder))


def training_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the inputs have moved so far since the training period that models should be fitted again."""
    both = clean.clean_series(splits.split_feed(_feed(spark, folder)), keys=("split", "station_id"))
    return monitoring.training_drift(stored(both))


def demand_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How hourly rentals are distributed, to judge whether they are lognormal."""
    return profile.demand_distribution(clamp_negative_counts(spark, folder))


def slot_mean_vs_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the busy hours of the week are also the steady ones."""
    return profile.slot_mean_vs_spread(log_demand_slot_stats(spark, folder))


def temperature_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How the air temperature is spread in each kind of weather and in each month."""
    return profile.box_stats(_clean(spark, folder), ("weather", "month"), ("temperature",), value_type="string").drop("measure")


# Feed profiles -------------------------------------------------------------

def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.summary_stats(_feed(spark, folder))


def approx_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.summary_stats(_feed(spark, folder), approx_accuracy=10_000)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(_feed(spark, folder))


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.negative_counts(_feed(spark, folder))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return profile.feed_quality_report(feed, clean.dedupe_raw_rows(feed), src.read_stations(spark, folder))


def city_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return profile.city_hourly_demand(clean.dedupe_raw_rows(_feed(spark, folder)), src.read_cities(spark, folder))


def day_coverage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.day_coverage_histogram(clean.dedupe_raw_rows(_feed(spark, folder)))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.seasonal_profile(clean.dedupe_raw_rows(_feed(spark, folder)))


def standardized_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.standardize_profile(seasonal_profile(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(clean.dedupe_raw_rows(_feed(spark, folder)))


# Profiles of the repaired series ---------------------------------------------

def weather_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(_clean(spark, folder), "weather")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profile.daily_totals(_clean(spark, folder))


def log_demand_slot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.log_demand_slot_stats(_clean(spark, folder))


def attach_slot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.attach_slot_stats(_clean(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(stored(_clean(spark, folder)))


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.kernel_density(stored(_clean(spark, folder)))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(_clean(spark, folder))


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(_clean(spark, folder), approx_accuracy=10_000)


def group_mean_ci(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_mean_ci(_clean(spark, folder))


def group_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_trend(_clean(spark, folder))


def pair_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.pair_density(stored(_clean(spark, folder)))


def temperature_gap_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.temperature_gap_counts(_clean(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(_clean(spark, folder))


# Diagnostics ---------------------------------------------------------------

def lag_and_difference(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.lag_and_difference(_clean(spark, folder))


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.rolling_stats(_clean(spark, folder))


def daily_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.daily_rolling_stats(daily_totals(spark, folder))


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.autocorrelation(_clean(spark, folder))


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.adf_test(_clean(spark, folder))


def stationarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether hourly and daily demand are stationary, before and after differencing."""
    return diagnostics.stationarity_report(_clean(spark, folder))


# Splits, fitted state and features -------------------------------------------

def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.chronological_split(_feed(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    return splits.expanding_folds(train_clean(spark, folder), k=3)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    rows = splits.split_feed(_feed(spark, folder)).where(F.col("split") == splits.TRAIN).drop("split")
    return features.fit_scaler(clean.valid_rows_only(rows))


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return features.scaled_rows(_clean(spark, folder), fit_scaler(spark, folder))


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return features.one_hot_vocabulary(features.categories(train_clean(spark, folder)))


def _train_profile(spark: SparkSession, folder: str) -> DataFrame:
    rows = splits.split_feed(_feed(spark, folder)).where(F.col("split") == splits.TRAIN).drop("split")
    return profile.standardize_profile(profile.seasonal_profile(clean.dedupe_raw_rows(rows)))


def attach_profile(spark: SparkSession, folder: str) -> DataFrame:
    return features.attach_profile(_clean(spark, folder), _train_profile(spark, folder))


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = _clean(spark, folder).withColumns({"daypart": C.daypart("hr"), "weekend": C.weekend_flag(C.weekday("date_time"))})
    measures = {c: c for c in ("relative_humidity", "temperature")}
    scaled = features.apply_scaler(rows.select("station_id", "pos", "daypart", "weekend", *measures), fit_scaler(spark, folder), mapping=measures)
    return features.interactions(scaled).select("station_id", "pos", *features.interaction_columns())


# Seasonal-naive baselines ------------------------------------------------------

def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.seasonal_naive_forecast(_clean(spark, folder))


def seasonal_naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    tc = stored(train_clean(spark, folder))
    return evaluate.seasonal_naive_backtest(tc, splits.expanding_folds(tc, k=3))


def naive_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.naive_holdout_metrics(test_clean(spark, folder))


def log_registered_slot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The minimum slice: mean, spread and range of log registered demand per slot."""
    return log_demand_slot_stats(spark, folder).select(
        "station_id", "day", "hr", "n", "reg_mean", "reg_std", "reg_min", "reg_max"
    )


# Model tables ------------------------------------------------------------------

def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model table of both splits.

    The splits are repaired in one pass keyed by ``(split, station_id)``. The
    raw rows of the splits and the repaired series are written once for the
    scaler, the profile, the vocabulary and the features.
    """
    split_rows = stored(splits.split_feed(_feed(spark, folder)))
    both = stored(clean.clean_series(split_rows, keys=("split", "station_id")))
    state = features.fit_state(split_rows, both.where(F.col("split") == splits.TRAIN).drop("split"))
    return features.build_features(both, state, keys=("split", "station_id"))


# Forecasting --------------------------------------------------------------------

def forecast_run(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None):
    from demandcast.plans.forecast import ForecastRun, run_folder

    families = families or models.FAMILIES
    return ForecastRun(spark, folder, run_folder(spark, folder, families), families=families)


def prepare_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = forecast_run(spark, folder)
    run.prepare()
    return spark.read.parquet(f"{run.stage_dir('prepare')}/features")


def tune_hyperparameters(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.tune()
    return run.tune_scores()


def backtest_models(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.evaluate()
    return run.read("evaluate", "fold_scores").select("fold", "model", "user", "r2", "rmse", "y_mean", "rmse_to_y_mean")


def evaluate_and_select(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.evaluate()
    return run.read("evaluate", "cv_summary").select(
        "user", "model", "r2", "rmse", "y_mean", "rmse_to_y_mean", "rank", "winner")


def holdout_forecast(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.evaluate()
    return run.read("evaluate", "holdout_forecast")


def forecast_accuracy_vs_naive(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.evaluate()
    winners = {r["user"]: r["model"] for r in run.read("evaluate", "winner_families").collect()}
    return evaluate.accuracy_vs_naive(run.read("evaluate", "holdout_forecast"), run.series(splits.TEST), winners)


def forecast_error_report(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.evaluate()
    return evaluate.error_report(run.read("evaluate", "holdout_forecast"), run.series(splits.TEST))


def forecast_end_to_end(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    return forecast_run(spark, folder, families).run()


def score_with_saved_models(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    run = forecast_run(spark, folder, families)
    run.evaluate()
    return run.score_saved()


def forecast_next_day(spark: SparkSession, folder: str, families: tuple[str, ...] | None = None) -> DataFrame:
    """Each station's rentals in the 24 hours after its feed ends, by the saved winning models."""
    run = forecast_run(spark, folder, families)
    run.evaluate()
    return run.next_day()


def _tree_forecast(spark: SparkSession, folder: str, family: str) -> DataFrame:
    run = forecast_run(spark, folder, (family,))
    run.tune()
    train = run.table(splits.TRAIN).where(F.col("pos") >= evaluate.WARMUP)
    fc = evaluate.forecast_family(family, run.tuned_params()[family], train, run.table(splits.TEST), features.FEATURES, ["station_id"])
    return evaluate.family_forecast_rows(fc)


def lasso_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the test rows by linear models with the default penalty, solved to convergence."""
    run = forecast_run(spark, folder, ("lasso",))
    run.prepare()
    penalties = {count: models.DEFAULT_PARAMS["lasso"]["alpha"] for count in evaluate.USER_LABELS}
    train = run.table(splits.TRAIN).where(F.col("pos") >= evaluate.WARMUP)
    return evaluate.family_forecast_rows(evaluate.forecast_linear(penalties, train, run.table(splits.TEST), ["station_id"]))


def feature_group_value(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast's error with all inputs, and without the weather, calendar, lags or seasonal profile."""
    run = forecast_run(spark, folder, ("lasso",))
    run.prepare()
    return feature_value.feature_group_value(run.table(splits.TRAIN), run.table(splits.TEST))


def forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _tree_forecast(spark, folder, "forest")


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _tree_forecast(spark, folder, "boosted")


# The whole run with the linear family alone, which finishes in minutes where
# searching forests and boosted trees of 500 to 600 trees takes hours.

def lasso_search_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the penalties tried for each user type."""
    return tune_hyperparameters(spark, folder, ("lasso",))


def lasso_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the tuned linear models on each validation fold."""
    return backtest_models(spark, folder, ("lasso",))


def lasso_cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scores of the tuned linear models over the validation folds."""
    return evaluate_and_select(spark, folder, ("lasso",))


def lasso_holdout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the test rows by linear models tuned and refitted on all training rows."""
    return holdout_forecast(spark, folder, ("lasso",))


def lasso_saved_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the test rows by the saved linear models, nothing refitted."""
    return score_with_saved_models(spark, folder, ("lasso",))


def lasso_next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's rentals in the 24 hours after its feed ends, by the saved linear models."""
    return forecast_next_day(spark, folder, ("lasso",))


def lasso_accuracy_vs_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the linear models' holdout error relative to yesterday's counts."""
    return forecast_accuracy_vs_naive(spark, folder, ("lasso",))


def lasso_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """When and in which weather the linear models' holdout forecast fails."""
    return forecast_error_report(spark, folder, ("lasso",))


def lasso_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw feed to the scored holdout forecast of total demand, with linear models."""
    return forecast_end_to_end(spark, folder, ("lasso",))


# Exploratory report -------------------------------------------------------------

def explore_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory profile of a feed as one long table.

    ``section, item, metric, value``: anomalies (negatives, nulls, repeats),
    day coverage, distributions of the measures, relationships (correlation
    and weather trends), weather effects, autocorrelation and stationarity.
    Each section is a distributed report; only their small results are
    stacked.
    """
    feed = _feed(spark, folder)
    series = stored(clean.clean_series(feed))
    deduped = stored(clean.dedupe_raw_rows(feed))

    def long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                               for m in metrics])),
        )

    parts = [
        long(profile.null_counts(feed), "nulls", F.col("column"), ["nulls", "non_nulls"]),
        long(profile.negative_counts(feed), "negative_counts", F.col("station_id"),
             ["negative_guest", "negative_registered", "min_guest", "min_registered"]),
        long(clean.cleaning_audit(feed), "cleaning", F.col("station_id"),
             ["raw_rows", "distinct_rows", "removed_rows", "filled_rows", "clean_rows"]),
        long(profile.day_coverage_histogram(deduped), "day_coverage",
             F.concat_ws(":", "station_id", "k"), ["days", "share"]),
        long(profile.summary_stats(feed), "distribution", F.col("column"),
             ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long(profile.correlation_matrix(deduped), "correlation",
             F.concat_ws(":", "station_id", "col_a", "col_b"), ["n", "r"]),
        long(profile.group_trend(series), "weather_trend", F.concat_ws(":", "y", "x", "grp"),
             ["n", "slope", "intercept", "r2"]),
        long(profile.group_mean_ci(series), "weather_effect", F.concat_ws(":", "daypart", "weather", "measure"),
             ["n", "mean", "ci_low", "ci_high"]),
        long(profile.temperature_gap_counts(series), "temperature_gap", F.concat_ws(":", "station_id", "category"),
             ["rows", "mean_gap"]),
        long(diagnostics.autocorrelation(series), "autocorrelation", F.concat_ws(":", "station_id", "lag"),
             ["r", "band"]),
        long(diagnostics.adf_test(series), "stationarity", F.col("station_id"),
             ["statistic", "p_value", "used_lag", "n_obs", "crit_5pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
