"""What each group of inputs is worth to the day-ahead forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators import evaluate, linear, models, profile
from demandcast.operators.features import LAG_SCALE_SOURCE, SCALED_COLUMNS, interaction_columns

GROUPS = {
    "none": (),
    "profile": tuple(profile.PROFILE_COLUMNS),
    "lags": tuple(LAG_SCALE_SOURCE),
    "weather": (*SCALED_COLUMNS, "wind", linear.LEVEL, *[c for c in interaction_columns() if not c.endswith("_weekend")]),
    "calendar": (*linear.CALENDAR, *interaction_columns()),
}


def feature_group_value(train: DataFrame, test: DataFrame, alpha: float = models.DEFAULT_PARAMS["lasso"]["alpha"]) -> DataFrame:
    """Per user type, the forecast's error with all features and without each group of them.

    ``train`` and ``test`` are model tables. All models come from one pass over
    ``train``, and all forecasts from one over ``test``. ``train_loss`` is the
    least value of the penalised squared loss, ``rmse_ratio`` the error relative
    to that with all features.
    """
    users = {count: label for count, (label, _) in evaluate.USER_LABELS.items()}
    sums = linear.cross_products(train.where(F.col("pos") >= evaluate.WARMUP), tuple(users.values()))
    cases = [(user, omitted) for user in users for omitted in GROUPS]
    fitted = linear.fit_all(sums, [linear.Fit(users[user], alpha, without=GROUPS[omitted]) for user, omitted in cases])

    rows = evaluate.with_slice_position(linear.predict(test, fitted, "_all"), ["station_id"])
    rows = rows.withColumns({f"_{i}": F.col("_all")[i] for i in range(len(cases))}).drop("_all")
    for i, (user, _) in enumerate(cases):
        rows = evaluate.invert(rows, ["station_id"], {user: f"_{i}:_count_{i}"})
    forecasts = F.array(*[
        F.struct(F.lit(user).alias("user"), F.lit(omitted).alias("omitted"), F.lit(model.loss).alias("train_loss"),
                 (F.col(f"_count_{i}") - F.col(user)).cast("double").alias("error"))
        for i, ((user, omitted), model) in enumerate(zip(cases, fitted))
    ])
    found = rows.where(F.col("slice_pos") >= evaluate.WARMUP).select(F.inline(forecasts))
    found = found.groupBy("user", "omitted", "train_loss").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    whole = found.where("omitted = 'none'").select("user", F.col("rmse").alias("_whole"))
    ratio = F.when(F.col("_whole") != 0, F.col("rmse") / F.col("_whole"))
    return found.join(whole, "user").select("user", "omitted", "n", "train_loss", "rmse", ratio.alias("rmse_ratio"))
