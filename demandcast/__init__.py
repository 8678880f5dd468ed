"""Distributed hourly demand analysis and day-ahead forecasting on Spark.

The package repairs a raw hourly rental feed into regular per-station series,
profiles and diagnoses them, derives model features and tunes, backtests and
applies Lasso, random-forest and gradient-boosted forecasters, all as Spark
DataFrame operations and MLlib jobs that partition by the series keys.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
