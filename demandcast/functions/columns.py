"""Column-level building blocks: validity, timestamps, clamping, categories.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight value columns of a feed row, in the order used to rank rows that
# share an hour and to carry values forward.
VALUE_COLUMNS = (
    "weather",
    "temperature",
    "feels_like_temperature",
    "relative_humidity",
    "windspeed",
    "psi",
    "guest_users",
    "registered_users",
)
MEASURE_COLUMNS = VALUE_COLUMNS[1:6]
COUNT_COLUMNS = ("guest_users", "registered_users")
# Numeric feed columns reported by the summary statistics, in feed order.
NUMERIC_FEED_COLUMNS = ("hr",) + VALUE_COLUMNS[1:]

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Weather normalisation: upper-case the raw text, then take the first rule
# whose rule text contains it.  Values that match no rule pass through.
WEATHER_RULES = (
    ("CLOUDY", ("CLOUDY",)),
    ("CLEAR", ("CLEAR",)),
    ("RAIN", ("LIGHT SNOW/RAIN", "HEAVY SNOW/RAIN")),
)

# Parts of the day by hour: 6-10 morning, 11-15 afternoon, 16-20 evening,
# 21-23 and 0 night, 1-5 past midnight.
DAYPART_LEVELS = ("aftern", "eve", "morn", "night", "postmid")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(c: str | Column = "date") -> Column:
    """Parse ISO ``YYYY-MM-DD`` text into a DATE; anything else is null."""
    text = col(c)
    # The pattern fixes the shape; the cast then rejects impossible days.
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))


def valid_hour(hr: str | Column = "hr") -> Column:
    h = col(hr)
    return h.isNotNull() & h.between(0, 23)


def is_valid_row(date: str | Column = "date", hr: str | Column = "hr") -> Column:
    """A feed row is usable when its day parses and its hour is 0-23."""
    return iso_day(date).isNotNull() & valid_hour(hr)


def hour_start(day: str | Column, hr: str | Column) -> Column:
    """Zone-less timestamp of the hour that starts ``hr`` hours into ``day``."""
    return F.timestamp_add("HOUR", col(hr), col(day).cast("timestamp_ntz"))


def clamp_negative(c: str | Column) -> Column:
    """Negative values become 0; null stays null (unlike ``greatest``)."""
    x = col(c)
    return F.when(x < 0, F.lit(0).cast("bigint")).otherwise(x)


def normalize_weather(c: str | Column = "weather") -> Column:
    """Reversed-substring weather rule: the *value* must lie inside the rule text."""
    upper = F.upper(col(c))
    expr = None
    for label, texts in WEATHER_RULES:
        cond = None
        for text in texts:
            hit = F.lit(text).contains(upper)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(upper)


def daypart(hr: str | Column = "hr") -> Column:
    h = col(hr)
    return (
        F.when(h.between(6, 10), F.lit("morn"))
        .when(h.between(11, 15), F.lit("aftern"))
        .when(h.between(16, 20), F.lit("eve"))
        .when(h.between(21, 23) | (h == 0), F.lit("night"))
        .when(h.between(1, 5), F.lit("postmid"))
    )


def weekday(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(c))


def weekend_flag(day: str | Column = "day") -> Column:
    return col(day).isin(5, 6).cast("int")


def threshold_flag(c: str | Column, above: float = 0.0) -> Column:
    """1 when the value exceeds the threshold, 0 otherwise (null counts as 0)."""
    return F.when(col(c) > above, 1).otherwise(0)


def gap_category(a: str | Column, b: str | Column, lo: float = -20.0, hi: float = 40.0) -> Column:
    """'high_diff' when ``a - b`` lies strictly outside [lo, hi], else 'low_diff'."""
    gap = col(a) - col(b)
    return F.when((gap < lo) | (gap > hi), F.lit("high_diff")).otherwise(F.lit("low_diff"))


def log_demand(c: str | Column, offset: float = 0.1) -> Column:
    """Natural log of an hourly count shifted by ``offset``."""
    return F.ln(col(c) + F.lit(offset))


def correlation(a: str | Column, b: str | Column) -> Column:
    """Pearson's r of two columns over a group; null if either is constant, for which ``corr`` fails with a division by zero.

    Both must be null in the same rows.
    """
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def positive_log(c: str | Column) -> Column:
    """Plain natural log of a daily total; null when the total is 0 or less."""
    x = col(c)
    return F.when(x > 0, F.ln(x))


def invert_log_difference(pred: Column, lagged_log: Column, offset: float = 0.1) -> Column:
    """Count from a predicted log change: rint(max(0, exp(d + lg) - offset)), halves to even."""
    raw = F.exp(pred + lagged_log) - F.lit(offset)
    return F.when(raw.isNotNull(), F.rint(F.greatest(raw, F.lit(0.0)))).cast("bigint")
