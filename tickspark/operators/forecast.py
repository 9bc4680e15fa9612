"""Next-hour last-price forecast per series from its hourly history.

Each series gets a least-squares line through all its observed hours (non-NULL,
non-zero last price; zero marks a filled gap). An hour's weight halves with every
``half_life_hours`` of age, so the line follows the newest hours. It is read one
hour past the newest one. With a single observed hour that matters, the forecast
is the newest price. Weighted sums do the fit in one aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.session import KEYS


def next_hour_forecast(hourly: DataFrame, half_life_hours: float = 6.0) -> DataFrame:
    """Columns: exchange, symbol, last_hour, forecast_hour, last_lastprice,
    forecast_lastprice, slope_per_hour, n_hours."""
    hours = F.unix_micros(F.col("order_date").cast("timestamp")) / F.lit(3_600_000_000)
    observed = hourly.where(F.col("lastprice").isNotNull() & (F.col("lastprice") != 0)).select(
        *KEYS, "order_date", F.col("lastprice").alias("y"), hours.alias("hour")
    )
    aged = observed.withColumn("x", F.col("hour") - F.max("hour").over(Window.partitionBy(*KEYS)))
    weighted = aged.withColumn("w", F.exp(F.col("x") * F.lit(math.log(2) / half_life_hours)))
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    sums = weighted.groupBy(*KEYS).agg(
        F.max("order_date").alias("last_hour"), F.max_by("y", "order_date").alias("last_lastprice"),
        F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"), F.count(F.lit(1)).alias("n_hours"),
    )
    spread = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(spread > 1e-9, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread)
    fit = sums.withColumn("slope", slope)
    line = (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw") + F.col("slope")
    return fit.select(
        *KEYS, "last_hour", F.timestamp_add("HOUR", F.lit(1), F.col("last_hour")).alias("forecast_hour"),
        "last_lastprice", F.coalesce(line, F.col("last_lastprice")).alias("forecast_lastprice"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_hour"), "n_hours",
    )
