"""Price analytics over ticks and hourly series: quotes, basis, quantiles, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions import clean_price, day_of, floor_hour
from tickspark.operators.joins import bounded_broadcast
from tickspark.session import KEYS

QUANTILES = (0.01, 0.5, 0.99)


def hourly_mid_spread(raw: DataFrame) -> DataFrame:
    """Hourly mean mid price and mean spread from ticks quoting both sides."""
    ask, bid = clean_price("askPrice"), clean_price("bidPrice")
    quotes = raw.where(F.col("datetime").isNotNull() & ask.isNotNull() & bid.isNotNull())
    return quotes.groupBy(*KEYS, floor_hour("datetime").alias("order_date")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg((ask + bid) / F.lit(2.0)).alias("mid"),
        F.avg(ask - bid).alias("spread"),
    )


def cross_exchange_basis(hourly_last: DataFrame, instruments: DataFrame) -> DataFrame:
    """Binance minus bitmex hourly last price for each pair of instruments of one asset.

    ``hourly_last`` holds ``(exchange, symbol, order_date, lastprice)``. The
    instrument pairs are an equi-join on ``base_asset`` of a table with one row
    per series, broadcast after a size check; the price sides are hourly rows.
    """
    inst = instruments.where(F.col("base_asset").isNotNull())
    pairs = inst.where(F.col("exchange") == "binance").select(
        "base_asset", F.col("symbol").alias("binance_symbol")
    ).join(
        inst.where(F.col("exchange") == "bitmex").select(
            "base_asset", F.col("symbol").alias("bitmex_symbol")
        ),
        "base_asset",
    )
    priced = hourly_last.where(F.col("lastprice").isNotNull())
    binance = priced.where(F.col("exchange") == "binance").select(
        F.col("symbol").alias("binance_symbol"), "order_date", F.col("lastprice").alias("binance_last")
    )
    bitmex = priced.where(F.col("exchange") == "bitmex").select(
        F.col("symbol").alias("bitmex_symbol"), "order_date", F.col("lastprice").alias("bitmex_last")
    )
    left = binance.join(bounded_broadcast(pairs), "binance_symbol")
    both = left.join(bitmex, ["bitmex_symbol", "order_date"])
    return both.select(
        "base_asset", "binance_symbol", "bitmex_symbol", "order_date", "binance_last", "bitmex_last",
        (F.col("binance_last") - F.col("bitmex_last")).alias("basis"),
    )


def daily_price_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of the last price per series and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a busy series and day costs no more memory than a
    quiet one; its rank error is at most ``n / accuracy``. ``n`` is exact.
    """
    last = clean_price("lastPrice")
    rows = raw.where(F.col("datetime").isNotNull() & last.isNotNull())
    q = rows.groupBy(*KEYS, day_of("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(last, list(QUANTILES), accuracy).alias("q"),
    )
    return q.select(*KEYS, "day", "n", *[F.col("q")[i].alias(n) for i, n in
                                         enumerate(("p01", "p50", "p99"))])


def distinct_series_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of series with ticks on each day (HyperLogLog++)."""
    rows = raw.where(F.col("datetime").isNotNull())
    return rows.groupBy(day_of("datetime").alias("day")).agg(
        F.approx_count_distinct(F.struct(*KEYS), rsd).cast("bigint").alias("series")
    )
