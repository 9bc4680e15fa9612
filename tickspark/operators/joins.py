"""Key-list joins with a size-checked broadcast and partition pruning.

A key list (series keys, a watchlist) is usually small, but nothing bounds a
list a caller passes in. The list is de-duplicated first, so a key listed many
times never multiplies rows. Up to ``max_broadcast_rows`` keys are fetched once
and broadcast, so the list is computed a single time. A larger one is left to a
shuffled join, which adaptive execution may still turn into a broadcast at run
time.

Each key column with at most ``max_pruning_keys`` distinct values in the list
also gets an ``isin`` filter. On a table partitioned by those columns they prune whole
partition folders before the scan (a semi join alone does not, since the
list has no filter for dynamic pruning to use); on other tables they are
pushed to Parquet as value filters. The semi join keeps the result exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.session import KEYS

MAX_BROADCAST_ROWS = 100_000
MAX_PRUNING_KEYS = 1_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_keys(keys: DataFrame, columns=KEYS) -> DataFrame:
    """The distinct key tuples of a key list, NULL keys removed."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return keys.select(*columns).where(cond).distinct()


def semi_join_keys(rows: DataFrame, keys: DataFrame, columns=KEYS,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                   max_pruning_keys: int = MAX_PRUNING_KEYS) -> DataFrame:
    """Rows whose key is in the key list, each row once however often it is listed."""
    wanted = distinct_keys(keys, columns)
    listed = wanted.limit(max_broadcast_rows + 1).collect()
    if not listed:
        return rows.where(F.lit(False))
    if len(listed) > max_broadcast_rows:
        return rows.join(wanted, list(columns), "left_semi")
    for i, c in enumerate(columns):
        values = {r[i] for r in listed}
        if len(values) <= max_pruning_keys:
            rows = rows.where(F.col(c).isin(sorted(values)))
    few = rows.sparkSession.createDataFrame(listed, wanted.schema)
    return rows.join(F.broadcast(few), list(columns), "left_semi")


def series_frame(spark, series) -> DataFrame:
    """A DataFrame of ``(exchange, symbol)`` from a list of pairs or a DataFrame."""
    if isinstance(series, DataFrame):
        return series.select(*KEYS)
    return spark.createDataFrame([tuple(s) for s in series], "exchange string, symbol string")
