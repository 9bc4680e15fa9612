"""tickspark: exchange price ticks to regular hourly series, on Spark.

The library normalises landed exchange payloads into one tick table, averages
ask, bid and last prices per series and clock hour, lays the means on an hourly
grid per series, fills empty hours (zeros or linear interpolation), and merges
each refresh into a stored hourly table so that every hour keeps one current
row. Everything is expressed with the DataFrame API so that Catalyst plans it.

A series is one ``(exchange, symbol)`` pair, compared as exact strings.
"""

from tickspark.session import prepare_session, shared_dir

__all__ = ["prepare_session", "shared_dir"]
__version__ = "0.1.0"
