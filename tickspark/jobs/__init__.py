"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``raw_ticks``, ``landed_polls``, ``hourly_prices`` and
``instruments`` as Parquet (``<root>/<name>.parquet``). Each job returns its
result as a DataFrame; jobs that maintain tables write them under the shared
checkpoint folder and return what they wrote. Every module also carries the
same result as DuckDB SQL over views of those tables, as an independent check.
"""
