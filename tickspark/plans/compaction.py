"""Merging the small files that frequent appends leave in the tick table.

An append adds at least one file to every series it has ticks for. A table fed
every two minutes so gets 720 files for each series and day, and readers spend
their time opening them. Compaction rewrites the series that lie in more files
than their size asks for; all others are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.functions import floor_hour
from tickspark.operators.joins import bounded_broadcast, semi_join_keys
from tickspark.plans.ingest import read_tick_table, recover_ticks
from tickspark.plans.partitions import decoded_keys, with_folder_values
from tickspark.plans.replacement import replace_partitions
from tickspark.session import KEYS, staged

FILE_BYTES = 128 * 1024 * 1024
#: What Spark tells about files without opening them, and the folders they lie in.
_FILES = "path string, modificationTime timestamp, length bigint, content binary, exchange string, symbol string"


def series_files(spark: SparkSession, table: str) -> DataFrame:
    """exchange, symbol, files and bytes of every series, from a listing of the table."""
    listed = spark.read.format("binaryFile").schema(_FILES).load(table)
    return decoded_keys(listed).groupBy(*KEYS).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _slices(ticks: DataFrame, large: DataFrame) -> DataFrame:
    """For each hour of the series in ``large`` (with ``needed`` files), the file that gets its ticks.

    Each file holds a stretch of time, so filters on time can skip files.
    """
    hours = semi_join_keys(ticks, large).groupBy(*KEYS, floor_hour("datetime").alias("hour")).agg(F.count("*").alias("n"))
    series = Window.partitionBy(*KEYS)
    before = F.sum("n").over(series.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    share = before / F.sum("n").over(series)
    return hours.join(large.select(*KEYS, "needed"), KEYS).select(
        *KEYS, "hour", F.floor(share * F.col("needed")).cast("int").alias("slice"))


def compact_ticks(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> None:
    """Leave no series in more files than one for each ``file_bytes`` of its size.

    A job that was stopped is completed by the next one, or by the next append.
    Hours are not divided: a file can exceed ``file_bytes`` by the ticks of one hour.
    """
    recover_ticks(spark, table)
    needed = F.greatest(F.ceil(F.col("bytes") / F.lit(file_bytes)), F.lit(1)).alias("needed")
    with staged(series_files(spark, table).select(*KEYS, "files", needed).where("files > needed"), "scattered") as scattered:
        ticks = semi_join_keys(read_tick_table(spark, table), scattered)
        with staged(with_folder_values(_slices(ticks, scattered.where("needed > 1")), KEYS), "slices") as slices:

            def arrange(rows: DataFrame) -> DataFrame:
                of_row = [rows[k].eqNullSafe(slices[k]) for k in KEYS] + [floor_hour(rows["datetime"]).eqNullSafe(slices["hour"])]
                cut = rows.join(bounded_broadcast(slices), of_row, "left").select(*[rows[c] for c in rows.columns], slices["slice"])
                return cut.repartition(*KEYS, "slice").drop("slice").sortWithinPartitions(*KEYS, "datetime")

            if not scattered.isEmpty():
                replace_partitions(spark, table, ticks, KEYS, arrange)
