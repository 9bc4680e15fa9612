"""Streaming reads of Parquet tables with fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a folder, in the order files appear.

    ``path`` may also name one Parquet file, read through its folder with a
    file-name filter (a stream source must be a folder).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(*schema.fieldNames())


def _is_dir(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def start(stream: DataFrame, handler, checkpoint: str, name: str | None = None,
          available_now: bool = True, processing_time: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` query.

    ``available_now`` processes what is there and stops (a scheduled run);
    otherwise it runs every ``processing_time`` (default 2 minutes).
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "2 minutes")
    return writer.start()
