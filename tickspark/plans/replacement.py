"""Filling and replacing partitions of a table so that a stopped run loses no rows.

Spark's dynamic partition overwrite removes a partition's old folder before it
moves the new one in. To survive a stop between the two, the new rows are first
written whole to a pending table below the table's own folder (readers skip
names that start with an underscore) and copied from there. A small file beside
it says how far a run got:

* ``ready``: the pending table is complete and has to be put in place. A later
  run does so in :func:`finish_replacements`, which it calls before it reads or
  appends to the table.
* ``importing``: the table's first rows are being written. They come from a
  source that still exists, so a later run writes them again.

Any other content, or no such file, means that nothing is left to do. A run that
was not stopped removes its pending table and the file; what a stopped run left
is overwritten by the next replacement.

One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickspark.plans.partitions import with_folder_values
from tickspark.session import hadoop_path, path_exists, remove_made

PENDING = "_pending"
PROGRESS = "_progress"
READY, IMPORTING, DONE = "ready", "importing", "done"

Arrange = Callable[[DataFrame], DataFrame]


def _progress(spark: SparkSession, table: str) -> str:
    fs, path = hadoop_path(spark, f"{table}/{PROGRESS}")
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _set_progress(spark: SparkSession, table: str, progress: str) -> None:
    fs, path = hadoop_path(spark, f"{table}/{PROGRESS}")
    stream = fs.create(path, True)
    stream.writeBytes(progress)
    stream.close()


def by_range(ordering) -> Arrange:
    """Rows sorted by ``ordering`` and cut into ranges of similar size.

    ``ordering`` starts with the partition columns: a large folder is split over
    several write tasks, and small folders stay together.
    """
    return lambda rows: rows.repartitionByRange(*ordering).sortWithinPartitions(*ordering)


def _overwrite(rows: DataFrame, table: str, partition_columns, arrange: Arrange) -> None:
    """Overwrite the partitions present in ``rows``."""
    (arrange(with_folder_values(rows, partition_columns))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_columns).parquet(table))


def is_filled(spark: SparkSession, table: str) -> bool:
    """Whether the table has its first rows; a stopped import does not count.

    A table filled with no rows counts as well.
    """
    if not path_exists(spark, table) or _progress(spark, table) == IMPORTING:
        return False
    if _progress(spark, table) == READY:
        return True
    fs, folder = hadoop_path(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return any(n == "_SUCCESS" or not n.startswith(("_", ".")) for n in names)


def fill_table(spark: SparkSession, table: str, rows: DataFrame, partition_columns, arrange: Arrange) -> None:
    """Write the first rows of a table that :func:`is_filled` denies.

    ``rows`` must not come from the table. After a stop, call it again with rows
    of the same source.
    """
    _set_progress(spark, table, IMPORTING)
    _overwrite(rows, table, partition_columns, arrange)
    if not path_exists(spark, f"{table}/_SUCCESS"):  # Spark can be told not to write it; no rows leave nothing else
        fs, mark = hadoop_path(spark, f"{table}/_SUCCESS")
        fs.create(mark, True).close()
    remove_made(spark, f"{table}/{PROGRESS}")


def finish_replacements(spark: SparkSession, table: str, partition_columns, arrange: Arrange) -> None:
    """Complete what a stopped run left; call it before reading rows to replace."""
    if _progress(spark, table) == READY:
        _overwrite(spark.read.parquet(f"{table}/{PENDING}"), table, partition_columns, arrange)
        _set_progress(spark, table, DONE)


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_columns, arrange: Arrange) -> None:
    """Overwrite the partitions present in ``rows`` and no others.

    ``rows`` may be derived from the table itself.
    """
    if _progress(spark, table) in (READY, IMPORTING):
        raise RuntimeError(f"{table} has an unfinished change; complete it before reading rows to replace")
    pending = f"{table}/{PENDING}"
    rows.write.mode("overwrite").parquet(pending)
    _set_progress(spark, table, READY)
    _overwrite(spark.read.schema(rows.schema).parquet(pending), table, partition_columns, arrange)
    _set_progress(spark, table, DONE)
    remove_made(spark, pending)
    remove_made(spark, f"{table}/{PROGRESS}")
