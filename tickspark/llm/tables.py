"""Inputs, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickspark.session import prepare_session, shared_dir, table_path

_PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
#: Rows in one Arrow batch; texts can be long, so batches are small.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet table ``<root>/<table>.parquet``, with the session prepared."""
    prepare_session(spark)
    # Python workers started on this machine find the package where this process did.
    spark.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_ROOT)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(table_path(root, table))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores in front until ``df`` has no column of that name."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


class Scratch:
    """Tables of one run in a folder of its own below ``spark.checkpoint.dir``.

    Writing a table cuts the lineage: what reads it later does not depend on
    the executors that made it. ``drop`` removes a table that this object wrote
    and that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = shared_dir(spark, name)
        self._written: dict[str, str] = {}

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return a DataFrame that reads it."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
