"""Session settings every job relies on, and the shared folder for job output.

Times are TIMESTAMP_NTZ holding UTC wall time. A few Spark functions (JSON
timestamp parsing, epoch conversion) go through the session time zone, so jobs
pin it to UTC. Written intermediates go under ``spark.checkpoint.dir``, the
shared folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

KEYS = ["exchange", "symbol"]


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and make sure adaptive execution is on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of
    its own; a cluster session without one is an error, because a machine-local
    folder is not visible to executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tickspark-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as its object."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, hpath = hadoop_path(spark, path)
    fs.delete(hpath, True)


@contextmanager
def staged(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows`` written to a new table in the shared folder and read back.

    Later steps read the written rows instead of computing them again, so a
    lost executor cannot change them. The table is removed at the end.
    """
    spark = rows.sparkSession
    path = shared_dir(spark, name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        remove_made(spark, path)


def table_path(root: str, table: str) -> str:
    """Path of one Parquet table below a data folder."""
    return os.path.join(root, f"{table}.parquet")
