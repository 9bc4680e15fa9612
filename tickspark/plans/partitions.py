"""Tables partitioned by text columns that give every value back unchanged.

Spark stores a partition value in a folder name. There an empty text becomes
the name that stands for NULL and comes back as NULL. Such values are stored
with a leading ``~``, and so are values that begin with ``~`` themselves; all
others keep their plain folder name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.session import KEYS

MARK = "~"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _coded(value: Column) -> Column:
    unsafe = (value == "") | value.startswith(MARK) | (value == NULL_FOLDER)
    return F.when(unsafe, F.concat(F.lit(MARK), value)).otherwise(value)


def _decoded(value: Column) -> Column:
    return F.when(value.startswith(MARK), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def _texts(schema: T.StructType, partition_columns) -> list[str]:
    return [c for c in partition_columns if isinstance(schema[c].dataType, T.StringType)]


def with_folder_values(rows: DataFrame, partition_columns) -> DataFrame:
    """``rows`` as they are written: partition columns hold their folder values."""
    texts = _texts(rows.schema, partition_columns)
    return rows.withColumns({c: _coded(F.col(c)) for c in texts}) if texts else rows


def decoded_keys(rows: DataFrame, partition_columns=KEYS) -> DataFrame:
    """``rows`` with the values that text partition columns were written from."""
    texts = _texts(rows.schema, partition_columns)
    return rows.select(*[_decoded(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_columns) -> DataFrame:
    """The rows of a table written with :func:`with_folder_values`.

    Filters on the partition columns still select folders before the scan.
    """
    return decoded_keys(spark.read.schema(schema).parquet(path).select(*schema.fieldNames()), partition_columns)
