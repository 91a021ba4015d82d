"""Bucketed Parquet folders that can be joined on their bucket keys without a shuffle.

The bucket count equals the session's shuffle partition count, so the data is co-partitioned with
any aggregation on the same keys. Spark reads bucketing metadata only from its catalog, so a folder
is temporarily registered as an external table while it is written or opened. Dropping that table
does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.filesystem import FileSystem

_BUCKET_COUNT_MARKER = "_buckets"
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


def write_bucketed(df: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Write `df` to a new folder. If it is partitioned by `keys`, each bucket is one file."""
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    n_buckets = _get_shuffle_partitions(spark)
    writer = df.write.bucketBy(n_buckets, *keys)
    with _temp_table_name(spark) as table_name, _concurrent_writers(spark):
        writer.saveAsTable(table_name, "parquet", path=fs.qualify(folder))
    fs.write_text(f"{folder}/{_BUCKET_COUNT_MARKER}", str(n_buckets))


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read a folder as a table bucketed by `keys`.

    Falls back to a plain Parquet read if the folder is not bucketed or its bucket count differs
    from the session's shuffle partition count, so a growing table is not tied to its initial
    parallelism.
    """
    fs = FileSystem(spark, folder)
    n_buckets = _get_shuffle_partitions(spark)
    if fs.read_text(f"{folder}/{_BUCKET_COUNT_MARKER}") != str(n_buckets):
        return spark.read.schema(schema).parquet(folder)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS LOCATION :folder",
            {"folder": fs.qualify(folder)},
        )
        return spark.table(table_name)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the effective shuffle partition count, accounting for AQE's separate setting."""
    return spark._jconf.numShufflePartitions()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.reelmood_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers.

    Without them, a task sorts all its rows even when it writes a single bucket.
    """
    previous_limit = int(spark.conf.get(_MAX_OPEN_FILES_SETTING))
    spark.conf.set(_MAX_OPEN_FILES_SETTING, max(previous_limit, _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, previous_limit)
