"""Tables with explicit schemas. Each input table is stored as `<data_dir>/<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmood.schemas import INPUT_TABLES
from reelmood.sources.filesystem import FileSystem, escape_glob

# Caps the micro-batch size, which also limits how much data a hot key can send to a single task.
MAX_BATCH_BYTES = 16 * 1024**3


class StoredTable:
    """An output table defined by a path and an explicit schema. Construction performs no I/O."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema)
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).limit(0)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize an expensive downstream step."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
