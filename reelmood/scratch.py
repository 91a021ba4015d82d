"""Materialized intermediate results that survive executor loss, and size-aware broadcasts."""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from reelmood.sources.filesystem import FileSystem, TemporaryFolder

# Maximum estimated in-memory size of a table that is broadcast.
BROADCAST_BYTES = 64 * 1024**2
# Tables up to this size on disk are aggregated in a single task to avoid a shuffle.
_SINGLE_TASK_BYTES = 2 * 1024**2

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _local_folder()
    return folder


@cache
def _local_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reelmood-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder, removed when the scope or application ends."""
    return _create_temp_folder(spark).path


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    parent = shared_folder(spark)
    folder = FileSystem(spark, parent).make_temporary_folder(parent)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in the `with` block or decorated job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared folder and return a DataFrame that reads that copy.

    Unlike `DataFrame.checkpoint`, the copy is columnar, so readers benefit from column pruning and
    the planner knows its actual size.
    """
    return materialize_with_size(df).frame


def materialize_with_size(df: DataFrame) -> "Measured":
    """Materialize `df` and return it with its size statistics."""
    return _write_measured(df, _create_temp_folder(df.sparkSession))


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> "Measured":
    """Materialize the result of `compute` and remove the intermediate scratch tables it created."""
    folder = _create_temp_folder(spark)
    with scratch_scope():
        return _write_measured(compute(), folder)


def _write_measured(df: DataFrame, folder: TemporaryFolder) -> "Measured":
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.mode("append").parquet(folder.path)
    materialized = read_with_size(df.sparkSession, folder.path, df.schema)
    return Measured(materialized.frame, materialized.size, folder)


def read_with_size(spark: SparkSession, folder: str, schema: StructType) -> "Measured":
    """Read an existing Parquet table and return it with its size statistics."""
    df = spark.read.schema(schema).parquet(folder)
    return Measured(df, _Size(df, folder))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it fits within `BROADCAST_BYTES`."""
    return materialize_with_size(df).for_join()


@dataclass(frozen=True)
class Measured:
    """A materialized table, or a view of one, with lazily computed size statistics."""

    frame: DataFrame
    size: "_Size"
    # Set only for tables written by `materialize_with_size` or `materialize_scoped`, not for views.
    own_folder: TemporaryFolder | None = None

    @property
    def n_rows(self) -> int:
        """Row count of the materialized table. For a view, this is an upper bound."""
        return self.size.n_rows

    def view(self, df: DataFrame) -> "Measured":
        """Wrap a DataFrame derived from this table, reusing this table's size as an upper bound."""
        return Measured(df, self.size)

    def reduced_to(self, df: DataFrame) -> "Measured":
        """Wrap a DataFrame no larger than this table, materializing it unless this one is small."""
        return self.view(df) if self.size.is_small else materialize_with_size(df)

    def replaced_by(self, step_fn: Callable[["Measured"], DataFrame]) -> "Measured":
        """Materialize the next iteration, then remove this table and the step's scratch tables."""
        next_state = materialize_scoped(self.frame.sparkSession, lambda: step_fn(self))
        if self.own_folder:
            self.own_folder.remove()
        return next_state

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, otherwise unchanged."""
        return F.broadcast(self.frame) if self.size.is_small else self.frame


@dataclass(frozen=True)
class _Size:
    stored: DataFrame
    folder: str

    @cached_property
    def n_rows(self) -> int:
        return (
            self._totals.n_rows
            if self._on_disk <= BROADCAST_BYTES
            else self.stored.count()
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether both the on-disk size and the estimated in-memory size allow a broadcast.

        On-disk size alone can only rule a table out, because repeated values compress well.
        """
        return (
            self._on_disk <= BROADCAST_BYTES
            and (self._totals.n_bytes or 0) <= BROADCAST_BYTES
        )

    @cached_property
    def _on_disk(self) -> int:
        return FileSystem(self.stored.sparkSession, self.folder).total_bytes(
            self.folder
        )

    @cached_property
    def _totals(self) -> Row:
        df = (
            self.stored.coalesce(1)
            if self._on_disk <= _SINGLE_TASK_BYTES
            else self.stored
        )
        n_bytes = F.sum(_estimate_row_bytes(df.schema)).alias("n_bytes")
        return df.agg(F.count("*").alias("n_rows"), n_bytes).first()


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size: 8 bytes per field, plus the content of variable-length values."""
    variable_sizes = [
        F.zeroifnull(_estimate_content_bytes(F.col(field.name), field.dataType))
        for field in schema
        if not _is_fixed_width(field.dataType)
    ]
    return sum(variable_sizes, F.lit(8 * (len(schema) + 1)).cast("long"))


def _estimate_content_bytes(column: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType) and _is_fixed_width(kind.elementType):
        return 8 * F.array_size(column)
    if (
        isinstance(kind, MapType)
        and _is_fixed_width(kind.keyType)
        and _is_fixed_width(kind.valueType)
    ):
        return 16 * F.array_size(F.map_keys(column))
    return F.octet_length(column.cast("string"))


def _is_fixed_width(kind: DataType) -> bool:
    return isinstance(kind, (NumericType, BooleanType))
