"""Shared utilities for operators that run Python code in Spark tasks."""

import ctypes
import io
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

import reelmood
from reelmood.scratch import shared_folder
from reelmood.sources.filesystem import FileSystem

# Processing a batch of text uses roughly 30 times its size in memory.
BATCH_BYTES = 1024**2

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_malloc_trim = getattr(ctypes.pythonapi, "malloc_trim", None)
_prepared_contexts = WeakSet()
_prepare_lock = threading.Lock()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size in bytes.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    package_dir = Path(reelmood.__file__).parent
    with _prepare_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if package_dir.is_dir() and spark.sparkContext not in _prepared_contexts:
            spark.sparkContext.addPyFile(_write_package_archive(spark, package_dir))
            _prepared_contexts.add(spark.sparkContext)


def _write_package_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    shared_dir = shared_folder(spark)
    fs = FileSystem(spark, shared_dir)
    # Use a unique name: Spark rejects duplicate file names, e.g. after a module reload in a notebook.
    path = f"{fs.make_temporary_folder(shared_dir).path}/{package_dir.name}-{uuid4().hex}.zip"
    fs.write_bytes(path, buffer.getvalue())
    return path


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the OS when the block or decorated function exits.

    Workers are reused across tasks, and Arrow, NumPy and Python each retain their own freed
    memory. Without this, a worker would hold the peak usage of all three at once.
    """
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if _malloc_trim:
            _malloc_trim(0)


def spread_by(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count, so AQE does not coalesce partitions by size.

    Use this for work that is expensive relative to its input size.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *keys).groupBy(*keys)


def balanced_slices(
    sizes: np.ndarray, target_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a sequence into contiguous slices of roughly equal total size, close to `target_size`."""
    offsets = np.cumsum(sizes) - sizes
    total_size = int(np.sum(sizes))
    target_offsets = np.linspace(
        0, total_size, max(1, round(total_size / target_size)), endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into a single array."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
