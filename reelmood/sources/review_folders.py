"""List and read directories of review files on the executors.

Spark's built-in file sources hold the entire listing in one process and emit no row for an empty
file. This module keeps the listing in a DataFrame instead. Files are accessed through PyArrow, so
they can be on a shared mount, on HDFS or in any object store that PyArrow supports.
"""

import sys
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.scratch import Measured, materialize_with_size
from reelmood.sources.filesystem import FileSystem

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Review directories are laid out as <root>/<collection>/<orientation>/<file>.
CORPUS_FOLDERS = {
    "reviews/pos": ("train", "pos"),
    "reviews/neg": ("train", "neg"),
    "test_reviews/pos": ("test", "pos"),
    "test_reviews/neg": ("test", "neg"),
}
FILES_PER_TASK = 20_000

_FILES_PER_BATCH = 256
_MANIFEST_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "split": pa.string(),
        "orientation": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def read_review_folders(
    spark: SparkSession,
    root: str,
    folders: Mapping[str, tuple[str, str]] = CORPUS_FOLDERS,
) -> DataFrame:
    """Read a directory tree as a `review_files` table with one row per file, including empty files.

    `folders` maps subdirectories of `root` to their split and orientation.
    """
    return with_bodies(materialize_with_size(list_review_files(spark, root, folders)))


def list_review_files(
    spark: SparkSession,
    root: str,
    folders: Mapping[str, tuple[str, str]] = CORPUS_FOLDERS,
) -> DataFrame:
    """Return the file manifest (`review_files` without `body`), using one task per directory.

    Missing subdirectories are treated as empty. As in Spark, names starting with `.` or `_` are skipped.
    """
    filesystem = FileSystem(spark, root)
    if not filesystem.exists(root):
        raise FileNotFoundError(f"no review folders in {root}")
    corpora = [
        [filesystem.qualify(f"{root}/{folder}"), *corpus]
        for folder, corpus in folders.items()
    ]
    corpus_ids_df = spark.range(len(corpora), numPartitions=len(corpora))
    corpus = F.array(*map(F.lit, corpora))[F.col("id").cast("int")]
    return corpus_ids_df.select(corpus.alias("corpus")).mapInArrow(
        _list_files, from_arrow_schema(_MANIFEST_SCHEMA)
    )


def with_bodies(manifest: Measured) -> DataFrame:
    """Read each file in the manifest into a `body` column. Invalid UTF-8 is replaced with U+FFFD."""
    parallelism = manifest.frame.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = manifest.frame.repartition(
        parallelism + manifest.n_rows // FILES_PER_TASK, "file_path"
    )
    return repartitioned_df.mapInArrow(
        _read, repartitioned_df.withColumn("body", F.lit("")).schema
    )


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder, split, orientation in batch["corpus"].to_pylist():
            filesystem, path = _resolve_filesystem(folder)
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            for start in range(0, len(file_infos), FILES_PER_TASK):
                rows = [
                    (f"{folder}/{info.base_name}", split, orientation, info.mtime)
                    for info in file_infos[start : start + FILES_PER_TASK]
                    if info.is_file and not info.base_name.startswith((".", "_"))
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_MANIFEST_SCHEMA))
                )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem_cache = {}

    def read_body(file_path: str) -> str:
        folder, name = file_path.rsplit("/", 1)
        if folder not in filesystem_cache:
            filesystem_cache[folder] = _resolve_filesystem(folder)
        filesystem, path = filesystem_cache[folder]
        with filesystem.open_input_stream(f"{path}/{name}", compression=None) as stream:
            return stream.read().decode(errors="replace")

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            yield chunk.append_column(
                "body", list(map(read_body, chunk["file_path"].to_pylist()))
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
