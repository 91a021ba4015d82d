"""Partitioned Parquet staging tables that hold intermediate results between jobs."""

import time
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import product
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.schemas import CORPUS, ORIENTATIONS, SPLITS
from reelmood.sources.tables import StoredTable, empty_table

# Filter on a partition column: one value, several values, or None for no filter.
ScopeFilter = str | Collection[str] | None
# Spark's placeholder for a null or empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def filter_by_scope(df: DataFrame, **scope: ScopeFilter) -> DataFrame:
    """Filter rows by column values, e.g. `filter_by_scope(facts, split="train")`."""
    conditions = [
        F.col(column).isin(values) for column, values in _normalize_scope(scope).items()
    ]
    return df.filter(reduce(and_, conditions)) if conditions else df


class Stage(StoredTable):
    """A Parquet table partitioned by its key columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_cols: Sequence[str] = CORPUS,
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(partition_cols)

    def read(self, **scope: ScopeFilter) -> DataFrame:
        """Read the table, scanning only the partitions that match `scope`."""
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self._columns)
        )
        if "genre" in self.keys:
            # Empty partition values are read back as null. Null genres are never stored, so restore "".
            df = df.fillna("", ["genre"])
        return filter_by_scope(df, **scope)

    def write(self, df: DataFrame, **scope: ScopeFilter) -> DataFrame:
        """Overwrite all partitions that match `scope` with the matching rows of `df` and read them back.

        Other partitions are left unchanged.
        """
        existing_partitions = self._datasets(scope)
        df = filter_by_scope(df, **scope).select(*self._columns)
        if "genre" in self.keys:
            # Rebalance to coalesce small genres into few files and split large ones across tasks.
            df = df.hint("rebalance", *self.keys)
        writer = df.write.partitionBy(*self.keys).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        for partition_path, old_file in existing_partitions.items():
            if self._files.exists(old_file):
                empty_df = empty_table(self.spark, self.schema).drop(*self.keys)
                empty_df.write.mode("overwrite").parquet(partition_path)
        return self.read(**scope)

    def _datasets(self, scope: dict[str, ScopeFilter]) -> dict[str, str]:
        """Map each existing partition that matches `scope` to one of its data files."""
        filters = _normalize_scope(scope)
        pattern = "/".join(f"{key}=*" for key in self.keys)
        partitions = {}
        for partition_path in self._files.find(self.path, pattern):
            segments = partition_path.split("/")[-len(self.keys) :]
            specs = (
                unquote(segment).removesuffix(_HIVE_DEFAULT_PARTITION)
                for segment in segments
            )
            partition_values = dict(spec.split("=", 1) for spec in specs)
            if all(
                partition_values[column] in allowed
                for column, allowed in filters.items()
            ):
                for data_file in self._files.find(partition_path, "*.parquet")[:1]:
                    partitions[partition_path] = data_file
        return partitions


class RestartableStage(Stage):
    """A stage that records each corpus's last completed write time in a marker file."""

    def write(self, df: DataFrame, **scope: ScopeFilter) -> DataFrame:
        markers = self._markers(scope)
        for marker in filter(self._files.exists, markers):
            self._files.write_text(marker, "")
        written_df = super().write(df, **scope)
        finished_at = str(time.time_ns())
        for marker in markers:
            self._files.write_text(marker, finished_at)
        return written_df

    def finished_at(self, split: str, orientation: str) -> int | None:
        """Return a corpus's completion time in nanoseconds, or None if unwritten or interrupted."""
        timestamp = self._files.read_text(self._marker(split, orientation))
        return int(timestamp) if timestamp else None

    def _markers(self, scope: dict[str, ScopeFilter]) -> list[str]:
        corpora = resolve_corpora(scope.get("split"), scope.get("orientation"))
        return [self._marker(*corpus) for corpus in corpora]

    def _marker(self, split: str, orientation: str) -> str:
        return f"{self.path}/_finished_{split}_{orientation}"


def resolve_corpora(
    split: ScopeFilter = None, orientation: ScopeFilter = None
) -> list[tuple[str, str]]:
    """Return the (split, orientation) pairs selected by the given filters."""
    filters = _normalize_scope({"split": split, "orientation": orientation})
    return list(
        product(filters.get("split", SPLITS), filters.get("orientation", ORIENTATIONS))
    )


def _normalize_scope(scope: dict[str, ScopeFilter]) -> dict[str, list[str]]:
    return {
        column: [value] if isinstance(value, str) else list(value)
        for column, value in scope.items()
        if value is not None
    }
