"""Crash-safe Parquet tables that are updated in atomic batches.

Each batch attempt is written to a new folder and becomes visible only once its commit marker
exists. Readers therefore never see a partial batch, replayed batches are detected, and nothing is
overwritten. A table supports one writer at a time. Superseded and uncommitted folders are left for
the storage retention policy to expire.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators.ordering import first_per_group
from reelmood.sources.bucketed import read_bucketed, write_bucketed
from reelmood.sources.tables import StoredTable, empty_table

_COMMIT_MARKER_PREFIX = "_done_"
_WHOLE_TABLE = "whole"


class Batch(NamedTuple):
    number: int
    folder: str
    label: str


class BatchTable(StoredTable):
    """Base class for tables stored as one folder per batch."""

    _partition_by: Sequence[str] = ()

    def batches(self, number: int | str = "*") -> list[Batch]:
        """List the committed batches in order, optionally filtered by batch number."""
        committed = []
        for marker in self._files.find(
            self.path, f"batch={number}/attempt=*/{_COMMIT_MARKER_PREFIX}*"
        ):
            folder, name = marker.rsplit("/", 1)
            batch_no = int(folder.split("/")[-2].removeprefix("batch="))
            committed.append(
                Batch(
                    batch_no, folder, unquote(name.removeprefix(_COMMIT_MARKER_PREFIX))
                )
            )
        return sorted(committed)

    def has(self, batch_no: int) -> bool:
        return bool(self.batches(batch_no))

    def next_batch_no(self) -> int:
        return max((batch.number for batch in self.batches()), default=-1) + 1

    def _write(self, df: DataFrame, batch_no: int, label: str = "") -> None:
        folder = f"{self.path}/batch={batch_no}/attempt={uuid.uuid4()}"
        self._write_files(df.select(*self._columns), folder)
        self._files.write_text(
            f"{folder}/{_COMMIT_MARKER_PREFIX}{quote(label, safe='')}", ""
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self._partition_by).parquet(folder)

    def _read(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, with the batch number in the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        if not batches:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, attempt string").option(
            "basePath", self.path
        )
        return reader.parquet(*(batch.folder for batch in batches)).drop("attempt")


class AppendTable(BatchTable):
    """An append-only table whose batches are numbered consecutively from 0.

    Each full group of `merge_every` batches is compacted into one batch of a nested `AppendTable`,
    so the number of folders a reader opens is logarithmic in the number of batches.
    """

    merge_every = 16

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write `df` as batch `batch_no` unless already committed, and return the stored batch."""
        if batch_no and not self.has(batch_no - 1):
            raise ValueError(f"{self.path} lacks the batch before {batch_no}")
        if not self.has(batch_no):
            self._write(df, batch_no)
        unmerged = self._unmerged()
        group_size = self.merge_every
        for last_batch_no in unmerged[group_size - 1 :: group_size]:
            group_df = self._rows_of(
                range(last_batch_no + 1 - group_size, last_batch_no + 1)
            )
            self._merged().append(
                group_df.hint("rebalance"), last_batch_no // group_size
            )
        return self._rows_of([batch_no])

    def next_batch_no(self) -> int:
        return self._unmerged().stop

    def read(self) -> DataFrame:
        return self._read_before(self.next_batch_no())

    def _read_before(self, stop: int) -> DataFrame:
        """Read each of the first `stop` batches exactly once, even during concurrent compaction."""
        n_groups = min(self._merged().next_batch_no(), stop // self.merge_every)
        unmerged_df = self._rows_of(range(n_groups * self.merge_every, stop))
        return (
            unmerged_df.union(self._merged()._read_before(n_groups))
            if n_groups
            else unmerged_df
        )

    def _merged(self) -> "AppendTable":
        return AppendTable(self.spark, f"{self.path}/merged", self.schema)

    def _unmerged(self) -> range:
        if not self.has(0):
            return range(0)
        start = self._merged().next_batch_no() * self.merge_every
        return range(
            start, next(number for number in count(start) if not self.has(number))
        )

    def _rows_of(self, batch_nos: Sequence[int]) -> DataFrame:
        return self._read([batch for n in batch_nos for batch in self.batches(n)]).drop(
            "batch"
        )


class PartitionedLog(BatchTable):
    """An append-only streaming log, partitioned by the integer `part` for partition pruning.

    Batches are numbered consecutively from 0 and compacted in the carry pattern of a binary
    counter, so n batches occupy O(log n) folders that can be located without listing the table.
    """

    _partition_by = ("part",)

    @staticmethod
    def parts_of(df: DataFrame) -> list[int]:
        return [row.part for row in df.select("part").distinct().collect()]

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write `df` as batch `batch_no` unless that batch is already committed."""
        if not self.has(batch_no):
            to_compact = _holders(batch_no - 1) - _holders(batch_no)
            previous_df = self._read(
                [batch for number in to_compact for batch in self.batches(number)]
            )
            merged_df = df.select(*self._columns).unionByName(previous_df.drop("batch"))
            self._write(merged_df.hint("rebalance", "part"), batch_no)

    def read(self, partitions: Sequence[int], last_batch_no: int) -> DataFrame:
        """Read `partitions` through batch `last_batch_no`, without opening any other partition."""
        pattern = f"part={{{','.join(map(str, partitions))}}}"
        batch_partitions = [
            batch._replace(folder=folder)
            for number in _holders(last_batch_no)
            for batch in self.batches(number)
            for folder in self._files.find(batch.folder, pattern)
        ]
        return self._read(batch_partitions).drop("batch")


def _holders(last_batch_no: int) -> set[int]:
    """Return the numbers of the batches that together hold the log through `last_batch_no`."""
    n_batches = last_batch_no + 1
    return {(n_batches >> bit << bit) - 1 for bit in range(n_batches.bit_length())}


class SnapshotTable(BatchTable):
    """A table that writes a full snapshot on every change, keeping the previous version."""

    def apply(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> DataFrame:
        """Write `transform(current table)` as the next snapshot and return the stored table.

        A non-empty `label` is an idempotency key: the change is applied at most once.
        """
        if not label or all(batch.label != label for batch in self.batches()):
            self._write(transform(self.read()), self.next_batch_no(), label)
        return self.read()

    def read(self) -> DataFrame:
        return self._read(self.batches()[-1:]).drop("batch")


class BucketedSnapshotTable(SnapshotTable):
    """A snapshot table bucketed by `keys`, so a transform that joins on them won't shuffle it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def apply(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> DataFrame:
        return super().apply(lambda _: transform(self._read_buckets()), label)

    def _read_buckets(self) -> DataFrame:
        snapshots = self.batches()
        if not snapshots:
            return self.read()
        return read_bucketed(self.spark, snapshots[-1].folder, self.schema, self.keys)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        write_bucketed(df, folder, self.keys)


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    Each batch stores only its own rows. Reads deduplicate to the latest row per key, ordered by the
    `version` column if given, otherwise by batch number. After `compact_after` batches, the next
    one writes a full snapshot, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str = "batch",
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.version = version
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert `df` (one row per key) as batch `batch_no` unless it is already committed."""
        if self.has(batch_no):
            return
        live_batches = self._live_batches(before=batch_no)
        if len(live_batches) < self.compact_after:
            self._write(df, batch_no)
        else:
            updates_df = df.select(*self._columns, F.lit(batch_no).alias("batch"))
            self._write(
                self._newest(updates_df.unionByName(self._read(live_batches))),
                batch_no,
                _WHOLE_TABLE,
            )

    def read(self) -> DataFrame:
        live_batches = self._live_batches()
        df = self._read(live_batches)
        return (self._newest(df) if len(live_batches) > 1 else df).drop("batch")

    def _live_batches(self, before: int = 0) -> list[Batch]:
        """Return the latest full snapshot and all later batches.

        Writers pass `before` to check recent batches first and avoid a full listing.
        """
        recent_batch_nos = range(max(before - self.compact_after, 0), before)
        batches = [
            batch for number in recent_batch_nos for batch in self.batches(number)
        ]
        if all(batch.label != _WHOLE_TABLE for batch in batches):
            batches = self.batches()
        start = max(
            (batch.number for batch in batches if batch.label == _WHOLE_TABLE),
            default=0,
        )
        return [batch for batch in batches if batch.number >= start]

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [F.desc(self.version)])
