"""Partition entries extracted from texts by key into buckets of bounded size.

A corpus has about one entry per word, too many to shuffle as individual rows. They are packed into
arrays instead, with one row per batch of texts and bucket. When there are so many buckets that a
batch would have only a few entries for each, entries are first shuffled to a range of buckets and
then repartitioned within that range. This keeps the arrays long, and an intermediate task holds no
more data than a final one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from reelmood.llm.tasks import balanced_slices, returning_memory

# Maximum number of buckets that one batch is split across, which leaves about ten words per bucket.
MAX_FAN_OUT = 16_384


class BucketEntries(NamedTuple):
    """Entries of one kind. Entries with equal keys go to the same bucket, regardless of kind."""

    kind: int
    keys: np.ndarray
    columns: dict[str, np.ndarray]


@dataclass(frozen=True)
class BucketPartitioner:
    """Shuffles entries into buckets by key. `columns` is the union of every kind's columns."""

    n_buckets: int
    columns: dict[str, pa.DataType]

    def meet(
        self,
        texts: DataFrame,
        extract_entries: Callable[[pa.RecordBatch], Iterator[BucketEntries]],
        reduce_fn: Callable[[pa.Table], pa.Table],
        output_schema: dict[str, pa.DataType],
    ) -> DataFrame:
        """Bucket the entries of `texts` and apply `reduce_fn` per bucket. See `unpack_entries`."""
        first_width, *remaining_widths = self._range_widths()

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in balanced_slices(
                    pc.binary_length(batch["text"]).to_numpy()
                ):
                    salt = xxh32_intdigest(
                        batch["doc_id"][row_slice].to_numpy().tobytes()
                    )
                    for entries in extract_entries(batch[row_slice]):
                        yield self._pack(entries, first_width, salt)

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            with returning_memory():
                return reduce_fn(bucket)

        # An entry's routing depends on its batch, so sort to get the same batches on a task retry.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        packed_rows = sorted_texts.mapInArrow(
            pack_batches, from_arrow_schema(self._schema)
        )
        for width in remaining_widths:
            packed_rows = self._narrow(packed_rows, width)
        return packed_rows.groupBy("bucket").applyInArrow(
            reduce_bucket, from_arrow_schema(pa.schema(output_schema))
        )

    @property
    def _schema(self) -> pa.Schema:
        """Packed row schema. `target` holds each entry's final bucket; null in the last shuffle."""
        list_types = {name: pa.list_(dtype) for name, dtype in self.columns.items()}
        target_type = pa.list_(pa.int32())
        return pa.schema(
            {
                "bucket": pa.int32(),
                "kind": pa.int8(),
                "target": target_type,
                **list_types,
            }
        )

    def _range_widths(self) -> list[int]:
        """Return the width of the bucket ranges for each shuffle. The last width is 1."""
        n_shuffles = next(n for n in count(1) if MAX_FAN_OUT**n >= self.n_buckets)
        fan_out = ceil(self.n_buckets ** (1 / n_shuffles))
        return [fan_out**power for power in reversed(range(n_shuffles))]

    def _narrow(self, packed_rows: DataFrame, width: int) -> DataFrame:
        def repack_bucket(bucket: pa.Table) -> pa.Table:
            salt = bucket["bucket"][0].as_py()
            packed_batches = []
            for kind in bucket["kind"].unique().to_pylist():
                flattened = _flatten_entries(bucket, kind, "target", *self.columns)
                columns = {
                    name: x.to_numpy() for name, x in flattened.items() if len(x)
                }
                targets = columns.pop("target")
                packed_batches.append(
                    self._pack(BucketEntries(kind, targets, columns), width, salt)
                )
            return pa.Table.from_batches(packed_batches)

        return packed_rows.groupBy("bucket").applyInArrow(
            repack_bucket, from_arrow_schema(self._schema)
        )

    def _pack(self, entries: BucketEntries, width: int, salt: int) -> pa.RecordBatch:
        """Pack entries into one row per range of `width` buckets.

        `salt` selects the bucket within the range that the row is sent to. Entries keep their
        input order, which compresses well.
        """
        targets = (entries.keys % self.n_buckets).astype(np.int32)
        columns = entries.columns | ({"target": targets} if width > 1 else {})
        range_ids = (targets // width).astype(
            np.min_scalar_type(self.n_buckets // width)
        )
        order = np.argsort(range_ids, kind="stable")
        buckets = range_ids[order].astype(np.int32) * width + salt % width
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        offsets = np.append(starts, len(order)).astype(np.int32)
        arrays = {
            field.name: pa.nulls(len(starts), field.type) for field in self._schema
        }
        arrays |= {
            "bucket": buckets[starts],
            "kind": np.full(len(starts), entries.kind, np.int8),
        }
        arrays |= {
            name: pa.ListArray.from_arrays(offsets, x[order])
            for name, x in columns.items()
        }
        return pa.record_batch(arrays, schema=self._schema)


def unpack_entries(bucket: pa.Table, kind: int, *columns: str) -> pa.Table:
    """Return a bucket's entries of the given kind as a table with one row per entry."""
    return pa.table(_flatten_entries(bucket, kind, *columns))


def _flatten_entries(bucket: pa.Table, kind: int, *columns: str) -> dict[str, pa.Array]:
    rows = bucket.filter(pc.equal(bucket["kind"], kind))
    return {name: rows[name].combine_chunks().flatten() for name in columns}
