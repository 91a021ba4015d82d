"""Tests for range sharding: size balance, sort order and slot assignment."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from reelmood.llm.queries import shard_documents
from reelmood.llm.sharding import assign_shards, write_shards
from reelmood.scratch import materialize
from tests.llm.support import (
    preserves_conflicting_columns,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    final_plan,
    frame,
    records,
    get_sample_data_dir,
)

RECORDS_SCHEMA = "id long, name string, weight long"


def shard(df, n_shards, **options):
    columns = map(F.col, ("name", "weight", "id"))
    return assign_shards(materialize(df), n_shards, *columns, **options)


def compute_shard_sizes(rows, size_col="weight"):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row[size_col] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: a third of the rows on one hot key, and two on each other key.

    The sizes of the other rows tend to grow with the key.
    """
    rng = random.Random(0)
    regular_rows = [
        (n, f"k{n // 2:05}", rng.randint(1, 2 + n // 50)) for n in range(8000)
    ]
    return regular_rows + [(n, "k02000 hot", 40) for n in range(8000, 12_000)]


def test_shards_are_balanced_ranges_and_only_hot_key_is_split(spark, skewed):
    sharded_df = shard(frame(spark, skewed, RECORDS_SCHEMA), 10)
    rows = records(sharded_df)
    sizes = compute_shard_sizes(rows)
    assert len(rows) == len(skewed) and sorted(sizes) == list(range(10))
    assert all(abs(size / sizes.total() * 10 - 1) <= 0.04 for size in sizes.values())
    ordered_keys = [
        row["name"] for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert ordered_keys == sorted(ordered_keys)
    shards_per_key = Counter(
        name for name, _ in {(row["name"], row["shard"]) for row in rows}
    )
    assert [name for name, n in shards_per_key.items() if n > 1] == ["k02000 hot"]
    assert "Python" not in final_plan(sharded_df)
    assert_same_rows(
        shard(frame(spark, skewed[::-1], RECORDS_SCHEMA).repartition(7), 10), rows
    )


def test_slots_are_contiguous_when_shard_spans_multiple_ranges(spark, skewed):
    rows = records(shard(frame(spark, skewed, RECORDS_SCHEMA), 1, max_range_size=5000))
    assert compute_shard_sizes(rows) == {0: sum(weight for *_, weight in skewed)}


def test_handles_nulls_duplicate_rows_and_oversized_record(spark):
    rows = [(None, None, None), (1, "", 0), (2, "é'\"\\", -5), (3, "b", 10**12)]
    rows += [(4, "c", 9)] * 50
    sharded_rows = records(
        shard(with_conflicting_columns(frame(spark, rows, RECORDS_SCHEMA)), 24)
    )
    assert len(sharded_rows) == len(rows) and preserves_conflicting_columns(
        sharded_rows
    )
    assert set(compute_shard_sizes(sharded_rows)) <= set(range(24))
    assert len({row["shard"] for row in sharded_rows if row["id"] == 4}) == 1


def test_shards_round_trip_through_parquet(spark, skewed, out):
    sharded_df = shard(frame(spark, skewed[:300], RECORDS_SCHEMA), 3)
    write_shards(sharded_df, out)
    assert_same_rows(spark.read.parquet(out).select(*sharded_df.columns), sharded_df)


def test_query_balances_shards_by_byte_size(spark):
    data_dir = get_sample_data_dir("sf0.1")
    rows = records(shard_documents(spark, data_dir))
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(data_dir, "documents")
    }
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows],
        [(doc_id, len(text) + 8, crc32(text)) for doc_id, text in texts.items()],
    )
    sizes = compute_shard_sizes(rows, "size")
    tolerance = max(0.04 * sizes.total() / 24, *(row["size"] for row in rows))
    assert all(
        abs(sizes[shard_id] - sizes.total() / 24) <= tolerance for shard_id in range(24)
    )
