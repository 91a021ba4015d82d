"""Size-balanced sharding by range partitioning on sampled splitters.

The key space starts as a single range. Each pass computes exact range sizes, draws a size-weighted
sample from the oversized ranges and splits them at its quantiles. A shard is a contiguous run of
ranges, and a record's slot is its index within its range plus that range's offset in the shard, so
no shard has to be processed by a single task. Only the splitters, their samples and one row of
statistics per range are collected to the driver.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from reelmood.functions.arrays import bind_once
from reelmood.llm.columns import literal_array, make_unique_column_name
from reelmood.scratch import materialize

# Table size alone never produces more than about twice this many ranges.
_MAX_RANGES = 16_384
_MIN_SUBRANGES = 16
_SAMPLES_PER_SUBRANGE = 16
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class _SortPosition(NamedTuple):
    """A record's sort position: its key, with a hash of its id as the tiebreaker."""

    key: int | str
    tie: int


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    record_id: Column,
    tolerance: float = 0.02,
    max_range_size: int = 1024**3,
    seed: int = 0,
) -> DataFrame:
    """Add `shard` (zero-based, in key order) and `slot` (zero-based, consecutive within a shard).

    The key must be an integer or a string; nulls sort first. Sizes that are null or below 1 count
    as 1. Each shard boundary deviates from its ideal offset by at most the slack: `tolerance` times
    the shard size, or half the largest record if that is greater. Records with equal keys stay
    together unless their total size exceeds twice the slack or `max_range_size`, the most that one
    task should sort, in which case they are split by `record_id`. Duplicate rows with the same key
    and id share a shard and get consecutive slots.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key, key_type = _normalize_sort_key(records, key)
    position = F.struct(key.alias("key"), F.xxhash64(record_id).alias("tie"))
    weight = F.greatest(size.cast("long"), F.lit(1))
    positions_df = materialize(
        records.select(position.alias("position"), weight.alias("size"))
    )

    splitters: list[_SortPosition] = []
    while True:
        ranged_df = positions_df.withColumn(
            "range", _find_range_index(F.col("position"), splitters, key_type)
        )
        range_stats = _collect_range_stats(ranged_df)
        split_plan = _plan_range_splits(
            range_stats, n_shards, tolerance, max_range_size
        )
        if not split_plan:
            break
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(ranged_df, split_plan, seed + len(splitters)),
            }
        )

    assignments = literal_array(
        _assign_ranges_to_shards(range_stats, len(splitters) + 1, n_shards),
        "struct<shard:int,first_slot:long>",
    )
    range_col = make_unique_column_name(records, "range")
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(position)) - 1
    )
    assignment = assignments[F.col(range_col)]
    return (
        records.withColumn(range_col, _find_range_index(position, splitters, key_type))
        .withColumns(
            {"shard": assignment.shard, "slot": assignment.first_slot + index_in_range}
        )
        .drop(range_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _normalize_sort_key(records: DataFrame, key: Column) -> tuple[Column, str]:
    data_type = records.select(key).schema[0].dataType
    if isinstance(data_type, IntegralType):
        return F.coalesce(key.cast("long"), F.lit(_LOWEST)), "long"
    if isinstance(data_type, StringType):
        return F.coalesce(key, F.lit("")), "string"
    raise TypeError(
        f"a shard key is an integer or a string, not {data_type.simpleString()}"
    )


def _find_range_index(
    position: Column, splitters: list[_SortPosition], key_type: str
) -> Column:
    """Count the splitters at or before `position` using binary search."""
    splitter_array = literal_array(
        [s._asdict() for s in splitters], f"struct<key:{key_type},tie:long>"
    )
    strides = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(splitter_array, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(literal_array(strides, "int"), F.lit(0), advance)

    return bind_once(position, binary_search)


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    """Collect statistics for each non-empty range, ordered by range index."""
    key = F.col("position.key")
    tiebreaker = F.col("position.tie")
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("n_records"),
        F.max("size").alias("largest"),
        F.max(key).alias("last_key"),
        F.max(tiebreaker).alias("last_tie"),
        (F.min(key) < F.max(key)).alias("keys_differ"),
        (F.min(tiebreaker) < F.max(tiebreaker)).alias("ties_differ"),
    )
    return sorted(stats_df.collect())


def _plan_range_splits(
    range_stats: list[Row], n_shards: int, tolerance: float, max_range_size: int
) -> dict[Row, int]:
    """Map each range that needs splitting to its target number of subranges.

    A range needs splitting if it is too large or contains a shard boundary far from both its ends.
    """
    total_size = sum(stats.size for stats in range_stats)
    shard_size = total_size / n_shards
    slack = max([tolerance * shard_size, *(stats.largest / 2 for stats in range_stats)])
    size_limit = min(
        max(max_range_size, total_size / _MAX_RANGES), max(shard_size / 4, 2 * slack)
    )
    split_plan = {}
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        next_boundary = ((end - stats.size + slack) // shard_size + 1) * shard_size
        needs_split = stats.size > size_limit or next_boundary < end - slack
        if needs_split and (stats.keys_differ or stats.ties_differ):
            split_plan[stats] = max(_MIN_SUBRANGES, ceil(2 * stats.size / size_limit))
    return split_plan


def _sample_splitters(
    ranged_df: DataFrame, split_plan: dict[Row, int], seed: int
) -> Iterator[_SortPosition]:
    """Yield new splitters from a size-weighted sample of the ranges in `split_plan`.

    Each record is sampled with probability size / step and given the weight max(size, step).
    """
    steps = {
        stats.range: stats.size / (n * _SAMPLES_PER_SUBRANGE)
        for stats, n in split_plan.items()
    }
    step = F.get(
        literal_array([steps.get(n) for n in range(max(steps) + 1)], "double"), "range"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("position", F.lit(seed)), 11) / 2.0**53
    )
    sample_df = (
        ranged_df.filter(uniform_draw * step < F.col("size"))
        .groupBy("range", "position.key", "position.tie")
        .agg(F.sum(F.greatest("size", step)))
    )
    samples_by_range = defaultdict(list)
    for range_index, key, tiebreaker, weight in sorted(sample_df.collect()):
        samples_by_range[range_index].append((_SortPosition(key, tiebreaker), weight))

    for stats, n_subranges in split_plan.items():
        quantiles = _weighted_quantiles(samples_by_range[stats.range], n_subranges)
        # Always split at the last key or tiebreaker to guarantee progress regardless of the sample.
        if stats.keys_differ:
            keys = [quantile.key for quantile in quantiles]
            yield from (_SortPosition(key, _LOWEST) for key in (*keys, stats.last_key))
            yield from (
                _SortPosition(key, _HIGHEST)
                for key, next_key in pairwise(keys)
                if key == next_key
            )
        else:
            yield from (*quantiles, _SortPosition(stats.last_key, stats.last_tie))


def _weighted_quantiles(
    sample: list[tuple[_SortPosition, float]], n_subranges: int
) -> list[_SortPosition]:
    if not sample:
        return []
    cum_weights = list(accumulate(weight for _, weight in sample))
    return [
        sample[bisect_left(cum_weights, cum_weights[-1] * n / n_subranges)][0]
        for n in range(1, n_subranges)
    ]


def _assign_ranges_to_shards(
    range_stats: list[Row], n_ranges: int, n_shards: int
) -> list[dict | None]:
    """Assign each range to the shard containing its midpoint, and compute its first slot there."""
    total_size = sum(stats.size for stats in range_stats)
    assignments = [None] * n_ranges
    next_slot = defaultdict(int)
    for stats, end in zip(range_stats, accumulate(stats.size for stats in range_stats)):
        shard = (2 * end - stats.size) * n_shards // (2 * total_size)
        assignments[stats.range] = {"shard": shard, "first_slot": next_slot[shard]}
        next_slot[shard] += stats.n_records
    return assignments
