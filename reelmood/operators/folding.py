"""Compute a running pairwise average over ordered groups of any size.

The fold starts with a group's first value and continues with `(acc + next) / 2`. It is
order-dependent but can be split: a run of n values whose own fold is `folded` turns an earlier
result `acc` into `acc / 2^n + (folded - first / 2^n)`. Groups are therefore split into short runs
that are folded in parallel, and only the partial aggregates are merged.

A table of values can be many times larger than its source files, so the partition count is derived
from the row count: more rows mean more tasks, not larger ones.

Values stored in arrays need no shuffle after being exploded. The array rows are range-partitioned
on the sort key, and a group's values within one range (the `stretch` column) form one run.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.scratch import materialize_with_size

# A run of sorted values holds at most 2^RUN_BITS rows.
RUN_BITS = 18
VALUES_PER_TASK = 400_000
# Target range size as a fraction of VALUES_PER_TASK. The rest is headroom for sort key ties.
RANGE_FILL_FACTOR = 0.8


def partition_by_ranges(
    df: DataFrame, order_col: str, n_values: Column
) -> tuple[DataFrame, DataFrame]:
    """Range-partition materialized rows on `order_col`, weighting each row by `n_values`.

    `order_col` must be numeric and non-null. The range id is added as `stretch`. Returns the rows
    partitioned into one task per range, and the rows of skewed ranges, which have too many ties in
    `order_col` for one task. Only the start of each range is collected to the driver.
    """
    key_counts = df.groupBy(F.col(order_col).cast("double").alias("place")).agg(
        F.sum(n_values).alias("n")
    )
    target_size = RANGE_FILL_FACTOR * VALUES_PER_TASK
    running_total = F.sum("n").over(Window.partitionBy("range").orderBy("place"))
    starts = sorted(
        key_counts.repartitionByRange("place")
        .withColumn("range", F.spark_partition_id())
        .withColumn(
            "is_start",
            F.ceil(running_total / target_size)
            > F.ceil((running_total - F.col("n")) / target_size),
        )
        .filter("is_start")
        .select("place", "n")
        .collect()
    )
    # Bucketizer needs one bound even if there are no values. Range ids are its buckets from 1 up.
    bounds = [start.place for start in starts] or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=order_col, outputCol="stretch"
    )
    bucketed = bucketizer.transform(df).withColumn(
        "stretch", F.col("stretch").cast("int")
    )
    skewed_ids = [
        range_id
        for range_id, start in enumerate(starts, 1)
        if start.n + target_size > VALUES_PER_TASK
    ]
    is_skewed = F.col("stretch").isin(skewed_ids)
    partitioned = bucketed.filter(~is_skewed).repartitionById(len(bounds), "stretch")
    return partitioned, bucketed.filter(is_skewed)


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str = "sentiment",
    repeats: str | None = None,
    n_rows: int | None = None,
    dealt: DataFrame | None = None,
) -> DataFrame:
    """Fold each group's values in ascending `order_by` order, returning `n_values` and `value_col`.

    `repeats` names a column holding each value's number of consecutive occurrences. Passing
    `n_rows` avoids materializing and counting `df`.

    `dealt` holds additional values from rows already partitioned by `partition_by_ranges`, which
    are folded into runs without a shuffle. `df` then holds the values from the skewed ranges. Both
    must have a `stretch` column, and both count toward `n_rows`.
    """
    if n_rows is None:
        materialized = materialize_with_size(df)
        df = materialized.frame
        n_rows = materialized.n_rows
    partition_args = get_fold_partitions(df, n_rows)
    # Prefix the keys with a hash so that sorts compare numbers instead of long, similar strings.
    key_hash = F.xxhash64(*keys).alias("key_hash")
    group_cols = ["key_hash", *keys]
    range_cols = [] if dealt is None else ["stretch"]

    def to_singleton_runs(values: DataFrame) -> DataFrame:
        return values.select(
            key_hash,
            *keys,
            *range_cols,
            F.struct(*order_by).alias("place"),
            (F.col(repeats) if repeats else F.lit(1)).cast("long").alias("n_values"),
            F.col(value_col).cast("double").alias("first"),
        )

    # Ids are generated after the sort, so a retried task produces identical runs.
    with_run_ids = (
        to_singleton_runs(df)
        .repartitionByRange(*partition_args, *group_cols, "place")
        .sortWithinPartitions(*group_cols, "place")
        .withColumn("run", F.shiftright(F.monotonically_increasing_id(), RUN_BITS))
        .withColumn("folded", F.col("first"))
        .repartition(*partition_args, "key_hash", "run")
    )
    runs = _merge_runs(with_run_ids, [*group_cols, *range_cols, "run"], "place")
    if dealt is not None:
        prepartitioned = to_singleton_runs(dealt).withColumn("folded", F.col("first"))
        local_runs = _merge_runs(prepartitioned, [*group_cols, "stretch"], "place")
        runs = runs.unionByName(local_runs, allowMissingColumns=True)
    runs_by_key = (
        runs.drop("key_hash").repartition(*partition_args, *keys).select(key_hash, "*")
    )
    merged = _merge_runs(runs_by_key, group_cols, *range_cols, "run")
    return merged.select(*keys, "n_values", F.col("folded").alias(value_col))


def get_fold_partitions(df: DataFrame, n_values: int) -> list[int]:
    """Return `[n_partitions]` to unpack into a repartition call, or `[]` for small inputs."""
    if n_values <= VALUES_PER_TASK:
        return []
    cores = df.sparkSession.sparkContext.defaultParallelism
    return [max(cores, math.ceil(n_values / VALUES_PER_TASK))]


def _merge_runs(runs: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Merge each group's runs, in order, into a single run.

    The result does not depend on run boundaries: a null value resets the fold, so a run containing
    one has a null `first`, and an infinite result does not decay however long the next run is.
    """

    def merge_run(acc: Column, run: Column) -> Column:
        decay = F.pow(0.5, run["n_values"])
        decayed = F.nanvl(acc * decay, acc)
        return F.coalesce(
            decayed + (run["folded"] - run["first"] * decay), run["folded"]
        )

    grouped = runs.groupBy(*keys).agg(
        collect_sorted(*order_by, "n_values", "first", "folded").alias("runs"),
        F.sum("n_values").alias("n_total"),
        F.every(F.col("first").isNotNull()).alias("unbroken"),
    )
    return grouped.select(
        *keys,
        F.col("n_total").alias("n_values"),
        F.when(F.col("unbroken"), F.col("runs")[0]["first"]).alias("first"),
        F.aggregate("runs", F.lit(None).cast("double"), merge_run).alias("folded"),
    )
