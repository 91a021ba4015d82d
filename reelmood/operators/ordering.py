"""Ranking and row numbering within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.parallel import side_by_side
from reelmood.scratch import materialize_with_size

SortOrder = Sequence[Column | str]

# Maximum group size to sort in a single task.
MAX_WINDOW_ROWS = 500_000


def fits_single_partition(row_bound: int | None) -> bool:
    """Return whether the upper bound on group size is known and small enough for a plain window."""
    return row_bound is not None and row_bound <= MAX_WINDOW_ROWS


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, with their one-based rank.

    For `k` up to 1,000, Spark limits each group to `k` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    name: str,
    start: int = 1,
    row_bound: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers within each group, from `start`. Keys must not be null.

    Rows are range partitioned and sorted, so a large group spans many tasks. A row's number is its
    position in its group within the partition plus the group's row count in earlier partitions.
    The sorted rows are materialized because range boundaries are sampled, and both reads must see
    the same partitioning.

    `row_bound` is a known upper bound on group size that lets small inputs use a plain window.
    """
    if fits_single_partition(row_bound):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(name, row_number.cast("long") + (start - 1))

    ordered = materialize_with_size(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = ordered.frame.groupBy(*keys, "_range").agg(
        F.count("*").alias("n_rows"), F.min("_serial").alias("first_serial")
    )
    cumulative_rows = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    preceding_rows = cumulative_rows - F.col("n_rows")
    offsets = partition_stats.select(
        *keys,
        "_range",
        (preceding_rows - F.col("first_serial") + start).alias("_offset"),
    )
    return ordered.frame.join(
        ordered.reduced_to(offsets).for_join(), [*keys, "_range"]
    ).select(*df.columns, (F.col("_serial") + F.col("_offset")).alias(name))


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: SortOrder,
    right_order: SortOrder,
    name: str = "pair_no",
) -> DataFrame:
    """Full outer join on row number within each group, padding the shorter side with nulls."""
    sides = {"left": (left, keys, left_order), "right": (right, keys, right_order)}
    numbered = side_by_side(
        left.sparkSession, lambda side: number_rows(*sides[side], name), sides
    )
    return numbered["left"].join(numbered["right"], [*keys, name], "full")
