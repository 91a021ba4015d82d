"""Joins that tolerate arbitrary key skew.

Adaptive query execution splits a hot key only in some plan shapes, and only by input size. These
joins estimate the size of each key first and salt the hot keys explicitly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.scratch import Measured, broadcast_if_small

# Approximate maximum number of bytes that one task receives for a single join key.
TASK_BYTES = 64 * 1024**2
# Estimated per-row overhead, added to the caller's `content_bytes`.
ROW_BYTES = 128


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    hash_cols: Sequence[Column | str],
    how: str = "inner",
    content_bytes: Column | None = None,
    salt_col: str = "_salt",
) -> DataFrame:
    """Join a lookup table with few rows per key: broadcast if it is small, otherwise salted."""
    if lookup.size.is_small:
        return df.join(lookup.for_join(), list(keys), how)
    return salted_join(df, lookup.frame, keys, hash_cols, how, content_bytes, salt_col)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[Column | str],
    how: str = "inner",
    content_bytes: Column | None = None,
    salt_col: str = "_salt",
) -> DataFrame:
    """Return the rows of `df.join(lookup, keys, how)`, salting each hot key across several tasks.

    The salt is a hash of `hash_cols`, so it is deterministic across task retries. Rows of `lookup`
    are replicated once per salt value, for hot keys only. Rows with a null key match nothing and
    are spread across all partitions. `df` is read twice and must not already contain `salt_col`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the rows that are copied to several tasks"
        )
    keys = list(keys)
    row_bytes = (
        F.lit(ROW_BYTES)
        if content_bytes is None
        else F.zeroifnull(content_bytes) + ROW_BYTES
    )
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(row_bytes) / TASK_BYTES).alias(salt_col)
    )
    hot_keys = broadcast_if_small(salt_counts.filter(F.col(salt_col) > 1))

    n_salts = F.coalesce(salt_col, F.lit(1))
    row_hash = F.xxhash64(*hash_cols)
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    row_salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = df.join(hot_keys, keys, "left").withColumn(salt_col, row_salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(salt_col, all_salts)
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)
