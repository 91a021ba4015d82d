"""Helpers for adding temporary columns to a DataFrame without column name collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.operators.joins import broadcast_or_salted_join
from reelmood.scratch import Measured


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with one or more underscores until it differs from every column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame, lookup: Measured, how: str = "left", **join_keys: Column
) -> tuple[DataFrame, str]:
    """Join the matching `lookup` row as a struct column; return the result and the column name.

    `join_keys` maps columns of `lookup` to key expressions on `df`. The lookup table is
    broadcast if it is small enough, and shuffled otherwise.
    """
    struct_col = make_unique_column_name(df, "found")
    lookup_df = lookup.view(
        lookup.frame.select(F.struct("*").alias(struct_col))
    ).for_join()
    return (
        df.join(
            lookup_df,
            [key == F.col(struct_col)[field] for field, key in join_keys.items()],
            how,
        ),
        struct_col,
    )


def join_skewed_lookup(
    df: DataFrame,
    lookup: Measured,
    lookup_key_col: str,
    join_key: Column,
    row_id: Column,
    content_col: str,
) -> tuple[DataFrame, str]:
    """Like `join_lookup`, but on a single `join_key` that may be heavily skewed.

    If the lookup table is shuffled, keys with many bytes in `content_col` are salted by `row_id`.
    """
    struct_col, key_col, salt_col = (
        make_unique_column_name(df, name) for name in ("found", "group", "salt")
    )
    keyed_lookup = lookup.view(
        lookup.frame.select(
            F.col(lookup_key_col).alias(key_col), F.struct("*").alias(struct_col)
        )
    )
    keyed_df = df.withColumn(key_col, join_key)
    n_bytes = F.octet_length(content_col)
    return (
        broadcast_or_salted_join(
            keyed_df, keyed_lookup, [key_col], [row_id], "left", n_bytes, salt_col
        ).drop(key_col),
        struct_col,
    )


def with_non_inlined_column(
    df: DataFrame, name: str, value: Column
) -> tuple[DataFrame, str]:
    """Add `value` as a temporary column the optimizer cannot inline; also return the column name.

    If inlined, a Python UDF would be re-evaluated for every filter or function that uses its
    result, and an array would be rebuilt for each element processed by a lambda that reads it.
    """
    name = make_unique_column_name(df, name)
    return df.withColumn(name, F.explode(F.array(value))), name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns."""
    df, struct_col = with_non_inlined_column(df, "fields", struct)
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call (`lit` makes one per element)."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
