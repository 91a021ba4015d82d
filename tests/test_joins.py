"""Tests that salted joins match plain joins and spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from reelmood.operators import joins
from reelmood.operators.joins import broadcast_or_salted_join, salted_join
from reelmood.scratch import materialize_with_size
from tests.support import (
    assert_same_rows,
    frame,
    get_max_rows_per_task,
    get_physical_plan,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    return spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(id) END AS key"
    )


@pytest.fixture
def table(spark):
    lookup_rows = [(0, "hot"), (0, "hot"), (1, "rare"), (2, "unused"), (None, "null")]
    return frame(spark, lookup_rows, "key long, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, table, how, only_salt_splits):
    assert_same_rows(
        salted_join(rows, table, ["key"], ["id"], how), rows.join(table, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_tasks(rows, table, only_salt_splits):
    assert get_max_rows_per_task(rows.join(table, "key", "left")) >= 2_000
    assert (
        get_max_rows_per_task(
            broadcast_or_salted_join(
                rows, materialize_with_size(table), ["key"], ["id"], "left"
            )
        )
        < 900
    )


def test_key_with_few_large_rows_is_salted(spark, table, only_salt_splits):
    df = spark.range(32).withColumn("key", F.lit(1))
    row_bytes = F.lit(joins.TASK_BYTES)
    assert get_max_rows_per_task(salted_join(df, table, ["key"], ["id"])) == 32
    assert (
        get_max_rows_per_task(
            salted_join(df, table, ["key"], ["id"], content_bytes=row_bytes)
        )
        < 12
    )


def test_small_table_uses_broadcast_join(rows, table):
    plan = get_physical_plan(
        broadcast_or_salted_join(rows, materialize_with_size(table), ["key"], ["id"])
    )
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


def test_salted_join_rejects_join_type_that_duplicates_unmatched_rows(rows, table):
    with pytest.raises(ValueError, match="would repeat"):
        salted_join(rows, table, ["key"], ["id"], "full")
