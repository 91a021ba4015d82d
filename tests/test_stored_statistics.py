"""Tests that bucketed merges avoid shuffling the stored statistics and match unbucketed merges."""

import pytest
from pyspark.sql import functions as F

from reelmood.jobs.publishing import add_to_stats
from reelmood.operators.facts import prepare_profile_facts
from reelmood.operators.stats import entity_stats, merge_stats
from reelmood.schemas import MERGED_STATS
from reelmood.sources.batch_tables import SnapshotTable
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    final_plan,
    frame,
    watched_writes,
)


def make_facts_df(spark, entity_ids):
    edge_cases = [
        ("Farce", None, 1.0),
        (None, "plot", 1.0),
        ("Farce", "", None),
        ("Quiz", " plot ", 9.0),
    ]
    regular_facts = [
        ("Farce", f"entity {entity_id}", entity_id / 20) for entity_id in entity_ids
    ]
    rows = [
        ("train", "pos", 1, *fact)
        for fact in [*edge_cases, *edge_cases, *regular_facts]
    ]
    return frame(
        spark, [*rows, (None, None, None, "Farce", "plot", 0.7)], "genre_mentions"
    )


def compute_entity_stats(facts_df):
    return entity_stats(prepare_profile_facts(facts_df), histogram=True)


def merge_batch_and_count_shuffles(facts_df, batch_name, output_dir):
    plans = []
    with watched_writes(lambda df: plans.append(final_plan(df))):
        merged_df = add_to_stats(facts_df, batch_name, output_dir)
    return merged_df, "".join(plans).count("Exchange")


def test_merge_shuffles_only_incoming_batch(spark, tmp_path):
    output_dir = str(tmp_path / "the archive's 100%")
    initial_df, *batch_dfs = (
        make_facts_df(spark, x) for x in (range(60), range(40, 90), range(80, 99))
    )
    add_to_stats(initial_df, "archive", output_dir)
    expected_df = compute_entity_stats(initial_df)
    for batch_no, batch_df in enumerate(batch_dfs, 1):
        merged_df, n_shuffles = merge_batch_and_count_shuffles(
            batch_df, f"day {batch_no}", output_dir
        )
        expected_df = merge_stats(expected_df, compute_entity_stats(batch_df))
        assert n_shuffles == 1
        assert_same_rows(merged_df, expected_df)
        n_files = len(get_parquet_mtimes(f"{output_dir}/entity_stats/batch={batch_no}"))
        assert n_files <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert not spark.catalog.listTables(pattern="reelmood_*")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_bucket_count_matches_session_shuffle_partitions(
    spark, out, configure, setting
):
    facts_df = make_facts_df(spark, range(90))
    add_to_stats(facts_df, "archive", out)
    configure({setting: "7"})
    assert merge_batch_and_count_shuffles(facts_df, "day 1", out)[1] == 2
    merged_df, n_shuffles = merge_batch_and_count_shuffles(facts_df, "day 2", out)
    assert n_shuffles == 1
    assert len(get_parquet_mtimes(f"{out}/entity_stats/batch=2")) == 7
    assert merged_df.filter("entity LIKE 'entity%' AND num_sents = 3").count() == 90


def test_merges_into_unbucketed_statistics(spark, out):
    old_df = make_facts_df(spark, range(60))
    new_df = make_facts_df(spark, range(40, 90))
    unbucketed_table = SnapshotTable(spark, f"{out}/entity_stats", MERGED_STATS)
    stored_df = unbucketed_table.apply(
        lambda _: compute_entity_stats(old_df).withColumn("action", F.lit("inserted"))
    )
    assert_same_rows(
        add_to_stats(new_df, "day 1", out),
        merge_stats(stored_df, compute_entity_stats(new_df)),
    )


def test_merge_handles_empty_table_and_empty_batch(spark, out):
    facts_df = make_facts_df(spark, range(5))
    assert add_to_stats(facts_df.limit(0), "archive", out).count() == 0
    for batch_df, action in ((facts_df, "inserted"), (facts_df.limit(0), "kept")):
        merged_df = add_to_stats(batch_df, action, out).select(
            "entity", "num_sents", "action"
        )
        assert_same_rows(
            merged_df,
            compute_entity_stats(facts_df).select("entity", "num_sents", F.lit(action)),
        )
