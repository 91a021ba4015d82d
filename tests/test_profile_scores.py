"""Tests that block-wise scoring matches a plain join and sum, and spreads queries across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from reelmood import scratch
from reelmood.operators import matching
from tests.support import assert_same_rows, final_plan, frame, get_max_rows_per_task

QUERIES_SCHEMA = "query_id long, entity string, query_sent double"


@pytest.fixture
def entries(spark):
    rows = [
        ("pos", "Farce", "movie", 2.0, 0.5),
        ("neg", "Farce", "movie", 3.0, -0.5),
        ("pos", "Quiz", "", 0.0, 1.0),
        ("pos", "Quiz", None, 5.0, 1.0),
        ("pos", None, "plot", 1.0, None),
        *(("neg", "Quiz", f"entity {i}", 1.0 + i, 0.4) for i in range(200)),
    ]
    schema = (
        "orientation string, genre string, entity string, tfidf double, avg_sent double"
    )
    return frame(spark, rows, schema)


def compute_reference_scores(queries_df, entries_df):
    grouped = queries_df.join(entries_df, "entity").groupBy(
        "query_id", *matching.PROFILE_KEY
    )
    return grouped.agg(
        F.count("*"), F.expr("sum(tfidf * (1 - abs(avg_sent - query_sent)))")
    )


def test_scores_are_aggregated_without_shuffle_after_join(
    spark, entries, only_salt_splits
):
    queries_df = spark.range(30_000).selectExpr(
        "id query_id", "'movie' entity", "sin(id) query_sent"
    )
    scores_df = matching.score_profiles(queries_df, entries)
    assert re.search("Exchange|Join", final_plan(scores_df))[0] == "Join"
    assert get_max_rows_per_task(scores_df) < 7_000
    assert_same_rows(scores_df, compute_reference_scores(queries_df, entries))


@pytest.mark.parametrize("broadcast_bytes", [-1, scratch.BROADCAST_BYTES])
def test_block_scoring_matches_reference_for_edge_case_queries(
    spark, entries, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(matching, "BLOCK_ROWS", 40)
    monkeypatch.setattr(matching, "BLOCK_QUERIES", 4)
    edge_cases = [
        ("movie", 1.0),
        ("movie", 1.0),
        ("movie", None),
        ("", 0.1),
        (None, 1.0),
        ("plot", 2.0),
    ]
    rows = [
        (query_id, *mention)
        for query_id in (None, *range(-3, 12))
        for mention in edge_cases
    ]
    long_query = [(99, f"entity {i}", i / 100) for i in range(300)]
    queries_df = frame(spark, rows + long_query, QUERIES_SCHEMA)
    assert_same_rows(
        matching.score_profiles(queries_df, entries),
        compute_reference_scores(queries_df, entries),
    )
    assert matching.score_profiles(queries_df.limit(0), entries).count() == 0
