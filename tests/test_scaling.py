"""Tests that query plans scale and that large-input code paths return the same results."""

import operator
import re

import pytest
from pyspark.sql import functions as F

from reelmood import scratch
from reelmood.functions.mentions import make_mention
from reelmood.models.bayes import BayesModel
from reelmood.models.review_forest import classify_held_out_reviews
from reelmood.operators import folding, joins, lexicon, matching, ordering
from reelmood.operators.facts import join_labels, to_facts
from reelmood.operators.matching import GAUSSIAN, match_folded
from reelmood.operators.profiles import build_weighted_entries
from reelmood.plans import inputs
from reelmood.plans.catalog import discover_queries, load_reference_sql
from tests.support import (
    assert_same_rows,
    assert_scalable,
    run_reference_query,
    final_plan,
    get_max_rows_per_task,
    get_physical_plan,
    to_sorted_rows,
    get_sample_data_dir,
    run_concurrently,
    watched_writes,
)

QUERIES = discover_queries()

SIZE_DEPENDENT_QUERIES = [
    "annotate_queries",
    "build_genre_profiles",
    "compare_orientations",
    "entity_polarity_contrast",
    "entity_sentiment_stats",
    "evaluate_profile_matching",
    "explain_genre_predictions",
    "film_profiles",
    "fold_genre_mentions",
    "genre_tfidf_vectors",
    "incremental_failure_log",
    "lexicon_top_entities",
    "match_jaccard_unfolded",
    "match_queries_gaussian",
    "propagate_genre_labels",
    "rank_genres_by_jaccard",
    "scan_review_files",
    "upsert_annotated_reviews",
]


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", -1)
    monkeypatch.setattr(joins, "TASK_BYTES", 2 * joins.ROW_BYTES)
    monkeypatch.setattr(folding, "RUN_BITS", 2)
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", 0)
    monkeypatch.setattr(matching, "BLOCK_QUERIES", 2)


@pytest.fixture
def skew_is_noticed(nothing_is_small, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_large_input_paths_match_reference_sql(spark, awkward_dir, nothing_is_small):
    results = run_concurrently(
        lambda name: QUERIES[name](spark, awkward_dir).toArrow(), SIZE_DEPENDENT_QUERIES
    )
    for name, result in results.items():
        assert_same_rows(result, run_reference_query(awkward_dir, name))


def test_all_queries_accept_empty_tables(spark, empty_dir):
    counts = run_concurrently(
        lambda name: QUERIES[name](spark, empty_dir).count(), QUERIES
    )
    assert counts == dict.fromkeys(QUERIES, 0)


def test_queries_without_reference_sql_are_scalable_at_every_step(spark):
    def run_query(name):
        return assert_scalable(
            QUERIES[name](spark, get_sample_data_dir("sf0.001"))
        ).count()

    with watched_writes(assert_scalable):
        assert all(
            run_concurrently(
                run_query, [x for x in QUERIES if not load_reference_sql(QUERIES[x])]
            ).values()
        )


def test_plan_check_detects_cross_join_in_materialized_step(spark):
    with pytest.raises(AssertionError), watched_writes(assert_scalable):
        scratch.materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize(
    "name, scan",
    [
        ("top_entities_by_genre", r"genre_mentions"),
        ("rank_genres_by_match", r"genre_mentions"),
        ("build_genre_profiles", r"genre_mentions"),
        ("extract_review_entities", r"outcome#\d+\].*annotator_calls"),
    ],
)
def test_large_input_is_scanned_once(spark, awkward_dir, configure, name, scan):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plans = []
    with watched_writes(lambda df: plans.append(get_physical_plan(df))):
        plans.append(get_physical_plan(QUERIES[name](spark, awkward_dir)))
    assert len(re.findall(f"FileScan parquet .*{scan}", "\n".join(plans))) == 1


def test_review_forest_scans_facts_once(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plans = []
    with watched_writes(lambda df: plans.append(get_physical_plan(df))):
        classify_held_out_reviews(inputs.facts(spark, awkward_dir), 2, [("gini", 2)])
    assert len(re.findall("FileScan parquet .*genre_mentions", "\n".join(plans))) == 1


def test_large_models_score_sequentially_with_broadcast_joins(
    spark, awkward_dir, nothing_is_small
):
    facts_df = inputs.facts(spark, awkward_dir)
    keys = ["split", "review_id"]
    model = BayesModel.from_facts(facts_df)
    first_df, second_df = model.score_in_turn(facts_df, keys)
    assert all(
        re.search("BroadcastHashJoin .*entity", get_physical_plan(df))
        for df in (first_df, second_df)
    )
    assert_same_rows(first_df.union(second_df), model.score(facts_df, keys))


def test_hot_review_id_triggers_aqe_skew_join(spark, awkward_dir, skew_is_noticed):
    reviews_df = spark.range(30_000, numPartitions=8).select(
        F.lit("train").alias("split"),
        F.lit("pos").alias("orientation"),
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("review_id"),
        F.array(make_mention(F.md5(F.col("id").cast("string")), F.lit(1.0))).alias(
            "mentions"
        ),
    )
    facts_df = to_facts(join_labels(reviews_df, inputs.labels(spark, awkward_dir)))
    assert "skew=true" in final_plan(facts_df)


def test_hot_entity_is_spread_across_tasks(spark, awkward_dir, only_salt_splits):
    queries_df = spark.range(30_000, numPartitions=8).select(
        F.xxhash64("id").alias("query_id"),
        F.when(F.col("id") % 3 == 0, "movie")
        .otherwise(F.col("id").cast("string"))
        .alias("entity"),
        F.sin("id").alias("query_sent"),
    )
    entries_df = build_weighted_entries(inputs.read_training_facts(spark, awkward_dir))
    matches_df = match_folded(
        scratch.materialize_with_size(queries_df), entries_df, GAUSSIAN
    )
    assert matches_df.count() >= max(10_000, 8 * get_max_rows_per_task(matches_df))


def test_profiles_use_partial_aggregation_filter_pushdown_and_column_pruning(
    spark, awkward_dir
):
    written_dfs = []
    with watched_writes(written_dfs.append):
        build_weighted_entries(inputs.read_training_facts(spark, awkward_dir))
    (plan,) = map(final_plan, written_dfs)
    assert "partial_avg" in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(split,train\)", plan)
    assert "review_id" not in plan


@pytest.mark.parametrize(
    "name", ["top_entities_by_genre", "top_mentions", "film_profiles"]
)
def test_top_k_limits_each_group_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "paged, whole",
    [
        ("genre_bag_pages", "genre_bags"),
        ("genre_sentiment_pages", "genre_sentiments"),
        ("genre_stat_pages", "genre_stat_lists"),
        ("query_feature_pages", "query_feature_rows"),
    ],
)
def test_concatenated_pages_match_unpaginated_lists(spark, awkward_dir, paged, whole):
    pages_df = QUERIES[paged](spark, awkward_dir, page_size=2)
    n_keys = pages_df.columns.index("page_no")
    concatenated = {}
    rows = to_sorted_rows(pages_df)
    for row in rows:
        key, page_no, values = row[:n_keys], row[n_keys], row[n_keys + 1 :]
        assert all(len(value) <= 2 for value in values if isinstance(value, tuple))
        concatenated[key] = (
            tuple(map(operator.add, concatenated[key], values)) if page_no else values
        )
    assert len(concatenated) < len(rows)
    expected = run_reference_query(awkward_dir, whole)
    assert_same_rows([key + values for key, values in concatenated.items()], expected)
