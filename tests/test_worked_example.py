"""Tests against hand-calculated results for an example with three genres and one query."""

import pytest

from reelmood.jobs.matching import match_queries
from reelmood.jobs.profiling import build_profiles
from reelmood.models.bayes import BayesModel
from reelmood.models.bayes_evaluation import impute_genres
from reelmood.operators.comparisons import compute_split_drift
from reelmood.operators.propagation import propagate_genres
from reelmood.operators.queries import extract_entity_names
from reelmood.operators.stats import (
    build_bag_pages,
    entity_stats,
    explode_bags,
    genre_bags,
    merge_stats,
)
from tests.awkward_data import START
from tests.support import assert_same_rows, frame

SENTIMENTS = {
    ("Comedy", "ghost"): [-0.5],
    ("Comedy", "joke"): [2.0, 1.0],
    ("Comedy", "plot"): [0.25],
    ("Horror", "ghost"): [1.0, 0.5, 1.5],
    ("Horror", "house"): [0.5],
    ("Horror", "plot"): [-0.5, -1.0],
    ("NA", "plot"): [0.5],
}


@pytest.fixture
def facts(spark):
    rows = [
        ("train", "pos", 1, *key, value)
        for key in SENTIMENTS
        for value in SENTIMENTS[key]
    ]
    return frame(spark, rows, "genre_mentions")


@pytest.fixture
def texts(spark):
    annotator_response = [("Ghost", ("1", "1")), ("house", ("0.5", "1"))]
    return frame(spark, [(1, 1, START, None, annotator_response)], "query_texts")


def make_histogram(*bins):
    return [int(bin_index in bins) for bin_index in range(20)]


def test_weights_are_computed_before_salience_filter(facts, out):
    expected = [
        ("Comedy", "ghost", 0.287682, 0, -0.5, 0.0, make_histogram(9)),
        ("Comedy", "joke", 1.386294, 2, 1.5, 0.707107, make_histogram(12, 14)),
        ("Horror", "ghost", 0.863046, 0, 1.0, 0.5, make_histogram(11, 12, 13)),
        ("Horror", "house", 0.693147, 3, 0.5, 0.0, make_histogram(11)),
        ("Horror", "plot", 0.0, 1, -0.75, 0.353553, make_histogram(8, 9)),
        ("NA", "plot", 0.0, 1, 0.5, 0.0, make_histogram(11)),
    ]
    assert_same_rows(
        build_profiles(facts, out).drop("split", "orientation"), expected, 1e-6
    )


@pytest.mark.parametrize(
    "metric, scores",
    [
        ("gaussian", [-0.5, 1.0, 1.0]),
        ("gaussian-unfolded", [-0.5, 1.0, 1.0]),
        ("jaccard", [1 / 3, 0.5, 1.0]),
        ("jaccard-unfolded", [1 / 3, 0.5, 1.0]),
    ],
)
def test_matches_against_stored_profiles(facts, texts, out, metric, scores):
    build_profiles(facts, out)
    expected = list(
        zip(["Comedy", "Horror", "Horror"], ["ghost", "ghost", "house"], scores)
    )
    columns = ["genre", "entity", "similarity"]
    assert_same_rows(match_queries(texts, out, metric).select(columns), expected)
    filtered_df = match_queries(
        texts, out, metric, orientation="pos", genres=["Comedy"]
    )
    assert_same_rows(filtered_df.select(columns), expected[:1])


def test_genre_probabilities(facts, texts):
    predictions_df = BayesModel.from_facts(facts).classify(
        extract_entity_names(texts), ["query_id"], k=9
    )
    expected = [
        (1, "Horror", -2.236646, 0.414479),
        (2, "NA", -2.458330, 0.332067),
        (3, "Comedy", -2.728486, 0.253454),
    ]
    assert_same_rows(
        predictions_df.select("rank", "genre", "raw", "probability"), expected, 1e-6
    )


def test_entity_margins_sum_to_score_difference_of_top_two_genres(facts, texts):
    margins_df = BayesModel.from_facts(facts).explain(
        extract_entity_names(texts), ["query_id"]
    )
    expected = [
        ("house", 1, "Horror", "NA", 0.137222),
        ("ghost", 2, "Horror", "NA", 0.084462),
    ]
    assert_same_rows(margins_df.drop("query_id", "orientation"), expected, 1e-6)


def test_imputation_model_excludes_unknown_genre(spark, facts):
    unlabelled_rows = [
        ("test", "pos", 2, "NA", entity, 0.0) for entity in ("house", "house", "new")
    ]
    imputed_df = impute_genres(
        facts.union(frame(spark, unlabelled_rows, "genre_mentions"))
    )
    expected = [
        ("train", "pos", 1, 1, "Comedy", 0.5),
        ("test", "pos", 2, 1, "Horror", 0.543318),
    ]
    assert_same_rows(imputed_df, expected, 1e-6)


def test_two_iterations_of_label_propagation(spark):
    edges = [(1, "Horror", "ghost"), (2, "Horror", "joke"), (2, "Comedy", "joke")]
    edges += [
        (3, "NA", "ghost"),
        (3, "NA", "joke"),
        (4, "NA", "joke"),
        (5, "NA", "apart"),
    ]
    facts_df = frame(
        spark, [("train", "pos", *edge, 0.0) for edge in edges], "genre_mentions"
    )
    assert_same_rows(
        propagate_genres(facts_df, iterations=2).drop("split", "orientation"),
        [
            (3, "Horror", 1 / 2),
            (3, "Comedy", 7 / 48),
            (4, "Horror", 1 / 3),
            (4, "Comedy", 1 / 4),
        ],
    )


def test_drift_between_train_and_test_splits(spark, facts):
    means = {"ghost": -0.5, "plot": -1.0, "wolf": 1.0, "house": 0.25}
    rows = [("test", "pos", 1, "Horror", *entity_mean) for entity_mean in means.items()]
    test_df = frame(spark, rows, "genre_mentions")
    assert_same_rows(
        compute_split_drift(facts.union(test_df)).drop("orientation"),
        [
            ("Horror", 2, 1, 1, 1, 0.875),
            ("Comedy", 0, 2, 0, 0, None),
            ("NA", 0, 1, 0, 0, None),
        ],
    )


def test_exploding_bags_and_bag_pages_restores_original_mentions(facts):
    expected_df = facts.select("split", "orientation", "genre", "entity")
    assert_same_rows(explode_bags(genre_bags(facts)), expected_df)
    assert_same_rows(
        explode_bags(build_bag_pages(facts, page_size=2), run_length=2), expected_df
    )


def test_stddev_of_identical_values_is_exactly_zero(spark):
    df = frame(spark, [("k", 0.7)] * 1001, "key string, sentiment float").repartition(7)
    stats_df = entity_stats(df, ["key"], histogram=True)
    assert stats_df.first().std_sent == 0
    merged_df = merge_stats(
        stats_df, entity_stats(df.limit(3), ["key"], histogram=True), ["key"]
    )
    assert merged_df.select("num_sents", "std_sent", "action").first() == (
        1004,
        0,
        "updated",
    )
