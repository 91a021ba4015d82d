"""Tests for models with no exact expected output: invariants, determinism and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmood.models.orientation import predict_orientation
from reelmood.models.review_forest import classify_held_out_reviews
from reelmood.plans.catalog import prepend_shared_sql
from reelmood.plans.exploration.queries import cluster_sentiment_shapes
from tests.awkward_data import generate_edge_case_tables
from tests.planted_data import generate_genre_facts
from tests.support import (
    assert_same_rows,
    frame,
    records,
    to_sorted_rows,
    run_sql,
    write_tables,
)


def test_review_forest_is_accurate_without_label_leakage(spark):
    facts_df = frame(spark, generate_genre_facts(), "genre_mentions")
    predictions = classify_held_out_reviews(facts_df).toArrow()
    assert predictions.num_rows == 61
    assert np.mean(predictions["hit"].to_pylist()) > 0.9

    masked_genre = F.when(
        (F.col("split") == "test") & F.col("genre").isNotNull(), "Quiz"
    )
    relabelled_df = facts_df.withColumn(
        "genre", masked_genre.otherwise(F.col("genre"))
    ).repartition(5)
    columns = ["review_id", "predicted_genre"]
    assert_same_rows(
        classify_held_out_reviews(relabelled_df).select(columns),
        predictions.select(columns),
    )


def generate_sentiment_reviews() -> list[tuple]:
    """Generate reviews whose orientation is predicted by noisy sentiment and certain entities."""
    rng = random.Random(6)
    rows = []
    for review_id in range(1500):
        orientation = rng.choice(["pos", "neg"])
        mean_sentiment = 0.15 if orientation == "pos" else -0.15
        mentions = [
            (f"e{rng.randrange(50)}", rng.gauss(mean_sentiment, 0.5)) for _ in range(5)
        ]
        if rng.random() < 0.5:
            mentions.append(("oscar" if orientation == "pos" else "refund", 0.0))
        rows.append(
            (
                "test" if review_id % 3 == 0 else "train",
                orientation,
                review_id,
                mentions,
            )
        )
    return rows


def test_orientation_model_beats_sentiment_sum_baseline_using_only_mentions(spark):
    reviews = generate_sentiment_reviews()
    shared_mentions = [("e1", 0.25), ("e2", -0.5)]
    reviews += [("test", "pos", -1, shared_mentions)]
    reviews += [
        ("test", "neg", -2, shared_mentions[1:]),
        ("test", "neg", -2, shared_mentions[:1]),
    ]
    reviews += [("test", "pos", -3, None), ("test", "neg", -4, [])]
    result_df = predict_orientation(frame(spark, reviews, "annotated_reviews"))
    predictions = {row["review_id"]: row for row in records(result_df)}

    held_out = [row for row in reviews if row[0] == "test" and row[2] >= 0]
    baseline_accuracy = np.mean(
        [(sum(s for _, s in row[3]) > 0) == (row[1] == "pos") for row in held_out]
    )
    assert (
        np.mean([predictions[row[2]]["predicted"] == row[1] for row in held_out])
        > baseline_accuracy + 0.05
    )
    assert predictions[-1]["p_pos"] == predictions[-2]["p_pos"]
    assert predictions[-3]["p_pos"] == predictions[-4]["p_pos"]
    assert [predictions[review_id]["n_mentions"] for review_id in (-1, -2, -3, -4)] == [
        2,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("seen, p_pos", [([], 0.5), (["neg"], 0.0), (["pos"], 1.0)])
def test_orientation_model_with_fewer_than_two_classes(spark, seen, p_pos):
    rows = [("train", label, 1, [("a", 1.0)]) for label in seen] + [
        ("test", "neg", 1, None)
    ]
    assert (
        predict_orientation(frame(spark, rows, "annotated_reviews")).first().p_pos
        == p_pos
    )


def test_shape_clusters_are_a_fixed_point_of_k_means(spark, tmp_path):
    rng = random.Random(2)
    groups = {
        "too few": [1.0] * 19,
        "mostly outside": [1.0] * 19 + [9.0] * 9,
        "": [5.0] * 20,
    }
    for i in range(300):
        mean, stddev = rng.uniform(-2, 2), rng.choice([0.1, 0.5, 2.0])
        groups[f"e{i}"] = [rng.gauss(mean, stddev) for _ in range(30)]
    facts = [
        ("train", "pos", 1, "Farce", e, value) for e in groups for value in groups[e]
    ]
    data_dir = write_tables(
        tmp_path, genre_mentions=facts + generate_edge_case_tables()["genre_mentions"]
    )
    histograms_sql = """-- uses: archive_stats
        SELECT split, orientation, genre, entity, sent_hist
        FROM archive_stats WHERE list_sum(sent_hist) >= 20"""
    expected = to_sorted_rows(run_sql(data_dir, prepend_shared_sql(histograms_sql)))
    actual = to_sorted_rows(cluster_sentiment_shapes(spark, data_dir))
    assert [row[:5] for row in actual] == [(*row[:4], sum(row[4])) for row in expected]

    normalized_hists = np.array([np.divide(row[4], sum(row[4])) for row in expected])
    clusters = np.array([row[5] for row in actual])
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [normalized_hists[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(normalized_hists[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(normalized_hists)), clusters]
    assert [row[6] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 0.001) >= 0.99
