"""Tests that row numbering and ordered folds match sequential results under any partitioning."""

import math
import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from reelmood.functions.mentions import (
    aggregate_mentions_by_entity,
    plain_average,
    sort_mentions,
)
from reelmood.operators import folding
from reelmood.operators.facts import fold_by_genre
from reelmood.operators.ordering import number_rows, zip_by_position
from reelmood.schemas import MENTIONS_TYPE
from tests.support import assert_same_rows, final_plan, frame, get_max_rows_per_task


@pytest.fixture(params=[1, 11])
def partitions(request, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def generate_skewed_groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    sizes = {"hot": 3000, "warm": 70, **{f"cold{i}": 1 + i % 3 for i in range(40)}}
    return {
        key: [rng.uniform(-2, 2) for _ in range(size)] for key, size in sizes.items()
    }


def make_shuffled_df(spark, groups):
    rows = [
        (key, *indexed)
        for key, values in groups.items()
        for indexed in enumerate(values)
    ]
    random.Random(4).shuffle(rows)
    return frame(spark, rows, "key string, place int, sentiment double")


def sequential_fold(values):
    return reduce(lambda acc, x: (acc + x) / 2, values)


@pytest.mark.parametrize("row_bound", [None, 3000])
def test_row_numbers_are_consecutive_in_sort_order(spark, partitions, row_bound):
    groups = generate_skewed_groups()
    df = make_shuffled_df(spark, groups)
    numbered_df = number_rows(df, ["key"], [F.desc("sentiment")], "no", 0, row_bound)
    expected = [
        (key, *indexed)
        for key, values in groups.items()
        for indexed in enumerate(sorted(values, reverse=True))
    ]
    assert_same_rows(numbered_df.select("key", "no", "sentiment"), expected)


def test_zip_by_position_keeps_unmatched_rows_from_both_sides(spark):
    left_df = frame(spark, [("k", 30), ("k", 10), ("k", 20)], "key string, a int")
    right_df = frame(
        spark, [("k", "y"), ("k", "x"), ("other", "z")], "key string, b string"
    )
    assert_same_rows(
        zip_by_position(left_df, right_df, ["key"], ["a"], ["b"]),
        [
            ("k", 1, 10, "x"),
            ("k", 2, 20, "y"),
            ("k", 3, 30, None),
            ("other", 1, None, "z"),
        ],
    )


@pytest.mark.parametrize("run_bits", [1, 5, 18])
def test_distributed_fold_matches_sequential_fold(
    spark, partitions, monkeypatch, run_bits
):
    monkeypatch.setattr(folding, "RUN_BITS", run_bits)
    groups = generate_skewed_groups()
    folded_df = folding.fold_in_order(
        make_shuffled_df(spark, groups), ["key"], ["place"]
    )
    expected = [
        (key, len(values), sequential_fold(values)) for key, values in groups.items()
    ]
    assert_same_rows(folded_df, expected, tolerance=1e-14)


def test_long_fold_preserves_sign_of_first_value(spark, partitions):
    values = [-0.3] + [0.0] * 500
    folded_df = folding.fold_in_order(
        make_shuffled_df(spark, {"k": values}), ["key"], ["place"]
    )
    assert folded_df.first().sentiment == sequential_fold(values) < 0


def test_fold_with_repeat_counts_matches_expanded_rows(spark):
    runs = [("k", 0, 1.0, 2), ("k", 1, 4.0, 3), ("k", 2, 7.0, 1)]
    df = frame(spark, runs, "key string, place int, sentiment double, n int")
    folded_df = folding.fold_in_order(df, ["key"], ["place"], repeats="n")
    assert_same_rows(folded_df, [("k", 6, sequential_fold([1, 1, 4, 4, 4, 7]))])


def test_fold_parallelism_scales_with_value_count(spark, monkeypatch):
    monkeypatch.setattr(folding, "VALUES_PER_TASK", 200)
    groups = generate_skewed_groups() | {f"lone{i}": [1.0] for i in range(2000)}
    folded_df = folding.fold_in_order(
        make_shuffled_df(spark, groups), ["key"], ["place"]
    )
    expected = [
        (key, len(values), sequential_fold(values)) for key, values in groups.items()
    ]
    assert_same_rows(folded_df, expected, tolerance=1e-14)
    assert get_max_rows_per_task(folded_df) <= 200


def test_genre_fold_parallelism_scales_with_exploded_value_count(spark, monkeypatch):
    monkeypatch.setattr(folding, "VALUES_PER_TASK", 500)
    entities = [f"entity {i}" for i in range(1000)]
    genres = ["Farce", "Quiz", "Quiz"]
    rows = [
        ("train", "pos", 1, [(x, value) for x in entities])
        for value in (4.0, 1.0, 4.0, 2.0)
    ]
    labels_df = frame(
        spark,
        [("train", "pos", 1, 7, genres)],
        "split string, orientation string, review_id long, film_id int, genres array<string>",
    )
    folded_df = fold_by_genre(frame(spark, rows, "annotated_reviews"), labels_df)
    values = {genre: sorted([4, 1, 4, 2] * genres.count(genre)) for genre in genres}
    expected = [
        (
            "train",
            "pos",
            genre,
            entity,
            len(values[genre]),
            sequential_fold(values[genre]),
        )
        for genre in values
        for entity in entities
    ]
    assert_same_rows(folded_df, expected)
    assert get_max_rows_per_task(folded_df) <= 125


def make_labels_df(spark, review_ids, genres):
    return frame(
        spark,
        [("train", "pos", review_id, 7, genres) for review_id in review_ids],
        "split string, orientation string, review_id long, film_id int, genres array<string>",
    )


def test_genre_fold_shuffles_only_partial_aggregates_after_explode(spark):
    rows = [("train", "pos", i, [("plot", float(i))]) for i in range(50)]
    reviews_df = frame(spark, rows, "annotated_reviews")
    folded_df = fold_by_genre(reviews_df, make_labels_df(spark, range(50), ["Farce"]))
    assert final_plan(folded_df).split("Generate")[0].count("Exchange") == 1
    assert_same_rows(
        folded_df, [("train", "pos", "Farce", "plot", 50, sequential_fold(range(50)))]
    )


def test_range_partitioning_bounds_values_per_task_and_isolates_hot_id(
    spark, partitions, monkeypatch
):
    monkeypatch.setattr(folding, "VALUES_PER_TASK", 100)
    sizes = [(i**3, 1 if i < 100 else 15) for i in range(-50, 150)]
    df = frame(spark, sizes + [(8, 5)] * 60, "id long, n long")
    balanced_df, skewed_df = folding.partition_by_ranges(df, "id", F.col("n"))
    assert (
        max(
            row[1]
            for row in balanced_df.groupBy(F.spark_partition_id()).sum("n").collect()
        )
        <= 100
    )
    assert skewed_df.select("stretch").distinct().count() == 1
    assert_same_rows(balanced_df.union(skewed_df).drop("stretch"), df)


@pytest.mark.parametrize("values_per_task", [60, folding.VALUES_PER_TASK])
def test_genre_fold_preserves_order_for_edge_case_reviews(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(folding, "VALUES_PER_TASK", values_per_task)
    rng = random.Random(5)
    labelled_ids = [-4, *range(20), 2**62, 2**62 + 1]
    rows = [
        (
            "train",
            "pos",
            review_id,
            [(entity, rng.randint(-9, 9) / 8) for entity in (None, "")],
        )
        for review_id in [*labelled_ids, 3, *[17] * 15, 99, None]
    ]
    ignored_rows = [
        ("train", "pos", 5, []),
        ("train", "pos", 6, None),
        (None, "pos", 7, [("", 1.0)]),
    ]
    genres = ["Farce", "Quiz", "Quiz", None]
    reviews_df = frame(spark, rows + ignored_rows, "annotated_reviews")
    # Null entities and genres produce no rows, but the empty string is a valid entity.
    id_value_pairs = [
        (row[2], dict(row[3])[""]) for row in rows if row[2] in labelled_ids
    ]
    expected = []
    for genre in ("Farce", "Quiz"):
        values = [value for _, value in sorted(id_value_pairs * genres.count(genre))]
        expected.append(
            ("train", "pos", genre, "", len(values), sequential_fold(values))
        )
    folded_df = fold_by_genre(reviews_df, make_labels_df(spark, labelled_ids, genres))
    assert_same_rows(folded_df, expected, tolerance=1e-14)


@pytest.mark.parametrize("values_per_task", [1500, folding.VALUES_PER_TASK])
def test_fold_of_null_and_infinite_values_is_independent_of_partitioning(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(folding, "VALUES_PER_TASK", values_per_task)
    values = {
        "restarts": {0: 64.0, 2000: 8.0, 2001: None, 2002: 1.0, 2003: 2.0},
        "ends in null": {0: 1.0, 2000: None},
        "infinite": dict.fromkeys(range(2400), 1.0) | {0: math.inf},
    }
    rows = [
        ("train", "pos", i, [(x, value)])
        for x in values
        for i, value in values[x].items()
    ]
    reviews_df = frame(spark, rows, "annotated_reviews")
    assert_same_rows(
        fold_by_genre(reviews_df, make_labels_df(spark, range(2400), ["NA"])).select(
            "entity", "sentiment"
        ),
        [("restarts", 1.5), ("ends in null", None), ("infinite", math.inf)],
    )


def test_mentions_are_sorted_stably_and_folded_per_entity(spark):
    mentions = [("b", 2.0), ("a", 1.0), ("a ", 9.0), ("a", 7.0), ("a", 4.0)]
    reviews_df = frame(
        spark, [(1, mentions), (2, []), (3, None)], f"id int, m {MENTIONS_TYPE}"
    )
    sorted_mentions = [("a", 1.0), ("a", 7.0), ("a", 4.0), ("a ", 9.0), ("b", 2.0)]
    assert_same_rows(
        reviews_df.select("id", sort_mentions("m"), aggregate_mentions_by_entity("m")),
        [
            (1, sorted_mentions, [("a", 4.0), ("a ", 9.0), ("b", 2.0)]),
            (2, [], []),
            (3, None, None),
        ],
    )


def test_fold_is_recency_weighted_unlike_plain_average(spark):
    review_df = frame(
        spark, [([("a", 1.0), ("a", 4.0), ("a", 7.0)],)], f"m {MENTIONS_TYPE}"
    )
    result_df = review_df.select(
        aggregate_mentions_by_entity("m"),
        aggregate_mentions_by_entity("m", plain_average),
    )
    assert_same_rows(result_df, [([("a", 4.75)], [("a", 4.0)])])
