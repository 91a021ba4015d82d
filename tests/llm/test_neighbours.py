"""Tests for multi-probe LSH search against a brute-force NumPy reference."""

from dataclasses import replace

import numpy as np
import pytest

from reelmood.llm.multiprobe import HashFamily
from reelmood.llm.neighbours import VectorIndex, measure_recall, find_nearest_neighbours
from reelmood.llm.queries import search_embeddings
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame, records, get_sample_data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbours(vectors, query_ids, k):
    similarities = units(vectors)[query_ids] @ units(vectors).T
    for query_id, scores in zip(query_ids, similarities):
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(ranked_ids[:k], 1)
        )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((100, 32))[rng.integers(100, size=3000)]
    return (centres + 0.2 * rng.standard_normal((3000, 32))) * rng.uniform(
        0.1, 9, (3000, 1)
    )


@pytest.fixture(scope="module")
def index(spark, clustered):
    return VectorIndex.of(
        frame(spark, enumerate(clustered.tolist()), VECTORS_SCHEMA), 8 * 32 * 300
    )


def test_search_on_clustered_vectors_has_high_recall_with_few_candidates(
    index, clustered
):
    hash_family = index.tune(5)
    queries_df = index.vectors.filter("vec_id % 3 = 0")
    ground_truth_df = index.search_exactly(queries_df, 5)
    assert_same_rows(
        ground_truth_df, brute_force_neighbours(clustered, range(0, 3000, 3), 5)
    )
    assert (
        measure_recall(index.search(queries_df, 5, hash_family), ground_truth_df)
        >= 0.95
    )
    bucket_keys = hash_family.keys(units(clustered))
    candidate_counts = [
        np.isin(bucket_keys, probes).sum()
        for probes in hash_family.probes(units(clustered)[:100])
    ]
    assert np.mean(candidate_counts) < 0.05 * len(clustered)


def test_falls_back_to_exact_search_when_buckets_have_too_few_candidates(
    index, clustered
):
    narrow_hash_family = replace(HashFamily.draw(32, (1, 12), 0.01, seed=0), n_probes=1)
    neighbours_df = index.search(
        index.vectors.filter("vec_id < 4"), 5, narrow_hash_family
    )
    assert_same_rows(neighbours_df, brute_force_neighbours(clustered, range(4), 5))


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(1)
    queries = units(rng.standard_normal((2000, 32)))
    neighbours = queries + 0.5 * units(rng.standard_normal((2000, 32)))
    hash_family = HashFamily.draw(32, (1, 10), 0.5, seed=0)
    probes = hash_family.probes(queries)
    assert (probes[:, :1] == hash_family.keys(queries)).all()
    assert all(len(set(row)) == len(row) for row in probes[:20].tolist())
    hit_rates = (probes == hash_family.keys(neighbours)).mean(axis=0)
    mean_rates = [hit_rates[start : 4 * start + 1].mean() for start in (0, 1, 5, 21)]
    assert (
        mean_rates == sorted(mean_rates, reverse=True)
        and hit_rates.sum() > 10 * hit_rates[0]
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_neighbours(spark):
    valid_rows = [(0, [1, 0]), (9, [1e300, 0]), (5, [-1e-300, 0])]
    valid_rows += [(3, [2, 0]), (3, [2, 0]), (3, [0, 1])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 0, 0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    vectors_df = with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_same_rows(neighbours_df, [(0, 1, 3, 1.0), (0, 2, 9, 1.0), (0, 3, 5, -1.0)])


def test_duplicate_vectors_are_ranked_by_id(spark, clustered):
    rows = [(n, clustered[n if n % 3 else 0].tolist()) for n in range(600)]
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), 3
    )
    assert_same_rows(neighbours_df, [(6, 1, 0, 1.0), (6, 2, 3, 1.0), (6, 3, 9, 1.0)])


def test_duplicate_candidates_are_capped_without_changing_results(spark):
    # Duplicate an axis-aligned vector so that ties are exact in the brute-force search too.
    vectors = np.random.default_rng(2).integers(1, 1000, (300, 6)).astype(float)
    vectors[::3] = [1, 0, 0, 0, 0, 0]
    index = VectorIndex.of(frame(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA))
    assert index._contenders(5).count() == 200 + 6
    assert_same_rows(
        index.search_exactly(index.vectors, 5),
        brute_force_neighbours(vectors, range(300), 5),
    )


def test_query_meets_recall_target_with_exact_scores(spark):
    data_dir = get_sample_data_dir("sf0.1")
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    ground_truth = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbours(
            vectors, range(0, len(rows), 50), 5
        )
    }
    results = records(search_embeddings(spark, data_dir))
    unit_vectors = units(vectors)
    assert len(results) == len(ground_truth)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in ground_truth for row in results])
        >= 0.9
    )
    for row in results:
        assert row["score"] == pytest.approx(
            unit_vectors[row["query_id"]] @ unit_vectors[row["vec_id"]], 1e-12
        )
