"""Tests for histograms, Gaussian overlap and Jaccard similarity, using NumPy as a reference."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmood.functions import gaussian, histograms
from reelmood.functions.statistics import quantize_score, is_salient
from reelmood.operators.stats import entity_stats, compute_sentiment_histograms
from reelmood.plans.catalog import prepend_shared_sql
from reelmood.plans.matching.queries import match_gaussian_unfolded
from tests.support import assert_same_rows, frame, to_sorted_rows, run_sql

GAUSSIAN_PAIR_SCHEMA = "m1 double, s1 double, m2 double, s2 double"


def compute_overlaps(spark, pairs):
    return gaussian.with_overlap_coefficient(
        frame(spark, pairs, GAUSSIAN_PAIR_SCHEMA), ("m1", "s1"), ("m2", "s2")
    )


def integrate_overlap(m1, s1, m2, s2):
    """Integrate the overlap with the trapezoid rule on a grid that is dense around both means."""
    if min(s1, s2) < 1e-9:
        return 1 - abs(m1 - m2)
    z_scores = np.linspace(-9, 9, 40_001)
    x = np.unique(
        np.clip(np.concatenate([m1 + s1 * z_scores, m2 + s2 * z_scores]), -10, 10)
    )
    density1, density2 = (
        np.exp(-(((x - m) / s) ** 2) / 2) / s for m, s in ((m1, s1), (m2, s2))
    )
    return float(np.trapezoid(np.minimum(density1, density2), x)) / math.sqrt(
        2 * math.pi
    )


def test_overlap_matches_known_values(spark):
    expected = [
        (1.0, 1.0, 2.0, 1.0, 0.617075),
        (2.5, 0.5, 5.0, 0.5, 0.012419),
        (0.0, 1.0, 0.0, 2.0, 0.677325),
        (0.0, 1.0, 1.0, 2.0, 0.609934),
        (0.0, 1.0, 0.0, 1.0, 1.0),
        (-0.5, 0.0, 1.0, 1.0, -0.5),
        (-0.5, 1.0, 1.0, 1e-10, -0.5),
    ]
    assert_same_rows(
        compute_overlaps(spark, [row[:4] for row in expected]), expected, tolerance=1e-6
    )


def test_score_for_identical_densities_is_configurable(spark):
    pairs_df = frame(
        spark, [(0.0, 1.0, 0.0, 1.0), (0.0, 0.0, 0.0, 0.0)], GAUSSIAN_PAIR_SCHEMA
    )
    scored_df = gaussian.with_overlap_coefficient(
        pairs_df, ("m1", "s1"), ("m2", "s2"), identical=0.0
    )
    assert_same_rows(scored_df.select("s1", "similarity"), [(1.0, 0.0), (0.0, 1.0)])


def test_overlap_matches_numerical_integration_for_extreme_pairs(spark):
    means = [-11.0, -0.3, 0.0, 1e-7, 9.9]
    stddevs = [1e-6, 0.2, 1.0, 1 + 1e-13, 30.0]
    normals = list(itertools.product(means, stddevs))
    pairs = [(*left, *right) for left in normals for right in normals]
    expected = [(*pair, integrate_overlap(*pair)) for pair in pairs]
    assert_same_rows(compute_overlaps(spark, pairs), expected, tolerance=5e-8)


def test_normal_tail_probability_is_accurate(spark):
    z_scores_df = frame(spark, [(step / 8,) for step in range(321)], "z double")
    expected = [
        (step / 8, math.erfc(step / 8 / math.sqrt(2)) / 2) for step in range(321)
    ]
    assert_same_rows(
        z_scores_df.select("z", gaussian.normal_tail_probability("z")),
        expected,
        tolerance=1e-14,
    )


def test_unfolded_gaussian_matches_equal_brute_force_reference(spark, awkward_dir):
    pairs_sql = """-- uses: query_entities, entries
        SELECT query_id, orientation, genre, entity, avg_sent, std_sent, query_avg, query_std
        FROM query_entities JOIN entries USING (entity)"""
    rows = to_sorted_rows(run_sql(awkward_dir, prepend_shared_sql(pairs_sql)))
    assert any(min(row[5], row[7]) > 0 for row in rows)
    expected = [(*row, integrate_overlap(*row[4:])) for row in rows]
    assert_same_rows(
        match_gaussian_unfolded(spark, awkward_dir), expected, tolerance=5e-8
    )


def test_histogram_matches_numpy_at_bin_edges(spark):
    edges = np.arange(-5.5, 6, 0.5)
    values = [
        *edges,
        *np.nextafter(edges, -9),
        *np.nextafter(edges, 9),
        -1e-17,
        -0.0,
        1e300,
    ]
    df = frame(spark, enumerate(map(float, values)), "id int, sentiment double")
    actual = entity_stats(df, ["id"], histogram=True).select("id", "sent_hist")
    expected = [np.histogram([value], 20, (-5, 5))[0].tolist() for value in values]
    assert_same_rows(actual, enumerate(expected))


@pytest.mark.parametrize("bins", [(8, -1.0, 1.0), (3, 0.25, 4.0)])
def test_histogram_with_custom_bins_matches_numpy(spark, bins):
    values = np.arange(-2, 5, 0.125)
    df = frame(
        spark, [("k", float(value)) for value in values], "key string, sentiment double"
    )
    counts = np.histogram(values, bins[0], bins[1:])[0].tolist()
    actual = compute_sentiment_histograms(df, ["key"], histograms.BinSpec(*bins))
    assert_same_rows(actual, [("k", counts, len(values) - sum(counts))])


def test_jaccard_uses_shared_bins_when_lengths_differ(spark):
    df = frame(spark, [([2, 0, 5], [1, 1, 5, 9])], "a array<bigint>, b array<bigint>")
    assert_same_rows(df.select(histograms.histogram_jaccard("a", "b")), [(7 / 9,)])


def test_jaccard_is_smoothed_ratio_of_minima_to_maxima(spark):
    rng = random.Random(0)
    pairs = [
        (rng.choices(range(4), k=20), rng.choices(range(9), k=20)) for _ in range(30)
    ]
    pairs.append(([0] * 20, [0] * 20))
    df = frame(spark, pairs, "a array<bigint>, b array<bigint>")
    expected = [
        (a, b, (1 + sum(map(min, a, b))) / (1 + sum(map(max, a, b)))) for a, b in pairs
    ]
    for left, right in ("ab", "ba"):
        assert_same_rows(
            df.select("*", histograms.histogram_jaccard(left, right)), expected
        )


def test_single_value_jaccard_matches_histogram_jaccard(spark):
    df = frame(
        spark, enumerate([-5.01, -5.0, 0.0, 0.7, 5.0]), "id int, sentiment double"
    )
    stats_df = entity_stats(df, ["id"], histogram=True).withColumn(
        "other", F.lit([3, 0] * 10)
    )
    assert_same_rows(
        stats_df.select("id", histograms.single_value_jaccard("other", "avg_sent")),
        stats_df.select("id", histograms.histogram_jaccard("other", "sent_hist")),
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_salience_threshold_is_exclusive_and_ignores_floating_point_error(spark, sign):
    salience_by_mean = {
        0.3: False,
        0.1 + 0.2: False,
        0.3000000004: False,
        0.3000000006: True,
        0.31: True,
    }
    expected = [(sign * mean, salient) for mean, salient in salience_by_mean.items()]
    df = frame(spark, [row[:1] for row in expected], "avg_sent double")
    assert sorted(map(tuple, df.select("*", is_salient()).collect())) == sorted(
        expected
    )


def test_quantize_score_rounds_to_millionths_half_away_from_zero(spark):
    expected = [
        (0.0078125, 7813),
        (-0.0078125, -7813),
        (0.1 + 0.2, 300_000),
        (-4e13, -4e19),
    ]
    df = frame(spark, [row[:1] for row in expected], "score double")
    actual = dict(df.select("score", quantize_score("score")).collect())
    assert actual == pytest.approx(dict(expected), rel=1e-15)
