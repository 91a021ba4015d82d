"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from reelmood.llm import jaccard
from reelmood.llm.components import connected_components
from reelmood.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from reelmood.llm.lsh_forest import SimilarityConfig, count_suffix_bits
from reelmood.llm.queries import group_near_duplicates
from reelmood.plans.catalog import load_reference_sql
from tests.llm.support import (
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_unique_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame, records, get_sample_data_dir


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def brute_force_similar_pairs(rows):
    def get_shingles(tokens):
        return {
            tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
        }

    shingle_sets = [
        (doc_id, get_shingles(words(text)))
        for doc_id, text in sorted(rows)
        if words(text)
    ]
    pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.fixture(scope="module")
def rows():
    texts = [
        apply_random_edits(generate_unique_text(150, "family"), n % 4, n)
        for n in range(120)
    ]
    chain_tokens = words(generate_unique_text(400, "chain"))
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [
        f"{generate_unique_text(60, 'passage')} {generate_unique_text(20 + n, n)}"
        for n in range(40)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
        "x y",
        "x\n y",
        "y x",
        "x",
    ]
    texts += [
        None,
        "",
        "",
        " \n",
        generate_unique_text(30_000, "long"),
        apply_random_edits(generate_unique_text(30_000, "long"), 100, 0),
    ]
    return list(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize("block_bytes", [2**21, 20_000])
def test_clusters_and_edge_counts_are_independent_of_block_size(
    spark, rows, block_bytes
):
    edges = [pair[:2] for pair in brute_force_similar_pairs(rows)]
    roots = find_connected_components(dict(rows), edges)
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(rows, reverse=True) if words(text)
    }
    expected = [
        (n, roots[n], sum(n in edge for edge in edges), min_id_by_text.get(text, n))
        for n, text in rows
    ]
    docs_df = frame(spark, rows, DOCS_SCHEMA).repartition(4)
    assert_same_rows(
        cluster_near_duplicates(docs_df, block_bytes=block_bytes), expected
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, rows):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = brute_force_similar_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()]
    )
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert_same_rows(
        find_similar_pairs(frame(spark, rows, DOCS_SCHEMA), block_bytes=50_000),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_unique_text(100, 0)
    other_text = generate_unique_text(100, 1)
    expected = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, text),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, text),
        (3, apply_random_edits(text, 1, 0)),
        (3, apply_random_edits(text, 1, 0)),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame(spark, expected + duplicates, DOCS_SCHEMA))
    )
    assert preserves_conflicting_columns(records(deduplicated_df))
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_deduplication_keeps_smallest_id_per_cluster(spark, rows):
    roots = find_connected_components(
        dict(rows), [pair[:2] for pair in brute_force_similar_pairs(rows)]
    )
    deduplicated_df = drop_near_duplicates(
        frame(spark, rows, DOCS_SCHEMA), block_bytes=20_000
    )
    assert_same_rows(
        deduplicated_df,
        [(doc_id, text) for doc_id, text in rows if roots[doc_id] == doc_id],
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []

    def spy_spread_by(tiles_df, key, original_spread_by=jaccard.spread_by):
        tile_row_counts.append(tiles_df.count())
        return original_spread_by(tiles_df, key)

    monkeypatch.setattr(jaccard, "spread_by", spy_spread_by)
    rows = [
        (
            n,
            (
                apply_random_edits(generate_unique_text(300, 0), 1, n)
                if n % 3 == 0
                else generate_unique_text(30, n)
            ),
        )
        for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(
        frame(spark, rows, DOCS_SCHEMA), block_bytes=50_000
    )
    expected = [(n, 0, 999, n) if n % 3 == 0 else (n, n, 0, n) for n in range(3000)]
    assert_same_rows(clusters_df, expected)
    assert tile_row_counts == [0]


def test_salting_skewed_duplicate_groups_does_not_change_results(
    spark, rows, only_salt_splits
):
    rows = rows + [
        (1000 + n, generate_unique_text(40, "copied") if n % 3 else None)
        for n in range(150)
    ]
    edges = [pair[:2] for pair in brute_force_similar_pairs(rows)]
    roots = find_connected_components(dict(rows), edges)
    degrees = Counter(np.ravel(edges).tolist())
    clusters_df = cluster_near_duplicates(
        frame(spark, rows, DOCS_SCHEMA), block_bytes=50_000
    ).drop("copy_of")
    assert_same_rows(clusters_df, [(n, roots[n], degrees[n]) for n, _ in rows])


def test_prefix_collision_rate_matches_recall_bound_assumption():
    config = SimilarityConfig()
    texts = [
        " ".join(words(generate_unique_text(104, n))[:length])
        for n in range(600)
        for length in (104, 84)
    ]
    signatures = config.signatures(list(config.shingle_sets(pa.array(texts))))
    for depth in (1, config.sufficient_depth):
        collisions = signatures[::2] >> count_suffix_bits(depth) == signatures[
            1::2
        ] >> count_suffix_bits(depth)
        assert collisions.mean() == pytest.approx(0.8**depth, abs=0.01)
        assert np.var(collisions.sum(axis=1)) < 1.2 * 32 * 0.8**depth * (1 - 0.8**depth)


def test_lower_threshold_or_higher_recall_shortens_prefix():
    configs = (
        SimilarityConfig(recall=0.99),
        SimilarityConfig(),
        SimilarityConfig(threshold=0.6),
    )
    assert [config.sufficient_depth for config in configs] == [7, 6, 2]


def test_connected_components_handles_shuffled_path_star_and_self_loops(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((200, n) for n in range(100, 150)),
        (300, 300),
        (7, 7),
        (101, 200),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(frame(spark, edges, "a long, b long")).frame
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_sql(data_dir, load_reference_sql(group_near_duplicates))
    assert_same_rows(group_near_duplicates(spark, data_dir), expected)
