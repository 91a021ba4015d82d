"""Tests for source mixing against hand-computed budgets and a per-leaf sort as reference."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from reelmood.llm.mixing import WILDCARD, MixConfig, compute_leaf_budgets, mix_sources
from tests.llm.support import (
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, records

SOURCED_DOCS_SCHEMA = (
    f"{DOCS_SCHEMA}, domain string, lang string, source string, n_tokens long"
)
WEIGHTS = {("web",): 3, ("books",): 1, (WILDCARD, "en"): 2}


def compute_budgets(spark, tokens_by_path, config):
    rows = [
        (0, "", *path.split(), n_tokens) for path, n_tokens in tokens_by_path.items()
    ]
    budget_rows = records(
        compute_leaf_budgets(frame(spark, rows, SOURCED_DOCS_SCHEMA), config)
    )
    return [
        {" ".join(row["path"]): row["budget"] for row in budget_rows}[path]
        for path in tokens_by_path
    ]


@pytest.mark.parametrize(
    "supplies, expected",
    [
        pytest.param(
            (999, 999, 999, 999), [300, 300, 300, 300], id="enough everywhere"
        ),
        pytest.param(
            (100, 999, 999, 999), [100, 500, 300, 300], id="to the sibling source"
        ),
        pytest.param(
            (100, 200, 999, 999), [100, 200, 600, 300], id="to the sibling language"
        ),
        pytest.param(
            (100, 200, 400, 999), [100, 200, 400, 500], id="to the sibling domain"
        ),
        pytest.param((100, 200, 400, 50), [100, 200, 400, 50], id="short overall"),
    ],
)
def test_unused_budget_is_redistributed_to_nearest_siblings(spark, supplies, expected):
    paths = ("web en a", "web en b", "web de a", "books en c")
    assert (
        compute_budgets(spark, dict(zip(paths, supplies)), MixConfig(WEIGHTS, 1200))
        == expected
    )


def test_budgets_respect_max_epochs_zero_weights_and_path_overrides(spark):
    weights = {**WEIGHTS, ("web", "en"): 5, ("books", WILDCARD, "c"): 0}
    tokens_by_path = {"web en a": 300, "web de a": 500, "books en c": 400}
    assert compute_budgets(
        spark, tokens_by_path, MixConfig(weights, share=0.5, max_epochs=2)
    ) == [500, 100, 0]


def test_each_leaf_selects_full_epochs_then_prefix_closest_to_budget(spark):
    rng = random.Random(0)
    paths = [("web", "en", "hot")] * 12 + [("web", "de", "a"), ("books", None, None)]
    rows = [(n, "", *rng.choice(paths), rng.randint(1, 200)) for n in range(3000)]
    docs_df = frame(spark, rows, SOURCED_DOCS_SCHEMA)
    config = MixConfig(WEIGHTS, share=0.5, max_epochs=3, seed=7)

    candidates_by_leaf = defaultdict(list)
    for row in records(mix_sources(docs_df, replace(config, share=3))):
        candidates_by_leaf[row["domain"], row["lang"], row["source"]].append(row)
    assert sum(map(len, candidates_by_leaf.values())) == 3 * len(rows)
    expected = []
    for leaf in records(compute_leaf_budgets(docs_df, config)):
        remaining_budget = leaf["budget"]
        for row in sorted(
            candidates_by_leaf[*leaf["path"]],
            key=lambda x: (x["epoch"], x["order_key"]),
        ):
            if 2 * remaining_budget < row["n_tokens"]:
                break
            expected.append(row)
            remaining_budget -= row["n_tokens"]

    assert {row["epoch"] for row in expected} == {0, 1, 2}
    assert_same_rows(mix_sources(docs_df.repartition(5), config), expected)
    reseeded_rows = records(mix_sources(docs_df, replace(config, seed=8)))
    assert {row["doc_id"] for row in reseeded_rows} != {
        row["doc_id"] for row in expected
    }


def test_handles_nulls_and_duplicate_rows(spark):
    expected = [(None, None, None, None, None, 5), (1, "", None, None, None, None)]
    expected += [(2, "twice", "web", "en", "a", 10**10)] * 2
    docs_df = frame(
        spark, [*expected, (3, "", "web", "en", "no tokens", -1)], SOURCED_DOCS_SCHEMA
    )
    mixed_df = mix_sources(with_conflicting_columns(docs_df), MixConfig())
    assert preserves_conflicting_columns(records(mixed_df))
    assert_same_rows(mixed_df.select(*docs_df.columns), expected)


@pytest.mark.parametrize(
    "wrong", [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"max_epochs": 0}]
)
def test_invalid_config_raises(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)
