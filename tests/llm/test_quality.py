"""Tests for text statistics against SQL, and decision lists on synthetic and held-out labels."""

from importlib import resources

import numpy as np

from reelmood.llm.decision_lists import Condition, Rule, learn_rules
from reelmood.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_text_statistics,
)
from reelmood.llm.queries import judge_quality
from reelmood.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    TABLE_SCHEMAS,
    preserves_conflicting_columns,
    generate_unique_text,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    final_plan,
    frame,
    records,
    get_sample_data_dir,
)

STATISTICS_SQL = (resources.files("reelmood.llm") / "text_statistics.sql").read_text()


def test_statistics_match_hand_computed_values(spark):
    text = "a b c #1\n \na b c 🎬<\n \na b c #1\r\na b c #1"
    (row,) = records(with_text_statistics(frame(spark, [(0, text)], DOCS_SCHEMA)))
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_digits"]) == (
        16,
        20,
        4,
        3,
    )
    assert (row["n_lines"], row["n_dup_lines"], row["n_repeat_words"]) == (4, 1, 15)


def test_statistics_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "x x",
        "x x x",
        "x x x x",
        "x " * 50_000,
        generate_unique_text(100_000, 0),
    ]
    edge_case_dir = write_corpus(
        tmp_path, documents=[(n, text, None, None, 0) for n, text in enumerate(texts)]
    )
    for data_dir in (edge_case_dir, get_sample_data_dir("sf0.001")):
        statistics_df = judge_quality(spark, data_dir).drop("kept", "failed_rule")
        assert_same_rows(statistics_df, run_sql(data_dir, STATISTICS_SQL))


def test_recovers_true_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in ("a", "b", "c", "noise")}
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    rules = learn_rules(features, true_labels ^ (rng.random(3000) < 0.03))
    rule_features = sorted(
        sorted({condition.feature for condition in rule.conditions})
        for rule in rules[:2]
    )
    assert rule_features == [["a", "b"], ["c"]]
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


def test_uninformative_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(2000), "tied": np.ones(2000)}
    for labels in (rng.random(2000) < 0.1, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_rules(features, labels) == []


def test_reports_first_matching_rule(spark):
    digit_rule = Rule(
        (Condition("digit_share", True, 0.5), Condition("n_words", False, 70))
    )
    rules = [digit_rule, Rule((Condition("n_words", False, 90),))]
    rows = [(n, generate_unique_text(n, 0)) for n in (10, 60, 80, 100, 100)] + [
        (None, None)
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA)), rules
    )
    assert preserves_conflicting_columns(records(result_df))
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "failed_rule", "kept"),
        [
            (None, True, None, False),
            (10, True, None, False),
            (60, False, "digit_share > 0.5 AND n_words <= 70", False),
            (80, False, "n_words <= 90", False),
            *[(100, False, None, True)] * 2,
        ],
    )
    plan = final_plan(result_df.filter("kept"))
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_null_and_duplicate_labels(spark):
    docs_df = frame(
        spark,
        [(n, generate_unique_text(60, n) + " #" * 20 * (n % 2)) for n in range(40)] * 2,
        DOCS_SCHEMA,
    )
    labels = [(n, 1 - n % 2, 0) for n in range(40)] + [
        (1, 1, 0),
        (2, None, 0),
        (None, 0, 0),
    ]
    result_df = apply_quality_rules(
        docs_df,
        learn_quality_rules(docs_df, frame(spark, labels, TABLE_SCHEMAS["labels"])),
    )
    assert all(row["kept"] == (row["doc_id"] % 2 == 0) for row in records(result_df))


def test_predictions_agree_with_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    predictions = records(
        apply_quality_rules(held_out_df, rules).filter("NOT base_failed")
    )
    assert np.mean([row["kept"] for row in predictions if row["quality"]]) >= 0.98
    assert np.mean([row["kept"] for row in predictions if not row["quality"]]) <= 0.1
