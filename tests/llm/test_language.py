"""Tests for language identification accuracy and rejection on sample and synthetic data."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from reelmood.llm import language
from reelmood.llm.language import fit_language_model, identify_languages
from reelmood.llm.queries import identify_document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_synthetic_language_text,
    preserves_conflicting_columns,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    records,
    get_sample_data_dir,
)

# Language "two" has both Latin and Cyrillic variants.
LANGUAGE_VARIANTS = (
    ("one", "ka lo mi ne ru sa te"),
    ("two", "bri dos gan pel vut zor"),
    ("two", "бри дос ган пел вут зор"),
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_synthetic_language_text(syllables, 5 + 7 * n, (syllables, n)),
            lang,
        )
        for lang, syllables in LANGUAGE_VARIANTS
        for n in range(40)
    ]
    rows += [(None, None, "one"), (1, "123", "no letters"), (2, "qqq", None), *rows[:3]]
    return fit_language_model(
        frame(spark, rows, f"{DOCS_SCHEMA}, lang string"), max_examples=60
    )


def predict_languages(spark, model, texts):
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts], DOCS_SCHEMA)
    )
    return records(identify_languages(docs_df, model))


def test_multi_script_language_gets_a_centroid_per_script(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            generate_synthetic_language_text(syllables, 200, "new")
            for _, syllables in LANGUAGE_VARIANTS
        ],
    )
    assert [row["lang_pred"] for row in predictions] == ["one", "two", "two"]
    assert all(row["score"] > 0.9 and not row["rejected"] for row in predictions)
    n_centroids = Counter(profile.name for profile in model.languages)
    assert set(n_centroids) == {"one", "two"} and n_centroids["two"] > 1


def test_fit_raises_on_too_many_languages(spark):
    docs_df = frame(
        spark,
        [(n, "some words", f"lang{n}") for n in range(257)],
        f"{DOCS_SCHEMA}, lang string",
    )
    with pytest.raises(ValueError, match="257 languages"):
        fit_language_model(docs_df)


def test_rejects_unknown_languages_but_accepts_short_texts_in_known_languages(
    spark, model
):
    unknown_texts = [
        generate_synthetic_language_text(syllables, 200, 0)
        for syllables in ("xy qua fij wch yh", "αβ γδ εζ")
    ]
    predictions = predict_languages(spark, model, [*unknown_texts, "kalo", "dos vut"])
    assert [row["rejected"] for row in predictions] == [True, True, False, False]
    assert {row["lang_pred"] for row in predictions} <= {"one", "two"}


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [*EDGE_CASE_TEXTS, "12 ½ \u0301!", "word"]
    )
    assert len(predictions) == len(
        EDGE_CASE_TEXTS
    ) + 2 and preserves_conflicting_columns(predictions)
    for row in predictions:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert 0 <= row["score"] <= 1 and (row["rejected"] or row["lang_pred"] != "und")


def test_long_text_is_classified_in_full_regardless_of_chunk_size(model, monkeypatch):
    prefix = generate_synthetic_language_text(LANGUAGE_VARIANTS[0][1], 2000, 0)
    text = prefix + generate_synthetic_language_text(LANGUAGE_VARIANTS[1][1], 50_000, 0)
    baseline = model.classify(text, 0.4)
    monkeypatch.setattr(language, "_STRETCH", 1000)
    assert model.classify(text, 0.4) == baseline and baseline[0] == "two"


def test_filtering_on_prediction_does_not_reevaluate_udf(spark, model):
    predictions_df = identify_languages(
        spark.range(3).selectExpr("string(id) AS text"), model
    )
    assert (
        get_physical_plan(predictions_df.filter("NOT rejected")).count("classify(") == 1
    )


def test_model_without_training_examples_predicts_undetermined(spark):
    empty_model = fit_language_model(
        frame(spark, [(1, "text", None)], f"{DOCS_SCHEMA}, lang string")
    )
    assert [
        row["lang_pred"] for row in predict_languages(spark, empty_model, ["text"])
    ] == ["und"]


def test_query_meets_held_out_accuracy_and_false_rejection_targets(spark):
    data_dir = get_sample_data_dir("sf0.01")
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir, "documents")
    }
    high_quality_ids = {
        label["doc_id"] for label in read_rows(data_dir, "labels") if label["quality"]
    }
    predictions = records(identify_document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                row["rejected"]
                for row in predictions
                if row["doc_id"] in high_quality_ids
            ]
        )
        <= 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    relabelled_rows = [
        (n, doc["text"], "xx" if crc32(b"%d" % n) % 4 == 2 else doc["lang"], None, None)
        for doc in read_rows(data_dir, "documents")
        for n in [doc["doc_id"]]
    ]
    predictions_df = identify_document_languages(
        spark, write_corpus(tmp_path, documents=relabelled_rows)
    )
    assert_same_rows(predictions_df, identify_document_languages(spark, data_dir), 1e-6)
