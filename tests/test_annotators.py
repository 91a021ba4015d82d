"""Tests for the model annotator, lexicon and lemmatizer. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark import TaskContext

from reelmood.operators import lexicon
from reelmood.operators.annotation import parse_successful_results
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.model_annotator import model_annotator
from reelmood.plans import inputs
from reelmood.plans.annotation.queries import annotate_with_model
from reelmood.sources.tables import read_table
from tests.awkward_data import START
from tests.support import assert_same_rows, frame, write_tables

TEXTS_SCHEMA = "file_path string, body string"


@pytest.mark.parametrize("calls_per_task", [1, 3])
def test_model_is_attempted_up_to_four_times_without_redundant_calls(
    spark, tmp_path, calls_per_task
):
    call_log = tmp_path / "calls"

    def load_flaky_model():
        attempts = Counter()

        def model(text):
            with call_log.open("a") as file:
                file.write(text)
            attempts[text] += 1
            if attempts[text] <= int(text):
                raise TimeoutError(f"try {attempts[text]}")
            return [
                ("Ghosts!", -0.5, 3),
                (None, 1, 1),
                (1979, 1, 1),
                ("plot", "n/a", None),
            ]

        return model

    texts_df = frame(
        spark, [(f"fails {n} times", str(n)) for n in (0, 1, 3, 4)], TEXTS_SCHEMA
    )
    results_df = model_annotator(load_flaky_model, 4, 0.01, calls_per_task)(texts_df)
    assert_same_rows(
        results_df.drop("entities"),
        [
            ("fails 0 times", "annotated", 1, None),
            ("fails 1 times", "annotated", 2, "TimeoutError: try 1"),
            ("fails 3 times", "annotated", 4, "TimeoutError: try 3"),
            ("fails 4 times", "failed", 4, "TimeoutError: try 4"),
        ],
    )
    mentions = [("ghosts", -1.5), ("", 1.0), ("plot", 0.0)]
    assert_same_rows(
        parse_successful_results(results_df).select("mentions"), [(mentions,)] * 3
    )
    assert_same_rows(
        parse_successful_results(results_df, drop_empty=True).select("mentions"),
        [(mentions[::2],)] * 3,
    )
    assert Counter(call_log.read_text()) == {"0": 1, "1": 2, "3": 4, "4": 4}


def test_builtin_model_processes_full_text_and_rejects_blank_text(spark, tmp_path):
    bodies = [
        "Well. " * 20_000 + "The old house was good, not great.",
        "No entity here",
        " ",
    ]
    files = [
        (f"{i}_1.txt", "train", "pos", START, body) for i, body in enumerate(bodies)
    ]
    result_df = annotate_with_model(spark, write_tables(tmp_path, review_files=files))
    assert_same_rows(
        result_df.drop("file_path", "split", "orientation"),
        [
            (1, "annotated", 1, None, [("old house", 1.125)]),
            (2, "annotated", 1, None, []),
            (3, "failed", 4, "ValueError: the text is blank", None),
        ],
    )


def test_lexicon_scores_sentences_independently(spark):
    words_df = frame(spark, [("good", 0.5), ("awful", -1.0)], "opinion_words")
    texts = [
        ("a", "Good, GOOD ghosts!! An awful good story\nplain\ttext"),
        ("b", ""),
        ("c", None),
    ]
    mentions = [
        ("ghosts", 0.5),
        ("awful", -0.375),
        ("story", -0.375),
        ("plaintext", 0.0),
    ]
    assert_same_rows(
        lexicon.Lexicon(words_df).with_mentions(frame(spark, texts, TEXTS_SCHEMA)),
        [("a", mentions), ("b", []), ("c", [])],
    )


def test_lexicon_mentions_match_across_inline_join_and_annotator_paths(
    spark, awkward_dir, monkeypatch
):
    texts_df = read_table(spark, awkward_dir, "review_files").select(
        "file_path", "body"
    )
    inline_lexicon = inputs.lexicon(spark, awkward_dir)
    expected = inline_lexicon.with_mentions(texts_df).toArrow()
    assert_same_rows(
        parse_successful_results(inline_lexicon.annotator()(texts_df)),
        expected,
        tolerance=0,
    )
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", 2)
    assert_same_rows(
        inputs.lexicon(spark, awkward_dir).with_mentions(texts_df),
        expected,
        tolerance=0,
    )


def test_lemmatizer_prefers_exceptions_then_lowest_numbered_rule(spark):
    noun_index = [
        (noun,) for noun in ("movie", "movy", "glas", "glass", "man", "ax", "")
    ]
    rules = [(8, "men", "man"), (2, "ies", "y"), (1, "s", ""), (5, "xes", "x")]
    lemmatizer = Lemmatizer(
        frame(spark, noun_index, "noun_index"),
        frame(spark, [("axes", "axis"), ("geese", "movies")], "noun_exceptions"),
        frame(spark, rules, "noun_rules"),
    )
    expected = [
        ("Axes", "axis", "exception"),
        ("geese", "movies", "exception"),
        ("movies", "movie", "rule"),
        ("glass", "glas", "rule"),
        ("men", "man", "rule"),
        ("s", "", "rule"),
        ("movies ", "movies ", "none"),
        ("ghosts", "ghosts", "none"),
    ]
    names_df = frame(spark, [row[:1] for row in expected], "raw_name string")
    assert_same_rows(
        lemmatizer.trace(names_df).select("raw_name", "lemma", "via"), expected
    )


def test_model_annotator_respects_max_tasks(spark):
    def load_model():
        return lambda text: [(str(TaskContext.get().partitionId()), 0, 0)]

    texts_df = frame(
        spark, [(str(n), "text") for n in range(60)], TEXTS_SCHEMA
    ).repartition(8)
    results = model_annotator(load_model, max_tasks=2)(texts_df).collect()
    assert len(results) == 60 and {row.entities[0].name for row in results} == {
        "0",
        "1",
    }
