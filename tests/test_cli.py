"""End-to-end CLI tests, from raw text files to genre matches. All reviews are synthetic."""

import uuid

import pytest

from reelmood.cli import main
from reelmood.plans.catalog import discover_queries
from tests.awkward_data import base64_payload
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(*args):
        result_path = str(tmp_path / f"result-{uuid.uuid4()}")
        main([*map(str, args), "--data", awkward_dir, "--save", result_path], spark)
        return spark.read.parquet(result_path)

    return run_command


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


def test_saves_named_query_result(run, awkward_dir):
    assert_same_rows(
        run("query", "genre_catalog"), run_reference_query(awkward_dir, "genre_catalog")
    )


def test_builds_stage_for_single_corpus(run, out):
    facts_df = run("facts", "--out", out, "--split", "test", "--orientation", "neg")
    assert_same_rows(
        facts_df.select("split", "orientation").distinct(), [("test", "neg")]
    )


def test_end_to_end_from_text_files_to_genre_predictions(run, tmp_path, out):
    reviews = [("Superb ghosts.", "Chiller"), ("Dreadful wolves!", "Fable")]
    review_dir = tmp_path / "corpus" / "reviews" / "pos"
    label_file = tmp_path / "labels.tsv"
    review_dir.mkdir(parents=True)
    lines = ["\tindex\tID\tGENRE", "a malformed line"]
    for i, (body, genre) in enumerate(reviews):
        (review_dir / f"{i}_9.txt").write_text(body)
        lines.append(f"{i}\t{i + 1}\t0000001\t{base64_payload([genre])}")
    label_file.write_text("\n".join(lines))

    source_args = [
        "--review-folders",
        tmp_path / "corpus",
        "--label-file",
        "train",
        "pos",
        label_file,
    ]
    profiles_df = run(
        "all-stages", "--out", out, "--annotator", "lexicon", *source_args
    )
    assert_same_rows(
        profiles_df.select("genre", "entity", "avg_sent"),
        [
            ("Chiller", "ghost", 0.5625),
            ("Chiller", "superb", 0.5625),
            ("Fable", "dreadful", -1.0),
            ("Fable", "wolf", -1.0),
        ],
    )

    matches_df = run("match", "--out", out, "--lemmas", "--text", "Good ghosts.")
    expected = [("Chiller", "ghost", 0.6875)]
    assert_same_rows(matches_df.select("genre", "entity", "similarity"), expected)

    run("train", "--out", out, "--from-stages")
    model_loader = "reelmood.operators.model_annotator:load_phrase_model"
    predictions_df = run(
        "predict",
        "--out",
        out,
        "--annotator",
        model_loader,
        "--text",
        "The wolves were awful",
    )
    assert_same_rows(
        predictions_df.select("rank", "genre"), [(1, "Fable"), (2, "Chiller")]
    )


def test_saved_forest_classifies_text_argument(run, out):
    run(
        "train-forest",
        "--out",
        out,
        "--orientation",
        "pos",
        "--min-percent",
        "0",
        "--saturate",
    )
    (row,) = run(
        "predict-forest", "--out", out, "--text", "A movie, unheard of."
    ).collect()
    assert [feature.entity for feature in row.features] == ["movie"] and len(
        row.genres
    ) == 3
