"""Tests that streams match batch results regardless of row order, batching and restarts."""

import random
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmood import schemas
from reelmood.jobs.classification import train_bayes
from reelmood.jobs.profiling import build_profiles
from reelmood.plans import inputs
from reelmood.sources.tables import read_table, stream_table
from reelmood.sources.workspace import Workspace
from reelmood.streaming import annotation, profiling, queries
from tests.awkward_data import START, generate_edge_case_tables
from tests.support import assert_same_rows, started_cases, write_parquet_file


def lexicon(spark, data, out):
    return [inputs.lexicon(spark, data)]


def labels(spark, data, out):
    return [inputs.labels(spark, data)]


def profiles(spark, data, out):
    return [build_profiles(inputs.facts(spark, data), out, split="train")]


def model(spark, data, out):
    return [train_bayes(inputs.facts(spark, data), out)]


def nothing(spark, data, out):
    return []


STREAMS = {
    "stream_review_annotation": ("review_files", annotation.annotate_reviews, lexicon),
    "stream_latest_answers": (
        "annotator_calls",
        annotation.track_latest_answers,
        nothing,
    ),
    "stream_annotator_health": ("annotator_calls", annotation.watch_health, nothing),
    "stream_genre_facts": ("annotated_reviews", profiling.append_facts, labels),
    "stream_genre_profiles": ("genre_mentions", profiling.maintain_profiles, nothing),
    "stream_query_matches": ("query_texts", queries.track_best_matches, profiles),
    "stream_text_genres": ("query_texts", queries.label_texts, model),
}


def append_and_read_stream(spark, input_dir, table_name, rows):
    """Append a file of rows to an input table and return its stream, one file per micro-batch."""
    write_parquet_file(
        input_dir / f"{table_name}.parquet" / f"{uuid.uuid4()}.parquet",
        rows,
        table_name,
    )
    return stream_table(spark, str(input_dir), table_name, max_batch_bytes=1)


@pytest.fixture(scope="module")
def final_result(request, spark, awkward_dir, tmp_path_factory):
    """Yield a function that returns a stream's final output table.

    Input rows arrive in random order in three chunks, with a failure injected in the second.
    """
    root = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        table_name, make_job, load_static_inputs = STREAMS[name]
        out = str(root / name / "out")
        static_inputs = load_static_inputs(spark, awkward_dir, out)
        rows = generate_edge_case_tables()[table_name]
        random.Random(9).shuffle(rows)

        def append_chunk_and_make_job(chunk_no):
            return make_job(
                append_and_read_stream(
                    spark, root / name, table_name, rows[chunk_no::3]
                ),
                *static_inputs,
                out,
            )

        def apply_batch_and_fail(batch_df, batch_no):
            job.apply_batch(batch_df, batch_no)
            raise RuntimeError("stopped before the stream recorded the batch")

        assert not append_chunk_and_make_job(0).run().isEmpty()
        job = append_chunk_and_make_job(1)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            replace(job, apply_batch=apply_batch_and_fail).run()
        return append_chunk_and_make_job(2).run().toArrow()

    with started_cases(request, run_stream) as wait_for:
        yield wait_for


def test_retracted_profile_entry_is_restored_with_cumulative_stats(
    spark, tmp_path, out
):
    for sentiment, expected in [(1.0, [(1, 1.0)]), (-1.0, []), (-3.0, [(3, -1.0)])]:
        fact = ("train", "pos", 1, "Farce", "plot", sentiment)
        job = profiling.maintain_profiles(
            append_and_read_stream(spark, tmp_path, "genre_mentions", [fact]), out
        )
        assert_same_rows(job.run().select("num_sents", "avg_sent"), expected)


def test_unlabelled_reviews_are_quarantined(spark, awkward_dir, out):
    labels_df = inputs.labels(spark, awkward_dir)
    profiling.append_facts(
        stream_table(spark, awkward_dir, "annotated_reviews"), labels_df, out
    ).run()
    reviews_df = read_table(spark, awkward_dir, "annotated_reviews")
    unlabelled_df = reviews_df.join(labels_df, list(schemas.REVIEW_KEY), "left_anti")
    assert not unlabelled_df.isEmpty()
    assert_same_rows(Workspace(spark, out).unlabelled_reviews.read(), unlabelled_df)


def corrupt_files(files):
    """Overwrite files with invalid content and return a function that restores them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("corrupted on purpose")
    return lambda: [
        file.write_bytes(content) for file, content in original_contents.items()
    ]


def test_health_stream_prunes_day_partitions_and_counts_late_rows(spark, tmp_path, out):
    def process_calls(*calls):
        rows = [
            (n, "1_1.txt", *[START.replace(day=day)] * 2, "ok", None)
            for n, day in calls
        ]
        hourly_df = annotation.watch_health(
            append_and_read_stream(spark, tmp_path, "annotator_calls", rows), out
        ).run()
        return {row.hour_start.day: row.n_calls for row in hourly_df.collect()}

    process_calls((1, 2), (1, 2))
    process_calls((2, 20))
    first_day_partition = min(Path(out).glob("hourly_health/calls/batch=1/*/part=*"))
    restore_files = corrupt_files(first_day_partition.glob("*.parquet"))
    assert process_calls((2, 20), (3, 20)) == {2: 1, 20: 2}
    restore_files()
    assert process_calls((1, 2), (4, 2)) == {2: 2, 20: 2}
    assert not list(Path(out).rglob("state"))


def test_match_stream_reads_only_buckets_in_current_batch(
    spark, awkward_dir, tmp_path, out
):
    (profiles_df,) = profiles(spark, awkward_dir, out)
    annotator_response = [(profiles_df.first().entity, ("0.5", "1"))]

    def process_query(query_id):
        texts_df = append_and_read_stream(
            spark,
            tmp_path,
            "query_texts",
            [(query_id, query_id, START, "", annotator_response)],
        )
        return queries.track_best_matches(texts_df, profiles_df, out).run()

    process_query(1)
    process_query(2)
    corrupt_files(Path(out).glob("best_matches/mentions/*/*/part=*/*.parquet"))
    assert_same_rows(process_query(3).select("query_id"), [(1,), (2,), (3,)])


def test_annotate_folders_processes_new_files_incrementally(
    spark, awkward_dir, tmp_path, out
):
    root = tmp_path / "corpus"
    lexicon_df = inputs.lexicon(spark, awkward_dir)
    bodies = {
        "reviews/pos/4_8.txt": "Good ghosts",
        "test_reviews/neg/0_1.txt": "Hm",
        "reviews/pos/6_8.txt": "",
    }
    for name, body in bodies.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(body)
        annotation.annotate_folders(spark, str(root), lexicon_df, out).run()
    annotated_df = annotation.annotate_folders(spark, str(root), lexicon_df, out).run()
    expected = [("train", "pos", 5, [("ghosts", 0.25)]), ("test", "neg", 1, [])]
    assert_same_rows(
        annotated_df.drop("file_path"), [*expected, ("train", "pos", 7, [])]
    )
