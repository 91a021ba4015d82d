"""Tests for job outputs, idempotent reruns and recovery from mid-run failures."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmood import schemas, scratch
from reelmood.jobs import (
    classification,
    extraction,
    ingestion,
    profiling,
    publishing,
    refresh,
)
from reelmood.jobs.matching import store_training_profiles
from reelmood.operators.labels import filter_valid_rows
from reelmood.plans import inputs
from reelmood.sources.tables import read_table
from reelmood.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    breaks_midway,
    run_reference_query,
    get_parquet_mtimes,
    frame,
    stopped,
)


@pytest.fixture(scope="module")
def given(spark, awkward_dir):
    return SimpleNamespace(
        files=read_table(spark, awkward_dir, "review_files"),
        calls=read_table(spark, awkward_dir, "annotator_calls"),
        label_rows=read_table(spark, awkward_dir, "label_rows"),
        lines=read_table(spark, awkward_dir, "escaped_label_lines"),
        reviews=read_table(spark, awkward_dir, "annotated_reviews"),
        facts=inputs.facts(spark, awkward_dir),
        labels=inputs.labels(spark, awkward_dir),
        service=inputs.service(spark, awkward_dir),
        lemmatizer=inputs.lemmatizer(spark, awkward_dir),
        expected=lambda query: run_reference_query(awkward_dir, query),
    )


def never_called(_):
    raise AssertionError("the reviews were annotated again")


def collect_job_logs(job, given, effects=("covered", "stale", "missing")):
    failure_log = given.expected("incremental_failure_log").to_pylist()
    rows = [
        row for row in failure_log if row["job"] == job and row["effect"] in effects
    ]
    assert rows
    return rows


def test_invalid_files_and_malformed_lines_are_quarantined_unchanged(spark, given, out):
    workspace = Workspace(spark, out)
    scanned_df = ingestion.ingest_reviews(given.files, out)
    assert_same_rows(
        workspace.quarantined_reviews.read(), scanned_df.dropna(subset="problem")
    )

    parsed_df = ingestion.ingest_label_lines(given.lines, out)
    malformed_df = parsed_df.filter("verdict <> 'ok'")
    raw_lines_df = given.lines.join(
        malformed_df, ["line_offset", *schemas.CORPUS], "semi"
    )
    assert raw_lines_df.count() > 0
    assert_same_rows(workspace.quarantined_label_lines.read(), raw_lines_df)


def test_label_merge_is_idempotent(given, out):
    for _ in range(2):
        merged_df = ingestion.merge_label_formats(given.label_rows, given.lines, out)
        assert_same_rows(merged_df, given.expected("merge_label_files"))


def test_positional_join_warns_on_row_count_mismatch(given, caplog):
    ingestion.join_by_position(given.files, filter_valid_rows(given.lines))
    assert "split=test orientation=neg n_files=16 n_label_lines=0" in caplog.text


def test_per_corpus_extraction_records_every_file_as_annotated_or_failed(
    spark, given, out
):
    workspace = Workspace(spark, out)
    for scope in [("train", "pos"), ("train", "neg"), ("test", None), ("train", "pos")]:
        extraction.extract_entities(
            given.files, given.service, given.lemmatizer, out, *scope
        )
    assert_same_rows(
        workspace.annotations.read(), given.expected("extract_review_entities")
    )
    annotated_df = workspace.annotations.read().select("file_path")
    failed_df = workspace.failures.read().select("file_path")
    assert_same_rows(annotated_df.union(failed_df), given.files.select("file_path"))


def test_retry_report_logs_failed_files(spark, given, out):
    report_df = extraction.report_retries(given.files, given.calls, out)
    failed_df = report_df.filter("state = 'failed'").select("file_path", "last_error")
    assert failed_df.count() > 0
    assert_same_rows(
        Workspace(spark, out).failures.read().select(*failed_df.columns), failed_df
    )


def test_pipeline_resumes_without_reannotating(spark, given, out, caplog):
    def run(labels, annotator):
        return profiling.run_all_stages(
            given.files, labels, annotator, given.lemmatizer, out
        )

    with stopped():
        run(breaks_midway(given.labels), given.service)
    with caplog.at_level("INFO", "reelmood"):
        assert_same_rows(
            run(given.labels, never_called), given.expected("reviews_to_profiles")
        )
    assert "profile rows: split=train orientation=pos n_facts=" in caplog.text

    completed_mtimes = get_parquet_mtimes(out)
    run(given.labels, never_called)
    assert get_parquet_mtimes(out) == completed_mtimes

    # A facts overwrite that fails after deleting the old files must not be treated as complete.
    with stopped():
        profiling.build_facts(
            breaks_midway(given.reviews), given.labels, out, "test", "pos"
        )
    for file in Path(out).glob("facts/split=test/orientation=pos/*.parquet"):
        file.write_text("half written")
    train_mtimes = get_parquet_mtimes(f"{out}/profiles/split=train")
    assert_same_rows(
        run(given.labels, never_called), given.expected("reviews_to_profiles")
    )
    assert get_parquet_mtimes(f"{out}/profiles/split=train") == train_mtimes


def test_resume_appends_each_pending_review_once(spark, given, out):
    requested_dfs = []

    def spy_annotator(files):
        requested_dfs.append(spark.createDataFrame(files.toArrow()))
        return given.service(files)

    def resume(annotator):
        existing = given.reviews
        return extraction.resume_extraction(
            given.files, existing, annotator, given.lemmatizer, out
        )

    with stopped():
        resume(lambda files: breaks_midway(given.service(files)))
    appended_df = resume(spy_annotator)
    assert_same_rows(appended_df, given.expected("resume_annotation"))
    assert requested_dfs[0].join(given.reviews, list(schemas.REVIEW_KEY)).isEmpty()
    assert resume(given.service).isEmpty()

    stored_df = Workspace(spark, out).resumed_annotations.read()
    assert_same_rows(
        stored_df.drop("file_path"), given.reviews.union(appended_df.drop("file_path"))
    )
    still_missing = collect_job_logs("resume", given, effects=["missing"])
    assert_same_rows(Workspace(spark, out).incremental_failures.read(), still_missing)


def test_upsert_recovers_from_failure_and_is_idempotent(spark, given, out):
    def upsert(annotator):
        existing = given.reviews
        return extraction.upsert_annotations(
            given.files, existing, annotator, given.lemmatizer, out
        )

    with stopped():
        upsert(lambda files: breaks_midway(given.service(files)))
    expected = given.expected("upsert_annotated_reviews")
    assert_same_rows(upsert(given.service), expected)
    assert_same_rows(
        upsert(given.service).drop("action"), expected.drop_columns("action")
    )
    assert_same_rows(
        Workspace(spark, out).incremental_failures.read(),
        collect_job_logs("upsert", given),
    )


def test_refresh_recomputes_only_changed_reviews_and_recovers_from_failure(
    spark, given, out
):
    def run(labels):
        return refresh.refresh_profiles(
            given.files, labels, given.service, given.lemmatizer, out
        )

    workspace = Workspace(spark, out)
    initial_profiles = refresh.start_working_copy(
        given.reviews, given.labels, out
    ).toArrow()
    with stopped():
        run(breaks_midway(given.labels))
    assert_same_rows(workspace.current_profiles.read(), initial_profiles)

    upserted_df = spark.createDataFrame(given.expected("upsert_annotated_reviews"))
    changed_labels_df = given.labels.join(
        upserted_df.filter("action <> 'kept'"), list(schemas.REVIEW_KEY), "semi"
    )
    for _ in range(2):
        assert_same_rows(
            run(changed_labels_df), given.expected("refresh_genre_profiles")
        )
    assert workspace.incremental_failures.read().count() == len(
        collect_job_logs("upsert", given)
    )


def test_storing_training_profiles_does_not_overwrite_published_profiles(
    spark, given, out
):
    published = profiling.build_profiles(
        given.facts.filter("review_id % 2 = 0"), out
    ).toArrow()
    finished_at = Workspace(spark, out).profiles.finished_at("train", "pos")
    assert not store_training_profiles(given.facts, out).isEmpty()
    assert_same_rows(Workspace(spark, out).profiles.read(), published)
    assert Workspace(spark, out).profiles.finished_at("train", "pos") == finished_at


def test_jobs_clean_up_scratch_tables(given, out, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    profiling.run_all_stages(
        given.files, given.labels, given.service, given.lemmatizer, out
    )
    classification.train_bayes(given.facts, out)
    assert not list((tmp_path / "shared").iterdir())


def test_republish_overwrites_or_clears_only_selected_genre_partitions(given, out):
    first_edition = publishing.publish_edition(given.facts, 1, out).toArrow()
    unselected_rows = [
        row
        for row in first_edition.to_pylist()
        if row["genre"] not in ("Farce", "Chiller")
    ]
    mtimes_before = get_parquet_mtimes(
        f"{out}/profile_editions/orientation=pos/genre=NA"
    )
    without_farce_df = given.facts.filter("genre <> 'Farce'")
    for _ in range(2):
        editions_df = publishing.publish_edition(
            without_farce_df, 2, out, ["Farce", "Chiller"]
        )
        assert_same_rows(editions_df.filter("edition = 1"), unselected_rows)
        assert_same_rows(
            editions_df.filter("edition = 2").select("genre").distinct(), [("Chiller",)]
        )
    assert (
        get_parquet_mtimes(f"{out}/profile_editions/orientation=pos/genre=NA")
        == mtimes_before
    )


def test_incremental_stats_match_full_recompute(given, out):
    def merge_batch(batch_id, transform=lambda facts: facts):
        batch_df = given.facts.filter(F.pmod("review_id", 3) == batch_id)
        return publishing.add_to_stats(transform(batch_df), f"part {batch_id}", out)

    merge_batch(0)
    with stopped():
        merge_batch(1, breaks_midway)
    for batch_id in (1, 2, 1):
        merged_df = merge_batch(batch_id)
    salient_df = merged_df.filter("round(abs(avg_sent), 9) > 0.3").drop("action")
    assert_same_rows(salient_df, given.expected("stream_genre_profiles"))


def test_genre_unseen_in_training_is_logged_as_error(given, out, caplog):
    classification.index_genres(given.labels, out)
    errors = [
        record.getMessage() for record in caplog.records if record.levelname == "ERROR"
    ]
    assert "genre unseen in training: orientation=pos genre=Unseen count=1" in errors


def test_unseen_genre_report_is_not_truncated(spark, out, caplog):
    unseen_genres = [f"New {i}" for i in range(150)]
    rows = [
        ("train", "pos", 1, ["Farce"]),
        ("test", "pos", 1, ["Farce", *unseen_genres]),
    ]
    schema = "split string, orientation string, review_id long, genres array<string>"
    classification.index_genres(frame(spark, rows, schema), out)
    assert_same_rows(
        Workspace(spark, out).unseen_genres.read(),
        [("pos", x, 1) for x in unseen_genres],
    )
    assert caplog.text.count("genre unseen in training") == 150
