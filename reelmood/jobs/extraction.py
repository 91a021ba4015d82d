"""Annotate review files and keep the stored annotations complete and up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.annotation import (
    FAILED,
    Annotator,
    classify_failure_effects,
    filter_successful,
    filter_failed_or_pending,
    with_mentions,
)
from reelmood.operators.calls import build_retry_report
from reelmood.operators.facts import upsert_reviews
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.reviews import filter_numbered_files, with_review_id
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import broadcast_if_small, materialize, scratch_scope
from reelmood.sources.stages import ScopeFilter, filter_by_scope
from reelmood.sources.workspace import Workspace


def annotate_and_materialize(
    files: DataFrame, annotator: Annotator, lemmatizer: Lemmatizer | None
) -> DataFrame:
    """Materialize each file's state and mentions so successes and failures come from one pass."""
    return materialize(with_mentions(annotator(files), lemmatizer))


@scratch_scope()
def extract_entities(
    files: DataFrame,
    annotator: Annotator,
    lemmatizer: Lemmatizer | None,
    out: str,
    split: ScopeFilter = None,
    orientation: ScopeFilter = None,
) -> DataFrame:
    """Stage 1: write each review's mentions, and log the failed or pending files."""
    scope = {"split": split, "orientation": orientation}
    workspace = Workspace(files.sparkSession, out)
    scoped_files = with_review_id(filter_by_scope(files, **scope).drop("modified_at"))
    results = annotate_and_materialize(scoped_files, annotator, lemmatizer)
    workspace.failures.write(filter_failed_or_pending(results), **scope)
    return workspace.annotations.write(filter_successful(results), **scope)


@scratch_scope()
def store_answers(files: DataFrame, annotator: Annotator, out: str) -> DataFrame:
    """Write the annotator's raw response, or its failure, for every file."""
    return Workspace(files.sparkSession, out).answers.write(
        annotator(with_review_id(files))
    )


def report_retries(files: DataFrame, calls: DataFrame, out: str) -> DataFrame:
    """Return each file's retry status, and log the files that have exhausted their retries."""
    report = materialize(build_retry_report(files, calls))
    Workspace(files.sparkSession, out).failures.write(
        report.filter(F.col("state") == FAILED)
    )
    return report.select("file_path", "attempts", "state", "last_error", "extra_calls")


@scratch_scope()
def resume_extraction(
    files: DataFrame,
    stored: DataFrame,
    annotator: Annotator,
    lemmatizer: Lemmatizer | None,
    out: str,
) -> DataFrame:
    """Annotate only the reviews that are not stored yet, append them, and return the new rows.

    The first run copies `stored` into the output directory; later runs continue from that copy.
    Failed or pending files overwrite this job's rows in the `incremental_failures` table.
    """
    workspace = Workspace(files.sparkSession, out)
    table = workspace.resumed_annotations
    table.append(stored.withColumn("file_path", F.lit(None).cast("string")), batch_no=0)
    existing_keys = broadcast_if_small(table.read().select(*REVIEW_KEY).distinct())
    new_files = (
        filter_numbered_files(files)
        .drop("modified_at")
        .join(existing_keys, list(REVIEW_KEY), "left_anti")
    )
    results = annotate_and_materialize(new_files, annotator, lemmatizer)
    log_failures(workspace, "resume", results, existing_keys)
    return table.append(filter_successful(results), table.next_batch_no())


@scratch_scope()
def upsert_annotations(
    files: DataFrame,
    stored: DataFrame,
    annotator: Annotator,
    lemmatizer: Lemmatizer | None,
    out: str,
) -> DataFrame:
    """Annotate `files` and upsert the results into the stored annotations by review key.

    The first run copies `stored` into the output directory; later runs continue from that copy.
    Failed or pending files overwrite this job's rows in the `incremental_failures` table.
    """
    workspace = Workspace(files.sparkSession, out)
    table = workspace.merged_annotations
    existing = table.apply(
        lambda _: stored.withColumn("action", F.lit("kept")), label="copy"
    )
    results = annotate_and_materialize(
        filter_numbered_files(files), annotator, lemmatizer
    )
    log_failures(workspace, "upsert", results, existing)
    return table.apply(
        lambda current: upsert_reviews(current, filter_successful(results))
    )


def log_failures(
    workspace: Workspace, job: str, results: DataFrame, stored: DataFrame
) -> None:
    """Overwrite the job's failure log partition with its latest run's failed or pending files."""
    failures = classify_failure_effects(results, stored).withColumn("job", F.lit(job))
    workspace.incremental_failures.write(failures, job=job)
