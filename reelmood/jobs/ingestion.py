"""Ingest review files and label files, quarantining invalid records."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators import labels, reviews
from reelmood.reporting import log_report
from reelmood.scratch import materialize, scratch_scope
from reelmood.sources.text_files import read_label_files
from reelmood.sources.workspace import Workspace


@scratch_scope()
def ingest_reviews(files: DataFrame, out: str) -> DataFrame:
    """Write every review file with its id, and copy the invalid ones to a quarantine table."""
    workspace = Workspace(files.sparkSession, out)
    stored_reviews = workspace.reviews.write(reviews.validate_review_files(files))
    workspace.quarantined_reviews.write(
        stored_reviews.filter(F.col("problem").isNotNull())
    )
    return stored_reviews


def ingest_label_lines(lines: DataFrame, out: str) -> DataFrame:
    """Parse raw label lines, and copy the malformed ones unchanged to a quarantine table."""
    parsed = labels.parse_lines(lines)
    quarantine = Workspace(lines.sparkSession, out).quarantined_label_lines
    quarantine.write(parsed.filter(F.col("verdict") != "ok"))
    return parsed


def ingest_label_files(
    spark: SparkSession, files: Iterable[tuple[str, str, str]], out: str
) -> DataFrame:
    """Read and decode labels from TSV files with a header, given as (split, orientation, path)."""
    parsed = ingest_label_lines(read_label_files(spark, files), out)
    return labels.decode_labels(parsed.filter(F.col("verdict") == "ok"))


@scratch_scope()
def merge_label_formats(
    label_rows: DataFrame, escaped_lines: DataFrame, out: str
) -> DataFrame:
    """Write the base64-format labels, then backfill missing ones from the legacy escaped format.

    The merge is idempotent: rerunning it with the same files leaves the table's rows unchanged.
    """
    table = Workspace(label_rows.sparkSession, out).labels
    base64_labels = labels.decode_labels(label_rows)
    legacy_labels = labels.decode_escaped_lines(escaped_lines)
    table.apply(lambda stored: labels.merge_labels(stored, base64_labels, "base64"))
    merged = table.apply(
        lambda stored: labels.merge_labels(stored, legacy_labels, "escaped")
    )
    return merged.drop("usable", "line_offset")


def join_by_position(files: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Join files to label lines by position, and warn for each corpus where their counts differ."""
    pairs = materialize(reviews.pair_with_label_lines(files, label_lines))
    log_report(
        "files and label lines differ",
        reviews.find_mismatched_corpora(pairs),
        logging.WARNING,
    )
    return pairs
