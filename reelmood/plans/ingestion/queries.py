"""Reading, validating and joining review files and label files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.text import film_number
from reelmood.jobs import ingestion
from reelmood.operators import labels, reviews
from reelmood.plans import inputs
from reelmood.schemas import CORPUS
from reelmood.scratch import create_scratch_folder
from reelmood.sources.tables import read_table


def scan_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files with ids parsed from their names, flagging invalid files.

    Returns one row per file, flagged if it is misnamed, empty or has a duplicate id. A file without
    a number gets id 0. Flagged files are stored like the others and also copied to quarantine, so
    an invalid file never fails the ingestion.
    """
    files = read_table(spark, data_dir, "review_files")
    return ingestion.ingest_reviews(files, create_scratch_folder(spark))


def review_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each corpus's files in numeric order, with the sequence gaps left by missing files.

    Returns one row per numbered file: its `file_no`, its one-based `list_pos`, and
    `missing_before`, the numbers skipped since the previous file.
    """
    return reviews.build_manifest(read_table(spark, data_dir, "review_files"))


def join_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each review to a single line, for tools that read one text per line.

    Returns one row per file. Only CR, LF and CRLF count as line terminators; each is replaced by
    one space, except at the end of the text.
    """
    return reviews.as_single_lines(read_table(spark, data_dir, "review_files"))


def first_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return a deterministic sample: the first `n` files of each corpus with their genres.

    Files are ordered by number and then by path. `genres` is null for a file without a label.
    """
    files = read_table(spark, data_dir, "review_files")
    return reviews.select_first_files(files, inputs.labels(spark, data_dir), n)


def parse_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw label lines into typed rows, each with a validation status.

    Returns one row per line, skipping headers and empty lines. `verdict` is `ok`, `field_count` or
    `bad_number`; lines that are not `ok` have null fields and are copied to quarantine.
    """
    lines = read_table(spark, data_dir, "escaped_label_lines")
    payload = F.coalesce("genre_payload", F.lit(labels.EMPTY_PAYLOAD))
    return ingestion.ingest_label_lines(lines, create_scratch_folder(spark)).select(
        *CORPUS,
        "line_offset",
        "verdict",
        "row_pos",
        "row_index",
        film_number(F.col("film_id")).alias("film_id"),
        F.when(F.col("verdict") == "ok", payload).alias("genre_raw"),
    )


def decode_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's film and the genres decoded from its base64 payload.

    Returns one row per label. A payload that is missing, unreadable or an empty list yields the
    genre `NA`, and the reason is recorded.
    """
    return inputs.labels(spark, data_dir)


def decode_escaped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the film and genres on each data line of the legacy backslash-escaped label files.

    Returns one row per well-formed line, without deduplicating by review. A payload without genres
    yields `NA`.
    """
    lines = read_table(spark, data_dir, "escaped_label_lines")
    return labels.decode_escaped_lines(lines).drop("payload_state")


def merge_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both label formats into one label per review, backfilling from the legacy files.

    Labels with genres take precedence, then the newer format, then the later line. `origin` records
    the source format of each label.
    """
    return ingestion.merge_label_formats(
        read_table(spark, data_dir, "label_rows"),
        read_table(spark, data_dir, "escaped_label_lines"),
        create_scratch_folder(spark),
    )


def number_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's row number in its file and its offset from the review id.

    Missing rows cause a non-zero `shift`, which means that joining labels to reviews by row number
    would mismatch that row.
    """
    return labels.compute_row_shifts(read_table(spark, data_dir, "label_rows"))


def pair_reviews_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join review files to label lines by position and flag whether their ids match.

    Returns one row per position, up to the length of the longer side in each corpus. Corpora whose
    file and label counts differ are logged.
    """
    valid_lines = labels.filter_valid_rows(
        read_table(spark, data_dir, "escaped_label_lines")
    )
    pairs = ingestion.join_by_position(
        read_table(spark, data_dir, "review_files"),
        valid_lines.select(*CORPUS, "line_offset", "row_index"),
    )
    is_aligned = F.coalesce(F.col("review_id") == F.col("row_index"), F.lit(False))
    return pairs.drop("line_offset").withColumn("aligned", is_aligned)


def audit_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per corpus, the reviews and labels that joining the two would drop or duplicate.

    Run this before building facts, where the inner join silently drops unmatched rows. Reviews are
    the union of the stored annotations and the numbered files.
    """
    return labels.audit_coverage(
        read_table(spark, data_dir, "review_files"),
        read_table(spark, data_dir, "annotated_reviews"),
        inputs.labels(spark, data_dir),
    )


def find_film_labels(
    spark: SparkSession,
    data_dir: str,
    film_id: int | None = 271829,
    genre: str | None = "Farce",
) -> DataFrame:
    """Return the labels that match `film_id` or contain `genre`.

    `by_film` and `by_genre` indicate which condition matched. Genre names must match exactly.
    """
    return labels.find_labels(inputs.labels(spark, data_dir), film_id, genre)


def genre_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genres in use with their review, film and corpus counts.

    Counts are aggregated across all corpora. `n_only` counts the reviews that have no other genre.
    """
    return labels.genre_catalog(inputs.labels(spark, data_dir))
