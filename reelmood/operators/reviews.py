"""ID assignment, ordering and validation for review files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.text import (
    count_lines,
    extract_file_number,
    join_lines,
    review_id,
)
from reelmood.operators.ordering import number_rows, top_k, zip_by_position
from reelmood.schemas import CORPUS, REVIEW_KEY
from reelmood.scratch import broadcast_if_small

FILE_ORDER = ("review_id", "file_path")


def with_review_id(files: DataFrame, offset: int = 1) -> DataFrame:
    """Add `review_id`: the number in the file name plus `offset`, or 0 if there is no number."""
    return files.withColumn("review_id", review_id("file_path", offset))


def filter_numbered_files(files: DataFrame) -> DataFrame:
    """Keep the files whose name contains a number, and add their `review_id`."""
    return with_review_id(files).filter(F.col("review_id") > 0)


def validate_review_files(files: DataFrame) -> DataFrame:
    """Return every file with its ID, size and validation `problem`, which is null if it is valid.

    Duplicate IDs are detected from file names alone to avoid shuffling the bodies.
    """
    duplicate_ids = (
        filter_numbered_files(files)
        .groupBy(*REVIEW_KEY)
        .count()
        .filter(F.col("count") > 1)
    )
    problem = (
        F.when(F.col("review_id") == 0, "bad_name")
        .when(F.col("body") == "", "empty")
        .when(F.col("count").isNotNull(), "repeated_id")
    )
    return (
        with_review_id(files)
        .join(broadcast_if_small(duplicate_ids), list(REVIEW_KEY), "left")
        .select(
            "file_path",
            *REVIEW_KEY,
            F.octet_length("body").cast("long").alias("n_bytes"),
            problem.alias("problem"),
            "body",
        )
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """List each corpus's numbered files in numeric order, with the numbering gap before each."""
    file_names = files.select(
        "file_path", *CORPUS, extract_file_number("file_path").alias("file_no")
    )
    numbered = number_rows(
        file_names.dropna(), CORPUS, ["file_no", "file_path"], "list_pos"
    )
    # Self-join on the next position to find the previous file without a corpus-wide window.
    expected = numbered.select(
        *CORPUS,
        (F.col("list_pos") + 1).alias("list_pos"),
        (F.col("file_no") + 1).alias("next_no"),
    )
    gap = F.greatest(F.col("file_no") - F.coalesce("next_no", F.lit(0)), F.lit(0))
    return numbered.join(expected, [*CORPUS, "list_pos"], "left").select(
        *numbered.columns, gap.alias("missing_before")
    )


def as_single_lines(files: DataFrame) -> DataFrame:
    """Return each review as a single line of text, with its original line count."""
    body = F.col("body")
    return files.select(
        "file_path",
        count_lines(body).alias("n_lines"),
        join_lines(body).alias("one_line"),
    )


def select_first_files(files: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """Return each corpus's first `n` files with their genres, which are null if unlabelled.

    Files are selected by name. The small set of paths and IDs is then used in filters, so Parquet
    predicate pushdown can skip nearly all bodies and labels.
    """
    file_names = filter_numbered_files(files.select("file_path", *CORPUS))
    selected_rows = top_k(file_names, CORPUS, FILE_ORDER, n).collect()
    selected_files = files.filter(
        F.col("file_path").isin([row.file_path for row in selected_rows])
    )
    selected_labels = labels.filter(
        F.col("review_id").isin([row.review_id for row in selected_rows])
    )
    return (
        top_k(with_review_id(selected_files), CORPUS, FILE_ORDER, n, "list_pos")
        .join(selected_labels, list(REVIEW_KEY), "left")
        .select(*CORPUS, "list_pos", "file_path", "review_id", "body", "genres")
    )


def pair_with_label_lines(files: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Join each corpus's numbered files to its label lines by position, stored in `pair_no`."""
    file_names = filter_numbered_files(files.select("file_path", *CORPUS))
    return zip_by_position(file_names, label_lines, CORPUS, FILE_ORDER, ["line_offset"])


def find_mismatched_corpora(pairs: DataFrame) -> DataFrame:
    """Return the corpora whose file count differs from their label line count."""
    counts = pairs.groupBy(*CORPUS).agg(
        F.count("file_path").alias("n_files"),
        F.count("line_offset").alias("n_label_lines"),
    )
    return counts.filter(F.col("n_files") != F.col("n_label_lines"))
