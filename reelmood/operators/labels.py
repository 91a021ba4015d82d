"""Parse, decode and merge genre labels, and audit their coverage of the reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import size_or_zero
from reelmood.functions.payloads import (
    UNKNOWN_GENRES,
    base64_names,
    escaped_names,
    genres_or_fallback,
    payload_state,
)
from reelmood.functions.text import parse_digits, film_number
from reelmood.operators.ordering import first_per_group, number_rows
from reelmood.operators.reviews import filter_numbered_files
from reelmood.schemas import CORPUS, REVIEW_KEY

# A label file is tab-separated: an unnamed row position, the review id, the film id, the payload.
HEADER = "\tindex\tID\tGENRE"
N_FIELDS = 4
EMPTY_PAYLOAD = "b''"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split raw label lines into fields and record each line's validation status in `verdict`.

    Headers and empty lines are dropped. All fields are null if the status is not `ok`, and an empty
    payload also becomes null.
    """
    fields = F.col("fields")
    row_pos, row_index = (
        parse_digits(F.get(fields, field_idx), 18) for field_idx in (0, 1)
    )
    status = (
        F.when(F.size(fields) != N_FIELDS, "field_count")
        .when(row_pos.isNull() | row_index.isNull(), "bad_number")
        .otherwise("ok")
    )
    parsed_cols = {
        "row_pos": row_pos,
        "row_index": row_index,
        "film_id": F.get(fields, 2),
        "genre_payload": F.nullif(F.get(fields, 3), F.lit("")),
    }
    is_valid = F.col("verdict") == "ok"
    return (
        lines.filter(~F.col("raw_line").isin("", HEADER))
        .withColumn("fields", F.split("raw_line", "\t"))
        .withColumn("verdict", status)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in parsed_cols.items()}
        )
        .drop("fields")
    )


def filter_valid_rows(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with the `label_rows` schema, plus `line_offset`."""
    return (
        parse_lines(lines).filter(F.col("verdict") == "ok").drop("verdict", "raw_line")
    )


def decode_labels(
    label_rows: DataFrame,
    on_empty: Sequence[str] = UNKNOWN_GENRES,
    on_error: Sequence[str] = UNKNOWN_GENRES,
) -> DataFrame:
    """Decode rows with base64 payloads into each review's film id, payload state and genres.

    Genres fall back to `on_empty` for an empty list and to `on_error` for a missing or malformed
    payload.
    """
    decoded = label_rows.withColumn("names", base64_names(F.col("genre_payload")))
    return decoded.select(*CORPUS, *_label_columns(on_empty, on_error))


def decode_escaped_lines(
    lines: DataFrame,
    on_empty: Sequence[str] = UNKNOWN_GENRES,
    on_error: Sequence[str] = UNKNOWN_GENRES,
) -> DataFrame:
    """Like `decode_labels`, but for raw lines in the legacy escaped format. Keeps `line_offset`."""
    decoded = filter_valid_rows(lines).withColumn(
        "names", escaped_names(F.col("genre_payload"))
    )
    return decoded.select(*CORPUS, "line_offset", *_label_columns(on_empty, on_error))


def _label_columns(on_empty: Sequence[str], on_error: Sequence[str]) -> list[Column]:
    genre_names = F.col("names")
    return [
        F.col("row_index").alias("review_id"),
        film_number(F.col("film_id")).alias("film_id"),
        payload_state(F.col("genre_payload"), genre_names).alias("payload_state"),
        genres_or_fallback(genre_names, on_empty, on_error).alias("genres"),
    ]


def merge_labels(existing: DataFrame, updates: DataFrame, origin: str) -> DataFrame:
    """Upsert decoded labels, whose `origin` is base64 or escaped, into a merged label table.

    Labels are deduplicated per review, preferring one with genres, then the newer format, then the
    later line. The table retains these precedence columns, so merges are idempotent and
    order-independent.
    """
    candidates = updates.withColumns(
        {"origin": F.lit(origin), "usable": F.col("payload_state") == "ok"}
    ).drop("payload_state")
    precedence = [
        F.desc("usable"),
        (F.col("origin") == "base64").desc(),
        F.desc("line_offset"),
    ]
    combined = existing.unionByName(candidates, allowMissingColumns=True)
    return first_per_group(combined, REVIEW_KEY, precedence)


def compute_row_shifts(label_rows: DataFrame) -> DataFrame:
    """Compute each label's dense row number in its file and its review id's offset from it."""
    positions = label_rows.select(*CORPUS, "row_pos", "row_index")
    numbered = number_rows(positions, CORPUS, ["row_pos", "row_index"], "row_no")
    return numbered.drop("row_pos").withColumn(
        "shift", F.col("row_index") - F.col("row_no")
    )


def find_labels(
    labels: DataFrame, film_id: int | None = None, genre: str | None = None
) -> DataFrame:
    """Return the labels that match a film or a genre, with a flag for each kind of match."""
    matches_film = F.col("film_id") == F.lit(film_id)
    matches_genre = F.array_contains("genres", F.lit(genre).cast("string"))
    flagged = labels.select(
        *REVIEW_KEY,
        "film_id",
        "genres",
        F.coalesce(matches_film, F.lit(False)).alias("by_film"),
        F.coalesce(matches_genre, F.lit(False)).alias("by_genre"),
    )
    return flagged.filter(F.col("by_film") | F.col("by_genre"))


def explode_label_genres(labels: DataFrame) -> DataFrame:
    """Return one row per label and distinct genre, keeping the deduplicated `genres` array."""
    deduplicated = labels.withColumn("genres", F.array_distinct("genres"))
    return deduplicated.withColumn("genre", F.explode_outer("genres")).dropna(
        subset="genre"
    )


def genre_catalog(labels: DataFrame) -> DataFrame:
    """Return the genres in use with their review, film and corpus counts."""
    return (
        explode_label_genres(labels)
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(F.size("genres") == 1).alias("n_only"),
            F.count_distinct("film_id").alias("n_films"),
            F.count_distinct(*CORPUS).cast("int").alias("n_corpora"),
        )
    )


def audit_coverage(
    files: DataFrame, reviews: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count, per corpus, the records that joining reviews to labels would drop or duplicate.

    The three inputs are unioned and aggregated per id instead of joined, so an id with many rows is
    partially aggregated before the shuffle.
    """
    is_review = F.lit(True).alias("is_review")
    file_rows = filter_numbered_files(files).select(*REVIEW_KEY, is_review)
    review_rows = reviews.select(
        *REVIEW_KEY, is_review, size_or_zero("mentions").alias("size")
    )
    counts_per_id = (
        labels.select(*REVIEW_KEY, "payload_state")
        .unionByName(file_rows, allowMissingColumns=True)
        .unionByName(review_rows, allowMissingColumns=True)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.count("is_review").alias("reviews"),
            F.count("payload_state").alias("labels"),
            F.count_if(F.col("payload_state") != "ok").alias("na_labels"),
            F.zeroifnull(F.sum("size")).alias("mentions"),
        )
    )
    is_unlabelled = F.col("labels") == 0
    return counts_per_id.groupBy(*CORPUS).agg(
        F.count_if(F.col("reviews") > 0).alias("n_review_ids"),
        F.count_if(F.col("reviews") > 1).alias("n_repeated_ids"),
        F.count_if(is_unlabelled).alias("n_unlabelled_ids"),
        F.sum("labels").alias("n_labels"),
        F.sum(F.when(F.col("reviews") == 0, F.col("labels")).otherwise(0)).alias(
            "n_unused_labels"
        ),
        F.sum("na_labels").alias("n_na_labels"),
        F.sum(F.when(is_unlabelled, F.col("mentions")).otherwise(0)).alias(
            "n_lost_mentions"
        ),
    )
