"""Operators on the annotation service's call log, which may have duplicate and late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.mentions import extract_mentions
from reelmood.operators.annotation import (
    ANNOTATED,
    FAILED,
    MAX_ATTEMPTS,
    PENDING,
    Annotator,
)
from reelmood.operators.ordering import first_per_group, top_k

SUCCESS = "ok"


def make_replay_annotator(
    calls: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> Annotator:
    """Create an annotator that replays each file's first success within `max_attempts` calls.

    Attempts are counted without the response payloads, and each task shuffles only one response
    per file.
    """

    def annotate(files: DataFrame) -> DataFrame:
        first_responses = first_per_group(
            _successful_calls(calls), ["file_path"], ["call_id"]
        )
        return (
            _with_attempts(files.drop("body"), calls, max_attempts)
            .join(first_responses.drop("call_id"), "file_path", "left")
            .withColumn(
                "entities", F.when(F.col("state") == ANNOTATED, F.col("entities"))
            )
        )

    return annotate


def build_retry_report(
    files: DataFrame, calls: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Report each file's `attempts`, `state`, `last_error` and calls made beyond its attempts."""
    call_counts = (
        _deduplicate_calls(calls)
        .groupBy("file_path")
        .agg(F.count("outcome").alias("n_calls"))
    )
    extra_calls = (F.zeroifnull("n_calls") - F.col("attempts")).cast("int")
    return (
        _with_attempts(files.drop("body"), calls, max_attempts)
        .join(call_counts, "file_path", "left")
        .withColumn("extra_calls", extra_calls)
        .drop("n_calls")
    )


def latest_answers(calls: DataFrame) -> DataFrame:
    """Return the mentions from each file's most recent successful call."""
    latest = first_per_group(
        _successful_calls(calls), ["file_path"], [F.desc("call_id")]
    )
    return latest.select(
        "file_path", "call_id", extract_mentions("entities").alias("mentions")
    )


def count_entity_names(calls: DataFrame) -> DataFrame:
    """Count occurrences of each raw entity name in successful calls, deduplicated by `call_id`."""
    names = _successful_calls(calls).select(
        "call_id", F.col("entities.name").alias("names")
    )
    return (
        first_per_group(names, ["call_id"], ["call_id"])
        .select(F.explode(F.array_compact("names")).alias("raw_name"))
        .groupBy("raw_name")
        .agg(F.count("*").alias("n_mentions"))
    )


def _successful_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("outcome") == SUCCESS).select(
        "file_path", "call_id", "entities"
    )


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return calls.select("file_path", "call_id", "outcome").distinct()


def _with_attempts(files: DataFrame, calls: DataFrame, max_attempts: int) -> DataFrame:
    """Add status columns from each file's ordered calls, up to its first success or the limit."""
    allowed_calls = top_k(
        _deduplicate_calls(calls), ["file_path"], ["call_id"], max_attempts, "try_no"
    )
    outcomes = [
        F.max(F.when(F.col("try_no") == attempt, F.col("outcome")))
        for attempt in range(1, max_attempts + 1)
    ]
    attempt_summary = allowed_calls.groupBy("file_path").agg(
        F.array(*outcomes).alias("outcomes"),
        F.count("*").alias("n_allowed"),
        F.min(F.when(F.col("outcome") == SUCCESS, F.col("try_no"))).alias("success_no"),
    )
    first_success = F.col("success_no")
    n_allowed = F.zeroifnull("n_allowed").cast("int")
    n_failed = F.coalesce(first_success - 1, n_allowed)
    state = (
        F.when(first_success.isNotNull(), ANNOTATED)
        .when(n_allowed == max_attempts, FAILED)
        .otherwise(PENDING)
    )
    return files.join(attempt_summary, "file_path", "left").select(
        *files.columns,
        F.coalesce(first_success, n_allowed).alias("attempts"),
        state.alias("state"),
        F.get("outcomes", n_failed - 1).alias("last_error"),
    )
