"""Streaming jobs for review annotations and annotation service health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators.calls import SUCCESS, latest_answers
from reelmood.operators.lexicon import Lexicon
from reelmood.operators.reviews import with_review_id
from reelmood.scratch import materialize, materialize_with_size
from reelmood.sources.review_folders import list_review_files, with_bodies
from reelmood.sources.tables import repartition_small_scan
from reelmood.sources.workspace import Workspace
from reelmood.streaming.runner import StreamJob, checkpoint_folder

_HOUR, _DAY = 3_600, 86_400


def annotate_reviews(files: DataFrame, lexicon: Lexicon, out: str) -> StreamJob:
    """Extract mentions from incoming review files and append them to the annotations table."""
    table = Workspace(files.sparkSession, out).live_annotations

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviews_df = with_review_id(repartition_small_scan(batch_df, "file_path"))
        table.append(lexicon.with_mentions(reviews_df), batch_id)

    return StreamJob(files, checkpoint_folder(table.path), process_batch, table.read)


def annotate_folders(
    spark: SparkSession, root: str, lexicon: Lexicon, out: str
) -> StreamJob:
    """Annotate new text files, including empty ones, as they land in the review directories.

    The rate source only triggers polling. On each trigger the executors list the directories, and an
    anti-join against the stored annotations finds the new files, so replaying a batch is idempotent.
    """
    table = Workspace(spark, out).live_annotations
    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        manifest_df = list_review_files(spark, root)
        new_files = materialize_with_size(
            manifest_df.join(table.read(), "file_path", "left_anti")
        )
        if new_files.n_rows:
            reviews_df = with_review_id(with_bodies(new_files))
            table.append(lexicon.with_mentions(reviews_df), table.next_batch_no())

    return StreamJob(
        trigger_stream, checkpoint_folder(table.path), process_batch, table.read
    )


def track_latest_answers(calls: DataFrame, out: str) -> StreamJob:
    """Upsert the latest successful annotator response for each file.

    The table versions rows by call ID, so late and duplicate calls need no streaming state.
    """
    table = Workspace(calls.sparkSession, out).latest_answers

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_answers(batch_df), batch_id)

    return StreamJob(calls, checkpoint_folder(table.path), process_batch, table.read)


def watch_health(calls: DataFrame, out: str) -> StreamJob:
    """Count calls, failures and late log records per UTC hour.

    Each call is counted once, however late it arrives. The stream is stateless: calls are appended to
    a log partitioned by day, and each batch reads only the affected partitions, to deduplicate
    against previously logged calls and to recompute the hourly counts for those days.
    """
    workspace = Workspace(calls.sparkSession, out)
    health_table = workspace.hourly_health
    call_log = workspace.counted_calls
    epoch_seconds = F.unix_seconds("called_at")
    call_metrics_df = calls.select(
        "call_id",
        F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(_HOUR))).alias(
            "hour_start"
        ),
        (F.col("outcome") != SUCCESS).alias("failed"),
        (F.col("logged_at") > F.col("called_at") + F.expr("interval 1 hour")).alias(
            "late"
        ),
        F.floor(epoch_seconds / _DAY).alias("part"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.distinct())
        affected_days = call_log.parts_of(deduped_df)
        call_log.append(
            deduped_df.join(
                call_log.read(affected_days, batch_id - 1), "call_id", "left_anti"
            ),
            batch_id,
        )
        calls_by_hour = call_log.read(affected_days, batch_id).groupBy("hour_start")
        hourly_counts_df = calls_by_hour.agg(
            F.count("*").alias("n_calls"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("late").alias("n_late"),
            (F.count_if("failed") / F.count("*")).alias("failure_rate"),
        )
        health_table.upsert(hourly_counts_df, batch_id)

    return StreamJob(
        call_metrics_df,
        checkpoint_folder(health_table.path),
        process_batch,
        health_table.read,
    )
