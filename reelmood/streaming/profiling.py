"""Streaming jobs that derive facts from annotated reviews and profile statistics from facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.statistics import is_salient
from reelmood.operators.facts import join_labels, prepare_profile_facts, to_facts
from reelmood.operators.stats import entity_stats
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import broadcast_if_small, materialize
from reelmood.sources.workspace import Workspace
from reelmood.streaming.runner import (
    StreamJob,
    build_aggregate_upsert_job,
    checkpoint_folder,
)


def append_facts(reviews: DataFrame, labels: DataFrame, out: str) -> StreamJob:
    """Append facts for incoming reviews and quarantine reviews that have no label."""
    workspace = Workspace(reviews.sparkSession, out)
    facts_table = workspace.live_facts
    quarantine_table = workspace.unlabelled_reviews

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Semi-join on the batch's keys first to avoid shuffling the whole label table in every batch.
        review_keys_df = broadcast_if_small(batch_df.select(*REVIEW_KEY).distinct())
        batch_labels_df = broadcast_if_small(
            labels.join(review_keys_df, list(REVIEW_KEY), "left_semi")
        )
        joined_df = materialize(join_labels(batch_df, batch_labels_df, "left"))
        quarantine_table.append(joined_df.filter(F.col("genres").isNull()), batch_id)
        facts_table.append(to_facts(joined_df), batch_id)

    return StreamJob(
        reviews, checkpoint_folder(facts_table.path), process_batch, facts_table.read
    )


def maintain_profiles(facts: DataFrame, out: str) -> StreamJob:
    """Maintain statistics per genre and entity. The job's result contains only the salient entries.

    Groups below the salience threshold are stored too, so an entry can drop out of the result and
    later reappear with all of its mentions counted.
    """
    table = Workspace(facts.sparkSession, out).live_stats
    stats_df = entity_stats(prepare_profile_facts(facts), histogram=True)
    return build_aggregate_upsert_job(
        stats_df, table, lambda: table.read().filter(is_salient())
    )
