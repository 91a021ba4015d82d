"""Streaming jobs that match query texts to profiles and classify them by genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.models.bayes import BayesModel
from reelmood.operators.facts import trim_entities
from reelmood.operators.matching import select_best_profiles, score_profiles
from reelmood.operators.queries import (
    extract_entity_names,
    fold_queries,
    query_mentions,
)
from reelmood.scratch import materialize, materialize_with_size
from reelmood.sources.workspace import Workspace
from reelmood.streaming.runner import StreamJob, checkpoint_folder

# Existing logs are partitioned using this bucket count, so changing it requires a new output directory.
LOG_BUCKETS = 64


def track_best_matches(texts: DataFrame, profiles: DataFrame, out: str) -> StreamJob:
    """Maintain the best-matching profile for each query.

    The per-query fold is order-dependent and texts can arrive out of order, so a running aggregate
    is not sufficient. Instead, mentions are logged and the queries in each batch are rescored. The
    log is bucketed by query ID, so each batch reads only the buckets that contain its queries.
    """
    workspace = Workspace(texts.sparkSession, out)
    matches_table = workspace.best_matches
    mention_log = workspace.query_mentions

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("query_id"), F.lit(LOG_BUCKETS))
        new_mentions_df = materialize(
            query_mentions(batch_df).withColumn("part", bucket)
        )
        mention_log.append(new_mentions_df, batch_id)
        affected_queries = materialize_with_size(
            new_mentions_df.select("query_id").distinct()
        )
        bucket_mentions_df = mention_log.read(
            mention_log.parts_of(new_mentions_df), batch_id
        ).drop("part")
        mentions_df = bucket_mentions_df.join(
            affected_queries.for_join(), "query_id", "left_semi"
        )
        matches_table.upsert(
            select_best_profiles(score_profiles(fold_queries(mentions_df), profiles)),
            batch_id,
        )

    return StreamJob(
        texts.drop("body"),
        checkpoint_folder(matches_table.path),
        process_batch,
        matches_table.read,
    )


def label_texts(texts: DataFrame, model: BayesModel, out: str) -> StreamJob:
    """Append the most likely genre for each incoming text under each orientation's model."""
    table = Workspace(texts.sparkSession, out).text_genres

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entities_df = trim_entities(extract_entity_names(batch_df, "text_id"))
        table.append(model.classify(entities_df, ["text_id"]), batch_id)

    return StreamJob(
        texts.drop("body"), checkpoint_folder(table.path), process_batch, table.read
    )
