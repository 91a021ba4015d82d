"""Catalog of the tables that jobs write to an output directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmood import schemas
from reelmood.schemas import BAG_KEY, CORPUS, ENTRY_KEY
from reelmood.sources.batch_tables import (
    AppendTable,
    BucketedSnapshotTable,
    PartitionedLog,
    SnapshotTable,
    UpsertTable,
)
from reelmood.sources.stages import RestartableStage, Stage


class Workspace:
    """The tables in one output directory. Each table's `read()` returns its current contents."""

    def __init__(self, spark: SparkSession, root: str):
        def stage(
            name: str, schema: str, partition_cols: Sequence[str] = CORPUS
        ) -> Stage:
            return Stage(spark, f"{root}/{name}", schema, partition_cols)

        def restartable_stage(
            name: str, schema: str, partition_cols: Sequence[str] = CORPUS
        ) -> RestartableStage:
            return RestartableStage(spark, f"{root}/{name}", schema, partition_cols)

        def append_table(name: str, schema: str) -> AppendTable:
            return AppendTable(spark, f"{root}/{name}", schema)

        def partitioned_log(name: str, schema: str) -> PartitionedLog:
            return PartitionedLog(spark, f"{root}/{name}", schema)

        def snapshot_table(name: str, schema: str) -> SnapshotTable:
            return SnapshotTable(spark, f"{root}/{name}", schema)

        def upsert_table(
            name: str, schema: str, *key_cols: str, version_col: str = "batch"
        ) -> UpsertTable:
            return UpsertTable(spark, f"{root}/{name}", schema, key_cols, version_col)

        # Ingested inputs, quarantined records and failures.
        self.reviews = stage("reviews", schemas.SCANNED_REVIEWS)
        self.labels = snapshot_table("labels", schemas.MERGED_LABELS)
        self.quarantined_reviews = stage("quarantine/reviews", schemas.SCANNED_REVIEWS)
        self.quarantined_label_lines = stage(
            "quarantine/label_lines", schemas.LABEL_LINES
        )
        self.unlabelled_reviews = append_table(
            "quarantine/unlabelled", schemas.ANNOTATED_REVIEWS
        )
        self.failures = stage("annotation_failures", schemas.ANNOTATION_FAILURES)
        self.incremental_failures = stage(
            "incremental_failures", schemas.INCREMENTAL_FAILURES, ["job"]
        )
        self.unseen_genres = stage(
            "unseen_genres", schemas.UNSEEN_GENRES, ["orientation"]
        )

        # Pipeline stages 1 to 3, and the stages of the legacy mean profiles.
        self.annotations = restartable_stage("annotations", schemas.ANNOTATED_FILES)
        self.facts = restartable_stage("facts", schemas.FACTS)
        self.profiles = restartable_stage("profiles", schemas.PROFILES, BAG_KEY)
        self.folded_annotations = stage("folded_annotations", schemas.FOLDED_FILES)
        self.folded_facts = stage("folded_facts", schemas.FACTS)
        self.mean_profiles = stage("mean_profiles", schemas.MEAN_PROFILES, BAG_KEY)

        # Current snapshots, updated incrementally with new and modified reviews.
        self.current_annotations = snapshot_table(
            "current/annotations", schemas.ANNOTATED_REVIEWS
        )
        self.current_facts = snapshot_table("current/facts", schemas.FACTS)
        self.current_profiles = snapshot_table(
            "current/profiles", schemas.UNINDEXED_PROFILES
        )

        # Outputs of other batch jobs.
        self.matching_profiles = stage("matching_profiles", schemas.UNINDEXED_PROFILES)
        self.genre_bags = stage("genre_bags", schemas.BAG_PAGES)
        self.answers = stage("answers", schemas.ANSWERS)
        self.resumed_annotations = append_table(
            "resumed_annotations", schemas.ANNOTATED_FILES
        )
        self.merged_annotations = snapshot_table(
            "merged_annotations", schemas.MERGED_REVIEWS
        )
        self.entity_stats = BucketedSnapshotTable(
            spark, f"{root}/entity_stats", schemas.MERGED_STATS, ENTRY_KEY
        )
        self.genre_vectors = stage("genre_vectors", schemas.GENRE_VECTORS)

        # Streaming sinks.
        self.live_annotations = append_table(
            "live_annotations", schemas.ANNOTATED_FILES
        )
        self.live_facts = append_table("live_facts", schemas.FACTS)
        self.live_stats = upsert_table("live_stats", schemas.ENTITY_STATS, *ENTRY_KEY)
        self.latest_answers = upsert_table(
            "latest_answers", schemas.LATEST_ANSWERS, "file_path", version_col="call_id"
        )
        self.hourly_health = upsert_table(
            "hourly_health", schemas.HOURLY_HEALTH, "hour_start"
        )
        self.counted_calls = partitioned_log(
            "hourly_health/calls", schemas.COUNTED_CALLS
        )
        self.query_mentions = partitioned_log(
            "best_matches/mentions", schemas.QUERY_MENTIONS
        )
        self.best_matches = upsert_table(
            "best_matches", schemas.BEST_MATCHES, "query_id"
        )
        self.text_genres = append_table("text_genres", schemas.TEXT_GENRES)
