"""Keep published profiles and statistics up to date, and export them to other systems."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood import schemas
from reelmood.operators.facts import prepare_profile_facts, filter_facts_with_genre
from reelmood.operators.matching import PROFILE_KEY
from reelmood.operators.profiles import build_weighted_entries
from reelmood.operators.stats import build_bag_pages, entity_stats, merge_stats
from reelmood.operators.weights import with_tfidf
from reelmood.scratch import scratch_scope
from reelmood.sources.documents import DocumentCollection
from reelmood.sources.stages import Stage
from reelmood.sources.workspace import Workspace

_ENTRY_SCHEMA = "orientation string, genre string, entity string, tfidf double"
_EDITION_SCHEMA = f"{_ENTRY_SCHEMA}, edition int, avg_sent double"
_SCHEMAS_BY_VERSION = {
    1: f"{_ENTRY_SCHEMA}, sentiment double",
    3: f"{_ENTRY_SCHEMA}, avg_sent double, std_sent double",
}


@scratch_scope()
def publish_edition(
    facts: DataFrame, edition: int, out: str, genres: Collection[str] | None = None
) -> DataFrame:
    """Overwrite the stored profiles of `genres` (all by default) and return the full table.

    The splits in `facts` are pooled. Weights are computed over all its genres, published or not.
    """
    entries = build_weighted_entries(facts, by=["orientation"]).withColumn(
        "edition", F.lit(edition)
    )
    stage = Stage(
        facts.sparkSession, f"{out}/profile_editions", _EDITION_SCHEMA, PROFILE_KEY
    )
    stage.write(entries, genre=genres)
    return stage.read().select(*PROFILE_KEY, "entity", "edition", "tfidf", "avg_sent")


@scratch_scope()
def store_profile_versions(facts: DataFrame, out: str) -> None:
    """Write the profiles in both schema versions: version 1 (unfiltered means) and version 3."""
    means = entity_stats(filter_facts_with_genre(facts), [*PROFILE_KEY, "entity"]).drop(
        "std_sent"
    )
    unfiltered_entries = with_tfidf(means, ["orientation"], count="num_sents")
    spark = facts.sparkSession
    _get_version_stage(spark, out, 1).write(
        unfiltered_entries.withColumnRenamed("avg_sent", "sentiment")
    )
    _get_version_stage(spark, out, 3).write(
        build_weighted_entries(facts, by=["orientation"])
    )


def read_profile_versions(
    spark: SparkSession, out: str, genres: Collection[str]
) -> DataFrame:
    """Union both schema versions of the profiles of `genres`, using the version 3 column names."""

    def read_version(version: int) -> DataFrame:
        profiles = _get_version_stage(spark, out, version).read(genre=genres)
        return profiles.select(F.lit(version).alias("profile_version"), "*")

    v1_profiles = read_version(1).withColumnRenamed("sentiment", "avg_sent")
    return read_version(3).unionByName(v1_profiles, allowMissingColumns=True)


def _get_version_stage(spark: SparkSession, out: str, version: int) -> Stage:
    return Stage(
        spark,
        f"{out}/profile_versions/v{version}",
        _SCHEMAS_BY_VERSION[version],
        PROFILE_KEY,
    )


def export_profiles(entries: DataFrame, collection: DocumentCollection) -> DataFrame:
    """Append profile entries to a document collection, one batch per orientation."""
    for orientation in schemas.ORIENTATIONS:
        collection.append(entries.filter(F.col("orientation") == orientation))
    return collection.read(entries.sparkSession)


@scratch_scope()
def store_bags(facts: DataFrame, out: str) -> DataFrame:
    """Write each genre's bag of trimmed entities, split into pages."""
    return Workspace(facts.sparkSession, out).genre_bags.write(
        build_bag_pages(prepare_profile_facts(facts))
    )


def add_to_stats(facts: DataFrame, batch_name: str, out: str) -> DataFrame:
    """Merge a batch of facts into the stored entity statistics, without reading earlier facts.

    The merge is idempotent: a batch whose name has already been applied is skipped.
    """
    table = Workspace(facts.sparkSession, out).entity_stats
    batch_stats = entity_stats(prepare_profile_facts(facts), histogram=True)
    if not table.batches():
        return table.apply(
            lambda _: batch_stats.withColumn("action", F.lit("inserted")), batch_name
        )
    return table.apply(lambda stored: merge_stats(stored, batch_stats), batch_name)
