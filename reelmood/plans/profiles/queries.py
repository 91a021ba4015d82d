"""Queries that build and publish genre profiles, film profiles and their statistics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs import profiling, publishing, refresh
from reelmood.operators import profiles, stats
from reelmood.operators.facts import join_labels, prepare_profile_facts, to_facts
from reelmood.plans import inputs
from reelmood.schemas import ENTRY_KEY, PROFILE_DOCUMENTS
from reelmood.scratch import create_scratch_folder
from reelmood.sources.documents import DocumentCollection
from reelmood.sources.tables import read_table

DEFAULT_GENRES = ("Chiller", "Chronicle", "Farce", "Reportage")


def build_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3: compute the weight and sentiment distribution of each genre's salient entities.

    Returns one row per corpus, genre and trimmed entity whose absolute mean sentiment exceeds 0.3.
    `tfidf` and `vocab_index` are computed from all facts, before that filter.
    """
    return profiling.build_profiles(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )


def reviews_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages 1 to 3 as one restartable pipeline, from review files to stored profiles.

    Each stage persists its output for the next to read. Files with no review id, annotation
    response or label are skipped.
    """
    return profiling.run_all_stages(
        read_table(spark, data_dir, "review_files"),
        inputs.labels(spark, data_dir),
        inputs.service(spark, data_dir),
        inputs.lemmatizer(spark, data_dir),
        create_scratch_folder(spark),
    )


def refresh_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored reviews' profiles with new and modified review files.

    The facts from a review's latest successfully annotated file replace all of its previous facts.
    Files with no annotation response change nothing and are recorded in a failure log.
    """
    output_dir = create_scratch_folder(spark)
    labels = inputs.labels(spark, data_dir)
    refresh.start_working_copy(
        read_table(spark, data_dir, "annotated_reviews"), labels, output_dir
    )
    return refresh.refresh_profiles(
        read_table(spark, data_dir, "review_files"),
        labels,
        inputs.service(spark, data_dir),
        inputs.lemmatizer(spark, data_dir),
        output_dir,
    )


def build_mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unfiltered profiles of weight and mean sentiment, counting an entity once per review.

    This is the legacy profile format, built from review files. Entities are neither lemmatized nor
    trimmed, and repeated mentions within a review are aggregated first.
    """
    return profiling.build_mean_profiles(
        read_table(spark, data_dir, "review_files"),
        inputs.labels(spark, data_dir),
        inputs.service(spark, data_dir),
        create_scratch_folder(spark),
    )


def mean_profiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mean profiles, joining files to label lines by position instead of by id.

    Use this for label files with unreliable ids. A file with no annotation response still occupies
    its position, and a label with an empty list yields no genre.
    """
    return profiling.mean_profiles_by_position(
        read_table(spark, data_dir, "review_files"),
        read_table(spark, data_dir, "escaped_label_lines"),
        inputs.service(spark, data_dir),
    )


def top_entities_by_genre(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each genre's top `k` salient entities.

    Gives a quick summary of a profile: entries are ranked by TF-IDF, with ties broken by entity.
    """
    top_k = profiles.top_entries_by_weight(
        profiles.build_weighted_entries(inputs.facts(spark, data_dir)), k
    )
    return top_k.select(
        *ENTRY_KEY, "rank", "tfidf", "avg_sent", "std_sent", "num_sents"
    )


def lexicon_top_entities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each genre's top `k` salient words by TF-IDF, using only raw text and the lexicon."""
    top_k = profiles.top_entries_by_weight(
        inputs.build_lexicon_entries(spark, data_dir), k
    )
    return top_k.select(*ENTRY_KEY, "rank", "num_sents", "tfidf", "avg_sent")


def film_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each film's top `k` salient entities by TF-IDF, treating each film as a document.

    All corpora are combined, and a mention counts once regardless of the film's genres. Reviews
    without a valid film id are excluded.
    """
    reviews = read_table(spark, data_dir, "annotated_reviews")
    return profiles.film_profiles(reviews, inputs.labels(spark, data_dir), k)


def entity_sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment count, mean and standard deviation per genre and entity.

    No rows are filtered out; `salient` flags those that a profile would keep. Rows are numbered in
    report order: by genre and entity within each corpus, both descending.
    """
    return stats.build_stats_report(
        stats.entity_stats(prepare_profile_facts(inputs.facts(spark, data_dir)))
    )


def genre_stat_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre listing its salient entities' means and standard deviations."""
    return stats.build_stat_lists(
        stats.entity_stats(prepare_profile_facts(inputs.facts(spark, data_dir)))
    )


def genre_stat_pages(
    spark: SparkSession, data_dir: str, page_size: int = stats.PAGE_SIZE
) -> DataFrame:
    """Paginate the `genre_stat_lists` output by `page_size` entities to keep row size bounded."""
    entity_stats = stats.entity_stats(
        prepare_profile_facts(inputs.facts(spark, data_dir))
    )
    return stats.build_stat_lists(entity_stats, page_size)


def profile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each genre's remaining rows after each step of the profile build.

    Returns five rows per corpus and genre: `facts`, `mean_profile` (untrimmed entities),
    `entity_stats` (trimmed entities), `full_profile` (salient entities) and `weighted` (those with
    a weight above 0).
    """
    return profiles.count_rows_per_stage(inputs.facts(spark, data_dir))


def merge_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the annotated reviews into the archive's stored statistics as a new batch.

    The merge reads only the stored statistics, never the archived facts. `action` is `kept`,
    `updated` or `inserted`.
    """
    output_dir = create_scratch_folder(spark)
    publishing.add_to_stats(inputs.facts(spark, data_dir), "archive", output_dir)
    reviews = read_table(spark, data_dir, "annotated_reviews")
    new_facts = to_facts(join_labels(reviews, inputs.labels(spark, data_dir)))
    return publishing.add_to_stats(new_facts, "annotated-reviews", output_dir)


def export_profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training profiles to a JSON document collection and read them back.

    Writes one document per entry. Any store with a Spark connector can replace the JSON folder.
    """
    entries = profiles.build_weighted_entries(
        inputs.read_training_facts(spark, data_dir), histogram=True
    )
    options = {"path": f"{create_scratch_folder(spark)}/profile_documents"}
    collection = DocumentCollection("json", options, PROFILE_DOCUMENTS)
    return publishing.export_profiles(entries, collection)


def replace_genre_profiles(
    spark: SparkSession, data_dir: str, genres: Collection[str] = DEFAULT_GENRES
) -> DataFrame:
    """Publish the training profiles, then overwrite `genres` with profiles from both splits.

    Returns the full store. The selected genres have `edition` 2, and the files of all other genres
    are left untouched.
    """
    output_dir = create_scratch_folder(spark)
    publishing.publish_edition(
        inputs.read_training_facts(spark, data_dir), 1, output_dir
    )
    return publishing.publish_edition(
        inputs.facts(spark, data_dir), 2, output_dir, genres
    )


def load_profile_versions(
    spark: SparkSession, data_dir: str, genres: Collection[str] = DEFAULT_GENRES
) -> DataFrame:
    """Store profiles in two schema versions and load those of `genres` as one table.

    Version 1 is unfiltered and untrimmed and has no standard deviation; version 3 holds the salient
    entries. Only the selected genres' files are read.
    """
    output_dir = create_scratch_folder(spark)
    publishing.store_profile_versions(
        inputs.read_training_facts(spark, data_dir), output_dir
    )
    return publishing.read_profile_versions(spark, output_dir, genres)
