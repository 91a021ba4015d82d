"""Match queries, test reviews and profiles against the training profiles."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs.matching import METRICS, store_training_profiles
from reelmood.models.vocabulary import filter_test_split
from reelmood.operators import comparisons, matching
from reelmood.operators.profiles import build_salient_entries, build_weighted_entries
from reelmood.operators.queries import fold_queries, query_mentions
from reelmood.plans import inputs
from reelmood.scratch import materialize, create_scratch_folder
from reelmood.sources.tables import read_table


def match_queries_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query entity's aggregated sentiment with its mean in each stored profile.

    Returns one row per query, training profile and shared entity, ranked by weight within the
    profile. Similarity is 1 minus the distance and can be negative.
    """
    return _match_stored_profiles(spark, data_dir, "gaussian")


def match_queries_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aggregated query entity's overlap with its histogram in each stored profile.

    Returns one row per query, training profile and shared entity. Counts are not normalized, so a
    frequently mentioned entity scores low against a single value.
    """
    return _match_stored_profiles(spark, data_dir, "jaccard")


def _match_stored_profiles(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    profiles = store_training_profiles(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )
    return METRICS[metric](inputs.read_query_mentions(spark, data_dir), profiles)


def match_gaussian_unfolded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of an entity's normal distributions in a query and in each profile.

    Uses all of a query's mentions. If either side has no standard deviation, similarity falls back
    to 1 minus the distance between the means.
    """
    entries = build_salient_entries(inputs.read_training_facts(spark, data_dir))
    return matching.match_gaussian_unfolded(
        inputs.read_query_mentions(spark, data_dir), entries
    )


def match_jaccard_unfolded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of an entity's histograms in a query and in each profile."""
    entries = build_salient_entries(
        inputs.read_training_facts(spark, data_dir), histogram=True
    )
    return matching.match_jaccard_unfolded(
        inputs.read_query_mentions(spark, data_dir), entries
    )


def compare_orientations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query entity with a genre's positive and negative profiles, side by side.

    If a profile lacks the entity, that side is null rather than 0.
    """
    entries = build_salient_entries(inputs.read_training_facts(spark, data_dir))
    return matching.compare_orientations(
        inputs.read_query_mentions(spark, data_dir), entries
    )


def compare_orientations_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `compare_orientations` comparison using histogram overlap instead of means."""
    entries = build_salient_entries(
        inputs.read_training_facts(spark, data_dir), histogram=True
    )
    mentions = inputs.read_query_mentions(spark, data_dir)
    return matching.compare_orientations(mentions, entries, matching.JACCARD)


def rank_genres_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted score per query and profile, and rank the profiles for each query.

    The score is the sum of TF-IDF times similarity over the shared entities, so opposing sentiment
    penalizes a profile.
    """
    entries = build_weighted_entries(inputs.read_training_facts(spark, data_dir))
    query_entities = fold_queries(inputs.read_query_mentions(spark, data_dir))
    return matching.rank_profiles(matching.score_profiles(query_entities, entries))


def rank_genres_by_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the profiles for each query by weighted histogram overlap, which is never negative."""
    entries = build_weighted_entries(
        inputs.read_training_facts(spark, data_dir), histogram=True
    )
    query_entities = fold_queries(inputs.read_query_mentions(spark, data_dir))
    return matching.rank_profiles(
        matching.score_profiles(query_entities, entries, metric=matching.JACCARD)
    )


def match_texts_with_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's best profile from raw query and review text, with no external service."""
    entries = inputs.build_lexicon_entries(spark, data_dir, split="train")
    annotate = inputs.lexicon(spark, data_dir, "text_id").annotator()
    mentions = materialize(
        query_mentions(annotate(read_table(spark, data_dir, "query_texts")))
    )
    return matching.select_best_profiles(
        matching.score_profiles(fold_queries(mentions), entries)
    )


def evaluate_profile_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate profile matching on the test split.

    Returns each review's best profile and whether its genre and orientation match the review's.
    Reviews with no label, or with no entity in any profile, are excluded.
    """
    return matching.evaluate_matching(
        filter_test_split(read_table(spark, data_dir, "annotated_reviews")),
        inputs.labels(spark, data_dir),
        build_weighted_entries(inputs.read_training_facts(spark, data_dir)),
    ).drop("split")


def genre_profile_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise genre similarity by entity weights and by sentiment.

    Returns one row per orientation and pair of genres that share an entry, with the cosine
    similarity of their weights and the mean overlap of their histograms.
    """
    entries = build_weighted_entries(
        inputs.read_training_facts(spark, data_dir), histogram=True
    )
    return comparisons.compute_genre_similarity(entries)


def entity_polarity_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genre's entities by the sentiment gap between positive and negative reviews.

    Returns one row per entity that is salient in both orientations, ranked by the absolute `gap`
    between its means.
    """
    return comparisons.compute_polarity_contrast(
        inputs.read_training_facts(spark, data_dir)
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each profile's entries that are added, dropped or change sign between the splits."""
    return comparisons.compute_split_drift(inputs.facts(spark, data_dir))
