"""Approximate statistics, film search, label propagation and unsupervised clustering."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.models.shapes import cluster_histograms
from reelmood.operators import sketches
from reelmood.operators.facts import (
    prepare_profile_facts,
    trim_entities,
    filter_facts_with_genre,
)
from reelmood.operators.film_search import FilmSearch
from reelmood.operators.profiles import compute_film_stats
from reelmood.operators.propagation import propagate_genres
from reelmood.operators.queries import extract_entity_names
from reelmood.operators.stats import entity_stats
from reelmood.plans import inputs
from reelmood.sources.tables import read_table


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entity and review counts per genre and corpus, to size a build in advance.

    The standard error is under 1%. Corpus-level rollup rows have the genre `*`.
    """
    return sketches.estimate_distinct_counts(
        prepare_profile_facts(inputs.facts(spark, data_dir))
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment percentiles per genre, to validate the threshold and histogram range."""
    return sketches.estimate_sentiment_quantiles(
        filter_facts_with_genre(inputs.facts(spark, data_dir))
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities that make up at least 1% of a bag, without counting the long tail.

    No entity below 0.9% is returned, and the count error is at most 0.1% of the bag size.
    """
    return sketches.find_heavy_hitters(
        prepare_profile_facts(inputs.facts(spark, data_dir))
    )


def approx_query_films(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` films for each query by cosine similarity of TF-IDF vectors.

    Candidates are pruned with an upper bound before scoring, so no top-`k` film is missed.
    """
    reviews = read_table(spark, data_dir, "annotated_reviews")
    query_entities = trim_entities(
        extract_entity_names(read_table(spark, data_dir, "query_texts"))
    )
    return FilmSearch(
        compute_film_stats(reviews, inputs.labels(spark, data_dir)), query_entities
    ).nearest(k)


def propagate_genre_labels(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Score genres for reviews of unknown genre by label propagation over shared entities.

    Returns one row per such review and propagated genre. A review's scores sum to at most 1.
    """
    return propagate_genres(inputs.facts(spark, data_dir), iterations)


def cluster_sentiment_shapes(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Group genre entities into `k` clusters by the shape of their sentiment histogram.

    Only entities with at least 20 binned values are included. All corpora and genres are clustered
    together.
    """
    stats = entity_stats(
        prepare_profile_facts(inputs.facts(spark, data_dir)), histogram=True
    )
    return cluster_histograms(stats, k)
