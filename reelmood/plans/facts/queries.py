"""Annotated reviews joined to genres, the derived facts, and per-genre aggregates."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.histograms import PROFILE_BINS, BinSpec
from reelmood.functions.mentions import aggregate_mentions_by_entity, sort_mentions
from reelmood.jobs import profiling, publishing
from reelmood.operators import facts, stats
from reelmood.plans import inputs
from reelmood.schemas import ANNOTATED_REVIEWS, BAG_KEY, REVIEW_KEY
from reelmood.scratch import create_scratch_folder
from reelmood.sources.documents import read_json_lines, write_json_lines
from reelmood.sources.tables import read_table


def build_genre_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: build one fact per stored mention and genre of the review's film.

    Reviews are inner-joined to labels on corpus and review id, so unmatched rows are dropped.
    Duplicate reviews, mentions and genres all fan out into additional facts.
    """
    reviews = read_table(spark, data_dir, "annotated_reviews")
    return profiling.build_facts(
        reviews, inputs.labels(spark, data_dir), create_scratch_folder(spark)
    )


def reviews_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each labelled review into one row per genre, leaving its mentions nested.

    Unlike the facts, this keeps reviews that have no mentions.
    """
    reviews = read_table(spark, data_dir, "annotated_reviews")
    genre_reviews = facts.explode_genres(
        facts.join_labels(reviews, inputs.labels(spark, data_dir))
    )
    return genre_reviews.select(*BAG_KEY, "review_id", "film_id", "mentions")


def fold_review_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's mentions both sorted by entity and aggregated to one per entity.

    Returns one row per input row. Repeated mentions of an entity are combined in text order with a
    running pairwise average.
    """
    return read_table(spark, data_dir, "annotated_reviews").select(
        *REVIEW_KEY,
        sort_mentions("mentions").alias("sorted_mentions"),
        aggregate_mentions_by_entity("mentions").alias("folded"),
    )


def fold_genre_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running pairwise average of each entity's sentiment across a genre's reviews.

    Each review is first reduced to one value per entity. These are combined in order of review id
    and then value, so later reviews carry the most weight; `n_values` is their count.
    """
    reviews = read_table(spark, data_dir, "annotated_reviews")
    return facts.fold_by_genre(reviews, inputs.labels(spark, data_dir))


def export_mentions_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annotated reviews as JSON Lines and read them back. The round trip is lossless."""
    export_dir = f"{create_scratch_folder(spark)}/mentions"
    write_json_lines(read_table(spark, data_dir, "annotated_reviews"), export_dir)
    return read_json_lines(spark, export_dir, ANNOTATED_REVIEWS)


def top_mentions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` most positive facts of each corpus.

    Ties are broken by review id, entity and genre. Duplicate rows are ranked separately, and facts
    without a genre are included.
    """
    return facts.top_positive_facts(inputs.facts(spark, data_dir), k)


def genre_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each genre's bag of entity counts, the document used for weighting and modelling.

    Returns one row per corpus and genre, with trimmed entities in sorted order.
    """
    return stats.genre_bags(facts.prepare_profile_facts(inputs.facts(spark, data_dir)))


def genre_bag_pages(
    spark: SparkSession, data_dir: str, page_size: int = stats.PAGE_SIZE
) -> DataFrame:
    """Return the genre bags in pages of `page_size` entities to bound row size."""
    return stats.build_bag_pages(
        facts.prepare_profile_facts(inputs.facts(spark, data_dir)), page_size
    )


def explode_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the genre bags and explode them, so an entity with count n yields n identical rows."""
    stored_bags = publishing.store_bags(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )
    return stats.explode_bags(stored_bags)


def genre_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's exact sentiment distribution as distinct values with their counts."""
    return stats.genre_sentiments(
        facts.filter_facts_with_genre(inputs.facts(spark, data_dir))
    )


def genre_sentiment_pages(
    spark: SparkSession, data_dir: str, page_size: int = stats.PAGE_SIZE
) -> DataFrame:
    """Return the sentiment distributions in pages of `page_size` values to bound row size."""
    return stats.build_sentiment_pages(
        facts.filter_facts_with_genre(inputs.facts(spark, data_dir)), page_size
    )


def sentiment_histograms(
    spark: SparkSession, data_dir: str, bins: BinSpec = PROFILE_BINS
) -> DataFrame:
    """Compute a fixed-size sentiment histogram per genre, and count values outside the bins."""
    return stats.compute_sentiment_histograms(
        facts.filter_facts_with_genre(inputs.facts(spark, data_dir)), bins=bins
    )
