"""Vocabularies, TF-IDF weights, vectors and class labels."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs import classification
from reelmood.models import vocabulary
from reelmood.operators import weights
from reelmood.operators.facts import prepare_profile_facts, filter_facts_with_genre
from reelmood.plans import inputs
from reelmood.scratch import materialize, create_scratch_folder
from reelmood.sources.workspace import Workspace


def entity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each orientation's vocabulary, with index, total count and inverse genre frequency.

    Keeps the 262,144 most frequent untrimmed entities in the training facts, breaking ties by name.
    """
    return vocabulary.fit_vocabulary(
        vocabulary.compute_training_counts(inputs.facts(spark, data_dir))
    )


def genre_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the bags of both splits as sparse vectors over the training vocabulary.

    Returns one row per corpus and genre, with ascending `indices` and their counts and weights.
    Test facts never affect an index or an IDF.
    """
    stage = Workspace(spark, create_scratch_folder(spark)).genre_vectors
    return stage.write(vocabulary.genre_vectors(inputs.facts(spark, data_dir)))


def dense_genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training bag as a dense vector, for estimators without sparse input support."""
    vectors = vocabulary.genre_vectors(inputs.read_training_facts(spark, data_dir))
    return vocabulary.densify(vectors).drop("split")


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities with at least 1% of their bag, and the weights used as forest features.

    An entity's IDF counts only the genres in which it meets that threshold.
    """
    return weights.select_frequent_terms(
        filter_facts_with_genre(inputs.facts(spark, data_dir))
    )


def entity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, TF-IDF and vocabulary index per genre and entity, regardless of salience."""
    counts = weights.count_terms(prepare_profile_facts(inputs.facts(spark, data_dir)))
    return weights.with_weight_and_index(materialize(counts))


def shared_entity_weights(
    spark: SparkSession, data_dir: str, min_df: int = 2
) -> DataFrame:
    """Compute TF-IDF, giving zero weight to entities that occur in fewer than `min_df` genres."""
    counts = weights.count_terms(prepare_profile_facts(inputs.facts(spark, data_dir)))
    return weights.with_tfidf(counts, min_df=min_df)


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's TF-IDF with feature hashing, which needs no vocabulary.

    There are 1,024 buckets, and colliding entities share their bucket's count and weight.
    """
    return weights.compute_hashed_tfidf(
        filter_facts_with_genre(inputs.facts(spark, data_dir))
    )


def index_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each label's genres as class indices fitted on the training labels, then decode them.

    The most frequent genre has index 0. A genre unseen in training gets no index, and is stored
    and logged as an error.
    """
    return classification.index_genres(
        inputs.labels(spark, data_dir), create_scratch_folder(spark)
    )
