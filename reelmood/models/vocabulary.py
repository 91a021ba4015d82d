"""Vocabulary fitting and vectorization of genre bags."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.functions.vectors import to_dense_array
from reelmood.operators.facts import filter_facts_with_genre
from reelmood.operators.ordering import fits_single_partition
from reelmood.operators.weights import (
    compute_entity_totals,
    count_terms,
    with_vocab_index,
)
from reelmood.reporting import log_report
from reelmood.schemas import BAG_KEY
from reelmood.scratch import Measured, materialize, materialize_with_size

VOCABULARY_SIZE = 2**18
N_FOLDS = 3
# Separate models are trained for positive and negative reviews.
MODEL_KEY = ("orientation",)


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the training split. Models must be fitted on these rows only."""
    return df.filter(F.col("split") == "train")


def filter_test_split(df: DataFrame) -> DataFrame:
    """Return the test split, which is held out for evaluation."""
    return df.filter(F.col("split") == "test")


def compute_training_counts(facts: DataFrame) -> Measured:
    """Count training mentions per orientation, genre and untrimmed entity."""
    return materialize_with_size(
        count_terms(filter_facts_with_genre(filter_train_split(facts)), MODEL_KEY)
    )


def compute_split_counts(facts: DataFrame) -> tuple[Measured, Measured]:
    """Return term counts for both splits and their training subset, scanning the facts once."""
    counts = materialize_with_size(count_terms(filter_facts_with_genre(facts)))
    return counts, counts.view(filter_train_split(counts.frame).drop("split"))


def compute_counts_per_fold(facts: DataFrame, n_folds: int = N_FOLDS) -> Measured:
    """Count training terms in total (`tf`) and `per_fold`, assigning folds by review id."""
    fold = F.pmod("review_id", n_folds)
    per_fold = F.array(*(F.count_if(fold == fold_id) for fold_id in range(n_folds)))
    grouped = filter_facts_with_genre(filter_train_split(facts)).groupBy(
        *MODEL_KEY, "genre", "entity"
    )
    return materialize_with_size(
        grouped.agg(F.count("*").alias("tf"), per_fold.alias("per_fold"))
    )


def fit_vocabulary(counts: Measured, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the `size` most frequent entities per orientation, with index, counts and `idf`."""
    totals = compute_entity_totals(counts.frame, MODEL_KEY)
    vocabulary = keep_most_frequent(totals, MODEL_KEY, size, counts.n_rows)
    return vocabulary.select(
        *MODEL_KEY, "entity", "vocab_index", "total_count", "n_genres", "idf"
    )


def keep_most_frequent(
    totals: DataFrame, by: Sequence[str], size: int, row_bound: int
) -> DataFrame:
    """Keep each model's top `size` entities by `total_count` and add their `vocab_index`.

    If any are dropped, logs a warning with the number of entities and mentions affected.
    """
    if row_bound > size or not fits_single_partition(row_bound):
        totals = materialize(totals)
    candidates, candidate_bound = totals, row_bound
    if not fits_single_partition(row_bound):
        candidates, candidate_bound = _contenders(totals, by, size)
    vocabulary = with_vocab_index(candidates, by, candidate_bound).filter(
        F.col("vocab_index") < size
    )
    if row_bound > size:
        vocabulary = materialize(vocabulary)
        log_report(
            "outside the vocabulary",
            _summarize_dropped_entities(totals, vocabulary, by),
            logging.WARNING,
        )
    return vocabulary.withColumn("vocab_index", F.col("vocab_index").cast("int"))


def _summarize_dropped_entities(
    totals: DataFrame, vocabulary: DataFrame, by: Sequence[str]
) -> DataFrame:
    signed_counts = totals.select(*by, "total_count", F.lit(1).alias("sign")).union(
        vocabulary.select(*by, "total_count", F.lit(-1))
    )
    n_mentions = F.sum(F.col("sign") * F.col("total_count")).alias("n_mentions")
    dropped = signed_counts.groupBy(*by).agg(
        F.sum("sign").alias("n_entities"), n_mentions
    )
    return dropped.filter(F.col("n_entities") > 0)


def _contenders(
    totals: DataFrame, by: Sequence[str], size: int
) -> tuple[DataFrame, int]:
    """Prune entities that cannot rank in the top `size`, to avoid sorting the long tail.

    Also returns the largest number of candidates left in any model. The window runs over distinct
    counts, of which there are at most sqrt(2n) for n mentions.
    """
    count_window = Window.partitionBy(*by).orderBy(F.desc("total_count"))
    cutoffs = materialize_with_size(
        totals.groupBy(*by, "total_count")
        .count()
        .withColumn("so_far", F.sum("count").over(count_window))
        .filter(F.col("so_far") - F.col("count") < size)
        .groupBy(*by)
        .agg(F.min("total_count").alias("floor"), F.max("so_far").alias("n_left"))
    )
    candidates = totals.join(cutoffs.for_join(), list(by)).filter(
        F.col("total_count") >= F.col("floor")
    )
    return (
        candidates.select(*totals.columns),
        cutoffs.frame.agg(F.max("n_left")).first()[0] or 0,
    )


def genre_vectors(facts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build sparse TF and TF-IDF vectors for each bag over its orientation's training vocabulary."""
    counts, train_counts = compute_split_counts(facts)
    vocabulary = materialize_with_size(
        fit_vocabulary(train_counts, size=size).drop("total_count", "n_genres")
    )
    # Safe to broadcast: at most two rows, one per orientation.
    vector_sizes = vocabulary.frame.groupBy(*MODEL_KEY).agg(
        F.count("*").cast("int").alias("vector_size")
    )
    tfidf = (F.col("tf") * F.col("idf")).alias("tfidf")
    terms = collect_sorted(
        "vocab_index", "tf", tfidf, where=F.col("vocab_index").isNotNull()
    )
    return (
        counts.frame.join(vocabulary.for_join(), [*MODEL_KEY, "entity"], "left")
        .groupBy(*BAG_KEY)
        .agg(terms.alias("terms"))
        .join(F.broadcast(vector_sizes), list(MODEL_KEY), "left")
        .select(
            *BAG_KEY,
            F.zeroifnull("vector_size").alias("vector_size"),
            F.col("terms.vocab_index").alias("indices"),
            "terms.tf",
            "terms.tfidf",
        )
    )


def densify(vectors: DataFrame) -> DataFrame:
    """Replace the sparse columns with a dense `features` array, one weight per vocabulary entity."""
    return vectors.select(
        *BAG_KEY,
        F.size(F.filter("tfidf", lambda weight: weight > 0)).alias("n_nonzero"),
        to_dense_array(F.col("vector_size"), F.col("indices"), F.col("tfidf")).alias(
            "features"
        ),
    )
