"""Match queries against genre profiles by entity.

Both sides are aggregated to one row per entity and query or profile, then inner joined on entity.
A small query batch is broadcast, so the profiles are scanned without a shuffle. A larger batch
uses a shuffle join with salting for skewed entities.

Scoring aggregates far more joined rows than either input has. Large batches are therefore hash
partitioned into blocks, and each block receives only the profile entries for its entities, so its
join and aggregation run in a single task.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.gaussian import closeness, with_overlap_coefficient
from reelmood.functions.histograms import histogram_jaccard, single_value_jaccard
from reelmood.functions.statistics import score_desc
from reelmood.operators.facts import join_labels, explode_mentions, trim_entities
from reelmood.operators.joins import salted_join
from reelmood.operators.ordering import first_per_group, number_rows
from reelmood.operators.queries import fold_queries, compute_query_distributions
from reelmood.schemas import ORIENTATIONS, REVIEW_KEY
from reelmood.scratch import Measured, materialize, materialize_with_size

PROFILE_KEY = ("orientation", "genre")
MATCH_KEY = ("query_id", *PROFILE_KEY, "entity")

# Limits on the average block size. A task holds its block's rows and a score per query and profile.
BLOCK_ROWS = 100_000
BLOCK_QUERIES = 2_500


class SimilarityMetric(NamedTuple):
    """A profile column and the function that scores a query's folded sentiment against it."""

    column: str
    score: Callable[[str, str], Column]


# A single value has no variance, so its Gaussian overlap reduces to closeness to the entry's mean.
GAUSSIAN = SimilarityMetric("avg_sent", closeness)
JACCARD = SimilarityMetric("sent_hist", single_value_jaccard)


def match_folded(
    queries: Measured,
    profiles: DataFrame,
    metric: SimilarityMetric,
    n_blocks: int | None = None,
) -> DataFrame:
    """Join (entity, query_sent) rows to profile entries on entity and add `similarity`.

    If `n_blocks` is set, the rows must have a zero-based `block` column, and each block is joined
    in a single task.
    """
    if n_blocks is None:
        matches = _join_by_entity(queries, profiles)
    else:
        matches = _join_in_blocks(queries, profiles, n_blocks)
    return matches.withColumn("similarity", metric.score(metric.column, "query_sent"))


def match_gaussian(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match folded queries and rank the matches by TF-IDF within each query and profile."""
    queries = materialize_with_size(fold_queries(mentions))
    value_cols = ("tfidf", "avg_sent", "query_sent", "similarity")
    matches = match_folded(queries, profiles, GAUSSIAN).select(*MATCH_KEY, *value_cols)

    # A query's entity count is an upper bound on its matches in any one profile.
    max_entities = (
        queries.frame.groupBy("query_id").count().agg(F.max("count")).first()[0]
    )
    order = [score_desc("tfidf"), "entity"]
    ranked = number_rows(
        matches, ["query_id", *PROFILE_KEY], order, "rank", 1, max_entities or 0
    )
    return ranked.select(*MATCH_KEY, F.col("rank").cast("int"), *value_cols)


def match_jaccard(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match folded queries by the Jaccard similarity of their value to each entry's histogram."""
    matches = match_folded(
        materialize_with_size(fold_queries(mentions)), profiles, JACCARD
    )
    return matches.select(*MATCH_KEY, "tfidf", "query_sent", "similarity")


def match_gaussian_unfolded(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match by the overlap coefficient of normal distributions fitted to each side's mentions."""
    pairs = _join_by_entity(
        materialize_with_size(compute_query_distributions(mentions)), profiles
    )
    entry_cols = ("avg_sent", "std_sent")
    query_cols = ("query_avg", "query_std")
    return with_overlap_coefficient(
        pairs.select(*MATCH_KEY, *entry_cols, *query_cols), entry_cols, query_cols
    )


def match_jaccard_unfolded(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match by the Jaccard similarity of histograms built from each side's mentions.

    `n_profile` is included only if the profiles have `num_sents`, which stored profiles do not.
    """
    queries = materialize_with_size(
        compute_query_distributions(mentions, histogram=True)
    )
    count_cols = (
        [F.col("num_sents").alias("n_profile")]
        if "num_sents" in profiles.columns
        else []
    )
    similarity = histogram_jaccard("sent_hist", "query_hist").alias("similarity")
    return _join_by_entity(queries, profiles).select(
        *MATCH_KEY, "n_query", *count_cols, similarity
    )


def compare_orientations(
    mentions: DataFrame, profiles: DataFrame, metric: SimilarityMetric = GAUSSIAN
) -> DataFrame:
    """Score each query entity against each genre's positive and negative entries.

    A missing entry gives a null similarity. Orientations are pivoted into columns before the join,
    because the join fans each entry out to every matching query.
    """

    def pivot_orientation(side: str) -> Column:
        value = F.when(F.col("orientation") == side, F.col(metric.column))
        return F.any_value(value, ignoreNulls=True).alias(side)

    entries = profiles.groupBy("genre", "entity").agg(
        *map(pivot_orientation, ORIENTATIONS)
    )
    return _join_by_entity(
        materialize_with_size(fold_queries(mentions)), entries
    ).select(
        "query_id",
        "genre",
        "entity",
        "query_sent",
        *(
            metric.score(side, "query_sent").alias(f"{side}_similarity")
            for side in ORIENTATIONS
        ),
    )


def score_profiles(
    queries: DataFrame,
    profiles: DataFrame,
    keys: Sequence[str] = ("query_id",),
    metric: SimilarityMetric = GAUSSIAN,
) -> DataFrame:
    """Compute `n_shared` and `score` for each query and profile.

    `n_shared` counts the shared entities, and `score` sums their TF-IDF-weighted similarities.
    A block skewed by a very long query falls back to a join on entity, which distributes that
    query across all tasks.
    """

    def aggregate_scores(matches: DataFrame, *extra_keys: str) -> DataFrame:
        scores = matches.groupBy(*keys, *PROFILE_KEY, *extra_keys).agg(
            F.count("*").alias("n_shared"),
            F.sum(F.col("tfidf") * F.col("similarity")).alias("score"),
        )
        return scores.drop(*extra_keys)

    weights = profiles.select(*PROFILE_KEY, "entity", "tfidf", metric.column)
    materialized = materialize_with_size(queries)
    n_blocks = _count_blocks(materialized, keys)
    if n_blocks == 1:
        return aggregate_scores(match_folded(materialized, weights, metric))

    with_block = materialized.frame.withColumn(
        "block", F.pmod(F.xxhash64(*keys), n_blocks).cast("int")
    )
    oversized_blocks = (
        with_block.groupBy("block")
        .count()
        .filter(F.col("count") > 2 * BLOCK_ROWS)
        .collect()
    )
    within_limit = ~F.col("block").isin([row.block for row in oversized_blocks])
    regular = materialized.view(with_block.filter(within_limit))
    skewed = materialized.view(with_block.filter(~within_limit))
    scores = aggregate_scores(match_folded(regular, weights, metric, n_blocks), "block")
    return (
        scores.unionByName(aggregate_scores(match_folded(skewed, weights, metric)))
        if oversized_blocks
        else scores
    )


def rank_profiles(scores: DataFrame) -> DataFrame:
    """Rank each query's profiles by score. A window partition has at most one row per profile."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(*_ranking_order())
    )
    return scores.withColumn("rank", rank)


def select_best_profiles(
    scores: DataFrame, keys: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return the highest-scoring profile for each query."""
    return first_per_group(scores, keys, _ranking_order())


def evaluate_matching(
    reviews: DataFrame, labels: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Score labelled reviews as queries and check each one's best profile against its labels."""
    mean_sentiments = (
        trim_entities(explode_mentions(reviews))
        .groupBy(*REVIEW_KEY, "entity")
        .agg(F.avg("sentiment").alias("query_sent"))
        .withColumnRenamed("orientation", "verdict")
    )
    review_key = ("split", "verdict", "review_id")
    best = select_best_profiles(
        score_profiles(mean_sentiments, profiles, review_key), review_key
    ).select(
        "split",
        F.col("verdict").alias("orientation"),
        "review_id",
        F.col("orientation").alias("best_orientation"),
        F.col("genre").alias("best_genre"),
        "score",
    )
    return join_labels(best, labels).select(
        *best.columns,
        (F.col("best_orientation") == F.col("orientation")).alias("orientation_hit"),
        F.array_contains("genres", F.col("best_genre")).alias("genre_hit"),
    )


def _join_by_entity(queries: Measured, entries: DataFrame) -> DataFrame:
    """Join on entity, broadcasting small query batches and salting larger ones.

    Only the query side can be skewed, since an entity has at most one entry per profile.
    """
    if queries.size.is_small:
        return entries.join(queries.for_join(), "entity")
    return salted_join(queries.frame, entries, ["entity"], queries.frame.columns)


def _join_in_blocks(queries: Measured, entries: DataFrame, n_blocks: int) -> DataFrame:
    """Co-partition by block and join, replicating each entry once per block that has its entity."""
    entity_blocks = materialize(queries.frame.select("entity", "block").distinct())
    replicated_entries = _join_by_entity(
        queries.view(entity_blocks), entries
    ).repartitionById(n_blocks, "block")
    partitioned_queries = queries.frame.repartitionById(n_blocks, "block")
    return replicated_entries.join(
        partitioned_queries.hint("shuffle_hash"), ["entity", "block"]
    )


def _count_blocks(queries: Measured, keys: Sequence[str]) -> int:
    """Return 1 if the queries fit in one block, else the blocks needed, at least one per core."""
    if queries.n_rows <= BLOCK_QUERIES:
        return 1
    n_queries = queries.frame.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    min_blocks = math.ceil(max(queries.n_rows / BLOCK_ROWS, n_queries / BLOCK_QUERIES))
    n_cores = queries.frame.sparkSession.sparkContext.defaultParallelism
    return max(min_blocks, n_cores) if min_blocks > 1 else 1


def _ranking_order() -> list[Column | str]:
    return [score_desc("score"), *PROFILE_KEY]
