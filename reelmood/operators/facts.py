"""Transform annotated reviews into a fact table with one row per mention and genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import size_or_zero
from reelmood.functions.mentions import aggregate_mentions_by_entity
from reelmood.operators.folding import (
    partition_by_ranges,
    fold_in_order,
    get_fold_partitions,
)
from reelmood.operators.ordering import first_per_group, top_k
from reelmood.schemas import CORPUS, ENTRY_KEY, REVIEW_KEY
from reelmood.scratch import materialize, materialize_with_size

# Arrays are exploded with outer generators throughout. Spark adds a non-empty filter before an
# inner generator, which would evaluate a derived array, such as decoded genres, two more times.


def explode_mentions(reviews: DataFrame, position: str | None = None) -> DataFrame:
    """Return one row per mention with `entity`, `sentiment` and an optional 0-based `position`."""
    other_cols = [name for name in reviews.columns if name != "mentions"]
    exploded = reviews.select(
        *other_cols, F.posexplode_outer("mentions").alias("_place", "_item")
    )
    position_cols = [F.col("_place").alias(position)] if position else []
    return exploded.filter(F.col("_place").isNotNull()).select(
        *other_cols, *position_cols, "_item.*"
    )


def explode_genres(labelled: DataFrame) -> DataFrame:
    """Return one row per listed genre. Duplicate genres are preserved."""
    exploded = labelled.withColumn("genre", F.explode_outer("genres"))
    return exploded.filter(F.col("genre").isNotNull()).drop("genres")


def join_labels(reviews: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Add `film_id` and `genres` by joining labels on corpus and review id."""
    return reviews.join(
        labels.select(*REVIEW_KEY, "film_id", "genres"), list(REVIEW_KEY), how
    )


def to_facts(labelled: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `genres` and `mentions` into facts. Each genre gets the mention's full sentiment.

    The columns in `extra_cols` are passed through unchanged.
    """
    mentions = explode_mentions(
        labelled.select(*REVIEW_KEY, "genres", "mentions", *extra_cols)
    )
    return explode_genres(mentions).select(
        *REVIEW_KEY, "genre", "entity", F.col("sentiment").cast("double"), *extra_cols
    )


def filter_facts_with_genre(facts: DataFrame) -> DataFrame:
    """Return the facts that have a genre, with entities as stored. Used to fit models."""
    return facts.filter(F.col("genre").isNotNull())


def trim_entities(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from `entity`."""
    return df.withColumn("entity", F.trim("entity"))


def prepare_profile_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that have a genre, with entities trimmed. Used to build profiles."""
    return trim_entities(filter_facts_with_genre(facts))


def fold_by_genre(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Fold each entity's sentiment per review, then per genre in review id and sentiment order.

    Reviews are range-partitioned by id before their arrays are exploded. Individual values are
    shuffled only when one id has too many for a task. Ties are then broken by row id, so that
    duplicates of a review do not skew a single range.
    """
    aggregated = reviews.withColumn(
        "mentions", aggregate_mentions_by_entity("mentions")
    )
    row_id = F.monotonically_increasing_id()
    labelled = materialize(join_labels(aggregated, labels).withColumn("row_no", row_id))
    values_per_row = size_or_zero("mentions").cast("long") * size_or_zero("genres")
    n_values = labelled.agg(F.sum(values_per_row)).first()[0] or 0
    partitioned, skewed = partition_by_ranges(labelled, "review_id", values_per_row)
    rebalanced = skewed.repartition(*get_fold_partitions(labelled, n_values), "row_no")
    return fold_in_order(
        to_facts(rebalanced, "stretch", "row_no"),
        ENTRY_KEY,
        ["review_id", "sentiment", "row_no"],
        n_rows=n_values,
        dealt=to_facts(partitioned, "stretch", "row_no"),
    )


def top_positive_facts(facts: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most positive facts per corpus.

    To avoid sorting all facts, a first pass hashes the reviews into buckets. The k-th highest
    bucket maximum is a lower bound on the k-th highest sentiment, so facts below it need not be
    ranked. The thresholds have one row per corpus, so they are safe to broadcast.
    """
    bucket = F.pmod(F.xxhash64("review_id"), 50 * k).alias("bucket")
    bucket_maxima = facts.groupBy(*CORPUS, bucket).agg(
        F.max("sentiment").alias("floor")
    )
    thresholds = top_k(bucket_maxima, CORPUS, [F.desc("floor")], k).filter(
        F.col("rank") == k
    )
    candidates = facts.join(
        F.broadcast(thresholds.select(*CORPUS, "floor")), list(CORPUS), "left"
    )
    meets_threshold = F.col("floor").isNull() | (F.col("sentiment") >= F.col("floor"))
    order_by = [F.desc("sentiment"), "review_id", "entity", F.asc_nulls_last("genre")]
    return top_k(candidates.filter(meets_threshold), CORPUS, order_by, k).select(
        *CORPUS, "rank", "review_id", "genre", "entity", "sentiment"
    )


def get_latest_reviews(files: DataFrame) -> DataFrame:
    """Return each review's mentions from its most recently modified file, breaking ties by path."""
    latest = first_per_group(files, REVIEW_KEY, [F.desc("modified_at"), "file_path"])
    return latest.select(*REVIEW_KEY, "mentions")


def upsert_reviews(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert newly annotated files into the existing reviews and record each row's `action`.

    If a review has several files, the latest is used. It replaces all existing rows with that id.
    """
    latest = materialize_with_size(get_latest_reviews(updates))
    update_keys = latest.reduced_to(latest.frame.select(*REVIEW_KEY)).for_join()
    join_keys = list(REVIEW_KEY)

    unchanged = existing.join(update_keys, join_keys, "left_anti").select(
        *join_keys, "mentions"
    )
    replaced = (
        existing.select(*join_keys).distinct().join(update_keys, join_keys, "left_semi")
    )
    upserted = latest.frame.join(
        replaced.withColumn("action", F.lit("replaced")), join_keys, "left"
    )
    return unchanged.withColumn("action", F.lit("kept")).unionByName(
        upserted.fillna("inserted", ["action"])
    )
