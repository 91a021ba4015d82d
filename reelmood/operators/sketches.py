"""Single-pass estimates per genre that shuffle only fixed-size sketches, never raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.schemas import BAG_KEY, CORPUS

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def estimate_distinct_counts(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct entities and reviews per genre and per corpus using HyperLogLog.

    Corpus rows have the genre `*` and are computed by merging the genre sketches. The standard
    error is about `1.04 / sqrt(2^precision)`.
    """

    def estimate_cardinality(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    # Hash entities first because the sketch ignores empty strings.
    genre_sketches = facts.groupBy(*BAG_KEY).agg(
        F.count("*").alias("n_facts"),
        F.hll_sketch_agg(F.xxhash64("entity"), precision).alias("entities"),
        F.hll_sketch_agg("review_id", precision).alias("reviews"),
    )
    estimates = genre_sketches.groupingSets([BAG_KEY, CORPUS], *BAG_KEY).agg(
        F.when(F.grouping("genre") == 1, "corpus").otherwise("genre").alias("scope"),
        F.sum("n_facts").alias("n_facts"),
        estimate_cardinality("entities").alias("approx_entities"),
        estimate_cardinality("reviews").alias("approx_reviews"),
    )
    return estimates.fillna("*", ["genre"]).select(
        *CORPUS, "scope", "genre", "n_facts", "approx_entities", "approx_reviews"
    )


def estimate_sentiment_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate sentiment percentiles per genre.

    Each result is an observed value with a relative rank error of at most `rank_error`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = facts.groupBy(*BAG_KEY).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            "sentiment", probabilities, math.ceil(1 / rank_error)
        ).alias("values"),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "values")
    exploded = summaries.select("*", F.explode(by_percentile).alias("pct", "sentiment"))
    return exploded.select(*BAG_KEY, "pct", "n_values", "sentiment")


def find_heavy_hitters(
    facts: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find all entities with at least `share` of a genre's mentions, none below `share - error`.

    A frequent-items sketch with m counters miscounts by at most 3.5 / m of the total. The sketch is
    sized for half the allowed error, and the threshold is the midpoint of the two bounds.
    """
    n_counters = math.ceil(3.5 / (error / 2))
    max_items = math.ceil(1 / (share - error))
    top_items = F.call_function(
        "approx_top_k", F.col("entity"), F.lit(max_items), F.lit(n_counters)
    )
    return (
        facts.groupBy(*BAG_KEY)
        .agg(F.count("*").alias("bag_size"), top_items.alias("leaders"))
        .select(
            *BAG_KEY, "bag_size", F.inline("leaders").alias("entity", "approx_count")
        )
        .filter(F.col("approx_count") >= (share - error / 2) * F.col("bag_size"))
        .select(*BAG_KEY, "entity", "bag_size", "approx_count")
    )
