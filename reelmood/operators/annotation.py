"""The annotator interface and helpers for parsing any annotator's results into mentions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.mentions import extract_mentions
from reelmood.operators.lemmas import Lemmatizer
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import broadcast_if_small

# An annotator takes a DataFrame of texts and returns each row with `body` replaced by:
#   entities    the raw response, or null if there is none
#   state       annotated, failed (retries exhausted) or pending (attempts remaining)
#   attempts    the number of attempts made
#   last_error  the error from the most recent failed attempt
Annotator = Callable[[DataFrame], DataFrame]

ANNOTATED = "annotated"
FAILED = "failed"
PENDING = "pending"
MAX_ATTEMPTS = 4


def with_mentions(
    results: DataFrame, lemmatizer: Lemmatizer | None = None, drop_empty: bool = False
) -> DataFrame:
    """Parse the raw response into `mentions`, which is empty for rows without a response."""
    mentions = extract_mentions("entities", drop_empty)
    reviews = results.withColumn("mentions", mentions).drop("entities")
    return lemmatizer.lemmatize_mentions(reviews) if lemmatizer else reviews


def filter_successful(results: DataFrame) -> DataFrame:
    """Return the successfully annotated rows, without the status columns."""
    return results.filter(F.col("state") == ANNOTATED).drop(
        "state", "attempts", "last_error"
    )


def parse_successful_results(
    results: DataFrame, lemmatizer: Lemmatizer | None = None, drop_empty: bool = False
) -> DataFrame:
    """Return the successfully annotated rows, with the raw response parsed into `mentions`."""
    return with_mentions(filter_successful(results), lemmatizer, drop_empty)


def filter_failed_or_pending(results: DataFrame) -> DataFrame:
    """Return the rows whose annotation failed or is still pending."""
    return results.filter(F.col("state") != ANNOTATED).drop("entities", "mentions")


def classify_failure_effects(
    results: DataFrame, stored_reviews: DataFrame
) -> DataFrame:
    """Return the failed and pending files, each with its `effect` on the corresponding review.

    The review is `covered` if another of its files was annotated, otherwise `stale` if
    `stored_reviews` has an older annotation for it, and otherwise `missing`.
    """
    effects = filter_successful(results).select(
        *REVIEW_KEY, F.lit("covered").alias("effect")
    )
    effects = effects.union(stored_reviews.select(*REVIEW_KEY, F.lit("stale")))
    review_effects = effects.groupBy(*REVIEW_KEY).agg(F.min("effect").alias("effect"))
    failures = filter_failed_or_pending(results).join(
        broadcast_if_small(review_effects), list(REVIEW_KEY), "left"
    )
    return failures.fillna("missing", ["effect"])
