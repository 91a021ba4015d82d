"""Statistical expressions shared by profiles, models and rankings."""

import sys
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

SALIENCE_THRESHOLD = 0.3
# Means are compared at nine decimals and scores at six, so that nondeterministic floating-point
# summation order cannot affect a filter or a ranking.
MEAN_DECIMALS = 9
SCORE_DECIMALS = 6


def is_salient(
    mean: Column | str = "avg_sent", threshold: float = SALIENCE_THRESHOLD
) -> Column:
    """Check whether the absolute mean sentiment, rounded to nine decimals, exceeds `threshold`."""
    return F.abs(mean) >= threshold + 0.5 * 10**-MEAN_DECIMALS


def sample_stddev(values: Column | str) -> Column:
    """Compute the sample standard deviation, returning exactly 0 for a single or constant value."""
    return F.when(F.min(values) == F.max(values), 0.0).otherwise(F.stddev_samp(values))


def smoothed_idf(n_documents: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a term that occurs in `doc_freq` of `n_documents` documents."""
    return F.log((n_documents + 1) / (doc_freq + 1))


def lookup_group_value(
    keys: Sequence[str], values_by_group: Mapping[tuple, int]
) -> Column:
    """Look up the row's group (such as its corpus) in a small mapping; return null if absent."""
    case_expr = F.when(F.lit(False), 0)
    for group, value in values_by_group.items():
        case_expr = case_expr.when(
            reduce(and_, (F.col(k) == v for k, v in zip(keys, group))), value
        )
    return case_expr


def quantize_score(score: Column | str) -> Column:
    """Quantize a score to whole millionths, rounding half away from zero.

    `F.round` would convert every value through a decimal string. `rint` avoids that but rounds half
    to even, so values are first scaled by 1 + epsilon to break ties away from zero.
    """
    scaled_score = F.try_multiply(score, F.lit(10.0**SCORE_DECIMALS))
    return F.rint(scaled_score * (1 + sys.float_info.epsilon))


def score_desc(score: Column | str) -> Column:
    """Return a descending sort expression on the quantized score."""
    return quantize_score(score).desc()
