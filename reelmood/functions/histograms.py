"""Sentiment histograms and their Jaccard similarity.

Per-bin terms are unrolled instead of using higher-order functions, which keeps them eligible for
codegen and lets a histogram be aggregated with fixed-size state. Arguments are column names.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class BinSpec(NamedTuple):
    """Equal-width, left-closed bins. The last bin also includes the upper bound."""

    n_bins: int
    lowest: float
    highest: float

    def each(self, template: str, separator: str) -> str:
        """Build a SQL fragment with one term per bin, substituting the bin index for `{0}`."""
        return separator.join(template.format(index) for index in range(self.n_bins))


PROFILE_BINS = BinSpec(20, -5.0, 5.0)


def get_bin_index(value: str, bins: BinSpec = PROFILE_BINS) -> Column:
    """Return the zero-based bin index of a value, or null if it is out of range.

    The index is computed relative to the bin edge nearest 0, since adding 5 to a tiny negative
    value would round it into the next bin.
    """
    width = (bins.highest - bins.lowest) / bins.n_bins
    origin = round(-bins.lowest / width)
    index = F.floor((F.col(value) - (bins.lowest + origin * width)) / width) + origin
    clamped = F.greatest(F.least(index, F.lit(bins.n_bins - 1)), F.lit(0))
    return F.when(F.col(value).between(bins.lowest, bins.highest), clamped.cast("int"))


def build_histogram(bin_col: str, bins: BinSpec = PROFILE_BINS) -> Column:
    """Aggregate a column of bin indices into a histogram."""
    counts_sql = bins.each(f"count(if(`{bin_col}` = {{0}}, 1, null))", ", ")
    return F.expr(f"array({counts_sql})")


def add_histograms(left: str, right: str) -> Column:
    """Return the element-wise sum of two histograms, either of which may be null."""
    return F.coalesce(F.zip_with(left, right, lambda x, y: x + y), left, right)


def histogram_total(histogram: str, bins: BinSpec = PROFILE_BINS) -> Column:
    """Return the total count across all bins of a histogram."""
    return F.expr(bins.each(f"`{histogram}`[{{0}}]", " + "))


def histogram_jaccard(left: str, right: str, bins: BinSpec = PROFILE_BINS) -> Column:
    """Return (1 + sum of bin minima) / (1 + sum of bin maxima) over bins present on both sides.

    Two empty histograms score 1. Uses min = (a + b - |a - b|) / 2 and max = (a + b + |a - b|) / 2,
    so null propagation excludes any bin that is missing on one side.
    """
    left_count = f"get(`{left}`, {{0}})"
    right_count = f"get(`{right}`, {{0}})"
    total = F.expr(bins.each(f"coalesce({left_count} + {right_count}, 0)", " + "))
    l1_distance = F.expr(
        bins.each(f"coalesce(abs({left_count} - {right_count}), 0)", " + ")
    )
    return (2 + total - l1_distance) / (2 + total + l1_distance)


def single_value_jaccard(
    histogram: str, value: str, bins: BinSpec = PROFILE_BINS
) -> Column:
    """Compute `histogram_jaccard` against a single value without building its histogram."""
    bin_index = get_bin_index(value, bins)
    intersection_size = F.when(F.get(histogram, bin_index) > 0, 1).otherwise(0)
    union_size = (
        histogram_total(histogram, bins)
        + bin_index.isNotNull().cast("int")
        - intersection_size
    )
    return (1 + intersection_size) / (1 + union_size)
