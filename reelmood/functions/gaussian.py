"""Overlap coefficient of two normal sentiment distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integrate over +/- INTEGRATION_LIMIT. Standard deviations below MIN_STDDEV are treated as zero.
INTEGRATION_LIMIT = 10.0
MIN_STDDEV = 1e-9

# Rational approximation of the normal tail from Hart, Computer Approximations (1968), highest
# power first. Its absolute error is below 1e-14.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this z-score, the tail probability underflows a double.
_MAX_Z_SCORE = 40.0


def normal_tail_probability(z_col: str) -> Column:
    """Return the standard normal upper-tail probability for z-scores in [0, 40] in `z_col`."""

    def build_polynomial_sql(coefficients: tuple[float, ...]) -> str:
        sql = f"{coefficients[0]}D"
        for coefficient in coefficients[1:]:
            sql = f"({sql} * `{z_col}` + {coefficient}D)"
        return sql

    ratio_sql = f"{build_polynomial_sql(_TAIL_NUMERATOR)} / {build_polynomial_sql(_TAIL_DENOMINATOR)}"
    return F.expr(f"exp(-0.5D * `{z_col}` * `{z_col}`) * {ratio_sql}")


def closeness(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the absolute difference of two sentiments; negative if they differ by over 1."""
    return 1 - F.abs(F.try_subtract(left, right))


def with_overlap_coefficient(
    pairs_df: DataFrame,
    left: tuple[str, str],
    right: tuple[str, str],
    identical: float | None = None,
) -> DataFrame:
    """Add `similarity`, the area under the minimum of two normal densities.

    `left` and `right` are (mean, stddev) column names. If either stddev is zero, the density is
    undefined and the result falls back to the `closeness` of the means. Identical densities
    overlap fully, unless `identical` overrides their score. Each step is a separate projection, so
    that each value is computed once and the methods produced by codegen stay small.
    """
    (left_mean, left_std), (right_mean, right_std) = left, right
    left_is_narrow = F.col(left_std) <= F.col(right_std)
    narrow_mean = F.col("_narrow_mean")
    narrow_std = F.col("_narrow_std")
    wide_mean = F.col("_wide_mean")
    wide_std = F.col("_wide_std")
    smaller_std = F.least(left_std, right_std)
    has_density = smaller_std >= MIN_STDDEV
    params_df = pairs_df.withColumns(
        {
            "_narrow_mean": F.when(left_is_narrow, F.col(left_mean)).otherwise(
                F.col(right_mean)
            ),
            "_wide_mean": F.when(left_is_narrow, F.col(right_mean)).otherwise(
                F.col(left_mean)
            ),
            "_narrow_std": F.when(has_density, smaller_std),
            "_wide_std": F.when(has_density, F.greatest(left_std, right_std)),
        }
    )

    # The wide density is the minimum between the intersection points, the narrow one outside them.
    low, high = F.col("_low"), F.col("_high")
    narrow = (narrow_mean, narrow_std)
    wide = (wide_mean, wide_std)
    area_df = _with_intersection_points(params_df).withColumn("_area", F.lit(0.0))
    area_df = _add_probability_mass(area_df, narrow, F.lit(-INTEGRATION_LIMIT), low)
    area_df = _add_probability_mass(area_df, wide, low, high)
    area_df = _add_probability_mass(area_df, narrow, high, F.lit(INTEGRATION_LIMIT))
    area = F.col("_area")
    if identical is not None:
        area = F.when(F.array(*left) == F.array(*right), identical).otherwise(area)
    overlap = F.when(has_density, area).otherwise(closeness(left_mean, right_mean))
    return area_df.select(*pairs_df.columns, overlap.alias("similarity"))


def _add_probability_mass(
    df: DataFrame, distribution: tuple[Column, Column], start: Column, end: Column
) -> DataFrame:
    """Add the probability mass of a (mean, stddev) normal between `start` and `end` to `_area`."""
    mean, std = distribution
    for bound, sign in ((end, 1), (start, -1)):
        z = (bound - mean) / std
        centered_cdf = F.signum(bound - mean) * (
            0.5 - normal_tail_probability("_distance")
        )
        df = (
            df.withColumn("_distance", F.least(F.abs(z), F.lit(_MAX_Z_SCORE)))
            .withColumn("_area", F.col("_area") + sign * centered_cdf)
            .drop("_distance")
        )
    return df


def _with_intersection_points(params_df: DataFrame) -> DataFrame:
    """Add `_low` and `_high`, the densities' intersection points clamped to the integration limits.

    As z-scores of the narrow distribution, they solve `a z^2 + 2 shift z + c = 0`. Computing the
    roots as `q / a` and `c / q` is numerically stable as the standard deviations converge; when
    they are equal, the first root is infinite.
    """
    shift = F.col("_shift")
    ratio = F.col("_ratio")
    q = F.col("_q")
    a = ratio * ratio - 1
    c = -(shift * shift + 2 * ratio * ratio * F.log(ratio))
    shift_sign = F.when(shift < 0, -1.0).otherwise(1.0)
    sqrt_discriminant = ratio * F.sqrt(shift * shift + 2 * a * F.log(ratio))

    def to_clamped_point(z: Column) -> Column:
        point = F.col("_narrow_mean") + z * F.col("_narrow_std")
        return F.greatest(
            F.lit(-INTEGRATION_LIMIT), F.least(point, F.lit(INTEGRATION_LIMIT))
        )

    far_point = to_clamped_point(
        F.coalesce(F.try_divide(q, a), -shift_sign * float("inf"))
    )
    near_point = to_clamped_point(F.coalesce(F.try_divide(c, q), F.lit(0.0)))
    return (
        params_df.withColumns(
            {
                "_shift": (F.col("_wide_mean") - F.col("_narrow_mean"))
                / F.col("_narrow_std"),
                "_ratio": F.col("_wide_std") / F.col("_narrow_std"),
            }
        )
        .withColumn("_q", -(shift + shift_sign * sqrt_discriminant))
        .withColumns({"_far": far_point, "_near": near_point})
        .withColumns(
            {"_low": F.least("_far", "_near"), "_high": F.greatest("_far", "_near")}
        )
    )
