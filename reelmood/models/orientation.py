"""Logistic regression that classifies reviews as positive or negative from their mentions.

Features are the review's overall sentiment plus its entities and their sentiment signs, hashed into
a fixed-size vector. Entity features are small in magnitude and share a regularization parameter with
the overall features, so they only affect the prediction when many reviews support them.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.models.vocabulary import filter_test_split, filter_train_split
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import materialize

N_BUCKETS = 2**14
# Sum sentiments in fixed point (millionths) so that features do not depend on summation order.
_REPEATS_PER_UNIT = 1e6
# An overall feature of magnitude 1 has the same weight as this many entity features.
_QUANTIZATION_STEPS = 10


def predict_orientation(
    reviews: DataFrame, n_buckets: int = N_BUCKETS, reg_param: float = 0.02
) -> DataFrame:
    """Fit on the training reviews and return `p_pos` and `predicted` for each test review."""
    examples = materialize(
        build_review_features(reviews, n_buckets).withColumn(
            "label", (F.col("orientation") == "pos").cast("double")
        )
    )
    train_df = filter_train_split(examples)
    test_df = filter_test_split(examples)
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        fallback_probability = 0.5 if positive_rate is None else positive_rate
        scored = test_df.withColumn("p_pos", F.lit(fallback_probability))
    else:
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
        )
        probabilities = estimator.fit(train_df).transform(test_df)
        scored = probabilities.withColumn(
            "p_pos", vector_to_array(F.col("probability"))[1]
        )
    predicted = F.when(F.col("p_pos") >= 0.5, "pos").otherwise("neg").alias("predicted")
    return scored.select("orientation", "review_id", "n_mentions", "p_pos", predicted)


def build_review_features(reviews: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Aggregate to one row per review, with `n_mentions` and a fixed-size `features` vector."""
    mentions = reviews.select(*REVIEW_KEY, F.inline_outer("mentions"))
    bucket = F.pmod(F.xxhash64(F.trim("entity")), n_buckets).cast("int")
    per_bucket = mentions.groupBy(*REVIEW_KEY, bucket.alias("bucket")).agg(
        F.count("sentiment").alias("n"),
        F.sum(F.rint(F.col("sentiment") * _REPEATS_PER_UNIT)).alias("units"),
        F.sum(F.signum("sentiment")).alias("balance"),
    )
    per_review = per_bucket.groupBy(*REVIEW_KEY).agg(
        F.sum("n").alias("n_mentions"),
        (F.zeroifnull(F.sum("units")) / _REPEATS_PER_UNIT).alias("total"),
        F.zeroifnull(F.sum("balance")).alias("balance"),
        collect_sorted("bucket", "units", where=F.col("n") > 0).alias("buckets"),
    )

    total = F.col("total")
    scale = 1 / F.sqrt(F.greatest("n_mentions", F.lit(1)))
    overall_features = [
        F.signum(total),
        F.asinh(total),
        F.asinh(total * scale),
        F.asinh("balance"),
    ]
    terms = F.concat(
        *(
            _encode_as_repeated_terms(F.lit(-i), value)
            for i, value in enumerate(overall_features, 1)
        ),
        F.transform("buckets", lambda item: F.xxhash64(item["bucket"])),
        F.transform(
            "buckets", lambda item: F.xxhash64(item["bucket"], F.signum(item["units"]))
        ),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=4 * n_buckets
    )
    featurized = hashing_tf.transform(per_review.withColumn("terms", terms))
    return featurized.select(*REVIEW_KEY, "n_mentions", "features")


def _encode_as_repeated_terms(feature_id: Column, value: Column) -> Column:
    """Encode a value as a hash of its feature id and sign, repeated in proportion to magnitude."""
    return F.array_repeat(
        F.xxhash64(feature_id, value > 0),
        F.rint(_QUANTIZATION_STEPS * F.abs(value)).cast("int"),
    )
