"""Inter-annotator agreement on the same review files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.statistics import quantize_score
from reelmood.operators.facts import trim_entities
from reelmood.schemas import CORPUS

_FILE_KEY = ("file_path", *CORPUS)


def compare_annotations(service_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Compare service and lexicon `mentions` for each file that the service has annotated.

    `n_service`, `n_lexicon` and `n_shared` count distinct trimmed entities. For shared entities,
    `mean_gap` is the mean absolute difference between the two mean sentiments, and `n_opposed`
    counts those whose means have opposite signs at six decimals. Uses a union instead of a join.
    """

    def explode_mentions(files: DataFrame, annotator: str) -> DataFrame:
        mentions = files.select(
            *_FILE_KEY, F.lit(annotator).alias("side"), F.inline_outer("mentions")
        )
        return trim_entities(mentions)

    def mean_sentiment(annotator: str) -> Column:
        return F.avg(F.when(F.col("side") == annotator, F.col("sentiment"))).alias(
            annotator
        )

    has_service_result = F.bool_or(F.col("side") == "service").alias("is_answered")
    return (
        explode_mentions(service_df, "service")
        .unionByName(explode_mentions(lexicon_df, "lexicon"))
        .groupBy(*_FILE_KEY, "entity")
        .agg(mean_sentiment("service"), mean_sentiment("lexicon"), has_service_result)
        .withColumn("gap", F.abs(F.col("service") - F.col("lexicon")))
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("service").alias("n_service"),
            F.count("lexicon").alias("n_lexicon"),
            F.count("gap").alias("n_shared"),
            F.avg("gap").alias("mean_gap"),
            F.count_if(quantize_score("service") * quantize_score("lexicon") < 0).alias(
                "n_opposed"
            ),
            F.bool_or("is_answered").alias("is_answered"),
        )
        .filter("is_answered")
        .drop("is_answered")
    )
