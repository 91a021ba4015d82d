"""Evaluation metrics for genre predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.models.vocabulary import MODEL_KEY
from reelmood.schemas import CORPUS


def with_bag_metrics(predictions: DataFrame, by: Sequence[str] = CORPUS) -> DataFrame:
    """Add per-corpus `accuracy` and weighted `f1` to (genre, predicted_genre) rows.

    A corpus has one bag per genre, so a correctly predicted genre has a recall of 1 and a
    precision of 1 / n, where n is the number of bags predicted as that genre.
    """
    is_correct = (F.col("predicted_genre") == F.col("genre")).cast("int")
    n_predicted = F.count("*").over(Window.partitionBy(*by, "predicted_genre"))
    corpus_window = Window.partitionBy(*by)
    return (
        predictions.withColumn("accuracy", F.avg(is_correct).over(corpus_window))
        .withColumn("f1", is_correct * 2 / (1 + n_predicted))
        .withColumn("f1", F.avg("f1").over(corpus_window))
    )


def precision_and_recall(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute precision and recall per trained genre from true `genres` and `predicted_genre`."""
    true_or_predicted = F.array_union("genres", F.array("predicted_genre"))
    is_true = F.array_contains("genres", F.col("genre"))
    is_predicted = F.col("genre") == F.col("predicted_genre")
    genre_key = [*MODEL_KEY, "genre"]
    counts = (
        predictions.withColumn("genre", F.explode(true_or_predicted))
        .groupBy(*genre_key)
        .agg(
            F.count_if(is_true).alias("n_true"),
            F.count_if(is_predicted).alias("n_predicted"),
            F.count_if(is_true & is_predicted).alias("n_correct"),
        )
    )
    per_genre = classes.select(*genre_key).join(counts, genre_key, "left").fillna(0)
    return per_genre.withColumns(
        {
            "precision_rate": F.try_divide("n_correct", "n_predicted"),
            "recall_rate": F.try_divide("n_correct", "n_true"),
        }
    )
