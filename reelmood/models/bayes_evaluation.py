"""Evaluation, hyperparameter tuning and genre imputation for the Naive Bayes genre model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.statistics import MEAN_DECIMALS
from reelmood.models.bayes import THRESHOLD_COLUMNS, BayesModel, build_threshold_grid
from reelmood.models.metrics import precision_and_recall, with_bag_metrics
from reelmood.models.vocabulary import (
    MODEL_KEY,
    N_FOLDS,
    VOCABULARY_SIZE,
    compute_counts_per_fold,
    filter_test_split,
    compute_split_counts,
)
from reelmood.operators.facts import filter_facts_with_genre
from reelmood.schemas import REVIEW_KEY, UNKNOWN_GENRE
from reelmood.scratch import materialize

MIN_TF_GRID = (1, 2, 5)
MIN_DF_GRID = (1, 2)


def classify_bags(
    model: BayesModel, counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `predicted_genre` and its `raw` score per genre bag, given (genre, entity, tf) rows."""
    bags = counts.withColumnRenamed("genre", "bag")
    predictions = model.predict(bags, [*keys, "bag"], rank_by="raw")
    genre_cols = (F.col("bag").alias("genre"), F.col("genre").alias("predicted_genre"))
    return predictions.select(*keys, *model.by, *genre_cols, "raw")


def evaluate_on_bags(facts: DataFrame) -> DataFrame:
    """Fit on the training bags, classify the bags of both splits and compute per-corpus metrics."""
    counts, train_counts = compute_split_counts(facts)
    predictions = classify_bags(
        BayesModel.fit(train_counts.frame), counts.frame, ["split"]
    )
    return with_bag_metrics(predictions)


def evaluate_on_reviews(facts: DataFrame) -> DataFrame:
    """Fit on the training bags and compute per-genre precision and recall on test reviews."""
    model = BayesModel.from_facts(facts)
    test_facts = filter_facts_with_genre(filter_test_split(facts))
    review_key = [*MODEL_KEY, "review_id"]
    labels_by_review = (
        test_facts.select(*review_key, "genre").distinct().groupBy(*review_key)
    )
    predictions = (
        model.classify(test_facts, ["review_id"])
        .select(*review_key, F.col("genre").alias("predicted_genre"))
        .join(labels_by_review.agg(F.collect_list("genre").alias("genres")), review_key)
    )
    return precision_and_recall(predictions, model.classes.frame)


def impute_genres(facts: DataFrame) -> DataFrame:
    """Predict the genre of each unknown-genre review with a model fitted on the other reviews."""
    is_unknown = F.col("genre") == UNKNOWN_GENRE
    model = BayesModel.from_facts(facts.filter(~is_unknown))
    predictions = model.classify(facts.filter(is_unknown), ["split", "review_id"])
    return predictions.select(*REVIEW_KEY, "n_entities", "genre", "probability")


def tune(
    facts: DataFrame,
    min_tfs: Sequence[int] = MIN_TF_GRID,
    min_dfs: Sequence[int] = MIN_DF_GRID,
    n_folds: int = N_FOLDS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> tuple[DataFrame, BayesModel]:
    """Cross-validate the frequency thresholds; return accuracy per grid point and the best model.

    Folds split reviews rather than bags, since a held-out bag would be an unseen genre. The facts
    are scanned once, and the models for all folds and grid points are fitted in a single DataFrame.
    """
    counts = compute_counts_per_fold(facts, n_folds).frame
    grid = build_threshold_grid(min_tfs, min_dfs)
    results = materialize(_cross_validate_grid(counts, grid, n_folds, vocabulary_size))

    thresholds = dict.fromkeys(THRESHOLD_COLUMNS, F.lit(1))
    for row in results.filter("is_best").collect():
        is_match = F.col("orientation") == row.orientation
        thresholds = {
            name: F.when(is_match, row[name]).otherwise(thresholds[name])
            for name in THRESHOLD_COLUMNS
        }
    return results, BayesModel.fit(counts, MODEL_KEY, vocabulary_size, **thresholds)


def _cross_validate_grid(
    counts: DataFrame, grid: Column, n_folds: int, vocabulary_size: int
) -> DataFrame:
    folds = counts.select("*", F.posexplode("per_fold").alias("fold", "held_out"))

    def build_bags(tf: Column) -> DataFrame:
        return folds.select(
            *MODEL_KEY, "fold", "genre", "entity", tf.alias("tf")
        ).filter("tf > 0")

    train_bags = build_bags(F.col("tf") - F.col("held_out"))
    model = BayesModel.fit_grid(train_bags, grid, [*MODEL_KEY, "fold"], vocabulary_size)
    predictions = classify_bags(
        model, build_bags(F.col("held_out")).select("*", F.inline(grid))
    )

    grid_key = [*MODEL_KEY, *THRESHOLD_COLUMNS]
    is_correct = (F.col("genre") == F.col("predicted_genre")).cast("int")
    accuracies = (
        predictions.groupBy(*model.by)
        .agg(F.avg(is_correct).alias("share"))
        .groupBy(*grid_key)
        .agg((F.sum("share") / n_folds).alias("accuracy"))
    )
    rank_window = Window.partitionBy(*MODEL_KEY).orderBy(
        F.round("accuracy", MEAN_DECIMALS).desc(), *THRESHOLD_COLUMNS
    )
    return (
        counts.select(*MODEL_KEY)
        .distinct()
        .select("*", F.inline(grid))
        .join(accuracies, grid_key, "left")
        .fillna(0.0, ["accuracy"])
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
