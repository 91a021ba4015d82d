"""Grid search for the bag forest's frequency thresholds, cross-validated over reviews."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.arrays import array_sum
from reelmood.functions.statistics import MEAN_DECIMALS
from reelmood.models.bag_forest import BagForest, ForestSettings
from reelmood.models.vocabulary import MODEL_KEY, N_FOLDS, compute_counts_per_fold
from reelmood.parallel import side_by_side
from reelmood.scratch import Measured, materialize, materialize_scoped

MIN_PERCENT_GRID = (0, 1)
MIN_DF_GRID = (1, 2)

_SETTING = [*MODEL_KEY, "min_share", "min_df"]


def tune(
    facts: DataFrame,
    min_percents: Sequence[float] = MIN_PERCENT_GRID,
    min_dfs: Sequence[int] = MIN_DF_GRID,
    settings: ForestSettings = ForestSettings(),
    n_folds: int = N_FOLDS,
) -> tuple[DataFrame, dict[str, BagForest]]:
    """Return held-out bag predictions for each grid point, and the best forest per orientation.

    Folds split the training reviews, and the facts are scanned once. The best forests are refitted
    on all training facts. `settings` supplies the hyperparameters that are not being tuned.
    """
    spark = facts.sparkSession
    counts = compute_counts_per_fold(facts, n_folds)
    grid = {
        (min_percent / 100, min_df): replace(
            settings, min_percent=min_percent, min_df=min_df
        )
        for min_percent, min_df in product(min_percents, min_dfs)
    }

    def run_trial(trial: tuple[ForestSettings, int]) -> DataFrame:
        return materialize_scoped(spark, lambda: _classify_fold(counts, *trial)).frame

    trials = side_by_side(spark, run_trial, product(grid.values(), range(n_folds)))
    results = materialize(
        _with_cv_accuracy(reduce(DataFrame.unionByName, trials.values()), n_folds)
    )
    best_rows = results.filter("is_best").select(*_SETTING).distinct().collect()
    best_settings = {
        row.orientation: grid[row.min_share, row.min_df] for row in best_rows
    }

    def refit(orientation: str) -> BagForest:
        train_counts = counts.frame.filter(F.col("orientation") == orientation).drop(
            "per_fold"
        )
        return BagForest.fit(counts.view(train_counts), best_settings[orientation])[0]

    return results, side_by_side(spark, refit, best_settings)


def _classify_fold(counts: Measured, settings: ForestSettings, fold: int) -> DataFrame:
    def build_bags(tf: Column) -> Measured:
        fold_counts = counts.frame.select(*MODEL_KEY, "genre", "entity", tf.alias("tf"))
        return counts.view(fold_counts.filter("tf > 0"))

    held_out_tf = F.col("per_fold")[fold]
    forest, _ = BagForest.fit(build_bags(F.col("tf") - held_out_tf), settings)
    featurized = forest.features.describe(build_bags(held_out_tf), ["genre"])
    bags_without_model = featurized.filter(
        ~F.col("orientation").isin(list(forest.forests.genres))
    )
    predictions = forest.forests.predict(featurized).unionByName(
        bags_without_model.drop("features"), allowMissingColumns=True
    )
    return predictions.select(
        *MODEL_KEY,
        F.lit(settings.min_percent / 100).alias("min_share"),
        F.lit(settings.min_df).alias("min_df"),
        F.lit(fold).alias("fold"),
        "genre",
        array_sum(F.col("terms.tfidf")).alias("weight"),
        "predicted_genre",
    )


def _with_cv_accuracy(predictions: DataFrame, n_folds: int) -> DataFrame:
    """Add each grid point's mean `accuracy` across folds and `is_best`; empty folds count as 0."""
    is_correct = F.col("predicted_genre").eqNullSafe(F.col("genre")).cast("int")
    contribution = (
        is_correct / F.count("*").over(Window.partitionBy(*_SETTING, "fold")) / n_folds
    )
    rank_window = Window.partitionBy(*MODEL_KEY).orderBy(
        F.round("accuracy", MEAN_DECIMALS).desc(), "min_share", "min_df"
    )
    return (
        predictions.withColumn("accuracy", contribution)
        .withColumn("accuracy", F.sum("accuracy").over(Window.partitionBy(*_SETTING)))
        .withColumn("is_best", F.rank().over(rank_window) == 1)
    )
