"""MLlib random forest genre classifiers, one per orientation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.models.storage import ModelFolder
from reelmood.parallel import side_by_side

DEFAULT_SEED = 7
EXAMPLES_PER_TASK = 200_000

_RANKING_TYPE = "array<struct<genre:string,raw:double>>"


@dataclass(frozen=True)
class GenreForests:
    """One random forest per orientation, each with its genre names ordered by class label."""

    forests: dict[str, RandomForestClassificationModel]
    genres: Mapping[str, list[str]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        keys: Sequence[str],
        genres: Mapping[str, list[str]],
        n_examples: int,
        min_tasks: int = 1,
        **settings: object,
    ) -> "GenreForests":
        """Fit on materialized (orientation, genre, features) rows uniquely identified by `keys`.

        Random sampling depends on row order within partitions, so the examples are repartitioned
        and sorted by their keys alone. This makes the fit reproducible on any cluster.
        """
        n_partitions = max(min_tasks, math.ceil(n_examples / EXAMPLES_PER_TASK))

        def fit_forest(orientation: str) -> RandomForestClassificationModel:
            class_names = genres[orientation]
            label = F.array_position(F.lit(class_names), F.col("genre")) - 1
            label_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": max(len(class_names), 2)}
            }
            train_df = (
                examples.filter(F.col("orientation") == orientation)
                .repartition(n_partitions, *keys)
                .sortWithinPartitions(*keys)
                .select("features", label.alias("label", metadata=label_metadata))
            )
            return RandomForestClassifier(**settings).fit(train_df)

        return cls(
            side_by_side(examples.sparkSession, fit_forest, sorted(genres)), genres
        )

    def rank(self, bags: DataFrame, k: int) -> DataFrame:
        """Replace `features` with `ranking`: the top `k` genres by `raw` score, then by name.

        `raw` is the sum of per-tree probabilities. Rows whose orientation has no forest are dropped.
        """
        passthrough_cols = [name for name in bags.columns if name != "features"]
        empty_df = bags.select(
            *passthrough_cols, F.array().cast(_RANKING_TYPE).alias("ranking")
        ).limit(0)
        ranked_dfs = [
            forest.transform(bags.filter(F.col("orientation") == orientation)).select(
                *passthrough_cols,
                _top_k_genres(self.genres[orientation], k).alias("ranking"),
            )
            for orientation, forest in self.forests.items()
        ]
        return reduce(DataFrame.unionByName, ranked_dfs, empty_df)

    def predict(self, bags: DataFrame) -> DataFrame:
        """Replace `features` with `predicted_genre`."""
        top_genre = F.col("ranking")[0]["genre"]
        return (
            self.rank(bags, 1).withColumn("predicted_genre", top_genre).drop("ranking")
        )

    def write_to(self, folder: ModelFolder) -> None:
        def save_forest(orientation: str) -> None:
            self.forests[orientation].write().overwrite().save(
                f"{folder.path}/{orientation}"
            )

        side_by_side(folder.spark, save_forest, self.forests)

    @classmethod
    def read_from(
        cls, folder: ModelFolder, genres: Mapping[str, list[str]]
    ) -> "GenreForests":
        def load_forest(orientation: str) -> RandomForestClassificationModel:
            return RandomForestClassificationModel.load(f"{folder.path}/{orientation}")

        return cls(side_by_side(folder.spark, load_forest, sorted(genres)), genres)


def _top_k_genres(genres: list[str], k: int) -> Column:
    # A forest has two classes even if there is only one genre.
    raw_scores = F.slice(vector_to_array(F.col("rawPrediction")), 1, len(genres))

    def with_sort_key(raw: Column, genre: Column) -> Column:
        entry = F.struct(genre.alias("genre"), raw.alias("raw"))
        return F.struct((-raw).alias("key"), entry.alias("entry"))

    return F.slice(
        F.sort_array(F.zip_with(raw_scores, F.lit(genres), with_sort_key)), 1, k
    )["entry"]
