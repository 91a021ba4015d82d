"""Random forest classifier trained on one TF-IDF bag of entities per genre."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.functions.statistics import smoothed_idf, lookup_group_value
from reelmood.functions.vectors import to_dense_array
from reelmood.models.forests import DEFAULT_SEED, GenreForests
from reelmood.models.storage import ModelFolder
from reelmood.models.vocabulary import MODEL_KEY, VOCABULARY_SIZE, keep_most_frequent
from reelmood.operators.weights import MIN_BAG_PERCENT, is_frequent
from reelmood.scratch import Measured, materialize, materialize_with_size

N_TREES = 20
MAX_DEPTH = 5

_ENTITY_KEY = [*MODEL_KEY, "entity"]


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for feature extraction and forest training.

    The vocabulary is the `vocabulary_size` most frequent entities found in at least `min_df`
    training bags. Each bag keeps the vocabulary entities that make up at least `min_percent` of it.

    `bootstrap` is off because, with one example per genre, resampling mostly just drops genres from
    a tree's training set. Split thresholds fall midway between genre-level weights, which smaller
    bags rarely reach. `saturate` replaces the TF-IDF value `x` with `x / (x + 0.01)`, which
    preserves the splits and moves those thresholds to just above 0.
    """

    seed: int = DEFAULT_SEED
    vocabulary_size: int = VOCABULARY_SIZE
    min_df: int = 1
    min_percent: float = MIN_BAG_PERCENT
    bootstrap: bool = False
    saturate: bool = False


@dataclass(frozen=True)
class BagFeatures:
    """A fitted vocabulary with `idf` and `feature_no` per entity, and the feature count per model.

    An entity filtered out of every training bag is 0 in all examples and cannot produce a split, so
    its `feature_no` is null. This leaves at most `100 / min_percent` features per genre.
    """

    vocabulary: Measured
    widths: dict[str, int]
    settings: ForestSettings

    @classmethod
    def fit(
        cls, counts: Measured, genres: dict[str, list[str]], settings: ForestSettings
    ) -> "BagFeatures":
        totals_df = (
            _with_bag_size(counts, ["genre"])
            .groupBy(*_ENTITY_KEY)
            .agg(
                F.sum("tf").alias("total_count"),
                F.count("*").alias("n_holding"),
                F.count_if(is_frequent(settings.min_percent)).alias("df"),
            )
            .filter(F.col("n_holding") >= settings.min_df)
        )
        if counts.n_rows > settings.vocabulary_size:
            totals_df = keep_most_frequent(
                totals_df, MODEL_KEY, settings.vocabulary_size, counts.n_rows
            )
        n_bags = lookup_group_value(
            MODEL_KEY, {(model,): len(names) for model, names in genres.items()}
        )
        is_feature = F.col("df") > 0
        row_number = F.row_number().over(
            Window.partitionBy(*MODEL_KEY, is_feature).orderBy("entity")
        )
        vocabulary = materialize_with_size(
            totals_df.select(
                *_ENTITY_KEY,
                smoothed_idf(n_bags, F.col("df")).alias("idf"),
                F.when(is_feature, row_number - 1).alias("feature_no"),
            )
        )
        feature_counts_df = vocabulary.frame.groupBy(*MODEL_KEY).agg(
            F.count("feature_no")
        )
        return cls(vocabulary, dict(feature_counts_df.collect()), settings)

    def describe(self, counts: Measured, keys: Sequence[str]) -> DataFrame:
        """Featurize rows of (keys, orientation, entity, tf) into one materialized row per bag.

        Each row has the `bag_size`, the retained `terms` with their `tfidf`, the `features` vector,
        and the number of entities that are out of vocabulary (`n_unknown`) or in the vocabulary but
        below the frequency threshold (`n_below_floor`).
        """
        in_vocabulary = F.col("idf").isNotNull()
        meets_threshold = is_frequent(self.settings.min_percent)
        tfidf = (F.col("tf") * F.col("idf")).alias("tfidf")
        terms = collect_sorted(
            "entity", tfidf, "feature_no", where=in_vocabulary & meets_threshold
        )
        bags_df = materialize(
            _with_bag_size(counts, keys)
            .join(self.vocabulary.for_join(), _ENTITY_KEY, "left")
            .groupBy(*keys, *MODEL_KEY, "bag_size")
            .agg(
                terms.alias("terms"),
                F.count_if(F.col("entity").isNotNull() & ~in_vocabulary).alias(
                    "n_unknown"
                ),
                F.count_if(in_vocabulary & ~meets_threshold).alias("n_below_floor"),
            )
        )
        return bags_df.withColumn("features", self._vector())

    def _vector(self) -> Column:
        feature_terms = F.filter("terms", lambda term: term["feature_no"].isNotNull())
        values = feature_terms["tfidf"]
        if self.settings.saturate:
            values = F.transform(values, lambda tfidf: tfidf / (tfidf + 0.01))
        n_features = lookup_group_value(
            MODEL_KEY, {(model,): n for model, n in self.widths.items()}
        )
        return array_to_vector(
            to_dense_array(
                F.greatest(n_features, F.lit(1)), feature_terms["feature_no"], values
            )
        )


@dataclass(frozen=True)
class BagForest:
    """A bag featurizer and the random forests that predict a genre from its features."""

    features: BagFeatures
    forests: GenreForests

    @classmethod
    def fit(
        cls, counts: Measured, settings: ForestSettings = ForestSettings()
    ) -> tuple["BagForest", DataFrame]:
        """Fit on rows of (orientation, genre, entity, tf). Return the model and featurized bags."""
        bag_sizes = (
            counts.frame.groupBy(*MODEL_KEY, "genre")
            .agg(F.sum("tf").alias("size"))
            .collect()
        )
        genres = defaultdict(list)
        for bag in sorted(bag_sizes, key=lambda bag: (-bag.size, bag.genre)):
            genres[bag.orientation].append(bag.genre)
        features = BagFeatures.fit(counts, genres, settings)
        bags_df = features.describe(counts, ["genre"])
        forests = GenreForests.fit(
            bags_df,
            ["genre"],
            dict(genres),
            len(bag_sizes),
            numTrees=N_TREES,
            maxDepth=MAX_DEPTH,
            impurity="gini",
            bootstrap=settings.bootstrap,
            seed=settings.seed,
        )
        return cls(features, forests), bags_df

    def describe_names(self, entities_df: DataFrame, key: str) -> DataFrame:
        """Featurize rows of (key, entity) for every model, counting each entity once per bag."""
        orientations = F.lit(list(self.forests.genres)).cast("array<string>")
        counts_df = entities_df.distinct().withColumns(
            {
                "tf": F.col("entity").isNotNull().cast("long"),
                "orientation": F.explode(orientations),
            }
        )
        return self.features.describe(materialize_with_size(counts_df), [key])

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        vocabulary_df = self.features.vocabulary.frame
        feature_counts = self.features.widths
        settings = asdict(self.features.settings)
        folder = ModelFolder(vocabulary_df.sparkSession, path)
        with folder.saving(
            settings=settings, widths=feature_counts, genres=self.forests.genres
        ):
            folder.write("vocabulary", vocabulary_df)
            self.forests.write_to(folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BagForest":
        """Load a saved model. The training data is not required."""
        folder = ModelFolder.open(spark, path)
        settings = ForestSettings(**folder.settings["settings"])
        features = BagFeatures(
            folder.read("vocabulary"), folder.settings["widths"], settings
        )
        return cls(features, GenreForests.read_from(folder, folder.settings["genres"]))


def summarize_dropped_entities(bags_df: DataFrame) -> DataFrame:
    """Summarize, per model, what the vocabulary and frequency filters dropped from featurized bags."""
    is_emptied = (F.size("terms") == 0) & (F.col("bag_size") > 0)
    return bags_df.groupBy(*MODEL_KEY).agg(
        F.sum(F.size("terms")).alias("n_kept"),
        F.sum("n_unknown").alias("n_outside_vocabulary"),
        F.sum("n_below_floor").alias("n_below_floor"),
        F.count_if(is_emptied).alias("n_bags_emptied"),
    )


def _with_bag_size(counts: Measured, keys: Sequence[str]) -> DataFrame:
    bag_keys = [*keys, *MODEL_KEY]
    bag_sizes = counts.reduced_to(
        counts.frame.groupBy(*bag_keys).agg(F.sum("tf").alias("bag_size"))
    )
    return counts.frame.join(bag_sizes.for_join(), bag_keys)
