"""Multinomial Naive Bayes over TF-IDF, with one training bag per genre.

For vocabulary size V, an entity's TF-IDF w in a genre, genre total W and smoothing s, the log
likelihood is `theta = ln((w + s) / (W + s V))`. It is stored as the sum of two terms: a per-genre
`theta_absent = ln(s / (W + s V))`, and a lift of `ln(1 + w / s)` stored only where the entity
occurs in the genre. The model is thus two sparse tables, fitted by aggregation and applied by joins.
It matches the results of MLlib's `NaiveBayes` and fits any number of models in one pass.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.functions.arrays import array_sum, collect_sorted
from reelmood.functions.statistics import quantize_score, score_desc, smoothed_idf
from reelmood.models.storage import ModelFolder
from reelmood.models.vocabulary import (
    MODEL_KEY,
    VOCABULARY_SIZE,
    keep_most_frequent,
    compute_training_counts,
)
from reelmood.operators.ordering import top_k
from reelmood.schemas import ORIENTATIONS
from reelmood.scratch import Measured, materialize, materialize_with_size

THRESHOLD_COLUMNS = ("min_tf", "min_df")
# Broadcast threshold for a single model, in lift entries (12 bytes each).
MAX_BROADCAST_LIFTS = 2**23


@dataclass(frozen=True)
class BayesModel:
    """One fitted classifier per group of the `by` columns, each with up to `n_classes` genres."""

    by: tuple[str, ...]
    n_classes: int
    vocabulary: Measured  # entity, idf, lifts by genre_id, min_tf, min_df
    classes: Measured  # genre, genre_id, theta_absent, log_prior

    @classmethod
    def from_facts(
        cls, facts_df: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
    ) -> "BayesModel":
        """Fit one model per orientation on the training split of `facts_df`."""
        return cls.fit(
            compute_training_counts(facts_df).frame, vocabulary_size=vocabulary_size
        )

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        by: Sequence[str] = MODEL_KEY,
        vocabulary_size: int = VOCABULARY_SIZE,
        min_tf: int | Column = 1,
        min_df: int | Column = 1,
        smoothing: float = 1.0,
    ) -> "BayesModel":
        """Fit on materialized rows of (genre, entity, tf). Thresholds may depend on `by` columns.

        Entities in fewer than `min_df` genres are excluded from the vocabulary. Counts below
        `min_tf` are then treated as 0, both in training and when scoring bags of counts.
        """
        model = cls.fit_grid(
            counts,
            build_threshold_grid([min_tf], [min_df]),
            by,
            vocabulary_size,
            smoothing,
        )
        classes = model.classes.view(model.classes.frame.drop(*THRESHOLD_COLUMNS))
        return cls(tuple(by), model.n_classes, model.vocabulary, classes)

    @classmethod
    def fit_grid(
        cls,
        counts: DataFrame,
        grid: Column,
        by: Sequence[str] = MODEL_KEY,
        vocabulary_size: int = VOCABULARY_SIZE,
        smoothing: float = 1.0,
    ) -> "BayesModel":
        """Fit one model per threshold pair in a grid from `build_threshold_grid`.

        The threshold columns become part of the model key.
        """
        genres = materialize_with_size(_index_genres(counts, by))
        n_classes, max_rows = genres.frame.agg(F.max("n_bags"), F.max("n_rows")).first()
        n_classes = n_classes or 1
        max_rows = max_rows or 0

        model_key = (*by, *THRESHOLD_COLUMNS)
        entities_df = _aggregate_entity_counts(counts, genres, by).select(
            "*", F.inline(grid)
        )
        entities_df = entities_df.filter(F.size("tfs") >= F.col("min_df"))
        if max_rows > vocabulary_size:
            entities_df = keep_most_frequent(
                entities_df, model_key, vocabulary_size, max_rows
            )
        lifts = F.transform_values(
            "tfs", lambda _, tf: F.log1p(tf * F.col("idf") / smoothing)
        )
        vocabulary = materialize_with_size(
            entities_df.withColumn(
                "tfs", F.map_filter("tfs", lambda _, tf: tf >= F.col("min_tf"))
            )
            .withColumn("idf", smoothed_idf(F.col("n_bags"), F.size("tfs")))
            .select(*model_key, "entity", "idf", lifts.alias("lifts"))
        )
        classes_df = _fit_classes(
            genres.frame.select("*", F.inline(grid)), vocabulary.frame, model_key
        )
        return cls(model_key, n_classes, vocabulary, materialize_with_size(classes_df))

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        folder = ModelFolder(self.classes.frame.sparkSession, path)
        with folder.saving(by=self.by, n_classes=self.n_classes):
            folder.write("vocabulary", self.vocabulary.frame)
            folder.write("classes", self.classes.frame)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BayesModel":
        """Load a saved model. The training data is not required."""
        folder = ModelFolder.open(spark, path)
        by = tuple(folder.settings["by"])
        n_classes = folder.settings["n_classes"]
        return cls(by, n_classes, folder.read("vocabulary"), folder.read("classes"))

    def parameters(self) -> DataFrame:
        """Return `idf`, `theta`, `theta_absent` and `log_prior` per observed (genre, entity) pair."""
        theta = (F.col("theta_absent") + F.col("lift")).alias("theta")
        return (
            self.vocabulary.frame.select(
                "*", F.explode("lifts").alias("genre_id", "lift")
            )
            .join(self.classes.for_join(), [*self.by, "genre_id"])
            .select(
                *self.by, "genre", "entity", "idf", theta, "theta_absent", "log_prior"
            )
        )

    def entity_sets(self, mentions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct in-vocabulary entities of each bag, identified by `keys`.

        Mentions without an orientation are replicated to every model. Out-of-vocabulary entities
        collapse into one null row, so a bag with no known entities is retained. Bag size is thus
        bounded by the vocabulary, and each bag is shuffled to one partition while its rows are
        still narrow.
        """
        vocabulary_df = self.vocabulary.for_join().withColumn("known", F.col("entity"))
        return (
            _expand_missing_orientation(mentions_df)
            .join(vocabulary_df, [*self.by, "entity"], "left")
            .select(*keys, *self.by, F.col("known").alias("entity"))
            .distinct()
            .repartition(*keys, *self.by)
        )

    def score(
        self, bags_df: DataFrame, keys: Sequence[str], use_idf: bool = True
    ) -> DataFrame:
        """Score rows of (keys, entity, tf), returning `n_entities` and `scores` for each bag.

        `scores` is ordered by class id. Each element has the bag's `evidence` (log likelihood) and
        `raw` (evidence plus log prior). Genres are aggregated as separate columns to avoid
        exploding a bag into one row per entity and genre.

        Counts below the model's `min_tf` are treated as 0. Without a `tf` column, bags are treated
        as sets and each entity counts once regardless of the threshold.
        """
        tf = (
            F.when(F.col("tf") >= F.col("min_tf"), F.col("tf"))
            if "tf" in bags_df.columns
            else 1
        )
        value = tf * (
            F.col("idf") if use_idf else F.when(F.col("idf").isNotNull(), 1.0)
        )
        gain_exprs = (
            f"sum(value * try_element_at(lifts, {genre_id}))"
            for genre_id in range(self.n_classes)
        )
        sums_df = (
            _expand_missing_orientation(bags_df)
            .join(self.vocabulary.for_join(), [*self.by, "entity"], "left")
            .withColumn("value", value)
            .groupBy(*keys, *self.by)
            .agg(
                F.count("value").cast("int").alias("n_entities"),
                F.zeroifnull(F.sum("value")).alias("mass"),
                F.expr(f"array({', '.join(gain_exprs)})").alias("gains"),
            )
        )

        def score_genre(genre: Column, genre_id: Column) -> Column:
            gain = F.zeroifnull(F.col("gains")[genre_id])
            evidence = F.col("mass") * genre["theta_absent"] + gain
            raw = genre["log_prior"] + evidence
            genre_fields = (
                genre[name].alias(name)
                for name in ("genre_id", "genre", "theta_absent")
            )
            return F.struct(*genre_fields, evidence.alias("evidence"), raw.alias("raw"))

        model_classes_df = self.classes.frame.groupBy(*self.by).agg(
            collect_sorted("genre_id", "genre", "theta_absent", "log_prior").alias(
                "classes"
            )
        )
        return sums_df.join(
            self.classes.view(model_classes_df).for_join(), list(self.by)
        ).select(
            *keys,
            *self.by,
            "n_entities",
            F.transform("classes", score_genre).alias("scores"),
        )

    def score_in_turn(
        self, bags_df: DataFrame, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield `score` results in batches to be materialized one at a time.

        `bags_df` must be materialized and include the `by` columns. A shuffle join copies an
        entity's lifts for every bag that contains it, so models too large to broadcast together
        are broadcast one at a time.
        """
        if self.vocabulary.size.is_small or not self.classes.n_rows:
            yield self.score(bags_df, keys)
            return
        can_broadcast = (F.count("*") <= VOCABULARY_SIZE) & (
            F.sum(F.size("lifts")) <= MAX_BROADCAST_LIFTS
        )
        size_checks_df = self.vocabulary.frame.groupBy(*self.by).agg(
            can_broadcast.alias("fits")
        )
        models_df = (
            self.classes.frame.select(*self.by)
            .distinct()
            .join(size_checks_df, list(self.by), "left")
        )
        for model in models_df.collect():
            model_filter = reduce(
                and_, (F.col(name) == model[name] for name in self.by)
            )
            entities_df = self.vocabulary.frame.filter(model_filter)
            vocabulary = self.vocabulary.view(
                F.broadcast(entities_df) if model.fits else entities_df
            )
            yield replace(self, vocabulary=vocabulary).score(
                bags_df.filter(model_filter), keys
            )

    def predict(
        self,
        bags_df: DataFrame,
        keys: Sequence[str],
        k: int = 1,
        rank_by: str = "evidence",
    ) -> DataFrame:
        """Return the top `k` genres for each bag, with `rank`, `raw` and `probability`."""

        def softmax_numerator(raw: Column) -> Column:
            return F.exp(raw - F.col("highest"))

        ranked_df = (
            self.score(bags_df, keys)
            .withColumn("highest", F.array_max("scores.raw"))
            .withColumn(
                "all_odds", array_sum(F.transform("scores.raw", softmax_numerator))
            )
            .select("*", F.posexplode(_top_k_scores(k, rank_by)).alias("place", "best"))
        )
        return ranked_df.select(
            *keys,
            *self.by,
            "n_entities",
            "best.genre",
            (F.col("place") + 1).alias("rank"),
            "best.raw",
            (softmax_numerator(F.col("best.raw")) / F.col("all_odds")).alias(
                "probability"
            ),
        )

    def classify(
        self,
        mentions_df: DataFrame,
        keys: Sequence[str],
        k: int = 1,
        rank_by: str = "evidence",
    ) -> DataFrame:
        """Run `predict` on the distinct entities in rows of (keys, entity)."""
        return self.predict(self.entity_sets(mentions_df, keys), keys, k, rank_by)

    def score_shares(self, mentions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score without IDF and add each genre's `share`: 1 minus its fraction of the bag's total.

        Shares sum to K - 1 over K genres, so they are not probabilities.
        """
        scores_df = self.score(self.entity_sets(mentions_df, keys), keys, use_idf=False)
        share = (1 - F.try_divide("raw", "total")).alias("share")
        return (
            scores_df.withColumn("total", array_sum(F.col("scores.raw")))
            .select("*", F.inline_outer("scores"))
            .select(*keys, *self.by, "genre", "raw", share)
        )

    def explain(
        self, mentions_df: DataFrame, keys: Sequence[str], k: int = 5
    ) -> DataFrame:
        """Return each bag's top `k` entities by `margin` of the predicted genre over the runner-up."""
        bag_keys = [*keys, *self.by]
        bags_df = materialize(self.entity_sets(mentions_df, keys))
        top_two_df = self.score(bags_df, keys).select(
            *bag_keys, _top_k_scores(2, "evidence").alias("finalists")
        )
        predicted = F.get("finalists", 0)
        runner_up = F.get("finalists", 1)

        def log_likelihood(genre: Column) -> Column:
            lift = F.try_element_at("lifts", genre["genre_id"])
            return genre["theta_absent"] + F.zeroifnull(lift)

        margins_df = (
            bags_df.join(
                materialize_with_size(top_two_df)
                .for_join()
                .filter(runner_up.isNotNull()),
                bag_keys,
            )
            .join(self.vocabulary.for_join(), [*self.by, "entity"])
            .select(
                *bag_keys,
                "entity",
                predicted["genre"].alias("genre"),
                runner_up["genre"].alias("runner_up"),
                (
                    F.col("idf")
                    * (log_likelihood(predicted) - log_likelihood(runner_up))
                ).alias("margin"),
            )
        )
        top_entities_df = top_k(
            margins_df, bag_keys, [score_desc("margin"), "entity"], k
        )
        return top_entities_df.select(
            *bag_keys, "entity", "rank", "genre", "runner_up", "margin"
        )


def build_threshold_grid(
    min_tfs: Iterable[int | Column], min_dfs: Iterable[int | Column]
) -> Column:
    """Build the Cartesian product of term frequency and document (genre) frequency thresholds."""
    pairs = [
        F.struct(F.lit(min_tf).alias("min_tf"), F.lit(min_df).alias("min_df"))
        for min_tf, min_df in product(min_tfs, min_dfs)
    ]
    return F.array(*pairs)


def _expand_missing_orientation(df: DataFrame) -> DataFrame:
    """Replicate each row for both orientations if the `orientation` column is missing."""
    if "orientation" in df.columns:
        return df
    return df.withColumn("orientation", F.explode(F.lit(list(ORIENTATIONS))))


def _index_genres(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign genre ids in name order within each model, and add its genre and row counts."""
    model_window = Window.partitionBy(*by)
    genre_counts_df = counts.groupBy(*by, "genre").count()
    return genre_counts_df.select(
        *by,
        "genre",
        (F.row_number().over(model_window.orderBy("genre")) - 1).alias("genre_id"),
        F.count("*").over(model_window).alias("n_bags"),
        F.sum("count").over(model_window).alias("n_rows"),
    )


def _aggregate_entity_counts(
    counts: DataFrame, genres: Measured, by: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per entity, with `tfs` mapping genre id to count.

    An entity has at most one row per genre, so map-side aggregation would not reduce the shuffle.
    """
    tfs = F.map_from_entries(F.collect_list(F.struct("genre_id", "tf")))
    return (
        counts.repartition(*by, "entity")
        .join(genres.for_join(), [*by, "genre"])
        .groupBy("entity", *by, "n_bags")
        .agg(F.sum("tf").alias("total_count"), tfs.alias("tfs"))
    )


def _fit_classes(
    genres_df: DataFrame, vocabulary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each genre's log prior and the `theta_absent` that normalizes its likelihoods."""
    totals_df = (
        vocabulary_df.select(*by, F.explode("lifts").alias("genre_id", "lift"))
        .groupBy(*by, "genre_id")
        .agg(F.sum(F.expm1("lift")).alias("total"))
    )
    vocabulary_sizes_df = vocabulary_df.groupBy(*by).agg(F.count("*").alias("size"))
    theta_absent = F.zeroifnull(-F.log(F.zeroifnull("total") + F.col("size"))).alias(
        "theta_absent"
    )
    return (
        genres_df.join(totals_df, [*by, "genre_id"], "left")
        .join(vocabulary_sizes_df, list(by), "left")
        .select(
            *by,
            "genre",
            "genre_id",
            theta_absent,
            (-F.log("n_bags")).alias("log_prior"),
        )
    )


def _top_k_scores(k: int, rank_by: str) -> Column:
    """Return the top `k` elements of `scores` by `rank_by`, breaking ties by id (name order)."""

    def sort_key(score: Column) -> Column:
        return F.struct(
            (-quantize_score(score[rank_by])).alias("key"), score.alias("score")
        )

    return F.slice(F.sort_array(F.transform("scores", sort_key)), 1, k)["score"]
