"""A random forest trained on individual reviews.

A review contains a few dozen entities from a very large vocabulary, which is too sparse for shallow
trees. The forest is therefore stacked on Naive Bayes, using one evidence score per genre as its
features. Training reviews are scored out-of-fold; otherwise their rare entities would leak the
labels and the forest would overfit to those scores.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.models.bayes import BayesModel
from reelmood.models.forests import DEFAULT_SEED, GenreForests
from reelmood.models.vocabulary import (
    MODEL_KEY,
    N_FOLDS,
    filter_test_split,
    filter_train_split,
)
from reelmood.operators.facts import filter_facts_with_genre
from reelmood.parallel import side_by_side
from reelmood.reporting import LOGGER
from reelmood.schemas import CORPUS, REVIEW_KEY
from reelmood.scratch import Measured, materialize

# Candidate (impurity, max depth) pairs.
TREE_PARAM_GRID = (("gini", 5), ("gini", 8), ("entropy", 5), ("entropy", 8))

# Evidence is relative to the review's top genre. Lower values are uninformative and are clipped.
_MIN_EVIDENCE = -100.0
# Put the id first so that sorting by review compares numbers rather than mostly equal strings.
_REVIEW_KEY = ("review_id", *CORPUS)


def classify_held_out_reviews(
    facts: DataFrame,
    n_trees: int = 20,
    param_grid: Sequence[tuple[str, int]] = TREE_PARAM_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on one example per training review and genre, and predict every test review.

    Uses the entry of `param_grid` that scores best on a validation fold of the training reviews.
    """
    entity_sets = _entities_by_genre(filter_facts_with_genre(facts))
    model = _fit_per_fold(filter_train_split(entity_sets))
    full_model_classes = model.classes.frame.filter(F.col("fold") == N_FOLDS).groupBy(
        *MODEL_KEY
    )
    genre_names = F.sort_array(F.collect_list("genre")).alias("names")
    classes = model.classes.view(full_model_classes.agg(genre_names))

    labels = entity_sets.groupBy(*_REVIEW_KEY).agg(
        F.collect_list("genre").alias("genres")
    )
    reviews = materialize(
        _build_evidence_vectors(entity_sets, model, classes).join(
            labels, list(_REVIEW_KEY)
        )
    )
    train_df = filter_train_split(reviews)
    genres = dict(classes.frame.collect())
    is_correct = F.array_contains("genres", F.col("predicted_genre")).alias("hit")

    def fit(df: DataFrame, tree_params: tuple[str, int]) -> GenreForests:
        examples = df.withColumn("genre", F.explode("genres")).drop("genres")
        orientations = df.select(*MODEL_KEY).distinct().collect()
        return GenreForests.fit(
            examples,
            ["review_id", "genre"],
            {orientation: genres[orientation] for (orientation,) in orientations},
            examples.count(),
            min_tasks=4,
            numTrees=n_trees,
            impurity=tree_params[0],
            maxDepth=tree_params[1],
            minInstancesPerNode=5,
            seed=seed,
        )

    def count_validation_hits(tree_params: tuple[str, int]) -> int:
        forests = fit(train_df.filter(_review_fold_id() != 0), tree_params)
        return (
            forests.predict(train_df.filter(_review_fold_id() == 0))
            .filter(is_correct)
            .count()
        )

    hits = side_by_side(facts.sparkSession, count_validation_hits, param_grid)
    LOGGER.info("hits on the validation fold: %s", hits)
    predictions = fit(train_df, max(hits, key=hits.get)).predict(
        filter_test_split(reviews)
    )
    n_genres = F.size("genres").alias("n_genres")
    return predictions.select(
        *MODEL_KEY, "review_id", n_genres, "predicted_genre", is_correct
    )


def _entities_by_genre(facts: DataFrame) -> DataFrame:
    """Materialize the distinct `entities` per review and genre, so the facts are scanned once."""
    non_null = F.collect_set("entity")
    entities = F.when(
        F.bool_or(F.isnull("entity")), F.array_append(non_null, None)
    ).otherwise(non_null)
    return materialize(
        facts.groupBy(*_REVIEW_KEY, "genre").agg(entities.alias("entities"))
    )


def _fit_per_fold(train_df: DataFrame) -> BayesModel:
    """Fit one model per held-out fold, plus one on all training reviews with fold id `N_FOLDS`."""
    train_tfs = F.array(
        *(F.count_if(_review_fold_id() != fold_id) for fold_id in range(N_FOLDS + 1))
    )
    counts = materialize(
        train_df.select(
            *MODEL_KEY, "review_id", "genre", F.explode("entities").alias("entity")
        )
        .groupBy(*MODEL_KEY, "genre", "entity")
        .agg(train_tfs.alias("outside"))
    )
    fold_counts = counts.select("*", F.posexplode("outside").alias("fold", "tf"))
    return BayesModel.fit(fold_counts.filter("tf > 0"), [*MODEL_KEY, "fold"])


def _build_evidence_vectors(
    entity_sets: DataFrame, model: BayesModel, classes: Measured
) -> DataFrame:
    """Build each review's vector of per-genre evidence, with the same genre order across folds."""
    fold = F.when(F.col("split") == "train", _review_fold_id()).otherwise(N_FOLDS)
    entities = F.array_distinct(F.flatten(F.collect_set("entities"))).alias("entities")
    reviews = materialize(
        entity_sets.groupBy(*_REVIEW_KEY).agg(entities).withColumn("fold", fold)
    )
    bags = reviews.select(*_REVIEW_KEY, "fold", F.explode("entities").alias("entity"))
    batches = model.score_in_turn(bags, ["split", "review_id"])
    return reduce(
        DataFrame.unionByName,
        (materialize(_vectors(batch, classes)) for batch in batches),
    )


def _vectors(scores: DataFrame, classes: Measured) -> DataFrame:
    evidence = scores.select(
        *REVIEW_KEY,
        F.map_from_arrays("scores.genre", "scores.evidence").alias("evidence"),
        F.array_max("scores.evidence").alias("best"),
    )

    def relative_evidence(genre: Column) -> Column:
        # Round to two decimals to remove floating-point noise caused by summation order.
        diff_from_best = F.try_element_at("evidence", genre) - F.col("best")
        return F.greatest(F.rint(100 * diff_from_best) / 100, F.lit(_MIN_EVIDENCE))

    # The argmax feature lets a shallow tree separate many genres in a few splits.
    argmax = F.array_position("relative", F.array_max("relative")).cast("double")
    return (
        evidence.join(classes.for_join(), list(MODEL_KEY))
        .withColumn("relative", F.transform("names", relative_evidence))
        .select(
            *REVIEW_KEY,
            array_to_vector(F.array_append("relative", argmax)).alias("features"),
        )
    )


def _review_fold_id() -> Column:
    return F.pmod(F.xxhash64("review_id"), N_FOLDS).cast("int")
