"""Train genre classifiers, save them and apply them to queries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.models import bayes_evaluation, forest_tuning
from reelmood.models.bag_forest import (
    N_TREES,
    BagForest,
    ForestSettings,
    summarize_dropped_entities,
)
from reelmood.models.bayes import BayesModel
from reelmood.models.genre_index import decode_genres, encode_genres, fit_genre_index
from reelmood.models.metrics import with_bag_metrics
from reelmood.models.storage import ModelFolder
from reelmood.models.vocabulary import (
    MODEL_KEY,
    VOCABULARY_SIZE,
    compute_split_counts,
    compute_training_counts,
    filter_train_split,
)
from reelmood.operators.facts import join_labels, to_facts
from reelmood.operators.labels import explode_label_genres
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.queries import extract_entity_names, compute_salient_query_stats
from reelmood.reporting import log_report
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import materialize, materialize_with_size, scratch_scope
from reelmood.sources.stages import ScopeFilter, filter_by_scope
from reelmood.sources.workspace import Workspace


@scratch_scope()
def train_bayes(
    facts: DataFrame,
    out: str,
    orientation: ScopeFilter = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> BayesModel:
    """Fit Naive Bayes on the training facts, save it, and return the reloaded model."""
    scoped_facts = filter_by_scope(facts, orientation=orientation)
    BayesModel.from_facts(scoped_facts, vocabulary_size).save(get_bayes_model_path(out))
    return BayesModel.load(facts.sparkSession, get_bayes_model_path(out))


def tune_bayes(
    facts: DataFrame, out: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Cross-validate the minimum frequencies, save the best model, and return all accuracies."""
    results, best_model = bayes_evaluation.tune(facts, vocabulary_size=vocabulary_size)
    best_model.save(get_bayes_model_path(out))
    return results


def get_bayes_model_path(out: str) -> str:
    """Return the path of the Naive Bayes model in the output directory."""
    return f"{out}/models/bayes"


def classify_with_bayes(
    facts: DataFrame,
    texts: DataFrame,
    lemmatizer: Lemmatizer | None,
    orientation: ScopeFilter = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    k: int = 9,
) -> DataFrame:
    """Fit Naive Bayes, log training F1, and predict the top `k` genres per annotated query."""
    counts = compute_training_counts(
        filter_by_scope(facts, orientation=orientation)
    ).frame
    model = BayesModel.fit(counts, vocabulary_size=vocabulary_size)
    train_metrics = with_bag_metrics(
        bayes_evaluation.classify_bags(model, counts), MODEL_KEY
    )
    log_report("training bags", train_metrics.select(*MODEL_KEY, "f1").distinct())
    return predict_top_genres(model, texts, lemmatizer, k)


def predict_top_genres(
    model: BayesModel, texts: DataFrame, lemmatizer: Lemmatizer | None, k: int = 9
) -> DataFrame:
    """Predict the top `k` genres for each annotated query from its salient entities."""
    salient_entities = compute_salient_query_stats(texts, lemmatizer).select(
        "query_id", "entity"
    )
    predictions = model.predict(salient_entities, ["query_id"], k, rank_by="raw")
    return predictions.select(
        "query_id", "orientation", "genre", "rank", "raw", "probability"
    )


@scratch_scope()
def train_forest(
    facts: DataFrame,
    out: str,
    orientation: ScopeFilter = None,
    settings: ForestSettings = ForestSettings(),
) -> BagForest:
    """Fit a random forest on the training facts, save it, and return the reloaded model."""
    counts = compute_training_counts(filter_by_scope(facts, orientation=orientation))
    forest, bags = BagForest.fit(counts, settings)
    log_report("entities of the training bags", summarize_dropped_entities(bags))
    forest.save(get_forest_model_path(out))
    return BagForest.load(facts.sparkSession, get_forest_model_path(out))


def tune_forest(
    facts: DataFrame,
    out: str,
    orientation: ScopeFilter = None,
    min_percents: Sequence[float] = forest_tuning.MIN_PERCENT_GRID,
    min_dfs: Sequence[int] = forest_tuning.MIN_DF_GRID,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate the thresholds, save each orientation's best forest, and return all trials."""
    scoped_facts = filter_by_scope(facts, orientation=orientation)
    results, best_models = forest_tuning.tune(
        scoped_facts, min_percents, min_dfs, settings
    )
    for tuned_orientation, forest in best_models.items():
        forest.save(get_forest_model_path(out, tuned_orientation))
    return results


def get_forest_model_path(out: str, tuned_orientation: str | None = None) -> str:
    """Return the path of the default forest, or of the forest tuned for the given orientation."""
    return (
        f"{out}/models/tuned_forests/{tuned_orientation}"
        if tuned_orientation
        else f"{out}/models/forest"
    )


def classify_texts(forest: BagForest, texts: DataFrame, k: int = 3) -> DataFrame:
    """Return the `features` and top `k` `genres` of each annotated text using a trained forest."""
    bags = forest.describe_names(extract_entity_names(texts, "text_id"), "text_id")
    log_report("entities of the texts", summarize_dropped_entities(bags))
    features = F.transform("terms", lambda term: term.dropFields("feature_no"))
    return forest.forests.rank(bags, k).select(
        "text_id",
        *MODEL_KEY,
        features.alias("features"),
        F.col("ranking").alias("genres"),
    )


def classify_with_forest(
    reviews: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    orientation: ScopeFilter = None,
    settings: ForestSettings = ForestSettings(),
    k: int = 3,
) -> DataFrame:
    """Fit a forest on the reviews, log training accuracy, and predict each query's top genres.

    `share` is 1 minus the genre's fraction of the tree votes.
    """
    deduplicated_labels = labels.withColumn("genres", F.array_distinct("genres"))
    facts = to_facts(
        join_labels(
            filter_by_scope(reviews, orientation=orientation), deduplicated_labels
        )
    )
    forest, train_bags = BagForest.fit(compute_training_counts(facts), settings)
    is_correct = (F.col("predicted_genre") == F.col("genre")).cast("int")
    predictions_by_model = forest.forests.predict(train_bags).groupBy(*MODEL_KEY)
    log_report(
        "training bags", predictions_by_model.agg(F.avg(is_correct).alias("accuracy"))
    )

    query_bags = forest.describe_names(extract_entity_names(texts), "query_id")
    log_report("entities of the queries", summarize_dropped_entities(query_bags))
    ranked = forest.forests.rank(query_bags, k).select(
        "query_id", *MODEL_KEY, F.posexplode_outer("ranking").alias("place", "best")
    )
    share = (1 - F.col("best.raw") / N_TREES).alias("share")
    rank = (F.col("place") + 1).alias("rank")
    return ranked.select("query_id", *MODEL_KEY, rank, "best.*", share)


def evaluate_forest(
    facts: DataFrame, out: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and save a forest, then classify the bags of both splits with the reloaded model."""
    counts, train_counts = compute_split_counts(facts)
    with scratch_scope():
        BagForest.fit(train_counts, settings)[0].save(get_forest_model_path(out))
    forest = BagForest.load(facts.sparkSession, get_forest_model_path(out))
    bags = forest.features.describe(counts, ["split", "genre"])
    log_report("entities of the bags", summarize_dropped_entities(bags))
    return with_bag_metrics(forest.forests.predict(bags)).select(
        "split", *MODEL_KEY, "genre", "bag_size", "predicted_genre", "accuracy"
    )


def index_genres(labels: DataFrame, out: str) -> DataFrame:
    """Fit and save a genre index, encode all labels with it, and decode them again.

    Genres not seen in training get a null `genre_id`. All of them are written to the
    `unseen_genres` table and logged as errors.
    """
    label_genres = materialize(
        explode_label_genres(labels).select(*REVIEW_KEY, "genre")
    )
    fitted_index = materialize_with_size(
        fit_genre_index(filter_train_split(label_genres), F.count("*"))
    )
    path = f"{out}/models/genre_index"
    with ModelFolder(labels.sparkSession, path).saving() as folder:
        folder.write("classes", fitted_index.frame)
    saved_index = ModelFolder.open(labels.sparkSession, path).read("classes")

    encoded = encode_genres(label_genres, fitted_index)
    unseen_genres = (
        encoded.filter(F.col("genre_id").isNull()).groupBy(*MODEL_KEY, "genre").count()
    )
    stored_unseen = Workspace(labels.sparkSession, out).unseen_genres.write(
        unseen_genres
    )
    log_report("genre unseen in training", stored_unseen, logging.ERROR)
    decoded = decode_genres(encoded, saved_index, "decoded_genre")
    return decoded.select(*REVIEW_KEY, "genre", "genre_id", "decoded_genre")
