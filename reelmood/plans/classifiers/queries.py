"""Naive Bayes, random forests and logistic regression over entities."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs import classification
from reelmood.models import bayes_evaluation
from reelmood.models.bag_forest import ForestSettings
from reelmood.models.bayes import BayesModel
from reelmood.models.orientation import predict_orientation
from reelmood.models.review_forest import classify_held_out_reviews
from reelmood.operators.facts import trim_entities
from reelmood.operators.queries import extract_entity_names
from reelmood.plans import inputs
from reelmood.scratch import create_scratch_folder
from reelmood.sources.tables import read_table


def classify_queries_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each query's top nine genres from its salient entities with Naive Bayes.

    There is one model per orientation, trained on one bag per genre. A query with no in-vocabulary
    entities falls back to the prior. Metrics on the training bags are logged.
    """
    return classification.classify_with_bayes(
        inputs.facts(spark, data_dir),
        read_table(spark, data_dir, "query_texts"),
        inputs.lemmatizer(spark, data_dir),
    )


def train_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the Naive Bayes model, and return its parameters.

    Returns one row per observed genre and entity pair. All other vocabulary entities use the
    genre's `theta_absent`.
    """
    model = classification.train_bayes(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )
    return model.parameters()


def evaluate_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bag's genre with Naive Bayes, and report accuracy and weighted F1 per corpus.

    Only the test corpora measure generalization; the training corpora show whether the genres are
    separable at all.
    """
    return bayes_evaluation.evaluate_on_bags(inputs.facts(spark, data_dir))


def bayes_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-genre precision and recall of Naive Bayes on individual held-out reviews.

    A prediction is correct if it matches any of the review's genres.
    """
    return bayes_evaluation.evaluate_on_reviews(inputs.facts(spark, data_dir))


def tune_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy of each pair of minimum frequencies, flagging the best.

    Reviews are split into three folds by id. The model is refitted on all training facts with the
    best parameters and saved.
    """
    return classification.tune_bayes(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )


def score_queries_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's score and share for every genre, without IDF weighting its entities.

    Entities are cleaned but not lemmatized, trimmed or filtered by salience.
    """
    model = BayesModel.from_facts(inputs.facts(spark, data_dir))
    query_entities = extract_entity_names(read_table(spark, data_dir, "query_texts"))
    return model.score_shares(query_entities, ["query_id"])


def explain_genre_predictions(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the `k` entities that most favour each query's predicted genre over the runner-up.

    An entity's `margin` is its contribution to the score difference between the two. Queries with
    no in-vocabulary entities produce no rows.
    """
    model = BayesModel.from_facts(inputs.facts(spark, data_dir))
    query_entities = trim_entities(
        extract_entity_names(read_table(spark, data_dir, "query_texts"))
    )
    return model.explain(query_entities, ["query_id"], k)


def impute_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a genre for every archived review whose label lookup failed.

    The genre `NA` is excluded from training. `n_entities` is the number of in-vocabulary entities
    used for the prediction.
    """
    return bayes_evaluation.impute_genres(inputs.facts(spark, data_dir))


def classify_queries_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each query's top three genres with a random forest trained on one bag per genre.

    The bags are rebuilt from the stored annotations and labels. `raw` is the genre's vote total
    across the 20 trees.
    """
    return classification.classify_with_forest(
        read_table(spark, data_dir, "annotated_reviews"),
        inputs.labels(spark, data_dir),
        read_table(spark, data_dir, "query_texts"),
    )


def evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bag's genre with a saved and reloaded forest, and report accuracy per corpus."""
    return classification.evaluate_forest(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )


def evaluate_saturated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest with saturating weights, so it handles bags smaller than a full genre."""
    facts = inputs.facts(spark, data_dir)
    settings = ForestSettings(saturate=True)
    return classification.evaluate_forest(facts, create_scratch_folder(spark), settings)


def classify_texts_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's top three genres with a forest that is trained once, saved and reloaded.

    Returns one row per text and orientation. `features` lists the selected entities with their
    TF-IDF: in-vocabulary entities that make up at least 1% of the text's distinct entities.
    """
    forest = classification.train_forest(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )
    return classification.classify_texts(
        forest, read_table(spark, data_dir, "query_texts")
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forest over pairs of minimum frequencies, flagging the best pair.

    Returns the prediction for every held-out bag under each pair. Training reviews are split into
    three folds by id. `weight` is the sum of a bag's features, and `accuracy` is the pair's mean
    across folds. The model is refitted with the best parameters and saved.
    """
    return classification.tune_forest(
        inputs.facts(spark, data_dir), create_scratch_folder(spark)
    )


def review_genre_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out review's genre with a random forest trained on individual reviews.

    `hit` is true if the prediction matches any of the review's genres.
    """
    return classify_held_out_reviews(inputs.facts(spark, data_dir))


def predict_review_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out review is positive, using only its mentions."""
    return predict_orientation(read_table(spark, data_dir, "annotated_reviews"))
