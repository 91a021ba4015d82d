"""Tests for the DataFrame-based Naive Bayes model: MLlib parity and persistence."""

import random
from collections import Counter

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer
from pyspark.sql import functions as F

from reelmood.jobs.classification import (
    get_bayes_model_path,
    classify_with_bayes,
    tune_bayes,
)
from reelmood.models.bayes import BayesModel
from reelmood.models.metrics import with_bag_metrics
from reelmood.models.storage import ModelFolder
from reelmood.models.vocabulary import fit_vocabulary, compute_training_counts
from reelmood.operators import ordering
from reelmood.sources.tables import read_table
from tests.support import assert_same_rows, frame


def generate_random_bags(seed: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    return {
        f"genre{i}": [f"e{int(rng.expovariate(0.2)) + i}" for _ in range(30 * i)]
        for i in range(1, 6)
    }


def make_facts_df(spark, bags):
    rows = [
        ("train", "pos", 1, genre, entity, 0.0)
        for genre in bags
        for entity in bags[genre]
    ]
    return frame(spark, rows, "genre_mentions")


def counts_of(spark, bags):
    return compute_training_counts(make_facts_df(spark, bags)).frame


@pytest.mark.parametrize("min_tf, min_df, smoothing", [(1, 1, 1.0), (3, 2, 0.5)])
def test_saved_model_scores_match_mllib(spark, out, min_tf, min_df, smoothing):
    train_bags = generate_random_bags(1)
    test_bags = generate_random_bags(2)
    schema = "genre string, entities array<string>"
    mllib_model = Pipeline(
        stages=[
            StringIndexer(inputCol="genre", outputCol="label"),
            CountVectorizer(
                inputCol="entities", outputCol="tf", minTF=min_tf, minDF=min_df
            ),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(smoothing=smoothing),
        ]
    ).fit(frame(spark, train_bags.items(), schema))
    genres = mllib_model.stages[0].labels
    expected = [
        (row.genre, genre, float(raw), float(probability))
        for row in mllib_model.transform(
            frame(spark, test_bags.items(), schema)
        ).collect()
        for genre, raw, probability in zip(genres, row.rawPrediction, row.probability)
    ]

    model = BayesModel.fit(
        counts_of(spark, train_bags), min_tf=min_tf, min_df=min_df, smoothing=smoothing
    )
    model.save(out)
    bags_df = counts_of(spark, test_bags).withColumnRenamed("genre", "bag")
    actual_df = BayesModel.load(spark, out).predict(bags_df, ["bag"], k=5)
    assert_same_rows(actual_df.select("bag", "genre", "raw", "probability"), expected)


@pytest.mark.parametrize("max_window_rows", [0, 10**6])
@pytest.mark.parametrize("size", [7, 24, 1000])
def test_vocabulary_is_truncated_by_count_then_name(
    spark, monkeypatch, max_window_rows, size
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", max_window_rows)
    bags = generate_random_bags(1)
    totals = Counter(entity for entities in bags.values() for entity in entities)
    expected = sorted(totals, key=lambda entity: (-totals[entity], entity))[:size]
    vocabulary_df = fit_vocabulary(
        compute_training_counts(make_facts_df(spark, bags)), size
    )
    assert_same_rows(vocabulary_df.select("vocab_index", "entity"), enumerate(expected))


def test_vocabulary_truncation_logs_dropped_counts(spark, caplog):
    counts_df = counts_of(spark, {"a": ["x"] * 5 + ["y"] * 2, "b": ["y", "z"]})
    BayesModel.fit(counts_df, vocabulary_size=3)
    assert not caplog.text
    BayesModel.fit(counts_df, vocabulary_size=1)
    assert "outside the vocabulary: orientation=pos" in caplog.text
    assert "n_entities=2 n_mentions=4" in caplog.text


def test_min_tf_does_not_filter_query_entities(spark):
    model = BayesModel.fit(counts_of(spark, {"a": ["x"] * 5, "b": ["y"] * 5}), min_tf=5)
    predictions_df = model.classify(
        frame(spark, [(1, "y")], "query_id long, entity string"), ["query_id"]
    )
    assert_same_rows(predictions_df.select("genre", "n_entities"), [("b", 1)])


def test_likelihoods_sum_to_one_over_truncated_vocabulary(spark):
    model = BayesModel.fit(
        counts_of(spark, generate_random_bags(1)), vocabulary_size=12
    )
    absent_mass = (12 - F.count("*")) * F.exp(F.first("theta_absent"))
    totals_df = (
        model.parameters().groupBy("genre").agg(F.sum(F.exp("theta")) + absent_mass)
    )
    assert_same_rows(totals_df, [(genre, 1.0) for genre in generate_random_bags(1)])


def test_save_overwrites_existing_model(spark, out):
    BayesModel.fit(counts_of(spark, generate_random_bags(1))).save(out)
    new_model = BayesModel.fit(counts_of(spark, {"a": ["x"], "b": ["x", "y"]}))
    new_model.save(out)
    assert_same_rows(BayesModel.load(spark, out).parameters(), new_model.parameters())


def test_load_fails_after_interrupted_save(spark, out):
    BayesModel.fit(counts_of(spark, generate_random_bags(1))).save(out)
    with pytest.raises(OSError), ModelFolder(spark, out).saving():
        raise OSError("disk full")
    with pytest.raises(FileNotFoundError):
        BayesModel.load(spark, out)


def test_tuning_saves_best_model_refit_on_full_training_set(spark, awkward_dir, out):
    facts_df = read_table(spark, awkward_dir, "genre_mentions").filter(
        "orientation = 'neg'"
    )
    best_trial = tune_bayes(facts_df, out).filter("is_best").first()
    counts_df = compute_training_counts(facts_df).frame
    refit_model = BayesModel.fit(
        counts_df, min_tf=best_trial.min_tf, min_df=best_trial.min_df
    )
    saved_model = BayesModel.load(spark, get_bayes_model_path(out))
    assert_same_rows(saved_model.parameters(), refit_model.parameters())


def test_classifying_single_orientation_logs_training_metrics(
    spark, awkward_dir, caplog
):
    facts_df = read_table(spark, awkward_dir, "genre_mentions")
    texts_df = read_table(spark, awkward_dir, "query_texts")
    with caplog.at_level("INFO", "reelmood"):
        predictions_df = classify_with_bayes(
            facts_df, texts_df, None, orientation="neg"
        )
    assert {row.orientation for row in predictions_df.collect()} == {"neg"}
    assert "training bags: orientation=neg f1=" in caplog.text


def test_bag_metrics_match_mllib(spark):
    predicted = [0, 1, 1, 1, 4, 0, 7, 6, 8]
    rows = [
        ("train", "pos", float(genre), float(prediction))
        for genre, prediction in enumerate(predicted)
    ]
    schema = "split string, orientation string, genre double, predicted_genre double"
    predictions_df = frame(spark, rows, schema)
    metrics = with_bag_metrics(predictions_df).first()
    for metric in ("accuracy", "f1"):
        evaluator = MulticlassClassificationEvaluator(
            predictionCol="predicted_genre", labelCol="genre", metricName=metric
        )
        assert metrics[metric] == pytest.approx(evaluator.evaluate(predictions_df))
