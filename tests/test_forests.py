"""Tests for BagForest: feature parity with MLlib, prediction invariants, persistence and tuning."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer

from reelmood.jobs.classification import (
    classify_texts,
    classify_with_forest,
    evaluate_forest,
    get_forest_model_path,
    tune_forest,
)
from reelmood.models.bag_forest import BagForest, ForestSettings
from reelmood.models.vocabulary import compute_split_counts, compute_training_counts
from reelmood.plans import inputs
from reelmood.plans.classifiers.queries import classify_queries_forest
from reelmood.sources.tables import read_table
from tests.awkward_data import START, base64_payload
from tests.planted_data import GENRES, generate_genre_facts
from tests.support import (
    assert_same_rows,
    frame,
    records,
    to_sorted_rows,
    run_sql,
    write_tables,
)


def build_entity_bags(facts):
    bags = defaultdict(list)
    for _, orientation, _, genre, entity, _ in facts:
        if orientation == "pos" and genre:
            bags[genre].append(entity)
    return bags


def compute_mllib_tfidf(spark, train_bags, bags, min_share=0.01, min_df=1):
    """Return each bag's TF-IDF weights by entity, using MLlib's CountVectorizer and IDF."""
    schema = "genre string, entities array<string>"
    vectorizer = CountVectorizer(
        inputCol="entities", outputCol="tf", minTF=min_share, minDF=min_df
    )
    stages = [vectorizer, IDF(inputCol="tf", outputCol="tfidf")]
    model = Pipeline(stages=stages).fit(frame(spark, train_bags.items(), schema))
    vocabulary = model.stages[0].vocabulary
    return {
        row.genre: {
            vocabulary[index]: row.tfidf[int(index)] for index in row.tf.indices
        }
        for row in model.transform(frame(spark, bags.items(), schema)).collect()
    }


def test_forest_features_match_mllib_tfidf(spark):
    facts = generate_genre_facts()
    bags = {
        split: build_entity_bags(x for x in facts if x[0] == split)
        for split in ("train", "test")
    }
    expected = {
        split: compute_mllib_tfidf(spark, bags["train"], bags[split]) for split in bags
    }
    feature_names = sorted(set().union(*expected["train"].values()))

    counts, train_counts = compute_split_counts(frame(spark, facts, "genre_mentions"))
    features_df = BagForest.fit(train_counts)[0].features.describe(
        counts, ["split", "genre"]
    )
    actual = features_df.filter("orientation = 'pos'").collect()
    assert len(actual) == 9
    for bag in actual:
        weights = expected[bag.split][bag.genre]
        assert {term.entity: term.tfidf for term in bag.terms} == pytest.approx(weights)
        assert list(bag.features) == pytest.approx(
            [weights.get(name, 0) for name in feature_names]
        )


def test_reloaded_forest_predicts_identically_and_logs_dropped_entities(
    spark, out, caplog
):
    bags = {
        "Fable": ["wolf"] * 200 + ["movie"] * 9 + ["rare"],
        "Farce": ["movie", "joke", "zany"],
    }
    facts = [
        ("train", "pos", 1, genre, entity, 0.0)
        for genre in bags
        for entity in bags[genre]
    ]
    query_entities = [
        ["Wolf!", "wolf", "movie", "rare", "zany", None],
        [],
        ["joke"],
        ["Joke"],
    ]
    query_entities.append(["wolf", *("x" * length for length in range(1, 101))])
    rows = [
        (n, 0, START, None, [(x, None) for x in names])
        for n, names in enumerate(query_entities)
    ]
    texts_df = frame(spark, rows, "query_texts")

    counts = compute_training_counts(frame(spark, facts, "genre_mentions"))
    forest, _ = BagForest.fit(counts, ForestSettings(vocabulary_size=4))
    forest.save(out)
    with caplog.at_level("INFO", "reelmood"):
        actual = to_sorted_rows(classify_texts(BagForest.load(spark, out), texts_df))
    assert_same_rows(classify_texts(forest, texts_df), actual, tolerance=0)

    first_query_features = [
        ("movie", 0.0),
        ("rare", math.log(3)),
        ("wolf", math.log(1.5)),
    ]
    expected_features = [first_query_features, [], *[[("joke", math.log(1.5))]] * 2, []]
    assert_same_rows([(row[0], row[2]) for row in actual], enumerate(expected_features))
    assert all(sum(raw for _, raw in row[3]) == pytest.approx(20) for row in actual)
    assert actual[1][3] == actual[4][3] and actual[2][3] == actual[3][3]
    assert (
        "outside the vocabulary: orientation=pos n_entities=1 n_mentions=1"
        in caplog.text
    )
    assert (
        "n_kept=5 n_outside_vocabulary=101 n_below_floor=1 n_bags_emptied=1"
        in caplog.text
    )


def test_tuning_cross_validates_and_saves_best_thresholds(spark, out):
    facts = [*generate_genre_facts(), ("train", "neg", -1, "Farce", "movie", 0.0)]
    trials = records(
        tune_forest(frame(spark, facts, "genre_mentions"), out, min_dfs=[2])
    )
    train_facts = [fact for fact in facts if fact[0] == "train"]
    for min_share in (0.0, 0.01):
        matching_trials = [
            x
            for x in trials
            if (x["orientation"], x["min_share"]) == ("pos", min_share)
        ]
        train_bags = build_entity_bags(fact for fact in train_facts if fact[2] % 3 != 1)
        validation_bags = build_entity_bags(
            fact for fact in train_facts if fact[2] % 3 == 1
        )
        weights = compute_mllib_tfidf(
            spark, train_bags, validation_bags, min_share, min_df=2
        )
        assert {
            x["genre"]: x["weight"] for x in matching_trials if x["fold"] == 1
        } == pytest.approx(
            {genre: sum(terms.values()) for genre, terms in weights.items()}
        )
        accuracy = sum(x["genre"] == x["predicted_genre"] for x in matching_trials) / 12
        assert [x["accuracy"] for x in matching_trials] == pytest.approx(
            [accuracy] * 12
        )

    assert_same_rows(
        [trial for trial in trials if trial["orientation"] == "neg"],
        [
            ("neg", share, 2, 2, "Farce", 0.0, None, 0.0, share == 0)
            for share in (0.0, 0.01)
        ],
    )
    best_trial = min(
        trials,
        key=lambda x: (x["orientation"] != "pos", -x["accuracy"], x["min_share"]),
    )
    saved_settings = BagForest.load(
        spark, get_forest_model_path(out, "pos")
    ).features.settings
    assert best_trial["is_best"] and (
        saved_settings.min_percent,
        saved_settings.min_df,
    ) == (100 * best_trial["min_share"], 2)


def test_forest_ranks_three_distinct_genres_for_every_query(spark, awkward_dir):
    result = classify_queries_forest(spark, awkward_dir).toArrow()
    rankings = defaultdict(list)
    for query_id, orientation, rank, genre, raw, share in to_sorted_rows(result):
        assert share == pytest.approx(1 - raw / 20)
        rankings[query_id, orientation].append((rank, -raw, genre))

    query_ids = to_sorted_rows(
        run_sql(awkward_dir, "SELECT DISTINCT query_id FROM query_texts")
    )
    assert set(rankings) == {
        (query_id, orientation)
        for (query_id,) in query_ids
        for orientation in ("pos", "neg")
    }
    for ranking in rankings.values():
        ranks, negated_votes, genres = zip(*ranking)
        assert ranks == (1, 2, 3) and len(set(genres)) == 3
        assert ranking == sorted(ranking, key=lambda entry: entry[1:])
        assert 0 < -sum(negated_votes) <= 20 + 1e-9
    # Query 50 has no entities and query 51 has only an out-of-vocabulary one, so their bags match.
    assert rankings[50, "pos"] == rankings[51, "pos"]
    assert_same_rows(classify_queries_forest(spark, awkward_dir), result, tolerance=0)


def test_saturated_forest_predicts_genre_from_query_entities(spark, tmp_path):
    def make_entities(genre):
        return [f"{genre.lower()} {letter}" for letter in "abcdef"]

    indexed_genres = list(enumerate(GENRES))
    data_dir = write_tables(
        tmp_path,
        annotated_reviews=[
            ("train", "pos", i, [(entity, 0.0) for entity in make_entities(genre)] * 50)
            for i, genre in indexed_genres
        ],
        label_rows=[
            (i, "train", "pos", i, None, base64_payload([genre]))
            for i, genre in indexed_genres
        ],
        query_texts=[
            (
                i,
                i,
                START,
                None,
                [(entity.upper(), None) for entity in make_entities(genre)],
            )
            for i, genre in indexed_genres
        ],
    )
    predictions_df = classify_with_forest(
        read_table(spark, data_dir, "annotated_reviews"),
        inputs.labels(spark, data_dir),
        read_table(spark, data_dir, "query_texts"),
        settings=ForestSettings(saturate=True),
        k=1,
    )
    assert_same_rows(predictions_df.select("query_id", "genre"), indexed_genres)


def test_reloaded_saturated_forest_classifies_held_out_bags(spark, out):
    facts = generate_genre_facts()
    settings = ForestSettings(saturate=True)
    rows = records(
        evaluate_forest(frame(spark, facts, "genre_mentions"), out, settings)
    )
    bag_sizes = Counter((row[0], row[3]) for row in facts if row[1] == "pos" and row[3])
    assert {(row["split"], row["genre"]): row["bag_size"] for row in rows} == bag_sizes
    assert {row["predicted_genre"] for row in rows} == set(GENRES)
    assert {(row["split"], row["accuracy"]) for row in rows} == {
        ("train", 1.0),
        ("test", 0.8),
    }
