"""Tests that approximate and hashed results stay within their documented error bounds."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest

from reelmood.operators import film_search
from reelmood.operators.facts import trim_entities
from reelmood.operators.film_search import FilmSearch
from reelmood.operators.profiles import compute_film_stats
from reelmood.operators.queries import extract_entity_names
from reelmood.plans import inputs
from reelmood.plans.catalog import prepend_shared_sql
from reelmood.plans.exploration import queries
from reelmood.plans.features.queries import hashed_tfidf
from reelmood.scratch import materialize_with_size
from reelmood.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    frame,
    to_sorted_rows,
    run_sql,
    get_sample_data_dir,
    watched_writes,
    write_tables,
)

ALL_COSINES_SQL = """-- uses: film_entities, query_mentions
    WITH films AS (
        SELECT film_id, entity, num_sents * idf AS weight,
               weight / sqrt(sum(weight ^ 2) OVER (PARTITION BY film_id)) AS unit
        FROM film_entities WHERE idf > 0
    ), asked AS (
        SELECT query_id, entity, idf / sqrt(sum(idf ^ 2) OVER (PARTITION BY query_id)) AS unit
        FROM (SELECT DISTINCT query_id, trim(cleaned) AS entity FROM query_mentions)
        JOIN (SELECT DISTINCT entity, idf FROM film_entities WHERE idf > 0) USING (entity)
    )
    SELECT query_id, film_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 6) DESC, film_id), cosine
    FROM (SELECT query_id, film_id, sum(films.unit * asked.unit) AS cosine
          FROM asked JOIN films USING (entity) GROUP BY ALL)"""


@pytest.fixture(scope="module")
def facts():
    """Return edge-case facts plus one bag whose cardinality exceeds every sketch's capacity."""
    rng = random.Random(8)
    entities = [f"tail {i}" for i in range(40_000)]
    for name, count in {
        "": 2000,
        "just in": 450,
        "borderline": 420,
        "just out": 385,
    }.items():
        entities += [name] * count
    rng.shuffle(entities)
    large_bag = [
        ("train", "pos", rng.randrange(9000), "Large", e, rng.gauss()) for e in entities
    ]
    return generate_edge_case_tables()["genre_mentions"] + large_bag


@pytest.fixture(scope="module")
def data(spark, facts, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), genre_mentions=facts)


@pytest.fixture(scope="module")
def bags(facts):
    grouped = defaultdict(list)
    for split, orientation, review_id, genre, entity, sentiment in facts:
        if genre is not None:
            grouped[split, orientation, genre].append(
                (review_id, entity.strip(), sentiment)
            )
    return grouped


def test_distinct_counts_are_within_five_percent(spark, data, bags):
    rows_by_scope = defaultdict(list)
    for (split, orientation, genre), rows in bags.items():
        rows_by_scope[split, orientation, "genre", genre] += rows
        rows_by_scope[split, orientation, "corpus", "*"] += rows
    estimates = to_sorted_rows(queries.approx_vocabulary_sizes(spark, data))
    assert [row[:4] for row in estimates] == sorted(rows_by_scope)
    for *scope, n_facts, n_entities, n_reviews in estimates:
        review_ids, entities, _ = zip(*rows_by_scope[tuple(scope)])
        assert n_facts == len(review_ids)
        assert n_entities == pytest.approx(len(set(entities)), rel=0.05)
        assert n_reviews == pytest.approx(len(set(review_ids)), rel=0.05)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data, bags):
    estimates = to_sorted_rows(queries.approx_sentiment_quantiles(spark, data))
    assert len(estimates) == 7 * len(bags)
    for *bag_key, pct, n_values, sentiment in estimates:
        values = sorted(row[2] for row in bags[tuple(bag_key)])
        min_rank = bisect.bisect_left(values, sentiment) + 1
        max_rank = bisect.bisect(values, sentiment)
        tolerance = 0.001 * n_values + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n_values * pct / 100 <= max_rank + tolerance


def test_finds_all_frequent_entities_with_counts_within_tolerance(spark, data, bags):
    estimates = {
        row[:4]: row[4:]
        for row in to_sorted_rows(queries.approx_frequent_entities(spark, data))
    }
    assert ("train", "pos", "Large", "just in") in estimates
    for bag_key, rows in bags.items():
        for entity, count in Counter(row[1] for row in rows).items():
            if estimate := estimates.pop((*bag_key, entity), None):
                assert count >= 0.009 * len(rows)
                assert estimate == (
                    len(rows),
                    pytest.approx(count, abs=0.001 * len(rows)),
                )
            else:
                assert count < 0.01 * len(rows)
    assert not estimates


def test_hashed_tfidf_has_balanced_buckets_and_correct_weights(spark, data, facts):
    actual = to_sorted_rows(hashed_tfidf(spark, data))
    bucket_by_entity = {row[3]: row[5] for row in actual}
    bucket_sizes = Counter(bucket_by_entity.values())
    assert (
        set(bucket_sizes) == set(range(1024))
        and max(bucket_sizes.values()) < 2 * len(bucket_by_entity) / 1024
    )

    counts = Counter((row[:2], row[3], row[4]) for row in facts if row[3] is not None)
    genres = defaultdict(set)
    tf_by_bucket = defaultdict(Counter)
    for (corpus, genre, entity), tf in counts.items():
        genres[corpus].add(genre)
        tf_by_bucket[corpus, bucket_by_entity[entity]][genre] += tf
    expected = []
    for (corpus, genre, entity), tf in counts.items():
        bucket = bucket_by_entity[entity]
        tf_by_genre = tf_by_bucket[corpus, bucket]
        idf = math.log((len(genres[corpus]) + 1) / (len(tf_by_genre) + 1))
        expected.append(
            (
                *corpus,
                genre,
                entity,
                tf,
                bucket,
                tf_by_genre[genre],
                tf_by_genre[genre] * idf,
            )
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_film_search_matches_exact_top_k_for_short_and_long_queries(spark, scale):
    exact_rows = to_sorted_rows(
        run_sql(get_sample_data_dir(scale), prepend_shared_sql(ALL_COSINES_SQL))
    )
    actual_df = queries.approx_query_films(spark, get_sample_data_dir(scale))
    assert_same_rows(actual_df, [row for row in exact_rows if row[2] <= 5])


def test_film_search_with_salting_matches_exact_top_k(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(film_search, "FILMS_PER_SALT", 2)
    reviews_df = read_table(spark, awkward_dir, "annotated_reviews")
    stats = compute_film_stats(reviews_df, inputs.labels(spark, awkward_dir))
    query_entities_df = trim_entities(
        extract_entity_names(read_table(spark, awkward_dir, "query_texts"))
    )
    exact_rows = to_sorted_rows(
        run_sql(awkward_dir, prepend_shared_sql(ALL_COSINES_SQL))
    )
    assert exact_rows
    assert_same_rows(
        FilmSearch(stats, query_entities_df).nearest(3),
        [row for row in exact_rows if row[2] <= 3],
    )


def test_film_candidates_scale_linearly_when_most_pairs_share_entities(spark):
    def count_candidates(n_films):
        rng = random.Random(3)

        def sample_entities(film_id):
            cast = [f"actor {film_id // 8} {n}" for n in rng.sample(range(6), 4)]
            return cast + [f"common {n}" for n in rng.sample(range(8), 4)]

        film_rows = [
            (film_id, entity, 1)
            for film_id in range(n_films)
            for entity in sample_entities(film_id)
        ]
        query_rows = [
            (film_id, entity)
            for film_id in range(n_films)
            for entity in sample_entities(film_id)
        ]
        stats = materialize_with_size(
            frame(spark, film_rows, "film_id int, entity string, num_sents long")
        )
        search = FilmSearch(
            stats, frame(spark, query_rows, "query_id long, entity string")
        )
        return search.candidates(5).count()

    assert 5 * 2000 <= count_candidates(2000) <= 11 * count_candidates(200)


@pytest.mark.parametrize("terms_per_block", [100, 10_000])
def test_film_search_does_not_materialize_pairs_when_all_films_tie(
    spark, monkeypatch, terms_per_block
):
    monkeypatch.setattr(film_search, "TERMS_PER_BLOCK", terms_per_block)
    film_rows = [(film_id, f"entity {film_id % 2}", 1) for film_id in range(300)]
    query_rows = [(query_id, f"entity {query_id % 2}") for query_id in range(200)]
    stats = materialize_with_size(
        frame(spark, film_rows, "film_id int, entity string, num_sents long")
    )
    written_row_counts = []
    with watched_writes(lambda df: written_row_counts.append(df.count())):
        actual_df = FilmSearch(
            stats, frame(spark, query_rows, "query_id long, entity string")
        ).nearest(3)
    expected = [
        (query_id, query_id % 2 + 2 * n, n + 1, 1.0)
        for query_id in range(200)
        for n in range(3)
    ]
    assert_same_rows(actual_df, expected)
    assert max(written_row_counts) <= len(film_rows)
