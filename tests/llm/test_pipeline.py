"""Tests for pipeline stages, and for queries with empty input, shuffle loss or no broadcasts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import corpus_pipeline
from reelmood import scratch
from reelmood.llm import queries
from reelmood.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from reelmood.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    generate_synthetic_language_text,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    frame,
    records,
    get_sample_data_dir,
    run_concurrently,
)

QUERIES = (
    queries.encode_documents,
    queries.judge_quality,
    queries.extract_articles,
    queries.count_document_tokens,
    queries.shard_documents,
    queries.mix_documents,
    queries.identify_document_languages,
    queries.remove_repeated_passages,
    queries.group_near_duplicates,
    queries.search_embeddings,
    corpus_pipeline.run,
)
SYLLABLES = {"en": "ka lo mi ne ru sa te fi", "de": "bri dos gan pel vut zor hem"}


def make_document(doc_id, text, lang="en", source="src0"):
    return doc_id, text, lang, source, len(text or "")


def generate_clean_text(seed, n_words=120, lang="en"):
    return generate_synthetic_language_text(SYLLABLES[lang], n_words, seed)


def test_each_stage_handles_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    lang_source_pairs = [("en", "src0")] * 17 + [("de", "src0")] * 2 + [("en", "src1")]
    clean_docs = [
        make_document(n, generate_clean_text(n, lang=pair[0]), *pair)
        for n, pair in enumerate(lang_source_pairs * 10)
    ]
    repeated_passages = [" ".join(words(generate_clean_text(n))[10:70]) for n in (2, 3)]
    defective_docs = [
        make_document(300, generate_synthetic_language_text("αβ γδ εζ", 100, 0), None),
        make_document(301, None),
        make_document(302, generate_clean_text(0)),
        make_document(303, generate_clean_text(1) + " kalo"),
        make_document(304, f"{generate_clean_text(304)}\n{repeated_passages[0]}", None),
        make_document(305, " ".join(repeated_passages)),
    ]
    data_dir = write_corpus(tmp_path, documents=clean_docs + defective_docs)

    results = []
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir))
        results.append(records(docs_df))
    language_filtered, deduplicated, passages_removed, mixed, encoded = results

    assert sorted(row["doc_id"] for row in language_filtered) == [
        *range(200),
        302,
        303,
        304,
        305,
    ]
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(200), 304, 305]
    assert_same_rows(
        passages_removed, [*clean_docs, make_document(304, generate_clean_text(304))]
    )
    mix_counts = Counter((row["lang"], row["source"]) for row in mixed)
    assert mix_counts == {("en", "src1"): 20, ("en", "src0"): 129, ("de", "src0"): 32}
    assert_same_rows(
        [(row["doc_id"], row["decoded_sha256"]) for row in encoded],
        [(row["doc_id"], sha256(row["text"].encode()).hexdigest()) for row in mixed],
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), encoded)


def test_every_stage_handles_nulls_duplicates_and_extra_columns(spark):
    rows = [
        make_document(n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_clean_text(0, 50_000)])
    ]
    rows += [(None, generate_clean_text(1), None, None, None), (None,) * 5]
    rows += [make_document(99, generate_clean_text(2))] * 2
    docs_df = with_conflicting_columns(frame(spark, rows, TABLE_SCHEMAS["documents"]))
    stages = dict(corpus_pipeline.STAGES)
    results = run_concurrently(
        lambda name: records(stages[name](spark, docs_df, "")), stages
    )
    *filtered, encoded = results.values()
    assert all(tuple(result[0]) == DOCUMENT_COLUMNS for result in filtered)
    assert len(encoded) == len(rows)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    assert not any(
        run_concurrently(
            lambda query: query(spark, data_dir).collect(), QUERIES
        ).values()
    )


def test_results_are_unchanged_when_shuffle_output_is_lost(spark):
    def run_queries():
        return run_concurrently(
            lambda query: query(spark, get_sample_data_dir("sf0.001")).toArrow(),
            QUERIES,
        )

    baseline = run_queries()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_queries)
        # Simulate executor loss the way Spark records it. A stage gets at most four attempts.
        for _ in range(3):
            time.sleep(2)
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
    for query, result in future.result().items():
        assert_same_rows(result, baseline[query])


def test_results_are_unchanged_when_broadcast_joins_are_disabled(
    spark, monkeypatch, configure
):
    def run_queries():
        join_queries = (
            queries.extract_articles,
            queries.group_near_duplicates,
            corpus_pipeline.run,
        )
        return run_concurrently(
            lambda query: query(spark, get_sample_data_dir("sf0.001")).toArrow(),
            join_queries,
        )

    baseline = run_queries()
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "TASK_BYTES", 30 * joins.ROW_BYTES)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    for query, result in run_queries().items():
        assert_same_rows(result, baseline[query])
