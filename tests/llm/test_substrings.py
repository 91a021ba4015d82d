"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from reelmood.llm import buckets, substrings
from reelmood.llm.queries import remove_repeated_passages
from reelmood.llm.substrings import remove_duplicate_passages
from reelmood.plans.catalog import load_reference_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_unique_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame, records, get_sample_data_dir


def brute_force_substring_dedup(rows, width):
    def iter_windows(doc_id, text):
        tokens = words(text) if doc_id is not None else []
        return enumerate(zip(*(tokens[n:] for n in range(width))))

    min_doc_id = {}
    for doc_id, text in rows:
        for _, window in iter_windows(doc_id, text):
            min_doc_id[window] = min(doc_id, min_doc_id.get(window, doc_id))
    for doc_id, text in rows:
        starts = [
            pos
            for pos, window in iter_windows(doc_id, text)
            if min_doc_id[window] < doc_id
        ]
        removed = {pos + n for pos in starts for n in range(width)}
        yield doc_id, len(removed), [
            w for pos, w in enumerate(words(text)) if pos not in removed
        ]


def assert_matches_brute_force(docs_df, rows, width, **options):
    actual = records(remove_duplicate_passages(docs_df, width, **options))
    summary = [(row["doc_id"], row["n_removed"], words(row["text"])) for row in actual]
    assert_same_rows(summary, brute_force_substring_dedup(rows, width))
    return actual


@pytest.mark.parametrize("width, vocabulary", [(1, 900), (2, 40), (7, 3), (12, 2)])
def test_removes_random_duplicates_with_small_vocabulary(spark, width, vocabulary):
    rng = random.Random(width)
    texts = (rng.choices(range(vocabulary), k=rng.randrange(40)) for _ in range(120))
    rows = [(rng.randrange(-50, 100), " ".join(map(str, text))) for text in texts]
    docs_df = frame(spark, rows, DOCS_SCHEMA).repartition(6)
    actual = assert_matches_brute_force(docs_df, rows, width, bucket_bytes=500)
    assert 10 < sum(row["n_removed"] > 0 for row in actual) < len(rows)


@pytest.mark.parametrize("fan_out", [5, 12])
def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch, fan_out):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", fan_out)
    rng = random.Random(fan_out)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(-20, 100)
    ]
    docs_df = frame(spark, rows, DOCS_SCHEMA).repartition(6)
    actual = assert_matches_brute_force(docs_df, rows, 7, bucket_bytes=70)
    assert 10 < sum(row["n_removed"] > 0 for row in actual) < len(rows)


def test_packed_rows_per_batch_are_bounded_with_millions_of_buckets():
    partitioner = buckets.BucketPartitioner(12_000_000, substrings._HIT_FIELDS)
    batch = pa.record_batch({"doc_id": [0], "text": [generate_unique_text(150_000, 0)]})
    _, probes, _ = substrings._build_block_entries(batch, block=25)
    assert partitioner._range_widths() == [3465, 1]
    packed = [partitioner._pack(probes, 3465, sender_id) for sender_id in (1, 2)]
    assert len(packed[0]) <= 3465 and len(packed[0]["target"].flatten()) == len(
        probes.keys
    )
    assert set(packed[0]["bucket"].to_pylist()).isdisjoint(
        packed[1]["bucket"].to_pylist()
    )


def test_removes_50_word_duplicates_but_not_49_at_every_offset(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = []
    for offset in range(26):
        for length in (49, 50):
            passage = generate_unique_text(length, (offset, length))
            n = len(rows)
            rows.append((n, f"{generate_unique_text(offset, n)} {passage}"))
            rows.append(
                (
                    n + 1,
                    f"{generate_unique_text(offset % 7, n + 1)} {passage} {generate_unique_text(offset % 3, -n)}",
                )
            )
    actual = assert_matches_brute_force(frame(spark, rows, DOCS_SCHEMA), rows, 50)
    assert sum(row["n_removed"] for row in actual) == 26 * 50


def test_detects_duplicate_when_anchors_first_occur_in_unrelated_document(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    first = generate_unique_text(25, 1)
    second = generate_unique_text(25, 2)
    rows = [
        (0, f"{second} {first}"),
        (1, f"{first} {second}"),
        (2, f"x {first} {second} y"),
    ]
    actual = assert_matches_brute_force(frame(spark, rows, DOCS_SCHEMA), rows, 50)
    assert [row["text"] for row in actual if row["n_removed"]] == ["x y"]


def test_handles_edge_cases_long_texts_and_frequent_passages(spark):
    passage = generate_unique_text(60, "shared")
    long_text = generate_unique_text(40_000, "long")
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, long_text, f"{long_text} end", "x " * 5000, "x " * 60]
        )
    )
    rows += [
        (
            100 + n,
            f"{generate_unique_text(n % 30, n)}\n{passage}\t{generate_unique_text(3, -n)}",
        )
        for n in range(300)
    ]
    rows += [(None, passage), *[(500, generate_unique_text(70, 500))] * 2]
    rows += [(600, f"one\n\ntwo {passage}\nthree  \n")]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA).repartition(4))
    actual = assert_matches_brute_force(docs_df, rows, 50)
    assert preserves_conflicting_columns(actual)
    assert {
        (row["doc_id"], row["text"]) for row in actual if not row["repeats"]
    } <= set(rows)
    (last_doc,) = (row for row in actual if row["doc_id"] == 600)
    assert (last_doc["text"], last_doc["repeats"]) == (
        "one\n\ntwo three",
        [{"start": 2, "stop": 62}],
    )


def test_probes_are_deduplicated_within_batch():
    batch = pa.record_batch(
        {"doc_id": range(1000), "text": [generate_unique_text(60, 0)] * 1000}
    )
    anchors, probes, resolved = substrings._build_block_entries(batch, block=25)
    assert (len(anchors.keys), len(probes.keys), len(resolved.keys)) == (
        2,
        36,
        3 * 1000,
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_sql(data_dir, load_reference_sql(remove_repeated_passages))
    assert_same_rows(remove_repeated_passages(spark, data_dir), expected)
