"""Test the prefix-based BPE encoder, using the `tokenizers` library as the reference."""

import struct
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmood.llm import bpe
from reelmood.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    encode_documents,
)
from reelmood.llm.tokenizer_files import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_unique_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    records,
    get_sample_data_dir,
)


@pytest.fixture(scope="module")
def file():
    return get_tokenizer_path(ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def encoder(file):
    return bpe.PrefixEncoder(bpe.Vocabulary.read(file))


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.text() | st.text("relvst '.=0\n\xa0") | st.text("'l s"), max_size=4))
def test_encode_matches_reference(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(texts).to_pylist() == expected


def test_tokens_are_compatible_iff_concatenation_encodes_to_same_pair(encoder, library):
    tokens = {
        token_id: library.id_to_token(token_id)
        for token_id in (*range(64, 90), *range(256, 400), 7252, 24794)
    }
    for left, right in product(tokens, repeat=2):
        encoded = [
            token.id for token in library.model.tokenize(tokens[left] + tokens[right])
        ]
        assert encoder.compatible(left, right) == (encoded == [left, right])


def test_segmentation_and_cache_eviction_do_not_change_encoding(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 0)
    text = " ".join(filter(None, EDGE_CASE_TEXTS))
    for segment_length in range(1, 12):
        monkeypatch.setattr(bpe, "_SEGMENT", segment_length)
        assert encoder.encode([text]).to_pylist() == [library.encode(text).ids]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, file, library):
    rows = (
        list(enumerate([*EDGE_CASE_TEXTS, generate_unique_text(170_000, 0)]))
        + [(None, "twice")] * 2
    )
    docs_df = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    actual = records(bpe.decode_tokens(bpe.encode_texts(docs_df, file), file))
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert row["token_ids"] == library.encode(row["text"] or "").ids
        assert row["decoded_text"] == (row["text"] or "")


def test_decode_matches_reference_for_invalid_token_sequences(spark, file, library):
    sequences = [
        None,
        [],
        [50256, 999_999, 64],
        [8582, 236],
        [127, 64, 222],
        [64, None, -1, 65],
    ]
    docs_df = frame(spark, [(ids,) for ids in sequences], "token_ids array<int>")
    for row in records(bpe.decode_tokens(docs_df, file)):
        valid_ids = [
            token_id
            for token_id in row["token_ids"] or ()
            if token_id is not None and token_id >= 0
        ]
        assert row["decoded_text"] == library.decode(
            valid_ids, skip_special_tokens=False
        )


def test_encode_udf_runs_once_when_token_ids_are_reused(spark, file):
    docs_df = spark.range(3).selectExpr("string(id) AS text")
    reused_ids_df = bpe.decode_tokens(bpe.encode_texts(docs_df, file), file).filter(
        "size(token_ids) > 0"
    )
    assert get_physical_plan(reused_ids_df).count("encode(") == 1
    assert (
        get_physical_plan(
            encode_documents(spark, get_sample_data_dir("sf0.001"))
        ).count("round_trip(")
        == 1
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.encode_texts(
            frame(spark, [], DOCS_SCHEMA), get_tokenizer_path(COUNTING_TOKENIZER)
        )


def test_encode_documents_digests_match_reference(spark, library):
    data_dir = get_sample_data_dir("sf0.001")
    expected = []
    for doc in read_rows(data_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        digests = (
            sha256(payload)
            for payload in (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        )
        expected.append(
            (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert_same_rows(encode_documents(spark, data_dir), expected)
