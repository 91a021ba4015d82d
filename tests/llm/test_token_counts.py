"""Tests that chunked, batched token counts match the tokenizer libraries' full-text counts."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmood.llm.pieces import WORD_END_PATTERN
from reelmood.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    count_document_tokens,
)
from reelmood.llm.tasks import balanced_slices
from reelmood.llm.token_counts import TokenCounter, count_tokens, load_counter
from reelmood.llm.tokenizer_files import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_unique_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, records, get_sample_data_dir


def make_reference_token_counter(file):
    if file.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(file))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(
    scope="module",
    params=[COUNTING_TOKENIZER, ENCODING_TOKENIZER, "piece_bpe_32k.model"],
)
def file(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def counters(file):
    return load_counter(file.suffix, file.read_bytes()), make_reference_token_counter(
        file
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ab1  \n\xa0'.!İ▁\u0301Σ"), max_size=4),
    st.integers(1, 40),
)
def test_chunking_preserves_token_counts(counters, texts, batch_bytes):
    counter, reference_counter = counters
    assert counter.count(texts, batch_bytes).tolist() == list(
        map(reference_counter, texts)
    )


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, file, counters):
    rows = (
        list(enumerate([*EDGE_CASE_TEXTS, generate_unique_text(60_000, 0)]))
        + [(None, "twice")] * 2
    )
    actual = records(
        count_tokens(with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA)), file)
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert [row["n_tokens"] for row in actual] == [
        counters[1](row["text"]) for row in actual
    ]


def test_skips_chunking_when_tokenizer_has_no_safe_boundaries():
    config = json.loads(
        get_tokenizer_path(ENCODING_TOKENIZER).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    content = json.dumps(config).encode()
    text = "one\ntwo\nthree\nfour"
    expected = len(Tokenizer.from_buffer(content).encode(text))
    assert load_counter(".json", content).count([text], 4).tolist() == [expected]


def test_long_text_is_encoded_in_evenly_sized_batches():
    batch_sizes = []

    def count_words(texts):
        batch_sizes.append(sum(map(len, texts)))
        return [len(text.split()) for text in texts]

    text = " ".join(f"{n:07}" for n in range(100_000))
    assert TokenCounter(count_words, WORD_END_PATTERN).count(
        [text], 40_000
    ).tolist() == [100_000]
    assert len(batch_sizes) == 20 and max(batch_sizes) < 52_000


def test_slices_cover_every_item_once():
    for sizes in ([], [0], [0, 0], [100], [1, 100, 1, 0], [3] * 10):
        parts = balanced_slices(np.array(sizes, int), 7)
        assert [size for part in parts for size in sizes[part]] == sizes


def test_query_matches_reference_tokenizer(spark):
    data_dir = get_sample_data_dir("sf0.001")
    reference_counter = make_reference_token_counter(
        get_tokenizer_path(COUNTING_TOKENIZER)
    )
    doc_counts = [
        (doc, reference_counter(doc["text"]))
        for doc in read_rows(data_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 2048) for doc, n in doc_counts
    ]
    assert_same_rows(count_document_tokens(spark, data_dir), expected)
