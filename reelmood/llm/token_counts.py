"""Token counting with a tokenizer library, without sending token ids out of the Python worker.

Texts are split at safe boundaries, which no token can span, so the counts of the parts sum to the
count of the full text. Long texts are split into segments, segments are grouped into batches of
similar byte size, and each batch's uncached words are encoded in a single call.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmood.llm import pieces
from reelmood.llm.tasks import balanced_slices, prepare_python_tasks
from reelmood.llm.tokenizer_files import has_plain_added_tokens
from reelmood.llm.words import sanitize_text

# Per-worker memory budget for the token count cache, and the overhead of each cache entry.
_MEMORY_BYTES = 96 * 1024**2
_ENTRY_BYTES = 100

_NEVER_MATCH_PATTERN = re.compile("(?!)")
_SINGLE_SPACE_PATTERN = re.compile(r"(?<=\w) (?=\w)")

# Tokenizer pipeline steps that never look past a word boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: Path | str,
    text_col: str = "text",
    output_col: str = "n_tokens",
    batch_bytes: int = 256 * 1024,
) -> DataFrame:
    """Add each text's token count, using a `.json` or SentencePiece `.model` tokenizer file.

    No special tokens, padding or truncation are applied. Null and empty texts have zero tokens.
    Tokenizers without known safe boundaries fall back to encoding full texts, which is slower but
    equally exact. Rows are processed independently, so duplicate rows are preserved.
    """
    suffix = Path(tokenizer_path).suffix
    content = Path(tokenizer_path).read_bytes()
    if suffix not in _LOADERS:
        raise ValueError(f"{tokenizer_path} is none of: {', '.join(_LOADERS)}")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            load_counter(suffix, content).count(texts.to_pylist(), batch_bytes)
        )

    prepare_python_tasks(docs.sparkSession)
    return docs.withColumn(output_col, count(sanitize_text(text_col)))


@dataclass
class TokenCounter:
    """Counts tokens by splitting `prefix` + text and passing the pieces to `lengths_of` in batches.

    `boundary` finds safe boundaries for segmenting a single text, and `rule` marks the finer
    boundaries across a whole batch.
    """

    lengths_of: Callable[[list[str]], Iterator[int]]
    boundary: re.Pattern = _NEVER_MATCH_PATTERN
    rule: pieces.SplitRule = lambda _codes, begins_text: begins_text
    prefix: str = ""
    _known: dict[bytes, int] = field(default_factory=dict)
    _known_bytes: int = 0

    def count(self, texts: list[str], batch_bytes: int) -> np.ndarray:
        # A UTF-8 character takes up to four bytes, so a segment is at most about one batch in size.
        segments = [
            (row_index, segment)
            for row_index, text in enumerate(texts)
            for segment in pieces.iter_segments(
                self.prefix + text, self.boundary, batch_bytes // 4
            )
        ]
        sizes = np.array([len(segment.encode()) for _, segment in segments], np.int64)
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in balanced_slices(sizes, batch_bytes):
            row_indices, batch_segments = zip(*segments[batch_slice])
            np.add.at(counts, list(row_indices), self._count_batch(batch_segments))
        return counts

    def _count_batch(self, segments: tuple[str, ...]) -> np.ndarray:
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        pretokenized = pieces.pretokenize(segments, self.rule)
        dict_encoded = pretokenized.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.array(
            [self._known.get(word, -1) for word in distinct_words], np.int64
        )

        is_uncached = token_counts < 0
        uncached_words = distinct_words[is_uncached]
        token_counts[is_uncached] = list(
            self.lengths_of([word.decode() for word in uncached_words])
        )
        self._known.update(zip(uncached_words, token_counts[is_uncached].tolist()))
        self._known_bytes += sum(map(len, uncached_words)) + _ENTRY_BYTES * len(
            uncached_words
        )
        cum_counts = np.append(
            0, token_counts[dict_encoded.indices.to_numpy()].cumsum()
        )
        return np.diff(cum_counts[pretokenized.offsets.to_numpy()])


@lru_cache(1)
def load_counter(suffix: str, content: bytes) -> TokenCounter:
    """Build a counter from a tokenizer file's content. Each worker caches it across tasks."""
    return _LOADERS[suffix](content)


def _load_json_tokenizer(content: bytes) -> TokenCounter:
    # Disable tokenizer parallelism, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> Iterator[int]:
        return map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    if not _encodes_word_by_word(json.loads(content)):
        return TokenCounter(get_token_counts)
    return TokenCounter(
        get_token_counts, pieces.WORD_END_PATTERN, _mark_word_boundaries
    )


def _mark_word_boundaries(codes: np.ndarray, begins_text: np.ndarray) -> np.ndarray:
    """Mark boundaries at whitespace after a word, and at a period or comma after a Latin-1 letter.

    The punctuation rule is limited to Latin-1 letters because they always normalize to letters.
    """
    char_classes = pieces.classify_code_points(codes)
    is_whitespace = char_classes == pieces.WHITE_SPACE
    is_latin1_letter = (char_classes == pieces.LETTER) & (codes < 256)
    is_period_or_comma = (codes == ord(".")) | (codes == ord(","))
    ends_word = (~is_whitespace[:-1] & is_whitespace[1:]) | (
        is_latin1_letter[:-1] & is_period_or_comma[1:]
    )
    return begins_text | np.append(False, ends_word)


def _encodes_word_by_word(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    normalizers = normalizer.get("normalizers", [normalizer])
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        has_plain_added_tokens(config)
        and not any(
            re.search("[.,]", token["content"]) for token in config["added_tokens"]
        )
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(
            supported.items() <= first_step.items()
            for supported in _WORDWISE_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
    )


def _load_sentencepiece(content: bytes) -> TokenCounter:
    model = SentencePieceProcessor(model_proto=content)
    vocab = model.id_to_piece(list(range(model.get_piece_size())))
    if model.normalize("a") != "▁a" or any("▁" in token.lstrip("▁") for token in vocab):
        return TokenCounter(lambda texts: map(len, model.encode(texts, num_threads=1)))

    # The model prepends a space to every input, so drop each piece's own leading space.
    def get_token_counts(texts: list[str]) -> Iterator[int]:
        return map(len, model.encode([text[1:] for text in texts], num_threads=1))

    return TokenCounter(
        get_token_counts,
        _SINGLE_SPACE_PATTERN,
        _mark_single_space_boundaries,
        prefix=" ",
    )


def _mark_single_space_boundaries(
    codes: np.ndarray, begins_text: np.ndarray
) -> np.ndarray:
    is_non_space = (pieces.classify_code_points(codes) != pieces.WHITE_SPACE) & (
        codes != ord("▁")
    )
    return begins_text | (
        np.roll(is_non_space, 1) & (codes == ord(" ")) & np.roll(is_non_space, -1)
    )


_LOADERS = {".json": _load_json_tokenizer, ".model": _load_sentencepiece}
