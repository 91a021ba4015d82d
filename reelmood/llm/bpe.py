"""Byte-level BPE by dynamic programming over prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the remaining text, and a token
sequence is a valid encoding if and only if each adjacent pair is the encoding of its own text. So
every prefix has a unique last token: the vocabulary entry ending there that is compatible with the
last token of the preceding prefix. Backtracking from the end yields the ids without replaying any
merges.
"""

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.columns import with_non_inlined_column, with_struct_fields
from reelmood.llm.pieces import (
    WORD_END_PATTERN,
    byte_level_pieces,
    iter_segments,
    pretokenize,
)
from reelmood.llm.tasks import balanced_slices, prepare_python_tasks, returning_memory
from reelmood.llm.tokenizer_files import has_plain_added_tokens
from reelmood.llm.words import sanitize_text

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Per-task limits on the piece cache: its size in bytes and its number of Arrow chunks.
_MEMORY_BYTES = 12 * 1024**2
_MAX_CHUNKS = 128
# Slots in the per-task token pair cache. Prime, because a pair's slot is its key modulo this value.
_PAIR_SLOTS = 2**19 - 1
# Segment length, in characters, after which a long text is split.
_SEGMENT = 2**16
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(
    docs: DataFrame,
    tokenizer: Path | str,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with each text's token ids, using a byte-level BPE tokenizer's JSON file.

    No tokens are inserted, and there is no padding or truncation. A special token's string is
    encoded as that token. A null or empty text yields no ids. Rows are encoded independently, so
    duplicate rows are preserved.
    """
    vocabulary = Vocabulary.read(tokenizer)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(vocabulary, batches)

    prepare_python_tasks(docs.sparkSession)
    encoded, ids_col = with_non_inlined_column(docs, "ids", encode(sanitize_text(text)))
    return encoded.withColumn(output, F.col(ids_col)).drop(ids_col)


def decode_tokens(
    docs: DataFrame,
    tokenizer: Path | str,
    ids: str = "token_ids",
    output: str = "decoded_text",
) -> DataFrame:
    """Add a column with the decoded text of each array of ids, including special tokens.

    Null ids, unknown ids and null arrays decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = Vocabulary.read(tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    prepare_python_tasks(docs.sparkSession)
    return docs.withColumn(output, decode(ids))


def encode_and_decode(
    docs: DataFrame, tokenizer: Path | str, text: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF pass, adding `token_ids` and their `decoded_text`.

    Also adds `token_bytes`, the ids in the training file format: little-endian uint32.
    """
    vocabulary = Vocabulary.read(tokenizer)

    @F.arrow_udf("token_ids array<int>, token_bytes binary, decoded_text string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(vocabulary, batches):
            packed = [
                row.astype("<u4").tobytes()
                for row in ids.to_numpy(zero_copy_only=False)
            ]
            columns = [ids, pa.array(packed, pa.binary()), vocabulary.decode(ids)]
            yield pa.StructArray.from_arrays(
                columns, ["token_ids", "token_bytes", "decoded_text"]
            )

    prepare_python_tasks(docs.sparkSession)
    return with_struct_fields(docs, round_trip(sanitize_text(text)))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer as flat arrays. It is serialized with the tasks, so executors need no file."""

    ids: pa.Array
    # The byte sequence of each token in `ids`.
    spellings: pa.Array
    # One row per merge, in rank order: the ids of the left, right and merged tokens.
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def read(cls, tokenizer: Path | str) -> "Vocabulary":
        config = json.loads(Path(tokenizer).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: bytes(char_to_byte[char] for char in token)
            for token, token_id in ids.items()
            if token not in special_ids
        } | {token_id: token.encode() for token, token_id in special_ids.items()}
        pairs = (
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        )
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32)
        return cls(
            pa.array(bytes_by_id, pa.int32()),
            pa.array(bytes_by_id.values()),
            merges,
            special_ids,
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        tokens = self.spellings.take(pc.index_in(sequences.values, self.ids)).fill_null(
            b""
        )
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(sequences.offsets, tokens), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )


class PrefixEncoder:
    """Encodes texts into token ids using a fixed vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        bytes_by_id = dict(
            zip(vocabulary.ids.to_pylist(), vocabulary.spellings.to_pylist())
        )
        self._n_ids = max(bytes_by_id) + 1
        self._lengths = [
            len(bytes_by_id.get(token, b"")) for token in range(self._n_ids)
        ]
        self._pair_ranks: dict[int, int] = {}
        # Per token: its merge rank and its left and right parts. All are -1 for single-byte tokens.
        self._ranks, self._heads, self._tails = (
            array("i", [-1]) * self._n_ids for _ in range(3)
        )

        self._tokens_by_suffix = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._learn_merges(vocabulary.merges):
            self._tokens_by_suffix.add_word(bytes_by_id[token].decode("latin-1"), token)
        self._tokens_by_suffix.make_automaton()

        self._special_ids = vocabulary.special_ids
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known_pairs = array("q", [-1]) * _PAIR_SLOTS
        self._verdicts = bytearray(_PAIR_SLOTS)
        self._forget_pieces()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token ids. Long texts are encoded in segments to bound memory use."""
        parts_per_text = list(map(self._parts, texts))
        all_parts = list(chain.from_iterable(parts_per_text))
        batches = balanced_slices(
            np.array(list(map(len, all_parts)), np.int64), 4 * _SEGMENT
        )
        encoded_batches = [self._encode_parts(all_parts[batch]) for batch in batches]
        encoded_parts = pa.chunked_array(
            encoded_batches, _TOKEN_IDS_TYPE
        ).combine_chunks()
        return _concat_sequence_groups(
            encoded_parts, np.cumsum([0, *map(len, parts_per_text)])
        )

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        The merges on either side of the token boundary are undone in reverse rank order. The pair
        is incompatible if, at any step, the tokens adjacent to the boundary have a merge that
        precedes the one just undone.
        """
        rank_limit = inf
        while self._pair_ranks.get(left * self._n_ids + right, inf) >= rank_limit:
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, self._tails[left]
            elif right_rank >= 0:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit = right_rank + 1
                right = self._heads[right]
            else:
                return True
        return False

    def _learn_merges(self, merges: np.ndarray) -> set[int]:
        """Register the merges of compatible token pairs, and return the reachable tokens."""
        reachable = {token for token, length in enumerate(self._lengths) if length == 1}
        forward_references = set()
        for rank, merge in enumerate(merges):
            left, right, token = merge.tolist()
            if missing := {left, right} - reachable:
                forward_references |= missing
            elif self.compatible(left, right):
                if token in forward_references:
                    raise ValueError(f"token {token} is merged before it is made")
                self._pair_ranks[left * self._n_ids + right] = rank
                self._ranks[token], self._heads[token], self._tails[token] = (
                    rank,
                    left,
                    right,
                )
                reachable.add(token)
        return reachable

    def _parts(self, text: str) -> list[str]:
        spans = self._special.split(text)
        return [
            part
            for span in spans
            for part in iter_segments(span, WORD_END_PATTERN, _SEGMENT)
        ]

    def _encode_parts(self, parts: list[str]) -> pa.ListArray:
        """Pre-tokenize and encode the parts, encoding each distinct piece only once."""
        pieces = pretokenize(parts, byte_level_pieces, whole=self._special_ids)
        dict_array = pieces.values.dictionary_encode()
        return _concat_sequence_groups(
            self._encode_distinct(dict_array.dictionary).take(dict_array.indices),
            pieces.offsets,
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the ids of cached pieces, and encode and cache the rest."""
        if self._known.get_total_buffer_size() > _MEMORY_BYTES:
            self._forget_pieces()
        positions = pc.index_in(self._known["piece"], pieces)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = pa.array(
            map(self._encode_piece, new_pieces.to_numpy(zero_copy_only=False)),
            _TOKEN_IDS_TYPE,
        )
        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        if self._known["ids"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.append(hit_indices, miss_indices).argsort()
        )

    def _forget_pieces(self) -> None:
        pieces = pa.array(list(self._special_ids), pa.large_binary())
        ids = pa.array(
            [[token] for token in self._special_ids.values()], _TOKEN_IDS_TYPE
        )
        self._known = pa.table({"piece": pieces, "ids": ids})

    def _encode_piece(self, piece: bytes) -> list[int]:
        lengths = self._lengths
        cached_pairs = self._known_pairs
        is_compatible = self._verdicts
        last_token, resolved_end = [], -1
        for end, token in self._tokens_by_suffix.iter(piece.decode("latin-1")):
            if end == resolved_end:
                continue
            if (prev_end := end - lengths[token]) >= 0:
                pair_key = last_token[prev_end] * self._n_ids + token
                slot = pair_key % _PAIR_SLOTS
                if cached_pairs[slot] != pair_key:
                    cached_pairs[slot] = pair_key
                    is_compatible[slot] = self.compatible(last_token[prev_end], token)
                if not is_compatible[slot]:
                    continue
            last_token.append(token)
            resolved_end = end

        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= lengths[last_token[end]]
        return ids[::-1]


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode each batch, reusing one encoder for the lifetime of the task."""
    with returning_memory():
        encoder = PrefixEncoder(vocabulary)
    for batch in batches:
        with returning_memory():
            ids = encoder.encode(batch.to_pylist())
        yield ids


def _concat_sequence_groups(
    sequences: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the sequences between each pair of consecutive `group_offsets`."""
    return pa.ListArray.from_arrays(
        sequences.offsets.take(group_offsets), sequences.values
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= _build_char_to_byte_map().keys()
        and has_plain_added_tokens(config)
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents."""
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped
