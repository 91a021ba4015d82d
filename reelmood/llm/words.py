"""Words, as column expressions and as hashes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WHITESPACE_CHARS = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers that spread a change in any bit.
_HASH_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sanitize_text(text: Column | str) -> Column:
    """The text with null as empty, and with U+FFFD for any bytes that are not UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column | str) -> Column:
    """The words of a text, unchanged."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class HashedWords:
    """The words of several texts, end to end, each as a 64-bit hash."""

    hashes: np.ndarray
    text_of_word: np.ndarray
    # Where each text's words start, and lastly where they all end.
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedWords":
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().cast(pa.large_binary())
        is_word = pc.greater(pc.binary_length(pieces), 0)
        coded = pieces.filter(is_word).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        text_of_word = pc.list_parent_indices(split).filter(is_word).to_numpy()
        starts = np.searchsorted(text_of_word, np.arange(len(texts) + 1))
        return cls(hashes[coded.indices.to_numpy()], text_of_word, starts)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which `width` consecutive words of one text begin."""
        last = self.text_of_word[width - 1 :]
        return np.flatnonzero(self.text_of_word[: len(last)] == last)

    def place_in_text(self, words: np.ndarray) -> np.ndarray:
        return words - self.starts[self.text_of_word[words]]


def compute_rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every `width` consecutive values, built by doubling the width that is covered."""
    hashes, covered = hashes + np.uint64(seed), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * _HASH_COMBINE_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        hashes *= _HASH_MIX_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        covered += step
    return hashes
