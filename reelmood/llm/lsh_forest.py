"""MinHash signatures of word shingles, and an LSH forest over the documents in a single task.

Based on Bawa, Condie and Ganesan. A signature has one key per tree: the tree index followed by one
byte from each of seven MinHashes. The sorted keys form an implicit prefix trie, in which each node
is a contiguous range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelmood.llm.tasks import concat_ranges
from reelmood.llm.words import HashedWords, compute_rolling_hashes

MAX_TRIE_DEPTH = 7

_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate matching.

    Two texts match if their word shingle sets have a Jaccard similarity of at least `threshold`.
    `recall` is the minimum probability of finding a match exactly at the threshold. A text shorter
    than `shingle_words` yields a single shingle of all its words; a text with no words yields none.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    n_trees: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold is in (0, 1] and the recall in (0, 1)")
        if self.shingle_words < 1 or not 0 < self.n_trees < 128:
            raise ValueError(
                "a shingle has at least one word, and a forest 1 to 127 trees"
            )

    def miss_chance(
        self, jaccard: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two texts share no prefix of length `depth` in any tree."""
        return (1 - jaccard**depth) ** self.n_trees

    @property
    def sufficient_depth(self) -> int:
        """The longest prefix length that achieves `recall` for a single match at the threshold."""
        depths = range(MAX_TRIE_DEPTH, -1, -1)
        return next(
            d for d in depths if self.miss_chance(self.threshold, d) <= 1 - self.recall
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = HashedWords.of(texts)
        shingles = compute_rolling_hashes(words.hashes, self.shingle_words)
        for start, stop in pairwise(words.starts.tolist()):
            if stop - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield compute_rolling_hashes(
                    words.hashes[start:stop], stop - start, seed=stop - start
                )

    def jaccard_of_pairs(
        self, left_texts: pa.Array, right_texts: pa.Array
    ) -> list[float]:
        """Return the exact Jaccard similarity of each aligned pair. Every text must have a word."""
        scores = []
        for left, right in zip(
            self.shingle_sets(left_texts), self.shingle_sets(right_texts)
        ):
            n_common = len(np.intersect1d(left, right, assume_unique=True))
            scores.append(n_common / (len(left) + len(right) - n_common))
        return scores

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return MinHash signatures, with one row per shingle set and one key per tree."""
        minhashes = np.full(
            (len(shingle_sets), len(self._permutations)), 2**32 - 1, np.uint32
        )
        for row_minhashes, shingles in zip(minhashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None]
                    * self._permutations
                )
                np.minimum(row_minhashes, permuted.min(axis=0), out=row_minhashes)
        keys = np.empty((len(shingle_sets), self.n_trees, 1 + MAX_TRIE_DEPTH), np.uint8)
        keys[:, :, 0] = np.arange(self.n_trees)
        keys[:, :, 1:] = (minhashes * _HASH_MULTIPLIER >> 24).reshape(
            len(shingle_sets), self.n_trees, MAX_TRIE_DEPTH
        )
        return keys.view(">i8")[:, :, 0].astype(np.int64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the odd 32-bit integers."""
        random_ints = np.random.default_rng(self.seed).integers(
            2**32, size=self.n_trees * MAX_TRIE_DEPTH
        )
        return (random_ints | 1).astype(np.uint32)


def count_suffix_bits(depth: int) -> int:
    """Return the number of key bits that follow a prefix of length `depth`."""
    return 8 * (MAX_TRIE_DEPTH - depth)


class LSHForest:
    """In-memory index of prefix tries and shingle sets. Every text must have at least one word."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self._similarity = similarity
        shingle_sets = list(similarity.shingle_sets(texts))
        self._signatures = similarity.signatures(shingle_sets)
        order = np.argsort(self._signatures, axis=None)
        self._keys = self._signatures.ravel()[order]
        self._holders = order // similarity.n_trees

        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._sizes = np.array(list(map(len, shingle_sets)))
        self._starts = np.append(0, np.cumsum(self._sizes))
        self._is_own = np.zeros(len(encoded.dictionary), bool)

    def links(
        self, query_idx: int, eligible_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the eligible texts matching `query_idx`.

        The prefix is shortened until the expected number of missed matches is at most 1 - recall,
        estimated from the matches found so far plus one at the threshold. A text with many weak
        matches therefore searches more widely than one with none. Only this forest is searched.
        """
        config = self._similarity
        unvisited = eligible_mask.copy()
        matches = np.empty(0, np.int64)
        scores = np.empty(0)
        for depth in range(MAX_TRIE_DEPTH, -1, -1):
            candidates = np.flatnonzero(
                self._sharing_a_prefix(query_idx, depth) & unvisited
            )
            unvisited[candidates] = False
            jaccard = self._jaccard(query_idx, candidates)
            matches = np.append(matches, candidates[jaccard >= config.threshold])
            scores = np.append(scores, jaccard[jaccard >= config.threshold])
            expected_misses = config.miss_chance(
                np.append(scores, config.threshold), depth
            ).sum()
            if expected_misses <= 1 - config.recall or not unvisited.any():
                break
        return matches, scores

    def _sharing_a_prefix(self, query_idx: int, depth: int) -> np.ndarray:
        suffix_mask = (1 << count_suffix_bits(depth)) - 1
        starts = self._keys.searchsorted(self._signatures[query_idx] & ~suffix_mask)
        stops = self._keys.searchsorted(
            self._signatures[query_idx] | suffix_mask, "right"
        )
        shares_prefix = np.zeros(len(self._sizes), bool)
        shares_prefix[self._holders[concat_ranges(starts, stops)]] = True
        return shares_prefix

    def _jaccard(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = self._shingles[
            self._starts[query_idx] : self._starts[query_idx + 1]
        ]
        candidate_shingles = self._shingles.take(
            concat_ranges(self._starts[candidates], self._starts[candidates + 1])
        )
        sizes = self._sizes[candidates]
        self._is_own[query_shingles] = True
        is_common = self._is_own.take(candidate_shingles)
        self._is_own[query_shingles] = False
        n_common = np.add.reduceat(is_common, np.cumsum(sizes) - sizes, dtype=np.int64)
        return n_common / (len(query_shingles) + sizes - n_common)
