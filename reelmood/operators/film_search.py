"""Top-k film search by cosine similarity of TF-IDF vectors.

Common entities link nearly every query to nearly every film, so pairs are never shuffled. Films and
queries are partitioned into blocks, and each pair of a query block and a film block is searched
within one task:

1. The highest-weighted films of each entity give every query a few seed candidates. Their k-th best
   exact cosine is a threshold that all of the query's top k films in the block pair meet.
2. Entities are ordered from rare to common. A vector's suffix norm at an entity is its L2 norm from
   that entity onward. By Cauchy-Schwarz, those entities contribute at most the product of the two
   suffix norms to a cosine. They are pruned once that bound is below a fraction of the threshold,
   as it usually is for common entities. A pair is a candidate if its rarer entities make up the
   rest of the threshold.
3. All candidates are scored exactly, however many there are, so there are no false negatives.

Each block pair emits only the top k films per query, which are then ranked across block pairs.
"""

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.functions.statistics import SCORE_DECIMALS, score_desc
from reelmood.operators.ordering import top_k
from reelmood.operators.profiles import compute_film_idf
from reelmood.scratch import Measured, broadcast_if_small, materialize_with_size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of films per block. Blocks are smaller if their vectors have many terms.
FILMS_PER_SALT = 100_000
TERMS_PER_BLOCK = 4_000_000

# A query block smaller than this does not justify replicating the films again.
_MIN_QUERIES = 2_000
_SEEDS_PER_RESULT = 3
# Fraction of the threshold that pruned entities may contribute. Affects only performance.
_PRUNING_RATIO = 0.6
# Approximate number of weight products that a task computes per chunk.
_CHUNK_COST = 2**17


class FilmSearch:
    """Similarity search over TF-IDF vectors of films and of queries given as (query_id, entity)."""

    def __init__(self, film_stats: Measured, query_entities: DataFrame):
        idf = (
            compute_film_idf(film_stats)
            .filter(F.col("idf") > 0)
            .orderBy("idf", "entity")
        )
        term_id = F.monotonically_increasing_id().alias("term")
        terms = broadcast_if_small(idf.select("entity", "idf", term_id))
        tfidf = F.col("num_sents") * F.col("idf")
        self._films = _vectors(film_stats.frame.join(terms, "entity"), "film_id", tfidf)
        self._queries = _vectors(
            query_entities.distinct().join(terms, "entity"), "query_id", F.col("idf")
        )

    def nearest(self, k: int = 5) -> DataFrame:
        """Return up to `k` films per query with their `rank` and exact `cosine`."""
        cosines = self._search(k, best_only=True)
        top_films = top_k(cosines, ["query_id"], [score_desc("cosine"), "film_id"], k)
        return top_films.select("query_id", "film_id", "rank", "cosine")

    def candidates(self, k: int) -> DataFrame:
        """Return the query-film pairs that remain after pruning."""
        return self._search(k, best_only=False).select("query_id", "film_id")

    def _search(self, k: int, best_only: bool) -> DataFrame:
        def search_block_pair(queries: pa.Table, films: pa.Table) -> pa.Table:
            id_types = {"query_id": queries["id"].type, "film_id": films["id"].type}
            schema = pa.schema({**id_types, "cosine": pa.float64()})
            batches = (
                _BlockPair(queries, films).search(k, best_only)
                if queries and films
                else ()
            )
            return pa.Table.from_batches(
                [pa.record_batch(batch, schema) for batch in batches], schema
            )

        films, queries = self._films, self._queries
        n_salts = max(_count_blocks(films), math.ceil(films.n_rows / FILMS_PER_SALT))
        cores_per_salt = (
            films.frame.sparkSession.sparkContext.defaultParallelism // n_salts
        )
        n_groups = max(
            _count_blocks(queries), min(cores_per_salt, queries.n_rows // _MIN_QUERIES)
        )
        query_id_type, film_id_type = (
            dict(side.frame.dtypes)["id"] for side in (queries, films)
        )
        return (
            _replicate_to_blocks(queries.frame, "group", n_groups, "salt", n_salts)
            .cogroup(
                _replicate_to_blocks(films.frame, "salt", n_salts, "group", n_groups)
            )
            .applyInArrow(
                search_block_pair,
                f"query_id {query_id_type}, film_id {film_id_type}, cosine double",
            )
        )


def _vectors(terms: DataFrame, key: str, weight: Column) -> Measured:
    """Build a sparse vector per film or query: `id`, `terms` and `weights`, common terms first."""
    vectors = (
        terms.select(F.col(key).alias("id"), "term", weight.alias("weight"))
        .filter(F.col("id").isNotNull())
        .repartition("id")
        .groupBy("id")
        .agg(collect_sorted("term", "weight").alias("entries"))
    )
    return materialize_with_size(
        vectors.selectExpr("id", "entries.term AS terms", "entries.weight AS weights")
    )


def _count_blocks(vectors: Measured) -> int:
    n_terms = vectors.frame.agg(F.sum(F.size("terms"))).first()[0] or 1
    return math.ceil(n_terms / TERMS_PER_BLOCK)


def _replicate_to_blocks(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash each vector into one block and replicate it for every block of the other side."""
    return (
        vectors.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        )
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))
        # Over-partition so that few block pairs hash to the same task.
        .repartition(4 * n_blocks * n_replicas, "salt", "group")
        .groupBy("salt", "group")
    )


class _Block:
    """L2-normalized sparse vectors in CSR layout, with terms indexed into a sorted `vocabulary`."""

    def __init__(self, vectors: pa.Table, vocabulary: pa.Array):
        self.ids = vectors["id"].to_numpy()
        self.sizes = pc.list_value_length(vectors["terms"]).to_numpy()
        self.starts = np.append(0, np.cumsum(self.sizes))
        self.owners = np.repeat(np.arange(len(vectors)), self.sizes)
        self.terms = pc.index_in(
            pc.list_flatten(vectors["terms"]), vocabulary
        ).to_numpy()
        weights = pc.list_flatten(vectors["weights"]).to_numpy()
        self.weights = (
            weights / np.sqrt(np.bincount(self.owners, weights**2))[self.owners]
        )
        self._keys = self.owners << 32 | self.terms

    def tails(self) -> np.ndarray:
        """Return each entry's suffix norm, padded to cover the cumulative sum's rounding error."""
        cum_squares = np.append(0, np.cumsum(self.weights**2))
        error_bound = np.spacing(cum_squares[-1]) * (self.sizes + 1)
        return np.sqrt(
            cum_squares[1:] - (cum_squares[self.starts[:-1]] - error_bound)[self.owners]
        )

    def dot(
        self, row_idx: np.ndarray, other: "_Block", other_row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the cosines of paired vectors by looking up this side's terms in `other`."""
        cosines = np.empty(len(row_idx))
        for chunk in _chunk_by_cost(self.sizes[row_idx]):
            sizes = self.sizes[row_idx[chunk]]
            entry_idx = _concat_ranges(self.starts[row_idx[chunk]], sizes)
            keys = np.repeat(other_row_idx[chunk] << 32, sizes) | self.terms[entry_idx]
            match_idx = np.searchsorted(other._keys[:-1], keys)
            products = (
                self.weights[entry_idx]
                * other.weights[match_idx]
                * (other._keys[match_idx] == keys)
            )
            cosines[chunk] = np.add.reduceat(products, np.cumsum(sizes) - sizes)
        return cosines


class _BlockPair:
    """A query block and a film block, searched by inverted index in weight or suffix norm order."""

    def __init__(self, queries: pa.Table, films: pa.Table):
        terms = (pc.list_flatten(side["terms"]).unique() for side in (queries, films))
        vocabulary = pa.chunked_array(terms).unique().sort()
        self.queries = _Block(queries, vocabulary)
        self.films = _Block(films, vocabulary)
        self.n_films = np.bincount(self.films.terms, minlength=len(vocabulary))
        self.firsts = np.cumsum(self.n_films) - self.n_films

    def search(self, k: int, best_only: bool) -> Iterator[list[np.ndarray]]:
        """Yield query ids, film ids and cosines for all candidates, or for each query's top `k`."""
        queries, films = self.queries, self.films
        thresholds = self._bars(k) - 2 * 10**-SCORE_DECIMALS
        min_suffix_norms = np.clip(
            _PRUNING_RATIO * thresholds[queries.owners] / queries.tails(), 0, 2
        )
        keys = _term_value_sort_key(films.terms, films.tails())
        by_suffix_norm = np.argsort(keys)
        ends = np.searchsorted(
            keys[by_suffix_norm],
            _term_value_sort_key(queries.terms, min_suffix_norms),
            "right",
        )
        for query_idx, film_idx, partial_cosines in self._walk(
            by_suffix_norm, ends - self.firsts[queries.terms]
        ):
            is_candidate = (
                partial_cosines >= (1 - _PRUNING_RATIO) * thresholds[query_idx]
            )
            query_idx = query_idx[is_candidate]
            film_idx = film_idx[is_candidate]
            cosines = self._cosines(query_idx, film_idx)
            selected = np.arange(len(query_idx))
            if best_only:
                selected = selected[cosines >= thresholds[query_idx]]
                # Match the rounding of `score_desc`, which ranks the results across block pairs.
                rounded = np.rint(
                    cosines[selected]
                    * 10**SCORE_DECIMALS
                    * (1 + sys.float_info.epsilon)
                )
                selected = selected[
                    _rank_within_groups(
                        query_idx[selected], -rounded, films.ids[film_idx[selected]]
                    )
                    < k
                ]
            yield [
                queries.ids[query_idx[selected]],
                films.ids[film_idx[selected]],
                cosines[selected],
            ]

    def _bars(self, k: int) -> np.ndarray:
        """Return each query's threshold: its k-th best seed cosine, or 0 if it has fewer seeds."""
        thresholds = np.zeros(len(self.queries.ids))
        by_weight = np.argsort(
            _term_value_sort_key(self.films.terms, self.films.weights)
        )
        depths = np.minimum(self.n_films[self.queries.terms], k)
        for query_idx, film_idx, partial_cosines in self._walk(by_weight, depths):
            is_seed = (
                _rank_within_groups(query_idx, -partial_cosines) < _SEEDS_PER_RESULT * k
            )
            query_idx, cosines = query_idx[is_seed], self._cosines(
                query_idx[is_seed], film_idx[is_seed]
            )
            is_kth = _rank_within_groups(query_idx, -cosines) == k - 1
            thresholds[query_idx[is_kth]] = cosines[is_kth]
        return thresholds

    def _walk(
        self, posting_order: np.ndarray, depths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan the first `depths` postings of each query term.

        Yields chunks of query indices, film indices and partial cosines.
        """
        queries = self.queries
        film_idx = self.films.owners[posting_order]
        weights = self.films.weights[posting_order]
        for chunk in _chunk_by_cost(np.add.reduceat(depths, queries.starts[:-1])):
            entries = slice(queries.starts[chunk.start], queries.starts[chunk.stop])
            posting_idx = _concat_ranges(
                self.firsts[queries.terms[entries]], depths[entries]
            )
            pair_keys = (
                np.repeat(queries.owners[entries] << 32, depths[entries])
                | film_idx[posting_idx]
            )
            unique_pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
            products = (
                np.repeat(queries.weights[entries], depths[entries])
                * weights[posting_idx]
            )
            yield unique_pairs >> 32, unique_pairs & (2**32 - 1), np.bincount(
                pair_idx, products
            )

    def _cosines(self, query_idx: np.ndarray, film_idx: np.ndarray) -> np.ndarray:
        """Compute exact cosines, scanning each pair's shorter vector so huge vectors stay cheap."""
        film_is_shorter = self.films.sizes[film_idx] < self.queries.sizes[query_idx]
        cosines = np.empty(len(query_idx))
        cosines[film_is_shorter] = self.films.dot(
            film_idx[film_is_shorter], self.queries, query_idx[film_is_shorter]
        )
        cosines[~film_is_shorter] = self.queries.dot(
            query_idx[~film_is_shorter], self.films, film_idx[~film_is_shorter]
        )
        return cosines


def _term_value_sort_key(terms: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a key that sorts by term, then by descending value. Values must be in [0, 2]."""
    return 4.0 * terms - values


def _rank_within_groups(groups: np.ndarray, *order_by: np.ndarray) -> np.ndarray:
    """Return each row's 0-based rank within its group. `groups` must be sorted ascending."""
    ranks = np.empty(len(groups), int)
    order = np.lexsort((*reversed(order_by), groups))
    ranks[order] = np.arange(len(groups)) - np.searchsorted(groups, groups)
    return ranks


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _chunk_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Split a sequence into contiguous slices that each cost about `_CHUNK_COST`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(costs) - costs) // _CHUNK_COST, prepend=-1)
    )
    return (slice(start, stop) for start, stop in pairwise([*starts, len(costs)]))
