"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

The buckets of a few hash tables are partitioned into shards, and each query is routed only to the
shards whose buckets it probes. A shard with too many rows or queries is split into tiles by id
hash, which spreads a skewed bucket over many tasks. Each task scores its candidates exactly and
emits a local top-k, and the results are merged across tables. The hash functions are tuned on a
sample, against ground truth from a brute-force search of all rows.

The indexed and query DataFrames both have `vec_id` and `embedding` columns. A row is ignored if its
id is null, or if its vector is null, is all zeros, contains a null or non-finite value, or does not
have the most common indexed dimension. A query never matches its own id. If an id has several rows,
the highest score is used.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmood.llm.multiprobe import HashFamily, tune_hash_family
from reelmood.llm.tasks import concat_ranges, prepare_python_tasks, spread_by
from reelmood.operators.joins import broadcast_or_salted_join
from reelmood.operators.ordering import top_k
from reelmood.scratch import broadcast_if_small, materialize, materialize_with_size

# Matrix product scores can be off by this much, so candidates this near the cutoff are rescored too.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """A search index over the valid rows of a vector table. Create one with `VectorIndex.of`."""

    vectors: DataFrame
    n_vectors: int
    dimension: int
    tile_rows: int

    @classmethod
    def of(cls, vectors: DataFrame, tile_bytes: int = 16 * 1024**2) -> "VectorIndex":
        """Build an index. `tile_bytes` limits a task's indexed vectors and, separately, its queries."""
        spark = vectors.sparkSession
        prepare_python_tasks(spark)
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, n_vectors = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        rows_per_task = ceil(n_vectors / spark.sparkContext.defaultParallelism)
        tile_rows = max(1, min(tile_bytes // (8 * dimension), rows_per_task))
        return cls(
            valid_vectors.filter(F.size("embedding") == dimension),
            n_vectors,
            dimension,
            tile_rows,
        )

    def tune(
        self,
        k: int,
        recall: float = 0.98,
        n_tables: int = 3,
        sample_size: int = 200,
        seed: int = 0,
    ) -> HashFamily:
        """Tune a hash family to achieve `recall` on the `k` true neighbours of `sample_size` rows.

        Only the sampled vectors and their neighbours are collected to the driver.
        """
        sample_hash = F.xxhash64("vec_id", F.lit(seed))
        sample = self.vectors.orderBy(sample_hash, "embedding").limit(sample_size)
        ground_truth = (
            self.search_exactly(sample, k).select("query_id", "vec_id").toArrow()
        )
        if not len(ground_truth):
            return HashFamily.single_bucket(self.dimension)
        pairs = np.column_stack(ground_truth.columns)
        required_ids = self.vectors.sparkSession.createDataFrame(
            pa.table({"vec_id": np.unique(pairs)})
        )
        vectors_by_id = self.vectors.join(F.broadcast(required_ids), "vec_id").groupBy(
            "vec_id"
        )
        collected = _SortedVectors(
            vectors_by_id.agg(F.min("embedding").alias("embedding")).toArrow()
        )
        queries, neighbours = collected.units[collected.ids.searchsorted(pairs.T)]
        # With more projections, most buckets are empty and probing them costs more than it saves.
        max_projections = self.n_vectors.bit_length()
        return tune_hash_family(
            queries, neighbours, recall, n_tables, max_projections, seed
        )

    def search(self, queries: DataFrame, k: int, family: HashFamily) -> DataFrame:
        """Return each query's `k` nearest candidates as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact cosine similarity, with ties broken by the smaller id. Queries with
        fewer than `k` candidates in their probed buckets fall back to brute-force search.
        """
        queries = self._stored_queries(queries)
        results = materialize(self._search(queries, k, family))
        complete_ids = results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries = materialize(
            queries.join(complete_ids, "vec_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return results
        complete_results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_results.union(self.search_exactly(fallback_queries, k))

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact `k` nearest neighbours by brute force, with the same schema as `search`."""
        brute_force_family = HashFamily.single_bucket(self.dimension)
        return self._search(self._stored_queries(queries), k, brute_force_family)

    def _stored_queries(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _filter_valid_vectors(queries).filter(F.size("embedding") == self.dimension)
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return the indexed rows, keeping at most k + 1 duplicates of each embedding.

        Ties are broken by the smaller id, and one duplicate may be the query itself. Keeping the
        k + 1 smallest ids therefore gives identical results while avoiding quadratic cost.
        """
        keyed = self.vectors.withColumn("key", F.xxhash64("embedding"))
        hot_keys = materialize_with_size(
            keyed.groupBy("key").count().filter(F.col("count") > k + 1)
        )
        if not hot_keys.n_rows:
            return self.vectors
        duplicates, other_rows = (
            broadcast_or_salted_join(keyed, hot_keys, ["key"], ["vec_id"], how).drop(
                "key"
            )
            for how in ("left_semi", "left_anti")
        )
        capped_duplicates = top_k(duplicates, ["embedding"], ["vec_id"], k + 1).drop(
            "rank"
        )
        return other_rows.unionByName(materialize(capped_duplicates))

    def _search(self, queries: DataFrame, k: int, family: HashFamily) -> DataFrame:
        if k < 1:
            raise ValueError("k is at least 1")
        shards_per_table = 1 + self.n_vectors // self.tile_rows
        index_entries, query_probes = _assign_buckets(
            self._contenders(k), queries, family, shards_per_table
        )

        def count_splits(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("shard").agg(
                F.ceil(F.count("*") / self.tile_rows).alias(output_col)
            )

        split_counts = broadcast_if_small(
            count_splits(index_entries, "part").join(
                count_splits(query_probes, "block"), "shard"
            )
        )

        def group_by_tile(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = df.join(split_counts, "shard").withColumn(
                salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
            )
            replicated = salted.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            return spread_by(replicated, "shard", "part", "block")

        def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            return _find_nearest_in_tile(query_table, index_table, k)

        merged = (
            group_by_tile(query_probes, "block", "part")
            .cogroup(group_by_tile(index_entries, "part", "block"))
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        ranked = top_k(merged, ["query_id"], [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.98
) -> DataFrame:
    """Index `vectors`, tune for `recall`, and search. See `VectorIndex.search`."""
    index = VectorIndex.of(vectors)
    return index.search(queries, k, index.tune(k, recall))


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours found in `results`, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.join(
        results.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_finite_nonzero = is_finite & F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding").distinct()


def _assign_buckets(
    vectors: DataFrame, queries: DataFrame, family: HashFamily, shards_per_table: int
) -> tuple[DataFrame, DataFrame]:
    """Return vectors with their `bucket` per table, and queries with their `buckets` per `shard`."""

    @F.arrow_udf("array<struct<shard:long,buckets:array<long>>>")
    def compute_index_buckets(embeddings: pa.Array) -> pa.Array:
        return _group_keys_by_shard(
            family.keys(_normalize_embeddings(embeddings)), family, shards_per_table
        )

    @F.arrow_udf(compute_index_buckets.returnType)
    def compute_probe_buckets(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            _normalize_embeddings(embeddings), ceil(len(embeddings) / _QUERY_BATCH_SIZE)
        )
        probes = map(family.probes, batches)
        return pa.concat_arrays(
            [_group_keys_by_shard(keys, family, shards_per_table) for keys in probes]
        )

    index_entries = vectors.select(
        "*", F.inline_outer(compute_index_buckets("embedding"))
    )
    query_probes = materialize(
        queries.withColumn("visits", compute_probe_buckets("embedding"))
    )
    return (
        index_entries.select(
            "vec_id", "embedding", "shard", F.col("buckets")[0].alias("bucket")
        ),
        query_probes.select("vec_id", "embedding", F.inline("visits")),
    )


def _group_keys_by_shard(
    keys: np.ndarray, family: HashFamily, shards_per_table: int
) -> pa.Array:
    """Group the bucket keys in each row by shard."""
    shards = family.shards_of(keys, shards_per_table)
    order = shards.argsort(axis=1)
    shards = np.take_along_axis(shards, order, 1)
    keys = np.take_along_axis(keys, order, 1)
    is_group_start = np.diff(shards, axis=1, prepend=-1) != 0
    buckets = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_group_start), keys.size), keys.ravel()
    )
    groups = pa.StructArray.from_arrays(
        [shards[is_group_start], buckets], ["shard", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_group_start.sum(axis=1).cumsum()), groups
    )


def _rescale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their L2 norms.

    Scaling by a power of two avoids overflow and underflow without changing cosine similarity.
    """
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.sqrt((values * values).sum(axis=1))


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    values, norms = _rescale_embeddings(embeddings)
    return values / norms[:, None]


class _SortedVectors:
    """An Arrow table of vectors sorted by `vec_id`, with precomputed norms and unit vectors."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("vec_id")
        self.ids = self.table["vec_id"].to_numpy()
        self.values, self.norms = _rescale_embeddings(
            self.table["embedding"].combine_chunks()
        )
        self.units = self.values / self.norms[:, None]


def _find_nearest_in_tile(
    query_table: pa.Table, index_table: pa.Table, k: int
) -> pa.Table:
    """Return each query's top-k candidates within this tile, with their scores."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_table) and len(index_table):
        queries = _SortedVectors(query_table)
        indexed = _SortedVectors(index_table)
        bucket_order = indexed.table["bucket"].to_numpy().argsort()
        buckets = indexed.table["bucket"].to_numpy()[bucket_order]
        # Keep extra candidates, since duplicate ids can occupy several of the top k slots.
        limit = k + np.count_nonzero(np.diff(indexed.ids) == 0)
        for query_idx, probes in enumerate(queries.table["buckets"].to_numpy()):
            ranges = buckets.searchsorted(probes), buckets.searchsorted(probes, "right")
            candidates = bucket_order[concat_ranges(*ranges)]
            candidates = candidates[indexed.ids[candidates] != queries.ids[query_idx]]
            if len(candidates) > limit:
                approx_scores = (
                    indexed.units.take(candidates, axis=0) @ queries.units[query_idx]
                )
                candidates = candidates[
                    approx_scores
                    >= np.partition(approx_scores, -limit)[-limit] - _ROUNDING_TOLERANCE
                ]
            dots = (indexed.values[candidates] * queries.values[query_idx]).sum(axis=1)
            scores = dots / (indexed.norms[candidates] * queries.norms[query_idx])
            top_indices = np.lexsort((candidates, -scores))[:limit]
            query_ids = queries.ids[query_idx].repeat(len(top_indices))
            results.append(
                (query_ids, indexed.ids[candidates[top_indices]], scores[top_indices])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
