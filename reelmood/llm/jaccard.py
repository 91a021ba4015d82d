"""Similarity self-join of documents on the Jaccard index of their word shingles.

1. Exact duplicates are reduced to one representative, the document with the smallest id.
2. The tries of an LSH forest are truncated at the longest prefix that meets the target recall. Each
   node at that depth is a bucket. A text that shares no bucket has no candidates and is skipped.
3. Each remaining text is compared with its pivot (`head`), the smallest id in its buckets. Texts
   with the same pivot form a `family`. Jaccard distance is a metric, so all texts within half the
   maximum distance of a pivot match each other. They form the family's `core`, whose matches are
   counted without pairwise comparison.
4. Families are partitioned into blocks of bounded size. Two blocks that share a bucket and are not
   from the same core form a `tile`, which receives only the texts in the shared buckets. No pair of
   texts appears in more than one tile.
5. A task builds an LSH forest for a tile, queries it with progressively shorter prefixes and verifies
   each candidate against the full shingle sets. Candidate pairs are never materialized as rows.

Each `doc_id` identifies one document: if several rows share an id, the text with the smallest digest
is used. Rows with a null id are ignored. A text without words matches nothing, not even its copies.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.columns import join_lookup
from reelmood.llm.components import connected_components
from reelmood.llm.lsh_forest import LSHForest, SimilarityConfig, count_suffix_bits
from reelmood.llm.tasks import balanced_slices, prepare_python_tasks, spread_by
from reelmood.llm.words import WORD_PATTERN
from reelmood.operators.joins import broadcast_or_salted_join, salted_join
from reelmood.scratch import (
    Measured,
    broadcast_if_small,
    materialize,
    materialize_with_size,
)

BLOCK_BYTES = 2 * 1024**2

# Fixed overhead added to each text's size, which bounds the number of texts per block.
_TEXT_OVERHEAD_BYTES = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, `n_links` and `copy_of`.

    `class_id` is the smallest id in the document's connected component, and `copy_of` the smallest
    id with identical text. `n_links` counts its direct matches, including exact duplicates.
    """
    clusters = _SimilarityJoin(docs, similarity, block_bytes).classes(
        core_from=(1 + similarity.threshold) / 2
    )
    return clusters.drop("digest", "n_rows")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return similar pairs of distinct texts as `doc_id`, a larger `other_id`, and `jaccard`.

    Each text is identified by its smallest id, which is `copy_of` in `cluster_near_duplicates`.
    """
    similarity_join = _SimilarityJoin(docs, similarity, block_bytes)
    without_cores = similarity_join.candidates.withColumn(
        "core", F.lit(None).cast("long")
    )
    return similarity_join.search(
        without_cores, _list_tile_edges, "doc_id long, other_id long, jaccard double"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per cluster, with the cluster's smallest id. All rows with a null id are kept."""
    # Match counts are not needed here, so any text that matches the pivot can be in the core.
    clusters = _SimilarityJoin(docs, similarity, block_bytes).classes(
        core_from=similarity.threshold
    )
    is_representative = F.col("doc_id") == F.col("class_id")
    duplicate_ids = materialize_with_size(
        clusters.filter(~is_representative | (F.col("n_rows") > 1)).select(
            "doc_id",
            is_representative.alias("stays"),
            F.when(is_representative, F.col("digest")).alias("digest"),
        )
    )
    unique_df, _ = join_lookup(docs, duplicate_ids, "left_anti", doc_id=F.col("doc_id"))
    multi_row_ids = duplicate_ids.view(duplicate_ids.frame.filter("stays"))
    if multi_row_ids.frame.isEmpty():
        return unique_df
    joined_df, lookup_col = join_lookup(
        docs, multi_row_ids, "inner", doc_id=F.col("doc_id")
    )
    representative_df = joined_df.filter(
        F.col(lookup_col).digest.eqNullSafe(_text_digest())
    ).drop(lookup_col)
    return unique_df.union(representative_df.dropDuplicates(["doc_id"]))


class _SimilarityJoin:
    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, block_bytes: int):
        prepare_python_tasks(docs.sparkSession)
        self._similarity = similarity
        self._block_bytes = block_bytes
        self._texts = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"), "text", _text_digest().alias("digest")
        )
        self._members = materialize(
            self._texts.groupBy("doc_id").agg(
                F.min("digest").alias("digest"), F.count("*").alias("n_rows")
            )
        )
        self._originals = materialize_with_size(
            self._members.dropna()
            .groupBy("digest")
            .agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n_copies"))
        )
        self.candidates = self._find_candidates()

    def classes(self, core_from: float) -> DataFrame:
        """Assign each document to a near-duplicate cluster.

        `core_from` is the minimum Jaccard index with the pivot for a text to be in its family's core.
        """
        candidates = self._with_cores(core_from)
        core_members = candidates.select("doc_id", "core", "n_copies").dropna()
        core_sizes = materialize_with_size(
            core_members.groupBy("core").agg(F.sum("n_copies").alias("n_docs"))
        )
        edges = materialize(
            self.search(
                candidates, _summarize_tile_edges, "node long, root long, n_links long"
            ).union(
                _join_on_skewed_keys(core_members, core_sizes, "core").selectExpr(
                    "doc_id", "core", "n_docs - n_copies"
                )
            )
        )
        roots = connected_components(edges.select("node", "root")).frame
        node_stats = materialize_with_size(
            edges.select("node", "n_links")
            .unionByName(roots, allowMissingColumns=True)
            .groupBy(F.col("node").alias("copy_of"))
            .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
        )
        n_links = F.zeroifnull(F.col("n_copies") - 1) + F.zeroifnull("n_links")
        members = _join_on_skewed_keys(
            self._members, self._originals, "digest", how="left"
        )
        members = members.withColumn("copy_of", F.coalesce("copy_of", "doc_id"))
        return (
            _join_on_skewed_keys(members, node_stats, "copy_of", how="left")
            .withColumns(
                {"class_id": F.coalesce("root", "copy_of"), "n_links": n_links}
            )
            .select("doc_id", "class_id", "n_links", "copy_of", "digest", "n_rows")
        )

    def search(
        self,
        candidates: DataFrame,
        process_tile: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self._similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            sorted_tile = tile.sort_by(
                [("block", "ascending"), ("doc_id", "ascending")]
            )
            return process_tile(sorted_tile, similarity)

        tiles = (
            candidates.join(broadcast_if_small(self._routes(candidates)), "doc_id")
            .withColumn("other", F.explode("meets"))
            .withColumn("tile", F.sort_array(F.array("block", "other")))
            .select("tile", "block", "other", "doc_id", "n_copies", "text")
        )
        return spread_by(tiles, "tile").applyInArrow(search_tile, schema)

    def _find_candidates(self) -> DataFrame:
        """Return representatives in shared buckets (`nodes`), with their text and pivot (`family`)."""
        representatives = self._originals.frame.withColumnRenamed("copy_of", "doc_id")
        texts = self._texts.join(
            self._originals.view(representatives).for_join(), ["doc_id", "digest"]
        )
        signatures = materialize(
            texts.select("doc_id", "digest", "n_copies", "text").mapInArrow(
                partial(_compute_signatures, similarity=self._similarity),
                "doc_id long, digest binary, n_copies long, signature array<long>",
            )
        )
        bucket_id = F.shiftright(
            "key", count_suffix_bits(self._similarity.sufficient_depth)
        )
        doc_buckets = signatures.withColumn("key", F.explode("signature")).withColumn(
            "node", bucket_id
        )
        shared_buckets = (
            doc_buckets.groupBy("node")
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .filter(F.col("first") < F.col("last"))
        )
        candidate_docs = (
            _join_on_skewed_keys(
                doc_buckets, materialize_with_size(shared_buckets.drop("last")), "node"
            )
            .groupBy("doc_id", "digest", "n_copies")
            .agg(F.collect_set("node").alias("nodes"), F.min("first").alias("family"))
        )
        return materialize(
            self._texts.join(broadcast_if_small(candidate_docs), ["doc_id", "digest"])
            .dropDuplicates(["doc_id"])
            .withColumn(
                "weight", F.octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES
            )
        )

    def _with_cores(self, core_from: float) -> DataFrame:
        similarity = self._similarity

        @F.arrow_udf("double")
        def jaccard(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
            return pa.array(
                similarity.jaccard_of_pairs(texts, pivot_texts), pa.float64()
            )

        families = broadcast_if_small(self.candidates.select("family").distinct())
        pivots = self.candidates.selectExpr(
            "doc_id AS family", "text AS head", "weight AS size"
        )
        pivots = pivots.join(families, "family", "left_semi")
        text_bytes = F.col("weight")
        pairs = salted_join(
            self.candidates, pivots, ["family"], ["doc_id"], content_bytes=text_bytes
        )
        # A much longer pivot is not worth sending to the UDF; such texts are compared in tiles instead.
        core_pairs = pairs.filter(F.col("size") <= 2 * text_bytes).filter(
            jaccard("text", "head") >= core_from
        )
        core_members = broadcast_if_small(
            core_pairs.select("doc_id", F.col("family").alias("core"))
        )
        return self.candidates.join(core_members, "doc_id", "left")

    def _routes(self, candidates: DataFrame) -> DataFrame:
        """Return each text to be compared, its `block` and the blocks to compare it with (`meets`).

        A `group` is either a family's core or its remaining texts. Texts are joined to the groups in
        their buckets before those are expanded to blocks, which avoids fan-out over a text's own core.
        """
        group_key = F.struct("family", F.col("core").isNotNull().alias("is_core"))
        keyed_df = candidates.withColumn("group", group_key)
        group_sizes = keyed_df.groupBy("group").agg(
            F.sum("weight").alias("group_weight")
        )
        partition_id = F.pmod(
            F.xxhash64("doc_id"), F.ceil(F.col("group_weight") / self._block_bytes)
        )
        block_assignments = (
            _join_on_skewed_keys(keyed_df, materialize_with_size(group_sizes), "group")
            .withColumn("block", F.xxhash64("group", partition_id))
            .select("doc_id", "group", "block", F.explode("nodes").alias("node"))
        )
        block_counts = block_assignments.groupBy("node", "group", "block").count()
        blocks = materialize_with_size(
            block_counts.withColumnsRenamed({"group": "met", "block": "other"})
        )
        groups = blocks.reduced_to(blocks.frame.select("node", "met").distinct())
        is_own_core = (F.col("met") == F.col("group")) & F.col("group.is_core")
        return (
            _join_on_skewed_keys(
                _join_on_skewed_keys(block_assignments, groups, "node").filter(
                    ~is_own_core
                ),
                blocks,
                "node",
                "met",
            )
            .filter((F.col("other") != F.col("block")) | (F.col("count") > 1))
            .groupBy("doc_id", "block")
            .agg(F.collect_set("other").alias("meets"))
        )


def _join_on_skewed_keys(
    df: DataFrame, lookup: Measured, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys, using a broadcast or salting by `doc_id`."""
    return broadcast_or_salted_join(df, lookup, join_keys, ["doc_id"], how)


def _text_digest() -> Column:
    """Return a 128-bit hash of the `text` column, or null if the text contains no words."""
    return F.when(
        F.col("text").rlike(WORD_PATTERN),
        F.unhex(F.substring(F.sha2("text", 256), 1, 32)),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in balanced_slices(pc.binary_length(batch["text"]).to_numpy()):
            keys = similarity.signatures(
                list(similarity.shingle_sets(batch["text"][row_slice]))
            )
            signatures = pa.array(list(keys), pa.list_(pa.int64()))
            yield batch[row_slice].drop_columns("text").append_column(
                "signature", signatures
            )


def _search(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, match indices, Jaccard scores) for each text in the tile's first block.

    Only later rows are searched, so each matching pair is emitted once.
    """
    forest = LSHForest(tile["text"].combine_chunks(), similarity)
    blocks = tile["block"].to_numpy()
    other_blocks = tile["other"].to_numpy()
    row_indices = np.arange(len(tile))
    for query_idx in np.flatnonzero(blocks <= other_blocks):
        yield query_idx, *forest.links(
            query_idx, (blocks == other_blocks[query_idx]) & (row_indices > query_idx)
        )


def _summarize_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each matched text with its component's smallest id and its match count in this tile."""
    doc_ids = tile["doc_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    roots = np.arange(len(doc_ids))
    n_links = np.zeros(len(doc_ids), np.int64)
    for query_idx, matches, _ in _search(tile, similarity):
        n_links[query_idx] += n_copies[matches].sum()
        n_links[matches] += n_copies[query_idx]
        if (roots[matches] != roots[query_idx]).any():
            roots_to_merge = np.append(roots[matches], roots[query_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[
                doc_ids[roots_to_merge].argmin()
            ]
    return pa.table(
        {"node": doc_ids, "root": doc_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _list_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    query_indices, matches, scores = zip(*_search(tile, similarity))
    endpoints = (
        doc_ids[np.repeat(query_indices, list(map(len, matches)))],
        doc_ids[np.concatenate(matches)],
    )
    smaller_ids, larger_ids = np.sort(endpoints, axis=0)
    return pa.table(
        {
            "doc_id": smaller_ids,
            "other_id": larger_ids,
            "jaccard": np.concatenate(scores),
        }
    )
