"""Substring deduplication using fixed-size blocks as anchors.

A duplicate passage of `w` words always contains a full block of half that length, however the
blocks of the earlier text are aligned. The search therefore has three steps:

1. Index the non-overlapping blocks of all documents as anchors, each with the first document that
   contains it, and probe the index with every rolling window of the same length.
2. Extend both sides of each hit to the surrounding `w`-word windows. Windows are grouped by
   fingerprint rather than compared pairwise, so a passage in n documents costs O(n), not O(n^2).
3. Merge the windows that also occur in an earlier document into maximal duplicate spans.

Anchors use short fingerprints, since a false positive only costs an extension. Extended windows use
at least 96 bits. Both are shuffled into buckets by fingerprint. Each batch first resolves matches
among its own documents and emits each fingerprint for only one document, so a passage shared by
most documents does not skew its bucket.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.arrays import bind_once
from reelmood.llm.buckets import BucketPartitioner, BucketEntries, unpack_entries
from reelmood.llm.columns import join_lookup
from reelmood.llm.tasks import prepare_python_tasks
from reelmood.llm.words import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    WORD_PATTERN,
    HashedWords,
    compute_rolling_hashes,
)
from reelmood.scratch import materialize_with_size

# Entry types: blocks to index, windows to look up, and matches already resolved within a batch.
_ANCHOR, _PROBE, _SETTLED = range(3)

_HIT_FIELDS = {"doc_id": pa.int64(), "anchor": pa.int32()}
_SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "text_key": pa.int64(),
    "start": pa.int32(),
    "stop": pa.int32(),
}
_WINDOW_FIELDS = {**_SPAN_FIELDS, "fingerprint": pa.int64(), "check": pa.int32()}


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, bucket_bytes: int = 8 * 1024**2
) -> DataFrame:
    """Remove passages of at least `min_words` from `text` that also occur under a smaller `doc_id`.

    Duplicates are detected against the original input, and repetition within a single document is
    kept. Adds `repeats`, the removed word spans, and `n_removed`, their total word count. The
    whitespace after each remaining word is preserved. Texts without duplicates, including nulls,
    are returned unchanged. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. `bucket_bytes` is the amount of text whose
    fingerprints one task holds in memory at a time.
    """
    duplicates = materialize_with_size(
        find_duplicate_passages(docs, min_words, bucket_bytes)
    )
    joined_df, match_col = join_lookup(
        docs, duplicates, doc_id=F.col("doc_id"), text_key=F.xxhash64("text")
    )
    spans = F.col(match_col).spans
    output_cols = {
        "text": F.when(spans.isNull(), F.col("text")).otherwise(
            _remove_spans(F.col("text"), spans)
        ),
        "repeats": F.coalesce(spans, F.array()),
        "n_removed": F.coalesce(F.col(match_col).n_words, F.lit(0)),
    }
    return joined_df.withColumns(output_cols).drop(match_col)


def find_duplicate_passages(
    docs: DataFrame, min_words: int = 50, bucket_bytes: int = 8 * 1024**2
) -> DataFrame:
    """Return the spans that `remove_duplicate_passages` removes, one row per affected text.

    `spans` are zero-based word ranges from `start` to `stop` (exclusive), covering `n_words` in
    total. `text_key`, the xxhash64 of the text, distinguishes rows that share a `doc_id`.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    prepare_python_tasks(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, ceil(n_bytes / bucket_bytes))
    block = (min_words + 1) // 2

    build_blocks = partial(_build_block_entries, block=block)
    hits = BucketPartitioner(n_buckets, _HIT_FIELDS).meet(
        texts, build_blocks, _probe_anchors, _HIT_FIELDS
    )
    anchors = materialize_with_size(
        hits.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    )

    hit_texts = texts.join(anchors.for_join(), "doc_id").withColumn(
        "text_key", F.xxhash64("text")
    )
    build_windows = partial(_build_window_entries, block=block, width=min_words)
    find_duplicates = partial(_find_duplicate_windows, width=min_words)
    return _merge_spans(
        BucketPartitioner(n_buckets, _WINDOW_FIELDS).meet(
            hit_texts, build_windows, find_duplicates, _SPAN_FIELDS
        )
    )


def _build_block_entries(batch: pa.RecordBatch, block: int) -> Iterator[BucketEntries]:
    """Yield anchors with their min `doc_id`, probes with their max `doc_id`, and in-batch hits."""
    words = HashedWords.of(batch["text"])
    starts = words.window_starts(block)
    doc_ids = batch["doc_id"].to_numpy()[words.text_of_word[starts]]
    dict_encoded = pa.array(
        compute_rolling_hashes(words.hashes, block)[starts]
    ).dictionary_encode()
    hashes = dict_encoded.dictionary.to_numpy()
    group_ids = dict_encoded.indices.to_numpy()
    min_doc_ids, max_doc_ids = (
        _reduce_by_group(reducer, doc_ids, group_ids)
        for reducer in (np.minimum, np.maximum)
    )
    anchors = hashes.astype(np.int32)
    bucket_keys = hashes >> np.uint64(32)

    is_block_start = words.place_in_text(starts) % block == 0
    block_groups = np.unique(group_ids[is_block_start])
    yield BucketEntries(
        _ANCHOR,
        bucket_keys[block_groups],
        {"doc_id": min_doc_ids[block_groups], "anchor": anchors[block_groups]},
    )
    yield BucketEntries(_PROBE, bucket_keys, {"doc_id": max_doc_ids, "anchor": anchors})

    # Extending a run of hits only at its ends and block starts covers the same windows as
    # extending every hit.
    hit_indices = np.flatnonzero((min_doc_ids < max_doc_ids)[group_ids])
    is_run_start, is_run_end = _find_run_boundaries(words, starts[hit_indices])
    hit_indices = hit_indices[is_run_start | is_run_end | is_block_start[hit_indices]]
    local_hits = {
        "doc_id": doc_ids[hit_indices],
        "anchor": anchors[group_ids[hit_indices]],
    }
    yield BucketEntries(_SETTLED, _hash_doc_ids(local_hits["doc_id"]), local_hits)


def _probe_anchors(bucket: pa.Table) -> pa.Table:
    """Return both sides of each match between a window and a block from an earlier document."""
    blocks, probes, local_hits = (
        unpack_entries(bucket, entry_type, *_HIT_FIELDS)
        for entry_type in (_ANCHOR, _PROBE, _SETTLED)
    )
    # index_in returns the first match, so sort to resolve each anchor to its smallest doc_id.
    blocks = blocks.sort_by("doc_id")
    block_indices = pc.index_in(probes["anchor"], blocks["anchor"].combine_chunks())
    is_hit = pc.less(blocks["doc_id"].take(block_indices), probes["doc_id"])
    matched_blocks = blocks.take(block_indices.filter(is_hit).unique())
    return pa.concat_tables([matched_blocks, probes.filter(is_hit), local_hits])


def _build_window_entries(
    batch: pa.RecordBatch, block: int, width: int
) -> Iterator[BucketEntries]:
    """Yield entries for the full-width windows that contain an anchor hit."""
    words = HashedWords.of(batch["text"])
    anchors = pa.array(compute_rolling_hashes(words.hashes, block).astype(np.int32))
    is_hit = pc.is_in(anchors, batch["anchors"].flatten()).to_numpy(
        zero_copy_only=False
    )
    cum_hits = np.append(0, np.cumsum(is_hit))
    starts = words.window_starts(width)
    starts = starts[cum_hits[starts + width - block + 1] > cum_hits[starts]]

    hashes, check_hashes = (
        compute_rolling_hashes(words.hashes, width, seed)[starts] for seed in (1, 2)
    )
    windows = {
        "doc_id": batch["doc_id"].to_numpy()[words.text_of_word[starts]],
        "text_key": batch["text_key"].to_numpy()[words.text_of_word[starts]],
        "start": words.place_in_text(starts).astype(np.int32),
        "fingerprint": hashes.view(np.int64),
        "check": check_hashes.astype(np.int32),
    }
    is_duplicate = _occurs_in_earlier_doc(
        windows["fingerprint"], windows["check"], windows["doc_id"]
    )

    probes = {name: values[~is_duplicate] for name, values in windows.items()}
    yield BucketEntries(_PROBE, check_hashes[~is_duplicate] >> np.uint64(32), probes)

    run_starts, run_ends = (
        np.flatnonzero(is_duplicate)[mask]
        for mask in _find_run_boundaries(words, starts[is_duplicate])
    )
    spans = {
        name: windows[name][run_starts] for name in ("doc_id", "text_key", "start")
    }
    spans["stop"] = windows["start"][run_ends] + width
    yield BucketEntries(_SETTLED, _hash_doc_ids(spans["doc_id"]), spans)


def _find_duplicate_windows(bucket: pa.Table, width: int) -> pa.Table:
    """Return the spans of windows that also occur in an earlier document."""
    windows = unpack_entries(
        bucket, _PROBE, "doc_id", "text_key", "start", "fingerprint", "check"
    )
    comparison_arrays = (
        windows[name].to_numpy() for name in ("fingerprint", "check", "doc_id")
    )
    duplicates = windows.select(["doc_id", "text_key", "start"]).filter(
        _occurs_in_earlier_doc(*comparison_arrays)
    )
    spans = duplicates.append_column(
        "stop", pa.array(duplicates["start"].to_numpy() + width)
    )
    return pa.concat_tables([spans, unpack_entries(bucket, _SETTLED, *_SPAN_FIELDS)])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    key_cols = ("doc_id", "text_key")
    ordered_window = Window.partitionBy(*key_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1)
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_df.withColumn("chain", F.sum("opens").over(running_window))
        .groupBy(*key_cols, "chain")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
            F.sum(F.col("stop") - F.col("start")).alias("n_words"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(words: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(words))
        kept_slices = F.zip_with(
            starts, stops, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.rtrim(F.concat_ws("", F.flatten(kept_slices)), F.lit(WHITESPACE_CHARS))

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        concat_remaining,
    )


def _occurs_in_earlier_doc(
    fingerprints: np.ndarray, check_hashes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    key_buffer = pa.py_buffer(np.column_stack([fingerprints, check_hashes]))
    keys = pa.Array.from_buffers(pa.binary(16), len(doc_ids), [None, key_buffer])
    group_ids = keys.dictionary_encode().indices.to_numpy()
    return _reduce_by_group(np.minimum, doc_ids, group_ids)[group_ids] < doc_ids


def _reduce_by_group(
    reducer: np.ufunc, values: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum or maximum of each group. Group ids must be consecutive from 0."""
    result = np.empty(group_ids.max(initial=-1) + 1, values.dtype)
    result[group_ids] = values
    reducer.at(result, group_ids, values)
    return result


def _find_run_boundaries(
    words: HashedWords, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the indices that start and end a run of consecutive words within a text."""
    gapped_indices = word_indices + words.text_of_word[word_indices]
    return (
        np.diff(gapped_indices, prepend=-2) != 1,
        np.diff(gapped_indices, append=-2) != 1,
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Return bucket keys that spread documents evenly, regardless of the stride of their ids.

    Entries resolved within a batch only pass through the shuffle, so they are bucketed by document.
    """
    return doc_ids % (2**31 - 1)
