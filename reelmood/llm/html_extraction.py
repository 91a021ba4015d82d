"""Extract the main text of web pages using per-host wrapper induction."""

import json
import pickle
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.columns import join_skewed_lookup
from reelmood.llm.html_tree import parse_page
from reelmood.llm.tasks import prepare_python_tasks
from reelmood.llm.words import sanitize_text
from reelmood.llm.wrappers import (
    DUPLICATE_NOVELTY_THRESHOLD,
    Draft,
    Slot,
    compute_block_sizes,
    finalize_draft,
    compute_layout_signature,
    extract_main_blocks,
    merge_drafts,
    build_outline,
    build_page_draft,
)
from reelmood.operators.joins import broadcast_or_salted_join
from reelmood.scratch import materialize, materialize_with_size

# Target size of each partition of a host's pages. A page's size is its outline plus the overhead.
_PART_BYTES = 1024**2
_PAGE_OVERHEAD_BYTES = 4096
# Maximum number of partial drafts combined in one merge.
_FAN_IN = 32

_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "title": pa.string(),
        "layout": pa.string(),
        "outline": pa.string(),
        "sizes": pa.map_(pa.int64(), pa.int64()),
        "n_chars": pa.int64(),
    }
)
_DRAFT_SCHEMA = "host string, part long, draft binary"
_WRAPPER_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.string()})


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a JSON `wrapper` for each `host` that has at least two distinct articles.

    All of a host's pages are used, after deduplicating articles. Large hosts are hash-partitioned
    and their partial drafts merged by tree aggregation, so no task receives all of their pages.
    """
    prepare_python_tasks(pages.sparkSession)
    outlines = _deduplicate_articles(_build_outlines(pages))
    host_bytes = F.sum(F.octet_length("outline") + _PAGE_OVERHEAD_BYTES)
    hosts = materialize_with_size(
        outlines.groupBy("host").agg(F.ceil(host_bytes / _PART_BYTES).alias("n_parts"))
    )
    unique_blocks = (
        _explode_blocks(outlines)
        .groupBy("host", "block")
        .agg(F.min("page").alias("page"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") == 1)
        .groupBy("host", "page")
        .agg(F.collect_list("block").alias("own"))
    )
    drafts = (
        broadcast_or_salted_join(
            outlines, hosts, ["host"], ["page"], content_bytes=F.octet_length("outline")
        )
        .join(unique_blocks.hint("merge"), ["host", "page"], "left")
        .select(
            "host",
            F.pmod("page", "n_parts").alias("part"),
            "page",
            "layout",
            "outline",
            "own",
        )
        .groupBy("host", "part")
        .applyInArrow(_build_partial_draft, _DRAFT_SCHEMA)
    )
    n_parts = hosts.frame.agg(F.max("n_parts")).first()[0] or 0
    while n_parts > _FAN_IN:
        drafts = (
            drafts.selectExpr(
                "host", f"part div {_FAN_IN} AS part", "part AS place", "draft"
            )
            .groupBy("host", "part")
            .applyInArrow(_merge_partial_drafts, _DRAFT_SCHEMA)
        )
        n_parts = -(-n_parts // _FAN_IN)
    by_host = drafts.withColumnRenamed("part", "place").groupBy("host")
    return by_host.applyInArrow(_finalize_host_wrapper, "host string, wrapper string")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with the article in each page's full `html`, minus markup and boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; `<br>` ends a block. The text is empty if there is no article or no HTML.
    `wrappers` are induced from `pages` unless provided. If a page's `url` is null or its host has
    no wrapper, extraction falls back to the page's own structure. Duplicate rows are preserved.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, definitions: pa.Array) -> pa.Array:
        texts = [
            "\n".join(
                extract_main_blocks(parse_page(html).root, _load_wrapper(definition))
            )
            for html, definition in zip(htmls.to_pylist(), definitions.to_pylist())
        ]
        return pa.array(texts, pa.string())

    prepare_python_tasks(pages.sparkSession)
    wrappers = materialize_with_size(
        induce_wrappers(pages) if wrappers is None else wrappers
    )
    page_id = F.xxhash64("url", "html")
    joined_df, lookup_col = join_skewed_lookup(
        pages, wrappers, "host", extract_host("url"), page_id, "html"
    )
    text = extract_text(sanitize_text("html"), F.col(lookup_col).wrapper)
    return joined_df.withColumn("text", text).drop(lookup_col)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or an empty string if absent."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), pattern, 1)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Build the outline of each non-empty page that has a host, keyed by its `page` hash."""
    valid_pages = pages.filter(
        (extract_host("url") != "") & (F.col("html") != "")
    ).select(
        extract_host("url").alias("host"),
        F.xxhash64("url", "html").alias("page"),
        sanitize_text("html").alias("html"),
    )
    outlines = valid_pages.mapInArrow(
        _outline_page_batches,
        "host string, page long, title string, layout string, outline string, "
        "sizes map<long, long>, n_chars long",
    )
    return materialize(outlines.withColumn("title", F.xxhash64("title")))


def _outline_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            title, root = parse_page(row.pop("html"))
            sizes = compute_block_sizes(root)
            outline = json.dumps(build_outline(root), separators=(",", ":"))
            row.update(
                title=title, layout=compute_layout_signature(root), outline=outline
            )
            row.update(sizes=list(sizes.items()), n_chars=sum(sizes.values()))
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE_SCHEMA)


def _explode_blocks(outlines: DataFrame) -> DataFrame:
    return outlines.select(
        "host", "title", "page", F.explode("sizes").alias("block", "size")
    )


def _deduplicate_articles(outlines: DataFrame) -> DataFrame:
    """Drop duplicate pages (same title and mostly the same text) within each host.

    Otherwise the repeated article would be mistaken for constant template text.
    """
    novel_char_counts = (
        _explode_blocks(outlines)
        .groupBy("host", "title", "block", "size")
        .agg(F.min("page").alias("page"))
        .groupBy("host", "page")
        .agg(F.sum("size").alias("new_chars"))
    )
    return materialize(
        outlines.dropDuplicates(["host", "page"])
        .join(novel_char_counts.hint("merge"), ["host", "page"])
        .filter(F.col("new_chars") > DUPLICATE_NOVELTY_THRESHOLD * F.col("n_chars"))
    )


def _build_partial_draft(pages: pa.Table) -> pa.Table:
    drafts = (
        build_page_draft(
            page["layout"], json.loads(page["outline"]), set(page["own"] or ())
        )
        for page in pages.sort_by("page").to_pylist()
    )
    return _serialize_draft_row(pages, merge_drafts(drafts))


def _merge_partial_drafts(parts: pa.Table) -> pa.Table:
    return _serialize_draft_row(parts, _merged(parts))


def _finalize_host_wrapper(parts: pa.Table) -> pa.Table:
    wrapper = finalize_draft(_merged(parts))
    rows = [{"host": parts["host"][0], "wrapper": wrapper.to_json()}] if wrapper else []
    return pa.Table.from_pylist(rows, _WRAPPER_SCHEMA)


def _merged(parts: pa.Table) -> Draft:
    return merge_drafts(
        pickle.loads(draft.as_py()) for draft in parts.sort_by("place")["draft"]
    )


def _serialize_draft_row(group: pa.Table, draft: Draft) -> pa.Table:
    keys = group.select(["host", "part"])[:1]
    return keys.append_column("draft", pa.array([pickle.dumps(draft)], pa.binary()))


@lru_cache(256)
def _load_wrapper(definition: str | None) -> Slot | None:
    return Slot.from_json(definition) if definition else None
