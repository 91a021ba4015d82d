"""Wrapper induction: learn a host's page template by aligning the DOM trees of its pages.

Pages are merged into one slot tree per layout using Yang's simple tree matching. The resulting
drafts hold additive counts, so partial drafts can be merged too. A slot whose text recurs across
pages is classified as template. The variable slot with the most prose locates the article. If a
host has no wrapper, all of its slots are treated as variable.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import numpy as np
from xxhash import xxh3_64_intdigest

from reelmood.llm.html_tree import TEXT_LABEL, Node, Page, iter_leaves

# A page is a duplicate if at most this fraction of its text is new among pages with the same title.
DUPLICATE_NOVELTY_THRESHOLD = 0.2

# Slot limit for a run of same-shaped siblings with unique text. The last slot aggregates the rest.
_MAX_SLOTS_PER_RUN = 16
# A paragraph within variable text is template only if it appears on at least this many pages, and
# on nearly all of the slot's pages.
_MIN_PAGES_FOR_PARAGRAPH = 5
_DOMINANT_SHARE = 0.9
# A block is typical of a variable slot if it appears on at least this fraction of the slot's pages.
_TYPICAL_SHARE = 0.05
# Tags that structure article content rather than separate the regions of a page.
_PROSE_TAGS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_LAYOUT_NEUTRAL_TAGS = _PROSE_TAGS | {
    "caption",
    "figcaption",
    "table",
    "td",
    "th",
    "tr",
}

_AlignedPairs = list[tuple["Slot", "Node | Slot"]]


@dataclass
class Tally:
    """Text statistics for a slot. Text unique to one page of the host is tracked by length only."""

    n_pages: int = 0
    prose_chars: float = 0
    own_chars: float = 0
    longest: int = 0
    in_article: bool = False
    # Page count of each non-unique block, keyed by (checksum, length).
    shared: Counter[tuple[int, int]] = field(default_factory=Counter)
    # Leaves that contain only shared blocks.
    shared_leaves: set[tuple[tuple[int, int], ...]] = field(default_factory=set)

    def add(self, other: "Tally") -> None:
        self.n_pages += other.n_pages
        self.prose_chars += other.prose_chars
        self.own_chars += other.own_chars
        self.longest = max(self.longest, other.longest)
        self.in_article |= other.in_article
        self.shared.update(other.shared)
        self.shared_leaves |= other.shared_leaves


@dataclass(eq=False)
class Slot:
    """A node in a host's layout tree. Text is stored as checksums."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    # Average number of page-unique prose characters in this slot.
    varying_chars: float = 0.0
    # Length of the longest text seen if this is a template slot; otherwise 0.
    template_chars: int = 0
    # `familiar` holds the blocks that identify the slot (all recurring blocks for a template slot).
    # `constant` holds the template blocks embedded in variable text.
    familiar: set[int] = field(default_factory=set)
    constant: set[int] = field(default_factory=set)
    n_pages: int = 0
    # Per-layout wrappers, labeled by layout signature. Set only on the root of a host's wrapper.
    layouts: list["Slot"] = field(default_factory=list)
    # Set only on the leaves of a draft.
    tally: Tally | None = None

    def to_json(self) -> str:
        def to_serializable(value: Slot | set) -> dict | list:
            if isinstance(value, set):
                return sorted(value)
            return {name: item for name, item in vars(value).items() if item}

        return json.dumps(self, default=to_serializable, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Slot":
        def decode_slot(fields: dict) -> Slot:
            set_fields = {
                name: set(fields.get(name, ())) for name in ("familiar", "constant")
            }
            return cls(**fields | set_fields)

        return json.loads(text, object_hook=decode_slot)


# Slot trees keyed by layout signature, with counts accumulated but not yet classified.
Draft = dict[str, Slot]


def induce_wrapper(pages: Iterable[Page]) -> Slot | None:
    """Learn a wrapper from pages, or return None if they have fewer than two distinct articles."""
    roots = list(_deduplicate_articles(pages))
    page_counts = Counter(
        block for root in roots for block in compute_block_sizes(root)
    )
    unique_blocks = {block for block, n in page_counts.items() if n == 1}
    drafts = (
        build_page_draft(
            compute_layout_signature(root), build_outline(root), unique_blocks
        )
        for root in roots
    )
    return finalize_draft(merge_drafts(drafts))


def compute_block_sizes(root: Node) -> dict[int, int]:
    """Map the checksum of each distinct text block on a page to its length."""
    return {
        _checksum(block): len(block)
        for leaf, _ in iter_leaves(root)
        for block in leaf.blocks
    }


def compute_layout_signature(root: Node) -> str:
    """Hash the distinct DOM paths to a page's text, ignoring prose, list and table tags."""
    paths = (
        "/".join(
            node.label for node in ancestors if node.tag not in _LAYOUT_NEUTRAL_TAGS
        )
        for _, ancestors in iter_leaves(root)
    )
    return f"{_checksum(' '.join(dict.fromkeys(paths))):x}"


def build_outline(node: Node, in_article: bool = False) -> list:
    """Convert a page tree to nested lists, replacing text with checksums and lengths."""
    if node.blocks:
        return [
            TEXT_LABEL,
            list(compute_block_sizes(node).items()),
            node.n_chars,
            node.link_chars,
            in_article,
        ]
    in_article |= node.is_article
    return [node.label, *(build_outline(child, in_article) for child in node.children)]


def build_page_draft(layout: str, outline: list, unique_blocks: set[int]) -> Draft:
    """Build a single-page draft. `unique_blocks` are those found on no other page of the host."""

    def build_slot(label: str, *parts) -> Slot:
        if label != TEXT_LABEL:
            return Slot(
                label, _collapse_sibling_runs([build_slot(*child) for child in parts])
            )
        blocks, n_chars, link_chars, in_article = parts
        shared = tuple(
            (block, size) for block, size in blocks if block not in unique_blocks
        )
        unique_chars = sum(size for block, size in blocks if block in unique_blocks)
        tally = Tally(
            1, n_chars - link_chars, unique_chars, n_chars, in_article, Counter(shared)
        )
        if not unique_chars:
            tally.shared_leaves.add(shared)
        return Slot(label, familiar={blocks[0][0]} - unique_blocks, tally=tally)

    return {layout: build_slot(*outline)}


def merge_drafts(drafts: Iterable[Draft]) -> Draft:
    """Merge drafts by layout into a single draft that covers all of their pages."""
    merged = {}
    for draft in drafts:
        for layout, root in draft.items():
            if layout not in merged:
                merged[layout] = Slot(layout)
            _merge_into_wrapper(merged[layout], root)
    return merged


def finalize_draft(draft: Draft) -> Slot | None:
    """Convert a draft to a wrapper, or return None if it has fewer than two distinct articles.

    Each layout with enough pages is also classified separately, so that a rare layout is not
    dominated by a common one that uses the same elements for a different purpose.
    """
    wrapper = Slot("body")
    slot_maps = {
        root: _merge_into_wrapper(wrapper, root) for _, root in sorted(draft.items())
    }
    if len(slot_maps) > 1:
        wrapper.layouts = [
            x
            for x in slot_maps
            if _classify_tree(x, slot_maps[x], _MIN_PAGES_FOR_PARAGRAPH)
        ]
    if not _classify_tree(wrapper, {}, 2):
        wrapper.children = []
    return wrapper if wrapper.children or wrapper.layouts else None


def extract_main_blocks(root: Node, wrapper: Slot | None) -> list[str]:
    """Return the text blocks of a page's article in document order.

    The wrapper's slots locate the article. Within it, text counts as template only if the text
    itself recurs.
    """
    if wrapper and wrapper.layouts:
        layout = compute_layout_signature(root)
        wrapper = next(
            (candidate for candidate in wrapper.layouts if candidate.label == layout),
            wrapper,
        )
    node_to_slot = (
        {node: slot for slot, node in match_trees(wrapper, root)[1]} if wrapper else {}
    )
    leaf_ancestors = dict(iter_leaves(root))
    variable_leaves = {
        leaf: ancestors
        for leaf, ancestors in leaf_ancestors.items()
        if not _is_template(leaf, node_to_slot.get(leaf))
    } or {
        leaf: ancestors
        for leaf, ancestors in leaf_ancestors.items()
        if not _is_recurring_text(leaf, node_to_slot[leaf])
    }
    if not variable_leaves:
        return []

    def score_leaf(leaf: Node) -> float:
        slot = node_to_slot.get(leaf)
        is_variable_slot = slot is not None and not slot.template_chars
        prose_score = 1 + (
            slot.varying_chars if is_variable_slot else leaf.n_chars - leaf.link_chars
        )
        articles = [
            node
            for node in variable_leaves[leaf]
            if node.is_article or node.tag == "main"
        ]
        has_headline = leaf.has_headline or any(node.has_headline for node in articles)
        return prose_score * (4 if articles else 1) * (4 if has_headline else 1)

    main_leaf = max(variable_leaves, key=score_leaf)
    n_articles = node_to_slot[main_leaf].n_pages if main_leaf in node_to_slot else 0
    min_pages = min(_MIN_PAGES_FOR_PARAGRAPH, _DOMINANT_SHARE * n_articles)
    content_leaves = {
        leaf: ancestors
        for leaf, ancestors in leaf_ancestors.items()
        if leaf in variable_leaves
        or node_to_slot[leaf].n_pages < min_pages
        or not _is_recurring_text(leaf, node_to_slot[leaf])
    }
    return [
        block
        for leaf in _expand_to_article(main_leaf, content_leaves)
        if leaf is main_leaf
        or leaf.has_headline
        or not _is_link_list(leaf, leaf_ancestors[leaf])
        for block in leaf.blocks
        if leaf not in node_to_slot
        or _checksum(block) not in node_to_slot[leaf].constant
    ]


def match_trees(
    slot: Slot, node: Node | Slot, by_text: bool = True
) -> tuple[int, _AlignedPairs]:
    """Return the score and pairs of the best alignment that preserves labels, parents and order.

    Each pair scores 1. With `by_text`, a match on a slot's `familiar` checksums earns a bonus,
    which disambiguates structurally identical siblings.
    """
    score, pairs = 1, [(slot, node)]
    if (
        by_text
        and slot.familiar
        and not slot.familiar.isdisjoint(_get_leaf_checksums(node))
    ):
        score += 2
    if slot.children and node.children:
        for child_score, child_pairs in _align_subtrees(
            slot.children, node.children, by_text
        ):
            score += child_score
            pairs += child_pairs
    return score, pairs


def _align_subtrees(
    slots: list[Slot], nodes: list, by_text: bool
) -> Iterator[tuple[int, _AlignedPairs]]:
    """Yield the maximum-weight common subsequence of two subtree lists; ties go to the earliest.

    The dynamic programming table is filled row by row, storing only two traceback bits per cell.
    """
    if len(slots) == len(nodes) == 1:
        if slots[0].label == nodes[0].label:
            yield match_trees(slots[0], nodes[0], by_text)
        return
    cached_match = cache(match_trees)
    dp_row = np.zeros(len(nodes) + 1, np.int64)
    backpointers = []
    for scores in _iter_score_rows(slots[::-1], nodes, by_text, cached_match):
        match_scores = scores + dp_row[1:]
        skip_scores = dp_row[:-1].copy()
        dp_row[:-1] = np.maximum.accumulate(
            np.maximum(match_scores, skip_scores)[::-1]
        )[::-1]
        choices = [
            (scores > 0) & (match_scores == dp_row[:-1]),
            skip_scores == dp_row[:-1],
        ]
        backpointers.append(np.packbits(choices, axis=1, bitorder="little"))
    i = j = 0
    while i < len(slots) and j < len(nodes):
        is_match, skip_slot = (
            byte >> j % 8 & 1 for byte in backpointers[~i][:, j // 8].tolist()
        )
        if is_match:
            yield cached_match(slots[i], nodes[j], by_text)
            i, j = i + 1, j + 1
        elif skip_slot:
            i += 1
        else:
            j += 1


def _iter_score_rows(
    slots: list[Slot], nodes: list, by_text: bool, match_fn: Callable
) -> Iterator[np.ndarray]:
    """Yield each slot's match scores against all nodes, with 0 where the labels differ.

    Subtrees that share no `familiar` checksum are scored by shape alone, and nodes with the same
    shape and checksums score the same, so only one representative per group is matched.
    """
    known_checksums = {
        checksum
        for slot in slots
        if by_text
        for x in _iter_subtrees(slot)
        for checksum in x.familiar
    }
    first_index_by_shape = {}
    first_indices = []
    groups = defaultdict(list)
    for idx, node in enumerate(nodes):
        first_indices.append(
            first_index_by_shape.setdefault(_shape_signature(node), idx)
        )
        if known_checksums:
            checksum_sets = (
                frozenset(_get_leaf_checksums(x) & known_checksums)
                for x in _iter_subtrees(node)
            )
            groups[first_indices[-1], *checksum_sets].append(idx)
    groups_by_checksum = defaultdict(list)
    group_indices = list(map(np.array, groups.values()))
    for group_id, (_, *checksum_sets) in enumerate(groups):
        for checksum in frozenset().union(*checksum_sets):
            groups_by_checksum[checksum].append(group_id)
    representatives = list(first_index_by_shape.values())
    shape_ids = np.searchsorted(representatives, first_indices)
    scores_by_shape = {}

    def score_pair(slot: Slot, idx: int, by_text: bool) -> int:
        return (
            match_fn(slot, nodes[idx], by_text)[0]
            if slot.label == nodes[idx].label
            else 0
        )

    for slot in slots:
        if (shape := _shape_signature(slot)) not in scores_by_shape:
            scores_by_shape[shape] = np.array(
                [score_pair(slot, idx, False) for idx in representatives]
            )
        scores = scores_by_shape[shape][shape_ids]
        shared_checksums = (
            checksum
            for x in _iter_subtrees(slot)
            for checksum in x.familiar & groups_by_checksum.keys()
        )
        for group_id in {
            group_id
            for checksum in shared_checksums
            for group_id in groups_by_checksum[checksum]
        }:
            scores[group_indices[group_id]] = score_pair(
                slot, group_indices[group_id][0], True
            )
        yield scores


def _shape_signature(tree: Node | Slot) -> tuple:
    return tree.label, *map(_shape_signature, tree.children)


def _get_leaf_checksums(node: Node | Slot) -> set[int]:
    """Return the checksums that identify a leaf during matching."""
    return (
        node.familiar
        if isinstance(node, Slot)
        else set(map(_checksum, node.blocks[:1]))
    )


def _deduplicate_articles(pages: Iterable[Page]) -> Iterator[Node]:
    """Skip near-duplicates (same title, mostly same text), which make articles look like template."""
    seen_by_title = defaultdict(set)
    for page in pages:
        sizes = compute_block_sizes(page.root)
        new_chars = sum(
            size
            for block, size in sizes.items()
            if block not in seen_by_title[page.title]
        )
        seen_by_title[page.title].update(sizes)
        if new_chars > DUPLICATE_NOVELTY_THRESHOLD * sum(sizes.values()):
            yield page.root


def _collapse_sibling_runs(slots: list[Slot]) -> list[Slot]:
    """Collapse a page's long runs of same-shaped siblings to limit the wrapper's width.

    A sibling that shares any text with another page may be template, so it keeps its own slot.
    """
    if len(slots) <= _MAX_SLOTS_PER_RUN:
        return slots

    def group_key(slot: Slot) -> Slot | tuple:
        return (
            slot
            if any(x.tally and x.tally.shared for x in _iter_subtrees(slot))
            else _shape_signature(slot)
        )

    collapsed = []
    for _, group in groupby(slots, group_key):
        run = list(group)
        collapsed += run[:_MAX_SLOTS_PER_RUN]
        for last, *overflow in zip(*map(_iter_subtrees, run[_MAX_SLOTS_PER_RUN - 1 :])):
            if tally := last.tally:
                for slot in overflow:
                    tally.add(slot.tally)
                # Normalize so that the run counts as one page regardless of its length.
                tally.prose_chars /= tally.n_pages
                tally.own_chars /= tally.n_pages
                tally.n_pages = 1
    return collapsed


def _merge_into_wrapper(wrapper: Slot, root: Slot) -> dict[Slot, Slot]:
    """Merge a tree's tallies into `wrapper` and return the node-to-slot mapping.

    An unmatched node gets a new slot, inserted after the slot of its preceding sibling.
    """
    node_to_slot = {node: slot for slot, node in match_trees(wrapper, root)[1]}
    for parent in _iter_subtrees(root):
        slot = node_to_slot[parent]
        if parent.tally:
            slot.tally = slot.tally or Tally()
            slot.tally.add(parent.tally)
            slot.familiar |= parent.familiar
        insert_after, last_matched = defaultdict(list), None
        for node in parent.children:
            if node in node_to_slot:
                last_matched = node_to_slot[node]
            else:
                node_to_slot[node] = Slot(node.label)
                insert_after[last_matched].append(node_to_slot[node])
        if insert_after:
            slot.children = insert_after[None] + [
                x for child in slot.children for x in (child, *insert_after[child])
            ]
    return node_to_slot


def _iter_subtrees(tree: Node | Slot) -> Iterator[Node | Slot]:
    yield tree
    for child in tree.children:
        yield from _iter_subtrees(child)


def _classify_tree(root: Slot, host_slots: dict[Slot, Slot], min_pages: int) -> bool:
    """Classify and prune a tree's slots in place. Return whether it is a usable wrapper."""
    text_slots = [slot for slot in _iter_subtrees(root) if slot.tally]
    article_slots = [slot for slot in text_slots if slot.tally.in_article]
    for slot in text_slots:
        _classify_slot(slot, host_slots.get(slot, slot).tally)
    _prune_rare_slots(root)
    # If no slot in a declared article varies, the pages are versions of the same text.
    has_variable_slot = any(
        not slot.template_chars for slot in article_slots or text_slots
    )
    return has_variable_slot and any(slot.n_pages >= min_pages for slot in text_slots)


def _classify_slot(slot: Slot, host_tally: Tally) -> None:
    """Identify a slot's template text. `host_tally` covers the same slot across all layouts."""
    tally, slot.tally = slot.tally, None
    slot.n_pages = tally.n_pages
    recurring = {
        block: n for block, n in tally.shared.items() if host_tally.shared[block] > 1
    }
    n_chars = tally.own_chars + sum(size * n for (_, size), n in tally.shared.items())
    unique_share = 1 - sum(size * n for (_, size), n in recurring.items()) / n_chars
    for counts in (tally, host_tally):
        min_pages = max(_MIN_PAGES_FOR_PARAGRAPH, _DOMINANT_SHARE * counts.n_pages)
        slot.constant |= {
            block[0] for block in recurring if counts.shared[block] >= min_pages
        }
    if unique_share < 0.5 and any(
        all(b in recurring for b in leaf) for leaf in tally.shared_leaves
    ):
        slot.template_chars = tally.longest
        slot.familiar = {block for block, _ in recurring}
        return
    slot.varying_chars = round(tally.prose_chars / tally.n_pages * unique_share, 1)
    min_typical_pages = _TYPICAL_SHARE * tally.n_pages
    slot.familiar &= {
        block for (block, _), n in recurring.items() if n >= min_typical_pages
    }


def _prune_rare_slots(slot: Slot) -> bool:
    """Prune single-page slots with no recurring text. Return whether to keep `slot` itself."""
    slot.children = [child for child in slot.children if _prune_rare_slots(child)]
    return bool(slot.children or slot.familiar or slot.constant) or slot.n_pages > 1


def _is_recurring_text(leaf: Node, slot: Slot) -> bool:
    return slot.familiar.issuperset(map(_checksum, leaf.blocks))


def _is_template(leaf: Node, slot: Slot | None) -> bool:
    """Return whether a leaf fits a template slot.

    Text much longer than any seen in the slot is treated as misaligned content.
    """
    return slot is not None and leaf.n_chars <= 2 * slot.template_chars


def _is_link_list(leaf: Node, ancestors: tuple[Node, ...]) -> bool:
    return not ancestors[0].is_article and leaf.link_chars > 0.7 * leaf.n_chars


def _expand_to_article(
    main_leaf: Node, leaf_ancestors: dict[Node, tuple[Node, ...]]
) -> list[Node]:
    """Return the leaves from the headline through the end of the containers of `main_leaf`."""
    containers = _find_containers(leaf_ancestors[main_leaf])
    leaves = list(leaf_ancestors)
    contained_indices = [
        idx
        for idx, leaf in enumerate(leaves)
        if not containers.isdisjoint((leaf, *leaf_ancestors[leaf]))
    ]
    first, last = contained_indices[0], contained_indices[-1]
    if (
        not any(leaves[idx].has_headline for idx in contained_indices)
        and leaf_ancestors[main_leaf][0].tag != "article"
    ):
        first = max(
            (idx for idx in range(first) if leaves[idx].has_headline), default=first
        )
    # Exclude nested and sibling <article> elements, which are comments or teasers.
    main_ancestors = set(leaf_ancestors[main_leaf])
    return [
        leaf
        for leaf in leaves[first : last + 1]
        if all(
            node in main_ancestors
            for node in leaf_ancestors[leaf]
            if node.tag == "article"
        )
    ]


def _find_containers(ancestors: tuple[Node, ...]) -> set[Node]:
    """Return a leaf's declared article, or else its layout container and any similar siblings."""
    if articles := [node for node in ancestors if node.is_article]:
        return {next((node for node in articles if node.tag == "article"), articles[0])}
    container, *outer = (node for node in ancestors if node.tag not in _PROSE_TAGS)
    if not outer:
        return {
            node
            for node in container.children
            if node.blocks or node.tag in _PROSE_TAGS
        }

    def is_similar_sibling(node: Node) -> bool:
        is_prose = all(
            child.blocks or child.tag in _PROSE_TAGS for child in node.children
        )
        return node.label == container.label and (is_prose or node.tag == "section")

    return {
        container,
        *filter(is_similar_sibling, outer[0].children if container.tag != "td" else ()),
    }


def _checksum(block: str) -> int:
    """Return a 63-bit hash, which fits a signed long and rarely collides even on large hosts."""
    return xxh3_64_intdigest(block.encode()) >> 1
