"""Parse an HTML page into a tree of layout elements, with runs of text blocks as leaves.

Inline markup and plain paragraphs do not create nodes, so pages that share a layout have nearly the
same tree regardless of article length. Elements marked as hidden or as boilerplate are dropped.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_LABEL = "#text"

# Deeper elements are flattened into their ancestor, as browsers do. Their text is kept.
_MAX_DEPTH = 100


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in a page. All other tags are treated as inline.
_IGNORED_TAGS = _parse_name_set(
    "area base body col embed head html img input link meta param source track wbr"
)
_BREAK_TAGS = _parse_name_set("br hr")
_NON_CONTENT_TAGS = _parse_name_set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template "
    "textarea title video"
)
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _parse_name_set(
    "address blockquote caption dd dt figcaption hgroup li p pre"
)
_LAYOUT_TAGS = _parse_name_set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section summary table td th tr ul"
)
# Open elements that each start tag implicitly closes, unless another layout element is in between.
_IMPLICITLY_CLOSED_BY = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Tags, roles and class/id tokens that indicate boilerplate.
_AD_HINTS = _parse_name_set(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored"
)
_COMMENT_HINTS = _parse_name_set("comment comments discussion replies reply respond")
_HEADER_HINTS = _parse_name_set("banner header masthead")
_OTHER_BOILERPLATE_HINTS = _parse_name_set(
    "alert aside breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "dialog footer form menu modal nav navbar navigation newsletter notice pagination popup "
    "related search share sharing sidebar social subscribe toolbar widget"
)
_BOILERPLATE_HINTS = (
    _AD_HINTS | _COMMENT_HINTS | _HEADER_HINTS | _OTHER_BOILERPLATE_HINTS
)

# Modifier classes describe an element's state or topic rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
# Truncates numeric character references, since Python rejects integers with thousands of digits.
# Values long enough to be truncated are outside the Unicode range anyway.
_PADDED_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Node:
    """An element, or a `TEXT_LABEL` leaf holding text `blocks`. Counts include the whole subtree."""

    tag: str
    label: str
    hints: frozenset[str] = frozenset()
    is_article: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    n_chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


class Page(NamedTuple):
    title: str
    root: Node


def parse_page(html: str) -> Page:
    """Parse any string as HTML, closing unclosed elements and ignoring unmatched end tags."""
    builder = _TreeBuilder()
    builder.feed(_PADDED_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    _aggregate_subtree_stats(builder.root)
    _remove_boilerplate(builder.root, builder.root.n_chars, above=set())
    return Page(builder.title, builder.root)


def iter_leaves(
    node: Node, above: tuple[Node, ...] = ()
) -> Iterator[tuple[Node, tuple[Node, ...]]]:
    """Yield text leaves in document order, each with its ancestors from parent to root."""
    if node.blocks:
        yield node, above
    for child in node.children:
        yield from iter_leaves(child, (node, *above))


class _OpenElement(NamedTuple):
    """An open element, with the node that receives its text and its enclosing block's stack index."""

    tag: str
    node: Node
    depth: int
    unread: bool
    block_at: int


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root, self.title = Node("body", "body"), ""
        self._stack = [_OpenElement("", self.root, 0, False, 0)]
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        if tag in _BREAK_TAGS or tag in _IGNORED_TAGS:
            return
        is_block = tag in _PARAGRAPH_TAGS or tag in _LAYOUT_TAGS
        if is_block and not self._stack[-1].unread:
            self._end_block()
            self._end_implied(tag)

        _, node, depth, is_skipped, block_idx = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = _make_element(tag, attributes)
        is_skipped = is_skipped or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if not is_block:
            is_skipped = is_skipped or bool(element.hints & _AD_HINTS)
        elif (
            not is_skipped
            and depth < _MAX_DEPTH
            and (tag in _LAYOUT_TAGS or element.label != tag)
        ):
            node.children.append(element)
            node, depth = element, depth + 1
        block_idx = len(self._stack) if is_block else block_idx
        self._stack.append(_OpenElement(tag, node, depth, is_skipped, block_idx))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        # An inline end tag cannot close elements outside its enclosing block.
        closes_blocks = (
            tag in _PARAGRAPH_TAGS or tag in _LAYOUT_TAGS or tag in _NON_CONTENT_TAGS
        )
        stop_idx = 0 if closes_blocks else self._stack[-1].block_at
        for idx in range(len(self._stack) - 1, stop_idx, -1):
            if self._stack[idx].tag == tag:
                self._close_from(idx)
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0
        elif self._stack[-1].tag == "title":
            self.title = self.title or data

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._close_from(1)
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        while True:
            block_idx = self._stack[-1].block_at
            enclosing_tag = self._stack[block_idx].tag
            closes_heading = enclosing_tag in _HEADING_TAGS and tag in _PARAGRAPH_TAGS
            if not (
                enclosing_tag == "p"
                or closes_heading
                or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                return
            self._close_from(block_idx)

    def _close_from(self, start_idx: int) -> None:
        while len(self._stack) > start_idx:
            if self._stack[-1].block_at == len(self._stack) - 1:
                self._end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._stack[-1].unread:
            return
        if block := " ".join("".join(self._pieces).split()):
            siblings = self._stack[-1].node.children
            if not siblings or not siblings[-1].blocks:
                siblings.append(Node(TEXT_LABEL, TEXT_LABEL))
            leaf = siblings[-1]
            leaf.blocks.append(block)
            leaf.n_chars += len(block)
            leaf.link_chars += min(self._link_chars, len(block))
            leaf.has_headline |= self._n_open["h1"] > 0
        self._pieces, self._link_chars = [], 0


def _make_element(tag: str, attributes: dict[str, str]) -> Node:
    """Create a node labelled by its tag and class/role/id tokens, excluding page-specific ones."""
    label_attrs = ("class", "role", "id") if tag in _LAYOUT_TAGS else ("class", "role")
    names = " ".join(attributes[attr] for attr in label_attrs if attr in attributes)
    stable_names = (
        _GENERATED_NAME_PATTERN.sub(" ", _MODIFIER_CLASS_PATTERN.sub(" ", names))
        if names
        else ""
    )
    tokens = sorted(
        {token.lower() for token in _NAME_WORD_PATTERN.findall(stable_names)}
    )
    is_article = "article" in (tag, attributes.get("role"))
    is_article |= attributes.get("itemprop") == "articleBody"
    return Node(
        tag,
        ".".join([tag, *tokens]),
        _BOILERPLATE_HINTS.intersection([tag, *tokens]),
        is_article,
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _aggregate_subtree_stats(node: Node) -> None:
    for child in node.children:
        _aggregate_subtree_stats(child)
        node.n_chars += child.n_chars
        node.link_chars += child.link_chars
        node.has_headline |= child.has_headline


def _remove_boilerplate(node: Node, page_chars: int, above: set[str]) -> None:
    above = above | {node.tag}
    node.children = [
        child
        for child in node.children
        if child.n_chars and not _is_boilerplate(child, page_chars, above)
    ]
    for child in node.children:
        _remove_boilerplate(child, page_chars, above)


def _is_boilerplate(node: Node, page_chars: int, above: set[str]) -> bool:
    """Return whether `node` is boilerplate, given the tags of its ancestors in `above`.

    Boilerplate hints are ignored for an article's own header and for containers around the article.
    """
    if not node.hints:
        # Treat a nested article without a headline as a reader comment.
        return node.tag == "article" and "article" in above and not node.has_headline
    if node.hints <= _HEADER_HINTS:
        is_article_header = node.has_headline and not above.isdisjoint(
            ("article", "main")
        )
        return not is_article_header and not _contains_article(node)
    is_page_container = node.has_headline and 2 * node.n_chars > page_chars
    return not is_page_container and not _contains_article(node)


def _contains_article(node: Node) -> bool:
    is_main = node.tag == "main" or (node.is_article and node.has_headline)
    return is_main or any(map(_contains_article, node.children))
