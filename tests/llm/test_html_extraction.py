"""Tests for HTML parsing, tree matching and wrapper induction, using synthetic pages."""

import html
import random
import re

import pytest

from reelmood.llm import html_extraction
from reelmood.llm.html_extraction import (
    extract_main_text,
    extract_host,
    induce_wrappers,
)
from reelmood.llm.html_tree import parse_page
from reelmood.llm.queries import extract_articles
from reelmood.llm.wrappers import Slot, induce_wrapper, extract_main_blocks, match_trees
from tests.llm.support import (
    TABLE_SCHEMAS,
    preserves_conflicting_columns,
    generate_unique_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    get_max_rows_per_task,
    records,
    get_sample_data_dir,
)

LEGAL_BOILERPLATE = generate_unique_text(300, "legal")


def blocks(page, wrapper=None):
    return extract_main_blocks(parse_page(page).root, wrapper)


def article(n):
    return [
        f"Story {n}",
        *(generate_unique_text(30, (n, part)) for part in range(1 + n % 4)),
    ]


def make_semantic_html(n):
    headline, *paragraphs = article(n)
    return f"<h1>{headline}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)


def make_non_semantic_page(n):
    """Build a page with no semantic layout hints and more boilerplate than article text."""
    banner = "<div>Closed on Sundays</div>" * (n % 2)
    return (
        f"<title>Story {n}</title>{banner}<div><div>{LEGAL_BOILERPLATE}</div></div>"
        f"<div><div>{make_semantic_html(n)}<p>Thanks for reading</p></div><div>Offer {n % 3}</div></div>"
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", []),
        ("just\n text", ["just text"]),
        (
            "<p>&amp;lt; b&#33; &eacute;&#x1F3AC;&nbsp;&bogus; 1 < 2",
            ["&lt; b! é🎬 &bogus; 1 < 2"],
        ),
        (
            "<p><b>un<i>broken<br><p>next</b></span></div> a<br>b",
            ["unbroken", "next a", "b"],
        ),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>no --><p>yes<p hidden>no",
            ["yes"],
        ),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", ["a", "b", "c"]),
        ("<nav>menu</nav><article></article><footer>small print</footer>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"<![odd[ x ]]><p>&#{'9' * 5000};<a href='", ["�"]),
    ],
    ids=range(10),
)
def test_parsing_matches_browser_behaviour(page, expected):
    assert blocks(page) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><article><header><h1>{0}</h1></header><p>{1}"
        "<div class='ad-slot'>{junk}</div><p>{2}</p><form>{junk}</form>"
        "<article><p>{junk}</article></article><aside>{junk}</aside>",
        "<form><div class='has-sidebar'><div id='cookieNotice'>We use cookies</div><h1>{0}</h1>"
        "<div class=text><p>{1}<p>{2}</div><div id=comments><p>First!</div></div></form>",
        "<div><a href=/>{junk}</a></div><div class=a><h1>{0}</h1><div class=b>{1}</div>"
        "<div class=b>{2}</div></div><div class=c><div class=d>Ha</div><div class=d>No</div></div>",
        "<table><tr><td><a href=/>Home</a><td><h1>{0}</h1>{1}<br><br>{2}<td>Buy now</table>",
    ],
    ids=["semantic", "named", "unnamed", "table"],
)
def test_extraction_without_wrapper_uses_page_structure(layout):
    assert blocks(layout.format(*article(1), junk=LEGAL_BOILERPLATE)) == article(1)


def test_tree_matching_preserves_labels_and_order():
    wrapper = Slot("body", [Slot(f"div.{name}", [Slot("#text")]) for name in "abcd"])
    page = parse_page("".join(f"<div class={name}>x</div>" for name in "bxcda"))
    score, pairs = match_trees(wrapper, page.root)
    assert score == 7
    assert [slot.label for slot, node in pairs if node.tag == "div"] == [
        "div.b",
        "div.c",
        "div.d",
    ]


def test_wrapper_extracts_article_missed_by_single_page_heuristics():
    wrapper = induce_wrapper(parse_page(make_non_semantic_page(n)) for n in range(12))
    deserialized = Slot.from_json(wrapper.to_json())
    for n in range(100, 108):
        assert (
            blocks(make_non_semantic_page(n), deserialized)
            == article(n)
            != blocks(make_non_semantic_page(n))
        )
    assert blocks(
        f"<section>{make_semantic_html(1)}</section>", deserialized
    ) == article(1)


def test_duplicate_articles_are_not_treated_as_template():
    pages = [
        f"<title>{n}</title><div>{generate_unique_text(5, n)}</div><article>{make_semantic_html(3)}"
        for n in range(8)
    ]
    assert blocks(pages[0], induce_wrapper(map(parse_page, pages))) == article(3)
    assert induce_wrapper([parse_page(make_non_semantic_page(1))] * 8) is None


@pytest.mark.parametrize("n_alike, kept", [(2, ["Salt and pepper"]), (12, [])])
def test_article_leaf_is_dropped_only_if_its_text_repeats_across_pages(n_alike, kept):
    def make_page(n, item):
        return f"<title>{n}</title><article>{make_semantic_html(n)}<ul><li>{item}</ul></article>"

    pages = [make_page(n, "Salt and pepper" * (n < n_alike)) for n in range(12)]
    wrapper = induce_wrapper(map(parse_page, pages))
    assert blocks(make_page(50, "Two eggs"), wrapper) == [*article(50), "Two eggs"]
    assert blocks(pages[0], wrapper) == [*article(0), *kept]


def test_large_page_is_extracted_without_truncation():
    def make_page(n, length):
        return "<article>" + "".join(f"<div>{n} {row}</div>" for row in range(length))

    wrapper = induce_wrapper(parse_page(make_page(n, 200)) for n in range(3))
    assert blocks(make_page(9, 20_000), wrapper) == [
        f"9 {row}" for row in range(20_000)
    ]


def make_page_with_notice(n, length):
    """Return a page of `<div>` paragraphs ending in a fixed notice, and the paragraph texts."""
    paragraphs = [generate_unique_text(8, (n, row)) for row in range(length)]
    body = "".join(
        f"<div>{text}</div>"
        for text in (*paragraphs, generate_unique_text(8, "notice"))
    )
    return f"<title>{n}</title><article>{body}</article>", paragraphs


@pytest.mark.parametrize(
    "lengths", [[8] * 6, [8, 8, 900, 900], [1200, 1500, 5000]], ids=str
)
def test_template_sibling_is_detected_regardless_of_page_length(lengths):
    pages = [make_page_with_notice(n, length)[0] for n, length in enumerate(lengths)]
    wrapper = induce_wrapper(map(parse_page, pages))
    for length in (5, 300, 3000):
        page, paragraphs = make_page_with_notice(99, length)
        assert blocks(page, wrapper) == paragraphs
    assert len(wrapper.children[0].children) < 20


def test_tree_matching_score_is_optimal_for_wide_trees():
    rng = random.Random(3)

    def make_random_tree(label, *width_ranges):
        if not width_ranges:
            return Slot(label, familiar=set(rng.sample(range(30), rng.randrange(3))))
        width = rng.randint(*width_ranges[0])
        return Slot(
            label,
            [
                make_random_tree(rng.choice("ab"), *width_ranges[1:])
                for _ in range(width)
            ],
        )

    def compute_optimal_score(slot, node):
        row = [0] * (len(node.children) + 1)
        for slot_child in slot.children:
            prev_row, row = row, [0]
            for j, node_child in enumerate(node.children):
                pair_score = (
                    compute_optimal_score(slot_child, node_child)
                    if slot_child.label == node_child.label
                    else 0
                )
                row.append(max(row[j], prev_row[j + 1], prev_row[j] + pair_score))
        return 1 + 2 * bool(slot.familiar & node.familiar) + row[-1]

    for width in (1, 2, 5, 20, 70):
        slot, node = (
            make_random_tree("body", (width, width + 9), (0, 3), (1, 2))
            for _ in range(2)
        )
        assert match_trees(slot, node)[0] == compute_optimal_score(slot, node)


def test_extract_host_returns_normalized_host(spark):
    urls = [
        "HTTPS://www.Shop.example:8080/a?b",
        "http://user@shop.example#top",
        "shop.example/a",
    ]
    urls_df = frame(spark, [(url,) for url in (*urls, None, "/relative")], "url string")
    assert_same_rows(
        urls_df.select(extract_host("url")), [("shop.example",)] * 3 + [("",)] * 2
    )


def test_handles_skewed_host_nulls_and_duplicate_rows(spark):
    rows = [
        (n, f"https://hot.example/{n}", make_non_semantic_page(n)) for n in range(200)
    ]
    expected = [(n, "\n".join(article(n))) for n in (*range(200), 0)]
    rows += [
        rows[0],
        (None, None, "<p>alone"),
        (-1, "https://hot.example/", None),
        (-2, "", ""),
    ]
    pages_df = with_conflicting_columns(frame(spark, rows, TABLE_SCHEMAS["pages"]))
    extracted_df = extract_main_text(pages_df)
    assert preserves_conflicting_columns(records(extracted_df))
    expected += [(None, "alone"), (-1, ""), (-2, "")]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)

    new_pages_df = frame(
        spark,
        [(0, "http://hot.example/new", make_non_semantic_page(777))],
        TABLE_SCHEMAS["pages"],
    )
    (row,) = records(extract_main_text(new_pages_df, induce_wrappers(pages_df)))
    assert row["text"] == "\n".join(article(777))


def test_learns_rare_layouts_of_large_host(spark):
    def make_page(n):
        if n in range(0, 12, 2):
            return make_non_semantic_page(n)
        if n in (1, 3):
            return f"<title>{n}</title><center>{LEGAL_BOILERPLATE}</center><section>{make_semantic_html(n)}</section>"
        # The common layout puts its article at the DOM path the first layout uses for boilerplate.
        return f"<title>{n}</title><div><div>{make_semantic_html(n)}</div></div><div>Imprint</div>"

    rows = [(n, f"https://hot.example/{n}", make_page(n)) for n in range(600)]
    extracted_df = extract_main_text(frame(spark, rows, TABLE_SCHEMAS["pages"]))
    expected = [(n, "\n".join(article(n))) for n in range(600)]
    assert_same_rows(extracted_df.select("page_id", "text"), expected)


def test_merging_partial_wrappers_counts_each_article_once(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "_PART_BYTES", 16 * 1024)
    monkeypatch.setattr(html_extraction, "_FAN_IN", 3)
    pages = [make_non_semantic_page(2 * (n % 50)) for n in range(70)]
    rows = [(n, f"https://hot.example/{n}", page) for n, page in enumerate(pages)]
    (row,) = records(induce_wrappers(frame(spark, rows, TABLE_SCHEMAS["pages"])))
    assert row["wrapper"] == induce_wrapper(map(parse_page, pages)).to_json()
    assert set(re.findall(r'"n_pages":(\d+)', row["wrapper"])) == {"50"}


def test_skewed_host_is_salted_across_tasks_in_shuffle_join(spark, only_salt_splits):
    rows = [
        (n, f"https://hot.example/{n}", make_non_semantic_page(n)) for n in range(200)
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(frame(spark, rows, TABLE_SCHEMAS["pages"]))
    )
    assert get_max_rows_per_task(extracted_df) < 50
    pages = records(extracted_df)
    assert preserves_conflicting_columns(pages)
    expected = [(n, "\n".join(article(n))) for n in range(200)]
    assert_same_rows([(page["page_id"], page["text"]) for page in pages], expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_query_extracts_articles_from_sample_data(spark, scale):
    expected = []
    for page in read_rows(get_sample_data_dir(scale), "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            html.unescape(part).split() for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(" ".join(part) for part in parts if part)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(extract_articles(spark, get_sample_data_dir(scale)), expected)
