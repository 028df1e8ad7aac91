"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import re
import time
from html import unescape

import pytest
from pyspark.sql.functions import regexp_replace

from basketry.llm.corpus import SCHEMAS, read_dataset
from basketry.llm.main_text import (
    MAX_BROADCAST_NODES,
    extract_main_text,
    build_site_style_trees,
)
from basketry.llm.page_tree import FURNITURE, MAX_DEPTH, PageTree, read_page
from basketry.llm.queries import page_main_texts
from tests.llm.support import (
    sorted_rows,
    make_clean_text,
    query_rows,
    with_extra_columns,
)

PAGES_SCHEMA = SCHEMAS["pages"]


def extract_texts(spark, rows, **options):
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text host node row_key noisy"
    )
    return sorted_rows(extract_main_text(pages_df, **options).select("page_id", "text"))


def make_non_semantic_page(page_id):
    """Return the HTML and expected text of a page with no semantic markup identifying the article."""
    paragraphs = [make_clean_text(10 * page_id + n, 20) for n in range(1 + page_id % 3)]
    html = f"""<div class="a"><a href="/">Start</a> <a href="/{page_id}">Page {page_id}</a></div>
        <div class="b" id="c{page_id}"><h1>Title {page_id}</h1><p>{"<p>".join(paragraphs)}<div>Tell a friend</div></div>
        <div class="d"><p>Offer {page_id % 2}</p><p>Open on weekdays</p></div> Small print"""
    return html, "\n".join([f"Title {page_id}", *paragraphs])


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in query_rows(sample_dir, "FROM pages", "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(page_main_texts(spark, sample_dir)) == sorted_rows(expected)


@pytest.mark.parametrize("broadcast_nodes", [0, MAX_BROADCAST_NODES])
def test_entropy_alone_removes_non_semantic_template(spark, broadcast_nodes):
    rows = [
        (n, f"https://shop.example/{n}", make_non_semantic_page(n)[0])
        for n in range(20)
    ]
    expected = [(n, make_non_semantic_page(n)[1]) for n in range(20)]
    rows.append(
        (20, "https://other.example/", '<div class="d"><p>Open on weekdays</p></div>')
    )
    assert extract_texts(spark, rows, broadcast_nodes=broadcast_nodes) == sorted_rows(
        [*expected, (20, "Open on weekdays")]
    )


def test_entropy_alone_removes_rotating_ads_from_most_sample_pages(spark, large_dir):
    pages_df = read_dataset(spark, large_dir, "pages")
    html = regexp_replace(
        "html", '<(nav|article|footer)>|<div class="ad">', '<div class="x$1">'
    )
    non_semantic_df = pages_df.withColumn(
        "html", regexp_replace(html, "</(nav|article|footer)>", "</div>")
    )
    match_count = (
        extract_main_text(non_semantic_df)
        .join(extract_main_text(pages_df), ["page_id", "text"])
        .count()
    )
    assert match_count >= 0.9 * pages_df.count()


def test_style_tree_scores_presentation_and_branch_importance(spark):
    pages_df = spark.createDataFrame(
        [(n, "https://shop.example/", make_non_semantic_page(n)[0]) for n in range(30)],
        PAGES_SCHEMA,
    )
    nodes = {row.label: row for row in build_site_style_trees(pages_df).collect()}
    assert nodes["div.b.c"].n_pages == 30 and nodes[
        "div.b.c"
    ].presentation == pytest.approx(0.317, abs=1e-3)
    assert (
        nodes["div.d"].presentation == pytest.approx(0)
        and nodes["div.d"].branch_importance < 0.2
    )
    assert nodes["body"].branch_importance == nodes["h1"].importance == 1


@pytest.mark.parametrize("footer", ["", "<footer>Visitor {}</footer>"])
def test_keeps_small_branches_when_host_has_duplicate_pages(spark, footer):
    def make_blocks(n):
        return [f"Title {n}", make_clean_text(n, 200), f"Step {n}", f"Cell {n}"]

    layout = "<div><div><h2>{}</h2></div><p>{}<ul><li>{}</ul><table><tr><td>{}</table></div><p>Open on weekdays</p>"
    page_seeds = list(enumerate([*range(20), *[20] * 10]))
    rows = [
        (
            page_id,
            f"https://shop.example/{page_id}",
            layout.format(*make_blocks(n)) + footer.format(page_id),
        )
        for page_id, n in page_seeds
    ]
    assert extract_texts(spark, rows) == sorted_rows(
        [(page_id, "\n".join(make_blocks(n))) for page_id, n in page_seeds]
    )


def test_keeps_paragraphs_with_links_when_all_host_pages_are_duplicates(spark):
    html = '<article><h1>Title</h1><p>The whole story, with <a href="/source">a source</a> in it.</article>'
    rows = [(n, f"https://copies.example/{n}", html) for n in range(11)]
    assert extract_texts(spark, rows) == sorted_rows(
        [(n, "Title\nThe whole story, with a source in it.") for n in range(11)]
    )


def test_template_only_page_drops_only_boilerplate_elements_and_link_blocks(spark):
    template = '<nav>Menu</nav><div><p>Open on weekdays, see <a href="/map">map</a><p>To <a href="/">Start</a></div>'
    rows = [
        (n, f"https://shop.example/{n}", f"{template}<p>{make_clean_text(n)}")
        for n in range(20)
    ]
    expected = [
        *((n, make_clean_text(n)) for n in range(20)),
        (20, "Open on weekdays, see map"),
    ]
    assert extract_texts(
        spark, [*rows, (20, "https://shop.example/", template)]
    ) == sorted_rows(expected)


def test_markup_rules_remove_boilerplate_that_varies_per_page(spark):
    def make_page(n):
        return f"""<header>Date {n}</header><div class="cookie-notice">Cookies {n}</div><div class="has-sidebar">
            <article><header><h1>Title {n}</h1></header><p>Text {n}<aside>Box {n}</aside><form>Rate {n}</form></article>
            </div><section id="comments"><article><p>{make_clean_text(n)}</p></article></section><footer>Visitor {n}"""

    rows = [
        (n, f"https://{'news' if n else 'alone'}.example/{n}", make_page(n))
        for n in range(6)
    ]
    assert extract_texts(spark, rows) == [(n, f"Title {n}\nText {n}") for n in range(6)]


def test_keeps_form_content_only_when_form_wraps_article(spark):
    rows = [
        (
            n,
            "https://shop.example/",
            f"<form><nav>Menu</nav><h1>Title {n}</h1><p>{make_clean_text(n)}",
        )
        for n in range(6)
    ]
    rows.append(
        (
            6,
            "https://shop.example/",
            "<form><h1>Search</h1><p>Type here</form><article>Short</article>",
        )
    )
    assert extract_texts(spark, rows) == [
        *((n, f"Title {n}\n{make_clean_text(n)}") for n in range(6)),
        (6, "Short"),
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            '<form><div class="content-sidebar-wrap"><article>Story</article><aside>Box</aside></div>',
            ["Story"],
        ),
        ('<div style="display:none"><h1>Title</h1><p>Story</div>', ["Title", "Story"]),
        ('<article class="post comments-open"><p>Story</article>', ["Story"]),
        (
            '<div class="sidebar"><article>Teaser</article></div><p>A longer story',
            ["A longer story"],
        ),
        (
            '<div id="comments"><article>A reader writes</article></div><form>Your reply</form>',
            [],
        ),
        (
            '<p hidden>a<p style="color: red; DISPLAY: none">b<p title="a hidden class=ad">c',
            ["c"],
        ),
        (
            '<div hidden="until-found">Folded section</div><video>Cannot play</video>',
            ["Folded section"],
        ),
        (
            f'<div class="comments">{"<div>" * 99}a{"</div>" * 99}<p>b</p></div><p>Story',
            ["Story"],
        ),
        (f"{'<div>' * 99}<p>Story</p><nav>Menu</nav>End", ["Story", "End"]),
        ('<form><div role="main">Story</div>Press send</form>', ["Story"]),
        (
            '<div class="hasSidebar kAdXq"><p>Story<div id="readerComments">Nice</div><p class=adSlot>Buy',
            ["Story"],
        ),
        (
            '<p>Story<ol class="commentlist"><li>Nice</ol><div id="Kommentare">Gut</div>',
            ["Story"],
        ),
    ],
)
def test_markup_rules_keep_only_content_blocks(html, blocks):
    tree = read_page("", html)
    assert [
        block.text
        for block in tree.blocks
        if tree.elements[block.node].role != FURNITURE
    ] == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            '<p>One <span class="inline-ad">Buy <span>it</span> <b>now</b></span> sentence',
            ["One sentence"],
        ),
        (
            '<p>Vis<i hidden>x</i>ible<SPAN STYLE="display: none"> filler</SPAN>',
            ["Visible"],
        ),
        (
            '<a class="sponsored" href="/buy"><div>Buy</div><p>now</p></a><p>Story',
            ["Story"],
        ),
        ('<p>First<span class="ad">never closed<p>Second', ["First", "Second"]),
        ('<span class="ad">never closed<article>Story</article>', ["Story"]),
        ('<p>a<span class="ad"/>b<img class="ad">c<input hidden>d', ["abcd"]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        (
            '<p><span class="lead shadow">Read</span> <a href="/ads" title="hidden ad">this</a>',
            ["Read this"],
        ),
    ],
)
def test_strips_inline_ads_and_hidden_text_from_blocks(html, blocks):
    assert [block.text for block in read_page("", html).blocks] == blocks


def test_path_depth_is_bounded_with_alternating_roles():
    tree = read_page("", "<main><nav>a" * 500)
    assert max(len(element.path) for element in tree.elements.values()) <= MAX_DEPTH + 2


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        pytest.param(
            f"a&#{'9' * 5000};b&#{'0' * 5000}65;", ["a\ufffdbA"], id="long references"
        ),
        ("<P>a &amp;lt; <B>b</B>c<br>d&nbsp;\n e<p>&#x1F600;", ["a &lt; bc d e", "😀"]),
        (
            '<script>"</p>"</script><!-- <p>x --><style>p{}</style>1 < 2<title>t</title>',
            ["1 < 2"],
        ),
        ('<div title="a>b">x</span></div></div>y<hr>z<svg/>!', ["x", "y", "z!"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f<script>never closed",
            list("abcdef"),
        ),
        ("<div>" * 500 + "deep", ["deep"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in PageTree("", html).blocks] == blocks


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</p>", "<svg ", "<b hidden>"],
)
def test_parses_unterminated_markup_in_linear_time(unit):
    start_time = time.process_time()
    PageTree("", unit * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("broadcast_nodes", [0, MAX_BROADCAST_NODES])
def test_handles_edge_case_rows(spark, broadcast_nodes):
    long_text = make_clean_text(0, 100_000)
    duplicate_row = (3, "http://copies.example/", "<nav>Menu</nav><p>Same</p>")
    rows = [
        (1, "http://a.example/", None),
        (2, None, ""),
        (None, None, "Plain"),
        *[duplicate_row] * 9,
        (4, "?", f"<p>{long_text}"),
    ]
    expected = [(1, ""), (2, ""), (None, "Plain"), *[(3, "Same")] * 9, (4, long_text)]
    assert extract_texts(spark, rows, broadcast_nodes=broadcast_nodes) == sorted_rows(
        expected
    )
    assert extract_texts(spark, [], broadcast_nodes=broadcast_nodes) == []
