"""Test main-text extraction. All pages, hosts and malformed markup are synthetic."""

import html
import re
import time

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.extraction import extract_main_text, build_suffix_array
from millwright.llm.html_blocks import extract_content_blocks
from millwright.sources.tables import create_small_dataframe
from tests.llm.corpora import generate_prose, sample_rows
from tests.support import executed_plan, sample_dir, collect_sorted_tuples


def pages(spark, rows):
    df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3, "page_id")
    return df.selectExpr("*", "1 AS host", "2 AS text", "3 AS slice", "4 AS blocks")


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>b</b>c<br>d &amp;\n e&nbsp;f &#233;&lt;p&gt;<P>g < h",
            ["a bc d & e f é<p>", "g < h"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            ["kept"],
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><div>kept</div><aside>s</aside><footer>f</footer>",
            ["kept"],
        ),
        (
            '<div class="ad">a</div><div id="cookieNotice">b</div><div class="lead has-sidebar">kept</div>',
            ["kept"],
        ),
        (
            "<p>outside<article><header><h1>Title</h1>by me</header><p>one<p>two</article>after",
            ["Title", "one", "two"],
        ),
        (
            '<article>kept<form><p>f</form><section class="comments"><article>c</article></section></article>',
            ["kept"],
        ),
        (
            '<div class="sidebar-layout"><main><p>kept</p></main><div>side</div></div>',
            ["kept"],
        ),
        (
            '<ul><li class="ad">a<li>kept</ul><p class="ad">a<div>too</div><p hidden>h',
            ["kept", "too"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/b">Blog</a></div><p>See <a href="/">this</a> page',
            ["See this page"],
        ),
        (
            "<p>one <button>x</button><svg/>line</i></span></p><script>never closed <p>x",
            ["one line"],
        ),
        ("just text", ["just text"]),
    ],
)
def test_extracts_content_blocks(page, expected):
    assert [block.text for block in extract_content_blocks(page)] == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", "<script ", '<a b="', "</p>", "<", "<b><p>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_content_blocks(unit * 50_000)
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_sorts_by_prefix(depth):
    tokens = np.array(
        [0, 1, 2, *np.random.default_rng(1).integers(0, 3, 300)], np.uint64
    )
    suffix_array, ranks = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffix_array]
    assert prefixes == sorted(prefixes)
    assert (np.diff(ranks[suffix_array]) == 0).tolist() == [
        prev == curr for prev, curr in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize("slice_bytes", [4_000, 2 << 20])
def test_detects_boilerplate_per_host_without_semantic_markup(spark, slice_bytes):
    notice = generate_prose(1, 15)
    quote = generate_prose(2, 20)
    suffix = generate_prose(3, 10)
    rows, expected = [], []
    for page_id in range(40):
        body = [
            generate_prose(100 + page_id, 4),
            generate_prose(200 + page_id, 40),
            *[quote] * (page_id < 9),
        ]
        blocks = [
            "Home",
            notice,
            *body[:-1],
            f"{body[-1]} {suffix}" if page_id >= 9 else body[-1],
            f"Page {page_id} {notice}",
        ]
        rows.append(
            (
                page_id,
                f"https://user@A.example.com:{page_id}/",
                "".join(f"<div>{block}</div>" for block in blocks),
            )
        )
        expected.append((page_id, "\n".join(body)))
    rows += [
        (page_id, "http://b.example.com/", f"<div>{notice}</div>")
        for page_id in (50, 51, 52)
    ]
    expected += [(page_id, notice) for page_id in (50, 51, 52)]
    assert (
        collect_sorted_tuples(
            extract_main_text(pages(spark, rows), slice_bytes=slice_bytes),
            "page_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("slice_bytes", [2_000, 2 << 20])
def test_counts_section_boilerplate_across_entire_host(spark, slice_bytes):
    notices = [generate_prose(section, 15) for section in range(5)]
    quote = generate_prose(9, 20)
    bodies = [
        [generate_prose(100 + page_id, 30), *[quote] * (page_id < 19)]
        for page_id in range(100)
    ]
    html_pages = [
        "<p>".join(["", notices[page_id % 5], *body])
        for page_id, body in enumerate(bodies)
    ]
    html_pages += [html_pages[0], f"<article><p>{notices[0]}</article>"]
    bodies += [bodies[0], [notices[0]]]
    rows = [
        (page_id, "//a.example.com", page_html)
        for page_id, page_html in enumerate(html_pages)
    ]
    rows.append((len(rows), "//b.example.com", f"<p>{notices[0]}"))
    expected = [
        (page_id, "\n".join(body))
        for page_id, body in enumerate([*bodies, [notices[0]]])
    ]
    assert (
        collect_sorted_tuples(
            extract_main_text(pages(spark, rows), slice_bytes=slice_bytes),
            "page_id",
            "text",
        )
        == expected
    )


def test_removes_article_text_only_when_repeated_on_nearly_every_page(spark):
    boilerplate = generate_prose(1, 12)
    shared_text = generate_prose(2, 12)
    bodies = [
        [generate_prose(100 + page_id, 30), *[shared_text] * (page_id % 2)]
        for page_id in range(12)
    ]
    rows = [
        (page_id, "//a.example.com", f"<article><p>{'<p>'.join(body)}<p>{boilerplate}")
        for page_id, body in enumerate(bodies)
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [(page_id, "\n".join(body)) for page_id, body in enumerate(bodies)]


def test_returns_one_result_per_edge_case_row(spark):
    shared_text = generate_prose(1, 12)
    long_text = generate_prose(2, 200_000)
    rows = [
        (None, "http://a.example.com", "<p>no id"),
        (1, "http://a.example.com", None),
        (2, "http://c.example.com", ""),
        (3, "http://c.example.com", "<nav>only a menu</nav>"),
        *[(4, "http://a.example.com", f"<p>{long_text}")] * 2,
        (5, None, f"<p>{shared_text}<p>five"),
        (6, "", f"<p>{shared_text}<p>six"),
    ]
    expected_texts = [
        "no id",
        "",
        "",
        "",
        long_text,
        long_text,
        f"{shared_text}\nfive",
        f"{shared_text}\nsix",
    ]
    assert collect_sorted_tuples(extract_main_text(pages(spark, rows))) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_sample_articles_with_a_single_parse(spark):
    expected = []
    for page in sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in re.split("<p>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.html_main_text(spark, sample_dir("sf0.01"))
    assert collect_sorted_tuples(result_df) == sorted(expected)
    assert executed_plan(result_df).count("read_pages") == 1
