"""Tests for main text extraction. All sites, articles and comments are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garoa.llm.extraction.dom import parse
from garoa.llm.extraction.pages import (
    Page,
    split_into_cohorts,
    extract_main_text,
    compute_host_splits,
)
from garoa.llm.extraction.wrapper import extract_main_texts
from garoa.llm.queries import page_texts
from tests.llm.support import replace_random_words, make_pages_df, generate_text
from tests.support import assert_rows_equal, collect_sorted_tuples

LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1><nav><a href=/>Home</a></nav></header>
        <div class="page with-sidebar"><main><article><header><h1>{title}</h1><p>By {short}</header>
        <div class=text>{body}<div class="inlineAd">{long}</div></div><footer>{short}</footer>
        <section id=comments><article><p>{long} {long}</p></article></section></article></main>
        <aside><p>{long}</p></aside></div><form><label>Mail</label><p>{short}</p></form>""",
    "meaningless names": """<div class=a><p>We and our partners store things on your device. We
        say so at great length on every single page, in more words than many articles have.</div>
        <div class=b><a href=1>{short}</a> <a href=2>{long}</a></div>
        <div class=c><h1>{title}</h1><div class=d>Tell your friends!</div>{body}
        <p>All our articles are free to read.</p><ul class=e><li><a href=3>{short}</a></ul></div>
        <div class=f><p>{short}</p></div><div class=g>Imprint and terms</div>""",
    "no names": """{optional}<div><p>Welcome to the site, which has had this greeting for years.</p>
        </div><div><h1>{title}</h1>{body}</div><div><p>{short}</p></div>""",
    "table": """<table><tr><td><a href=x>{short}</a><td><h1>{title}</h1>{body}
        <tr><td>Imprint</table>""",
    "long unmarked comments": """<form><h1>{title}</h1><div class=x>{body}</div>
        <div class=y><p>{long}<p>{short}</div><div class=z>Imprint</div></form>""",
}


def make_site_pages(layout, n_pages):
    """Yield (HTML, expected article text) pairs for pages that share a layout."""
    rng = random.Random(layout)
    for _ in range(n_pages):
        title, *paragraphs = (
            generate_text(rng, rng.randrange(5, 15)) for _ in range(rng.randrange(2, 6))
        )
        markup = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
            short=generate_text(rng, 3),
            long=generate_text(rng, 40),
            optional=rng.choice(["", f"<div><p>{generate_text(rng, 4)}</p></div>"]),
        )
        yield markup, "\n\n".join([title, *paragraphs])


def extracted(*html_pages):
    return extract_main_texts([parse(markup) for markup in html_pages])


@pytest.mark.parametrize("layouts", [*([name] for name in LAYOUTS), list(LAYOUTS)])
def test_removes_boilerplate_and_preserves_article(layouts):
    html_pages, texts = zip(
        *(page for layout in layouts for page in make_site_pages(layout, 12))
    )
    assert extracted(*html_pages) == list(texts)


def test_extracts_article_from_single_duplicate_and_near_duplicate_pages():
    ((markup, text),) = make_site_pages("semantic", 1)
    assert extracted(markup) == [text]
    assert extracted(*[markup] * 5) == [text] * 5

    rng = random.Random(1)
    opening = generate_text(rng, 30)
    closing = generate_text(rng, 25)
    versions = [[replace_random_words(rng, opening, 1), closing] for _ in range(5)]
    near_duplicates = ["<article><p>{}<p>{}".format(*version) for version in versions]
    assert extracted(*near_duplicates) == ["\n\n".join(version) for version in versions]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt;\n\t&#233;&#x41;&nbsp;x", "a &amp; <b> éA x"),
        (
            "<p><b>un</i>closed<br><p>one<br>line<br> <br>next",
            "unclosed\n\none line\n\nnext",
        ),
        (
            "<title>t</title><p>a<script>x='</p>'</script><style>p{}</style><!-- c -->b",
            "ab",
        ),
        (
            "<p>a <span class=ad>buy <span>it</span> now</span>b<button>go</p>c",
            "a b\n\nc",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table>",
            "\n\n".join("abcdef"),
        ),
        ("<nav>menu</nav><div class=ad>buy</div><article></article>", ""),
        ("plain text", "plain text"),
        ("cut off" + '<a b="' * 20_000, "cut off"),
        (
            "<div id=a><h1>t</h1><div>one</div><div>two more</div></div>",
            "t\n\none\n\ntwo more",
        ),
        ("<article><p>news<article><p>a much longer reply</article></article>", "news"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h2>a</h2><p>b</p>" * 2000, "\n\n".join("ab" * 2000)),
    ],
    ids=range(12),
)
def test_handles_html_edge_cases(markup, text):
    assert extracted(markup, markup) == [text, text]


HTML_FRAGMENTS = "<p> </p> <div> </div> <nav> <article> <h1> <a> </a> <svg> <li> <![x <!-- &#9 < a".split()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=5))
def test_returns_one_text_per_page_for_arbitrary_html(html_pages):
    assert len(extracted(*html_pages)) == len(html_pages)


def test_extracts_article_blocks_from_dataset_pages(spark, dataset):
    expected = []
    for page_id, url, markup in collect_sorted_tuples(
        pq.read_table(f"{dataset}/pages.parquet")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(collect_sorted_tuples(page_texts(spark, dataset)), expected)


def test_cohorts_are_bounded_and_do_not_span_host_splits():
    def make_pages(split_id, n_pages, n_bytes):
        return [Page(split_id, None, None, b"x" * n_bytes)] * n_pages

    pages = (
        make_pages(1, 35, n_bytes=1)
        + make_pages(2, 1, n_bytes=0)
        + make_pages(3, 5, n_bytes=60)
        + make_pages(4, 10, n_bytes=1)
    )
    assert list(map(len, split_into_cohorts(pages, 10, 100))) == [
        10,
        10,
        15,
        1,
        2,
        3,
        10,
    ]


def test_split_host_count_is_bounded_regardless_of_crawl_size(spark):
    host_loads_df = spark.range(1001).selectExpr(
        "id AS host", "IF(id = 0, 5000, 10) AS load"
    )
    assert collect_sorted_tuples(compute_host_splits(host_loads_df, max_hosts=30)) == [
        (0, 10)
    ]


@pytest.mark.parametrize("max_split_hosts", [1, 1000])
def test_splits_large_host_and_preserves_null_and_duplicate_rows(
    spark, max_split_hosts
):
    rows = [
        (n, f"http://a.example/{n}", *p)
        for n, p in enumerate(make_site_pages("meaningless names", 100))
    ]
    rows += [(None, None, None, ""), *[(-1, "nowhere", "<p>twice", "twice")] * 2]
    texts_df = extract_main_text(
        make_pages_df(spark, rows), cohort_pages=20, max_split_hosts=max_split_hosts
    )
    assert_rows_equal(
        collect_sorted_tuples(texts_df, "page_id", "url", "text"),
        [(*row[:2], row[3]) for row in rows],
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
