"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm.html_extraction import (
    Role,
    lcs_mask,
    extract_main_text,
    extract_page_texts,
    extract_visible_lines,
)
from tests.llm.corpora import has_clashing_columns, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section: str, *content_lines: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    lines = [
        f"Welcome to our {section} pages",
        *content_lines,
        f"All {section} rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def reference_alignment(left: list, right: list) -> set[int]:
    """Return the indices in `left` of a longest common subsequence, using the full dynamic programming table."""
    dp = [[()] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, j in np.ndindex(len(left), len(right)):
        matched = (*dp[i][j], i) if left[i] == right[j] else ()
        dp[i + 1][j + 1] = max(dp[i][j + 1], dp[i + 1][j], matched, key=len)
    return set(dp[-1][-1])


def reference_difference(lines: list[str], neighbours: list[list[str]]) -> str | None:
    """Return the page's non-template text, or None if an alignment is ambiguous and the result could vary."""
    alignments = []
    for neighbour in neighbours:
        shared = reference_alignment(lines, neighbour)
        if shared != {
            len(lines) - 1 - i
            for i in reference_alignment(lines[::-1], neighbour[::-1])
        }:
            return None
        if 0 < len(shared) < len(lines):
            max_chars = max(len("".join(lines)), len("".join(neighbour)))
            alignments.append(
                (shared, 2 * sum(len(lines[i]) for i in shared) <= max_chars)
            )

    def is_template(i: int) -> bool:
        votes = [is_dissimilar for shared, is_dissimilar in alignments if i in shared]
        is_short = len(lines[i]) < 80
        if any(is_dissimilar for _, is_dissimilar in alignments):
            return any(votes) and (len(votes) > 1 or len(alignments) == 1 and is_short)
        return is_short and len(votes) == len(alignments) > 1

    return "\n".join(line for i, line in enumerate(lines) if not is_template(i))


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p>a <b>b</b>c\n &amp;&#233;&nbsp;&lt;i&gt;<P>d<br>e",
            ["a bc &é <i>", "d", "e"],
        ),
        (
            "<title>t</title><script>x = '</p><p>'</SCRIPT ><style>p{}</style><!-- <p>x -->1 < 2",
            ["1 < 2"],
        ),
        (
            '<a title="a>b">x</a> y<div hidden>z</div><span style="display: none">z</span><svg/>w',
            ["x y", "w"],
        ),
        ("<p class=ad>buy<p>read<ul><li class=promo>buy<li>on</ul>", ["read", "on"]),
        (
            "<nav>menu</div></nav></b><div id=comments><article><p>hi</article></div><p>text<!-- open",
            ["text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div><form>Mail<input></form>text",
            ["text"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>by me</header>body",
            ["Title", "body"],
        ),
        (
            '<body class="sidebar"><div class="has-comments"><p>text <button>Like</button></p></div>',
            ["text"],
        ),
        ("<div>" * 50_000 + "deep" + "<a b='" * 5000, ["deep"]),
    ],
    ids=range(9),
)
def test_extracts_non_boilerplate_lines(markup, lines):
    assert [
        line
        for line, role in zip(*extract_visible_lines(markup))
        if not role & Role.FURNITURE
    ] == lines


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    common = np.array(left)[lcs_mask(np.array(left), np.array(right))]
    right_iter = iter(right)
    assert len(common) == len(reference_alignment(left, right)) and all(
        value in right_iter for value in common
    )


def test_diffing_alone_removes_section_templates_on_large_host(spark):
    pages = [
        (
            f"https://site.example/{section}/{i}",
            make_non_semantic_page(section, f"{section} {i}", f"more {section} {i}"),
        )
        for section in ("news", "shop", "help")
        for i in range(40)
    ]
    expected = [
        "{0} {1}\nmore {0} {1}".format(*url.split("/")[-2:]) for url, _ in pages
    ]
    assert extract_texts(spark, pages) == expected


def test_handles_duplicates_single_page_hosts_and_shared_article_lines(spark):
    def make_article(*paragraphs: str) -> str:
        return f"Top<article><p>{'<p>'.join(paragraphs)}</p><div>Tell a friend</div></article>Ad for {paragraphs[0]}"

    cases = [
        (
            "http://a.example/x/1",
            make_non_semantic_page("a", "same story"),
            "same story",
        ),
        (
            "http://a.example/x/1?print",
            make_non_semantic_page("a", "same story"),
            "same story",
        ),
        (
            "http://a.example/x/1b",
            make_non_semantic_page("a", "other story"),
            "other story",
        ),
        (
            "http://a.example/x/1b/amp",
            make_non_semantic_page("a", "other story"),
            "other story",
        ),
        (
            "http://a.example/y",
            make_non_semantic_page("a", "third story"),
            "third story",
        ),
        (
            "http://alone.example/",
            make_non_semantic_page("a", "story"),
            "Welcome to our a pages\nstory\nAll a rights reserved",
        ),
        ("http://b.example/1", "<p>only copies", "only copies"),
        ("http://b.example/2", "<p>only copies", "only copies"),
        (
            "http://c.example/1",
            make_article("first", "Licence", "Licence"),
            "first\nLicence\nLicence",
        ),
        ("http://c.example/2", make_article("second", "Licence"), "second\nLicence"),
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(100_000)]
    rows = [
        (1, None, "<p>a<p>b"),
        (1, "no url", "<p>a<p>🙂"),
        (None, "x://h/1", None),
        (2, "x://h/2", ""),
        (2, "x://h/2", ""),
    ]
    rows += [
        (3, "x://long/1", make_non_semantic_page("x", *many_lines)),
        (4, "x://long/2", make_non_semantic_page("x", "short")),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "host", "lines"
    )
    result = extract_main_text(pages_df).collect()
    assert sorted(row.text for row in result) == [
        "",
        "",
        "",
        "a\nb",
        "a\n🙂",
        "\n".join(many_lines),
        "short",
    ]
    assert all(row.n_chars == len(row.text) for row in result) and has_clashing_columns(
        result
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_articles_from_sample_data(spark, data_root):
    folder = str(data_root / "sf0.01")

    def extract_article(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in spark.read.parquet(f"{folder}/pages.parquet").collect()
    }
    assert {
        row.page_id: row.text for row in extract_page_texts(spark, folder).collect()
    } == expected


STORY = [
    f"On day {day} the council met and talked for hours about the bridge, and decided nothing."
    for day in (1, 2)
]
ARTICLE = f"<article><h1>Bridge</h1><p>{STORY[0]}</article>"


def test_preserves_article_despite_boilerplate_like_attributes_or_wrappers(spark):
    article_lines = ["Bridge", STORY[0]]
    teaser = "<article><p>Read this too</article>"
    cases = {
        f'<div class="layout-with-sidebar">{ARTICLE}<div class="sidebar">Links</div></div>': article_lines,
        f'<div class="sidebar-layout">{ARTICLE}<aside>{teaser}</aside></div><div>Imprint</div>': article_lines,
        f"<form><nav>Home</nav>{ARTICLE}<div id=comments>{teaser}</div></form>": article_lines,
        f'<div class="sidebar">{teaser}</div>{ARTICLE}': article_lines,
        ARTICLE.replace("<article>", '<article class="notice">'): article_lines,
        f"<form><div class=menu>Home</div><p>{STORY[0]}</form>": article_lines[1:],
        "<form><p>Sign in</form>": [],
        '<article><section id="side-effects"><h2>A</h2><p>b</section><section class="related-work"><p>c</section>'
        '<section id="informed-consent"><p>d</section><div class="share-on-the-web">Share</div>'
        '<div class="related-posts"><p>More</div><div class="ad-wide"><p>Buy</div><form><p>Join</form>': list(
            "Abcd"
        ),
    }
    assert extract_texts(spark, [(None, markup) for markup in cases]) == list(
        map("\n".join, cases.values())
    )


def test_preserves_text_shared_by_versions_of_an_article(spark):
    def make_version(host: str, day: str) -> tuple[str, str]:
        return f"http://{host}/story/{day}", make_non_semantic_page(
            "a", "Bridge", *STORY, f"Updated on {day}"
        )

    days = ("Friday", "Monday", "Sunday")
    pages = [
        make_version(host, day) for host in ("two", "three", "site") for day in days
    ][1:]
    pages += [
        (f"http://site/{name}", make_non_semantic_page("a", name))
        for name in ("about", "weather")
    ]
    texts = extract_texts(spark, pages)
    assert all("\n".join(STORY) in text for text in texts[:5])
    assert texts[5:] == [
        *("\n".join(["Bridge", *STORY, f"Updated on {day}"]) for day in days),
        "about",
        "weather",
    ]


def test_diffing_matches_reference_and_recovers_sample_articles_from_non_semantic_markup(
    spark, data_root
):
    """Templates in the sample data do not correspond to hosts, so assign each template its own host."""
    sites = defaultdict(list)
    for page in spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").collect():
        body = page.html.partition("<body>")[2].replace(
            page.url.split("/")[2], "this host"
        )
        lines, article = (
            [
                " ".join(html.unescape(block).split())
                for block in re.split("<[^>]*>", part)
                if block.strip()
            ]
            for part in (
                body,
                body.partition("<article>")[2].partition("</article>")[0],
            )
        )
        sites[zlib.crc32(body.partition("</nav>")[0].encode())].append(
            (f"/{page.page_id}", lines, article)
        )

    pages, expected, articles = [], [], []
    for host, site in sites.items():
        site.sort()
        for i, (path, lines, article) in enumerate(site):
            neighbours = [
                neighbour
                for _, neighbour, _ in site[max(i - 2, 0) : i] + site[i + 1 : i + 3]
            ]
            pages.append(
                (
                    f"http://{host}{path}",
                    "".join(f"<div>{html.escape(line)}</div>" for line in lines),
                )
            )
            expected.append(reference_difference(lines, neighbours))
            articles.append("\n".join(article))
    texts = extract_texts(spark, pages)
    assert (
        all(reference in (None, text) for text, reference in zip(texts, expected))
        and expected.count(None) < len(texts) / 10
    )
    assert np.mean([text == article for text, article in zip(texts, articles)]) > 0.8
