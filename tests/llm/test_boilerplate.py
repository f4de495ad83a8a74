import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from platemart.llm.boilerplate import (
    extract_main_text,
    learn_templates,
    build_suffix_array,
)
from platemart.llm.markup import read_content
from platemart.llm.queries import page_texts
from platemart.sources.literals import create_literal_df
from tests.llm.samples import collect_sorted, generate_text, add_conflicting_columns
from tests.support import read_pandas_table

# All pages in this module are synthetic test data.
BODY_HTML = "<p>First <b>bo</b>ld\n &amp; plain.<p>Second<br>line &#x20AC; <a href='/x'>link</a> &lt;p&gt;</p>"
EXPECTED_TEXT = "Title First bold & plain. Second line € link <p>"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News and views</a></ul>"
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Site</title><style>p>a{{}}</style><script>x="</p>"</script></head>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><!-- <p>old</p> --><div class=ad>Buy</div>
        <article><header><h1>Title</h1>By Someone</header>{BODY_HTML}<aside>More</aside><form>Name<input></form>
        <section id=comments><article>Nice one</article></section></article><footer>Legal</footer>""",
    "classes": f"""<body class=sidebar><div class="page has-sidebar"><div class=cookieNotice>Accept</div>
        <div id=content><h1>Title</h1><div class=entry-content>{BODY_HTML}<p class=promo>Offer</div>
        <div class=comment-list><p>{generate_text(1, 90)}</div></div><div class=side_widget>Tags</div></div>""",
    "unnamed": f"""<div class=a>{MENU_HTML}</div><div class=b title="a > b"><h1>Title</h1>{BODY_HTML}</div>
        <div class=c>Offer</div><p hidden>Secret<p style="display: none">Secret""",
    "untitled": f"<div>Welcome</div><div><h2>Title</h2>{BODY_HTML}</div><div>Legal</div>",
    "site title": f"<div><h1>Site</h1></div><article><h2>Title</h2>{BODY_HTML}</article>",
    "table": f"<TABLE><TR><TD>{MENU_HTML}<TD><H1>Title</H1>{BODY_HTML}<TR><TD>Legal</TABLE>",
    "wrapped": f"<form><div class=sidebar-left><h1>Title</h1>{BODY_HTML}<div class=ads>Buy</div></div></form>",
    "teasers": f"<main><article><h1>Title</h1>{BODY_HTML}</article><article><h3>Next</h3>{generate_text(2, 50)}</article></main>",
    "cut off": f"</div></p><article><h1>Title</h1>{BODY_HTML}<script>var never = 'closed'",
    "unclosed menu": f"<nav>{MENU_HTML}<article><h1>Title</h1>{BODY_HTML}</article><footer>Legal",
    "unclosed header": f"<body><header>Welcome<main><h1>Title</h1>{BODY_HTML}</main></body>",
    "suspect class": f"<article class='post comments-open'><h1>Title</h1>{BODY_HTML}</article><div>Legal</div>",
    "nested comment": f"<article><h2>Title</h2>{BODY_HTML}<article><p>Nice one</article></article>",
    "later comment": f"<article><h2>Title</h2>{BODY_HTML}</article><section><article><p>Nice one</article></section>",
}
LICENSE_NOTICE = (
    "Everything on this made up site may be shared as long as the site is named"
)


def pages(spark, rows):
    return add_conflicting_columns(
        create_literal_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def texts(spark, rows):
    return extract_main_text(pages(spark, rows)).select("page_id", "url", "text")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        " ".join(block.text for block in read_content(LAYOUTS[layout]).blocks)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<a href=",
        "<p class='",
        "<!--",
        "<b></i>",
        "<h1>x",
        "<article><h1>x</h1>",
    ],
)
def test_parsing_scales_to_large_malformed_html(piece):
    assert len(read_content(piece * 30_000).blocks) in (0, 30_000)


def test_parsing_scales_to_many_ads_and_articles():
    page_html = (
        "<div class=ad>Buy</div>" * 30_000 + "<article><h1>x</h1></article>" * 30_000
    )
    assert read_content(page_html).blocks == [("h1", "x")] * 30_000


def test_decodes_numeric_character_references_of_any_length():
    assert read_content(f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#0;").blocks == [
        ("p", "\ufffd A \ufffd")
    ]


def test_removes_only_ads_from_within_a_sentence():
    page_html = "<p>One <b class=search-term>two</b> three. <i class=ad>Buy</i><p> <i class=notice>Accept</i>"
    assert read_content(page_html).blocks == [("p", "One two three.")]


def test_keeps_article_elements_with_one_ambiguous_class_or_id_keyword():
    page_html = f"""<article><h1>Title</h1><section id=discussion>One</section><section id=market-share>Two</section>
        <h2 id=related-work><a href=#top>Three</a></h2><div id=comments-on-the-data>Four</div><p class=notice>Five
        <ul><li><a href=/paper>A cited paper</a>, 2020</ul><div class=share-buttons>Like</div>
        <div class=related><h3>See also</h3>{MENU_HTML}</div><div id=comments>Nice one</div></article>"""
    text = " ".join(block.text for block in read_content(page_html).blocks)
    assert text == "Title One Two Three Four Five A cited paper, 2020"


def test_suffix_array_is_sorted_up_to_depth():
    tokens = np.random.default_rng(0).integers(3, size=400)
    suffixes, is_new_prefix = build_suffix_array(tokens, 7)
    prefixes = [tuple(tokens[start : start + 7]) for start in suffixes]
    assert prefixes == sorted(prefixes) and is_new_prefix.sum() == len(set(prefixes))


def test_removes_text_repeated_within_a_host_without_markup_hints(spark):
    def make_page(page_num):
        quote = (
            generate_text(99, 20) if page_num < 2 else generate_text(100 + page_num, 20)
        )
        body = f"<div>{LICENSE_NOTICE}</div><p>{generate_text(page_num, 30)}</p><p>{quote} {LICENSE_NOTICE}</p>"
        return (
            f"{body}<div>{LICENSE_NOTICE} on day {page_num}</div>",
            f"{generate_text(page_num, 30)} {quote}",
        )

    rows = [(n, f"http://a.example/{n}", *make_page(n)) for n in range(10)]
    rows += [
        (
            20 + n,
            f"http://b.example/{n}",
            f"<article>{make_page(n)[0]}</article>",
            make_page(n)[1],
        )
        for n in range(10)
    ]
    rows += [(40, "http://c.example/", f"<p>{LICENSE_NOTICE}", LICENSE_NOTICE)]
    result_df = texts(spark, [row[:3] for row in rows])
    assert collect_sorted(result_df) == collect_sorted(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_keeps_article_duplicated_across_a_host(spark):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<nav>{n}</nav><p>{generate_text(n * (n > 25), 40)}",
        )
        for n in range(30)
    ]
    result_df = texts(spark, rows)
    assert collect_sorted(result_df) == collect_sorted(
        (n, url, generate_text(n * (n > 25), 40)) for n, url, _ in rows
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_text_shared_by_article_revisions(spark, wrapper):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<{wrapper}><h1>Revision {n}</h1><p>{generate_text(1, 200)}",
        )
        for n in range(6)
    ]
    expected = [(n, url, f"Revision {n} {generate_text(1, 200)}") for n, url, _ in rows]
    assert collect_sorted(texts(spark, rows)) == collect_sorted(expected)


def test_frequent_ngram_removal_matches_brute_force(spark):
    rng = random.Random(0)
    passages = [generate_text(600 + n, 9 + n) for n in range(6)]

    def make_paragraph(seed: int) -> list[str]:
        shared_passages = [
            text for i, text in enumerate(passages) if rng.random() < 0.1 + i / 7
        ]
        parts = [
            f"{generate_text(100 * seed + n, 12)} u{seed} {text} v{seed}"
            for n, text in enumerate(shared_passages)
        ]
        return " ".join([*parts, generate_text(seed, 12)]).split()

    bodies = [make_paragraph(seed) for seed in range(1, 41)]
    footer = LICENSE_NOTICE.split()
    token_lists = [["<p>", *body, "<footer>", *footer] for body in bodies]
    ngram_counts = Counter(
        ngram
        for tokens in token_lists
        for ngram in {tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)}
    )
    expected = []
    for page_id, (body, tokens) in enumerate(zip(bodies, token_lists)):
        removed_positions = {
            i + n
            for i in range(len(tokens))
            if ngram_counts[tuple(tokens[i : i + 8])] >= 16
            for n in range(8)
        }
        kept_words = [
            word for pos, word in enumerate(body, 1) if pos not in removed_positions
        ]
        expected.append(
            (
                page_id,
                "http://a.example/",
                " ".join(kept_words),
                len(body) + len(footer) - len(kept_words),
                1,
            )
        )
    html_pages = (
        f"<nav>w{n}</nav><p>{' '.join(body)}<footer>{LICENSE_NOTICE}</footer>"
        for n, body in enumerate(bodies)
    )
    result_df = extract_main_text(
        pages(
            spark,
            [
                (n, "http://a.example/", page_html)
                for n, page_html in enumerate(html_pages)
            ],
        )
    )
    assert (
        collect_sorted(result_df) == collect_sorted(expected)
        and len({row[3] for row in expected}) > 4
    )


@pytest.mark.parametrize("shard_bytes", [1 << 22, 2000])
def test_templates_match_brute_force_for_any_shard_size(spark, shard_bytes):
    passage_page_counts = {
        LICENSE_NOTICE: 100,
        generate_text(500, 12): 40,
        generate_text(501, 12): 39,
    }
    bodies = [
        " ".join(
            [
                generate_text(n, 15),
                *(text for text, n_pages in passage_page_counts.items() if n < n_pages),
            ]
        )
        for n in range(100)
    ]
    token_lists = [["<p>", *text.split()] for text in bodies]
    ngram_counts = Counter(
        ngram
        for tokens in token_lists
        for ngram in {" ".join(tokens[i : i + 8]) for i in range(len(tokens) - 7)}
    )
    rows = [
        (n, "http://a.example/", f"<p>{text}")
        for n, text in enumerate(bodies + bodies[:30])
    ]
    templates_df = learn_templates(pages(spark, rows), shard_bytes=shard_bytes)
    assert collect_sorted(templates_df) == collect_sorted(
        ("a.example", ngram, n, 100) for ngram, n in ngram_counts.items() if n >= 40
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    rows = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "<p>No address", "No address"),
        (None, "nowhere", "Bare < text", "Bare < text"),
        (5, "http://a.example/", f"<article>{long_text}</article>", long_text),
        *[(6, "http://a.example/", "<p>Twice", "Twice")] * 2,
    ]
    result_df = texts(spark, [row[:3] for row in rows])
    assert collect_sorted(result_df) == collect_sorted(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_returns_article_text_for_each_page(spark, medium):
    def extract_article(page_html):
        inner_html = re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in read_pandas_table(medium, "pages").values
    ]
    assert collect_sorted(
        page_texts(spark, medium)["page_id", "url", "text", "n_chars"]
    ) == collect_sorted(expected)
