import numpy as np
import pytest

from platemart.llm.queries import URL_RULES, url_verdicts
from platemart.llm.url_filter import extract_host_links, classify_urls, propagate_trust
from platemart.sources.literals import create_literal_df
from tests.llm.samples import collect_sorted, add_conflicting_columns
from tests.support import to_pandas_df, read_pandas_table


# All hosts and pages in this module are synthetic test data.
def pages(spark, rows):
    return add_conflicting_columns(
        create_literal_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def rules(spark, rows=URL_RULES):
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">see</a>' for host in hosts)


def test_scores_match_closed_form_solution(spark):
    rng = np.random.default_rng(5)
    adjacency = (rng.random((25, 25)) < 0.08) & ~np.eye(25, dtype=bool)
    links_df = create_literal_df(
        spark,
        [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = create_literal_df(
        spark,
        [("0", True), ("1", True), ("2", False), ("3", None)],
        "host string, trusted boolean",
    )

    def solve_scores(matrix, seed_indices):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.inv(np.eye(25) - transition)[seed_indices].sum(axis=0)

    actual = (
        to_pandas_df(propagate_trust(links_df, seeds_df, tolerance=1e-6))
        .set_index("host")
        .reindex(map(str, range(25)), fill_value=0)
    )
    assert actual.trust.values == pytest.approx(
        solve_scores(adjacency, [0, 1]), abs=1e-6
    )
    assert actual.distrust.values == pytest.approx(
        solve_scores(adjacency.T, [2]), abs=1e-6
    )


def test_distrust_propagates_through_long_link_chain(spark):
    rows = [(0, f"http://casino{i}.net/", None) for i in range(10)]
    rows += [
        (1, "http://hop1.net/", make_links_html(*(f"casino{i}.net" for i in range(10))))
    ]
    rows += [
        (hop, f"http://hop{hop}.net/", make_links_html(f"hop{hop - 1}.net"))
        for hop in range(2, 35)
    ]
    verdicts = to_pandas_df(
        classify_urls(pages(spark, rows), rules(spark)).where("page_id > 0"), "page_id"
    )
    assert verdicts.distrust.values == pytest.approx(10 * 0.85**verdicts.page_id.values)
    assert list(verdicts.verdict) == ["block"] * 32 + ["allow"] * 2


def test_trust_propagates_forward_and_distrust_backward(spark):
    sites = {
        "library.org": (make_links_html("friend.net"), "allow"),
        "friend.net": (make_links_html("casino.net"), "allow"),
        "casino.net": (make_links_html("victim.net"), "block"),
        "feeder.net": (make_links_html("casino.net"), "block"),
        "farm.net": (make_links_html("feeder.net"), "block"),
        "victim.net": (None, "allow"),
        "roads.net": ("", "allow"),
    }
    rows = [(1, f"http://{host}/", html) for host, (html, _) in sites.items()]
    verdicts_df = classify_urls(pages(spark, rows), rules(spark)).select(
        "host", "verdict"
    )
    assert dict(verdicts_df.collect()) == {
        host: verdict for host, (_, verdict) in sites.items()
    }


def test_extracts_only_followable_external_links(spark):
    html = f"""{"<p>filler" * 200_000}<A class=x HREF=//B.net>b</A><a href='http://b.net?q'>again</a>
        <a href="/local"><a href="http://a.net/self"><a rel="external nofollow" href="http://c.net/">
        <!-- {make_links_html("d.net")} --><script>"{make_links_html("e.net")}"</script><abbr href="http://f.net">{make_links_html("g.net")}"""
    links_df = extract_host_links(pages(spark, [(1, "http://a.net", html)]))
    assert collect_sorted(links_df) == [("a.net", "b.net"), ("a.net", "g.net")]


def test_link_extraction_does_not_hang_on_long_whitespace(spark):
    padding = " " * 300_000
    html = (
        f"<a{padding}x><a href={padding}x><a rel={padding}x><a href={padding}//b.net>"
    )
    assert collect_sorted(
        extract_host_links(pages(spark, [(1, "http://a.net", html)]))
    ) == [("a.net", "b.net")]


def test_userinfo_port_or_trailing_dot_does_not_bypass_blocking(spark):
    obfuscated_hosts = ["good.org@casino.net", "casino.net:443", "Casino.net."]
    rows = [
        (i, f"http://site{i}.net:8080/", make_links_html(host))
        for i, host in enumerate(obfuscated_hosts)
    ]
    rows += [
        (3, "http://casino.net/", None),
        (4, "http://clean.net/", make_links_html("casino.net@good.org")),
    ]
    verdicts_df = classify_urls(
        pages(spark, rows),
        create_literal_df(spark, [], "host string, path string, verdict string"),
    )
    assert dict(verdicts_df.select("page_id", "verdict").collect()) == dict.fromkeys(
        range(4), "block"
    ) | {4: "allow"}


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/a?x=/#y",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://casino.com/en/", "casino.com", "/en/", None, "block"),
        ("http://a.org?next=http://b.com/de/", "a.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://tie.net/", "tie.net", "/", "tie.net", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("tie.net", None, "allow"),
        ("TIE.net", "", "block"),
        (None, "/", "block"),
        ("org", "/E", None),
    ]
    rows = [(None, case[0], None) for case in cases]
    verdicts_df = classify_urls(
        pages(spark, rows), rules(spark, [*URL_RULES * 2, *edge_case_rules])
    )
    assert collect_sorted(verdicts_df.drop("trust", "distrust")) == collect_sorted(
        (None, *case[1:]) for case in cases
    )


def test_empty_tables(spark):
    assert classify_urls(pages(spark, []), rules(spark)).collect() == []
    assert (
        classify_urls(pages(spark, [(1, "http://a.org/", "")]), rules(spark, []))
        .first()
        .verdict
        == "allow"
    )


def test_query_applies_rules_with_link_graph_fallback(spark, medium):
    verdicts = to_pandas_df(url_verdicts(spark, medium))
    assert sorted(verdicts.page_id) == sorted(
        read_pandas_table(medium, "pages").page_id
    )
    for row in verdicts.itertuples():
        matching_rules = [
            (h + p, v)
            for h, p, v in URL_RULES
            if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)
        ]
        graph_fallback = (None, "block" if row.distrust > row.trust else "allow")
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=graph_fallback
        )
