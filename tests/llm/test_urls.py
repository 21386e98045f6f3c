"""Test URL rules against hand-written cases, and trust propagation against PageRank solved as a linear system."""

import random

import numpy as np

from tests.llm.support import PAGES, make_dataframe, get_executed_plan
from tests.support.tables import assert_same_rows, read_table_rows
from tidyroll.llm.queries import URL_POLICY, url_filter
from tidyroll.llm.web import link_graph
from tidyroll.llm.web.link_graph import DISTRUST, TRUST, propagate_trust
from tidyroll.llm.web.urls import ALLOW, BLOCK, Rule, UrlPolicy, evaluate_urls
from tidyroll.session import create_summary_df
from tidyroll.storage import materialise

URL_RULE_CASES = {
    "http://example.com/en/a?x=/y#z": (
        "example.com",
        "/en/a",
        "example.com/en/",
        BLOCK,
    ),
    "HTTPS://WWW.Example.COM/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://a.www.example.com/en/x": (
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/\nx": ("example.com", "/EN/\nx", "com/", ALLOW),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", ALLOW),
    "http://b.example.com?q=http://c.example.net/es/": (
        "b.example.com",
        "",
        None,
        ALLOW,
    ),
    "ftp://É.example.net/fr/": ("É.example.net", "/fr/", "net/fr/", BLOCK),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
    "http://24-casino.example.org/": ("24-casino.example.org", "/", None, BLOCK),
    "http://roads.example.org/": ("roads.example.org", "/", None, ALLOW),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def solve_pagerank(size, links, seeds, damping):
    """Return personalised PageRank scores, scaled to sum to the number of seeds."""
    restart = np.isin(np.arange(size), seeds) / len(seeds)
    transitions = np.zeros((size, size))
    transitions[tuple(zip(*links))] = 1
    np.fill_diagonal(transitions, 0)
    transitions = np.array(
        [row / row.sum() if row.any() else restart for row in transitions]
    )
    return len(seeds) * np.linalg.solve(
        np.eye(size) - damping * transitions.T, (1 - damping) * restart
    )


def test_longest_matching_rule_takes_precedence(spark, many_tasks):
    pages = [
        *enumerate(URL_RULE_CASES),
        (None, None),
        *[(0, next(iter(URL_RULE_CASES)))] * 80,
    ]
    columns = ["page_id", "host", "path", "rule", "verdict"]
    result_df = evaluate_urls(make_dataframe(spark, pages, PAGES), URL_POLICY).select(
        columns
    )
    assert_same_rows(
        result_df,
        [dict(zip(columns, (page_id, *URL_RULE_CASES[url]))) for page_id, url in pages],
    )


def test_scores_match_pagerank_with_hub_cycles_and_dangling_nodes(spark, many_tasks):
    rng = random.Random(0)
    links = (
        [(rng.randrange(50), rng.randrange(80)) for _ in range(120)]
        + [(0, node) for node in range(70)]
        + [(3, 4)] * 9
    )
    trusted, blocked = [0, 1, 79], [5, 60]
    host_links = [(f"h{src}", f"h{dst}") for src, dst in links] + [
        (None, "h1"),
        ("h1", None),
    ]
    seeds = (
        [(f"h{node}", TRUST) for node in trusted * 2]
        + [(f"h{node}", DISTRUST) for node in blocked]
        + [(None, TRUST)]
    )
    scores_df = propagate_trust(
        create_summary_df(spark, host_links, "host string, target string"),
        create_summary_df(spark, seeds, "host string, signal string"),
        damping=0.5,
        list_links=8,
    )
    actual = np.zeros((2, 80))
    for host, *host_scores in scores_df.collect():
        actual[:, int(host[1:])] = host_scores
    assert np.abs(
        actual[0] - solve_pagerank(80, links, trusted, 0.5)
    ).sum() < 2e-3 * len(trusted)
    assert np.abs(
        actual[1] - solve_pagerank(80, [link[::-1] for link in links], blocked, 0.5)
    ).sum() < 2e-3 * len(blocked)


def test_propagation_iteration_shuffles_scores_but_not_links(
    spark, many_tasks, monkeypatch
):
    plans = []

    def materialise_spy(df, label):
        plans.append(get_executed_plan(df))
        return materialise(df, label)

    monkeypatch.setattr(link_graph, "materialise", materialise_spy)
    links_df = create_summary_df(
        spark, [("hub", f"h{node}") for node in range(40)], "host string, target string"
    )
    propagate_trust(
        links_df,
        create_summary_df(spark, [("hub", TRUST)], "host string, signal string"),
        list_links=8,
    )
    added_shuffles = [
        line for line in plans[-1].splitlines() if "ENSURE_REQUIREMENTS" in line
    ]
    assert (
        "InMemoryTableScan" in plans[-1]
        and sum("list_no" in line for line in added_shuffles) == 1
    )


def test_hosts_without_a_rule_are_classified_by_link_graph(spark):
    sites = {
        "good": ('<a href="http://friend.example/">', ALLOW),
        "friend": ('<a href="//bad.example/a"> <a href="/own">', ALLOW),
        "bad": ('<a href="http://victim.example/">', BLOCK),
        "victim": (None, ALLOW),
        "farm": (
            "<p>filler</p>" * 100_000 + "<A class=x HREF='HTTPS://Bad.Example?q'>",
            BLOCK,
        ),
        "feeder": ("<a href=http://farm.example>", BLOCK),
        "careful": (
            '<a href="http://bad.example/" rel="external nofollow"> <area href="http://bad.example/">',
            ALLOW,
        ),
        "fan": ('<a href="http://listed.example/">', BLOCK),
    }
    pages = [
        (i, f"http://{name}.example/", html)
        for i, (name, (html, _)) in enumerate(sites.items())
    ]
    policy = UrlPolicy(
        [
            Rule(ALLOW, "good.example"),
            Rule(BLOCK, "bad.example"),
            Rule(ALLOW, "bad.example"),
        ]
    )
    seeds_df = create_summary_df(
        spark, [("listed.example", DISTRUST)], "host string, signal string"
    )
    result = evaluate_urls(
        make_dataframe(spark, pages, PAGES), policy, seeds_df
    ).collect()
    assert [row.verdict for row in sorted(result)] == [
        verdict for _, verdict in sites.values()
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_urls(make_dataframe(spark, [], PAGES), UrlPolicy()).collect() == []


def test_every_sample_page_is_evaluated(spark, sample_dir):
    urls = {
        page["page_id"]: page["url"] for page in read_table_rows(sample_dir, "pages")
    }
    result = url_filter(spark, sample_dir).collect()
    assert len(result) == len(urls) and all(
        f"://{row.host}{row.path}" in urls[row.page_id] for row in result
    )
    assert {row.verdict for row in result if row.rule is None} == {ALLOW, BLOCK}
