import random
from collections import Counter

import numpy as np

from feira.llm import queries
from feira.llm.url_filter import extract_host_links, classify_urls, propagate_trust
from tests.llm.support import run_corpus_sql, collect_row_counts
from tests.support import collect_by_key


def make_pages(spark, rows):
    pages = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )
    return pages.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS trust")


def test_longest_matching_rule_takes_precedence(spark):
    # Synthetic URLs.
    expected = {
        "HTTP://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://É.com/fr/a://b.org/": ("É.com", "/fr/a://b.org/", "com/fr/", "allow"),
        "http://b.org?/x": ("b.org", "", None, "allow"),
        "http://b.org:80/x": ("b.org:80", "/x", None, "allow"),
        "http://my-casino.net/": ("my-casino.net", "/", None, "block"),
        "http://roads.net/": ("roads.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(
        make_pages(spark, [(url, None) for url in expected]), queries.URL_RULES
    )
    assert collect_by_key(
        classified, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(expected.values()))


def test_extracts_only_links_to_external_hosts(spark):
    html = (
        """<A class=x HREF = 'HTTPS://B.net/p'><a href=//c.net><a href="/own"><a href="http://a.net/">
              <img src="//d.net"><a data-href="//e.net"><a href="http://b.net?x">"""
        + "<a " * 50_000
    )
    links = extract_host_links(
        make_pages(spark, [("http://a.net/", html), (None, html)])
    )
    assert collect_row_counts(links) == Counter(
        [("a.net", "b.net"), ("a.net", "c.net")]
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    def make_page(host, *targets):
        return f"http://{host}/", "".join(
            f'<a href="http://{target}/">' for target in targets
        )

    rows = [
        make_page("feeder.net", "farm.net"),
        make_page("farm.net", "casino.net"),
        make_page("casino.net", "victim.net"),
    ]
    rows += [
        make_page("victim.net"),
        make_page("good.org", "news.net"),
        make_page("news.net", "casino.net"),
        *[make_page("hot.net")] * 300,
    ]
    classified = classify_urls(make_pages(spark, rows), queries.URL_RULES).collect()
    assert len(classified) == len(rows)
    assert {row.host for row in classified if row.verdict == "block"} == {
        "feeder.net",
        "farm.net",
        "casino.net",
    }


def test_isolated_seeds_do_not_affect_scores_or_verdicts(spark):
    # Synthetic URLs.
    chain = [
        ("http://feeder.net/", '<a href="//farm.net/">'),
        ("http://farm.net/", '<a href="//casino.net/">'),
    ]
    chain += [("http://casino.net/", None)]
    isolated_seeds = [(f"http://casino-{n}.net/", None) for n in range(500)]
    for rows in (chain, chain + isolated_seeds):
        by_host = collect_by_key(
            classify_urls(make_pages(spark, rows), queries.URL_RULES),
            "host",
            "verdict",
            "distrust",
        )
        assert (by_host["farm.net"], by_host["feeder.net"]) == (
            ("block", 0.85),
            ("block", 0.85 * 0.85),
        )


def test_small_distrust_contributions_accumulate_across_paths(spark):
    links = [link for n in range(2, 1002) for link in ((1, n), (n, 0))]
    seeds = spark.createDataFrame(
        [(-n, False) for n in range(200)], "host int, trusted boolean"
    )
    scores_df = propagate_trust(
        spark.createDataFrame(links, "source int, target int"), seeds
    )
    np.testing.assert_allclose(
        collect_by_key(scores_df, "host", "distrust").get(1, 0), 0.85**2
    )


def test_scores_match_personalised_pagerank(spark):
    rng = random.Random(8)
    links = {(rng.randrange(25), rng.randrange(25)) for _ in range(70)}
    adjacency = np.zeros((25, 25))
    adjacency[*zip(*links)] = 1
    expected = [
        np.linalg.solve(
            np.eye(25)
            - 0.4 * (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T,
            np.eye(25)[seed],
        )
        for matrix, seed in ((adjacency, 0), (adjacency.T, 1))
    ]
    seeds = spark.createDataFrame([(0, True), (1, False)], "host int, trusted boolean")
    scores_df = propagate_trust(
        spark.createDataFrame(links, "source int, target int"),
        seeds,
        damping=0.4,
        tolerance=0.002,
    )
    scores = collect_by_key(scores_df, "host", "trust", "distrust")
    np.testing.assert_allclose(
        [scores.get(host, (0, 0)) for host in range(25)],
        np.transpose(expected),
        atol=0.002,
    )


def test_query_classifies_every_page(spark, sample):
    verdicts = collect_by_key(queries.url_verdicts(spark, sample), "page_id", "verdict")
    assert verdicts.keys() == {
        row["page_id"] for row in run_corpus_sql(sample, "SELECT page_id FROM pages")
    }
    assert set(verdicts.values()) == {"allow", "block"}


def test_no_pages_and_no_rules(spark):
    assert classify_urls(make_pages(spark, []), []).collect() == []
