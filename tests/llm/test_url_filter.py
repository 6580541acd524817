"""Test URL rules against reference SQL and host reputation against power iteration. All sites are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from forgelake.llm import queries
from forgelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    filter_urls,
    propagate_reputation,
)
from forgelake.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import uses_python_workers, with_clashing_columns
from tests.samples import rows

REPUTATION_COLUMNS = ("trust", "distrust", "decided_by")


def run_url_filter(spark, pages, rules, **options):
    pages = with_clashing_columns(
        create_literal_df(spark, pages, "page_id long, url string, html string")
    )
    return filter_urls(pages, create_literal_df(spark, rules, RULE_SCHEMA), **options)


def test_query_rule_verdicts_match_reference_sql(spark, corpus, database):
    verdicts_df = queries.url_verdicts(spark, corpus)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(col("decided_by") == "rule", col("verdict"))
    ).drop(*REPUTATION_COLUMNS)
    assert_same_rows(rule_verdicts_df.toArrow(), database, queries.URL_RULINGS_SQL)
    assert set(rows(verdicts_df, "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    } and not uses_python_workers(verdicts_df)

    # The corpus has no cross-host links, so a host's scores are the fractions of its pages that rules allow or block.
    verdict_counts = Counter(rows(rule_verdicts_df, "host", "verdict"))
    page_counts = Counter(rows(rule_verdicts_df, "host"))
    for host, verdict in rows(verdicts_df.filter("rule is null"), "host", "verdict"):
        assert verdict == (
            BLOCK
            if 4 * (verdict_counts[host, BLOCK] - verdict_counts[host, ALLOW])
            > page_counts[(host,)]
            else ALLOW
        )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.COM/en/A?x=/es/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://net/es/://com/": ("net", "/es/://com/", "net/es/", BLOCK),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "http://tie.test": ("tie.test", "", "tie.test", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = [
        *queries.URL_RULES,
        ("tie.test", None, ALLOW),
        ("TIE.test", "", BLOCK),
        (None, "/", BLOCK),
        ("", "", None),
    ]
    pages = [(n, url, None) for n, url in enumerate(expected)] + [(None, None, "")] * 2
    verdicts_df = run_url_filter(spark, pages, rules, threshold=9, iterations=1).drop(
        *REPUTATION_COLUMNS
    )
    assert (
        rows(verdicts_df)
        == [(n, *row) for n, row in enumerate(expected.values())]
        + [(None, "", "", None, ALLOW)] * 2
    )


def test_host_linking_to_blocked_host_is_blocked_unless_linked_from_trusted_host(spark):
    spam_link = "<A class=x HREF='//SPAM.test/'>"
    pages = [
        (1, "http://spam.test/", '<a href="http://victim.test/">'),
        (2, "http://good.test/", "<a href=https://critic.test>"),
        (3, "http://accomplice.test/", "x" * 1_000_000 + spam_link),
        (4, "http://critic.test/", spam_link),
        (5, "http://victim.test/", '<a href="/spam.test"> <a data-href="//spam.test">'),
    ]
    verdicts_df = run_url_filter(
        spark,
        pages,
        [("spam.test", "/", BLOCK), ("good.test", "/", ALLOW)],
        iterations=3,
    )
    assert rows(verdicts_df, "page_id", "verdict") == [
        (1, BLOCK),
        (2, ALLOW),
        (3, BLOCK),
        (4, ALLOW),
        (5, ALLOW),
    ]


def test_host_sharing_suffix_with_blocked_hosts_is_allowed(spark):
    pages = [
        (n, f"http://{name}.co.uk/", "")
        for n, name in enumerate(["library", "spam1", "spam2"])
    ]
    verdicts_df = run_url_filter(
        spark,
        pages,
        [("spam1.co.uk", "/", BLOCK), ("spam2.co.uk", "/", BLOCK)],
        iterations=2,
    )
    assert rows(verdicts_df, "page_id", "verdict", "distrust", "decided_by")[0] == (
        0,
        ALLOW,
        0.0,
        None,
    )


def test_blocks_small_and_large_link_farms_without_false_positives(spark):
    def make_links_html(*hosts):
        return "".join(f'<a href="//{host}/">' for host in hosts)

    farms = {
        f"www.hub{size}.test": [f"www.farm{size}-{n}.test" for n in range(size)]
        for size in (4, 300)
    }
    blocked = {
        host: make_links_html(hub) for hub, hosts in farms.items() for host in hosts
    }
    blocked |= {
        "www.hub4.test": "",
        "www.hub300.test": make_links_html(*farms["www.hub300.test"]),
    }
    allowed = {
        "good.test": make_links_html(
            "critic.test", *(f"friend{n}.test" for n in range(300))
        ),
        "critic.test": make_links_html("www.hub300.test"),
        "directory.test": make_links_html(
            "www.hub300.test", *(f"entry{n}.test" for n in range(20))
        ),
        "neighbour.hub300.test": "",
    }
    pages = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate((blocked | allowed).items())
    ]
    verdicts_df = run_url_filter(
        spark, pages, [("good.test", "/", ALLOW), *((hub, "/", BLOCK) for hub in farms)]
    )
    assert dict(rows(verdicts_df, "host", "verdict")) == dict.fromkeys(
        blocked, BLOCK
    ) | dict.fromkeys(allowed, ALLOW)


def test_reputation_matches_forward_and_reverse_personalised_pagerank(
    spark, as_if_huge
):
    rng = random.Random(1)
    num_hosts = 30
    iterations = 6
    links = [(int(25 * rng.random() ** 2), rng.randrange(25)) for _ in range(45)]
    seeds = np.zeros((num_hosts, 2))
    seeds[[0, 3, 28], 0], seeds[[3, 9, 29], 1] = [1, 0.5, 1], [0.5, 1, 0.2]

    def compute_pagerank(edges, seed_scores):
        adjacency = np.zeros((num_hosts, num_hosts))
        for source, target in edges:
            adjacency[source, target] = source != target
        adjacency += np.diag(adjacency.sum(axis=1) == 0)
        scores = seed_scores
        for _ in range(iterations):
            scores = 0.15 * seed_scores + 0.85 * scores @ (
                adjacency / adjacency.sum(axis=1, keepdims=True)
            )
        return scores

    def compute_neighbour_means(edges, seed_scores):
        adjacency = np.zeros((num_hosts, num_hosts))
        for source, target in edges:
            adjacency[source, target] = source != target
        means = np.zeros(num_hosts)
        for _ in range(iterations):
            means = (
                0.85
                * np.maximum(means, seed_scores)
                @ (adjacency / np.maximum(adjacency.sum(axis=0), 1))
            )
        return means

    actual = np.zeros((num_hosts, 4))
    links_df = create_literal_df(spark, links, "source int, target int")
    seed_rows = zip(range(num_hosts), *seeds.T, strict=True)
    seeds_df = create_literal_df(
        spark, seed_rows, "host int, trust double, distrust double"
    )
    for host, *scores in rows(
        propagate_reputation(links_df, seeds_df, iterations=iterations)
    ):
        actual[host] = scores
    assert actual[:, 0] == pytest.approx(
        compute_pagerank(links, seeds[:, 0]), abs=1e-10
    )
    assert actual[:, 1] == pytest.approx(
        compute_pagerank([link[::-1] for link in links], seeds[:, 1]), abs=1e-10
    )
    assert actual[:, 2] == pytest.approx(
        compute_neighbour_means(links, seeds[:, 0]), abs=1e-10
    )
    assert actual[:, 3] == pytest.approx(
        compute_neighbour_means([link[::-1] for link in links], seeds[:, 1]), abs=1e-10
    )


def test_handles_empty_pages_and_rules_and_rejects_invalid_verdict(spark):
    assert rows(run_url_filter(spark, [], queries.URL_RULES, iterations=1)) == []
    assert rows(
        run_url_filter(spark, [(1, "http://a.test/", "")], [], iterations=1), "verdict"
    ) == [(ALLOW,)]
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], [("a.test", "/", "deny")])
