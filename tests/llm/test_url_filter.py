"""Tests for URL rules and trust propagation over links. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from propensity.llm import jobs, link_graph
from propensity.llm.url_filter import extract_host_links, classify_urls
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.plan_rules import assert_scalable_plan

PAGES = "page_id long, url string, html string"


def _html_with_links(*hosts):
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(frame, checked_plans):
    expected = {
        "http://A.Example.ORG/es/X?q=/de/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://b.org": ("b.org", "", None, "allow"),
        "http://c.com?u=http://d.org/": ("c.com", "", None, "allow"),
        "x://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://É.telecom/de/\n1": ("É.telecom", "/de/\n1", None, "allow"),
        "http://e.com/de/1": ("e.com", "/de/1", "com/de/", "block"),
        "http://e.com/de/2": ("e.com", "/de/2", "com/de/", "block"),
        "http://e.com/": ("e.com", "/", None, "block"),
        "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", "allow"),
        "http://big-casino.com/": ("big-casino.com", "/", None, "block"),
        "http://roads.net/"
        + "a" * 100_000: ("roads.net", "/" + "a" * 100_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        frame([(None, url, None) for url in expected] * 2, PAGES)
    )
    classified = classify_urls(pages, jobs.URL_RULES)
    assert_scalable_plan(classified)
    assert_same_rows(
        classified.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )


def test_only_links_to_other_hosts_are_edges(frame):
    html = """<A class=x HREF = 'HTTP://One.net/a'> <a href=//two.net> <a href="https://one.net?b">
        <a href="/local"> <a href="http://own.net/"> <img src="http://three.net/">
        <a data-href="http://four.net/"> <a href="mailto:x@five.net">"""
    pages = frame(
        [(1, "http://own.net/", html), (2, None, html), (3, "http://x.net", None)],
        PAGES,
    )
    assert_same_rows(
        extract_host_links(pages), [("own.net", "one.net"), ("own.net", "two.net")]
    )


def test_trust_propagates_forward_and_distrust_backward(frame):
    outlinks = {
        "good.net": ["cited.net"],
        "cited.net": ["bad.net"],
        "bad.net": ["victim.net"],
        "farm.net": ["bad.net"],
        "feeder.net": ["farm.net"],
        "victim.net": [],
        "island.net": [],
    }
    pages = frame(
        [
            (1, f"http://{host}/", _html_with_links(*targets))
            for host, targets in outlinks.items()
        ],
        PAGES,
    )
    seed_rows = [
        ("Good.net", True),
        ("bad.net", False),
        ("bad.net", True),
        (None, True),
    ]
    classified = classify_urls(
        pages, seeds=frame(seed_rows, "host string, trusted boolean")
    ).collect()
    blocked = {row.host for row in classified if row.verdict == "block"}
    assert blocked == {"bad.net", "farm.net", "feeder.net"}
    assert [
        row.trust > row.distrust > 0 for row in classified if row.host == "cited.net"
    ] == [True]


@pytest.mark.parametrize(
    ("unlinked", "damping", "min_distrust"), [(10_000, 0.85, 1e-3), (0, 5e-4, 1e-7)]
)
def test_distrust_propagates_while_above_block_threshold(
    frame, unlinked, damping, min_distrust
):
    outlinks = {"feeder.net": "farm.net", "farm.net": "bad.net"}
    pages = frame(
        [
            (1, f"http://{host}/", _html_with_links(target))
            for host, target in outlinks.items()
        ],
        PAGES,
    )
    seed_rows = [
        ("bad.net", False),
        *[(f"other{n}.net", False) for n in range(unlinked)],
    ]
    seeds = frame(seed_rows, "host string, trusted boolean")
    classified = classify_urls(
        pages, seeds=seeds, min_distrust=min_distrust, damping=damping
    )
    feeder = classified.where("host = 'feeder.net'").first()
    expected_distrust = (
        damping**2 * len(seed_rows) / (len(seed_rows) + damping + damping**2)
    )
    assert (feeder.verdict, feeder.distrust) == (
        "block",
        pytest.approx(expected_distrust),
    )


def test_ranks_solve_pagerank_equations(frame, as_if_large, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(link_graph, "EDGES_PER_SLICE", 4)
    rng, n_nodes, damping = random.Random(0), 30, 0.3
    edges = [(0, target) for target in range(n_nodes)] + [
        (rng.randrange(20), rng.randrange(n_nodes)) for _ in range(60)
    ]
    restart = np.isin(np.arange(n_nodes), [0, 7]) / 2
    transition = np.zeros((n_nodes, n_nodes))
    transition[tuple(zip(*edges))] = 1
    transition[transition.sum(axis=1) == 0] = restart
    transition /= transition.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n_nodes) - damping * transition.T, (1 - damping) * restart
    )

    ranks = link_graph.personalised_pagerank(
        frame([(1, *edge) for edge in edges], "graph int, node int, target int"),
        frame([(1, 0), (1, 7), (1, 7), (2, 3)], "graph int, node int"),
        damping,
    )
    assert [row.rank for row in sorted(ranks.collect())] == pytest.approx(
        [*expected, 1], abs=2e-4
    )
