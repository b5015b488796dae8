"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import table
from tests.rows import collect_as_dict
from wattledger.llm.link_graph import (
    extract_host_links,
    propagate_trust,
    build_parent_domain_links,
)
from wattledger.llm.queries import URL_RULES
from wattledger.llm.url_filter import ALLOW, BLOCK, classify_pages
from wattledger.runtime.frames import create_small_dataframe


def pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://b.com/de/://c.com/fr/": ("b.com", "/de/://c.com/fr/", "com/de/", BLOCK),
        "http://x.tie.net/ab": ("x.tie.net", "/ab", "tie.net/ab", BLOCK),
        "http://other.org?/es/": ("other.org", "", None, ALLOW),
        "http://É.org:80/\n": ("É.org:80", "/\n", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(index or None, url, None) for index, url in enumerate(expected)] * 2
    rules = URL_RULES | {"x.tie.net/": ALLOW, "tie.net/ab": BLOCK}
    classified_df = classify_pages(pages(spark, rows), rules, steps=1).drop(
        "trust", "distrust"
    )
    assert_same_rows(
        classified_df, [(page_id, *expected[url]) for page_id, url, _ in rows]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good": ["careless"],
        "bad": ["victim"],
        "shill": ["bad"],
        "shill-of-shill": ["shill"],
        "careless": ["bad", "cited"],
        "www.shill": [],
        "cited": [],
        "victim": [],
        "unlinked": [],
    }
    rows = [
        (
            n,
            f"http://{name}.test/",
            "".join(f'<a href="//{target}.test/x">' for target in targets),
        )
        for n, (name, targets) in enumerate(links.items())
    ]
    classified_df = classify_pages(
        pages(spark, rows), {"good.test/": ALLOW, "bad.test/": BLOCK}, steps=4
    )
    blocked_hosts = {
        host
        for host, verdict in collect_as_dict(classified_df, "host", "verdict").items()
        if verdict == BLOCK
    }
    assert blocked_hosts == {
        "bad.test",
        "shill.test",
        "www.shill.test",
        "shill-of-shill.test",
    }


def test_distrust_propagates_to_sibling_hosts_via_parent_domain_without_pages(spark):
    hosts = ["www.site.test", "m.site.test", "a.b.site.test", "www.other.test"]
    rows = [(n, f"http://{host}/", "") for n, host in enumerate(hosts)]
    classified_df = classify_pages(
        pages(spark, rows), {"www.site.test/": BLOCK}, steps=3
    )
    assert collect_as_dict(classified_df, "host", "verdict") == dict.fromkeys(
        hosts, BLOCK
    ) | {hosts[3]: ALLOW}


def test_parent_domain_links_exclude_public_suffixes_and_ip_addresses(spark):
    parentless_hosts = [
        "a.test",
        "a.co.uk",
        "a.github.io",
        "a.b.ck",
        "a.s3.amazonaws.com",
        "10.0.0.1:80",
        "",
    ]
    parents = {"m.a.co.uk": "a.co.uk", "m.a.test:80": "a.test", "m.www.ck": "www.ck"}
    links_df = build_parent_domain_links(
        create_small_dataframe(spark, zip([*parentless_hosts, *parents]), "host string")
    )
    assert_same_rows(
        links_df, [*parents.items(), *(edge[::-1] for edge in parents.items())]
    )


def test_distrust_split_across_many_hosts_blocks_only_the_seed(spark):
    rows = [(n, f"http://h{n}.test/", '<a href="//h0.test/">') for n in range(200)]
    classified_df = classify_pages(pages(spark, rows), {"h0.test/": BLOCK}, steps=2)
    assert collect_as_dict(
        classified_df.filter("distrust > 0").groupBy("verdict").count(),
        "verdict",
        "count",
    ) == {
        BLOCK: 1,
        ALLOW: 199,
    }


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = """<A class=x HREF = 'HTTPS://One.test/a'><a href=//two.test?q><a href="/local">
        <a data-href="http://no.test"><link href="http://no.test"><a href="mailto:x@no.test">"""
    rows = [("h", html + "<a " * 100_000), ("h", None)]
    links_df = extract_host_links(
        create_small_dataframe(spark, rows, "host string, html string")
    )
    assert_same_rows(links_df, [("h", "one.test"), ("h", "two.test")])


@pytest.mark.usefixtures("no_broadcasts")
def test_scores_match_matrix_iteration_with_salted_hub(spark):
    rng, num_hosts, steps = random.Random(0), 30, 6
    edges = [(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(60)]
    edges += [(spoke, 0) for spoke in range(num_hosts)] * 2
    seeds = np.zeros((2, num_hosts))
    seeds[0, [3, 4]], seeds[1, [0, 4]] = (1, 0.5), (1, 0.25)

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)
    scores = seeds.copy()
    for direction, matrix in enumerate((adjacency, adjacency.T)):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for _ in range(steps):
            scores[direction] = (
                0.15 * seeds[direction] + 0.85 * scores[direction] @ transition
            )

    def to_host_rows(values):
        return [(f"h{n}", *pair) for n, pair in enumerate(values.T.tolist())]

    host_edges = [*((f"h{a}", f"h{b}") for a, b in edges), (None, "h1"), ("h1", "")]
    actual_df = propagate_trust(
        create_small_dataframe(spark, host_edges, "source string, target string"),
        create_small_dataframe(
            spark, to_host_rows(seeds), "host string, trust double, distrust double"
        ),
        steps=steps,
        lane_edges=4,
    )
    assert_same_rows(actual_df, to_host_rows(scores))


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert classify_pages(pages(spark, []), {}, steps=1).isEmpty()
    with pytest.raises(ValueError, match="must be allow or block"):
        classify_pages(pages(spark, []), {"org/": "maybe"})
