"""Tests for URL rules, and for trust and distrust scores against the exact solution of their linear system."""

import random

import numpy as np
import pytest

from stallbook.llm.link_graph import propagate_trust
from stallbook.llm.queries import URL_RULES
from stallbook.llm.urls import ALLOW, BLOCK, classify_urls, build_rule_table
from tests.support import values

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_longest_matching_rule_takes_precedence(spark, scalable_plans):
    cases = [
        (
            "http://A.Example.COM/en/x?q=/es/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://shop.com?x=/en/", "shop.com", "", None, ALLOW),
        ("x://net/es/1://b.com/", "net", "/es/1://b.com/", "net/es/", BLOCK),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, ALLOW),
        (
            "http://" + "a." * 20_000 + "net/fr/\n",
            "a." * 20_000 + "net",
            "/fr/\n",
            "net/fr/",
            BLOCK,
        ),
        ("file:///en/", "", "/en/", None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("example.com/en/", "", None)],
    ]
    rows = [(page_id, case[0], None) for page_id, case in enumerate(cases)] * 2 + [
        (None, None, "")
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS links"
    )
    actual = values(
        classify_urls(pages_df, build_rule_table(spark, URL_RULES)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert actual == [(None, "", "", None, ALLOW), *sorted(expected * 2)]


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(
    spark, as_if_large
):
    def make_page(page_id: int, host: str, *targets: str):
        return (
            page_id,
            f"https://{host}/",
            "".join(f'<A class="x" HREF="//{target}/a">link</a>' for target in targets),
        )

    rows = [
        make_page(1, "good.test", "friend.test"),
        make_page(2, "friend.test", "BAD.test"),
        make_page(3, "farm.test", "bad.test", "bad.test", "good.test"),
        make_page(4, "feeder.test", "farm.test"),
        make_page(5, "victim.test"),
        make_page(6, "bad.test", "victim.test"),
    ]
    rules_df = build_rule_table(spark, [(ALLOW, "good.test/"), (BLOCK, "bad.test/")])
    classified_df = classify_urls(spark.createDataFrame(rows, PAGE_SCHEMA), rules_df)
    assert values(classified_df.filter(f"verdict = '{BLOCK}'"), "host") == [
        "bad.test",
        "farm.test",
        "feeder.test",
    ]


def test_blocks_link_farm_regardless_of_size(spark, scalable_plans):
    link_farm = {f"farm{i}.test": ["bad.test"] for i in range(900)} | {
        "feeder.test": ["farm0.test"]
    }
    links = link_farm | {
        "index.test": ["bad.test", *(f"site{i}.test" for i in range(20))]
    }
    rows = [
        (1, f"https://{host}/", "".join(f'<a href="//{dst}/">' for dst in dsts))
        for host, dsts in links.items()
    ]
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        build_rule_table(spark, [(BLOCK, "bad.test/")]),
    )
    assert values(classified_df.filter(f"verdict = '{BLOCK}'"), "host") == sorted(
        link_farm
    )


def test_scores_solve_pagerank_equations(spark, as_if_large, scalable_plans):
    rng = random.Random(12)
    edges = {(rng.randrange(20), rng.choice([0, rng.randrange(20)])) for _ in range(60)}
    adjacency = np.zeros((20, 20))
    adjacency[tuple(zip(*edges))] = 1
    seeds_df = spark.createDataFrame(
        [(1, True), (2, True), (0, False)], "host int, trusted boolean"
    )
    rows = propagate_trust(
        spark.createDataFrame(list(edges), "source int, target int"),
        seeds_df,
        0.3,
        1e-3,
    ).collect()
    for score_column, matrix, seed_hosts in ("trust", adjacency, [1, 2]), (
        "distrust",
        adjacency.T,
        [0],
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(20) - 0.3 * transition_matrix.T, np.isin(np.arange(20), seed_hosts)
        )
        scores = {row.host: row[score_column] for row in rows}
        assert [scores.get(host, 0) for host in range(20)] == pytest.approx(
            expected, abs=1e-3
        )


def test_handles_empty_pages_and_rules(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGE_SCHEMA), build_rule_table(spark, [])
        ).collect()
        == []
    )
