"""Url rules and the spread of trust between hosts, on small made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm.url_filters import judge_pages, rule_table, spread_ranks

PAGES = "page_id long, url string, html string, rule string, distrust int"
RULES = [("good.test", "/", "allow"), ("bad.test", "/", "block"), ("good.test", "/x/", "block"),
         ("www.good.test", "/x/", "allow")]


def judged(spark, pages, rules=RULES):
    table = spark.createDataFrame([(k, url, html, "own", 1) for k, (url, html) in enumerate(pages)], PAGES)
    return [tuple(row)[1:5] for row in judge_pages(table, rule_table(spark, rules)).orderBy("page_id").collect()]


def test_longest_rule_wins(spark):
    assert judged(spark, [
        ("http://GOOD.test/a?b=/x/", None), ("https://m.good.test/x/1#f", None), ("ftp://www.good.test/x/1", ""),
        ("http://notgood.test/x/", ""), ("http://good.test", ""), ("http://a.bad.test/É/x?y", ""), (None, None),
        ("good.test/x/", ""), ("http://good.test?u=http://bad.test/", ""), ("", "")]) == [
        ("good.test", "/a", "good.test/", "allow"), ("m.good.test", "/x/1", "good.test/x/", "block"),
        ("www.good.test", "/x/1", "www.good.test/x/", "allow"), ("notgood.test", "/x/", None, "allow"),
        ("good.test", "", None, "allow"), ("a.bad.test", "/É/x", "bad.test/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("good.test", "", None, "allow"), ("", "", None, "allow")]


def test_links_decide_where_no_rule_fits(spark):
    def link(*hosts):
        return "".join(f'<a class="x" HREF="https://{host}/p">t</a>' for host in hosts)
    found = judged(spark, [
        ("http://good.test/1", link("Praised.test", "both.test")), ("http://bad.test/1", link("both.test")),
        ("http://praised.test/1", ""), ("http://promoter.test/1", link("bad.test")),
        ("http://friend.test/1", link("blog.promoter.test")), ("http://lone.test/1", "<a href='/local'>bad.test</a>"),
        ("http://both.test/1", "<a href=//praised.test>")])
    assert {host: verdict for host, _, rule, verdict in found if rule is None} == {
        "praised.test": "allow", "promoter.test": "block", "friend.test": "block", "lone.test": "allow", "both.test": "allow"}


def test_no_pages_and_no_seeds(spark):
    assert judged(spark, []) == []
    assert judged(spark, [("http://a.test/", "")], [("other.test", "/", "block")]) == [("a.test", "/", None, "allow")]


def test_ranks_match_matrix_products(spark):
    random = np.random.default_rng(2)
    links = random.random((12, 12)) < 0.2
    np.fill_diagonal(links, False)
    links[0] = True, *[True] * 11
    links[0, 0] = False
    seeds = {1: 3.0, 4: 1.0}
    start = np.array([seeds.get(k, 0.0) for k in range(12)]) / 4
    passed = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    rank = start
    for _ in range(7):
        rank = 0.8 * rank @ passed + 0.2 * start
    edges = spark.createDataFrame([("k", str(a), str(b)) for a, b in np.argwhere(links)], "kind string, source string, host string")
    weights = spark.createDataFrame([("k", str(k), weight) for k, weight in seeds.items()], "kind string, host string, weight double")
    found = {int(row.host): row["rank"] for row in spread_ranks(edges, weights, damping=0.8, rounds=7).collect()}
    assert [found.get(k, 0.0) for k in range(12)] == pytest.approx(rank.tolist())
