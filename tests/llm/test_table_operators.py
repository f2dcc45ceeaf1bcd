"""Sharding, URL and vector operators against plain models; all rows are made up for the tests."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmigrate.llm.host_reputation import host_reputations, judge_urls, parse_rule, registered_domain
from docmigrate.llm.shard_tree import Shard, assign_shards, shard_of
from docmigrate.llm.vector_search import best_matches, top_matches


def test_shards(spark):
    rows = [(i, f"text {i}" if i % 50 else None, 7) for i in range(4000)] + [(5, "text 5", 7), (None, "ä", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    placed = assign_shards(docs).collect()
    assert len(placed) == len(rows)
    assert {(r.doc_id, r["size"], r.text_crc32) for r in placed} == {(i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, _ in rows}
    for shard in range(16):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 150 < len(slots) < 350
    moved = [r for r in placed if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {16} and 150 < len(moved) < 350
    assert assign_shards(docs.limit(0)).count() == 0


def test_weights_move_rows_only_into_their_subtree(spark):
    tree = [Shard(i, f"r{i // 4}", f"k{i // 2}") for i in range(8)]
    heavier = [*tree[:7], Shard(7, "r1", "k3", 3.0)]
    rows = spark.range(5000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).collect()
    moved = {(r.a // 4, r.b // 4) for r in rows if r.a != r.b}
    assert (1, 0) not in moved and (0, 0) not in moved
    assert sum(r.b == 7 for r in rows) / len(rows) == pytest.approx(0.3, abs=0.03)


def test_urls(spark):
    rules = [parse_rule("allow", "org/"), parse_rule("block", "bad.org/x/"), parse_rule("block", "spam.com/a")]
    urls = {
        "http://Sub.BAD.org/x/1?q": ("sub.bad.org", "/x/1", "bad.org/x/", "block"),
        "https://notbad.org/x/": ("notbad.org", "/x/", "org/", "allow"),
        "http://bad.org": ("bad.org", "", None, "allow"),
        "http://a.b/c://d#e": ("a.b", "/c://d", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        # Nearly all labelled pages of this host are blocked.
        "http://w.spam.com/other": ("w.spam.com", "/other", None, "block"),
    }
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(100 + i, f"http://w.spam.com/a{i}", "x") for i in range(40)]
    rows += [(200 + i, f"http://good{i % 9}.org/{i}", "x") for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert len(judged) == len(rows) and [judged[i] for i in range(len(urls))] == list(urls.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    hosts = [("a.x.co.uk", 50, 45), ("b.x.co.uk", 0, 0), ("c.y.co.uk", 50, 2), ("1.2.3.4:80", 0, 0), ("", 0, 0)]
    rates = {r.host: r.blocked_rate for r in host_reputations(spark.createDataFrame(hosts, "host string, pages long, blocked long")).collect()}
    assert rates["a.x.co.uk"] > rates["b.x.co.uk"] > 0.5 > rates["c.y.co.uk"]
    assert rates["1.2.3.4:80"] == pytest.approx(rates[""], abs=0.05)


def test_registered_domains_follow_a_full_list(spark):
    rules = ["com.mx", "mx", "*.ck", "!www.ck", "city.kawasaki.jp", *(f"s{i}.example" for i in range(10_000))]
    expected = {
        "a.shop.com.mx": ("shop.com.mx", "com.mx"), "x.y.mx": ("y.mx", "mx"), "a.b.co.ck": ("b.co.ck", "co.ck"),
        "a.www.ck": ("www.ck", "ck"), "a.b.city.kawasaki.jp:80": ("b.city.kawasaki.jp", "city.kawasaki.jp"),
        "a.b.s9999.example": ("b.s9999.example", "s9999.example"), "com.mx": ("com.mx", "com.mx"), "ck": ("ck", "ck"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h, 1, 0) for h in expected], "host string, pages long, blocked long")
    domain, suffix = registered_domain(F.col("host"), rules)
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", domain, suffix).collect()} == expected
    assert host_reputations(hosts, rules).count() == len(expected)


def brute(vectors, k):
    """(query, rank, id, score) over (id, vector) rows."""
    out = []
    for q, a in vectors:
        if q % 50 == 0:
            scores = sorted((-int(np.floor(np.array(a) * 256) @ np.floor(np.array(b) * 256)), i) for i, b in vectors if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_vectors(spark):
    rng = np.random.default_rng(1)
    good = [(int(i), rng.normal(size=40).round(2).tolist()) for i in range(700)]
    good += [(1000 + i, good[50][1]) for i in range(30)] + [(2000, [1.0, 2.0]), (2001, [3.0, 4.0])]
    bad = [(3000, None), (3050, [float("nan")] * 40), (3100, [float("inf")] * 40), (None, [1.0] * 40), (3150, [None] * 40), (3200, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in good + bad], "vec_id long, embedding array<double>, rank int")
    found = top_matches(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == brute(good, 5)
    assert top_matches(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_pruned_search_is_exact():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 64)) * 300
    vectors = np.floor(centres[rng.integers(20, size=4000)] + rng.normal(size=(4000, 64)) * 20)
    row, hit, score = best_matches(vectors[:70], np.arange(70), vectors, np.arange(4000), 5)
    full = vectors[:70] @ vectors.T
    full[np.arange(70), np.arange(70)] = -np.inf
    assert (np.sort(full, axis=1)[:, :-6:-1].ravel() == score).all()
