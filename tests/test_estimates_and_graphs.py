"""Estimates against exact counts; graph algorithms against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import approx, frequency, graph
from postlens.operators.dedupe import latest_copies
from postlens.functions.tokens import clean_tokens
from postlens.sources.tables import Tables
from postlens.sources.wordlists import stop_entries


def test_distinct_terms_within_five_percent(spark, sf01):
    t = Tables(spark, sf01)
    est = {r["dataset"]: r for r in approx.approx_distinct_terms(t.tweets, t.stop_words).collect()}
    toks = t.tweets.select("dataset", F.explode(clean_tokens("text")).alias("token"))
    exact = {r["dataset"]: r["c"] for r in toks.groupBy("dataset").agg(F.countDistinct("token").alias("c")).collect()}
    content = toks.join(stop_entries(t.stop_words), "token", "left_anti")
    exact_c = {r["dataset"]: r["c"] for r in content.groupBy("dataset").agg(F.countDistinct("token").alias("c")).collect()}
    for d, row in est.items():
        assert abs(row["terms_est"] - exact[d]) <= 0.05 * exact[d]
        assert abs(row["content_terms_est"] - exact_c[d]) <= 0.05 * exact_c[d]


def test_distinct_users_per_hashtag(spark, sf01):
    tweets = Tables(spark, sf01).tweets
    est = approx.approx_distinct_users_per_hashtag(tweets)
    tags = tweets.select("dataset", F.explode("entities.hashtags.text").alias("hashtag"), F.col("user.id").alias("u"))
    exact = tags.where(F.col("hashtag").isNotNull()).groupBy("dataset", "hashtag").agg(F.countDistinct("u").alias("c"))
    rows = exact.join(est, ["dataset", "hashtag"], "full").collect()
    assert all(r["c"] is not None and r["users_est"] is not None for r in rows)
    for r in rows:
        if r["c"] < 100:
            assert r["users_est"] == r["c"]
        else:
            assert abs(r["users_est"] - r["c"]) <= 0.05 * r["c"]


def test_heavy_hitters_bounds(spark, sf01):
    t = Tables(spark, sf01)
    tf = frequency.term_frequency(t.tweets, t.stop_words)
    totals = {r["dataset"]: r["s"] for r in tf.groupBy("dataset").agg(F.sum("n").alias("s")).collect()}
    exact = {(r["dataset"], r["token"]): r["n"] for r in tf.collect()}
    got = {(r["dataset"], r["token"]): r["n_est"] for r in approx.approx_heavy_hitter_terms(t.tweets, t.stop_words).collect()}
    for (d, tok), n in exact.items():
        if n >= 0.001 * totals[d]:
            assert (d, tok) in got
    for (d, tok), n in got.items():
        assert exact[(d, tok)] >= 0.0009 * totals[d]
        assert abs(n - exact[(d, tok)]) <= 0.0001 * totals[d]


def test_length_quantiles_rank_error(spark, sf01):
    tweets = Tables(spark, sf01).tweets
    got = {r["dataset"]: r for r in approx.approx_post_length_quantiles(tweets).collect()}
    posts = latest_copies(tweets, ["dataset", "text"]).select("dataset", F.coalesce(F.size(clean_tokens("text")), F.lit(0)).alias("v"))
    values: dict[str, list[int]] = {}
    for r in posts.collect():
        values.setdefault(r["dataset"], []).append(r["v"])
    for d, vs in values.items():
        vs.sort()
        m = len(vs)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = got[d][name]
            lo = np.searchsorted(vs, v, "left")
            hi = np.searchsorted(vs, v, "right")
            target = q * m
            assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_sample_is_reproducible_and_sized(spark, sf01):
    tweets = Tables(spark, sf01).tweets
    a = approx.sample_posts_per_dataset(tweets, seed=3)
    b = approx.sample_posts_per_dataset(tweets.repartition(5), seed=3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    m = {r["dataset"]: r["c"] for r in latest_copies(tweets, ["dataset"]).groupBy("dataset").agg(F.count("*").alias("c")).collect()}
    got = {r["dataset"]: r["c"] for r in a.groupBy("dataset").agg(F.count("*").alias("c")).collect()}
    for d, n in m.items():
        assert abs(got.get(d, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_pagerank_matches_power_iteration(spark, sf001):
    tweets = Tables(spark, sf001).tweets
    edges = graph.mention_graph_edges(tweets).collect()
    got = {r["user_id"]: r["rank"] for r in graph.mention_pagerank(tweets).collect()}
    nodes = sorted({e["src"] for e in edges} | {e["dst"] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e["src"]], idx[e["dst"]]] += e["mentions"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        nxt = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + dangling / n)
        done = np.max(np.abs(nxt - r) / nxt) < 1e-12
        r = nxt
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - r[i]) <= 1e-8 * r[i]


def test_hashtag_components_match_union_find(spark, sf001):
    tweets = Tables(spark, sf001).tweets
    got = {r["hashtag"]: (r["component"], r["size"]) for r in graph.hashtag_components(tweets).collect()}
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in tweets.select("entities.hashtags.text").collect():
        tags = [t for t in (row[0] or []) if t is not None]
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    expected = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            expected[m] = (smallest, len(members))
    assert got == expected


def test_daily_active_users(spark, sf01):
    from postlens.functions.posts import utc_date

    t = Tables(spark, sf01)
    est = {(r["topic"], r["day"]): r["users_est"] for r in approx.approx_daily_active_users(t.tweets, t.datasets).collect()}
    rows = t.tweets.join(t.datasets.select("dataset", "topic"), "dataset").select("topic", utc_date("collected_at").alias("day"), F.col("user.id").alias("u"))
    exact = {(r["topic"], r["day"]): r["c"] for r in rows.groupBy("topic", "day").agg(F.countDistinct("u").alias("c")).collect()}
    assert set(est) == set(exact)
    close = 0
    for key, c in exact.items():
        if c < 100:
            assert est[key] == c
        close += abs(est[key] - c) <= 0.05 * c
    assert close >= 0.95 * len(exact)
    merged = approx.merge_user_sketches(approx.daily_user_sketches(t.tweets, t.datasets), "topic").collect()
    whole = rows.groupBy("topic").agg(F.countDistinct("u").alias("c")).collect()
    want = {r["topic"]: r["c"] for r in whole}
    for r in merged:
        assert abs(r["users_est"] - want[r["topic"]]) <= 0.05 * want[r["topic"]]
