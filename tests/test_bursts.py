"""Bursts of terms: the best set of runs, and planted bursts in made-up posts."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from postlens.operators.bursts import _bursts, best_runs, term_bursts

UTC = datetime.timezone.utc


def plain_runs(gains, cost):
    """The best set of separate runs, by trying every set of hours."""
    best, runs = 0.0, []
    for chosen in itertools.product([False, True], repeat=len(gains)):
        found = []
        for on, hours in itertools.groupby(range(len(gains)), key=lambda i: chosen[i]):
            hours = list(hours)
            if on:
                found.append((hours[0], hours[-1]))
        total = sum(sum(gains[a : b + 1]) - cost for a, b in found)
        if total > best + 1e-12:
            best, runs = total, found
    return runs


def test_best_runs_equal_trying_every_set():
    chance = random.Random(4)
    for _ in range(300):
        gains = [chance.uniform(-3, 3) for _ in range(chance.randrange(1, 10))]
        cost = chance.uniform(0.1, 4)
        assert best_runs(gains, [0.0] * len(gains), cost) == plain_runs(gains, cost)


def posts_table(spark, rows):
    """Made-up posts from ``(dataset, UTC hour, text)``."""
    start = datetime.datetime(2024, 3, 1, tzinfo=UTC)
    written = [(start + datetime.timedelta(hours=h)).strftime("%a %b %d %H:%M:%S +0000 %Y") if h is not None else None for _, h, _ in rows]
    posts = [(i, start, d, w, text) for i, ((d, _, text), w) in enumerate(zip(rows, written))]
    return spark.createDataFrame(posts, "tweet_id long, collected_at timestamp, dataset string, created_at string, text string")


@pytest.fixture(scope="module")
def stops(spark):
    return spark.createDataFrame([("the", "en")], "word string, lang string")


def test_bursts_equal_plain_computation_and_the_planted_one_is_found(spark, stops):
    chance = random.Random(8)
    rows = []
    for hour in [0, 1, 2, 3, 5, 6, 9, 10, 11, 12]:
        for _ in range(30):
            words = [w for w, often in (("flood", 0.8 if hour in (5, 6, 9) else 0.03), ("rain", 0.3), ("mud", 0.1 if hour < 9 else 0.4)) if chance.random() < often]
            rows.append(("d", hour, " ".join(["the", *words, *words])))
    rows += [("d", 2, None), ("d", None, "flood flood"), ("quiet", 0, "flood")]
    tweets = posts_table(spark, rows)
    found = term_bursts(tweets.union(tweets), stops).collect()

    hours = sorted({h for d, h, _ in rows if d == "d" and h is not None})
    want = {}
    for word in ("flood", "rain", "mud"):
        there = [(h, bool(t) and word in t.split()) for d, h, t in rows if d == "d" and h is not None]
        d = [sum(h == at for h, _ in there) for at in hours]
        r = [sum(h == at and has for h, has in there) for at in hours]
        gains = [y * math.log(2) - x * math.log(1 + sum(r) / sum(d)) for x, y in zip(d, r)]
        for a, b in plain_runs(gains, math.log(len(hours))):
            want[word, hours[a], hours[b] + 1] = (sum(r[a : b + 1]), sum(gains[a : b + 1]))
    start = datetime.datetime(2024, 3, 1)
    got = {(x.token, (x.burst_start - start).total_seconds() / 3600, (x.burst_end - start).total_seconds() / 3600): x for x in found}
    assert set(got) == set(want) and ("flood", 5, 10) in got
    for key, (posts, weight) in want.items():
        assert got[key].posts == posts and math.isclose(got[key].weight, weight, rel_tol=1e-9)


def test_session_time_zone_does_not_matter(spark, stops):
    tweets = posts_table(spark, [("d", h, "fire" if h == 7 else "water") for h in range(12) for _ in range(10)])
    seconds = "unix_seconds(burst_start) AS a", "unix_seconds(burst_end) AS b", "token"
    before = spark.conf.get("spark.sql.session.timeZone")
    want = term_bursts(tweets, stops).selectExpr(*seconds).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert want and term_bursts(tweets, stops).selectExpr(*seconds).collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_no_posts_no_bursts(spark, stops):
    assert term_bursts(posts_table(spark, [("d", None, "fire")]), stops).count() == 0


def test_hours_are_read_from_plain_arrays():
    hours = {"hour": [0, 3600, 7200], "r": [1, 40, 1], "d": [50, 50, 50], "before": [0, 50, 100]}
    row = {"dataset": "d", "token": "flood", "with_term": 42, "all_posts": 150, "n_hours": 3} | {c: np.array(v) for c, v in hours.items()}
    found = pd.concat(_bursts(iter([pd.DataFrame([row])])))
    assert found[["first", "last", "posts"]].values.tolist() == [[3600, 3600, 40]]
