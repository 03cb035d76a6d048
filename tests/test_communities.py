"""Communities on small made-up graphs."""

from __future__ import annotations

import datetime
import random

from postlens.operators import communities as C


def plain_modularity(links, community):
    total = sum(w for *_, w in links)
    weight = {}
    for a, b, w in links:
        for end in (a, b):
            weight[community[end]] = weight.get(community[end], 0) + w
    return sum(w for a, b, w in links if community[a] == community[b]) / total - sum((d / 2 / total) ** 2 for d in weight.values())


def test_planted_camps_are_found_and_parts_stay_apart(spark):
    chance = random.Random(9)
    camp = {k: k // 40 for k in range(240)}
    links = {}
    for a in range(240):
        for b in range(a + 1, 240):
            # The last two camps are a part of their own.
            if (a < 160) == (b < 160) and chance.random() < (0.25 if camp[a] == camp[b] else 0.01):
                links[a, b] = chance.randrange(1, 4)
    links = [(a, b, w) for (a, b), w in links.items()] + [(1000, 1001, 1)]
    found = {r.node: r.community for r in C.communities(spark.createDataFrame(links, "a long, b long, weight long")).collect()}
    assert set(found) == {end for a, b, _ in links for end in (a, b)}
    assert plain_modularity(links, found) > 0.95 * plain_modularity(links, {**camp, 1000: -1, 1001: -1})
    assert not {found[k] for k in found if k < 160} & {found[k] for k in found if 160 <= k < 240}
    assert found[1000] == found[1001]


def test_links_count_reposts_either_way_once(spark):
    now = datetime.datetime(2024, 3, 1)
    rows = [(1, 10, None), (2, 20, None), (3, 20, 1), (4, 20, 1), (5, 10, 2), (6, 10, 1), (7, None, 1), (8, 30, 99), (9, 30, 7), (3, 20, 1)]
    tweets = spark.createDataFrame([(i, now, original, (user,)) for i, user, original in rows], "tweet_id long, collected_at timestamp, retweeted_id long, user struct<id: long>")
    assert [tuple(r) for r in C.repost_links(tweets).collect()] == [(10, 20, 3)]
    assert C.repost_communities(tweets.where("retweeted_id is null")).count() == 0
