"""Suggested hashtags for made-up posts, compared with picking them one by one."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from postlens.operators.tracking import suggest_track_terms

WHEN = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
POSTS = "tweet_id long, collected_at timestamp, dataset string, text string, entities struct<hashtags: array<struct<text: string>>>"
DATASETS = "dataset string, topic string, track_terms array<string>"


def test_suggestions_equal_picking_one_by_one(spark):
    chance = random.Random(2)
    datasets = [("a-1", "a", ["#Rain", "storm"]), ("a-2", "a", ["flood"]), ("b-1", "b", []), ("c-1", "c", ["x"])]
    terms = {"a": ({"rain", "storm", "flood"}, {"storm", "flood"}), "b": (set(), set())}
    rows, posts = [], {"a": [], "b": []}
    for k in range(200):
        dataset = chance.choice(["a-1", "a-2", "b-1"])
        tags = [chance.choice(["Rain", "rain", "Storm", "wind", "WIND", "sun", "ice", "fog", "é", None]) for _ in range(chance.randrange(4))]
        text = chance.choice([None, "", "a storm comes", "rain again", "FLOOD!", "nothing", "nothing"])
        rows.append((k, WHEN, dataset, text, None if k % 20 == 0 else ([(t,) for t in tags],)))
        found = set() if k % 20 == 0 else {t.lower() for t in tags if t}
        words = {w.strip("!").lower() for w in (text or "").split()}
        tag_terms, word_terms = terms[dataset[0]]
        posts[dataset[0]].append((found, bool(found & tag_terms or words & word_terms)))
    # An older copy of a post does not count.
    rows.append((0, WHEN - datetime.timedelta(days=1), "b-1", "old", ([("old",)],)))

    want = []
    for topic, all_posts in posts.items():
        left = [tags for tags, matched in all_posts if not matched]
        reached = len(all_posts) - len(left)
        for rank in range(1, 5):
            counts = Counter(tag for tags in left for tag in tags)
            if not counts:
                break
            tag = min(counts, key=lambda t: (-counts[t], t))
            left = [tags for tags in left if tag not in tags]
            reached += counts[tag]
            want.append((topic, rank, tag, counts[tag], reached / len(all_posts)))
    got = suggest_track_terms(spark.createDataFrame(rows, POSTS), spark.createDataFrame(datasets, DATASETS), 4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_no_posts_give_no_suggestions(spark):
    datasets = spark.createDataFrame([("a-1", "a", ["x"])], DATASETS)
    assert suggest_track_terms(spark.createDataFrame([], POSTS), datasets).count() == 0
