"""Streamed totals of the raw feed: withdrawn posts, any order of arrival, restarts."""

from __future__ import annotations

import json
import math
from itertools import permutations

from postlens.session import shared_dir
from postlens.streaming.feed_sentiment import store_batch, stream_feed_sentiment


def post(number, text):
    return json.dumps({"id": number, "text": text})


def notice(number):
    return json.dumps({"delete": {"status": {"id": number}}})


# Lines made up for the test; a broken one, a repost, a repeated post and a notice without a post among them.
FILES = {
    "a-1/1.json": [post(1, "good day"), post(2, "bad bad day"), '{"id": 9, "te', post(3, "RT good")],
    "a-1/2.json": [notice(2), post(4, "good good"), post(1, "good day"), notice(77)],
    "b-1/1.json": [notice(5), post(6, None)],
    "c-1/1.json": [post(5, "good"), post(1, "bad")],
}
WANT = {("a-1", 3, 3, 0, 4), ("b-1", 1, 0, 0, 0), ("c-1", 0, 0, 0, 0)}


def lines(spark, name):
    return spark.createDataFrame([(name, k, line) for k, line in enumerate(FILES[name], 1)], "file_name string, line_no long, line string")


def test_totals_do_not_depend_on_arrival(spark):
    lexicon = spark.createDataFrame([("good", "pos"), ("bad", "neg")], "word string, polarity string")
    for order in list(permutations(FILES))[::11]:
        landing, out, checkpoint = (shared_dir(spark, name) for name in ("landing", "out", "checkpoint"))
        for k, name in enumerate(order):
            lines(spark, name).coalesce(1).write.mode("append").parquet(landing)
            if k % 2:
                found = stream_feed_sentiment(spark, landing, lexicon, out, checkpoint, files_per_batch=1 + k % 3)
        rows = found.collect()
        assert {tuple(r)[:5] for r in rows} == WANT
        assert all(math.isclose(r.log_positive_share, math.log(r.positive + 0.5) - math.log(r.total + 0.5), abs_tol=1e-12) for r in rows)
        assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_a_batch_that_runs_again_replaces_itself(spark):
    lexicon = spark.createDataFrame([("good", "pos")], "word string, polarity string")
    out = shared_dir(spark, "out")
    for _ in range(2):
        store_batch(lines(spark, "a-1/1.json"), lexicon, out, 0)
    assert spark.read.parquet(f"{out}/counts").count() == 3
