"""Keyed tables: merges are order-independent and replaying a batch changes nothing."""

from __future__ import annotations

import datetime

from postlens.operators import keyed
from postlens.session import shared_dir

SCHEMA = "tweet_id BIGINT, dataset STRING, text STRING, collected_at TIMESTAMP"


def _rows(spark, rows):
    """Post rows made up for the test: (tweet_id, dataset, text, collected day)."""
    return spark.createDataFrame(
        [(i, d, t, datetime.datetime(2024, 3, day)) for i, d, t, day in rows], SCHEMA
    )


def test_upsert_keeps_latest_copy_in_any_order(spark):
    a = _rows(spark, [(1, "d", "old", 1), (2, "d", "x", 1)])
    b = _rows(spark, [(1, "d", "new", 3), (3, "d", None, 2)])
    results = []
    for order in [[("a", a), ("b", b)], [("b", b), ("a", a)]]:
        root = shared_dir(spark, "keyed")
        for name, batch in order:
            keyed.upsert_latest(spark, root, batch, name)
        table = keyed.upsert_latest(spark, root, a, "a")
        results.append(sorted((r["tweet_id"], r["text"]) for r in table.collect()))
    assert results[0] == results[1] == [(1, "new"), (2, "x"), (3, None)]


def test_a_batch_that_runs_again_counts_once(spark):
    root = shared_dir(spark, "counts")
    tags = spark.createDataFrame([("d", [("A",), ("A",)])], "dataset STRING, tags ARRAY<STRUCT<text: STRING>>")
    posts = tags.selectExpr("dataset", "named_struct('hashtags', tags) AS entities")
    for batch_id in ["b1", "b1", "b2", "b1"]:
        totals = keyed.add_hashtag_counts(spark, root, posts, batch_id)
    assert [(r["hashtag"], r["n"]) for r in totals.collect()] == [("A", 4)]
    keyed.add_hashtag_counts(spark, root, posts.limit(0), "b3")
    assert keyed.add_hashtag_counts(spark, root, posts.limit(0), "b2").collect()[0]["n"] == 2
