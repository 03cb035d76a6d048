"""Posts and occurrences of each term, counted without a group for each post."""

from __future__ import annotations

import datetime
import re

from postlens.operators.frequency import term_document_frequency

WHEN = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def test_terms_are_counted_without_grouping_them_by_post(spark):
    rows = [(1, WHEN, "d", "tea tea the milk"), (2, WHEN, "d", "tea"), (3, WHEN, "e", "Milk milk"), (4, WHEN, "e", None), (5, WHEN, "e", "the")]
    tweets = spark.createDataFrame(rows, "tweet_id long, collected_at timestamp, dataset string, text string")
    found = term_document_frequency(tweets, spark.createDataFrame([("the", "en")], "word string, lang string"))
    assert {tuple(r) for r in found.select("dataset", "token", "posts", "n").collect()} == {("d", "tea", 2, 3), ("d", "milk", 1, 1), ("e", "milk", 1, 2)}
    keys = re.findall(r"keys=\[([^\]]*)\]", found._jdf.queryExecution().toString())
    assert keys and not any("token" in k and "tweet_id" in k for k in keys)
