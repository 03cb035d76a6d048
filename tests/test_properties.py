"""Properties that tie the analyses together, on clean and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.operators import frequency, sentiment
from postlens.sources.tables import Tables


@pytest.fixture(params=["sf01", "odd"])
def tables(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def test_totals_ranks_and_hours_agree(tables):
    rows = sentiment.sentiment_reconciliation(tables.tweets, tables.lexicon).collect()
    assert rows and all(r["agree"] for r in rows)
    assert len(rows) == 2 * tables.tweets.select("dataset").distinct().count()


def test_no_zero_counts_and_bounds(tables):
    for df in [
        frequency.hashtag_frequency(tables.tweets),
        frequency.term_frequency(tables.tweets, tables.stop_words),
        sentiment.sentiment_keyword_rank(tables.tweets, tables.lexicon),
        sentiment.hourly_sentiment(tables.tweets, tables.lexicon),
    ]:
        assert df.where(F.col("n") < 1).count() == 0
    totals = sentiment.sentiment_totals(tables.tweets, tables.lexicon)
    assert totals.where((F.col("positive") > F.col("total")) | (F.col("negative") > F.col("total"))).count() == 0


def test_stop_words_and_terms_add_up(tables):
    share = {r["dataset"]: r for r in frequency.stop_word_share(tables.tweets, tables.stop_words).collect()}
    terms = frequency.term_frequency(tables.tweets, tables.stop_words).groupBy("dataset").agg(F.sum("n").alias("s"))
    for r in terms.collect():
        assert share[r["dataset"]]["removed"] + r["s"] == share[r["dataset"]]["tokens"]


def test_hashtag_sums_equal_entity_elements(tables):
    got = {r["dataset"]: r["s"] for r in frequency.hashtag_frequency(tables.tweets).groupBy("dataset").agg(F.sum("n").alias("s")).collect()}
    elems = tables.tweets.select("dataset", F.explode("entities.hashtags.text").alias("h")).where(F.col("h").isNotNull())
    want = {r["dataset"]: r["c"] for r in elems.groupBy("dataset").agg(F.count("*").alias("c")).collect()}
    assert got == want
