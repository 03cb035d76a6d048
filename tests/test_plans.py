"""Plan shape and invariance: JVM-only expressions, broadcast word lists, stable results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from postlens.operators import frequency, sentiment
from postlens.plans import jobs
from postlens.sources.tables import Tables
from postlens.streaming import jobs as stream_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: sentiment.sentiment_totals(t.tweets, t.lexicon),
        lambda t: sentiment.sentiment_keyword_rank(t.tweets, t.lexicon),
        lambda t: sentiment.hourly_sentiment(t.tweets, t.lexicon),
        lambda t: frequency.term_frequency(t.tweets, t.stop_words),
        lambda t: frequency.hashtag_frequency(t.tweets),
        lambda t: frequency.bigram_frequency(t.tweets, t.stop_words),
    ],
    ids=["totals", "keyword_rank", "hourly", "terms", "hashtags", "bigrams"],
)
def test_core_plans_stay_in_the_jvm(spark, sf001, build):
    df = build(Tables(spark, sf001))
    df.collect()
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "build",
    [
        lambda t: sentiment.sentiment_totals(t.tweets, t.lexicon),
        lambda t: sentiment.hourly_sentiment(t.tweets, t.lexicon),
        lambda t: frequency.term_frequency(t.tweets, t.stop_words),
    ],
    ids=["totals", "hourly", "terms"],
)
def test_word_lists_are_broadcast_and_text_tokenized_once(spark, sf001, build):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = build(Tables(spark, sf001))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_tag_pairs_read_only_tags(spark, sf001):
    plan = _plan(frequency.hashtag_cooccurrence(Tables(spark, sf001).tweets))
    assert "entities:struct<hashtags:array<struct<text:string>>>" in plan
    assert "user_mentions" not in plan


@pytest.mark.parametrize("job", [jobs.hourly_sentiment, jobs.term_frequency, jobs.sentiment_per_post, jobs.hashtag_cooccurrence])
def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001, job):
    base = job(spark, sf001)
    cols = base.columns
    want = rows_of(base.toPandas(), cols)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = job(spark, sf001)
        got = rows_of(other.toPandas(), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def _counts_before_cleaning(df) -> bool:
    """Whether raw tokens are counted below the step that cleans them."""
    above, tokenizer, _ = df._jdf.queryExecution().optimizedPlan().toString().partition("regexp_extract_all")
    return bool(tokenizer) and "Aggregate" in above.partition("rtrim")[2]


def test_terms_are_counted_before_they_are_cleaned(spark, sf001):
    t = Tables(spark, sf001)
    assert _counts_before_cleaning(frequency.term_frequency(t.tweets, t.stop_words))


def test_terms_of_a_day_are_counted_before_they_are_cleaned(spark, sf001):
    t = Tables(spark, sf001)
    posts = t.tweets.withColumn("event_time", F.col("collected_at"))
    assert _counts_before_cleaning(stream_jobs.terms_by_day(posts, t.stop_words))


def test_single_characters_are_counted_before_they_are_cleaned(spark, sf001):
    assert _counts_before_cleaning(frequency.non_ascii_char_frequency(Tables(spark, sf001).tweets))
