"""Studies on term counts read and tokenize the texts once."""

from __future__ import annotations

import datetime

from postlens.operators import frequency, sentiment_studies
from postlens.sources.wordlists import lexicon_marks

DAY = datetime.date(2024, 3, 1)


def posts(spark):
    rows = [("a1", "tea tea milk"), ("a2", "tea milk milk milk"), ("b1", "milk")]
    stops = spark.createDataFrame([("the", "en")], "word string, lang string")
    return spark.createDataFrame(rows, "dataset string, text string"), stops


def test_distinctive_terms_tokenize_once(spark):
    found = frequency.tfidf_distinctive_terms(*posts(spark))
    assert "regexp_extract_all" not in found._jdf.queryExecution().toString()
    assert {(r.dataset, r.rank, r.token, r.n) for r in found.collect()} == {("a1", 1, "tea", 2), ("a1", 2, "milk", 1), ("a2", 1, "tea", 1), ("a2", 2, "milk", 3), ("b1", 1, "milk", 1)}


def test_term_trends_tokenize_once(spark):
    rows = [("a1", "a", DAY), ("a2", "a", DAY + datetime.timedelta(7)), ("b1", "b", DAY)]
    found = frequency.term_trend_by_date(*posts(spark), spark.createDataFrame(rows, "dataset string, topic string, collected_on date"))
    assert "regexp_extract_all" not in found._jdf.queryExecution().toString()
    assert {(r.topic, r.collected_on.day, r.token, r.share, r.prev_share) for r in found.collect()} == {
        ("a", 1, "tea", 2 / 3, None), ("a", 1, "milk", 1 / 3, None), ("a", 8, "tea", 0.25, 2 / 3), ("a", 8, "milk", 0.75, 1 / 3), ("b", 1, "milk", 1.0, None),
    }


def test_posts_are_not_gathered_again_for_their_leaning(spark):
    texts = spark.createDataFrame([(1, "good good bad tea tea"), (2, "bad milk"), (3, None)], "tweet_id long, text string")
    lexicon = spark.createDataFrame([("good", "pos"), ("bad", "neg"), ("odd", "pos"), ("odd", "neg")], "word string, polarity string")
    found = sentiment_studies._leaning_posts(texts, lexicon_marks(lexicon)).where("leaning <> 0")
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.leaning, r.words) for r in found.collect()) == [(-1, ["milk"]), (1, ["tea"])]
