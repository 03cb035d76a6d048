"""Small made-up rows that each analysis must not lose or miscount."""

import datetime

from pyspark.sql import functions as F

from postlens.operators import approx, frequency, semantics
from postlens.sources import feed, files

STOPS = "word string, lang string"
POST = "tweet_id long, dataset string, created_at string, text string, collected_at timestamp"
DAY = datetime.datetime(2024, 3, 2)


def posts(spark, rows):
    return spark.createDataFrame([(k, d, at, text, DAY) for k, (d, at, text) in enumerate(rows)], POST)


def test_only_complete_objects_are_posts(spark):
    # Made-up lines, most of them damaged on purpose.
    lines = {'{"id": 1}': "post", ' {"id": 1} ': "post", '{"id": 1} {"id": 2}': "malformed", '{"id": 1}}': "malformed", '{"id": 1} x}': "malformed", "{'id': 1}": "malformed", '{"id": 1}, {"id": 2}': "malformed", "{}": "other", "": "blank"}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.kind for r in df.select("line", feed.line_kind(F.col("line")).alias("kind")).collect()} == lines


def test_log_odds_cover_topics_without_the_term(spark):
    tweets = posts(spark, [("a-20240301", None, "zebra " * 30), ("b-20240301", None, "yak")])
    datasets = spark.createDataFrame([("a-20240301", "a"), ("b-20240301", "b")], "dataset string, topic string")
    found = frequency.topic_term_log_odds(tweets, spark.createDataFrame([], STOPS), datasets).collect()
    assert sorted((r.topic, r.token, r.a, r.b) for r in found) == [("a", "zebra", 30, 0), ("b", "zebra", 0, 30)]


def test_long_stop_lists_still_remove_words(spark, monkeypatch):
    tweets = posts(spark, [("a", None, "the quick the fox"), ("a", None, "the"), ("a", None, None)])
    stops = spark.createDataFrame([("the", "en"), ("of", "en")], STOPS)
    want = [["quick", "fox"], [], []]
    for limit in (False, True):
        if limit:
            monkeypatch.setattr(semantics, "inline_words", lambda words: None)
        assert [r.terms for r in semantics.content_token_lists(tweets, stops).orderBy("tweet_id").collect()] == want


def test_line_breaks_survive_the_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 'one\ntwo "x"', 3), ("a", "b", 2)], "dataset string, token string, n long")
    files.write_ranked_csv(df, str(tmp_path / "out"), ["dataset"], [F.desc("n")])
    back = files.read_csv(spark, str(tmp_path / "out"), "token string, n long, dataset string")
    assert sorted(back.select("dataset", "token", "n").collect()) == sorted(df.collect())
