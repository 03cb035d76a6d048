"""The stored search index: words counted within each post, and parts of bounded size."""

from __future__ import annotations

import datetime

from postlens.operators import search

NOW = datetime.datetime(2020, 1, 1)


def test_words_are_counted_within_the_row_of_their_post(spark):
    posts = spark.createDataFrame([(1, ["a", "b", "b", "c"], 4), (2, [], 0), (None, ["b"], 1)], "tweet_id long, words array<string>, length int")
    counts = search.count_words(posts)
    assert sorted(map(tuple, counts.collect()), key=str) == [(1, 4, "a", 1), (1, 4, "b", 2), (1, 4, "c", 1), (None, 1, "b", 1)]
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_more_words_give_more_parts_of_the_index(spark, tmp_path, monkeypatch):
    posts = spark.createDataFrame([(i, f"word{i} and and more", NOW) for i in range(20)], "tweet_id long, text string, collected_at timestamp")
    queries = spark.createDataFrame([("q", "and"), ("q", "word7")], "query string, text string")
    found = []
    # A number at the end of a word is a word of its own, so there are 100 words.
    for each, parts in ((1000, 1), (10, 11)):
        monkeypatch.setattr(search, "WORDS_EACH", each)
        path = str(tmp_path / str(each))
        search.write_index(posts, path)
        assert len(list((tmp_path / str(each) / "words").glob("*.parquet"))) == parts
        found.append(search.search(spark, path, queries, 3).orderBy("rank").collect())
    assert found[0] == found[1]
    assert [r.tweet_id for r in found[0]] == [7, 0, 1]
