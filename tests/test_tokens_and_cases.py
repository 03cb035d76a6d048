"""Tokenizer classes, cleaning switches and the edge cases of the sentiment rules."""

from __future__ import annotations

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from postlens.functions.posts import event_time, is_repost_text, written_hour
from postlens.functions.scores import log_positive_share, polarity_floor, polarity_score
from postlens.functions.tokens import TOKEN_CLASSES, clean_tokens, preprocess_tokens, raw_tokens, token_class
from postlens.operators import frequency, sentiment

# Input text and the tokens left after the full cleaning chain.
CLEAN_CASES = [
    ("RT @ann: Great night! :D https://t.co/Ab1 #Vote", ["great", "night", "d"]),
    ("don't re-elect good--bad", ["don't", "re-elect", "good--bad"]),
    ("debate2016 2nd h1b mp3", ["debate", "2016", "2", "nd", "h1b", "mp3"]),
    ("$1,000.50 in 2016, ok", ["1,000.50", "in", "2016", "ok"]),
    ("#a #ab ##abc", ["a"]),
    ("you &amp; me", ["you", "amp", "me"]),
    ("<b>good</b>", ["<b", "good", "</b"]),
    ("x < good and bad > y", ["x", "< good and bad ", "y"]),
    ("además", ["adem", "á", "s"]),
    ("don’t", ["don", "’", "t"]),
    ("#Inmigración", ["ó", "n"]),
    ("httpd HTTP://X.CO/a~good", ["good"]),
    ("bob@example.com", ["bob", "com"]),
    ("_good_ good_", ["_good", "good"]),
    ("a b", ["a", " ", "b"]),
    ("a\u000bb", ["a", "b"]),
    ("win\U0001F600", ["win", "\U0001F600"]),
    ("?!...", []),
    ("", []),
]


@pytest.mark.parametrize("text,expected", CLEAN_CASES)
def test_clean_tokens(spark, text, expected):
    got = spark.createDataFrame([(text,)], "text STRING").select(clean_tokens("text")).first()[0]
    assert got == expected


def test_long_hostile_text_does_not_overflow(spark):
    text = "1," * 20000 + "<" * 5000 + "http://" + "a" * 20000
    n = spark.createDataFrame([(text,)], "text STRING").select(F.size(raw_tokens("text"))).first()[0]
    assert n > 0


def test_token_classes(spark):
    toks = ["<b>", "@ann", "#Vote", "https://t.co/x", "1,000.50", "don't", "h1b", "á"]
    df = spark.createDataFrame([(t,) for t in toks], "token STRING")
    got = [r[0] for r in df.select(token_class("token")).collect()]
    assert got == ["markup", "mention", "hashtag", "url", "number", "word", "other_word", "single_char"]


def test_preprocess_defaults_drop_only_mentions(spark):
    df = spark.createDataFrame([("RT @ann Hi!",)], "text STRING")
    assert df.select(preprocess_tokens(raw_tokens("text"))).first()[0] == ["RT", "Hi", "!"]


def test_preprocess_http_is_case_sensitive_unless_lowercased(spark):
    df = spark.createDataFrame([("HTTP://X.CO/a http://y.co",)], "text STRING")
    assert df.select(preprocess_tokens(raw_tokens("text"), http=True)).first()[0] == ["HTTP://X.CO/a"]
    assert df.select(preprocess_tokens(raw_tokens("text"), lowercase=True, http=True)).first()[0] == []


def test_repost_prefix_is_bare_and_case_sensitive(spark):
    df = spark.createDataFrame([("RT @x",), ("RTVX news",), ("rt @x",), ("Rt x",), (" RT x",), (None,)], "text STRING")
    assert [r[0] for r in df.select(is_repost_text("text")).collect()] == [True, True, False, False, False, False]


def test_written_hour_ignores_offset_and_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("Mon Mar 25 19:26:33 -0500 2024",), ("2024-03-25T19:26:33Z",), ("",), (None,), ("a b c xx:10",)], "c STRING"
        )
        assert [r[0] for r in df.select(written_hour("c")).collect()] == [19, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_time_applies_offset(spark):
    df = spark.createDataFrame([("Mon Mar 25 19:26:33 -0500 2024",), ("2024-03-25 19:26:33",)], "c STRING")
    got = [r[0] for r in df.select(F.date_format(event_time("c"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-03-26 00:26:33", None]


# Published positive / negative / total counts and the score they were reported with.
SCORE_VECTORS = [
    (11046, 9110, 310619, -3.33645505475),
    (7785, 8735, 230221, -3.38677885967),
    (461, 509, 10832, -3.15582409967),
    (61892, 67080, 1621179, -3.26551024054),
    (68695, 90875, 1922464, -3.33167954077),
    (3087, 3448, 76364, -3.20815622654),
]


@pytest.mark.parametrize("pos,neg,total,score", SCORE_VECTORS)
def test_published_scores_are_log_positive_share(spark, pos, neg, total, score):
    df = spark.createDataFrame([(pos, neg, total)], "p BIGINT, n BIGINT, t BIGINT")
    row = df.select(
        log_positive_share(F.col("p"), F.col("t")).alias("l"),
        polarity_score(F.col("p"), F.col("n")).alias("s"),
        polarity_floor(F.col("p"), F.col("n")).alias("f"),
        sentiment.format_score(log_positive_share(F.col("p"), F.col("t"))).alias("txt"),
    ).first()
    assert abs(row["l"] - score) < 1e-10
    assert row["txt"] == repr(score)
    assert math.isclose(row["s"], (pos - neg) / (pos + neg))
    assert row["f"] == math.floor((pos - neg) / (pos + neg))


def _tweets(spark, rows):
    """Posts made up for the test: (tweet_id, dataset, created_at, text)."""
    df = spark.createDataFrame(rows, "tweet_id BIGINT, dataset STRING, created_at STRING, text STRING")
    return df.select(
        "tweet_id",
        "dataset",
        "created_at",
        "text",
        F.lit(None).cast("string").alias("lang"),
        F.struct(F.lit(1).cast("bigint").alias("id")).alias("user"),
        F.lit(None).cast("struct<hashtags:array<struct<text:string>>>").alias("entities"),
        F.lit(None).cast("bigint").alias("retweeted_id"),
        F.current_timestamp().alias("collected_at"),
    )


def _lexicon(spark, rows):
    return spark.createDataFrame(rows, "word STRING, polarity STRING")


def test_repost_variants(spark):
    t = _tweets(spark, [(1, "d", None, "RT good"), (2, "d", None, "RTL good"), (3, "d", None, "rt good")])
    lex = _lexicon(spark, [("good", "pos")])
    tot = sentiment.sentiment_totals(t, lex).first()
    assert (tot["positive"], tot["negative"], tot["total"]) == (1, 0, 1)
    stop = spark.createDataFrame([("zzz", "en")], "word STRING, lang STRING")
    tf = {r["token"]: r["n"] for r in frequency.term_frequency(t, stop).collect()}
    assert tf == {"good": 3, "rtl": 1}


def test_hours_merge_across_days_and_offsets(spark):
    t = _tweets(spark, [(1, "d", "Mon Jan 01 01:10:00 +0000 2024", "good"), (2, "d", "Tue Jan 02 01:50:00 -0500 2024", "good")])
    rows = sentiment.hourly_sentiment(t, _lexicon(spark, [("good", "pos")])).collect()
    assert [(r["polarity"], r["hour"], r["n"]) for r in rows] == [("pos", 1, 2)]


def test_no_negation_and_duplicate_lexicon_entries(spark):
    t = _tweets(spark, [(1, "d", None, "not good good")])
    tot = sentiment.sentiment_totals(t, _lexicon(spark, [("good", "pos"), ("good", "pos")])).first()
    assert (tot["positive"], tot["negative"], tot["total"]) == (2, 0, 3)
    t2 = _tweets(spark, [(1, "d", None, "good")])
    tot2 = sentiment.sentiment_totals(t2, _lexicon(spark, [("good", "pos"), ("good", "pos"), ("good", "neg")])).first()
    assert (tot2["positive"], tot2["negative"], tot2["total"]) == (1, 1, 1)


def test_no_hits_gives_null_scores_and_reposts_only_gives_zeros(spark):
    t = _tweets(spark, [(1, "a", None, "okay"), (2, "b", None, "RT good"), (3, "b", None, None)])
    rows = {r["dataset"]: r for r in sentiment.sentiment_totals(t, _lexicon(spark, [("good", "pos")])).collect()}
    assert rows["a"]["total"] == 1 and rows["a"]["polarity_score"] is None and rows["a"]["polarity_floor"] is None
    assert (rows["b"]["positive"], rows["b"]["negative"], rows["b"]["total"]) == (0, 0, 0)


def test_lexicon_entries_with_trailing_space_never_match(spark):
    t = _tweets(spark, [(1, "d", None, "good bad")])
    lex = _lexicon(spark, [("good ", "pos"), ("bad\r", "neg")])
    assert sentiment.sentiment_keyword_rank(t, lex).count() == 0


def test_hashtags_from_entities_keep_case(spark):
    df = spark.createDataFrame(
        [("d", "#other", [("Vote",), ("Vote",), ("vote",)])], "dataset STRING, text STRING, tags ARRAY<STRUCT<text: STRING>>"
    ).select("dataset", "text", F.struct(F.col("tags").alias("hashtags")).alias("entities"))
    got = {r["hashtag"]: r["n"] for r in frequency.hashtag_frequency(df).collect()}
    assert got == {"Vote": 2, "vote": 1}


@pytest.mark.parametrize("value,text", [(-3.5, "-3.5"), (0.0, "0.0"), (1e-05, "1e-05"), (-3.266551024054123, "-3.26655102405")])
def test_score_text_forms(spark, value, text):
    df = spark.createDataFrame([(value,)], "x DOUBLE")
    assert df.select(sentiment.format_score(F.col("x"))).first()[0] == text


def test_markup_among_many_opening_brackets(spark):
    chance = random.Random(3)
    texts = ["".join(chance.choice("<<<>a1 #.") for _ in range(chance.randrange(1, 30))) for _ in range(400)]
    texts += ["".join(chance.choice(["<", "<", ">", "http://a", " ", "b"]) for _ in range(12)) for _ in range(400)]
    plain = re.compile("|".join(p.replace("(?<!<)<[^>]++>", "<[^>]+>") for _, p in TOKEN_CLASSES), re.ASCII)
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", raw_tokens("text").alias("tokens")).collect()
    assert len(got) == 800 and all(r.tokens == plain.findall(r.text) for r in got)


def test_long_runs_of_opening_brackets_take_no_longer_than_other_texts(spark):
    texts = spark.range(8).select(F.repeat(F.lit("<"), 300_000).alias("text"))
    began = time.monotonic()
    assert texts.select(F.size(raw_tokens("text")).alias("n")).agg(F.sum("n")).first()[0] == 2_400_000
    # Scanning the rest of the text for each of them takes minutes.
    assert time.monotonic() - began < 20


def test_faster_pattern_finds_the_tokens_of_the_classes(spark):
    """Random made-up texts of characters that several token classes compete for."""
    import random

    from pyspark.sql import functions as F

    from postlens.functions.tokens import TOKEN_CLASSES, raw_tokens

    chance = random.Random(3)
    parts = ["http://", "HTTPS://", "h", "H", "ht", "a", "Z", "_", "'", "-", "1", ",", ".", "#", "@", "<", ">", " ", "\n", "é", "İ", "😀", "ab", "q9"]
    rows = [("".join(chance.choices(parts, k=chance.randrange(30))),) for _ in range(5000)]
    plain = F.regexp_extract_all("text", F.lit("|".join(p for _, p in TOKEN_CLASSES)), 0)
    texts = spark.createDataFrame(rows, "text string")
    assert texts.where(raw_tokens("text") != plain).count() == 0
