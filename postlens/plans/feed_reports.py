"""The core analyses straight from delivered files: JSON-lines feed and word lists as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import frequency, sentiment
from postlens.session import shared_dir
from postlens.sources import files
from postlens.sources.feed import read_feed_files
from postlens.sources.wordlists import read_word_files


def feed_posts(posts: DataFrame) -> DataFrame:
    """Posts read from feed files in the shape of the post table, as far as the core analyses need it."""
    tags = F.transform("hashtags", lambda tag: F.struct(tag.alias("text")))
    return posts.select("dataset", "created_at", "text", F.struct(tags.alias("hashtags")).alias("entities"))


def reports_from_feed(spark: SparkSession, feed: str, lexicon: dict[str, str], stop_words: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Counts of all core analyses as ``(dataset, analysis, polarity, item, n)``.

    ``feed`` holds the feed files; ``lexicon`` names a word file for ``pos``
    and ``neg``, ``stop_words`` one for each language.  Broken feed lines go
    to ``broken`` in the output folder.
    """
    out = out_dir or shared_dir(spark, "feed-reports")
    read, broken = read_feed_files(spark, feed)
    broken.write.mode("overwrite").parquet(f"{out}/broken")
    posts = files.materialize(feed_posts(read), f"{out}/posts")
    words = read_word_files(spark, lexicon, "polarity")
    stops = read_word_files(spark, stop_words, "lang")

    def rows(counts: DataFrame, analysis: str, item: Column, polarity: Column | None = None) -> DataFrame:
        return counts.select("dataset", F.lit(analysis).alias("analysis"), (F.lit("all") if polarity is None else polarity).alias("polarity"), item.alias("item"), "n")

    totals = sentiment.sentiment_totals(posts, words).unpivot("dataset", ["positive", "negative", "total"], "item", "n")
    hour = F.coalesce(F.col("hour").cast("string"), F.lit("unreadable"))
    parts = [
        rows(frequency.hashtag_frequency(posts), "hashtag", F.col("hashtag")),
        rows(frequency.term_frequency(posts, stops), "term", F.col("token")),
        rows(sentiment.sentiment_keyword_rank(posts, words), "keyword", F.col("token"), F.col("polarity")),
        rows(sentiment.hourly_sentiment(posts, words), "hour", hour, F.col("polarity")),
        rows(totals, "total", F.col("item")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return files.materialize(report, f"{out}/report")
