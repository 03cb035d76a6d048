"""A pseudonymized copy of the posts for other researchers.

Names and ids become keyed hashes, so posts, authors and mentions still link
up, but only who holds the key can tell whose they are.  The copy keeps the
layout of the feed where analyses read it: ``text``, ``created_at`` and
``entities.hashtags``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.dedupe import latest_copies

# A mention, or text up to the next one.
PIECES = "@[A-Za-z0-9_]++|[^@]++|@"
FEED_SCHEMA = """id_str STRING, text STRING, created_at STRING, user STRUCT<screen_name: STRING>,
entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>, retweeted_status STRUCT<id_str: STRING>, dataset STRING"""


def pseudonym(value: Column, key: str) -> Column:
    """Of a text: the first 32 hexadecimal digits of the SHA-256 of ``key:value``; null stays null."""
    return F.substring(F.sha2(F.concat(F.lit(key + ":"), value), 256), 1, 32)


def name_pseudonym(name: Column, key: str) -> Column:
    """Of an account name, in which the case of A-Z doesn't matter."""
    return pseudonym(F.translate(name, ascii_uppercase, ascii_lowercase), key)


def hide_mentions(text: Column, key: str) -> Column:
    """``text`` with the pseudonym in place of each name behind an ``@``; all else stays."""

    def hidden(piece: Column) -> Column:
        is_name = piece.startswith("@") & (F.length(piece) > 1)
        return F.when(is_name, F.concat(F.lit("@"), name_pseudonym(F.substr(piece, F.lit(2)), key))).otherwise(piece)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PIECES), 0), hidden), "")


def write_shareable_copy(tweets: DataFrame, key: str, path: str) -> None:
    """Write the latest copy of every post, without its real ids and names, as JSON lines in a folder for each dataset."""
    fields = ["dataset", "created_at", "text", "retweeted_id", F.col("user.screen_name").alias("name"), F.col("entities.hashtags.text").alias("tags")]
    posts = latest_copies(tweets.select("tweet_id", "collected_at", *fields))
    posts.select(
        "dataset",
        pseudonym(F.col("tweet_id").cast("string"), key).alias("id_str"),
        "created_at",
        hide_mentions(F.col("text"), key).alias("text"),
        F.struct(name_pseudonym(F.col("name"), key).alias("screen_name")).alias("user"),
        F.when(F.col("tags").isNotNull(), F.struct(F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"))).alias("entities"),
        F.when(F.col("retweeted_id").isNotNull(), F.struct(pseudonym(F.col("retweeted_id").cast("string"), key).alias("id_str"))).alias("retweeted_status"),
    ).write.partitionBy("dataset").option("ignoreNullFields", "false").json(path)


def read_shareable_copy(spark: SparkSession, path: str) -> DataFrame:
    """``(post, dataset, author, created_at, text, hashtags, reposted)`` of a written copy."""
    return spark.read.schema(FEED_SCHEMA).json(path).select(
        F.col("id_str").alias("post"),
        "dataset",
        F.col("user.screen_name").alias("author"),
        "created_at",
        "text",
        F.col("entities.hashtags.text").alias("hashtags"),
        F.col("retweeted_status.id_str").alias("reposted"),
    )


# The same copy stated in SQL, for DuckDB over the same tables and the key `demo-key`.
SHAREABLE_COPY_SQL = """
WITH p AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1)
SELECT left(sha256('demo-key:' || tweet_id), 32) AS post, dataset, left(sha256('demo-key:' || lower(user.screen_name)), 32) AS author, created_at,
       CASE WHEN text = '' THEN '' ELSE array_to_string(list_transform(regexp_extract_all(text, '@[A-Za-z0-9_]+|[^@]+|@'),
         lambda x: CASE WHEN x[1] = '@' AND len(x) > 1 THEN '@' || left(sha256('demo-key:' || lower(x[2:])), 32) ELSE x END), '') END AS text,
       list_transform(entities.hashtags, lambda h: h.text) AS hashtags, left(sha256('demo-key:' || retweeted_id), 32) AS reposted
FROM p
"""
