"""Token tables of a corpus: raw tokens, switchable cleaning, cleaned tokens.

Tokens are produced by one ``regexp_extract_all`` per post and flattened
with ``posexplode``; the post rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import is_repost_text, written_hour
from postlens.functions.tokens import preprocess_tokens, raw_tokens

POST_KEY = ["tweet_id", "collected_at"]


def tokenize_posts(tweets: DataFrame) -> DataFrame:
    """Every raw token of every row with its 0-based position, case kept.

    Returns ``(tweet_id, collected_at, pos, token)``; NULL text gives no rows
    and repeated rows repeat their tokens.
    """
    return tweets.select(*POST_KEY, F.posexplode(raw_tokens("text")).alias("pos", "token"))


def preprocess_posts(tweets: DataFrame, **switches: bool) -> DataFrame:
    """Token table after the switched-on cleaning steps.

    Switches and defaults: ``lowercase`` off, ``punct`` off, ``http`` off,
    ``hashtag`` off, ``user`` on, ``rt`` off; they apply in that order.
    ``pos`` is the position among the surviving tokens.
    """
    tokens = preprocess_tokens(raw_tokens("text"), **switches)
    return tweets.select(*POST_KEY, F.posexplode(tokens).alias("pos", "token"))


def drop_reposts(tweets: DataFrame) -> DataFrame:
    """Rows whose raw text does not start with the uppercase marker ``RT``."""
    return tweets.where(~is_repost_text("text"))


def post_hours(tweets: DataFrame) -> DataFrame:
    """Each row with the hour of day written in its ``created_at``."""
    return tweets.select(*POST_KEY, "created_at", written_hour("created_at").alias("hour"))


def _duck():
    from postlens.functions.tokens import PUNCTUATION, duckdb_raw_tokens

    return duckdb_raw_tokens("text"), PUNCTUATION.replace("'", "''")


TOKENIZE_POSTS_SQL = """
SELECT tweet_id, collected_at, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT tweet_id, collected_at, unnest({raw}) AS token, unnest(range(len({raw}))) AS pos FROM tweets
  WHERE text IS NOT NULL)
""".format(raw=_duck()[0])

PREPROCESS_POSTS_SQL = """
WITH t AS (SELECT tweet_id, collected_at, list_filter({raw}, lambda x: NOT starts_with(x, '@')) AS toks FROM tweets
           WHERE text IS NOT NULL)
SELECT tweet_id, collected_at, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT tweet_id, collected_at, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM t)
""".format(raw=_duck()[0])

DROP_REPOSTS_SQL = """
SELECT tweet_id, collected_at, dataset, text FROM tweets WHERE text IS NULL OR NOT starts_with(text, 'RT')
"""

POST_HOURS_SQL = """
SELECT tweet_id, collected_at, created_at,
       CASE WHEN regexp_matches(split_part(split_part(created_at, ' ', 4), ':', 1), '^[+-]?[0-9]+$')
            THEN TRY_CAST(split_part(split_part(created_at, ' ', 4), ':', 1) AS INTEGER) END AS hour
FROM tweets
"""
