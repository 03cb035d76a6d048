"""Stateful stream operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Pass each ``tweet_id`` through once: its earliest-collected row, on first arrival.

    Keyed state remembers the ids already emitted, so redeliveries and later
    re-collections in any later batch add nothing.  Within one batch the row
    with the smallest ``collected_at`` wins, whatever the order the copies
    arrive in.  The state keeps the given columns of each post, so callers
    select those they need first.  The query must run in ``update`` mode.
    """
    # One value for a whole batch, which the checkpoint keeps for a batch that runs again.
    batch_time = F.current_timestamp()
    posts = stream.withColumn("batch_time", batch_time).groupBy("tweet_id").agg(
        F.min_by(F.struct(*stream.columns), "collected_at").alias("first"),
        F.min("batch_time").alias("since"),
        F.max("batch_time").alias("until"),
    )
    # Ids known from earlier batches were seen at another time as well.
    return posts.where((F.col("since") == batch_time) & (F.col("until") == batch_time)).select("first.*")


def flat_posts(stream: DataFrame) -> DataFrame:
    """The post columns stream jobs use, flattened."""
    return stream.select(
        "tweet_id",
        "dataset",
        "created_at",
        "text",
        "retweeted_id",
        "collected_at",
        F.col("user.id").alias("user_id"),
        F.filter("entities.hashtags.text", lambda t: t.isNotNull()).alias("hashtags"),
    )
