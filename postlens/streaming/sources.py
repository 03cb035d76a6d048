"""Streaming sources: posts and raw feed lines landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of a post row; streams are always read with it (never inferred).
TWEETS_DDL = (
    "tweet_id BIGINT, dataset STRING, created_at STRING, text STRING, lang STRING, "
    "user STRUCT<id: BIGINT, screen_name: STRING, followers_count: BIGINT>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>, "
    "user_mentions: ARRAY<STRUCT<screen_name: STRING, id: BIGINT>>, "
    "urls: ARRAY<STRUCT<url: STRING, expanded_url: STRING>>>, "
    "retweeted_id BIGINT, retweet_count BIGINT, favorite_count BIGINT, collected_at TIMESTAMP"
)


FEED_DDL = "file_name STRING, line_no BIGINT, line STRING"


def _landed(spark: SparkSession, schema: str, landing: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def post_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Post rows from Parquet files landing under ``landing``, oldest files first."""
    return _landed(spark, TWEETS_DDL, landing, files_per_batch)


def feed_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw feed lines ``(file_name, line_no, line)`` from Parquet files landing under ``landing``.

    Lines carry their place in the feed file, so a feed file of any size can
    be split over many tasks.
    """
    return _landed(spark, FEED_DDL, landing, files_per_batch)
