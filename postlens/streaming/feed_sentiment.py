"""Sentiment totals from the raw feed as files land, without posts that are withdrawn.

Posts are counted once, when they arrive: each batch stores one row of counts
for each post line, and the ids that its notices withdraw, in folders of its
own.  A batch that runs again after a failure replaces them.  Reading takes
the first line of each post, leaves out what any notice withdraws, and adds up
the rest.  A notice therefore works the same before and after its post, in
whatever batch either of them comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.scores import log_positive_share
from postlens.operators import ingest, sentiment
from postlens.streaming.jobs import run_available
from postlens.streaming.sources import feed_line_stream

COUNTS_DDL = "dataset STRING, file_name STRING, line_no BIGINT, tweet_id BIGINT, positive BIGINT, negative BIGINT, total BIGINT"


def store_batch(lines: DataFrame, lexicon: DataFrame, out: str, epoch: int) -> None:
    """Store what one batch of feed lines adds: counts of posts, withdrawn ids and broken lines."""
    classified = ingest.classify_lines(lines).persist()
    posts = ingest.posts_from_lines(classified).where("tweet_id IS NOT NULL")
    counts = sentiment.counts_by(posts, lexicon, "dataset", "file_name", "line_no", "tweet_id")
    broken = classified.where("kind = 'malformed'").select("file_name", "line_no", "line")
    for name, rows in (("counts", counts), ("withdrawn", ingest.withdrawn_ids(classified)), ("quarantine", broken)):
        rows.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")
    classified.unpersist()


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """Posts, tokens and score of each dataset over all batches stored so far."""
    counts = spark.read.schema(COUNTS_DDL).parquet(f"{out}/counts")
    withdrawn = spark.read.schema("tweet_id BIGINT").parquet(f"{out}/withdrawn")
    row = F.struct("dataset", "positive", "negative", "total")
    first = counts.groupBy("tweet_id").agg(F.min_by(row, F.struct("file_name", "line_no")).alias("r")).join(withdrawn, "tweet_id", "left_anti")
    names = ["posts", "positive", "negative", "total"]
    totals = first.groupBy("r.dataset").agg(F.count("*").alias("posts"), *(F.sum(f"r.{n}").alias(n) for n in names[1:]))
    every = counts.select("dataset").distinct().join(totals, "dataset", "left").fillna(0, names)
    return every.select("dataset", *names, log_positive_share(F.col("positive"), F.col("total")).alias("log_positive_share"))


def stream_feed_sentiment(spark: SparkSession, landing: str, lexicon: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the feed lines that have landed since the last run and return the totals."""
    lines = feed_line_stream(spark, landing, files_per_batch)
    run_available(spark, lines.writeStream.foreachBatch(lambda batch, epoch: store_batch(batch, lexicon, out, epoch)), checkpoint)
    return read_totals(spark, out)
