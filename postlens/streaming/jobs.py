"""Streaming jobs over landing folders, each restartable from its checkpoint.

Every job takes the landing folder, an output folder and a checkpoint
folder, processes the files available now, and returns a scan of its stored
result.  Running a job again with the same folders continues where it
stopped: the checkpoint records which files were read and holds the
operator state, and sinks are idempotent per epoch.

``files_per_batch`` bounds how many files one micro-batch takes; without it
a run takes all that have landed in one batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import event_time, is_repost_text, utc_date, written_hour
from postlens.functions.scores import log_positive_share
from postlens.functions.tokens import clean_tokens, raw_tokens
from postlens.operators import ingest, keyed
from postlens.operators.frequency import clean_counts, term_frequency, top_per_group, without_stop_words
from postlens.sources.wordlists import bounded_broadcast, lexicon_entries, lexicon_marks
from postlens.streaming.sources import feed_line_stream, post_stream
from postlens.streaming.state import first_arrivals, flat_posts
from postlens.streaming.windows import LATENESS_HOURS, read_windows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    # Keyed state grows with the number of distinct posts: keep it off-heap.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_available(spark: SparkSession, writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run the query over the files available now.

    Stateful operators keep one state store per shuffle partition, and the
    count is fixed in the checkpoint when the query first starts: it is set
    to ``state_partitions`` (default: the cluster's parallelism) for the
    start, then the session setting is restored.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _store_each_batch(spark: SparkSession, rows: DataFrame, summary: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> None:
    """Reduce each micro-batch with ``summary`` and store the result as a batch of the table at ``out``."""

    def sink(batch: DataFrame, epoch: int) -> None:
        keyed.store_batch(summary(batch), out, epoch)

    run_available(spark, rows.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def _first_posts(spark: SparkSession, landing: str, files_per_batch: int | None, *columns: str) -> DataFrame:
    """The given columns of each post that arrives for the first time."""
    return first_arrivals(flat_posts(post_stream(spark, landing, files_per_batch)).select("tweet_id", "collected_at", *columns))


def stream_dedupe_tweets(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append the first arrival of every post id to a post table."""
    _prepare(spark)
    firsts = _first_posts(spark, landing, files_per_batch, "dataset", "created_at", "text", "retweeted_id")
    columns = ["tweet_id", "dataset", "created_at", "text", "retweeted_id", "collected_at"]
    _store_each_batch(spark, firsts, lambda posts: posts.select(*columns), out, checkpoint)
    return keyed.read_batches(spark, out)


def _kept_hits(firsts: DataFrame, lexicon: DataFrame) -> DataFrame:
    kept = firsts.where(~is_repost_text("text"))
    toks = kept.select("dataset", written_hour("created_at").alias("hour"), F.explode(clean_tokens("text")).alias("token"))
    return toks.join(bounded_broadcast(lexicon_entries(lexicon)), "token")


def stream_hourly_sentiment(spark: SparkSession, landing: str, lexicon: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly lexicon hits over first arrivals."""
    _prepare(spark)
    keys = ["dataset", "polarity", "hour"]

    def hits(posts: DataFrame) -> DataFrame:
        return _kept_hits(posts, lexicon).groupBy(*keys).agg(F.count("*").alias("n"))

    _store_each_batch(spark, _first_posts(spark, landing, files_per_batch, "dataset", "created_at", "text"), hits, out, checkpoint)
    return keyed.add_up(keyed.read_batches(spark, out), *keys)


def stream_sentiment_totals(spark: SparkSession, landing: str, lexicon: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running sentiment totals per dataset over first arrivals."""
    _prepare(spark)

    def totals(posts: DataFrame) -> DataFrame:
        text = F.when(~is_repost_text("text"), F.col("text"))
        toks = posts.select("dataset", F.explode_outer(clean_tokens(text)).alias("token"))
        marked = toks.join(bounded_broadcast(lexicon_marks(lexicon)), "token", "left")
        return marked.groupBy("dataset").agg(
            F.count_if(F.coalesce("is_pos", F.lit(False))).alias("positive"),
            F.count_if(F.coalesce("is_neg", F.lit(False))).alias("negative"),
            F.count("token").alias("total"),
        )

    _store_each_batch(spark, _first_posts(spark, landing, files_per_batch, "dataset", "text"), totals, out, checkpoint)
    t = keyed.add_up(keyed.read_batches(spark, out), "dataset")
    return t.select("dataset", "positive", "negative", "total", log_positive_share(F.col("positive"), F.col("total")).alias("log_positive_share"))


def stream_term_frequency(spark: SparkSession, landing: str, stop_words: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running term counts per dataset (every row counts)."""
    _store_each_batch(spark, post_stream(spark, landing, files_per_batch), lambda posts: term_frequency(posts, stop_words), out, checkpoint)
    return keyed.add_up(keyed.read_batches(spark, out), "dataset", "token")


def _timed_first_arrivals(spark: SparkSession, landing: str, files_per_batch: int | None, *columns: str) -> DataFrame:
    return _first_posts(spark, landing, files_per_batch, "dataset", "created_at", *columns).withColumn("event_time", event_time("created_at"))


def _on_time(rows: DataFrame) -> DataFrame:
    ok = F.col("event_time").isNotNull() & (F.col("collected_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATENESS_HOURS} HOURS"))
    return rows.where(ok)


def _run_windows(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None, ended: bool, to_windows, combine, report, columns: tuple[str, ...] = (), repeats: bool = False
) -> DataFrame:
    """Feed the posts that are on time into windows and return the windows' results.

    Each post counts once, as it first arrived, with the ``columns`` that its
    windows need; with ``repeats`` every row counts.
    """
    _prepare(spark)
    if repeats:
        kept = _on_time(post_stream(spark, landing, files_per_batch).withColumn("event_time", event_time("created_at")))
    else:
        kept = _on_time(_timed_first_arrivals(spark, landing, files_per_batch, *columns))
    _store_each_batch(spark, kept, lambda posts: combine(to_windows(posts)), out, checkpoint)
    return read_windows(spark, out, combine, report, ended)


def _add_up(rows: DataFrame) -> DataFrame:
    keys = [c for c in rows.columns if c not in ("n", "collected_at")]
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.max("collected_at").alias("collected_at"))


def stream_hashtag_windows(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None, ended: bool = False
) -> DataFrame:
    """Hashtag counts per one-hour event-time window, returned once a window is final."""

    def to_windows(posts: DataFrame) -> DataFrame:
        tags = posts.select("event_time", "collected_at", "dataset", F.explode("hashtags").alias("hashtag"))
        hours = tags.withColumn("w", F.window("event_time", "1 hour"))
        return hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("until"), "dataset", "hashtag", F.lit(1).cast("long").alias("n"), "collected_at")

    def report(windows: DataFrame) -> DataFrame:
        return windows.select("window_start", "dataset", "hashtag", "n")

    return _run_windows(spark, landing, out, checkpoint, files_per_batch, ended, to_windows, _add_up, report, columns=("hashtags",))


def terms_by_day(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Terms of timed posts counted per UTC day and dataset; different spellings of a term are rows of their own."""
    tokens = posts.select(utc_date("event_time").alias("day"), "dataset", F.explode(raw_tokens("text")).alias("raw"), "collected_at", F.lit(1).cast("long").alias("n"))
    content = without_stop_words(clean_counts(_add_up(tokens)), stop_words)
    until = F.timestamp_seconds((F.unix_date("day") + 1).cast("long") * 86_400)
    return content.select("day", until.alias("until"), "dataset", "token", "n", "collected_at")


def stream_term_frequency_windowed(
    spark: SparkSession, landing: str, stop_words: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None, ended: bool = False
) -> DataFrame:
    """Term counts per dataset and UTC day of the event (every row on time counts), returned once a day is final."""

    def report(days: DataFrame) -> DataFrame:
        return days.select("day", "dataset", "token", "n")

    return _run_windows(spark, landing, out, checkpoint, files_per_batch, ended, lambda posts: terms_by_day(posts, stop_words), _add_up, report, repeats=True)


def stream_late_posts(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Side output: first arrivals that are over a day late or have unreadable times."""
    _prepare(spark)
    firsts = _timed_first_arrivals(spark, landing, files_per_batch)
    lag_hours = (F.unix_micros("collected_at") - F.unix_micros("event_time")) / 3.6e9
    late = F.col("collected_at") > F.col("event_time") + F.expr(f"INTERVAL {LATENESS_HOURS} HOURS")
    rows = firsts.select(
        "tweet_id",
        "dataset",
        "created_at",
        "collected_at",
        F.when(F.col("event_time").isNull(), "unreadable").when(late, "late").alias("reason"),
        F.when(F.col("event_time").isNotNull(), lag_hours).alias("lag_hours"),
    ).where(F.col("reason").isNotNull())
    _store_each_batch(spark, rows, lambda posts: posts, out, checkpoint)
    return keyed.read_batches(spark, out)


def stream_user_sessions(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    ended: bool = False,
) -> DataFrame:
    """Per author, activity sessions split where the gap between posts exceeds ``gap_minutes``."""

    def to_windows(posts: DataFrame) -> DataFrame:
        time = F.col("event_time")
        return posts.where("user_id IS NOT NULL").select(
            "user_id", time.alias("session_start"), time.alias("session_end"), F.lit(1).cast("long").alias("posts"), "collected_at", time.alias("until")
        )

    def combine(rows: DataFrame) -> DataFrame:
        # Sessions end exclusively; one extra microsecond keeps posts exactly
        # ``gap_minutes`` apart in one session.
        length = F.unix_micros("session_end") - F.unix_micros("session_start") + gap_minutes * 60_000_000 + 1
        joined = F.session_window("session_start", F.concat(length.cast("string"), F.lit(" microseconds")))
        return rows.groupBy("user_id", joined.alias("s")).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("posts").alias("posts"),
            F.max("collected_at").alias("collected_at"),
        ).select("user_id", "session_start", "session_end", "posts", "collected_at", F.col("s.end").alias("until"))

    def report(sessions: DataFrame) -> DataFrame:
        return sessions.select("user_id", "session_start", "session_end", "posts")

    return _run_windows(spark, landing, out, checkpoint, files_per_batch, ended, to_windows, combine, report, columns=("user_id",))


def stream_trending_hashtags(
    spark: SparkSession,
    landing: str,
    datasets: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 3,
    files_per_batch: int | None = None,
    ended: bool = False,
) -> DataFrame:
    """Per topic, the ``k`` most used hashtags over six-hour windows starting every hour."""
    topics = bounded_broadcast(datasets.select("dataset", "topic"))

    def to_windows(posts: DataFrame) -> DataFrame:
        tags = posts.join(topics, "dataset").select("event_time", "collected_at", "topic", F.explode("hashtags").alias("hashtag"))
        hours = tags.withColumn("w", F.window("event_time", "6 hours", "1 hour"))
        return hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("until"), "topic", "hashtag", F.lit(1).cast("long").alias("n"), "collected_at")

    def report(windows: DataFrame) -> DataFrame:
        ranked = top_per_group(windows.withColumn("g", F.struct("window_start", "topic")), "g", [F.desc("n"), F.asc("hashtag")], k)
        return ranked.select("window_start", "topic", F.col("rank").cast("int"), "hashtag", "n")

    return _run_windows(spark, landing, out, checkpoint, files_per_batch, ended, to_windows, _add_up, report, columns=("hashtags",))


def stream_ingest_tweet_lines(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest feed lines as they land: post rows by dataset, broken lines to quarantine."""

    def sink(batch: DataFrame, epoch: int) -> None:
        classified = ingest.classify_lines(batch).persist()
        ingest.posts_from_lines(classified).write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/posts/epoch={epoch}")
        classified.where(F.col("kind") == "malformed").select(
            "file_name", "line_no", "line", F.lit("malformed").alias("reason")
        ).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")
        classified.unpersist()

    run_available(spark, feed_line_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), checkpoint)
    schema = (
        "file_name STRING, line_no BIGINT, tweet_id BIGINT, created_at STRING, text STRING, lang STRING, "
        "user_id BIGINT, screen_name STRING, hashtags ARRAY<STRING>, retweeted_id BIGINT, epoch BIGINT, dataset STRING"
    )
    posts = spark.read.schema(schema).parquet(f"{out}/posts")
    return posts.select(*ingest.POST_COLUMNS)
