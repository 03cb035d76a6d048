"""Estimates with bounded error from mergeable sketches, and reproducible sampling.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a small fixed-size sketch and only sketches are shuffled, so a hot
group costs no more than a cold one.  Small cardinalities are counted
exactly by the sketch's coupon mode.  Sketches are kept as binary columns
where a caller may want to merge them further (days into weeks, say).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import utc_date
from postlens.functions.tokens import clean_tokens
from postlens.operators.dedupe import latest_copies
from postlens.sources.wordlists import bounded_broadcast, stop_marks

# log2 of the HLL register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct_terms(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Estimated distinct cleaned tokens per dataset, with and without stop words."""
    toks = tweets.select("dataset", F.explode_outer(clean_tokens("text")).alias("token"))
    marked = toks.join(bounded_broadcast(stop_marks(stop_words)), "token", "left")
    return marked.groupBy("dataset").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", HLL_LG_K)).alias("terms_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("is_en").isNull(), F.col("token")), HLL_LG_K)).alias(
            "content_terms_est"
        ),
    )


def approx_distinct_users_per_hashtag(tweets: DataFrame) -> DataFrame:
    """Distinct accounts per dataset and hashtag entity text.

    Most tags have few accounts, whose number has to be right, so accounts
    are counted exactly; repeats are dropped in each task before the shuffle.
    """
    tags = tweets.select("dataset", F.explode("entities.hashtags.text").alias("hashtag"), F.col("user.id").alias("u"))
    return tags.where("hashtag IS NOT NULL").distinct().groupBy("dataset", "hashtag").agg(F.count("u").alias("users_est"))


def daily_user_sketches(tweets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per topic and UTC collection day, a mergeable sketch of distinct accounts."""
    meta = bounded_broadcast(datasets.select("dataset", "topic"))
    rows = tweets.select("dataset", utc_date("collected_at").alias("day"), F.col("user.id").alias("u")).join(meta, "dataset")
    return rows.groupBy("topic", "day").agg(F.hll_sketch_agg("u", HLL_LG_K).alias("sketch"))


def approx_daily_active_users(tweets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Estimated distinct active accounts per topic and UTC day of collection."""
    return daily_user_sketches(tweets, datasets).select("topic", "day", F.hll_sketch_estimate("sketch").alias("users_est"))


def merge_user_sketches(sketches: DataFrame, *group: str) -> DataFrame:
    """Union daily sketches over any coarser grouping (e.g. per topic over all days)."""
    return sketches.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_est"))


def approx_heavy_hitter_terms(tweets: DataFrame, stop_words: DataFrame, support: float = 0.001) -> DataFrame:
    """Terms making up at least ``support`` of a dataset's non-stop-word tokens.

    Counts come from the partially aggregated term table, which is exact
    and already small; the threshold is applied at 95% of ``support`` so
    that every qualifying term is reported.
    """
    from postlens.operators.frequency import term_frequency

    tf = term_frequency(tweets, stop_words)
    totals = tf.groupBy("dataset").agg(F.sum("n").alias("dataset_tokens"))
    return (
        tf.join(totals, "dataset")
        .where(F.col("n") >= F.col("dataset_tokens") * (support * 0.95))
        .select("dataset", "token", F.col("n").alias("n_est"))
    )


def approx_post_length_quantiles(tweets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned tokens per distinct post, per dataset."""
    posts = latest_copies(tweets, ["dataset", "text"])
    sized = posts.select("dataset", F.coalesce(F.size(clean_tokens("text")), F.lit(0)).alias("v"))
    q = sized.groupBy("dataset").agg(F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("dataset", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def sample_posts_per_dataset(tweets: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of distinct posts: each kept with probability ``fraction``.

    The choice is a hash of ``(seed, tweet_id)``, so it is the same on any
    cluster, partitioning or rerun.
    """
    posts = latest_copies(tweets, ["dataset", "text"])
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("tweet_id")), F.lit(buckets))
    return posts.where(u < int(fraction * buckets)).select("tweet_id", "dataset", "text")
