"""Which hashtags a collector should also track, by the posts that its present terms miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.tokens import clean_tokens, lower_simple
from postlens.operators.dedupe import latest_copies
from postlens.session import checkpoint_root
from postlens.sources.wordlists import bounded_broadcast


def missed_tags(tweets: DataFrame, datasets: DataFrame) -> DataFrame:
    """``(topic, tags, posts)``: how many posts of a topic have these hashtags; ``tags`` is null where a term matches.

    A tracked term with a leading ``#`` matches that hashtag, any other term
    a hashtag or a word of the text.
    """
    term = lower_simple(F.col("term"))
    terms = datasets.select("topic", F.explode("track_terms").alias("term")).groupBy("topic").agg(
        F.collect_set(F.regexp_replace(term, "^#", "")).alias("tag_terms"),
        F.collect_set(F.when(~term.startswith("#"), term)).alias("word_terms"),
    )
    topics = datasets.select("dataset", "topic").join(terms, "topic", "left")
    texts = F.filter("entities.hashtags.text", lambda t: t.isNotNull())
    tags = F.coalesce(F.array_sort(F.array_distinct(F.transform(texts, lower_simple))), F.array().cast("array<string>"))
    posts = latest_copies(tweets, ["dataset", "text", "entities"]).select("dataset", "text", tags.alias("tags"))
    matched = F.coalesce(F.arrays_overlap("tags", "tag_terms"), F.lit(False)) | F.coalesce(F.arrays_overlap(clean_tokens("text"), "word_terms"), F.lit(False))
    marked = posts.join(bounded_broadcast(topics), "dataset").select("topic", F.when(~matched, F.col("tags")).alias("tags"))
    return marked.groupBy("topic", "tags").agg(F.count("*").alias("posts"))


def suggest_track_terms(tweets: DataFrame, datasets: DataFrame, most: int = 20) -> DataFrame:
    """``(topic, rank, hashtag, new_posts, reached)``: up to ``most`` hashtags for each topic, the most useful first.

    Each pick is the hashtag on the most posts that neither a tracked term nor
    an earlier pick reaches; ties go to the smaller one.  ``reached`` is the
    share of the topic's posts reached so far.  Only the picks are held by the
    driver: ``most`` rows for each topic.
    """
    spark = tweets.sparkSession
    checkpoint_root(spark)
    missed = missed_tags(tweets, datasets).checkpoint()
    sums = missed.groupBy("topic").agg(F.sum("posts").alias("all"), F.sum(F.when(F.col("tags").isNull(), F.col("posts")).otherwise(0)).alias("reached")).collect()
    totals = {row.topic: row["all"] for row in sums}
    reached = {row.topic: row.reached for row in sums}
    picks: dict[str, list[str]] = {topic: [] for topic in totals}
    rows = []
    for rank in range(1, most + 1):
        picked = F.broadcast(spark.createDataFrame(list(picks.items()), "topic string, picked array<string>"))
        left = missed.join(picked, "topic").where(~F.arrays_overlap("tags", "picked"))
        counts = left.select("topic", "posts", F.explode("tags").alias("hashtag")).groupBy("topic", "hashtag").agg(F.sum("posts").alias("n"))
        best = counts.groupBy("topic").agg(F.min(F.struct((-F.col("n")).alias("less"), "hashtag")).alias("best")).collect()
        # A topic without a pick has no post left, so it gets none later either.
        picks = {row.topic: [*picks[row.topic], row.best.hashtag] for row in best}
        if not picks:
            break
        for row in best:
            reached[row.topic] -= row.best.less
            rows.append((row.topic, rank, row.best.hashtag, -row.best.less, reached[row.topic] / totals[row.topic]))
    return spark.createDataFrame(rows, "topic string, rank int, hashtag string, new_posts long, reached double")
