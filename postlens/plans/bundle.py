"""All per-dataset analyses from one read of the posts.

The posts are scanned and tokenized once into a compact count table keyed by
``(dataset, kind, kept, hour, key)``: ``kind`` is ``t`` for a cleaned token
and ``h`` for a hashtag entity, ``kept`` marks tokens of non-repost rows and
``hour`` the written hour of those.  The table is written to the output
folder (cutting the lineage), and every analysis is then a small aggregation
of it: hashtag and term frequency, sentiment totals and report, keyword rank
and hourly series.  Each analysis is written to its own folder, replacing a
previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import is_repost_text, written_hour
from postlens.functions.scores import log_positive_share, polarity_floor, polarity_score
from postlens.functions.tokens import clean_tokens
from postlens.operators.sentiment import sentiment_report
from postlens.sources import files
from postlens.sources.wordlists import bounded_broadcast, lexicon_entries, lexicon_marks, stop_entries

_ITEMS = "array<struct<kind:string,key:string>>"

ANALYSES = ["hashtag_frequency", "term_frequency", "sentiment_totals", "sentiment_report", "sentiment_keyword_rank", "hourly_sentiment"]


def post_counts(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The compact count table of tokens and hashtags (see module doc).

    The written hour is kept only for lexicon words of non-repost rows (the
    only tokens the hourly series needs), so every other token collapses to
    one row per dataset.  The lexicon test is a broadcast join on the token
    rows, before the aggregation's shuffle.
    """
    kept = ~is_repost_text("text")
    hour = written_hour("created_at")
    toks = F.transform(clean_tokens("text"), lambda t: F.struct(F.lit("t").alias("kind"), t.alias("key")))
    tags = F.transform(
        F.filter(F.coalesce("entities.hashtags.text", F.array().cast("array<string>")), lambda h: h.isNotNull()),
        lambda h: F.struct(F.lit("h").alias("kind"), h.alias("key")),
    )
    items = tweets.select(
        "dataset",
        kept.alias("kept"),
        F.when(kept, hour).alias("hour"),
        F.explode_outer(F.concat(F.coalesce(toks, F.array().cast(_ITEMS)), tags)).alias("i"),
    ).select("dataset", "kept", "hour", F.col("i.kind").alias("kind"), F.col("i.key").alias("key"))
    words = bounded_broadcast(lexicon_entries(lexicon).select(F.col("token").alias("key")).distinct().withColumn("word", F.lit(True)))
    marked = items.join(words, "key", "left")
    is_token = F.col("kind") == "t"
    rows = marked.select(
        "dataset",
        "kind",
        F.when(is_token, F.col("kept")).alias("kept"),
        F.when(is_token & F.col("kept") & F.col("word").isNotNull(), F.col("hour")).alias("hour"),
        "key",
    )
    return rows.groupBy("dataset", "kind", "kept", "hour", "key").agg(F.count("*").alias("n"))


def analyses_from_counts(counts: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> dict[str, DataFrame]:
    """Each analysis as an aggregation of :func:`post_counts`."""
    tokens = counts.where(F.col("kind") == "t")
    kept = tokens.where("kept")
    hashtag = counts.where(F.col("kind") == "h").groupBy("dataset", F.col("key").alias("hashtag")).agg(
        F.sum("n").alias("n")
    )
    terms = (
        tokens.join(bounded_broadcast(stop_entries(stop_words)), tokens["key"] == F.col("token"), "left_anti")
        .groupBy("dataset", F.col("key").alias("token"))
        .agg(F.sum("n").alias("n"))
    )
    marks = bounded_broadcast(lexicon_marks(lexicon))
    per_dataset = counts.select("dataset").distinct()
    sums = (
        kept.join(marks, kept["key"] == marks["token"], "left")
        .groupBy("dataset")
        .agg(
            F.sum(F.when(F.col("is_pos"), F.col("n")).otherwise(0)).alias("positive"),
            F.sum(F.when(F.col("is_neg"), F.col("n")).otherwise(0)).alias("negative"),
            F.sum("n").alias("total"),
        )
    )
    totals = per_dataset.join(sums, "dataset", "left").select(
        "dataset", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["positive", "negative", "total"]]
    )
    pos, neg, tot = F.col("positive"), F.col("negative"), F.col("total")
    totals = totals.select(
        "dataset",
        "positive",
        "negative",
        "total",
        polarity_score(pos, neg).alias("polarity_score"),
        polarity_floor(pos, neg).alias("polarity_floor"),
        log_positive_share(pos, tot).alias("log_positive_share"),
    )
    hits = kept.join(bounded_broadcast(lexicon_entries(lexicon)), kept["key"] == F.col("token"))
    rank = hits.groupBy("dataset", "polarity", "token").agg(F.sum("n").alias("n"))
    hourly = hits.groupBy("dataset", "polarity", "hour").agg(F.sum("n").alias("n"))
    return {
        "hashtag_frequency": hashtag.select("dataset", "hashtag", F.col("n").cast("bigint")),
        "term_frequency": terms.select("dataset", "token", F.col("n").cast("bigint")),
        "sentiment_totals": totals,
        "sentiment_keyword_rank": rank.select("dataset", "polarity", "token", F.col("n").cast("bigint")),
        "hourly_sentiment": hourly.select("dataset", "polarity", "hour", F.col("n").cast("bigint")),
    }


def export_result_bundle(tweets: DataFrame, lexicon: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Write every analysis to its own folder under ``out_dir``; return rows written per dataset."""
    counts = files.materialize(post_counts(tweets, lexicon), f"{out_dir}/_counts")
    results = {name: files.materialize(df, f"{out_dir}/_tables/{name}") for name, df in analyses_from_counts(counts, lexicon, stop_words).items()}
    report = sentiment_report(results["sentiment_totals"])
    files.write_ranked_csv(results["hashtag_frequency"], f"{out_dir}/hashtag_frequency", ["dataset"], [F.desc("n"), F.asc("hashtag")])
    files.write_ranked_csv(results["term_frequency"], f"{out_dir}/term_frequency", ["dataset"], [F.desc("n"), F.asc("token")])
    files.write_report_text(report, f"{out_dir}/sentiment_report")
    files.write_ranked_csv(
        results["sentiment_keyword_rank"], f"{out_dir}/sentiment_keyword_rank", ["dataset", "polarity"], [F.desc("n"), F.asc("token")]
    )
    files.write_ranked_csv(results["hourly_sentiment"], f"{out_dir}/hourly_sentiment", ["dataset", "polarity"], [F.asc("hour")])
    written = [
        results["hashtag_frequency"].groupBy("dataset").count().withColumn("analysis", F.lit("hashtag_frequency")),
        results["term_frequency"].groupBy("dataset").count().withColumn("analysis", F.lit("term_frequency")),
        results["sentiment_totals"].groupBy("dataset").count().withColumn("analysis", F.lit("sentiment_totals")),
        report.groupBy("dataset").count().withColumn("analysis", F.lit("sentiment_report")),
        results["sentiment_keyword_rank"].groupBy("dataset").count().withColumn("analysis", F.lit("sentiment_keyword_rank")),
        results["hourly_sentiment"].groupBy("dataset").count().withColumn("analysis", F.lit("hourly_sentiment")),
    ]
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out.select("analysis", "dataset", F.col("count").cast("bigint").alias("rows"))


def _bundle_sql() -> str:
    from postlens.operators.frequency import HASHTAG_FREQUENCY_SQL, TERM_FREQUENCY_SQL
    from postlens.operators.sentiment import HOURLY_SENTIMENT_SQL, SENTIMENT_KEYWORD_RANK_SQL, SENTIMENT_TOTALS_SQL

    parts = [
        ("hashtag_frequency", HASHTAG_FREQUENCY_SQL, "count(*)"),
        ("term_frequency", TERM_FREQUENCY_SQL, "count(*)"),
        ("sentiment_totals", SENTIMENT_TOTALS_SQL, "count(*)"),
        ("sentiment_report", SENTIMENT_TOTALS_SQL, "5 * count(*)"),
        ("sentiment_keyword_rank", SENTIMENT_KEYWORD_RANK_SQL, "count(*)"),
        ("hourly_sentiment", HOURLY_SENTIMENT_SQL, "count(*)"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, dataset, CAST({n} AS BIGINT) AS rows FROM ({sql}) GROUP BY dataset" for name, sql, n in parts
    )


EXPORT_RESULT_BUNDLE_SQL = _bundle_sql()
