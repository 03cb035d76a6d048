"""Lexicon sentiment analyses over cleaned post tokens.

All of them drop reposts by the bare ``RT`` prefix, clean tokens with the
fixed chain of :func:`postlens.functions.tokens.clean_tokens` (stop words
stay) and match tokens exactly against the lexicon.  A lexicon word listed
twice counts once; a word listed under both polarities counts under both.

The lexicon is joined as a size-checked broadcast, so the token rows are
never shuffled for the match; each analysis then needs a single hash
aggregation whose partial (map-side) step absorbs hot words and datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import event_time, is_repost_text, utc_hour, written_hour
from postlens.functions.scores import log_positive_share, polarity_floor, polarity_score
from postlens.functions.tokens import clean_tokens, duckdb_clean_tokens
from postlens.operators.dedupe import latest_copies
from postlens.sources.wordlists import bounded_broadcast, lexicon_entries, lexicon_marks


def _kept_text():
    return F.when(~is_repost_text("text"), F.col("text"))


def lexicon_hits(tweets: DataFrame, lexicon: DataFrame, *keep) -> DataFrame:
    """One row per lexicon hit in a cleaned non-repost post: ``keep`` + ``(polarity, token)``."""
    tokens = tweets.where(~is_repost_text("text")).select(*keep, F.explode(clean_tokens("text")).alias("token"))
    return tokens.join(bounded_broadcast(lexicon_entries(lexicon)), "token")


def token_polarity_marks(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every cleaned token of non-repost rows, marked positive and/or negative."""
    tokens = tweets.where(~is_repost_text("text")).select(
        "tweet_id", "collected_at", F.posexplode(clean_tokens("text")).alias("pos", "token")
    )
    marks = bounded_broadcast(lexicon_marks(lexicon))
    return tokens.join(marks, "token", "left").select(
        "tweet_id",
        "collected_at",
        "pos",
        "token",
        F.coalesce("is_pos", F.lit(False)).alias("is_pos"),
        F.coalesce("is_neg", F.lit(False)).alias("is_neg"),
    )


def _marked_tokens(tweets: DataFrame, lexicon: DataFrame, *keep) -> DataFrame:
    """``keep`` + ``(token, is_pos, is_neg)``; a kept row with no tokens gives one NULL token.

    Repost rows keep their row with NULL text, so every group of ``keep`` is
    present downstream even when nothing survives the repost filter.
    """
    tokens = tweets.select(*keep, F.explode_outer(clean_tokens(_kept_text())).alias("token"))
    marks = bounded_broadcast(lexicon_marks(lexicon))
    return tokens.join(marks, "token", "left")


def _score_columns():
    pos, neg, total = F.col("positive"), F.col("negative"), F.col("total")
    return [
        polarity_score(pos, neg).alias("polarity_score"),
        polarity_floor(pos, neg).alias("polarity_floor"),
        log_positive_share(pos, total).alias("log_positive_share"),
    ]


def _count_aggs():
    return [
        F.count_if(F.coalesce("is_pos", F.lit(False))).alias("positive"),
        F.count_if(F.coalesce("is_neg", F.lit(False))).alias("negative"),
        F.count("token").alias("total"),
    ]


def counts_by(tweets: DataFrame, lexicon: DataFrame, *keys: str) -> DataFrame:
    """Positive, negative and all cleaned tokens of non-repost rows for each value of ``keys``, zeros included."""
    return _marked_tokens(tweets, lexicon, *keys).groupBy(*keys).agg(*_count_aggs())


def sentiment_totals(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per dataset: positive, negative and all cleaned tokens of non-repost rows, and scores.

    ``polarity_score`` is the ratio of the difference to the hits,
    ``polarity_floor`` its floor, ``log_positive_share`` the smoothed log share
    of positive tokens.  A dataset whose rows are all reposts gets zeros.
    """
    counts = counts_by(tweets, lexicon, "dataset")
    return counts.select("dataset", "positive", "negative", "total", *_score_columns())


def sentiment_keyword_rank(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per dataset and polarity, occurrences of each lexicon word: ``(dataset, polarity, token, n)``."""
    return lexicon_hits(tweets, lexicon, "dataset").groupBy("dataset", "polarity", "token").agg(
        F.count("*").alias("n")
    )


def hourly_sentiment(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per dataset and polarity, lexicon hits by the hour written in ``created_at``.

    Hours without hits have no row; an unreadable hour is its own NULL group.
    """
    hits = lexicon_hits(tweets, lexicon, "dataset", written_hour("created_at").alias("hour"))
    return hits.groupBy("dataset", "polarity", "hour").agg(F.count("*").alias("n"))


def chart_label(dataset):
    """``topic-yyyyMMdd`` as ``#topic (MM/dd/yyyy): Temporal Sentiment``."""
    topic = F.substring_index(dataset, "-", 1)
    digits = F.substring(F.substring_index(dataset, "-", -1), 1, 8)
    date = F.concat_ws("/", F.substring(digits, 5, 2), F.substring(digits, 7, 2), F.substring(digits, 1, 4))
    return F.concat(F.lit("#"), topic, F.lit(" ("), date, F.lit("): Temporal Sentiment"))


def hourly_sentiment_log10(hourly: DataFrame, datasets: list[str] | None = None) -> DataFrame:
    """Labelled log10 series for charting, from :func:`hourly_sentiment` rows.

    Keeps rows with a known hour (of the chosen ``datasets``, default all).
    """
    rows = hourly.where(F.col("hour").isNotNull())
    if datasets is not None:
        rows = rows.where(F.col("dataset").isin(list(datasets)))
    return rows.select(
        "dataset",
        chart_label(F.col("dataset")).alias("label"),
        "polarity",
        "hour",
        F.log10(F.col("n").cast("double")).alias("log10_n"),
    )


def hourly_sentiment_share(hourly: DataFrame) -> DataFrame:
    """Per dataset and written hour: positive and negative hits and the positive share."""
    return (
        hourly.groupBy("dataset", "hour")
        .agg(
            F.sum(F.when(F.col("polarity") == "pos", F.col("n")).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col("polarity") == "neg", F.col("n")).otherwise(0)).alias("neg"),
        )
        .select("dataset", "hour", "pos", "neg", (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("positive_share"))
    )


def format_score(x):
    """A double written with 12 significant digits, trailing zeros dropped.

    ``-3.5``, ``0.0`` and ``1e-05`` keep the usual short forms: at least one
    digit after the point, no zeros before an exponent.
    """
    s = F.format_string("%.12g", x)
    s = F.regexp_replace(s, r"\.?0+(e)", "$1")
    return F.regexp_replace(s, r"(\.\d*?\d)0+$", "$1")


def sentiment_report(totals: DataFrame) -> DataFrame:
    """Five report lines per dataset: ``(dataset, line_no, line)``.

    Positive, negative and total token counts, a blank line, and the score,
    which is the log positive share.
    """
    lines = F.array(
        F.concat(F.lit("POSITIVE TOKENS: "), F.col("positive").cast("string")),
        F.concat(F.lit("NEGATIVE TOKENS: "), F.col("negative").cast("string")),
        F.concat(F.lit("TOTAL TOKENS: "), F.col("total").cast("string")),
        F.lit(""),
        F.concat(F.lit("SENTIMENT SCORE: "), format_score(F.col("log_positive_share"))),
    )
    return totals.select("dataset", F.posexplode(lines).alias("line_no", "line")).select(
        "dataset", (F.col("line_no") + 1).cast("int").alias("line_no"), "line"
    )


def sentiment_per_post(tweets: DataFrame, lexicon: DataFrame, *carry: str) -> DataFrame:
    """Score each distinct non-repost post (its latest copy) by its lexicon hits.

    Returns ``(tweet_id, dataset, positive, negative, total, polarity_score)``
    plus the ``carry`` columns of the latest copy.  NULL text scores zero.
    The aggregation runs on the ``tweet_id`` partitioning left by the
    de-duplication, so scoring adds no shuffle of its own.
    """
    posts = latest_copies(tweets.select("tweet_id", "dataset", "text", "collected_at", *carry))
    posts = posts.where(~is_repost_text("text"))
    tokens = posts.select("tweet_id", "dataset", *carry, F.explode_outer(clean_tokens("text")).alias("token"))
    marks = bounded_broadcast(lexicon_marks(lexicon))
    counts = tokens.join(marks, "token", "left").groupBy("tweet_id", "dataset", *carry).agg(*_count_aggs())
    return counts.select(
        "tweet_id",
        "dataset",
        *carry,
        "positive",
        "negative",
        "total",
        polarity_score(F.col("positive"), F.col("negative")).alias("polarity_score"),
    )


def sentiment_by_user(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per author: posts and summed lexicon hits and tokens over distinct non-repost posts."""
    per_post = sentiment_per_post(tweets.withColumn("user_id", F.col("user.id")), lexicon, "user_id")
    agg = per_post.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"),
        F.sum("total").alias("total"),
    )
    return agg.withColumn("polarity_score", polarity_score(F.col("positive"), F.col("negative")))


def sentiment_by_utc_hour(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon hits per dataset, polarity and true UTC hour (offset applied)."""
    hits = lexicon_hits(tweets, lexicon, "dataset", utc_hour(event_time("created_at")).alias("utc_hour"))
    return hits.groupBy("dataset", "polarity", "utc_hour").agg(F.count("*").alias("n"))


def sentiment_by_language(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment totals per dataset and declared language over non-repost rows."""
    kept = tweets.where(~is_repost_text("text"))
    tokens = kept.select("dataset", "lang", F.posexplode_outer(clean_tokens("text")).alias("pos", "token"))
    marks = bounded_broadcast(lexicon_marks(lexicon))
    agg = (
        tokens.join(marks, "token", "left")
        .groupBy("dataset", "lang")
        .agg(F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("posts"), *_count_aggs())
    )
    return agg.withColumn("polarity_score", polarity_score(F.col("positive"), F.col("negative")))


def sentiment_reconciliation(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Check totals, keyword ranks and hourly series agree per dataset and polarity."""
    totals = sentiment_totals(tweets, lexicon)
    per_pol = totals.select(
        "dataset",
        F.explode(
            F.array(
                F.struct(F.lit("pos").alias("polarity"), F.col("positive").alias("totals")),
                F.struct(F.lit("neg").alias("polarity"), F.col("negative").alias("totals")),
            )
        ).alias("p"),
    ).select("dataset", "p.polarity", "p.totals")
    rank_sum = sentiment_keyword_rank(tweets, lexicon).groupBy("dataset", "polarity").agg(F.sum("n").alias("rank_sum"))
    hourly_sum = hourly_sentiment(tweets, lexicon).groupBy("dataset", "polarity").agg(F.sum("n").alias("hourly_sum"))
    out = per_pol.join(rank_sum, ["dataset", "polarity"], "left").join(hourly_sum, ["dataset", "polarity"], "left")
    rs, hs = F.coalesce("rank_sum", F.lit(0)), F.coalesce("hourly_sum", F.lit(0))
    return out.select(
        "dataset",
        "polarity",
        "totals",
        rs.cast("bigint").alias("rank_sum"),
        hs.cast("bigint").alias("hourly_sum"),
        ((F.col("totals") == rs) & (rs == hs)).alias("agree"),
    )


def hashtag_sentiment(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment of the distinct non-repost posts carrying each hashtag, per dataset."""
    with_tags = tweets.withColumn("tags", F.array_distinct(F.col("entities.hashtags.text")))
    per_post = sentiment_per_post(with_tags, lexicon, "tags")
    agg = (
        per_post.select("dataset", F.explode("tags").alias("hashtag"), "positive", "negative", "total")
        .where(F.col("hashtag").isNotNull())
        .groupBy("dataset", "hashtag")
        .agg(
            F.count("*").alias("posts"),
            F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative"),
            F.sum("total").alias("total"),
        )
    )
    return agg.withColumn("polarity_score", polarity_score(F.col("positive"), F.col("negative")))


# Check queries: the same results stated in SQL, for DuckDB over the same tables.
_CLEAN = duckdb_clean_tokens("text")
_KEPT = "(SELECT * FROM tweets WHERE text IS NULL OR NOT starts_with(text, 'RT'))"
_LEX = "(SELECT DISTINCT word AS token, polarity FROM lexicon WHERE polarity IN ('pos', 'neg'))"

SENTIMENT_HITS_SQL = f"""
SELECT t.dataset, t.created_at, l.polarity, t.token
FROM (SELECT dataset, created_at, unnest({_CLEAN}) AS token FROM {_KEPT}) t
JOIN {_LEX} l ON l.token = t.token
"""

SENTIMENT_TOTALS_SQL = f"""
WITH tok AS (SELECT dataset, unnest({_CLEAN}) AS token FROM {_KEPT}),
marks AS (SELECT token, bool_or(polarity = 'pos') AS is_pos, bool_or(polarity = 'neg') AS is_neg
          FROM {_LEX} GROUP BY token),
c AS (SELECT tok.dataset, CAST(count(*) FILTER (WHERE m.is_pos) AS BIGINT) AS positive,
             CAST(count(*) FILTER (WHERE m.is_neg) AS BIGINT) AS negative,
             CAST(count(*) AS BIGINT) AS total
      FROM tok LEFT JOIN marks m ON m.token = tok.token GROUP BY tok.dataset),
d AS (SELECT DISTINCT dataset FROM tweets)
SELECT d.dataset, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative,
       coalesce(total, 0) AS total,
       CASE WHEN coalesce(positive, 0) + coalesce(negative, 0) = 0 THEN NULL
            ELSE (coalesce(positive, 0) - coalesce(negative, 0)) / (coalesce(positive, 0) + coalesce(negative, 0))::DOUBLE END
         AS polarity_score,
       CASE WHEN coalesce(positive, 0) + coalesce(negative, 0) = 0 THEN NULL
            ELSE CAST(floor((coalesce(positive, 0) - coalesce(negative, 0)) / (coalesce(positive, 0) + coalesce(negative, 0))::DOUBLE) AS BIGINT) END
         AS polarity_floor,
       ln(coalesce(positive, 0) + 0.5) - ln(coalesce(total, 0) + 0.5) AS log_positive_share
FROM d LEFT JOIN c USING (dataset)
"""

SENTIMENT_KEYWORD_RANK_SQL = f"""
SELECT dataset, polarity, token, CAST(count(*) AS BIGINT) AS n
FROM ({SENTIMENT_HITS_SQL}) GROUP BY dataset, polarity, token
"""

_DUCK_HOUR = (
    "CASE WHEN regexp_matches(split_part(split_part(created_at, ' ', 4), ':', 1), '^[+-]?[0-9]+$') "
    "THEN TRY_CAST(split_part(split_part(created_at, ' ', 4), ':', 1) AS INTEGER) END"
)

HOURLY_SENTIMENT_SQL = f"""
SELECT dataset, polarity, {_DUCK_HOUR} AS hour, CAST(count(*) AS BIGINT) AS n
FROM ({SENTIMENT_HITS_SQL}) GROUP BY ALL
"""

_LATEST = "(SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1)"
_MARKS = f"""(SELECT token, bool_or(polarity = 'pos') AS is_pos, bool_or(polarity = 'neg') AS is_neg
  FROM {_LEX} GROUP BY token)"""
_DUCK_EVENT = (
    "CASE WHEN regexp_full_match(created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') "
    "THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END"
)

TOKEN_POLARITY_MARKS_SQL = f"""
WITH tok AS (SELECT tweet_id, collected_at, unnest({_CLEAN}) AS token,
                    unnest(range(len({_CLEAN}))) AS pos FROM {_KEPT})
SELECT tweet_id, collected_at, CAST(pos AS INTEGER) AS pos, tok.token,
       coalesce(m.is_pos, false) AS is_pos, coalesce(m.is_neg, false) AS is_neg
FROM tok LEFT JOIN {_MARKS} m ON m.token = tok.token
"""

_PER_POST_COUNTS = f"""
(SELECT p.tweet_id, p.dataset, p.user.id AS user_id, p.entities,
        CAST(coalesce(sum(CASE WHEN m.is_pos THEN 1 ELSE 0 END), 0) AS BIGINT) AS positive,
        CAST(coalesce(sum(CASE WHEN m.is_neg THEN 1 ELSE 0 END), 0) AS BIGINT) AS negative,
        CAST(count(t.token) AS BIGINT) AS total
 FROM (SELECT * FROM {_LATEST} WHERE text IS NULL OR NOT starts_with(text, 'RT')) p
 LEFT JOIN (SELECT tweet_id, unnest({_CLEAN}) AS token FROM {_LATEST}) t ON t.tweet_id = p.tweet_id
 LEFT JOIN {_MARKS} m ON m.token = t.token
 GROUP BY p.tweet_id, p.dataset, p.user.id, p.entities)
"""


def _duck_score(pos: str, neg: str) -> str:
    return f"CASE WHEN {pos} + {neg} = 0 THEN NULL ELSE ({pos} - {neg}) / ({pos} + {neg})::DOUBLE END"


SENTIMENT_PER_POST_SQL = f"""
SELECT tweet_id, dataset, positive, negative, total, {_duck_score('positive', 'negative')} AS polarity_score
FROM {_PER_POST_COUNTS}
"""

SENTIMENT_BY_USER_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS posts, CAST(sum(positive) AS BIGINT) AS positive,
       CAST(sum(negative) AS BIGINT) AS negative, CAST(sum(total) AS BIGINT) AS total,
       {_duck_score('sum(positive)', 'sum(negative)')} AS polarity_score
FROM {_PER_POST_COUNTS} GROUP BY user_id
"""

HASHTAG_SENTIMENT_SQL = f"""
SELECT dataset, hashtag, CAST(count(*) AS BIGINT) AS posts, CAST(sum(positive) AS BIGINT) AS positive,
       CAST(sum(negative) AS BIGINT) AS negative, CAST(sum(total) AS BIGINT) AS total,
       {_duck_score('sum(positive)', 'sum(negative)')} AS polarity_score
FROM (SELECT dataset, positive, negative, total,
             unnest(list_distinct(list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda x: x IS NOT NULL))) AS hashtag
      FROM {_PER_POST_COUNTS})
GROUP BY dataset, hashtag
"""

SENTIMENT_BY_UTC_HOUR_SQL = f"""
SELECT dataset, polarity, CAST(date_trunc('hour', {_DUCK_EVENT}) AS TIMESTAMP) AS utc_hour, CAST(count(*) AS BIGINT) AS n
FROM ({SENTIMENT_HITS_SQL}) GROUP BY ALL
"""

SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM {_KEPT}),
tok AS (SELECT rid, unnest({_CLEAN}) AS token FROM rows),
per_row AS (SELECT r.rid, r.dataset, r.lang,
                   count(t.token) AS total,
                   count(*) FILTER (WHERE m.is_pos) AS positive, count(*) FILTER (WHERE m.is_neg) AS negative
            FROM rows r LEFT JOIN tok t ON t.rid = r.rid LEFT JOIN {_MARKS} m ON m.token = t.token
            GROUP BY r.rid, r.dataset, r.lang)
SELECT dataset, lang, CAST(count(*) AS BIGINT) AS posts, CAST(sum(positive) AS BIGINT) AS positive,
       CAST(sum(negative) AS BIGINT) AS negative, CAST(sum(total) AS BIGINT) AS total,
       {_duck_score('sum(positive)', 'sum(negative)')} AS polarity_score
FROM per_row GROUP BY dataset, lang
"""

SENTIMENT_RECONCILIATION_SQL = f"""
WITH t AS ({SENTIMENT_TOTALS_SQL}),
p AS (SELECT dataset, 'pos' AS polarity, positive AS totals FROM t
      UNION ALL SELECT dataset, 'neg', negative FROM t),
r AS (SELECT dataset, polarity, sum(n) AS s FROM ({SENTIMENT_KEYWORD_RANK_SQL}) GROUP BY ALL),
h AS (SELECT dataset, polarity, sum(n) AS s FROM ({HOURLY_SENTIMENT_SQL}) GROUP BY ALL)
SELECT p.dataset, p.polarity, p.totals, CAST(coalesce(r.s, 0) AS BIGINT) AS rank_sum,
       CAST(coalesce(h.s, 0) AS BIGINT) AS hourly_sum,
       p.totals = coalesce(r.s, 0) AND coalesce(r.s, 0) = coalesce(h.s, 0) AS agree
FROM p LEFT JOIN r USING (dataset, polarity) LEFT JOIN h USING (dataset, polarity)
"""

HOURLY_SENTIMENT_LOG10_SQL = f"""
SELECT dataset,
       '#' || split_part(dataset, '-', 1) || ' (' || substr(split_part(dataset, '-', 2), 5, 2) || '/'
         || substr(split_part(dataset, '-', 2), 7, 2) || '/' || substr(split_part(dataset, '-', 2), 1, 4)
         || '): Temporal Sentiment' AS label,
       polarity, hour, log10(n) AS log10_n
FROM ({HOURLY_SENTIMENT_SQL}) WHERE hour IS NOT NULL
"""

HOURLY_SENTIMENT_SHARE_SQL = f"""
SELECT dataset, hour, CAST(sum(CASE WHEN polarity = 'pos' THEN n ELSE 0 END) AS BIGINT) AS pos,
       CAST(sum(CASE WHEN polarity = 'neg' THEN n ELSE 0 END) AS BIGINT) AS neg,
       sum(CASE WHEN polarity = 'pos' THEN n ELSE 0 END) / sum(n)::DOUBLE AS positive_share
FROM ({HOURLY_SENTIMENT_SQL}) GROUP BY dataset, hour
"""

READ_HOURLY_SERIES_SQL = f"""
SELECT dataset, polarity, hour, CAST(n AS DOUBLE) AS n FROM ({HOURLY_SENTIMENT_SQL}) WHERE hour IS NOT NULL
"""

SENTIMENT_REPORT_SQL = f"""
WITH t AS ({SENTIMENT_TOTALS_SQL}),
s AS (SELECT *, printf('%.12g', log_positive_share) AS g FROM t),
l AS (SELECT dataset, [
        'POSITIVE TOKENS: ' || positive, 'NEGATIVE TOKENS: ' || negative, 'TOTAL TOKENS: ' || total, '',
        'SENTIMENT SCORE: ' || CASE WHEN regexp_matches(g, '[.e]') THEN g ELSE g || '.0' END] AS lines
      FROM s)
SELECT dataset, CAST(i AS INTEGER) AS line_no, lines[i] AS line FROM l, range(1, 6) r(i)
"""
