"""Frequency tables: hashtags, terms, bigrams, document frequency and rankings.

Counting is a hash aggregation with a map-side partial step, so a hot term or
hashtag (or a dataset holding most of the rows) is combined inside each task
before anything is shuffled.  Stop words are removed with a size-checked
broadcast anti join, which keeps duplicates of the remaining tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.tokens import (
    clean_tokens,
    cleaned,
    duckdb_clean_tokens,
    duckdb_raw_tokens,
    duckdb_token_class,
    lower_simple,
    raw_tokens,
    token_class,
)
from postlens.operators.dedupe import latest_copies
from postlens.session import shared_dir
from postlens.sources.files import materialize
from postlens.sources.wordlists import bounded_broadcast, inline_words, stop_entries, stop_marks


def hashtag_frequency(tweets: DataFrame) -> DataFrame:
    """Hashtag entity texts counted per dataset, exactly as stored: ``(dataset, hashtag, n)``.

    Every row counts (reposts and repeated deliveries included) and a tag
    repeated within one post counts each time.  Tags are never taken from
    the text.
    """
    tags = tweets.select("dataset", F.explode("entities.hashtags.text").alias("hashtag"))
    return tags.where(F.col("hashtag").isNotNull()).groupBy("dataset", "hashtag").agg(F.count("*").alias("n"))


def clean_counts(counts: DataFrame) -> DataFrame:
    """Rows that count a ``raw`` token, with the cleaned ``token`` in its place; raw tokens that are cleaned away are dropped.

    Cleaning takes about as long as finding the tokens, so frequent ones are
    counted as they are written first.  Different spellings of a token stay
    rows of their own.
    """
    others = [c for c in counts.columns if c != "raw"]
    return counts.select(*others, F.explode(cleaned(F.array("raw"))).alias("token"))


def without_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The rows whose ``token`` is in neither stop list."""
    return tokens.join(bounded_broadcast(stop_entries(stop_words)), "token", "left_anti")


def term_frequency(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cleaned, non-stop-word terms counted per dataset: ``(dataset, token, n)``."""
    raw = tweets.select("dataset", F.explode(raw_tokens("text")).alias("raw")).groupBy("dataset", "raw").agg(F.count("*").alias("n"))
    return without_stop_words(clean_counts(raw), stop_words).groupBy("dataset", "token").agg(F.sum("n").alias("n"))


def stored_term_frequency(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """:func:`term_frequency`, stored for analyses that use it more than once, so that texts are tokenized only once."""
    return materialize(term_frequency(tweets, stop_words), shared_dir(tweets.sparkSession, "term-frequency"))


def top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``, with a 1-based ``rank``.

    A ``row_number`` filter lets Spark insert a partial per-task group limit
    ahead of the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_hashtags_per_dataset(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtag entities of each dataset, ties by text."""
    ranked = top_per_group(hashtag_frequency(tweets), "dataset", [F.desc("n"), F.asc("hashtag")], k)
    return ranked.select("dataset", F.col("rank").cast("int"), "hashtag", "n")


def top_terms_per_dataset(tweets: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-stop-word terms of each dataset, ties by token."""
    ranked = top_per_group(term_frequency(tweets, stop_words), "dataset", [F.desc("n"), F.asc("token")], k)
    return ranked.select("dataset", F.col("rank").cast("int"), "token", "n")


def bigram_frequency(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Adjacent token pairs per dataset after cleaning and stop-word removal.

    Stop words are removed inside each post's token array (order kept) with a
    hash-set membership test, so pairs are built per row with no shuffle;
    only the final count is aggregated.  A stop list too large to inline is
    removed with a join and the rows regrouped by a row id instead.
    """
    words = inline_words(stop_entries(stop_words))
    if words is not None:
        toks = F.filter(clean_tokens("text"), lambda t: ~t.isin(words)) if words else clean_tokens("text")
        arr = F.col("toks")
        pairs = F.arrays_zip(F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0))), F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))))
        rows = (
            tweets.select("dataset", toks.alias("toks"))
            .select("dataset", F.explode(pairs).alias("p"))
            .select("dataset", F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second"))
        )
    else:
        numbered = tweets.select("dataset", "text").withColumn("_rid", F.monotonically_increasing_id())
        toks = numbered.select("_rid", "dataset", F.posexplode(clean_tokens("text")).alias("pos", "token"))
        kept = toks.join(stop_entries(stop_words), "token", "left_anti")
        w = Window.partitionBy("_rid").orderBy("pos")
        rows = kept.select("dataset", F.col("token").alias("first"), F.lead("token").over(w).alias("second")).where(
            F.col("second").isNotNull()
        )
    return rows.groupBy("dataset", "first", "second").agg(F.count("*").alias("n"))


def term_document_frequency(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per dataset and term: distinct posts containing it and its occurrences in them.

    Each post lists its tokens, and then its different ones once more, so
    that nothing is grouped by post and a task holds only terms.
    """
    posts = latest_copies(tweets, ["dataset", "text"]).select("dataset", clean_tokens("text").alias("tokens"))
    listed = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(0).alias("posts"), F.lit(1).alias("n"))),
        F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("token"), F.lit(1).alias("posts"), F.lit(0).alias("n"))),
    )
    terms = posts.select("dataset", F.inline(listed)).join(bounded_broadcast(stop_entries(stop_words)), "token", "left_anti")
    return terms.groupBy("dataset", "token").agg(F.sum("posts").alias("posts"), F.sum("n").alias("n"))


def tfidf_distinctive_terms(tweets: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms most distinctive of each dataset by tf-idf against the others.

    ``score = (n / tokens of the dataset) * ln(D / df)`` with ``D`` the number
    of datasets and ``df`` the number of datasets using the term.
    """
    tf = stored_term_frequency(tweets, stop_words)
    # One row per dataset, each carrying the number of datasets.
    totals = tf.groupBy("dataset").agg(F.sum("n").alias("dataset_tokens"))
    totals = totals.withColumn("D", F.count("*").over(Window.partitionBy()))
    df_ = tf.groupBy("token").agg(F.count("*").alias("df"))
    scored = (
        tf.join(totals, "dataset")
        .join(df_, "token")
        .withColumn("score", (F.col("n") / F.col("dataset_tokens")) * F.log(F.col("D") / F.col("df")))
    )
    ranked = top_per_group(scored, "dataset", [F.desc("score"), F.asc("token")], k)
    return ranked.select("dataset", F.col("rank").cast("int"), "token", "n", "score")


def topic_term_log_odds(tweets: DataFrame, stop_words: DataFrame, datasets: DataFrame, min_count: int = 20) -> DataFrame:
    """Smoothed log-odds of each term in one topic against all other topics.

    ``a`` is the term's count in the topic, ``b`` in all other topics; the
    token totals of the topic and of the others smooth the ratio.  Terms with
    ``a + b`` below ``min_count`` are left out.
    """
    meta = bounded_broadcast(datasets.select("dataset", "topic"))
    tf = term_frequency(tweets, stop_words).join(meta, "dataset")
    per_topic = tf.groupBy("topic", "token").agg(F.sum("n").alias("a"))
    # One row per topic, each carrying the token total of all topics.
    topic_tot = per_topic.groupBy("topic").agg(F.sum("a").alias("topic_tokens"))
    topic_tot = topic_tot.withColumn("all_tokens", F.sum("topic_tokens").over(Window.partitionBy()))
    # Each frequent term meets every topic, also those that never use it.
    topics = [r.topic for r in datasets.select("topic").distinct().collect() if r.topic is not None]
    by_topic = F.map_from_entries(F.collect_list(F.struct("topic", "a"))).alias("by_topic")
    frequent = per_topic.where(F.col("topic").isNotNull()).groupBy("token").agg(F.sum("a").alias("token_all"), by_topic)
    counts = frequent.where(F.col("token_all") >= min_count).select("*", F.explode(F.array(*map(F.lit, topics))).alias("topic"))
    x = (
        counts.withColumn("a", F.coalesce(F.try_element_at("by_topic", F.col("topic")), F.lit(0)))
        .join(bounded_broadcast(topic_tot), "topic")
        .withColumn("b", F.col("token_all") - F.col("a"))
        .withColumn("other_tokens", F.col("all_tokens") - F.col("topic_tokens"))
    )
    lo = F.log((F.col("a") + 0.5) / (F.col("topic_tokens") - F.col("a") + 0.5)) - F.log(
        (F.col("b") + 0.5) / (F.col("other_tokens") - F.col("b") + 0.5)
    )
    return x.select("topic", "token", F.col("a").cast("bigint"), F.col("b").cast("bigint"), lo.alias("log_odds"))


def term_trend_by_date(tweets: DataFrame, stop_words: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each topic's term counts per collection date, with the share on the previous date.

    ``prev_share`` is NULL on a topic's first date and 0 when the term did
    not occur on the previous date.
    """
    meta = bounded_broadcast(datasets.select("dataset", "topic", "collected_on"))
    tf = stored_term_frequency(tweets, stop_words).join(meta, "dataset")
    totals = tf.groupBy("dataset").agg(F.sum("n").alias("dataset_tokens"))
    cur = tf.join(totals, "dataset").withColumn("share", F.col("n") / F.col("dataset_tokens"))
    dates = datasets.select("topic", "collected_on").distinct()
    prev_date = dates.withColumn(
        "prev_on", F.lag("collected_on").over(Window.partitionBy("topic").orderBy("collected_on"))
    )
    prev = cur.select("topic", F.col("collected_on").alias("prev_on"), "token", F.col("share").alias("p_share"))
    out = cur.join(prev_date, ["topic", "collected_on"]).join(prev, ["topic", "prev_on", "token"], "left")
    prev_share = F.when(F.col("prev_on").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce("p_share", F.lit(0.0))
    )
    return out.select("topic", "collected_on", "token", "n", "share", prev_share.alias("prev_share"))


def hashtag_cooccurrence(tweets: DataFrame) -> DataFrame:
    """Distinct posts carrying each pair of different hashtags, per dataset.

    Pairs are formed inside each post from its sorted distinct tag set (one
    row per pair ``tag_a < tag_b``), then counted like any other key.
    """
    posts = latest_copies(tweets.select("tweet_id", "collected_at", "dataset", F.col("entities.hashtags.text").alias("tags")))
    tags = posts.select("dataset", F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tags")).where(F.size("tags") >= 2)
    idx = F.sequence(F.lit(0), F.size("tags") - 1)
    pairs = tags.select(
        "dataset",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.slice("tags", i + 2, F.size("tags")),
                        lambda b: F.struct(F.element_at("tags", i + 1).alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy("dataset", F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count("*").alias("posts")
    )


def mention_frequency(tweets: DataFrame) -> DataFrame:
    """Mentions of each account per dataset, from the mention entities of distinct posts."""
    posts = latest_copies(tweets.select("tweet_id", "collected_at", "dataset", "entities.user_mentions"))
    m = posts.select("dataset", "tweet_id", F.explode("user_mentions").alias("m")).where(
        F.col("m.id").isNotNull()
    )
    per_post = m.groupBy("dataset", F.col("m.id").alias("user_id"), "tweet_id").agg(
        F.count("*").alias("c"), F.min("m.screen_name").alias("sn")
    )
    return per_post.groupBy("dataset", "user_id").agg(
        F.min("sn").alias("screen_name"), F.sum("c").alias("mentions"), F.count("*").alias("posts")
    )


def url_domain_frequency(tweets: DataFrame) -> DataFrame:
    """Linked web domains per dataset from the expanded link entities of distinct posts."""
    from postlens.functions.posts import url_domain

    posts = latest_copies(tweets.select("tweet_id", "collected_at", "dataset", F.col("entities.urls.expanded_url").alias("urls")))
    u = posts.select("dataset", "tweet_id", F.explode("urls").alias("url"))
    u = u.select("dataset", "tweet_id", url_domain(F.col("url")).alias("domain")).where(F.col("domain").isNotNull())
    per_post = u.groupBy("dataset", "domain", "tweet_id").agg(F.count("*").alias("c"))
    return per_post.groupBy("dataset", "domain").agg(F.sum("c").alias("links"), F.count("*").alias("posts"))


def hashtag_case_variants(tweets: DataFrame) -> DataFrame:
    """Hashtag spellings that differ only by letter case, with their counts."""
    counts = hashtag_frequency(tweets).groupBy("hashtag").agg(F.sum("n").alias("n"))
    folded = counts.withColumn("folded", lower_simple(F.col("hashtag")))
    w = Window.partitionBy("folded")
    out = folded.withColumn("spellings", F.count("*").over(w).cast("int")).where(F.col("spellings") >= 2)
    return out.select("folded", "hashtag", "n", "spellings")


def token_class_counts(tweets: DataFrame) -> DataFrame:
    """Raw tokens per dataset by the tokenizer class that produced them."""
    toks = tweets.select("dataset", F.explode(raw_tokens("text")).alias("token"))
    return toks.groupBy("dataset", token_class("token").alias("class")).agg(F.count("*").alias("n"))


def non_ascii_char_frequency(tweets: DataFrame) -> DataFrame:
    """Cleaned tokens that are one non-ASCII code point (emoji, accents, quotes), per dataset."""
    # Lowercasing makes no ASCII token a non-ASCII one, so only texts and tokens with such characters are looked at.
    posts = tweets.where(F.octet_length("text") > F.length("text"))
    toks = posts.select("dataset", F.explode(raw_tokens("text")).alias("raw")).where(F.octet_length("raw") > F.length("raw"))
    counts = clean_counts(toks.groupBy("dataset", "raw").agg(F.count("*").alias("n")))
    one = counts.where(F.col("token").rlike(r"^[^\x00-\x7F]\z"))
    return one.groupBy("dataset", "token").agg(F.sum("n").alias("n"))


def stop_word_share(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per dataset: cleaned tokens, stop-word hits per list language, and the share removed."""
    toks = tweets.select("dataset", F.explode_outer(clean_tokens("text")).alias("token"))
    marked = toks.join(bounded_broadcast(stop_marks(stop_words)), "token", "left")
    agg = marked.groupBy("dataset").agg(
        F.count("token").alias("tokens"),
        F.count_if(F.coalesce("is_en", F.lit(False))).alias("en_hits"),
        F.count_if(F.coalesce("is_es", F.lit(False))).alias("es_hits"),
        F.count_if(F.col("is_en").isNotNull()).alias("removed"),
    )
    return agg.withColumn("share_removed", F.try_divide(F.col("removed").cast("double"), F.col("tokens").cast("double")))


# Check queries: the same results stated in SQL, for DuckDB over the same tables.
_CLEAN = duckdb_clean_tokens("text")
_STOP = "(SELECT DISTINCT word AS token FROM stop_words)"

HASHTAG_FREQUENCY_SQL = """
SELECT dataset, h.text AS hashtag, CAST(count(*) AS BIGINT) AS n
FROM (SELECT dataset, unnest(entities.hashtags) AS h FROM tweets)
WHERE h.text IS NOT NULL GROUP BY ALL
"""

TERM_FREQUENCY_SQL = f"""
SELECT dataset, token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT dataset, unnest({_CLEAN}) AS token FROM tweets)
WHERE token NOT IN (SELECT token FROM {_STOP}) GROUP BY ALL
"""

TOP_HASHTAGS_SQL = f"""
SELECT dataset, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, hashtag) AS rank
  FROM ({HASHTAG_FREQUENCY_SQL})) WHERE rank <= 10
"""

TOP_TERMS_SQL = f"""
SELECT dataset, CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, token) AS rank
  FROM ({TERM_FREQUENCY_SQL})) WHERE rank <= 20
"""

STOP_WORD_SHARE_SQL = f"""
WITH tok AS (SELECT dataset, unnest({_CLEAN}) AS token FROM tweets),
m AS (SELECT word AS token, bool_or(lang = 'en') AS is_en, bool_or(lang = 'es') AS is_es FROM stop_words GROUP BY word),
c AS (SELECT dataset, CAST(count(*) AS BIGINT) AS tokens,
        CAST(count(*) FILTER (WHERE m.is_en) AS BIGINT) AS en_hits,
        CAST(count(*) FILTER (WHERE m.is_es) AS BIGINT) AS es_hits,
        CAST(count(m.token) AS BIGINT) AS removed
      FROM tok LEFT JOIN m USING (token) GROUP BY dataset)
SELECT d.dataset, coalesce(tokens, 0) AS tokens, coalesce(en_hits, 0) AS en_hits,
       coalesce(es_hits, 0) AS es_hits, coalesce(removed, 0) AS removed,
       CASE WHEN coalesce(tokens, 0) = 0 THEN NULL ELSE removed / tokens::DOUBLE END AS share_removed
FROM (SELECT DISTINCT dataset FROM tweets) d LEFT JOIN c USING (dataset)
"""

_LATEST = "(SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1)"
_CONTENT = f"(SELECT * FROM (SELECT tweet_id, dataset, unnest({_CLEAN}) AS token FROM __src__) WHERE token NOT IN (SELECT token FROM {_STOP}))"

HASHTAG_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT tweet_id, dataset,
                  list_distinct(list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda x: x IS NOT NULL)) AS tags
           FROM {_LATEST}),
e AS (SELECT tweet_id, dataset, unnest(tags) AS tag FROM t)
SELECT a.dataset, a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS posts
FROM e a JOIN e b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
GROUP BY ALL
"""

MENTION_FREQUENCY_SQL = f"""
SELECT dataset, m.id AS user_id, min(m.screen_name) AS screen_name, CAST(count(*) AS BIGINT) AS mentions,
       CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts
FROM (SELECT dataset, tweet_id, unnest(entities.user_mentions) AS m FROM {_LATEST})
WHERE m.id IS NOT NULL GROUP BY dataset, m.id
"""

URL_DOMAIN_FREQUENCY_SQL = f"""
SELECT dataset, lower(regexp_replace(regexp_extract(u, '://([^/?#]*)', 1), ':[0-9]*$', '')) AS domain,
       CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts
FROM (SELECT dataset, tweet_id, unnest(entities.urls).expanded_url AS u FROM {_LATEST})
WHERE u IS NOT NULL AND contains(u, '://') GROUP BY ALL
"""

BIGRAM_FREQUENCY_SQL = f"""
WITH s AS (SELECT list(token) AS stop FROM {_STOP}),
t AS (SELECT dataset, list_filter({_CLEAN}, lambda x: NOT list_contains(s.stop, x)) AS toks FROM tweets CROSS JOIN s),
p AS (SELECT dataset, unnest(toks[1:len(toks) - 1]) AS first, unnest(toks[2:]) AS second FROM t WHERE len(toks) >= 2)
SELECT dataset, first, second, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY ALL
"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
SELECT dataset, token, CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts, CAST(count(*) AS BIGINT) AS n
FROM {_CONTENT.replace('__src__', _LATEST)} GROUP BY dataset, token
"""

TFIDF_DISTINCTIVE_TERMS_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
tot AS (SELECT dataset, sum(n) AS s FROM tf GROUP BY dataset),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
d AS (SELECT count(DISTINCT dataset) AS d FROM tf),
sc AS (SELECT tf.dataset, tf.token, tf.n, (tf.n / tot.s) * ln(d.d / df.df) AS score
       FROM tf JOIN tot USING (dataset) JOIN df USING (token) CROSS JOIN d)
SELECT dataset, CAST(rank AS INTEGER) AS rank, token, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY score DESC, token) AS rank FROM sc) WHERE rank <= 20
"""

TOPIC_TERM_LOG_ODDS_SQL = f"""
WITH tf AS (SELECT d.topic, f.token, f.n FROM ({TERM_FREQUENCY_SQL}) f JOIN datasets d USING (dataset)),
pt AS (SELECT topic, token, sum(n) AS a FROM tf GROUP BY ALL),
tt AS (SELECT topic, sum(a) AS ta FROM pt GROUP BY topic),
kt AS (SELECT token, sum(a) AS ka FROM pt GROUP BY token),
g AS (SELECT sum(ta) AS ga FROM tt)
SELECT topic, token, CAST(a AS BIGINT) AS a, CAST(ka - a AS BIGINT) AS b,
       ln((a + 0.5) / (ta - a + 0.5)) - ln((ka - a + 0.5) / ((ga - ta) - (ka - a) + 0.5)) AS log_odds
FROM (SELECT tt.topic, kt.token, coalesce(pt.a, 0) AS a, ta, ka, ga
      FROM kt CROSS JOIN tt CROSS JOIN g LEFT JOIN pt ON pt.topic = tt.topic AND pt.token = kt.token WHERE ka >= 20)
"""

TERM_TREND_BY_DATE_SQL = f"""
WITH tf AS (SELECT d.topic, d.collected_on, f.dataset, f.token, f.n FROM ({TERM_FREQUENCY_SQL}) f JOIN datasets d USING (dataset)),
tot AS (SELECT dataset, sum(n) AS s FROM tf GROUP BY dataset),
cur AS (SELECT tf.*, tf.n / tot.s AS share FROM tf JOIN tot USING (dataset)),
dates AS (SELECT topic, collected_on, lag(collected_on) OVER (PARTITION BY topic ORDER BY collected_on) AS prev_on
          FROM (SELECT DISTINCT topic, collected_on FROM datasets))
SELECT c.topic, c.collected_on, c.token, c.n, c.share,
       CASE WHEN dt.prev_on IS NULL THEN NULL ELSE coalesce(p.share, 0.0) END AS prev_share
FROM cur c JOIN dates dt USING (topic, collected_on)
LEFT JOIN cur p ON p.topic = c.topic AND p.collected_on = dt.prev_on AND p.token = c.token
"""

HASHTAG_CASE_VARIANTS_SQL = f"""
WITH c AS (SELECT hashtag, sum(n) AS n FROM ({HASHTAG_FREQUENCY_SQL}) GROUP BY hashtag),
f AS (SELECT lower(hashtag) AS folded, hashtag, CAST(n AS BIGINT) AS n,
             CAST(count(*) OVER (PARTITION BY lower(hashtag)) AS INTEGER) AS spellings FROM c)
SELECT folded, hashtag, n, spellings FROM f WHERE spellings >= 2
"""

NON_ASCII_CHAR_FREQUENCY_SQL = f"""
SELECT dataset, token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT dataset, unnest({_CLEAN}) AS token FROM tweets)
WHERE length(token) = 1 AND unicode(token) > 127 GROUP BY ALL
"""

TOKEN_CLASS_COUNTS_SQL = f"""
SELECT dataset, {duckdb_token_class('token')} AS class, CAST(count(*) AS BIGINT) AS n
FROM (SELECT dataset, unnest({duckdb_raw_tokens('text')}) AS token FROM tweets) GROUP BY ALL
"""
