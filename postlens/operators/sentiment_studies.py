"""Studies on top of the lexicon counts: real changes over time, and words that the lexicon lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.posts import is_repost_text
from postlens.functions.scores import log_positive_share
from postlens.functions.tokens import clean_tokens
from postlens.operators.dedupe import latest_copies
from postlens.operators.sentiment import _CLEAN, _KEPT, _LATEST, _MARKS
from postlens.session import checkpoint_root, shared_dir
from postlens.sources.files import materialize
from postlens.sources.wordlists import bounded_broadcast, inline_words, lexicon_marks, stop_entries


def sentiment_change_by_date(tweets: DataFrame, lexicon: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each dataset's score, its standard error and the change since the topic's previous collection.

    The error treats accounts, not tokens, as the units that were drawn, so
    a few accounts that post a lot make it large.
    """
    checkpoint_root(tweets.sparkSession)
    text = F.when(~is_repost_text("text"), F.col("text"))
    tokens = tweets.select("dataset", F.col("user.id").alias("user_id"), F.explode_outer(clean_tokens(text)).alias("token"))
    marked = tokens.join(bounded_broadcast(lexicon_marks(lexicon)), "token", "left")
    accounts = marked.groupBy("dataset", "user_id").agg(F.count_if(F.coalesce("is_pos", F.lit(False))).alias("p"), F.count("token").alias("t")).checkpoint()
    sums = accounts.groupBy("dataset").agg(F.sum("p").alias("all_p"), F.sum("t").alias("all_t"), F.count_if(F.col("t") > 0).alias("m"))
    rest = F.col("p") - F.try_divide(F.col("t") * F.col("all_p"), F.col("all_t"))
    spread = accounts.join(bounded_broadcast(sums), "dataset").groupBy("dataset", "all_p", "all_t", "m").agg(F.sum(rest * rest).alias("squares"))
    error = F.sqrt(F.try_divide(F.col("m") * F.col("squares"), F.col("m") - 1)) / F.when(F.col("all_p") > 0, F.col("all_p"))
    scored = datasets.select("dataset", "topic", "collected_on").join(spread, "dataset").select(
        "dataset", "topic", "collected_on", log_positive_share(F.col("all_p"), F.col("all_t")).alias("score"), F.when(F.col("m") > 1, error).alias("std_error")
    )
    earlier = Window.partitionBy("topic").orderBy(F.unix_date("collected_on")).rangeBetween(Window.unboundedPreceding, -1)
    before = F.last(F.struct("score", "std_error")).over(earlier)
    out = scored.withColumn("before", before).withColumn("change", F.col("score") - F.col("before.score"))
    root = F.sqrt(F.col("std_error") * F.col("std_error") + F.col("before.std_error") * F.col("before.std_error"))
    return out.withColumn("z", F.try_divide(F.col("change"), root)).drop("before")


def _leaning_posts(posts: DataFrame, marks: DataFrame) -> DataFrame:
    """``(leaning, words)``: positive less negative tokens of each post, and its different tokens that are neither."""
    positive, negative = (inline_words(marks.where(polarity)) for polarity in ("is_pos", "is_neg"))
    if positive is not None and negative is not None:
        # The explode keeps the optimizer from tokenizing a text for each use of its tokens.
        tokens = posts.select(F.explode(F.array(clean_tokens("text"))).alias("tokens"))
        hits = [F.size(F.filter("tokens", lambda t: t.isin(words))) for words in (positive, negative)]
        other = F.filter("tokens", lambda t: ~t.isin(sorted({*positive, *negative})))
        return tokens.select((hits[0] - hits[1]).alias("leaning"), F.array_distinct(other).alias("words"))
    # A longer list is joined, and the tokens of each post are gathered again.
    tokens = posts.select("tweet_id", F.explode(clean_tokens("text")).alias("token"))
    marked = tokens.join(bounded_broadcast(marks), "token", "left")
    listed = {c: F.coalesce(c, F.lit(False)) for c in ("is_pos", "is_neg")}
    leaning = F.count_if(listed["is_pos"]) - F.count_if(listed["is_neg"])
    other = F.when(~listed["is_pos"] & ~listed["is_neg"], F.col("token"))
    return marked.groupBy("tweet_id").agg(leaning.alias("leaning"), F.collect_set(other).alias("words"))


def suggest_lexicon_words(tweets: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Words outside the lists, with how much more often they stand in positive than in negative posts.

    ``score`` is a smoothed log ratio and ``z`` that ratio over its standard
    error, which is large for words that are rare.
    """
    posts = latest_copies(tweets, ["text"]).where(~is_repost_text("text"))
    per_post = _leaning_posts(posts, lexicon_marks(lexicon)).where("leaning <> 0")
    # The word null stands for every post once.
    words = per_post.select("leaning", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("token"))
    counts = words.groupBy("token").agg(F.count_if(F.col("leaning") > 0).alias("in_positive"), F.count_if(F.col("leaning") < 0).alias("in_negative"))
    # Stored, as the numbers of posts and the words are both read from it.
    counts = materialize(counts, shared_dir(tweets.sparkSession, "leaning-words"))
    positive, negative = (counts.where("token IS NULL").select(c).scalar() for c in ("in_positive", "in_negative"))
    found = counts.where("token IS NOT NULL").join(bounded_broadcast(stop_entries(stop_words)), "token", "left_anti")
    a, b = F.col("in_positive") + 0.5, F.col("in_negative") + 0.5
    scored = found.withColumn("score", F.log(a / (positive + 0.5)) - F.log(b / (negative + 0.5)))
    return scored.withColumn("z", F.col("score") / F.sqrt(1 / a + 1 / b))


# Check queries: the same results stated in SQL, for DuckDB over the same tables.
SENTIMENT_CHANGE_BY_DATE_SQL = f"""
WITH tok AS (SELECT dataset, user.id AS u, unnest({_CLEAN}) AS token FROM {_KEPT}),
a AS (SELECT dataset, u, count(*) FILTER (WHERE m.is_pos) AS p, count(*) AS t FROM tok LEFT JOIN {_MARKS} m USING (token) GROUP BY ALL),
s AS (SELECT dataset, sum(p) AS sp, sum(t) AS st, count(*) AS m FROM a GROUP BY dataset),
e AS (SELECT dataset, CASE WHEN m > 1 AND sp > 0 THEN sqrt(m / (m - 1)::DOUBLE * sum((p - t * sp / st::DOUBLE) ** 2)) / sp END AS std_error
      FROM a JOIN s USING (dataset) GROUP BY dataset, m, sp, st),
r AS (SELECT d.dataset, d.topic, d.collected_on, ln(coalesce(sp, 0) + 0.5) - ln(coalesce(st, 0) + 0.5) AS score, std_error
      FROM datasets d LEFT JOIN s USING (dataset) LEFT JOIN e USING (dataset) WHERE d.dataset IN (SELECT dataset FROM tweets)),
l AS (SELECT *, lag(score) OVER w AS score_before, lag(std_error) OVER w AS error_before FROM r WINDOW w AS (PARTITION BY topic ORDER BY collected_on))
SELECT dataset, topic, collected_on, score, std_error, score - score_before AS change,
       (score - score_before) / nullif(sqrt(std_error ** 2 + error_before ** 2), 0) AS z FROM l
"""

SUGGEST_LEXICON_WORDS_SQL = f"""
WITH tok AS (SELECT tweet_id, unnest({_CLEAN}) AS token FROM {_LATEST} WHERE NOT starts_with(text, 'RT')),
m AS (SELECT tweet_id, token, coalesce(is_pos, false) AS pos, coalesce(is_neg, false) AS neg FROM tok LEFT JOIN {_MARKS} k USING (token)),
p AS (SELECT tweet_id, sum(pos::INT) - sum(neg::INT) AS leaning FROM m GROUP BY tweet_id HAVING sum(pos::INT) <> sum(neg::INT)),
n AS (SELECT count(*) FILTER (WHERE leaning > 0) AS p, count(*) FILTER (WHERE leaning < 0) AS n FROM p),
c AS (SELECT token, count(DISTINCT tweet_id) FILTER (WHERE leaning > 0) AS in_positive, count(DISTINCT tweet_id) FILTER (WHERE leaning < 0) AS in_negative
      FROM m JOIN p USING (tweet_id) WHERE NOT pos AND NOT neg AND token NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY token),
s AS (SELECT token, in_positive, in_negative, ln((in_positive + 0.5) / (n.p + 0.5)) - ln((in_negative + 0.5) / (n.n + 0.5)) AS score FROM c, n)
SELECT *, score / sqrt(1 / (in_positive + 0.5) + 1 / (in_negative + 0.5)) AS z FROM s
"""
