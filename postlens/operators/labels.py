"""Human sentiment labels: consensus, annotator agreement, lexicon agreement.

Votes are counted per post with three conditional counts, so the consensus
and the leave-one-out consensus are column arithmetic, not per-group lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_VALUES = ["positive", "negative", "neutral"]


def valid_label(label: Column) -> Column:
    """The label trimmed of white space and lowercased, or NULL if not a known value."""
    v = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    return F.when(v.isin(*LABEL_VALUES), v)


def _mode(counts: dict[str, Column]) -> tuple[Column, Column]:
    """The value with most votes (NULL on a tie for most or no votes) and its vote count."""
    top = F.greatest(*counts.values())
    winners = sum((F.when(c == top, 1).otherwise(0) for c in counts.values()), F.lit(0))
    label = None
    for name, c in counts.items():
        label = F.when(c == top, F.lit(name)) if label is None else label.when(c == top, F.lit(name))
    return F.when((top > 0) & (winners == 1), label), top


def _valid_labels(tweet_labels: DataFrame) -> DataFrame:
    return tweet_labels.select("label_id", "tweet_id", "annotator", valid_label(F.col("label")).alias("v")).where(
        F.col("v").isNotNull()
    )


def _vote_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tweet_id").agg(*[F.count_if(F.col("v") == x).alias("c_" + x) for x in LABEL_VALUES])


def label_consensus(tweet_labels: DataFrame) -> DataFrame:
    """One consensus label per labelled post: votes, the majority label and its agreement."""
    counts = _vote_counts(_valid_labels(tweet_labels))
    label, top = _mode({x: F.col("c_" + x) for x in LABEL_VALUES})
    votes = sum((F.col("c_" + x) for x in LABEL_VALUES), F.lit(0))
    out = counts.select("tweet_id", votes.alias("votes"), label.alias("label"), top.alias("top"))
    return out.select(
        "tweet_id",
        F.col("votes").cast("bigint"),
        "label",
        F.when(F.col("label").isNotNull(), F.col("top") / F.col("votes")).alias("agreement"),
    )


def annotator_agreement(tweet_labels: DataFrame) -> DataFrame:
    """Per annotator: how often a label matches the consensus of the other labels on that post."""
    valid = _valid_labels(tweet_labels)
    joined = valid.join(_vote_counts(valid), "tweet_id")
    others = {x: F.col("c_" + x) - F.when(F.col("v") == x, 1).otherwise(0) for x in LABEL_VALUES}
    loo, _ = _mode(others)
    rows = joined.select("annotator", "v", loo.alias("loo"))
    agg = rows.groupBy("annotator").agg(
        F.count("*").alias("labels"),
        F.count("loo").alias("compared"),
        F.count_if(F.col("loo") == F.col("v")).alias("agree"),
    )
    return agg.withColumn("rate", F.try_divide(F.col("agree").cast("double"), F.col("compared").cast("double")))


def predicted_label(positive: Column, negative: Column) -> Column:
    """The lexicon rule: more positive hits is positive, more negative is negative, else neutral."""
    return F.when(positive > negative, "positive").when(negative > positive, "negative").otherwise("neutral")


def lexicon_label_agreement(tweets: DataFrame, lexicon: DataFrame, tweet_labels: DataFrame) -> DataFrame:
    """Confusion table of human consensus labels against the lexicon rule."""
    from pyspark.sql import Window

    from postlens.operators.sentiment import sentiment_per_post

    consensus = label_consensus(tweet_labels).where(F.col("label").isNotNull()).select("tweet_id", "label")
    scored = sentiment_per_post(tweets, lexicon).select(
        "tweet_id", predicted_label(F.col("positive"), F.col("negative")).alias("predicted")
    )
    counts = consensus.join(scored, "tweet_id").groupBy("label", "predicted").agg(F.count("*").alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_VALID_SQL = f"""(SELECT label_id, tweet_id, annotator, lower(trim(label, {_WS})) AS v FROM tweet_labels
  WHERE lower(trim(label, {_WS})) IN ('positive', 'negative', 'neutral'))"""

LABEL_CONSENSUS_SQL = f"""
WITH c AS (SELECT tweet_id, count(*) FILTER (WHERE v = 'positive') AS p,
                  count(*) FILTER (WHERE v = 'negative') AS n, count(*) FILTER (WHERE v = 'neutral') AS u
           FROM {_VALID_SQL} GROUP BY tweet_id),
m AS (SELECT *, greatest(p, n, u) AS top,
             (CASE WHEN p = greatest(p, n, u) THEN 1 ELSE 0 END + CASE WHEN n = greatest(p, n, u) THEN 1 ELSE 0 END
              + CASE WHEN u = greatest(p, n, u) THEN 1 ELSE 0 END) AS winners FROM c)
SELECT tweet_id, CAST(p + n + u AS BIGINT) AS votes,
       CASE WHEN winners = 1 THEN CASE WHEN p = top THEN 'positive' WHEN n = top THEN 'negative' ELSE 'neutral' END END AS label,
       CASE WHEN winners = 1 THEN top / (p + n + u)::DOUBLE END AS agreement
FROM m
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH v AS {_VALID_SQL},
c AS (SELECT tweet_id, count(*) FILTER (WHERE v = 'positive') AS p, count(*) FILTER (WHERE v = 'negative') AS n,
             count(*) FILTER (WHERE v = 'neutral') AS u FROM v GROUP BY tweet_id),
o AS (SELECT v.annotator, v.v, c.p - (v.v = 'positive')::INT AS p, c.n - (v.v = 'negative')::INT AS n,
             c.u - (v.v = 'neutral')::INT AS u FROM v JOIN c USING (tweet_id)),
m AS (SELECT annotator, v, greatest(p, n, u) AS top,
             (p = greatest(p, n, u))::INT + (n = greatest(p, n, u))::INT + (u = greatest(p, n, u))::INT AS winners,
             CASE WHEN p = greatest(p, n, u) THEN 'positive' WHEN n = greatest(p, n, u) THEN 'negative' ELSE 'neutral' END AS lab
      FROM o),
l AS (SELECT annotator, v, CASE WHEN top > 0 AND winners = 1 THEN lab END AS loo FROM m)
SELECT annotator, CAST(count(*) AS BIGINT) AS labels, CAST(count(loo) AS BIGINT) AS compared,
       CAST(count(*) FILTER (WHERE loo = v) AS BIGINT) AS agree,
       CASE WHEN count(loo) = 0 THEN NULL ELSE count(*) FILTER (WHERE loo = v) / count(loo)::DOUBLE END AS rate
FROM l GROUP BY annotator
"""


def _lexicon_label_agreement_sql() -> str:
    from postlens.operators.sentiment import SENTIMENT_PER_POST_SQL

    return f"""
WITH c AS ({LABEL_CONSENSUS_SQL}), s AS ({SENTIMENT_PER_POST_SQL}),
j AS (SELECT c.label, CASE WHEN s.positive > s.negative THEN 'positive' WHEN s.negative > s.positive THEN 'negative'
                           ELSE 'neutral' END AS predicted
      FROM c JOIN s USING (tweet_id) WHERE c.label IS NOT NULL)
SELECT label, predicted, CAST(count(*) AS BIGINT) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM j GROUP BY ALL
"""


LEXICON_LABEL_AGREEMENT_SQL = _lexicon_label_agreement_sql()
