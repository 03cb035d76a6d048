"""A sentiment classifier learned from consensus labels (Spark ML).

Features are computed from each post's text alone: counts of cleaned tokens
that are positive-only, negative-only and both-polarity lexicon words, the
number of cleaned tokens and of exclamation marks.  A multinomial logistic
regression is trained on labelled posts whose id is not held out
(``tweet_id % 5 != 0``) and predicts every distinct non-repost post.
Training is a distributed tree aggregation over the labelled rows; scoring
is a per-row transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import is_repost_text
from postlens.functions.tokens import clean_tokens
from postlens.operators.dedupe import latest_copies
from postlens.operators.labels import label_consensus
from postlens.sources.wordlists import bounded_broadcast, lexicon_marks

CLASSES = ["positive", "negative", "neutral"]
FEATURES = ["pos_only", "neg_only", "both", "tokens", "exclamations"]


def held_out(tweet_id) -> F.Column:
    return tweet_id % 5 == 0


def post_features(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct non-repost post: ``tweet_id`` and the numeric text features."""
    posts = latest_copies(tweets, ["text"]).where(~is_repost_text("text"))
    toks = posts.select("tweet_id", F.explode_outer(clean_tokens("text")).alias("token"))
    marked = toks.join(bounded_broadcast(lexicon_marks(lexicon)), "token", "left")
    p, n = F.coalesce("is_pos", F.lit(False)), F.coalesce("is_neg", F.lit(False))
    counts = marked.groupBy("tweet_id").agg(
        F.count_if(p & ~n).alias("pos_only"),
        F.count_if(n & ~p).alias("neg_only"),
        F.count_if(p & n).alias("both"),
        F.count("token").alias("tokens"),
    )
    bangs = posts.select("tweet_id", (F.length("text") - F.length(F.regexp_replace("text", "!", ""))).alias("exclamations"))
    out = counts.join(bangs, "tweet_id")
    return out.select("tweet_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES])


def _labelled(tweet_labels: DataFrame) -> DataFrame:
    lab = label_consensus(tweet_labels).where(F.col("label").isNotNull())
    idx = F.when(F.col("label") == "positive", 0.0).when(F.col("label") == "negative", 1.0).otherwise(2.0)
    return lab.select("tweet_id", "label", idx.alias("y"))


def train(features: DataFrame, tweet_labels: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled, not held-out posts (deterministic for given rows)."""
    rows = features.join(_labelled(tweet_labels), "tweet_id").where(~held_out(F.col("tweet_id")))
    lr = LogisticRegression(featuresCol="f", labelCol="y", family="multinomial", regParam=0.01, maxIter=200)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="f"), lr])
    return pipe.fit(rows)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(tweet_id, predicted, p_positive, p_negative, p_neutral)`` for every featured post."""
    scored = model.transform(features).select("tweet_id", vector_to_array("probability").alias("p"), "prediction")
    names = F.array(*[F.lit(c) for c in CLASSES])
    return scored.select(
        "tweet_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        *[F.col("p")[i].alias("p_" + c) for i, c in enumerate(CLASSES)],
    )


def evaluate(predictions: DataFrame, tweet_labels: DataFrame) -> DataFrame:
    """Per class on held-out labelled posts: support, precision, recall and overall accuracy."""
    from pyspark.sql import Window

    rows = predictions.join(_labelled(tweet_labels), "tweet_id").where(held_out(F.col("tweet_id")))
    classes = predictions.sparkSession.createDataFrame([(c,) for c in CLASSES], "class STRING")
    support = rows.groupBy(F.col("label").alias("class")).agg(
        F.count("*").alias("support"), F.count_if(F.col("label") == F.col("predicted")).alias("hit")
    )
    predicted = rows.groupBy(F.col("predicted").alias("class")).agg(
        F.count("*").alias("made"), F.count_if(F.col("label") == F.col("predicted")).alias("right")
    )
    out = classes.join(support, "class", "left").join(predicted, "class", "left").fillna(0, ["support", "hit", "made", "right"])
    everything = Window.partitionBy()
    return out.select(
        "class",
        F.col("support").cast("bigint"),
        F.try_divide(F.col("right").cast("double"), F.col("made").cast("double")).alias("precision"),
        F.try_divide(F.col("hit").cast("double"), F.col("support").cast("double")).alias("recall"),
        (F.sum("hit").over(everything) / F.sum("support").over(everything)).alias("accuracy"),
    )
