"""Learned models: classifier evaluation consistency, embedding coverage, cluster quality."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens.operators import classifier, semantics
from postlens.operators.sentiment import sentiment_per_post
from postlens.plans import jobs
from postlens.sources.tables import Tables


def test_classifier_predicts_every_post_with_probabilities(spark, sf01):
    t = Tables(spark, sf01)
    preds = jobs.train_sentiment_classifier(spark, sf01)
    ids = sentiment_per_post(t.tweets, t.lexicon).select("tweet_id")
    assert preds.count() == ids.count()
    assert preds.join(ids, "tweet_id", "left_anti").count() == 0
    for r in preds.collect():
        p = [r["p_positive"], r["p_negative"], r["p_neutral"]]
        assert all(0.0 <= x <= 1.0 for x in p) and math.isclose(sum(p), 1.0, abs_tol=1e-9)
        assert r["predicted"] == classifier.CLASSES[p.index(max(p))]
    again = jobs.train_sentiment_classifier(spark, sf01)
    assert again.orderBy("tweet_id").collect() == preds.orderBy("tweet_id").collect()


def test_classifier_evaluation_follows_predictions(spark, sf01):
    t = Tables(spark, sf01)
    preds = jobs.train_sentiment_classifier(spark, sf01)
    report = {r["class"]: r for r in classifier.evaluate(preds, t.tweet_labels).collect()}
    held = preds.join(classifier._labelled(t.tweet_labels), "tweet_id").where(F.col("tweet_id") % 5 == 0).collect()
    right = sum(1 for r in held if r["label"] == r["predicted"])
    for c in classifier.CLASSES:
        assert report[c]["support"] == sum(1 for r in held if r["label"] == c)
        assert math.isclose(report[c]["accuracy"], right / len(held))


def test_embeddings_cover_frequent_terms(spark, sf01):
    t = Tables(spark, sf01)
    emb = semantics.term_embeddings(t.tweets, t.stop_words, size=16).cache()
    rows = emb.collect()
    terms = semantics.content_token_lists(t.tweets, t.stop_words, reposts=True).select(F.explode("terms").alias("token"))
    assert {r["token"]: r["n"] for r in rows} == {r["token"]: r["count"] for r in terms.groupBy("token").count().collect()}
    assert all(len(r["vector"]) == 16 and all(math.isfinite(x) for x in r["vector"]) for r in rows)
    assert semantics.nearest_terms(emb, rows[0]["token"], 3).count() == 3


def test_terms_with_equal_contexts_are_nearest(spark, sf001):
    # Posts made up for the test: cats and dogs do the same things, cars do others.
    texts = [f"{pet} {act} {place}" for pet in ("cat", "dog") for act in ("sleeps", "eats", "barks") for place in ("garden", "basket")]
    texts += [f"{car} {act} {place}" for car in ("truck", "taxi") for act in ("drives", "stops", "honks") for place in ("street", "garage")]
    posts = spark.createDataFrame([(i, "d", x, datetime.datetime(2024, 3, 1)) for i, x in enumerate(texts)], "tweet_id LONG, dataset STRING, text STRING, collected_at TIMESTAMP")
    found = semantics.term_embeddings(posts, Tables(spark, sf001).stop_words).cache()
    assert semantics.nearest_terms(found, "cat", 1).first()["token"] == "dog"
    assert semantics.nearest_terms(found, "taxi", 1).first()["token"] == "truck"


def test_clusters_beat_largest_topic_share(spark, sf01):
    t = Tables(spark, sf01)
    clusters = semantics.topic_clusters(t.tweets, t.stop_words, k=8)
    topics = clusters.join(t.datasets.select("dataset", "topic"), "dataset")
    total = topics.count()
    largest = topics.groupBy("topic").count().agg(F.max("count")).first()[0] / total
    per = topics.groupBy("cluster", "topic").count()
    best = per.withColumn("m", F.max("count").over(Window.partitionBy("cluster"))).where(F.col("m") == F.col("count"))
    purity = best.dropDuplicates(["cluster"]).agg(F.sum("m")).first()[0] / total
    assert clusters.select("cluster").distinct().count() <= 8
    assert purity > largest
