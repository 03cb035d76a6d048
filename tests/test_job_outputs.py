"""Jobs write the side outputs their users rely on, and these agree with the returned rows."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postlens.plans import jobs
from postlens.session import shared_dir


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_validate_writes_quarantine_and_rule_summary(spark, odd):
    out = shared_dir(spark, "validate")
    failing = jobs.validate_tweets(spark, odd, out)
    summary = {r["rule"]: r["rows"] for r in spark.read.parquet(out + "/summary").collect()}
    per_rule = failing.select(F.explode("issues").alias("rule")).groupBy("rule").count().collect()
    assert summary == {r["rule"]: r["count"] for r in per_rule}
    assert spark.read.parquet(out + "/quarantine").count() == failing.count() > 0


def test_ingest_writes_posts_by_dataset_and_quarantine(spark, odd):
    out = shared_dir(spark, "ingest")
    posts = jobs.ingest_tweet_lines(spark, odd, out)
    n = posts.count()
    folders = [d for d in os.listdir(_local(out + "/posts")) if d.startswith("dataset=")]
    assert len(folders) == posts.select("dataset").distinct().count()
    bad = spark.read.parquet(out + "/quarantine")
    assert bad.count() == jobs.quarantine_bad_lines(spark, odd).count()
    # A rerun into the same folder replaces the post table instead of adding to it.
    again = jobs.ingest_tweet_lines(spark, odd, out)
    assert again.count() == n


def test_classifier_saves_model_and_report(spark, sf001):
    out = shared_dir(spark, "classifier")
    preds = jobs.train_sentiment_classifier(spark, sf001, out)
    model = PipelineModel.load(out + "/model")
    assert len(model.stages) == 2
    report = spark.read.parquet(out + "/held_out_report")
    assert sorted(r["class"] for r in report.collect()) == ["negative", "neutral", "positive"]
    assert preds.count() > 0
