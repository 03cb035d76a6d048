"""File sinks keep rank order and quoting; the one-pass bundle equals the single analyses."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from postlens.operators import frequency, sentiment
from postlens.plans import jobs
from postlens.plans.bundle import EXPORT_RESULT_BUNDLE_SQL
from postlens.session import shared_dir
from postlens.sources import files


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _csv_rows(folder: str) -> list[list[str]]:
    parts = sorted(glob.glob(os.path.join(_local(folder), "part-*.csv")))
    assert len(parts) == 1, parts
    with open(parts[0], newline="", encoding="utf-8") as fh:
        return list(csv.reader(fh))


def test_ranked_csv_order_and_quoting(spark):
    df = spark.createDataFrame(
        [("d1", "1,000", 3), ("d1", " < x ", 3), ("d1", 'say "hi"', 5), ("d1", "b", 1), ("d2", "Elección", 2)],
        "dataset STRING, token STRING, n BIGINT",
    )
    out = shared_dir(spark, "csv-test")
    files.write_ranked_csv(df, out, ["dataset"], [F.desc("n"), F.asc("token")])
    rows = _csv_rows(out + "/dataset=d1")
    assert rows == [['say "hi"', "5"], [" < x ", "3"], ["1,000", "3"], ["b", "1"]]
    back = files.read_csv(spark, out, "token STRING, n BIGINT, dataset STRING")
    assert sorted(map(tuple, back.select("dataset", "token", "n").collect())) == sorted(map(tuple, df.collect()))


def test_report_text_lines(spark, sf001):
    out = shared_dir(spark, "report-test")
    totals = jobs.sentiment_totals(spark, sf001, out)
    first = totals.orderBy("dataset").first()
    report = glob.glob(os.path.join(_local(out), "report", f"dataset={first['dataset']}", "part-*.txt"))
    assert len(report) == 1
    with open(report[0], encoding="utf-8") as fh:
        lines = fh.read().split("\n")
    assert lines[0] == f"POSITIVE TOKENS: {first['positive']}"
    assert lines[1] == f"NEGATIVE TOKENS: {first['negative']}"
    assert lines[2] == f"TOTAL TOKENS: {first['total']}"
    assert lines[3] == ""
    assert lines[4].startswith("SENTIMENT SCORE: ")
    assert abs(float(lines[4].split(": ")[1]) - first["log_positive_share"]) < 1e-10


def test_hashtag_sink_files_match_table(spark, sf001):
    out = shared_dir(spark, "hashtags")
    table = jobs.hashtag_frequency(spark, sf001, out)
    for row in table.select("dataset").distinct().collect():
        rows = _csv_rows(f"{out}/csv/dataset={row['dataset']}")
        counts = [int(r[1]) for r in rows]
        assert counts == sorted(counts, reverse=True)
        expected = table.where(F.col("dataset") == row["dataset"]).orderBy(F.desc("n"), "hashtag").collect()
        assert [(r[0], int(r[1])) for r in rows] == [(e["hashtag"], e["n"]) for e in expected]


def test_bundle_rows_written(spark, sf01):
    assert_same_rows(jobs.export_result_bundle(spark, sf01), EXPORT_RESULT_BUNDLE_SQL, sf01)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("hashtag_frequency", frequency.HASHTAG_FREQUENCY_SQL),
        ("term_frequency", frequency.TERM_FREQUENCY_SQL),
        ("sentiment_totals", sentiment.SENTIMENT_TOTALS_SQL),
        ("sentiment_keyword_rank", sentiment.SENTIMENT_KEYWORD_RANK_SQL),
        ("hourly_sentiment", sentiment.HOURLY_SENTIMENT_SQL),
    ],
)
def test_bundle_tables_equal_single_analyses(spark, odd, name, sql):
    out = shared_dir(spark, "bundle")
    jobs.export_result_bundle(spark, odd, out)
    assert_same_rows(spark.read.parquet(f"{out}/_tables/{name}"), sql, odd)


def test_frequency_csv_roundtrip(spark, odd):
    assert_same_rows(jobs.frequency_csv_roundtrip(spark, odd), frequency.TERM_FREQUENCY_SQL, odd)


def test_large_results_split_into_ordered_parts(spark):
    rows = [("d1", f"t{i:03d}", i % 7) for i in range(300)] + [("d2", f"u{i:03d}", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "dataset STRING, token STRING, n BIGINT")
    out = shared_dir(spark, "csv-split")
    # Keep the partitions apart that would be joined for being small.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_ranked_csv(df, out, ["dataset"], [F.desc("n"), F.asc("token")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for d in ["d1", "d2"]:
        parts = sorted(glob.glob(os.path.join(_local(out), f"dataset={d}", "part-*.csv")))
        assert len(parts) > 1
        got = []
        for p in parts:
            with open(p, newline="", encoding="utf-8") as fh:
                got += [(r[0], int(r[1])) for r in csv.reader(fh)]
        want = sorted(((t, n) for ds, t, n in rows if ds == d), key=lambda x: (-x[1], x[0]))
        assert got == want
