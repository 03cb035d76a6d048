"""Reading JSON-lines feed files directly matches parsing the same lines from the table."""

from __future__ import annotations

import os

from helpers import rows_of
from postlens.operators.ingest import ingest_tweet_lines, quarantine_bad_lines
from postlens.session import shared_dir
from postlens.sources.feed import read_feed_files
from postlens.sources.tables import read_table
from postlens.sources.wordlists import read_word_files


def _write_feed(spark, tables_dir: str) -> str:
    """Write each feed file of tweet_lines as a JSON-lines file, lines in order."""
    root = shared_dir(spark, "feed-files").removeprefix("file:")
    lines = read_table(spark, tables_dir, "tweet_lines").orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    return root


def test_feed_files_match_table_parse(spark, odd):
    root = _write_feed(spark, odd)
    posts, broken = read_feed_files(spark, root + "/*/*")
    cols = ["dataset", "file_name", "tweet_id", "created_at", "text", "lang", "user_id", "screen_name", "hashtags", "retweeted_id"]
    expected = ingest_tweet_lines(read_table(spark, odd, "tweet_lines")).select(*cols)
    assert rows_of(posts.select(*cols).toPandas(), cols) == rows_of(expected.toPandas(), cols)
    bad = quarantine_bad_lines(read_table(spark, odd, "tweet_lines")).select("file_name", "line")
    assert rows_of(broken.toPandas(), ["file_name", "line"]) == rows_of(bad.toPandas(), ["file_name", "line"])


def test_word_files_end_words_at_line_feeds_only(spark, tmp_path):
    (tmp_path / "pos").write_bytes(b"good\nfine\r\n great")
    (tmp_path / "neg").write_bytes(b"bad\n")
    found = read_word_files(spark, {k: str(tmp_path / k) for k in ("pos", "neg")}, "polarity")
    assert {tuple(r) for r in found.collect()} == {("good", "pos"), ("fine\r", "pos"), (" great", "pos"), ("bad", "neg")}
