"""What a shareable copy hides and what it keeps, on posts made up for the test."""

from __future__ import annotations

import datetime
import hashlib

from postlens.operators import sharing


def code(value):
    return hashlib.sha256(f"my key:{value}".encode()).hexdigest()[:32]


def test_names_and_ids_are_hidden_and_still_link_up(spark, tmp_path):
    texts = ["RT @Ann_1: hi\n@@bob, a@Mail.example @ é@", None, ""]
    rows = [(12345670 + k, datetime.datetime(2024, 3, 1), "d-1", "now", t, 12345670 if k else None, ("ANN_1" if k else None,), ([("Tag",), (None,)],) if k else None) for k, t in enumerate(texts)]
    tweets = spark.createDataFrame(
        rows,
        "tweet_id long, collected_at timestamp, dataset string, created_at string, text string, retweeted_id long, user struct<screen_name: string>, entities struct<hashtags: array<struct<text: string>>>",
    )
    path = str(tmp_path / "copy")
    sharing.write_shareable_copy(tweets, "my key", path)
    got = {r.post: r for r in sharing.read_shareable_copy(spark, path).collect()}
    first, second, third = (got[code(12345670 + k)] for k in range(3))
    assert first.text == f"RT @{code('ann_1')}: hi\n@@{code('bob')}, a@{code('mail')}.example @ é@"
    assert (first.author, first.hashtags, first.reposted) == (None, None, None)
    assert (second.text, third.text) == (None, "")
    assert (second.author, second.hashtags, second.reposted, second.dataset) == (code("ann_1"), ["Tag", None], first.post, "d-1")
    files = "".join(r.value for r in spark.read.text(path).collect())
    assert "1234567" not in files and "my key" not in files and "ann_1" not in files.lower()
