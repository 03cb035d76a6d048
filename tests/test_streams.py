"""Windowed streams: wrong clocks, late posts, repeats and restarts."""

from __future__ import annotations

import datetime

from postlens.session import shared_dir
from postlens.streaming import jobs
from postlens.streaming.sources import TWEETS_DDL, post_stream
from postlens.streaming.state import first_arrivals, flat_posts

DAY = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.timezone.utc)


def post(tweet_id, hours, collected, tag="A", user=7):
    """A post made up for the test: written and collected so many hours after ``DAY``."""
    written = (DAY + datetime.timedelta(hours=hours)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    entities = {"hashtags": [{"text": tag}], "user_mentions": None, "urls": None}
    person = {"id": user, "screen_name": None, "followers_count": 0}
    return (tweet_id, "d", written, "text", "en", person, entities, None, 0, 0, DAY + datetime.timedelta(hours=collected))


# One post has a clock ten days ahead, one comes a day late, one comes twice.
LANDINGS = [
    [post(1, 0.1, 0.2), post(2, 240, 0.3)],
    [post(3, 0.4, 5), post(1, 0.1, 6), post(4, 5.5, 7, "B")],
    [post(5, 0.5, 24.2), post(6, 0.6, 30)],
    [post(7, 39, 40)],
]


def run_all(spark, job, **options):
    landing, out, checkpoint = (shared_dir(spark, name) for name in ("landing", "out", "checkpoint"))
    results = []
    for k, rows in enumerate(LANDINGS):
        spark.createDataFrame(rows, TWEETS_DDL).coalesce(1).write.mode("append").parquet(landing)
        table = job(spark, landing, out, checkpoint, ended=k == len(LANDINGS) - 1, **options)
        results.append({(r[0], *r[2:]) for r in table.collect()})
    return results


def hour(n):
    return (DAY + datetime.timedelta(hours=n)).astimezone().replace(tzinfo=None)


def test_a_wrong_clock_closes_no_window(spark):
    results = run_all(spark, jobs.stream_hashtag_windows)
    assert results[:3] == [set(), set(), set()]
    assert results[3] == {(hour(0), "A", 3), (hour(5), "B", 1), (hour(39), "A", 1), (hour(240), "A", 1)}


def test_sessions_continue_over_batches(spark):
    results = run_all(spark, jobs.stream_user_sessions, gap_minutes=30)
    moments = {(7, r[1].replace(second=0), r[2]) for r in results[3]}
    assert results[0] == set()
    assert moments == {(7, hour(0.5), 3), (7, hour(5.5), 1), (7, hour(39), 1), (7, hour(240), 1)}


def test_terms_count_every_row_that_is_on_time(spark):
    stop_words = spark.createDataFrame([("the", "en")], "word string, lang string")

    def job(session, landing, *folders, **options):
        return jobs.stream_term_frequency_windowed(session, landing, stop_words, *folders, **options)

    results = run_all(spark, job)
    assert results[:3] == [set(), set(), set()]
    assert results[3] == {(datetime.date(2024, 3, day), "text", n) for day, n in ((1, 5), (3, 1), (11, 1))}


def test_each_post_passes_once_with_its_earliest_copy(spark):
    landing, out, checkpoint = (shared_dir(spark, name) for name in ("landing", "out", "checkpoint"))
    for rows in ([post(1, 0, 3), post(1, 0, 2), post(2, 0, 2)], [post(2, 0, 4), post(3, 0, 5)], [post(1, 0, 6)]):
        spark.createDataFrame(rows, TWEETS_DDL).repartition(3).write.mode("append").parquet(landing)
        firsts = jobs.stream_dedupe_tweets(spark, landing, out, checkpoint)
    assert {(r.tweet_id, r.collected_at) for r in firsts.collect()} == {(1, hour(2)), (2, hour(2)), (3, hour(5))}
    assert firsts.count() == 3


def test_posts_are_not_handed_to_python_one_by_one(spark):
    landing = shared_dir(spark, "landing")
    spark.createDataFrame([post(1, 0, 1)], TWEETS_DDL).write.parquet(landing)
    plan = first_arrivals(flat_posts(post_stream(spark, landing)))._jdf.queryExecution().analyzed().toString()
    assert "Pandas" not in plan and "Python" not in plan
