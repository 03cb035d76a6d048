"""When terms flare up: bursts in the hourly share of posts that contain a term.

In each hour a term is either at its usual rate or bursting at double odds.
An hour's gain says how much better the burst explains it, and every burst
costs a fixed amount, so that chance alone starts none.  The best set of
bursts follows from one pass over the hours of a term and one back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.posts import event_time, utc_hour
from postlens.functions.tokens import clean_tokens
from postlens.operators.dedupe import latest_copies
from postlens.sources.wordlists import bounded_broadcast, stop_entries


def best_runs(gains: list[float], losses: list[float], cost: float) -> list[tuple[int, int]]:
    """The separate runs ``(first, last)`` whose gains, less ``cost`` for each run, add up to most.

    ``losses[i]`` is what a run pays to go on from place ``i - 1`` to ``i``.
    """
    # How much better off a burst is than the usual rate, behind each place and behind the gap in front of it.
    lead, behind_gap, behind = -cost, [], []
    for gain, loss in zip(gains, losses):
        lead = min(max(lead, -cost), 0.0) - loss
        behind_gap.append(lead)
        lead = min(max(lead, -cost), 0.0) + gain
        behind.append(lead)
    runs, last = [], None
    for i in range(len(gains) - 1, -1, -1):
        if last is None and behind[i] > 0:
            last = i
        elif last is not None and behind[i] < -cost:
            runs.append((i + 1, last))
            last = None
        if last is not None and (i == 0 or behind_gap[i] < -cost):
            runs.append((i, last))
            last = None
    return runs[::-1]


def _bursts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            rate = math.log1p(row.with_term / row.all_posts)
            hours = list(zip(row.hour.tolist(), row.r.tolist(), row.d.tolist(), row.before.tolist()))
            gains = [r * math.log(2) - d * rate for _, r, d, _ in hours]
            # Hours without the term lie between those listed; a run may cross them at a loss.
            ends = [before + d for _, _, d, before in hours]
            losses = [0.0] + [(hours[i][3] - ends[i - 1]) * rate for i in range(1, len(hours))]
            for first, last in best_runs(gains, losses, math.log(row.n_hours)):
                posts = sum(r for _, r, _, _ in hours[first : last + 1])
                weight = posts * math.log(2) - (ends[last] - hours[first][3]) * rate
                found.append((row.dataset, row.token, hours[first][0], hours[last][0], posts, weight))
        yield pd.DataFrame(found, columns=["dataset", "token", "first", "last", "posts", "weight"])


def term_bursts(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(dataset, token, burst_start, burst_end, posts, weight)``: one row for each burst of a term.

    Only UTC hours with posts count.  ``posts`` are those with the term
    within the burst, ``weight`` is the summed gain of its hours.  Posts
    without a readable time are left out; those without text count as posts.
    """
    posts = latest_copies(tweets, ["dataset", "created_at", "text"])
    posts = posts.select("dataset", "text", F.unix_seconds(utc_hour(event_time("created_at"))).alias("hour")).where("hour IS NOT NULL")
    # A row for each dataset and hour, however many posts there are.
    order = Window.partitionBy("dataset").orderBy("hour")
    whole = Window.partitionBy("dataset")
    hours = posts.groupBy("dataset", "hour").agg(F.count("*").alias("d"))
    hours = hours.select(
        "dataset",
        "hour",
        "d",
        (F.sum("d").over(order) - F.col("d")).alias("before"),
        F.sum("d").over(whole).alias("all_posts"),
        F.count("*").over(whole).alias("n_hours"),
    )
    terms = posts.select("dataset", "hour", F.explode(F.array_distinct(clean_tokens("text"))).alias("token"))
    counts = terms.join(bounded_broadcast(stop_entries(stop_words)), "token", "left_anti").groupBy("dataset", "token", "hour").agg(F.count("*").alias("r"))
    # A term's list is at most as long as there are hours.
    listed = (
        counts.join(hours, ["dataset", "hour"])
        .groupBy("dataset", "token")
        .agg(
            F.sum("r").alias("with_term"),
            F.first("all_posts").alias("all_posts"),
            F.first("n_hours").alias("n_hours"),
            F.sort_array(F.collect_list(F.struct("hour", "r", "d", "before"))).alias("hours"),
        )
    )
    # No burst gains more than this, and each has to make up for its cost.
    able = listed.where(F.col("with_term") * math.log(2) > F.log("n_hours"))
    # Lists of numbers reach Python as arrays, which take a small part of the memory of lists of rows.
    flat = able.select("dataset", "token", "with_term", "all_posts", "n_hours", *(F.col("hours")[c].alias(c) for c in ("hour", "r", "d", "before")))
    found = flat.mapInPandas(_bursts, "dataset string, token string, first long, last long, posts long, weight double")
    return found.select(
        "dataset",
        "token",
        F.timestamp_seconds("first").alias("burst_start"),
        F.timestamp_seconds(F.col("last") + 3600).alias("burst_end"),
        "posts",
        "weight",
    )
