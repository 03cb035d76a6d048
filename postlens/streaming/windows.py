"""Results per event-time window that are returned once the window is final.

Posts count if they are collected within a day of their event time, and they
arrive in the order of collection.  A window is therefore final once
collection has moved past its end by a day.  Only ``collected_at`` decides
this: event times come from the posts themselves, and a single one with a
wrong clock would otherwise close windows that posts still belong to.

Each batch stores the partial results of its own posts: one row per window
and key, with the window's exclusive end ``until`` and the newest
``collected_at`` in it.  Reading combines them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.keyed import read_batches

LATENESS_HOURS = 24
Step = Callable[[DataFrame], DataFrame]


def read_windows(spark: SparkSession, root: str, combine: Step, report: Step, ended: bool) -> DataFrame:
    """The final windows; for a stream that has ``ended`` all of them, as no post can join any.

    ``combine`` merges the partial results of equal windows, ``report`` makes the output rows.
    """
    parts = read_batches(spark, root)
    windows = combine(parts)
    if not ended:
        newest = parts.agg(F.unix_micros(F.max("collected_at"))).first()[0] or 0
        windows = windows.where(F.unix_micros("until") + LATENESS_HOURS * 3_600_000_000 <= newest)
    return report(windows)
