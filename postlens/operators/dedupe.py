"""One row per post id out of a feed with repeated deliveries and re-collections.

Both reductions aggregate by ``tweet_id`` with ``max_by`` / ``min_by``: they
combine map-side, so an id that is delivered very often is reduced inside
each task before the shuffle.  Whole rows take a sort on each side of it, so
callers pass only the fields that they need.  Rows equal in ``tweet_id`` and
``collected_at`` are identical copies, so there is no tie to break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(tweets: DataFrame, columns: list[str] | None, latest: bool) -> DataFrame:
    cols = [c for c in (columns or tweets.columns) if c != "tweet_id"]
    if "collected_at" not in cols:
        cols.append("collected_at")
    pick = F.max_by if latest else F.min_by
    return (
        tweets.groupBy("tweet_id")
        .agg(pick(F.struct(*cols), F.col("collected_at")).alias("_row"))
        .select("tweet_id", *[F.col("_row." + c).alias(c) for c in cols])
    )


def latest_copies(tweets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The most recently collected row of every ``tweet_id`` (``columns`` only, if given)."""
    return _pick(tweets, columns, latest=True)


def first_copies(tweets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The earliest collected row of every ``tweet_id`` (``columns`` only, if given)."""
    return _pick(tweets, columns, latest=False)
