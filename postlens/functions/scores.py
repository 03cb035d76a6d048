"""Sentiment scores computed from token counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def polarity_score(pos: Column, neg: Column) -> Column:
    """``(pos - neg) / (pos + neg)`` as DOUBLE; NULL when there are no hits."""
    return F.try_divide((pos - neg).cast("double"), (pos + neg).cast("double"))


def polarity_floor(pos: Column, neg: Column) -> Column:
    """Floor of :func:`polarity_score` (-1, 0 or 1); NULL when there are no hits.

    This is what an integer division of the two differences yields when it
    rounds toward negative infinity.
    """
    return F.floor(polarity_score(pos, neg)).cast("bigint")


def log_positive_share(pos: Column, total: Column) -> Column:
    """``ln(pos + 0.5) - ln(total + 0.5)``: smoothed log share of positive tokens."""
    return F.log(pos.cast("double") + 0.5) - F.log(total.cast("double") + 0.5)
