"""Per-post column expressions: repost marker, written hour, event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# created_at as the platform writes it: weekday, month, day, time, offset, year.
CREATED_AT_REGEX = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_repost_text(text: Column | str) -> Column:
    """True when the raw text starts with the two uppercase letters ``RT``.

    A bare, case-sensitive prefix test on the untrimmed text: ``RTVX`` counts
    as a repost, ``rt @x`` and `` RT`` do not.  NULL text is not a repost.
    """
    return F.coalesce(_col(text).startswith("RT"), F.lit(False))


def written_hour(created_at: Column | str) -> Column:
    """Hour of day exactly as written in ``created_at``.

    The fourth field when split on single spaces, up to its first colon, read
    as an integer.  Date and offset are ignored and no timestamp is parsed,
    so the session time zone has no effect.  NULL when the value is NULL,
    has fewer than four fields or that part is not an integer.
    """
    field = F.split_part(_col(created_at), F.lit(" "), F.lit(4))
    part = F.split_part(field, F.lit(":"), F.lit(1))
    return F.when(part.rlike(r"^[+-]?\d+\z"), part.try_cast("int"))


def event_time(created_at: Column | str) -> Column:
    """``created_at`` as a timestamp, converted to UTC with the written offset.

    Values not of the form ``EEE MMM dd HH:mm:ss +hhmm yyyy`` give NULL.  The
    weekday is checked by shape but not parsed.  Independent of the session
    time zone because the offset is part of the parsed value.
    """
    c = _col(created_at)
    body = F.substring(c, 5, 100)  # drop "EEE "
    parsed = F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss xx yyyy"))
    return F.when(c.rlike(CREATED_AT_REGEX), parsed)


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def url_domain(url: Column | str) -> Column:
    """Host of a URL: between ``://`` and the next ``/``, ``?``, ``#`` or end; lowercased, no port.

    NULL when the value has no ``://``.
    """
    u = _col(url)
    host = F.regexp_extract(u, r"://([^/?#]*)", 1)
    host = F.regexp_replace(host, r":[0-9]*$", "")
    return F.when(u.contains("://"), F.lower(host))


def normalize_text(text: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space, trim, lowercase."""
    return F.lower(F.trim(F.regexp_replace(_col(text), r"(?U)\s+", " ")))
