"""The raw JSON-lines feed: line kinds and the typed post schema.

Lines are parsed with ``from_json`` against an explicit schema (never an
inferred one), so a broken line yields NULLs instead of failing the job and
the parse stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a feed line that the post table and the notice handling read.
FEED_LINE_SCHEMA = (
    "id BIGINT, id_str STRING, created_at STRING, text STRING, lang STRING, "
    "user STRUCT<id: BIGINT, screen_name: STRING>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>, "
    "retweeted_status STRUCT<id: BIGINT>, "
    "delete STRUCT<status: STRUCT<id: BIGINT, id_str: STRING>>"
)

LINE_KINDS = ["blank", "malformed", "delete", "limit", "post", "other"]


def line_kind(line: Column) -> Column:
    """Kind of a feed line: blank, malformed, delete, limit, post or other.

    A line is malformed unless it is one complete JSON object; a post is an
    object with ``id`` or ``id_str`` and neither ``delete`` nor ``limit``.
    """
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    keys = F.json_object_keys(line)
    # Inside an array and an object, whatever follows the first object shows.
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    alone &= F.json_object_keys(F.concat(F.lit('{"k":'), line, F.lit("}"))).isNotNull() & trimmed.rlike(r'^\{\s*["}]')
    return (
        F.when(trimmed == "", "blank")
        .when(keys.isNull() | ~trimmed.endswith("}") | ~F.coalesce(alone, F.lit(False)), "malformed")
        .when(F.array_contains(keys, "delete"), "delete")
        .when(F.array_contains(keys, "limit"), "limit")
        .when(F.array_contains(keys, "id") | F.array_contains(keys, "id_str"), "post")
        .otherwise("other")
    )


def parse_line(line: Column) -> Column:
    """The line parsed against :data:`FEED_LINE_SCHEMA` (fields NULL when absent or mistyped)."""
    return F.from_json(line, FEED_LINE_SCHEMA)


def id_of(parsed_id: Column, parsed_id_str: Column) -> Column:
    """``id`` when it is a JSON integer, else ``id_str`` read as an integer, else NULL."""
    return F.coalesce(parsed_id, F.when(parsed_id_str.rlike(r"^-?\d+\z"), parsed_id_str.try_cast("bigint")))


def read_feed_files(spark, paths: list[str] | str):
    """Post rows straight from JSON-lines feed files, one folder per dataset.

    Files are read as text lines (splittable, so a large file spreads over
    many tasks) and each line goes through the same classification and
    explicit-schema parse as the feed table: blank lines, delete and limit
    notices give no post, broken lines are set aside.  Only a line feed ends
    a line.  A file is named by its folder and its own name, or by the value
    of its folder if that is called ``file_name=...``; ``dataset`` is the part
    in front of the slash.  Returns ``(posts, broken)``: the posts as
    ``(dataset, file_name, tweet_id, created_at, text, lang, user_id,
    screen_name, hashtags, retweeted_id)`` and the broken lines as
    ``(file_name, line)``.
    """
    files = spark.read.text(paths, lineSep="\n")
    name = F.col("file_name") if "file_name" in files.columns else F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)
    lines = files.select(name.alias("file_name"), F.col("value").alias("line"))
    kinds = lines.select("file_name", "line", line_kind(F.col("line")).alias("kind"), parse_line(F.col("line")).alias("j"))
    j = F.col("j")
    posts = kinds.where(F.col("kind") == "post").select(
        F.substring_index("file_name", "/", 1).alias("dataset"),
        "file_name",
        id_of(j["id"], j["id_str"]).alias("tweet_id"),
        j["created_at"].alias("created_at"),
        j["text"].alias("text"),
        j["lang"].alias("lang"),
        j["user"]["id"].alias("user_id"),
        j["user"]["screen_name"].alias("screen_name"),
        j["entities"]["hashtags"]["text"].alias("hashtags"),
        j["retweeted_status"]["id"].alias("retweeted_id"),
    )
    broken = kinds.where(F.col("kind") == "malformed").select("file_name", "line")
    return posts, broken
