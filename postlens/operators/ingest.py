"""Loading the raw feed and keeping a post table current.

``ingest_tweet_lines`` turns feed lines into typed post rows, setting aside
blank lines, notices and broken lines; ``quarantine_bad_lines`` lists the
broken ones and ``ingest_audit`` reconciles every file.  Delete notices are
applied with an anti join on the withdrawn ids, wherever they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.feed import LINE_KINDS, id_of, line_kind, parse_line

POST_COLUMNS = [
    "dataset",
    "file_name",
    "line_no",
    "tweet_id",
    "created_at",
    "text",
    "lang",
    "user_id",
    "screen_name",
    "hashtags",
    "retweeted_id",
]


def classify_lines(tweet_lines: DataFrame) -> DataFrame:
    """Feed lines with their ``kind`` and parsed object ``j``."""
    return tweet_lines.select("file_name", "line_no", "line", line_kind(F.col("line")).alias("kind"), parse_line(F.col("line")).alias("j"))


def posts_from_lines(classified: DataFrame) -> DataFrame:
    """Typed post rows from classified lines: one row per post line."""
    j = F.col("j")
    return classified.where(F.col("kind") == "post").select(
        F.substring_index("file_name", "/", 1).alias("dataset"),
        "file_name",
        "line_no",
        id_of(j["id"], j["id_str"]).alias("tweet_id"),
        j["created_at"].alias("created_at"),
        j["text"].alias("text"),
        j["lang"].alias("lang"),
        j["user"]["id"].alias("user_id"),
        j["user"]["screen_name"].alias("screen_name"),
        j["entities"]["hashtags"]["text"].alias("hashtags"),
        j["retweeted_status"]["id"].alias("retweeted_id"),
    )


def ingest_tweet_lines(tweet_lines: DataFrame) -> DataFrame:
    """Parse the feed into the typed post table; non-post lines give no row."""
    return posts_from_lines(classify_lines(tweet_lines))


def quarantine_bad_lines(tweet_lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one complete JSON object, with their location."""
    c = classify_lines(tweet_lines)
    return c.where(F.col("kind") == "malformed").select("file_name", "line_no", "line", F.lit("malformed").alias("reason"))


def ingest_audit(tweet_lines: DataFrame) -> DataFrame:
    """Per feed file: lines, and the count of each line kind."""
    kind = line_kind(F.col("line"))
    names = {"blank": "blank", "malformed": "malformed", "delete": "deletes", "limit": "limits", "post": "post", "other": "other"}
    return tweet_lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), *[F.count_if(kind == k).alias(names[k]) for k in LINE_KINDS]
    )


def withdrawn_ids(classified: DataFrame) -> DataFrame:
    """Distinct post ids withdrawn by delete notices in any file."""
    st = F.col("j")["delete"]["status"]
    return (
        classified.where(F.col("kind") == "delete")
        .select(id_of(st["id"], st["id_str"]).alias("tweet_id"))
        .where(F.col("tweet_id").isNotNull())
        .distinct()
    )


def apply_delete_notices(tweet_lines: DataFrame) -> DataFrame:
    """Feed posts left after every delete notice: one row per id, from its first line."""
    classified = classify_lines(tweet_lines)
    posts = posts_from_lines(classified).where(F.col("tweet_id").isNotNull())
    kept = posts.join(withdrawn_ids(classified), "tweet_id", "left_anti")
    first = kept.groupBy("tweet_id").agg(
        F.min_by(F.struct("dataset", "created_at", "text", "user_id"), F.struct("file_name", "line_no")).alias("r")
    )
    return first.select("r.dataset", "tweet_id", "r.created_at", "r.text", "r.user_id")


def write_post_table(posts: DataFrame, path: str) -> None:
    """Store the post table partitioned by dataset, replacing earlier output."""
    posts.write.mode("overwrite").partitionBy("dataset").parquet(path)


def read_post_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*POST_COLUMNS)


_CLASS_SQL = """
(SELECT *, CASE WHEN trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank'
                WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN json_exists(line, '$.delete') THEN 'delete'
                WHEN json_exists(line, '$.limit') THEN 'limit'
                WHEN json_exists(line, '$.id') OR json_exists(line, '$.id_str') THEN 'post'
                ELSE 'other' END AS kind
 FROM tweet_lines)
"""

INGEST_AUDIT_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE kind = 'malformed') AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE kind = 'delete') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE kind = 'limit') AS BIGINT) AS limits,
       CAST(count(*) FILTER (WHERE kind = 'post') AS BIGINT) AS post,
       CAST(count(*) FILTER (WHERE kind = 'other') AS BIGINT) AS other
FROM {_CLASS_SQL} GROUP BY file_name
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, line, 'malformed' AS reason FROM {_CLASS_SQL} WHERE kind = 'malformed'
"""

_ID_SQL = """CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.id') AS BIGINT)
     ELSE TRY_CAST(json_extract_string(line, '$.id_str') AS BIGINT) END"""

INGEST_TWEET_LINES_SQL = f"""
SELECT split_part(file_name, '/', 1) AS dataset, file_name, line_no, {_ID_SQL} AS tweet_id,
       json_extract_string(line, '$.created_at') AS created_at, json_extract_string(line, '$.text') AS text,
       json_extract_string(line, '$.lang') AS lang,
       TRY_CAST(json_extract(line, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(line, '$.user.screen_name') AS screen_name,
       CASE WHEN json_type(line, '$.entities') = 'OBJECT' AND json_type(line, '$.entities.hashtags') = 'ARRAY'
            THEN CAST(json_extract_string(line, '$.entities.hashtags[*].text') AS VARCHAR[]) END AS hashtags,
       TRY_CAST(json_extract(line, '$.retweeted_status.id') AS BIGINT) AS retweeted_id
FROM {_CLASS_SQL} WHERE kind = 'post'
"""

APPLY_DELETE_NOTICES_SQL = f"""
WITH p AS ({INGEST_TWEET_LINES_SQL}),
w AS (SELECT CASE WHEN json_type(line, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(line, '$.delete.status.id') AS BIGINT)
                  ELSE TRY_CAST(json_extract_string(line, '$.delete.status.id_str') AS BIGINT) END AS tweet_id
      FROM {_CLASS_SQL} WHERE kind = 'delete')
SELECT dataset, tweet_id, created_at, text, user_id FROM p
WHERE tweet_id IS NOT NULL AND tweet_id NOT IN (SELECT tweet_id FROM w WHERE tweet_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY file_name, line_no) = 1
"""
