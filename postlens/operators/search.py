"""Full-text search: a stored inverted index of posts and ranked answers from it (BM25).

The index holds one row for each word of a post, sorted by word, so that a
search reads only the parts of the files in which its words stand.  A second
small table keeps the number of posts and of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.posts import is_repost_text
from postlens.functions.tokens import PUNCTUATION, duckdb_raw_tokens, lower_simple, raw_tokens
from postlens.operators.dedupe import latest_copies
from postlens.operators.frequency import top_per_group
from postlens.session import shared_dir
from postlens.sources.files import materialize
from postlens.sources.wordlists import bounded_broadcast, inline_words

# How soon further occurrences of a word stop to count, and how much long posts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# Words of posts that one task sorts for the index.
WORDS_EACH = 1_000_000


def search_words(text: Column | str) -> Column:
    """The words of a text by which it is found: lowercased tokens without ASCII punctuation at the end or ``#`` in front."""
    words = F.transform(raw_tokens(text), lambda t: F.ltrim(F.rtrim(lower_simple(t), F.lit(PUNCTUATION)), F.lit("#")))
    return F.filter(words, lambda t: t != "")


def count_words(posts: DataFrame) -> DataFrame:
    """Each different word of each post, ``(tweet_id, length, word, n)``, from its sorted ``words``; counted within the post's row."""
    new = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    starts = posts.where(F.col("length") > 0).withColumn("starts", new)
    # A word goes on until the next one starts.
    counts = F.transform(
        "starts",
        lambda i, k: F.struct(F.get("words", i).alias("word"), (F.coalesce(F.get("starts", k + 1), F.col("length")) - i).cast("long").alias("n")),
    )
    return starts.select("tweet_id", "length", F.inline(counts))


def write_index(tweets: DataFrame, path: str) -> None:
    """Index the latest copy of every post that is no repost and has a text, under the new folder ``path``."""
    posts = latest_copies(tweets, ["text"]).where(F.col("text").isNotNull() & ~is_repost_text("text"))
    words = posts.select("tweet_id", F.sort_array(search_words("text")).alias("words")).withColumn("length", F.size("words"))
    # Stored, as the words are read for their number, for the ranges and for the index.
    words = materialize(words, shared_dir(tweets.sparkSession, "post-words"))
    total = materialize(words.agg(F.count("*").alias("posts"), F.sum("length").alias("words")), path + "/totals").first()
    # Ranges over word and post split the rows of a very frequent word; more posts give more ranges, not larger ones.
    ranges = (total.words or 0) // WORDS_EACH + 1
    count_words(words).repartitionByRange(ranges, "word", "tweet_id").sortWithinPartitions("word", "tweet_id").write.parquet(path + "/words")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best posts of the index for each of the ``queries`` (``query``, ``text``): ``(query, rank, tweet_id, score)``.

    A query's texts are taken together and each different word counts once.
    Equal scores (to six decimals) are ranked by ``tweet_id``.  Posts
    without any of the words are not returned.
    """
    asked = queries.select("query", F.explode(search_words("text")).alias("word")).distinct()
    index = spark.read.parquet(path + "/words")
    total = spark.read.parquet(path + "/totals").first()
    words = inline_words(asked, "word")
    # Few words are looked up in the sorted files; very many are joined with all of the index.
    index = index.where(F.col("word").isin(words)) if words is not None else index.join(asked.select("word").distinct(), "word", "left_semi")
    known = index.groupBy("word").agg(F.count("*").alias("m"))
    rare = F.log(1 + (F.lit(total.posts) - F.col("m") + 0.5) / (F.col("m") + 0.5))
    weighed = asked.join(known.select("word", rare.alias("rare")), "word")
    mean = (total.words or 0) / max(total.posts, 1) or 1.0
    held = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    score = F.round(F.sum(F.col("rare") * (SATURATION + 1) * F.col("n") / (F.col("n") + held)), 6)
    # The index stays where it is read: dealt out by word, all posts with a frequent word would meet in one task.
    scored = index.join(bounded_broadcast(weighed), "word").groupBy("query", "tweet_id").agg(score.alias("score"))
    return top_per_group(scored, "query", [F.desc("score"), F.asc("tweet_id")], k).select("query", "rank", "tweet_id", "score")


# The same result stated in SQL, for DuckDB over the same tables: every post is scored, without an index.
SEARCH_POSTS_SQL = f"""
WITH p AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1),
d AS (SELECT tweet_id, list_filter(list_transform({duckdb_raw_tokens("text")}, lambda t: ltrim(rtrim(lower(t), '{PUNCTUATION.replace("'", "''")}'), '#')), lambda t: t <> '') AS w
      FROM p WHERE text IS NOT NULL AND NOT starts_with(text, 'RT')),
s AS (SELECT count(*) AS n, avg(len(w)) AS mean FROM d),
f AS (SELECT tweet_id, len(w) AS length, word, count(*) AS f FROM (SELECT tweet_id, w, unnest(w) AS word FROM d) GROUP BY ALL),
m AS (SELECT word, count(*) AS m FROM f GROUP BY word),
t AS (SELECT dataset, unnest(track_terms) AS term FROM datasets),
q AS (SELECT DISTINCT dataset AS query, word FROM (
        SELECT dataset, ltrim(rtrim(lower(unnest({duckdb_raw_tokens("term")})), '{PUNCTUATION.replace("'", "''")}'), '#') AS word FROM t) WHERE word <> ''),
r AS (SELECT query, tweet_id, round(sum(ln(1 + (n - m + 0.5) / (m + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
      FROM q JOIN f USING (word) JOIN m USING (word), s GROUP BY query, tweet_id)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, tweet_id) AS INTEGER) AS rank, tweet_id, score
FROM r QUALIFY rank <= 10
"""
