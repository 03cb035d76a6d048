"""Word lists as the distinct entries the analyses match tokens against.

Lists are matched exactly: no trimming, case change or Unicode normalization,
so an entry that ends in a carriage return or a space never equals a token.
A list is joined to token rows as a broadcast hash join only after its size
has been checked against a bound (:func:`bounded_broadcast`); a list larger
than the bound is joined with an ordinary shuffle join instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest word list (in rows) that is shipped to every task as a broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` if it has at most ``max_rows`` rows, else return it as is.

    The check counts the (small) list once; a list beyond the bound falls back
    to a sort-merge or shuffled hash join chosen by the planner.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def read_word_files(spark: SparkSession, paths: dict[str, str], category: str) -> DataFrame:
    """``(word, category)`` from text files with one word per line, one file for each category.

    Only a line feed ends a word, so carriage returns and spaces belong to
    it; the last word counts with or without one.
    """
    lists = [spark.read.text(path, lineSep="\n").select(F.col("value").alias("word"), F.lit(name).alias(category)) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, lists)


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(token, polarity)`` pairs of the sentiment lexicon."""
    return lexicon.select(F.col("word").alias("token"), "polarity").where(
        F.col("token").isNotNull() & F.col("polarity").isin("pos", "neg")
    ).distinct()


def lexicon_marks(lexicon: DataFrame) -> DataFrame:
    """One row per lexicon word: ``(token, is_pos, is_neg)``.

    Collapsing to one row per word first keeps a left join from multiplying
    token rows when a word is listed twice or under both polarities.
    """
    return (
        lexicon_entries(lexicon)
        .groupBy("token")
        .agg(
            F.max(F.col("polarity") == "pos").alias("is_pos"),
            F.max(F.col("polarity") == "neg").alias("is_neg"),
        )
    )


def stop_entries(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words of every language, one row per word."""
    return stop_words.select(F.col("word").alias("token")).where(F.col("token").isNotNull()).distinct()


def stop_marks(stop_words: DataFrame) -> DataFrame:
    """One row per stop word: ``(token, is_en, is_es)``."""
    return (
        stop_words.where(F.col("word").isNotNull())
        .groupBy(F.col("word").alias("token"))
        .agg(
            F.max(F.col("lang") == "en").alias("is_en"),
            F.max(F.col("lang") == "es").alias("is_es"),
        )
    )


def load_word_lists(lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Both lists as distinct ``(list, word, category)`` rows.

    ``category`` is the polarity for the lexicon and the language for the
    stop list; a word under two categories gives two rows.
    """
    lex = lexicon.select(F.lit("lexicon").alias("list"), "word", F.col("polarity").alias("category"))
    stop = stop_words.select(F.lit("stop").alias("list"), "word", F.col("lang").alias("category"))
    return lex.unionByName(stop).distinct()


LOAD_WORD_LISTS_SQL = """
SELECT DISTINCT 'lexicon' AS list, word, polarity AS category FROM lexicon
UNION
SELECT DISTINCT 'stop' AS list, word, lang AS category FROM stop_words
"""


# Largest word list (in entries) that is inlined into an expression as a
# hash-set membership test.
MAX_INLINE_WORDS = 100_000


def inline_words(words: DataFrame, column: str = "token", max_words: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The distinct values of a small list, or None when it exceeds ``max_words``.

    A bounded list can be tested per array element with ``isin``, which
    Spark evaluates as a hash-set lookup inside the generated code; a larger
    list must be joined instead.
    """
    rows = words.select(column).distinct().limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    return sorted(r[0] for r in rows if r[0] is not None)
