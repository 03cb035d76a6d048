"""Readers for the Parquet tables a collection is stored in.

Readers only declare the scan; Catalyst prunes the columns a job never uses
and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("tweets", "tweet_lines", "tweet_labels", "lexicon", "stop_words", "datasets")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry text that analyses tokenize or parse.
TEXT_TABLES = ("tweets", "tweet_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Make sure CPU-heavy work on ``df`` can use every core.

    A large collection is stored as many files and row groups, so its scan
    is already wide and is returned unchanged.  A table stored as a single
    row group scans as one task; only then are its rows dealt round-robin
    over the cluster's default parallelism (after column pruning, which
    Catalyst pushes below the repartition).
    """
    try:
        want = df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as is
        return df
    return df if have >= want else df.repartition(want)


class Tables:
    """Lazy accessors for one folder of tables, so jobs read each at most once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.tables_dir, name)
        return spread(df) if name in TEXT_TABLES else df
