"""Result tables that grow by batches, safely rerunnable.

Each batch is reduced on its own and written to its own partition of the
table.  A batch that runs again overwrites its partition, so nothing counts
twice.  Reading combines the partitions by key; the order in which batches
came does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.dedupe import latest_copies
from postlens.operators.frequency import hashtag_frequency


def store_batch(rows: DataFrame, root: str, batch_id: str | int) -> None:
    """Write what one batch adds to the table at ``root``, in place of an earlier try."""
    rows.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all batches stored so far."""
    return spark.read.parquet(root).drop("batch")


def add_up(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the sum of each other column."""
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in keys))


def upsert_latest(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of post rows and return the latest collected copy of each ``tweet_id``."""
    store_batch(latest_copies(batch).select(*batch.columns), root, batch_id)
    return latest_copies(read_batches(spark, root), batch.columns).select(*batch.columns)


def add_hashtag_counts(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Add the hashtags of a batch of post rows and return the running totals."""
    store_batch(hashtag_frequency(batch), root, batch_id)
    return add_up(read_batches(spark, root), "dataset", "hashtag")
