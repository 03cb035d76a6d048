"""From raw documents to token ids: one clean-up stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All
but the last keep the columns of the documents; what a stage drops or
changes is gone for the stages after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import byte_bpe, decontamination, language_id, personal_data, simhash
from postlens.llm.texts import read_documents
from postlens.session import shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language_id.drop_unknown_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_documents(spark, tables_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return personal_data.mask_personal_data(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the texts by token ids."""
    return byte_bpe.tokenize(docs, byte_bpe.ranks_path())


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", no_benchmark_passages),
    ("personal data", no_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; what each returns is stored before the next one reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
