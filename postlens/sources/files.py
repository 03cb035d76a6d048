"""File sinks and readers for analysis results.

Ranked results are written as headerless, properly quoted UTF-8 CSV, one
folder per dataset (and polarity).  Rows are range-partitioned on the folder
and order columns, whatever their number: a folder's part files, read in the
order of their names, hold its rows in rank order, and no task handles a
whole large folder.  Small results come out as one file per folder, since
adaptive execution joins small partitions.  Leading and trailing spaces are
kept (the CSV writer trims them by default).  Every write replaces earlier
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # RFC 4180 quoting: a quote inside a quoted field is doubled.
    "quote": '"',
    "escape": '"',
}


def write_ranked_csv(df: DataFrame, path: str, folders: list[str], order: list[Column | str]) -> None:
    """Write ``df`` as CSV per value of ``folders``, rows in ``order`` within each.

    ``df`` should be a stored (materialized) result, as it is read twice:
    once to find the ranges, once to write them.
    """
    (
        df.repartitionByRange(*folders, *order)
        .sortWithinPartitions(*folders, *order)
        .write.mode("overwrite")
        .partitionBy(*folders)
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_ranked_csv` with an explicit schema.

    ``schema`` lists the file columns followed by the folder columns, so the
    folder values come back with the declared types.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write ``(dataset, line_no, line)`` rows as one text file per dataset, lines in order."""
    (
        lines.repartition("dataset")
        .sortWithinPartitions("dataset", "line_no")
        .select("dataset", "line")
        .write.mode("overwrite")
        .partitionBy("dataset")
        .text(path)
    )


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read report folders back as ``(line, dataset)`` rows, in file order per dataset."""
    return spark.read.schema("value STRING, dataset STRING").text(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return a scan of it.

    Cuts the lineage at a durable, shared copy, so later steps (file sinks,
    the returned rows) reuse the result instead of recomputing it, and a
    lost executor costs a re-read rather than a rerun.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
