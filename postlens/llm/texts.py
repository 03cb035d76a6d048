"""Shared helper: add columns computed from whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import read_table

# Characters of text that one call of a batch function gets at most, unless a single text is longer.
SLICE_CHARS = 4_000_000


def read_documents(spark, tables_dir: str, name: str = "documents") -> DataFrame:
    return read_table(spark, tables_dir, name)


def neutral(docs: DataFrame, *kept: str) -> DataFrame:
    """The same rows with neutral names for all columns but ``kept``, so that added columns can't clash."""
    return docs.toDF(*(c if c in kept else f"column_{k}" for k, c in enumerate(docs.columns)))


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """``size`` rows by the hash of their columns, or all if there are fewer.

    Rows are counted first; only about three times as many as needed are
    moved to be ranked, however large the table is.
    """
    chance = F.pmod(F.xxhash64(*(f"`{c}`" for c in rows.columns)), F.lit(1 << 30))
    return rows.where(chance < 3 * size * (1 << 30) // max(rows.count(), 1)).orderBy(chance).limit(size)


def slices(texts: list, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold at most ``limit`` characters, or one long text."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list], list]],
    fields: list[tuple[str, T.DataType, pa.DataType]],
    text: str = "text",
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Append ``fields`` computed from the column ``text``; a column of the same name is replaced.

    ``make`` runs once in each task and returns the function that turns a
    list of texts (None for null) into one list or Arrow array per field.
    Rows stay where they are: nothing is shuffled or matched by key, so
    repeated and null keys are harmless.
    """
    new = {name for name, _, _ in fields}
    kept = [f for f in docs.schema.fields if f.name not in new and f.name not in drop]
    schema = T.StructType(kept + [T.StructField(n, kind) for n, kind, _ in fields])
    names, carried = [f.name for f in schema.fields], [f.name for f in kept]
    kinds = [kind for _, _, kind in fields]
    extra = [] if text in carried else [text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for a, b in slices(texts):
                columns = [batch.column(n).slice(a, b - a) for n in carried]
                for values, kind in zip(compute(texts[a:b]), kinds, strict=True):
                    columns.append(values if isinstance(values, pa.Array) else pa.array(values, kind))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(*(f"`{n}`" for n in carried + extra)).mapInArrow(run, schema)
