"""Benchmark decontamination: passages of test items inside training documents.

Texts are compared as words of letters and digits, with A-Z in lower case.
Every run of ``window_words`` words of an item (or the whole item, if it is
shorter) is kept in a hash table that is sent to all tasks; documents are
scanned once against it.  The table is keyed by the windows themselves, so a
hit is an exact match.

Only a bounded part of the benchmark is held at a time: items that exceed
``BLOCK_BYTES`` together are dealt into blocks.  The documents pass one after
the other, and what is found is stored before the next block is fetched.

Null texts have no words.  Items without words match nothing; a hit of an
item without an id counts, but can't be named.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.texts import map_texts, neutral, read_documents
from postlens.session import checkpoint_root

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Bytes of letters and digits stay, A-Z in lower case; all other ASCII becomes a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Benchmark:
    """Numbered words of some items, and which items hold each window of word numbers."""

    def __init__(self, items: list[tuple[int | None, str | None]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)], np.int32)
            width = min(window_words, len(words))
            for at in range(len(words) - width + 1 if width else 0):
                self.windows[width][words[at : at + width].tobytes()].add(item_id)
        self.windows = {width: dict(found) for width, found in self.windows.items()}

    def scan(self, texts: list) -> tuple[list[int], list[list[int]], list[list[int]]]:
        """For each text the number of words, the places of hit words and the items found."""
        split = [words_of(t) for t in texts]
        # One array for all texts, with an unknown word after each.
        known = np.array([n for words in split for n in (*map(self.numbers.get, words, repeat(-1)), -1)], np.int32)
        starts = np.cumsum([0, *(len(words) + 1 for words in split)])
        unknown = np.concatenate([[0], np.cumsum(known < 0)])
        hits, items = [set() for _ in texts], [set() for _ in texts]
        for width, windows in self.windows.items():
            places = np.flatnonzero(unknown[width:] == unknown[:-width]) if len(known) >= width else []
            for at, text in zip(places, np.searchsorted(starts, places, side="right") - 1, strict=True):
                if found := windows.get(known[at : at + width].tobytes()):
                    first = int(at - starts[text])
                    hits[text].update(range(first, first + width))
                    items[text] |= found
        return [len(w) for w in split], [sorted(h) for h in hits], [sorted(i - {None}) for i in items]


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int | None, str | None]], bool]]:
    """The items in blocks of about ``BLOCK_BYTES`` of text at most, fetched one at a time, and whether each is the last."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        yield [(r.item_id, r.text) for r in benchmark.where(block == k).select("item_id", "text").collect()], k == blocks - 1


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Append ``n_words``, ``hit_words`` (places of words inside an item's window) and ``hit_items``.

    Columns of ``docs`` with these names are replaced, all others stay.
    """
    context, inner = docs.sparkSession.sparkContext, neutral(docs, text)
    kinds = [("n_words", T.IntegerType(), pa.int32()), ("new_words", T.ArrayType(T.IntegerType()), pa.list_(pa.int32())), ("new_items", T.ArrayType(T.LongType()), pa.list_(pa.int64()))]
    found = inner.select("*", F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<bigint>").alias("hit_items"))
    for items, last in item_blocks(benchmark):
        shared = context.broadcast(Benchmark(items, window_words))

        def make(shared=shared):
            return shared.value.scan

        union = {f"hit_{part}": F.array_union(f"hit_{part}", f"new_{part}") for part in ("words", "items")}
        found = map_texts(found, make, kinds, text).withColumns(union).drop("new_words", "new_items")
        if not last:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
            shared.destroy()
    added = ("n_words", "hit_words", "hit_items")
    kept = [F.col(new).alias(old) for new, old in zip(inner.columns, docs.columns) if old not in added]
    return found.select(*kept, *added)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Only the documents without a hit, with their own columns."""
    inner = neutral(docs, "text")
    found = find_contamination(inner, benchmark, window_words)
    return found.where(F.size("hit_words") == 0).select(*inner.columns).toDF(*docs.columns)


def remove_words(text: str | None, places: list[int]) -> str | None:
    """``text`` without the words at these places and what stands between neighbours of them."""
    if not places:
        return text
    gone, parts, end, last = set(places), [], 0, -2
    for k, word in enumerate(WORD.finditer(text)):
        if k in gone:
            if last != k - 1:
                parts.append(text[end : word.start()])
            end, last = word.end(), k
    return "".join([*parts, text[end:]])


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """All documents, with hit passages cut out of their texts."""
    inner = neutral(docs, "text")
    found = find_contamination(inner, benchmark, window_words).withColumn("passage", F.struct("text", "hit_words"))

    def make():
        return lambda rows: [[remove_words(r["text"], r["hit_words"]) for r in rows]]

    return map_texts(found, make, [("text", T.StringType(), pa.string())], "passage").select(*inner.columns).toDF(*docs.columns)


def digest(ids: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(ids.cast("array<string>")), ","), 256)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = find_contamination(docs, read_documents(spark, tables_dir, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", F.col("n_words").cast("long"), hits.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"), digest(F.col("hit_items")).alias("items_sha256"), (hits > 0).alias("contaminated"))
