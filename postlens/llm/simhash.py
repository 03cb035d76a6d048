"""Near duplicates by SimHash fingerprints that differ in at most two bits.

A fingerprint has 64 bits, one for each bit position that is set in over
half the hashes of a text's word shingles.  To find close fingerprints
without comparing all of them, space is covered by anchors: the fingerprint
is cut into blocks of 23, 23 and 18 bits, and the words of the binary Golay
code cover every block within three bits.  Between two fingerprints that
differ in two bits lies a point one bit away from both, and the anchor
that covers this point lies within the covering radius plus one of both.  So
each fingerprint is copied to every anchor that covers it or a point one bit
away, about 14 of 2**36, and only fingerprints that meet at an anchor are
compared.

At a crowded anchor, fingerprints are not compared with all others but split
by the points that the anchor covers: each goes to those up to one bit away,
where at most 65 different ones can gather, all within two bits of each other.
Equal fingerprints are one node from the start, whatever their number.

Null and empty texts have the fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.components import connected_components
from postlens.llm.texts import map_texts, neutral, read_documents
from postlens.session import checkpoint_root

SEED = 42
HASHES_AT_ONCE = 1 << 20
# Generator of the binary Golay code with words of 23 bits, of which 12 are free.
GENERATOR = 0b101011100011
BLOCKS = ((0, 23), (23, 23), (46, 18))
# An anchor with more fingerprints than this is split by its points.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bits set in over half the shingles' hashes, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), HASHES_AT_ONCE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[at : at + HASHES_AT_ONCE], last[at : at + HASHES_AT_ONCE], strict=True)]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Append ``fingerprint`` of the whole text."""

    def make():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return map_texts(docs, make, [("fingerprint", T.LongType(), pa.int64())], text)


def remainders(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out ^= ((out >> bit) & 1) * (GENERATOR << (bit - 11))
    return out


def golay_corrections() -> np.ndarray:
    """For each remainder the error of at most three bits that causes it."""
    bits = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(bits[:, None, None] | bits[None, :, None] | bits[None, None, :])
    table = np.zeros(1 << 11, np.int64)
    table[remainders(errors)] = errors
    return table


def covering_anchors(fingerprints: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """A row for each fingerprint: the anchor that covers it, then for each bit the one that covers the point without that bit's value."""
    bits = fingerprints.view(np.uint64)
    own, changed = [], []
    for shift, width in BLOCKS:
        block = ((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
        near = np.concatenate([block[:, None], block[:, None] ^ (1 << np.arange(width))], axis=1)
        words = (near ^ corrections[remainders(near)]) >> 11
        own.append(words[:, :1])
        changed.append(words[:, 1:])
    home = (own[0] << 24) | (own[1] << 12) | own[2]
    shifts = (24, 12, 0)
    return np.concatenate([home] + [home ^ ((own[k] ^ changed[k]) << shifts[k]) for k in range(3)], axis=1)


def at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(fingerprint, anchor)`` for each anchor that covers the fingerprint or a point one bit away."""
    corrections = golay_corrections()
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        near = np.sort(covering_anchors(values, corrections), axis=1)
        new = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(values[np.nonzero(new)[0]]), pa.array(near[new])], names=["fingerprint", "anchor"])


def at_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(fingerprint, point)`` for the points up to one bit away that the given anchor of each fingerprint covers."""
    corrections = golay_corrections()
    changes = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        row, change = np.nonzero(covering_anchors(values, corrections) == batch.column(1).to_numpy()[:, None])
        points = (values[row].view(np.uint64) ^ changes[change]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(values[row]), pa.array(points)], names=["fingerprint", "point"])


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within two bits of each other, directly or over others."""
    if max_bits != 2:
        raise ValueError("anchors are laid out for fingerprints that differ in at most 2 bits")
    placed = fingerprints.select("fingerprint").mapInArrow(at_anchors, "fingerprint long, anchor long")
    shared = placed.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1")
    met = placed.join(shared, "anchor").select("fingerprint", "anchor", "members")

    together = met.where(F.col("members") <= CROWDED).groupBy("anchor").agg(F.collect_list("fingerprint").alias("all"))
    close = F.expr("filter(all, b -> b < a and bit_count(a ^ b) <= 2)")
    compared = together.select("all", F.explode("all").alias("a")).select("a", F.explode(close).alias("b"))

    points = met.where(F.col("members") > CROWDED).select("fingerprint", "anchor").mapInArrow(at_points, "fingerprint long, point long")
    gathered = points.groupBy("point").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    split = gathered.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    return compared.union(split).distinct()


def near_duplicates(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(fingerprint, root)`` for each fingerprint that is close to another one; ``root`` tells the group."""
    distinct = fingerprints.select("fingerprint").distinct().checkpoint()
    return connected_components(close_fingerprints(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "root")


def components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id of the group, for every row of ``docs``."""
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = smallest.join(near_duplicates(smallest, max_bits), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group: the one with the smallest doc_id (nulls last, then the smallest fingerprint)."""
    inner = neutral(docs, "doc_id", "text")
    marked = with_fingerprints(inner, shingle_words)
    checkpoint_root(docs.sparkSession)
    keys = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    grouped = keys.join(near_duplicates(keys, max_bits), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    kept = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("kept")).select("kept.fingerprint", F.col("kept.doc_id").alias("kept_id"))
    one = marked.join(kept, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("kept_id"))).dropDuplicates(["fingerprint"])
    return one.select(*inner.columns).toDF(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = components(read_documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
