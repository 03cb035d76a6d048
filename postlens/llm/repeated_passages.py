"""Removal of long passages that occur more than once, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that starts at another
place too, in the same text or any other.

Sorting every suffix of a large collection is out of reach, so suffixes are
sampled by content: of the short strings inside each stretch of ``length``
bytes, the one with the smallest hash starts a sampled suffix.  Equal
stretches sample the same place.  The sampled suffixes of a batch of texts
form an array sorted by the hash of their first bytes.  Arrays are kept in
levels: a new batch is scanned against every level for suffixes that it
shares with them, then arrays of about equal size are merged, so there are
only as many levels as the logarithm of the number of batches.

Only around shared suffixes are stretches compared in full: they are brought
together by their sampled suffix, and those that occur twice give the byte
ranges to remove.  Where the surroundings of a suffix are equal everywhere,
counting its places is enough.  A suffix with more than ``COMPARED_PLACES``
places in different surroundings is not brought together at all: neighbouring
texts are compared where they are, and only stretches that are new among them
are counted one by one, which spreads them over the cluster.

Null texts count as empty.  Matches never reach from one text into another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.texts import map_texts, read_documents
from postlens.session import checkpoint_root, shared_dir

LENGTH, HEAD = 200, 32
BATCHES = 2
# Places of a suffix that one task compares; it takes a few kilobytes for each.
COMPARED_PLACES = 20_000
# Texts are hashed together in buffers of about this size, which fit into a processor's cache.
BUFFER_BYTES = 1 << 17
# Shared suffixes are marked in this many bits; two suffixes with one bit only cost a comparison.
BITMAP_BITS, BUCKET_BITS = 1 << 27, 1 << 15
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=1)
def byte_numbers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        line = np.full(size, base, np.uint64)
        line[0] = 1
        out.append(np.cumprod(line, dtype=np.uint64))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of all substrings of one length, for some texts put one after the other."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.size = len(data)
        up, self.down = powers(1 << max(18, int(self.size + 1).bit_length()))
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(byte_numbers()[data] * up[: self.size], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def of(self, length: int) -> np.ndarray:
        return mixed((self.sums[length:] - self.sums[:-length]) * self.down[: self.size - length + 1])


def sampled(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Sampled suffixes: hash of the head, text, first stretch that samples it (place in the text), number of stretches, hash of all of them."""
    ends = np.cumsum([len(t) for t in texts])
    if not len(ends) or ends[-1] < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = Hashes(texts)
    heads = hashes.of(HEAD)
    # The smallest hash in each stretch, with its place in the lower half.
    low = (heads & ~PLACE) | np.arange(len(heads), dtype=np.uint64)
    width, size = length - HEAD + 1, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if width > size:
        low = np.minimum(low[: size - width], low[width - size :])
    sample = (low & PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(sample)]
    inside = np.flatnonzero(np.arange(length, len(sample) + length) <= ends[owner])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 5
    new = np.flatnonzero(np.concatenate([[True], (np.diff(sample[inside]) != 0) | (np.diff(inside) != 1)]))
    first = inside[new]
    text = owner[first]
    starts = ends - [len(t) for t in texts]
    count = np.diff(np.append(new, len(inside)))
    around = hashes.between(first, first + count + length - 1) + (sample[first] - first).astype(np.uint64)
    return heads[sample[first]].view(np.int64), text, first - starts[text], count, around.view(np.int64)


def as_bytes(texts: list) -> Iterator[bytes]:
    return ((text or "").encode("utf-8", "replace") for text in texts)


def buffers(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Some texts at a time, and the number of the first."""
    first, size, some = 0, 0, []
    for k, data in enumerate(texts):
        if some and size + len(data) > BUFFER_BYTES:
            yield first, some
            first, size, some = k, 0, []
        some.append(data)
        size += len(data)
    if some:
        yield first, some


def stretches_in(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every stretch of the texts, a buffer at a time: its hash, the number of its text and its place there."""
    for first, some in buffers(texts):
        sizes = np.array([len(t) for t in some])
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(some)), sizes)[: max(ends[-1] - length + 1, 0)]
        place = np.arange(len(owner))
        inside = place + length <= ends[owner]
        if inside.any():
            yield Hashes(some).of(length)[inside], owner[inside] + first, (place - (ends - sizes)[owner])[inside]


def occur_twice(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order].view(np.int64)) == 0
    out = np.zeros(len(hashes), bool)
    out[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return out


def joined_stretches(found: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring stretches of one text; ``found`` and ``owners`` are in order."""
    new = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(owners[found]) != 0)]))
    return found[new], found[np.append(new[1:], len(found)) - 1]


def suffix_keys(docs: DataFrame, length: int) -> DataFrame:
    """``key`` of every sampled suffix, and ``around``, a hash of all stretches that sample it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in buffers(as_bytes(batch.column(0).to_pylist())):
                found = sampled(texts, length)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[4])], names=["key", "around"])

    return docs.select("text").mapInArrow(run, "key long, around long")


def merged(suffixes: DataFrame) -> DataFrame:
    """One row per key: how often it occurs, and the ends of the range of ``around``."""
    return suffixes.groupBy("key").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).sortWithinPartitions("key")


class SuffixLevels:
    """Sorted arrays of sampled suffixes whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.pending = False

    def add(self, keys: DataFrame) -> DataFrame:
        """Take in the suffixes of a batch; returns those that occur twice in it or also in a level.

        ``n`` is the number of their places, and ``differ`` tells the keys
        around which not all texts are equal.
        """
        if self.pending:
            size, array = self.levels.pop()
            self.levels.append((size, array.checkpoint()))
        array = merged(keys.select("key", F.lit(1).alias("n"), F.col("around").alias("low"), F.col("around").alias("high"))).checkpoint()
        shared = array.where("n > 1").select("key", "n", (F.col("low") != F.col("high")).alias("differ"))
        for _, level in self.levels:
            both = array.join(level.select("key", F.col("n").alias("m"), F.col("low").alias("l"), F.col("high").alias("h")), "key")
            shared = shared.union(both.select("key", F.col("n") + F.col("m"), (F.least("low", "l") != F.greatest("high", "h")).alias("differ")))
        shared = shared.checkpoint()
        size, self.pending = array.count(), False
        while self.levels and self.levels[-1][0] <= 2 * size:
            more, level = self.levels.pop()
            array, size, self.pending = merged(array.union(level)), size + more, True
        self.levels.append((size, array))
        return shared


def bitmap(keys: DataFrame) -> np.ndarray:
    """The keys as marks in ``BITMAP_BITS`` bits."""
    place = F.pmod("key", F.lit(BITMAP_BITS)) + 1  # Spark's bitmaps count from 1
    marked = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((BITMAP_BITS // BUCKET_BITS + 1, BUCKET_BITS // 8), np.uint8)
    for row in marked.toLocalIterator():
        out[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return out[1:].ravel()


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (BITMAP_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


STRETCH = pa.schema([("key", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("body", pa.binary())])


def stretch_rows(*columns: np.ndarray | None) -> pa.RecordBatch:
    """Rows without a body; columns that are None hold nulls."""
    n = next(len(c) for c in columns if c is not None)
    return pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()) if c is None else pa.array(c) for c in columns] + [pa.nulls(n, pa.binary())], schema=STRETCH)


def shared_stretches(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """``key``, ``text_key``, ``start`` and ``end`` around each sampled suffix that is marked as shared.

    ``body`` holds the text there if it may differ from that of other places
    with the same suffix.  It is null where equal keys mean equal texts: if
    all places of the suffix have the same surroundings, and for the single
    stretches around suffixes with too many places to compare.  Of those, a
    row without a key is a range that is known to occur twice, and a row
    without a text tells that its key does.
    """
    context = docs.sparkSession.sparkContext
    differ = shared.where("differ")
    marks = context.broadcast((bitmap(shared), bitmap(differ), bitmap(differ.where(F.col("n") > COMPARED_PLACES))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_shared, differ, crowded = marks.value
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            for at, texts in buffers(as_bytes(batch.column(0).to_pylist())):
                keys, owner, start, count, _ = sampled(texts, length)
                some = marked(all_shared, keys)
                keys, owner, start, end = keys[some], owner[some], start[some], (start + count + length - 1)[some]
                crowd = marked(crowded, keys)
                bodies = [texts[t][a:b] for t, a, b in zip(owner[crowd].tolist(), start[crowd].tolist(), end[crowd].tolist(), strict=True)]
                for hashes, row, place in stretches_in(bodies, length):
                    text, place, keyed = names[at + owner[crowd][row]], start[crowd][row] + place, hashes.view(np.int64)
                    twice = occur_twice(hashes)
                    yield stretch_rows(keyed[~twice], text[~twice], place[~twice], place[~twice] + length)
                    if twice.any():
                        first, last = joined_stretches(np.flatnonzero(twice), row)
                        yield stretch_rows(None, text[first], place[first], place[last] + length)
                        yield stretch_rows(np.unique(keyed[twice]), None, None, None)
                keys, owner, start, end = keys[~crowd], owner[~crowd], start[~crowd], end[~crowd]
                bodies = [texts[t][a:b] if d else None for t, a, b, d in zip(owner.tolist(), start.tolist(), end.tolist(), marked(differ, keys).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names[at + owner]), pa.array(start), pa.array(end), pa.array(bodies, pa.binary())], schema=STRETCH)

    return docs.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(run, "key long, text_key long, start long, end long, body binary")


def counted_ranges(stretches: DataFrame) -> DataFrame:
    """Ranges whose key occurs twice; copies of a text are added up before anything is brought together."""
    places = stretches.where("key is not null").groupBy("key", "text_key", "start", "end").agg(F.count("*").alias("n"))
    # A key without a text stands for two places.  The keys are stored, so that the join can split frequent ones.
    number = F.when(F.col("text_key").isNull(), 2).otherwise(F.col("n"))
    twice = places.groupBy("key").agg(F.sum(number).alias("n")).where("n > 1").select("key").checkpoint()
    ranges = places.where("text_key is not null").join(twice, "key", "left_semi")
    return ranges.union(stretches.where("key is null").withColumn("n", F.lit(1)).select(*ranges.columns)).select("text_key", "start", "end")


def compared_ranges(stretches: DataFrame, length: int) -> DataFrame:
    """Ranges of the stretches that occur twice among the bodies of one key."""
    schema = pa.schema([STRETCH.field(n) for n in ("text_key", "start", "end")])

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        starts, names = rows.column("start").to_numpy(), rows.column("text_key").to_numpy()
        hashes, owners, places = map(np.concatenate, zip(*stretches_in(rows.column("body").to_pylist(), length), strict=True))
        found = np.flatnonzero(occur_twice(hashes))
        if not len(found):
            return pa.RecordBatch.from_pylist([], schema)
        first, last = joined_stretches(found, owners)
        owner = owners[first]
        return pa.RecordBatch.from_arrays([pa.array(names[owner]), pa.array(starts[owner] + places[first]), pa.array(starts[owner] + places[last] + length)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The rows of the last suffix wait, since more of them may follow.
            keys = batch.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and held[-1].column("key")[0].as_py() != keys[0]:
                if ready := [b for b in (*held, batch.slice(0, cut)) if b.num_rows]:
                    yield ranges(pa.Table.from_batches(ready))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield ranges(pa.Table.from_batches(held))

    return stretches.repartition("key").sortWithinPartitions("key").mapInArrow(run, "text_key long, start long, end long")


def repeated_ranges(stretches: DataFrame, length: int) -> DataFrame:
    """``text_key``, ``start`` and ``end`` of bytes in stretches that occur twice."""
    path = shared_dir(stretches.sparkSession, "stretches")
    stretches.write.parquet(path)
    stretches = stretches.sparkSession.read.parquet(path)
    counted = counted_ranges(stretches.where("body is null"))
    return counted.union(compared_ranges(stretches.where("body is not null"), length)).distinct()


def without(row: dict) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes and runs removed, and what is left."""
    data, parts, end, runs, gone = (row["text"] or "").encode("utf-8", "replace"), [], 0, 0, 0
    for span in sorted(row["ranges"] or [], key=lambda r: r["start"]):
        if span["start"] > end or not runs:
            parts.append(data[end : span["start"]])
            runs, end = runs + 1, span["start"]
        gone += max(0, span["end"] - end)
        end = max(end, span["end"])
    return len(data), gone, runs, b"".join([*parts, data[end:]])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes that are ``kept``, for each row of ``docs``."""
    checkpoint_root(docs.sparkSession)
    levels, shared = SuffixLevels(), None
    for k in range(batches):
        found = levels.add(suffix_keys(docs.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == k), length))
        shared = found if shared is None else shared.union(found)
    ranges = repeated_ranges(shared_stretches(docs, shared, length), length)
    # Stored, so that the join can split a text with very many copies.
    by_text = ranges.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).checkpoint()
    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(by_text, "text_key", "left")
    fields = [(n, T.LongType(), pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")] + [("kept", T.BinaryType(), pa.binary())]

    def make():
        return lambda rows: list(zip(*map(without, rows), strict=True))

    return map_texts(joined.select("doc_id", F.struct("text", "ranges").alias("passage")), make, fields, "passage", drop=("passage",))


def kept_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
