"""Collocations: phrases whose words stand together far more often than chance would have it.

Words and pairs of words are counted first.  Then every place in a text gives
the phrase of up to ``MOST_WORDS`` words that starts there.  Sorted by their
words, phrases with the same beginning are neighbours, so one pass over the
sorted stream counts the phrases of every length.  A batch of the stream only
reports what is frequent in it or may go on in the batch next to it; the sums
of these reports are exact.

The counts are then joined with themselves twice by merging sorted streams:
by how phrases begin, for the count of the part before a cut, and by how they
end, for the part behind it.  The same two orders give how often a phrase goes
on to the right or the left.

A phrase with a rare word or pair is rare, so phrases end in front of it.
Frequent words and pairs are marked in bitmaps of bounded size.  A rare one
that shares a bit with a frequent one costs some work and changes no result.

Null texts hold no words, a null language counts as ``und``.  Repeated rows
count each time.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.texts import read_documents, slices
from postlens.session import checkpoint_root, shared_dir

MOST_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# 0 for bytes of words, 1 between words, 2 where a phrase has to end.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[list(b" \t")] = 1
BYTE_CLASS[list(b".,;:!?\n\x0b\x0c\r")] = 2
MOST_BITS = 1 << 30
BITS_EACH = 32
# Up to so many languages, their word counts are sent to all tasks.
SENT_LANGUAGES = 10_000
COUNTS = "lang string, phrase string, count long"


def split_words(data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words in an array of bytes, the place where each starts, and the number of phrase ends before it."""
    kinds = BYTE_CLASS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words.dictionary_encode(), starts, np.cumsum(kinds == 2, dtype=np.int32)[starts]


def words_of_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.DictionaryArray, np.ndarray, np.ndarray, pa.Array]]:
    """For slices of a batch of ``(lang, text)``: words, their piece, the number of their language, and the languages."""
    texts = batch.column(1).to_pylist()
    for a, b in slices(texts):
        raw = [(t or "").encode().lower() for t in texts[a:b]]
        words, starts, piece = split_words(np.frombuffer(b"\n".join(raw), np.uint8))
        langs = batch.column(0).slice(a, b - a).dictionary_encode()
        document = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")
        yield words, piece, langs.indices.to_numpy()[document], langs.dictionary


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _, lang, langs in words_of_batch(batch):
            size = max(len(words.dictionary), 1)
            keys, counts = np.unique(lang.astype(np.int64) * size + words.indices.to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(keys // size)), words.dictionary.take(pa.array(keys % size)), pa.array(counts)], names=["lang", "phrase", "count"])


def bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap, a power of two in size, with the bit of each ``hash`` set."""
    bits = min(MOST_BITS, 1 << max(15, (hashes.count() * BITS_EACH).bit_length()))
    places = hashes.select(F.col("hash").bitwiseAND(bits - 1).alias("place"))
    blocks = places.groupBy(F.expr("place div 32768").alias("block")).agg(F.expr("bitmap_construct_agg(place % 32768)").alias("bits"))
    found = np.zeros(bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        found[row.block * 4096 : (row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def word_hash(word: Column) -> Column:
    return F.xxhash64(word)


def pair_hash(first: Column, second: Column) -> Column:
    return F.shiftleft(word_hash(first), 1).bitwiseXOR(word_hash(second))


def changes(columns: list[np.ndarray]) -> np.ndarray:
    """Where sorted rows differ from the row before, at the latest in each of the columns."""
    new = np.ones((len(columns), len(columns[0])), bool)
    for k, column in enumerate(columns):
        new[k, 1:] = column[1:] != column[:-1]
    return np.logical_or.accumulate(new)


def phrases_from(ids: np.ndarray, lang: np.ndarray, joined: np.ndarray, least: int, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Different phrases of ``least`` to ``most`` words, the longest from each place: columns of language and words, and counts.

    ``joined`` tells whether a phrase may go on behind each word.  Columns behind the end of a phrase hold -1.
    """
    joined = np.concatenate([joined, np.zeros(most, bool)])
    ids = np.concatenate([ids, np.zeros(most, ids.dtype)])
    at = np.flatnonzero(np.logical_and.reduce([joined[k : len(joined) - most + k] for k in range(least - 1)]))
    columns, going = [lang[at], ids[at]], np.ones(len(at), bool)
    for k in range(1, most):
        going = going & joined[at + k - 1]
        columns.append(np.where(going, ids[at + k], -1))
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    first = np.flatnonzero(changes(columns)[-1]) if len(at) else at
    return [c[first] for c in columns], np.diff(first, append=len(at))


def phrase_text(columns: list[np.ndarray], dictionary: pa.Array) -> pa.Array:
    """Each word followed by a space, so that phrases which begin alike are neighbours when sorted."""
    ended = pa.concat_arrays([pc.binary_join_element_wise(dictionary, "", " "), pa.array([""])])
    return pc.binary_join_element_wise(*(ended.take(pa.array(np.where(c < 0, len(dictionary), c))) for c in columns), "")


def starting_phrases(docs: DataFrame, words: np.ndarray, pairs: np.ndarray | None, least: int, most: int) -> DataFrame:
    """Phrases from each place whose words, and pairs of words, are marked in the bitmaps; counted within slices of a batch."""
    known = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = known.value
        for batch in batches:
            for found, piece, lang, langs in words_of_batch(batch):
                ids = found.indices.to_numpy()
                hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in found.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
                frequent = marked(hashes, words)[ids]
                joined = frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:])
                if pairs is not None:
                    joined &= marked(hashes[ids[:-1]] << np.uint64(1) ^ hashes[ids[1:]], pairs)
                columns, counts = phrases_from(ids, lang, joined, least, most)
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(columns[0])), phrase_text(columns[1:], found.dictionary), pa.array(counts)], names=["lang", "phrase", "count"])

    return docs.mapInArrow(run, COUNTS)


def count_beginnings(stream: DataFrame, least: int, most: int, min_count: int) -> DataFrame:
    """Counts of all phrases of ``least`` to ``most`` words that phrases of the sorted ``stream`` begin with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text = batch.column(1)
            data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(text)], text), "\n")[0].as_buffer(), np.uint8)
            found, _, row = split_words(data)
            grid = np.full((most, len(text)), -1)
            grid[np.arange(len(row)) - np.searchsorted(row, row), row] = found.indices.to_numpy()
            new = changes([batch.column(0).dictionary_encode().indices.to_numpy(), *grid])
            counts = batch.column(2).to_numpy()
            for k in range(least, most + 1):
                first = np.flatnonzero(new[k])
                total = np.add.reduceat(counts, first)
                told = total >= min_count
                told[[0, -1]] = True
                told &= grid[k - 1, first] >= 0
                at = first[told]
                phrases = phrase_text([grid[j, at] for j in range(k)], found.dictionary)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), phrases, pa.array(total[told])], names=["lang", "phrase", "count"])

    return stream.mapInArrow(run, COUNTS)


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """``(lang, phrase, count)`` of all phrases of two words or more that occur ``min_count`` times."""

    def frequent(counted: DataFrame) -> DataFrame:
        return counted.groupBy("lang", F.rtrim("phrase").alias("phrase")).agg(F.sum("count").alias("count")).where(F.col("count") >= min_count).checkpoint()

    known = bitmap(words.select(word_hash(F.col("phrase")).alias("hash")))
    pairs = frequent(starting_phrases(docs, known, None, 2, 2))
    both = F.split("phrase", " ")
    known_pairs = bitmap(pairs.select(pair_hash(both[0], both[1]).alias("hash")))
    path = shared_dir(docs.sparkSession, "phrases")
    starting_phrases(docs, known, known_pairs, 3, MOST_WORDS).write.parquet(path)
    stream = docs.sparkSession.read.parquet(path).orderBy("lang", "phrase")
    return pairs.union(frequent(count_beginnings(stream, 3, MOST_WORDS, min_count)))


def part(words: Column, start: int | Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score, without those that are always part of a longer one.

    ``docs`` has ``lang`` and ``text``.  A phrase of ``a`` occurrences is cut
    where its parts, with ``l`` and ``r`` occurrences among ``n`` words, score
    lowest: ``floor(1000 * a * n / (l * r))``.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = docs.mapInArrow(count_words, COUNTS).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    # Rare words are only needed for their sum, which stands under null.
    words = words.groupBy("lang", F.when(F.col("count") >= min_count, F.col("phrase")).alias("phrase")).agg(F.sum("count").alias("count")).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    single = words.where("phrase is not null")
    longer = frequent_phrases(docs, single, min_count)
    totals = F.broadcast(totals) if totals.count() <= SENT_LANGUAGES else totals

    counts = single.union(longer)
    before = counts.select("lang", F.col("phrase").alias("before"), F.col("count").alias("l")).hint("merge")
    behind = counts.select("lang", F.col("phrase").alias("behind"), F.col("count").alias("r")).hint("merge")
    split = longer.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = split.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", part(F.col("words"), 1, F.col("k")).alias("before"), part(F.col("words"), F.col("k") + 1, F.size("words")).alias("behind"))
    wide = "cast({} as decimal(38, 0))".format
    score = F.expr(f"{wide('cast(a as decimal(19, 0)) * 1000 * n')} div {wide('cast(l as decimal(19, 0)) * r')}")
    scored = parts.join(before, ["lang", "before"]).join(behind, ["lang", "behind"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # What holds a phrase in a longer one also holds it in one that is a single word longer.
    long = split.where(F.size("words") > 2)
    inside = long.select("lang", part(F.col("words"), 1, F.size("words") - 1).alias("phrase"), "a").union(long.select("lang", part(F.col("words"), 2, F.size("words")), "a"))
    wider = inside.groupBy("lang", "phrase").agg(F.max("a").alias("wider")).hint("merge")
    kept = lowest.join(wider, ["lang", "phrase"], "left").where("wider is null or wider < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of every language in the documents."""
    return collocations(read_documents(spark, tables_dir))
