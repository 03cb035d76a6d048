"""Secrets in texts: known formats, and random strings told by character models.

Values behind words like ``password`` or ``token``, access keys and long
hexadecimal numbers are found by their patterns.  Other long strings are
judged by two Markov models of neighbouring characters, one of random
strings and one of ordinary identifiers: where the first explains a string
better by ``min_log_ratio`` for each character, it is reported as ``random``.

The models are trained from labelled strings of ``SAMPLE_DOCS`` documents
taken by hash: values found behind secret words, and hashes of texts, are
random; long words are ordinary, and so are the paths, names and dated files
that words are put together to.  They form one table of log ratios for each
pair of characters, which is part of the query.  Everything runs in built-in
expressions.

Null texts count as empty: no spans.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.texts import bounded_sample, neutral, read_documents

ASSIGN = r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
RANDOM = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": RANDOM}
BASE_KINDS = 3
SPANS = "array<struct<start:int,kind:int,end:int>>"
ASSIGNED_CHARS = 12
SYMBOLS = string.ascii_letters + string.digits + "+/_-"
SAMPLE_DOCS = 3000
SAMPLE_WORD = r"(?<![A-Za-z0-9_])[A-Za-z_]{8,60}(?![A-Za-z0-9_])"
SAMPLE_NAMES = 50
# Matches whose places are added up in one go; longer lists of them are put together from blocks.
BLOCK = 256


def assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 1)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(value, random)`` from a bounded sample of texts."""
    sample = bounded_sample(docs.where("text is not null").select("doc_id", "text"), SAMPLE_DOCS)
    found = F.transform(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), lambda v: F.struct(F.substring(v, 1, 200).alias("value"), F.lit(True).alias("random")))
    digest = F.sha2("text", 512)
    made = F.array(*(F.struct(v.alias("value"), F.lit(True).alias("random")) for v in (digest, F.base64(F.unhex(digest)))))
    words = F.transform(F.regexp_extract_all("text", F.lit(SAMPLE_WORD), F.lit(0)), lambda v: F.struct(v.alias("value"), F.lit(False).alias("random")))
    return sample.select(F.explode(F.concat(found, made, words, ordinary_names())).alias("s")).select("s.value", "s.random")


def ordinary_names() -> Column:
    """Labelled paths, compound names and dated file names put together from the words of a text."""
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,20}"), F.lit(0))

    def names(i: Column, all_words: Column) -> Column:
        part = F.slice(all_words, i * 4 + 1, 4)
        lower = F.transform(part, F.lower)
        date = F.timestamp_seconds(F.pmod(F.xxhash64(part), F.lit(2_000_000_000)))
        camel = F.array_join(F.transform(part, F.initcap), "")
        dated = [F.concat_ws(mark, F.date_format(date, form), F.get(lower, F.lit(0))) for mark, form in (("-", "yyyy-MM-dd'T'HH-mm-ss"), ("/", "yyyy/MM/dd"), ("_", "yyyyMMdd_HHmmss"))]
        numbered = F.concat(F.array_join(lower, "_"), F.pmod(F.xxhash64(part), F.lit(1000)).cast("string"))
        return F.array(F.array_join(lower, "/"), F.array_join(lower, "-"), camel, numbered, F.upper(F.array_join(part, "_")), *dated)

    made = bound(words, lambda w: F.flatten(F.transform(F.sequence(F.lit(0), F.least(F.floor(F.size(w) / 4), F.lit(SAMPLE_NAMES)).cast("int")), lambda i: names(i, w))))
    return F.transform(F.filter(made, lambda v: v.isNotNull()), lambda v: F.struct(v.alias("value"), F.lit(False).alias("random")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often a lambda function in it refers to it."""
    return F.transform(F.array(value), use)[0]


def transitions(counts: list[list[int]], weight: float = 5.0) -> list[float]:
    """Chance of each symbol after each other one; rare pairs lean on how common the second symbol is."""
    seen = [sum(column) + 0.5 for column in zip(*counts, strict=True)]
    return [(n + weight * total / sum(seen)) / (sum(line) + weight) for line in counts for n, total in zip(line, seen, strict=True)]


def log_ratios(labelled: DataFrame) -> list[float]:
    """For each pair of symbols how much likelier the second follows the first in random strings.

    Index 0 stands for any other character, and for the start of a string.
    """
    places = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substr("value", i, F.lit(2)))
    pairs = labelled.where(F.length("value") > 1).select("random", F.explode(places).alias("pair")).groupBy("random", "pair").count().collect()
    width = len(SYMBOLS) + 1
    counts = {kind: [[0] * width for _ in range(width)] for kind in (True, False)}
    for row in pairs:
        first, second = (SYMBOLS.find(c) + 1 for c in row.pair)
        counts[row.random][first][second] += row["count"]
    chance = {kind: [math.log(p) for p in transitions(table)] for kind, table in counts.items()}
    return [0.0 if k < width else round(a - b, 3) for k, (a, b) in enumerate(zip(chance[True], chance[False], strict=True))]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean of the log ratios of a string's neighbouring characters."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def step(done: Column, char: Column) -> Column:
        symbol = F.position(char, F.lit(SYMBOLS))
        return F.struct(symbol.alias("last"), (done["sum"] + F.get(table, done["last"] * (len(SYMBOLS) + 1) + symbol)).alias("sum"))

    return F.aggregate(F.split(value, ""), start, step, lambda done: done["sum"] / F.char_length(value))


def spans(text: Column, found: Column, kind: int, keep) -> Column:
    """Places of the ``found`` matches of a pattern in ``text``: the text between them tells where they are."""
    between = F.split(text, list(KINDS.values())[kind], -1)
    none = F.array().cast(SPANS)

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(x["match"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    pairs = F.filter(F.arrays_zip(found.alias("match"), between.alias("gap")), lambda x: x["match"].isNotNull())

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        return bound(own, lambda o: F.struct(o["at"].alias("at"), F.concat(done["blocks"], F.array(o["spans"])).alias("blocks")))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(BLOCK))
    blocks = bound(pairs, lambda all_pairs: F.transform(starts, lambda i: F.slice(all_pairs, i, BLOCK)))
    placed = F.flatten(F.aggregate(blocks, empty, add_block, lambda done: done["blocks"]))
    return F.when(F.size(found) > 0, placed).otherwise(none)


def find_secrets(docs: DataFrame, ratios: list[float], min_log_ratio: float = 2.0) -> DataFrame:
    """``docs`` with ``secrets``: sorted (start, kind, end) in code points, end exclusive; kinds count as in ``KINDS``."""
    docs = docs.drop("secrets")
    inner = neutral(docs, "text")
    text = F.coalesce("text", F.lit(""))
    matches = inner.select("*", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"found_{k}") for k, p in enumerate(KINDS.values())))
    keep = [lambda m: F.char_length(assigned_value(m)) >= ASSIGNED_CHARS, lambda m: F.lit(True), lambda m: F.lit(True), lambda m: log_ratio(m, ratios) >= min_log_ratio]
    placed = F.concat(*(spans(text, F.col(f"found_{k}"), k, keep[k]) for k in range(len(KINDS))))
    return matches.select(*inner.columns, F.array_sort(placed)).toDF(*docs.columns, "secrets")


def joined(found: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = find_secrets(docs, log_ratios(labelled_strings(docs))).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < BASE_KINDS)
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS) if k < BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
