"""Personal data in texts, found by several weak labelers that vote.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers
are always reported.  Looser candidates (numbers that are grouped like phone
or card numbers, addresses written out with "at" and "dot", names behind a
title) are reported when the span classifier takes them for personal data.

Each labeler votes for, against or not at all: the format, a gazetteer,
words in front of the span, the variety of its digits and its surroundings.
Spark counts how often each combination of votes occurs in all texts;
expectation-maximisation estimates from these counts how reliable every
labeler is, and a logistic classifier is trained on the resulting
probabilities.  There are at most ``len(KINDS) * 3 ** len(LABELERS)``
combinations, whatever the size of the collection.

Null texts count as empty: no spans.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.texts import map_texts, read_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "spelled", "person")
LABELERS = ("format", "gazetteer", "context", "digits", "edges")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])+")
PHONE_SHAPE = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
CARD_SHAPE = re.compile(r"[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}")
SHAPES = re.compile(rf"(?<![0-9])(?:{CARD_SHAPE.pattern}|{PHONE_SHAPE.pattern})(?![0-9])")
SPELLED = re.compile(r"([A-Za-z0-9._-]{1,64}) ?[(\[ ]at[)\] ] ?([A-Za-z0-9-]{1,63}) ?[(\[ ]dot[)\] ] ?([A-Za-z]{2,10})\b")
PERSON = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\b\.? ([A-Z][a-z]+)(?: [A-Z][a-z]+)?")

# Endings of common mail domains, and common given names in four languages.
DOMAIN_ENDINGS = frozenset("com org net edu gov io de fr es uk eu info".split())
GIVEN_NAMES = frozenset("Anna Maria John James Mary Robert Michael David Sarah Laura Peter Thomas Hans Klaus Jean Pierre Marie Claire Carlos Juan Carmen Jose Luis Sofia".split())
# Words that announce personal data, and words that announce other numbers.
CUES = re.compile(r"mail|phone|tel|call|fax|mobile|contact|card|visa|ssn|address|name", re.IGNORECASE)
OTHER_CUES = re.compile(r"order|version|invoice|isbn|page|token|total|price|#|\$|=", re.IGNORECASE)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def addresses(text: str) -> Iterator[Span]:
    """Four numbers joined by dots, taken from the left of each longer chain."""
    for chain in DOTTED.finditer(text):
        if chain.group().count(".") < 3:
            continue
        parts = list(re.finditer("[0-9]+", chain.group()))
        for four in zip(*[iter(parts)] * 4, strict=False):
            if all(len(v := p.group().lstrip("0")) <= 3 and int(v or 0) <= 255 for p in four):
                yield "ip", chain.start() + four[0].start(), chain.start() + four[3].end()


def cards(text: str) -> Iterator[Span]:
    for match in GROUPED.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", match.group())) <= 19 and luhn(digits):
            yield "card", match.start(), match.end()


def phones(text: str) -> Iterator[Span]:
    for match in INTERNATIONAL.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, match.group())) <= 15:
            yield "phone", match.start(), match.end()


def base_spans(text: str) -> list[Span]:
    return sorted(itertools.chain(emails(text), addresses(text), cards(text), phones(text)), key=lambda s: (s[1], KINDS.index(s[0])))


def count_digits(text: str) -> int:
    return sum(map(str.isdigit, text))


def grouped_numbers(text: str, start: int, end: int, part: str = "[^ ]+") -> Iterator[tuple[int, int]]:
    """Neighbouring parts of a range, joined from the left until they have the digits of a phone number."""
    found: list[tuple[int, int]] = []
    first = None
    for match in re.compile(part).finditer(text, start, end):
        if count_digits(match.group()) > 19:
            # Digits without a break that are too many for a card are no candidate.
            if part != "[0-9]+":
                found += grouped_numbers(text, *match.span(), "[0-9]+")
            first = None
            continue
        first = match.start() if first is None else first
        if count_digits(text[first : match.end()]) >= 9:
            found.append((first, match.end()))
            first = None
    if first is not None and found and count_digits(text[found[-1][0] : end]) <= 19:
        found[-1] = found[-1][0], end
    yield from found


def numbers(text: str, taken: list[Span]) -> Iterator[Span]:
    """Numbers as long as those of phones and cards, outside the ``taken`` spans.

    Runs of digits that are too long for one phone number are taken apart,
    since lists and tables put several numbers side by side.
    """
    at = 0
    for _, a, b in [*taken, ("", len(text), len(text))]:
        for run in NUMBER.finditer(text, at, a) if a > at else ():
            n, (start, end) = count_digits(run.group()), run.span()
            if 9 <= n <= 15:
                yield "number", start, end
            elif n > 15:
                for shape in SHAPES.finditer(text, start, end):
                    yield from (("number", *s) for s in grouped_numbers(text, start, shape.start()))
                    yield "number", *shape.span()
                    start = shape.end()
                yield from (("number", *s) for s in grouped_numbers(text, start, end))
        at = max(at, b)


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates beside the well-formed spans; they overlap none of them."""
    found = list(numbers(text, taken))
    if "dot" in text:
        found += [("spelled", m.start(), m.end()) for m in SPELLED.finditer(text)]
    found += [("person", m.start(), m.end()) for m in PERSON.finditer(text)]
    found.sort(key=lambda s: s[1])
    out, busy = [], iter(taken)
    block, end = next(busy, None), 0
    for span in found:
        while block and max(end, block[2]) <= span[1]:
            block = next(busy, None)
        if span[1] >= end and not (block and block[1] < span[2]):
            out.append(span)
            end = span[2]
    return out


def votes(text: str, span: Span) -> tuple[int, ...]:
    """One vote of each labeler: 1 for personal data, -1 against it, 0 for none."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - 30) : start]
    digits = re.sub("[^0-9]", "", found)
    by_format = 1 if kind in BASE_KINDS or kind == "number" and (PHONE_SHAPE.fullmatch(found) or CARD_SHAPE.fullmatch(found) and luhn(digits)) else 0
    if kind in ("email", "spelled"):
        known = re.split(r"[^A-Za-z]+", found)[-1].lower() in DOMAIN_ENDINGS
    elif kind == "person":
        known = bool(GIVEN_NAMES & set(re.split("[ .]+", found)))
    elif kind == "ip":
        known = found.split(".")[0] not in ("0", "127", "255")
    else:
        known = len(digits) not in (14, 15, 16) or digits[0] in "3456"
    context = -1 if OTHER_CUES.search(before) else 1 if CUES.search(before) else 0
    variety = 0 if not digits else 1 if len(set(digits)) >= 4 else -1
    alone = not (start and text[start - 1].isalnum()) and not (end < len(text) and text[end].isalnum())
    return by_format, 1 if known else -1, context, variety, 1 if alone else -1


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (-1, 0, 1) that occur ``counts`` times.

    Returns for each pattern the probability that it is personal data, and
    for each class, labeler and vote how likely that vote is.
    """
    truth = 1 / (1 + np.exp(-patterns.sum(axis=1)))
    cases = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        weights = np.stack([1 - truth, truth]) * counts
        rates = np.einsum("cp,plv->clv", weights, cases) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("plv,clv->cp", cases, np.log(rates))
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return truth, rates


def features(kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[kinds], patterns, np.abs(patterns)]).astype(float)


def fit_classifier(x: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic classifier for soft labels, by Newton steps with a small penalty."""
    weights = np.zeros(x.shape[1])
    share = counts / counts.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - truth)) + 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, text: str = "text") -> np.ndarray | None:
    """Weights of the span classifier from the votes on every candidate in ``docs``; None without candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    base = base_spans(value)
                    seen.update((KINDS.index(s[0]), *votes(value, s)) for s in base + loose_spans(value, base))
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], names=["pattern", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "pattern array<int>, n long")
    rows = found.groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return None
    patterns, counts = np.array([r.pattern for r in rows]), np.array([r.n for r in rows], float)
    truth, _ = reliabilities(patterns[:, 1:], counts)
    return fit_classifier(features(patterns[:, 0], patterns[:, 1:]), truth, counts)


def spans_of(text: str, weights: np.ndarray | None, threshold: float) -> list[Span]:
    base = base_spans(text)
    loose = loose_spans(text, base) if weights is not None else []
    if loose:
        x = features(np.array([KINDS.index(s[0]) for s in loose]), np.array([votes(text, s) for s in loose]))
        loose = [s for s, value in zip(loose, 1 / (1 + np.exp(-(x @ weights))), strict=True) if value >= threshold]
    return sorted(base + loose, key=lambda s: (s[1], KINDS.index(s[0])))


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_personal_data(docs: DataFrame, weights: np.ndarray | None, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Append ``personal_data``: an array of (kind, start, end) in code points, end exclusive."""

    def make():
        return lambda texts: [[[{"kind": k, "start": a, "end": b} for k, a, b in spans_of(t or "", weights, threshold)] for t in texts]]

    return map_texts(docs, make, [("personal_data", T.ArrayType(SPAN), pa.list_(ARROW_SPAN))], text)


def mask_spans(text: str | None, spans: list[Span]) -> str | None:
    """Put ``[kind]`` in the place of each span; overlapping spans become one."""
    parts, end = [], 0
    for kind, a, b in spans:
        if a >= end:
            parts += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]]) if parts else text


def mask_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind."""
    weights, columns = train(docs, text), docs.columns

    def make():
        return lambda texts: [[mask_spans(t, spans_of(t or "", weights, threshold)) for t in texts]]

    return map_texts(docs, make, [(text, T.StringType(), pa.string())], text).select(*(f"`{c}`" for c in columns))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = find_personal_data(docs, train(docs)).withColumn("base", F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS)))
    counts = [F.size(F.filter("base.kind", lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
