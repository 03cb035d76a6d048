"""Language identification with interpolated Kneser-Ney character models.

One model of order four is trained for each language from a bounded sample
of labelled documents (``docs_per_language`` each, taken by hash).  Spark
counts the character n-grams; the smoothed probabilities of all languages
stand side by side in arrays sorted by n-gram hash, which are small enough
to send to every task.  A document gets the language with the lowest
cross-entropy per character over its whole text.

Rejection is calibrated on labelled documents that the models have not
seen.  The excess of a document is its cross-entropy over the median there;
it is accepted up to ``slack`` times the 90 % quantile of the excess, and
up to ``LEAST_EXCESS`` in any case, so that single odd or mislabelled
documents do not move the limit.  Short texts get more room, since chance
plays a larger part in them.

Texts that are null or have no letter get ``und`` with score 0 and are not
accepted.  If there is no labelled document, every text gets ``und``.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.texts import map_texts, neutral, read_documents

ORDER = 4
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Labels that models are made for at most; there are about 7000 living languages.
MOST_LANGUAGES = 10_000
# Excess in nats a character that is always accepted: each character a third less likely than usual.
LEAST_EXCESS = math.log(1.5)
# Number of characters at which chance doubles the variance of the cross-entropy.
SHORT_TEXT = 30
# Characters over which a text is taken to stay in one language, for the excess.
STRETCH = 200
# Possible characters that a model keeps a little probability for.
ALPHABET = 5000


def normalise(text: str | None) -> str:
    """Lower-case letters with single spaces between words, and a space at both ends."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def gram_hashes(points: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` code points that end at each position from ``order - 1`` on."""
    n = len(points) - order + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(order):
        out = (out ^ points[i : i + n].astype(np.uint64)) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


@dataclass
class Models:
    """Sorted hash arrays for each order, with one row of log-probabilities per n-gram.

    ``weights[k]`` belongs to contexts of ``k`` characters: the share that
    goes to the next lower order, by language.
    """

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: dict[int, tuple[np.ndarray, np.ndarray]]
    typical: np.ndarray | None = None
    excess: np.ndarray | None = None

    def log_probabilities(self, points: np.ndarray, order: int = ORDER) -> np.ndarray:
        """For each character from ``order - 1`` on: its log-probability in each language."""
        if order == 0:
            return np.full((len(points), len(self.languages)), -math.log(ALPHABET))
        keys, values = self.grams[order]
        wanted = gram_hashes(points, order)
        at = np.searchsorted(keys, wanted)
        at[at == len(keys)] = 0
        out = values[at]
        missing = np.flatnonzero(keys[at] != wanted)
        if len(missing):
            spots = missing[:, None] + np.arange(order)
            windows = points[spots]
            out[missing] = self.back_off(windows)
        return out

    def back_off(self, windows: np.ndarray) -> np.ndarray:
        """Log-probabilities of n-grams (one per row) that no language has seen."""
        order = windows.shape[1]
        if order == 1:
            contexts, shares = self.weights[0]
            return np.broadcast_to(shares[0] - math.log(ALPHABET), (len(windows), len(self.languages))).copy()
        context = hash_rows(windows[:, :-1])
        contexts, shares = self.weights[order - 1]
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        out = np.where((contexts[at] == context)[:, None], shares[at], 0.0)
        lower = hash_rows(windows[:, 1:])
        keys, values = self.grams[order - 1]
        at = np.minimum(np.searchsorted(keys, lower), len(keys) - 1)
        known = keys[at] == lower
        out[known] += values[at[known]]
        if not known.all():
            out[~known] += self.back_off(windows[~known, 1:])
        return out


def hash_rows(windows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(windows), np.uint64)
    for i in range(windows.shape[1]):
        out = (out ^ windows[:, i].astype(np.uint64)) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def fit(counts: dict[str, dict[str, int]], discount: float = 0.75) -> Models:
    """Models from the counts of character 4-grams by language.

    The highest order uses the counts, each lower order the number of
    different characters seen in front of an n-gram.
    """
    languages = sorted(counts)
    by_order: dict[int, list[dict[str, int]]] = {ORDER: [counts[x] for x in languages]}
    for order in range(ORDER - 1, 0, -1):
        by_order[order] = [Counter(gram[1:] for gram in higher) for higher in by_order[order + 1]]
    models = Models(languages, {}, {})
    lower: dict[str, np.ndarray] = {}
    for order in range(1, ORDER + 1):
        tables = by_order[order]
        totals, kinds = [Counter() for _ in languages], [Counter() for _ in languages]
        for table, total, kind in zip(tables, totals, kinds, strict=True):
            for gram, n in table.items():
                total[gram[:-1]] += n
                kind[gram[:-1]] += 1
        share = {}
        for context in set().union(*totals):
            share[context] = np.array([discount * k[context] / t[context] if t[context] else 1.0 for t, k in zip(totals, kinds, strict=True)])
        grams = {}
        for gram in set().union(*tables):
            own = np.array([max(table.get(gram, 0) - discount, 0) / total[gram[:-1]] if total[gram[:-1]] else 0.0 for table, total in zip(tables, totals, strict=True)])
            grams[gram] = own + share[gram[:-1]] * (lower[gram[1:]] if order > 1 else 1 / ALPHABET)
        models.grams[order] = sorted_arrays(grams, len(languages))
        models.weights[order - 1] = sorted_arrays(share, len(languages))
        lower = grams
    return models


def sorted_arrays(table: dict[str, np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order and the logarithms of the rows that belong to them."""
    if not table:
        return np.zeros(1, np.uint64), np.zeros((1, width))
    names = list(table)
    length = len(names[0])
    points = np.array([[ord(c) for c in name] for name in names], np.uint32).reshape(len(names), length)
    hashes = hash_rows(points)
    order = np.argsort(hashes)
    return hashes[order], np.log(np.array([table[n] for n in names]))[order]


def entropies(models: Models, texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cross-entropy of each text in each language (nats a character), its excess, and the number of characters scored.

    The excess is taken stretch by stretch over the typical value of the
    language that fits there best, so a text may change between known
    languages.  It is 0 while the models have no typical values.
    """
    clean = [normalise(t) for t in texts]
    has_letter = [any(map(str.isalpha, c)) for c in clean]
    padded = ["   " + c if ok else "" for c, ok in zip(clean, has_letter, strict=True)]
    lengths = np.array([max(len(p) - ORDER + 1, 0) for p in padded])
    out, excess = np.zeros((len(texts), len(models.languages))), np.zeros(len(texts))
    full = np.flatnonzero(lengths)
    if len(full):
        points = code_points("".join(padded))
        logs = models.log_probabilities(points)
        starts = np.cumsum([0, *(len(p) for p in padded)])[:-1]
        parts = np.maximum(lengths[full] // STRETCH, 1)
        first = np.cumsum(parts) - parts
        text, count = np.repeat(full, parts), np.repeat(parts, parts)
        place = np.arange(len(text)) - np.repeat(first, parts)
        begin, end = lengths[text] * place // count, lengths[text] * (place + 1) // count
        # Windows that reach into the next text lie between the ranges.
        edges = np.stack([starts[text] + begin, starts[text] + end], axis=1).ravel()
        logs = np.concatenate([logs, np.zeros((1, logs.shape[1]))])
        sums = -np.add.reduceat(logs, edges, axis=0)[::2]
        out[full] = np.add.reduceat(sums, first, axis=0) / lengths[full, None]
        if models.typical is not None:
            over = (sums - (end - begin)[:, None] * models.typical).min(axis=1)
            excess[full] = np.add.reduceat(over, first) / lengths[full]
    return out, excess, lengths


def chance_factor(lengths: np.ndarray) -> np.ndarray:
    """How much wider the cross-entropy of a text of each length scatters than that of a long one."""
    return np.sqrt(1 + SHORT_TEXT / np.maximum(lengths, 1))


def labelled_sample(docs: DataFrame, label: str, text: str, per_language: int) -> DataFrame:
    """At most ``per_language`` labelled documents of each language, by hash.

    The rows of each language are counted first, so that only about three
    times as many as needed are moved to be ranked.
    """
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    chance = F.xxhash64(text, *(["doc_id"] if "doc_id" in docs.columns else []))
    rows = known.groupBy(F.col(label).alias("lang")).agg(F.count("*").alias("n"))
    share = rows.select("lang", (F.lit(3.0 * per_language) / F.col("n") * (1 << 30)).alias("share"))
    shares = share.limit(MOST_LANGUAGES + 1).collect()
    if len(shares) > MOST_LANGUAGES:
        raise ValueError(f"column {label!r} has more than {MOST_LANGUAGES} different labels, too many for one model each")
    share = docs.sparkSession.createDataFrame(shares, share.schema)
    picked = known.select(F.col(label).alias("lang"), F.col(text).alias("text"), chance.alias("chance")).join(F.broadcast(share), "lang")
    order = Window.partitionBy("lang").orderBy("chance", "text")
    return picked.where(F.pmod("chance", F.lit(1 << 30)) < F.col("share")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)


def train(docs: DataFrame, label: str = "lang", text: str = "text", docs_per_language: int = 400, slack: float = 3.0) -> Models | None:
    """Fit and calibrate the models; every fourth document of the sample only serves the calibration."""
    sample = labelled_sample(docs, label, text, docs_per_language)

    def count(batches):
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for language, value in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if clean := normalise(value):
                    clean = "   " + clean
                    found[language].update(map("".join, zip(clean, clean[1:], clean[2:], clean[3:], strict=False)))
            rows = [(language, gram, n) for language, grams in found.items() for gram, n in grams.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True) if rows else ([], [], []), (pa.string(), pa.string(), pa.int64()), strict=True)], names=["lang", "gram", "n"])

    sample = sample.select("lang", "text", "place").checkpoint()
    fitted = sample.where(F.col("place") % 4 != 0).mapInArrow(count, "lang string, gram string, n long")
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in fitted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        counts[row.lang][row.gram] = row.n
    if not counts:
        return None
    models = fit(counts)
    rest = sample.where(F.col("place") % 4 == 0)
    medians = {i: float(np.median(own[:, 0])) for i, own in calibration(rest, models).items()}
    usual = float(np.median(list(medians.values()))) if medians else 3.0
    models.typical = np.array([medians.get(i, usual) for i in range(len(models.languages))])
    # A language with too few documents to calibrate on takes part with wide limits.
    limits = 6.0 - models.typical
    for i, own in calibration(rest, models).items():
        limits[i] = max(LEAST_EXCESS, slack * float(np.quantile(own[:, 1] / chance_factor(own[:, 2]), 0.9)))
    models.excess = limits
    return models


def calibration(sample: DataFrame, models: Models) -> dict[int, np.ndarray]:
    """Cross-entropy in the own language, excess and length of the labelled texts, for languages with at least ten."""
    held = sample.sparkSession.sparkContext.broadcast(models)

    def measure(batches):
        for batch in batches:
            values, excess, lengths = entropies(held.value, batch.column("text").to_pylist())
            own = [held.value.languages.index(x) if x in held.value.languages else -1 for x in batch.column("lang").to_pylist()]
            rows = [(i, float(values[r, i]), float(excess[r]), int(lengths[r])) for r, i in enumerate(own) if i >= 0 and lengths[r]]
            kinds = (pa.int32(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["language", "entropy", "excess", "n"])

    found = defaultdict(list)
    for row in sample.mapInArrow(measure, "language int, entropy double, excess double, n long").collect():
        found[row.language].append((row.entropy, row.excess, row.n))
    return {i: np.array(rows) for i, rows in found.items() if len(rows) >= 10}


def predict(docs: DataFrame, models: Models | None, text: str = "text") -> DataFrame:
    """Append ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``."""
    fields = [("lang_pred", T.StringType(), pa.string()), ("lang_score", T.DoubleType(), pa.float64()), ("lang_accepted", T.BooleanType(), pa.bool_())]
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_accepted": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        m: Models = shared.value

        def compute(texts: list) -> list:
            values, excess, lengths = entropies(m, texts)
            best, rows, some = values.argmin(axis=1), np.arange(len(texts)), lengths > 0
            # Confidence of a comparison over at most 50 characters, so that it stays below certainty.
            gaps = (values - values[rows, best][:, None]) * np.minimum(lengths, 50)[:, None]
            score = np.where(some, 1 / np.exp(-gaps).sum(axis=1), 0.0)
            limit = m.excess[best] * chance_factor(lengths)
            names = [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, some, strict=True)]
            return [names, pa.array(score), pa.array(some & (excess <= limit))]

        return compute

    return map_texts(docs, make, fields, text)


def drop_unknown_languages(docs: DataFrame, label: str = "lang") -> DataFrame:
    """Only the documents whose text is accepted as one of the languages that ``docs`` is labelled with."""
    inner = neutral(docs, "text")
    return predict(inner, train(docs, label)).where("lang_accepted").select(*inner.columns).toDF(*docs.columns)


def in_held_out_fold(doc_id: Column) -> Column:
    """A third of the documents, told by their id; they never serve for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models trained on two thirds of them."""
    docs = read_documents(spark, tables_dir)
    models = train(docs.where(~in_held_out_fold(F.col("doc_id"))))
    found = predict(docs.select("doc_id", "text"), models)
    return found.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
