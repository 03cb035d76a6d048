"""Collocations against plain counting on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from postlens.llm import collocations


def plain(rows, min_count, top):
    counts, total = Counter(), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    held = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and counts[p[0], *p[i:j]] == a}
    for phrase, a in frequent.items():
        if phrase in held:
            continue
        lang, *words = phrase
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, p.decode(), -a, left, right, total[lang], -s) for lang, rows in found.items() for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("batch", [7, 10_000])
def test_phrases_equal_plain_counting(spark, batch):
    chance = random.Random(5)
    vocabulary = ["Red", "red", "fox", "éa", "ÉA", "a\x01", "a", "b", "日本", "x" * 300, *(f"rare{k}" for k in range(40))]
    weights = [9] * 10 + [1] * 40
    fixed = ["New York city hall", "to be or not to be", "a a a a a a a"]

    def text():
        words = [chance.choice(fixed) if chance.random() < 0.15 else chance.choices(vocabulary, weights)[0] for _ in range(chance.randrange(60))]
        return "".join(w + chance.choice([" ", " ", " ", " \t", " ", ". ", ",", "\r\n"]) for w in words)

    rows = [(k, chance.choice(["en", "en", "de", None, "und", ""]), text()) for k in range(300)]
    rows += [rows[0]] * 5 + [(None, "en", None), (1, "fr", ""), (2, "en", " ".join(["long words"] * 20_000))]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, count int, phrase string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        for top in (25, 2000):
            found = collocations.collocations(docs, min_count=6, top=top).collect()
            assert {tuple(r) for r in found} == plain(rows, 6, top)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("en", "?!")], "lang string, text string")).count() == 0
