"""Operators that compare rows with each other, against brute force on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import kd_shards, repeated_passages, simhash, vectors


def groups(n, linked):
    """The smallest number reachable from each of ``n``."""
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


@pytest.mark.parametrize("crowded", [1, 3, 64])
def test_close_fingerprints_are_grouped_like_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    chance = random.Random(3)
    values = {0}
    for _ in range(15):
        near = chance.getrandbits(64)
        for _ in range(8):
            values.add(near)
            for _ in range(chance.choice([1, 2, 2, 3])):
                near ^= 1 << chance.randrange(64)
    signed = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    want = groups(len(signed), lambda i, j: ((signed[i] ^ signed[j]) & (2**64 - 1)).bit_count() <= 2)
    found = {r.fingerprint: r.root for r in simhash.near_duplicates(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert [found.get(v, v) for v in signed] == [signed[r] for r in want]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (4, None, 3), (None, "", 4), (9, "a quite different text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    found = {(r.doc_id, r.component_id) for r in simhash.components(docs).collect()}
    assert found == {(5, 3), (3, 3), (4, 4), (None, 4), (9, 9)}
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_vectors_are_linked_like_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(12, 40))
    rows = [(k, (centres[k % 12] * (1 + k % 3) + chance.normal(size=40) * 0.13).tolist(), int(k % 2) if k % 17 else None) for k in range(90)]
    rows += [(100 + k, rows[2][1], rows[2][2]) for k in range(5)]
    rows += [(200, None, 1), (201, [0.0] * 40, 1), (202, [float("nan")] * 40, 1), (203, [None] * 40, 1), (204, [1.0, 2.0], 1), (205, [], 1)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[2] is not None and r[0] < 200]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    np.fill_diagonal(close, False)
    assert close.any()
    root = groups(len(good), lambda i, j: close[i, j])
    for k, (vec_id, _, _) in enumerate(good):
        assert (found[vec_id].n_links, found[vec_id].component_id) == (close[k].sum(), good[root[k]][0])
    for vec_id in {r[0] for r in rows} - {r[0] for r in good}:
        assert (found[vec_id].n_links, found[vec_id].component_id, found[vec_id].kept) == (0, vec_id, True)


@pytest.mark.parametrize("compared_places", [3, 20_000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, compared_places):
    monkeypatch.setattr(repeated_passages, "COMPARED_PLACES", compared_places)
    chance = random.Random(6)

    def make(n):
        return "".join(chance.choices("abcdé ", k=n))

    shared = [make(n) for n in (190, 200, 230, 600)]
    texts = [make(150) + chance.choice(shared) + make(chance.choice([0, 90])) + chance.choice(shared) for _ in range(40)]
    texts += [None, "", "short", texts[0], texts[0], "a" * 700, make(100) + "a" * 250]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), batches=3).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = data[row.doc_id]
        gone = {i + k for i in range(len(own) - 199) if seen[own[i : i + 200]] > 1 for k in range(200)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), len(gone), sum(i - 1 not in gone for i in gone))


def test_shards_have_nearly_equal_bytes(spark):
    chance = random.Random(8)
    # A third of the rows share a source, and one row repeats.
    rows = [(k, "x" * chance.randrange(200), "en", "hot" if k % 3 == 0 else f"s{k % 7}") for k in range(3000)] + [(1, None, None, None)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = kd_shards.assign_shards(docs, 24).cache()
    sizes = [r["sum(size)"] for r in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 24 and placed.count() == len(rows)
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 24 + 2 * 208
    for row in placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert row.slots == list(range(len(row.slots)))
    assert kd_shards.assign_shards(docs.limit(0), 24).count() == 0
