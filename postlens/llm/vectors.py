"""Near-duplicate embeddings: all vectors of a label compared by cosine, in tiles.

Equal vectors are merged first.  The others are dealt into tiles of about
``TILE_ROWS`` and every two tiles of a label meet in one task.  There the
vectors are turned to the principal axes, so that leading dimensions hold
most of their length.  Products are added up a few dimensions at a time; what
the remaining ones can still add is at most the product of the remaining
lengths, and a pair is given up as soon as it can't reach the threshold.
Survivors are computed from the vectors as given, in double precision.

A task returns no pairs, but for each vector the number of vectors that it
is linked with and one link towards its group, so large groups stay small.

The axes come from a sample of ``SAMPLE_ROWS`` vectors; they only decide how
early a comparison ends, not its result.

Vectors that are null, zero, or hold null or non-finite numbers, and vectors
without a label, are linked with nothing.  Vectors of different lengths are
not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.texts import bounded_sample, read_documents
from postlens.session import checkpoint_root

TILE_ROWS = 1000
SAMPLE_ROWS = 4000
STEP = 16
# More than rounding can change in a product of unit vectors.
MARGIN = 1e-9


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length an orthogonal matrix with the widest axis first, from a sample."""
    rows = bounded_sample(vectors.select("embedding"), SAMPLE_ROWS).collect()
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    return {size: np.linalg.eigh(np.cov(unit(np.array(v, float)).T).reshape(size, size))[1][:, ::-1] for size, v in by_size.items() if len(v) > 1}


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose cosine is at least ``threshold``."""
    a, b = (left, right) if axes is None else (left @ axes, right @ axes)
    size = a.shape[1]
    rest_a, rest_b = (np.sqrt(np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b))
    products = a[:, :STEP] @ b[:, :STEP].T
    reach = products + np.outer(rest_a[:, STEP], rest_b[:, STEP]) if size > STEP else products
    i, j = np.nonzero(reach >= threshold - MARGIN)
    found = products[i, j]
    for at in range(STEP, size, STEP):
        found += np.einsum("ij,ij->i", a[i, at : at + STEP], b[j, at : at + STEP])
        reach = found + rest_a[i, at + STEP] * rest_b[j, at + STEP] if at + STEP < size else found
        alive = reach >= threshold - MARGIN
        i, j, found = i[alive], j[alive], found[alive]
    exact = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return i[exact], j[exact]


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest number connected with each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_tiles(vectors: DataFrame, threshold: float) -> DataFrame:
    """``(node, links, root)`` of each linked vector and pair of tiles; ``vectors`` has label, embedding, node and copies."""
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(vectors))
    key = ["label", "size"]
    sized = vectors.withColumn("size", F.size("embedding"))
    counts = sized.groupBy(key).agg(F.ceil(F.count("*") / F.lit(TILE_ROWS)).cast("int").alias("tiles"))
    placed = sized.join(counts, key).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    tile = placed.groupBy(*key, "tiles", "tile").agg(F.collect_list(F.struct("node", "copies", "embedding")).alias("rows"))
    partner = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner")
    copies = tile.select(*key, "tile", "rows", partner).select(*key, F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"), "rows")
    pairs = copies.groupBy(*key, "low", "high").agg(F.collect_list("rows").alias("sides"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sides = batch.column(0).slice(k, 1).flatten()
                size = batch.column(1)[k].as_py()
                parts = [sides.slice(s, 1).flatten() for s in range(len(sides))]
                nodes = [p.field("node").to_numpy() for p in parts]
                weights = [p.field("copies").to_numpy() for p in parts]
                rows = [unit(p.field("embedding").flatten().to_numpy().astype(float).reshape(-1, size)) for p in parts]
                i, j = close_pairs(rows[0], rows[-1], axes.value.get(size), threshold)
                if len(parts) == 1:
                    i, j = i[i != j], j[i != j]
                    links = np.bincount(i, weights[0][j], len(nodes[0]))
                else:
                    links = np.concatenate([np.bincount(i, weights[1][j], len(nodes[0])), np.bincount(j, weights[0][i], len(nodes[1]))])
                    j = j + len(nodes[0])
                names = np.concatenate(nodes)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(links[some].astype(np.int64)), pa.array(names[roots(len(names), i, j)][some])], names=["node", "links", "root"])

    return pairs.select("sides", "size").mapInArrow(run, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (smallest vec_id reachable) and ``kept`` for each row of ``vectors``."""
    checkpoint_root(vectors.sparkSession)
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("embedding")).alias("embedding"))
    merged = rows.where("label is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    merged = merged.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = compare_tiles(merged, threshold).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = merged.join(links, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = named.groupBy("root").agg(F.min("first").alias("component_id"))
    result = named.join(ids, "root").select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = rows.join(result, ["label", "embedding"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicate_vectors(read_documents(spark, tables_dir, "embeddings"))
