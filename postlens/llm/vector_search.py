"""Nearest vectors by inner product, with a tree of k-means clusters.

The tree is grown on a sample of ``SAMPLE_ROWS`` vectors: each node is split
into ``BRANCHES`` clusters until few sampled vectors are left.  It is sent to
all tasks, so every vector finds its leaf where it is.  A search goes down the
tree with a priority queue that always opens the nearest cluster seen so far,
and returns leaves in that order.

How many leaves a search has to visit is measured: for ``CALIBRATION_QUERIES``
vectors all others are compared, and the visits are widened until the leaves
hold the share ``recall`` of their true neighbours.

Leaves are stored in tiles of bounded size.  Each query goes to all tiles of
its leaves, and a tile returns only its best rows, so neither a crowded leaf
nor a group of equal vectors meets in one task.

A largest inner product becomes a smallest distance by one more dimension that
brings all vectors to the same length; queries hold zero there.

Vectors that are null, zero, or hold null or non-finite entries take no part,
and vectors are only compared with those of the same length as most (if there
are several such lengths, the longest counts).  With fewer candidates than
asked for, all are returned.  Rows that repeat a ``vec_id`` are candidates of
their own; a query never finds rows of its own ``vec_id``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.texts import bounded_sample, read_documents
from postlens.session import checkpoint_root

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_ROWS = 100
TILE_ROWS = 1000
FOUND = "query_id long, vec_id long, score double, leaf int"


@dataclass
class Node:
    """``centres`` has one row for each of the ``children``; a leaf has a number instead."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


@dataclass
class Tree:
    root: Node
    leaves: int
    length: float

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` with the dimension that brings them to the greatest length in the sample; longer ones get zero."""
        rest = np.sqrt(np.maximum(self.length**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, always taking the nearest cluster."""
        found = np.zeros(len(rows), np.int32)
        open_nodes = [(self.root, np.arange(len(rows)), self.lifted(rows))]
        while open_nodes:
            node, at, part = open_nodes.pop()
            if not node.children:
                found[at] = node.leaf
                continue
            nearest = distances(part, node.centres).argmin(axis=1)
            open_nodes += [(child, at[nearest == k], part[nearest == k]) for k, child in enumerate(node.children) if (nearest == k).any()]
        return found

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves for a query, opening the nearest cluster each time."""
        point, order = np.append(query, 0.0)[None], []
        queue, pushed = [(0.0, 0, self.root)], 1
        while queue and len(order) < visits:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                order.append(node.leaf)
                continue
            for away, child in zip(distances(point, node.centres)[0].tolist(), node.children, strict=True):
                heapq.heappush(queue, (away, pushed, child))
                pushed += 1
        return order


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each row."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def clusters(rows: np.ndarray, chance: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to ``BRANCHES`` clusters, and the cluster of each row."""
    centres = rows[chance.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(rounds):
        own = distances(rows, centres).argmin(axis=1)
        used = np.unique(own)
        centres = np.array([rows[own == k].mean(axis=0) for k in used])
    return centres, distances(rows, centres).argmin(axis=1)


def grow(sample: np.ndarray) -> Tree:
    """The tree for a sample of vectors."""
    chance = np.random.default_rng(0)
    tree = Tree(Node(), 0, float(np.sqrt((sample**2).sum(axis=1).max(initial=0))))
    open_nodes = [(tree.root, tree.lifted(sample))]
    while open_nodes:
        node, rows = open_nodes.pop()
        centres, own = clusters(rows, chance) if len(rows) > LEAF_ROWS else (None, None)
        parts = [] if centres is None else [rows[own == k] for k in range(len(centres))]
        if len(parts) < 2 or not all(map(len, parts)):
            node.leaf, tree.leaves = tree.leaves, tree.leaves + 1
            continue
        node.centres, node.children = centres, [Node() for _ in parts]
        open_nodes += zip(node.children, parts, strict=True)
    return tree


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query: numbers of the queries and rows, and scores.

    A fast product picks all rows that may be among them.  Their scores are
    then added up in one fixed order, so that equal vectors score the same.
    """
    products = queries @ rows.T
    products[query_ids[:, None] == ids] = -np.inf
    if products.shape[1] > k:
        least = np.partition(products, -k, axis=1)[:, -k]
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
        q, r = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
    else:
        q, r = np.nonzero(products > -np.inf)
    score = np.concatenate([(queries[q[a : a + 100_000]] * rows[r[a : a + 100_000]]).sum(axis=1) for a in range(0, max(len(q), 1), 100_000)])
    order = np.lexsort([ids[r], -score, q])
    q, r, score = q[order], r[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], r[best], score[best]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


def placed(rows: DataFrame, tree: Tree) -> DataFrame:
    """``rows`` with their ``leaf``."""
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = sent.value.leaf_of(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["vec_id", "embedding", "leaf"])

    return rows.mapInArrow(run, f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, leaf int")


def visits_needed(rows: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that a sample of queries finds the share ``recall`` of its true neighbours among ``rows``."""
    sample = bounded_sample(rows.select("vec_id", "embedding"), CALIBRATION_QUERIES).collect()
    ids, queries = np.array([r.vec_id for r in sample]), np.array([r.embedding for r in sample], float)
    sent = rows.sparkSession.sparkContext.broadcast((ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = sent.value
        best = [np.zeros(0, kind) for kind in (np.int64, np.int64, float, np.int32)]
        for batch in batches:
            for a in range(0, batch.num_rows, 5 * TILE_ROWS):
                part = batch.slice(a, 5 * TILE_ROWS)
                own, leaves = part.column(0).to_numpy(), part.column(2).to_numpy()
                q, r, score = nearest(ids, queries, own, matrix(part.column(1)), k)
                best = [np.concatenate(both) for both in zip(best, (q, own[r], score, leaves[r]), strict=True)]
                order = np.lexsort([best[1], -best[2], best[0]])
                place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
                best = [column[order[place < k]] for column in best]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best)), names=["query_id", "vec_id", "score", "leaf"])

    true = ranked(rows.select("vec_id", "embedding", "leaf").mapInArrow(run, FOUND), k).select("query_id", "leaf").collect()
    orders = [{leaf: at for at, leaf in enumerate(tree.search(q, tree.leaves), 1)} for q in queries]
    needed = sorted(orders[row.query_id][row.leaf] for row in true)
    visits = 1
    while needed and sum(n <= visits for n in needed) < recall * len(needed):
        visits += 1
    return visits


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each row where ``is_query`` holds.

    Equal scores are ranked by ``vec_id``.  Rows without a ``vec_id`` take no
    part; of queries with the same one, that with the smallest vector counts.
    A larger sample grows more and smaller leaves.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = usable(vectors.where("vec_id is not null"))
    sample = bounded_sample(rows, sample_rows).select("embedding").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = grow(np.array([r.embedding for r in sample], float))
    rows = placed(rows, tree).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    visits = visits_needed(rows, tree, k, recall)
    sent = spark.sparkContext.broadcast(tree)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array([sent.value.search(q, visits) for q in matrix(batch.column(1))], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), leaves], names=["vec_id", "embedding", "leaves"])

    kind = rows.schema["embedding"].dataType.simpleString()
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(TILE_ROWS)).cast("int").alias("tiles"))
    # The tree bounds the number of leaves.
    tiles = rows.join(F.broadcast(sizes), "leaf").withColumn("tile", F.pmod(F.xxhash64("number"), "tiles").cast("int"))
    tiles = tiles.groupBy("leaf", "tile").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = queries.mapInArrow(visit, f"vec_id long, embedding {kind}, leaves array<int>")
    asked = asked.select("vec_id", "embedding", F.explode("leaves").alias("leaf")).join(F.broadcast(sizes), "leaf")
    asked = asked.select("vec_id", "embedding", "leaf", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, queries.count() // TILE_ROWS)))
    asked = asked.groupBy("leaf", "tile", block.alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                queries, rows = (batch.column(c).slice(n, 1).flatten() for c in (0, 1))
                query_ids, ids = (side.field("vec_id").to_numpy() for side in (queries, rows))
                q, r, score = nearest(query_ids, matrix(queries.field("embedding")), ids, matrix(rows.field("embedding")), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[r]), pa.array(score)], names=["query_id", "vec_id", "score"])

    found = asked.join(tiles, ["leaf", "tile"]).select("queries", "rows").mapInArrow(compare, "query_id long, vec_id long, score double")
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth."""
    return nearest_vectors(read_documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
