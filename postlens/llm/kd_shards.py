"""Shards of nearly equal bytes by k-d tree partitioning.

The rows form a tree node that needs as many leaves as there are shards.  A
node is split along the metadata dimension (length, language, source or id)
in which it is widest relative to all rows, at the weighted median: the
place where the bytes on both sides are in proportion to the shards that
they will fill.  Documents of one language, source or length thus end up in
neighbouring shards.

Medians are found without sorting: Spark sums the bytes of all open nodes by
ten bits of the dimension's value at a time, from the top, and each round
looks into the range that holds the median.  Below the value, a hash of the
row decides, so a source or language of any size can be cut anywhere.  What
reaches the driver are at most 1024 sums for each node.

Null texts have no bytes, null metadata count as one value of their own.
Repeated rows are placed one by one.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.texts import read_documents
from postlens.session import checkpoint_root

ROW_BYTES = 8
DIGIT_BITS, VALUE_BITS, KEY_BITS = 10, 20, 50
# A range with less than this share of a shard is not looked into any further.
TOLERANCE = 0.002


def scaled(value: Column, low: float | None, high: float | None) -> Column:
    """``value`` in steps of its whole range, from 1; 0 for null."""
    span = (high - low) if low is not None and high > low else 1
    steps = (1 << VALUE_BITS) - 2
    return F.coalesce(F.floor((value - F.lit(low or 0)) / F.lit(span) * steps) + 1, F.lit(0)).cast("long")


def measured(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """A narrow table with a number for each row, its size, and one sort key for each dimension."""
    names = {c: F.col(f"`{c}`") for c in docs.columns}
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    dimensions = {"length": F.log(size)}
    for name in ("lang", "source"):
        if name in names:
            dimensions[name] = F.xxhash64(names[name]).cast("double") * F.when(names[name].isNotNull(), 1)
    dimensions["id"] = names["doc_id"].cast("double")
    rows = docs.select("doc_id", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), *(v.alias(f"key_{k}") for k, v in dimensions.items()), F.monotonically_increasing_id().alias("row")).checkpoint()
    keys = [f"key_{k}" for k in dimensions]
    ends = rows.agg(*(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    tie = F.shiftrightunsigned(F.xxhash64("row"), 64 - (KEY_BITS - VALUE_BITS))
    return rows.withColumns({k: F.shiftleft(scaled(F.col(k), ends[f"min_{k}"], ends[f"max_{k}"]), KEY_BITS - VALUE_BITS) + tie for k in keys}), keys


def by_node(values: dict[int, Column]) -> Column:
    """The value that belongs to a row's tree node."""
    out = F
    for k, value in values.items():
        out = out.when(F.col("node") == k, value)
    return out


def widest(rows: DataFrame, keys: list[str]) -> dict[int, str]:
    """The dimension in which each node reaches furthest."""
    found = rows.groupBy("node").agg(*((F.max(k) - F.min(k)).alias(k) for k in keys)).collect()
    return {r.node: max(keys, key=lambda k: r[k]) for r in found}


def weighted_cuts(rows: DataFrame, key: dict[int, str], shares: dict[int, float], smallest: float) -> dict[int, int]:
    """For each node the sort key below which lies its share of the bytes."""
    below, prefix, target, cuts = defaultdict(int), dict.fromkeys(key, 0), {}, {}
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        chosen = rows.select("node", by_node({n: F.col(k) for n, k in key.items()}).alias("key"), "size")
        inside = F.shiftright("key", shift + DIGIT_BITS) == by_node({n: F.lit(p) for n, p in prefix.items()})
        sums = defaultdict(dict)
        for r in chosen.where(inside).groupBy("node", F.shiftright("key", shift).alias("digits")).agg(F.sum("size").alias("size")).collect():
            sums[r.node][r.digits] = r["size"]
        for n, sizes in sums.items():
            target.setdefault(n, shares[n] * sum(sizes.values()))
            for digits in sorted(sizes):
                if below[n] + sizes[digits] > target[n]:
                    break
                below[n] += sizes[digits]
            else:
                digits += 1
            # The range at ``digits`` holds the median; small ranges go to the nearer side.
            if shift == 0 or sizes.get(digits, 0) <= smallest:
                after = 2 * (target[n] - below[n]) > sizes.get(digits, 0)
                cuts[n] = (digits + after) << shift
            prefix[n] = digits
        key = {n: k for n, k in key.items() if n not in cuts}
        prefix = {n: prefix[n] for n in key}
        if not key:
            break
    return cuts


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place in the shard) for each row of ``docs``."""
    checkpoint_root(docs.sparkSession)
    rows, keys = measured(docs)
    total = rows.agg(F.sum("size")).first()[0] or 0
    # A node is named by the first of the shards that it will fill.
    rows, leaves = rows.withColumn("node", F.lit(0)).checkpoint(), {0: shards}
    while total and max(leaves.values()) > 1:
        key = {n: k for n, k in widest(rows, keys).items() if leaves[n] > 1}
        if not key:
            break
        cuts = weighted_cuts(rows, key, {n: leaves[n] // 2 / leaves[n] for n in key}, TOLERANCE * total / shards)
        moved = by_node({n: F.when(F.col(key[n]) >= cut, n + leaves[n] // 2) for n, cut in cuts.items()})
        rows = rows.withColumn("node", F.coalesce(moved, "node")).checkpoint()
        leaves = {m: size for n in cuts for m, size in ((n, leaves[n] // 2), (n + leaves[n] // 2, leaves[n] - leaves[n] // 2))} | {n: 1 for n in leaves if n not in cuts}
    placed = rows.select("doc_id", "size", "text_crc32", "row", F.col("node").alias("shard"), F.shiftright("row", 33).alias("part"))
    # Places are counted within each part of the table, and parts are lined up by their counts.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return placed.withColumn("own", own).join(offsets, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("own")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place there, with shards of nearly equal bytes."""
    placed = assign_shards(read_documents(spark, tables_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
