"""Graphs over posts: who mentions whom, PageRank, k-cores, hashtag clusters.

Iterative algorithms run as repeated DataFrame joins and aggregations.  The
iteration state is checkpointed to the shared checkpoint folder every few
rounds, which cuts the lineage (plans stay small) and lets a lost executor
recompute from the last checkpoint instead of from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.dedupe import latest_copies
from postlens.session import checkpoint_root, shared_dir
from postlens.sources.files import materialize


def mention_graph_edges(tweets: DataFrame) -> DataFrame:
    """Weighted directed edges author -> mentioned account over distinct posts; no self-mentions."""
    ids = tweets.select("tweet_id", "collected_at", F.col("user.id").alias("src"), F.col("entities.user_mentions.id").alias("mentioned"))
    m = latest_copies(ids).select("tweet_id", "src", F.explode("mentioned").alias("dst"))
    m = m.where(F.col("dst").isNotNull() & (F.col("src").isNull() | (F.col("dst") != F.col("src"))))
    m = m.where(F.col("src").isNotNull())
    per_post = m.groupBy("src", "dst", "tweet_id").agg(F.count("*").alias("c"))
    return per_post.groupBy("src", "dst").agg(F.sum("c").alias("mentions"), F.count("*").alias("posts"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, check_every: int = 5) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, w)``; returns ``(user_id, rank)``.

    Dangling nodes spread their rank evenly over all nodes, like the
    teleport step.  With both spreads uniform, the ranks are proportional to
    the solution of ``x = (1 - d)/N + d * P^T x`` (the iteration without the
    dangling term), normalized to sum to 1 at the end.  Only nodes with
    out-links pass rank on, so the rounds cover the edges between those, and
    the other nodes get their rank from one last step over all edges.  A node
    without in-links keeps the constant ``(1 - d)/N``.  Both the edges and
    the ranks lie partitioned by node, so a round shuffles only the shares
    that nodes receive, summed up per task.  Rounds run until no value changes by more than ``tol`` of
    itself between consecutive rounds, checked (and checkpointed) every
    ``check_every`` rounds.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Edges are laid out by source once; each round only moves the ranks.
    e = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    e = e.repartition(parts, "src").checkpoint()
    passing = e.join(out_w.select(F.col("src").alias("dst")), "dst", "left_semi").select("src", "dst", "p")
    passing = passing.repartition(parts, "src").checkpoint()
    nodes = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct().checkpoint()
    n = nodes.count()
    base = (1.0 - damping) / n if n else 0.0

    def step(ranks: DataFrame, links: DataFrame) -> DataFrame:
        joined = links.join(ranks.select(F.col("id").alias("src"), "rank"), "src", "left")
        c = joined.groupBy(F.col("dst").alias("id")).agg(F.sum(F.coalesce("rank", F.lit(base)) * F.col("p")).alias("c"))
        return c.select("id", (F.lit(base) + damping * F.col("c")).alias("rank"))

    x = step(nodes.select("id", F.lit(base).alias("rank")), passing).checkpoint()
    for i in range(2, max_iter + 1):
        new = step(x, passing)
        if i % check_every == 0:
            paired = new.join(x.select("id", F.col("rank").alias("old")), "id", "full").checkpoint()
            change = F.abs(F.coalesce("rank", F.lit(base)) - F.coalesce("old", F.lit(base))) / F.coalesce("rank", F.lit(base))
            worst = paired.agg(F.max(change)).first()[0]
            x = paired.where(F.col("rank").isNotNull()).select("id", "rank")
            if worst is None or worst <= tol:
                break
        else:
            x = new
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")
    ranks = nodes.join(step(x, e), "id", "left").select("id", F.coalesce("rank", F.lit(base)).alias("rank")).checkpoint()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("id").alias("user_id"), (F.col("rank") / F.lit(total)).alias("rank"))


def mention_pagerank(tweets: DataFrame) -> DataFrame:
    """PageRank of accounts over the mention graph, edge weight = mentions."""
    edges = mention_graph_edges(tweets).select("src", "dst", F.col("mentions").cast("double").alias("w"))
    return pagerank(edges)


def cores(links: DataFrame) -> DataFrame:
    """``(node, links, core)`` for each node of the undirected graph with edges ``a``, ``b`` (repeats and loops don't count).

    ``core`` is the greatest k for which the node belongs to a set whose
    members are each linked to k others of it.  Every node starts with the
    number of its links and again and again takes the greatest k for which k
    of its neighbours still have k or more, until none changes.

    Neighbours are counted by value, so a node with very many links is
    reduced in each task first.  It never holds more different values than
    about the square root of twice the number of links.  The joins are merge
    joins, as a broadcast would send all nodes through the driver in every
    round.
    """

    def stored(rows: DataFrame) -> DataFrame:
        return materialize(rows, shared_dir(rows.sparkSession, "cores"))

    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    edges = stored(both.where("node <> other").distinct())
    found = stored(edges.groupBy("node").agg(F.count("*").alias("links")).withColumn("core", F.col("links")).withColumn("changed", F.lit(True)))
    while not found.where("changed").isEmpty():
        values = found.select("node", "links", F.col("core").alias("own"))
        theirs = found.select(F.col("node").alias("other"), F.col("core").alias("value"))
        counts = edges.join(theirs.hint("merge"), "other").groupBy("node", "value").agg(F.count("*").alias("n"))
        listed = counts.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("value", "n")), asc=False).alias("values"))
        # From the highest value down: so many neighbours have at least this value.
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("core"))
        step = F.aggregate(
            "values",
            start,
            lambda acc, v: F.struct((acc.seen + v.n).alias("seen"), F.greatest(acc.core, F.least(acc.seen + v.n, v.value)).alias("core")),
        )
        new = listed.select("node", step.core.alias("core")).join(values.hint("merge"), "node")
        found = stored(new.select("node", "links", F.least("core", "own").alias("core"), (F.col("core") < F.col("own")).alias("changed")))
    return found.select("node", "links", "core")


def mention_cores(tweets: DataFrame) -> DataFrame:
    """``(user_id, links, core)``: how deep each account sits in the network of mentions, whoever mentions whom."""
    edges = mention_graph_edges(tweets).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return cores(edges).withColumnRenamed("node", "user_id")


def hashtag_components(tweets: DataFrame, check_every: int = 3) -> DataFrame:
    """Connected clusters of hashtags linked by appearing in the same row.

    Each row links its tags to the row's smallest tag (a star, not all
    pairs), then labels propagate the smallest reachable tag until stable.
    Returns ``(hashtag, component, size)``.
    """
    spark = tweets.sparkSession
    checkpoint_root(spark)
    tags = tweets.select(F.array_distinct(F.filter("entities.hashtags.text", lambda t: t.isNotNull())).alias("tags")).where(
        F.size("tags") >= 1
    )
    star = tags.select(F.array_min("tags").alias("hub"), F.explode("tags").alias("tag"))
    links = star.select(F.col("tag").alias("a"), F.col("hub").alias("b")).distinct()
    edges = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")).select(F.col("a").alias("tag"), "label")
    i = 0
    while True:
        i += 1
        nbr = (
            edges.join(labels.select(F.col("tag").alias("b"), F.col("label").alias("lb")), "b")
            .groupBy(F.col("a").alias("tag"))
            .agg(F.min("lb").alias("m"))
        )
        new = labels.join(nbr, "tag", "left").select(
            "tag", F.least("label", F.coalesce("m", F.col("label"))).alias("label"), F.col("label").alias("old")
        )
        if i % check_every == 0:
            new = new.checkpoint()
            changed = new.where(F.col("label") != F.col("old")).limit(1).count()
            labels = new.select("tag", "label")
            if changed == 0:
                break
        else:
            labels = new.select("tag", "label")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(F.col("tag").alias("hashtag"), F.col("label").alias("component"), "size")


MENTION_GRAPH_EDGES_SQL = """
WITH p AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1),
m AS (SELECT tweet_id, user.id AS src, unnest(entities.user_mentions).id AS dst FROM p)
SELECT src, dst, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts
FROM m WHERE dst IS NOT NULL AND src IS NOT NULL AND dst <> src GROUP BY src, dst
"""

HASHTAG_COMPONENTS_SQL = """
WITH RECURSIVE tags AS (
  SELECT list_distinct(list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda x: x IS NOT NULL)) AS t
  FROM tweets),
links AS (SELECT DISTINCT a, b FROM (SELECT unnest(t) AS a, t FROM tags), (SELECT unnest(t) AS b) WHERE a <> b),
nodes AS (SELECT DISTINCT unnest(t) AS tag FROM tags),
reach(tag, seen) AS (
  SELECT tag, tag FROM nodes
  UNION
  SELECT r.tag, l.b FROM reach r JOIN links l ON l.a = r.seen),
comp AS (SELECT tag, min(seen) AS component FROM reach GROUP BY tag)
SELECT tag AS hashtag, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size FROM comp
"""

MENTION_PAGERANK_SQL = f"""
WITH RECURSIVE m AS ({MENTION_GRAPH_EDGES_SQL}),
e AS (SELECT src, dst, mentions / sum(mentions) OVER (PARTITION BY src) AS p FROM m),
nodes AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
c AS (SELECT count(*) AS n FROM nodes),
it(i, id, x) AS (
  SELECT 0, id, 1.0 / c.n FROM nodes, c
  UNION ALL
  SELECT any_value(s.i) + 1, s.id, 0.15 / any_value(c.n) + 0.85 * sum(s.contrib)
  FROM (SELECT it.i, coalesce(e.dst, it.id) AS id, coalesce(it.x * e.p, 0.0) AS contrib
        FROM it LEFT JOIN e ON e.src = it.id
        UNION ALL
        SELECT it.i, it.id, 0.0 FROM it) s, c
  WHERE s.i < 200
  GROUP BY s.id)
SELECT id AS user_id, x / sum(x) OVER () AS rank FROM it WHERE i = 200
"""
