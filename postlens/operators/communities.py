"""Camps of accounts that mostly repost each other.

Communities are found by raising their modularity: the share of link weight
inside them beyond what the accounts' weights alone would give.  In each
round accounts move to the neighbouring community that gains most; one half of
them moves after the other, so that two accounts don't just swap places.
When rounds no longer help, communities become the accounts of a smaller graph
and the same starts again there.

Accounts only ever join a community of a neighbour, so accounts that no chain
of links connects never meet in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.dedupe import latest_copies
from postlens.session import shared_dir
from postlens.sources.files import materialize


def repost_links(tweets: DataFrame) -> DataFrame:
    """``(a, b, weight)``, a < b: how often two accounts reposted each other, either way."""
    posts = latest_copies(tweets.select("tweet_id", "collected_at", "retweeted_id", F.col("user.id").alias("user_id"))).where("user_id IS NOT NULL")
    # An account's reposts of one post are added up first, which shortens the join for posts that everybody shares.
    reposts = posts.where("retweeted_id IS NOT NULL").groupBy("user_id", "retweeted_id").agg(F.count("*").alias("n"))
    authors = posts.select(F.col("tweet_id").alias("retweeted_id"), F.col("user_id").alias("author"))
    met = reposts.join(authors, "retweeted_id").where("user_id <> author")
    return met.groupBy(F.least("user_id", "author").alias("a"), F.greatest("user_id", "author").alias("b")).agg(F.sum("n").alias("weight"))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` from a written table: its true size keeps the plans of later rounds right, and a lost executor costs no earlier round."""
    return materialize(rows, shared_dir(rows.sparkSession, "communities"))


def modularity(edges: DataFrame, places: DataFrame) -> float:
    """Of the communities in ``places`` (``node``, ``weight``, ``community``) over ``edges`` (``node``, ``other``, ``w``), both ways."""
    ends = places.select("node", "community")
    own = edges.join(ends, "node").join(ends.select(F.col("node").alias("other"), F.col("community").alias("theirs")), "other")
    inside, total = own.agg(F.sum(F.when(F.col("community") == F.col("theirs"), F.col("w"))), F.sum("w")).first()
    squares = places.groupBy("community").agg(F.sum("weight").alias("d")).agg(F.sum((F.col("d") / F.lit(float(total))) ** 2)).first()[0]
    return (inside or 0) / total - squares


def _moved(edges: DataFrame, places: DataFrame, total: float, turn: int, half: int) -> DataFrame:
    """``places`` after the moves of one half of the nodes, which ``turn`` deals anew."""
    sizes = places.groupBy("community").agg(F.sum("weight").alias("size"))
    there = places.select(F.col("node").alias("other"), "community")
    near = edges.where("node <> other").join(there, "other").select("node", "community", "w").union(places.select("node", "community", F.lit(0.0)))
    near = near.groupBy("node", "community").agg(F.sum("w").alias("w")).join(sizes, "community")
    near = near.join(places.select("node", "weight", F.col("community").alias("own")), "node")
    stays = F.col("community") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("weight")).otherwise(0.0)
    gain = F.round(F.col("w") - F.col("weight") * others / F.lit(total), 9)
    best = near.groupBy("node", "weight", "own").agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "community")).alias("best"))
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == half
    return best.select("node", "weight", F.when(may_move, F.col("best.community")).otherwise(F.col("own")).alias("community"))


def communities(links: DataFrame, least_gain: float = 5e-3) -> DataFrame:
    """``(node, community)`` for each node of the weighted ``links`` (``a``, ``b``, ``weight``); named by one of the nodes.

    A graph is left when a round raises the modularity by less than
    ``least_gain``.
    """
    weight = F.col("weight").cast("double").alias("w")
    edges = _stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"), weight).union(links.select("b", "a", weight)))
    found = _stored(edges.select("node").distinct().withColumn("community", F.col("node")))
    total = edges.agg(F.sum("w")).first()[0]
    turn = 0
    while total:
        kept = _stored(edges.groupBy("node").agg(F.sum("w").alias("weight")).withColumn("community", F.col("node")))
        start = best = modularity(edges, kept)
        while True:
            turn += 1
            places = _stored(_moved(edges, _moved(edges, kept, total, turn, 0), total, turn, 1))
            now = modularity(edges, places)
            if now <= best:
                break
            kept, gained, best = places, now - best, now
            if gained < least_gain:
                break
        if best < start + least_gain:
            break
        names = kept.select(F.col("node").alias("community"), F.col("community").alias("joined"))
        found = _stored(found.join(names, "community").select("node", F.col("joined").alias("community")))
        ends = kept.select("node", F.col("community").alias("from"))
        grouped = edges.join(ends, "node").join(ends.select(F.col("node").alias("other"), F.col("from").alias("to")), "other")
        edges = _stored(grouped.groupBy(F.col("from").alias("node"), F.col("to").alias("other")).agg(F.sum("w").alias("w")))
    return found


def repost_communities(tweets: DataFrame) -> DataFrame:
    """``(user_id, community)`` for each account that is linked by a repost."""
    return communities(repost_links(tweets)).select(F.col("node").alias("user_id"), "community")
