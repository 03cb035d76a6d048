"""Accounts by behaviour: shared audiences, coordinated reposting and posting by the clock."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import event_time
from postlens.operators.dedupe import latest_copies


def _pairs(items: Column) -> Column:
    """Every pair (a, b) of an array's elements, a in front of b."""
    return F.flatten(
        F.transform(items, lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )


def audience_overlap(tweets: DataFrame) -> DataFrame:
    """Accounts of each pair of datasets, how many they share and the Jaccard index.

    Accounts are first grouped by the set of datasets they post in, so pairs
    are formed once per set and not once per account.
    """
    accounts = tweets.select("dataset", F.col("user.id").alias("user_id")).where("dataset IS NOT NULL").distinct()
    sizes = accounts.groupBy("dataset").agg(F.count("user_id").alias("accounts"))
    # One entry per dataset; the result has a row for each pair of them anyway.
    listed = sizes.agg(F.array_sort(F.collect_list(F.struct("dataset", "accounts"))).alias("all"))
    pairs = listed.select(F.explode(_pairs(F.col("all"))).alias("p")).select(
        F.col("p.a.dataset").alias("dataset_a"),
        F.col("p.b.dataset").alias("dataset_b"),
        F.col("p.a.accounts").alias("accounts_a"),
        F.col("p.b.accounts").alias("accounts_b"),
    )
    sets = accounts.where("user_id IS NOT NULL").groupBy("user_id").agg(F.array_sort(F.collect_set("dataset")).alias("sets"))
    counted = sets.where(F.size("sets") > 1).groupBy("sets").agg(F.count("*").alias("n"))
    shared = (
        counted.select(F.explode(_pairs(F.col("sets"))).alias("p"), "n")
        .groupBy(F.col("p.a").alias("dataset_a"), F.col("p.b").alias("dataset_b"))
        .agg(F.sum("n").alias("shared"))
    )
    out = pairs.join(shared, ["dataset_a", "dataset_b"], "left").fillna(0, ["shared"])
    return out.withColumn("jaccard", F.try_divide(F.col("shared").cast("double"), F.col("accounts_a") + F.col("accounts_b") - F.col("shared")))


def coordinated_reposting(tweets: DataFrame, seconds: int = 60, min_originals: int = 2) -> DataFrame:
    """Pairs of accounts that repost the same posts within ``seconds`` of each other, at least ``min_originals`` times.

    Reposts meet by original and stretch of time, so a post that very many
    accounts repost is spread over its stretches.  Accounts with too few
    originals take no part.
    """
    posts = latest_copies(tweets.select("tweet_id", "collected_at", "created_at", "retweeted_id", F.col("user.id").alias("user_id")))
    reposts = posts.select("user_id", F.col("retweeted_id").alias("original"), F.unix_seconds(event_time("created_at")).alias("at")).dropna().distinct()
    active = reposts.groupBy("user_id").agg(F.countDistinct("original").alias("n")).where(F.col("n") >= min_originals)
    reposts = reposts.join(active, "user_id", "left_semi").withColumn("stretch", F.floor(F.col("at") / seconds))
    near = F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch")
    others = reposts.select(F.col("user_id").alias("user_b"), "original", F.col("at").alias("at_b"), near)
    gap = F.abs(F.col("at") - F.col("at_b"))
    met = reposts.withColumnRenamed("user_id", "user_a").join(others, ["original", "stretch"]).where((F.col("user_a") < F.col("user_b")) & (gap <= seconds))
    each = met.groupBy("user_a", "user_b", "original").agg(F.min(gap).alias("gap"))
    pairs = each.groupBy("user_a", "user_b").agg(F.count("*").alias("originals"), F.min("gap").alias("closest_seconds"))
    return pairs.where(F.col("originals") >= min_originals)


def scheduled_accounts(tweets: DataFrame, shortest: int = 5, longest: int = 60) -> DataFrame:
    """``(user_id, minutes, period, strength, p_value)``: how strongly each account keeps to a period of whole minutes.

    Each different minute in which an account posted is a point on a circle
    that takes one period to go round.  ``strength`` is how far the mean of
    the points lies from the centre: 1 if all share one minute of the period,
    near 0 if they spread evenly.  Of periods equally strong the longest
    counts.  ``p_value`` bounds the chance that random times look as regular
    in any of the periods.  Posts without an account or a readable time are
    left out.
    """
    posts = latest_copies(tweets.select("tweet_id", "collected_at", "created_at", F.col("user.id").alias("user_id")))
    minute = F.floor(F.unix_seconds(event_time("created_at")) / 60).alias("minute")
    times = posts.select("user_id", minute).dropna().distinct()
    periods = range(shortest, longest + 1)

    def mean(part: Callable[[Column], Column], p: int) -> Column:
        return F.avg(part(F.pmod("minute", F.lit(p)) * (2 * math.pi / p)))

    # Sums for every period at once: an account with very many posts is added up in each task before the shuffle.
    points = times.groupBy("user_id").agg(F.count("*").alias("minutes"), *[mean(part, p).alias(f"{name}{p}") for p in periods for part, name in ((F.cos, "x"), (F.sin, "y"))])
    tried = F.array(*[F.struct(F.lit(p).alias("period"), F.hypot(f"x{p}", f"y{p}").alias("strength")) for p in periods])
    tried = points.select("user_id", "minutes", tried.alias("tried"))
    most = tried.select("*", F.array_max("tried.strength").alias("most"))
    best = most.select("user_id", "minutes", F.array_max(F.filter("tried", lambda t: t.strength >= F.col("most") - 1e-9)).alias("best"))
    chance = F.least(F.lit(1.0), len(periods) * F.exp(-F.col("minutes") * F.col("best.strength") ** 2))
    return best.select("user_id", "minutes", "best.period", "best.strength", chance.alias("p_value"))


# Check queries: the same results stated in SQL, for DuckDB over the same tables.
AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT dataset, user.id AS u FROM tweets WHERE dataset IS NOT NULL),
s AS (SELECT dataset, count(u) AS n FROM a GROUP BY dataset),
b AS (SELECT x.dataset AS da, y.dataset AS db, count(*) AS n FROM a x JOIN a y ON x.u = y.u AND x.dataset < y.dataset GROUP BY ALL)
SELECT x.dataset AS dataset_a, y.dataset AS dataset_b, x.n AS accounts_a, y.n AS accounts_b, coalesce(b.n, 0) AS shared,
       CASE WHEN x.n + y.n > 0 THEN coalesce(b.n, 0) / (x.n + y.n - coalesce(b.n, 0))::DOUBLE END AS jaccard
FROM s x JOIN s y ON x.dataset < y.dataset LEFT JOIN b ON b.da = x.dataset AND b.db = y.dataset
"""

COORDINATED_REPOSTING_SQL = """
WITH p AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1),
r AS (SELECT user.id AS u, retweeted_id AS o, epoch(
        CASE WHEN regexp_full_match(created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
        THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END) AS at FROM p WHERE retweeted_id IS NOT NULL),
m AS (SELECT x.u AS user_a, y.u AS user_b, o, min(abs(x.at - y.at)) AS gap
      FROM r x JOIN r y USING (o) WHERE x.u < y.u AND abs(x.at - y.at) <= 60 GROUP BY ALL)
SELECT user_a, user_b, count(*) AS originals, CAST(min(gap) AS BIGINT) AS closest_seconds FROM m GROUP BY ALL HAVING count(*) >= 2
"""

SCHEDULED_ACCOUNTS_SQL = """
WITH p AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) = 1),
t AS (SELECT DISTINCT user.id AS u, CAST(floor(epoch(
        CASE WHEN regexp_full_match(created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
        THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END) / 60) AS BIGINT) AS m FROM p),
s AS (SELECT u, k, count(*) AS n, sqrt(avg(cos(2 * pi() * (m % k) / k)) ** 2 + avg(sin(2 * pi() * (m % k) / k)) ** 2) AS s
      FROM t, range(5, 61) r(k) WHERE u IS NOT NULL AND m IS NOT NULL GROUP BY u, k),
b AS (SELECT * FROM (SELECT *, max(s) OVER (PARTITION BY u) AS most FROM s) WHERE s >= most - 1e-9
      QUALIFY row_number() OVER (PARTITION BY u ORDER BY k DESC) = 1)
SELECT u AS user_id, n AS minutes, CAST(k AS INTEGER) AS period, s AS strength, least(1.0, 56 * exp(-n * s * s)) AS p_value FROM b
"""
