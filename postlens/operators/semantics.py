"""Unsupervised models of post text: term embeddings and topic clusters.

Both work on the content tokens of distinct posts (cleaned, both stop lists
removed).  Embeddings are grouped sums over pairs of neighbouring terms, so
no vocabulary is held in one place.  K-means (Spark ML) clusters vectors
of hashed terms, so feature width is fixed whatever the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.posts import is_repost_text
from postlens.functions.tokens import clean_tokens, lower_simple
from postlens.operators.dedupe import latest_copies
from postlens.session import shared_dir
from postlens.sources.files import materialize
from postlens.sources.wordlists import inline_words, stop_entries


def content_token_lists(tweets: DataFrame, stop_words: DataFrame, reposts: bool = False) -> DataFrame:
    """``(tweet_id, dataset, terms)``: each distinct post's content tokens, in order."""
    posts = latest_copies(tweets, ["dataset", "text"])
    if not reposts:
        posts = posts.where(~is_repost_text("text"))
    stops = stop_entries(stop_words)
    words = inline_words(stops)
    toks = F.coalesce(clean_tokens("text"), F.array().cast("array<string>"))
    if words is not None:
        return posts.select("tweet_id", "dataset", F.filter(toks, lambda t: ~t.isin(words)).alias("terms"))
    # A longer list is joined, and each post's remaining terms are put back in order.
    placed = posts.select("tweet_id", "dataset", F.posexplode_outer(toks).alias("place", "token"))
    marked = placed.join(stops.select("token", F.lit(True).alias("stop")).distinct(), "token", "left")
    kept = F.when(F.col("token").isNotNull() & F.col("stop").isNull(), F.struct("place", "token"))
    return marked.groupBy("tweet_id", "dataset").agg(F.sort_array(F.collect_list(kept)).getField("token").alias("terms"))


def term_embeddings(tweets: DataFrame, stop_words: DataFrame, size: int = 128, window: int = 5) -> DataFrame:
    """``(token, n, vector)``: what stands around each term, folded into ``size`` numbers.

    Terms at most ``window`` places apart in a post are each other's context.
    A context weighs as much as it is more frequent than chance (positive
    pointwise mutual information) and adds its weight, with a sign, to the
    place in the vector that its hash names.  Terms with similar contexts
    thus get similar vectors.  Terms that only stand alone get zeros.
    """
    docs = content_token_lists(tweets, stop_words, reposts=True)
    placed = docs.select("terms", F.posexplode("terms").alias("at", "token"))
    # Each pair is counted once, from its first term; the context null counts the term itself.
    after = F.array_append(F.slice("terms", F.col("at") + 2, F.lit(window)), F.lit(None).cast("string"))
    met = placed.select("token", F.explode(after).alias("context"))
    ordered = met.select(F.least("token", "context").alias("token"), F.when(F.col("context").isNotNull(), F.greatest("token", "context")).alias("context"))
    counted = materialize(ordered.groupBy("token", "context").agg(F.count("*").alias("n")), shared_dir(tweets.sparkSession, "term-pairs"))
    counts = counted.where("context IS NULL").select("token", "n")
    other = F.struct(F.col("context").alias("token"), F.col("token").alias("context"), "n")
    twice = F.array(F.struct("token", "context", (F.col("n") * 2).alias("n")))
    both = F.when(F.col("token") == F.col("context"), twice).otherwise(F.array(F.struct("token", "context", "n"), other))
    pairs = counted.where("context IS NOT NULL").select(F.inline(both))
    # Pairs are symmetric, so a term has the same sum as a context.
    sums = pairs.groupBy("token").agg(F.sum("n").alias("sum"))
    total = pairs.agg(F.sum("n")).first()[0] or 1
    known = pairs.join(sums, "token").join(sums.select(F.col("token").alias("context"), F.col("sum").alias("context_sum")), "context")
    weight = F.log(F.col("n") * F.lit(float(total)) / F.col("sum") / F.col("context_sum"))
    code = F.xxhash64("context")
    signed = F.when(code < 0, -weight).otherwise(weight)
    folded = known.where(weight > 0).groupBy("token", F.pmod(code, F.lit(size)).cast("int").alias("place")).agg(F.sum(signed).alias("value"))
    vectors = folded.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("values"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda k: F.coalesce(F.try_element_at("values", k), F.lit(0.0)))
    return counts.join(vectors, "token", "left").select("token", "n", vector.alias("vector"))


def nearest_terms(embeddings: DataFrame, token: str, k: int = 10) -> DataFrame:
    """The ``k`` terms with the highest cosine similarity to ``token``.

    The one query vector is fetched and inlined as a literal; every other
    vector is scored where it lies.
    """
    row = embeddings.where(F.col("token") == token).select("vector").first()
    if row is None:
        return embeddings.sparkSession.createDataFrame([], "token STRING, similarity DOUBLE")
    target = F.array(*[F.lit(float(v)) for v in row[0]])

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)

    sim = dot(F.col("vector"), target) / (F.sqrt(dot(F.col("vector"), F.col("vector"))) * F.sqrt(dot(target, target)))
    others = embeddings.where(F.col("token") != token).select("token", sim.alias("similarity"))
    return others.orderBy(F.desc("similarity"), "token").limit(k)


def topic_clusters(tweets: DataFrame, stop_words: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """``(tweet_id, dataset, cluster)``: distinct non-repost posts grouped by k-means on their terms and hashtags.

    A hashtag counts like the word it names, and each term once a post.  Terms
    are not weighed by rarity: a theme shows in what many posts share, while
    rare words set single posts apart.
    """
    docs = content_token_lists(tweets, stop_words)
    tags = latest_copies(tweets.select("tweet_id", "collected_at", F.col("entities.hashtags.text").alias("tags")))
    named = F.transform(F.filter("tags", lambda t: t.isNotNull()), lower_simple)
    docs = docs.join(tags, "tweet_id").withColumn("terms", F.concat("terms", F.coalesce(named, F.array().cast("array<string>"))))
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18, binary=True),
            Normalizer(inputCol="tf", outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30),
        ]
    )
    # Stored, as the model is fitted to the posts and then applied to them.
    docs = materialize(docs, shared_dir(tweets.sparkSession, "topic-terms"))
    model = pipe.fit(docs)
    return model.transform(docs).select("tweet_id", "dataset", F.col("cluster").cast("int"))


def cluster_terms(clusters: DataFrame, tweets: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content terms of each cluster, to name the themes."""
    from postlens.operators.frequency import top_per_group

    docs = content_token_lists(tweets, stop_words).join(clusters.select("tweet_id", "cluster"), "tweet_id")
    counts = docs.select("cluster", F.explode("terms").alias("token")).groupBy("cluster", "token").agg(F.count("*").alias("n"))
    return top_per_group(counts, "cluster", [F.desc("n"), F.asc("token")], k).select("cluster", "rank", "token", "n")
