"""One job per analysis: ``job(spark, tables_dir, ...) -> DataFrame``.

A job reads the tables it needs from ``tables_dir``, runs the analysis and,
where the analysis has file outputs, writes them (by default to a new folder
under the session's shared checkpoint folder; pass ``out_dir`` to choose).
Jobs that write return a scan of the stored result, so collecting the
returned rows does not recompute the analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import accounts, bursts, communities, corpus, frequency, phrases, search, sentiment, sentiment_studies, sharing, similarity, tracking
from postlens.session import shared_dir
from postlens.sources import files
from postlens.sources.tables import Tables
from postlens.sources.wordlists import load_word_lists as _load_word_lists


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else shared_dir(spark, name)


# ---------------------------------------------------------------- frequencies


def hashtag_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hashtag entity counts per dataset; writes one ranked CSV per dataset."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "hashtag_frequency")
    result = files.materialize(frequency.hashtag_frequency(t.tweets), out + "/table")
    files.write_ranked_csv(result, out + "/csv", ["dataset"], [F.desc("n"), F.asc("hashtag")])
    return result


def term_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned non-stop-word term counts per dataset; writes one ranked CSV per dataset."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "term_frequency")
    result = files.materialize(frequency.term_frequency(t.tweets, t.stop_words), out + "/table")
    files.write_ranked_csv(result, out + "/csv", ["dataset"], [F.desc("n"), F.asc("token")])
    return result


def post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, reposts and kept rows per dataset, before any filter."""
    from postlens.operators.activity import post_count as count

    return count(Tables(spark, tables_dir).tweets)


# ------------------------------------------------------------------ sentiment


def sentiment_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentiment totals and scores per dataset; writes the five-line report per dataset."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "sentiment_totals")
    result = files.materialize(sentiment.sentiment_totals(t.tweets, t.lexicon), out + "/table")
    files.write_report_text(sentiment.sentiment_report(result), out + "/report")
    return result


def sentiment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five report lines per dataset; writes one text file per dataset."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "sentiment_report")
    lines = files.materialize(sentiment.sentiment_report(sentiment.sentiment_totals(t.tweets, t.lexicon)), out + "/table")
    files.write_report_text(lines, out + "/report")
    return lines


def sentiment_keyword_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lexicon word counts per dataset and polarity; writes one ranked CSV per pair."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "sentiment_keyword_rank")
    result = files.materialize(sentiment.sentiment_keyword_rank(t.tweets, t.lexicon), out + "/table")
    files.write_ranked_csv(result, out + "/csv", ["dataset", "polarity"], [F.desc("n"), F.asc("token")])
    return result


def hourly_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lexicon hits per dataset, polarity and written hour; writes one CSV per pair."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "hourly_sentiment")
    result = files.materialize(sentiment.hourly_sentiment(t.tweets, t.lexicon), out + "/table")
    files.write_ranked_csv(result.select("dataset", "polarity", "hour", "n"), out + "/csv", ["dataset", "polarity"], [F.asc("hour")])
    return result


def hourly_sentiment_log10(spark: SparkSession, tables_dir: str, datasets: list[str] | None = None) -> DataFrame:
    """Labelled log10 hourly series for the chosen datasets (default all)."""
    t = Tables(spark, tables_dir)
    return sentiment.hourly_sentiment_log10(sentiment.hourly_sentiment(t.tweets, t.lexicon), datasets)


def read_hourly_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the hourly series files, then read them back as typed rows."""
    out = _out(spark, out_dir, "hourly_series")
    t = Tables(spark, tables_dir)
    series = sentiment.hourly_sentiment(t.tweets, t.lexicon).where(F.col("hour").isNotNull())
    series = files.materialize(series.select("dataset", "polarity", "hour", "n"), out + "/table")
    files.write_ranked_csv(series, out + "/csv", ["dataset", "polarity"], [F.asc("hour")])
    back = files.read_csv(spark, out + "/csv", "hour INT, n DOUBLE, dataset STRING, polarity STRING")
    return back.select("dataset", "polarity", "hour", "n")


def hourly_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.hourly_sentiment_share(sentiment.hourly_sentiment(t.tweets, t.lexicon))


# -------------------------------------------------------------- token tables


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.tokenize_posts(Tables(spark, tables_dir).tweets)


def preprocess_posts(spark: SparkSession, tables_dir: str, **switches: bool) -> DataFrame:
    return corpus.preprocess_posts(Tables(spark, tables_dir).tweets, **switches)


def drop_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.drop_reposts(Tables(spark, tables_dir).tweets).select("tweet_id", "collected_at", "dataset", "text")


def post_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.post_hours(Tables(spark, tables_dir).tweets)


def load_word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _load_word_lists(t.lexicon, t.stop_words)


# ------------------------------------------------------------- more frequency


def top_hashtags_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.top_hashtags_per_dataset(Tables(spark, tables_dir).tweets)


def top_terms_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.top_terms_per_dataset(t.tweets, t.stop_words)


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.hashtag_cooccurrence(Tables(spark, tables_dir).tweets)


def mention_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.mention_frequency(Tables(spark, tables_dir).tweets)


def url_domain_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.url_domain_frequency(Tables(spark, tables_dir).tweets)


def bigram_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.bigram_frequency(t.tweets, t.stop_words)


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.term_document_frequency(t.tweets, t.stop_words)


def tfidf_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.tfidf_distinctive_terms(t.tweets, t.stop_words)


def topic_term_log_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.topic_term_log_odds(t.tweets, t.stop_words, t.datasets)


def term_trend_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.term_trend_by_date(t.tweets, t.stop_words, t.datasets)


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.hashtag_case_variants(Tables(spark, tables_dir).tweets)


def token_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.token_class_counts(Tables(spark, tables_dir).tweets)


def non_ascii_char_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency.non_ascii_char_frequency(Tables(spark, tables_dir).tweets)


def stop_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequency.stop_word_share(t.tweets, t.stop_words)


# ------------------------------------------------------------ more sentiment


def token_polarity_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.token_polarity_marks(t.tweets, t.lexicon)


def sentiment_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.sentiment_per_post(t.tweets, t.lexicon)


def sentiment_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.sentiment_by_user(t.tweets, t.lexicon)


def sentiment_by_utc_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.sentiment_by_utc_hour(t.tweets, t.lexicon)


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.sentiment_by_language(t.tweets, t.lexicon)


def sentiment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.sentiment_reconciliation(t.tweets, t.lexicon)


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment.hashtag_sentiment(t.tweets, t.lexicon)


# ------------------------------------------------------------------ activity


def _activity():
    from postlens.operators import activity

    return activity


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().user_activity_summary(Tables(spark, tables_dir).tweets)


def heavy_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().heavy_posters(Tables(spark, tables_dir).tweets)


def copypasta_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().copypasta_clusters(Tables(spark, tables_dir).tweets)


def retweet_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().retweet_cascades(Tables(spark, tables_dir).tweets)


def top_reposted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().top_reposted_posts(Tables(spark, tables_dir).tweets)


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().language_mix(Tables(spark, tables_dir).tweets)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _activity().dataset_overview(t.tweets, t.lexicon, t.datasets)


def collection_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().collection_lag_stats(Tables(spark, tables_dir).tweets)


def post_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().post_length_stats(Tables(spark, tables_dir).tweets)


def validate_tweets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking a basic rule; writes them to a quarantine table plus a per-rule summary."""
    activity = _activity()
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "validate_tweets")
    failing = files.materialize(activity.validate_tweets(t.tweets, t.datasets), out + "/quarantine")
    activity.validation_summary(failing).write.mode("overwrite").parquet(out + "/summary")
    return failing


def hashtag_text_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().hashtag_text_mismatch(Tables(spark, tables_dir).tweets)


def lexicon_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity().lexicon_overlap_report(Tables(spark, tables_dir).lexicon)


# -------------------------------------------------------------------- labels


def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import labels

    return labels.label_consensus(Tables(spark, tables_dir).tweet_labels)


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import labels

    return labels.annotator_agreement(Tables(spark, tables_dir).tweet_labels)


def lexicon_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import labels

    t = Tables(spark, tables_dir)
    return labels.lexicon_label_agreement(t.tweets, t.lexicon, t.tweet_labels)


# -------------------------------------------------------------------- ingest


def ingest_tweet_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the feed; writes the post table by dataset and the quarantined lines beside it."""
    from postlens.operators import ingest

    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "ingest_tweet_lines")
    classified = files.materialize(ingest.classify_lines(t.tweet_lines), out + "/classified")
    ingest.write_post_table(ingest.posts_from_lines(classified), out + "/posts")
    classified.where(F.col("kind") == "malformed").select(
        "file_name", "line_no", "line", F.lit("malformed").alias("reason")
    ).write.mode("overwrite").parquet(out + "/quarantine")
    return ingest.read_post_table(spark, out + "/posts")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broken feed lines; writes them to a quarantine folder."""
    from postlens.operators import ingest

    out = _out(spark, out_dir, "quarantine")
    bad = ingest.quarantine_bad_lines(Tables(spark, tables_dir).tweet_lines)
    return files.materialize(bad, out + "/quarantine")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import ingest

    return ingest.ingest_audit(Tables(spark, tables_dir).tweet_lines)


def apply_delete_notices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed posts left after delete notices; stores the cleaned post table."""
    from postlens.operators import ingest

    out = _out(spark, out_dir, "posts_after_deletes")
    kept = ingest.apply_delete_notices(Tables(spark, tables_dir).tweet_lines)
    return files.materialize(kept, out + "/posts")


# -------------------------------------------------------------------- approx


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import approx

    t = Tables(spark, tables_dir)
    return approx.approx_distinct_terms(t.tweets, t.stop_words)


def approx_distinct_users_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import approx

    return approx.approx_distinct_users_per_hashtag(Tables(spark, tables_dir).tweets)


def approx_heavy_hitter_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import approx

    t = Tables(spark, tables_dir)
    return approx.approx_heavy_hitter_terms(t.tweets, t.stop_words)


def approx_post_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import approx

    return approx.approx_post_length_quantiles(Tables(spark, tables_dir).tweets)


def sample_posts_per_dataset(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    from postlens.operators import approx

    return approx.sample_posts_per_dataset(Tables(spark, tables_dir).tweets, seed)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import approx

    t = Tables(spark, tables_dir)
    return approx.approx_daily_active_users(t.tweets, t.datasets)


# --------------------------------------------------------------------- graph


def mention_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import graph

    return graph.mention_graph_edges(Tables(spark, tables_dir).tweets)


def mention_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import graph

    return graph.mention_pagerank(Tables(spark, tables_dir).tweets)


def mention_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each account sits in the network of mentions."""
    from postlens.operators import graph

    return graph.mention_cores(Tables(spark, tables_dir).tweets)


def hashtag_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.operators import graph

    return graph.hashtag_components(Tables(spark, tables_dir).tweets)


def export_result_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every per-dataset analysis from one read of the posts, each in its own folder."""
    from postlens.plans.bundle import export_result_bundle as bundle

    t = Tables(spark, tables_dir)
    return bundle(t.tweets, t.lexicon, t.stop_words, _out(spark, out_dir, "result_bundle"))


# ---------------------------------------------------------------- classifier


def train_sentiment_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on consensus labels, save the model and its held-out report, predict every post."""
    from postlens.operators import classifier

    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "sentiment_classifier")
    feats = files.materialize(classifier.post_features(t.tweets, t.lexicon), out + "/features")
    model = classifier.train(feats, t.tweet_labels)
    model.write().overwrite().save(out + "/model")
    preds = files.materialize(classifier.predict(model, feats), out + "/predictions")
    classifier.evaluate(preds, t.tweet_labels).write.mode("overwrite").parquet(out + "/held_out_report")
    return preds


def evaluate_sentiment_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-class precision and recall of the trained classifier on held-out labels."""
    from postlens.operators import classifier

    preds = train_sentiment_classifier(spark, tables_dir, out_dir)
    return classifier.evaluate(preds, Tables(spark, tables_dir).tweet_labels)


# ----------------------------------------------------------------- semantics


def term_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of the content terms of distinct posts, from what stands around them."""
    from postlens.operators import semantics

    t = Tables(spark, tables_dir)
    return semantics.term_embeddings(t.tweets, t.stop_words)


def topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means themes of distinct non-repost posts."""
    from postlens.operators import semantics

    t = Tables(spark, tables_dir)
    return semantics.topic_clusters(t.tweets, t.stop_words)


def frequency_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write term frequency as ranked CSV per dataset and read it back with an explicit schema."""
    t = Tables(spark, tables_dir)
    out = _out(spark, out_dir, "term_frequency_csv")
    table = files.materialize(frequency.term_frequency(t.tweets, t.stop_words), out + "/table")
    files.write_ranked_csv(table, out + "/csv", ["dataset"], [F.desc("n"), F.asc("token")])
    return files.read_csv(spark, out + "/csv", "token STRING, n BIGINT, dataset STRING").select("dataset", "token", "n")


# ------------------------------------------------- accounts and lexicon studies


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that each pair of datasets shares."""
    return accounts.audience_overlap(Tables(spark, tables_dir).tweets)


def coordinated_reposting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that repeatedly repost the same posts within a minute."""
    return accounts.coordinated_reposting(Tables(spark, tables_dir).tweets)


def sentiment_change_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each topic's sentiment between collections, with its standard error."""
    t = Tables(spark, tables_dir)
    return sentiment_studies.sentiment_change_by_date(t.tweets, t.lexicon, t.datasets)


def suggest_lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the sentiment lists may lack, by the posts they stand in."""
    t = Tables(spark, tables_dir)
    return sentiment_studies.suggest_lexicon_words(t.tweets, t.lexicon, t.stop_words)


def near_duplicate_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of posts whose wording nearly coincides; writes a table with the group of every compared post."""
    out = _out(spark, out_dir, "near_duplicate_posts")
    posts = files.materialize(similarity.post_groups(Tables(spark, tables_dir).tweets), out + "/runs")
    posts.select("tweet_id", "group_id").write.mode("overwrite").parquet(out + "/groups")
    return similarity.near_duplicate_groups(posts)


def repost_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camps of accounts that mostly repost each other."""
    return communities.repost_communities(Tables(spark, tables_dir).tweets)


def term_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When terms flare up in each dataset, and how strongly."""
    t = Tables(spark, tables_dir)
    return bursts.term_bursts(t.tweets, t.stop_words)


def key_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed phrases that posts use as a unit."""
    t = Tables(spark, tables_dir)
    return phrases.key_phrases(t.tweets, t.stop_words)


def suggest_track_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags to track as well, by the posts that each topic's terms miss."""
    t = Tables(spark, tables_dir)
    return tracking.suggest_track_terms(t.tweets, t.datasets)


def scheduled_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each account posts by the clock."""
    return accounts.scheduled_accounts(Tables(spark, tables_dir).tweets)


def search_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten best posts for the tracked terms of each dataset; stores the index of all posts that answers further searches."""
    t = Tables(spark, tables_dir)
    path = _out(spark, out_dir, "search_posts") + "/index"
    search.write_index(t.tweets, path)
    return search.search(spark, path, t.datasets.select(F.col("dataset").alias("query"), F.explode("track_terms").alias("text")))


def export_shareable_copy(spark: SparkSession, tables_dir: str, out_dir: str | None = None, key: str = "demo-key") -> DataFrame:
    """A pseudonymized copy of the posts as JSON-lines files; pass a secret ``key`` of your own for real data."""
    path = _out(spark, out_dir, "shareable_copy") + "/posts"
    sharing.write_shareable_copy(Tables(spark, tables_dir).tweets, key, path)
    return sharing.read_shareable_copy(spark, path)
