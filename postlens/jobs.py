"""Runnable jobs: each reads the post tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, plus optional parameters with defaults. Jobs
that write (lake folders, catalog tables, checkpoints) put their output in a
new folder under the session's ``spark.checkpoint.dir`` and return a read of
what they wrote. No job collects post data to the driver.

Default dates sit around the 2023 election day, where the feeds are densest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlens import runtime
from postlens.functions import labels, sentiment, text
from postlens.operators import (
    approx,
    authors,
    bursts,
    camps,
    coordination,
    graph,
    learn,
    mart,
    periods,
    quality,
    reports,
    selection,
    spreading,
    word_shift,
    wording,
    words,
)
from postlens.operators.sizing import broadcast_if_small
from postlens.plans import backfill, cleaning, daily, day_summaries, landing, mart_changes, rescoring, search_feeds, state
from postlens.schemas import (
    CLEANED_COLUMNS,
    CLEANED_POST,
    LANDED_COLUMNS,
    STORED_COLUMNS,
    STORED_POST,
)
from postlens.sources import catalog, feeds, lake
from postlens.sources.tables import read_table, scan_batch, table_path
from postlens.streaming import incremental

RUN_DATE = dt.date(2023, 2, 26)
EVENT_DAY = dt.date(2023, 2, 25)
BACKFILL_FIRST_DAY = dt.date(2023, 2, 20)
BACKFILL_LAST_DAY = dt.date(2023, 2, 26)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table spread over all cores, for jobs dominated by per-row text work."""
    return runtime.spread(read_table(spark, data_dir, name))


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.core_mart(_t(spark, data_dir, "post_store"))


# Text cleaning -------------------------------------------------------------


def _text_job(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    lake_df = _spread(spark, data_dir, "lake_batches")
    return lake_df.select("twitter_text", fn("twitter_text").alias("cleaned"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post texts with web links deleted."""
    return _text_job(spark, data_dir, text.strip_urls)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post texts with @mentions deleted."""
    return _text_job(spark, data_dir, text.strip_mentions)


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post texts with ASCII #hashtags deleted."""
    return _text_job(spark, data_dir, text.strip_hashtags)


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post texts with emoji of the four blocks deleted."""
    return _text_job(spark, data_dir, text.strip_emoji)


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post texts with links, mentions, hashtags and emoji deleted in order."""
    return _text_job(spark, data_dir, text.clean_text)


def contact_relevance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned landed texts flagged 0 when they open with a contact solicitation."""
    cleaned = _text_job(spark, data_dir, text.clean_text)
    return cleaned.withColumn("relevance", text.relevance_flag("cleaned"))


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity in [-1, 1] of every cleaned landed text."""
    lake_df = _spread(spark, data_dir, "lake_batches").select(
        "twitter_text", text.clean_text("twitter_text").alias("__cleaned")
    )
    scored = sentiment.with_polarity(lake_df, "__cleaned", _t(spark, data_dir, "polarity_lexicon"))
    return scored.select("twitter_text", "polarity")


def polarity_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment code (1, 0, -1) of every cleaned landed text."""
    lake_df = _spread(spark, data_dir, "lake_batches").select(
        "twitter_text", text.clean_text("twitter_text").alias("__cleaned")
    )
    scored = sentiment.with_sentiment_code(
        lake_df, "__cleaned", _t(spark, data_dir, "polarity_lexicon")
    )
    return scored.select("twitter_text", "tweet_sentiment")


# Labels --------------------------------------------------------------------


def sentiment_code_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sentiment codes with their Positive / Neutral / Negative label."""
    posts = _t(spark, data_dir, "post_store")
    return posts.select("tweet_sentiment", labels.sentiment_label("tweet_sentiment").alias("label"))


def verified_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored verified flags with their Verified / Not-Verified label."""
    posts = _t(spark, data_dir, "post_store")
    return posts.select("user_is_verified", labels.verified_label("user_is_verified").alias("label"))


def verified_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored verified flags as 1 or 0."""
    posts = _t(spark, data_dir, "post_store")
    return posts.select("user_is_verified", labels.verified_flag("user_is_verified").alias("flag"))


def influencer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored post, the author's following-to-followers index."""
    posts = authors.with_influencer_index(_t(spark, data_dir, "post_store"))
    return posts.select("username", "number_of_followers", "number_of_following", "influencer_index")


def election_period_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored post times flagged Yes at or before the election cutoff."""
    posts = _t(spark, data_dir, "post_store")
    return posts.select(
        "datetime", labels.election_period("datetime").alias("before_presidential_election")
    )


# Selection -----------------------------------------------------------------


def select_topic_posts(spark: SparkSession, data_dir: str, term: str = "inec") -> DataFrame:
    """Daily-feed posts mentioning the topic term as a whole word."""
    return selection.select_topic(_t(spark, data_dir, "api_feed"), "text", term)


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-feed posts that are not reposts."""
    return selection.drop_retweets(_t(spark, data_dir, "api_feed"))


def drop_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive posts that are not replies."""
    return selection.drop_replies(_t(spark, data_dir, "archive_feed"))


def drop_hashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive posts without an ASCII hashtag outside links."""
    return selection.drop_hashtag_posts(_t(spark, data_dir, "archive_feed"), "rawContent")


def filter_post_language(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Daily-feed posts in one language."""
    return selection.filter_language(_t(spark, data_dir, "api_feed"), lang)


def filter_post_day(spark: SparkSession, data_dir: str, day: dt.date = EVENT_DAY) -> DataFrame:
    """Archive posts made on one UTC calendar day."""
    return selection.filter_day(_t(spark, data_dir, "archive_feed"), "date", day)


def filter_contact_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts, cleaned, without contact solicitations."""
    cleaned = cleaning.with_cleaned_text(_spread(spark, data_dir, "lake_batches"))
    return selection.filter_contact_spam(cleaned).select(*LANDED_COLUMNS)


def cap_newest_posts(
    spark: SparkSession, data_dir: str, n: int = selection.DAILY_BATCH_CAP
) -> DataFrame:
    """At most n newest daily-feed rows per collection batch."""
    feed = _t(spark, data_dir, "api_feed")
    return selection.cap_newest(feed, n).select(*feed.columns)


def pick_twelfth_post(spark: SparkSession, data_dir: str, nth: int = 12) -> DataFrame:
    """Per day, the twelfth newest selected archive post."""
    found = selection.search_archive(_t(spark, data_dir, "archive_feed"))
    return selection.pick_nth_per_day(found, nth)


# Feeds and schemas ---------------------------------------------------------


def flatten_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-feed records as eight flat raw columns."""
    return feeds.flatten_daily(_t(spark, data_dir, "api_feed"))


def flatten_archive_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records as the nine flat raw columns."""
    return feeds.flatten_archive(_t(spark, data_dir, "archive_feed"))


def conform_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened daily posts under the declared nine-column raw schema."""
    return feeds.conform_raw(feeds.flatten_daily(_t(spark, data_dir, "api_feed")))


def union_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds flattened under one raw schema, tagged by feed."""
    return feeds.union_feeds(_t(spark, data_dir, "api_feed"), _t(spark, data_dir, "archive_feed"))


# Words ---------------------------------------------------------------------


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased space-split tokens of every stored post text."""
    return words.tokenize(_t(spark, data_dir, "post_store"))


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-post tokens without empty tokens and stop words."""
    tokens = words.tokenize(_t(spark, data_dir, "post_store"))
    return words.drop_stop_words(tokens, _t(spark, data_dir, "stop_words"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop word over all stored posts."""
    tokens = words.tokenize(_t(spark, data_dir, "post_store"))
    return words.word_counts(tokens, _t(spark, data_dir, "stop_words"))


def top_words_report(spark: SparkSession, data_dir: str, k: int = words.TOP_K) -> DataFrame:
    """The k most common non-stop words of the core mart."""
    tokens = words.tokenize(_core(spark, data_dir))
    return words.top_words(words.word_counts(tokens, _t(spark, data_dir, "stop_words")), k)


def top_words_by_sentiment(spark: SparkSession, data_dir: str, k: int = words.TOP_K) -> DataFrame:
    """The k most common non-stop words per sentiment label of the core mart."""
    tokens = words.tokenize(_core(spark, data_dir), keep=("tweet_sentiment",))
    counts = words.word_counts(tokens, _t(spark, data_dir, "stop_words"), by=("tweet_sentiment",))
    return words.top_words_by(counts, "tweet_sentiment", k)


def top_words_by_period(spark: SparkSession, data_dir: str, k: int = words.TOP_K) -> DataFrame:
    """The k most common non-stop words before and after the election cutoff."""
    group = "before_presidential_election"
    tokens = words.tokenize(_core(spark, data_dir), keep=(group,))
    counts = words.word_counts(tokens, _t(spark, data_dir, "stop_words"), by=(group,))
    return words.top_words_by(counts, group, k)


# Authors and marts ---------------------------------------------------------


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the mean influencer index and the Influencer label."""
    return authors.author_influence(_t(spark, data_dir, "post_store"))


def join_author_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts with their author's Influencer label."""
    posts = _t(spark, data_dir, "post_store")
    return authors.join_author_labels(posts, authors.author_influence(posts))


def join_event_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated stored posts with the before-election flag."""
    return mart.join_event_period(_t(spark, data_dir, "post_store"))


def distinct_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct post timestamps of the post table."""
    return mart.distinct_post_times(_t(spark, data_dir, "post_store"))


def dedupe_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table with exact repeats removed."""
    return mart.dedupe_rows(_t(spark, data_dir, "post_store"))


def project_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored columns the mart keeps."""
    return mart.project_mart(_t(spark, data_dir, "post_store"))


def build_staging_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled stored posts with an author and a time."""
    return mart.staging_mart(_t(spark, data_dir, "post_store"))


def build_core_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw, staging and core views over a catalog post table; return core.

    The post table is registered over the stored Parquet data; the views are
    SQL over it, so later appends show up without rebuilding them.
    """
    namespace = runtime.unique_name("postlens_mart")
    catalog.ensure_namespace(spark, namespace, runtime.workspace(spark, namespace))
    store = f"{namespace}.post_store"
    catalog.register_parquet_table(
        spark, store, table_path(data_dir, "post_store"), STORED_POST.toDDL()
    )
    views = catalog.publish_views(
        spark, f"SELECT {', '.join(STORED_COLUMNS)} FROM {store}", namespace
    )
    return spark.table(views["core"])


def raw_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL post times and texts in the post table, as warn-only results."""
    return quality.null_check(_t(spark, data_dir, "post_store"))


# Reports -------------------------------------------------------------------


def sentiment_trend(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Core rows per UTC day and sentiment label."""
    return reports.sentiment_trend(_core(spark, data_dir), grain)


def verified_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of posts by verified authors, and the Negative share of theirs and of others."""
    return reports.verified_trend(_core(spark, data_dir))


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts, reposts and likes per sentiment label."""
    return reports.engagement_trend(_core(spark, data_dir))


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, reposts and likes per sentiment by verification, influence and period."""
    return reports.sentiment_breakdown(_core(spark, data_dir))


def sentiment_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix before and after the election cutoff."""
    return reports.sentiment_share(_core(spark, data_dir), "before_presidential_election")


def verified_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix of verified versus unverified authors."""
    return reports.sentiment_share(_core(spark, data_dir), "user_is_verified")


def influencer_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix and author counts of influencers versus others."""
    out = reports.sentiment_share(_core(spark, data_dir), "user_is_influencer", with_authors=True)
    return out.select("user_is_influencer", "tweet_sentiment", "posts", "authors", "share")


def event_sentiment(
    spark: SparkSession, data_dir: str, events: Sequence[periods.Period] = periods.ELECTION_EVENTS
) -> DataFrame:
    """Sentiment during each event, and in the equally long time before it."""
    return periods.event_sentiment(_core(spark, data_dir), events)


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch and feed, rows, distinct rows and exact repeats."""
    return reports.repeated_rows(_t(spark, data_dir, "lake_batches"))


def batch_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-feed posts collected in more than one batch."""
    return reports.batch_overlap(_t(spark, data_dir, "api_feed"))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed column: rows, NULLs and distinct values."""
    return quality.column_profile(_t(spark, data_dir, "lake_batches"))


def author_label_changes(
    spark: SparkSession, data_dir: str, day: dt.date = EVENT_DAY
) -> DataFrame:
    """Authors whose Influencer label changes when the batches of ``day`` arrive."""
    return authors.label_changes(_t(spark, data_dir, "lake_batches"), day)


# Lake, catalog and flows ---------------------------------------------------


def scan_batch_by_lag(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, lag: int = 1
) -> DataFrame:
    """The landed batch dated ``lag`` days before ``run_date``, both feeds."""
    return scan_batch(_t(spark, data_dir, "lake_batches"), run_date, lag)


def write_dated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every landed row as gzip Parquet folders per date and feed; read them back."""
    root = runtime.workspace(spark, "lake")
    lake.write_dated_batches(_t(spark, data_dir, "lake_batches"), root)
    return lake.read_lake(spark, root)


def append_post_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post table into a new catalog table in a new namespace; read it."""
    namespace = runtime.unique_name("postlens_store")
    catalog.ensure_namespace(spark, namespace, runtime.workspace(spark, namespace))
    table = f"{namespace}.posts"
    catalog.append_or_create(_t(spark, data_dir, "post_store"), table)
    return spark.table(table).select(*STORED_COLUMNS)


def _batch_namespace(spark: SparkSession, prefix: str) -> str:
    namespace = runtime.unique_name(prefix)
    catalog.ensure_namespace(spark, namespace, runtime.workspace(spark, namespace))
    return namespace


def _load_batch(cleaned: DataFrame, table: str | None, feed: str, batch_date: dt.date) -> DataFrame:
    """Load one batch into the post table, in place of its earlier rows; read it back."""
    spark = cleaned.sparkSession
    table = table or f"{_batch_namespace(spark, f'postlens_{feed}')}.posts"
    batch = {"feed": feed, "batch_date": batch_date}
    catalog.replace_batches(cleaned, table, daily.BATCH_PARTITIONS, [batch])
    loaded = (F.col("feed") == feed) & (F.col("batch_date") == F.lit(batch_date))
    return spark.table(table).where(loaded).select(*CLEANED_COLUMNS)


def clean_daily_batch(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, table: str | None = None
) -> DataFrame:
    """Clean and score yesterday's daily batch and load it into the post table.

    ``table`` names the post table, by default a new one. A rerun for the same
    date replaces that batch, even if it has no rows any more.
    """
    cleaned = cleaning.clean_daily_batch(
        _t(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon"), run_date
    )
    return _load_batch(cleaned, table, "daily", run_date - dt.timedelta(days=cleaning.DAILY_LAG_DAYS))


def clean_backfill_batch(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, table: str | None = None
) -> DataFrame:
    """Clean, filter and score the backfill batch of three days ago; load it.

    ``table`` names the post table, by default a new one. A rerun for the same
    date replaces that batch, even if it has no rows any more.
    """
    cleaned = cleaning.clean_backfill_batch(
        _t(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon"), run_date
    )
    return _load_batch(cleaned, table, "backfill", run_date - dt.timedelta(days=cleaning.BACKFILL_LAG_DAYS))


def land_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, cap, flatten and land the daily feed; read the lake back."""
    root = runtime.workspace(spark, "daily_lake")
    lake.write_dated_batches(landing.land_daily(_t(spark, data_dir, "api_feed")), root)
    return lake.read_lake(spark, root)


def land_archive_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, flatten and land the archive, one batch per post day; read it back."""
    root = runtime.workspace(spark, "archive_lake")
    lake.write_dated_batches(landing.land_archive(_t(spark, data_dir, "archive_feed")), root)
    return lake.read_lake(spark, root)


def run_daily_flow(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Land, clean and load yesterday's batch into the post table; return the core mart."""
    namespace = _batch_namespace(spark, "postlens_flow")
    store = f"{namespace}.post_store"
    catalog.register_parquet_table(
        spark, store, table_path(data_dir, "post_store"), STORED_POST.toDDL()
    )
    return daily.run_daily_flow(
        spark,
        _t(spark, data_dir, "api_feed"),
        _t(spark, data_dir, "polarity_lexicon"),
        run_date,
        runtime.workspace(spark, "flow_lake"),
        namespace,
        store,
    )


def mart_from_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed batch cleaned, filtered, scored, labelled and deduplicated."""
    cleaned = cleaning.clean_landed(
        _spread(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon")
    )
    # The cleaned rows are the post table: write them once, since both the
    # author labels (three columns) and the labelled posts read them.
    posts = runtime.materialise(cleaning.to_stored(cleaned), "cleaned_posts")
    return mart.core_mart(posts)


def mart_from_search_feeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land, clean and load both search feeds batch by batch; return the core mart over all of them.

    ``root`` keeps the lake, the post table and the progress. Called again with
    it, the job does only batches that no earlier call finished.
    """
    root = root or runtime.workspace(spark, "search_feeds")
    namespace = runtime.name_for("postlens_feeds", root)
    catalog.ensure_namespace(spark, namespace, runtime.workspace(spark, namespace))
    return search_feeds.update_mart(
        spark,
        _t(spark, data_dir, "api_feed"),
        _t(spark, data_dir, "archive_feed"),
        _t(spark, data_dir, "polarity_lexicon"),
        root,
        namespace,
    )


def rescore_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored post with the code of the current lexicon beside its previous one.

    The raw, staging and core views over the post table show the new codes.
    """
    namespace = _batch_namespace(spark, "postlens_history")
    return rescoring.replace_history(
        _t(spark, data_dir, "post_store"), _t(spark, data_dir, "polarity_lexicon"), namespace
    )


def core_mart_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows that each landed batch date adds to and removes from the core mart.

    ``root`` keeps the state. Called again with it, the job returns only what
    newer batch dates change.
    """
    root = root or runtime.workspace(spark, "mart_changes")
    return mart_changes.update_mart(
        _t(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon"), root
    )


def backfill_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = BACKFILL_FIRST_DAY,
    last_day: dt.date = BACKFILL_LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Backfill a range of archive days into cleaned rows.

    Called again with the same ``root``, it does only the days that are left.
    """
    root = root or runtime.workspace(spark, "backfill")
    return backfill.backfill_day_range(
        spark,
        _t(spark, data_dir, "archive_feed"),
        _t(spark, data_dir, "polarity_lexicon"),
        first_day,
        last_day,
        f"{root}/lake",
        f"{root}/cleaned",
        f"{root}/progress",
    )


def merge_latest_post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily feed into a post-state table keyed by id; return it."""
    root = runtime.workspace(spark, "post_state")
    return state.merge_into(spark, root, _t(spark, data_dir, "api_feed"))


def validate_landed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with status and reason; quarantined rows also written aside."""
    root = runtime.workspace(spark, "validation")
    checked = quality.validate_rows(_t(spark, data_dir, "lake_batches"))
    quality.quarantine(checked, f"{root}/quarantine")
    return checked



# Streams: called again with the same ``root``, they go on where they stopped. -----


def _land_new(batches: DataFrame, folder: str, *partitions: str) -> str:
    """Land the batches that ``folder`` does not have yet, in the layout that streams read."""
    spark = batches.sparkSession
    landed = runtime.read_or_empty(spark, folder, batches.schema).select(*partitions).distinct()
    new = batches.join(broadcast_if_small(landed), list(partitions), "left_anti")
    lake.write_dated_batches(new.select(*batches.columns), folder, partitions)
    return folder


def _landed_folder(spark: SparkSession, data_dir: str, root: str) -> str:
    return _land_new(_t(spark, data_dir, "lake_batches"), f"{root}/lake", *lake.LAKE_PARTITIONS)


def stream_clean_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean, filter and score landed batches as a stream into a catalog post table kept under ``root``."""
    root = root or runtime.workspace(spark, "stream_clean")
    table = f"{_batch_namespace(spark, 'postlens_stream')}.posts"
    schema = StructType([*CLEANED_POST.fields, StructField("micro_batch", LongType())])
    catalog.open_table(spark, table, f"{root}/posts", schema, ["micro_batch"])
    return incremental.stream_clean_batches(
        spark,
        _landed_folder(spark, data_dir, root),
        _t(spark, data_dir, "polarity_lexicon"),
        table,
        f"{root}/checkpoint",
    )


def stream_word_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running non-stop word counts of cleaned landed text, read as a stream."""
    root = root or runtime.workspace(spark, "stream_words")
    return incremental.stream_word_counts(
        spark,
        _landed_folder(spark, data_dir, root),
        _t(spark, data_dir, "stop_words"),
        f"{root}/counts",
        f"{root}/checkpoint",
    )


def stream_sentiment_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly post counts per sentiment code over landed posts, read as a stream."""
    root = root or runtime.workspace(spark, "stream_windows")
    return incremental.stream_sentiment_windows(
        spark,
        _landed_folder(spark, data_dir, root),
        _t(spark, data_dir, "polarity_lexicon"),
        f"{root}/windows",
        f"{root}/checkpoint",
    )


def stream_author_influence(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Author influence labels kept current as landed batches stream in."""
    root = root or runtime.workspace(spark, "stream_authors")
    return incremental.stream_author_influence(
        spark, _landed_folder(spark, data_dir, root), f"{root}/authors", f"{root}/checkpoint"
    )


def stream_posting_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each account's posting sessions as landed batches stream in, to spot accounts that never pause."""
    root = root or runtime.workspace(spark, "stream_sessions")
    return incremental.stream_posting_sessions(
        spark, _landed_folder(spark, data_dir, root), f"{root}/posts", f"{root}/checkpoint"
    )


def stream_dedupe_posts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each daily-feed post id once, read as a stream of collection batches."""
    root = root or runtime.workspace(spark, "stream_dedupe")
    feed_root = _land_new(_t(spark, data_dir, "api_feed"), f"{root}/feed", "batch_date")
    return incremental.stream_dedupe_posts(
        spark, feed_root, f"{root}/posts", f"{root}/checkpoint"
    )


# Approximate statistics, graph and learned models --------------------------


def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors posting per UTC day."""
    return approx.daily_authors(_t(spark, data_dir, "lake_batches"))


def date_range_audience(
    spark: SparkSession, data_dir: str, ranges: DataFrame | None = None, root: str | None = None
) -> DataFrame:
    """Posts, distinct authors and typical likes of any ranges of days, from stored daily summaries.

    ``ranges`` has ``first_day`` and ``last_day``; by default, the 1, 7 and 28
    days that end on every day. Called again with the same ``root``, the job
    reads only batches that are new.
    """
    root = root or runtime.workspace(spark, "day_summaries")
    summaries = day_summaries.update_summaries(_t(spark, data_dir, "lake_batches"), root)
    if ranges is None:
        ranges = day_summaries.ranges_to_every_day(summaries)
    return day_summaries.audience(summaries, ranges)


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate follower-count quantiles, verified versus not."""
    return approx.follower_quantiles(_t(spark, data_dir, "lake_batches"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 20 most frequent non-stop words of cleaned landed text."""
    return approx.top_words(
        _spread(spark, data_dir, "lake_batches"), _t(spark, data_dir, "stop_words")
    )


def mention_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts over the author-to-mentioned-account graph."""
    return graph.pagerank(graph.mention_edges(_spread(spark, data_dir, "lake_batches")))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the undirected mention graph."""
    landed = _spread(spark, data_dir, "lake_batches")
    # The edges feed both the node list and the first round: extract the
    # mentions from the text once.
    edges = runtime.cut_lineage(graph.mention_edges(landed))
    return graph.connected_components(graph.undirected_nodes(landed, edges), edges)


def opinion_camps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camps of accounts that mention each other, with their sentiment before and after the election."""
    landed = _spread(spark, data_dir, "lake_batches")
    edges = runtime.cut_lineage(graph.mention_edges(landed))
    return camps.camp_report(landed, edges, camps.find_camps(edges), _t(spark, data_dir, "polarity_lexicon"))


def learned_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment predicted by a classifier trained on lexicon-scored posts."""
    predictions, _ = learn.classify(
        _spread(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon")
    )
    return predictions


def post_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed post with text and its discovered topic."""
    return learn.topic_clusters(
        _spread(spark, data_dir, "lake_batches"), _t(spark, data_dir, "stop_words")
    )


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment mix of each discovered topic of the landed posts."""
    return learn.topic_sentiment(
        _spread(spark, data_dir, "lake_batches"),
        _t(spark, data_dir, "stop_words"),
        _t(spark, data_dir, "polarity_lexicon"),
    )


# Further dashboard reports -------------------------------------------------


def hashtag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts and uses of each ASCII hashtag in raw landed text."""
    return reports.hashtag_trend(_spread(spark, data_dir, "lake_batches"))


def mention_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned account and election period: posts, authors and likes."""
    return reports.mention_reach(_spread(spark, data_dir, "lake_batches"))


def sentiment_shift_by_author(
    spark: SparkSession,
    data_dir: str,
    min_posts: int = reports.SHIFT_MIN_POSTS,
    k: int = reports.SHIFT_TOP_K,
) -> DataFrame:
    """Authors whose share of Negative posts moves most across the election cutoff."""
    return reports.sentiment_shift(_core(spark, data_dir), min_posts, k)


def late_arrival_report(spark: SparkSession, data_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Per landed batch and feed, rows posted more than a day before the batch date."""
    return reports.late_arrivals(_t(spark, data_dir, "lake_batches"), max_lag_days)


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose share of Negative posts jumps above the previous week's level."""
    return reports.negative_spikes(_core(spark, data_dir))


def audience_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sentiment label: posts, authors and the followers those authors reach."""
    return reports.audience_reach(_t(spark, data_dir, "post_store"))


def newcomer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: authors, first-time authors of the whole lake, and their share."""
    return reports.newcomer_share(_t(spark, data_dir, "lake_batches"))


def repost_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-feed posts seen in several batches, with their repost gain per day."""
    return reports.repost_velocity(_t(spark, data_dir, "api_feed"))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and day of the post table: posts, mean sentiment and influence."""
    return authors.author_activity(_t(spark, data_dir, "post_store"))


def copied_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that several accounts post in the same words."""
    return wording.copied_messages(_spread(spark, data_dir, "lake_batches"))


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When words and hashtags suddenly take up more of the talk than usual."""
    return bursts.word_bursts(_spread(spark, data_dir, "lake_batches"))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of landed posts that the lexicon lacks, and the sentiment around them."""
    return wording.lexicon_candidates(
        _spread(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon")
    )


def spread_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment scores for words the lexicon lacks, from the words they appear with."""
    return spreading.spread_scores(_spread(spark, data_dir, "lake_batches"), _t(spark, data_dir, "polarity_lexicon"))


def sentiment_word_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words made posts more positive or negative after the election than before."""
    return word_shift.sentiment_word_shift(_core(spark, data_dir), _t(spark, data_dir, "polarity_lexicon"))


def coordinated_accounts(spark: SparkSession, data_dir: str, least: int = coordination.LEAST_WORDINGS) -> DataFrame:
    """Accounts that repeatedly post the same words within an hour of each other, and their networks."""
    return coordination.coordinated_accounts(_spread(spark, data_dir, "lake_batches"), least)


def selection_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that each search term drops from both feeds, and their sentiment."""
    return reports.selection_bias(
        _t(spark, data_dir, "api_feed"), _t(spark, data_dir, "archive_feed"), _t(spark, data_dir, "polarity_lexicon")
    )
