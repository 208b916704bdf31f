"""Dashboard reports over the core mart and load reports over the lake.

Every report is one grouped aggregate; shares divide by a per-label total
taken with a window over the already aggregated rows, which hold only a
handful of label combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import labels, sentiment, text


def sentiment_trend(core: DataFrame, grain: str = "day") -> DataFrame:
    """Core rows per UTC period and sentiment label; absent combinations stay absent."""
    if grain == "day":
        period = labels.utc_day("date_of_tweet").alias("day")
    elif grain == "hour":
        period = labels.utc_hour("date_of_tweet").alias("hour")
    else:
        raise ValueError(f"unsupported grain: {grain}")
    return core.groupBy(period, "tweet_sentiment").agg(F.count(F.lit(1)).alias("posts"))


def engagement_trend(core: DataFrame) -> DataFrame:
    """Daily posts, reposts, likes and mean likes per sentiment label."""
    return core.groupBy(labels.utc_day("date_of_tweet").alias("day"), "tweet_sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("number_of_retweet_count").alias("retweets"),
        F.sum("number_of_tweet_like").alias("likes"),
        F.avg(F.col("number_of_tweet_like").cast("double")).alias("avg_likes"),
    )


def verified_trend(core: DataFrame) -> DataFrame:
    """Per UTC day: posts, those by verified authors and their share, and both sides' Negative share.

    A side without posts that day has a NULL Negative share.
    """
    verified = F.col("user_is_verified") == "Verified"
    negative = (F.col("tweet_sentiment") == "Negative").cast("double")
    return core.groupBy(labels.utc_day("date_of_tweet").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(verified).alias("verified_posts"),
        F.avg(verified.cast("double")).alias("verified_share"),
        F.avg(F.when(verified, negative)).alias("verified_negative_share"),
        F.avg(F.when(~verified, negative)).alias("other_negative_share"),
    )


def sentiment_breakdown(
    core: DataFrame,
    by: Sequence[str] = ("user_is_verified", "user_is_influencer", "before_presidential_election"),
) -> DataFrame:
    """Posts, reposts and likes per sentiment within each combination of ``by``."""
    return core.groupBy(*by, "tweet_sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("number_of_retweet_count").alias("retweets"),
        F.sum("number_of_tweet_like").alias("likes"),
    )


def sentiment_share(core: DataFrame, label: str, with_authors: bool = False) -> DataFrame:
    """Posts per (label, sentiment) and their share of the label's posts."""
    aggs = [F.count(F.lit(1)).alias("posts")]
    if with_authors:
        aggs.append(F.count_distinct("username").alias("authors"))
    counts = core.groupBy(label, "tweet_sentiment").agg(*aggs)
    total = F.sum("posts").over(Window.partitionBy(label))
    return counts.withColumn("share", F.col("posts").cast("double") / total.cast("double"))


def repeated_rows(landed: DataFrame) -> DataFrame:
    """Per (batch_date, feed): rows, distinct rows and exact repeats.

    Distinct rows are counted by grouping on every column first; that
    aggregate is pre-combined in each map task, so a batch full of copies
    shuffles one row per copy group per task.
    """
    per_row = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("batch_date", "feed").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def batch_overlap(feed: DataFrame) -> DataFrame:
    """Posts collected in two or more batches, with their like gain.

    Two grouped aggregates, (id, batch) then id, both pre-combined per task.
    """
    per_batch = feed.groupBy("id", "batch_date").agg(
        F.count(F.lit(1)).alias("obs"),
        F.min("favorite_count").alias("min_likes"),
        F.max("favorite_count").alias("max_likes"),
    )
    per_post = per_batch.groupBy("id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.sum("obs").alias("observations"),
        (F.max("max_likes") - F.min("min_likes")).alias("like_gain"),
    )
    return per_post.where(F.col("batches") >= 2)


def hashtag_trend(landed: DataFrame) -> DataFrame:
    """Per UTC day and lower-cased ASCII hashtag: posts carrying it and total uses.

    Hashtags are read from the raw text with links removed, so a '#' inside a
    link does not count; cleaning would delete them, so this runs before it.
    Rows without time or text are skipped.

    Each post emits one 'use' event per hashtag occurrence and one 'post'
    event per distinct hashtag, so the work stays linear in the number of
    hashtags even for very long texts; both sums are pre-aggregated per task.
    """
    tags = F.transform(
        F.regexp_extract_all(text.strip_urls("twitter_text"), F.lit(r"#([A-Za-z0-9_]+)"), 1),
        lambda t: F.lower(t),
    )
    rows = landed.where(F.col("datetime").isNotNull() & F.col("twitter_text").isNotNull()).select(
        labels.utc_day("datetime").alias("day"), tags.alias("tags")
    )

    def events(arr, post: int, use: int):
        return F.transform(
            arr, lambda t: F.struct(t.alias("tag"), F.lit(post).alias("p"), F.lit(use).alias("u"))
        )

    per_event = rows.select(
        "day",
        F.explode(
            F.concat(events(F.col("tags"), 0, 1), events(F.array_distinct("tags"), 1, 0))
        ).alias("e"),
    )
    return per_event.groupBy("day", F.col("e.tag").alias("tag")).agg(
        F.sum("e.p").cast("long").alias("posts"), F.sum("e.u").cast("long").alias("uses")
    )


def mention_reach(landed: DataFrame) -> DataFrame:
    """Per mentioned handle and election period: posts, distinct authors and likes.

    Handles are case-sensitive; a post mentioning a handle twice counts once.
    Posts without an author still count toward posts and likes.
    """
    rows = landed.where(F.col("twitter_text").isNotNull()).select(
        labels.election_period("datetime").alias("before_presidential_election"),
        "username",
        "number_of_tweet_like",
        F.explode(F.array_distinct(text.mentioned_handles("twitter_text"))).alias("handle"),
    )
    return rows.groupBy("handle", "before_presidential_election").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("username").alias("authors"),
        F.sum("number_of_tweet_like").alias("likes"),
    )


# Authors need at least this many core rows on each side of the cutoff.
SHIFT_MIN_POSTS = 3

# Authors listed by the sentiment-shift report.
SHIFT_TOP_K = 20


def sentiment_shift(
    core: DataFrame, min_posts: int = SHIFT_MIN_POSTS, k: int = SHIFT_TOP_K
) -> DataFrame:
    """Authors whose share of Negative posts moves most across the election cutoff.

    Per author: core rows before (period 'Yes') and after ('No') the cutoff,
    and the share of 'Negative' rows on each side. Only authors with at least
    ``min_posts`` rows on both sides count. ``shift`` is the share after minus
    the share before; the ``k`` largest absolute shifts are kept, ties by
    username in code-point order.

    One grouped aggregate with conditional counts, pre-combined per task, so a
    prolific author costs one partial row per task; the final top-k keeps
    only ``k`` rows per task before merging.
    """
    before = F.col("before_presidential_election") == F.lit("Yes")
    negative = F.col("tweet_sentiment") == F.lit("Negative")
    per_author = core.groupBy("username").agg(
        F.count_if(before).alias("posts_before"),
        F.count_if(~before).alias("posts_after"),
        F.count_if(before & negative).alias("negative_before"),
        F.count_if(~before & negative).alias("negative_after"),
    )
    both = per_author.where(
        (F.col("posts_before") >= F.lit(min_posts)) & (F.col("posts_after") >= F.lit(min_posts))
    )
    share_before = F.col("negative_before").cast("double") / F.col("posts_before").cast("double")
    share_after = F.col("negative_after").cast("double") / F.col("posts_after").cast("double")
    shares = both.select(
        "username",
        "posts_before",
        "posts_after",
        share_before.alias("negative_share_before"),
        share_after.alias("negative_share_after"),
        (share_after - share_before).alias("shift"),
    )
    return shares.orderBy(F.abs(F.col("shift")).desc(), F.col("username").asc()).limit(k)


def late_arrivals(landed: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Per (batch_date, feed): how many rows were posted long before their batch date.

    ``lag`` is the number of calendar days from the UTC day of the post to the
    batch date. A dated row is late when its lag exceeds ``max_lag_days``.
    Columns: rows, dated_rows (non-NULL post time), late_rows, late_share
    (late over dated rows, NULL without dated rows) and max_lag_days.
    One grouped aggregate over the lake, pre-combined per task.
    """
    lag = F.datediff(F.col("batch_date"), labels.utc_day("datetime"))
    counts = landed.groupBy("batch_date", "feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("datetime").alias("dated_rows"),
        F.count_if(lag > F.lit(max_lag_days)).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )
    share = F.when(
        F.col("dated_rows") > 0, F.col("late_rows").cast("double") / F.col("dated_rows").cast("double")
    )
    return counts.select(
        "batch_date", "feed", "rows", "dated_rows", "late_rows", share.alias("late_share"), "max_lag_days"
    )


# A spike day's Negative share must exceed the trailing mean of the previous
# SPIKE_LOOKBACK_DAYS days by SPIKE_STDDEVS sample standard deviations, with
# at least SPIKE_MIN_DAYS of those days present.
SPIKE_LOOKBACK_DAYS = 7
SPIKE_MIN_DAYS = 3
SPIKE_STDDEVS = 2.0


def negative_spikes(
    core: DataFrame,
    lookback_days: int = SPIKE_LOOKBACK_DAYS,
    min_days: int = SPIKE_MIN_DAYS,
    stddevs: float = SPIKE_STDDEVS,
) -> DataFrame:
    """UTC days whose share of Negative core rows jumps above its recent level.

    Per day: core rows, Negative rows and their share. The trailing level of a
    day is the mean and sample standard deviation of the shares of the days
    present among the ``lookback_days`` calendar days before it. A day is a
    spike when at least ``min_days`` such days exist and its share exceeds the
    mean by more than ``stddevs`` standard deviations.

    No window without partitions and no self-join are needed: every daily row
    is repeated for its own day (offset 0) and for each of the following
    ``lookback_days`` days, and one grouped aggregate per receiving day yields
    both that day's own figures and its trailing statistics. The core rows
    are therefore aggregated once, and every step is partitioned by day.
    """
    if lookback_days < 1:
        raise ValueError(f"lookback_days must be at least 1, got {lookback_days}")
    negative = F.col("tweet_sentiment") == F.lit("Negative")
    daily = core.groupBy(labels.utc_day("date_of_tweet").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(negative).alias("negative_posts"),
    ).withColumn(
        "negative_share", F.col("negative_posts").cast("double") / F.col("posts").cast("double")
    )
    repeated = daily.select(
        "posts",
        "negative_posts",
        "negative_share",
        "day",
        F.explode(F.sequence(F.lit(0), F.lit(lookback_days))).alias("offset"),
    ).select(
        F.date_add("day", F.col("offset")).alias("day"),
        (F.col("offset") == 0).alias("own"),
        "posts",
        "negative_posts",
        "negative_share",
    )
    own = F.col("own")
    prior_share = F.when(~own, F.col("negative_share"))
    per_day = repeated.groupBy("day").agg(
        F.max(F.when(own, F.col("posts"))).alias("posts"),
        F.max(F.when(own, F.col("negative_posts"))).alias("negative_posts"),
        F.max(F.when(own, F.col("negative_share"))).alias("negative_share"),
        F.count_if(~own).alias("prior_days"),
        F.avg(prior_share).alias("trailing_mean"),
        F.stddev_samp(prior_share).alias("trailing_stddev"),
    )
    spikes = per_day.where(
        F.col("posts").isNotNull()
        & (F.col("prior_days") >= F.lit(min_days))
        & (
            F.col("negative_share")
            > F.col("trailing_mean") + F.lit(stddevs) * F.col("trailing_stddev")
        )
    )
    return spikes.select(
        "day",
        "posts",
        "negative_posts",
        "negative_share",
        "prior_days",
        "trailing_mean",
        "trailing_stddev",
    )


def audience_reach(posts: DataFrame) -> DataFrame:
    """Per UTC day and sentiment label: posts, authors and the audience they reach.

    Stored rows are deduplicated first, so re-run copies count once, and need
    an author and a time. An author's audience on a day is the follower count
    of their latest row that day (the highest count when several rows share
    that time; NULL counts add nothing). ``reach`` sums that audience over
    the distinct authors posting with the label that day, so an author who
    posts ten times is counted once.

    Every step is a grouped aggregate pre-combined per task, or a join of
    one-row-per-author-day tables, so a prolific author is never one group.
    """
    rows = (
        posts.distinct()
        .where(F.col("username").isNotNull() & F.col("datetime").isNotNull())
        .select(
            labels.utc_day("datetime").alias("day"),
            labels.sentiment_label("tweet_sentiment").alias("tweet_sentiment"),
            "username",
            "datetime",
            "number_of_followers",
        )
    )
    latest = rows.groupBy("day", "username").agg(
        F.max(F.struct("datetime", "number_of_followers"))
        .getField("number_of_followers")
        .alias("audience")
    )
    per_author = rows.groupBy("day", "tweet_sentiment", "username").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return (
        per_author.join(latest, ["day", "username"])
        .groupBy("day", "tweet_sentiment")
        .agg(
            F.sum("posts").alias("posts"),
            F.count(F.lit(1)).alias("authors"),
            F.sum("audience").alias("reach"),
        )
    )


def newcomer_share(landed: DataFrame) -> DataFrame:
    """Per UTC day of post: authors, authors seen for the first time, and their share.

    An author's first day is the earliest UTC day of any of their landed rows
    with a time, over the whole lake and both feeds. Rows without author or
    time are skipped. ``newcomer_share`` is newcomers over that day's authors.

    Both inputs of the join are aggregates: one row per (day, author) and one
    row per author, so a prolific author adds one row per day, not per post.
    """
    day_authors = (
        landed.where(F.col("username").isNotNull() & F.col("datetime").isNotNull())
        .groupBy(labels.utc_day("datetime").alias("day"), "username")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    first_seen = day_authors.groupBy("username").agg(F.min("day").alias("first_day"))
    counts = day_authors.join(first_seen, "username").groupBy("day").agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_if(F.col("first_day") == F.col("day")).alias("newcomers"),
    )
    return counts.withColumn(
        "newcomer_share", F.col("newcomers").cast("double") / F.col("authors").cast("double")
    )


def repost_velocity(feed: DataFrame) -> DataFrame:
    """Posts collected in two or more batches, with their repost gain per day.

    A post's count in a batch is the highest ``retweet_count`` observed in it
    (counts only grow). ``retweets_per_day`` is the count in the last batch
    minus the count in the first, over the days between the two batch dates;
    NULL when either count is NULL. Two grouped aggregates, (id, batch) then
    id, both pre-combined per task, as in :func:`batch_overlap`.
    """
    per_batch = feed.groupBy("id", "batch_date").agg(F.max("retweet_count").alias("retweets"))
    per_post = per_batch.groupBy("id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.min_by("retweets", "batch_date").alias("first_retweets"),
        F.max_by("retweets", "batch_date").alias("last_retweets"),
    ).where(F.col("batches") >= 2)
    days = F.datediff(F.col("last_batch"), F.col("first_batch"))
    return per_post.withColumn(
        "retweets_per_day",
        (F.col("last_retweets") - F.col("first_retweets")).cast("double") / days.cast("double"),
    )


def _outcome(undated: Column, body: str, other_language: Column, term: str) -> Column:
    """The first search term a feed record fails, or ``kept``."""
    def missing(found: Column) -> Column:
        return ~F.coalesce(found, F.lit(False))

    return (
        F.when(undated, "undated")
        .when(missing(text.mentions_topic(body, term)), "off_topic")
        .when(F.col("is_retweet"), "repost")
        .when(F.col("is_reply"), "reply")
        .when(text.has_hashtag_outside_links(body), "hashtag")
        .when(other_language, "language")
        .otherwise("kept")
    )


def selection_bias(
    daily: DataFrame, archive: DataFrame, lexicon: DataFrame, term: str = "inec", lang: str = "en"
) -> DataFrame:
    """Posts and their sentiment per feed and search outcome, dropped posts included.

    ``outcome`` is ``kept`` or the first search term that a record fails:
    ``undated`` (archive only), ``off_topic``, ``repost``, ``reply``,
    ``hashtag`` or ``language`` (daily feed only). Every record counts once.
    """
    no = F.lit(False)
    other_language = ~F.col("lang").eqNullSafe(F.lit(lang))
    records = daily.select(
        F.lit("daily").alias("feed"), _outcome(no, "text", other_language, term).alias("outcome"), "text"
    ).union(
        archive.select(
            F.lit("backfill"), _outcome(F.col("date").isNull(), "rawContent", no, term), "rawContent"
        )
    )
    scored = sentiment.with_sentiment_code(
        records.withColumn("text", text.clean_text("text")), "text", lexicon, "sign"
    )
    counts = scored.groupBy("feed", "outcome").agg(
        F.count(F.lit(1)).alias("posts"),
        *(F.count_if(F.col("sign") == code).alias(name) for name, code in (("positive", 1), ("neutral", 0), ("negative", -1))),
    )
    return counts.withColumn("negative_share", F.col("negative").cast("double") / F.col("posts"))
