"""Row selection: the search terms of the feeds and the spam filter.

The feeds' search string asks for on-topic posts that are neither reposts nor
replies and carry no hashtag; the daily feed also asks for one language and
the archive for one day. Each term is a separate filter here, applied to the
nested records before flattening, because flattening drops the flags they need.
All filters are native predicates that sit directly above the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import labels, text
from postlens.operators.topn import DEFAULT_SALT_BUCKETS, nth_per_group, rank_within_groups
from postlens.runtime import cut_lineage

# The daily collector keeps at most this many posts per run.
DAILY_BATCH_CAP = 30_000


def select_topic(df: DataFrame, text_col: str, term: str = "inec") -> DataFrame:
    """Keep rows whose text mentions ``term`` as a whole word; NULL text is dropped."""
    return df.where(text.mentions_topic(text_col, term))


def drop_retweets(df: DataFrame, flag: str = "is_retweet") -> DataFrame:
    """Drop reposts; a NULL flag counts as not a repost."""
    return df.where(~F.coalesce(F.col(flag), F.lit(False)))


def drop_replies(df: DataFrame, flag: str = "is_reply") -> DataFrame:
    """Drop replies; a NULL flag counts as not a reply."""
    return df.where(~F.coalesce(F.col(flag), F.lit(False)))


def drop_hashtag_posts(df: DataFrame, text_col: str) -> DataFrame:
    """Drop rows with an ASCII hashtag outside links; NULL text is dropped."""
    return df.where(~text.has_hashtag_outside_links(text_col))


def filter_language(df: DataFrame, lang: str = "en", lang_col: str = "lang") -> DataFrame:
    """Keep rows whose language tag equals ``lang`` exactly."""
    return df.where(F.col(lang_col) == F.lit(lang))


def filter_day(df: DataFrame, ts_col: str, day: dt.date) -> DataFrame:
    """Keep rows made on UTC ``day``, from its midnight up to the next."""
    return df.where(labels.day_bounds(ts_col, day))


def filter_contact_spam(df: DataFrame, cleaned_col: str = "twitter_text") -> DataFrame:
    """Drop rows whose cleaned text opens with a contact solicitation.

    Rows with NULL text are kept, since their flag is 1.
    """
    return df.where(text.relevance_flag(cleaned_col) == 1)


def search_daily(df: DataFrame, term: str = "inec", lang: str = "en") -> DataFrame:
    """The daily feed's search: topic, no reposts or replies, no hashtags, one language."""
    return filter_language(
        drop_hashtag_posts(drop_replies(drop_retweets(select_topic(df, "text", term))), "text"),
        lang,
    )


def search_archive(df: DataFrame, term: str = "inec") -> DataFrame:
    """The archive's search: dated, on topic, no reposts or replies, no hashtags."""
    dated = df.where(F.col("date").isNotNull())
    return drop_hashtag_posts(
        drop_replies(drop_retweets(select_topic(dated, "rawContent", term))), "rawContent"
    )


def newest_first(ts: str, post_id: str, likes: str, reposts: str | None = None) -> list[Column]:
    """Newest first, then higher id, likes and reposts; NULLs last throughout."""
    cols = [
        F.col(ts).desc_nulls_last(),
        F.col(post_id).desc_nulls_last(),
        F.col(likes).desc_nulls_last(),
    ]
    if reposts is not None:
        cols.append(F.col(reposts).desc_nulls_last())
    return cols


def cap_newest(
    df: DataFrame,
    n: int = DAILY_BATCH_CAP,
    batch_col: str = "batch_date",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """At most ``n`` newest daily-feed rows per batch; smaller batches keep all rows.

    Order: ``created_at`` descending, then id, likes and reposts, NULLs last.
    Sorting a whole batch is avoided. Rows are first counted per (batch,
    post time); a running sum over those counts, newest first, finds each
    batch's boundary time. Rows newer than it are kept outright, older rows
    are dropped, and only the rows at the boundary time are ranked, by id,
    likes and reposts, for the slots that remain. A hot batch therefore costs
    one aggregate and one join instead of one task sorting the whole batch.
    """
    ts = "created_at"
    per_time = df.groupBy(batch_col, ts).agg(F.count(F.lit(1)).alias("__rows"))
    newest = Window.partitionBy(batch_col).orderBy(F.col(ts).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_time.withColumn("__upto", F.sum("__rows").over(newest))
    # At most n post times per batch survive; materialising them once lets
    # both halves below read the marks instead of re-aggregating the feed.
    marks = cut_lineage(
        running.where(F.col("__upto") - F.col("__rows") < n).select(
            F.col(batch_col).alias("__batch"),
            F.col(ts).alias("__ts"),
            (F.col("__upto") <= n).alias("__whole"),
            (F.lit(n) - (F.col("__upto") - F.col("__rows"))).alias("__slots"),
        )
    )
    kept = df.join(
        marks,
        (df[batch_col] == marks["__batch"]) & df[ts].eqNullSafe(marks["__ts"]),
        "inner",
    )
    whole = kept.where(F.col("__whole")).select(*df.columns)
    boundary = kept.where(~F.col("__whole"))
    ties = [F.col("id").desc_nulls_last(), F.col("favorite_count").desc_nulls_last(),
            F.col("retweet_count").desc_nulls_last()]
    ranked = rank_within_groups(boundary, [batch_col], ties, n, "__rank", salt_buckets)
    cut = ranked.where(F.col("__rank") <= F.col("__slots")).select(*df.columns)
    return whole.unionByName(cut)


def pick_nth_per_day(
    df: DataFrame,
    nth: int = 12,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Per UTC day of ``date``, only the nth newest archive post (the sampling branch)."""
    dated = df.withColumn("day", labels.utc_day("date"))
    order = newest_first("date", "id", "likeCount")
    return nth_per_group(dated, ["day"], order, nth, salt_buckets).select(
        "day", "id", "date", "rawContent"
    )
