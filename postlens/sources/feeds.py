"""Flatten nested feed records into raw post rows.

Both feeds deliver one record per post with a nested author. Flattening is a
pure projection of nested fields, so Parquet reads only the leaf columns a
query needs. A NULL author struct gives NULL author fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.schemas import RAW_POST, RAW_POST_COLUMNS


def flatten_daily(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily-feed records as the eight raw columns the feed carries (no replies).

    Columns named in ``keep`` are carried along in front.
    """
    return df.select(
        *keep,
        F.col("created_at").alias("datetime"),
        F.col("text").alias("twitter_text"),
        F.col("user.screen_name").alias("username"),
        F.col("user.verified").alias("user_is_verified"),
        F.col("user.followers_count").alias("number_of_followers"),
        F.col("user.friends_count").alias("number_of_following"),
        F.col("retweet_count").alias("number_of_retweet_count"),
        F.col("favorite_count").alias("number_of_tweet_like"),
    )


def flatten_archive(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Archive records as the nine raw columns, after the ``keep`` columns."""
    return df.select(
        *keep,
        F.col("date").alias("datetime"),
        F.col("rawContent").alias("twitter_text"),
        F.col("user.username").alias("username"),
        F.col("user.verified").alias("user_is_verified"),
        F.col("user.followersCount").alias("number_of_followers"),
        F.col("user.friendsCount").alias("number_of_following"),
        F.col("replyCount").alias("number_of_replies"),
        F.col("retweetCount").alias("number_of_retweet_count"),
        F.col("likeCount").alias("number_of_tweet_like"),
    )


def conform_raw(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The nine raw columns in declared order and types; missing ones as typed NULLs.

    Columns named in ``extra`` are kept in front, unchanged.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in extra]
    for field in RAW_POST.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_feeds(daily: DataFrame, archive: DataFrame) -> DataFrame:
    """Bag union of both flattened feeds under the nine raw columns, tagged by feed."""
    d = conform_raw(flatten_daily(daily)).withColumn("feed", F.lit("daily"))
    a = conform_raw(flatten_archive(archive)).withColumn("feed", F.lit("backfill"))
    return d.unionByName(a).select("feed", *RAW_POST_COLUMNS)
