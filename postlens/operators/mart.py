"""Staging and core marts: labelled, then deduplicated posts.

The staging mart labels every stored post that has an author and a time with
its verification, author influence, sentiment and election period. The core
mart keeps each distinct staging row once. Distinct compares all nine mart
columns, so a post seen again with more likes stays twice while rows that
differ only in follower counts collapse.

The election flag is an inline comparison with the cutoff instant instead of
a join against the distinct timestamps: the two are equal row for row, and
the inline form saves a scan, an aggregate and a shuffle.

Equal mart rows have the same author, so the core mart finds repeats where the
author labels were joined, and the posts are shuffled only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels
from postlens.operators.authors import author_influence, join_author_labels
from postlens.schemas import MART_COLUMNS

# Stored columns that the marts keep as they are, so equal mart rows are equal in them.
KEPT_VALUES = ("datetime", "twitter_text", "number_of_retweet_count", "number_of_tweet_like")


def project_mart(posts: DataFrame) -> DataFrame:
    """The stored columns the mart keeps, ``datetime`` renamed; values unchanged."""
    return posts.select(
        F.col("datetime").alias("date_of_tweet"),
        "twitter_text",
        "username",
        "user_is_verified",
        "number_of_retweet_count",
        "number_of_tweet_like",
        "tweet_sentiment",
    )


def distinct_post_times(posts: DataFrame) -> DataFrame:
    """Distinct non-NULL post timestamps as ``time_tweet_was_made``."""
    return (
        posts.select(F.col("datetime").alias("time_tweet_was_made"))
        .where(F.col("time_tweet_was_made").isNotNull())
        .distinct()
    )


def join_event_period(
    posts: DataFrame, cutoff: dt.datetime = labels.ELECTION_CUTOFF
) -> DataFrame:
    """Dated posts with ``before_presidential_election``; undated posts drop out."""
    return posts.where(F.col("datetime").isNotNull()).withColumn(
        "before_presidential_election", labels.election_period("datetime", cutoff)
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal."""
    return df.distinct()


def staging_mart(
    posts: DataFrame,
    cutoff: dt.datetime = labels.ELECTION_CUTOFF,
    min_followers: int = labels.MIN_FOLLOWERS,
    keep_slice: bool = False,
) -> DataFrame:
    """Labelled posts with an author and a time, repeats kept.

    Author labels average over every row of the author, undated ones too, so
    they are computed before undated rows are dropped. ``keep_slice`` adds the
    ``author_slice`` by which the posts were shuffled, the same for equal rows.
    """
    authors = author_influence(posts, min_followers)
    dated = posts.where(F.col("datetime").isNotNull())
    labelled = join_author_labels(dated, authors, together=KEPT_VALUES if keep_slice else ())
    return labelled.select(
        F.col("datetime").alias("date_of_tweet"),
        "twitter_text",
        "username",
        labels.verified_label("user_is_verified").alias("user_is_verified"),
        "number_of_retweet_count",
        "number_of_tweet_like",
        "user_is_influencer",
        labels.sentiment_label("tweet_sentiment").alias("tweet_sentiment"),
        labels.election_period("datetime", cutoff).alias("before_presidential_election"),
        *(["author_slice"] if keep_slice else []),
    )


def core_mart(
    posts: DataFrame,
    cutoff: dt.datetime = labels.ELECTION_CUTOFF,
    min_followers: int = labels.MIN_FOLLOWERS,
) -> DataFrame:
    """The staging mart with each distinct row once."""
    return staging_mart(posts, cutoff, min_followers, keep_slice=True).distinct().select(*MART_COLUMNS)
