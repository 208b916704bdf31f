"""Posting sessions: runs of an account's posts without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import labels

#: The longest pause within a session, in minutes.
PAUSE_MINUTES = 30


def _join_runs(runs: DataFrame, keys: list[str], pause: Column) -> DataFrame:
    """Join runs (``username, start, stop, posts``) of equal ``keys`` that are at most ``pause`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    parted = F.col("start") > F.lag("stop").over(in_order) + pause
    marked = runs.withColumn("parted", F.when(parted, 1).otherwise(0))
    numbered = marked.withColumn("run", F.sum("parted").over(in_order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.sum("posts").alias("posts"),
    )


def posting_sessions(posts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``username, session_start, session_end, posts`` of every session.

    A post is a distinct username and time; rows without either are ignored. A
    pause of exactly ``pause_minutes`` does not end a session. Sessions are
    found within each day first and then joined across days, so an account
    with very many posts is spread over tasks by day.
    """
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(pause_minutes))
    known = posts.where("username is not null and datetime is not null").select("username", "datetime").distinct()
    single = known.select(
        "username",
        labels.utc_day("datetime").alias("day"),
        F.col("datetime").alias("start"),
        F.col("datetime").alias("stop"),
        F.lit(1).cast("long").alias("posts"),
    )
    daily = _join_runs(single, ["username", "day"], pause).select("username", "start", "stop", "posts")
    return _join_runs(daily, ["username"], pause).select(
        "username", F.col("start").alias("session_start"), F.col("stop").alias("session_end"), "posts"
    )
