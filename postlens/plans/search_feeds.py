"""From both search feeds to the core mart, over a lake and a post table that last.

A batch is one collection day of the daily feed or one post day of the archive.
Batches are worked off a few at a time: landed in the lake, cleaned and scored from
there, and loaded into the post table, each in place of its earlier rows. Only then are
they recorded as finished. Wherever a run stops, the next one does the batches that are
not recorded, and doing one twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions import labels
from postlens.operators import quality
from postlens.plans.cleaning import clean_landed
from postlens.plans.landing import land_archive, land_daily
from postlens.runtime import read_or_empty
from postlens.schemas import STORED_COLUMNS, STORED_POST
from postlens.sources import catalog, lake

PARTITIONS = ("feed", "batch_date")
FINISHED = StructType().add("feed", "string").add("batch_date", "date")
POSTS = StructType(STORED_POST.fields + FINISHED.fields)
BATCHES_PER_JOB = 60

Batch = dict[str, object]


def unfinished(api_feed: DataFrame, archive_feed: DataFrame, progress: str) -> list[Batch]:
    """The batches in the feeds that no earlier run has finished, oldest first."""
    collected = api_feed.select(F.lit("daily").alias("feed"), F.date_sub("batch_date", 1).alias("batch_date"))
    posted = archive_feed.where("date is not null").select(F.lit("backfill").alias("feed"), labels.utc_day("date").alias("batch_date"))
    finished = read_or_empty(api_feed.sparkSession, progress, FINISHED)
    rows = collected.union(posted).distinct().join(finished, list(PARTITIONS), "left_anti").collect()
    return sorted((r.asDict() for r in rows), key=lambda b: (b["batch_date"], b["feed"]))


def _days(batches: list[Batch], feed: str) -> list[dt.date]:
    return [b["batch_date"] for b in batches if b["feed"] == feed]


def _among(batches: list[Batch]) -> Column:
    """Whether a landed row belongs to one of the batches."""
    daily, backfill = (F.col("batch_date").isin(_days(batches, f)) & (F.col("feed") == f) for f in ("daily", "backfill"))
    return daily | backfill


def load_batches(
    api_feed: DataFrame, archive_feed: DataFrame, lexicon: DataFrame, batches: list[Batch], lake_root: str, table: str
) -> None:
    """Land, clean, score and load some batches, each in place of its earlier rows."""
    spark = api_feed.sparkSession
    posted = _days(batches, "backfill")
    daily = api_feed.where(F.date_sub("batch_date", 1).isin(_days(batches, "daily")))
    landed = land_daily(daily, cap=None)
    if posted:
        landed = landed.unionByName(land_archive(archive_feed, first_day=min(posted), last_day=max(posted)))
    lake.write_dated_batches(landed.where(_among(batches)), lake_root, batches=batches)
    cleaned = clean_landed(lake.read_lake(spark, lake_root).where(_among(batches)), lexicon)
    stored = cleaned.withColumn("tweet_sentiment", F.col("tweet_sentiment").cast("string"))
    catalog.replace_batches(stored.select(*STORED_COLUMNS, *PARTITIONS), table, PARTITIONS, batches)


def update_mart(
    spark: SparkSession,
    api_feed: DataFrame,
    archive_feed: DataFrame,
    lexicon: DataFrame,
    root: str,
    namespace: str,
    batches_per_job: int = BATCHES_PER_JOB,
) -> DataFrame:
    """Load every unfinished batch of both feeds and return the core mart over all of them.

    Lake, post table and progress are kept under ``root``. The table and its
    ``raw``, ``staging`` and ``core`` views are published in ``namespace``.
    """
    table = f"{namespace}.posts"
    catalog.open_table(spark, table, f"{root}/posts", POSTS, PARTITIONS)
    todo = unfinished(api_feed, archive_feed, f"{root}/finished")
    for start in range(0, len(todo), batches_per_job):
        batches = todo[start : start + batches_per_job]
        load_batches(api_feed, archive_feed, lexicon, batches, f"{root}/lake", table)
        done = spark.createDataFrame([(b["feed"], b["batch_date"]) for b in batches], FINISHED)
        done.coalesce(1).write.mode("append").parquet(f"{root}/finished")
    views = catalog.publish_views(spark, f"SELECT {', '.join(STORED_COLUMNS)} FROM {table}", namespace)
    quality.warn_on_nulls(spark.table(views["raw"]))
    return spark.table(views["core"])
