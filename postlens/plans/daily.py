"""The daily run: land yesterday's batch, clean and score it, load it, publish.

The post table is the union of an existing store and a batch table
partitioned by (feed, batch_date). A run writes only its own batch partition
with dynamic overwrite, so running twice for one date leaves the same table.
The raw, staging and core views sit over that union and pick up the new
batch on their next read. The warn-only NULL check runs on the raw layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import quality
from postlens.plans.cleaning import DAILY_LAG_DAYS, clean_posts
from postlens.plans.landing import land_daily
from postlens.schemas import STORED_COLUMNS
from postlens.sources import catalog, lake
from postlens.sources.tables import scan_batch

BATCH_PARTITIONS = ("feed", "batch_date")


def load_daily_batch(
    spark: SparkSession,
    api_feed: DataFrame,
    lexicon: DataFrame,
    run_date: dt.date,
    lake_root: str,
    batch_table: str,
) -> None:
    """Land the feed rows collected on ``run_date``, clean them and load the batch."""
    collected = api_feed.where(F.col("batch_date") == F.lit(run_date))
    batch = {"feed": "daily", "batch_date": run_date - dt.timedelta(days=DAILY_LAG_DAYS)}
    lake.write_dated_batches(land_daily(collected), lake_root, batches=[batch])
    landed = scan_batch(lake.read_lake(spark, lake_root), run_date, DAILY_LAG_DAYS).where(
        F.col("feed") == "daily"
    )
    cleaned = clean_posts(landed, lexicon).withColumn(
        "tweet_sentiment", F.col("tweet_sentiment").cast("string")
    )
    catalog.replace_batches(
        cleaned.select(*STORED_COLUMNS, *BATCH_PARTITIONS), batch_table, BATCH_PARTITIONS, [batch]
    )


def post_table_sql(store_table: str, batch_table: str) -> str:
    """SQL of the post table: the existing store plus every loaded batch."""
    cols = ", ".join(STORED_COLUMNS)
    return f"SELECT {cols} FROM {store_table} UNION ALL SELECT {cols} FROM {batch_table}"


def run_daily_flow(
    spark: SparkSession,
    api_feed: DataFrame,
    lexicon: DataFrame,
    run_date: dt.date,
    lake_root: str,
    namespace: str,
    store_table: str,
) -> DataFrame:
    """Land, clean, load, check and publish; returns the refreshed core mart.

    ``store_table`` is an existing catalog table holding the stored posts.
    Batches go to ``<namespace>.post_batches``; views ``raw``, ``staging``
    and ``core`` are published in ``namespace``.
    """
    batch_table = f"{namespace}.post_batches"
    load_daily_batch(spark, api_feed, lexicon, run_date, lake_root, batch_table)
    views = catalog.publish_views(spark, post_table_sql(store_table, batch_table), namespace)
    quality.warn_on_nulls(spark.table(views["raw"]))
    return spark.table(views["core"])
