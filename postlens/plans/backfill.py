"""Restartable backfill of a range of archive days into cleaned post rows.

Days are processed in chunks, one Spark job per chunk: land the chunk's
archive posts in the lake, clean and score them from there, and write them to
the output folder partitioned by (batch_date, feed) with dynamic overwrite.
Only after a chunk's write commits are its days appended to a progress log.
A restart reads the log and redoes only the days not recorded; a redone day
replaces its own folders, so no row is lost or written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans.cleaning import clean_posts
from postlens.plans.landing import land_archive
from postlens.schemas import CLEANED_COLUMNS, CLEANED_POST
from postlens.sources import lake

PROGRESS_SCHEMA = T.StructType([T.StructField("day", T.DateType())])


def _days(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    return [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]


def finished_days(spark: SparkSession, progress_root: str) -> set[dt.date]:
    """Days recorded as finished in the progress log (one small row per day)."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_root).distinct().collect()
    except Exception as exc:  # a missing log means nothing is finished yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["day"] for r in rows}


def backfill_chunk(
    spark: SparkSession,
    archive_feed: DataFrame,
    lexicon: DataFrame,
    days: list[dt.date],
    lake_root: str,
    output_root: str,
) -> None:
    """Land, clean and write the given consecutive days in one job."""
    first, last = min(days), max(days)
    landed = land_archive(archive_feed, first_day=first, last_day=last)
    chunk = [{"feed": "backfill", "batch_date": day} for day in days]
    lake.write_dated_batches(landed, lake_root, batches=chunk)
    batches = lake.read_lake(spark, lake_root).where(
        (F.col("feed") == "backfill") & F.col("batch_date").isin(*days)
    )
    cleaned = clean_posts(batches, lexicon, drop_spam=True).select(*CLEANED_COLUMNS)
    lake.write_dated_batches(cleaned, output_root, batches=chunk)


def backfill_day_range(
    spark: SparkSession,
    archive_feed: DataFrame,
    lexicon: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    lake_root: str,
    output_root: str,
    progress_root: str,
    days_per_job: int = 7,
) -> DataFrame:
    """Backfill ``first_day..last_day``; returns all cleaned rows of the range."""
    done = finished_days(spark, progress_root)
    todo = [d for d in _days(first_day, last_day) if d not in done]
    for start in range(0, len(todo), days_per_job):
        chunk = todo[start : start + days_per_job]
        backfill_chunk(spark, archive_feed, lexicon, chunk, lake_root, output_root)
        spark.createDataFrame([(d,) for d in chunk], PROGRESS_SCHEMA).write.mode(
            "append"
        ).parquet(progress_root)
    return read_backfill(spark, output_root, first_day, last_day)


def read_backfill(
    spark: SparkSession, output_root: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Cleaned backfill rows of the range, read back from the output folders."""
    try:
        out = spark.read.schema(CLEANED_POST).parquet(output_root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], CLEANED_POST)
        raise
    return out.where(
        (F.col("batch_date") >= F.lit(first_day)) & (F.col("batch_date") <= F.lit(last_day))
    ).select(*CLEANED_COLUMNS)
