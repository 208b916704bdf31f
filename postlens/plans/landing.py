"""Land feed records as dated raw batches.

The daily collector runs its search, keeps the newest posts up to a cap and
lands them in the batch dated the day before collection. The archive
collector runs the same search without language or cap and lands each post
in the batch of its own UTC day. Both flatten to the landed-post schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels
from postlens.operators import selection
from postlens.schemas import LANDED_COLUMNS
from postlens.sources.feeds import conform_raw, flatten_archive, flatten_daily


def land_daily(
    api_feed: DataFrame,
    term: str = "inec",
    lang: str = "en",
    cap: int | None = selection.DAILY_BATCH_CAP,
) -> DataFrame:
    """Daily-feed rows as landed posts, at most ``cap`` newest per batch; all without a cap."""
    found = selection.search_daily(api_feed, term, lang).withColumn(
        "batch_date", F.date_sub(F.col("batch_date"), 1)
    )
    capped = found if cap is None else selection.cap_newest(found, cap)
    flat = conform_raw(flatten_daily(capped, keep=("batch_date",)), extra=("batch_date",))
    return flat.withColumn("feed", F.lit("daily")).select(*LANDED_COLUMNS)


def land_archive(
    archive_feed: DataFrame,
    term: str = "inec",
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Archive rows as landed posts, each in the batch of its UTC day.

    ``first_day`` and ``last_day`` (inclusive) bound the post dates read; the
    bound is a timestamp range that Parquet can use to skip row groups.
    """
    feed = archive_feed
    if first_day is not None:
        feed = feed.where(F.col("date") >= labels.instant(first_day))
    if last_day is not None:
        feed = feed.where(F.col("date") < labels.instant(last_day + dt.timedelta(days=1)))
    found = selection.search_archive(feed, term).withColumn(
        "batch_date", labels.utc_day("date")
    )
    flat = flatten_archive(found, keep=("batch_date",))
    return flat.withColumn("feed", F.lit("backfill")).select(*LANDED_COLUMNS)
