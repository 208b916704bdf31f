"""Posts within many periods of time that may overlap."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from postlens.functions import labels

UTC = dt.timezone.utc
#: Name, start and end of an event; the end is no longer part of it.
Period = tuple[str, dt.datetime, dt.datetime]

ELECTION_EVENTS: tuple[Period, ...] = (
    ("presidential election", dt.datetime(2023, 2, 25, tzinfo=UTC), dt.datetime(2023, 2, 26, tzinfo=UTC)),
    ("count", dt.datetime(2023, 2, 25, tzinfo=UTC), dt.datetime(2023, 3, 2, tzinfo=UTC)),
    ("after the result", dt.datetime(2023, 3, 1, tzinfo=UTC), dt.datetime(2023, 4, 1, tzinfo=UTC)),
    ("state elections", dt.datetime(2023, 3, 18, tzinfo=UTC), dt.datetime(2023, 3, 19, tzinfo=UTC)),
)


def within_periods(rows: DataFrame, time: str, periods: DataFrame) -> DataFrame:
    """Each row once for every period that its ``time`` falls in, with the period's columns.

    ``periods`` have ``start`` (included) and ``end`` (excluded). They are laid over
    the days they touch, so that rows meet only the periods of their own day.
    """
    last = F.col("end") - F.expr("interval 1 microsecond")
    days = periods.where(F.col("start") < F.col("end")).withColumn(
        "_day", F.explode(F.sequence(labels.utc_day("start"), labels.utc_day(last)))
    )
    met = rows.withColumn("_day", labels.utc_day(time)).join(days, "_day")
    return met.where((F.col(time) >= F.col("start")) & (F.col(time) < F.col("end"))).drop("_day")


def event_sentiment(core: DataFrame, periods: Sequence[Period] = ELECTION_EVENTS) -> DataFrame:
    """Posts and sentiment shares of core mart rows during each event and in the equally long time before it."""
    spark = core.sparkSession
    spans = [(e, side, s, t) for e, start, end in periods for side, s, t in (("", start, end), ("_before", start - (end - start), start))]
    events = spark.createDataFrame(spans, "event string, side string, start timestamp, end timestamp")
    # Every period starts and ends on a multiple of ``step``, so posts of the same step fall in the
    # same periods. They are counted per step and label first, however many periods that are.
    step = math.gcd(*[TimestampType().toInternal(t) for _, _, start, end in spans for t in (start, end)]) or 1
    time = labels.floor_time("date_of_tweet", step).alias("date_of_tweet")
    counts = core.groupBy(time, "tweet_sentiment").agg(F.count(F.lit(1)).alias("rows"))
    met = within_periods(counts, "date_of_tweet", events)

    def total(side: str, label: str | None = None):
        wanted = (F.col("side") == side) & (F.lit(True) if label is None else F.col("tweet_sentiment") == label)
        return F.sum(F.when(wanted, F.col("rows")).otherwise(0))

    sums = met.groupBy("event").agg(
        *[total(s, label).alias(f"{name}{s}") for s in ("", "_before") for name, label in (("n", None), ("p", "Positive"), ("m", "Negative"))]
    )
    columns = [
        c
        for s in ("", "_before")
        for c in (
            F.coalesce(f"n{s}", F.lit(0)).alias(f"posts{s}"),
            F.try_divide(F.col(f"p{s}"), F.col(f"n{s}")).alias(f"positive_share{s}"),
            F.try_divide(F.col(f"m{s}"), F.col(f"n{s}")).alias(f"negative_share{s}"),
        )
    ]
    return events.select("event").distinct().join(sums, "event", "left").select("event", *columns)
