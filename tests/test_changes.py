"""Incremental core mart, event periods and camps of accounts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import camps, graph, mart, periods
from postlens.sources.tables import read_table

SPLITS = ("2023-02-10", "2023-02-25", "2023-02-26", "2023-12-31")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_event_sentiment_equals_counting_by_hand(spark, small_dir):
    utc = dt.timezone.utc
    start = dt.datetime(2023, 2, 25, 6, 30, tzinfo=utc)
    events = [*periods.ELECTION_EVENTS, ("hour", start, start + dt.timedelta(hours=1)), ("never", start, start)]
    core = jobs.build_core_mart(spark, small_dir).select(F.unix_micros("date_of_tweet").alias("t"), "tweet_sentiment").collect()
    found = {r["event"]: r for r in jobs.event_sentiment(spark, small_dir, events).collect()}
    assert set(found) == {e for e, *_ in events}
    for event, start, end in events:
        for side, a, b in (("", start, end), ("_before", start - (end - start), start)):
            inside = [r["tweet_sentiment"] for r in core if a.timestamp() * 1e6 <= r["t"] < b.timestamp() * 1e6]
            assert found[event][f"posts{side}"] == len(inside)
            share = inside.count("Negative") / len(inside) if inside else None
            assert found[event][f"negative_share{side}"] == pytest.approx(share)


def test_event_posts_are_counted_before_they_meet_the_periods(spark, monkeypatch):
    met, counted = periods.within_periods, []

    def watched(rows, *args):
        counted.append(rows.count())
        return met(rows, *args)

    monkeypatch.setattr(periods, "within_periods", watched)
    start, day, tick = dt.datetime(1969, 12, 31, tzinfo=dt.timezone.utc), dt.timedelta(days=1), dt.timedelta(microseconds=1)
    rows = [(start + i * dt.timedelta(minutes=1), "Positive" if i % 2 else "Neutral") for i in range(2 * 1440)] + [(None, "Positive")]
    core = spark.createDataFrame(rows, "date_of_tweet timestamp, tweet_sentiment string")
    whole = periods.event_sentiment(core, [("second day", start + day, start + 2 * day)]).collect()
    assert [tuple(r) for r in whole] == [("second day", 1440, 0.5, 0.0, 1440, 0.5, 0.0)]
    # Two days with two labels, and the posts without a time.
    assert counted == [5]
    late = periods.event_sentiment(core, [("a tick later", start + day + tick, start + 2 * day)]).first()
    assert (late["posts"], late["posts_before"]) == (1439, 1440)
    assert periods.event_sentiment(core, []).count() == 0


def test_planted_camps_are_recovered(spark):
    """Five made-up camps of 12 accounts that mention each other nine times in ten."""
    rng = random.Random(1)
    names = [f"{camp}{i}" for camp in "abcde" for i in range(12)]
    edges = Counter()
    for name in names:
        for _ in range(20):
            other = rng.choice([n for n in names if (n[0] == name[0]) == (rng.random() < 0.9)])
            if other != name:
                edges[name, other] += 1
    df = spark.createDataFrame([(*pair, n) for pair, n in edges.items()], "src string, dst string, weight long")
    found = {r["handle"]: r["camp"] for r in camps.find_camps(df).collect()}
    assert set(found) == set(names)
    assert len({(name[0], camp) for name, camp in found.items()}) == len(set(found.values())) == 5
    assert camps.find_camps(df.limit(0)).count() == 0


def test_camp_report_covers_every_account(spark, small_dir):
    report = jobs.opinion_camps(spark, small_dir).collect()
    edges = graph.mention_edges(read_table(spark, small_dir, "lake_batches"))
    accounts = edges.select(F.explode(F.array("src", "dst"))).distinct().count()
    assert sum(r["accounts"] for r in report) == accounts
    assert all(0 <= r["inner_share"] <= 1 for r in report if r["inner_share"] is not None)
    assert all((r["posts_after"] == 0) == (r["negative_share_after"] is None) for r in report)
