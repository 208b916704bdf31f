"""Jobs over a lasting lake or post table: runs that stop, go on and repeat."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import mart
from postlens.plans import landing, rescoring, search_feeds
from postlens.runtime import unique_name
from postlens.sources import catalog
from postlens.sources.tables import read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _feeds(spark, small_dir):
    return [read_table(spark, small_dir, t) for t in ("api_feed", "archive_feed", "polarity_lexicon")]


def test_batch_that_lost_its_rows_is_emptied(spark, small_dir, scratch):
    api, archive, lexicon = _feeds(spark, small_dir)
    table = unique_name("posts")
    catalog.open_table(spark, table, f"{scratch}/posts", search_feeds.POSTS, search_feeds.PARTITIONS)
    days = [r[0] for r in landing.land_archive(archive).select("batch_date").distinct().orderBy("batch_date").limit(3).collect()]
    batches = [{"feed": "backfill", "batch_date": d} for d in days]
    search_feeds.load_batches(api, archive, lexicon, batches, f"{scratch}/lake", table)
    assert {r[0] for r in spark.table(table).select("batch_date").collect()} == set(days)
    without = archive.where(F.to_date("date") != F.lit(days[1]))
    search_feeds.load_batches(api, without, lexicon, batches, f"{scratch}/lake", table)
    assert {r[0] for r in spark.table(table).select("batch_date").collect()} == {days[0], days[2]}


def test_batch_jobs_replace_their_batch_in_one_table(spark, small_dir):
    table, day = unique_name("posts"), dt.date(2023, 2, 26)
    first = _bag(jobs.clean_daily_batch(spark, small_dir, day, table))
    jobs.clean_backfill_batch(spark, small_dir, day, table)
    rows = spark.table(table).count()
    assert _bag(jobs.clean_daily_batch(spark, small_dir, day, table)) == first
    assert spark.table(table).count() == rows > sum(first.values())


def test_rescoring_switches_all_views_at_once(spark, small_dir, scratch, monkeypatch):
    posts = read_table(spark, small_dir, "post_store")
    lexicon = read_table(spark, small_dir, "polarity_lexicon")
    namespace = unique_name("history")
    catalog.ensure_namespace(spark, namespace, f"{scratch}/{namespace}")
    rescored = rescoring.replace_history(posts, lexicon, namespace)
    assert _bag(rescored.select(*posts.drop("tweet_sentiment").columns, "previous_sentiment")) == _bag(
        posts.select(*posts.drop("tweet_sentiment").columns, "tweet_sentiment")
    )
    assert _bag(spark.table(f"{namespace}.raw")) == _bag(rescored.drop("previous_sentiment"))
    core = _bag(spark.table(f"{namespace}.core"))
    assert core == _bag(mart.core_mart(rescored))

    # A run that stops before the switch, here with all polarities turned round.
    turned = lexicon.withColumn("weight", F.when(F.col("kind") == "polar", -F.col("weight")).otherwise(F.col("weight")))
    with monkeypatch.context() as patch:
        patch.setattr(rescoring, "label_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rescoring.replace_history(rescored, turned, namespace)
    assert _bag(spark.table(f"{namespace}.core")) == core

    again = rescoring.replace_history(rescored, lexicon, namespace)
    assert again.where("tweet_sentiment <> previous_sentiment").count() == 0
    assert rescoring.label_changes(again).agg(F.sum("posts")).first()[0] == posts.count()
