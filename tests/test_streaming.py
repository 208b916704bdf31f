"""Streams resume after a stop without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import authors, words
from postlens.runtime import unique_name
from postlens.sources import catalog, lake
from postlens.sources.tables import read_table
from postlens.streaming import incremental

SPLIT = dt.date(2023, 2, 25)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _land_in_two_steps(spark, small_dir, root, run_between):
    """Land batches before SPLIT, run the stream, land the rest, run it again."""
    landed = read_table(spark, small_dir, "lake_batches")
    lake.write_dated_batches(landed.where(F.col("batch_date") < F.lit(SPLIT)), root)
    run_between()
    lake.write_dated_batches(landed.where(F.col("batch_date") >= F.lit(SPLIT)), root)
    return landed


def test_author_stream_equals_batch(spark, small_dir, scratch):
    args = (f"{scratch}/lake", f"{scratch}/authors", f"{scratch}/ck")
    landed = _land_in_two_steps(
        spark, small_dir, args[0], lambda: incremental.stream_author_influence(spark, *args)
    )
    out = {r["username"]: r for r in incremental.stream_author_influence(spark, *args).collect()}
    batch = {r["username"]: r for r in authors.author_influence(landed).collect()}
    assert set(out) == set(batch)
    for user, row in batch.items():
        assert out[user]["user_is_influencer"] == row["user_is_influencer"]
        a, b = out[user]["average_influencer_index"], row["average_influencer_index"]
        assert (a is None and b is None) or abs(a - b) < 1e-9


def test_sentiment_windows_accept_late_rows(spark, small_dir, scratch):
    lexicon = read_table(spark, small_dir, "polarity_lexicon")
    args = (f"{scratch}/lake", lexicon, f"{scratch}/windows", f"{scratch}/ck")
    landed = _land_in_two_steps(
        spark, small_dir, args[0], lambda: incremental.stream_sentiment_windows(spark, *args)
    )
    out = incremental.stream_sentiment_windows(spark, *args)
    total = landed.where(F.col("datetime").isNotNull()).count()
    assert out.agg(F.sum("posts")).first()[0] == total


def test_dedupe_stream_emits_each_id_once(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "api_feed")
    root = f"{scratch}/feed"
    feed.where(F.col("batch_date") < F.lit(SPLIT)).write.partitionBy("batch_date").parquet(root)
    args = (root, f"{scratch}/posts", f"{scratch}/ck")
    incremental.stream_dedupe_posts(spark, *args)
    feed.where(F.col("batch_date") >= F.lit(SPLIT)).write.mode("append").partitionBy("batch_date").parquet(root)
    out = incremental.stream_dedupe_posts(spark, *args)
    assert out.count() == out.select("id").distinct().count() == feed.select("id").distinct().count()


STREAMS = [
    (jobs.stream_clean_batches, "lake_batches"),
    (jobs.stream_word_counts, "lake_batches"),
    (jobs.stream_sentiment_windows, "lake_batches"),
    (jobs.stream_author_influence, "lake_batches"),
    (jobs.stream_dedupe_posts, "api_feed"),
]


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_stream_job_takes_up_new_batches(spark, small_dir, scratch, job, table):
    """None, then half, then all of the batches under one root give what one call gives."""
    rows = read_table(spark, small_dir, table)
    for name in ("polarity_lexicon", "stop_words"):
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/data/{name}.parquet")
    for part in ("false", f"batch_date < '{SPLIT}'", "true"):
        rows.where(part).write.mode("overwrite").parquet(f"{scratch}/data/{table}.parquet")
        found = job(spark, f"{scratch}/data", root=f"{scratch}/root")
        if part == "false":
            assert found.count() == 0
    want = job(spark, small_dir)
    if job is jobs.stream_dedupe_posts:  # which observation of a post stays depends on the order
        found, want = found.select("id"), want.select("id")
    if job is jobs.stream_author_influence:
        found, want = (df.withColumn("average_influencer_index", F.round("average_influencer_index", 9)) for df in (found, want))
    assert found.count() > 0
    assert _bag(found) == _bag(want)


def test_failed_rerun_leaves_the_old_batch(spark, small_dir, scratch):
    landed = read_table(spark, small_dir, "lake_batches").where("feed = 'daily'")
    lake.write_dated_batches(landed, f"{scratch}/lake")
    table = unique_name("batches")
    catalog.replace_batches(landed, table, ["feed", "batch_date"])
    days = [{"batch_date": r[0], "feed": "daily"} for r in landed.select("batch_date").distinct().collect()]
    broken = landed.withColumn("username", F.raise_error(F.lit("made to fail")).cast("string"))
    for write in (
        lambda: lake.write_dated_batches(broken, f"{scratch}/lake", batches=days),
        lambda: catalog.replace_batches(broken, table, ["feed", "batch_date"], days),
    ):
        with pytest.raises(Exception, match="made to fail"):
            write()
    assert _bag(lake.read_lake(spark, f"{scratch}/lake")) == _bag(landed)
    assert _bag(spark.table(table).select(*landed.columns)) == _bag(landed)


def test_rerun_empties_a_batch(spark, small_dir, scratch):
    landed = read_table(spark, small_dir, "lake_batches").where("feed = 'daily'")
    lake.write_dated_batches(landed, f"{scratch}/lake")
    day = landed.agg(F.max("batch_date")).first()[0]
    others = landed.where(F.col("batch_date") != F.lit(day))
    batch, none = {"batch_date": day, "feed": "daily"}, landed.limit(0)
    lake.write_dated_batches(none, f"{scratch}/lake", batches=[batch])
    assert _bag(lake.read_lake(spark, f"{scratch}/lake")) == _bag(others)

    table = unique_name("batches")
    catalog.replace_batches(landed, table, ["feed", "batch_date"])
    catalog.replace_batches(none, table, ["feed", "batch_date"], [batch])
    assert _bag(spark.table(table).select(*landed.columns)) == _bag(others)
