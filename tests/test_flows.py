"""Sinks, reruns and restarts: lake folders, catalog tables, flows and state."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from postlens.plans import backfill, daily, state
from postlens.schemas import STORED_COLUMNS, STORED_POST
from postlens.sources import catalog, lake
from postlens.sources.tables import read_table, scan_batch, table_path


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_lake_write_layout_and_rerun(spark, small_dir, scratch):
    landed = read_table(spark, small_dir, "lake_batches")
    root = f"{scratch}/lake"
    lake.write_dated_batches(landed, root)
    folders = os.listdir(root)
    assert any(f.startswith("batch_date=") for f in folders)
    one = next(f for f in sorted(folders) if f.startswith("batch_date="))
    feeds = os.listdir(f"{root}/{one}")
    assert all(f.startswith("feed=") for f in feeds if not f.startswith("."))
    files = [f for f in os.listdir(f"{root}/{one}/{feeds[0]}") if f.endswith(".parquet")]
    assert files and all(".gz." in f for f in files)
    before = _bag(lake.read_lake(spark, root))
    assert before == _bag(landed)
    day = dt.date(2023, 2, 25)
    lake.write_dated_batches(landed.where(F.col("batch_date") == F.lit(day)), root)
    assert _bag(lake.read_lake(spark, root)) == before


def test_scan_batch_prunes_partitions(spark, small_dir, scratch):
    root = f"{scratch}/lake"
    lake.write_dated_batches(read_table(spark, small_dir, "lake_batches"), root)
    batch = scan_batch(lake.read_lake(spark, root), dt.date(2023, 2, 26), 1)
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    assert batch.where(F.col("batch_date") != F.lit(dt.date(2023, 2, 25))).count() == 0
    assert scan_batch(lake.read_lake(spark, root), dt.date(2030, 1, 1), 1).count() == 0


def _namespace(spark, scratch, prefix):
    ns = f"{prefix}_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, ns, f"{scratch}/{ns}")
    return ns


def test_append_or_create_appends(spark, small_dir, scratch):
    ns = _namespace(spark, scratch, "t_append")
    posts = read_table(spark, small_dir, "post_store")
    catalog.append_or_create(posts, f"{ns}.posts")
    assert _bag(spark.table(f"{ns}.posts").select(*STORED_COLUMNS)) == _bag(posts)
    catalog.append_or_create(posts, f"{ns}.posts")
    assert spark.table(f"{ns}.posts").count() == 2 * posts.count()


def test_daily_flow_rerun_and_live_views(spark, small_dir, scratch):
    ns = _namespace(spark, scratch, "t_flow")
    store = f"{ns}.post_store"
    catalog.register_parquet_table(spark, store, table_path(small_dir, "post_store"), STORED_POST.toDDL())
    feed = read_table(spark, small_dir, "api_feed")
    lexicon = read_table(spark, small_dir, "polarity_lexicon")
    run = dt.date(2023, 2, 26)
    first = _bag(daily.run_daily_flow(spark, feed, lexicon, run, f"{scratch}/lake", ns, store))
    raw_rows = spark.table(f"{ns}.raw").count()
    second = _bag(daily.run_daily_flow(spark, feed, lexicon, run, f"{scratch}/lake", ns, store))
    assert first == second
    assert spark.table(f"{ns}.raw").count() == raw_rows
    # Loading the next day appears in the published views without rebuilding them.
    daily.load_daily_batch(spark, feed, lexicon, run + dt.timedelta(days=1), f"{scratch}/lake",
                           f"{ns}.post_batches")
    assert spark.table(f"{ns}.raw").count() > raw_rows


def test_backfill_restart_redoes_only_unfinished_days(spark, small_dir, scratch):
    archive = read_table(spark, small_dir, "archive_feed")
    lexicon = read_table(spark, small_dir, "polarity_lexicon")
    first, last = dt.date(2023, 2, 20), dt.date(2023, 2, 26)
    once = f"{scratch}/once"
    full = _bag(backfill.backfill_day_range(spark, archive, lexicon, first, last,
                                            f"{once}/lake", f"{once}/out", f"{once}/progress", 3))
    again = f"{scratch}/again"
    # A run that stopped after the first days, plus one day written but not recorded.
    backfill.backfill_day_range(spark, archive, lexicon, first, dt.date(2023, 2, 22),
                                f"{again}/lake", f"{again}/out", f"{again}/progress", 3)
    backfill.backfill_chunk(spark, archive, lexicon, [dt.date(2023, 2, 23)], f"{again}/lake", f"{again}/out")
    resumed = backfill.backfill_day_range(spark, archive, lexicon, first, last,
                                          f"{again}/lake", f"{again}/out", f"{again}/progress", 3)
    assert _bag(resumed) == full
    assert backfill.finished_days(spark, f"{again}/progress") == {
        first + dt.timedelta(days=i) for i in range(7)
    }


def test_state_merge_is_order_free_and_idempotent(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "api_feed")
    dates = sorted(r[0] for r in feed.select("batch_date").distinct().collect())
    root = f"{scratch}/state"
    for d in reversed(dates):
        state.merge_into(spark, root, feed.where(F.col("batch_date") == F.lit(d)))
    state.merge_into(spark, root, feed.where(F.col("batch_date") == F.lit(dates[0])))
    merged = state.read_state(spark, root)
    single = state.merge_latest(spark.createDataFrame([], feed.schema), feed)
    assert _bag(merged) == _bag(single)
    assert merged.count() == feed.select("id").distinct().count()


def test_scan_parquet_reads_nanosecond_timestamps(spark, scratch):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from postlens.schemas import RAW_POST
    from postlens.sources.tables import scan_parquet

    stamps = pd.to_datetime(
        ["2023-02-25 07:00:00.123456789+00:00", "1969-12-31 23:59:59.999999999+00:00", None]
    )
    table = pa.table(
        {
            "datetime": pa.array(stamps, type=pa.timestamp("ns", tz="UTC")),
            "twitter_text": ["a", "b", None],
        }
    )
    path = f"{scratch}/nanos.parquet"
    pq.write_table(table, path, version="2.6")
    schema = RAW_POST.__class__([RAW_POST["datetime"], RAW_POST["twitter_text"]])
    got = scan_parquet(spark, path, schema, nanos_columns=("datetime",)).collect()
    utc = dt.timezone.utc
    assert got[0]["datetime"].astimezone(utc) == dt.datetime(2023, 2, 25, 7, 0, 0, 123456, tzinfo=utc)
    assert got[1]["datetime"].astimezone(utc) == dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=utc)
    assert got[2]["datetime"] is None
