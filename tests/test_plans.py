"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import datetime as dt

from postlens import jobs
from postlens.operators import graph, mart
from postlens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_mart_has_no_window_over_authors(spark, small_dir):
    # A window per author would send a prolific author's rows to one task;
    # the mart aggregates per author and joins back instead.
    plan = _plan(mart.core_mart(read_table(spark, small_dir, "post_store")))
    assert "Window" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_core_mart_shuffles_posts_once(spark, small_dir):
    # Repeats are removed where the author labels were joined, so no shuffle compares whole rows.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(mart.core_mart(read_table(spark, small_dir, "post_store")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("twitter_text" in line for line in shuffles), plan


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.filter_post_day(spark, small_dir, dt.date(2023, 2, 25)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in scan
    assert "LessThan(date," in scan


def test_word_counts_read_only_the_text(spark, small_dir):
    plan = _plan(jobs.word_counts(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "post_store" in line]
    assert scans and all("ReadSchema: struct<twitter_text:string>" in line for line in scans)


def test_bucketed_pagerank_round_shuffles_only_incoming_sums(spark):
    # Links and ranks of large graphs live in tables bucketed by node, so a
    # round must not re-shuffle either of them.
    store = graph.RoundStore(spark, bucketed=True)
    links = spark.createDataFrame(
        [("a", "b", 1.0), ("b", "a", 0.5), ("b", "c", 0.5)], "src string, dst string, share double"
    )
    ranks = spark.createDataFrame(
        [("a", False, 0.3), ("b", False, 0.3), ("c", True, 0.4)],
        "node string, dangling boolean, rank double",
    )
    links, ranks = store.keep(links, "src"), store.keep(ranks, "node")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(graph.next_ranks(ranks, links, 0.05, 0.85, 0.0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "dst" in shuffles[0], plan
