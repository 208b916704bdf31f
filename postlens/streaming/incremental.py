"""Structured Streaming jobs over landed batches.

Every stream reads a folder of landed Parquet batches with a declared schema,
keeps its progress (offsets, and state for aggregations) in a checkpoint, and
runs with ``availableNow``: it processes everything present, in bounded
micro-batches, then stops. Started again with the same checkpoint it picks up
only files it has not seen, so nothing is lost or counted twice.

Sinks are exactly-once:

* row streams append to a Parquet file sink, whose commit log lists only
  files of committed micro-batches;
* cleaned posts go to a catalog table partitioned by micro-batch;
* the others write each micro-batch to a folder named by the batch id: counts
  to be added up, or the changed keys of an aggregation, of which the newest
  version counts. A replayed micro-batch replaces its partition or folder.

Author and word statistics span all history, so their state is one row per
author or word. Hourly sentiment windows keep one row per hour and sign and
accept rows of any age: batches can land weeks after the posts they hold, and
none of them may be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from postlens.functions import labels, sentiment, text
from postlens.operators import sessions
from postlens.operators.sizing import broadcast_if_small
from postlens.plans.cleaning import clean_landed
from postlens.runtime import read_or_empty
from postlens.schemas import API_FEED, CLEANED_COLUMNS, LANDED_POST
from postlens.sources import catalog


#: Files in a micro-batch: enough to keep a large cluster busy.
FILES_PER_TRIGGER = 10_000


def read_stream(
    spark: SparkSession,
    root: str,
    schema: StructType = LANDED_POST,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files under ``root``; partition columns come from the layout.

    A micro-batch takes at most ``files_per_trigger`` files, so a stop redoes no more than that.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(root)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Run a row stream into a Parquet file sink until the input is drained."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer.start())


def write_each_batch(
    df: DataFrame,
    path: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    mode: str = "append",
) -> None:
    """Write every micro-batch to a folder of its own, replaced if the batch is run again.

    ``transform`` gets the micro-batch as an ordinary table, so it may use
    steps that a stream does not support.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    run_each_batch(df, checkpoint, write, mode)


def run_each_batch(
    df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str = "append"
) -> None:
    """Give every micro-batch and its number to ``write`` until the input is drained.

    After a stop the last micro-batch may come again, with the same number.
    """
    _run(
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )


def latest_versions(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """The newest row of every key across the per-batch folders of :func:`write_each_batch`."""
    values = [f.name for f in schema.fields if f.name not in keys]
    versioned = StructType(schema.fields + [StructField("batch_id", LongType())])
    versions = read_or_empty(spark, path, versioned)
    newest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# Row streams ---------------------------------------------------------------


def stream_clean_batches(
    spark: SparkSession,
    lake_root: str,
    lexicon: DataFrame,
    table: str,
    checkpoint: str,
) -> DataFrame:
    """Append cleaned, scored rows of every newly landed batch to the catalog post table ``table``.

    The table is partitioned by ``micro_batch``, so that a micro-batch which is
    run again after a stop replaces its own rows.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = clean_landed(batch, lexicon).withColumn("micro_batch", F.lit(batch_id).cast("long"))
        catalog.replace_batches(rows, table, ["micro_batch"], [{"micro_batch": batch_id}])

    run_each_batch(read_stream(spark, lake_root), checkpoint, append)
    return spark.table(table).select(*CLEANED_COLUMNS)


def stream_dedupe_posts(
    spark: SparkSession, feed_root: str, out_path: str, checkpoint: str
) -> DataFrame:
    """Emit each daily-feed post id once, however often it is collected.

    The ids seen so far live in the checkpoint's state store, one entry per id.
    """
    feed = read_stream(spark, feed_root, API_FEED)
    append_to_files(feed.dropDuplicates(["id"]), out_path, checkpoint)
    return read_or_empty(spark, out_path, API_FEED).select(*[f.name for f in API_FEED.fields])


SESSION_POSTS = StructType().add("username", "string").add("datetime", "timestamp")


def stream_posting_sessions(spark: SparkSession, lake_root: str, out_path: str, checkpoint: str) -> DataFrame:
    """Each account's posting sessions over everything landed so far.

    A late post can join two old sessions, so every micro-batch adds its posts
    to those kept, and sessions are formed from all of them.
    """
    landed = read_stream(spark, lake_root).where("username is not null and datetime is not null")
    write_each_batch(landed.select(*SESSION_POSTS.names), out_path, checkpoint, lambda batch: batch.distinct())
    return sessions.posting_sessions(read_or_empty(spark, out_path, SESSION_POSTS))


# Aggregating streams -------------------------------------------------------

WORD_COUNTS = StructType().add("word", "string").add("count", "long")


def stream_word_counts(
    spark: SparkSession,
    lake_root: str,
    stop_words: DataFrame,
    out_path: str,
    checkpoint: str,
) -> DataFrame:
    """Running counts of non-stop words of cleaned landed text; returns the current table."""
    landed = read_stream(spark, lake_root)
    tokens = landed.select(
        F.explode(text.split_words(text.clean_text("twitter_text"))).alias("word")
    ).where(F.col("word") != "")
    stops = broadcast_if_small(stop_words.select("word").distinct())
    counts = tokens.join(stops, "word", "left_anti").groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    write_each_batch(counts, out_path, checkpoint, mode="update")
    return latest_versions(spark, out_path, WORD_COUNTS, ["word"])


SENTIMENT_WINDOWS = (
    StructType()
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("tweet_sentiment", "integer")
    .add("posts", "long")
)


def stream_sentiment_windows(
    spark: SparkSession,
    lake_root: str,
    lexicon: DataFrame,
    out_path: str,
    checkpoint: str,
) -> DataFrame:
    """Hourly post counts per sentiment code by post time; no row is dropped as late.

    Counts add up, so every micro-batch is counted by itself and the current
    table is the sum over all of them.
    """
    keys = ["window_start", "window_end", "tweet_sentiment"]

    def count(batch: DataFrame) -> DataFrame:
        dated = batch.where(F.col("datetime").isNotNull())
        cleaned = dated.select(
            F.window("datetime", "1 hour").alias("w"), text.clean_text("twitter_text").alias("cleaned")
        )
        scored = sentiment.with_sentiment_code(cleaned, "cleaned", lexicon)
        hours = scored.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tweet_sentiment"
        )
        return hours.groupBy(*keys).agg(F.count(F.lit(1)).alias("posts"))

    write_each_batch(read_stream(spark, lake_root), out_path, checkpoint, count)
    counted = read_or_empty(spark, out_path, SENTIMENT_WINDOWS)
    return counted.groupBy(*keys).agg(F.sum("posts").alias("posts"))


AUTHOR_MEANS = StructType().add("username", "string").add("average_influencer_index", "double")


def stream_author_influence(
    spark: SparkSession, lake_root: str, out_path: str, checkpoint: str
) -> DataFrame:
    """Author influence over each author's whole history, kept current as batches land."""
    landed = read_stream(spark, lake_root).where(F.col("username").isNotNull())
    means = landed.groupBy("username").agg(
        F.avg(labels.influencer_index()).alias("average_influencer_index")
    )
    write_each_batch(means, out_path, checkpoint, mode="update")
    current = latest_versions(spark, out_path, AUTHOR_MEANS, ["username"])
    return current.withColumn(
        "user_is_influencer", labels.influencer_label("average_influencer_index")
    )
