"""Daily summaries of landed posts, from which any range of days is answered.

A summary holds a day's number of posts and two sketches that can be merged:
one of its authors, one of its like counts. New batches are summarised by day
and merged into the days they touch, however old these are.

Under ``root``, ``days`` has the touched days of every update and ``batches``
the batches that it took in. The second is written last and completes the
update; one that stops before is done again as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.functions import labels
from postlens.operators.approx import AUTHOR_BUCKETS
from postlens.operators.sizing import broadcast_if_small
from postlens.runtime import read_or_empty

#: Items per level of the like-count sketch; ranks are off by about 0.3% at most.
LIKES_ITEMS = 1_000
#: Lengths of the ranges that end on every day, in days.
LENGTHS = (1, 7, 28)

BATCHES = StructType().add("batch_date", "date").add("feed", "string").add("update", "long")
SUMMARIES = StructType().add("day", "date").add("posts", "long").add("authors", "binary").add("likes", "binary")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per key from several."""
    return summaries.groupBy(*keys).agg(
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
        F.hll_union_agg("authors").alias("authors"),
        F.kll_merge_agg_bigint("likes").alias("likes"),
    )


def _completed(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The batches taken in so far, and the number of the next update."""
    batches = read_or_empty(spark, f"{root}/batches", BATCHES)
    last = batches.agg(F.max("update")).first()[0]
    return batches, 0 if last is None else last + 1


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The current summary of every day."""
    _, following = _completed(spark, root)
    versions = read_or_empty(spark, f"{root}/days", StructType([*SUMMARIES.fields, BATCHES["update"]]))
    newest = versions.where(F.col("update") < following).groupBy("day").agg(
        F.max_by(F.struct(*SUMMARIES.names[1:]), "update").alias("s")
    )
    return newest.select("day", "s.*")


def update_summaries(landed: DataFrame, root: str) -> DataFrame:
    """Take in the batches that ``root`` does not know yet; return the summary of every day.

    Posts without a time are ignored.
    """
    spark = landed.sparkSession
    taken, update = _completed(spark, root)
    batch = ["batch_date", "feed"]
    new = landed.join(broadcast_if_small(taken.select(*batch)), batch, "left_anti")
    arrived = new.where("datetime is not null").groupBy(labels.utc_day("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.hll_sketch_agg("username", AUTHOR_BUCKETS).alias("authors"),
        F.kll_sketch_agg_bigint("number_of_tweet_like", LIKES_ITEMS).alias("likes"),
    )
    known = read_summaries(spark, root).withColumn("fresh", F.lit(0))
    both = known.unionByName(arrived.withColumn("fresh", F.lit(1)))
    touched = both.groupBy("day").agg(F.max("fresh").alias("touched")).where("touched = 1").select("day")
    _merged(both.join(touched, "day", "left_semi"), "day").write.mode("overwrite").parquet(f"{root}/days/update={update}")
    new.select(*batch).distinct().coalesce(1).write.mode("overwrite").parquet(f"{root}/batches/update={update}")
    return read_summaries(spark, root)


def ranges_to_every_day(summaries: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """``first_day, last_day``: ranges of the given lengths that end on each day from the first to the last."""
    days = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    ends = days.select(F.explode(F.sequence("a", "b")).alias("last_day"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length")
    return ends.select("last_day", length).select(F.date_sub("last_day", F.col("length") - 1).alias("first_day"), "last_day")


def audience(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Posts, estimated distinct authors and typical like counts of every range of days.

    ``ranges`` has ``first_day`` and ``last_day``, both included; repeated ones
    are answered once. Without posts, counts are 0 and like counts NULL.
    """
    keys = ["first_day", "last_day"]
    days = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    each = ranges.select(*keys).distinct().select(*keys, F.explode_outer(days).alias("day"))
    found = _merged(each.join(summaries, "day", "left"), *keys)
    some = F.kll_sketch_get_n_bigint("likes") > 0

    def likes(share: float):
        return F.when(some, F.kll_sketch_get_quantile_bigint("likes", F.lit(share)))

    authors = F.when(F.col("posts") > 0, F.hll_sketch_estimate("authors")).otherwise(0)
    return found.select(
        *keys, "posts", authors.cast("double").alias("authors"), likes(0.5).alias("likes_p50"), likes(0.99).alias("likes_p99")
    )
