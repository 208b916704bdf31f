"""A post-state table keyed by post id, upserted from feed observations.

The latest observation of a post is the one with the latest batch date, then
the most likes, then the most reposts (NULL lowest); remaining ties are broken
by the other columns so the choice is deterministic. Picking the maximum is
associative, commutative and idempotent, so merging batches one by one, in
any order, or merging one twice, gives the same table as a single merge.

The merge is one grouped ``max`` over (state union updates), which Spark
pre-aggregates per task; an id observed very often costs one partial row per
task. Each merge writes a new version folder, and the newest version is the
table, so a failed merge leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schemas import API_FEED

ORDER_KEYS = ("batch_date", "favorite_count", "retweet_count")


def latest_per_id(observations: DataFrame) -> DataFrame:
    """One row per id: its latest observation."""
    others = [c for c in observations.columns if c not in ORDER_KEYS and c != "id"]
    packed = F.struct(*[F.col(c) for c in (*ORDER_KEYS, *others)])
    return (
        observations.groupBy("id")
        .agg(F.max(packed).alias("obs"))
        .select("id", "obs.*")
        .select(*observations.columns)
    )


def merge_latest(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: matched ids take the later observation, new ids are inserted."""
    return latest_per_id(state.unionByName(updates.select(*state.columns)))


VERSION_LOG = T.StructType([T.StructField("version", T.LongType())])


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions, from the small version log next to the data."""
    try:
        rows = spark.read.schema(VERSION_LOG).parquet(f"{root}/_versions").collect()
    except Exception as exc:  # no log yet means no committed version
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted({r["version"] for r in rows})


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the state table, or an empty table."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], API_FEED)
    return spark.read.schema(API_FEED).parquet(f"{root}/data/version={versions[-1]}")


def merge_into(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the state table at ``root``; returns the new version.

    The version is recorded in the log only after its data is written, so a
    failed merge leaves the previous version as the table.
    """
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 0
    merged = merge_latest(read_state(spark, root), updates)
    merged.write.mode("overwrite").parquet(f"{root}/data/version={nxt}")
    spark.createDataFrame([(nxt,)], VERSION_LOG).write.mode("append").parquet(f"{root}/_versions")
    return read_state(spark, root)
