"""The lake: landed batches as compressed Parquet folders, one per date and feed.

Writes use dynamic partition overwrite, so writing a batch again replaces
exactly the (batch_date, feed) folders present in the written rows and leaves
every other folder untouched. A rerun names the batches it stands for, so that
one which has no rows any more is emptied too, once the others are in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.runtime import exists
from postlens.schemas import LANDED_COLUMNS, LANDED_POST

LAKE_PARTITIONS = ("batch_date", "feed")


def write_dated_batches(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = LAKE_PARTITIONS,
    compression: str = "gzip",
    batches: Sequence[Mapping[str, object]] = (),
) -> None:
    """Write rows as Parquet folders per partition value, replacing only those folders.

    ``batches`` gives the partition values of batches to replace even if
    ``df`` has no rows for them. Those are emptied after everything else is
    written, so a write that fails leaves every old batch as it was.

    Rows are rebalanced by the partition columns first: each task writes few
    folders, and adaptive execution splits a hot date across several tasks
    and files instead of giving it to one writer.
    """
    spark = df.sparkSession

    def files() -> set[tuple]:
        return batch_files(spark.read.schema(df.schema).parquet(root), batches) if exists(spark, root) else set()

    old = files() if batches else set()
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_cols)
        .parquet(root)
    )
    empty = spark.createDataFrame([], df.drop(*partition_cols).schema)
    for batch in not_rewritten(batches, old, files() if old else set()):
        folder = "/".join(f"{c}={batch[c]}" for c in partition_cols)
        empty.write.mode("overwrite").option("compression", compression).parquet(f"{root}/{folder}")


def batch_files(table: DataFrame, batches: Sequence[Mapping[str, object]]) -> set[tuple]:
    """Number of the batch and name of every file that holds rows of the given batches."""
    number = F.lit(None).cast("int")
    for i, batch in enumerate(batches):
        same = reduce(and_, [F.col(c) == F.lit(v) for c, v in batch.items()])
        number = F.when(same, i).otherwise(number)
    wanted = reduce(or_, [reduce(and_, [F.col(c) == F.lit(v) for c, v in b.items()]) for b in batches])
    files = table.where(wanted).select(number, "_metadata.file_name").distinct()
    return {tuple(r) for r in files.collect()}


def not_rewritten(
    batches: Sequence[Mapping[str, object]], old: set[tuple], new: set[tuple]
) -> list[Mapping[str, object]]:
    """The batches that still have a file from before a write: they got no rows."""
    return [batches[i] for i in sorted({number for number, _ in old & new})]


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with ``batch_date`` and ``feed`` restored from the folder layout."""
    return spark.read.schema(LANDED_POST).parquet(root).select(*LANDED_COLUMNS)
