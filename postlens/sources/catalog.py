"""Catalog tables and views: the warehouse side of the flow.

The post table is a Parquet catalog table. Loads create the namespace and the
table on first use and append afterwards. Batch loads of the cleaning jobs
write into (feed, batch_date) partitions with dynamic overwrite, so a rerun for
the same date replaces that batch instead of adding it twice. Errors propagate.

The raw, staging and core layers are published as SQL views over catalog
tables; a view is re-resolved on every read, so appended posts show up in all
three layers without a rebuild.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.functions.labels import ELECTION_CUTOFF, MIN_FOLLOWERS, epoch_micros
from postlens.runtime import exists, unique_name, workspace
from postlens.sources.lake import batch_files, not_rewritten

# The staging layer as SQL over a raw view with the ten stored post columns.
STAGING_VIEW_SQL = (Path(__file__).with_name("staging_view.sql")).read_text()


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when missing, optionally at a given folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def bucketed_table(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` as a new table bucketed by ``key``, which joins on ``key`` read without a shuffle."""
    spark = df.sparkSession
    namespace = unique_name(name)
    ensure_namespace(spark, namespace, workspace(spark, namespace))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).saveAsTable(f"{namespace}.rows")
    return spark.table(f"{namespace}.rows")


def append_or_create(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to ``table``, creating it (Parquet) on the first load."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(table)


def _empty_batch(spark: SparkSession, table: str, batch: Mapping[str, object]) -> None:
    """Overwrite one partition with no rows."""
    spec = ", ".join(f"{c} = '{v}'" for c, v in batch.items())
    fields = [f for f in spark.table(table).schema.fields if f.name not in batch]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")


def replace_batches(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    batches: Sequence[Mapping[str, object]] = (),
) -> None:
    """Write rows into ``table`` replacing only the partitions they belong to.

    Creates the table, partitioned by ``partition_by``, on the first load.
    ``batches`` gives the partition values of batches to replace even if
    ``df`` has no rows for them. Those are emptied after everything else is
    written, so a write that fails leaves every old batch as it was.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(table)
        return
    old = batch_files(spark.table(table), batches) if batches else set()
    ordered = df.select(*spark.table(table).columns)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(table)
    for batch in not_rewritten(batches, old, batch_files(spark.table(table), batches) if old else set()):
        _empty_batch(spark, table, {c: batch[c] for c in partition_by})


def open_table(
    spark: SparkSession, table: str, location: str, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Make ``table`` the partitioned Parquet table at ``location``, new or filled by an earlier session."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    if exists(spark, location):
        spark.catalog.recoverPartitions(table)


def register_parquet_table(
    spark: SparkSession, table: str, path: str, ddl: str
) -> None:
    """Register existing Parquet data as an external catalog table (read-only use)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{path}'")


def publish_views(
    spark: SparkSession,
    raw_sql: str,
    namespace: str,
    min_followers: int = MIN_FOLLOWERS,
    cutoff=ELECTION_CUTOFF,
) -> dict[str, str]:
    """Create ``raw``, ``staging`` and ``core`` views in ``namespace``.

    ``raw_sql`` is a query over catalog tables returning the ten stored post
    columns. Returns the qualified view names by layer.
    """
    names = {layer: f"{namespace}.{layer}" for layer in ("raw", "staging", "core")}
    spark.sql(f"CREATE OR REPLACE VIEW {names['raw']} AS {raw_sql}")
    staging = STAGING_VIEW_SQL.format(
        raw=names["raw"], min_followers=int(min_followers), cutoff_micros=epoch_micros(cutoff)
    )
    spark.sql(f"CREATE OR REPLACE VIEW {names['staging']} AS {staging}")
    spark.sql(f"CREATE OR REPLACE VIEW {names['core']} AS SELECT DISTINCT * FROM {names['staging']}")
    return names
