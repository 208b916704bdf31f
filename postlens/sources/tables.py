"""Read the post tables with their declared schemas.

Every table lives as Parquet under a data folder, one ``<name>.parquet`` per
table. Reading with the declared schema means Spark does not infer anything
and Parquet only decodes the columns a query selects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nanos_to_timestamp(nanos: Column) -> Column:
    """Nanoseconds since the epoch as a microsecond timestamp (floored, exact)."""
    whole = nanos - F.pmod(nanos, F.lit(1000))
    return F.timestamp_micros(F.call_function("div", whole, F.lit(1000)))


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    nanos_columns: Sequence[str] = (),
) -> DataFrame:
    """Read Parquet, with a declared schema when one is given.

    Files written by pandas store timestamps in nanoseconds, a Parquet type
    Spark does not read as a timestamp. Columns named in ``nanos_columns`` are
    read as plain 64-bit integers and converted to microsecond timestamps.
    """
    reader = spark.read
    if schema is not None:
        read_schema = StructType(
            [
                StructField(f.name, LongType(), f.nullable) if f.name in nanos_columns else f
                for f in schema.fields
            ]
        )
        reader = reader.schema(read_schema)
    df = reader.parquet(path)
    for name in nanos_columns:
        df = df.withColumn(name, nanos_to_timestamp(F.col(name)))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the post tables by name with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def scan_batch(df: DataFrame, run_date: dt.date, lag_days: int = 1) -> DataFrame:
    """The one landed batch dated ``run_date - lag_days``.

    On a folder partitioned by ``batch_date`` Spark prunes to that partition;
    on a flat file the equality is pushed into the Parquet scan.
    """
    wanted = run_date - dt.timedelta(days=lag_days)
    return df.where(F.col("batch_date") == F.lit(wanted))
