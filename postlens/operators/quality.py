"""Data-quality checks: NULL counts, column profiles and row validation.

Checks report; they do not stop a run. Each runs as a single aggregate pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

NOT_NULL_COLUMNS = ("datetime", "twitter_text")


def null_check(df: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per column: NULL ``failures`` and ``status`` 'warn' or 'pass'."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    long = counts.unpivot([], list(columns), "column_name", "failures")
    return long.select(
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") > 0, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )


def warn_on_nulls(df: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> list:
    """Run :func:`null_check`, log a warning per failing column, never raise.

    The result is a handful of rows (one per checked column).
    """
    rows = null_check(df, columns).collect()
    for r in rows:
        if r["status"] == "warn":
            log.warning("not-null check: %s has %d NULL rows", r["column_name"], r["failures"])
    return rows


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, NULL count and exact distinct non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"{c}__present"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("__rows").alias("row_count"),
                    (F.col("__rows") - F.col(f"{c}__present")).alias("nulls"),
                    F.col(f"{c}__distinct").alias("distinct_values"),
                )
                for c in df.columns
            ]
        )
    )
    return wide.select(stacked.alias("p")).select("p.*")


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``reason`` ('null_datetime', 'null_text' or NULL) and ``status``."""
    reason = F.when(F.col("datetime").isNull(), F.lit("null_datetime")).when(
        F.col("twitter_text").isNull(), F.lit("null_text")
    )
    return df.withColumn("reason", reason).withColumn(
        "status",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")),
    ).select(*df.columns, "status", "reason")


def quarantine(checked: DataFrame, path: str) -> list:
    """Write quarantined rows of :func:`validate_rows` output to ``path``.

    Returns the counts per reason (one small row per reason) and logs them.
    """
    checked.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(path)
    counts = checked.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("rows")).collect()
    for r in counts:
        log.info("validation: %s %s rows=%d", r["status"], r["reason"], r["rows"])
    return counts
