"""Rows numbered along one order that spans all partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.runtime import materialise


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """Store the rows sorted over all partitions and add ``row``, which rises along that order.

    A partition's rows have consecutive numbers; :func:`part` tells the partition.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialise(ranges.withColumn("row", F.monotonically_increasing_id()), "in_order")


def part() -> Column:
    """The partition that a ``row`` of :func:`in_order` is in."""
    return F.shiftright("row", 33)


def runs(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and partition of ordered rows: ``shift``, to be taken off ``row`` to count the group from 0.

    ``leaves`` is the size of the whole group. A large group has one line per
    partition that it reaches into.
    """
    found = rows.groupBy(*group, part().alias("part")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")
    )
    whole = Window.partitionBy(*group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return found.select(
        *group,
        "part",
        (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("shift"),
        F.sum("rows").over(whole).alias("leaves"),
    )
