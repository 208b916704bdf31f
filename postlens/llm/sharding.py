"""Contiguous shards of nearly equal bytes, from global prefix sums.

Documents keep their order by id. They are dealt into ranges of ids, one per
partition; each range sums its own sizes, and a running total over those few
sums tells where every range starts. A document's global offset is then its
range's start plus the sizes before it in the range, so no task sees more than
one range. The shards are cut where the offsets pass equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.runtime import materialise

KEY = ("doc_id", "text_crc32", "size")


def key_columns() -> list[Column]:
    """What a document is ordered and measured by: ``doc_id``, ``text_crc32``, ``size``.

    The size is the text's UTF-8 bytes and one for a separator. A NULL text has
    no bytes and the checksum of an empty text.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(raw) + 1).cast("long")
    return [F.col("doc_id"), F.crc32(raw).alias("text_crc32"), size.alias("size")]


def assign(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``slot`` counts a shard's documents from 0 in id order. A document belongs
    to the shard in whose share of all bytes its middle byte falls, so a
    shard's size is off its target by at most half a document at either end.
    NULL ids come first; repeated ids are ordered by checksum and size, and
    rows equal in all three are interchangeable.
    """
    ranges = materialise(
        docs.select(*key_columns()).repartitionByRange(*KEY).withColumn("range", F.spark_partition_id()), "ranges"
    )
    within = Window.partitionBy("range").orderBy(*KEY)
    placed = ranges.select(
        "*",
        F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("bytes_through"),
        F.row_number().over(within).alias("place"),
    )
    totals = ranges.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    # One row per range, so a single task can add them up.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = totals.select(
        "range",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("size").over(everything).alias("bytes_total"),
    )
    offsets = placed.join(F.broadcast(starts), "range").withColumns(
        {
            "twice_middle": 2 * (F.col("bytes_before") + F.col("bytes_through")) - F.col("size"),
            "position": F.col("rows_before") + F.col("place") - 1,
        }
    )
    cut = materialise(
        offsets.select(
            *KEY,
            "position",
            F.expr(f"int((twice_middle * {shards}) div (2 * bytes_total))").alias("shard"),
        ),
        "shards",
    )
    firsts = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def with_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """All columns of the documents and their ``shard``, as :func:`assign` cuts them.

    A shard is a range of keys, so its first key is all that is needed to tell
    which documents it holds: the texts are neither sorted nor joined. An
    input column named ``shard`` is replaced. Documents that agree in id,
    checksum and size stay together.
    """
    firsts = assign(docs, shards).groupBy("shard").agg(F.min(F.struct(*KEY)).alias("first"))
    row = docs.select(F.struct("*").alias("row"), F.struct(*key_columns()).alias("key"))
    shard = F.lit(None).cast("int")
    for first in sorted(firsts.collect(), key=lambda r: r["shard"]):
        bounds = [F.lit(first["first"][k]).cast("long") for k in KEY]
        start = F.struct(*[b.alias(k) for b, k in zip(bounds, KEY, strict=True)])
        shard = F.when(F.col("key") >= start, F.lit(first["shard"])).otherwise(shard)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    return row.select(*kept, shard.alias("shard"))
