"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is 64 bits long: a bit is set if it is set in over half of the
hashes of the text's word shingles. Texts that share most of their shingles
get fingerprints that differ in few bits.

Pairs within ``k`` bits are found by equality joins. Cut into ``k // 2 + 1``
segments, two such fingerprints differ by at most one bit in some segment, so
that segment is equal once the right bit is left out. Every segment is
therefore indexed once per left-out bit, and fingerprints that share a variant
are compared in full.

Some variants are shared by very many fingerprints, for instance around a
widely copied and edited text, and comparing all of those in pairs would grow
with the square of their number. They are linked through the fingerprints
within half the distance of each of them instead. Two fingerprints have such a
neighbour in common exactly when they are close enough, so all that meet in one
are linked to the smallest, and no more than 65 can meet (for two bits).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.operators.graph import connected_components
from postlens.operators.sizing import broadcast_if_small
from postlens.runtime import materialise

BITS = 64
SEED = 42
# Fingerprints sharing a variant are compared in pairs up to this many.
PAIRED = 16
NO_ID = (1 << 63) - 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text; 0 without words.

    A to Z are lower-cased and words joined by single spaces. A text with
    fewer words than a shingle counts as one shingle.
    """
    # bytes.lower and bytes.split know only ASCII letters and blanks.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    count = len(words) - shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 8192):
        block = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``id, version, simhash`` of every document, all longs without NULLs.

    A document without an id gets the largest long as ``id``; ``version`` is a
    hash of the text, which tells rows apart that repeat an id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(2)]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.record_batch([*batch.columns[:2], signed], names=["id", "version", "simhash"])

    return docs.select(*row_key(), "text").mapInArrow(run, "id long, version long, simhash long")


def row_key() -> list[Column]:
    """The columns ``id`` and ``version`` of :func:`fingerprints`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
    ]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _without(simhash: Column, bit: int | Column, segment: int = (1 << BITS) - 1) -> Column:
    """Key of a fingerprint's segment with one bit left out."""
    bit = _signed(bit) if isinstance(bit, int) else bit
    rest = simhash.bitwiseAND(_signed(segment)).bitwiseAND(F.bitwise_not(bit))
    return F.struct(bit.alias("bit"), rest.alias("rest"))


def _variants(simhash: Column, distance: int) -> Column:
    """Every segment's keys, one for each bit left out."""
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    return F.array(
        *[
            _without(simhash, 1 << bit, (1 << high) - (1 << low))
            for low, high in zip(edges, edges[1:], strict=False)
            for bit in range(low, high)
        ]
    )


def _meetings(simhash: Column, distance: int) -> Column:
    """Keys that two fingerprints share exactly if they differ by ``distance`` bits or fewer.

    For one bit these are the fingerprint without each bit in turn, for two
    the fingerprints at most one bit away, and for three both combined.
    """
    bits = F.array(*[_signed(1 << i) for i in range(BITS)])
    near = F.concat(F.array(simhash), F.transform(bits, simhash.bitwiseXOR))
    if distance == 1:
        return F.transform(bits, lambda bit: _without(simhash, bit))
    if distance == 2:
        return F.transform(near, lambda x: F.struct(F.lit(0).cast("long").alias("bit"), x.alias("rest")))
    return F.flatten(F.transform(near, lambda x: F.transform(bits, lambda bit: _without(x, bit))))


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``src, dst`` of close fingerprints that connect all that are close.

    ``prints`` holds distinct fingerprints in ``simhash``; ``distance`` is 0 to
    3. Every pair returned is within that distance, and any two fingerprints
    within it are joined by a path of pairs.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3 bits")
    if distance == 0:
        return prints.select(F.col("simhash").alias("src"), F.col("simhash").alias("dst")).limit(0)
    # Keys are hashed to half their size: should two collide, comparing in full tells them apart.
    variants = F.transform(_variants(F.col("simhash"), distance), lambda key: F.xxhash64(key["bit"], key["rest"]))
    keyed = prints.select("simhash", F.explode(variants).alias("key"))
    # Most shared keys have two holders, the least and the greatest. Only the others need their rows again.
    holders = [F.count(F.lit(1)).alias("sharing"), F.min("simhash").alias("src"), F.max("simhash").alias("dst")]
    shared = materialise(keyed.groupBy("key").agg(*holders).where("sharing > 1"), "variants")
    more = materialise(shared.where("sharing > 2").select("key", "sharing"), "shared_by_more")
    members = materialise(keyed.join(broadcast_if_small(more), "key"), "sharing")
    few = members.where(F.col("sharing") <= PAIRED)
    src, dst = (few.select("key", F.col("simhash").alias(c)) for c in ("src", "dst"))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    both = shared.where("sharing = 2").select("src", "dst")
    met = both.union(src.join(dst, "key").where("src < dst").select("src", "dst"))
    pairs = met.where(apart <= distance)
    crowd = members.where(F.col("sharing") > PAIRED).select("simhash").distinct()
    meeting = crowd.select("simhash", F.explode(_meetings(F.col("simhash"), distance)).alias("key"))
    stars = (
        meeting.groupBy("key")
        .agg(F.min("simhash").alias("src"), F.collect_set("simhash").alias("all"))
        .where(F.size("all") > 1)
        .select("src", F.explode("all").alias("dst"))
        .where("src <> dst")
    )
    return pairs.union(stars).distinct()


def _heads(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of :func:`fingerprints` with ``head``, the least id and version in reach."""
    printed = materialise(fingerprints(docs, shingle), "fingerprints")
    prints = materialise(
        printed.groupBy("simhash").agg(F.min(F.struct("id", "version")).alias("first")), "distinct"
    )
    edges = materialise(links(prints, distance), "links")
    linked = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, edges).select(F.col("handle").alias("simhash"), "community")
    # Only linked fingerprints move; the others keep their own first document.
    grouped = materialise(prints.join(groups, "simhash"), "grouped")
    heads = grouped.groupBy("community").agg(F.min("first").alias("head"))
    moved = grouped.join(heads, "community").select("simhash", "head")
    reached = materialise(
        prints.join(moved, "simhash", "left").select("simhash", F.coalesce("head", "first").alias("head")),
        "heads",
    )
    return printed.join(reached, "simhash")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, simhash, component_id`` of every document.

    Documents belong together if a chain of them leads from one to the other
    with no step over ``distance`` bits; ``component_id`` is the smallest
    document id in reach, or NULL if none there has an id. Texts without words
    share the fingerprint 0 and are linked like any others.
    """
    ids = [F.nullif(c, F.lit(NO_ID)) for c in (F.col("id"), F.col("head.id"))]
    return _heads(docs, shingle, distance).select(
        ids[0].alias("doc_id"), "simhash", ids[1].alias("component_id")
    )


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id.

    Documents without an id come last. Equal rows are copies of each other.
    """
    first = (
        _heads(docs, shingle, distance)
        .where(F.col("head") == F.struct("id", "version"))
        .select(F.col("id").alias("_id"), F.col("version").alias("_version"))
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("_row"), *row_key())
    same = (rows["id"] == first["_id"]) & (rows["version"] == first["_version"])
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "version"]).select("_row.*")
