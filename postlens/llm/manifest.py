"""A Merkle manifest: one root digest for a dataset, and a proof for each of its rows.

Every group of rows (a source, say) has a tree. Its leaves are row digests in order,
and three neighbours at a time are hashed into their parent until one node remains.
The groups' top nodes are the leaves of one last tree, whose top is the root. Whoever
knows the root can check any row with a few sibling digests, without the other rows.

Each tree is kept as a log of nodes in the order in which an appending writer completes
them: a node comes right after its last child. As every full subtree of a given height
has the same size, a node's place in the log follows from its level and number alone,
so a proof's digests are looked up at computed places. It also lets many writers build
one tree: each takes a block of leaves that fills whole subtrees, and writes the very
stretch of the log that a single writer would. The blocks' tops then go to a writer one
tier up. No task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlens.llm.ordering import in_order, part, runs
from postlens.runtime import materialise

FANOUT = 3
#: Levels that one writer builds: a block has 3**7 = 2,187 leaves.
LEVELS = 7

NODES = "tree long, leaves long, block long, level int, at long, position long, digest string"
PATHS = "tree long, at long, path array<string>"


def digest(*columns: str | Column) -> Column:
    """SHA-256, in hexadecimal, of a row: each value's byte count, a colon and its text, or ``-`` if NULL."""

    def framed(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(c) for c in columns]), 256)


def join_digests(*digests: str) -> str:
    """The digest of a parent node, or of a proof."""
    return sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree; a single leaf has none."""
    levels = 0
    while FANOUT**levels < leaves:
        levels += 1
    return levels


def position(level: int, at: int, leaves: int) -> int:
    """Place in the log of node ``at`` of a level, in a tree with so many leaves.

    Before the leaf that completes the node, ``last`` leaves are in the log, and
    above them every subtree that they fill. The node follows its last child.
    """
    last = min((at + 1) * FANOUT**level, leaves) - 1
    place = level
    while last:
        place += last
        last //= FANOUT
    return place


def _write(levels: int, block: pa.Table) -> pa.Table:
    """One block's stretch of the log, written leaf by leaf."""
    tree, leaves, number, base = (block.column(c)[0].as_py() for c in ("tree", "leaves", "block", "level"))
    nodes = sorted(zip(block.column("at").to_pylist(), block.column("digest").to_pylist(), strict=True))
    top = min(base + levels, height(leaves))
    open_: list[list[str]] = [[] for _ in range(base, top + 1)]
    log = []
    for at, node in nodes:
        level = base
        while True:
            log.append((tree, leaves, number, level, at, position(level, at, leaves), node))
            siblings = open_[level - base]
            siblings.append(node)
            unfinished = len(siblings) < FANOUT and at + 1 < _width(level, leaves)
            if level == top or unfinished:
                break
            node = join_digests(*siblings)
            siblings.clear()
            level, at = level + 1, at // FANOUT
    names = ["tree", "leaves", "block", "level", "at", "position", "digest"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(v, t) for v, t in zip(zip(*log, strict=True), types, strict=True)], names=names)


def _width(level: int, leaves: int) -> int:
    """Nodes of a level."""
    return -(-leaves // FANOUT**level)


def _blocked(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / FANOUT**levels).cast("long"))


def _going_on(log: DataFrame, tier: int, levels: int) -> DataFrame:
    """The block tops of the tier below that another tier is built on."""
    level = tier * levels
    return _blocked(log.where((F.col("level") == level) & (F.col("leaves") > FANOUT**level)), levels)


def _build(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The logs of all trees by tier, lowest first; leaves have ``tree, leaves, at, digest``.

    A block's top node is in its own tier's log and opens the next one's.
    """
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    logs: list[DataFrame] = []
    for tier in range(max(1, -(-height(most) // levels))):
        below = _going_on(logs[-1], tier, levels) if logs else _blocked(leaves, levels).withColumn("level", F.lit(0))
        logs.append(materialise(below.groupBy("tree", "block").applyInArrow(lambda block: _write(levels, block), NODES), "tree_log"))
    return logs


def _tops(logs: Sequence[DataFrame]) -> DataFrame:
    """The top node of every tree: ``tree, leaves, digest``."""
    tops = [log.where(F.col("leaves") <= F.pow(F.lit(FANOUT), "level")) for log in logs]
    return reduce(DataFrame.unionByName, tops).select("tree", "leaves", "digest")


def _siblings(levels: int, at: int, base: int, leaves: int, log: dict[int, str]) -> Iterator[str]:
    """What stands left and right of a node, then of its ancestors, within one block."""
    for level in range(base, min(base + levels, height(leaves))):
        first = at - at % FANOUT
        after = min(first + FANOUT, _width(level, leaves))
        for run in (range(first, at), range(at + 1, after)):
            yield "".join(log[position(level, i, leaves)] for i in run)
        at //= FANOUT


def _node_paths(levels: int, nodes: pa.Table, stretch: pa.Table) -> list[list[str]]:
    """The path to the root of each node that a block is built on.

    A path lists the digests left and right of the node and of every ancestor.
    Besides the block's nodes, ``stretch`` has a line with the path of its top.
    """
    log, above = {}, []
    for place, node, path in zip(*(stretch.column(c).to_pylist() for c in ("position", "digest", "path")), strict=True):
        if path is None:
            log[place] = node
        else:
            above = path
    rows = zip(*(nodes.column(c).to_pylist() for c in ("at", "level", "leaves")), strict=True)
    return [[*_siblings(levels, at, level, leaves, log), *above] for at, level, leaves in rows]


def _extend_paths(levels: int, nodes: pa.Table, stretch: pa.Table) -> pa.Table:
    paths = pa.array(_node_paths(levels, nodes, stretch), pa.list_(pa.string()))
    return nodes.select(["tree", "at"]).append_column("path", paths)


def _lowest(logs: Sequence[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest tier's log with the path of every block's top; ``tops`` has ``tree, leaves, path``."""
    above = None
    for tier in reversed(range(len(logs))):
        low, high = (FANOUT ** (levels * t) for t in (tier, tier + 1))
        ends = (F.col("leaves") <= high) & ((F.col("leaves") > low) | F.lit(tier == 0))
        paths = tops.where(ends).select("tree", F.lit(0).cast("long").alias("block"), "path")
        if above is not None:
            paths = paths.unionByName(above.withColumnRenamed("at", "block"))
        stretch = logs[tier].select("tree", "block", "position", "digest").unionByName(paths, allowMissingColumns=True)
        if tier:
            nodes = _going_on(logs[tier - 1], tier, levels)
            above = _with_log(nodes, stretch).applyInArrow(lambda nodes, log: _extend_paths(levels, nodes, log), PATHS)
    return stretch


def _with_log(nodes: DataFrame, stretch: DataFrame):
    """Each block's nodes beside its stretch of the log."""
    return nodes.groupBy("tree", "block").cogroup(stretch.groupBy("tree", "block"))


def fold(node: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf and its path."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        node = join_digests(left, node, right)
    return node


def _prove(levels: int, nodes: pa.Table, stretch: pa.Table) -> pa.Table:
    """Add the proof of every leaf of a block and the root that follows from the digest received."""
    paths = _node_paths(levels, nodes, stretch)
    received = nodes.column("received").to_pylist()
    folded = [fold(node, path) for node, path in zip(received, paths, strict=True)]
    proofs = [join_digests(*path) for path in paths]
    return nodes.append_column("proof", pa.array(proofs, pa.string())).append_column("folded", pa.array(folded, pa.string()))


def verify(rows: DataFrame, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``leaf`` digests and check the ``received`` digest of every row against it.

    ``leaf`` is the :func:`digest` of a row when it was published, ``received``
    that of the row at hand. Rows are in one tree per value of ``group``, NULL
    included, in ascending ``order``; rows with equal ``order`` go by their
    digests. Returns every row with its columns and

    * ``subroot`` and ``root``: the tops of the group's tree and of them all,
    * ``proof_sha256``: the digest of the row's proof, its sibling digests from the leaf up,
    * ``folded_root``: the root that follows from ``received`` and the proof,
    * ``verified``: whether that is the root.

    Columns of these names are replaced. An empty table stays empty. Carry only
    the columns that are needed: all of them are sorted with the digests. A task
    holds 3 to the number of ``levels`` leaves at a time.
    """
    results = ("subroot", "root", "proof_sha256", "folded_root", "verified")
    kept = [c for c in rows.columns if c.lower() not in results]
    own = rows.select(
        F.struct(*kept).alias("own"), F.col(group).alias("group"), F.col(order).alias("order"), "leaf",
        F.coalesce("received", F.lit("")).alias("received"),
    )
    ordered = in_order(own, "group", "order", "leaf", "received")
    spans = runs(ordered, ["group"])
    groups = in_order(spans.select("group").distinct(), "group")
    counted = groups.withColumn("part", part()).join(runs(groups, []), "part")
    trees = materialise(
        counted.select(F.col("group").alias("of"), (F.col("row") - F.col("shift")).alias("tree"), F.col("leaves").alias("trees")),
        "trees",
    )
    starts = spans.join(trees, F.col("group").eqNullSafe(F.col("of"))).select("of", "part", "shift", "leaves", "tree")
    same = (part() == F.col("part")) & F.col("group").eqNullSafe(F.col("of"))
    leaves = ordered.join(starts, same).select(
        "own", "received", F.col("leaf").alias("digest"), "tree", "leaves", (F.col("row") - F.col("shift")).alias("at")
    )

    logs = _build(leaves.select("tree", "leaves", "at", "digest"), levels)
    subroots = _tops(logs).join(trees.select("tree", "trees"), "tree")
    # The subroots in turn are the leaves of one tree, number 0.
    upper = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("trees").alias("leaves"), F.col("tree").alias("at"), "digest"
    )
    last = _build(upper, levels)
    top = _tops(last)
    root = top.first()
    stretch = _lowest(last, top.withColumn("path", F.array().cast("array<string>")), levels)
    nodes = _blocked(upper, levels).withColumn("level", F.lit(0))
    paths = materialise(_with_log(nodes, stretch).applyInArrow(lambda nodes, log: _extend_paths(levels, nodes, log), PATHS), "tree_paths")
    tops = subroots.join(paths.select(F.col("at").alias("tree"), "path"), "tree")

    nodes = _blocked(leaves, levels).withColumn("level", F.lit(0))
    schema = StructType([*nodes.schema.fields, StructField("proof", StringType()), StructField("folded", StringType())])
    proven = _with_log(nodes, _lowest(logs, tops, levels)).applyInArrow(lambda nodes, log: _prove(levels, nodes, log), schema)
    known = subroots.select("tree", F.col("digest").alias("subroot"))
    return proven.join(known, "tree").select(
        "own.*",
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(root["digest"] if root else None)).alias("verified"),
    )
