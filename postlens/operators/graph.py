"""The mention graph: who mentions whom, ranked and grouped.

Edges go from a post's author to every handle the post mentions ('@' plus
ASCII letters, digits and underscores, case-sensitive), weighted by how often
that happens; self-mentions are ignored. Both algorithms iterate as plain
DataFrame joins and aggregates: each step is one join of the current node
values with the edges and one grouped aggregate, pre-combined per task so a
heavily mentioned account costs one partial row per task. Every iteration is
materialised in the shared checkpoint folder, which bounds the plan and lets a
lost executor be recovered from the last iteration instead of the first.
Only scalars (node count, dangling mass, change) reach the driver.

PageRank keeps its link table in place across rounds. Up to
``MAX_BROADCAST_NODES`` nodes and ``MAX_BROADCAST_HANDLE_BYTES`` of handles
(both measured exactly before the first round) the ranks are broadcast into
the link join. Beyond it, links and
ranks are written as tables bucketed by node with as many buckets as shuffle
partitions: the link join then reads matching buckets side by side, and the
only shuffle of a round is that of the pre-aggregated incoming rank sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.runtime import cut_lineage, unique_name, workspace
from postlens.sources.catalog import ensure_namespace

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 1_000

# Node values are broadcast only for graphs with at most this many nodes whose
# handles total at most this many bytes (each row adds a few dozen more).
MAX_BROADCAST_NODES = 1_000_000
MAX_BROADCAST_HANDLE_BYTES = 64 * 1024 * 1024


def _fits_broadcast(nodes: DataFrame, max_nodes: int) -> tuple[int, bool]:
    """Node count, and whether per-node values may be broadcast (one aggregate)."""
    row = nodes.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("node")).alias("bytes")
    ).first()
    n, size = row["n"], row["bytes"] or 0
    return n, n <= max_nodes and size <= MAX_BROADCAST_HANDLE_BYTES


def mention_edges(landed: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight) from authors to the handles they mention."""
    posts = landed.where(F.col("username").isNotNull() & F.col("twitter_text").isNotNull())
    mentions = posts.select(
        F.col("username").alias("src"),
        F.explode(text.mentioned_handles("twitter_text")).alias("dst"),
    ).where(F.col("src") != F.col("dst"))
    return mentions.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


class RoundStore:
    """Where iterative jobs keep their rounds: checkpoints, or tables bucketed by a key."""

    def __init__(self, spark: SparkSession, bucketed: bool):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.namespace = None
        if bucketed:
            self.namespace = unique_name("postlens_rank")
            ensure_namespace(spark, self.namespace, workspace(spark, self.namespace))
        self.count = 0

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Materialise ``df``; in a bucketed store, bucketed by ``key``."""
        if self.namespace is None:
            return cut_lineage(df)
        self.count += 1
        table = f"{self.namespace}.round_{self.count}"
        df.write.format("parquet").bucketBy(self.buckets, key).saveAsTable(table)
        return self.spark.table(table)


def next_ranks(
    ranks: DataFrame,
    links: DataFrame,
    base: float,
    damping: float,
    spread: float,
    broadcast_ranks: bool = False,
) -> DataFrame:
    """One PageRank round: (node, dangling, previous, rank) from (node, dangling, rank).

    Each node sends ``rank * share`` along its links; the sums per receiving
    node, pre-aggregated per task, are the round's only shuffle when ranks
    and links are co-partitioned by node, or when the ranks are broadcast.
    """
    sources = ranks.select(F.col("node").alias("src"), "rank")
    if broadcast_ranks:
        sources = F.broadcast(sources)
    incoming = (
        sources.join(links, "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
    )
    return ranks.join(incoming, "node", "left").select(
        "node",
        "dangling",
        F.col("rank").alias("previous"),
        (
            F.lit(base)
            + F.lit(damping) * (F.coalesce(F.col("incoming"), F.lit(0.0)) + F.lit(spread))
        ).alias("rank"),
    )


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    extra_nodes: DataFrame | None = None,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """PageRank over weighted edges; dangling nodes spread their rank evenly.

    Nodes are the endpoints of the edges, plus the ``node`` column of
    ``extra_nodes`` when given (for example every author, mentioning or not).
    Iterates until the total absolute change of the ranks is below
    ``tolerance``, and raises ``RuntimeError`` if ``max_iterations`` rounds do
    not get there. Returns (handle, rank).

    The edges are materialised once up front: the node list, the out-weights
    and the link shares all read them, and recomputing them would repeat the
    text scan behind them.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    endpoints = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if extra_nodes is not None:
        endpoints = endpoints.union(extra_nodes.select("node").where(F.col("node").isNotNull()))
    nodes = cut_lineage(
        endpoints.distinct()
        .join(out_weight.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("out_weight").isNull().alias("dangling"))
    )
    n, small = _fits_broadcast(nodes, max_broadcast_nodes)
    if n == 0:
        return nodes.select(F.col("node").alias("handle"), F.lit(0.0).alias("rank"))
    store = RoundStore(spark, bucketed=not small)
    links = store.keep(
        edges.join(out_weight, "src").select(
            "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")
        ),
        "src",
    )
    ranks = store.keep(nodes.withColumn("rank", F.lit(1.0 / n)), "node")
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        updated = store.keep(
            next_ranks(ranks, links, base, damping, dangling_mass / n, broadcast_ranks=small),
            "node",
        )
        stats = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = updated.drop("previous")
        dangling_mass = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} rounds")
    return ranks.select(F.col("node").alias("handle"), "rank")


def undirected_nodes(landed: DataFrame, edges: DataFrame) -> DataFrame:
    """Every non-NULL author and every mentioned handle."""
    authors = landed.where(F.col("username").isNotNull()).select(F.col("username").alias("node"))
    return authors.union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    max_iterations: int = 1_000,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Minimum-label propagation with pointer jumping. Each round a node first
    takes the smallest label among itself and its neighbours, then the label of
    that label (labels are always nodes of the same component). Jumping
    shortens long chains geometrically, so rounds grow with the logarithm of
    the component diameter rather than the diameter itself. It stops when no
    label changes.

    The stepped labels are materialised before the jump, which reads them
    twice, so a round never recomputes its edge join. Up to
    ``max_broadcast_nodes`` nodes the labels are broadcast into both joins:
    the edge table then stays in place, and the jump, whose key is shared by
    a whole component once it has converged, cannot skew. Larger graphs use
    shuffle joins, where adaptive execution splits skewed partitions.
    """
    pairs = edges.select("src", "dst")
    both = cut_lineage(
        pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    _, small = _fits_broadcast(labels, max_broadcast_nodes)

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    for _ in range(max_iterations):
        offered = (
            side(labels.select(F.col("node").alias("src"), "label"))
            .join(both, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offered"))
        )
        stepped = cut_lineage(
            labels.join(offered, "node", "left").select(
                "node",
                F.col("label").alias("previous"),
                F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
            )
        )
        parents = side(stepped.select(F.col("node").alias("label"), F.col("label").alias("parent_label")))
        updated = cut_lineage(
            stepped.join(parents, "label", "left").select(
                "node",
                F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"),
                "previous",
            )
        )
        changed = updated.where(F.col("label") < F.col("previous")).limit(1).count()
        labels = updated.drop("previous")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iterations} rounds")
    return labels.select(F.col("node").alias("handle"), F.col("label").alias("community"))
