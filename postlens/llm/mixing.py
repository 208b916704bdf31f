"""Mix overlapping sources to target weights, repeating documents where needed.

A document may belong to several sources. Documents with the same memberships
are interchangeable for the mix, so they are summed per membership pattern.
A min-cost flow over that small table routes each pattern's words to the
sources' quotas. Every further copy of a pattern's words costs more than the
last, so nothing is repeated while fresh words are to be had. Within a pattern,
documents are then taken in a seeded random order until its share is reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.texts import word_count
from postlens.runtime import materialise

PATTERN_TYPE = "array<string>"
SLICE_BITS = 12


def quotas(
    sizes: Mapping[str | None, int], weights: Sequence[int], share: float, most: float
) -> dict[str | None, float]:
    """Words wanted from each source: ``share`` of all words, dealt by weight.

    Sources in code point order, None last, take the weights in turn. No
    source is asked for more than ``most`` times its size; what it cannot give
    is dealt again among the others by weight until nobody is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    limit = {s: most * sizes[s] for s in order}
    left, open_ = share * sum(sizes.values()), set(order)
    target = dict.fromkeys(order, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > limit[s]}
        for s in full or open_:
            target[s] = float(limit[s]) if full else weight[s] * unit
            left -= target[s]
        open_ -= full or open_
    return target


def route(
    patterns: Sequence[tuple[tuple[str | None, ...], int]],
    wanted: Mapping[str | None, int],
    copies: int,
) -> list[int]:
    """Words to take from each pattern so that the sources' quotas are met at least cost.

    The n-th copy of a word costs n - 1. Augments along cheapest paths in the
    residual network, which reaches the largest total at the least cost.
    """
    sources = {s: 2 + len(patterns) + i for i, s in enumerate(wanted)}
    graph: list[list[int]] = [[] for _ in range(2 + len(patterns) + len(sources))]
    arcs: list[list[int]] = []  # [head, room, cost]; an arc's reverse is its index ^ 1

    def arc(tail: int, head: int, room: int, cost: int) -> None:
        for a, b, c, d in ((tail, head, room, cost), (head, tail, 0, -cost)):
            graph[a].append(len(arcs))
            arcs.append([b, c, d])

    for i, (members, size) in enumerate(patterns):
        for n in range(copies):
            arc(0, 2 + i, size, n)
        for s in members:
            arc(2 + i, sources[s], copies * size, 0)
    for s, quota in wanted.items():
        arc(sources[s], 1, quota, 0)
    while True:
        cost, via, queue, queued = {0: 0}, {}, deque([0]), {0}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for k in graph[node]:
                head, room, price = arcs[k]
                if room and cost[node] + price < cost.get(head, 1 << 60):
                    cost[head], via[head] = cost[node] + price, k
                    if head not in queued:
                        queue.append(head)
                        queued.add(head)
        if 1 not in cost:
            break
        path, node = [], 1
        while node:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        room = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= room
            arcs[k ^ 1][1] += room
    taken = [0] * len(patterns)
    for k in graph[0]:
        taken[arcs[k][0] - 2] += arcs[k ^ 1][1]
    return taken


class Mix:
    """A planned mix of ``docs``.

    ``memberships`` is a column with the array of sources of a document. A
    NULL source is a source of its own. ``weights``, ``share``, ``most`` set
    the quotas (see :func:`quotas`); ``seed`` fixes the random order. The same
    documents and seed give the same mix, whatever their partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        memberships: Column,
        weights: Sequence[int] = (5, 2, 1),
        share: float = 1.5,
        most: int = 2,
        seed: int = 0,
    ):
        self.pattern = F.array_sort(F.array_distinct(memberships)).cast(PATTERN_TYPE)
        self.order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
        self.sized = materialise(
            docs.select(
                "doc_id",
                self.pattern.alias("pattern"),
                word_count("text").alias("size"),
                self.order.alias("order"),
            ),
            "sized",
        )
        rows = self.sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
        patterns = [(tuple(r["pattern"]), r["size"]) for r in rows]
        self.sizes: dict[str | None, int] = {}
        for members, size in patterns:
            for s in members:
                self.sizes[s] = self.sizes.get(s, 0) + size
        self.targets = quotas(self.sizes, weights, share, most)
        taken = route(patterns, {s: round(t) for s, t in self.targets.items()}, most)
        self.plan = self._plan(
            [
                (list(members), *divmod(words, max(size, 1)))
                for (members, size), words in zip(patterns, taken, strict=True)
            ]
        )

    def _plan(self, shares: list[tuple[list[str | None], int, int]]) -> DataFrame:
        """Per pattern: full ``copies`` of all, and where the last, partial copy ends.

        Documents before ``cut`` in the random order get one more copy. Those
        at the cut, normally one, share the ``rest`` left for them out of
        ``at_cut`` words. Sums over slices of the order find the slice that
        holds the cut, and only that slice's documents are ranked.
        """
        plan = self.sized.sparkSession.createDataFrame(
            shares, f"pattern {PATTERN_TYPE}, copies long, partial long"
        )
        placed = self.sized.withColumn("slice", F.shiftright("order", 63 - SLICE_BITS))
        running = Window.partitionBy("pattern")
        slices = (
            placed.groupBy("pattern", "slice")
            .agg(F.sum("size").alias("size"))
            .withColumn("through", F.sum("size").over(running.orderBy("slice")))
            .withColumn("before", F.col("through") - F.col("size"))
            .join(F.broadcast(plan), "pattern")
            .where("before <= partial and partial < through")
            .select("pattern", "slice", "partial", "before")
        )
        cuts = (
            placed.join(F.broadcast(slices), ["pattern", "slice"])
            .groupBy("pattern", "order", "partial", "before")
            .agg(F.sum("size").alias("at_cut"))
            .withColumn("through", F.col("before") + F.sum("at_cut").over(running.orderBy("order")))
            .withColumn("rest", F.col("partial") - F.col("through") + F.col("at_cut"))
            .where("rest >= 0 and partial < through")
            .select("pattern", F.col("order").alias("cut"), "rest", "at_cut")
        )
        return materialise(plan.join(cuts, "pattern", "left"), "mix_plan")

    def taken(self) -> DataFrame:
        """``doc_id, pattern, size, taken``: the words the mix takes of every document.

        At most one document per pattern is taken in part; ``taken`` counts
        repeats and is 0 for a document left out.
        """
        extra = (
            F.when(F.col("order") < F.col("cut"), F.col("size"))
            .when(F.col("order") == F.col("cut"), F.expr("size * rest div at_cut"))
            .otherwise(0)
        )
        return self.sized.join(F.broadcast(self.plan), "pattern").select(
            "doc_id", "pattern", "size", (F.col("copies") * F.col("size") + extra).alias("taken")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed documents, one row per copy, whole, with their own columns.

        The document at a pattern's cut gets its last copy if at least half of
        it is due. Documents without words have nothing to take and stay out.
        """
        more = (F.col("order") < F.col("cut")) | (
            (F.col("order") == F.col("cut")) & (2 * F.col("rest") >= F.col("at_cut"))
        )
        times = F.col("copies") + F.coalesce(more, F.lit(False)).cast("long")
        rows = docs.where(word_count("text") > 0).select(
            F.struct("*").alias("row"), self.pattern.alias("pattern"), self.order.alias("order")
        )
        return (
            rows.join(F.broadcast(self.plan), "pattern")
            .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select("row.*")
        )
