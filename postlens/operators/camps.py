"""Camps: groups of accounts that mention each other more than chance would have it.

Accounts are split so that the modularity of the mention graph is high: the share of
mentions inside camps, less what would fall inside if the same accounts mentioned each
other at random. Every account starts alone and moves to the neighbouring camp that
raises modularity most. When no move helps, each camp becomes one node and the camps
themselves are merged in the same way, until nothing changes.

All accounts are judged at once, one job per round. Two neighbours that swap places
forever are kept apart by letting a changing half of the accounts move in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels, sentiment, text
from postlens.runtime import materialise

MAX_ROUNDS = 5
MAX_LEVELS = 5
#: Rounds of a level end when no more than this share of nodes would still move.
SETTLED = 0.05
LEAST_GAIN = 1e-9


def _move(links: DataFrame, nodes: DataFrame, total: float, turn: int) -> DataFrame:
    """One round of moves: ``node, degree, camp`` and whether the node would like to ``move``.

    Joining a camp gains the links into it, less the links expected there by chance.
    """
    sizes = nodes.groupBy("camp").agg(F.sum("degree").alias("size"))
    neighbours = links.where("src <> dst").join(nodes.select(F.col("node").alias("dst"), "camp"), "dst")
    # Every node may also stay where it is, with or without links there.
    stay = nodes.select(F.col("node").alias("src"), "camp", F.lit(0.0).alias("weight"))
    inside = neighbours.select("src", "camp", "weight").union(stay).groupBy("src", "camp").agg(F.sum("weight").alias("inside"))
    own = nodes.select(F.col("node").alias("src"), "degree", F.col("camp").alias("own"))
    offers = inside.join(sizes, "camp").join(own, "src")
    others = F.col("size") - F.when(F.col("camp") == F.col("own"), F.col("degree")).otherwise(0.0)
    gain = F.col("inside") - F.col("degree") * others / F.lit(total)
    best = offers.groupBy(F.col("src").alias("node"), "degree", "own").agg(
        F.min(F.struct((-gain).alias("loss"), F.col("camp"))).alias("best"),
        F.max(F.when(F.col("camp") == F.col("own"), gain)).alias("staying"),
    )
    wants = (F.col("best.camp") != F.col("own")) & (-F.col("best.loss") > F.col("staying") + LEAST_GAIN)
    may = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select(
        "node", "degree", F.when(wants & may, F.col("best.camp")).otherwise(F.col("own")).alias("camp"), wants.alias("move")
    )


def find_camps(edges: DataFrame) -> DataFrame:
    """The camp of every account in weighted edges (``src, dst, weight``), as ``handle, camp``.

    Links count the same in both directions. A camp is named after one of its
    accounts. The result is a local optimum, the same in every run.
    """
    forth = edges.select("src", "dst", F.col("weight").cast("double").alias("weight"))
    back = forth.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    links = materialise(forth.union(back).groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    total = links.agg(F.sum("weight")).first()[0] or 1.0
    members = links.select(F.col("src").alias("handle"), F.col("src").alias("camp")).distinct()
    for _ in range(MAX_LEVELS):
        nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree"))
        nodes = materialise(nodes.withColumn("camp", F.col("node")))
        merged = False
        for turn in range(MAX_ROUNDS):
            nodes = materialise(_move(links, nodes.drop("move"), total, turn))
            restless = nodes.agg(F.avg(F.col("move").cast("int"))).first()[0] or 0.0
            merged |= restless > 0
            if restless <= SETTLED:
                break
        if not merged:
            break
        moved = nodes.select(F.col("node").alias("camp"), F.col("camp").alias("joined"))
        members = materialise(members.join(moved, "camp").select("handle", F.col("joined").alias("camp")))
        ends = links.join(moved.withColumnRenamed("camp", "src").withColumnRenamed("joined", "a"), "src")
        ends = ends.join(moved.withColumnRenamed("camp", "dst").withColumnRenamed("joined", "b"), "dst")
        links = materialise(
            ends.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight"))
        )
    return members


def camp_report(landed: DataFrame, edges: DataFrame, camps: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per camp: its accounts, how much it keeps to itself, and its sentiment around the election.

    ``inner_share`` is the share of its accounts' mentions that stay in the camp.
    Posts landed more than once count once. Shares without posts are NULL.
    """
    posts = landed.where("username is not null and datetime is not null").select("username", "datetime", "twitter_text")
    cleaned = posts.distinct().withColumn("cleaned", text.clean_text("twitter_text"))
    scored = sentiment.with_sentiment_code(cleaned, "cleaned", lexicon)
    before = labels.election_period("datetime") == "Yes"
    code = F.col("tweet_sentiment")
    counts = {
        f"{name}_{side}": F.count_if(when & wanted)
        for side, when in (("before", before), ("after", ~before))
        for name, wanted in (("posts", F.lit(True)), ("positive", code == 1), ("negative", code == -1))
    }
    # Authors are counted first, so that a busy one costs one row in the join.
    talk = scored.groupBy(F.col("username").alias("handle")).agg(*[c.alias(n) for n, c in counts.items()])
    other = camps.select(F.col("handle").alias("dst"), F.col("camp").alias("other"))
    mentions = edges.join(camps.withColumnRenamed("handle", "src"), "src").join(other, "dst")
    inner = mentions.groupBy("camp").agg(
        (F.sum(F.when(F.col("camp") == F.col("other"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("inner_share")
    )
    members = camps.join(talk, "handle", "left").groupBy("camp").agg(
        F.count(F.lit(1)).alias("accounts"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts]
    )

    def share(name: str, side: str):
        return F.try_divide(F.col(f"{name}_{side}"), F.col(f"posts_{side}")).alias(f"{name}_share_{side}")

    return members.join(inner, "camp", "left").select(
        "camp", "accounts", "inner_share",
        *[c for s in ("before", "after") for c in (F.col(f"posts_{s}"), share("positive", s), share("negative", s))],
    )
