"""Accounts that repeatedly post the same words at nearly the same time.

One shared wording can be chance, so a pair of accounts is reported only when
it meets on several. Pairs that share accounts form a network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels
from postlens.operators.graph import connected_components
from postlens.operators.wording import worded_posts
from postlens.runtime import materialise

#: Different wordings that a pair of accounts has to meet on.
LEAST_WORDINGS = 2


def _hourly(posts: DataFrame, least: int) -> DataFrame:
    """First and last post per wording, account and UTC hour, of accounts that could be in a pair.

    Those have at least ``least`` wordings that another account has too.
    """
    hours = materialise(
        posts.groupBy("wording", "username", labels.utc_hour("datetime").alias("hour")).agg(
            F.min("datetime").alias("first"), F.max("datetime").alias("last")
        ),
        "wording_hours",
    )
    shared = hours.groupBy("wording").agg(F.min("username").alias("a"), F.max("username").alias("b")).where("a < b")
    common = hours.join(shared.select("wording"), "wording", "left_semi")
    busy = common.select("wording", "username").distinct().groupBy("username").count().where(F.col("count") >= least)
    return common.join(busy.select("username"), "username", "left_semi")


def coordinated_accounts(landed: DataFrame, least: int = LEAST_WORDINGS) -> DataFrame:
    """Pairs of accounts that meet on at least ``least`` wordings, with their network.

    Two accounts meet on a wording when posts of it, one by each, are at most
    60 minutes apart. Posts within one UTC hour always are; for neighbouring
    hours the last post of the earlier and the first of the later decide. So an
    account's posts count once per hour and wording, however many there are.
    ``network`` is the smallest name among all accounts linked through pairs.
    """
    hours = materialise(_hourly(worded_posts(landed), least), "shared_hours")
    hour = F.expr("INTERVAL 1 HOUR")
    earlier = hours.select("wording", "hour", F.col("username").alias("one"), "last")
    # Every row also stands in the hour before its own, to meet the posts there.
    slots = F.explode(F.array(F.col("hour"), F.col("hour") - hour)).alias("slot")
    later = hours.select("wording", slots, F.col("hour").alias("own"), F.col("username").alias("other"), "first")
    near = ((F.col("own") == F.col("hour")) & (F.col("one") < F.col("other"))) | (
        (F.col("own") > F.col("hour")) & (F.col("one") != F.col("other")) & (F.col("first") <= F.col("last") + hour)
    )
    met = earlier.join(later.withColumnRenamed("slot", "hour"), ["wording", "hour"]).where(near)
    pairs = (
        met.select(F.least("one", "other").alias("account_a"), F.greatest("one", "other").alias("account_b"), "wording")
        .distinct()
        .groupBy("account_a", "account_b")
        .agg(F.count(F.lit(1)).alias("wordings"))
    )
    pairs = materialise(pairs.where(F.col("wordings") >= least), "account_pairs")
    edges = pairs.select(F.col("account_a").alias("src"), F.col("account_b").alias("dst"))
    accounts = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    networks = connected_components(accounts, edges).toDF("account_a", "network")
    return pairs.join(networks, "account_a").select("account_a", "account_b", "wordings", "network")
