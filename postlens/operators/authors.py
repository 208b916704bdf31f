"""Author influence: a mean following-to-followers ratio over all history.

An author's label is the mean of the per-post influencer index over every
stored row of that author, repeats and undated rows included, and is below
one for an influencer. The mean is computed with a grouped aggregate, which
Spark pre-aggregates inside each map task, so one prolific author costs one
partial row per task rather than a single oversized group. The labels then
join back to the posts; adaptive execution broadcasts the (one row per author)
side when it is small. When it is not, the posts of a busy author are dealt over
several slices, each of which gets the author's label, so that no task holds
them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels

# Posts of one author, about, that a task labels together.
SLICE_POSTS = 100_000
# Slices of busy authors that make up an evenly filled partition.
SLICES_PER_PARTITION = 4


def with_influencer_index(
    posts: DataFrame, min_followers: int = labels.MIN_FOLLOWERS
) -> DataFrame:
    """Add the per-post ``influencer_index``."""
    return posts.withColumn(
        "influencer_index",
        labels.influencer_index("number_of_followers", "number_of_following", min_followers),
    )


def author_influence(posts: DataFrame, min_followers: int = labels.MIN_FOLLOWERS) -> DataFrame:
    """One row per non-NULL username: mean index and Influencer label."""
    index = labels.influencer_index("number_of_followers", "number_of_following", min_followers)
    means = (
        posts.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.avg(index).alias("average_influencer_index"))
    )
    return means.withColumn(
        "user_is_influencer", labels.influencer_label("average_influencer_index")
    )


def join_author_labels(
    posts: DataFrame, authors: DataFrame, slice_posts: int = SLICE_POSTS, together: Sequence[str] = ()
) -> DataFrame:
    """Attach ``user_is_influencer`` by exact username; NULL usernames drop out.

    With columns in ``together``, an author's posts that are equal in them get the
    same ``author_slice``, which is then kept. Posts are shuffled by ``username``
    and ``author_slice``, so grouping by both and more needs no further shuffle.
    """
    named = posts.where(F.col("username").isNotNull())
    counts = named.groupBy(F.col("username").alias("_busy")).agg(F.count(F.lit(1)).alias("_posts"))
    most = F.lit(slice_posts)
    if together:
        # Adaptive execution can't split partitions that are grouped in place, so slices
        # are also kept to a part of an even partition.
        parts = SLICES_PER_PARTITION * int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = counts.crossJoin(F.broadcast(counts.agg(F.sum("_posts").alias("_all"))))
        most = F.least(most, F.ceil(F.col("_all") / parts))
    # At most one author per slice's worth of rows is busy, so few are broadcast.
    busy = counts.select("_busy", F.ceil(F.col("_posts") / most).alias("_slices")).where("_slices > 1")
    slices = F.coalesce("_slices", F.lit(1))
    known = (
        authors.select(F.col("username").alias("_author"), "user_is_influencer")
        .join(F.broadcast(busy), F.col("_author") == F.col("_busy"), "left")
        .select("_author", "user_is_influencer", F.explode(F.sequence(F.lit(0), slices - 1)).alias("_part"))
    )
    dealt = posts.join(F.broadcast(busy), F.col("username") == F.col("_busy"), "left").select(
        *posts.columns, F.pmod(F.xxhash64(*(together or posts.columns)), slices).alias("author_slice")
    )
    same = (F.col("username") == F.col("_author")) & (F.col("author_slice") == F.col("_part"))
    if not together:
        return dealt.join(known, same).select(*posts.columns, "user_is_influencer")
    # The posts are to be grouped in place: hashing the few short author rows spares sorting them.
    return dealt.join(known.hint("shuffle_hash"), same).select(*posts.columns, "user_is_influencer", "author_slice")


def label_changes(
    landed: DataFrame, day, min_followers: int = labels.MIN_FOLLOWERS
) -> DataFrame:
    """Authors whose label differs between batches before ``day`` and up to it.

    One aggregate computes both histories at once: rows dated before the day
    feed the 'before' mean and every row up to the day feeds the 'after' mean.
    An author first seen on the day has no 'before' label.
    """
    index = labels.influencer_index("number_of_followers", "number_of_following", min_followers)
    batch = F.col("batch_date")
    before = batch < F.lit(day)
    upto = landed.where(F.col("username").isNotNull() & (batch <= F.lit(day)))
    agg = upto.groupBy("username").agg(
        F.avg(F.when(before, index)).alias("mean_before"),
        F.avg(index).alias("mean_after"),
        F.count_if(before).alias("rows_before"),
    )
    label_before = F.when(
        F.col("rows_before") > 0, labels.influencer_label("mean_before")
    )
    out = agg.select(
        "username",
        label_before.alias("label_before"),
        labels.influencer_label("mean_after").alias("label_after"),
        "mean_before",
        "mean_after",
    )
    return out.where(~F.col("label_before").eqNullSafe(F.col("label_after")))


def author_activity(posts: DataFrame, min_followers: int = labels.MIN_FOLLOWERS) -> DataFrame:
    """Per author and UTC day of post: posts, mean sentiment code and mean influence index.

    Undated rows and rows without an author are skipped. Sentiment codes are
    read as integers; NULL codes are left out of the mean.
    """
    dated = posts.where(F.col("username").isNotNull() & F.col("datetime").isNotNull())
    return dated.groupBy("username", labels.utc_day("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.col("tweet_sentiment").cast("long")).alias("mean_sentiment"),
        F.avg(labels.influencer_index(min_followers=min_followers)).alias("mean_influencer_index"),
    )
