"""Exact top-n per group that stays balanced when one group is huge.

A plain ``row_number() over (partition by g order by ...)`` sends every row of
a group to one task. When one group holds a large share of the data, that task
sorts it alone. Here the group is first split by a salt, a hash of the whole
row: each (group, salt) slice keeps its own top n, and only those candidates,
at most ``n * salt_buckets`` per group, meet in the final ranking. The union of
the slices' top n always contains the group's top n, so the answer is exact.

Spark inserts a partial per-partition limit before each shuffle when n is at
most ``spark.sql.optimizer.windowGroupLimitThreshold``, which shrinks both
shuffles further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols``, with their rank.

    Rows tied on every order column are interchangeable at the cut.
    """
    if n <= 0:
        return df.withColumn(rank_col, F.lit(0)).where(F.lit(False))
    groups = [F.col(g) if isinstance(g, str) else g for g in group_cols]
    salt = "__topn_salt"
    stage = df
    if salt_buckets > 1:
        salted = df.withColumn(
            salt, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        )
        local = Window.partitionBy(*groups, F.col(salt)).orderBy(*order_cols)
        stage = (
            salted.withColumn(rank_col, F.row_number().over(local))
            .where(F.col(rank_col) <= n)
            .drop(rank_col, salt)
        )
    final = Window.partitionBy(*groups).orderBy(*order_cols)
    return stage.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[Column],
    n: int,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """At most n rows per group, the first n in ``order_cols`` order."""
    rank = "__topn_rank"
    return rank_within_groups(df, group_cols, order_cols, n, rank, salt_buckets).drop(rank)


def nth_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[Column],
    nth: int,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """The nth row of each group in ``order_cols`` order; groups with fewer give none."""
    rank = "__topn_rank"
    ranked = rank_within_groups(df, group_cols, order_cols, nth, rank, salt_buckets)
    return ranked.where(F.col(rank) == nth).drop(rank)
