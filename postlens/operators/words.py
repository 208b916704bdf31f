"""Word tokens, stop-word removal, counts and top-k word reports.

Tokens are pieces of the text split on U+0020 only and lower-cased, so
punctuation, tabs and newlines stay inside tokens (``inec,`` is not ``inec``).
Counting aggregates before the stop-word anti-join: partial aggregation
collapses every word within a map task first, and the anti-join then runs on
the vocabulary instead of on every token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.sizing import broadcast_if_small
from postlens.operators.topn import rank_within_groups

TOP_K = 20


def tokenize(df: DataFrame, text_col: str = "twitter_text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token, empty tokens included; NULL text yields no rows."""
    return df.select(*keep, F.explode(text.split_words(text_col)).alias("word"))


def _stop_list(stop_words: DataFrame) -> DataFrame:
    return broadcast_if_small(stop_words.select("word").where(F.col("word").isNotNull()).distinct())


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop empty tokens and tokens equal to a stop-word entry (exact match)."""
    kept = tokens.where(F.col("word") != "")
    return kept.join(_stop_list(stop_words), "word", "left_anti")


def word_counts(
    tokens: DataFrame, stop_words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Occurrences of each non-stop word, optionally per group."""
    counts = (
        tokens.where(F.col("word") != "")
        .groupBy(*by, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.join(_stop_list(stop_words), "word", "left_anti").select(*by, "word", "count")


def top_words(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest counts, ties by word in code-point order."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def top_words_by(counts: DataFrame, group: str, k: int = TOP_K) -> DataFrame:
    """The k highest counts within each group, ranked 1..k."""
    order = [F.col("count").desc(), F.col("word").asc()]
    ranked = rank_within_groups(counts, [group], order, k, "rank")
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "count")
