"""Sentiment scores for unlisted words, from the company they keep.

Words and texts form a graph. A listed word keeps its weight. Any other word
scores half the mean of its texts, and a text scores the mean of its words, so
scores also spread through unlisted words, halved at every step.

These conditions are linear equations with one solution. They are solved by
Chebyshev iteration: a step from word to text and back has eigenvalues between
0 and 1, so those of the equations lie between 0.5 and 1, and every round
makes the error about six times smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.graph import RoundStore
from postlens.operators.sizing import broadcast_if_small
from postlens.operators.wording import WORD_OR_CONTRACTION, find_words
from postlens.runtime import cut_lineage, materialise

KEPT = 0.5
TOLERANCE = 1e-9
MAX_ROUNDS = 100


def _walk(links: DataFrame, words: DataFrame, value: Column) -> DataFrame:
    """``word, walked``: the mean over a word's texts of the mean ``value`` of their words."""
    values = broadcast_if_small(words.select("word", value.alias("value")))
    texts = links.join(values, "word").groupBy("text").agg(F.avg("value").alias("mean"), F.collect_list("word").alias("words"))
    return texts.select("mean", F.explode("words").alias("word")).groupBy("word").agg(F.avg("mean").alias("walked"))


def spread_scores(landed: DataFrame, lexicon: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``word, texts, score`` of every word of landed posts that the lexicon lacks.

    Equal cleaned texts count once. Scores are within ``tolerance`` of the exact
    solution; words that no chain of texts links to a listed word score 0.
    """
    cleaned = landed.where("twitter_text is not null").select(text.clean_text("twitter_text").alias("cleaned")).distinct()
    words_of = F.array_distinct(find_words(F.col("cleaned"), WORD_OR_CONTRACTION))
    # Written before they are dealt to buckets, so that the texts keep their numbers.
    texts = materialise(cleaned.select(F.monotonically_increasing_id().alias("text"), words_of.alias("words")), "texts")
    store = RoundStore(landed.sparkSession, bucketed=True)
    texts = store.keep(texts.repartition(store.buckets, "text"), "text")
    links = texts.select("text", F.explode("words").alias("word"))
    weights = lexicon.where("kind = 'polar' and weight is not null").select("word", (F.col("weight") / 100).alias("weight"))
    words = cut_lineage(links.groupBy("word").agg(F.count(F.lit(1)).alias("texts")).join(weights, "word", "left"))

    free = F.col("weight").isNull()
    centre, reach = 1 - KEPT / 2, KEPT / 2
    ratio = reach / centre
    first = F.when(free, KEPT * F.col("walked")).otherwise(0.0)
    state = words.join(_walk(links, words, F.coalesce("weight", F.lit(0.0))), "word").select(
        "word", "weight", "texts", F.lit(0.0).alias("score"), first.alias("rest"), (first / centre).alias("step")
    )
    state = cut_lineage(state)
    for _ in range(MAX_ROUNDS):
        # An error is at most twice what is left of the equations.
        if (state.agg(F.max(F.abs("rest"))).first()[0] or 0.0) * 2 <= tolerance:
            break
        following = 1 / (2 * centre / reach - ratio)
        rest = F.when(free, F.col("rest") - F.col("step") + KEPT * F.col("walked")).otherwise(0.0)
        state = cut_lineage(
            state.join(_walk(links, state, F.col("step")), "word").select(
                "word", "weight", "texts", (F.col("score") + F.col("step")).alias("score"), rest.alias("rest"),
                (following * ratio * F.col("step") + 2 * following / reach * rest).alias("step"),
            )
        )
        ratio = following
    else:
        raise RuntimeError(f"scores still change after {MAX_ROUNDS} rounds")
    return state.join(lexicon.select("word"), "word", "left_anti").select("word", "texts", "score")
