"""Which sentiment words changed the tone of posts between two periods.

The tone of a period is the mean worth of its uses of sentiment words. A
word's part in it is the summed worth of its own uses over all uses, so the
differences between the periods add up to the whole change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import sentiment
from postlens.operators.sizing import broadcast_if_small
from postlens.runtime import cut_lineage


def worth_of_uses(texts: DataFrame, lexicon: DataFrame, by: str) -> DataFrame:
    """``by, word, worth, uses``: what uses of each polar word contribute to polarity, and how often.

    What a use is worth depends on the two tokens before it, so equal contexts
    are counted before they are looked up, whatever the lexicon's size.
    """
    tokens = texts.select(by, sentiment.tokens("twitter_text").alias("tokens"))
    contexts = F.transform(
        "tokens",
        lambda word, i: F.struct(
            word.alias("word"), F.get("tokens", i - 1).alias("previous"), F.get("tokens", i - 2).alias("earlier")
        ),
    )
    # The outer form keeps Spark from also testing the array's size below, token by token.
    uses = tokens.select(by, F.explode_outer(contexts).alias("use")).select(by, "use.*")
    entries = lexicon.select("word", F.struct("kind", F.col("weight").cast("int").alias("weight")).alias("entry"))
    polar = entries.where("entry.kind = 'polar' and entry.weight is not null")
    counted = (
        uses.join(broadcast_if_small(polar.select("word")), "word", "left_semi")
        .groupBy(by, "word", "previous", "earlier")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    known = counted.join(broadcast_if_small(polar), "word")
    for place in ("previous", "earlier"):
        known = known.join(broadcast_if_small(entries.toDF(place, f"{place}_entry")), place, "left")
    worth = sentiment.contribution(F.col("entry"), F.col("previous_entry"), F.col("earlier_entry"))
    return known.select(by, "word", worth.alias("worth"), "uses").where("worth is not null")


def sentiment_word_shift(core: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per polar word of the core mart: its uses and its part in the tone before and after the election.

    ``shift`` is the later part minus the earlier one. A period without any use
    has the part 0 for every word.
    """
    uses = worth_of_uses(core, lexicon, "before_presidential_election")
    before = F.col("before_presidential_election") == "Yes"
    sides = {"before": before, "after": ~before}
    totals = [
        total
        for side, chosen in sides.items()
        for total in (
            F.sum(F.when(chosen, F.col("uses")).otherwise(0)).alias(f"uses_{side}"),
            F.sum(F.when(chosen, F.col("uses") * F.col("worth")).otherwise(0)).alias(f"worth_{side}"),
        )
    ]
    words = cut_lineage(uses.groupBy("word").agg(*totals))
    whole = words.agg(*[F.sum(f"uses_{side}").alias(side) for side in sides]).first()

    def part(side: str):
        return F.col(f"worth_{side}") / F.lit(float(sentiment.SCALE) * (whole[side] or 1))

    return words.select(
        "word",
        "uses_before",
        "uses_after",
        part("before").alias("part_before"),
        part("after").alias("part_after"),
        (part("after") - part("before")).alias("shift"),
    )
