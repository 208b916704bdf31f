"""Quality filtering by weak supervision: many rough rules, one learned verdict.

Each rule looks at a few counts of a document and votes good (1), bad (-1) or
abstains (0). No rule has to be right on its own. Expectation-maximisation
estimates from all documents, without labels, how often each rule votes each
way on good and on bad documents. A document's verdict is the posterior
probability that it is good, given all of its votes.

The texts are read once. Documents with the same votes are indistinguishable
to the model, so they are counted per vote pattern, and every round of the
estimation reads that small table (at most three to the number of rules).
Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.texts import BLANKS, words
from postlens.runtime import materialise

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
VOTES = (-1, 0, 1)

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of ``COUNTS`` as longs; all are 0 for a NULL or blank text.

    ``word_chars`` are the characters in words, ``n_symbols`` markup-like
    characters, ``n_capitals`` upper-case letters, ``n_lines`` lines with a
    word and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` are the words lying in a window of five words that the
    text holds twice or more. Input columns with these names are replaced.

    Most texts repeat no window, which one pass over the window hashes shows.
    Only for the others are windows sorted with their positions: equal
    neighbours mark the repeated ones, and each of those covers the words up
    to the next one, five at most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def matching(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    split = docs.withColumns({"_words": words("text"), "_lines": lines})
    hashed = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": matching(f"{SYMBOLS}+"),
            "n_capitals": matching(r"\p{Lu}+"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda x: F.xxhash64(x)),
        }
    ).drop("_words", "_lines")
    starts = F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    windows = F.transform(
        starts, lambda x, i: F.xxhash64(x, *[F.get("_hashes", i + k) for k in range(1, WINDOW)])
    )
    windowed = hashed.withColumn("_windows", windows).drop("_hashes")
    placed = F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    )
    sorted_ = windowed.withColumn(
        "_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)
    ).drop("_windows")
    twins = F.filter(
        "_placed",
        lambda x, i: (x["hash"] == F.get("_placed", i - 1)["hash"])
        | (x["hash"] == F.get("_placed", i + 1)["hash"]),
    )
    covered = F.aggregate(
        F.array_sort(F.transform(twins, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, at: F.struct(
            (s["n"] + F.least(at - s["last"], F.lit(WINDOW))).alias("n"), at.alias("last")
        ),
        lambda s: s["n"],
    )
    repeats = F.coalesce(covered, F.lit(0)).cast("long")
    return sorted_.withColumn("n_repeat_words", repeats).drop("_placed")


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of :func:`with_counts`, by name.

    Five rules each know one flaw and vote bad or abstain. Three know one
    side of ordinary prose and vote good or abstain. A document with a single
    flaw thus lacks a good vote instead of being outvoted by the rules that
    look for other flaws.
    """
    n, chars = F.col("n_words"), F.col("word_chars")
    symbols, capitals = F.col("n_symbols"), F.col("n_capitals")
    repeats, copies = F.col("n_repeat_words"), F.col("n_dup_lines")
    flaws = {
        "marked_up": symbols * 20 > chars,
        "shouting": capitals * 2 > chars,
        "repetitive": repeats * 5 > n,
        "copied_lines": copies * 3 > F.col("n_lines"),
        "odd_words": (chars < n * 3) | (chars > n * 12),
    }
    merits = {
        "plain": (symbols * 200 <= chars) & (capitals * 5 <= chars),
        "varied": repeats * 20 <= n,
        "usual_words": chars.between(n * 3, n * 10),
    }
    return {name: F.when(found, -1).otherwise(0) for name, found in flaws.items()} | {
        name: F.when(found, 1).otherwise(0) for name, found in merits.items()
    }


@dataclass(frozen=True)
class VoteModel:
    """How rules vote on good and on bad documents, and the share of good ones.

    ``rates[rule]`` holds two triples: the probabilities of the votes -1, 0
    and 1 on a good and on a bad document.
    """

    good: float
    rates: dict[str, tuple[tuple[float, ...], tuple[float, ...]]]

    def posterior(self) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, (good, bad) in self.rates.items():
            steps = [math.log(g / b) for g, b in zip(good, bad, strict=True)]
            odds += F.when(F.col(rule) == -1, steps[0]).when(F.col(rule) == 1, steps[2]).otherwise(steps[1])
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, rounds: int = 200, tolerance: float = 1e-6) -> VoteModel:
    """Estimate a :class:`VoteModel` from the rule columns of all documents.

    Starts from good documents being the majority and from votes that are
    mostly right; stops when no rate moves by more than ``tolerance``.
    Counts are smoothed by one document per vote, so no rate becomes 0 or 1.
    An empty table gives the starting model.
    """
    rules = votes.columns
    patterns = materialise(
        votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("docs")).coalesce(1), "vote_patterns"
    )
    model = VoteModel(0.8, {r: ((0.05, 0.35, 0.6), (0.35, 0.5, 0.15)) for r in rules})
    for _ in range(rounds):
        weights = {"g": F.col("docs") * F.col("p"), "b": F.col("docs") * (1 - F.col("p"))}
        totals = patterns.withColumn("p", model.posterior()).agg(
            *[F.sum(w).alias(side) for side, w in weights.items()],
            *[
                F.sum(F.when(F.col(rule) == vote, w).otherwise(0.0)).alias(f"{side}{i}{vote}")
                for i, rule in enumerate(rules)
                for vote in VOTES
                for side, w in weights.items()
            ],
        ).first()
        if not totals["g"]:
            break
        updated = VoteModel(
            (totals["g"] + 1) / (totals["g"] + totals["b"] + 2),
            {
                rule: tuple(
                    tuple((totals[f"{side}{i}{v}"] + 1) / (totals[side] + 3) for v in VOTES)
                    for side in "gb"
                )
                for i, rule in enumerate(rules)
            },
        )
        moved = max(
            abs(x - y)
            for rule in rules
            for old, new in zip(model.rates[rule], updated.rates[rule], strict=True)
            for x, y in zip(old, new, strict=True)
        )
        model = updated
        if moved < tolerance:
            break
    return model


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents without their texts, with counts, votes, ``base_failed``, ``quality``, ``kept``.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated windows. ``quality`` is the posterior probability from
    the votes; a document is kept if it did not fail and ``quality`` reaches
    ``threshold``. NULL and blank texts fail. The counted rows are written to
    the shared folder once, as both the estimation and the verdict read them.
    """
    rules = rule_votes()
    voted = materialise(with_counts(docs).withColumns(rules).drop("text"), "votes")
    model = fit_votes(voted.select(*rules))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return voted.withColumn("quality", model.posterior()).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality") >= threshold)}
    )


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns."""
    row = docs.select(F.struct("*").alias("_row"), "text")
    return judge(row, threshold).where("kept").select("_row.*")
