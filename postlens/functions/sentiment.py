"""Lexicon sentiment scoring as native Spark expressions.

The scorer belongs to the family of lexicon averagers: it finds polar words,
scales each by a preceding intensifier, flips and halves it after a negator,
and averages the result. Sums are kept as integers in millionths, so words that
cancel give exactly zero and the sign of the score is exact.

Tokens are the matches of ``[a-z]+(?:'[a-z]+)?`` in the lower-cased text. For
every token of kind ``polar`` with weight ``w`` (hundredths):

* ``m`` is the weight of the previous token when it is an intensifier, else 100;
* ``n`` is -50 when the token before that phrase is a negator, else 100;
* the contribution is ``w * m * n`` clamped to +/-1,000,000.

Polarity is the sum of contributions over ``1,000,000 * polar tokens``, or 0
when there are none. The sign of the sum is the sentiment code (1, 0, -1).

Two physical strategies give the same numbers. When the lexicon has at most
``max_literal_entries`` words it is embedded in the plan as hashed literal
sets and scoring is a per-row projection with no shuffle. A larger lexicon is
joined against the exploded tokens instead, so nothing unbounded reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.runtime import materialise

TOKEN_PATTERN = r"[a-z]+(?:'[a-z]+)?"

# Lexicons up to this many words are embedded in the plan as hashed literal sets.
MAX_LITERAL_ENTRIES = 20_000

SCALE = 1_000_000
CLAMP = 1_000_000
NEGATED = -50
NEUTRAL = 100

_SUM = "__polarity_sum"
_HITS = "__polarity_hits"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Scoring tokens of a text, in order; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def contribution(entry: Column, prev: Column, before_prev: Column) -> Column:
    """Clamped integer contribution of one lexicon entry, NULL unless polar."""
    is_intensified = prev.getField("kind") == F.lit("intensifier")
    m = F.when(is_intensified, prev.getField("weight").cast("long")).otherwise(F.lit(NEUTRAL))
    negator = F.when(is_intensified, before_prev).otherwise(prev)
    n = F.when(negator.getField("kind") == F.lit("negator"), F.lit(NEGATED)).otherwise(
        F.lit(NEUTRAL)
    )
    raw = entry.getField("weight").cast("long") * m * n
    # An explicit CASE keeps a NULL weight NULL; greatest/least would skip it.
    clamped = (
        F.when(raw > CLAMP, F.lit(CLAMP).cast("long"))
        .when(raw < -CLAMP, F.lit(-CLAMP).cast("long"))
        .otherwise(raw)
    )
    return F.when(entry.getField("kind") == F.lit("polar"), clamped)


def load_lexicon(lexicon: DataFrame, max_entries: int = MAX_LITERAL_ENTRIES) -> list | None:
    """The lexicon rows when there are at most ``max_entries``, else None.

    Reads at most ``max_entries + 1`` rows, so the size check itself is bounded.
    """
    rows = lexicon.select("word", "kind", "weight").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    return rows


ENTRY_TYPE = "struct<kind:string,weight:int>"


def _entry_lookup(rows: list):
    """A function mapping a token column to its lexicon entry, or NULL.

    Literal ``IN`` lists become hash sets in the optimized plan. A token is
    first tested against the set of all lexicon words, one hash probe, which
    settles the common case of a word outside the lexicon. Only a hit walks a
    short ``CASE`` over the sets of words sharing one (kind, weight) entry;
    weights are whole hundredths, so there are a few hundred such sets at
    most, however many words the lexicon has. A literal map would instead
    compare the token with every lexicon word in turn.
    """
    groups: dict[tuple, list[str]] = {}
    for r in rows:
        groups.setdefault((r["kind"], r["weight"]), []).append(r["word"])
    ordered = sorted(groups.items(), key=lambda kv: (-len(kv[1]), str(kv[0])))
    every_word = [r["word"] for r in rows]

    def lookup(token: Column) -> Column:
        if not rows:
            return F.lit(None).cast(ENTRY_TYPE)
        entry = None
        for (kind, weight), group in ordered:
            value = F.struct(
                F.lit(kind).alias("kind"), F.lit(weight).cast("int").alias("weight")
            )
            hit = token.isin(group)
            entry = F.when(hit, value) if entry is None else entry.when(hit, value)
        return F.when(token.isin(every_word), entry)

    return lookup


def score_parts(text: Column | str, rows: list) -> Column:
    """``struct<sum: bigint, hits: int>`` of a text against an in-plan lexicon.

    One left fold over the tokens carries the two previous lexicon entries, so
    each token is looked up once and scoring is linear in the text length even
    when the optimizer inlines the expression into a filter.
    """
    lookup = _entry_lookup(rows)
    entries = F.transform(tokens(text), lookup)
    start = F.struct(
        F.lit(0).cast("long").alias("sum"),
        F.lit(0).alias("hits"),
        F.lit(None).cast(ENTRY_TYPE).alias("p1"),
        F.lit(None).cast(ENTRY_TYPE).alias("p2"),
    )

    def step(acc: Column, x: Column) -> Column:
        c = contribution(x, acc.getField("p1"), acc.getField("p2"))
        return F.struct(
            (acc.getField("sum") + F.coalesce(c, F.lit(0).cast("long"))).alias("sum"),
            (acc.getField("hits") + F.when(c.isNotNull(), 1).otherwise(0)).alias("hits"),
            x.alias("p1"),
            acc.getField("p1").alias("p2"),
        )

    folded = F.aggregate(entries, start, step)
    return F.struct(
        F.coalesce(folded.getField("sum"), F.lit(0).cast("long")).alias("sum"),
        F.coalesce(folded.getField("hits"), F.lit(0)).alias("hits"),
    )


def _parts_with_map(df: DataFrame, text: Column, rows: list) -> DataFrame:
    parts = "__polarity_parts"
    return (
        df.withColumn(parts, score_parts(text, rows))
        .withColumn(_SUM, F.col(parts).getField("sum"))
        .withColumn(_HITS, F.col(parts).getField("hits"))
        .drop(parts)
    )


def _parts_with_join(df: DataFrame, text: Column, lexicon: DataFrame) -> DataFrame:
    """Score through a join of exploded tokens with the lexicon.

    Only tokens found in the lexicon survive the join, so the per-row list
    gathered afterwards holds lexicon hits only, with their positions.
    """
    row = "__score_row"
    # The row ids are written to the shared checkpoint folder so that a
    # recomputed task cannot renumber rows between the two sides of the join.
    base = materialise(df.withColumn(row, F.monotonically_increasing_id()), "scored_rows")
    exploded = base.select(
        row, F.posexplode(tokens(text)).alias("pos", "token")
    )
    lex = lexicon.select(
        F.col("word").alias("token"),
        F.struct(F.col("kind"), F.col("weight").cast("int").alias("weight")).alias("entry"),
    )
    hits = exploded.join(lex, "token")
    per_row = hits.groupBy(row).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("entry")))).alias("hits")
    )
    h = F.col("hits")

    def at(i: Column, offset: int, pos: Column) -> Column:
        # The hit just before position ``pos - offset + 1``, only when adjacent.
        cand = F.get(h, i - offset)
        return F.when(cand.getField("pos") == pos - offset, cand.getField("entry"))

    def worth(x: Column, i: Column) -> Column:
        pos = x.getField("pos")
        prev = at(i, 1, pos)
        # Two tokens back is only consulted after an intensifier at ``pos - 1``,
        # which is then the previous hit, so the one before it is at ``i - 2``.
        before_prev = at(i, 2, pos)
        return contribution(x.getField("entry"), prev, before_prev)

    scored = per_row.select(
        row,
        F.filter(F.transform(h, worth), lambda c: c.isNotNull()).alias("c"),
    ).select(
        row,
        F.aggregate(F.col("c"), F.lit(0).cast("long"), lambda acc, x: acc + x).alias(_SUM),
        F.size("c").alias(_HITS),
    )
    return (
        base.join(scored, row, "left")
        .withColumn(_SUM, F.coalesce(F.col(_SUM), F.lit(0).cast("long")))
        .withColumn(_HITS, F.coalesce(F.col(_HITS), F.lit(0)))
        .drop(row)
    )


def _with_parts(
    df: DataFrame,
    text: Column | str,
    lexicon: DataFrame,
    max_literal_entries: int = MAX_LITERAL_ENTRIES,
) -> DataFrame:
    rows = load_lexicon(lexicon, max_literal_entries)
    if rows is not None:
        return _parts_with_map(df, _col(text), rows)
    return _parts_with_join(df, _col(text), lexicon)


def _polarity(sum_col: Column, hits_col: Column) -> Column:
    return F.when(F.coalesce(hits_col, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        sum_col.cast("double") / (F.lit(float(SCALE)) * hits_col.cast("double"))
    )


def _sign(sum_col: Column) -> Column:
    s = F.coalesce(sum_col, F.lit(0).cast("long"))
    return F.when(s > 0, F.lit(1)).when(s < 0, F.lit(-1)).otherwise(F.lit(0))


def polarity_sign(polarity: Column | str) -> Column:
    """1 above zero, -1 below, 0 at zero or NULL; no neutral band."""
    p = _col(polarity)
    return F.when(p > 0, F.lit(1)).when(p < 0, F.lit(-1)).otherwise(F.lit(0))


def with_polarity(
    df: DataFrame,
    text: Column | str,
    lexicon: DataFrame,
    name: str = "polarity",
    max_literal_entries: int = MAX_LITERAL_ENTRIES,
) -> DataFrame:
    """Add the polarity in [-1, 1] of ``text`` (0.0 for NULL text)."""
    parts = _with_parts(df, text, lexicon, max_literal_entries)
    return parts.withColumn(name, _polarity(F.col(_SUM), F.col(_HITS))).drop(_SUM, _HITS)


def with_sentiment_code(
    df: DataFrame,
    text: Column | str,
    lexicon: DataFrame,
    name: str = "tweet_sentiment",
    max_literal_entries: int = MAX_LITERAL_ENTRIES,
) -> DataFrame:
    """Add the integer sentiment code (1, 0, -1) of ``text``; 0 for NULL text."""
    parts = _with_parts(df, text, lexicon, max_literal_entries)
    return parts.withColumn(name, _sign(F.col(_SUM))).drop(_SUM, _HITS)


def with_lexicon_scores(
    df: DataFrame,
    text: Column | str,
    lexicon: DataFrame,
    max_literal_entries: int = MAX_LITERAL_ENTRIES,
) -> DataFrame:
    """Add ``polarity``, ``tweet_sentiment`` and ``polar_hits`` in one pass."""
    parts = _with_parts(df, text, lexicon, max_literal_entries)
    return (
        parts.withColumn("polarity", _polarity(F.col(_SUM), F.col(_HITS)))
        .withColumn("tweet_sentiment", _sign(F.col(_SUM)))
        .withColumn("polar_hits", F.col(_HITS))
        .drop(_SUM, _HITS)
    )
