"""Repair conversations: drop faulty turns and restore alternating speakers, at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in
turn. Blank and repeated turns must go; a text cut off before its end is a flaw that
costs the same whether it is kept or written anew. Keeping, deleting, inserting a turn
or giving it another speaker each has a price, and the cheapest edits are chosen.

All that matters about a turn is its speaker and its fault, so a conversation is a short
string of symbols, and most conversations repeat the same few patterns. Pairs of symbols
that are frequent over all conversations become rules of a shared grammar, then pairs of
those, and so on. For each rule the best edits between any two states of the dialogue are
worked out once, as the min-plus product of its halves. A conversation then takes one
step per grammar symbol instead of one per turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postlens.llm.ordering import in_order, part
from postlens.runtime import materialise

BLANKS = r"\x20\x09-\x0D"
#: Price of every edit, and of a cut-off text that stays.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: A grammar gets at most this many rules in each of so many rounds.
RULES_A_ROUND, ROUNDS = 64, 5
FIRST_RULE = 0xE000  # private characters stand for rules

#: Dialogue states: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAK = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

#: A rope is a text or a pair of ropes, so that joining two copies neither.
Rope = str | tuple
#: The cheapest edits from one state to another: their price and their initials.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def flat(rope: Rope) -> str:
    """The text of a rope."""
    parts, todo = [], [rope]
    while todo:
        top = todo.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            todo += reversed(top)
    return "".join(parts)


def _precedes(a: Rope, b: Rope) -> bool:
    """Whether one rope's text sorts before another's. A beginning that both share is not read."""
    ends_a, ends_b = [], []
    while a is not b:
        if isinstance(a, str) or isinstance(b, str):
            ends_a.append(a)
            ends_b.append(b)
            break
        (a, end_a), (b, end_b) = a, b
        ends_a.append(end_a)
        ends_b.append(end_b)
    return "".join(map(flat, reversed(ends_a))) < "".join(map(flat, reversed(ends_b)))


def _offer(best: dict, key: object, cost: int, rope: Rope) -> None:
    """Keep the cheaper edits, or of equal ones those whose initials sort first.

    Edits of the same turns that cost the same never continue each other, since
    more edits would be more inserts. So what follows cannot change the order.
    """
    known = best.get(key)
    if known is None or cost < known[0] or (cost == known[0] and _precedes(rope, known[1])):
        best[key] = (cost, rope)


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits over two stretches in a row."""
    best: Matrix = {}
    for (start, middle), (cost, rope) in left.items():
        for (entry, end), (more, rest) in right.items():
            if entry == middle:
                _offer(best, (start, end), cost + more, (rope, rest))
    return best


def _inserts() -> Matrix:
    """No, one or two new turns; more than two never help."""
    one = {(a, b): (INSERT, "I") for role in "ua" for a, b in SPEAK[role].items()}
    best = {(s, s): (0, "") for s in range(4)}
    for (start, end), (cost, rope) in (one | product(one, one)).items():
        _offer(best, (start, end), cost, rope)
    return best


INSERTS = _inserts()


def _turn(symbol: str) -> Matrix:
    """What can be done with one turn, after any inserts.

    Symbols are ``x`` for a turn that must go, else the initial of the speaker
    (``o``: none of the three), in upper case if the text is cut off.
    """
    best: Matrix = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        kept = SPEAK.get(symbol.lower(), {})
        for start, end in kept.items():
            _offer(best, (start, end), KEEP + extra, "K")
        for role in "ua":
            for start, end in SPEAK[role].items():
                _offer(best, (start, end), REROLE + extra, "R")
    return product(INSERTS, best)


def matrices(rules: Sequence[str]) -> dict[str, Matrix]:
    """The transfer matrix of every symbol and, from the bottom up, of every rule."""
    known = {symbol: _turn(symbol) for symbol in "xsuaoSUAO"}
    for i, (left, right) in enumerate(rules):
        known[chr(FIRST_RULE + i)] = product(known[left], known[right])
    return known


def cheapest(symbols: Iterable[str], known: dict[str, Matrix]) -> tuple[int, str]:
    """Price and initials of the best edits of a whole conversation."""
    best: dict[int, tuple[int, Rope]] = {START: (0, "")}
    for matrix in [*map(known.__getitem__, symbols), INSERTS]:
        after: dict[int, tuple[int, Rope]] = {}
        for (start, end), (more, rest) in matrix.items():
            if start in best:
                cost, rope = best[start]
                _offer(after, end, cost + more, (rope, rest))
        best = after
    final: dict[str, tuple[int, Rope]] = {}
    for state in (START, ASSISTANT):
        if state in best:
            _offer(final, "end", *best[state])
    cost, rope = final["end"]
    return cost, flat(rope)


def learn_rules(patterns: DataFrame) -> list[str]:
    """Pairs of symbols that are frequent over all ``symbols``, each one a rule for those after it.

    Every round counts the pairs that are left in all patterns, at first pairs of
    turns, later of rules. Any grammar gives the same edits; a good one saves steps.
    """
    rules: list[str] = []
    for _ in range(ROUNDS):
        text = F.col("symbols")
        for i, pair in enumerate(rules):
            text = F.replace(text, F.lit(pair), F.lit(chr(FIRST_RULE + i)))
        letters = patterns.select(F.split(text, "").alias("x"))
        after = F.slice("x", F.lit(2), F.greatest(F.size("x") - 1, F.lit(0)))
        pairs = letters.select(F.explode(F.arrays_zip(F.col("x").alias("a"), after.alias("b"))).alias("p"))
        counts = pairs.where("p.b is not null").groupBy(F.concat("p.a", "p.b").alias("pair")).count()
        top = counts.where("count > 1").orderBy(F.desc("count"), "pair").limit(RULES_A_ROUND).collect()
        rules += [r["pair"] for r in top]
        if not top:
            break
    return rules


def _edit(rules: Sequence[str], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``cost`` and ``audit``, the cheapest edits, to conversations given as ``symbols``."""
    known = matrices(rules)

    @lru_cache(maxsize=10_000)
    def edits(symbols: str) -> tuple[int, str]:
        for i, pair in enumerate(rules):
            symbols = symbols.replace(pair, chr(FIRST_RULE + i))
        return cheapest(symbols, known)

    for batch in batches:
        found = [edits(symbols) for symbols in batch.column("symbols").to_pylist()]
        costs, audits = [f[0] for f in found], [f[1] for f in found]
        yield batch.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits, pa.string()))


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that edits leave: where each stands, its row if it has one, and its speaker if that is new."""
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        for talk in batch.select(["conv_id", "stretches", "initials", "audit"]).to_pylist():
            rows = (r for x in talk["stretches"] for r in range(x["first"], x["first"] + x["turns"]))
            speakers = iter(talk["initials"])
            out: list[tuple] = []
            last, place = "", 0
            for edit in talk["audit"]:
                row, speaker = (None, "") if edit == "I" else (next(rows), next(speakers))
                if edit == "D":
                    continue
                if edit != "K":
                    speaker = "a" if last == "u" else "u"
                out.append((talk["conv_id"], place, row, None if edit == "K" else names[speaker]))
                last, place = speaker, place + 1
                if len(out) == 10_000:
                    yield _steps(out, batch.schema.field("conv_id").type)
                    out = []
            yield _steps(out, batch.schema.field("conv_id").type)


def _steps(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = [id_type, pa.int64(), pa.int64(), pa.string()]
    names = ["conv_id", "place", "row", "speaker"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order, stored, with ``row``, ``fault``, ``initial`` and ``symbol``.

    Conversations are ordered by ``turn``, NULL first; turns with the same number
    by speaker and text. ``fault`` is the first that applies: ``blank`` (no visible
    character), ``duplicate`` (speaker and text as in an earlier turn), ``truncated``
    (not ending in ``.``, ``!`` or ``?``), else NULL. NULL texts are blank.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    initial = F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)).otherwise("o")
    rows = in_order(
        turns.select(
            "conv_id",
            "turn",
            role.alias("role"),
            F.md5(text.cast("binary")).alias("digest"),
            text.alias("text"),
            initial.alias("initial"),
            (~text.rlike(f"[^{BLANKS}]")).alias("blank"),
            text.rlike(rf"[^{BLANKS}.!?][{BLANKS}]*\z").alias("cut_off"),
        ),
        "conv_id", "turn", "role", "digest",
    )
    # Only texts said more than once are joined back, and blank ones are out already.
    said = rows.where("not blank").groupBy("conv_id", "role", "digest")
    repeated = said.agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    again = repeated.select(F.col("conv_id").alias("in"), F.col("role").alias("by"), F.col("digest").alias("what"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("what"))
    marked = rows.join(again, same, "left").withColumn(
        "fault",
        F.when(F.col("blank"), "blank")
        .when(F.col("row") > F.col("first"), "duplicate")
        .when(F.col("cut_off"), "truncated"),
    )
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    return marked.select("conv_id", "turn", "role", "text", "row", "fault", "initial", symbol.alias("symbol"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report on every conversation of ``turns``, and the repaired turns.

    The report has, per ``conv_id``: ``gaps`` (missing numbers between the first
    and the last turn), the turns whose first fault is ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` (neighbours whose speakers may not follow each
    other), and the cheapest edits: their ``cost`` and, as ``audit``, their
    initials in order (Keep, Rerole, Delete, Insert). Of equally cheap edits those
    whose initials sort first are taken.

    Repaired turns have ``conv_id``, ``place`` (from 0), ``role`` and ``text``; new
    turns have no text yet. Other columns are left out. Turns with a NULL
    ``conv_id`` are one conversation. Empty tables give empty results.

    A long conversation is read in stretches, one per partition that its turns are
    in. Only its symbols, one character a turn, come together.
    """
    rows = materialise(with_faults(turns), "faults")
    stretches = rows.groupBy("conv_id", part().alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("row", "symbol", "initial"))).alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    short = stretches.select(
        "conv_id", "blank", "duplicate", "truncated",
        F.struct(
            F.get("turns", F.lit(0))["row"].alias("first"),
            F.size("turns").alias("turns"),
            F.array_join(F.col("turns.symbol"), "").alias("symbols"),
            F.array_join(F.col("turns.initial"), "").alias("initials"),
        ).alias("stretch"),
    )
    whole = short.groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list("stretch")).alias("stretches"),
    )
    talks = materialise(
        whole.withColumns(
            {"symbols": F.array_join("stretches.symbols", ""), "initials": F.array_join("stretches.initials", "")}
        ).withColumn("stretches", F.transform("stretches", lambda s: F.struct(s["first"], s["turns"]))),
        "conversations",
    )
    rules = learn_rules(talks.select("symbols").distinct())
    schema = StructType([*talks.schema.fields, StructField("cost", LongType()), StructField("audit", StringType())])
    edited = materialise(talks.mapInArrow(lambda batches: _edit(rules, batches), schema), "edits")

    numbers = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    ).select(F.col("conv_id").alias("of"), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"))
    spoken = F.col("initials")
    legal = sum((F.length(spoken) - F.length(F.replace(spoken, F.lit(p), F.lit("")))) / 2 for p in ("su", "ua", "au"))
    report = edited.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.length(spoken) - 1 - legal).cast("long").alias("illegal"), "cost", "audit",
    )

    id_type = rows.schema["conv_id"].dataType.simpleString()
    steps = edited.mapInArrow(_apply, f"conv_id {id_type}, place long, row long, speaker string")
    kept = rows.select(F.col("row").alias("from"), "role", "text")
    repaired = steps.join(kept, F.col("row") == F.col("from"), "left").select(
        "conv_id", "place",
        F.coalesce("speaker", "role").alias("role"),
        F.when(F.col("row").isNotNull(), F.col("text")).otherwise("").alias("text"),
    )
    return report, repaired


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, as ``conv_id, sha256``.

    The lines are hashed as they stream by in order, so a long conversation is
    never held as a whole.
    """
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    ordered = turns.select("conv_id", "place", line.alias("line")).repartition("conv_id")
    schema = StructType([turns.schema["conv_id"], StructField("sha256", StringType())])
    return ordered.sortWithinPartitions("conv_id", "place").mapInArrow(_digest, schema)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, running, id_type = None, None, None
    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        done = []
        for talk, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if running is None or talk != current:
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = talk, sha256(line.encode())
            else:
                running.update(b"\n" + line.encode())
        yield _digests(done, id_type)
    if running is not None:
        yield _digests([(current, running.hexdigest())], id_type)


def _digests(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, digests = [d[0] for d in done], [d[1] for d in done]
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
