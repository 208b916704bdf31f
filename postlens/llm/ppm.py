"""Score texts by prediction by partial matching over bytes.

The model is the trie of all byte contexts up to ``ORDER`` bytes in the
training texts. A byte is predicted from the longest context it was seen in.
Each longer context that was seen without it is escaped from, at a price set by
how many different bytes followed there, and bytes that could have been
predicted there are excluded from the shorter contexts.

The trie is kept as tables, one level per context length, and never held by one
machine. A byte's probability depends only on itself and the ``ORDER`` bytes
before it, so it is worked out once for every such run of bytes in the corpus,
and a text's score is the sum over its runs. The most frequent runs, up to a
fixed number, travel to the texts; texts send the rest to the table.

Words are counted the same way, for a unigram score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.runtime import materialise

ORDER = 5
SYMBOLS = 256
# UTF-8 never uses this byte, so it marks the start and the end of a text.
EDGE = b"\xff"
# Runs of bytes and words that are sent out with their values; each takes 16 bytes.
SENT = 2_000_000
# Entries that a task gathers before it sums them up, and then passes on if most are distinct.
GATHERED = 2_000_000
# What separates words, by byte, and the first bytes of a number in little-endian order.
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
RUN, WORD = 0, 1


def runs(raw: bytes) -> np.ndarray:
    """For every byte of a text and its end: the byte and the ``ORDER`` before it, as one number."""
    framed = EDGE * 7 + raw + EDGE
    windows = np.ndarray(len(raw) + 1, ">u8", framed, 0, (1,))
    return (windows & np.uint64((1 << 8 * (ORDER + 1)) - 1)).astype(np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each number's bits spread over a whole 64-bit number, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def tokens(raw: bytes) -> np.ndarray:
    """Hashes of a text's words and of its end, which is 0.

    A word's hash is the sum over its blocks of eight bytes, each mixed with its place.
    """
    framed = b" " + raw + b" " * 8
    blank = BLANK[np.frombuffer(framed, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    blocks = (stops - starts + 7) // 8
    hashes = np.zeros(len(starts) + 1, np.int64)
    if len(starts):
        first = np.cumsum(blocks) - blocks
        offset = 8 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
        at = np.repeat(starts, blocks) + offset
        size = np.minimum(np.repeat(stops, blocks) - at, 8)
        data = np.ndarray(len(framed) - 7, "<u8", framed, 0, (1,))[at] & FIRST[size]
        place = (offset + size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes[:-1] = np.add.reduceat(_mixed(_mixed(data) + place), first).view(np.int64)
    return hashes


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key starts among sorted ones."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


class _Tally:
    """Sums of uses, in training and in all, by key."""

    def __init__(self, kind: int):
        self.kind, self.parts, self.size = kind, [], 0
        self.fresh: dict[bool, list[np.ndarray]] = {True: [], False: []}
        self.waiting = 0

    def add(self, keys: np.ndarray, train: bool) -> None:
        self.fresh[train].append(keys)
        self.waiting += len(keys)

    def _count(self) -> None:
        """Count the keys added since the last time; sorting them is the fastest way."""
        for train, added in self.fresh.items():
            if added:
                keys = np.sort(np.concatenate(added))
                starts = _starts(keys)
                uses = np.diff(starts, append=len(keys))
                self.parts.append((keys[starts], uses, uses * train))
                self.size += len(starts)
                added.clear()
        self.waiting = 0

    def _merge(self) -> None:
        keys, uses, train = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        starts = _starts(keys)
        self.parts = [(keys[starts], *(np.add.reduceat(x[order], starts) for x in (uses, train)))]
        self.size = len(starts)

    def rows(self, least: int) -> Iterator[pa.RecordBatch]:
        """Merge once enough has come together; pass on what stays distinct."""
        if self.waiting > least:
            self._count()
        if self.size > least:
            self._merge()
            if 2 * self.size > least:
                columns = [np.full(self.size, self.kind, np.int32), *self.parts[0]]
                self.parts, self.size = [], 0
                yield pa.record_batch([pa.array(c) for c in columns], names=["kind", "key", "uses", "train"])


def gather(texts: DataFrame) -> DataFrame:
    """``kind, key, uses, train``: how often every run and word occurs, in all and in training.

    ``texts`` has ``text`` and the boolean ``train``, where NULL counts as false.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = _Tally(RUN), _Tally(WORD)
        for batch in batches:
            for text, train in zip(*batch.columns, strict=True):
                raw = _raw(text.as_py())
                for tally, keys in zip(tallies, (runs(raw), tokens(raw)), strict=True):
                    tally.add(keys, train.as_py())
                    yield from tally.rows(GATHERED)
        for tally in tallies:
            yield from tally.rows(0)

    train = F.coalesce("train", F.lit(False)).alias("train")
    found = texts.select("text", train).mapInArrow(run, "kind int, key long, uses long, train long")
    return found.groupBy("kind", "key").agg(F.sum("uses").alias("uses"), F.sum("train").alias("train"))


def probabilities(counted: DataFrame) -> DataFrame:
    """``key, uses, value``: the log10 probability of the last byte of every run, given the others.

    ``counted`` has ``key, uses, train``. In a context seen ``n`` times with
    ``d`` different next bytes, a byte seen ``c`` times has (c - 1/2) / n and
    the escape d / 2n, both without excluded bytes.
    """

    def tail(column: str, length: int) -> Column:
        return F.col(column).bitwiseAND(F.lit((1 << 8 * length) - 1))

    levels = [counted.where("train > 0").select("key", F.col("train").alias("count"))]
    for order in range(ORDER - 1, -1, -1):
        shorter = levels[-1].groupBy(tail("key", order + 1).alias("key")).agg(F.sum("count").alias("count"))
        levels.append(materialise(shorter, f"level_{order}"))
    certain = F.lit(0.0)
    # What is known about a run while it is unresolved: its price so far, and what longer contexts exclude.
    open_ = counted.select("key", "uses", certain.alias("value"), F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("kinds"))
    done = []
    for order in range(ORDER, -1, -1):
        level = levels[ORDER - order]
        context = F.shiftright("key", 8)
        grown = level.select(context.alias("context"), "count", tail("key", order).alias("part"))
        if order:
            below = levels[ORDER - order + 1].select(F.col("key").alias("part"), F.col("count").alias("below"))
            grown = grown.join(below, "part")
        else:
            grown = grown.withColumn("below", F.lit(0).cast("long"))
        contexts = grown.groupBy("context").agg(
            F.sum("count").alias("n"), F.count(F.lit(1)).alias("d"), F.sum("below").alias("n_below")
        )
        here = open_.withColumns({"part": tail("key", order + 1), "context": F.shiftright(tail("key", order + 1), 8)})
        met = here.join(level.select(F.col("key").alias("part"), "count"), "part", "left").join(contexts, "context", "left")
        n, d = F.col("n") - F.col("seen"), F.col("d") - F.col("kinds")
        found = F.col("count").isNotNull()
        stepped = materialise(
            met.select(
                "key",
                "uses",
                found.alias("found"),
                (
                    F.col("value")
                    + F.when(found, F.log10((F.col("count") - 0.5) / n))
                    .when(d > 0, F.log10(d / (2 * n)))
                    .otherwise(0.0)
                ).alias("value"),
                F.coalesce("n_below", F.lit(0)).cast("long").alias("seen"),
                F.coalesce("d", F.lit(0)).cast("long").alias("kinds"),
            ),
            f"runs_{order}",
        )
        done.append(stepped.where("found").select("key", "uses", "value"))
        open_ = stepped.where("not found").drop("found")
    # A byte that training never saw shares what is left with the others of its kind.
    rest = F.log10(1 / (F.lit(SYMBOLS) - F.col("kinds")))
    done.append(open_.select("key", "uses", (F.col("value") + rest).alias("value")))
    scored = done[0]
    for part in done[1:]:
        scored = scored.union(part)
    return scored


class Table:
    """Values by key: all of them in ``rows``, the most used ones also in ``sent``.

    ``sent`` holds at most as many as asked for, as keys and their values;
    ``whole`` tells whether that is the entire table.
    """

    def __init__(self, rows: DataFrame, sent: int):
        self.rows = rows.select("key", "value")
        # Powers of two of the uses tell how many keys lie above each bound.
        size = F.floor(F.log2("uses")).cast("int")
        counts = {r["size"]: r["count"] for r in rows.groupBy(size.alias("size")).count().collect()}
        least, total = 64, 0
        while least > 0 and total + counts.get(least - 1, 0) <= sent:
            least -= 1
            total += counts.get(least, 0)
        self.whole = total == sum(counts.values())
        top = rows.where(size >= least).select("key", "value", size.alias("size")).toArrow()
        keys, values, sizes = (c.to_numpy() for c in top.columns)
        # Entries in frequent use lie close together, which memory rewards.
        order = np.argsort(-sizes, kind="stable")
        self.sent = keys[order], values[order]


class Lookup:
    """Finds the values of many keys at a time, by hashing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        left, (place, step) = np.arange(len(keys), dtype=np.int32), self._place(keys)
        while len(left):
            free = self.slots[place] < 0
            self.slots[place[free]] = left[free]
            lost = self.slots[place] != left
            left, step = left[lost], step[lost]
            place = place[lost] + step & self.last

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first slot of every key, and how far the next ones are apart."""
        mixed = _mixed(keys.view(np.uint64))
        return (mixed >> self.shift).view(np.int64), (mixed & np.uint64(self.last) | np.uint64(1)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[float, int, np.ndarray, np.ndarray]:
        """The sum of the keys' values and how many are known; the other keys, and their uses."""
        if not len(self.keys):
            return 0.0, 0, *np.unique(keys, return_counts=True)
        place, step = self._place(keys)
        at = self.slots[place]
        left = np.flatnonzero((self.keys[at] != keys) & (at >= 0))
        place, step = place[left], step[left]
        while len(left):
            place = place + step & self.last
            at[left] = here = self.slots[place]
            going = (self.keys[here] != keys[left]) & (here >= 0)
            left, place, step = left[going], place[going], step[going]
        known = at >= 0
        return float(self.values[at[known]].sum()), int(known.sum()), *np.unique(keys[~known], return_counts=True)


def score(texts: DataFrame, sent: int = SENT) -> DataFrame:
    """Add ``n_tokens, n_known, train_tokens, base_score, score`` to ``texts``.

    ``texts`` has ``text`` and the boolean ``train``, which marks the texts to
    learn from; the result has its other columns. A to Z are lower-cased and a
    NULL text is empty. ``score`` is the log10 probability of the text and its
    end. ``base_score`` is that of its words and its end when each is drawn by
    its own frequency, with one added to every count; ``n_known`` of the
    ``n_tokens`` were seen among the ``train_tokens``.

    ``sent`` bounds the entries per table held by every worker. It changes
    where values are looked up, not the result.
    """
    counted = materialise(gather(texts), "counts")
    words = counted.where((F.col("kind") == WORD) & (F.col("train") > 0))
    size = words.agg(F.coalesce(F.sum("train"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    tables = {
        RUN: Table(materialise(probabilities(counted.where(F.col("kind") == RUN).drop("kind")), "runs"), sent),
        WORD: Table(words.select("key", "uses", F.log10(F.col("train") + 1).alias("value")), sent),
    }
    shared = texts.sparkSession.sparkContext.broadcast(([t.sent for t in tables.values()], tables[WORD].whole))

    kept = [c for c in texts.columns if c not in ("text", "train")]
    sums = "n_tokens long, n_known long, words double, runs double, rare array<struct<kind: int, key: long, uses: long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, all_words = shared.value
        likely, frequent = (Lookup(*table) for table in sent)
        for batch in batches:
            rows, rare, ends = [], [], [0]
            for text in batch.column(0):
                raw = _raw(text.as_py())
                words = tokens(raw)
                run_sum, _, *rare_runs = likely.find(runs(raw))
                word_sum, n_known, *rare_words = frequent.find(words)
                found = [(RUN, *rare_runs)] + ([] if all_words else [(WORD, *rare_words)])
                rare += [(np.full(len(keys), kind, np.int32), keys, uses) for kind, keys, uses in found]
                ends.append(ends[-1] + sum(len(keys) for _, keys, _ in found))
                rows.append((len(words), n_known, word_sum, run_sum))
            if not rows:
                continue
            lists = pa.StructArray.from_arrays([np.concatenate(c) for c in zip(*rare, strict=True)], ["kind", "key", "uses"])
            columns = [*map(pa.array, zip(*rows, strict=True)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists)]
            names = ["n_tokens", "n_known", "words", "runs", "rare"]
            yield pa.record_batch([*batch.columns[1:], *columns], names=[*kept, *names])

    given = texts.select("text", *kept)
    schema = ", ".join([*(f"`{c}` {given.schema[c].dataType.simpleString()}" for c in kept), sums])
    summed = materialise(
        given.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "summed"
    )
    values = tables[RUN].rows.withColumn("kind", F.lit(RUN)).union(tables[WORD].rows.withColumn("kind", F.lit(WORD)))
    rare = (
        summed.select("row", F.explode("rare").alias("rare"))
        .select("row", "rare.*")
        .join(values, ["kind", "key"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("kind") == RUN, F.col("uses") * F.col("value"))).alias("rare_runs"),
            F.sum(F.when(F.col("kind") == WORD, F.col("uses") * F.col("value"))).alias("rare_words"),
            F.sum(F.when(F.col("kind") == WORD, F.col("uses"))).alias("rare_known"),
        )
    )
    zero = F.lit(0)
    return summed.join(rare, "row", "left").select(
        *kept,
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (
            F.col("words")
            + F.coalesce("rare_words", zero)
            - F.col("n_tokens") * F.log10(F.lit(size["n"] + size["v"] + 1).cast("double"))
        ).alias("base_score"),
        (F.col("runs") + F.coalesce("rare_runs", zero)).alias("score"),
    )
