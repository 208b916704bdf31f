"""Find training documents that hold benchmark items, also edited ones.

Every item is cut into seeds of three to five words. Seeds of common words would
meet half the corpus, so the words of the items are counted over all documents
and only seeds that are unlikely to turn up by chance are kept. Short ones find
copies in which no five words in a row are left. Documents are searched
for the seeds, and around every hit a Smith-Waterman alignment scores how much
of the item the passage holds, through inserted, dropped and replaced words.

The items travel to the documents, in blocks of bounded size, so the corpus is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
SHORT_SEEDS = (3, 4)
MATCH, MISMATCH, GAP = 2, -1, -1
# Items are sent out in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
# Seeds expected fewer times than this in the whole corpus count as rare.
CHANCE = 0.01
# An item keeps at least this many of its longest seeds, the rarest.
LEAST_SEEDS = 4


def split(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    return raw.translate(None, punctuation.encode()).split()


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: the share of the item's full score, and where it ends in the passage.

    The arrays hold word numbers; -1 matches nothing.
    """
    steps = np.arange(len(passage) + 1) * -GAP
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        moved = np.maximum(row[:-1] + np.where((passage == word) & (word >= 0), MATCH, MISMATCH), row[1:] + GAP)
        row = np.concatenate(([0], np.maximum(moved, 0)))
        # A gap in the item costs the same per word, so the best start of one is a running maximum.
        row = np.maximum.accumulate(row + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best / (MATCH * max(len(item), 1)), end


class Items:
    """Benchmark items with the word numbers and seeds that documents are searched for.

    Items with fewer words than the longest seeds cannot be told from chance and match
    nothing.
    """

    def __init__(self, rows: list[tuple[int, str | None]]):
        texts = [(i, split(t)) for i, t in rows]
        texts = [(i, w) for i, w in texts if len(w) >= SEED_WORDS]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in texts for w in ws))}
        self.ids = [i for i, _ in texts]
        self.words = [self.numbers(ws) for _, ws in texts]
        self.seeds = np.zeros(0, np.uint64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))

    def grams(self, numbers: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` words from every position."""
        out = np.zeros(max(len(numbers) - length + 1, 0), np.uint64)
        for i in range(length):
            word = numbers[i : i + len(out)].astype(np.uint64) + np.uint64(2)
            out = (out ^ word) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        """Keep the rare seeds, given each word's count among ``total`` corpus words."""
        rarity = np.log((counts + 1) / (total + 1))
        seeds, items, places = [], [], []
        for n, words in enumerate(self.words):
            for length in (*SHORT_SEEDS, SEED_WORDS):
                expected = np.convolve(rarity[words], np.ones(length), "valid") + np.log(total + 1)
                kept = expected < np.log(CHANCE)
                if length == SEED_WORDS:
                    kept[np.argsort(expected, kind="stable")[:LEAST_SEEDS]] = True
                at = np.flatnonzero(kept)
                seeds.append(self.grams(words, length)[at])
                places.append(at)
                items.append(np.full(len(at), n))
        if seeds:
            order = np.argsort(np.concatenate(seeds), kind="stable")
            self.seeds = np.concatenate(seeds)[order]
            self.items = np.concatenate(items)[order]
            self.places = np.concatenate(places)[order]

    def find(self, text: str | None, least: float) -> list[tuple[int, float, int, int]]:
        """Items in a text: ``item_id``, similarity, first and last word of the passage.

        One entry per item, its best passage.
        """
        numbers = self.numbers(split(text))
        starts: dict[int, set[int]] = {}
        for length in (*SHORT_SEEDS, SEED_WORDS):
            grams = self.grams(numbers, length)
            low = np.searchsorted(self.seeds, grams, "left")
            hit = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == grams) if len(self.seeds) else []
            for at in hit:
                k = low[at]
                while k < len(self.seeds) and self.seeds[k] == grams[at]:
                    starts.setdefault(int(self.items[k]), set()).add(int(at - self.places[k]))
                    k += 1
        found = []
        for n, begins in starts.items():
            item, best, reach = self.words[n], (0.0, 0, 0), -1
            for begin in sorted(begins):
                # Seeds that point to nearly the same start belong to one passage.
                if begin <= reach:
                    continue
                reach = begin + len(item) // 2
                first = max(begin - len(item) // 2, 0)
                passage = numbers[first : begin + 2 * len(item)]
                score, end = align(item, passage)
                if score > best[0]:
                    _, length = align(item[::-1], passage[:end][::-1])
                    best = (score, first + end - length, first + end - 1)
            if best[0] >= least:
                found.append((self.ids[n], *best))
        return found


def _blocks(docs: DataFrame, items: DataFrame) -> Iterator[Items]:
    """The items, block by block, with seeds chosen by the words of all documents."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for n in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == n)
        index = Items([(r["item_id"], r["text"]) for r in block.select("item_id", "text").collect()])
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def tally(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            counts = np.zeros(len(index.vocabulary) + 1, np.int64)
            for batch in batches:
                for text in batch.column(0):
                    counts += np.bincount(index.numbers(split(text.as_py())) + 1, minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(at - 1), pa.array(counts[at])], names=["word", "uses"])

        uses = docs.select("text").mapInArrow(tally, "word long, uses long").groupBy("word").agg(F.sum("uses"))
        counts = np.zeros(len(index.vocabulary) + 1, np.int64)
        for word, n_uses in uses.collect():
            counts[word + 1] = n_uses
        index.choose_seeds(counts[1:], int(counts.sum()))
        yield index


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, last_word`` for items found in documents.

    ``items`` has ``item_id`` and ``text``. Similarity is the alignment's share
    of the score of a verbatim copy. One row per document and item, for its
    best passage; documents and items with a NULL text match nothing.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, last_word long"
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(docs, items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc.as_py(), *hit)
                    for doc, text in zip(*batch.columns, strict=True)
                    for hit in shared.value.find(text.as_py(), least)
                ]
                if rows:
                    yield pa.record_batch(
                        [pa.array(c) for c in zip(*rows, strict=True)],
                        names=["doc_id", "item_id", "similarity", "first_word", "last_word"],
                    )

        found = found.union(narrow.mapInArrow(search, schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """The documents in which :func:`find_items` finds nothing, with their own columns."""
    clean, at = docs, docs.columns.index("text")
    for index in _blocks(docs, items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(at)
                yield batch.filter(pa.array([not shared.value.find(t.as_py(), least) for t in texts], pa.bool_()))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean
