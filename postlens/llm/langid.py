"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model over letters, learned from
a bounded sample of its texts. The models are merged into one table per
context length: a sorted array of character-run hashes, and beside it the log
probability under every language. A text is scored against all languages with
one search per character, and the language with the lowest cross-entropy per
character wins. Held-back sample texts calibrate how high that may be before
the text counts as none of the languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
# Texts per language that a model learns from, about.
SAMPLE = 1000
# One in so many sample texts calibrates the rejection instead.
HELD_BACK = 10
LETTERS = re.compile(r"[^\W\d_]+")
BASE = 0x9E3779B97F4A7C15


def normalise(text: str | None) -> str:
    """Lower-cased runs of letters, joined by spaces; empty without a letter."""
    words = LETTERS.findall((text or "").lower())
    return " ".join(words) if any(c.isalpha() for w in words for c in w) else ""


def runs(text: str) -> list[np.ndarray]:
    """Hashes of the 1 to ``ORDER`` characters that end at each character of a text.

    The text is framed by spaces, so the first letters have a context too.
    """
    framed = " " * (ORDER - 1) + text + " "
    codes = np.frombuffer(framed.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    hashes = [codes]
    for n in range(1, ORDER):
        longer = hashes[-1].copy()
        longer[n:] += codes[:-n] * np.uint64(pow(BASE, n, 1 << 64))
        hashes.append(longer)
    return hashes


class Level:
    """Character runs of one length: hash, hash without the first, hash without the last, probability."""

    def __init__(self, hashes: np.ndarray, suffix: np.ndarray, context: np.ndarray, values: np.ndarray):
        self.hashes, self.suffix, self.context, self.values = hashes, suffix, context, values


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


def learn(texts: Sequence[str]) -> tuple[list[Level], list[tuple[np.ndarray, np.ndarray]], float]:
    """Interpolated Kneser-Ney probabilities of one language's normalised texts.

    Returns the levels by run length, per level the log weights that contexts
    give to shorter runs, and the log probability of an unseen character.
    """
    parts = [runs(t) for t in texts]
    first = ORDER - 1
    grams, suffixes, contexts = [], [], []
    for n in range(ORDER):
        grams.append(np.concatenate([p[n][first:] for p in parts]))
        suffixes.append(np.concatenate([p[max(n - 1, 0)][first:] for p in parts]))
        contexts.append(np.concatenate([p[max(n - 1, 0)][first - 1 : -1] for p in parts]))
    unique = [np.unique(g, return_index=True, return_counts=True) for g in grams]
    levels, weights, unseen = [], [], 0.0
    for n in range(ORDER):
        hashes, at, count = unique[n]
        if n < ORDER - 1:  # shorter runs count by how many characters they follow
            longer = suffixes[n + 1][unique[n + 1][1]]
            found, _ = _lookup(hashes, longer)
            count = np.maximum(np.bincount(found, minlength=len(hashes)), 1)
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        context = contexts[n][at] if n else np.zeros(len(hashes), np.uint64)
        keys, group = np.unique(context, return_inverse=True)
        total = np.bincount(group, count)
        weight = discount * np.bincount(group) / total
        if n:
            found, _ = _lookup(levels[-1].hashes, suffixes[n][at])
            lower = levels[-1].values[found]
        else:
            lower = np.full(len(hashes), 1 / (len(hashes) + 1))
            unseen = float(np.log(weight[0] / (len(hashes) + 1)))
        values = (count - discount) / total[group] + weight[group] * lower
        levels.append(Level(hashes, suffixes[n][at], context, values))
        weights.append((keys, np.log(weight)))
    return levels, weights, unseen


class Languages:
    """The merged models; ``limits`` holds the highest usual cross-entropy of each language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.names = sorted(texts)
        kept = {s: [t for i, t in enumerate(texts[s]) if i % HELD_BACK] or texts[s] for s in self.names}
        models = [learn(kept[s]) for s in self.names]
        self.unseen = np.array([m[2] for m in models])
        self.hashes, self.values, self.contexts, self.weights = [], [], [], []
        for n in range(ORDER if models else 0):
            every = [m[0][n] for m in models]
            hashes, at = np.unique(np.concatenate([x.hashes for x in every]), return_index=True)
            suffix, context = (np.concatenate([getattr(x, k) for x in every])[at] for k in ("suffix", "context"))
            keys = np.unique(np.concatenate([m[1][n][0] for m in models]))
            weights = np.zeros((len(keys), len(models)))
            for i, m in enumerate(models):
                weights[np.searchsorted(keys, m[1][n][0]), i] = m[1][n][1]
            # A language without the run gives it what its shorter context leaves over.
            lower = self.values[-1][_lookup(self.hashes[-1], suffix)[0]] if n else self.unseen
            values = (weights[_lookup(keys, context)[0]] if n else 0) + np.broadcast_to(lower, (len(hashes), len(models)))
            for i, x in enumerate(every):
                values[np.searchsorted(hashes, x.hashes), i] = np.log(x.values)
            self.hashes.append(hashes)
            self.values.append(values)
            self.contexts.append(keys)
            self.weights.append(weights)
        self.limits = np.full(len(models), np.inf)
        for i, s in enumerate(self.names):
            held = [self.entropies(t)[i] for j, t in enumerate(texts[s]) if j % HELD_BACK == 0]
            if held:
                self.limits[i] = max(held) * 1.1

    def entropies(self, text: str) -> np.ndarray:
        """Cross-entropy per character of a normalised text under each language, in nats."""
        hashes = runs(text)
        left = np.arange(ORDER - 1, len(hashes[0]))
        total, count = np.zeros(len(self.names)), len(left)
        for n in range(ORDER - 1, -1, -1):
            at, known = _lookup(self.hashes[n], hashes[n][left])
            total += self.values[n][at[known]].sum(axis=0)
            left = left[~known]
            if not len(left):
                break
            if n:
                at, seen = _lookup(self.contexts[n], hashes[n - 1][left - 1])
                total += self.weights[n][at[seen]].sum(axis=0)
        return -(total + len(left) * self.unseen) / count

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability given that it is one of them, and whether it fits that language."""
        letters = normalise(text)
        if not letters or not self.names:
            return UNKNOWN, 0.0, False
        entropy = self.entropies(letters)
        best = int(entropy.argmin())
        odds = np.exp(np.maximum((entropy[best] - entropy) * (len(letters) + 1), -700))
        return self.names[best], float(1 / odds.sum()), bool(entropy[best] <= self.limits[best])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Languages:
    """Learn from about ``sample`` texts of each ``lang``, chosen by a hash of the text.

    Rows with a NULL ``lang`` or no letter teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    chosen: Column = F.lit(False)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    for lang, size in sizes.items():
        chosen |= (F.col("lang") == lang) & (draw < sample / size)
    texts: dict[str, list[str]] = {}
    for row in usable.where(chosen).select("lang", "text").orderBy("lang", F.xxhash64("text")).toLocalIterator():
        if letters := normalise(row["text"]):
            texts.setdefault(row["lang"], []).append(letters)
    return Languages(texts)


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id, lang_pred, score, fits`` of every document.

    A text that is NULL or has no letter is ``und`` with a score of 0. ``fits``
    is false for texts unlike anything their best language was learned from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "fits"])

    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return narrow.mapInArrow(run, "doc_id long, lang_pred string, score double, fits boolean")
