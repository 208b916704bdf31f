"""Merkle manifests against trees built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from postlens.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at - at % 3
        out += [n for i, n in enumerate(level[first : first + 3], first) if i != at]
        at //= 3
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_whole_trees(spark, levels):
    """Groups of every shape, one of them NULL, whatever the height of the blocks."""
    sizes = {None: 5, "a": 1, "b": 3, "c": 28, "é": 10, "d": 9}
    rows = [(g, i, f"{g}{i}") for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source string, id long, root string")
    df = df.withColumn("leaf", manifest.digest("source", "id", "root"))
    changed = F.when(F.col("id") == 2, "x").otherwise(F.col("leaf"))
    found = manifest.verify(df.withColumn("received", changed), "source", "id", levels).collect()

    leaf = {(r["source"], r["id"]): r["leaf"] for r in found}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([leaf[g, i] for i in range(sizes[g])]) for g in groups}
    top = _levels([trees[g][-1][0] for g in groups])
    assert len(found) == len(rows)
    for r in found:
        group = r["source"]
        proof = _siblings(trees[group], r["id"]) + _siblings(top, groups.index(group))
        assert r["subroot"] == trees[group][-1][0]
        assert r["root"] == top[-1][0]
        assert r["proof_sha256"] == _hash(*proof)
        assert r["verified"] == (r["id"] != 2) == (r["folded_root"] == r["root"])


def test_digest_frames_values(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(manifest.digest("a", "b", "c", "d")).first()[0] == _hash("1:7", "-", "2:é", "0:")


@pytest.mark.parametrize("rows", [[], [(None, None, None)] * 4 + [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y")]])
def test_empty_tables_repeated_rows_and_missing_ids(spark, rows):
    df = spark.createDataFrame(rows, "source string, id long, text string").withColumn("leaf", manifest.digest("text"))
    found = manifest.verify(df.withColumn("received", F.col("leaf")), "source", "id").collect()
    assert len(found) == len(rows)
    assert all(r["verified"] for r in found)


def test_places_in_the_log_follow_the_order_of_completion():
    for leaves in range(1, 100):
        log = []
        height = manifest.height(leaves)
        for last in range(leaves):
            for level in range(height + 1):
                if level and (last + 1) % 3**level and last + 1 < leaves:
                    break
                log.append((level, last // 3**level))
        assert [manifest.position(level, at, leaves) for level, at in log] == list(range(len(log)))
