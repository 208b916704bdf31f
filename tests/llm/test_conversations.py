"""Conversation repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from postlens.llm import conversations

BLANKS = " \t\n\x0b\x0c\r"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        role, text = role or "", text or ""
        words = text.strip(BLANKS)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None
        out.append((role, text, fault or ("truncated" if words[-1] not in ".!?" else None)))
        seen.add((role, text))
    return out


def _search(turns):
    """Cheapest edits by trying every edit in every state, with whole strings."""
    best = {0: (0, "", ())}
    for turn in [*turns, None]:
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                for role in set(NEXT[state]) & set("ua"):
                    new = (cost + 5, audit + "I", (*out, (NAMES[role], "")))
                    best[NEXT[state][role]] = min(best.get(NEXT[state][role], new), new)
        if turn is None:
            return min(best[s] for s in (0, 3) if s in best)
        role, text, fault = turn
        after = {}
        for state, (cost, audit, out) in best.items():
            options = [(state, (cost + 2, audit + "D", out))]
            if fault in (None, "truncated"):
                cost += 5 if fault else 0
                if role[:1] in NEXT[state]:
                    options.append((NEXT[state][role[0]], (cost, audit + "K", (*out, (role, text)))))
                for r in set(NEXT[state]) & set("ua"):
                    options.append((NEXT[state][r], (cost + 1, audit + "R", (*out, (NAMES[r], text)))))
            for state_after, new in options:
                after[state_after] = min(after.get(state_after, new), new)
        best = after


def _compare(spark, talks):
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string")
    report, repaired = conversations.repair(df)
    report = {r["conv_id"]: r for r in report.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversations.transcript_digests(repaired).collect()}
    kept = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        kept[r["conv_id"]].append((r["role"], r["text"]))
    assert set(report) == set(talks)
    for talk, turns in talks.items():
        faults, r = _faults(turns), report[talk]
        cost, audit, out = _search(faults)
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert tuple(kept[talk]) == out
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(f == name for *_, f in faults) for name in ("blank", "duplicate", "truncated")
        ]
        pairs = zip(faults, faults[1:], strict=False)
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
        if out:
            assert digests[talk] == sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def test_edits_equal_an_exhaustive_search(spark):
    rng = random.Random(1)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "cut", " \n", None, "a. "]
    talks = {
        c: [(rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"{i}.") for i in range(rng.randrange(1, 12))]
        for c in range(300)
    }
    _compare(spark, talks)


def test_long_and_unidentified_conversations(spark):
    rng = random.Random(2)
    long = [(rng.choice(["user", "assistant"]), f"{i}" + rng.choice(["", ".", "?"])) for i in range(3000)]
    _compare(spark, {1: long, None: [("user", "Hi."), ("user", "Hi."), ("assistant", "Yes")]})


def test_turn_numbers_with_gaps_and_none(spark):
    rows = [(1, None, "user", "a."), (1, 3, "user", "b."), (1, 3, "assistant", "c."), (1, 7, "user", "d."), (2, None, "user", "e.")]
    report, _ = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: r["gaps"] for r in report.collect()} == {1: 3, 2: 0}


@pytest.mark.parametrize("rules", [[], ["ua", "ua".replace("u", chr(conversations.FIRST_RULE)), "xU"]])
def test_grammar_does_not_change_the_edits(rules):
    symbols = "suaUaxuauauaoxUA"
    short = symbols
    for i, pair in enumerate(rules):
        short = short.replace(pair, chr(conversations.FIRST_RULE + i))
    plain = conversations.cheapest(symbols, conversations.matrices([]))
    assert conversations.cheapest(short, conversations.matrices(rules)) == plain


def test_no_turns(spark):
    report, repaired = conversations.repair(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    )
    assert report.count() == repaired.count() == conversations.transcript_digests(repaired).count() == 0
