"""Cleaning, spam flag, topic match and sentiment on hand-written edge cases."""

from __future__ import annotations

import random
import re

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import sentiment, text


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def _apply(spark, fn, values):
    rows = _one_col(spark, values).select(F.col("t"), fn("t").alias("out")).collect()
    return {r["t"]: r["out"] for r in rows}


CLEANING = [
    ("see https://t.co/x now", "see  now"),
    ("HTTP://X.CO", "HTTP://X.CO"),
    ("x https://t.co/a\xa0keep", "x \xa0keep"),
    ("@bobhttps://t.co/x y", " y"),
    ("#a@b#c", ""),
    ("a@b.com", "a.com"),
    ("#élection #voté", "#élection é"),
    ("a😀b🇳🇬c", "abc"),
    ("🤣❤", "🤣❤"),
    ("\U0001F5F3\N{VARIATION SELECTOR-16}", "\N{VARIATION SELECTOR-16}"),
    ("@😀bob", "@bob"),
    ("👍🏽 ok", " ok"),
    ("tab\tstays https://a.b\tend", "tab\tstays \tend"),
]


def test_clean_text_edge_cases(spark):
    got = _apply(spark, text.clean_text, [i for i, _ in CLEANING])
    for raw, want in CLEANING:
        assert got[raw] == want, raw


def test_clean_text_keeps_null(spark):
    out = _one_col(spark, [None]).select(text.clean_text("t").alias("c")).first()["c"]
    assert out is None


def test_each_pass_alone(spark):
    got = _apply(spark, text.strip_urls, ["a https://x.y/z?q#f b", "HTTPS://Q"])
    assert got == {"a https://x.y/z?q#f b": "a  b", "HTTPS://Q": "HTTPS://Q"}
    got = _apply(spark, text.strip_mentions, ["@ lone", "x@é", "@a_1b!"])
    assert got == {"@ lone": "@ lone", "x@é": "x@é", "@a_1b!": "!"}
    got = _apply(spark, text.strip_hashtags, ["#votó", "# lone", "#a#b"])
    assert got == {"#votó": "ó", "# lone": "# lone", "#a#b": ""}


# Contact solicitations below are invented for the test.
SPAM = [
    ("contact us today", 0),
    ("contact:0800", 0),
    ("contact: \N{ARABIC-INDIC DIGIT THREE}", 0),
    ("contact media desk", 0),
    ("contact usual", 0),
    ("😀contact us", 0),
    ("Contact us", 1),
    ("please contact us", 1),
    ("hi\ncontact us", 1),
    ("@desk contact me", 1),
    ("contact: none", 1),
    ("contact me", 0),
]


def test_relevance_flag_on_cleaned_text(spark):
    got = _apply(spark, lambda c: text.relevance_flag(text.clean_text(c)), [t for t, _ in SPAM])
    for raw, want in SPAM:
        assert got[raw] == want, raw
    null_flag = _one_col(spark, [None]).select(text.relevance_flag("t").alias("f")).first()["f"]
    assert null_flag == 1


TOPIC = [
    ("INEC,", True),
    ("#INEC", True),
    ("(INEC)", True),
    ("INEC's", True),
    ("the inec", True),
    ("cinecity", False),
    ("inecs", False),
    ("@inec_watch", False),
    ("inec2", False),
    ("éinec", False),
]


def test_topic_whole_word(spark):
    got = _apply(spark, text.mentions_topic, [t for t, _ in TOPIC])
    for raw, want in TOPIC:
        assert got[raw] is want, raw


def test_hashtag_outside_links(spark):
    cases = {"see https://x.y/#a": False, "#élection": False, "go #vote": True, "a#_": True}
    assert _apply(spark, text.has_hashtag_outside_links, list(cases)) == cases


def test_split_words_keeps_empty_and_punctuation(spark):
    rows = _one_col(spark, ["The  Vote inec,", "polls\nopen", ""]).select(
        "t", text.split_words("t").alias("w")
    ).collect()
    got = {r["t"]: r["w"] for r in rows}
    assert got["The  Vote inec,"] == ["the", "", "vote", "inec,"]
    assert got["polls\nopen"] == ["polls\nopen"]
    assert got[""] == [""]


# Property test: the native passes equal the same patterns run by Python's
# regex module, one pass after another, on text drawn from tricky characters.
_ALPHABET = list("ab_#@: /\t\n.") + [
    "https://", "http://", "HTTP://", "\xa0", " ", " ", "\x85", "\x1c",
    "é", "😀", "🇳", "🤣", "\U0001F5F3", "️", "‍", "contact", "us", "٣",
]


def _py_pattern(p: str):
    """The same pattern for Python's regex module, which spells code points as \\U."""
    return regex.compile(regex.sub(r"\\x\{([0-9A-Fa-f]+)\}", lambda m: "\\U%08x" % int(m.group(1), 16), p))


_PY_PASSES = [_py_pattern(p) for p in (text.URL, text.MENTION, text.HASHTAG, text.EMOJI)]


def _py_clean(s: str) -> str:
    for p in _PY_PASSES:
        s = p.sub("", s)
    return s


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(_ALPHABET), max_size=12).map("".join), min_size=1, max_size=25))
def test_native_cleaning_equals_python_regex(spark, texts):
    rows = _one_col(spark, texts).select("t", text.clean_text("t").alias("c"),
                                         text.relevance_flag(text.clean_text("t")).alias("f")).collect()
    contact = _py_pattern(text.CONTACT)
    for r in rows:
        assert r["c"] == _py_clean(r["t"]), repr(r["t"])
        assert r["f"] == (0 if contact.search(r["c"]) else 1), repr(r["t"])


LEXICON = [
    ("good", "polar", 60),
    ("bad", "polar", -60),
    ("great", "polar", 90),
    ("worthless", "polar", -80),
    ("very", "intensifier", 150),
    ("not", "negator", None),
    ("never", "negator", None),
    ("no", "negator", None),
]

SCORES = [
    ("good", 0.6, 1),
    ("GOOD!", 0.6, 1),
    ("very bad", -0.9, -1),
    ("not good", -0.3, -1),
    ("not very bad", 0.45, 1),
    ("very great", 1.0, 1),
    ("good bad", 0.0, 0),
    ("results today", 0.0, 0),
    ("", 0.0, 0),
    ("never good, very good", (-300000 + 900000) / 2e6, 1),
    ("not not good", -0.3, -1),
    ("very very bad", -0.9, -1),
]


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, weight int")


def _scores(spark, max_entries):
    df = spark.createDataFrame([(t,) for t, _, _ in SCORES] + [(None,)], "t string")
    out = sentiment.with_lexicon_scores(df, "t", _lexicon(spark), max_entries)
    return {r["t"]: (r["polarity"], r["tweet_sentiment"]) for r in out.collect()}


def test_sentiment_scores_literal_map(spark):
    got = _scores(spark, sentiment.MAX_LITERAL_ENTRIES)
    for t, pol, sign in SCORES:
        assert abs(got[t][0] - pol) < 1e-12 and got[t][1] == sign, t
    assert got[None] == (0.0, 0)


def test_sentiment_scores_join_path_matches(spark):
    # A bound of zero entries forces the join strategy used for large lexicons.
    assert _scores(spark, 0) == _scores(spark, sentiment.MAX_LITERAL_ENTRIES)


def test_polarity_sign_has_no_neutral_band(spark):
    df = spark.createDataFrame([(1e-9,), (-1e-9,), (0.0,), (None,)], "p double")
    got = [r[0] for r in df.select(sentiment.polarity_sign("p")).collect()]
    assert got == [1, -1, 0, 0]


def _letters(i: int) -> str:
    out = ""
    while True:
        out = chr(ord("a") + i % 26) + out
        i //= 26
        if i == 0:
            return out


def _generated_lexicon():
    """300 polar words in 15 weight groups, 12 intensifiers and 5 negators."""
    rows = [(f"pol{_letters(i)}", "polar", (i % 15) * 13 - 91) for i in range(300)]
    rows += [(f"int{_letters(i)}", "intensifier", 120 + 40 * (i % 3)) for i in range(12)]
    rows += [(f"neg{_letters(i)}", "negator", None) for i in range(5)]
    return rows


def _py_score(text: str, lex: dict) -> tuple[int, int]:
    toks = re.findall(r"[a-z]+(?:'[a-z]+)?", text.lower())
    total = hits = 0
    for i, tok in enumerate(toks):
        entry = lex.get(tok)
        if entry is None or entry[0] != "polar":
            continue
        prev = lex.get(toks[i - 1]) if i >= 1 else None
        if prev is not None and prev[0] == "intensifier":
            m, neg = prev[1], (lex.get(toks[i - 2]) if i >= 2 else None)
        else:
            m, neg = 100, prev
        n = -50 if neg is not None and neg[0] == "negator" else 100
        total += max(-1_000_000, min(1_000_000, entry[1] * m * n))
        hits += 1
    return total, hits


@pytest.mark.parametrize("max_entries", [sentiment.MAX_LITERAL_ENTRIES, 0])
def test_generated_lexicon_matches_python_scorer(spark, max_entries):
    rows = _generated_lexicon()
    lex = {w: (k, wt) for w, k, wt in rows}
    rng = random.Random(7)
    vocab = [w for w, _, _ in rows] + ["the", "vote", "it's", "ok", "INEC,"]
    texts = [
        " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 15))) + rng.choice(["", "!", " ."])
        for _ in range(400)
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    lexicon = spark.createDataFrame(rows, "word string, kind string, weight int")
    out = sentiment.with_lexicon_scores(df, "t", lexicon, max_entries)
    for r in out.collect():
        total, hits = _py_score(r["t"], lex)
        assert r["polar_hits"] == hits, r["t"]
        want = 0.0 if hits == 0 else total / (1_000_000 * hits)
        assert abs(r["polarity"] - want) < 1e-12, r["t"]
        assert r["tweet_sentiment"] == (total > 0) - (total < 0), r["t"]
