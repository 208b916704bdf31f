"""Secret scans against plain Python. All credentials here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from postlens.llm import secrets

KNOWN = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def _entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _known(text):
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
        flags = re.I | re.A if kind == "assign" else 0
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "secrets long, text string").withColumnRenamed("secrets", "id")
    docs = docs.withColumn("Secrets", F.lit("replaced"))
    return {r["id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find(docs).select("id", "secrets").collect()}


def test_known_forms_equal_plain_matching(spark):
    rng = random.Random(1)
    parts = [
        "token", "secret", "API_KEY", "apikey", "=", ": ", '"', "'", " ", "\n", "é", "\U0001f600", "AKIA", "AKIA" + "Q7" * 8,
        "ab12" * 6, "ab12" * 5, "abcde", "abcdef", "password=", "x", "K", "ſecret=abcdefgh",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    texts += [None, "", "secret=token: abcdefgh", "word " * 100_000 + "token=abcdefgh", "token=abcdef " * 2000]
    found = _found(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[0] in KNOWN] == _known(text or ""), text


def test_sliding_entropy_equals_every_window_counted(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghijklmnop"[: rng.randrange(2, 17)], k=rng.randrange(50))) for _ in range(300)]
    texts += ["a" * 9000 + "abcdefghijklmnopqrst", "ab" * 4090 + "abcdefghijklmnopqrst" + "ab" * 50]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, high in df.select("text", secrets.reaches_entropy(F.col("text"), 3.0)).collect():
        windows = [text[i : i + 20] for i in range(len(text) - 19)]
        assert high == any(_entropy(w) >= 3.0 - 1e-9 for w in windows), text


def test_random_strings_are_found_and_ordinary_ones_are_not(spark):
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(50)]
    harmless = [
        "Donaudampfschifffahrtsgesellschaft", "usr/share/lib/python3/dist-packages", "get_element_by_tag_name_2",
        "getElementsByTagNameAndClassName", "2023-02-25/2023-03-01-0007", "123e4567-e89b-12d3-a456-426614174000",
        "aB3xK9EXAMPLEqT7mN2pL5vR8wZ1", "====================----",
    ]
    found = _found(spark, [f"see {k} there" for k in keys + harmless])
    assert all(("random_text", 4, 44) in found[i] for i in range(len(keys)))
    assert not any(found[i] for i in range(len(keys), len(found)))
