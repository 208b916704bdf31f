"""Repeats, scores, page texts, token records and languages, against brute force and round trips."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import extract, jobs, langid, ppm, records, repeats

DOCUMENTS = "doc_id long, text string, n_spans string"


def _without_repeats(rows):
    first = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            first[t[p : p + 50]] = min(first.get(t[p : p + 50], i), i)
    kept = {}
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept[i] = bytes(b for b, g in zip(t, gone, strict=True) if not g)
    return kept


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_equal_brute_force(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(7)
    pool = ["".join(rng.choices("abcd", k=n)) for n in (30, 49, 50, 51, 70, 200)] + ["ab" * 60, "é" * 40]
    texts = ["".join(rng.choice(pool)[rng.randrange(3) :] for _ in range(rng.randrange(6))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], DOCUMENTS)
    want = _without_repeats([(i, (t or "").encode()) for i, t in enumerate([*texts, None])])
    rows = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == want
    assert all(r["n_removed"] == r["n_bytes"] - len(r["kept"]) for r in rows)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_every_copy_of_a_passage_goes(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    # Segments are passed on after every document, so none is settled by another one on the way.
    monkeypatch.setattr(repeats, "SEGMENT_BYTES", 1)
    rng = random.Random(11)
    passage, *fill = ("".join(rng.choices("abcdefgh", k=n)) for n in (400, 90, 80, 70, 60, 50))
    texts = {3: fill[0] + passage, 5: fill[1] + passage + fill[2] + passage + fill[3], 7: passage + fill[4] + passage}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCUMENTS)
    rows = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == _without_repeats([(i, t.encode()) for i, t in texts.items()])
    assert {r["doc_id"]: r["n_spans"] for r in rows} == {3: 0, 5: 2, 7: 2}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_documents_that_share_an_id_are_cut_apart(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(12)
    passage, *own = ("".join(rng.choices("abcdefgh", k=n)) for n in (100, 300, 300, 300, 300, 300))
    rows = [(1, passage), (2, passage + own[0]), (2, own[1]), (None, own[2] + passage), (None, own[3]), (None, own[3] + own[4])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCUMENTS)
    got = [(r["doc_id"], bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect()]
    want = [(1, passage), (2, own[0]), (2, own[1]), (None, own[2]), (None, own[3]), (None, own[3] + own[4])]
    assert Counter(got) == Counter(want)


def test_anchors_are_spread_evenly():
    raw = "".join(random.Random(13).choices("abcdefgh", k=100_000)).encode() + b"\xff"
    anchors, starts, counts, _ = repeats.segments(raw, np.array([100_000]))
    assert counts.sum() == 100_000 - repeats.LEAST + 1 and (np.diff(starts) == counts[:-1]).all()
    shares = np.bincount(repeats._range(np.unique(anchors), 8), minlength=8) / len(np.unique(anchors))
    assert shares.max() < 0.2


def _log10_probability(rows):
    """Prediction by partial matching straight from its definition."""
    order = ppm.ORDER
    follow = [defaultdict(Counter) for _ in range(order + 1)]
    framed = [b"\xff" * order + (t or "").lower().encode() + b"\xff" for t, _ in rows]
    for f, (_, train) in zip(framed, rows, strict=True):
        for i in range(order, len(f) if train else 0):
            for k in range(order + 1):
                follow[k][f[i - k : i]][f[i]] += 1

    def probability(context, byte):
        excluded, price = set(), 1.0
        for k in range(order, -1, -1):
            if not (seen := follow[k].get(context[order - k :])):
                continue
            left = {b: n for b, n in seen.items() if b not in excluded}
            if byte in left:
                return price * (left[byte] - 0.5) / sum(left.values())
            if left:
                price *= len(left) / (2 * sum(left.values()))
            excluded = set(seen)
        return price / (256 - len(excluded))

    assert math.isclose(sum(probability(b"\xffthe ", b) for b in range(256)), 1)
    return [sum(math.log10(probability(f[i - order : i], f[i])) for i in range(order, len(f))) for f in framed]


@pytest.mark.parametrize("sent", [ppm.SENT, 3, 0])
def test_scores_equal_the_definition(spark, sent):
    rows = [("the cat sat on the mat", True), ("a zebra on thé mat", False), (None, False), ("", True), ("THE cat the", True)]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(rows)], "doc_id long, text string, train boolean")
    got = {r["doc_id"]: r for r in ppm.score(docs, sent).collect()}
    words = [[*(t or "").lower().split(), None] for t, _ in rows]
    counts = Counter(w for ws, (_, train) in zip(words, rows, strict=True) if train for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    for i, want in enumerate(_log10_probability(rows)):
        assert math.isclose(got[i]["score"], want, abs_tol=1e-9)
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts[w] + 1) / total) for w in words[i]), abs_tol=1e-9)
        assert got[i]["n_known"] == sum(w in counts for w in words[i])


def test_words_and_runs_are_told_apart():
    rng = np.random.default_rng(1)
    words = [bytes(rng.choice(list(b"ab\0\xc3"), n).tolist()) for n in rng.integers(1, 30, 5000)]
    words += [b"a" * n for n in range(1, 40)]
    text = b"\t ".join(words) + b"\n"
    hashes = ppm.tokens(text).tolist()
    assert len(hashes) == len(words) + 1 and hashes[-1] == ppm.tokens(b"")[0]
    assert len(set(zip(hashes, [*words, b""], strict=True))) == len(set(hashes)) == len({*words, b""})

    # A table that lacks some of the keys asked for.
    keys = np.unique(ppm.runs(text))
    some, values = keys[::3], np.arange(len(keys[::3])) / 7
    total, known, others, uses = ppm.Lookup(some, values).find(np.concatenate([keys, keys[:9]]))
    assert math.isclose(total, values.sum() + values[:3].sum()) and known == len(some) + 3
    assert set(others) == set(keys) - set(some) and uses.sum() == len(keys) + 9 - known


def test_scores_of_an_empty_table(spark):
    assert ppm.score(spark.createDataFrame([], "doc_id long, text string, train boolean")).collect() == []


def test_scores_with_a_missing_id(spark, tmp_path):
    rows = [(i, f"text number {i}") for i in range(30)] + [(None, "text without an id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.text_scores(spark, str(tmp_path)).collect()}
    assert len(got) == 31 and got[None]["held_out"] is False
    # Its words were learned: four and the end of the text.
    assert got[None]["n_known"] == got[None]["n_tokens"] == 5
    unknown = spark.createDataFrame([("a b", True), ("c", None)], "text string, train boolean")
    assert {r["train_tokens"] for r in ppm.score(unknown).collect()} == {3}


def test_languages_with_a_missing_id(spark, tmp_path):
    words = {"en": "the house and the garden", "de": "das Haus und der Garten"}
    rows = [(i, f"{words[lang]} {i}", lang) for i in range(30) for lang in words] + [(None, "the garden", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert [r["held_out"] for r in got if r["doc_id"] is None] == [False]
    assert {r["held_out"] for r in got} == {False, True}


def test_copies_of_a_page_are_no_template(spark):
    page = "<html><head><title>{}</title></head><body><div><p>A story</p><p>told once</p></div></body></html>"
    pages = [(i, f"http://copies.example/{i}", page.format(i % 2)) for i in range(8)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["text"] for r in extract.main_text(rows).collect()} == {"A story\ntold once"}


def test_menus_of_a_part_of_a_large_host_go(spark):
    menu = "<div><p>Home page</p></div>"
    pages = [(i, f"http://large.example/{i}", f"{menu if i < 60 else ''}<p>Story {i}</p>") for i in range(4000)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract.main_text(rows).collect()} == {i: f"Story {i}" for i in range(4000)}


def test_main_text_without_template(spark):
    menu = "<div><p>Home page</p><p>All topics</p></div>"
    pages = [
        (i, f"http://site.example/{i}", f"{menu}<div><p>Story {i} &amp; more<br>text</p><p>End\n {i}</p></div>", "x") for i in range(8)
    ]
    pages += [
        (10, "http://b.example/", "<nav>menu<div class='ad'>buy<article><h1>Title</h1><p>A <b>b</b><p>C<script>x('</p>')</script></article><footer>f</footer>", "x"),
        (11, "http://b.example/", "<article><p>Text</p><section id=comments><article>Nice!</article></section></article></p", "x"),
        (12, None, None, "x"),
        (13, "", "<p>cut &amp; off</p", "x"),
    ]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract.main_text(rows).collect()}
    assert got == {i: f"Story {i} & more text\nEnd {i}" for i in range(8)} | {10: "Title\nA b\nC", 11: "Text", 12: "", 13: "cut & off"}


def _crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_masked_checksums():
    assert _crc32c(b"123456789") == 0xE3069283  # the check value of CRC-32C
    for size in (0, 1, 3, 4, 8, 511, 512, 513, 4095, 4096, 4097, 9000):
        data, crc = random.Random(size).randbytes(size), records.Crc32c()
        plain = _crc32c(data)
        assert crc.masked(data) == ((plain >> 15 | plain << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_words_are_encoded_as_in_whole_texts():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder = records.Encoder(definition)
    texts = ["", "One two, TWO one.", "a\x1fb \x1f c", "  don't  12,3\n", "Ünï 漢字 ΑΣ Σ"]
    for text, data in zip(texts * 2, [*encoder.encode(texts, 1), *encoder.encode(texts, 1)], strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(data, "<u2").tolist() == [*whole, 1]


def test_records_round_trip(spark, scratch):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    texts = ["The cat's mat", None, "", "ünï  code 12,5", "The cat's mat", "long " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    index = records.write(docs, f"{scratch}/r", definition).orderBy("doc_id").collect()
    encode, before = Tokenizer.from_str(definition).encode, 0
    for row, text in zip(index, texts, strict=True):
        (ids,) = records.read_at(f"{scratch}/r", [(row["file"], row["offset"])], "<u2")
        assert ids.tolist() == [*encode(text or "", add_special_tokens=False).ids, 1]
        assert row["tokens_before"] == before
        before += len(ids)
    path = Path(scratch, "r", index[0]["file"])
    path.write_bytes(path.read_bytes()[:-5] + b"\0" * 5)
    last = max((r for r in index if r["file"] == index[0]["file"]), key=lambda r: r["offset"])
    with pytest.raises(ValueError, match="damaged"):
        list(records.read_at(f"{scratch}/r", [(last["file"], last["offset"])], "<u2"))


def test_languages_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held_out = F.pmod("doc_id", F.lit(5)) == 0
    odd = spark.createDataFrame([(-1, None), (-2, "12 ... ²"), (-3, "")], "doc_id long, text string")
    languages = langid.fit(docs.where(~held_out))
    found = langid.identify(docs.where(held_out).select("doc_id", "text").union(odd), languages)
    rows = found.join(docs.select("doc_id", "lang"), "doc_id", "left").collect()
    known = [r for r in rows if r["doc_id"] >= 0]
    assert sum(r["lang_pred"] == r["lang"] for r in known) >= 0.97 * len(known)
    assert {(r["lang_pred"], r["score"]) for r in rows if r["doc_id"] < 0} == {("und", 0.0)}
    nothing = langid.fit(docs.limit(0))
    assert {r["lang_pred"] for r in langid.identify(odd, nothing).collect()} == {"und"}


def test_words_and_their_punctuation_encode_like_whole_texts():
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder = records.Encoder(tokenizer)
    texts = [
        "Well... it's 'quoted', isn't it?! (yes)", "a_b_ x-- 12%, 3.5. \u00e9t\u00e9. caf\u00e9!! \u00df?", "don't' 's '' ... ???",
        "<|endoftext|> <|endoftext|>. a<|endoftext|>!", "\u0663. \u2026. e\u0301. a\u0301!", "", None, "\x1f, a\x1f. \u4e2d\u6587, \u4e2d.",
    ]
    for _ in range(2):  # also from memory
        got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts, 1)]
        whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert got == [[*w.ids, 1] for w in whole]


def test_words_of_latin_letters_skip_the_splitting_of_texts():
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder = records.Encoder(tokenizer)
    assert {ord(c) for c in "az\u00e9\u00fc\u00df\u0142"} <= set(encoder.letters)
    letters = [chr(c) for c in range(ord("A"), 0x250) if chr(c).isalpha()]
    words = [f"{a}{b}e{a}" for a, b in zip(letters, letters[7:], strict=False)]  # made up
    got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(words, 1)]
    assert got == [[*w.ids, 1] for w in encoder.tokenizer.encode_batch(words, add_special_tokens=False)]
