"""Quality rules, near duplicates, benchmark items, source mix, shards and the pipeline over them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from postlens.llm import decontaminate, mixing, quality, sharding, simhash

COLUMNS = "doc_id long, text string, source string, size string, shard string"
ODD = [None, "", " \n\t ", "one", "same text here", "same text here", "é ü", "word " * 5000]


def _docs(spark, texts, sources=(None,)):
    """Made-up documents with a NULL id and columns named like results."""
    rows = [(i or None, t, sources[i % len(sources)], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def _prose(rng, words=60):
    return " ".join("".join(rng.choices("aehinorst", k=rng.randrange(3, 8))) for _ in range(words)) + "."


def test_counts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=n)) + "\n#a b\n#a b\n" for n in range(0, 60, 3)] + ODD
    for row in quality.with_counts(_docs(spark, texts)).collect():
        words = (row["text"] or "").encode().split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (row["text"] or "").split("\n") if x.encode().split()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_repeat_words"] == len(covered)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == (row["text"] or "").count("#")


def test_votes_tell_junk_from_prose_without_labels(spark):
    rng = random.Random(2)
    good = [_prose(rng) for _ in range(200)]
    junk = [_prose(rng).replace(" ", "*** ") for _ in range(20)] + [_prose(rng).upper() + "!!" for _ in range(20)]
    kept = {r["doc_id"] for r in quality.keep_good(_docs(spark, ["", *good, *junk])).collect()}
    assert kept == set(range(1, 201))


@pytest.mark.parametrize("texts", [[], ODD])
def test_every_stage_takes_odd_and_empty_tables(spark, texts, tmp_path):
    spark.createDataFrame([(1, None), (2, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        stage(spark, docs, str(tmp_path)).collect()
    assert sharding.with_shard(docs).count() == len(texts)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64)]
    for _ in range(40 if distance == 3 else 200):  # a crowd of neighbours, then loners
        prints.append(rng.choice(prints) ^ sum({1 << rng.randrange(64) for _ in range(rng.choice((1, 2, 3, 6)))}))
    prints = {p - (p >> 63 << 64) for p in prints + [rng.getrandbits(64) for _ in range(30)]}

    def groups(pairs):
        head = {p: p for p in prints}

        def find(x):
            while head[x] != x:
                x = head[x]
            return x

        for a, b in pairs:
            low, high = sorted((find(a), find(b)))
            head[high] = low
        return {p: find(p) for p in prints}

    close = [(a, b) for a in prints for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    found = [tuple(r) for r in simhash.links(spark.createDataFrame([(p,) for p in prints], "simhash long"), distance).collect()]
    assert set(found) <= set(close)
    assert groups(found) == groups(close)


def test_fingerprint_equals_its_definition():
    text = "The cat SAT on É the mat the cat sat"
    words = "the cat sat on É the mat the cat sat".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("A b") == simhash.fingerprint(" a\nb ")
    assert simhash.fingerprint(None) == 0


def test_one_document_of_a_group_stays(spark):
    rng = random.Random(3)
    long = _prose(rng, 3000)
    docs = _docs(spark, [long, long, "other text of its own", long + " more", long])
    assert [r["doc_id"] for r in simhash.keep_first(docs).orderBy("doc_id").collect()] == [1, 2]
    assert {r["component_id"] for r in simhash.near_duplicates(docs).collect()} == {1, 2}


def test_edited_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    items = [_prose(rng, 40) for _ in range(20)]
    edited = items[3].split()
    edited[10], edited[20:22] = "changed", []
    texts = ["", _prose(rng) + " " + items[5].upper() + " " + _prose(rng), _prose(rng) + " " + " ".join(edited), *(_prose(rng, 300) for _ in range(50))]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "too short")], "item_id long, text string")
    docs = _docs(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_items(docs, bench).collect()}
    assert set(found) == {(1, 5), (2, 3)}
    assert found[1, 5]["similarity"] == 1 and (found[1, 5]["first_word"], found[1, 5]["last_word"]) == (60, 99)
    assert decontaminate.without_items(docs, bench).count() == len(texts) - 2


@pytest.mark.parametrize("every", [4, 5])
def test_items_without_five_words_in_a_row_are_found(spark, every):
    rng = random.Random(6)
    item = [f"term{n}" for n in range(40)]
    edited = ["changed" if n % every == every - 1 else w for n, w in enumerate(item)]
    docs = _docs(spark, [_prose(rng, 300), _prose(rng) + " " + " ".join(edited) + " " + _prose(rng)])
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, bench).collect()] == [(1, 1)]
    assert [r["doc_id"] for r in decontaminate.without_items(docs, bench).collect()] == [None]


def test_mix_meets_quotas_and_repeats_at_most_twice(spark):
    rng = random.Random(5)
    docs = _docs(spark, [_prose(rng, rng.randrange(1, 90)) for _ in range(400)], ["a", "b", None, "a", "c"])
    mix = mixing.Mix(docs, F.array("source"))
    taken = defaultdict(int)
    for row in mix.taken().collect():
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["pattern"][0]] += row["taken"]
    assert set(taken) == {"a", "b", "c", None}
    assert all(abs(taken[s] - mix.targets[s]) <= 1 for s in taken)
    again = mixing.Mix(docs.repartition(7), F.array("source"))
    assert sorted(map(str, again.taken().collect())) == sorted(map(str, mix.taken().collect()))


def test_overlapping_sources_are_routed_before_anything_is_repeated():
    # "b" needs the shared words, so "a" is served from its own.
    assert mixing.route([(("a",), 10), (("a", "b"), 10)], {"a": 10, "b": 10}, 2) == [10, 10]
    assert sum(mixing.route([(("a",), 10), (("a", "b"), 10)], {"a": 25, "b": 10}, 2)) == 35


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(6)
    docs = _docs(spark, ["x" * rng.randrange(200) for _ in range(3000)])
    rows = sharding.assign(docs, 7).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 400
    for shard in sizes:
        slots = [r["slot"] for r in rows if r["shard"] == shard]
        assert slots == list(range(len(slots)))
    placed = {r["doc_id"]: r["shard"] for r in sharding.with_shard(docs, 7).collect()}
    assert placed == {r["doc_id"]: r["shard"] for r in rows}
