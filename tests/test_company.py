"""Coordinated accounts, spread scores, word shifts, sessions and daily summaries against plain searches.

All posts, accounts and words below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.functions import sentiment
from postlens.operators import coordination, sessions, spreading, word_shift
from postlens.plans import day_summaries

UTC = dt.timezone.utc
START = dt.datetime(2023, 2, 25, 9, tzinfo=UTC)
LANDED = "username string, datetime timestamp, twitter_text string"
LEXICON = "word string, kind string, weight int"
MINUTE = dt.timedelta(minutes=1)


def test_coordinated_accounts_equal_a_search_over_all_posts(spark):
    rng = random.Random(1)
    names = ["Ann", "ann", "bo", "cy", "dee", "eve", "flo", "gus"]
    texts = ["vote now", "go home", "count again", "stay calm"]
    rows = [
        (rng.choice(names), START + MINUTE * rng.choice([0, 20, 60, 61, 121, 180, 240, 301, 600, 900]), rng.choice(texts))
        for _ in range(45)
    ]
    met = {}
    for (a, s, x), (b, t, y) in itertools.product(rows, rows):
        if a < b and x == y and abs(s - t) <= 60 * MINUTE:
            met.setdefault((a, b), set()).add(x)
    for least in (2, 3):
        pairs = {pair: len(found) for pair, found in met.items() if len(found) >= least}
        network = {name: name for pair in pairs for name in pair}
        for _ in names:
            for a, b in pairs:
                network[a] = network[b] = min(network[a], network[b])
        odd = [(None, START, "vote now"), ("hal", None, "vote now"), ("hal", START, None), ("hal", START, ""), rows[0]]
        landed = spark.createDataFrame(rows + odd, LANDED)
        got = {tuple(r)[:2]: tuple(r)[2:] for r in coordination.coordinated_accounts(landed, least).collect()}
        assert got == {pair: (n, network[pair[0]]) for pair, n in pairs.items()}
        assert got
    assert coordination.coordinated_accounts(spark.createDataFrame([], LANDED)).count() == 0


def test_a_round_of_spreading_leaves_the_texts_where_they_are(spark, monkeypatch):
    plans, walk = [], spreading._walk

    def watched(*given):
        walked = walk(*given)
        plans.append(walked._jdf.queryExecution().executedPlan().toString())
        return walked

    monkeypatch.setattr(spreading, "_walk", watched)
    landed = spark.createDataFrame([("u", START, f"good w{chr(97 + n)} day") for n in range(9)], LANDED)
    spreading.spread_scores(landed, spark.createDataFrame([("good", "polar", 50)], LEXICON)).collect()
    assert plans
    for plan in plans:
        assert "hashpartitioning(word#" in plan and "hashpartitioning(text#" not in plan


def test_spread_scores_solve_their_equations(spark):
    rng = random.Random(2)
    listed = {"good": 0.8, "bad": -0.6}
    vocabulary = [*listed, "very", *[f"w{chr(97 + n)}" for n in range(12)]]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 5))) for _ in range(25)] + ["far away", "away"]
    lexicon = [("good", "polar", 80), ("bad", "polar", -60), ("very", "intensifier", 130), ("far", "polar", None)]
    held = [set(t.split()) for t in dict.fromkeys(texts)]
    words = sorted(set().union(*held))
    matrix, target = np.eye(len(words)), np.zeros(len(words))
    for i, word in enumerate(words):
        if word in listed:
            target[i] = listed[word]
            continue
        mine = [t for t in held if word in t]
        for t in mine:
            for other in t:
                matrix[i, words.index(other)] -= 0.5 / len(mine) / len(t)
    exact = dict(zip(words, np.linalg.solve(matrix, target), strict=True))
    landed = spark.createDataFrame([("u", START, t) for t in [*texts, *texts, None, ""]], LANDED)
    got = {r["word"]: r for r in spreading.spread_scores(landed, spark.createDataFrame(lexicon, LEXICON)).collect()}
    assert set(got) == set(words) - {"good", "bad", "very", "far"}
    for word, r in got.items():
        assert r["score"] == pytest.approx(exact[word], abs=1e-8)
        assert r["texts"] == sum(word in t for t in held)
    assert got["away"]["score"] == 0
    nothing = spark.createDataFrame([], LANDED)
    assert spreading.spread_scores(nothing, spark.createDataFrame(lexicon, LEXICON)).count() == 0


def test_word_shifts(spark):
    lexicon = spark.createDataFrame(
        [("good", "polar", 50), ("bad", "polar", -50), ("odd", "polar", None), ("very", "intensifier", 150), ("not", "negator", None)],
        LEXICON,
    )
    rows = [("good good, very GOOD", "Yes"), ("not very bad odd", "Yes"), ("not good", "No"), (None, "No"), ("", "Yes")]
    core = spark.createDataFrame(rows, "twitter_text string, before_presidential_election string")
    got = {r["word"]: tuple(r)[1:] for r in word_shift.sentiment_word_shift(core, lexicon).collect()}
    good, bad = (0.5 + 0.5 + 0.75) / 4, 0.375 / 4
    assert got == {
        "good": (3, 1, pytest.approx(good), pytest.approx(-0.25), pytest.approx(-0.25 - good)),
        "bad": (1, 0, pytest.approx(bad), 0, pytest.approx(-bad)),
    }
    assert word_shift.sentiment_word_shift(core.limit(0), lexicon).count() == 0


def test_shifts_add_up_to_the_change_in_tone(spark, small_dir):
    lexicon = spark.read.parquet(f"{small_dir}/polarity_lexicon.parquet")
    scored = sentiment.with_lexicon_scores(jobs.build_core_mart(spark, small_dir), "twitter_text", lexicon)
    mean = F.sum(F.col("polarity") * F.col("polar_hits")) / F.sum("polar_hits")
    tone = dict(scored.groupBy("before_presidential_election").agg(mean).collect())
    rows = jobs.sentiment_word_shift(spark, small_dir).collect()
    assert sum(r["shift"] for r in rows) == pytest.approx(tone["No"] - tone["Yes"])


def _sessions(posts):
    """Sessions by walking through each account's posts."""
    found = []
    for name, time in sorted(set(posts)):
        if found and found[-1][0] == name and time - found[-1][2] <= 30 * MINUTE:
            found[-1][2:] = [time, found[-1][3] + 1]
        else:
            found.append([name, time, time, 1])
    return sorted(map(tuple, found))


def test_sessions_equal_a_walk_through_the_posts(spark):
    rng = random.Random(3)
    posts = [(rng.choice("abA"), START + MINUTE * 15 * rng.randrange(400)) for _ in range(400)]
    odd = [(None, START), ("a", None)]
    rows = spark.createDataFrame([*posts, *posts[:9], *odd], "username string, datetime timestamp")
    got = sorted(
        (r[0], r[1].astimezone(UTC), r[2].astimezone(UTC), r[3]) for r in sessions.posting_sessions(rows).collect()
    )
    assert got == _sessions(posts)
    assert any(a.date() != b.date() for _, a, b, _ in got)


@pytest.fixture()
def two_landings(spark, small_dir, scratch):
    """Half of the landed batches in one folder, all of them in another."""
    landed = spark.read.parquet(f"{small_dir}/lake_batches.parquet")
    landed.where("day(batch_date) % 2 = 0").write.parquet(f"{scratch}/half/lake_batches.parquet")
    return f"{scratch}/half", small_dir, landed


def test_sessions_take_up_late_batches(spark, two_landings, scratch):
    half, whole, landed = two_landings
    first = jobs.stream_posting_sessions(spark, half, f"{scratch}/run").count()
    rows = jobs.stream_posting_sessions(spark, whole, f"{scratch}/run")
    assert sorted(rows.collect()) == sorted(sessions.posting_sessions(landed).collect())
    assert 0 < first < rows.count()
    assert jobs.stream_posting_sessions(spark, whole, f"{scratch}/run").count() == rows.count()


def test_ranges_are_answered_from_summaries_of_all_batches(spark, two_landings, scratch):
    half, whole, landed = two_landings
    jobs.date_range_audience(spark, half, root=f"{scratch}/run")
    for _ in range(2):  # the second call finds nothing new
        got = jobs.date_range_audience(spark, whole, root=f"{scratch}/run").collect()
    posts = [
        (r["datetime"].astimezone(UTC).date(), r["username"], r["number_of_tweet_like"])
        for r in landed.where("datetime is not null").collect()
    ]
    days = [p[0] for p in posts]
    assert len(got) == 3 * ((max(days) - min(days)).days + 1)
    for r in got:
        mine = [p for p in posts if r["first_day"] <= p[0] <= r["last_day"]]
        assert r["posts"] == len(mine)
        authors = len({p[1] for p in mine} - {None})
        assert abs(r["authors"] - authors) <= 0.05 * authors
        likes = [p[2] for p in mine if p[2] is not None]
        for share, value in ((0.5, r["likes_p50"]), (0.99, r["likes_p99"])):
            if not likes:
                assert value is None
                continue
            assert value in likes
            assert sum(x < value for x in likes) <= (share + 0.01) * len(likes)
            assert sum(x <= value for x in likes) >= (share - 0.01) * len(likes)


def test_chosen_ranges(spark, scratch):
    schema = "batch_date date, feed string, username string, datetime timestamp, number_of_tweet_like long"
    day = START.date()
    landed = spark.createDataFrame([(day, "daily", None, START, None), (day, "daily", "a", None, 5)], schema)
    summaries = day_summaries.update_summaries(landed, f"{scratch}/run")
    week = dt.timedelta(days=7)
    ranges = [(day, day), (day, day), (day - week, day + week), (day + week, day), (day + week, day + week)]
    got = day_summaries.audience(summaries, spark.createDataFrame(ranges, "first_day date, last_day date")).collect()
    assert {tuple(r) for r in got} == {(*r, int(r[0] <= day <= r[1]), 0.0, None, None) for r in ranges}
    nothing = day_summaries.update_summaries(landed.limit(0), f"{scratch}/none")
    assert day_summaries.audience(nothing, day_summaries.ranges_to_every_day(nothing)).count() == 0
