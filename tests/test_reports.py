"""Hand-built cases for the lake and dashboard reports: tags, mentions, shifts, lag."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens.operators import reports
from postlens.schemas import API_FEED, LANDED_POST, MART, STORED_POST

UTC = dt.timezone.utc
CUT = dt.datetime(2023, 2, 25, 7, 0, 0, tzinfo=UTC)
DAY = dt.date(2023, 2, 25)


def _landed(batch, feed, ts, text, user="u", likes=1):
    return (batch, feed, ts, text, user, None, None, None, None, 0, likes)


def _lake(spark, rows):
    return spark.createDataFrame(rows, LANDED_POST)


def test_hashtag_trend_counts_posts_and_uses(spark):
    ts = dt.datetime(2023, 2, 25, 9, 0, tzinfo=UTC)
    long_text = " ".join(f"#t{i % 50}" for i in range(2000))
    rows = [
        _landed(DAY, "daily", ts, "#Vote #vote #VOTE now #élection"),
        _landed(DAY, "daily", ts, "see https://x.org/#vote and #Vote2023"),
        _landed(DAY, "daily", ts, "HTTPS://X.ORG/#upper counts"),
        _landed(DAY, "daily", None, "#vote undated"),
        _landed(DAY, "daily", ts, None),
        _landed(DAY, "daily", ts, ""),
        _landed(DAY, "daily", ts, long_text),
    ]
    got = {
        (r["tag"]): (r["posts"], r["uses"])
        for r in reports.hashtag_trend(_lake(spark, rows)).collect()
    }
    assert got["vote"] == (1, 3)
    assert got["vote2023"] == (1, 1)
    # An upper-case scheme is not a link, so its fragment counts as a tag.
    assert got["upper"] == (1, 1)
    assert got["t0"] == (1, 40)
    assert len([t for t in got if t.startswith("t") and t[1:].isdigit()]) == 50
    assert "élection" not in got


def test_mention_reach_counts_each_post_once(spark):
    # Handles and authors below are made up for the test.
    before = CUT
    after = CUT + dt.timedelta(seconds=1)
    rows = [
        _landed(DAY, "daily", before, "@Desk @Desk hi", "amy", 5),
        _landed(DAY, "daily", before, "@desk lower", "amy", 1),
        _landed(DAY, "daily", after, "@Desk later", "bo", None),
        _landed(DAY, "daily", None, "@Desk undated", None, 2),
    ]
    got = {
        (r["handle"], r["before_presidential_election"]): (r["posts"], r["authors"], r["likes"])
        for r in reports.mention_reach(_lake(spark, rows)).collect()
    }
    assert got[("Desk", "Yes")] == (1, 1, 5)
    assert got[("desk", "Yes")] == (1, 1, 1)
    # An undated post reads as after the cutoff; a NULL author adds no author.
    assert got[("Desk", "No")] == (2, 1, 2)


def _core_row(user, ts, sentiment):
    period = "Yes" if ts <= CUT else "No"
    return (ts, "x", user, "Not-Verified", 0, 0, "Non-influencer", sentiment, period)


def test_sentiment_shift_ranks_by_absolute_change(spark):
    # Authors below are made up for the test.
    b = CUT
    a = CUT + dt.timedelta(hours=1)
    rows = []

    def add(user, before, after):
        rows.extend(_core_row(user, b, s) for s in before)
        rows.extend(_core_row(user, a, s) for s in after)

    add("up", ["Positive"] * 3, ["Negative"] * 3)  # +1.0
    add("down", ["Negative"] * 4, ["Neutral"] * 4)  # -1.0, ties with 'up' by size
    add("half", ["Negative", "Positive", "Positive", "Negative"], ["Negative"] * 3)  # +0.5
    add("flat", ["Negative"] * 3, ["Negative"] * 3)  # 0.0
    add("thin", ["Positive"] * 2, ["Negative"] * 9)  # too few rows before
    add("one_side", ["Negative"] * 5, [])
    core = spark.createDataFrame(rows, MART)
    got = [tuple(r) for r in reports.sentiment_shift(core, min_posts=3, k=3).collect()]
    assert got == [
        ("down", 4, 4, 1.0, 0.0, -1.0),
        ("up", 3, 3, 0.0, 1.0, 1.0),
        ("half", 4, 3, 0.5, 1.0, 0.5),
    ]
    everyone = {r["username"] for r in reports.sentiment_shift(core, min_posts=3, k=100).collect()}
    assert everyone == {"up", "down", "half", "flat"}


def test_late_arrivals_by_calendar_day(spark):
    batch = dt.date(2023, 3, 1)
    rows = [
        _landed(batch, "daily", dt.datetime(2023, 3, 1, 23, 59, tzinfo=UTC), "same day"),
        _landed(batch, "daily", dt.datetime(2023, 2, 28, 0, 0, tzinfo=UTC), "one day"),
        _landed(batch, "daily", dt.datetime(2023, 2, 27, 23, 59, 59, tzinfo=UTC), "two days"),
        _landed(batch, "daily", dt.datetime(2023, 1, 30, 12, 0, tzinfo=UTC), "a month"),
        _landed(batch, "daily", None, "undated"),
        _landed(batch, "daily", None, "undated"),
        _landed(batch, "backfill", None, "only undated"),
        _landed(batch, "backfill", dt.datetime(2023, 3, 2, 1, 0, tzinfo=UTC), "after the batch"),
    ]
    got = {
        r["feed"]: tuple(r)[2:]
        for r in reports.late_arrivals(_lake(spark, rows)).collect()
    }
    assert got["daily"] == (6, 4, 2, 0.5, 30)
    assert got["backfill"] == (2, 1, 0, 0.0, -1)
    only_undated = _lake(spark, [_landed(batch, "daily", None, "x")])
    assert tuple(reports.late_arrivals(only_undated).collect()[0])[2:] == (1, 0, 0, None, None)


def test_negative_spikes_use_calendar_lookback(spark):
    start = dt.datetime(2023, 2, 1, 12, 0, tzinfo=UTC)
    rows = []

    def day(offset, negative, other):
        ts = start + dt.timedelta(days=offset)
        rows.extend(_core_row("u", ts, "Negative") for _ in range(negative))
        rows.extend(_core_row("u", ts, "Positive") for _ in range(other))

    # Days 0-2 sit at a 0.25 share with no spread, so any rise is a spike.
    for d in range(3):
        day(d, 1, 3)
    day(3, 2, 2)  # 0.5 after three flat days: a spike
    day(4, 1, 1)  # 0.5 again, but day 3 now widens the spread
    # Days 5-12 are missing; day 13 sees only days 6..12, none present.
    day(13, 4, 0)
    core = spark.createDataFrame(rows, MART)
    got = {r["day"]: r for r in reports.negative_spikes(core).collect()}
    assert set(got) == {dt.date(2023, 2, 4)}
    spike = got[dt.date(2023, 2, 4)]
    assert (spike["posts"], spike["negative_posts"], spike["prior_days"]) == (4, 2, 3)
    assert spike["negative_share"] == 0.5
    assert spike["trailing_mean"] == 0.25 and spike["trailing_stddev"] == 0.0
    # Day 4 sees shares 0.25, 0.25, 0.25 and 0.5: mean 0.3125, sample sd
    # 0.125, so its bar is 0.5625 and its 0.5 is no spike.
    fewer = reports.negative_spikes(core, min_days=5).collect()
    assert fewer == []
    with pytest.raises(ValueError):
        reports.negative_spikes(core, lookback_days=0)


def test_audience_reach_counts_each_author_once(spark):
    # Authors below are made up for the test.
    morning = dt.datetime(2023, 2, 25, 8, 0, tzinfo=UTC)
    noon = dt.datetime(2023, 2, 25, 12, 0, tzinfo=UTC)

    def post(ts, user, followers, code, text="x"):
        return (ts, text, user, None, followers, 1, None, 0, 0, code)

    rows = [
        post(morning, "amy", 100, "1", "a"),
        post(noon, "amy", 150, "1", "b"),
        post(noon, "amy", 140, "-1", "c"),  # same latest time: the higher count wins
        post(noon, "amy", 140, "-1", "c"),  # a re-run copy counts once
        post(morning, "bo", None, "1"),  # no follower count: adds posts, not reach
        post(morning, None, 999, "1"),  # no author: skipped
        post(None, "cy", 999, "1"),  # no time: skipped
    ]
    got = {
        r["tweet_sentiment"]: (r["posts"], r["authors"], r["reach"])
        for r in reports.audience_reach(spark.createDataFrame(rows, STORED_POST)).collect()
    }
    assert got == {"Positive": (3, 2, 150), "Negative": (1, 1, 150)}


def test_newcomer_share_by_first_post_day(spark):
    # Authors below are made up for the test.
    d1 = dt.datetime(2023, 2, 24, 23, 59, tzinfo=UTC)
    d2 = dt.datetime(2023, 2, 25, 0, 1, tzinfo=UTC)
    late = dt.date(2023, 3, 10)
    rows = [
        _landed(late, "backfill", d2, "x", "amy"),  # landed late, still first seen on day 2
        _landed(DAY, "daily", d1, "x", "bo"),
        _landed(DAY, "daily", d2, "x", "bo"),
        _landed(DAY, "daily", d2, "x", "bo"),
        _landed(DAY, "daily", d2, "x", "Bo"),  # handles are case-sensitive
        _landed(DAY, "daily", None, "x", "cy"),  # no time: skipped
        _landed(DAY, "daily", d1, "x", None),  # no author: skipped
    ]
    got = {
        r["day"]: (r["authors"], r["newcomers"], r["newcomer_share"])
        for r in reports.newcomer_share(_lake(spark, rows)).collect()
    }
    assert got == {
        dt.date(2023, 2, 24): (1, 1, 1.0),
        dt.date(2023, 2, 25): (3, 2, 2 / 3),
    }


def test_repost_velocity_per_day_between_batches(spark):
    def obs(post_id, batch, retweets):
        return (post_id, None, "x", None, retweets, 0, "en", False, False, batch)

    d1, d3, d4 = dt.date(2023, 2, 24), dt.date(2023, 2, 26), dt.date(2023, 2, 27)
    rows = [
        obs(1, d1, 2), obs(1, d1, 4), obs(1, d3, 10), obs(1, d3, 9),  # 4 -> 10 over 2 days
        obs(2, d1, 5), obs(2, d1, 5),  # one batch only: absent
        obs(3, d3, 1), obs(3, d4, None),  # unknown last count
        obs(4, d1, 0), obs(4, d3, 1), obs(4, d4, 7),  # first and last batches count
    ]
    got = {
        r["id"]: (r["batches"], r["first_retweets"], r["last_retweets"], r["retweets_per_day"])
        for r in reports.repost_velocity(spark.createDataFrame(rows, API_FEED)).collect()
    }
    assert got == {1: (2, 4, 10, 3.0), 3: (2, 1, None, None), 4: (3, 0, 7, 7 / 3)}
