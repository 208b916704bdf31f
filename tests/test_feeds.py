"""Hand-built feed records, with NULLs, repeats and boundary values. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from postlens.operators import mart, quality, selection
from postlens.schemas import API_FEED, ARCHIVE_FEED, RAW_POST_COLUMNS
from postlens.sources import feeds

UTC = dt.timezone.utc
DAY = dt.date(2023, 2, 25)
MIDNIGHT = dt.datetime(2023, 2, 25, tzinfo=UTC)


def _daily(spark, rows):
    return spark.createDataFrame(rows, API_FEED)


def _archive(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE_FEED)


def _post(n, at=MIDNIGHT, lang="en", repost=False, reply=False, user=("Ann", True, 10, 20)):
    return n, at, f"text {n}", user, 3, 4, lang, repost, reply, DAY


def _found(n, at=MIDNIGHT, repost=False, reply=False, user=("bo", None, 30, 40)):
    return n, at, f"text {n}", user, 5, 6, 7, "en", repost, reply


def test_feeds_flatten_into_one_schema(spark):
    daily = _daily(spark, [_post(1), _post(1), _post(2, at=None, user=None)])
    archive = _archive(spark, [_found(3)])
    assert "number_of_replies" not in feeds.flatten_daily(daily).columns
    got = feeds.union_feeds(daily, archive).drop("datetime").collect()
    first = ("daily", "text 1", "Ann", True, 10, 20, None, 3, 4)
    assert sorted(map(tuple, got), key=str) == sorted(
        [first, first, ("daily", "text 2", None, None, None, None, None, 3, 4), ("backfill", "text 3", "bo", None, 30, 40, 5, 6, 7)],
        key=str,
    )
    conformed = feeds.conform_raw(feeds.flatten_daily(daily))
    assert conformed.columns == list(RAW_POST_COLUMNS)
    assert dict(conformed.dtypes)["number_of_replies"] == "bigint"


def test_search_terms_treat_null_flags_as_unset(spark):
    daily = _daily(spark, [_post(1), _post(1), _post(2, repost=True), _post(3, repost=None), _post(4, lang="EN"), _post(5, lang=None)])
    assert sorted(r["id"] for r in selection.drop_retweets(daily).collect()) == [1, 1, 3, 4, 5]
    assert sorted(r["id"] for r in selection.filter_language(daily).collect()) == [1, 1, 2, 3]
    archive = _archive(spark, [_found(1), _found(2, reply=True), _found(3, reply=None)])
    assert sorted(r["id"] for r in selection.drop_replies(archive).collect()) == [1, 3]


def test_a_day_runs_from_midnight_to_midnight(spark):
    step, day = dt.timedelta(microseconds=1), dt.timedelta(days=1)
    times = [MIDNIGHT - step, MIDNIGHT, MIDNIGHT + day - step, MIDNIGHT + day, None]
    archive = _archive(spark, [_found(n, at) for n, at in enumerate(times)])
    assert sorted(r["id"] for r in selection.filter_day(archive, "date", DAY).collect()) == [1, 2]


def test_null_check_and_distinct_times(spark):
    raw = feeds.flatten_daily(_daily(spark, [_post(1), _post(2), _post(3, at=None)]))
    got = {r["column_name"]: (r["failures"], r["status"]) for r in quality.null_check(raw).collect()}
    assert got == {"datetime": (1, "warn"), "twitter_text": (0, "pass")}
    assert quality.null_check(raw.limit(0)).where("failures > 0").count() == 0
    assert mart.distinct_post_times(raw).columns == ["time_tweet_was_made"]
    assert mart.distinct_post_times(raw).count() == 1
