"""Hand-built cases for copied messages, lexicon candidates, dropped posts and learned models.

All posts, accounts and words below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from postlens.operators import reports

UTC = dt.timezone.utc
LANDED = "username string, datetime timestamp, twitter_text string"
LEXICON = "word string, kind string, weight int"


def _at(hour, minute=0):
    return dt.datetime(2023, 2, 25, hour, minute, tzinfo=UTC)


def test_selection_bias_names_the_first_failed_term(spark):
    daily = spark.createDataFrame(
        [
            ("good inec", "en", False, False),
            ("bad inec", "en", None, None),
            ("bad", "fr", True, True),
            (None, "en", False, False),
            ("inec", "en", True, True),
            ("inec", "en", False, True),
            ("inec #vote", "fr", False, False),
            ("inec", "EN", False, False),
            ("inec", None, False, False),
        ],
        "text string, lang string, is_retweet boolean, is_reply boolean",
    )
    archive = spark.createDataFrame(
        [(None, "inec", True, False), (_at(9), "inec", False, False), (_at(9), "inec", False, False)],
        "date timestamp, rawContent string, is_retweet boolean, is_reply boolean",
    )
    lexicon = spark.createDataFrame([("good", "polar", 50), ("bad", "polar", -50)], LEXICON)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.selection_bias(daily, archive, lexicon).collect()}
    assert got == {
        ("daily", "kept"): (2, 1, 0, 1, 0.5),
        ("daily", "off_topic"): (2, 0, 1, 1, 0.5),
        ("daily", "repost"): (1, 0, 1, 0, 0.0),
        ("daily", "reply"): (1, 0, 1, 0, 0.0),
        ("daily", "hashtag"): (1, 0, 1, 0, 0.0),
        ("daily", "language"): (2, 0, 2, 0, 0.0),
        ("backfill", "undated"): (1, 0, 1, 0, 0.0),
        ("backfill", "kept"): (2, 0, 2, 0, 0.0),
    }
