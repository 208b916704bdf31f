"""Author labels, staging and core marts, words and per-group top-n."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import authors, mart, topn, words
from postlens.schemas import STORED_POST

UTC = dt.timezone.utc
CUT = dt.datetime(2023, 2, 25, 7, 0, 0, tzinfo=UTC)

AUTHOR_CASES = {
    "a": ([(10000, 100)], 0.01, "Influencer"),
    "b": ([(5000, 1)], 1.0, "Non-influencer"),
    "c": ([(5001, 0)], 0.0, "Influencer"),
    "d": ([(0, 50)], 1.0, "Non-influencer"),
    "e": ([(6000, 6000)], 1.0, "Non-influencer"),
    "f": ([(100, 900), (10000, 5000)], 0.75, "Influencer"),
    "g": ([(100000, 50000), (6000, 12000)], 1.25, "Non-influencer"),
    "h": ([(None, 10)], 1.0, "Non-influencer"),
    "i": ([(10000, None)], None, "Non-influencer"),
    "j": ([(10000, None), (10000, 5000)], 0.5, "Influencer"),
}


def _post(ts, text, user, verified=None, followers=None, following=None, rts=1, likes=1, code="1"):
    return (ts, text, user, verified, followers, following, None, rts, likes, code)


def _posts(spark, rows):
    return spark.createDataFrame(rows, STORED_POST)


def test_author_influence_cases(spark):
    rows = []
    for user, (pairs, _, _) in AUTHOR_CASES.items():
        for followers, following in pairs:
            rows.append(_post(CUT, "x", user, None, followers, following))
    rows.append(_post(CUT, "x", None, None, 10000, 1))
    got = {r["username"]: r for r in authors.author_influence(_posts(spark, rows)).collect()}
    assert set(got) == set(AUTHOR_CASES)
    for user, (_, mean, label) in AUTHOR_CASES.items():
        if mean is None:
            assert got[user]["average_influencer_index"] is None
        else:
            assert abs(got[user]["average_influencer_index"] - mean) < 1e-12, user
        assert got[user]["user_is_influencer"] == label, user


def test_staging_mart_labels_and_drops(spark):
    later = CUT + dt.timedelta(seconds=1)
    rows = [
        _post(CUT, "t1", "amy", True, 10000, 100, code="1"),
        _post(later, "t2", "amy", None, 10000, 100, code="0"),
        _post(None, "t3", "amy", False, 10000, 100, code="-1"),
        _post(CUT, "t4", None, False, 10000, 100, code="2"),
        # Bo's only qualifying ratio sits on an undated row; labels still use it.
        _post(None, "t5", "bo", False, 10000, 10, code=None),
        _post(later, "t6", "bo", False, 100, 10, code="-2"),
        _post(later, "t7", "bo", False, 100, 10, code=None),
    ]
    staged = {r["twitter_text"]: r for r in mart.staging_mart(_posts(spark, rows)).collect()}
    assert set(staged) == {"t1", "t2", "t6", "t7"}
    assert staged["t1"]["before_presidential_election"] == "Yes"
    assert staged["t2"]["before_presidential_election"] == "No"
    assert staged["t1"]["user_is_verified"] == "Verified"
    assert staged["t2"]["user_is_verified"] == "Not-Verified"
    assert staged["t1"]["tweet_sentiment"] == "Positive"
    assert staged["t2"]["tweet_sentiment"] == "Neutral"
    assert staged["t6"]["tweet_sentiment"] == "Negative"
    assert staged["t7"]["tweet_sentiment"] == "Negative"
    assert staged["t6"]["user_is_influencer"] == "Influencer"
    assert staged["t1"]["user_is_influencer"] == "Influencer"


def test_core_mart_distinct_semantics(spark):
    rows = [
        _post(CUT, "same", "amy", True, 10000, 100, likes=5),
        _post(CUT, "same", "amy", True, 10001, 100, likes=5),
        _post(CUT, "same", "amy", True, 10000, 100, likes=6),
        _post(CUT, "codes", "amy", True, 10000, 100, code="2"),
        _post(CUT, "codes", "amy", True, 10000, 100, code="-1"),
    ]
    core = mart.core_mart(_posts(spark, rows)).collect()
    assert sorted((r["twitter_text"], r["number_of_tweet_like"]) for r in core) == [
        ("codes", 1),
        ("same", 5),
        ("same", 6),
    ]


def test_word_counts_and_stop_words(spark):
    posts = _posts(spark, [_post(CUT, "The  Vote vote INEC inec, &amp; -", "u"), _post(CUT, None, "u")])
    stops = spark.createDataFrame([("the",), ("inec",), ("&amp;",), ("-",), ("I",), ("the",)], "word string")
    counts = {r["word"]: r["count"] for r in words.word_counts(words.tokenize(posts), stops).collect()}
    assert counts == {"vote": 2, "inec,": 1}
    kept = [r["word"] for r in words.drop_stop_words(words.tokenize(posts), stops).collect()]
    assert sorted(kept) == ["inec,", "vote", "vote"]


def test_salted_top_n_equals_plain_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"),
        F.col("id"),
    )
    order = [F.col("v").desc(), F.col("id").asc()]
    salted = topn.rank_within_groups(df, ["g"], order, 25, "rank", salt_buckets=8)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where(
        "rank <= 25"
    )
    assert sorted(salted.collect()) == sorted(plain.collect())
    nth = topn.nth_per_group(df, ["g"], order, 12, salt_buckets=8).collect()
    assert sorted(nth) == sorted(plain.where("rank = 12").drop("rank").collect())


def test_cap_newest_equals_full_sort(spark):
    from pyspark.sql import Window

    from postlens.operators import selection
    from postlens.schemas import API_FEED

    base = dt.datetime(2023, 2, 25, 12, 0, 0, tzinfo=UTC)
    rows = []
    for i in range(400):
        ts = None if i % 37 == 0 else base - dt.timedelta(seconds=i // 5)
        day = dt.date(2023, 2, 26) if i % 4 else dt.date(2023, 2, 27)
        likes = None if i % 11 == 0 else i % 7
        rows.append((i // 3, ts, f"p{i}", None, i % 5, likes, "en", False, False, day))
    rows += rows[:30]
    feed = spark.createDataFrame(rows, API_FEED)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last(),
             F.col("favorite_count").desc_nulls_last(), F.col("retweet_count").desc_nulls_last()]
    key = ["batch_date", "created_at", "id", "favorite_count", "retweet_count"]
    for n in (1, 7, 50, 97, 1000):
        got = selection.cap_newest(feed, n).select(*key)
        want = feed.withColumn("r", F.row_number().over(Window.partitionBy("batch_date").orderBy(*order)))
        want = want.where(F.col("r") <= n).select(*key)
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str), n


def test_sentiment_label_rejects_non_integer_codes(spark):
    import pytest

    from postlens.functions import labels

    good = spark.createDataFrame([("1",), ("0",), ("-1",), ("2",), (None,), (" 1",)], "c string")
    got = [r[0] for r in good.select(labels.sentiment_label("c")).collect()]
    assert got == ["Positive", "Neutral", "Negative", "Negative", "Negative", "Positive"]
    bad = spark.createDataFrame([("1",), ("positive",)], "c string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="not an integer"):
                bad.select(labels.sentiment_label("c")).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")


def test_busy_author_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    rows = [_post(CUT, f"text {i} {i * 7919}", "busy" if i % 5 else f"u{i}") for i in range(20_000)]
    posts = _posts(spark, rows).repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = authors.join_author_labels(posts, authors.author_influence(posts))
        assert len(joined.collect()) == len(rows)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_verified_trend(spark):
    from postlens.operators import reports

    day, later = CUT, CUT + dt.timedelta(days=1)
    rows = [
        _post(day, "a", "amy", True, code="-1"),
        _post(day, "b", "amy", True, code="1"),
        _post(day, "c", "bo", None, code="1"),
        _post(day, "c", "bo", None, code="1"),
        _post(later, "d", "bo", False, code="-2"),
        _post(None, "e", "bo", False),
    ]
    trend = reports.verified_trend(mart.core_mart(_posts(spark, rows))).orderBy("day").collect()
    assert [tuple(r) for r in trend] == [
        (day.date(), 3, 2, 2 / 3, 0.5, 0.0),
        (later.date(), 1, 0, 0.0, None, 1.0),
    ]


def test_reports_on_hand_made_posts(spark):
    from postlens.operators import reports

    rows = [
        _post(CUT, "a", "amy", True, 10000, 100, rts=2, likes=4, code="1"),
        _post(CUT, "a", "amy", True, 10000, 100, rts=2, likes=4, code="1"),
        _post(CUT, "b", "bo", False, rts=None, likes=None, code="1"),
        _post(CUT, "c", "bo", False, rts=1, likes=1, code="0"),
        _post(None, "d", "bo", False),
        _post(CUT, "e", None, False),
    ]
    core = mart.core_mart(_posts(spark, rows)).cache()
    day = CUT.date()
    assert sorted(map(tuple, reports.sentiment_trend(core).collect())) == [(day, "Neutral", 1), (day, "Positive", 2)]
    assert sorted(map(tuple, reports.engagement_trend(core).collect())) == [
        (day, "Neutral", 1, 1, 1, 1.0),
        (day, "Positive", 2, 2, 4, 4.0),
    ]
    assert sorted(map(tuple, reports.sentiment_share(core, "user_is_verified").collect())) == [
        ("Not-Verified", "Neutral", 1, 0.5),
        ("Not-Verified", "Positive", 1, 0.5),
        ("Verified", "Positive", 1, 1.0),
    ]
    assert sorted(map(tuple, reports.sentiment_breakdown(core, ["user_is_influencer"]).collect())) == [
        ("Influencer", "Positive", 1, 2, 4),
        ("Non-influencer", "Neutral", 1, 1, 1),
        ("Non-influencer", "Positive", 1, None, None),
    ]


def test_busy_author_is_dealt_over_slices(spark):
    # Without adaptive execution nothing but the slices divides an author.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    rows = [_post(CUT, f"text {i}", "busy" if i % 5 else f"u{i}") for i in range(2_000)]
    posts = _posts(spark, rows)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = authors.join_author_labels(posts, authors.author_influence(posts), slice_posts=100)
        tasks = joined.where("username = 'busy'").groupBy(F.spark_partition_id()).count().collect()
        assert joined.drop("user_is_influencer").exceptAll(posts).isEmpty()
        assert joined.count() == len(rows)
        assert max(r["count"] for r in tasks) < 1_200
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_core_mart_finds_repeats_of_a_busy_author(spark):
    # The author has enough posts for several slices. Each comes twice, with other
    # follower counts and with a flag and a code that read as the same labels.
    n = 2 * authors.SLICE_POSTS
    posts = spark.range(2 * n).select(
        F.lit(CUT).alias("datetime"),
        F.when(F.col("id") % n > 0, F.concat(F.lit("text "), F.col("id") % n)).alias("twitter_text"),
        F.lit("busy").alias("username"),
        F.when(F.col("id") < n, False).alias("user_is_verified"),
        F.col("id").alias("number_of_followers"),
        F.lit(1).cast("long").alias("number_of_following"),
        F.lit(None).cast("long").alias("number_of_replies"),
        F.lit(None).cast("long").alias("number_of_retweet_count"),
        F.lit(1).cast("long").alias("number_of_tweet_like"),
        F.when(F.col("id") < n, "-1").alias("tweet_sentiment"),
    )
    core = mart.core_mart(posts)
    assert core.columns == mart.MART_COLUMNS
    found = core.agg(F.count(F.lit(1)), F.count_distinct("twitter_text"), F.count_if(F.col("twitter_text").isNull())).first()
    assert tuple(found) == (n, n - 1, 1)


def test_top_words_by_period_count_repeats_once_in_one_shuffle(spark, scratch):
    later = CUT + dt.timedelta(hours=1)
    rows = [
        _post(CUT, "Vote  the vote", "amy", None, 10, 5),
        _post(CUT, "Vote  the vote", "amy", False, 12, 6),
        _post(CUT, "Vote  the vote", "amy", likes=2),
        _post(later, "queue\tvote queue", "bo"),
        _post(later, None, "bo"),
        _post(None, "undated", "bo"),
        _post(later, "unsigned", None),
    ]
    _posts(spark, rows).write.parquet(f"{scratch}/post_store.parquet")
    spark.createDataFrame([("the",), ("the",), (None,)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        top = jobs.top_words_by_period(spark, scratch)
        plan = top._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(map(tuple, top.collect())) == [("No", 1, "queue", 1), ("No", 2, "queue\tvote", 1), ("Yes", 1, "vote", 4)]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("twitter_text" in line for line in shuffles), plan
