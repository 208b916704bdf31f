"""Declared schemas for every table the library reads or writes.

Reads use these schemas instead of inferring them, so a malformed or drifting
file fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_USER = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
    ]
)

ARCHIVE_USER = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followersCount", T.LongType()),
        T.StructField("friendsCount", T.LongType()),
    ]
)

# Nested record of the daily search feed, one row per post per collection.
API_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", DAILY_USER),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("is_reply", T.BooleanType()),
        T.StructField("batch_date", T.DateType()),
    ]
)

# Nested record of the day-by-day archive (backfill) search.
ARCHIVE_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("rawContent", T.StringType()),
        T.StructField("user", ARCHIVE_USER),
        T.StructField("replyCount", T.LongType()),
        T.StructField("retweetCount", T.LongType()),
        T.StructField("likeCount", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("is_reply", T.BooleanType()),
    ]
)

# The nine raw post columns shared by both feeds once flattened.
RAW_POST = T.StructType(
    [
        T.StructField("datetime", T.TimestampType()),
        T.StructField("twitter_text", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("user_is_verified", T.BooleanType()),
        T.StructField("number_of_followers", T.LongType()),
        T.StructField("number_of_following", T.LongType()),
        T.StructField("number_of_replies", T.LongType()),
        T.StructField("number_of_retweet_count", T.LongType()),
        T.StructField("number_of_tweet_like", T.LongType()),
    ]
)

RAW_POST_COLUMNS = [f.name for f in RAW_POST.fields]

# A landed raw post: the batch it was landed in, the feed, then the raw post.
LANDED_POST = T.StructType(
    [T.StructField("batch_date", T.DateType()), T.StructField("feed", T.StringType())]
    + RAW_POST.fields
)

LANDED_COLUMNS = [f.name for f in LANDED_POST.fields]

# A cleaned landed post: landed columns plus the integer sentiment code.
CLEANED_POST = T.StructType(
    LANDED_POST.fields + [T.StructField("tweet_sentiment", T.IntegerType())]
)

CLEANED_COLUMNS = [f.name for f in CLEANED_POST.fields]

# The warehouse post table: raw post plus the sentiment code kept as text.
STORED_POST = T.StructType(
    RAW_POST.fields + [T.StructField("tweet_sentiment", T.StringType())]
)

STORED_COLUMNS = [f.name for f in STORED_POST.fields]

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

POLARITY_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

# Staging and core mart rows, all labels as strings.
MART = T.StructType(
    [
        T.StructField("date_of_tweet", T.TimestampType()),
        T.StructField("twitter_text", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("user_is_verified", T.StringType()),
        T.StructField("number_of_retweet_count", T.LongType()),
        T.StructField("number_of_tweet_like", T.LongType()),
        T.StructField("user_is_influencer", T.StringType()),
        T.StructField("tweet_sentiment", T.StringType()),
        T.StructField("before_presidential_election", T.StringType()),
    ]
)

MART_COLUMNS = [f.name for f in MART.fields]

TABLE_SCHEMAS = {
    "api_feed": API_FEED,
    "archive_feed": ARCHIVE_FEED,
    "lake_batches": LANDED_POST,
    "post_store": STORED_POST,
    "stop_words": STOP_WORDS,
    "polarity_lexicon": POLARITY_LEXICON,
}
