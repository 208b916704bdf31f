"""Score the whole stored post history again, for example after the lexicon has grown.

The newly scored posts are written beside the old ones. Readers see the post table
through the ``raw`` view, and pointing that view at the new table is the only step that
changes what they see. A run that stops earlier leaves the old codes in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels, sentiment
from postlens.runtime import unique_name
from postlens.schemas import STORED_COLUMNS
from postlens.sources import catalog

log = logging.getLogger(__name__)


def rescore(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Stored posts with the code that the lexicon gives their text, and their ``previous_sentiment``.

    The stored text is clean already and is scored as it stands; a NULL text is
    neutral. Every row stays, repeats included.
    """
    previous = posts.select(*STORED_COLUMNS).withColumnRenamed("tweet_sentiment", "previous_sentiment")
    scored = sentiment.with_sentiment_code(previous, "twitter_text", lexicon)
    code = F.col("tweet_sentiment").cast("string")
    return scored.withColumn("tweet_sentiment", code).select(*STORED_COLUMNS, "previous_sentiment")


def label_changes(rescored: DataFrame) -> DataFrame:
    """Posts per old and new sentiment label."""
    old, new = (labels.sentiment_label(c) for c in ("previous_sentiment", "tweet_sentiment"))
    return rescored.groupBy(old.alias("old_label"), new.alias("new_label")).agg(F.count(F.lit(1)).alias("posts"))


def replace_history(posts: DataFrame, lexicon: DataFrame, namespace: str) -> DataFrame:
    """Write the rescored posts as a new table of ``namespace`` and switch its views to it.

    Logs how many posts changed from which label to which. The table that the
    views showed before stays in the catalog, so the switch can be taken back.
    """
    spark = posts.sparkSession
    table = f"{namespace}.{unique_name('posts')}"
    rescore(posts, lexicon).write.format("parquet").saveAsTable(table)
    rescored = spark.table(table)
    for row in label_changes(rescored).orderBy("old_label", "new_label").collect():
        log.info("%s to %s: %d posts", *row)
    catalog.publish_views(spark, f"SELECT {', '.join(STORED_COLUMNS)} FROM {table}", namespace)
    return rescored
