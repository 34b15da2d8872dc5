"""Deduplicate ratings to the latest record per user-item pair.

The output has ``user_id``, ``item_id``, ``rated_at``, ``event_id`` and ``rating``. Recency is determined by
the last three, in that order. Nulls sort first, so an undated rating is older than any dated one, and on a
timestamp tie a feed event takes precedence over a table row, whose ``event_id`` is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tastegrid.operators.ratings import PAIR_KEYS, filter_complete, event_time


def latest_ratings_from_table(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per pair from a ratings table, timestamping each row at the start of its day."""
    recency_columns = {
        "rated_at": col("rated_on").cast("timestamp_ntz"),
        "event_id": lit(None).cast("bigint"),
    }
    return _latest_per_pair(filter_complete(ratings).withColumns(recency_columns))


def latest_ratings_from_feed(feed: DataFrame) -> DataFrame:
    """Return the latest rating per pair from an event feed."""
    return _latest_per_pair(filter_complete(feed).withColumn("rated_at", event_time()))


def filter_new_or_updated(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter incoming latest ratings to those whose pair is new or whose stored rating is older."""
    joined = incoming.join(
        stored.select(*PAIR_KEYS, _recency_key().alias("stored")), PAIR_KEYS, "left"
    )
    return joined.filter(isnull("stored") | (_recency_key() > col("stored"))).drop(
        "stored"
    )


def _recency_key() -> Column:
    return struct("rated_at", "event_id", "rating")


def _latest_per_pair(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy(*PAIR_KEYS)
        .agg(F.max(_recency_key()).alias("newest"))
        .select(*PAIR_KEYS, "newest.*")
    )
