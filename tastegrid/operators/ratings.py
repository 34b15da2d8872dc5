"""Filter, union and split ratings tables."""

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from tastegrid.model import RATING_COLUMNS, SIDES, Side
from tastegrid.session import union_all

PAIR_KEYS = ["user_id", "item_id"]


def is_complete() -> Column:
    """Return a predicate that is true when ``user_id``, ``item_id`` and ``rating`` are all non-null."""
    return isnotnull("user_id") & isnotnull("item_id") & isnotnull("rating")


def filter_complete(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, item or rating. Duplicates and out-of-range ratings are kept."""
    return ratings.filter(is_complete())


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Drop incomplete events and deduplicate redelivered ones by ``event_id``."""
    return filter_complete(feed).dropDuplicates(["event_id"])


def event_time() -> Column:
    """Return the event time: the client timestamp, falling back to the time the event was received."""
    return coalesce("rated_at", "received_at")


def cap_users(ratings: DataFrame, max_user_id: int | None) -> DataFrame:
    """Keep rows with ``user_id <= max_user_id``, or all rows if None. This limits the id, not the number of users."""
    return (
        ratings
        if max_user_id is None
        else ratings.filter(col("user_id") <= max_user_id)
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the complete ratings of several tables into one schema, tagging each row with its ``source`` name."""
    return union_all(
        filter_complete(df).select(lit(name).alias("source"), *RATING_COLUMNS)
        for name, df in sources.items()
    )


def ids_by_side(ratings: DataFrame) -> DataFrame:
    """Unpivot each rating into two ``(side, id)`` rows: one for its user and one for its item."""
    return ratings.unpivot(
        [], [col(side.key).alias(side.name) for side in SIDES], "side", "id"
    )


def union_sides(get_table: Callable[[Side], DataFrame]) -> DataFrame:
    """Union a user table and an item table, replacing their key columns with ``side`` and ``id``."""
    tables = {side: get_table(side).withColumnRenamed(side.key, "id") for side in SIDES}
    return union_all(
        df.select(lit(side.name).alias("side"), "*") for side, df in tables.items()
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count rows per ``side`` and ``id`` as ``n_ratings``."""
    return ids_by_side(ratings).groupBy("side", "id").agg(count("*").alias("n_ratings"))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs that have a rating."""
    return filter_complete(ratings).select(*PAIR_KEYS).distinct()


def split_by_date(
    ratings: DataFrame, holdout_start: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split complete ratings into a training set (undated or before ``holdout_start``) and a holdout set."""
    complete = filter_complete(ratings)
    is_holdout = col("rated_on") >= holdout_start
    return complete.filter(~is_holdout | isnull("rated_on")), complete.filter(
        is_holdout
    )
