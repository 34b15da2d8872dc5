"""Streaming jobs that ingest ratings and maintain rating aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct
from pyspark.sql.streaming import StreamingQuery

from tastegrid.jobs.conversion import write_parsed_lines
from tastegrid.operators.ratings import PAIR_KEYS, event_time
from tastegrid.sources.flat import parse_flat_lines
from tastegrid.sources.store import PendingVersion
from tastegrid.sources.text_files import with_line_numbers, with_positions
from tastegrid.streaming.feed import first_deliveries
from tastegrid.streaming.sink import Sink

LATEST_RATINGS = "latest_ratings"
DAILY_ITEM_RATINGS = "daily_item_ratings"
# An event is counted as late if it is received more than this interval after its rated_at timestamp.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def ingest_flat_lines(lines_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Append valid lines from incoming flat files to ``ratings`` and invalid lines to ``rejects``.

    If the input has a ``chunk`` column, as it does for files that arrive complete, rejects include their ``line_no``.
    """

    def write_batch(version: PendingVersion, batch_df: DataFrame) -> None:
        numbered_df = (
            with_line_numbers(with_positions(batch_df))
            if "chunk" in batch_df.columns
            else batch_df
        )
        write_parsed_lines(version, parse_flat_lines(numbered_df), append=True)

    return sink.each_batch(lines_df, write_batch)


def maintain_latest_ratings(feed_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each user-item pair's latest event and event count into ``latest_ratings``, breaking ties by highest ID."""
    latest_event = F.max(
        struct(event_time().alias("time"), "event_id", "rating")
    ).alias("newest")
    latest_df = (
        first_deliveries(feed_df)
        .groupBy(*PAIR_KEYS)
        .agg(latest_event, count("*").alias("n_events"))
    )
    return sink.upsert(
        latest_df.select(*PAIR_KEYS, "newest.rating", "newest.event_id", "n_events"),
        LATEST_RATINGS,
        PAIR_KEYS,
    )


def maintain_daily_item_ratings(feed_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert the rating count, mean and late event count per item and rating date into ``daily_item_ratings``."""
    daily_stats_df = (
        first_deliveries(feed_df)
        .groupBy("item_id", event_time().cast("date").alias("rated_on"))
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            count_if(
                col("received_at") > col("rated_at") + expr(LATENESS_THRESHOLD)
            ).alias("n_late"),
        )
    )
    return sink.upsert(daily_stats_df, DAILY_ITEM_RATINGS, ["item_id", "rated_on"])
