"""Streaming queries that process all available input files and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import ITEMS, USERS
from tastegrid.operators.solving import components
from tastegrid.queries import REG, get_output_store
from tastegrid.sources.tables import read_model, read_table, stream_table
from tastegrid.streaming import convergence, ratings, serving, training
from tastegrid.streaming.sink import Sink


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating for each user-item pair from the rating feed."""
    feed_df = stream_table(spark, data_dir, "rating_feed")
    store = get_output_store(spark, output)
    ratings.maintain_latest_ratings(feed_df, Sink(store)).awaitTermination()
    return store.read(ratings.LATEST_RATINGS)


def stream_daily_item_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate rating counts and means by item and rating date, including late events."""
    feed_df = stream_table(spark, data_dir, "rating_feed")
    store = get_output_store(spark, output)
    ratings.maintain_daily_item_ratings(feed_df, Sink(store)).awaitTermination()
    return store.read(ratings.DAILY_ITEM_RATINGS)


def stream_user_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit each user's vector to all their streamed ratings, holding the item vectors fixed."""
    feed_df = stream_table(spark, data_dir, "rating_feed")
    store = get_output_store(spark, output)
    training.maintain_user_vectors(
        feed_df, read_table(spark, data_dir, ITEMS.table), Sink(store), REG
    ).awaitTermination()
    return components(store.read(USERS.table))


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming request with the stored model."""
    requests_df = stream_table(spark, data_dir, "score_requests")
    store = get_output_store(spark, output)
    serving.serve_predictions(
        requests_df, read_model(spark, data_dir), Sink(store)
    ).awaitTermination()
    return store.read(serving.ANSWERS)


def stream_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the stored model's daily error and coverage on incoming ratings to show when it needs retraining."""
    feed_df = stream_table(spark, data_dir, "rating_feed")
    store = get_output_store(spark, output)
    serving.maintain_daily_error(
        feed_df, read_model(spark, data_dir), Sink(store)
    ).awaitTermination()
    return store.read(serving.DAILY_ERROR).select(
        "received_on", "n_events", "n_scored", "mean_residual", "rmse"
    )


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join served predictions to ratings received within the next 24 hours to measure online model error."""
    requests_df = stream_table(spark, data_dir, "score_requests")
    feed_df = stream_table(spark, data_dir, "rating_feed")
    store = get_output_store(spark, output)
    serving.join_request_outcomes(
        requests_df, feed_df, read_model(spark, data_dir), Sink(store)
    ).awaitTermination()
    return store.read(serving.OUTCOMES)


def stream_convergence_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each active training run's latest cost, first converged iteration and first cost increase."""
    costs_df = stream_table(spark, data_dir, "run_costs")
    store = get_output_store(spark, output)
    convergence.watch_convergence(costs_df, Sink(store)).awaitTermination()
    return store.read(convergence.RUN_STATUS)
