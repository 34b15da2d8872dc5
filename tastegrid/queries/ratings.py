"""Queries that profile, filter and update the rating table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tastegrid.jobs import maintenance
from tastegrid.model import RANK, RATING_COLUMNS
from tastegrid.operators import profile, ratings
from tastegrid.operators.graph import rating_components, rating_k_core
from tastegrid.queries import USER_CAP, get_output_store
from tastegrid.sources.tables import read_table


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the rating table's shape, nulls, out-of-range values and duplicate pairs."""
    return profile.quality_report(read_table(spark, data_dir, "ratings"))


def rating_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per user and item, showing hot ids and ids with fewer ratings than the rank."""
    return profile.count_histogram(read_table(spark, data_dir, "ratings"))


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of distinct users, items and user-item pairs by month."""
    return profile.monthly_growth(read_table(spark, data_dir, "ratings"))


def approx_user_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user id caps that keep 10%, 20%, ... 90% of the ratings, for sizing a run."""
    return profile.suggest_user_caps(
        read_table(spark, data_dir, "ratings"), percents=range(10, 100, 10)
    )


def cap_users(
    spark: SparkSession, data_dir: str, max_user_id: int = USER_CAP
) -> DataFrame:
    """Return the complete ratings of users whose id is at most ``max_user_id``."""
    complete_ratings = ratings.filter_complete(read_table(spark, data_dir, "ratings"))
    return ratings.cap_users(complete_ratings, max_user_id).select(*RATING_COLUMNS)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph. No data supports predictions across components."""
    return rating_components(read_table(spark, data_dir, "ratings"))


def prune_sparse_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_items: int = 5,
    min_users: int = RANK,
) -> DataFrame:
    """Publish the rating graph's k-core as training input, so every user and item has enough ratings to fit."""
    k_core = rating_k_core(
        read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS),
        min_items,
        min_users,
    )
    return get_output_store(spark, output).replace("ratings", k_core)


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest rating per user-item pair, upsert the feed into that table, and return the result."""
    store = get_output_store(spark, output)
    maintenance.store_current_ratings(read_table(spark, data_dir, "ratings"), store)
    maintenance.merge_feed(read_table(spark, data_dir, "rating_feed"), store)
    return store.read(maintenance.CURRENT_RATINGS).select(
        *RATING_COLUMNS,
        col("rated_at").cast("date").alias("rated_on"),
        when(isnull("event_id"), "table").otherwise("feed").alias("source"),
    )
