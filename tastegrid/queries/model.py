"""Queries that evaluate the stored model against the ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import ITEMS, RATING_COLUMNS, USERS
from tastegrid.operators import diagnostics, scoring
from tastegrid.operators.clustering import cluster_vectors
from tastegrid.operators.influence import leave_one_out_rmse
from tastegrid.operators.ratings import deduplicate_events
from tastegrid.queries import REG
from tastegrid.sources.tables import read_model, read_table


def score_observed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating that the stored model can score, with its prediction and residual."""
    ratings = read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    return scoring.with_residuals(ratings, read_model(spark, data_dir))


def model_cost(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Compute the stored model's regularised cost on the rating table, with its squared error and both norms."""
    return scoring.regularised_cost(
        read_table(spark, data_dir, "ratings"), read_model(spark, data_dir), reg
    )


def sampled_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored model's squared error from a 5% sample, as a cheap check of the cost."""
    return diagnostics.estimate_squared_error(
        read_table(spark, data_dir, "ratings"), read_model(spark, data_dir), 0.05
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the stored model's residuals for each rating value."""
    ratings = read_table(spark, data_dir, "ratings")
    return diagnostics.residual_quantiles(
        ratings, read_model(spark, data_dir), percents=(1, 10, 50, 90, 99)
    )


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored model's invalid and missing vectors, with the number of ratings affected per status."""
    return diagnostics.vector_health_report(
        read_table(spark, data_dir, "ratings"), read_model(spark, data_dir)
    )


def item_gradient_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored item vector's gradient norm on the current ratings, showing how far it is from optimal."""
    return diagnostics.item_gradients(
        read_table(spark, data_dir, "ratings"), read_model(spark, data_dir), REG
    )


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error on the feed, bucketed by historical user and item rating counts."""
    events = deduplicate_events(read_table(spark, data_dir, "rating_feed"))
    return diagnostics.error_by_history(
        events, read_table(spark, data_dir, "ratings"), read_model(spark, data_dir)
    )


def leave_one_out_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's training error and leave-one-out error."""
    return leave_one_out_rmse(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, ITEMS.table),
        REG,
    )


def model_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the singular values of the predicted rating matrix, which indicate its effective rank."""
    return diagnostics.spectrum(read_model(spark, data_dir))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight taste segments by their stored vectors."""
    return cluster_vectors(
        read_table(spark, data_dir, USERS.table), USERS, n_clusters=8
    )
