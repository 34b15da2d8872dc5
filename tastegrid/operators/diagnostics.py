"""Diagnostics for a stored model: vector validity, fit to the current ratings and error on new ratings."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    size,
    sqrt,
    when,
    zip_with,
)

from tastegrid.functions.numbers import power_of_ten_floor, root_mean_square
from tastegrid.functions.vectors import all_finite, is_zero, squared_norm, vector_sum
from tastegrid.kernels import arrow
from tastegrid.model import ITEMS, SIDES, FactorModel
from tastegrid.operators.ratings import union_sides, filter_complete, rating_counts
from tastegrid.operators.scoring import with_residuals, with_vectors
from tastegrid.plans.skew import join_lookup
from tastegrid.session import map_concurrently, create_local_df

# Residual percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Singular values below this fraction of the largest are treated as rounding noise.
SPECTRUM_FLOOR = 1e-5


def vector_health_report(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Count ids, unrated ids and affected ratings by side and vector status."""
    status = (
        when(isnull("features"), "null_vector")
        .when(size("features") != model.rank, "wrong_length")
        .when(~all_finite("features"), "not_finite")
        .when(is_zero("features"), "all_zero")
        .otherwise("ok")
    )
    vector_statuses = union_sides(model.table).select(
        "side", "id", status.alias("status")
    )
    counts = rating_counts(filter_complete(ratings))
    ids = vector_statuses.join(counts, ["side", "id"], "full").fillna(
        {"status": "missing", "n_ratings": 0}
    )
    return ids.groupBy("side", "status").agg(
        count("*").alias("n_ids"),
        count_if(col("n_ratings") == 0).alias("n_unrated"),
        F.sum("n_ratings").alias("n_ratings"),
    )


def item_gradients(ratings: DataFrame, model: FactorModel, reg: float) -> DataFrame:
    """Return the number of scored ratings and the norm of the cost gradient for each valid item vector."""
    scored = with_vectors(filter_complete(ratings), model, "inner").withColumn(
        "residual", expr("rating - prediction")
    )
    item_sums = scored.groupBy("item_id").agg(
        count("*").alias("n_ratings"),
        vector_sum("user_vector", model.rank, weight="residual").alias("pull"),
    )
    weighted_sum = coalesce("pull", array_repeat(lit(0.0), model.rank))
    gradient = zip_with(
        "features",
        weighted_sum,
        lambda factor, residual_term: 2 * (reg * factor - residual_term),
    )
    return (
        model.usable(ITEMS)
        .join(item_sums, "item_id", "left")
        .select(
            "item_id",
            coalesce("n_ratings", lit(0)).alias("n_ratings"),
            sqrt(squared_norm(gradient)).alias("gradient_norm"),
        )
    )


def error_by_history(
    events: DataFrame, history: DataFrame, model: FactorModel
) -> DataFrame:
    """Compute the error on new ratings, bucketed by the order of magnitude of the user's and item's past rating counts."""
    for side in SIDES:
        buckets = (
            filter_complete(history)
            .groupBy(side.key)
            .agg(power_of_ten_floor(count("*")).alias(f"{side.name}_band"))
        )
        events = join_lookup(events, buckets, side.key, "left").fillna(
            {f"{side.name}_band": 0}
        )
    scored = with_residuals(events, model, "left")
    return scored.groupBy("user_band", "item_band").agg(
        count("*").alias("n_events"),
        count("residual").alias("n_scored"),
        avg("residual").alias("mean_residual"),
        root_mean_square(col("residual")).alias("rmse"),
    )


def residual_quantiles(
    ratings: DataFrame, model: FactorModel, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate residual percentiles for each rating value, using sketches merged across tasks."""
    quantiles = percentile_approx(
        "residual", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    scored = with_residuals(ratings, model)
    per_rating = scored.groupBy("rating").agg(
        count("*").alias("n_scored"), quantiles.alias("residual")
    )
    labelled = per_rating.withColumn("pct", lit(list(percents)))
    exploded = labelled.select(
        "rating", "n_scored", inline(arrays_zip("pct", "residual"))
    )
    return exploded.select("rating", "pct", "n_scored", "residual")


def estimate_squared_error(
    ratings: DataFrame, model: FactorModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the total squared error from a random sample, taken before the vectors are joined."""
    sample_squared_error = coalesce(F.sum(F.pow("residual", 2)), lit(0.0))
    sample = with_residuals(ratings.sample(fraction, seed), model)
    return sample.agg(
        count("*").alias("n_sampled"),
        (sample_squared_error / fraction).alias("squared_error"),
    )


def spectrum(model: FactorModel) -> DataFrame:
    """Return the singular values of the full prediction matrix and their cumulative share of its squared Frobenius norm.

    The matrix is never materialised: it has the same singular values as the product of the square roots of the user
    and item Gram matrices, which have only ``rank`` rows.
    """
    spark = model.items.sparkSession
    user_gram_sqrt, item_gram_sqrt = map_concurrently(
        spark, lambda side: _gram_matrix_sqrt(model.usable(side), model.rank), SIDES
    )
    singular_values = np.linalg.svd(user_gram_sqrt.T @ item_gram_sqrt, compute_uv=False)
    significant_values = singular_values[
        singular_values > SPECTRUM_FLOOR * singular_values[0]
    ]
    cumulative_shares = np.cumsum(significant_values**2) / np.sum(singular_values**2)
    rows = zip(
        range(1, len(significant_values) + 1),
        significant_values.tolist(),
        cumulative_shares.tolist(),
    )
    return create_local_df(
        spark, rows, "position int, singular_value double, cumulative_share double"
    )


def _gram_matrix_sqrt(vectors: DataFrame, rank: int) -> np.ndarray:
    """Return a square matrix R such that ``R @ R.T`` is the Gram matrix, the sum of the vectors' outer products."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rank, rank))
        for batch in batches:
            features = arrow.column_to_matrix(batch, "features", rank)
            gram += features.T @ features
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_sums = vectors.select("features").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = partial_sums.groupBy("cell").sum("value")
    gram = np.zeros(rank * rank)
    for cell, value in cells.collect():
        gram[cell] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(rank, rank))
    return eigenvectors * np.sqrt(eigenvalues.clip(min=0))
