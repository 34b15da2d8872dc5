"""Tests that solvers keep one copy of a block's vectors in memory and process its ratings in chunks."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import every

from tastegrid.kernels import arrow, influence
from tastegrid.model import USERS
from tastegrid.plans.neighbourhoods import Neighbourhoods

BLOCK_ROWS = 70_000


def test_blocks_are_chunked_at_id_boundaries_with_only_referenced_vectors(spark):
    def get_chunk_stats(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        referenced_ids = sorted(
            item_id for item_id in set(rows["other"].to_pylist()) if item_id % 10 == 0
        )
        vectors_match = vectors["features"].to_pylist() == [
            [item_id] for item_id in referenced_ids
        ]
        return pa.table(
            {
                "size": [rows.num_rows],
                "ids": [len(rows["id"].unique())],
                "fits": [vectors_match],
            }
        )

    n_rows = BLOCK_ROWS * spark.sparkContext.defaultParallelism
    ratings_df = spark.range(n_rows).selectExpr(
        "id div 7 AS user_id", "id % 90000 AS item_id", "3d AS rating"
    )
    item_vectors_df = spark.range(0, 90_000, 10).selectExpr(
        "id AS item_id", "array(double(id)) AS features"
    )
    chunk_stats_df = Neighbourhoods.of(
        ratings_df, USERS, item_vectors_df, rank=1
    ).per_block(get_chunk_stats, "size bigint, ids bigint, fits boolean")
    max_size, *totals = chunk_stats_df.agg(
        F.max("size"), F.sum("size"), F.sum("ids"), every("fits")
    ).first()
    assert max_size < BLOCK_ROWS * 0.55 and totals == [n_rows, n_rows // 7, True]


def test_top_contributions_bounds_peak_memory_for_many_requests():
    n_users, n_items = 20, 100
    item_matrix = np.random.default_rng(0).normal(size=(n_items, 50))
    vectors = pa.table(
        {"other": np.arange(n_items), "features": arrow.to_vector_column(item_matrix)}
    )
    users, items = np.divmod(np.arange(n_users * n_items), n_items)
    ratings = (users + items) % 5 + 1.0
    rows = pa.table(
        {
            "id": np.tile(users, 2),
            "other": np.tile(items, 2),
            "rating": [*ratings, *[None] * len(ratings)],
        }
    )
    tracemalloc.start()
    try:
        actual = influence.top_contributions(rows, vectors, 50, 1.0, top=1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    weights = item_matrix @ np.linalg.solve(
        item_matrix.T @ item_matrix + np.eye(50), item_matrix.T
    )
    expected = weights[items] * ratings.reshape(n_users, n_items)[users]
    np.testing.assert_allclose(actual["contribution"], expected.max(axis=1), atol=1e-9)
    np.testing.assert_allclose(actual["prediction"], expected.sum(axis=1), atol=1e-9)
    assert peak_bytes < 12e6
