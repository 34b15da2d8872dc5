"""Tests that training on a matrix with many blocks shuffles far less than two vectors per rating."""

import numpy as np
import pytest

from tastegrid.model import ITEMS
from tastegrid.operators.training import fit
from tastegrid.plans import sizing
from tastegrid.plans.blocks import RatingBlocks
from tastegrid.session import scoped_settings
from tests import brute_force as plain
from tests.compare import collect_sorted_rows
from tests.traffic import measured

BLOCK_RATINGS = 2000
VECTOR_BYTES = 50 * 8


@pytest.fixture
def numbers(spark):
    """Yield a range DataFrame with almost four full blocks of rows per core."""
    with scoped_settings(spark, {sizing.BLOCK_RATINGS.setting: str(BLOCK_RATINGS)}):
        yield spark.range(
            0, int(3.4 * BLOCK_RATINGS) * spark.sparkContext.defaultParallelism, 1, 4
        )


def test_popular_items_and_shared_vectors_reduce_shuffle_without_changing_model(
    spark, numbers
):
    item_expr = (
        "if(id % 2 = 0, -pmod(xxhash64(id), 20), pmod(xxhash64(id), 400)) AS item_id"
    )
    ratings_df = numbers.selectExpr(
        "id div 60 AS user_id", item_expr, "double(id % 5 + 1) AS rating"
    )
    with measured(spark) as metrics:
        result = fit(ratings_df, max_iterations=1)

    rows = collect_sorted_rows(ratings_df)
    user_factors = plain.half_step(
        rows,
        {item: plain.make_seeded_vector(item, 50) for item in {row[1] for row in rows}},
    )
    item_factors = plain.half_step(plain.transposed(rows), user_factors)
    actual = [vector for _, vector in collect_sorted_rows(result.model.table(ITEMS))]
    np.testing.assert_allclose(
        actual, [item_factors[item] for item in sorted(item_factors)], atol=1e-8
    )
    squared_error = sum(
        (rating - user_factors[user] @ item_factors[item]) ** 2
        for user, item, rating in rows
    )
    assert result.history[0].squared_error == pytest.approx(squared_error, rel=1e-9)
    assert metrics.shuffled_bytes < 0.5 * len(rows) * VECTOR_BYTES


def test_blocks_stay_small_when_ratings_share_no_vectors(numbers):
    blocks = RatingBlocks.build(
        numbers.selectExpr("id AS user_id", "-id AS item_id", "3d AS rating"), width=50
    )
    assert numbers.count() / blocks.n_blocks < 1.2 * BLOCK_RATINGS
