"""Tests that blocks grouped into one task share vectors and aggregate digests without changing the model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tastegrid.kernels import half_step
from tastegrid.model import SIDES, Hyperparameters
from tastegrid.operators.training import fit, fit_candidates, iterate_training
from tastegrid.plans import sizing
from tastegrid.session import scoped_settings
from tests import brute_force as plain
from tests.compare import collect_sorted_rows
from tests.traffic import measured

BLOCK_RATINGS = 500
VECTOR_BYTES = 50 * 8


@pytest.fixture
def numbers(spark):
    """Yield a range DataFrame with enough rows for at least four blocks per core."""
    with scoped_settings(spark, {sizing.BLOCK_RATINGS.setting: str(BLOCK_RATINGS)}):
        yield spark.range(
            0, 15 * BLOCK_RATINGS * spark.sparkContext.defaultParallelism, 1, 4
        )


def assert_matches_reference(model, cost, rows, iterations):
    item_factors = {
        item: plain.make_seeded_vector(item, model.rank)
        for item in {row[1] for row in rows}
    }
    for _ in range(iterations):
        user_factors = plain.half_step(rows, item_factors)
        item_factors = plain.half_step(plain.transposed(rows), user_factors)
    for side, expected in zip(SIDES, (user_factors, item_factors)):
        ids, actual = zip(*collect_sorted_rows(model.table(side)))
        assert list(ids) == sorted(expected)
        np.testing.assert_allclose(actual, [expected[key] for key in ids], atol=1e-8)
    squared_error = sum(
        (rating - user_factors[user] @ item_factors[item]) ** 2
        for user, item, rating in rows
    )
    assert cost == pytest.approx(
        squared_error
        + sum(v @ v for v in [*user_factors.values(), *item_factors.values()]),
        rel=1e-9,
    )


def test_popular_items_shuffle_vectors_and_digests_once_per_task(spark, numbers):
    ratings_df = numbers.selectExpr(
        "id div 20 AS user_id",
        "pmod(xxhash64(id), 16) AS item_id",
        "id % 5 + 1d AS rating",
    )
    with measured(spark) as metrics:
        result = fit(ratings_df, max_iterations=2)
    rows = collect_sorted_rows(ratings_df)
    assert_matches_reference(result.model, result.history[-1].cost, rows, iterations=2)
    assert metrics.shuffled_bytes < 2 * 0.2 * len(rows) * VECTOR_BYTES


@pytest.mark.parametrize("heavy_ratings", [40, 25_000])
def test_block_groups_in_multiple_waves_match_reference_with_heavy_ids_and_duplicates(
    spark, numbers, heavy_ratings
):
    user_expr = "if(id % 7 = 0, -1, id div 20) AS user_id"
    item_expr = (
        "if(id % 3 = 0, -pmod(xxhash64(id), 4), pmod(xxhash64(id), 3000)) AS item_id"
    )
    ratings_df = numbers.selectExpr(user_expr, item_expr, "id % 5 + 1d AS rating")
    with scoped_settings(spark, {sizing.HEAVY_RATINGS.setting: str(heavy_ratings)}):
        (snapshot,) = next(iterate_training(ratings_df, [Hyperparameters(rank=3)]))
        assert_matches_reference(
            snapshot.model, snapshot.cost, collect_sorted_rows(ratings_df), iterations=1
        )


def test_solves_block_group_with_empty_first_or_last_block(numbers):
    ratings_df = numbers.selectExpr(
        "id % 23 AS user_id", "id % 19 AS item_id", "id % 5 + 1d AS rating"
    )
    rare_df = numbers.filter("id < 29 * 31").selectExpr(
        "-1 - id % 29", "-1 - id % 31", "id % 4 + 1d"
    )
    result = fit(ratings_df.union(rare_df), Hyperparameters(rank=3), max_iterations=2)
    assert_matches_reference(
        result.model,
        result.history[-1].cost,
        collect_sorted_rows(ratings_df.union(rare_df)),
        iterations=2,
    )


def test_joint_training_does_not_shuffle_cross_model_products(spark):
    ratings_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id div 30 AS user_id",
        "id % 30 AS item_id",
        "pmod(xxhash64(id), 5) - 2d AS rating",
    )
    candidates = [
        Hyperparameters(rank=4, reg=reg, start_range=(-0.5, 0.5), offset_reg=3.0)
        for reg in range(1, 11)
    ]
    with scoped_settings(spark, {sizing.HEAVY_RATINGS.setting: "500"}):
        steps = iterate_training(ratings_df, candidates)
        next(steps)
        with measured(spark) as metrics:
            joint_results = next(steps)
    (standalone_result,) = fit_candidates(ratings_df, candidates[6:7], iterations=2)
    assert joint_results[6].cost == pytest.approx(standalone_result.cost, rel=1e-9)
    # Each of the 30 items gets partial sums from two blocks. Cross-model products would make each the size of 27 vectors.
    assert metrics.shuffled_bytes < 30 * 2 * 12 * VECTOR_BYTES


def build_routes(ids, other_ids, other_blocks, other_is_heavy, quota=0):
    columns = {
        "id": ids,
        "other": other_ids,
        "other_block": other_blocks,
        "rating": np.arange(len(ids)) % 5 + 1.0,
    }
    regular_table = pa.table(columns | {"other_is_heavy": [other_is_heavy] * len(ids)})
    empty_heavy_table = pa.table(
        columns | {"weight": columns["rating"], "scatter": columns["rating"]}
    ).slice(0, 0)
    return half_step.index_block(
        regular_table, empty_heavy_table, np.zeros(max(other_blocks) + 1, int), quota
    )[1]


def test_block_group_shares_most_referenced_vectors_within_quota():
    routes = build_routes(
        [7, 8, 8, 9, 9, 9], range(6), [0, 0, 1, 0, 1, 2], other_is_heavy=False, quota=1
    )
    assert routes.ids[routes.leader_owners].tolist() == [9]
    assert routes.ids[routes.target_owners].tolist() == [7, 8, 8]


def test_heavy_ids_beyond_accumulator_capacity_get_one_digest_per_block():
    routes = build_routes(
        np.arange(50), np.arange(50) % 5, [0] * 50, other_is_heavy=True
    )
    vectors = np.random.default_rng(0).normal(size=(3, 50, 2))
    accumulator = half_step.DigestAccumulator((2,), range(1), room=25)
    batches = [accumulator.add(block, routes, vectors[block]) for block in range(3)] + [
        accumulator.flush()
    ]
    assert [len(batch) for batch in batches] == [3, 3, 3, 2]
    for item in range(5):
        digests = pa.concat_tables(batches).filter(pc.field("heavy_id") == item)
        rows = np.column_stack(
            [vectors[:, item::5].reshape(-1, 2), np.ones(30), np.full(30, item + 1)]
        )
        (digest_rows,) = half_step.digests_to_rows(digests, (2,))
        np.testing.assert_allclose(
            digest_rows.T @ digest_rows, rows.T @ rows, atol=1e-10
        )
