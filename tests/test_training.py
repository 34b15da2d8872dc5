"""Tests for training on small, hand-verifiable matrices, the stopping criterion, and saved runs."""

import logging
import math
import re

import numpy as np
import pytest
from pyspark import TaskContext
from tastegrid.kernels import half_step
from tastegrid.model import Hyperparameters, MatrixShape
from tastegrid.operators.scoring import regularised_cost, with_residuals
from tastegrid.operators.training import fit
from tastegrid.session import create_local_df
from tests.compare import collect_sorted_rows

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"
SMALL_MATRIX = {
    1: {29: 3, 156: 2, 172: 4, 174: 5},
    2: {29: 4, 172: 3},
    3: {57: 5, 156: 3, 172: 4},
    4: {29: 4, 57: 2, 156: 5, 172: 3, 174: 1},
}
RANK_TWO_COSTS = [91.046858, 51.393052, 45.253009]
# Cost histories and the first iteration at which each converges.
CONVERGENCE_CASES = [
    ([100, 60, 40, 20.5], 4),
    ([100, 4], 2),
    ([100, 60, 60, 60], 4),
    ([100, 79, 59, 50], None),
    ([100, 90, 100], 3),
    ([0, 0], 2),
    ([1e22, 5e21, 1e-7], 3),
]


@pytest.fixture
def small(spark):
    rows = [
        (user, item, rating)
        for user, ratings in SMALL_MATRIX.items()
        for item, rating in ratings.items()
    ]
    return create_local_df(spark, rows, RATING_SCHEMA)


def test_single_rank_one_iteration_matches_hand_computed_values(spark, small):
    initial_factors_df = small.selectExpr("item_id", "array(1d) AS features").distinct()
    result = fit(
        small, Hyperparameters(rank=1), max_iterations=1, start=initial_factors_df
    )
    assert [
        vector[0] for _, vector in collect_sorted_rows(result.model.users)
    ] == pytest.approx([14 / 5, 7 / 3, 3, 5 / 2])
    expected_items = [24960 / 18481, 16 / 13, 2710 / 2409, 33930 / 26581, 550 / 503]
    assert [
        vector[0] for _, vector in collect_sorted_rows(result.model.items)
    ] == pytest.approx(expected_items)
    assert result.history[0][1:3] == pytest.approx((53.812101627, 17.848299977))
    assert result.shape == MatrixShape(4, 5, 14)


def test_early_stopping_logs_each_iteration_and_returns_last_model(small, caplog):
    with caplog.at_level(logging.INFO, "tastegrid"):
        result = fit(small, max_iterations=50, tolerance=0.5)
    assert [step.cost for step in result.history] == pytest.approx(
        [174.285641, 40.889589]
    )
    assert result.stop_reason == "steady"
    assert [message.split(":")[0] for message in caplog.messages] == [
        "Iteration(1) Cost",
        "Iteration(2) Cost",
        "Cost History",
    ]
    assert regularised_cost(small, result.model, reg=1.0).first().cost == pytest.approx(
        40.889589
    )


def test_task_retries_do_not_change_costs(small, monkeypatch):
    solve_block = half_step.solve_block

    def fail_on_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")
        return solve_block(*args)

    monkeypatch.setattr(half_step, "solve_block", fail_on_first_attempt)
    result = fit(small, Hyperparameters(rank=2), max_iterations=2)
    assert [step.cost for step in result.history] == pytest.approx(RANK_TWO_COSTS[:2])


def test_recovers_synthetic_low_rank_matrix(spark):
    rng = np.random.default_rng(3)
    true_ratings = rng.uniform(0.5, 1.5, (200, 3)) @ rng.uniform(0.5, 1.5, (3, 100))
    observed = rng.random(true_ratings.shape) < 0.3
    observed[:, 0] = True
    train_df, holdout_df = (
        create_local_df(
            spark, zip(*np.nonzero(mask), true_ratings[mask]), RATING_SCHEMA
        )
        for mask in (observed, ~observed)
    )
    model = fit(train_df, Hyperparameters(rank=3, reg=0.01), max_iterations=8).model
    assert (
        with_residuals(holdout_df, model)
        .selectExpr("sqrt(avg(pow(residual, 2)))")
        .first()[0]
        < 0.1 * true_ratings.std()
    )


@pytest.mark.parametrize(
    "settings",
    [{"reg": 0}, {"reg": math.nan}, {"rank": 0}, {"rank": -1}, {"offset_reg": -1}],
)
def test_rejects_hyperparameters_without_unique_solution(settings):
    with pytest.raises(ValueError):
        Hyperparameters(**settings)


def test_rejects_invalid_input(spark, small):
    with pytest.raises(ValueError, match="iteration limit"):
        fit(small, max_iterations=0)
    with pytest.raises(Exception, match="NaN or infinite"):
        fit(create_local_df(spark, [(1, 1, math.nan)], RATING_SCHEMA), max_iterations=1)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
