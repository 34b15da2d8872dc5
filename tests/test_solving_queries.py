"""Tests that linear algebra and graph queries match their reference implementations."""

import math
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastegrid.operators.graph import rating_k_core
from tastegrid.queries import factors, model, ratings, runs, streams
from tastegrid.queries.shared_sql import FINITE_COSTS
from tastegrid.session import create_local_df
from tests import brute_force as plain
from tests.brute_force import make_pandas_df
from tests.compare import assert_same_rows, collect_sorted_rows


def test_user_half_step(spark, data_dir):
    expected = plain.half_step(plain.ratings(data_dir), plain.vectors(data_dir, "item"))
    assert_same_rows(
        factors.user_half_step(spark, data_dir),
        make_pandas_df(plain.cells(expected), "user_id factor value"),
    )


def test_item_half_step(spark, data_dir):
    expected = plain.half_step(
        plain.transposed(plain.ratings(data_dir)), plain.vectors(data_dir, "user")
    )
    assert_same_rows(
        factors.item_half_step(spark, data_dir),
        make_pandas_df(plain.cells(expected), "item_id factor value"),
    )


def test_fold_in_solves_only_users_without_valid_vector(spark, data_dir):
    known_users = plain.vectors(data_dir, "user")
    expected = plain.half_step(
        [row for row in plain.load_events(data_dir) if row[0] not in known_users],
        plain.vectors(data_dir, "item"),
    )
    assert_same_rows(
        factors.fold_in_new_users(spark, data_dir),
        make_pandas_df(plain.cells(expected), "user_id factor value"),
    )


def test_refresh_recomputes_affected_items_from_full_history(spark, data_dir):
    users = plain.vectors(data_dir, "user")
    items = plain.vectors(data_dir, "item")
    events = plain.load_events(data_dir)
    affected_items = {item for user, item, _ in events if user in users}
    solved_vectors = plain.half_step(
        plain.transposed(plain.ratings(data_dir) + events), users
    )
    expected = [
        (item, factor, value, items[item][factor] if item in items else None)
        for item, factor, value in plain.cells(solved_vectors)
        if item in affected_items
    ]
    assert_same_rows(
        factors.refresh_touched_items(spark, data_dir),
        make_pandas_df(expected, "item_id factor value old_value"),
    )


def test_streamed_user_vectors(spark, data_dir):
    expected = plain.half_step(
        plain.load_events(data_dir), plain.vectors(data_dir, "item")
    )
    assert_same_rows(
        streams.stream_user_vectors(spark, data_dir),
        make_pandas_df(plain.cells(expected), "user_id factor value"),
    )


def test_leave_one_out_matches_refitting_without_each_row(spark, data_dir):
    items = plain.vectors(data_dir, "item")
    expected = []
    for user, history in plain.group_rating_histories(
        plain.ratings(data_dir), items
    ).items():
        design, targets = np.array([items[item] for item, _ in history]), np.array(
            [rating for _, rating in history]
        )
        loo_residuals = [
            targets[row]
            - design[row]
            @ plain.solve_ridge(np.delete(design, row, 0), np.delete(targets, row))
            for row in range(len(history))
        ]
        expected.append(
            (
                user,
                len(history),
                plain.rmse(targets - design @ plain.solve_ridge(design, targets)),
                plain.rmse(loo_residuals),
            )
        )
    assert_same_rows(
        model.leave_one_out_error(spark, data_dir),
        make_pandas_df(expected, "user_id n_ratings fit_rmse loo_rmse"),
    )


def test_spectrum_matches_full_matrix_svd(spark, data_dir):
    users, items = (
        np.reshape(list(plain.vectors(data_dir, side).values()), (-1, 50))
        for side in ("user", "item")
    )
    predictions = users @ items.T
    singular_values = np.linalg.svd(predictions, compute_uv=False)
    singular_values = singular_values[
        singular_values > 1e-5 * singular_values.max(initial=0)
    ]
    expected = zip(
        range(1, 51),
        singular_values,
        np.cumsum(singular_values**2) / np.sum(predictions**2),
    )
    assert_same_rows(
        model.model_spectrum(spark, data_dir),
        make_pandas_df(expected, "position singular_value cumulative_share"),
    )


def test_connected_components_match_breadth_first_search(spark, data_dir):
    neighbours, expected = defaultdict(set), []
    for user, item, _ in plain.ratings(data_dir):
        neighbours["user", user].add(("item", item))
        neighbours["item", item].add(("user", user))
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - members
        items = [key for side, key in members if side == "item"]
        expected += [
            (*member, min(items), len(members) - len(items), len(items))
            for member in members
        ]
    assert_same_rows(
        ratings.rating_graph_components(spark, data_dir),
        make_pandas_df(expected, "side id component n_users n_items"),
    )


def test_iteration_report_values_round_trip(spark, data_dir):
    costs = {
        (run_id, step): cost
        for run_id, step, cost in plain.fetch_rows(
            data_dir, f"WITH {FINITE_COSTS} FROM finite"
        )
    }
    expected = {}
    for run_id in {run_id for run_id, _ in costs}:
        step, previous_cost, previous_delta = 1, 0.0, sys.float_info.max
        while (run_id, step) in costs:
            delta = abs(costs[run_id, step] - previous_cost)
            relative_change = (
                abs(delta - previous_delta) / delta
                if delta
                else math.inf if previous_delta else math.nan
            )
            expected[run_id, step] = [step, costs[run_id, step], delta, relative_change]
            step, previous_cost, previous_delta = step + 1, costs[run_id, step], delta

    actual = runs.iteration_report(spark, data_dir).collect()
    assert sorted((row.run_id, row.iteration) for row in actual) == sorted(expected)
    for run_id, step, cost, delta, line in actual:
        fields = re.fullmatch(
            r"Iteration\((\d+)\) Cost: (\S+) Delta: (\S+) DeltaDelta: (\S+)", line
        ).groups()
        np.testing.assert_array_equal(
            [float(field) for field in fields], expected[run_id, step]
        )
        assert [cost, delta] == expected[run_id, step][1:3]


def test_factor_matrices_are_written_in_index_order(
    spark, awkward_dir, store, tiny_tasks
):
    factors.assemble_factor_matrices(spark, awkward_dir, store.root)
    for side in ("user", "item"):
        files = sorted(Path(*store.current().paths(side)).glob("*.parquet"))
        written_rows = [
            (row["idx"], row["id"])
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]
        assert written_rows == list(enumerate(sorted(plain.vectors(awkward_dir, side))))


def test_rating_expiry_updates_table_and_model_idempotently(spark, data_dir, store):
    expired = plain.ratings(data_dir, "rated_on < '2022-01-01'")
    remaining = plain.ratings(data_dir, "rated_on IS NULL OR rated_on >= '2022-01-01'")
    expected, fixed_vectors = [], plain.vectors(data_dir, "item")
    for side, orient in (("user", list), ("item", plain.transposed)):
        affected_ids, solved_vectors = {
            row[0] for row in orient(expired)
        }, plain.half_step(orient(remaining), fixed_vectors)
        stored_vectors, counts = plain.vectors(data_dir, side), Counter(
            row[0] for row in orient(remaining)
        )
        removed_ids = affected_ids - solved_vectors.keys()
        fixed_vectors = {
            key: solved_vectors[key] if key in affected_ids else stored_vectors[key]
            for key in stored_vectors.keys() - removed_ids
        }
        expected += [
            (side, *cell, counts[cell[0]]) for cell in plain.cells(fixed_vectors)
        ]

    actual_df = factors.expire_old_ratings(spark, data_dir, store.root)
    assert_same_rows(
        actual_df, make_pandas_df(expected, "side id factor value n_ratings")
    )
    assert collect_sorted_rows(
        store.read("ratings").drop("rated_on").dropna()
    ) == sorted(remaining)
    published_version = store.current().number
    factors.expire_old_ratings(spark, data_dir, store.root)
    assert store.current().number == published_version


def reference_k_core(
    rows: list[plain.Rating], min_items: int, min_users: int
) -> list[plain.Rating]:
    while True:
        user_degrees, item_degrees = (
            Counter(pair[side] for pair in {row[:2] for row in rows})
            for side in range(2)
        )
        retained_rows = [
            row
            for row in rows
            if user_degrees[row[0]] >= min_items and item_degrees[row[1]] >= min_users
        ]
        if retained_rows == rows:
            return rows
        rows = retained_rows


@pytest.mark.parametrize("minimums", [(5, 50), (6, 7)])
def test_prune_sparse_ratings_matches_reference_k_core(spark, data_dir, minimums):
    expected = make_pandas_df(
        reference_k_core(plain.ratings(data_dir), *minimums), "user_id item_id rating"
    )
    assert_same_rows(
        ratings.prune_sparse_ratings(spark, data_dir, None, *minimums), expected
    )


def test_k_core_prunes_long_chain(spark):
    core = [(0, 0, 1), (0, 0, 2), (0, 1, 3), (1, 0, 4), (1, 1, 5)]
    chain = [(user, user - offset, 3) for user in range(2, 2000) for offset in range(2)]
    ratings_df = create_local_df(
        spark, core + chain, "user_id long, item_id long, rating int"
    )
    assert collect_sorted_rows(rating_k_core(ratings_df, 2, 2)) == core
