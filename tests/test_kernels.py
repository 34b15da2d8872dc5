"""Properties of the arithmetic inside tasks, on generated input."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels import influence, ridge
from tastegrid.kernels.graph import label_connected_components
from tastegrid.kernels.neighbourhood import Neighbourhood
from tests import brute_force as plain

rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
deterministic_settings = settings(
    deadline=None, max_examples=60, derandomize=True, database=None
)


@deterministic_settings
@given(rng_strategy, st.integers(1, 12), st.integers(1, 8))
def test_both_forms_of_the_fit_solve_the_normal_equations(random, n_rows, n_factors):
    design = random.normal(size=(3, n_rows, n_factors))
    targets = random.normal(size=(3, n_rows))
    expected = [plain.solve_ridge(*group, reg=0.1) for group in zip(design, targets)]
    np.testing.assert_allclose(ridge.fit(design, targets, 0.1), expected, atol=1e-10)
    np.testing.assert_allclose(
        np.vecmat(targets, ridge.influence(design, 0.1)), expected, atol=1e-10
    )


def test_a_penalty_lost_to_rounding_still_gives_a_fit():
    design = np.full((1, 2, 3), 1e12)
    np.testing.assert_allclose(
        np.matvec(design, ridge.fit(design, np.array([[3.0, 5.0]]), 1.0)), [[4, 4]]
    )


@deterministic_settings
@given(rng_strategy, st.integers(1, 40))
def test_condensed_rows_keep_the_gram_matrix_at_every_scale(random, n_rows):
    scales = np.array([1e-6, 1, 1, 1, 1e15])
    rows = (
        random.normal(size=(n_rows, 3))[:, [0, 1, 1, 1, 2]] * scales * [1, 1, 1, 0, 1]
    )
    condensed = ridge.compress_rows(rows)
    assert len(condensed) <= 5
    np.testing.assert_allclose(
        (condensed.T @ condensed - rows.T @ rows) / np.outer(scales, scales),
        0,
        atol=1e-11,
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_each_node_is_labelled_with_the_smallest_it_can_reach(links):
    reach = {node: {node} for link in links for node in link}
    for first, second in links:
        reach |= dict.fromkeys(joined := reach[first] | reach[second], joined)
    assert dict(zip(*label_connected_components(*np.transpose(links)))) == {
        node: min(nodes) for node, nodes in reach.items()
    }


def test_a_block_whose_neighbours_all_lack_a_vector_gives_no_rows():
    rows = pa.table({"id": [1, 1], "other": [2, 3], "rating": [4.0, None]})
    vectors = pa.Table.from_batches(
        [], pa.schema({"other": pa.int64(), "features": pa.list_(pa.float64())})
    )
    assert Neighbourhood(rows, vectors, rank=2).solve(1.0).shape == (0, 2)
    assert len(influence.squared_errors(rows, vectors, 2, 1.0)) == 0
    assert len(influence.top_contributions(rows, vectors, 2, 1.0, top=3)) == 0
