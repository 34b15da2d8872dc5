"""Single-machine reference implementations that follow the mathematical definitions directly."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd

from tastegrid.queries.shared_sql import EVENTS, RATED, VALID_VECTOR_FILTER
from tests.compare import run_sql

Rating = tuple[int, int, float]
Vectors = dict[int, np.ndarray]


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def ratings(data_dir: str, where: str = "true") -> list[Rating]:
    return fetch_rows(
        data_dir,
        f"WITH {RATED} SELECT user_id, item_id, rating FROM rated WHERE {where}",
    )


def split_ratings_by_date(data_dir: str) -> tuple[list[Rating], list[Rating]]:
    return ratings(data_dir, "rated_on IS NULL OR rated_on < '2024-12-01'"), ratings(
        data_dir, "rated_on >= '2024-12-01'"
    )


def load_events(data_dir: str) -> list[Rating]:
    return fetch_rows(
        data_dir, f"WITH {EVENTS} SELECT user_id, item_id, rating FROM feed_events"
    )


def vectors(data_dir: str, side: str) -> Vectors:
    return {
        key: np.array(vector)
        for key, vector in fetch_rows(
            data_dir, f"FROM {side}_factors WHERE {VALID_VECTOR_FILTER}"
        )
    }


def transposed(rows: Iterable[Rating]) -> list[Rating]:
    return [(item, user, rating) for user, item, rating in rows]


def make_seeded_vector(key: int, rank: int = 50, seed: int = 124) -> np.ndarray:
    digests = (
        hashlib.md5(f"{seed}:{key}:{factor}".encode()).hexdigest()
        for factor in range(rank)
    )
    return np.array([2 + 4 * int(digest[:8], 16) / 2**32 for digest in digests])


def group_rating_histories(
    rows: Iterable[Rating], fixed_vectors: Vectors
) -> dict[int, list[tuple[int, float]]]:
    histories = defaultdict(list)
    for key, other_key, rating in rows:
        if other_key in fixed_vectors:
            histories[key].append((other_key, rating))
    return histories


def solve_ridge(
    design: np.ndarray, targets: np.ndarray, reg: float = 1.0
) -> np.ndarray:
    return np.linalg.solve(
        design.T @ design + reg * np.eye(design.shape[1]), design.T @ targets
    )


def half_step(
    rows: Iterable[Rating], fixed_vectors: Vectors, reg: float = 1.0
) -> Vectors:
    return {
        key: solve_ridge(
            np.array([fixed_vectors[other_key] for other_key, _ in history]),
            np.array([rating for _, rating in history]),
            reg,
        )
        for key, history in group_rating_histories(rows, fixed_vectors).items()
    }


def compute_residuals(
    rows: Iterable[Rating], users: Vectors, items: Vectors
) -> np.ndarray:
    return np.array(
        [
            rating - users[user] @ items[item]
            for user, item, rating in rows
            if user in users and item in items
        ]
    )


def rmse(residuals: np.ndarray) -> float | None:
    return math.sqrt(np.mean(np.square(residuals))) if len(residuals) else None


class TrainingState(NamedTuple):
    users: Vectors
    items: Vectors
    squared_error: float
    cost: float


def iterate_als(
    rows: list[Rating],
    rank: int = 50,
    reg: float = 1.0,
    seed: int = 124,
    start: Vectors | None = None,
) -> Iterator[TrainingState]:
    items = {
        item: make_seeded_vector(item, rank, seed)
        for item in {item for _, item, _ in rows}
    } | (start or {})
    while True:
        users = half_step(rows, items, reg)
        items = half_step(transposed(rows), users, reg)
        squared_error = float(np.sum(compute_residuals(rows, users, items) ** 2))
        yield TrainingState(
            users,
            items,
            squared_error,
            squared_error
            + reg * sum(v @ v for v in [*users.values(), *items.values()]),
        )


def train(rows: list[Rating], iterations: int, **settings) -> list[TrainingState]:
    return list(islice(iterate_als(rows, **settings), iterations))


def train_until_converged(
    rows: list[Rating], max_iterations: int, **settings
) -> pd.DataFrame:
    steps = []
    previous_cost = 0.0
    previous_delta = None
    for iteration, state in enumerate(iterate_als(rows, **settings), start=1):
        delta = abs(state.cost - previous_cost)
        delta_change = (
            abs(delta - previous_delta) / delta if iteration > 1 and delta else None
        )
        converged = delta == previous_delta == 0 or (
            delta_change is not None and delta_change < 0.05
        )
        stop_reason = (
            "steady" if converged else "limit" if iteration == max_iterations else None
        )
        steps.append((iteration, state.cost, delta, delta_change, stop_reason))
        if stop_reason:
            return make_pandas_df(
                steps, "iteration cost delta delta_change stop_reason"
            )
        previous_cost, previous_delta = state.cost, delta


def make_pandas_df(rows: Iterable[tuple], columns: str) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=columns.split(), dtype=object)


def cells(vectors_by_id: Vectors) -> list[tuple[int, int, float]]:
    return [
        (key, factor, value)
        for key, vector in vectors_by_id.items()
        for factor, value in enumerate(vector)
    ]
