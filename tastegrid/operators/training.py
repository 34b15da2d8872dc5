"""Alternating least squares (ALS) training.

Each iteration solves for all user vectors, and then all item vectors, exactly minimising

    cost = sum of (rating - user . item)^2  +  reg * sum of all squared components

with the other side held fixed. Each duplicate rating contributes to the cost; unrated pairs are ignored.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    raise_error,
    when,
)

from tastegrid.functions.numbers import is_finite
from tastegrid.functions.vectors import is_valid_vector, seeded_vector, vector_sum
from tastegrid.kernels.half_step import ModelSlice
from tastegrid.model import (
    ITEMS,
    USERS,
    FactorModel,
    Hyperparameters,
    MatrixShape,
    Side,
)
from tastegrid.operators.progress import Progress
from tastegrid.plans.blocks import RatingBlocks
from tastegrid.plans.lineage import ScratchCheckpoints, checkpoint
from tastegrid.session import create_local_df

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "iteration int, cost double, squared_error double, delta double, delta_change double, stop_reason string"
# Maximum combined vector width of candidates trained together. Wider vectors need smaller blocks, and so more messages.
_MAX_SHARED_WIDTH = 64


@dataclass(frozen=True)
class ModelSnapshot:
    """The state of one model at the end of an iteration.

    ``learned`` returns a side's ids with their learned parameters as ``features``: the offset, if any,
    followed by the factors. ``release_users`` frees the disk space of the checkpointed user vectors. User
    DataFrames obtained before the release become unreadable; those obtained afterwards recompute the vectors.
    """

    settings: Hyperparameters
    cost: float
    squared_error: float
    shape: MatrixShape
    learned: Callable[[Side], DataFrame]
    release_users: Callable[[], None]

    @property
    def rmse(self) -> float | None:
        """The root mean squared error on the training ratings, or None if there are no ratings."""
        return (
            math.sqrt(self.squared_error / self.shape.n_ratings)
            if self.shape.n_ratings
            else None
        )

    @property
    def model(self) -> FactorModel:
        """The user and item vectors as a ``FactorModel``. For models with offsets, use ``tastegrid.operators.offsets``."""
        return FactorModel(
            self.learned(USERS), self.learned(ITEMS), self.settings.width
        )


@dataclass(frozen=True)
class FitResult:
    """The current state of a training run: its model, history and stop reason (``steady``, ``limit`` or None)."""

    model: FactorModel
    settings: Hyperparameters
    history: list[Progress]
    shape: MatrixShape
    stop_reason: str | None

    def history_table(self) -> DataFrame:
        """Return one row per iteration. Only the last row has a ``stop_reason``."""
        reasons = [None] * (len(self.history) - 1) + [self.stop_reason]
        rows = [
            (
                step.iteration,
                step.cost,
                step.squared_error,
                step.delta,
                step.delta_change,
                reason,
            )
            for step, reason in zip(self.history, reasons)
        ]
        return create_local_df(self.model.items.sparkSession, rows, HISTORY_SCHEMA)


def iterate_training(
    ratings: DataFrame,
    candidates: Sequence[Hyperparameters],
    *,
    start: DataFrame | None = None,
    keep_users: Callable[[int], bool] = lambda iteration: False,
) -> Iterator[list[ModelSnapshot]]:
    """Train one model per candidate in shared passes, yielding their snapshots after each iteration.

    Iterations run lazily. Each item is initialised from ``start`` if it has a valid vector there, and
    with a seeded vector otherwise. Item vectors are checkpointed after every iteration.
    User vectors are checkpointed in the iterations selected by ``keep_users``; otherwise they are
    recomputed on demand from the previous item vectors.
    """
    slice_ends = list(accumulate(settings.width for settings in candidates))
    models = [
        ModelSlice(
            slice(end - candidate.width, end), candidate.reg, candidate.offset_reg
        )
        for candidate, end in zip(candidates, slice_ends)
    ]
    blocks = RatingBlocks.build(
        _validate_ratings(ratings),
        width=slice_ends[-1],
        parts=[candidate.width for candidate in candidates],
    )
    shape = blocks.shape()

    def run_iteration(
        previous_items: DataFrame, store_users: bool
    ) -> tuple[DataFrame, list[ModelSnapshot]]:
        messages_to_users, scratch, users = (
            blocks.send(ITEMS, previous_items),
            ScratchCheckpoints(),
            None,
        )
        if store_users or blocks.has_waves:
            users = blocks.solve_in_waves(
                USERS, previous_items, models, scratch.checkpoint
            )
            items = blocks.solve_in_waves(ITEMS, users, models, checkpoint)
        else:
            items = checkpoint(
                blocks.solve(
                    ITEMS,
                    blocks.solve_and_send(USERS, messages_to_users, models),
                    models,
                )
            )

        def get_vectors(columns: slice, side: Side) -> DataFrame:
            if side == ITEMS:
                return blocks.vectors(ITEMS, items, columns)
            return blocks.vectors(
                USERS,
                (
                    blocks.solve(USERS, messages_to_users, models)
                    if users is None
                    else users
                ),
                columns,
            )

        def release_users() -> None:
            nonlocal users
            users = None
            scratch.release()

        if not store_users:
            release_users()
        return items, [
            ModelSnapshot(
                settings,
                error + penalty,
                error,
                shape,
                partial(get_vectors, model.columns),
                release_users,
            )
            for settings, model, error, penalty in zip(
                candidates, models, *_sum_cost_terms(items, len(models))
            )
        ]

    items = blocks.adopt(ITEMS, _init_item_factors(blocks, candidates, start))
    if blocks.has_waves:
        items = checkpoint(items)
    for iteration in count(1):
        items, snapshots = run_iteration(items, keep_users(iteration))
        yield snapshots


def fit_candidates(
    ratings: DataFrame,
    candidates: Sequence[Hyperparameters],
    iterations: int,
    start: DataFrame | None = None,
) -> list[ModelSnapshot]:
    """Train every candidate for a fixed number of iterations, sharing each pass over the ratings."""
    _validate_iteration_limit(iterations)
    steps = iterate_training(
        ratings,
        candidates,
        start=start,
        keep_users=lambda iteration: iteration == iterations,
    )
    return next(islice(steps, iterations - 1, None))


def fit_candidates_lazily(
    ratings: DataFrame, candidates: Sequence[Hyperparameters], iterations: int
) -> Iterator[ModelSnapshot]:
    """Train candidates on demand, batching consecutive candidates with narrow vectors into shared passes."""
    pending = list(candidates)
    while pending:
        batch_size = max(
            1,
            sum(
                width <= _MAX_SHARED_WIDTH
                for width in accumulate(candidate.width for candidate in pending)
            ),
        )
        *earlier, last = fit_candidates(ratings, pending[:batch_size], iterations)
        # A batch's user vectors are checkpointed together, so only its last model may release them.
        yield from (
            replace(snapshot, release_users=lambda: None) for snapshot in earlier
        )
        yield last
        del pending[:batch_size]


def fit(
    ratings: DataFrame,
    settings: Hyperparameters = Hyperparameters(),
    *,
    max_iterations: int,
    tolerance: float | None = None,
    start: DataFrame | None = None,
    history: Sequence[Progress] = (),
    after_iteration: Callable[[FitResult], None] | None = None,
) -> FitResult:
    """Train one model until the iteration limit or, given a ``tolerance``, until it is steady.

    Logs a report line after each iteration and the cost history at the end. To go on with an unfinished
    run, pass its item vectors as ``start`` together with its ``history``. ``after_iteration`` must store the
    user vectors if it wants to keep them, because they are released before the next iteration.
    """
    remaining = max_iterations - len(history)
    _validate_iteration_limit(remaining)
    steps = iterate_training(
        ratings,
        [settings],
        start=start,
        keep_users=lambda step: bool(after_iteration) or step == remaining,
    )
    for (snapshot,) in steps:
        if not math.isfinite(snapshot.cost):
            raise ArithmeticError(
                f"the cost of iteration {len(history) + 1} is {snapshot.cost}"
            )
        history = [
            *history,
            Progress.after(history, snapshot.cost, snapshot.squared_error),
        ]
        log.info(history[-1].report())
        reason = stop_reason(history, max_iterations, tolerance)
        if after_iteration:
            after_iteration(
                FitResult(snapshot.model, settings, history, snapshot.shape, reason)
            )
        if reason:
            break
        snapshot.release_users()
    log.info("Cost History: %s", [step.cost for step in history])
    return FitResult(snapshot.model, settings, history, snapshot.shape, reason)


def stop_reason(
    history: Sequence[Progress], max_iterations: int, tolerance: float | None
) -> str | None:
    """Return ``steady`` on convergence, ``limit`` at the iteration limit, or None if training should continue."""
    if tolerance is not None and history[-1].is_steady(tolerance):
        return "steady"
    return "limit" if len(history) >= max_iterations else None


def _validate_iteration_limit(iterations: int) -> None:
    if iterations < 1:
        raise ValueError("the iteration limit leaves no iteration to run")


def _validate_ratings(ratings: DataFrame) -> DataFrame:
    """The complete rows, typed for training. A NaN or infinite rating fails the job."""
    rating = col("rating").cast("double")
    validated_rating = when(is_finite(rating), rating).otherwise(
        raise_error("a rating is NaN or infinite")
    )
    complete = ratings.dropna(subset=["user_id", "item_id"]).filter(rating.isNotNull())
    return complete.select(
        col("user_id").cast("bigint"),
        col("item_id").cast("bigint"),
        validated_rating.alias("rating"),
    )


def _init_item_factors(
    blocks: RatingBlocks,
    candidates: Sequence[Hyperparameters],
    initial_vectors: DataFrame | None,
) -> DataFrame:
    def build_seeded_features(settings: Hyperparameters) -> Column:
        factors = seeded_vector(
            settings.seed, col("item_id"), settings.rank, settings.start_range
        )
        return array_prepend(factors, 0.0) if settings.has_offsets else factors

    items = blocks.ids(ITEMS)
    features = concat(*map(build_seeded_features, candidates))
    if initial_vectors is not None:
        items = items.join(
            initial_vectors.filter(is_valid_vector("features", blocks.width)),
            "item_id",
            "left",
        )
        features = coalesce("features", features)
    return items.select("item_id", features.alias("features"))


def _sum_cost_terms(items: DataFrame, n_models: int) -> list[list[float]]:
    """Return the per-model squared errors and regularisation penalties, summed across blocks."""
    sums = items.agg(
        vector_sum("squared_errors", n_models), vector_sum("penalties", n_models)
    ).first()
    return [[total or 0.0 for total in term] for term in sums]
