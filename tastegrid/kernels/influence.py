"""Leave-one-out errors and prediction contributions for one block of users, or one partition of a heavy user.

Rows with a ``rating`` are rating history, unrated rows with an item id are explanation requests, and a row with
``moments`` holds the normal equations for a heavy user's full history.
"""

import numpy as np
import pyarrow as pa

from tastegrid.kernels import arrow
from tastegrid.kernels.neighbourhood import Neighbourhood, n_moments

# Contributions that are equal after rounding to six decimal places are ranked as ties.
CONTRIBUTION_RESOLUTION = 1e6
CONTRIBUTION_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "item_id": pa.int64(),
        "position": pa.int32(),
        "rated_item_id": pa.int64(),
        "contribution": pa.float64(),
        "prediction": pa.float64(),
    }
)
_MAX_BATCH_ELEMENTS = 1 << 17


def squared_errors(
    rows: pa.Table, vectors: pa.Table, rank: int, reg: float
) -> pa.Table:
    """Return each user's rating count ``n`` and total squared error, in-sample (``fit``) and leave-one-out (``left_out``)."""
    history = Neighbourhood(arrow.filter_not_null(rows, "rating"), vectors, rank)
    sums = np.empty((3, len(history.ids)))
    for batch, fitted, influence in history.fits(reg, _get_history_moments(rows, rank)):
        weights = history.weights[batch.rows]
        errors = (
            batch.targets - np.matvec(batch.design, fitted)
        ) ** 2 + history.scatter[batch.rows]
        leverage = np.vecdot(batch.design, influence) / weights
        sums[:, batch.owners] = np.sum(
            [weights, errors, errors / (1 - leverage) ** 2], axis=2
        )
    return pa.table(
        {"user_id": history.ids, "n": sums[0], "fit": sums[1], "left_out": sums[2]}
    )


def top_contributions(
    rows: pa.Table, vectors: pa.Table, rank: int, reg: float, top: int
) -> pa.Table:
    """Return the rated items that contribute most to each requested prediction, breaking ties by smallest id."""
    history = Neighbourhood(arrow.filter_not_null(rows, "rating"), vectors, rank)
    request_rows = arrow.filter_not_null(
        arrow.filter_null(rows, "rating"), "other"
    ).sort_by("id")
    users = arrow.lookup_indices(request_rows["id"], history.ids)
    items = arrow.lookup_indices(request_rows["other"], vectors["other"])
    is_valid = (users >= 0) & (items >= 0)
    users = users[is_valid]
    items = items[is_valid]
    requested_item_ids = arrow.values(request_rows, "other")[is_valid]
    n_requests = np.bincount(users, minlength=len(history.ids))
    request_ends = np.cumsum(n_requests)

    predictions = np.empty(len(users))
    top_item_ids = np.zeros((len(users), top), np.int64)
    top_scores = np.empty((len(users), top))
    for batch, fitted, influence in history.fits(reg, _get_history_moments(rows, rank)):
        effects = influence * batch.targets[..., None]
        counts = n_requests[batch.owners]
        all_groups = np.repeat(np.arange(len(counts)), counts)
        all_requests = (
            np.arange(len(all_groups))
            + (request_ends[batch.owners] - np.cumsum(counts))[all_groups]
        )
        # In a multi-user batch, each request copies its user's per-rating effects, so chunks must be smaller.
        chunk_size = max(
            1,
            _MAX_BATCH_ELEMENTS
            // (effects.shape[1] if len(effects) == 1 else effects[0].size),
        )
        for start in range(0, len(all_requests), chunk_size):
            groups = all_groups[start : start + chunk_size]
            requests = all_requests[start : start + chunk_size]
            item_vectors = history.vectors[items[requests]]
            contributions = (
                item_vectors @ effects[0].T
                if len(effects) == 1
                else np.matvec(effects[groups], item_vectors)
            )
            top_indices = _top_k_indices(
                np.rint(contributions * CONTRIBUTION_RESOLUTION), top
            )
            predictions[requests] = np.vecdot(item_vectors, fitted[groups])
            top_scores[requests] = np.take_along_axis(
                contributions, top_indices, axis=1
            )
            top_item_ids[requests] = history.others[
                batch.rows[groups[:, None], top_indices]
            ]

    request, position = np.nonzero(np.arange(top) < history.counts[users, None])
    columns = [history.ids[users[request]], requested_item_ids[request], position + 1]
    columns += [top_item_ids[request, position], top_scores[request, position]]
    return pa.table([*columns, predictions[request]], schema=CONTRIBUTION_SCHEMA)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` largest values, breaking ties by lowest index. Mutates ``values``."""
    indices = np.empty((len(values), k), np.intp)
    for position in range(k):
        indices[:, position] = values.argmax(axis=1)
        values[np.arange(len(values)), indices[:, position]] = -np.inf
    return indices


def _get_history_moments(rows: pa.Table, rank: int) -> np.ndarray | None:
    return (
        arrow.column_to_matrix(rows, "moments", n_moments(rank))
        if "moments" in rows.column_names
        else None
    )
