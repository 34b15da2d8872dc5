"""Batched solvers for many small ridge regressions.

Groups with the same number of rows are stacked into one array of shape (groups, rows, factors), so that
NumPy can vectorise across groups.
"""

from collections.abc import Iterator

import numpy as np

# Rows per batch: large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
BATCH_ROWS = 4096


def stacks(
    counts: np.ndarray, least_rows: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch contiguous row groups by size, yielding each batch's group indices and matrix of row indices.

    Each group counts as at least ``least_rows`` rows of a batch, for callers that expand groups into more rows.
    """
    starts = np.cumsum(counts) - counts
    sort_order = np.argsort(counts, kind="stable")
    sizes, size_starts = np.unique(counts[sort_order], return_index=True)
    for size, groups in zip(sizes, np.split(sort_order, size_starts[1:])):
        if size:
            groups_per_batch = max(1, BATCH_ROWS // max(size, least_rows))
            for offset in range(0, len(groups), groups_per_batch):
                batch_groups = groups[offset : offset + groups_per_batch]
                yield batch_groups, starts[batch_groups, None] + np.arange(size)


def solve_regularised(gram: np.ndarray, rhs: np.ndarray, reg: float) -> np.ndarray:
    """Solve ``(gram + reg I) x = rhs`` for a batch of systems."""
    system = gram + reg * np.eye(gram.shape[-1])
    try:
        return np.linalg.solve(system, rhs)
    except np.linalg.LinAlgError:
        # With very large entries, the regularisation term is lost to rounding, leaving the system singular.
        return np.linalg.pinv(system, hermitian=True) @ rhs


def fit(design: np.ndarray, targets: np.ndarray, reg: float) -> np.ndarray:
    """Return the vector v that minimises ``|targets - design v|^2 + reg |v|^2`` for each group.

    Groups with fewer rows than factors are solved in the dual form, with one equation per
    row, which is much smaller for the many ids that have only a few ratings.
    """
    n_rows, n_factors = design.shape[1:]
    if n_rows < n_factors:
        return (
            design.mT @ solve_regularised(design @ design.mT, targets[..., None], reg)
        )[..., 0]
    return solve_regularised(design.mT @ design, design.mT @ targets[..., None], reg)[
        ..., 0
    ]


def influence(design: np.ndarray, reg: float) -> np.ndarray:
    """Return the derivative of each group's fitted vector with respect to each of its rows' targets."""
    n_rows, n_factors = design.shape[1:]
    if n_rows < n_factors:
        return solve_regularised(design @ design.mT, design, reg)
    return solve_regularised(design.mT @ design, design.mT, reg).mT


def compress_rows(rows: np.ndarray) -> np.ndarray:
    """Reduce ``rows`` to at most one row per column, preserving the Gram matrix and thus the fit and squared error."""
    return rows if len(rows) <= rows.shape[1] else rows_from_gram(rows.T @ rows)


def rows_from_gram(gram: np.ndarray) -> np.ndarray:
    """Return a square matrix ``R`` such that ``R.T @ R`` equals ``gram``."""
    # Normalise the columns first, so that small-magnitude columns do not lose precision next to large ones.
    scales = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scales, scales))
    return np.sqrt(eigenvalues.clip(min=0))[:, None] * eigenvectors.T * scales
