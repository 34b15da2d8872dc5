"""Ratings of one block or partition, grouped by id and joined to the neighbours' factor vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.kernels import arrow, ridge


class GroupBatch(NamedTuple):
    """A batch of ids with the same row count. Rows are scaled by ``sqrt(weight)`` to account for merged duplicates."""

    owners: np.ndarray
    rows: np.ndarray
    design: np.ndarray
    targets: np.ndarray


class Neighbourhood:
    """One row per pair whose neighbour has a vector, sorted by id and neighbour. Duplicate pairs are aggregated."""

    def __init__(self, ratings: pa.Table, vectors: pa.Table, rank: int) -> None:
        self.rank = rank
        self.vectors = arrow.column_to_matrix(vectors, "features", rank)
        ids = arrow.values(ratings, "id")
        other_ids = arrow.values(ratings, "other")
        slots = arrow.lookup_indices(ratings["other"], vectors["other"])
        matched_rows = np.flatnonzero(slots >= 0)
        matched_rows = matched_rows[
            np.lexsort((other_ids[matched_rows], ids[matched_rows]))
        ]
        if "weight" in ratings.column_names:
            self.ratings, self.weights, self.scatter = (
                arrow.values(ratings, name)[matched_rows]
                for name in ("rating", "weight", "scatter")
            )
        else:
            is_pair_start = np.ones(len(matched_rows), bool)
            is_pair_start[1:] = (np.diff(ids[matched_rows]) != 0) | (
                np.diff(other_ids[matched_rows]) != 0
            )
            pair_indices = np.cumsum(is_pair_start) - 1
            raw_ratings = arrow.values(ratings, "rating")[matched_rows]
            self.weights = np.bincount(pair_indices)
            self.ratings = np.bincount(pair_indices, raw_ratings) / self.weights
            self.scatter = np.bincount(
                pair_indices, (raw_ratings - self.ratings[pair_indices]) ** 2
            )
            matched_rows = matched_rows[is_pair_start]
        self.ids, self.counts = np.unique(ids[matched_rows], return_counts=True)
        self.slots = slots[matched_rows]
        self.others = other_ids[matched_rows]

    def stacks(self) -> Iterator[GroupBatch]:
        scale = np.sqrt(self.weights)
        for id_indices, rows in ridge.stacks(self.counts):
            design = self.vectors.take(self.slots[rows], axis=0)
            design *= scale[rows, None]
            yield GroupBatch(id_indices, rows, design, self.ratings[rows] * scale[rows])

    def solve(self, reg: float) -> np.ndarray:
        """Fit each id's factor vector by ridge regression."""
        fitted = np.empty((len(self.ids), self.rank))
        for batch in self.stacks():
            fitted[batch.owners] = ridge.fit(batch.design, batch.targets, reg)
        return fitted

    def weighted_sums(self) -> np.ndarray:
        """Return the rating-weighted sum of neighbour vectors for each id."""
        sums = np.zeros((len(self.ids), self.rank))
        rating_totals = self.ratings * self.weights
        for id_indices, rows in ridge.stacks(self.counts):
            sums[id_indices] += np.vecmat(
                rating_totals[rows], self.vectors.take(self.slots[rows], axis=0)
            )
        return sums

    def moments(self) -> np.ndarray:
        """Return each id's normal equations: the Gram matrix's upper triangle (row-major), then the right-hand side."""
        upper = np.triu_indices(self.rank)
        moments = np.empty((len(self.ids), len(upper[0]) + self.rank))
        for id_indices, _, design, targets in self.stacks():
            moments[id_indices, : -self.rank] = (design.mT @ design)[:, *upper]
            moments[id_indices, -self.rank :] = (targets[:, None] @ design)[:, 0]
        return moments

    def fits(
        self, reg: float, full_moments: np.ndarray | None
    ) -> Iterator[tuple[GroupBatch, np.ndarray, np.ndarray]]:
        """Yield each batch with its fitted vectors and each row's influence on them.

        If the rows are only a subset of one id's ratings, ``full_moments`` holds the moments of its full history.
        """
        for batch in self.stacks():
            if full_moments is None:
                influence = ridge.influence(batch.design, reg)
                yield batch, (batch.targets[:, None] @ influence)[:, 0], influence
            else:
                gram, rhs = split_moments(full_moments, self.rank)
                fitted = ridge.solve_regularised(gram, rhs, reg)[..., 0]
                yield batch, fitted, ridge.solve_regularised(
                    gram, batch.design.mT, reg
                ).mT


def moment_changes(terms: pa.RecordBatch, rank: int) -> pa.Table:
    """Compute each id's moment deltas when vectors change from ``before`` to ``after``. Rows must be sorted by ``id``."""
    ids, starts = np.unique(arrow.values(terms, "id"), return_index=True)
    ratings = arrow.values(terms, "rating")
    weights = arrow.values(terms, "weight")
    upper = np.triu_indices(rank)
    deltas = np.zeros((len(ids), n_moments(rank)))
    for sign, vectors in (
        (-1, arrow.column_to_matrix(terms, "before", rank)),
        (1, arrow.column_to_matrix(terms, "after", rank)),
    ):
        for delta, rows in zip(deltas, map(slice, starts, [*starts[1:], None])):
            weighted = sign * weights[rows] * vectors[rows].T
            delta += np.append(
                (weighted @ vectors[rows])[upper], weighted @ ratings[rows]
            )
    return pa.table({"id": ids, "moments": arrow.to_vector_column(deltas)})


def n_moments(rank: int) -> int:
    """Return the length of one id's packed moments vector."""
    return rank * (rank + 1) // 2 + rank


def split_moments(moments: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch of moments into full Gram matrices and right-hand-side column vectors."""
    row_indices, col_indices = np.triu_indices(rank)
    gram = np.empty((len(moments), rank, rank))
    gram[:, row_indices, col_indices] = gram[:, col_indices, row_indices] = moments[
        :, :-rank
    ]
    return gram, moments[:, -rank:, None]
