"""Task-level kernels for an ALS half-step on one block of the rating matrix.

A block solves for its ids' factor vectors using the messages it has received, then sends messages to the blocks
on the opposite side. Each message has a target ``block``, a ``sender``, and one of these payloads:

* ``vectors`` for the sender's ids that have a non-heavy neighbour in the target block;
* ``vectors`` and their ``ids``, sent to the leader of a team (a group of blocks that share these vectors);
* a ``digest`` for a ``heavy_id`` (hot key) in the target: the sender's least-squares rows for that id, or their
  partial Gram matrix if it is smaller;
* the regularisation ``penalties`` of the sender's vectors, used to compute the loss.

Multiple models can be trained at once by concatenating each id's vectors into one matrix row. A digest's Gram
matrix omits the cross-model products, which are not needed for fitting.
"""

import io
import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastegrid.kernels import arrow, ridge

# Spark shuffles many medium-sized values faster than a few huge ones, so vectors are sent in numbered chunks.
VECTORS_PER_MESSAGE = 256
# Sentinel sender id for team-wide messages, so that they sort before all others.
_TEAM_TARGET = -1
MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "piece": pa.int32(),
        "vectors": pa.binary(),
        "ids": pa.binary(),
        "heavy_id": pa.int64(),
        "digest": pa.binary(),
        "penalties": pa.list_(pa.float64()),
    }
)


class ModelSlice(NamedTuple):
    """One model's column range in the concatenated vectors, and its regularisation weights."""

    columns: slice
    reg: float
    offset_reg: float | None


class BlockRatings(NamedTuple):
    """Ratings of a block's non-heavy ids, grouped by id. ``slots`` indexes ``neighbours``, sorted by block and id."""

    counts: np.ndarray
    slots: np.ndarray
    ratings: np.ndarray
    neighbours: np.ndarray


class RoutingTable(NamedTuple):
    """A block's ids in ascending order, and the destinations of their vectors. Owners are indices into ``ids``."""

    ids: np.ndarray
    linked_blocks: np.ndarray
    # Per message: the target (a block with non-heavy neighbours) and the indices of the vectors to send.
    targets: np.ndarray
    target_starts: np.ndarray
    target_owners: np.ndarray
    # The same layout for team-wide messages.
    leaders: np.ndarray
    leader_starts: np.ndarray
    leader_owners: np.ndarray
    # Heavy neighbours and their aggregated ratings, grouped by neighbour.
    heavy_ids: np.ndarray
    heavy_blocks: np.ndarray
    heavy_scatter: np.ndarray
    link_starts: np.ndarray
    link_owners: np.ndarray
    link_ratings: np.ndarray
    link_weights: np.ndarray


def serialize_arrays(arrays: BlockRatings | RoutingTable) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def deserialize_arrays(
    kind: type[BlockRatings] | type[RoutingTable], payload: pa.BinaryScalar
) -> BlockRatings | RoutingTable:
    stream = io.BytesIO(payload.as_py())
    return kind(*(np.load(stream) for _ in kind._fields))


def index_block(
    regular: pa.Table, heavy: pa.Table, block_to_leader: np.ndarray, quota: int
) -> tuple[BlockRatings, RoutingTable]:
    """Index a block's links once to avoid sorting them in every iteration.

    Links have ``id``, ``other``, ``other_block`` and ``rating`` columns. ``regular`` links add ``other_is_heavy``;
    ``heavy`` links are aggregated ratings whose ``other`` is null unless it is also heavy. ``block_to_leader`` maps
    each block on the opposite side to its team leader. A team shares at most ``quota`` of this block's vectors.
    """
    link_ids, other_ids, other_blocks, ratings = (
        np.append(regular[name], heavy[name].fill_null(0))
        for name in ("id", "other", "other_block", "rating")
    )
    other_is_heavy = np.append(regular["other_is_heavy"], heavy["other"].is_valid())
    weights = np.append(np.ones(len(regular)), arrow.values(heavy, "weight"))
    scatter = np.append(np.zeros(len(regular)), arrow.values(heavy, "scatter"))
    ids, id_indices = np.unique(link_ids, return_inverse=True)
    other_blocks = other_blocks.astype(np.int64)

    regular_slice = slice(len(regular))
    slots = _dense_ranks(
        other_blocks[regular_slice] << 32 | _dense_ranks(other_ids[regular_slice])
    )
    sort_order = np.argsort(id_indices[regular_slice] << 32 | slots)
    counts = np.bincount(id_indices[regular_slice], minlength=len(ids))
    neighbours = np.empty(slots.max(initial=-1) + 1, np.int64)
    neighbours[slots] = other_ids[regular_slice]

    requests = np.unique_counts(
        other_blocks[~other_is_heavy] << 32 | id_indices[~other_is_heavy]
    ).values
    block_requests, team_requests = _split_shared_requests(
        requests, block_to_leader, quota
    )

    heavy_links = np.flatnonzero(other_is_heavy)[
        np.lexsort((id_indices[other_is_heavy], other_ids[other_is_heavy]))
    ]
    heavy_ids, link_starts = np.unique(other_ids[heavy_links], return_index=True)
    return BlockRatings(
        counts, slots[sort_order].astype(np.int32), ratings[sort_order], neighbours
    ), RoutingTable(
        ids,
        np.flatnonzero(np.bincount(other_blocks)),
        *_batch_requests(block_requests),
        *_batch_requests(team_requests),
        heavy_ids=heavy_ids,
        heavy_blocks=other_blocks[heavy_links[link_starts]].astype(np.int32),
        heavy_scatter=np.add.reduceat(scatter[heavy_links], link_starts),
        link_starts=link_starts,
        link_owners=id_indices[heavy_links].astype(np.int32),
        link_ratings=ratings[heavy_links],
        link_weights=weights[heavy_links],
    )


def _split_shared_requests(
    requests: np.ndarray, block_to_leader: np.ndarray, quota: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split vector requests (``target << 32 | id_index``) into per-block ones and each team's most frequent ones."""
    team_requests, inverse, counts = np.unique(
        block_to_leader[requests >> 32] << 32 | requests & 0xFFFFFFFF,
        return_inverse=True,
        return_counts=True,
    )
    teams = team_requests >> 32
    is_shared = np.empty(len(teams), bool)
    is_shared[np.lexsort((-counts, teams))] = (
        np.arange(len(teams)) - np.searchsorted(teams, teams) < quota
    )
    is_shared &= counts > 1
    return requests[~is_shared[inverse]], team_requests[is_shared]


def _batch_requests(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Batch requests into messages; return each message's target and start offset, and each request's id index."""
    starts = np.flatnonzero(np.diff(requests >> 32, prepend=-1))
    starts = np.union1d(starts, np.arange(0, len(requests), VECTORS_PER_MESSAGE))
    return (
        (requests[starts] >> 32).astype(np.int32),
        starts,
        (requests & 0xFFFFFFFF).astype(np.int32),
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def filter_team_messages(messages: pa.Table) -> pa.Table:
    """Return the team-wide messages from a block's sorted messages."""
    return messages.slice(0, len(messages) - messages["ids"].null_count)


def solve_block(
    ids: np.ndarray, own: BlockRatings, messages: pa.Table, models: Sequence[ModelSlice]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a block's factor vectors; return them with each model's squared error and regularisation penalty."""
    widths = tuple(model.columns.stop - model.columns.start for model in models)
    vectors = np.zeros((len(ids), sum(widths)))
    squared_errors, penalties = np.zeros((2, len(models)))
    for id_indices, equations in _iter_equation_batches(ids, own, messages, widths):
        for model_index, (model, (design, intercept, ratings)) in enumerate(
            zip(models, equations)
        ):
            targets, bias_scale = ratings, 1.0
            if model.offset_reg is not None:
                # The neighbour's bias is fixed. Reuse its column as the intercept, scaled so that
                # applying ``reg`` to it is equivalent to applying ``offset_reg`` to this id's bias.
                bias_scale = math.sqrt(model.reg / model.offset_reg)
                targets = ratings - design[..., 0]
                design[..., 0] = intercept * bias_scale
            fitted = ridge.fit(design, targets, model.reg)
            residuals = targets - np.matvec(design, fitted)
            squared_errors[model_index] += np.vdot(residuals, residuals)
            penalties[model_index] += model.reg * np.vdot(fitted, fitted)
            fitted[:, 0] *= bias_scale
            vectors[id_indices, model.columns] = fitted
    return vectors, squared_errors, penalties


def _iter_equation_batches(
    ids: np.ndarray, own: BlockRatings, messages: pa.Table, widths: tuple[int, ...]
) -> Iterator[tuple]:
    """Yield batches of id indices with each model's neighbour vectors, intercept column and ratings.

    ``messages`` must be sorted by sender and piece, so that team vectors come first and the rest are in slot order.
    """
    neighbour_vectors = arrow.unpack_matrix(messages, "vectors", sum(widths))
    slots = own.slots
    shared_ids = np.frombuffer(
        b"".join(filter_team_messages(messages)["ids"].to_pylist()), np.int64
    )
    if len(shared_ids):
        shared_indices = arrow.lookup_indices(pa.array(own.neighbours), shared_ids)
        slots = np.where(
            shared_indices < 0,
            len(shared_ids) + np.cumsum(shared_indices < 0) - 1,
            shared_indices,
        )[slots]
    for id_indices, rows in ridge.stacks(own.counts):
        design, ratings = neighbour_vectors.take(slots[rows], axis=0), own.ratings[rows]
        yield id_indices, [
            (design[..., columns], 1.0, ratings)
            for columns in _model_column_slices(widths)
        ]

    digests = arrow.filter_not_null(
        messages.select(["heavy_id", "digest"]), "digest"
    ).sort_by("heavy_id")
    heavy_ids, starts, counts = np.unique(
        arrow.values(digests, "heavy_id"), return_index=True, return_counts=True
    )
    for id_index, start, count in zip(np.searchsorted(ids, heavy_ids), starts, counts):
        rows_by_model = digests_to_rows(digests.slice(start, count), widths)
        yield [id_index], [
            (rows[None, :, :-2], rows[None, :, -2], rows[None, :, -1])
            for rows in rows_by_model
        ]


def build_vector_messages(
    sender: int,
    routes: RoutingTable,
    vectors: np.ndarray,
    penalties: np.ndarray,
    wave: range,
) -> pa.Table:
    """Build the messages that send a block's vectors and penalties to the target blocks in ``wave``."""
    targets, starts, id_indices = _select_wave_routes(
        routes.targets, routes.target_starts, routes.target_owners, wave
    )
    messages = [
        _build_message_table(
            sender,
            targets,
            vectors=arrow.to_packed_column(vectors.take(id_indices, axis=0), starts),
        )
    ]
    leaders, starts, id_indices = _select_wave_routes(
        routes.leaders, routes.leader_starts, routes.leader_owners, wave
    )
    if len(leaders):
        shared_vectors, ids = (
            arrow.to_packed_column(rows[id_indices], starts)
            for rows in (vectors, routes.ids[:, None])
        )
        messages.append(
            _build_message_table(_TEAM_TARGET, leaders, vectors=shared_vectors, ids=ids)
        )
    penalty_target = int(routes.linked_blocks.take(sender, mode="wrap"))
    if penalty_target in wave:
        messages.append(
            _build_message_table(sender, [penalty_target], penalties=[penalties])
        )
    return pa.concat_tables(messages)


def _select_wave_routes(
    targets: np.ndarray, starts: np.ndarray, id_indices: np.ndarray, wave: range
) -> tuple[np.ndarray, ...]:
    """Return the targets, start offsets and id indices of the messages whose target block is in ``wave``."""
    start, end = np.searchsorted(targets, [wave.start, wave.stop])
    bounds = np.append(starts, len(id_indices))[start : end + 1]
    return (
        targets[start:end],
        bounds[:-1] - bounds[0],
        id_indices[bounds[0] : bounds[-1]],
    )


class DigestAccumulator:
    """Map-side combiner of ``(vector, 1, rating)`` rows across a task's blocks, per heavy neighbour in one wave.

    Partial Gram matrices are accumulated for as many ids as fit in a buffer of ``room`` elements, and are emitted
    by :meth:`flush`. Ids that do not fit get one digest per block.
    """

    def __init__(self, widths: tuple[int, ...], wave: range, room: int) -> None:
        self._widths = widths
        self._wave = wave
        self._cells = digest_cells(widths)
        self._capacity = room // len(self._cells)
        self._sender = 0
        self._clear()

    def add(self, sender: int, routes: RoutingTable, vectors: np.ndarray) -> pa.Table:
        """Accumulate one block and return its messages for the ids that do not fit in the buffer."""
        in_wave = (routes.heavy_blocks >= self._wave.start) & (
            routes.heavy_blocks < self._wave.stop
        )
        slots, self._sender = self._admit(routes, in_wave), sender
        bounds = np.append(routes.link_starts, len(routes.link_owners))
        is_buffered = slots >= 0
        if is_buffered.any():
            counts = np.diff(bounds)
            buffered_links = np.flatnonzero(is_buffered.repeat(counts))
            buffered_slots = slots[is_buffered]
            for groups, links in ridge.stacks(
                counts[is_buffered], least_rows=sum(self._widths)
            ):
                rows = _build_link_rows(routes, vectors, buffered_links[links])
                self._sums[buffered_slots[groups]] += (
                    (rows.mT @ rows).reshape(len(rows), -1).take(self._cells, axis=1)
                )
            self._sums[buffered_slots, -1] += routes.heavy_scatter[is_buffered]

        digests = []
        overflow = np.flatnonzero(in_wave & ~is_buffered)
        for links, scatter in zip(
            map(slice, bounds[overflow], bounds[overflow + 1]),
            routes.heavy_scatter[overflow],
        ):
            rows = _build_link_rows(routes, vectors, links)
            if scatter:
                # Variation among repeated ratings of the same pair is irreducible error.
                rows = np.vstack(
                    [rows, np.append(np.zeros(rows.shape[1] - 1), math.sqrt(scatter))]
                )
            digests.append(_compute_digest(rows, self._cells).tobytes())
        return _build_message_table(
            sender,
            routes.heavy_blocks[overflow],
            heavy_id=routes.heavy_ids[overflow],
            digest=digests,
        )

    def flush(self) -> pa.Table:
        """Return the accumulated sums as messages and reset the buffer."""
        digests = arrow.to_packed_column(
            self._sums[: len(self._ids)], np.arange(len(self._ids))
        )
        messages = _build_message_table(
            self._sender, self._blocks, heavy_id=self._ids, digest=digests
        )
        self._clear()
        return messages

    def _admit(self, routes: RoutingTable, in_wave: np.ndarray) -> np.ndarray:
        """Return each heavy neighbour's buffer slot, or -1. New ids in the wave get a slot while capacity remains."""
        ids = pa.array(routes.heavy_ids)
        new_indices = np.flatnonzero(
            in_wave & (arrow.lookup_indices(ids, self._ids) < 0)
        )[: self._capacity - len(self._ids)]
        if len(new_indices) and not len(self._ids):
            self._sums = np.zeros((self._capacity, len(self._cells)))
        self._ids = np.append(self._ids, routes.heavy_ids[new_indices])
        self._blocks = np.append(self._blocks, routes.heavy_blocks[new_indices])
        return arrow.lookup_indices(ids, self._ids)

    def _clear(self) -> None:
        self._ids, self._blocks, self._sums = (
            np.empty(0, np.int64),
            np.empty(0, np.int32),
            np.empty((0, 0)),
        )


def _build_link_rows(
    routes: RoutingTable, vectors: np.ndarray, links: slice | np.ndarray
) -> np.ndarray:
    """Build weighted ``(vector, 1, rating)`` rows for the given links to heavy neighbours."""
    ratings = routes.link_ratings[links][..., None]
    rows = np.concatenate(
        [
            vectors.take(routes.link_owners[links], axis=0),
            np.ones_like(ratings),
            ratings,
        ],
        axis=-1,
    )
    rows *= np.sqrt(routes.link_weights[links])[..., None]
    return rows


def _compute_digest(rows: np.ndarray, gram_indices: np.ndarray) -> np.ndarray:
    """Return the selected entries of the rows' Gram matrix, or the flattened rows if they are smaller."""
    return (
        rows.ravel()
        if rows.size < len(gram_indices)
        else (rows.T @ rows).take(gram_indices)
    )


def merge_digests(digests: pa.Table, widths: tuple[int, ...]) -> bytes:
    """Merge all values in the ``digest`` column into a single digest."""
    rows, sums = _unpack_digests(digests, widths)
    return (
        _compute_digest(rows, digest_cells(widths)) if sums is None else sums
    ).tobytes()


def digests_to_rows(digests: pa.Table, widths: tuple[int, ...]) -> list[np.ndarray]:
    """Convert the ``digest`` column to a compact set of rows per model, preserving the fit and squared error."""
    rows, sums = _unpack_digests(digests, widths)
    columns_by_model = [
        np.r_[columns, -2, -1] for columns in _model_column_slices(widths)
    ]
    if sums is None:
        return [ridge.compress_rows(rows[:, columns]) for columns in columns_by_model]
    gram = np.zeros((rows.shape[1],) * 2)
    gram.put(digest_cells(widths), sums)
    gram += np.triu(gram, 1).T
    return [
        ridge.rows_from_gram(gram[np.ix_(columns, columns)])
        for columns in columns_by_model
    ]


def _unpack_digests(
    digests: pa.Table, widths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the rows of row-encoded digests, and the Gram sums over all digests (None if all are row-encoded)."""
    gram_indices = digest_cells(widths)
    parts = [np.frombuffer(part) for part in digests["digest"].to_pylist()]
    sums = [part for part in parts if len(part) == len(gram_indices)]
    rows = np.concatenate(
        [[], *(part for part in parts if len(part) < len(gram_indices))]
    ).reshape(-1, sum(widths) + 2)
    return rows, sum(sums, (rows.T @ rows).take(gram_indices)) if sums else None


@cache
def digest_cells(widths: tuple[int, ...]) -> np.ndarray:
    """Return the flat indices into the Gram matrix of ``(vector, 1, rating)`` rows that models of these widths need."""
    is_needed = np.zeros((sum(widths) + 2,) * 2, bool)
    is_needed[:, -2:] = True
    for columns in _model_column_slices(widths):
        is_needed[columns, columns] = True
    return np.flatnonzero(np.triu(is_needed))


def _model_column_slices(widths: tuple[int, ...]) -> list[slice]:
    return [slice(end - width, end) for width, end in zip(widths, accumulate(widths))]


def _build_message_table(
    sender: int, targets: Sequence[int], **payload: Sequence
) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(len(targets), field.type) for field in MESSAGE_SCHEMA
    }
    headers = {
        "block": targets,
        "sender": np.full(len(targets), sender),
        "piece": np.arange(len(targets)),
    }
    return pa.table(null_columns | payload | headers, schema=MESSAGE_SCHEMA)
