"""The rating matrix partitioned into user blocks and item blocks, for repeated ALS half-steps.

Ids are hash-partitioned into blocks of bounded size. The ratings are shuffled and indexed once; after that a
half-step shuffles only vectors, each at most once per block that needs it. Fewer blocks mean less replication, so
blocks are as large as the limit on the distinct vectors they reference allows.

The blocks that one task solves sequentially form a block group. Vectors that most of them need are sent only to the
first, the leader block, and the task caches a bounded number of them for the rest of the group.

A heavy id has too many ratings for one task, or many ratings in every task. To avoid skew, its ratings are never
collected in one place. They stay in the blocks of its neighbours, and each task sends it a digest: a partial
aggregate no larger than about ``width / 2`` vectors. This does not reduce the accuracy of its vector.

The messages of a half-step are many times the size of the ratings. A large matrix is therefore solved in
waves, each a range of blocks, and a wave's messages are freed before those of the next are generated.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from tastegrid.functions.numbers import hash_bucket
from tastegrid.kernels import arrow, half_step
from tastegrid.kernels.half_step import (
    MESSAGE_SCHEMA,
    DigestAccumulator,
    ModelSlice,
    BlockRatings,
    RoutingTable,
    digest_cells,
)
from tastegrid.model import ITEMS, RANK, SIDES, USERS, MatrixShape, Side
from tastegrid.plans.lineage import SHUFFLE_CLEANUP_SETTINGS, checkpoint
from tastegrid.plans.neighbourhoods import merge_duplicate_ratings
from tastegrid.plans.sizing import (
    BLOCK_RATINGS,
    HEAVY_RATINGS,
    WAVE_RATINGS,
    get_candidate_block_counts,
    get_shuffle_partitions,
    build_block_vector_estimator,
)
from tastegrid.plans.skew import GroupSizes, estimate_group_sizes
from tastegrid.plans.tasks import Task, apply_to_batches, apply_to_cogroups
from tastegrid.session import (
    bind_to_session,
    map_concurrently,
    get_sibling_session,
    union_all,
)

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "n_links": pa.int64(),
        "own_ratings": pa.binary(),
        "routes": pa.binary(),
    }
)
# The solution for one side has one row per block. Squared errors and penalties are stored per model. The item
# side is solved last in an iteration, so its penalties include the user penalties.
_SOLUTION_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "vectors": pa.binary(),
        "squared_errors": pa.list_(pa.float64()),
        "penalties": pa.list_(pa.float64()),
    }
)
# A solution computed in waves or block groups is read without the blocks, so each row includes its routing table.
_ROUTED_SCHEMA = _SOLUTION_SCHEMA.append(_BLOCK_SCHEMA.field("routes"))

# Blocks are processed in a separate session. With adaptive execution disabled, a checkpoint preserves its
# partitioning, so the blocks are never reshuffled. Small Arrow batches let the JVM reuse its buffers.
_BLOCK_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    **SHUFFLE_CLEANUP_SETTINGS,
}
# Number of full blocks whose digests one task aggregates. Beyond that, there are more tasks than cores.
_BLOCKS_PER_SENDER = 16
# Limits on a block group's shared vectors and on all other vectors it receives, as multiples of one block's capacity.
# Spark sorts both at once, so larger groups would spill.
_SHARED_CAPACITY_FACTOR = 0.5
_BLOCK_GROUP_CAPACITY_FACTOR = 1.5
# Every wave rescans the other side's vectors, so past this limit the wave size grows instead of the wave count.
_MAX_WAVES = 8

# Converts a block's id, routing table, vectors and penalties to output rows.
_BlockReader = Callable[[int, RoutingTable, np.ndarray, list[float]], pa.Table]


@dataclass(frozen=True)
class RatingBlocks:
    """The indexed blocks of both sides. Each side's solution is sent as messages and used to solve the other.

    A task processes its blocks sequentially. Returned ids and vectors are bound to the ``caller`` session.
    """

    blocks: dict[Side, DataFrame]
    caller: SparkSession
    n_blocks: int
    n_tasks: int
    n_senders: int
    widths: tuple[int, ...]
    digests_per_task: int
    digest_room: int
    waves: dict[Side, list[range]]

    @classmethod
    def build(
        cls, ratings: DataFrame, width: int, parts: Sequence[int] = ()
    ) -> "RatingBlocks":
        """Partition complete ratings into blocks. The larger the vector ``width``, the smaller the blocks.

        If each vector concatenates several models, ``parts`` gives their widths.
        """
        spark = ratings.sparkSession
        heavy_threshold = HEAVY_RATINGS.of(ratings)
        widths = tuple(parts) or (width,)
        cores = spark.sparkContext.defaultParallelism
        scale = max(1, width / RANK)
        block_capacity, wave_capacity = (
            BLOCK_RATINGS.of(ratings) / scale,
            WAVE_RATINGS.of(ratings) / scale,
        )
        sizes = _find_heavy_ids(ratings, heavy_threshold)
        candidate_counts = get_candidate_block_counts(ratings, sizes[0].n_rows * scale)
        n_blocks, loads = candidate_counts[0], [sizes[0].n_rows] * len(SIDES)
        n_tasks = n_senders = _round_up_to_core_multiple(
            n_blocks / _BLOCKS_PER_SENDER, cores
        )
        if len(candidate_counts) > 1:
            digest_load = (
                n_senders
                * max(width, RANK)
                / 2
                * len(digest_cells(widths))
                / len(digest_cells((width,)))
            )
            sizes = _find_heavy_ids(
                ratings, min(heavy_threshold, round(2 * digest_load))
            )
            n_blocks, loads = _choose_block_count(
                ratings, sizes, candidate_counts, block_capacity, digest_load
            )
            n_tasks = max(
                n_senders,
                _round_up_to_core_multiple(
                    max(loads)
                    / (_MAX_WAVES * _BLOCK_GROUP_CAPACITY_FACTOR * block_capacity),
                    cores,
                ),
            )
            wave_capacity = min(
                wave_capacity, n_tasks * _BLOCK_GROUP_CAPACITY_FACTOR * block_capacity
            )
        waves = {
            side: _split_into_waves(n_blocks, load / wave_capacity, cores)
            for side, load in zip(SIDES, loads)
        }
        # Spark may reshuffle a single partition, which would split its block group.
        n_tasks = max(
            2, min(n_tasks, *(len(first_wave) for first_wave, *_ in waves.values()))
        )
        sized_ratings = _with_group_sizes(
            bind_to_session(ratings, get_sibling_session(spark, _BLOCK_SETTINGS)), sizes
        )

        def index_side(side: Side) -> DataFrame:
            leader_by_block = _assign_leader_blocks(
                waves[_opposite_side(side)], n_tasks
            )
            return _index_blocks(
                sized_ratings,
                side,
                n_tasks,
                leader_by_block,
                quota=int(_SHARED_CAPACITY_FACTOR * block_capacity / n_blocks),
            )

        return cls(
            blocks=dict(zip(SIDES, map_concurrently(spark, index_side, SIDES))),
            caller=spark,
            n_blocks=n_blocks,
            n_tasks=n_tasks,
            n_senders=min(n_senders, n_tasks),
            widths=widths,
            digests_per_task=max(2, heavy_threshold // (width + 2)),
            digest_room=(
                int(block_capacity * max(width, RANK)) if n_blocks > n_tasks else 0
            ),
            waves=waves,
        )

    @property
    def width(self) -> int:
        """The total vector dimension across all models."""
        return sum(self.widths)

    @property
    def has_waves(self) -> bool:
        """Whether either side is solved in more than one wave."""
        return any(len(waves) > 1 for waves in self.waves.values())

    def shape(self) -> MatrixShape:
        """Return the exact user, item and rating counts."""
        sizes = union_all(
            self.blocks[side].selectExpr(f"size(ids) AS n_{side.name}s", "n_links")
            for side in SIDES
        )
        totals = sizes.selectExpr(
            "sum(n_users)", "sum(n_items)", "sum(n_links) div 2"
        ).first()
        return MatrixShape(*(total or 0 for total in totals))

    def ids(self, side: Side) -> DataFrame:
        """Return the distinct ids of one side in a column named ``side.key``."""
        return bind_to_session(
            self.blocks[side].selectExpr(f"explode(ids) AS {side.key}"), self.caller
        )

    def adopt(self, side: Side, vectors: DataFrame) -> DataFrame:
        """Build a solution from existing ``features``, which must cover every id of one side."""
        width = self.width

        def to_solution(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
            return _build_solution_table(
                block,
                arrow.column_to_matrix(
                    block_vectors.sort_by(side.key), "features", width
                ),
                [],
                [],
            )

        partitioned = _partition_by_block(
            vectors.withColumn("block", hash_bucket(side.key, self.n_blocks)),
            self.n_tasks,
        )
        if self.n_blocks > self.n_tasks:
            routes = self.blocks[side].select("block", "routes")
            return apply_to_cogroups(
                routes,
                partitioned,
                ["block"],
                _with_routes(to_solution),
                _ROUTED_SCHEMA,
            )
        solution = apply_to_cogroups(
            self.blocks[side].select("block"),
            partitioned,
            ["block"],
            to_solution,
            _SOLUTION_SCHEMA,
        )
        return _partition_by_block(solution, self.n_tasks)

    def vectors(self, side: Side, solution: DataFrame, columns: slice) -> DataFrame:
        """Unpack a solution to one row per id, with the selected columns of its vector as ``features``."""

        def to_rows(
            _block_id: int,
            routes: RoutingTable,
            vectors: np.ndarray,
            _penalties: list[float],
        ) -> pa.Table:
            return pa.table(
                {
                    side.key: routes.ids,
                    "features": arrow.to_vector_column(vectors[:, columns]),
                }
            )

        return bind_to_session(
            self._read(
                side, solution, to_rows, f"{side.key} bigint, features array<double>"
            ),
            self.caller,
        )

    def solve(
        self, side: Side, messages: DataFrame, models: Sequence[ModelSlice]
    ) -> DataFrame:
        """Solve one side from the other side's messages. The result is co-partitioned with the blocks."""
        solve = self._solver(side, models)
        if self.n_blocks > self.n_tasks:
            return self._receive(side, messages, _with_routes(solve), _ROUTED_SCHEMA)
        return _partition_by_block(
            self._receive(side, messages, solve, _SOLUTION_SCHEMA), self.n_tasks
        )

    def solve_in_waves(
        self,
        side: Side,
        fixed_solution: DataFrame,
        models: Sequence[ModelSlice],
        materialise: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Solve one side from the other side's solution, materialising each wave before starting the next."""
        task = _with_routes(self._solver(side, models))
        wave_solutions = (
            self._receive(
                side,
                self.send(_opposite_side(side), fixed_solution, wave),
                task,
                _ROUTED_SCHEMA,
                wave,
            )
            for wave in self.waves[side]
        )
        return union_all(map(materialise, wave_solutions)).coalesce(self.n_senders)

    def send(
        self, side: Side, solution: DataFrame, wave: range | None = None
    ) -> DataFrame:
        """Build messages from one side's solution for all blocks of the other side, or for one wave of them."""
        wave = wave or range(self.n_blocks)
        accumulator = DigestAccumulator(
            self.widths, wave, self.digest_room if "routes" in solution.columns else 0
        )

        def emit_vectors(
            block_id: int,
            routes: RoutingTable,
            vectors: np.ndarray,
            penalties: list[float],
        ) -> pa.Table:
            return half_step.build_vector_messages(
                block_id, routes, vectors, penalties, wave
            )

        def emit_digests(
            block_id: int,
            routes: RoutingTable,
            vectors: np.ndarray,
            _penalties: list[float],
        ) -> pa.Table:
            return accumulator.add(block_id, routes, vectors)

        def build_messages(reader: _BlockReader) -> DataFrame:
            return self._read(side, solution, reader, MESSAGE_SCHEMA, accumulator.flush)

        if self.n_blocks <= self.digests_per_task:
            return build_messages(
                lambda *args: pa.concat_tables(
                    [emit_vectors(*args), emit_digests(*args)]
                )
            )
        return build_messages(emit_vectors).unionByName(
            self._merge_in_tree(build_messages(emit_digests))
        )

    def solve_and_send(
        self, side: Side, messages: DataFrame, models: Sequence[ModelSlice]
    ) -> DataFrame:
        """Solve one side and return only its outgoing messages, fusing both steps into one task where possible."""
        if self.n_blocks > self.digests_per_task:
            return self.send(side, checkpoint(self.solve(side, messages, models)))
        solve = self._solver(side, models)
        width = self.width
        all_blocks = range(self.n_blocks)
        accumulator = DigestAccumulator(self.widths, all_blocks, self.digest_room)

        def solve_and_emit(block: pa.Table, received: pa.Table) -> pa.Table:
            block_solution = solve(block, received)
            if not block_solution:
                return accumulator.flush()
            block_id, routes, vectors, penalties = _unpack_solved_block(
                block, block_solution, width
            )
            vector_messages = half_step.build_vector_messages(
                block_id, routes, vectors, penalties, all_blocks
            )
            return pa.concat_tables(
                [vector_messages, accumulator.add(block_id, routes, vectors)]
            )

        if self.digest_room:
            # End each task with a sentinel, an empty message for a nonexistent block, so that it flushes its digests.
            sentinels = messages.sparkSession.range(
                self.n_blocks, self.n_blocks + self.n_tasks, numPartitions=1
            )
            messages = union_all([messages, sentinels.selectExpr("int(id) AS block")])
        return self._receive(side, messages, solve_and_emit, MESSAGE_SCHEMA)

    def _solver(self, side: Side, models: Sequence[ModelSlice]) -> Task:
        """Build a solver for a task's blocks in ascending order. Even a leader with no ids receives the shared vectors."""
        leader_by_block = _assign_leader_blocks(self.waves[side], self.n_tasks)
        shared_cache = {}

        def solve(block: pa.Table, received: pa.Table) -> pa.Table:
            block_id = (block or received)["block"][0].as_py()
            shared_messages = half_step.filter_team_messages(received)
            if shared_messages:
                shared_cache.clear()
                shared_cache[block_id] = shared_messages
            if not block:
                return _SOLUTION_SCHEMA.empty_table()
            if not shared_messages and leader_by_block[block_id] in shared_cache:
                received = pa.concat_tables(
                    [shared_cache[leader_by_block[block_id]], received]
                )
            ids = half_step.deserialize_arrays(RoutingTable, block["routes"][0]).ids
            block_ratings = half_step.deserialize_arrays(
                BlockRatings, block["own_ratings"][0]
            )
            vectors, squared_errors, penalties = half_step.solve_block(
                ids, block_ratings, received, models
            )
            if side == ITEMS:
                # User penalties are passed as rows because a Spark accumulator would double-count a retried task.
                penalties += arrow.column_to_matrix(
                    received, "penalties", len(models)
                ).sum(axis=0)
            return _build_solution_table(block, vectors, squared_errors, penalties)

        return solve

    def _merge_in_tree(self, digests: DataFrame) -> DataFrame:
        """Tree-aggregate each heavy id's digests until they fit in one task."""
        widths = self.widths

        def merge(group: pa.Table) -> pa.Table:
            merged = half_step.merge_digests(group, widths)
            return group.slice(0, 1).set_column(
                group.column_names.index("digest"), "digest", [[merged]]
            )

        n_senders = self.n_blocks
        while n_senders > self.digests_per_task:
            bucketed = digests.withColumn(
                "sender", expr(f"int(sender div {self.digests_per_task})")
            )
            digests = bucketed.groupBy("heavy_id", "sender").applyInArrow(
                merge, digests.schema
            )
            n_senders = math.ceil(n_senders / self.digests_per_task)
        return digests

    def _receive(
        self,
        side: Side,
        messages: DataFrame,
        task: Task,
        schema: pa.Schema,
        wave: range | None = None,
    ) -> DataFrame:
        blocks = self.blocks[side].drop("ids", "n_links")
        if wave:
            blocks = blocks.filter(col("block").between(wave[0], wave[-1]))
        return apply_to_cogroups(
            blocks,
            _partition_by_block(messages, self.n_tasks, "sender", "piece"),
            ["block"],
            task,
            schema,
        )

    def _read(
        self,
        side: Side,
        solution: DataFrame,
        reader: _BlockReader,
        schema: pa.Schema | str,
        finish: Callable[[], pa.Table] | None = None,
    ) -> DataFrame:
        """Apply ``reader`` to each block's solution and routes, reading the routes from the blocks if necessary.

        The rows from ``finish`` are appended to each task's output only if the solution includes its routes.
        """
        width = self.width

        def read_block(block: pa.Table, block_solution: pa.Table) -> pa.Table:
            return reader(*_unpack_solved_block(block, block_solution, width))

        if "routes" in solution.columns:
            return apply_to_batches(
                solution,
                lambda batch: read_block(batch, batch),
                schema,
                batch_rows=1,
                finish=finish,
            )
        return apply_to_cogroups(
            self.blocks[side].select("block", "routes"),
            solution,
            ["block"],
            read_block,
            schema,
        )


def _find_heavy_ids(ratings: DataFrame, heavy_threshold: int) -> list[GroupSizes]:
    return map_concurrently(
        ratings.sparkSession,
        lambda side: estimate_group_sizes(ratings, side.key, heavy_threshold),
        SIDES,
    )


def _with_group_sizes(ratings: DataFrame, sizes: Sequence[GroupSizes]) -> DataFrame:
    for side, side_sizes in zip(SIDES, sizes):
        ratings = side_sizes.with_size(ratings, side.key, f"{side.key}_size")
    return ratings


def _choose_block_count(
    ratings: DataFrame,
    sizes: Sequence[GroupSizes],
    candidate_counts: range,
    block_capacity: float,
    digest_load: float,
) -> tuple[int, list[float]]:
    """Return the smallest candidate count at which a block's messages fit in a task, and each side's message load.

    Load is measured in vectors: a heavy id's digests count as ``digest_load``, and shared vectors are excluded.
    """
    sized_ratings = _with_group_sizes(ratings, sizes)

    def find_min_blocks(side: Side) -> tuple[int, Callable[[int], float]]:
        side_sizes = sizes[SIDES.index(side)]
        estimate_vectors = build_block_vector_estimator(
            sized_ratings.filter(f"{side.key}_size IS NULL"),
            side.other_key,
            side_sizes.n_rows,
        )
        total_digest_load = min(
            side_sizes.n_heavy * digest_load, side_sizes.n_heavy_rows
        )
        n_ids = build_block_vector_estimator(ratings, side.key, side_sizes.n_rows)(1)
        min_count = next(
            (
                n
                for n in candidate_counts
                if max(estimate_vectors(n) + total_digest_load / n, n_ids / n)
                <= block_capacity
            ),
            candidate_counts[-1],
        )
        return (
            min_count,
            lambda n: n * estimate_vectors(n, _SHARED_CAPACITY_FACTOR * block_capacity)
            + total_digest_load,
        )

    min_counts, load_estimators = zip(
        *map_concurrently(ratings.sparkSession, find_min_blocks, SIDES)
    )
    return max(min_counts), [
        estimate_load(max(min_counts)) for estimate_load in load_estimators
    ]


def _split_into_waves(n_blocks: int, load: float, cores: int) -> list[range]:
    """Split blocks totalling ``load`` full waves into even ranges, rounding large ones up to keep all cores busy."""
    wave_size = math.ceil(n_blocks / min(max(1, math.ceil(load)), _MAX_WAVES))
    if wave_size > cores:
        wave_size = _round_up_to_core_multiple(wave_size, cores)
    return [
        range(start, min(start + wave_size, n_blocks))
        for start in range(0, n_blocks, wave_size)
    ]


def _round_up_to_core_multiple(n_tasks: float, cores: int) -> int:
    return math.ceil(n_tasks / cores) * cores


def _assign_leader_blocks(waves: Sequence[range], n_tasks: int) -> np.ndarray:
    """Map each block to its leader: the first block that its task processes in the same wave."""
    return np.concatenate(
        [wave.start + np.arange(len(wave)) % n_tasks for wave in waves]
    )


def _opposite_side(side: Side) -> Side:
    return ITEMS if side == USERS else USERS


def _partition_by_block(df: DataFrame, n_tasks: int, *sort_cols: str) -> DataFrame:
    return df.repartitionById(n_tasks, "block").sortWithinPartitions(
        "block", *sort_cols
    )


def _index_blocks(
    ratings: DataFrame,
    side: Side,
    n_tasks: int,
    leader_by_block: np.ndarray,
    quota: int,
) -> DataFrame:
    """Partition the ratings into blocks by one side's id, then index and checkpoint the blocks.

    For a heavy id, marked by a non-null ``<key>_size``, ratings are merged into one edge per heavy neighbour and
    one per block of regular neighbours.
    """
    n_blocks = len(leader_by_block)
    edges = ratings.select(
        hash_bucket(side.key, n_blocks).alias("block"),
        col(side.key).alias("id"),
        col(side.other_key).alias("other"),
        hash_bucket(side.other_key, n_blocks).alias("other_block"),
        isnotnull(f"{side.key}_size").alias("is_heavy"),
        isnotnull(f"{side.other_key}_size").alias("other_is_heavy"),
        "rating",
    )
    grouping_exprs = [
        "block",
        "id",
        "if(other_is_heavy, other, NULL) AS other",
        "other_block",
    ]
    merged_heavy_edges = merge_duplicate_ratings(
        edges.filter("is_heavy").selectExpr(*grouping_exprs, "rating")
    )

    def build_index(regular_edges: pa.Table, heavy_edges: pa.Table) -> pa.Table:
        block_id = (regular_edges or heavy_edges)["block"][0].as_py()
        block_ratings, routes = half_step.index_block(
            regular_edges, heavy_edges, leader_by_block, quota
        )
        n_edges = len(regular_edges) + int(arrow.values(heavy_edges, "weight").sum())
        row = [
            block_id,
            routes.ids,
            n_edges,
            half_step.serialize_arrays(block_ratings),
            half_step.serialize_arrays(routes),
        ]
        return pa.table([[value] for value in row], schema=_BLOCK_SCHEMA)

    cogroup_inputs = (
        df.repartitionById(n_tasks, "block")
        for df in (edges.filter("NOT is_heavy").drop("is_heavy"), merged_heavy_edges)
    )
    return checkpoint(
        _partition_by_block(
            apply_to_cogroups(*cogroup_inputs, ["block"], build_index, _BLOCK_SCHEMA),
            n_tasks,
        )
    )


def _with_routes(solve: Task) -> Task:
    return lambda block, received: solve(block, received).append_column(
        "routes", block["routes"]
    )


def _build_solution_table(
    block: pa.Table, vectors: np.ndarray, squared_errors: Sequence, penalties: Sequence
) -> pa.Table:
    columns = [
        block["block"],
        arrow.to_packed_column(vectors, [0]),
        [squared_errors],
        [penalties],
    ]
    return pa.table(columns, schema=_SOLUTION_SCHEMA)


def _unpack_solved_block(
    block: pa.Table, block_solution: pa.Table, width: int
) -> tuple[int, RoutingTable, np.ndarray, list[float]]:
    routes = half_step.deserialize_arrays(RoutingTable, block["routes"][0])
    vectors = np.frombuffer(block_solution["vectors"][0].as_buffer()).reshape(-1, width)
    return (
        block["block"][0].as_py(),
        routes,
        vectors,
        block_solution["penalties"][0].as_py(),
    )
