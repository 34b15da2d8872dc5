"""Streaming queries that maintain an exact fit of the factor vectors as ratings arrive.

Every id in a micro-batch is refitted. An id with few ratings is solved from its rating history, which costs a few
bytes per rating. A heavy id is solved from running sums (its normal equations), so its long history is read
only once.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.vectors import is_valid_vector, seeded_vector
from tastegrid.kernels.neighbourhood import moment_changes
from tastegrid.model import ITEM_SEED, ITEMS, RANK, SIDES, INIT_RANGE, USERS, Side
from tastegrid.operators.ratings import filter_complete
from tastegrid.operators.solving import add_equations, solve_equations, solve_side
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.neighbourhoods import merge_duplicate_ratings
from tastegrid.plans.sizing import HEAVY_RATINGS
from tastegrid.plans.skew import filter_by_keys, join_lookup, prefilter_by_keys
from tastegrid.plans.tasks import apply_to_batches
from tastegrid.session import map_concurrently, union_all
from tastegrid.sources.store import PendingVersion
from tastegrid.streaming.feed import first_deliveries
from tastegrid.streaming.ledger import HashClusteredTable
from tastegrid.streaming.sink import Sink


def maintain_user_vectors(
    feed: DataFrame, item_vectors: DataFrame, sink: Sink, reg: float, rank: int = RANK
) -> StreamingQuery:
    """Incrementally fit ``user_factors`` to all of each user's streamed ratings, holding the item vectors fixed."""

    def process_batch(version: PendingVersion, batch: DataFrame) -> None:
        new_ratings = checkpoint(batch)
        user_state = IncrementalFitState(
            version, USERS, reg, rank, neighbours_move=False
        )
        user_state.history.add(new_ratings)
        version.upsert(
            USERS.table, user_state.refit(new_ratings, item_vectors), [USERS.key]
        )

    return sink.each_batch(_prepare_ratings(first_deliveries(feed)), process_batch)


def train_online(
    feed: DataFrame, ratings: DataFrame, sink: Sink, reg: float
) -> StreamingQuery:
    """Continue training the model in the sink's store, publishing one version per micro-batch.

    Each batch runs one alternating least squares iteration, first for its users and then for its items,
    over ``ratings`` and all events so far. Only the first batch reads ``ratings``. Items without a valid vector
    are initialised with a seeded one. Both vector tables and the history are updated in the same version.
    """

    def process_batch(version: PendingVersion, batch: DataFrame) -> None:
        new_ratings = checkpoint(batch)
        rank = version.notes["rank"]
        user_state, item_state = states = [
            IncrementalFitState(version, side, reg, rank, neighbours_move=True)
            for side in SIDES
        ]
        ratings_to_append = (
            new_ratings
            if user_state.history.exists()
            else new_ratings.union(_prepare_ratings(ratings))
        )
        map_concurrently(
            new_ratings.sparkSession,
            lambda state: state.history.add(ratings_to_append),
            states,
        )

        def update_vectors(
            side: Side, vectors: DataFrame, dependent_state: IncrementalFitState
        ) -> None:
            old_vectors = version.read(side.table)
            dependent_state.follow(
                old_vectors, version.upsert(side.table, vectors, [side.key])
            )

        known_items = filter_by_keys(
            version.read(ITEMS.table).filter(is_valid_vector("features", rank)),
            new_ratings,
            ITEMS.key,
        )
        new_items = checkpoint(
            new_ratings.select(ITEMS.key)
            .distinct()
            .join(known_items, ITEMS.key, "left_anti")
        )
        if not new_items.isEmpty():
            initial_vector = seeded_vector(ITEM_SEED, col(ITEMS.key), rank, INIT_RANGE)
            update_vectors(
                ITEMS, new_items.withColumn("features", initial_vector), user_state
            )
        update_vectors(
            USERS, user_state.refit(new_ratings, version.read(ITEMS.table)), item_state
        )
        update_vectors(
            ITEMS, item_state.refit(new_ratings, version.read(USERS.table)), user_state
        )

    return sink.each_batch(_prepare_ratings(first_deliveries(feed)), process_batch)


@dataclass(frozen=True)
class IncrementalFitState:
    """State tables for incrementally fitting one side of the model (users or items).

    ``<side>_history`` stores all ratings by id, and ``<side>_sums`` stores the normal equations of heavy ids.
    If ``neighbours_move`` is set, ``<side>_terms`` stores the merged ratings behind those sums by neighbour,
    so the sums can be corrected when a neighbour's vector is updated.
    """

    version: PendingVersion
    side: Side
    reg: float
    rank: int
    neighbours_move: bool

    @property
    def history(self) -> HashClusteredTable:
        return HashClusteredTable(
            self.version, f"{self.side.name}_history", self.side.key
        )

    @property
    def _terms(self) -> HashClusteredTable:
        return HashClusteredTable(
            self.version, f"{self.side.name}_terms", self.side.other_key
        )

    @property
    def _sums(self) -> str:
        return f"{self.side.name}_sums"

    def refit(self, new_ratings: DataFrame, fixed_vectors: DataFrame) -> DataFrame:
        """Return refitted vectors for the ids in ``new_ratings``. The history must already contain these ratings."""
        key = self.side.key
        ids = new_ratings.select(self.side.key).distinct()
        heavy_dfs = []
        if self._sums in self.version.tables:
            known_heavy_ids = checkpoint(
                filter_by_keys(
                    self.version.read(self._sums).select("id").toDF(key),
                    new_ratings,
                    key,
                )
            )
            ids = ids.join(known_heavy_ids, key, "left_anti")
            heavy_dfs = [filter_by_keys(new_ratings, known_heavy_ids, key)]
        history_df = checkpoint(self.history.rows_for(checkpoint(ids)))
        new_heavy_ids = checkpoint(
            history_df.groupBy(key)
            .count()
            .filter(col("count") > HEAVY_RATINGS.of(history_df))
            .select(key)
        )
        if not new_heavy_ids.isEmpty():
            history_df, heavy_dfs = checkpoint(
                join_lookup(history_df, new_heavy_ids, key, "left_anti")
            ), [*heavy_dfs, filter_by_keys(history_df, new_heavy_ids, key)]

        light_vectors = solve_side(
            history_df,
            self.side,
            prefilter_by_keys(fixed_vectors, history_df, self.side.other_key),
            self.reg,
            self.rank,
        )
        if not heavy_dfs:
            return light_vectors
        merged_ratings = checkpoint(
            merge_duplicate_ratings(union_all(heavy_dfs)).drop("scatter")
        )
        if self.neighbours_move:
            self._terms.add(merged_ratings)
        updated_sums = self._add(
            self._changes(merged_ratings, fixed_vectors.limit(0), fixed_vectors)
        )
        return light_vectors.union(solve_equations(updated_sums, self.reg, self.rank))

    def follow(self, old_vectors: DataFrame, new_vectors: DataFrame) -> None:
        """Correct the running sums for neighbours whose vectors changed from ``old_vectors`` to ``new_vectors``."""
        if self._terms.exists():
            merged_ratings = checkpoint(self._terms.rows_for(new_vectors))
            if not merged_ratings.isEmpty():
                self._add(self._changes(merged_ratings, old_vectors, new_vectors))

    def _changes(
        self, merged_ratings: DataFrame, old_vectors: DataFrame, new_vectors: DataFrame
    ) -> DataFrame:
        """Compute partial deltas to the sums from neighbour vector updates. A missing vector is treated as zero."""
        other_key, rank = self.side.other_key, self.rank
        snapshots = {"before": old_vectors, "after": new_vectors}
        valid_vectors = union_all(
            snapshot.filter(is_valid_vector("features", rank)).select(
                other_key, col("features").alias(name)
            )
            for name, snapshot in snapshots.items()
        )
        vector_pairs = (
            filter_by_keys(valid_vectors, merged_ratings, other_key)
            .groupBy(other_key)
            .agg(*(F.max(name).alias(name) for name in snapshots))
        )
        joined = join_lookup(merged_ratings, vector_pairs, other_key).select(
            col(self.side.key).alias("id"),
            "rating",
            "weight",
            *(
                coalesce(name, array_repeat(lit(0.0), rank)).alias(name)
                for name in snapshots
            ),
        )
        compute_deltas = partial(moment_changes, rank=rank)
        return apply_to_batches(
            joined.sortWithinPartitions("id"),
            compute_deltas,
            "id bigint, moments array<double>",
        )

    def _add(self, deltas: DataFrame) -> DataFrame:
        """Add ``deltas`` to the stored sums and return the updated rows."""
        deltas = checkpoint(deltas)
        if self._sums in self.version.tables:
            deltas = deltas.unionByName(
                filter_by_keys(self.version.read(self._sums), deltas, "id")
            )
        return self.version.upsert(self._sums, add_equations(deltas), ["id"])


def _prepare_ratings(df: DataFrame) -> DataFrame:
    return filter_complete(df).selectExpr(
        "bigint(user_id)", "bigint(item_id)", "double(rating)"
    )
