"""Cogroup each id's ratings with its neighbours' vectors, for single-pass computations.

Regular ids are hash-partitioned into blocks of bounded size. A heavy id is split into parts by neighbour, and each
part forms its own group. In both cases a vector is sent once per group that needs it, so a very popular
neighbour causes no skew. Fewer blocks mean less replication, so blocks are as large as the limit on the distinct
vectors they reference allows.

When only sums are needed, the ratings of popular ids are partitioned by neighbour instead. Each vector is sent to
a single home block, and each home block returns about one partial sum per popular id.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, ceil, col, count, var_pop

from tastegrid.functions.numbers import hash_bucket
from tastegrid.functions.vectors import is_valid_vector
from tastegrid.kernels import arrow
from tastegrid.model import RANK, Side
from tastegrid.plans.sizing import (
    BLOCK_RATINGS,
    HEAVY_RATINGS,
    estimate_min_blocks,
    choose_task_count,
)
from tastegrid.plans.skew import GroupSizes, estimate_group_sizes
from tastegrid.plans.tasks import CHUNK_ROWS, Task, apply_in_chunks, apply_to_cogroups

# Rating rows are narrow and are streamed, so a home block can process this many per vector of its capacity.
_RATINGS_PER_VECTOR = 16
# Minimum fraction of ratings that popular ids must account for to justify shuffling every vector again.
_MIN_POPULAR_FRACTION = 0.1


def merge_duplicate_ratings(df: DataFrame) -> DataFrame:
    """Merge rows that differ only in ``rating`` without changing any least-squares fit or error.

    ``rating`` becomes their mean, ``weight`` their count and ``scatter`` their sum of squared deviations.
    """
    return df.groupBy(*df.drop("rating").columns).agg(
        avg("rating").alias("rating"),
        count("*").cast("double").alias("weight"),
        (var_pop("rating") * count("*")).alias("scatter"),
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """One side's rows as ``(id, other, rating)`` and the other side's valid vectors as ``(other, features)``.

    A task receives the rows of one part, or of one chunk of a block, and the vectors they reference. Duplicate
    ratings of heavy ids are merged beforehand.
    """

    rows: DataFrame
    vectors: DataFrame
    rank: int
    sizes: GroupSizes
    n_homes: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, side: Side, fixed_vectors: DataFrame, rank: int
    ) -> "Neighbourhoods":
        """Prepare user-item rows for solving ``side`` against ``fixed_vectors``, and estimate their group sizes."""
        df = df.selectExpr(
            f"bigint({side.key}) AS id",
            f"bigint({side.other_key}) AS other",
            "double(rating)",
        )
        vectors = fixed_vectors.filter(is_valid_vector("features", rank)).selectExpr(
            f"bigint({side.other_key}) AS other", "features"
        )
        return cls(
            df, vectors, rank, estimate_group_sizes(df, "id", HEAVY_RATINGS.of(df))
        )

    @classmethod
    def for_sums(
        cls, df: DataFrame, side: Side, fixed_vectors: DataFrame, rank: int
    ) -> "Neighbourhoods":
        """Like :meth:`of`, but an id is heavy once its vectors are clearly larger than one Gram matrix per home block."""
        neighbourhoods = cls.of(df, side, fixed_vectors, rank)
        block_capacity = BLOCK_RATINGS.of(df)
        if neighbourhoods.sizes.n_rows <= block_capacity:
            return neighbourhoods
        n_home_blocks = choose_task_count(
            df,
            max(
                fixed_vectors.count(), neighbourhoods.sizes.n_rows / _RATINGS_PER_VECTOR
            )
            / block_capacity,
        )
        popular_threshold = n_home_blocks * max(rank, RANK)
        if popular_threshold > HEAVY_RATINGS.of(df):
            return neighbourhoods
        sizes = estimate_group_sizes(neighbourhoods.rows, "id", popular_threshold)
        use_home_blocks = sizes.n_heavy_rows >= _MIN_POPULAR_FRACTION * sizes.n_rows
        return (
            replace(neighbourhoods, sizes=sizes, n_homes=n_home_blocks)
            if use_home_blocks
            else neighbourhoods
        )

    def per_block(
        self, task: Task, schema: pa.Schema | str, extra_vectors: int = 0
    ) -> DataFrame:
        """Run a task on regular ids in chunks that never split an id, reserving block capacity for ``extra_vectors``."""
        df = self.sizes.split(self.rows, "id")[0]
        n_rows = self.sizes.n_rows - self.sizes.n_heavy_rows
        if extra_vectors:
            n_blocks = choose_task_count(
                df, (n_rows + extra_vectors) / BLOCK_RATINGS.of(df)
            )
        else:
            n_blocks = estimate_min_blocks(df, "other", n_rows)
        df = df.withColumn("block", hash_bucket("id", n_blocks))
        vectors = df.select("block", "other").distinct().join(self.vectors, "other")
        return self._per_piece(df, vectors, n_blocks, task, schema, whole_ids=True)

    def heavy_rows(self) -> DataFrame:
        """Return the rows of the heavy ids."""
        return self.sizes.split(self.rows, "id")[1]

    def heavy_ratings(self) -> DataFrame:
        """Return the non-null ratings of the heavy ids, with duplicates merged."""
        return merge_duplicate_ratings(self.heavy_rows().filter("rating IS NOT NULL"))

    def with_part_count(self, df: DataFrame) -> DataFrame:
        """Add a ``parts`` column with the number of parts that each row's heavy id is split into."""
        part_count = ceil(col("parts") / HEAVY_RATINGS.of(df)).cast("int")
        return self.sizes.with_size(df, "id", "parts").withColumn("parts", part_count)

    def parts(self) -> DataFrame:
        """Return the merged ratings of the heavy ids, each assigned to a ``part``."""
        ratings = self.with_part_count(self.heavy_ratings())
        return ratings.withColumn("part", hash_bucket("other", col("parts"))).drop(
            "parts"
        )

    def per_part(
        self,
        df: DataFrame,
        task: Task,
        schema: pa.Schema | str,
        keys: Sequence[str] = ("id", "part"),
    ) -> DataFrame:
        """Run a task on every part of a heavy id."""
        n_tasks = choose_task_count(
            df, max(1, self.sizes.n_heavy_rows / BLOCK_RATINGS.of(df))
        )
        vectors = df.select(*keys, "other").join(self.vectors, "other")
        df, vectors = (
            input_df.repartition(n_tasks, *keys) for input_df in (df, vectors)
        )
        return apply_to_cogroups(df, vectors, keys, task, schema)

    def partial_sums(self, task: Task, schema: pa.Schema | str) -> DataFrame:
        """Run a task with additive results on the heavy ids' ratings: per home block if any, otherwise per part."""
        if not self.n_homes:
            return self.per_part(self.parts(), task, schema)
        home_block = hash_bucket("other", self.n_homes)
        ratings, vectors = (
            df.withColumn("block", home_block)
            for df in (self.heavy_ratings(), self.vectors)
        )
        return self._per_piece(
            ratings, vectors, self.n_homes, task, schema, whole_ids=False
        )

    def _per_piece(
        self,
        df: DataFrame,
        vectors: DataFrame,
        n_blocks: int,
        task: Task,
        schema: pa.Schema | str,
        whole_ids: bool,
    ) -> DataFrame:
        columns = df.columns
        keys = ("block", "id", "other")

        def process_chunks(
            vector_ids: np.ndarray, matrix: np.ndarray, chunks: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            for chunk in chunks:
                referenced_ids = np.sort(chunk["other"].unique().drop_null().to_numpy())
                indices = np.searchsorted(vector_ids, referenced_ids)
                indices = indices[
                    indices < np.searchsorted(vector_ids, referenced_ids, side="right")
                ]
                matched_vectors = pa.table(
                    {
                        "other": vector_ids[indices],
                        "features": arrow.to_vector_column(
                            matrix.take(indices, axis=0)
                        ),
                    }
                )
                yield task(chunk.select(columns), matched_vectors)

        chunk_size = min(CHUNK_ROWS, BLOCK_RATINGS.of(df))
        return apply_in_chunks(
            df,
            vectors,
            keys,
            process_chunks,
            schema,
            rank=self.rank,
            n_tasks=n_blocks,
            piece_rows=chunk_size,
            whole_ids=whole_ids,
        )
