"""Task sizing. Each limit is a session config, and none of them affects exact results."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


class SizeSetting(NamedTuple):
    """A positive size limit that can be configured per session."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default."""
        value = int(df.sparkSession.conf.get(self.setting, None) or self.default)
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# Ratings per solver task when no two share a vector. At rank 50 a task's vectors take at most 200 MB.
BLOCK_RATINGS = SizeSetting("spark.tastegrid.blockRatings", 500_000)
# Ratings whose vectors are shuffled at the same time in training. At rank 50 they take at most 8 GB of disk.
WAVE_RATINGS = SizeSetting("spark.tastegrid.waveRatings", 20_000_000)
# An id with more ratings than this is solved from partial sums instead of in a single task.
HEAVY_RATINGS = SizeSetting("spark.tastegrid.heavyRatings", 25_000)
# Maximum rows per window partition.
WINDOW_ROWS = SizeSetting("spark.tastegrid.windowRows", 100_000)
# Vectors along each dimension of a tile in a top-k search.
TILE_VECTORS = SizeSetting("spark.tastegrid.tileVectors", 100_000)
# Maximum edges remaining in a contracted graph for it to be finished in a single task.
FINISH_LINKS = SizeSetting("spark.tastegrid.finishLinks", 200_000)
# Maximum row count for broadcasting a table with a few narrow columns.
BROADCAST_ROWS = SizeSetting("spark.tastegrid.broadcastRows", 1_000_000)
# Stored size in bytes up to which one task can join a table, so hot key detection is not worth the cost.
UNSPLIT_BYTES = SizeSetting("spark.tastegrid.unsplitBytes", 8 << 20)

# Below this fraction of a full load, task startup overhead outweighs the gain in parallelism.
_MIN_TASK_LOAD = 1 / 32
# A block may hold up to this multiple of its rating limit when ratings share vectors.
_MAX_SHARING_FACTOR = 4
_MAX_SAMPLE_ROWS = 2_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. It is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_task_count(df: DataFrame, load: float) -> int:
    """Choose a task count for ``load`` full tasks of work: at least ``max(load, 2)``, and more if cores would idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        2, min(math.ceil(load / cores) * cores, math.ceil(load / _MIN_TASK_LOAD))
    )


def get_candidate_block_counts(df: DataFrame, n_ratings: float) -> range:
    """Return candidate block counts in ascending order. The last suffices even if no two ratings share a vector."""
    load = n_ratings / BLOCK_RATINGS.of(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_blocks = choose_task_count(df, load)
    return range(
        max_blocks,
        min(max_blocks, choose_task_count(df, load / _MAX_SHARING_FACTOR)) - 1,
        -cores,
    )[::-1]


def estimate_min_blocks(df: DataFrame, key: str, n_rows: int) -> int:
    """Estimate the smallest block count at which the vectors each block references by ``key`` fit in one task."""
    *smaller_counts, max_blocks = get_candidate_block_counts(df, n_rows)
    if not smaller_counts:
        return max_blocks
    estimate_vectors = build_block_vector_estimator(df, key, n_rows)
    return next(
        (
            count
            for count in smaller_counts
            if estimate_vectors(count) <= BLOCK_RATINGS.of(df)
        ),
        max_blocks,
    )


def build_block_vector_estimator(
    df: DataFrame, key: str, n_rows: int
) -> Callable[..., float]:
    """Build a function that estimates distinct keys per block when rows are hashed into a given number of blocks.

    Its optional second argument excludes that many of the most frequent keys. The estimate uses all rows for a
    sample of the keys, and only affects how work is partitioned.
    """
    fraction = min(1.0, _MAX_SAMPLE_ROWS / max(n_rows, 1))
    key_counts = (
        sample_by_hash(df, key, fraction).groupBy(key).agg(F.count("*").alias("size"))
    )
    sizes, n_sampled = np.reshape(
        sorted(key_counts.groupBy("size").count().collect(), reverse=True), (-1, 2)
    ).T

    def estimate_distinct_keys(n_blocks: int, n_excluded: float = 0) -> float:
        n_keys = np.diff(
            (np.cumsum(n_sampled) / fraction - n_excluded).clip(min=0), prepend=0
        )
        return float(n_keys @ (1 - (1 - 1 / n_blocks) ** sizes))

    return estimate_distinct_keys


def sample_by_hash(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample approximately ``fraction`` of the rows by hashing their unique key."""
    return df.filter(_hash_to_unit_interval(key) <= fraction)


def bounded_sample(df: DataFrame, key: str, n_rows: int, max_rows: int) -> DataFrame:
    """Sample close to, but at most, ``max_rows`` of the ``n_rows`` rows by hashing their unique key."""
    return (
        sample_by_hash(df, key, max_rows / max(n_rows, 1))
        .orderBy(_hash_to_unit_interval(key), key)
        .limit(max_rows)
    )


def _hash_to_unit_interval(key: str) -> Column:
    return xxhash64(lit("sample"), key) / 2.0**64 + 0.5
