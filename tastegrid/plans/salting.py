"""Skew-aware joins and group aggregates. Hot keys are salted in proportion to their share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tastegrid.plans.sizing import get_shuffle_partitions
from tastegrid.session import create_local_df, make_temp_column_name

_SAMPLE_RATE = 0.02
# A key with fewer sampled rows may be sampling noise, and is too small to cause skew anyway.
_MIN_SAMPLED_ROWS = 3
_SPLITS_PER_PARTITION = 4


class HotKeys:
    """Detects and salts keys that would fill more than a quarter of a shuffle partition.

    There are at most four hot keys per partition regardless of table size, so they are safe to broadcast.
    Detection uses a sample, which affects only how rows are distributed across tasks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._hash = xxhash64(*keys)
        n_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(df)
        counts = (
            df.select(self._hash.alias("key"))
            .sample(_SAMPLE_RATE, seed=0)
            .rollup("key")
            .count()
        )
        top_counts = dict(
            counts.filter(col("count") >= _MIN_SAMPLED_ROWS)
            .orderBy(desc("count"))
            .take(n_buckets + 1)
        )
        bucket_size = top_counts.pop(None, 0) / n_buckets
        self._pieces = [
            (key, math.ceil(count / bucket_size))
            for key, count in top_counts.items()
            if count > bucket_size
        ]

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def with_pieces(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        key_col = make_temp_column_name(df, "hot_key")
        bucket_counts = create_local_df(
            df.sparkSession, self._pieces, f"{key_col} bigint, {output_col} bigint"
        )
        joined = df.join(broadcast(bucket_counts), self._hash == col(key_col), "left")
        return joined.drop(key_col).withColumn(output_col, coalesce(output_col, lit(1)))

    def spread(self, df: DataFrame, salt_by: Column | str, salt_col: str) -> DataFrame:
        """Add a salt column by hashing ``salt_by``, which must vary among the rows of a hot key."""
        return self.with_pieces(df, salt_col).withColumn(
            salt_col, pmod(xxhash64(salt_by), salt_col)
        )

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key, adding the salt as ``salt_col``."""
        return self.with_pieces(df, salt_col).withColumn(
            salt_col, explode(sequence(lit(0), col(salt_col) - 1))
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which must be cheap to scan, to a lookup table with one or a few rows per key, salting hot keys."""
    hot_keys = HotKeys(df, join_keys)
    if not hot_keys:
        return df.join(lookup, list(join_keys), how)
    salt_col = make_temp_column_name(df, make_temp_column_name(lookup, "salt"))
    return (
        hot_keys.spread(df, salt_by, salt_col)
        .join(hot_keys.copy(lookup, salt_col), [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def with_group_min_max(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add the minimum and maximum value per non-null key as ``lowest`` and ``highest``, in one shuffle.

    Regular keys use a window. Hot keys are aggregated and broadcast, so their rows are not shuffled.
    """
    agg_exprs = {"lowest": F.min(value_col), "highest": F.max(value_col)}
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in agg_exprs.items()
    }
    hot_keys = HotKeys(df, [key])
    if not hot_keys:
        return df.withColumns(window_exprs)
    annotated_df = hot_keys.with_pieces(df, "_pieces")
    regular_df, hot_df = (
        annotated_df.filter(f"_pieces {op} 1").drop("_pieces") for op in "=>"
    )
    hot_ranges = hot_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return regular_df.withColumns(window_exprs).unionByName(
        hot_df.join(broadcast(hot_ranges), key)
    )
