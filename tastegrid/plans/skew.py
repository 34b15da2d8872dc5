"""Skew detection, and joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, struct

from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import HotKeys, salted_join
from tastegrid.plans.sizing import BROADCAST_ROWS, UNSPLIT_BYTES, estimate_size_in_bytes
from tastegrid.session import make_temp_column_name

# Expected sample count for a group at the heavy threshold, which estimates its size to within about 10%.
_SAMPLES_PER_HEAVY_KEY = 100


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow table of at most ``n_rows`` rows if that is within the limit; a larger one is shuffled."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS.of(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits the skewed
    partitions of ``df``. It cannot split a join that shares its partitioning with an upstream or downstream
    aggregation, so the join keys are wrapped in an identity expression that hides the partitioning from Spark.
    """
    keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: greatest(key, key) for key in keys}
    return df.join(lookup_df.withColumns(identity_exprs), keys, how).withColumns(
        identity_exprs
    )


def join_salted_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to each key's lookup table in turn, salting hot keys regardless of the AQE settings.

    ``df`` should be cheap to scan. Rows with a hot key are salted by the ``salt_by`` columns, and the matching
    lookup row is replicated once per salt. Only skew among rows that are equal in all these columns is left to
    AQE, as in :func:`join_lookup`.
    """
    is_large = not df.isStreaming and estimate_size_in_bytes(df) > UNSPLIT_BYTES.of(df)
    joined = df
    for key, lookup_df in lookups.items():
        if is_large and (hot_keys := HotKeys(df, [key])):
            salt_col = make_temp_column_name(
                joined, make_temp_column_name(lookup_df, "salt")
            )
            salted = hot_keys.spread(joined, struct(*salt_by), salt_col)
            joined = join_lookup(
                salted, hot_keys.copy(lookup_df, salt_col), [key, salt_col], how
            ).drop(salt_col)
        else:
            joined = join_lookup(joined, lookup_df, key, how)
    return joined


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df``.

    ``keys_df`` should be cheap to count. If it is small enough to broadcast, ``df`` is not shuffled.
    """
    return join_lookup(
        df,
        broadcast_if_small(keys_df.select(key).distinct(), keys_df.count()),
        key,
        "left_semi",
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df``, or return ``df`` unchanged if that would need a shuffle.

    ``keys_df`` should be cheap to count.
    """
    if keys_df.count() > BROADCAST_ROWS.of(keys_df):
        return df
    return join_lookup(df, broadcast(keys_df.select(key).distinct()), key, "left_semi")


@dataclass(frozen=True)
class GroupSizes:
    """Estimated row counts: in total, across the ``n_heavy`` heavy groups, and per ``key`` in ``heavy``."""

    n_rows: int
    n_heavy_rows: int
    n_heavy: int
    heavy: DataFrame

    def with_size(self, df: DataFrame, key_expr: str, size_col: str) -> DataFrame:
        """Add each row's group size, keyed by the bigint SQL expression ``key_expr``; null for non-heavy groups."""
        if not self.n_heavy:
            return df.withColumn(size_col, lit(None).cast("bigint"))
        keyed = df.withColumn("_key", expr(key_expr))
        sizes = self.heavy.toDF("_key", size_col)
        if self.n_heavy <= BROADCAST_ROWS.of(df):
            return keyed.join(broadcast(sizes), "_key", "left").drop("_key")
        return salted_join(keyed, sizes, ["_key"], struct(*df.columns), "left").drop(
            "_key"
        )

    def split(self, df: DataFrame, key_expr: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of non-heavy groups and the rows of heavy groups."""
        with_sizes = self.with_size(df, key_expr, "_size")
        return with_sizes.filter("_size IS NULL").drop("_size"), with_sizes.filter(
            "_size IS NOT NULL"
        ).drop("_size")


def estimate_group_sizes(df: DataFrame, key_expr: str, heavy_above: int) -> GroupSizes:
    """Sample ``df`` to find values of the bigint SQL expression ``key_expr`` with more than ``heavy_above`` rows.

    The estimate only affects how work is distributed across tasks. Every row is processed regardless.
    """
    fraction = min(1.0, _SAMPLES_PER_HEAVY_KEY / heavy_above)
    # PySpark ignores the seed keyword argument unless the fraction is also passed by keyword.
    keys = (
        df.selectExpr(f"{key_expr} AS key")
        .filter("key IS NOT NULL")
        .sample(fraction=fraction, seed=0)
    )
    counts = (
        keys.rollup("key")
        .count()
        .filter(f"key IS NULL OR count > {heavy_above * fraction}")
    )
    sizes = checkpoint(
        counts.select(
            "key", F.round(col("count") / fraction).cast("bigint").alias("size")
        )
    )
    totals = sizes.selectExpr(
        "max(size)", "sum(size) - max(size)", "count(key)"
    ).first()
    return GroupSizes(
        *(total or 0 for total in totals), sizes.filter("key IS NOT NULL")
    )
