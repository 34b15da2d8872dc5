"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tastegrid.plans.sizing import get_shuffle_partitions


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    bucket: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each non-null group. ``order_cols`` must have no ties.

    ``bucket`` is an integer, non-decreasing in sort order, that splits each group into ranges that fit in a task.
    Buckets are summed independently and only their totals are combined. Bucket boundaries do not affect the result.
    """
    df = df.withColumns({"_stretch": bucket, "_amount": value})
    totals = df.groupBy(group_col, "_stretch").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        group_col,
        "_stretch",
        _exclusive_prefix_sum([group_col], ["_stretch"]).alias("_offset"),
    )
    local_sums = df.withColumn(
        output_col, _exclusive_prefix_sum([group_col, "_stretch"], order_cols)
    ).join(offsets, [group_col, "_stretch"])
    return local_sums.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_stretch", "_amount", "_offset"
    )


def hash_range_bucket(df: DataFrame, hash_col: str) -> Column:
    """Bucket a 64-bit hash into equal-width ranges, with at least as many buckets as shuffle partitions."""
    return shiftright(hash_col, 64 - get_shuffle_partitions(df).bit_length())


def _exclusive_prefix_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - col("_amount")
