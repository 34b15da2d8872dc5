"""Row numbering, lags and forward fills that avoid putting a large group in a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.sizing import WINDOW_ROWS, get_shuffle_partitions
from tastegrid.plans.skew import broadcast_if_small, estimate_group_sizes

SortOrder = Sequence[Column | str]
CHUNK_KEYS = ["file_name", "chunk"]


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    per: Sequence[str] = (),
    n_groups: int = 1,
) -> DataFrame:
    """Add zero-based row numbers in the given order, restarting in each of ``n_groups`` large groups keyed by ``per``."""
    return _add_distributed_row_numbers(df, per, order_by, output_col, n_groups).drop(
        "group_rows"
    )


def add_group_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add zero-based row numbers within each group in the given order, and the group size as ``group_rows``.

    Regular groups use a window; groups too large for one are sorted across tasks. Pass ``counted`` to estimate
    group sizes from a cheaper DataFrame, which must have at least as many rows per key.
    """
    group_hash = f"xxhash64({', '.join(keys)})"
    sizes = estimate_group_sizes(
        df if counted is None else counted, group_hash, WINDOW_ROWS.of(df)
    )
    regular_df, heavy_df = sizes.split(df, group_hash)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = regular_df.withColumns(
        {
            "group_rows": count("*").over(unbounded_window),
            output_col: (row_number().over(window) - 1).cast("bigint"),
        }
    )
    if sizes.n_heavy:
        return numbered.unionByName(
            _add_distributed_row_numbers(
                heavy_df, keys, order_by, output_col, sizes.n_heavy
            )
        )
    return numbered


def _add_distributed_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    n_groups: int,
) -> DataFrame:
    """Range-partition rows into sorted runs, number each run, and offset it by the lengths of the preceding runs.

    Tied rows get consecutive numbers. The source partition id acts as a tiebreaker, so even
    a heavily duplicated row is spread across runs.
    """
    range_partitioned = df.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*keys, *order_by, "_origin")
    # Range bounds are sampled and may change on recomputation, so checkpoint the runs before counting them.
    sorted_runs = checkpoint(
        range_partitioned.sortWithinPartitions(*keys, *order_by).select(
            *df.columns,
            struct(*keys, lit(True)).alias("_group"),
            spark_partition_id().alias("_run"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    run_lengths = sorted_runs.groupBy("_group", "_run").agg(
        count("*").alias("length"), F.min("_place").alias("first")
    )
    offsets = run_lengths.selectExpr(
        "_group",
        "_run",
        "sum(length) OVER (PARTITION BY _group ORDER BY _run) - length - first AS _shift",
        "sum(length) OVER (PARTITION BY _group) AS group_rows",
    )
    joined = sorted_runs.join(
        broadcast_if_small(offsets, n_groups + get_shuffle_partitions(df)),
        ["_group", "_run"],
    )
    return joined.select(
        *df.columns, "group_rows", (col("_place") + col("_shift")).alias(output_col)
    )


def build_lag_columns(
    df: DataFrame,
    key: str,
    step_col: str,
    value: Column | str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and integer step, where ``output_cols[n]`` holds the value at ``step - n``.

    Each value is exploded to the steps that need it and then aggregated, which scales to
    series of any length in both batch and streaming queries. Rows with the same key and step are reduced to their
    minimum value, and a missing step yields null.
    """
    lag_offset = explode(sequence(lit(0), lit(len(output_cols) - 1))).alias("distance")
    exploded = df.select(
        key, col(step_col).cast("bigint"), coalesce(value).alias("value")
    ).select("*", lag_offset)
    lag_exprs = [
        F.min(when(col("distance") == n, col("value"))).alias(name)
        for n, name in enumerate(output_cols)
    ]
    aggregated = exploded.groupBy(
        key, (col(step_col) + col("distance")).alias(step_col)
    ).agg(*lag_exprs)
    observed_steps = aggregated.filter(isnotnull(output_cols[0]))
    return observed_steps.withColumn(
        step_col, col(step_col).try_cast(df.schema[step_col].dataType)
    )


def forward_fill(lines: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value in the same file.

    ``lines`` must have ``file_name``, plus ``chunk`` and ``position`` columns that define line order. Chunks are
    filled independently; one summary row per chunk propagates values from earlier chunks.
    """
    carryover = summarise_chunks(lines, col(column)).select(*CHUNK_KEYS, "carried")
    fill_window = (
        Window.partitionBy(*CHUNK_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = join_chunk_summaries(
        lines.withColumn(column, last(column, ignorenulls=True).over(fill_window)),
        carryover,
    )
    return filled.withColumn(column, coalesce(column, "carried")).drop("carried")


def summarise_chunks(lines: DataFrame, value: Column) -> DataFrame:
    """Return each chunk's ``first_position``, its file's ``lines_before`` it, and their last non-null value as ``carried``."""
    chunks = (
        lines.withColumn("value", value)
        .groupBy(*CHUNK_KEYS)
        .agg(
            F.min("position").alias("first_position"),
            count("*").alias("n_lines"),
            max_by("value", when(isnotnull("value"), col("position"))).alias("ending"),
        )
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum("n_lines").over(preceding_window), lit(0)).alias(
        "lines_before"
    )
    return chunks.select(
        *CHUNK_KEYS,
        "first_position",
        lines_before,
        last("ending", True).over(preceding_window).alias("carried"),
    )


def join_chunk_summaries(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each line to its chunk summary. The job fails if the input splits differ between the two scans."""
    joined = lines.join(
        summaries.withColumn("_summarised", lit(True)), CHUNK_KEYS, "left"
    )
    assertion = assert_true(
        isnotnull("_summarised"),
        "the splits of the input files changed while they were read",
    )
    return joined.filter(assertion.isNull()).drop("_summarised")
