"""Bin-pack documents into as few fixed-capacity shards as possible without splitting groups.

Spark computes a histogram of group sizes. A best-fit decreasing plan is built from the histogram alone, and
Spark then assigns each group to its shard. The result is equivalent to a single pass over all groups sorted by
size, without collecting them on one machine. The rows themselves are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from tastegrid.llm.bin_packing import (
    BinAssignment,
    best_fit_decreasing,
    find_min_capacity,
)
from tastegrid.llm.documents import text_or_empty
from tastegrid.llm.running import hash_range_bucket, with_prefix_sum
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.ordering import add_row_numbers
from tastegrid.plans.salting import salted_join
from tastegrid.plans.sizing import WINDOW_ROWS
from tastegrid.plans.skew import broadcast_if_small
from tastegrid.session import create_local_df, make_temp_column_name

MAX_ROWS_PER_FILE = 1_000_000
# Equal-sized groups are joined to the plan in blocks of this many, so a common size does not become a hot key.
_BLOCK_GROUPS = 256


def stored_bytes() -> Column:
    """Return the UTF-8 byte length of the text plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: Column | str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Pass either the shard ``capacity``, or ``n_shards`` to use the smallest capacity that needs at most that many.
    Rows with the same ``group`` share a shard, and nulls form one group. A group that exceeds the capacity gets its
    own shard. ``size`` defaults to :func:`stored_bytes`; null sizes and sizes below 1 are treated as 1.

    Hashes break ties between equal-sized groups and determine slot order, so results are deterministic. Every row
    gets a unique slot, including duplicates and rows with a null ``doc_id``. Other columns are preserved unless
    they share a name with an output column. Empty input produces empty output.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keys = {"group": xxhash64(group), "member": xxhash64(group, "doc_id")}
    row_size = greatest(
        (stored_bytes() if size is None else size).cast("bigint"), lit(1)
    )
    sizes_df = docs.select(
        *(key.alias(name) for name, key in keys.items()), row_size.alias("size")
    )
    members = checkpoint(
        sizes_df.groupBy(*keys).agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    groups = checkpoint(members.groupBy("group").agg(F.sum("size").alias("size")))

    size_counts = dict(
        zip(*groups.groupBy("size").count().toArrow().to_pydict().values(), strict=True)
    )
    group_shards = _assign_groups_to_shards(
        groups,
        best_fit_decreasing(
            size_counts, capacity or find_min_capacity(size_counts, n_shards)
        ),
    )

    member_shards = checkpoint(
        salted_join(members.drop("size"), group_shards, ["group"], "member")
    )
    bucket = hash_range_bucket(docs, "member")
    slot_offsets = with_prefix_sum(
        member_shards, "shard", ["member", "group"], bucket, col("n_rows"), "first_slot"
    )
    return _assign_row_slots(docs, keys, checkpoint(slot_offsets))


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    Each shard starts a new file every ``rows_per_file`` slots, so large shards can be written in parallel. Reading
    a shard's files in part-number order yields its rows in slot order.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, not {rows_per_file}")
    partitioned_df = sharded_df.repartitionByRange(
        "shard", expr(f"slot div {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    partitioned_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def _assign_groups_to_shards(groups: DataFrame, plan: list[BinAssignment]) -> DataFrame:
    """Map each ``group`` to a ``shard`` by range-joining its rank among equal-sized groups to the plan."""
    ranked_df = with_prefix_sum(
        groups, "size", ["group"], hash_range_bucket(groups, "group"), lit(1), "rank"
    )
    plan_df = create_local_df(
        groups.sparkSession, plan, "size bigint, first bigint, last bigint, shard int"
    )
    blocks = plan_df.selectExpr(
        "*",
        f"explode(sequence(first div {_BLOCK_GROUPS}, last div {_BLOCK_GROUPS})) AS block",
    )
    joined_df = ranked_df.selectExpr("*", f"rank div {_BLOCK_GROUPS} AS block").join(
        blocks, ["size", "block"]
    )
    return joined_df.filter("rank BETWEEN first AND last").select("group", "shard")


def _assign_row_slots(
    docs: DataFrame, keys: dict[str, Column], slot_offsets: DataFrame
) -> DataFrame:
    """Join rows to their slot offsets and number duplicates with a window that reuses the join's partitioning.

    Hot keys that exceed the window row limit are excluded from that join and numbered across multiple tasks.
    """
    prefix = make_temp_column_name(docs, "seat_")
    join_keys = [prefix + name for name in keys]
    dup_index_col = f"{prefix}repeat"
    keyed_df = docs.withColumns(dict(zip(join_keys, keys.values(), strict=True)))
    slot_offsets = slot_offsets.toDF(*(prefix + name for name in slot_offsets.columns))

    def number_with_window(df: DataFrame) -> DataFrame:
        return df.join(slot_offsets, join_keys).withColumn(
            dup_index_col,
            row_number().over(Window.partitionBy(join_keys).orderBy(join_keys)) - 1,
        )

    hot_keys = slot_offsets.filter(col(f"{prefix}n_rows") > WINDOW_ROWS.of(docs))
    if n_hot_keys := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        skewed_df = keyed_df.join(hot_keys, join_keys).select(
            *join_keys, struct("*").alias("row")
        )
        numbered_skewed_df = add_row_numbers(
            skewed_df, [], dup_index_col, per=join_keys, n_groups=n_hot_keys
        ).select("row.*", dup_index_col)
        numbered_df = number_with_window(
            keyed_df.join(hot_keys, join_keys, "anti")
        ).union(numbered_skewed_df)
    else:
        numbered_df = number_with_window(keyed_df)
    output_cols = {
        "shard": col(f"{prefix}shard"),
        "slot": col(f"{prefix}first_slot") + col(dup_index_col),
    }
    return numbered_df.withColumns(output_cols).drop(
        *slot_offsets.columns, dup_index_col
    )
