"""Join a large set of key pairs to a wide lookup table for each key, without shuffling a wide row per pair."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, when

from tastegrid.functions.numbers import hash_bucket
from tastegrid.plans.salting import HotKeys
from tastegrid.plans.sizing import (
    BLOCK_RATINGS,
    UNSPLIT_BYTES,
    estimate_size_in_bytes,
    estimate_min_blocks,
)
from tastegrid.plans.skew import join_salted_lookups
from tastegrid.session import make_temp_column_name


def join_pairs(
    pairs: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``pairs``, which must be deterministic and cheap to scan, to the lookup tables for its two join keys.

    Large inputs are hash-partitioned into blocks by the first key, with hot keys salted, and are not reshuffled. Each
    lookup row is sent once to every block that references it, and blocks are sized so that these rows fit in a task.
    """
    first_key, second_key = lookups
    is_large = not pairs.isStreaming and estimate_size_in_bytes(
        pairs
    ) > UNSPLIT_BYTES.of(pairs)
    key_types_match = (
        pairs.schema[first_key].dataType
        == lookups[first_key].schema[first_key].dataType
    )
    n_pairs = pairs.count() if is_large and key_types_match else 0
    if n_pairs <= BLOCK_RATINGS.of(pairs):
        return join_salted_lookups(pairs, lookups, [first_key, second_key], how)

    n_blocks = estimate_min_blocks(pairs, second_key, n_pairs)
    hot_keys = HotKeys(pairs, [first_key])
    block_col = make_temp_column_name(
        pairs,
        make_temp_column_name(
            lookups[first_key], make_temp_column_name(lookups[second_key], "block")
        ),
    )
    salted_block = pmod(
        hash_bucket(first_key, n_blocks) + col(block_col), lit(n_blocks)
    ).cast("int")
    # Duplicates of a hot pair are salted by source partition, so any salt bucket may need the pair's second key.
    hot_pairs = HotKeys(pairs, [first_key, second_key])
    annotated_pairs = hot_pairs.with_pieces(pairs, f"{block_col}_copies")
    is_hot_pair = col(f"{block_col}_copies") > 1
    block_pairs = hot_keys.spread(
        annotated_pairs,
        struct(second_key, when(is_hot_pair, spark_partition_id())),
        block_col,
    )
    referenced_keys = hot_keys.spread(
        pairs.select(first_key, second_key), struct(second_key), block_col
    )
    if hot_pairs:
        referenced_keys = referenced_keys.unionByName(
            hot_keys.copy(
                annotated_pairs.filter(is_hot_pair)
                .select(first_key, second_key)
                .distinct(),
                block_col,
            )
        )
    referenced_keys = referenced_keys.select(
        salted_block.alias(block_col), second_key
    ).distinct()

    block_pairs = block_pairs.withColumn(block_col, salted_block).drop(
        f"{block_col}_copies"
    )
    first_lookup = (
        hot_keys.copy(lookups[first_key], block_col)
        .filter(col(block_col) < n_blocks)
        .withColumn(block_col, salted_block)
    )
    second_lookup = referenced_keys.join(lookups[second_key], second_key)
    block_pairs, first_lookup, second_lookup = (
        df.repartitionById(n_blocks, block_col)
        for df in (block_pairs, first_lookup, second_lookup)
    )
    joined = block_pairs.join(first_lookup.hint("merge"), [block_col, first_key], how)
    return joined.join(
        second_lookup.hint("shuffle_hash"), [block_col, second_key], how
    ).drop(block_col)
