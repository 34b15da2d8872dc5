"""MinHash LSH banding: tune the band configuration and turn bucket collisions into verified similarity edges.

Buckets are never expanded into all pairs. Members are first compared with a single *leader*, which resolves a
bucket of near-duplicates in linear time. Only the members that do not match the leader (``strays``) are then
compared with the other members, in tiles of bounded size. A bucket whose unmatched members exceed one tile, e.g.
because many texts share a passage, is first split by rare shingles. No edge that would join two components is lost.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from tastegrid.kernels.graph import label_connected_components
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import salted_join, with_group_min_max
from tastegrid.plans.sizing import SizeSetting, get_shuffle_partitions
from tastegrid.plans.tasks import apply_to_cogroups

# Number of sets along each side of a tile. A shingle is rare if at most this many sets in oversized buckets have it.
SETS_PER_TILE = SizeSetting("spark.tastegrid.tileSets", 256)


class BandConfig(NamedTuple):
    """A signature of ``count`` bands with ``rows`` MinHash values each."""

    count: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.count


def tune_bands(threshold: float, recall: float, max_hashes: int) -> BandConfig:
    """Return the longest bands that reach ``recall`` for pairs at the threshold, minimising false positives."""
    for rows_per_band in range(max_hashes, 0, -1):
        n_bands = (
            1
            if threshold == 1
            else math.ceil(
                math.log1p(-recall) / math.log1p(-(threshold**rows_per_band))
            )
        )
        if n_bands * rows_per_band <= max_hashes:
            return BandConfig(n_bands, rows_per_band)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def find_similar_edges(
    nodes: DataFrame, load_shingles: Callable[[DataFrame], DataFrame], threshold: float
) -> DataFrame:
    """Return edges (``one``, ``other``) connecting all colliding sets with Jaccard similarity >= ``threshold``.

    ``nodes`` has one row per distinct set: its ``node`` id, its number of ``copies`` and its band hashes
    ``buckets``. ``load_shingles`` adds ``shingles`` to the colliding nodes, as ascending, deduplicated arrays.
    """
    # Use the set with the most copies as the leader, since it is most likely the original the others derive from.
    rank = struct((-col("copies")).alias("rarity"), "node").alias("rank")
    bounds = with_group_min_max(
        nodes.select(explode("buckets").alias("bucket"), rank), "bucket", "rank"
    )
    members = checkpoint(
        bounds.filter("lowest != highest").selectExpr(
            "bucket", "rank.node", "lowest.node AS leader"
        )
    )
    sets = checkpoint(load_shingles(members.select("node").distinct()))

    edges, unresolved = _match_bucket_leaders(members, sets, threshold)
    oversized = unresolved.filter("height > 1")
    if not oversized.isEmpty():
        split_edges, remaining = _match_bucket_leaders(
            _split_oversized_buckets(oversized, sets, threshold), sets, threshold
        )
        edges = edges.union(split_edges)
        unresolved = unresolved.filter("height = 1").unionByName(remaining)
    return edges.union(_link_unmatched_members(unresolved, sets, threshold))


def _match_bucket_leaders(
    members: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return edges to matching leaders, and the non-leaders of unresolved buckets with their tile grid dimensions."""
    non_leaders = members.filter("node != leader")
    pairs = checkpoint(non_leaders.select("node", "leader").distinct())
    pair_shingles = salted_join(
        pairs, sets.toDF("leader", "leading"), ["leader"], "node"
    ).join(sets, "node")
    overlap = F.size(array_intersect("shingles", "leading"))
    is_similar = (
        overlap / (F.size("shingles") + F.size("leading") - overlap) >= threshold
    )
    comparisons = checkpoint(
        pair_shingles.select("node", "leader", is_similar.alias("similar"))
    )
    edges = comparisons.filter("similar").selectExpr("node AS one", "leader AS other")

    tile_size = SETS_PER_TILE.of(members)
    flagged = checkpoint(
        non_leaders.join(comparisons, ["node", "leader"]).select(
            "bucket", "node", "similar"
        )
    )
    counts = flagged.groupBy("bucket").agg(
        count_if(~col("similar")).alias("strays"), F.count("*").alias("members")
    )
    grids = counts.filter("strays > 0 AND members > 1").selectExpr(
        "bucket",
        f"ceil(strays / {tile_size}) AS height",
        f"ceil(members / {tile_size}) AS width",
    )
    return edges, checkpoint(salted_join(flagged, grids, ["bucket"], "node"))


def _split_oversized_buckets(
    oversized: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign new buckets and leaders to members of oversized buckets, so every similar pair still shares a bucket.

    The rarest shared shingle of two similar sets is in both of their prefixes. If it is rare, the pair lands in a
    small sub-bucket of the sets with that shingle in their prefix. Otherwise, every rare shingle in either set
    lowers their similarity, so only sets with few rare shingles stay in the original bucket, and the one with the
    fewest becomes its leader. These are the prefix and positional filters of Xiao, Wang, Lin and Yu ("Efficient
    similarity joins for near duplicate detection", 2008).
    """
    member_sets = checkpoint(sets.join(oversized, "node", "semi"))
    postings = member_sets.select("node", explode("shingles").alias("shingle"))
    rare_shingles = (
        postings.groupBy("shingle")
        .count()
        .filter(col("count") <= SETS_PER_TILE.of(oversized))
    )
    by_rarity = sort_array(collect_list(struct("count", "shingle"))).alias("rare")
    rare_by_node = (
        salted_join(postings, rare_shingles, ["shingle"], "node")
        .groupBy("node")
        .agg(by_rarity)
    )

    size = col("size")
    n_rare = coalesce(array_size("rare"), lit(0)).alias("n_rare")
    prefix = F.filter(
        "rare",
        lambda entry, pos: (entry["count"] > 1) & ((size - pos) / size >= threshold),
    )
    with_sizes = member_sets.select("node", F.size("shingles").alias("size")).join(
        rare_by_node, "node", "left"
    )
    prefixes = checkpoint(
        with_sizes.select("node", "size", n_rare, prefix["shingle"].alias("prefix"))
    )

    by_shingle = prefixes.select("node", explode("prefix").alias("shingle")).groupBy(
        "shingle"
    )
    sub_buckets = (
        by_shingle.agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )
    rebucketed = sub_buckets.selectExpr(
        "xxhash64(nodes) AS bucket", "explode(nodes) AS node", "nodes[0] AS leader"
    )

    ranked = checkpoint(
        oversized.join(prefixes, "node").select(
            "bucket", "size", struct("n_rare", "node").alias("rank")
        )
    )
    may_be_similar = expr("(size - rank.n_rare) / (size + lowest.n_rare)") >= threshold
    retained = with_group_min_max(ranked, "bucket", "rank").filter(may_be_similar)
    return checkpoint(
        rebucketed.union(retained.select("bucket", "rank.node", "lowest.node"))
    )


def _link_unmatched_members(
    unresolved: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    candidates = unresolved.join(sets, "node")
    tile_keys = ["bucket", "row", "column"]

    def assign_tiles(
        df: DataFrame, hash_axis: str, n_splits: str, replica_axis: str, n_replicas: str
    ) -> DataFrame:
        coords = (
            f"pmod(xxhash64(node), {n_splits}) AS {hash_axis}",
            f"explode(sequence(0L, {n_replicas} - 1)) AS {replica_axis}",
        )
        # Tiles are small but CPU-heavy, so fix the partition count to stop AQE from coalescing partitions by size.
        return df.selectExpr("bucket", "node", "shingles", *coords).repartition(
            get_shuffle_partitions(df), *tile_keys
        )

    unmatched = assign_tiles(
        candidates.filter("NOT similar"), "row", "height", "column", "width"
    )
    members = assign_tiles(candidates, "column", "width", "row", "height")
    compare = partial(_compare_tile, threshold=threshold)
    return apply_to_cogroups(
        unmatched, members, tile_keys, compare, "one bigint, other bigint"
    )


def _compare_tile(strays: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    """Link each set to the smallest node id in its connected component within the tile."""
    nodes = members["node"].to_numpy()
    sets = members["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy()
    vocabulary, shingle_indices = np.unique(shingles, return_inverse=True)
    member_indices = np.repeat(np.arange(len(nodes)), sizes)
    sources, targets = [nodes[:0]], [nodes[:0]]
    for node, probe in zip(
        strays["node"].to_numpy(), strays["shingles"].to_numpy(), strict=True
    ):
        in_probe = probe[np.searchsorted(probe, vocabulary) % len(probe)] == vocabulary
        overlap = np.bincount(
            member_indices[in_probe[shingle_indices]], minlength=len(nodes)
        )
        targets.append(
            nodes[
                (overlap / (sizes + len(probe) - overlap) >= threshold)
                & (nodes != node)
            ]
        )
        sources.append(np.full_like(targets[-1], node))
    return pa.table(
        list(
            label_connected_components(np.concatenate(sources), np.concatenate(targets))
        ),
        ["one", "other"],
    )
