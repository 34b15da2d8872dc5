"""Connected components and k-core of the bipartite user-item graph, in which each rating is an edge."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, when

from tastegrid.kernels import arrow
from tastegrid.kernels.graph import find_core_edges
from tastegrid.model import ITEMS, USERS
from tastegrid.operators.ratings import (
    PAIR_KEYS,
    union_sides,
    filter_complete,
    rated_pairs,
)
from tastegrid.plans.components import find_connected_components
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import salted_join
from tastegrid.plans.sizing import BROADCAST_ROWS, FINISH_LINKS
from tastegrid.plans.skew import join_lookup


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each ``side`` and ``id`` with its ``component``, identified by its smallest item id, and the component's size."""
    edges = filter_complete(ratings).select(*PAIR_KEYS)
    # Contract each user into its smallest item id, which leaves an item-only graph.
    user_nodes = checkpoint(
        edges.groupBy("user_id").agg(F.min("item_id").alias("node"))
    )
    component_labels = find_connected_components(
        salted_join(edges.distinct(), user_nodes, ["user_id"], "item_id"),
        "item_id",
        "node",
    )

    item_nodes = edges.select("item_id").distinct().withColumn("node", col("item_id"))
    nodes = union_sides({USERS: user_nodes, ITEMS: item_nodes}.get)
    labelled = salted_join(
        nodes, component_labels.toDF("node", "label"), ["node"], "id", "left"
    )
    members = checkpoint(
        labelled.select("side", "id", coalesce("label", "node").alias("node"))
    )
    is_item = col("side") == ITEMS.name
    components = members.groupBy("node").agg(
        F.min(when(is_item, col("id"))).alias("component"),
        count_if(~is_item).alias("n_users"),
        count_if(is_item).alias("n_items"),
    )
    return salted_join(members, components, ["node"], "id").drop("node")


def rating_k_core(ratings: DataFrame, min_items: int, min_users: int) -> DataFrame:
    """Return the largest set of complete ratings with at least ``min_items`` items per user and ``min_users`` users per item.

    Degrees count distinct pairs. Ids below their minimum degree are pruned until none remain. After the first pass
    there are few such ids, so they are broadcast to avoid shuffling the edges. Once the edge count is small enough,
    a single task finishes the cascading removals.
    """
    edges = checkpoint(rated_pairs(ratings))
    n_edges, previous_n_edges = edges.count(), None
    while n_edges != previous_n_edges:
        remaining_edges = edges
        for side, min_degree in ((USERS, min_items), (ITEMS, min_users)):
            low_degree_ids = checkpoint(
                edges.groupBy(side.key)
                .count()
                .filter(col("count") < min_degree)
                .drop("count")
            )
            if low_degree_ids.count() <= BROADCAST_ROWS.of(edges):
                remaining_edges = remaining_edges.join(
                    broadcast(low_degree_ids), side.key, "left_anti"
                )
            else:
                remaining_edges = salted_join(
                    remaining_edges,
                    low_degree_ids,
                    [side.key],
                    side.other_key,
                    "left_anti",
                )
        edges = checkpoint(remaining_edges.select(*PAIR_KEYS))
        previous_n_edges, n_edges = n_edges, edges.count()
        if previous_n_edges > n_edges and n_edges <= FINISH_LINKS.of(edges):
            edges = _compute_core_in_single_task(edges, min_items, min_users)
            previous_n_edges = n_edges
    return join_lookup(filter_complete(ratings), edges, PAIR_KEYS, "left_semi")


def _compute_core_in_single_task(
    edges: DataFrame, min_items: int, min_users: int
) -> DataFrame:
    def prune_edges(edge_table: pa.Table) -> pa.Table:
        return edge_table.take(
            find_core_edges(
                *(arrow.values(edge_table, key) for key in PAIR_KEYS),
                min_items,
                min_users
            )
        )

    return checkpoint(edges.groupBy().applyInArrow(prune_edges, edges.schema))
