"""Distributed connected components for graphs with 64-bit integer node ids."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tastegrid.kernels import arrow
from tastegrid.kernels.graph import label_connected_components
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import salted_join
from tastegrid.plans.sizing import FINISH_LINKS


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``member`` with an edge to another node, and as its ``label`` a node id identifying its component.

    Each round contracts every node into whichever of itself and its neighbours has the smallest hash. This removes
    at least a quarter of the nodes on average, regardless of topology, so even a long chain needs
    only O(log n) rounds (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Once the edge count is small enough, the remaining graph is labelled in a single task.
    """
    return _label_components(_deduplicate_edges(edges, src_col, dst_col), depth=0)


def _label_components(edges: DataFrame, depth: int) -> DataFrame:
    if edges.count() <= FINISH_LINKS.of(edges):
        return checkpoint(
            edges.coalesce(1).mapInArrow(
                _label_components_locally, "member bigint, label bigint"
            )
        )
    adjacency = edges.selectExpr(
        "stack(2, low, high, high, low) AS (member, neighbour)"
    )
    member_key, neighbour_key = (
        struct(xxhash64(lit(depth), column), col(column).alias("node"))
        for column in adjacency.columns
    )
    representatives = checkpoint(
        adjacency.groupBy("member").agg(
            F.min(least(member_key, neighbour_key))["node"].alias("label")
        )
    )
    low_relabelled = checkpoint(_relabel(edges, "low", representatives))
    contracted = _deduplicate_edges(
        _relabel(low_relabelled, "high", representatives), "low", "high"
    )
    return checkpoint(
        _relabel(representatives, "label", _label_components(contracted, depth + 1))
    )


def _deduplicate_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = df.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return checkpoint(edges.filter("low < high").distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their labels and deduplicate. Unlabelled nodes keep their ids."""
    labelled = salted_join(
        df, labels.toDF(column, "_label"), [column], struct(*df.columns), "left"
    )
    return (
        labelled.withColumn(column, coalesce("_label", column))
        .select(*df.columns)
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        edges = pa.Table.from_batches(batches)
        members, labels = label_connected_components(
            arrow.values(edges, "low"), arrow.values(edges, "high")
        )
        yield pa.record_batch({"member": members, "label": labels})
