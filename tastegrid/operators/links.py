"""Adjacency list and sparse row representations of the rating matrix, by user or by item.

The unpaged variants store each list as a single array, which suits ids with a moderate number of ratings.
The paged variants split each list into consecutive pages, numbered from 0, and never materialise the full list.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from tastegrid.model import RATING_COLUMNS, Side
from tastegrid.operators.indexing import encode
from tastegrid.operators.ratings import PAIR_KEYS, filter_complete
from tastegrid.plans.ordering import add_group_row_numbers


def build_adjacency_lists(
    ratings: DataFrame, dictionaries: DataFrame, side: Side
) -> DataFrame:
    """For each index on one side, collect the indices of its ``neighbours`` in ascending order, one per rating."""
    return _collect_neighbour_indices(
        encode(filter_complete(ratings), dictionaries).groupBy(side.index), side
    )


def build_paged_adjacency_lists(
    ratings: DataFrame, dictionaries: DataFrame, side: Side, page_size: int
) -> DataFrame:
    """Paged variant of ``build_adjacency_lists``. The dictionaries must assign indices in ascending id order."""
    encoded = encode(
        _with_pages(
            filter_complete(ratings).select(*PAIR_KEYS),
            side,
            [side.other_key],
            page_size,
        ),
        dictionaries,
    )
    return _collect_neighbour_indices(encoded.groupBy(side.index, "page"), side)


def build_sparse_rows(ratings: DataFrame, side: Side) -> DataFrame:
    """For each id on one side, collect parallel arrays of ``neighbours`` (raw ids) and ``ratings``, sorted by both."""
    return _collect_sparse_entries(filter_complete(ratings), [side.key], side)


def build_paged_sparse_rows(
    ratings: DataFrame, side: Side, page_size: int
) -> DataFrame:
    """Paged variant of ``build_sparse_rows``."""
    paged = _with_pages(
        filter_complete(ratings).select(*RATING_COLUMNS),
        side,
        [side.other_key, "rating"],
        page_size,
    )
    return _collect_sparse_entries(paged, [side.key, "page"], side)


def _with_pages(
    ratings: DataFrame, side: Side, order_by: list[str], page_size: int
) -> DataFrame:
    numbered = add_group_row_numbers(ratings, [side.key], order_by, "place")
    return numbered.withColumn("page", expr(f"int(place div {page_size:d})"))


def _collect_neighbour_indices(groups: GroupedData, side: Side) -> DataFrame:
    return groups.agg(sort_array(collect_list(side.other_index)).alias("neighbours"))


def _collect_sparse_entries(
    ratings: DataFrame, keys: list[str], side: Side
) -> DataFrame:
    entry = struct(
        col(side.other_key).alias("neighbours"), col("rating").alias("ratings")
    )
    rows = ratings.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("entries"))
    return rows.select(*keys, "entries.neighbours", "entries.ratings")
