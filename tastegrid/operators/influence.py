"""Influence of individual ratings on a user's fitted vector, with the item vectors held fixed.

Ridge regression is linear in the ratings, so one solve per user gives both each rating's contribution to
any prediction and the leave-one-out prediction, without refitting.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    rint,
    row_number,
    sequence,
    when,
)

from tastegrid.functions.numbers import explode_range, hash_bucket
from tastegrid.kernels import influence
from tastegrid.model import RANK, RATING_COLUMNS, USERS, validate_penalty
from tastegrid.operators.ratings import PAIR_KEYS, filter_complete
from tastegrid.operators.solving import heavy_moments
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.neighbourhoods import Neighbourhoods
from tastegrid.plans.sizing import HEAVY_RATINGS
from tastegrid.plans.skew import broadcast_if_small, join_lookup
from tastegrid.session import union_all


def leave_one_out_rmse(
    ratings: DataFrame, item_vectors: DataFrame, reg: float, rank: int = RANK
) -> DataFrame:
    """Compute the in-sample RMSE and the leave-one-out RMSE for each user."""
    validate_penalty(reg)

    def compute_squared_errors(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        return influence.squared_errors(rows, vectors, rank, reg)

    schema = "user_id bigint, n double, fit double, left_out double"
    groups = Neighbourhoods.of(filter_complete(ratings), USERS, item_vectors, rank)
    error_sums = groups.per_block(compute_squared_errors, schema)
    if groups.sizes.n_heavy:
        user_moments = groups.with_part_count(checkpoint(heavy_moments(groups)))
        user_moments = user_moments.select(
            "id", explode_range(col("parts")).alias("part"), "moments"
        )
        partial_sums = groups.per_part(
            union_all([groups.parts(), user_moments]), compute_squared_errors, schema
        )
        error_sums = error_sums.union(
            partial_sums.groupBy("user_id").sum("n", "fit", "left_out")
        )
    return error_sums.selectExpr(
        "user_id",
        "bigint(n) AS n_ratings",
        "sqrt(fit / n) AS fit_rmse",
        "sqrt(left_out / n) AS loo_rmse",
    )


def explain_predictions(
    requests: DataFrame,
    ratings: DataFrame,
    item_vectors: DataFrame,
    reg: float,
    top_k: int,
    rank: int = RANK,
) -> DataFrame:
    """Join each request to the ``top_k`` rated items that contribute most to its prediction, one row per item.

    Adds ``position`` (1-based), ``rated_item_id``, its ``contribution``, and the ``prediction``, which is the
    sum over all rated items. Requests with no item vector or no usable rating history are dropped.
    """
    validate_penalty(reg)

    def compute_contributions(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        return influence.top_contributions(rows, vectors, rank, reg, top_k)

    schema = influence.CONTRIBUTION_SCHEMA
    requested_pairs = requests.select(*PAIR_KEYS).dropna().distinct()
    history = join_lookup(
        filter_complete(ratings),
        requests.select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    rows = checkpoint(union_all([history.select(*RATING_COLUMNS), requested_pairs]))
    groups = Neighbourhoods.of(rows, USERS, item_vectors, rank)
    contributions = groups.per_block(compute_contributions, schema)
    if groups.sizes.n_heavy:
        per_tile = groups.per_part(
            _tile_heavy_users(groups),
            compute_contributions,
            schema,
            ["id", "part", "slice"],
        )
        contribution_desc = rint(
            col("contribution") * influence.CONTRIBUTION_RESOLUTION
        ).desc()
        position = row_number().over(
            Window.partitionBy(*PAIR_KEYS).orderBy(contribution_desc, "rated_item_id")
        )
        contributions = contributions.unionByName(
            per_tile.withColumn("position", position).filter(col("position") <= top_k)
        )
    return join_lookup(requests, contributions, PAIR_KEYS)


def _tile_heavy_users(groups: Neighbourhoods) -> DataFrame:
    """Hash each heavy user's ratings into parts and requests into slices, forming one tile per (part, slice).

    The moments of the user's full rating history are replicated to every tile.
    """
    heavy_rows = checkpoint(
        union_all(
            [
                groups.heavy_ratings(),
                groups.heavy_rows().filter("rating IS NULL").distinct(),
            ]
        )
    )
    axis_predicates = {
        "part": isnotnull("rating"),
        "slice": isnull("rating") & isnotnull("other"),
    }
    bucket_size = HEAVY_RATINGS.of(heavy_rows)
    bucket_counts = [
        ceil(count_if(predicate) / bucket_size).cast("int").alias(f"{axis}s")
        for axis, predicate in axis_predicates.items()
    ]
    grid_sizes = (
        heavy_rows.groupBy("id").agg(*bucket_counts).filter("parts > 0 AND slices > 0")
    )
    rows = union_all([heavy_rows, checkpoint(heavy_moments(groups))])
    rows = join_lookup(rows, broadcast_if_small(grid_sizes, groups.sizes.n_heavy), "id")
    for axis, predicate in axis_predicates.items():
        n_buckets = col(f"{axis}s")
        bucket_ids = when(predicate, array(hash_bucket("other", n_buckets))).otherwise(
            sequence(lit(0), n_buckets - 1)
        )
        rows = rows.withColumn(axis, explode(bucket_ids))
    return rows.drop("parts", "slices")
