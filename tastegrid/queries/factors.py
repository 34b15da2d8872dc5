"""Queries that compute factor vectors: initialisation, normal equations, ALS half-steps and partial refits."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from tastegrid.jobs import maintenance
from tastegrid.model import ITEMS, SIDES, USERS, FactorModel
from tastegrid.operators import solving
from tastegrid.operators.indexing import index_by_side
from tastegrid.operators.ratings import union_sides, filter_complete, rating_counts
from tastegrid.queries import REG, get_output_store
from tastegrid.sources.models import load_model, save_model
from tastegrid.sources.tables import read_model, read_table

# Default retention cutoff: ratings before this date expire.
RETENTION_START = datetime.date(2022, 1, 1)


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, seeded initial vector for every user and item with ratings."""
    return solving.starting_components(read_table(spark, data_dir, "ratings"))


def item_gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the left-hand side of each item's normal equations: the summed outer products of its raters' vectors."""
    ratings = read_table(spark, data_dir, "ratings")
    users = read_table(spark, data_dir, USERS.table)
    return solving.gram_matrices(ratings, ITEMS, users)


def user_weighted_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the right-hand side of each user's normal equations: the rating-weighted sum of item vectors."""
    ratings = read_table(spark, data_dir, "ratings")
    items = read_table(spark, data_dir, ITEMS.table)
    return solving.components(solving.weighted_sums(ratings, USERS, items))


def user_half_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve exactly for every user's vector, holding the stored item vectors fixed."""
    ratings = read_table(spark, data_dir, "ratings")
    items = read_table(spark, data_dir, ITEMS.table)
    return solving.components(solving.solve_side(ratings, USERS, items, REG))


def item_half_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve exactly for every item's vector, holding the stored user vectors fixed."""
    ratings = read_table(spark, data_dir, "ratings")
    users = read_table(spark, data_dir, USERS.table)
    return solving.components(solving.solve_side(ratings, ITEMS, users, REG))


def assemble_factor_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid vectors as two dense matrices whose column j is the j-th id, and return their entries."""
    model = read_model(spark, data_dir)
    indexed_vectors = index_by_side(union_sides(model.usable))
    with get_output_store(spark, output).publish() as version:
        sorted_vectors = indexed_vectors.withColumnRenamed(
            "side", "table"
        ).sortWithinPartitions("table", "idx")
        version.route(
            sorted_vectors, {side.name: ["idx", "id", "features"] for side in SIDES}
        )
    matrices = union_sides(lambda side: version.read(side.name))
    return solving.components(matrices).select("side", "idx", "factor", "id", "value")


def fold_in_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fold feed users without a valid vector into a stored copy of the model, and return their new vectors."""
    store = get_output_store(spark, output)
    save_model(read_model(spark, data_dir), store)
    return solving.components(
        maintenance.fold_in_users(
            read_table(spark, data_dir, "rating_feed"), store, REG
        )
    )


def refresh_touched_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the items with new ratings in a stored copy of the model; return their new and old components."""
    store = get_output_store(spark, output)
    model = read_model(spark, data_dir)
    save_model(model, store)
    ratings = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    refitted = maintenance.refresh_items(ratings, feed, store, REG)
    comparison = solving.components(
        refitted.join(model.usable(ITEMS).toDF("item_id", "old"), "item_id", "left")
    )
    return comparison.select(
        "item_id", "factor", "value", get("old", "factor").alias("old_value")
    )


def expire_old_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_from: datetime.date = RETENTION_START,
) -> DataFrame:
    """Apply a retention cutoff to stored copies of the ratings and model; return the components and rating counts."""
    store = get_output_store(spark, output)
    if maintenance.RATINGS not in store.current().tables:
        save_model(FactorModel(*map(read_model(spark, data_dir).usable, SIDES)), store)
        store.replace(maintenance.RATINGS, read_table(spark, data_dir, "ratings"))
    version = maintenance.expire_ratings(store, keep_from, REG)
    counts = rating_counts(filter_complete(version.read(maintenance.RATINGS)))
    vectors = (
        union_sides(load_model(version).table)
        .join(counts, ["side", "id"], "left")
        .fillna({"n_ratings": 0})
    )
    return solving.components(vectors).select(
        "side", "id", "factor", "value", "n_ratings"
    )
