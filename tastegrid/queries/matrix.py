"""Queries that map ids to dense indexes and build sparse representations of the rating matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tastegrid.jobs import maintenance
from tastegrid.model import ITEMS, USERS
from tastegrid.operators import indexing, links
from tastegrid.operators.ratings import filter_complete, deduplicate_events
from tastegrid.queries import get_output_store
from tastegrid.sources.flat import parse_flat_lines, valid_ratings
from tastegrid.sources.tables import read_model, read_table

LINKS_PER_PAGE = 1000


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index, in id order, to every user with a complete rating."""
    return indexing.dense_index(read_table(spark, data_dir, "ratings"), USERS)


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index, in numeric id order, to every item in the valid flat-file lines."""
    return indexing.dense_index(
        valid_ratings(parse_flat_lines(read_table(spark, data_dir, "flat_lines"))),
        ITEMS,
    )


def encode_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the rating matrix in coordinate (COO) format, and publish both dictionaries for decoding its indexes."""
    ratings = filter_complete(read_table(spark, data_dir, "ratings"))
    dictionaries = maintenance.store_dictionaries(
        ratings, get_output_store(spark, output)
    )
    return indexing.encode(ratings, dictionaries).select(
        "user_idx", "item_idx", "rating"
    )


def encode_with_model_index(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode feed events with the stored model's indexes. Unknown ids are flagged, or fail the query if ``strict``."""
    events = deduplicate_events(read_table(spark, data_dir, "rating_feed"))
    encoded = indexing.encode(
        events,
        indexing.build_model_dictionaries(read_model(spark, data_dir)),
        strict=strict,
    )
    return encoded.select("event_id", "user_idx", "item_idx", "rating", "status")


def extend_id_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the rating table's dictionaries, append the feed's new ids, and return the extended dictionaries."""
    store = get_output_store(spark, output)
    maintenance.store_dictionaries(read_table(spark, data_dir, "ratings"), store)
    maintenance.extend_dictionaries(read_table(spark, data_dir, "rating_feed"), store)
    version = store.current()
    is_new = (col("added_in") == version.number).alias("is_new")
    return version.read(maintenance.DICTIONARIES).select("side", "id", "idx", is_new)


def transpose_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded ratings with their position in item-major order."""
    ratings = read_table(spark, data_dir, "ratings")
    return indexing.transpose(ratings, indexing.build_rating_dictionaries(ratings))


def user_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list of rated item indexes."""
    ratings = read_table(spark, data_dir, "ratings")
    adjacency = links.build_adjacency_lists(
        ratings, indexing.build_rating_dictionaries(ratings), USERS
    ).toDF("user_idx", "item_idxs")
    return adjacency.withColumn("n_links", size("item_idxs").cast("bigint"))


def item_user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's adjacency list of user indexes, paginated to bound row size for popular items."""
    ratings = read_table(spark, data_dir, "ratings")
    pages = links.build_paged_adjacency_lists(
        ratings, indexing.build_rating_dictionaries(ratings), ITEMS, LINKS_PER_PAGE
    )
    return pages.toDF("item_idx", "page", "user_idxs")


def user_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratings as a sparse matrix row of item ids and values."""
    return links.build_sparse_rows(read_table(spark, data_dir, "ratings"), USERS).toDF(
        "user_id", "item_ids", "item_ratings"
    )


def user_item_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list of item indexes, paginated to bound row size for heavily shared accounts."""
    ratings = read_table(spark, data_dir, "ratings")
    pages = links.build_paged_adjacency_lists(
        ratings, indexing.build_rating_dictionaries(ratings), USERS, LINKS_PER_PAGE
    )
    return pages.toDF("user_idx", "page", "item_idxs")


def item_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ratings as a paginated sparse matrix column of user ids and values."""
    pages = links.build_paged_sparse_rows(
        read_table(spark, data_dir, "ratings"), ITEMS, LINKS_PER_PAGE
    )
    return pages.toDF("item_id", "page", "user_ids", "user_ratings")
