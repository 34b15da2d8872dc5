"""Map ids to dense indexes and dictionary-encode the rating matrix with them.

A dictionary table has ``side``, ``id`` and ``idx``. Each side's indexes are contiguous and start at 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    isnull,
    lit,
    when,
)

from tastegrid.model import ITEMS, SIDES, USERS, FactorModel, Side
from tastegrid.operators.ratings import union_sides, filter_complete, ids_by_side
from tastegrid.plans.lineage import with_pinned_columns
from tastegrid.plans.ordering import add_row_numbers
from tastegrid.plans.skew import join_salted_lookups


def dense_index(ratings: DataFrame, side: Side) -> DataFrame:
    """Return one side's distinct ids, each with a zero-based index assigned in ascending id order."""
    return add_row_numbers(
        filter_complete(ratings).select(side.key).distinct(), [side.key], side.index
    )


def index_by_side(df: DataFrame) -> DataFrame:
    """Add ``idx`` to rows with a unique ``side`` and ``id``, numbering each side in ascending id order."""
    return add_row_numbers(df, ["id"], "idx", per=["side"], n_groups=len(SIDES))


def build_rating_dictionaries(ratings: DataFrame) -> DataFrame:
    """Build the dictionary table for the users and items that have a complete rating."""
    return index_by_side(ids_by_side(filter_complete(ratings)).distinct())


def build_model_dictionaries(model: FactorModel) -> DataFrame:
    """Build the dictionary table for all ids in a model, including those with invalid vectors."""
    return index_by_side(union_sides(model.table).drop("features"))


def index_new_ids(dictionaries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return entries for rated ids missing from the dictionaries, continuing each side's indexes in ascending id order."""
    new_ids = (
        ids_by_side(filter_complete(ratings))
        .distinct()
        .join(dictionaries, ["side", "id"], "left_anti")
    )
    index_offsets = dictionaries.groupBy("side").agg(count("*").alias("taken"))
    entries = index_by_side(new_ids).join(broadcast(index_offsets), "side", "left")
    return entries.select(
        "side", "id", (col("idx") + coalesce("taken", lit(0))).alias("idx")
    )


def encode(
    df: DataFrame, dictionaries: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add ``user_idx``, ``item_idx`` and ``status`` to every row.

    An id missing from its dictionary gets a null index, and its row gets the status ``unknown_user``,
    ``unknown_item`` or ``unknown_both`` instead of ``ok``. If ``strict`` is set, an unknown id fails the job.
    """
    lookups = {side.key: _get_side_dictionary(dictionaries, side) for side in SIDES}
    df = join_salted_lookups(df, lookups, list(lookups), "left")
    unknown_user = isnull(USERS.index)
    unknown_item = isnull(ITEMS.index)
    status = (
        when(unknown_user & unknown_item, "unknown_both")
        .when(unknown_user, "unknown_user")
        .when(unknown_item, "unknown_item")
    )
    encoded = df.withColumn("status", status.otherwise("ok"))
    if strict:
        error_message = format_string(
            "%s in the pair (%s, %s)", "status", USERS.key, ITEMS.key
        )
        validated = encoded.filter(
            assert_true(col("status") == "ok", error_message).isNull()
        )
        return with_pinned_columns(validated, *validated.columns)
    return encoded


def decode(encoded: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``item_id`` to rows that have both indexes."""
    lookups = {side.index: _get_side_dictionary(dictionaries, side) for side in SIDES}
    return join_salted_lookups(encoded, lookups, list(lookups), "left")


def _get_side_dictionary(dictionaries: DataFrame, side: Side) -> DataFrame:
    return (
        dictionaries.filter(col("side") == side.name)
        .select("id", "idx")
        .toDF(side.key, side.index)
    )


def transpose(ratings: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Return the encoded ratings with their ``position`` in item-major order."""
    # Indexes sort in the same order as ids, so the narrower raw rows can be sorted before encoding.
    sort_cols = [ITEMS.key, USERS.key, "rating"]
    numbered = add_row_numbers(
        filter_complete(ratings).select(*sort_cols), sort_cols, "position"
    )
    return encode(numbered, dictionaries).select(
        "position", ITEMS.index, USERS.index, "rating"
    )
