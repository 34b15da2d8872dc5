"""Score user-item pairs with a factor model and evaluate its cost on a set of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from tastegrid.functions.vectors import dot, squared_norm
from tastegrid.model import SIDES, FactorModel
from tastegrid.operators.ratings import PAIR_KEYS, filter_complete
from tastegrid.plans.ordering import add_group_row_numbers
from tastegrid.plans.pair_joins import join_pairs
from tastegrid.plans.skew import filter_by_keys, join_lookup
from tastegrid.session import union_all


def prune_model_to_pairs(pairs: DataFrame, model: FactorModel) -> FactorModel:
    """Filter the model to the users and items referenced by ``pairs``, which must be cheap to count.

    When ``pairs`` is small, the rest of the model is not shuffled.
    """
    return FactorModel(
        *(filter_by_keys(model.table(side), pairs, side.key) for side in SIDES),
        model.rank,
    )


def with_vectors(pairs: DataFrame, model: FactorModel, how: str = "left") -> DataFrame:
    """Join each row to its valid ``user_vector`` and ``item_vector`` and add their dot product as ``prediction``.

    If a vector is missing or invalid, a ``left`` join leaves nulls and an ``inner`` join drops the row.
    """
    tables = {
        side.key: model.usable(side).withColumnRenamed(
            "features", f"{side.name}_vector"
        )
        for side in SIDES
    }
    joined = join_pairs(pairs, tables, how)
    return joined.withColumn(
        "prediction", dot("user_vector", "item_vector", model.rank)
    )


def predict(pairs: DataFrame, model: FactorModel, how: str = "left") -> DataFrame:
    """Add a ``prediction`` column. Predictions are not clipped to the rating scale."""
    return with_vectors(pairs, model, how).select(*pairs.columns, "prediction")


def with_residuals(
    ratings: DataFrame, model: FactorModel, how: str = "inner"
) -> DataFrame:
    """Return the complete ratings with their ``prediction`` and ``residual`` (rating minus prediction)."""
    return predict(filter_complete(ratings), model, how).withColumn(
        "residual", col("rating") - col("prediction")
    )


def regularised_cost(ratings: DataFrame, model: FactorModel, reg: float) -> DataFrame:
    """Return one row with the squared error, the squared norm of each side's valid vectors, and the total cost."""
    terms = [
        with_residuals(ratings, model).select(
            F.pow("residual", 2).alias("squared_error")
        )
    ]
    terms += [
        model.usable(side).select(squared_norm("features").alias(f"{side.name}_norm"))
        for side in SIDES
    ]
    sums = union_all(terms).agg(
        count("squared_error").alias("n_scored"),
        *(
            coalesce(F.sum(name), lit(0.0)).alias(name)
            for name in ("squared_error", "user_norm", "item_norm")
        ),
    )
    return sums.withColumn(
        "cost", col("squared_error") + reg * (col("user_norm") + col("item_norm"))
    )


def predict_with_fallback(
    requests: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Add a ``prediction`` and its ``source``, falling back from ``model`` to ``item_mean`` to ``global_mean``."""
    complete = filter_complete(ratings)
    item_means = complete.groupBy("item_id").agg(avg("rating").alias("item_mean"))
    scored = join_lookup(predict(requests, model), item_means, "item_id", "left")
    source = (
        when(isnotnull("prediction"), "model")
        .when(isnotnull("item_mean"), "item_mean")
        .otherwise("global_mean")
    )
    prediction = coalesce(
        "prediction", "item_mean", complete.agg(avg("rating")).scalar()
    )
    return scored.select(
        *requests.columns, prediction.alias("prediction"), source.alias("source")
    )


def rank_candidates(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Rank each user's distinct requested items, adding ``score`` and ``position``. Unscored items rank last."""
    scored = predict(
        requests.select(*PAIR_KEYS).dropna().distinct(), model
    ).withColumnRenamed("prediction", "score")
    ranked = add_group_row_numbers(
        scored,
        ["user_id"],
        [desc_nulls_last("score"), "item_id"],
        "place",
        counted=requests,
    )
    return ranked.select(
        *PAIR_KEYS, "score", (col("place") + 1).cast("int").alias("position")
    )
