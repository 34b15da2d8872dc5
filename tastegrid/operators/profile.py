"""Data profiling and quality metrics for a ratings table before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from tastegrid.functions.numbers import power_of_two_floor
from tastegrid.model import RANK, RATING_SCALE
from tastegrid.operators.ratings import PAIR_KEYS, filter_complete, rating_counts
from tastegrid.session import create_local_df

# Approximate distinct counts use HyperLogLog sketches with 2^15 registers (standard error of about 0.6%).
SKETCH_BITS = 15
# Approximate user id percentiles have a relative rank error of at most 1 / CAP_ACCURACY.
CAP_ACCURACY = 2000


def quality_report(
    ratings: DataFrame, scale: tuple[int, int] = RATING_SCALE
) -> DataFrame:
    """Return one row with the table's null counts and the shape, out-of-range and duplicate counts of complete rows."""
    pair_stats = ratings.groupBy(*PAIR_KEYS).agg(
        count("*").alias("rows"),
        count("rating").alias("rated"),
        count_if(~col("rating").between(*scale)).alias("off"),
        (F.min("rating") < F.max("rating")).alias("conflicting"),
    )
    is_complete_pair = isnotnull("user_id") & isnotnull("item_id") & (col("rated") > 0)

    def sum_counts(column: str, condition: Column = lit(True)) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def count_distinct(key: str) -> Column:
        return (
            filter_complete(ratings).select(key).distinct().groupBy().count().scalar()
        )

    report = pair_stats.agg(
        sum_counts("rows").alias("n_rows"),
        sum_counts("rows", isnull("user_id")).alias("null_users"),
        sum_counts("rows", isnull("item_id")).alias("null_items"),
        (sum_counts("rows") - sum_counts("rated")).alias("null_ratings"),
        sum_counts("rated", is_complete_pair).alias("n_complete"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        count_if(is_complete_pair).alias("n_pairs"),
        sum_counts("off", is_complete_pair).alias("off_scale"),
        count_if(is_complete_pair & (col("rated") > 1)).alias("repeated_pairs"),
        count_if(is_complete_pair & col("conflicting")).alias("conflicting_pairs"),
    )
    return report.withColumn(
        "density", try_divide("n_pairs", col("n_users").cast("double") * col("n_items"))
    )


def count_histogram(ratings: DataFrame, rank: int = RANK) -> DataFrame:
    """Bucket users and items by rating count (1, 2-3, 4-7, ...) and count those with fewer than ``rank`` ratings."""
    bucket = power_of_two_floor("n_ratings").alias("bucket")
    return (
        rating_counts(filter_complete(ratings))
        .groupBy("side", bucket)
        .agg(
            count("*").alias("n_ids"),
            F.sum("n_ratings").alias("n_ratings"),
            F.max("n_ratings").alias("max_ratings"),
            count_if(col("n_ratings") < rank).alias("n_below_rank"),
        )
    )


def monthly_growth(ratings: DataFrame) -> DataFrame:
    """Return cumulative monthly counts of dated ratings (exact) and distinct users, items and pairs (approximate).

    A single pass builds mergeable HyperLogLog sketches per month, so the window only processes monthly aggregates.
    """
    metrics = {
        "approx_users": "user_id",
        "approx_items": "item_id",
        "approx_pairs": xxhash64(*PAIR_KEYS),
    }
    sketches = [
        hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in metrics.items()
    ]
    dated = (
        filter_complete(ratings)
        .withColumn("month_start", trunc("rated_on", "month"))
        .filter(isnotnull("rated_on"))
    )
    monthly = dated.groupBy("month_start").agg(count("*").alias("n_ratings"), *sketches)

    cumulative_window = (
        Window.partitionBy("figure")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = monthly.unpivot(
        ["month_start", "n_ratings"], list(metrics), "figure", "sketch"
    ).select(
        "month_start",
        "figure",
        F.sum("n_ratings").over(cumulative_window).alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "estimate"
        ),
    )
    return (
        running_totals.groupBy("month_start", "n_ratings")
        .pivot("figure", list(metrics))
        .max("estimate")
    )


def suggest_user_caps(ratings: DataFrame, percents: Sequence[int]) -> DataFrame:
    """For each percentage, return a user id cap that retains about that share of ratings, with exact counts."""
    schema = "pct int, max_user_id bigint, n_ratings bigint, n_users bigint"
    complete = filter_complete(ratings)
    caps = complete.agg(
        percentile_approx("user_id", [pct / 100 for pct in percents], CAP_ACCURACY)
    ).first()[0]
    if caps is None:
        return create_local_df(ratings.sparkSession, [], schema)
    suggestions = [
        struct(
            lit(pct).alias("pct"),
            lit(cap).cast("bigint").alias("max_user_id"),
            F.sum(when(col("user_id") <= cap, col("count"))).alias("n_ratings"),
            count_if(col("user_id") <= cap).alias("n_users"),
        )
        for pct, cap in zip(percents, caps)
    ]
    return (
        complete.groupBy("user_id")
        .count()
        .agg(array(*suggestions).alias("caps"))
        .select(inline("caps"))
    )
