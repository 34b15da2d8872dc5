"""Apply the stopping criterion and other convergence analyses to the recorded costs of many runs at once.

``costs`` has ``run_id``, ``iteration`` and ``cost``. Only finite costs are used, deduplicated per run and iteration.
``runs`` has one row per ``run_id`` with the run's parameters.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    isnan,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tastegrid.functions.numbers import is_finite
from tastegrid.operators.progress import DELTA_BEFORE_START, REPORT_FORMAT, TOLERANCE
from tastegrid.plans.lineage import checkpoint, with_pinned_columns
from tastegrid.plans.ordering import build_lag_columns, add_group_row_numbers
from tastegrid.plans.skew import join_lookup
from tastegrid.session import create_local_df, union_all

# Two values are a mismatch if their relative difference exceeds this tolerance.
COST_MATCH_TOLERANCE = 1e-9


def finite_costs(costs: DataFrame) -> DataFrame:
    """Return the finite costs, deduplicated."""
    return (
        costs.filter(is_finite("cost")).select("run_id", "iteration", "cost").distinct()
    )


def with_deltas(costs: DataFrame) -> DataFrame:
    """Add ``previous_cost``, ``delta``, ``previous_delta`` and ``delta_change`` to each finite cost.

    The delta at iteration n is the absolute difference from the cost at iteration n - 1, or from 0 at iteration 1.
    Values that depend on a missing cost are null. Supports both batch and streaming DataFrames.
    """
    valid_costs = costs.filter(is_finite("cost"))
    lagged = build_lag_columns(
        valid_costs,
        "run_id",
        "iteration",
        "cost",
        ["cost", "previous_cost", "earlier_cost"],
    )
    iteration = col("iteration")
    delta = F.abs(
        col("cost") - when(iteration == 1, 0.0).otherwise(col("previous_cost"))
    )
    previous_delta = F.abs(
        col("previous_cost") - when(iteration == 2, 0.0).otherwise(col("earlier_cost"))
    )
    deltas = lagged.withColumns(
        {"delta": delta, "previous_delta": when(iteration != 1, previous_delta)}
    )
    relative_change = try_divide(
        F.abs(col("delta") - col("previous_delta")), col("delta")
    )
    return deltas.withColumn("delta_change", relative_change).drop("earlier_cost")


def is_steady(tolerance: Column | float = TOLERANCE) -> Column:
    """Return whether a row of ``with_deltas`` meets the stopping criterion. Never null."""
    is_cost_unchanged = (col("delta") == 0) & (col("previous_delta") == 0)
    return coalesce(is_cost_unchanged | (col("delta_change") < tolerance), lit(False))


def stopping_points(
    runs: DataFrame, costs: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each run's first iteration that converges or reaches ``num_iter``, with its cost and the stop reason."""
    limits = runs.select("run_id", "num_iter")
    iterations = join_lookup(
        with_deltas(costs).withColumn("steady", is_steady(tolerance)), limits, "run_id"
    )
    stops = (
        iterations.filter(col("steady") | (col("iteration") >= col("num_iter")))
        .groupBy("run_id")
        .agg(
            F.min("iteration").alias("stop_iteration"),
            min_by("cost", "iteration").alias("stop_cost"),
            when(min_by("steady", "iteration"), "steady")
            .otherwise("limit")
            .alias("reason"),
        )
    )
    return (
        runs.select("run_id")
        .join(stops, "run_id", "left")
        .fillna({"reason": "unfinished"})
    )


def compare_tolerances(costs: DataFrame, tolerances: Sequence[float]) -> DataFrame:
    """Report, per tolerance, how many runs would stop early, the iterations saved and the mean stop-to-final cost ratio."""
    iterations = with_deltas(costs).withColumn(
        "stop_tolerance", explode(lit(list(tolerances)))
    )
    converged_at = when(is_steady(col("stop_tolerance")), col("iteration"))
    per_run = iterations.groupBy("stop_tolerance", "run_id").agg(
        (F.max("iteration").cast("bigint") - F.min(converged_at)).alias("saved"),
        min_by("cost", converged_at).alias("steady_cost"),
        max_by("cost", "iteration").alias("last_cost"),
    )
    ratio = when(
        col("last_cost") > 0, coalesce("steady_cost", "last_cost") / col("last_cost")
    )
    tolerances_df = create_local_df(
        costs.sparkSession, zip(tolerances), "stop_tolerance double"
    )
    return (
        union_all([per_run, tolerances_df])
        .groupBy("stop_tolerance")
        .agg(
            count("run_id").alias("n_runs"),
            count("saved").alias("n_steady"),
            coalesce(F.sum("saved"), lit(0)).alias("iterations_saved"),
            avg(ratio).alias("mean_cost_ratio"),
        )
    )


def format_report_lines(costs: DataFrame) -> DataFrame:
    """Format the ``line`` that the trainer would log, for each run's consecutive iterations starting at 1."""
    iterations = with_deltas(costs.filter(col("iteration") >= 1))
    gaps = (
        iterations.filter(isnull("delta"))
        .groupBy("run_id")
        .agg(F.min("iteration").alias("after_gap"))
    )
    consecutive = join_lookup(iterations, gaps, "run_id", "left").filter(
        "after_gap IS NULL OR iteration < after_gap"
    )

    abs_change = F.abs(
        col("delta") - coalesce("previous_delta", lit(DELTA_BEFORE_START))
    )
    relative_change = coalesce(
        try_divide(abs_change, col("delta")),
        when(abs_change > 0, math.inf).otherwise(math.nan),
    )
    line = format_string(REPORT_FORMAT, "iteration", "cost", "delta", relative_change)
    return consecutive.select(
        "run_id", "iteration", "cost", "delta", line.alias("line")
    )


def cost_histories(costs: DataFrame) -> DataFrame:
    """Collect each run's ``costs`` in iteration order, with the last cost, the lowest cost and the number of increases."""
    sorted_steps = sort_array(collect_set(struct("iteration", "cost"))).alias("steps")
    histories = costs.filter(is_finite("cost")).groupBy("run_id").agg(sorted_steps)
    cost_arrays = histories.selectExpr(
        "run_id", "steps.cost AS costs", "element_at(steps, -1) AS last"
    )
    cost_arrays = with_pinned_columns(cost_arrays, "costs")
    increases = F.filter("costs", lambda cost, idx: cost > get("costs", idx - 1))
    return cost_arrays.select(
        "run_id",
        "costs",
        size("costs").cast("bigint").alias("n_iterations"),
        col("last.iteration").alias("last_iteration"),
        col("last.cost").alias("last_cost"),
        array_min("costs").alias("lowest_cost"),
        size(increases).cast("bigint").alias("n_rises"),
    )


def cost_ratios_by_reg(runs: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the min, exact median and max cost relative to each run's first cost, per lambda and iteration."""
    first_costs = finite_costs(costs.filter("iteration = 1 AND cost > 0")).selectExpr(
        "run_id", "cost AS first_cost"
    )
    baselines = (
        runs.filter(is_finite("reg"))
        .select("run_id", "reg")
        .join(first_costs, "run_id")
    )
    joined = join_lookup(finite_costs(costs), baselines, "run_id")
    ratios = checkpoint(
        joined.selectExpr("reg", "iteration", "cost / first_cost AS ratio")
    )

    # Rank the ratios rather than use the built-in median, which buffers a whole group in memory.
    ranked = add_group_row_numbers(ratios, ["reg", "iteration"], ["ratio"], "place")
    is_median_row = F.abs(2 * col("place") + 1 - col("group_rows")) <= 1
    return ranked.groupBy("reg", "iteration").agg(
        count("*").alias("n_runs"),
        F.min("ratio").alias("min_ratio"),
        avg(when(is_median_row, col("ratio"))).alias("median_ratio"),
        F.max("ratio").alias("max_ratio"),
    )


def compare_repeated_runs(runs: DataFrame, costs: DataFrame) -> DataFrame:
    """Compare each run's costs with those of the earliest run that had the same input, user cap and lambda."""
    param_cols = ["input_path", "max_user_id", "reg"]
    runs_with_params = runs.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in param_cols)
    )
    base_runs = runs_with_params.groupBy(*param_cols).agg(
        F.min(struct("started_at", "run_id"))["run_id"].alias("base_run_id")
    )
    reruns = (
        join_lookup(runs_with_params, base_runs, param_cols)
        .filter("run_id != base_run_id")
        .select("run_id", "base_run_id")
    )

    valid_costs = finite_costs(costs)
    base_costs = valid_costs.toDF("base_run_id", "iteration", "base_cost")
    paired = join_lookup(
        join_lookup(valid_costs, reruns, "run_id"),
        base_costs,
        ["base_run_id", "iteration"],
    )
    relative_diff = try_divide(
        F.abs(col("cost") - col("base_cost")),
        greatest(F.abs("cost"), F.abs("base_cost")),
    )
    diffs = paired.select(
        "run_id",
        "base_run_id",
        "iteration",
        coalesce(relative_diff, lit(0.0)).alias("gap"),
    )
    return (
        union_all([diffs, reruns])
        .groupBy("run_id", "base_run_id")
        .agg(
            count("gap").alias("n_compared"),
            F.max("gap").alias("max_gap"),
            F.min(when(col("gap") > COST_MATCH_TOLERANCE, col("iteration"))).alias(
                "first_mismatch"
            ),
        )
    )


def audit_reports(logs: DataFrame, reports: DataFrame) -> DataFrame:
    """Count missing iterations, non-finite costs, cost increases and inconsistent deltas per ``log_name`` in ``logs``."""
    lagged = build_lag_columns(
        reports, "log_name", "iteration", struct("cost", "delta"), ["own", "previous"]
    )
    cost = col("own.cost")
    previous_cost = col("previous.cost")
    both_finite = is_finite(cost) & is_finite(previous_cost)
    delta_error = F.abs(col("own.delta") - F.abs(cost - previous_cost))
    return (
        union_all([lagged, logs.select("log_name")])
        .groupBy("log_name")
        .agg(
            count("iteration").alias("n_reports"),
            F.max("iteration").alias("last_iteration"),
            (
                coalesce(F.max("iteration"), lit(0)) - count_if(col("iteration") >= 1)
            ).alias("n_missing"),
            count_if(~is_finite(cost)).alias("n_not_finite"),
            count_if(both_finite & (cost > previous_cost)).alias("n_rises"),
            count_if(
                both_finite
                & (
                    isnan(delta_error)
                    | (delta_error > COST_MATCH_TOLERANCE * F.abs(cost))
                )
            ).alias("n_wrong_deltas"),
        )
    )
