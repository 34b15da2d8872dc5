"""Queries on the recorded costs and the logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from tastegrid.operators import convergence
from tastegrid.queries import get_output_store
from tastegrid.sources.logs import parse_reports
from tastegrid.sources.tables import read_table


def cost_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each iteration's cost delta, the delta's relative change, and whether the stopping criterion is met."""
    deltas_df = convergence.with_deltas(read_table(spark, data_dir, "run_costs"))
    return deltas_df.select(
        "run_id",
        "iteration",
        "cost",
        "delta",
        "delta_change",
        convergence.is_steady().alias("steady"),
    )


def stop_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and why each run would end under the stopping rule and its iteration limit."""
    return convergence.stopping_points(*_read_runs_and_costs(spark, data_dir))


def iteration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the costs as training report lines, with a text copy sorted by run and iteration."""
    with get_output_store(spark, output).publish() as version:
        lines_df = version.replace(
            "lines",
            convergence.format_report_lines(read_table(spark, data_dir, "run_costs")),
        )
        text_df = lines_df.orderBy("run_id", "iteration").select(
            format_string("Run(%s) %s", "run_id", "line")
        )
        version.replace_text("text", text_df)
    return lines_df


def run_cost_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's costs in iteration order, with the last cost, minimum cost and number of increases."""
    return convergence.cost_histories(read_table(spark, data_dir, "run_costs"))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the iterations saved and the cost penalty across five early-stopping tolerances."""
    return convergence.compare_tolerances(
        read_table(spark, data_dir, "run_costs"), (0.01, 0.02, 0.05, 0.1, 0.2)
    )


def convergence_by_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the convergence rate for each regularization strength (lambda) across all recorded runs."""
    return convergence.cost_ratios_by_reg(*_read_runs_and_costs(spark, data_dir))


def repeat_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether runs with the same arguments produced the same costs."""
    return convergence.compare_repeated_runs(*_read_runs_and_costs(spark, data_dir))


def parse_training_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw logs in the old and new formats into a typed history table, then publish and return it."""
    return get_output_store(spark, output).replace(
        "history", parse_reports(read_table(spark, data_dir, "run_log_lines"))
    )


def audit_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's missing iterations, increasing or non-finite costs, and deltas inconsistent with the costs."""
    lines_df = read_table(spark, data_dir, "run_log_lines")
    return convergence.audit_reports(lines_df, parse_reports(lines_df))


def _read_runs_and_costs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_runs"), read_table(
        spark, data_dir, "run_costs"
    )
