"""Streaming job that monitors the convergence of active training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.streaming import StreamingQuery

from tastegrid.operators.convergence import is_steady, with_deltas
from tastegrid.operators.progress import TOLERANCE
from tastegrid.sources.store import PendingVersion
from tastegrid.streaming.sink import Sink

RUN_STATUS = "run_status"


def watch_convergence(
    costs_df: DataFrame, sink: Sink, tolerance: float = TOLERANCE
) -> StreamingQuery:
    """Maintain ``run_status``: each run's last iteration and cost, first converged iteration and first cost increase.

    An iteration is re-emitted whenever either of the two preceding iterations arrives late. These updates only add
    information and never retract it, so a run's stored status can safely be merged with the emitted rows.
    """
    iteration = col("iteration")
    iteration_status_df = with_deltas(costs_df).select(
        "run_id",
        iteration.alias("last_iteration"),
        col("cost").alias("last_cost"),
        when(is_steady(tolerance), iteration).alias("first_steady"),
        when(col("cost") > col("previous_cost"), iteration).alias("first_rise"),
    )

    def upsert_run_status(version: PendingVersion, batch_df: DataFrame) -> None:
        status_df = _merge_run_statuses(batch_df)
        if RUN_STATUS in version.tables:
            updates_df = version.replace("last_findings", status_df)
            status_df = _merge_run_statuses(
                updates_df.unionByName(
                    version.read(RUN_STATUS).join(updates_df, "run_id", "left_semi")
                )
            )
        version.upsert(RUN_STATUS, status_df, ["run_id"])

    return sink.each_batch(iteration_status_df, upsert_run_status, mode="update")


def _merge_run_statuses(status_df: DataFrame) -> DataFrame:
    return status_df.groupBy("run_id").agg(
        F.max("last_iteration").alias("last_iteration"),
        max_by("last_cost", "last_iteration").alias("last_cost"),
        F.min("first_steady").alias("first_steady"),
        F.min("first_rise").alias("first_rise"),
    )
