"""Readers for a data directory's tables, each stored as ``<name>.parquet`` and read with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import ITEMS, USERS, FactorModel

# Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating int, rated_on date",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating int, rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz",
    "flat_lines": "file_name string, line_no bigint, line string",
    "blocked_lines": "file_name string, line_no bigint, line string",
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "training_runs": (
        "run_id bigint, input_path string, max_user_id bigint, num_iter int, reg double, started_at timestamp_ntz"
    ),
    "run_costs": "run_id bigint, iteration int, cost double",
    "run_log_lines": "log_name string, line_no bigint, line string",
}

# Maximum input bytes per core in each micro-batch when processing a backlog.
MICRO_BATCH_BYTES_PER_CORE = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the model from the user and item factor tables in the data directory."""
    return FactorModel(
        read_table(spark, data_dir, USERS.table),
        read_table(spark, data_dir, ITEMS.table),
    )


def get_micro_batch_options(spark: SparkSession) -> dict[str, int]:
    """Return the file source option that limits micro-batch size."""
    return {
        "maxBytesPerTrigger": MICRO_BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a stream of its existing and newly added files."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**get_micro_batch_options(spark))
        .parquet(pattern)
    )
