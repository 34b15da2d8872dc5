"""Predefined queries with default parameters.

Each takes a session and a data directory with the tables of ``tastegrid.sources.tables``, and returns a
DataFrame. A query that publishes tables also takes an ``output`` directory, by default a new one under
``spark.checkpoint.dir``. The ``*_sql`` modules contain the DuckDB reference queries used by the tests.
"""

from pyspark.sql import SparkSession

from tastegrid.plans.lineage import make_unique_path
from tastegrid.sources.store import VersionedStore

# Default regularisation parameter (lambda), and the maximum user id for queries that cap users.
REG = 1.0
USER_CAP = 1_000_000_000


def get_output_store(spark: SparkSession, output: str | None = None) -> VersionedStore:
    """Return a store at ``output``, defaulting to a new path under the cluster's shared directory."""
    return VersionedStore(spark, output or make_unique_path(spark, "output"))
