"""SparkSession helpers: creation, scoped settings, sibling sessions, local DataFrames and concurrent jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Argument = TypeVar("Argument")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With few partitions, a hot key with a third of the rows stays below Spark's default skew factor of 5.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Disable isolation so sibling sessions share Python workers and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session or start one. Master and resources come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


_open_scope_counts: Counter = Counter()
_saved_settings: dict[tuple[SparkSession, str], str | None] = {}
_scope_lock = threading.Lock()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values when the last overlapping scope exits."""
    with _scope_lock:
        for name, value in settings.items():
            _saved_settings.setdefault((spark, name), spark.conf.get(name, None))
            _open_scope_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _scope_lock:
            for name in settings:
                _open_scope_counts[spark, name] -= 1
                if not _open_scope_counts[spark, name]:
                    del _open_scope_counts[spark, name]
                    _restore_setting(spark, name, _saved_settings.pop((spark, name)))


def _restore_setting(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


@cache
def _get_sibling_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    return spark.newSession()


def get_sibling_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session with the SparkContext and current SQL config of ``spark``, overridden by ``settings``."""
    sibling = _get_sibling_session(spark, frozenset(settings.items()))
    target_conf = spark.conf.getAll | dict(settings)
    current_conf = sibling.conf.getAll
    for name in target_conf.keys() | current_conf.keys():
        is_spark_setting = name.startswith("spark.") and not name.startswith(
            "spark.tastegrid."
        )
        if target_conf.get(name) != current_conf.get(name) and (
            not is_spark_setting or spark.conf.isModifiable(name)
        ):
            _restore_setting(sibling, name, target_conf.get(name))
    return sibling


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to a sibling session through a union with an empty DataFrame, which the optimizer removes."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).alias(name) for name in df.columns))
        .union(df)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per iteration, without running a job."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def make_temp_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name. No column of ``df`` starts with it, so it is also safe as a prefix."""
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Sequence[Argument],
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
