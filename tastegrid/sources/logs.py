"""Parser for the console logs of training runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    get,
    isnotnull,
    lit,
    min_by,
    regexp_substr,
    split,
)

from tastegrid.plans.lineage import with_pinned_columns

# A report is anchored to the end of the line and may have any prefix. Older logs omit the DeltaDelta field.
_NUMBER_PATTERN = (
    r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:E[+-]?[0-9]+)?|Infinity|NaN)"
)
REPORT_PATTERN = rf"Iteration\([0-9]{{1,9}}\) Cost: {_NUMBER_PATTERN} Delta: {_NUMBER_PATTERN}(?: DeltaDelta: {_NUMBER_PATTERN})?\z"


def parse_reports(log_lines_df: DataFrame) -> DataFrame:
    """Return one row per ``log_name`` and ``iteration`` with the logged ``cost``, ``delta`` and ``delta_change``.

    Reports for the same iteration are deduplicated by keeping the one with the smallest ``line_no``.
    """
    tokens = split(regexp_substr("line", lit(REPORT_PATTERN)), " ")
    reports_df = with_pinned_columns(
        log_lines_df.withColumn("words", tokens), "words"
    ).filter(isnotnull("words"))
    iteration = (
        btrim(get("words", 0), lit("Iteration()")).cast("int").alias("iteration")
    )
    metric_aggs = [
        min_by(get("words", index).cast("double"), "line_no").alias(name)
        for name, index in (("cost", 2), ("delta", 4), ("delta_change", 6))
    ]
    return reports_df.groupBy("log_name", iteration).agg(*metric_aggs)
