"""A short-circuiting cascade of rejection rules, ordered by rejections per unit cost, using only DataFrame functions.

A *measure* is a function that builds a column and resolves the measures it depends on through its argument. A
*rule* is a measure that is true for rows to reject; null does not reject. Each measure is computed once, at
the first rule that needs it, and only for rows that no earlier rule has rejected.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from tastegrid.llm.documents import with_struct_fields
from tastegrid.plans.lineage import checkpoint
from tastegrid.session import make_temp_column_name

Measure = Callable[["Measures"], Column]

SAMPLE_ROWS = 1000
# Timing differences below this are noise.
_MIN_SECONDS = 0.005


class Measures:
    """Adds each measure to ``rows`` on first use, computing it only where the current ``wanted`` predicate is true."""

    def __init__(
        self, df: DataFrame, precomputed: Mapping[Measure, Column] | None = None
    ) -> None:
        self.rows = df
        self.wanted = lit(True)
        self.known = dict(precomputed or {})
        self._prefix = make_temp_column_name(df, "measure_")
        self._names: list[str] = []

    def __call__(self, measure: Measure) -> Column:
        if measure not in self.known:
            self.known[measure] = self.keep(when(self.wanted, measure(self)))
        return self.known[measure]

    def keep(self, value: Column) -> Column:
        """Store a value in a temporary column so it can be reused without recomputation."""
        self._names.append(f"{self._prefix}{len(self._names)}")
        self.rows = self.rows.withColumn(self._names[-1], value)
        return col(self._names[-1])

    def finish(self, *results: Column) -> DataFrame:
        """Return the input rows with the named result columns added and the temporary columns dropped."""
        return with_struct_fields(self.rows, struct(*results)).drop(*self._names)


class Estimate(NamedTuple):
    """A rule's runtime (``seconds``) and standalone rejection rate (``rejects``), measured on a sample."""

    rule: Measure
    seconds: float
    rejects: float


def run_cascade(
    df: DataFrame, rules: Sequence[Measure], report: Sequence[Measure] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the name of the first rule to reject the row) and the measures in ``report``."""
    measures = Measures(df)
    report_cols = [measures(measure).alias(measure.__name__) for measure in report]
    rejected_by = lit(None).cast("string")
    for rule in rules:
        measures.wanted = rejected_by.isNull()
        rejected_by = measures.keep(
            coalesce(rejected_by, when(rule(measures), rule.__name__))
        )
    return measures.finish(
        *report_cols,
        rejected_by.alias("rejected_by"),
        rejected_by.isNull().alias("kept"),
    )


def plan_cascade(
    df: DataFrame,
    rules: Sequence[Measure],
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Estimate]:
    """Profile each rule on a sample of at most ``sample_rows`` rows and return the estimates in execution order.

    Measures in ``report`` are computed for all rows anyway, so they do not count towards a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(df.count(), 1))
    report_measures = Measures(df.sample(fraction, seed=0).limit(sample_rows))
    precomputed = {measure: report_measures(measure) for measure in report}
    sample = checkpoint(report_measures.rows)

    def profile_rules(
        selected: Sequence[Measure],
    ) -> tuple[list[frozenset[Measure]], float]:
        measures = Measures(sample, precomputed)
        predicates = [rule(measures) for rule in selected]
        query = measures.rows.select(array(*predicates))
        start_time = time.perf_counter()
        rows = query.collect()
        seconds = time.perf_counter() - start_time
        return [
            frozenset(rule for rule, hit in zip(selected, row[0], strict=True) if hit)
            for row in rows
        ], seconds

    rejections = profile_rules(rules)[0]
    baseline_seconds = profile_rules([])[1]
    costs = {
        rule: max(profile_rules([rule])[1] - baseline_seconds, _MIN_SECONDS)
        for rule in rules
    }
    rejection_rates = {
        rule: sum(rule in failed for failed in rejections) / max(len(rejections), 1)
        for rule in rules
    }
    return [
        Estimate(rule, costs[rule], rejection_rates[rule])
        for rule in order_rules(costs, rejections)
    ]


def order_rules(
    costs: Mapping[Measure, float], rejections: Sequence[frozenset[Measure]]
) -> list[Measure]:
    """Order rules greedily by remaining rows rejected per unit cost, breaking ties by lower cost.

    ``rejections`` holds, for each sampled row, the rules that reject it.
    """
    ordered, remaining = [], list(costs)
    while remaining:
        best = max(
            remaining,
            key=lambda rule: (
                sum(rule in row for row in rejections) / costs[rule],
                -costs[rule],
            ),
        )
        remaining.remove(best)
        ordered.append(best)
        rejections = [row for row in rejections if best not in row]
    return ordered
