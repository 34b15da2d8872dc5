"""Tests for mixing sources to their target sizes using full epochs and weighted sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastegrid.llm.mixing import Mixture, mix_sources, plan_mix, cyclic_source_weights
from tastegrid.plans.sizing import BROADCAST_ROWS
from tastegrid.session import scoped_settings, create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    make_edge_case_documents,
    make_random_text,
)

SCHEMA = "doc_id bigint, text string, source string"


def weights(spark, *rows):
    return create_local_df(spark, rows, "source string, weight double")


def redistribute_capped_shares(sizes, shares):
    """Cap each source's target at three epochs and redistribute the excess until no source exceeds the cap."""
    capped_targets = {}
    while True:
        uncapped_shares = {
            source: share
            for source, share in shares.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * share / sum(uncapped_shares.values())
            for source, share in uncapped_shares.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "b", "é", "𝒜", "ｚ", None], [1, 60, 8, 6, 10, 3, 12], k=900
    )
    return create_local_df(
        spark,
        [
            (n, make_random_text(n, rng.randint(0, 40)), source)
            for n, source in enumerate(sources)
        ],
        SCHEMA,
    )


def test_plan_redistributes_capped_shares_and_meets_targets(docs):
    plan = plan_mix(docs, Mixture(cyclic_source_weights(docs, (5, 2, 1))))
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = redistribute_capped_shares(
        sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, "ｚ": 2, "𝒜": 1, None: 5}
    )
    assert targets["Z"] == 3 * sizes["Z"]
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            targets[source], abs=20
        )
        epochs = targets[source] // sizes[source]
        assert {row.copies for row in rows if row.size} <= {epochs, min(epochs + 1, 3)}
    assert_native_plan(plan)


def test_mix_matches_plan_after_repartitioning_without_broadcasts(spark, docs):
    config = Mixture(cyclic_source_weights(docs, (5, 2, 1)))
    expected_copies = {
        row.doc_id: row.copies
        for row in plan_mix(docs, config).filter("copies > 0").collect()
    }
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", BROADCAST_ROWS.setting: "1"}
    ):
        assert (
            Counter(
                row.doc_id for row in mix_sources(docs.repartition(4), config).collect()
            )
            == expected_copies
        )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    config = Mixture(
        weights(spark, ("web", 1.0)), share=0.05, quality=1 + 2 * (col("doc_id") % 2)
    )
    sample_counts = dict(
        plan_mix(docs, config).groupBy(col("doc_id") % 2).agg(F.sum("copies")).collect()
    )
    assert sum(sample_counts.values()) == 2000 and sample_counts[1] / sample_counts[
        0
    ] == pytest.approx(2.93, rel=0.15)


def test_excludes_sources_without_a_valid_weight(spark, docs):
    source_weights = weights(
        spark,
        ("b", 0.5),
        ("b", 0.5),
        ("a", None),
        ("Z", float("nan")),
        ("é", -1.0),
        ("absent", 9.0),
    )
    plan = plan_mix(docs, Mixture(source_weights, quality=lit(None)))
    assert collect_sorted_rows(
        plan.filter("copies > 0").select("source", "copies").distinct()
    ) == [("b", 3)]


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    config = Mixture(cyclic_source_weights(docs, (1,)))
    plan = plan_mix(docs, config).collect()
    assert len(plan) == 11 and all(row.copies == 0 for row in plan if row.size == 0)
    mixed = mix_sources(docs, config)
    assert mixed.columns == docs.columns
    assert (
        len(assert_extra_columns_preserved(mixed))
        == sum(row.copies for row in plan)
        >= 16
    )

    empty_docs = create_local_df(spark, [], SCHEMA)
    assert not mix_sources(
        empty_docs, Mixture(cyclic_source_weights(empty_docs, (1,)))
    ).collect()
