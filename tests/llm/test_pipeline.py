"""Tests for each corpus pipeline stage on synthetic documents, edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tastegrid.session import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_random_text,
)

SCHEMA = "doc_id bigint, text string, source string"
LEAKED_TEXT = make_random_text(7000, 15)
TOXIC = set(range(0, 40))
COPIES = set(range(200, 230))
LEAKS = set(range(40, 50))


def make_document_text(doc_id):
    # "zorble" is a made-up stand-in for a slur.
    suffix = (
        "zorble zorble" if doc_id in TOXIC else LEAKED_TEXT if doc_id in LEAKS else ""
    )
    return (
        make_random_text(5100, 60).upper()
        if doc_id in COPIES
        else f"{make_random_text(5000 + doc_id, 60)} {suffix}"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (
            [(n, make_document_text(n), "abc"[n % 3]) for n in range(230)],
            SCHEMA,
        ),
        "labels": (
            [(n, int(n in TOXIC)) for n in range(10, 230)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, LEAKED_TEXT)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_filter_stages_remove_exactly_the_expected_documents(spark, folder):
    docs, remaining_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        range(230)
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (TOXIC, COPIES, LEAKS), strict=False
    ):
        docs, remaining_ids = (
            stage(spark, docs, folder).checkpoint(),
            remaining_ids - dropped_ids,
        )
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)


def test_end_to_end_run_mixes_and_shards_clean_documents(spark, folder, tmp_path):
    corpus_pipeline.main([folder, f"{tmp_path}/shards"])
    result = spark.read.parquet(f"{tmp_path}/shards")
    rows = result.collect()
    assert result.columns == ["doc_id", "text", "source", "slot", "shard"]
    assert all(
        row.text == make_document_text(row.doc_id) and row.doc_id in range(50, 200)
        for row in rows
    )
    assert Counter(row.source for row in rows) == pytest.approx(
        {"a": 93.75, "b": 37.5, "c": 18.75}, abs=0.5
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) and {
        row.shard for row in rows
    } <= set(range(16))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_edge_cases_and_empty_input(spark, folder, name, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns + (
        ["shard", "slot"] if name == "sharding" else []
    )
    assert len(assert_extra_columns_preserved(result)) in {
        "near_dedup": [6],
        "mixing": [16, 17],
    }.get(name, [11])
    assert not stage(spark, create_local_df(spark, [], SCHEMA), folder).collect()
