"""Small synthetic corpora and shared helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.session import create_local_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "words word start document result found pieces listed draw origin quota copy size key salt hot_key group member "
    "seat_group seat_shard measure_0 fingerprint label score terms spans count rank Window"
).split() + ["odd.name"]


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts with different seeds have no word sequence in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghkmnprstuvw", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{'x' * (position % 7)}{words[position]}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and a duplicate row, id and text."""
    return [
        (1, make_random_text(1, 80), "web"),
        (1, make_random_text(1, 80), "web"),
        (1, make_random_text(2, 70), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\n", "books"),
        (None, make_random_text(3, 60), None),
        (None, None, None),
        (5, make_random_text(4, 60_000), "books"),
        (6, make_random_text(1, 80), "books"),
        (7, "É" * 100_000, "web"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows, with extra columns whose names collide with the operators' own."""
    docs = create_local_df(
        spark, make_edge_case_rows(), "doc_id bigint, text string, source string"
    )
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def assert_extra_columns_preserved(
    result: DataFrame, replaced: Iterable[str] = ()
) -> list:
    """Assert that each conflicting column not in ``replaced`` appears once and is unchanged, and return the rows."""
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )
    return rows


def tokenize_normalised(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_native_plan(result: DataFrame) -> None:
    """Assert that the physical plan has no Python operators, cross joins or nested loop joins."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
