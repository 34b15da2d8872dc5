"""Helpers for comparing results regardless of row order, with a tolerance for floating-point columns."""

import glob
import os
from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                glob.glob(f"{path}/*.parquet") if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. Also check types if ``expected`` is an Arrow table."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        assert actual.column_names == list(expected.columns)
        expected = pa.table(
            {
                field.name: pa.array(expected[field.name], field.type)
                for field in actual.schema
            }
        )
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), f"{field.name} differs"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _describe_field(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )
