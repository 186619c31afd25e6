"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallylake.sources.warehouse import Warehouse


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `source_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(sql))


def count_rows_written(warehouse: Warehouse, job: Callable[[], object]) -> int:
    """Run `job` and return the total row count of the Parquet files it adds to the warehouse."""
    root = Path(warehouse.silver.location.removeprefix("file:")).parent
    existing = set(root.rglob("*.parquet"))
    job()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(root.rglob("*.parquet")) - existing
    )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared to 12 digits; all other columns must match exactly.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    columns = sorted(actual.column_names, key=lambda name: name in float_columns)
    sort_keys = [(name, "ascending") for name in columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in columns:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{name} differs: {actual.slice(row_index, 1).to_pylist()}"
                f" is not {expected.slice(row_index, 1).to_pylist()}"
            )
