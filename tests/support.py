"""Helpers for running reference SQL on a directory of tables with DuckDB and comparing results."""

from __future__ import annotations

import math
import os
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sharechatter.plans import (
    authors_sql,
    collection_sql,
    exchange_sql,
    live_sql,
    scoring_sql,
    shares_sql,
    streams_sql,
    warehouse_sql,
)
from sharechatter.plans.catalog import QUERIES
from sharechatter.sources.datasets import INPUT_TABLES, table_path

_SQL_MODULES = (
    collection_sql,
    scoring_sql,
    live_sql,
    warehouse_sql,
    exchange_sql,
    streams_sql,
    shares_sql,
    authors_sql,
)

# Reference SQL keyed by query name, for the queries that define it.
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in _SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in selected_df.toArrow().to_pylist()),
        key=_nulls_first_key,
    )


def collect_sorted_values(df: DataFrame, column: str) -> list[Any]:
    return [value for (value,) in collect_sorted_rows(df, column)]


def _nulls_first_key(row: tuple | list) -> list:
    return [
        (
            value is not None,
            _nulls_first_key(value) if isinstance(value, list) else value,
        )
        for value in row
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    non_float_indices = [
        index
        for index, column in enumerate(table.columns)
        if not pa.types.is_floating(column.type)
    ]
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: (
            _nulls_first_key([row[index] for index in non_float_indices]),
            str(row),
        ),
    )


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
