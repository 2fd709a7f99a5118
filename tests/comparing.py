"""Helpers for comparing a job's output with the result of a DuckDB query."""

import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in rows.collect()]


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, rounding doubles to ten significant digits and treating NaNs as equal."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} is not {_get_column_types(expected)}"
    actual_rows = bag(table)
    expected_rows = bag(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {format_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.timestamp()
    if column == "cell_text" and value and value[0] in "[{":
        return json.dumps(json.loads(value), sort_keys=True)
    return tuple(value) if isinstance(value, list) else value
