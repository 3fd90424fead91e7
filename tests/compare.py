"""Compare a query's rows with those of its SQL statement, as DuckDB computes them."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carbontally.schemas import TABLES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_type(kind: pa.DataType) -> object:
    if pa.types.is_list(kind):
        return [_normalize_type(kind.value_type)]
    if pa.types.is_struct(kind):
        return {field.name: _normalize_type(field.type) for field in kind}
    return str(kind)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.values()), list(right.values()))
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort by the exact columns, which hold every key."""
    exact = [
        field
        for field in table.schema
        if field.type != pa.float64() and not pa.types.is_nested(field.type)
    ]
    return table.sort_by([(field.name, "ascending") for field in exact]).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows, in any order of rows; doubles may differ in their last digits."""
    columns = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} != {columns[1]}"
    differing = [
        pair
        for pair in zip(_sort_rows(actual), _sort_rows(expected))
        if not _values_match(*pair)
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows: {differing[:1]}"
    assert (
        not differing
    ), f"{len(differing)} rows differ, the first (actual, expected): {differing[0]}"


def assert_matches_sql(rows: DataFrame, statement: str, data_dir: str | Path) -> None:
    assert_same_rows(rows.toArrow(), run_sql(statement, data_dir))
