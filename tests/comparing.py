"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logweir.sources.archive import TABLES


def run_sql(archive_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(archive_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def to_normalized_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as hashable tuples, with naive UTC timestamps and floats rounded to 12 significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates."""
    actual_counts = Counter(to_normalized_rows(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else to_normalized_rows(expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(
    actual: DataFrame, archive_dir: str, query: str, allow_empty: bool = False
) -> None:
    expected = run_sql(archive_dir, query)
    assert allow_empty or len(
        expected
    ), "no rows are expected, so the comparison would prove nothing"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
