"""Helpers for comparing a query's result against its reference SQL, run in DuckDB."""

import importlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from sortyard.plans.catalogue import QUERIES
from tests.support.rows import collect_tuples

# A query's reference SQL is the constant with its upper-cased name in the sibling ``*_sql`` module.
REFERENCE_SQL: dict[str, str] = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, sql: str, data_dir: Path | str) -> None:
    """Assert that ``result`` has the same columns and rows as ``sql``, ignoring row order."""
    reference = run_sql(sql, data_dir)
    assert result.column_names == reference.column_names
    actual = _rounded_row_counts(result)
    expected = _rounded_row_counts(reference)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def _rounded_row_counts(table: pa.Table) -> Counter:
    return Counter(
        tuple(round(value, 12) if isinstance(value, float) else value for value in row)
        for row in collect_tuples(table)
    )
