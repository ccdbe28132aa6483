"""Helpers for comparing Spark results against SQL definitions run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wardlight.sources.catalog import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` with the tables of ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        # DuckDB's window aggregates are intermittently wrong when multithreaded on a busy machine.
        conn.execute("SET threads = 1")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors cannot reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in fields]
    ).combine_chunks()


def _find_mismatched_rows(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if actual.equals(expected):
        return np.array([], dtype=int)
    if not pa.types.is_floating(actual.type):
        return np.flatnonzero(
            [a != b for a, b in zip(actual.to_pylist(), expected.to_pylist())]
        )
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-12, equal_nan=True
    )
    return np.flatnonzero(
        ~is_close | (actual.is_null().to_numpy() != expected.is_null().to_numpy())
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatches = _find_mismatched_rows(actual[name], expected[name])
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()} instead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )
