"""Helpers for comparing job output with DuckDB reference queries over the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INPUTS = (
    "home_values",
    "county_rents",
    "county_income",
    "source_files",
    "income_responses",
    "home_value_updates",
    "rent_revisions",
    "zip_requests",
    "top_requests",
)


def run_sql(data_dir: str, query: str, **named_dfs: DataFrame) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any named DataFrames."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        for name, df in named_dfs.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the query result.

    Row order is ignored, and floating-point values are compared with a tolerance for rounding.
    """
    actual, expected = result_df.toArrow(), run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                1e-13,
                equal_nan=True,
            )
        else:
            matches &= actual_col.is_null().to_numpy() | (
                actual_col.to_numpy() == expected_col.to_numpy()
            )
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows: got {actual.take(mismatches[:2]).to_pylist()}, "
            f"expected {expected.take(mismatches[:2]).to_pylist()}"
        )
