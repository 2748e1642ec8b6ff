"""Helpers for building test inputs. All data is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homereach.sources.inputs import DECLARED_SCHEMAS

# Deliberately malformed and edge-case values.
_EDGE_CASE_AMOUNTS = (
    "0",
    "-0",
    "-1200",
    "0.125",
    "1e-3",
    "1e999",
    "750\u3000",
    "1.2.3",
    "",
    "0x10",
)
_EDGE_CASE_TEXTS = (
    " ",
    "NA",
    "#1",
    'a "b", \\c',
    "two\r\nlines",
    "\U0001f3e0",
    "～",
    "Ünïcode",
)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(DECLARED_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate_expression(
    spark: SparkSession, expression: Column, values, dtype: str = "string"
) -> list:
    """Evaluate ``expression`` for each value, supplied as column ``x``."""
    input_df = create_df(spark, f"x {dtype}", [(value,) for value in values])
    # Coalescing to one partition preserves row order and prevents constant folding.
    return [row[0] for row in input_df.coalesce(1).select(expression).collect()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_dirty_copy(data_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the inputs, adding exact duplicates and duplicate keys with malformed or null values."""
    rng = random.Random(seed)
    corruptible_columns = {
        "home_values": None,
        "county_rents": None,
        "county_income": ["b19013_001e", "name"],
        "home_value_updates": ["regionname", "home_value"],
        "rent_revisions": ["fips", "hud_area_name", "countyname", "fmr_1", "fmr_2"],
        "zip_requests": ["zip_code"],
        "top_requests": ["state_name", "top_n"],
    }
    for name in ("source_files", "income_responses", *corruptible_columns):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in corruptible_columns:
            string_columns = [
                field.name for field in table.schema if field.type == pa.string()
            ]
            id_column = table.column_names[0]
            for new_id, row in enumerate(rng.sample(rows, len(rows) // 4), start=1):
                id_override = {id_column: new_id} if id_column.endswith("_id") else {}
                rows += [
                    row,
                    row
                    | id_override
                    | _generate_dirty_values(
                        corruptible_columns[name] or string_columns, rng
                    ),
                ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_dirty_values(
    columns: list[str], rng: random.Random
) -> dict[str, str | None]:
    def sample_dirty_value(column: str) -> str | None:
        is_amount = column.startswith(
            ("m_", "fmr", "fips", "b19013", "home_value", "top_n")
        )
        return rng.choice(
            [None, None, *(_EDGE_CASE_AMOUNTS if is_amount else _EDGE_CASE_TEXTS)]
        )

    return {
        column: sample_dirty_value(column) for column in columns if rng.random() < 0.25
    }
