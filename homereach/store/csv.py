"""CSV reader and writer configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Use standard quoting and disable the whitespace trimming that Spark's writer does by default.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header. Nulls become empty fields; empty strings become ``""``."""
    return df.write.format("csv").options(**_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by `csv_writer`, failing on a mismatched header or a malformed row."""
    # Spark reads both quoted and unquoted empty fields as null unless nullValue is overridden.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_DIALECT).csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_sentinel,
    )
