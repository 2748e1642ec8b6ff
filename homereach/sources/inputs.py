"""Readers for the raw inputs, from a directory of Parquet tables or from the publishers' files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Inputs with a fixed schema. The schemas of the three current sources are inferred from the files.
DECLARED_SCHEMAS = {
    "source_files": (
        "file_id bigint, source_name string, data_year int, file_name string, "
        "received_at timestamp_ntz, content string"
    ),
    "income_responses": (
        "response_id bigint, data_year int, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "home_value_updates": (
        "update_id bigint, regionname string, month_end date, home_value string, "
        "published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rent_revisions": (
        "revision_id bigint, published_at timestamp_ntz, fips string, stusps string, "
        "countyname string, hud_area_name string, fmr_1 string, fmr_2 string, fmr_3 string"
    ),
    "zip_requests": "request_id bigint, requested_at timestamp_ntz, zip_code string",
    "top_requests": (
        "request_id bigint, requested_at timestamp_ntz, state_name string, top_n string"
    ),
}

_HTTP_OK = 200


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_release_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV release of home values or rents, with every column as a string.

    A mismatched header or a line with extra fields raises an error rather than silently
    mislabelling a month. A quoted line break leaves a line with an odd number of quotes. A first
    pass finds the files that have one; only those are read in multiline mode, so the rest can
    still be split across tasks.
    """
    file_path = F.col("_metadata.file_path")
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_lines = spark.read.text(path).filter(quote_count % 2 == 1)
    multiline_files = [
        row[0] for row in unbalanced_lines.select(file_path).distinct().collect()
    ]

    dialect = {"header": True, "escape": '"', "enforceSchema": False}
    schema = spark.read.csv(path, multiLine=bool(multiline_files), **dialect).schema

    def read_files(multiline: bool) -> DataFrame:
        df = spark.read.csv(
            path, schema, maxColumns=len(schema), multiLine=multiline, **dialect
        )
        return df.filter(file_path.isin(multiline_files) == multiline)

    return (
        read_files(False).union(read_files(True))
        if multiline_files
        else read_files(False)
    )


def read_delivered_files(
    spark: SparkSession, path: str, source_name: str, data_year: int | None
) -> DataFrame:
    """Read a directory of CSV files, each with its own header, into the ``source_files`` schema."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(source_name).alias("source_name"),
        F.lit(data_year).cast("int").alias("data_year"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("content"),
    )


def read_saved_responses(
    spark: SparkSession, path: str, data_year: int | None
) -> DataFrame:
    """Read a directory of income API JSON responses into the ``income_responses`` schema."""
    return read_delivered_files(spark, path, "income", data_year).select(
        F.col("file_id").alias("response_id"),
        "data_year",
        F.col("received_at").alias("fetched_at"),
        F.lit(_HTTP_OK).alias("http_status"),
        F.col("content").alias("body"),
    )
