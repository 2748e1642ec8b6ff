"""Parsing of delivered CSV files, using each file's own header.

Spark's CSV reader applies one header to all files in a read, which mislabels columns when files
differ in column order or in the months they contain. Here each file is loaded as one row: its
header is resolved to a short list of field positions, and its lines are repartitioned across the
cluster and parsed in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.text import normalize_text, stripped
from homereach.sources.cleaning import clean_home_columns, clean_rent_columns
from homereach.sources.inputs import read_input
from homereach.sources.layout import HOME_VALUE_COLUMNS, RENT_COLUMNS
from homereach.workspace import materialize

HOME_VALUES = "home_values"
RENTS = "rents"
REJECT_COLUMNS = ("file_id", "line_no", "reason", "line")

_QUOTED_FIELD_PATTERN = r'"[^"]*"(?:"[^"]*")*+'
# Matches a field and its trailing comma. Matching stops at the first field with malformed quoting.
_FIELD_PATTERN = rf'\G([^",]*|{_QUOTED_FIELD_PATTERN}),'
_HEADER_FIELD_PATTERN = rf"(\s*{_QUOTED_FIELD_PATTERN}\s*|[^,]*),"
# Matches enclosing quotes and escaped (doubled) quotes, capturing the second of each doubled pair.
_UNQUOTE_PATTERN = r'\A"|"\z|"(")'
_FIRST_LINE_PATTERN = r"\A\ufeff?([^\n]*)"
# Month columns in delivered files are named by date: four leading digits, then a dash anywhere.
_PERIOD_NAME_PATTERN = r"(?s)\A[0-9]{4}.*-"


@dataclass(frozen=True)
class DeliveredLines:
    """Parsed CSV files: one row per non-empty data line, or a single row for a rejected file."""

    lines: DataFrame

    @classmethod
    def split(cls, files: DataFrame) -> "DeliveredLines":
        """Validate each file's header and split the lines of valid files into fields."""
        return cls(_split_fields(_explode_lines(check_headers(files))))

    def materialized(self) -> "DeliveredLines":
        """Materialize the parsed lines so jobs that read several outputs only parse once."""
        return DeliveredLines(materialize(self.lines))

    def home_values(self) -> DataFrame:
        """Return the cleaned home value records, using the latest period in each file."""
        records = self._records(HOME_VALUES, [*HOME_VALUE_COLUMNS, "value"])
        return records.select(
            "file_id", "line_no", "data_year", "period", *clean_home_columns("value")
        )

    def rents(self) -> DataFrame:
        """Return the cleaned rent records."""
        records = self._records(RENTS, RENT_COLUMNS)
        return records.select("file_id", "line_no", "data_year", *clean_rent_columns())

    def rents_and_rejects(self) -> DataFrame:
        """Return rent records and rejects in one DataFrame, including ``received_at``."""
        lines = _with_named_fields(
            self.lines.filter(F.col("source_name") == RENTS), RENT_COLUMNS
        )
        return lines.select(
            *REJECT_COLUMNS, "data_year", "received_at", *clean_rent_columns()
        )

    def rejects(self) -> DataFrame:
        """Return rejected lines and files with reasons. ``line_no`` is null for a rejected file."""
        return self.lines.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)

    def _records(self, source_name: str, field_names: Sequence[str]) -> DataFrame:
        valid_lines = self.lines.filter(
            F.col("reason").isNull() & (F.col("source_name") == source_name)
        )
        return _with_named_fields(valid_lines, field_names)


def check_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``missing_columns``, ``newest_period`` and field positions."""
    source = F.col("source_name")
    names = F.col("_names")
    header = F.concat(F.regexp_extract("content", _FIRST_LINE_PATTERN, 1), F.lit(","))
    parsed_names = F.transform(
        F.regexp_extract_all(header, F.lit(_HEADER_FIELD_PATTERN)),
        lambda name: normalize_text(_unquote(stripped(name))),
    )
    required = F.when(source == HOME_VALUES, F.lit(list(HOME_VALUE_COLUMNS))).when(
        source == RENTS, F.lit(list(RENT_COLUMNS))
    )
    periods = F.filter(names, lambda name: name.rlike(_PERIOD_NAME_PATTERN))
    status = (
        F.when(F.col("_required").isNull(), "unknown_source")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when((source == HOME_VALUES) & F.col("newest_period").isNull(), "no_period")
        .otherwise("ok")
    )
    selected_names = F.array_compact(F.concat("_required", F.array("newest_period")))
    positions = F.transform(
        selected_names, lambda name: F.array_position(names, name).cast("int") - 1
    )
    return (
        files.withColumns(
            {"_names": F.coalesce(parsed_names, F.array()), "_required": required}
        )
        .withColumns(
            {
                "missing_columns": F.concat_ws(",", F.array_except("_required", names)),
                "newest_period": F.when(source == HOME_VALUES, F.array_max(periods)),
            }
        )
        .withColumns({"status": status, "width": F.size(names), "positions": positions})
        .drop("_names", "_required")
    )


def _explode_lines(validated_files: DataFrame) -> DataFrame:
    lines = F.when(F.col("status") == "ok", F.split("content", r"\r?\n"))
    exploded = validated_files.select(
        "file_id",
        "source_name",
        "data_year",
        "received_at",
        F.col("newest_period").alias("period"),
        "status",
        "width",
        "positions",
        F.posexplode_outer(lines).alias("line_index", "line"),
    )
    is_record = (F.col("line_index") > 0) & (F.col("line") != "")
    # File sizes can be heavily skewed, so rebalance the lines before the expensive parsing step.
    filtered = exploded.filter(is_record | F.col("line").isNull())
    return filtered.hint("rebalance", "file_id", "line_index")


def _split_fields(lines: DataFrame) -> DataFrame:
    """Validate each line and extract the ``fields`` its source requires, in declared order."""
    line = F.col("line")
    parsed_fields = F.col("found")
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.concat_ws(",", parsed_fields) != line, "broken_quoting")
        .when(F.size(parsed_fields) < F.col("width"), "too_few_fields")
        .when(F.size(parsed_fields) > F.col("width"), "too_many_fields")
    )
    required_fields = F.transform(
        "positions", lambda position: _unquote(F.get(parsed_fields, position))
    )
    # Use a generator so Spark evaluates these once instead of again in each downstream filter.
    parse_result = F.inline(
        F.array(F.struct(reason.alias("reason"), required_fields.alias("fields")))
    )
    all_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    validated_lines = lines.withColumn("found", all_fields).select("*", parse_result)
    return validated_lines.select(
        "file_id",
        "source_name",
        "data_year",
        "received_at",
        "period",
        (F.col("line_index") + 1).alias("line_no"),
        "reason",
        F.when(F.col("reason").isNotNull(), line).alias("line"),
        "fields",
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    is_quoted = field.startswith('"') & field.endswith('"')
    text = F.when(is_quoted, F.regexp_replace(field, _UNQUOTE_PATTERN, "$1")).otherwise(
        field
    )
    return F.when(~field.isin("", '""'), text)


def _with_named_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return lines.withColumns(
        {name: F.get("fields", index) for index, name in enumerate(field_names)}
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header status, missing columns and latest period of each delivered file."""
    validated_files = check_headers(read_input(spark, data_dir, "source_files"))
    return validated_files.select(
        "file_id", "source_name", "status", "missing_columns", "newest_period"
    )
