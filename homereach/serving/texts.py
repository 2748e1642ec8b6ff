"""Render query results as human-readable text."""

from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.numbers import with_fewest_decimals, with_two_decimals
from homereach.functions.text import stripped
from homereach.model.tables import load_current_tables
from homereach.serving.top_lists import answer_top_requests
from homereach.serving.view import view_rows, build_zip_answers
from homereach.sources.feeds import load_distinct_top_requests

# Templates for ZIP reports and top-N lists. Placeholders are column names.
REPORT_TEMPLATE = """\
Affordability metrics for zip code {zip}:
City: {city}
State: {state_name}
Median Home Value: ${median_home_value}
FMR 1BR: ${fmr_1br}
FMR 2BR: ${fmr_2br}
FMR 3BR: ${fmr_3br}
Median Household Income: ${median_household_income}
Affordability Index: {affordability_index}
Affordability Description: {tier_description}"""
LIST_LINE_TEMPLATE = (
    "Zip Code: {zip}, City: {city}, Affordability Index: {affordability_index}"
)
LIST_HEADING_TEMPLATE = "Top {top_n} affordable zip codes in {state}:"
EMPTY_LIST_TEMPLATE = "Failed to retrieve top affordable zip codes for state {state}."
MISSING = "None"

_COLUMN_FORMATTERS = {
    "median_home_value": with_two_decimals,
    "affordability_index": with_two_decimals,
    "fmr_1br": with_fewest_decimals,
    "fmr_2br": with_fewest_decimals,
    "fmr_3br": with_fewest_decimals,
    "median_household_income": with_fewest_decimals,
    "top_n": lambda digits: F.ltrim(digits, F.lit("0")),
    "state": stripped,
}


def render_template(template: str) -> Column:
    """Build a string column that replaces the template's placeholders with formatted row values."""
    parts = []
    for literal_text, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field:
            formatted = (
                _COLUMN_FORMATTERS[field](F.col(field))
                if field in _COLUMN_FORMATTERS
                else F.col(field)
            )
            parts.append(F.coalesce(formatted, F.lit(MISSING)))
    return F.concat(*parts)


def zip_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report and one-line summary for every scored ZIP."""
    return build_zip_answers(load_current_tables(spark, data_dir)).select(
        "zip",
        render_template(REPORT_TEMPLATE).alias("report"),
        render_template(LIST_LINE_TEMPLATE).alias("list_line"),
    )


def render_top_lists(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Render top-N lists as ``(request_id, position, line)`` rows for deduplicated requests.

    Each list has a heading at position 0, followed by the ranked entries. A request with no
    results gets only a failure message.
    """
    raw_requests = requests.withColumn("state", F.col("state_name"))
    answers = answer_top_requests(raw_requests, view, echo=["state", "top_n"])
    position = F.col("position")
    heading = F.when(position == 0, render_template(EMPTY_LIST_TEMPLATE)).when(
        position == 1, render_template(LIST_HEADING_TEMPLATE)
    )
    lines = F.array(
        F.struct(F.lit(0).alias("position"), heading.alias("line")),
        F.struct(
            position,
            F.when(position > 0, render_template(LIST_LINE_TEMPLATE)).alias("line"),
        ),
    )
    return answers.select("request_id", F.inline(lines)).dropna(subset=["line"])


def top_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the text response to every logged request for a state's top-N list."""
    requests = load_distinct_top_requests(spark, data_dir)
    return render_top_lists(requests, view_rows(load_current_tables(spark, data_dir)))
