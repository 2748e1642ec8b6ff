"""Export query results as CSV and JSON files for downstream systems."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach import files
from homereach.functions.text import WHITE_SPACE
from homereach.serving.view import ANSWER_COLUMNS, select_answer_columns
from homereach.store.csv import csv_writer

log = logging.getLogger(__name__)

TOP_LIST_FILE = "top_{count}_affordable_zips_{state}.csv"

RECORD_SCHEMA = (
    "zip string, city string, state_name string, median_home_value double, fmr_1br double, "
    "fmr_2br double, fmr_3br double, median_household_income double, "
    "affordability_index double, tier_description string"
)

_UNSAFE_FILENAME_CHARS = re.compile(r"[^\w ,.'-]")


def export_top_list(
    top_list: DataFrame, state: str, count: int, output_dir: str
) -> str | None:
    """Write a state's top-N list to a single CSV file in rank order and return its path.

    If the list is empty, write nothing and return ``None``. ``top_list`` is evaluated twice.
    """
    if top_list.isEmpty():
        log.info("No ZIPs to export for %r", state)
        return None
    safe_state = _UNSAFE_FILENAME_CHARS.sub("_", state.strip(WHITE_SPACE).lower())
    path = f"{output_dir}/{TOP_LIST_FILE.format(count=count, state=safe_state)}"
    sorted_rows = (
        top_list.coalesce(1).sortWithinPartitions("position").select(*ANSWER_COLUMNS)
    )
    files.save_as_single_file(top_list.sparkSession, csv_writer(sorted_rows), path)
    log.info("Exported the top list to %s", path)
    return path


def export_records(view: DataFrame, output_dir: str) -> str:
    """Write the view as JSON Lines, including null fields, and return the output path.

    Files are written to a subdirectory of ``output_dir``, overwriting the previous export.
    """
    path = f"{output_dir}/zip_affordability_records"
    select_answer_columns(view).write.json(
        path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )
    return path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported records using `RECORD_SCHEMA`, adding the JSON key count as ``member_count``."""
    return spark.read.text(path).select(
        F.inline(F.array(F.from_json("value", RECORD_SCHEMA, {"mode": "FAILFAST"}))),
        F.size(F.json_object_keys("value")).alias("member_count"),
    )
