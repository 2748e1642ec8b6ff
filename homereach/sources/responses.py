"""Saved answers of the income service: JSON arrays of rows, the first of which is the header."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.sources.cleaning import clean_income_columns
from homereach.sources.layout import INCOME_COLUMNS
from homereach.workspace import materialize

# The service's own header names, in the order of INCOME_COLUMNS. Their case matters.
HEADER_NAMES = ("NAME", "B19013_001E", "state", "county")

_MIN_HTTP_ERROR_STATUS = 400
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


@dataclass(frozen=True)
class ResponseRows:
    """The outcome of decoding responses: a row per data row, or one for a rejected response."""

    rows: DataFrame

    @classmethod
    def decode(cls, responses: DataFrame) -> "ResponseRows":
        """Check each response and read the rows of the sound ones by their own header."""
        return cls(_explode_rows(_validate_responses(responses)))

    def materialized(self) -> "ResponseRows":
        """Decode once, for jobs that read more than one of the results."""
        return ResponseRows(materialize(self.rows))

    def raw(self) -> DataFrame:
        """The accepted rows with their cells untouched."""
        accepted = self.rows.filter(F.col("reason").isNull())
        return accepted.select("response_id", "row_no", "data_year", *INCOME_COLUMNS)

    def income(self) -> DataFrame:
        """The accepted rows, cleaned, with their ``data_year``."""
        return self.raw().select("data_year", *clean_income_columns())

    def rejects(self) -> DataFrame:
        """What was set aside and why. A rejected response has no ``row_no``."""
        rejected = self.rows.filter(F.col("reason").isNotNull())
        return rejected.select("response_id", "row_no", "reason")


def _validate_responses(responses: DataFrame) -> DataFrame:
    # from_json() ignores whatever follows the first value. So the body goes into a list, where the
    # very next value must be a mark that no body can know.
    mark = f"end_{uuid.uuid4().hex}"
    enveloped = F.concat(F.lit(f'{{"{mark}":['), "body", F.lit(f',[["{mark}"]]]}}'))
    layout = f"{mark} array<array<array<string>>>, unparsed string"
    parsed = F.from_json(enveloped, layout, _STRICT_JSON_OPTIONS)
    rows = F.get(mark, 0)
    malformed = (
        F.col("unparsed").isNotNull()
        | ~F.get(mark, 1).eqNullSafe(F.array(F.array(F.lit(mark))))
        | rows.isNull()
        | F.exists(rows, lambda row: row.isNull())
    )
    header = F.coalesce(F.get(rows, 0), F.array())
    positions = [
        F.array_position(header, name).cast("int") - 1 for name in HEADER_NAMES
    ]
    reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= _MIN_HTTP_ERROR_STATUS, "error_status")
        .when(malformed, "malformed_body")
        .when(F.least(*positions) < 0, "missing_columns")
    )
    # As a generator's output the body is parsed once, not again for each use.
    return responses.select("*", F.inline(F.array(parsed))).select(
        "response_id",
        "data_year",
        rows.alias("rows"),
        reason.alias("reason"),
        F.size(header).alias("width"),
        F.array(*positions).alias("positions"),
    )


def _explode_rows(checked: DataFrame) -> DataFrame:
    accepted_rows = F.when(F.col("reason").isNull(), F.col("rows"))
    wrong_length = F.when(F.size("cells") != F.col("width"), "wrong_length")
    cells = [
        F.get("cells", F.get("positions", slot)).alias(name)
        for slot, name in enumerate(INCOME_COLUMNS)
    ]
    return (
        checked.select("*", F.posexplode_outer(accepted_rows).alias("row_no", "cells"))
        .filter(~F.col("row_no").eqNullSafe(0))
        .select(
            "response_id",
            "row_no",
            "data_year",
            F.coalesce("reason", wrong_length).alias("reason"),
            *cells,
        )
        # One response can dwarf the others, so its rows are dealt out before they are cleaned.
        .hint("rebalance", "response_id", "row_no")
    )
