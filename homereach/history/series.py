"""Monthly home value time series, with one row per ZIP.

Storing a series as an array shuffles one row instead of dozens and makes a twelve-month lag an
array lookup instead of a sorted window. The array length depends on the date range, not on the
data volume.
"""

import calendar
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.codes import normalize_zip
from homereach.functions.literals import constant_array
from homereach.functions.numbers import number
from homereach.functions.text import normalize_text
from homereach.model.tables import Table
from homereach.sources.inputs import read_input
from homereach.sources.layout import get_period_columns, select_string_columns
from homereach.store.catalog import Store
from homereach.store.partitioned import PartitionedTable
from homereach.workspace import get_shuffle_partitions

# The last three columns track each value's lineage so that later updates can be merged in.
VALUE_HISTORY = Table(
    "home_value_history",
    "zip string, month_end date, home_value double, "
    "in_release boolean, published_at timestamp_ntz, update_id bigint",
    ("zip", "month_end"),
    partitions=("month_end",),
)


@dataclass(frozen=True)
class MonthlySeries:
    """One row per ``zip``, with its ``state`` and a ``values`` array aligned with ``months``.

    ``published`` holds the months that have a column in the source. Missing values in the array
    are null.
    """

    rows: DataFrame
    months: list[date]
    published: frozenset[date]

    @classmethod
    def from_wide(
        cls, raw_df: DataFrame, only: Collection[date] | None = None
    ) -> "MonthlySeries":
        """Build a series from the wide source with exactly one array element per calendar month.

        ``only`` restricts which dates are read. If a month has several date columns, the last is
        used. Duplicate rows for a ZIP are merged by taking the maximum value for each month.
        """
        period_columns = get_period_columns(raw_df)
        selected_dates = [day for day in period_columns if only is None or day in only]
        months = _calendar_months([*period_columns, *selected_dates])
        return cls._read(
            raw_df,
            {day: period_columns[day] for day in selected_dates if day in months},
            months,
        )

    @classmethod
    def of_every_date(cls, raw_df: DataFrame) -> "MonthlySeries":
        """Build a series with one element per date column, without calendar alignment."""
        period_columns = get_period_columns(raw_df)
        return cls._read(raw_df, period_columns, list(period_columns))

    @classmethod
    def _read(
        cls, raw_df: DataFrame, period_columns: dict[date, str], months: list[date]
    ) -> "MonthlySeries":
        string_df = select_string_columns(
            raw_df, ["regionname", "state", *period_columns.values()], "home_values"
        )
        parsed_df = string_df.select(
            normalize_zip("regionname").alias("zip"),
            normalize_text("state").alias("state"),
            # Parse in one array transform; per-column codegen would exceed the JVM's compile limit.
            F.transform(F.array(*period_columns.values()), number).alias("amounts"),
        )
        max_exprs = {
            day: f"max(amounts[{index}])" for index, day in enumerate(period_columns)
        }
        month_exprs = (max_exprs.get(day, "double(NULL)") for day in months)
        series_df = parsed_df.groupBy("zip").agg(
            F.min("state").alias("state"),
            F.expr(f"array({', '.join(month_exprs)})").alias("values"),
        )
        return cls(series_df.dropna(subset=["zip"]), months, frozenset(period_columns))

    @classmethod
    def current(cls, spark: SparkSession, data_dir: str) -> "MonthlySeries":
        """Load the series from the current release."""
        return cls.from_wide(read_input(spark, data_dir, "home_values"))

    def month_at(self, slot: Column | str) -> Column:
        """Return the month for an index into the ``values`` array."""
        return F.get(constant_array(self.months, "date"), slot)

    def per_slot(self, template: str) -> Column:
        """Build an array of one SQL expression per month, replacing ``{slot}`` with its index."""
        month_exprs = (template.format(slot=slot) for slot in range(len(self.months)))
        return F.expr(f"array({', '.join(month_exprs)})")

    def exploded(
        self, series_df: DataFrame | None = None, name: str = "home_value"
    ) -> DataFrame:
        """Explode the series into one row per non-null value, with its ``slot`` and ``month_end``.

        ``series_df`` can be the series joined to other columns; it is cheaper to join first.
        """
        series_df = self.rows if series_df is None else series_df
        exploded_df = series_df.select("*", F.posexplode("values").alias("slot", name))
        return exploded_df.filter(F.col(name).isNotNull()).withColumn(
            "month_end", self.month_at("slot")
        )


def _calendar_months(dates: Iterable[date]) -> list[date]:
    """Return one date per month in the input range: its last input date, or else the month end."""
    date_by_month = {day.year * 12 + day.month - 1: day for day in dates}
    months = []
    for month_ordinal in range(min(date_by_month), max(date_by_month) + 1):
        year = month_ordinal // 12
        month = month_ordinal % 12 + 1
        months.append(
            date_by_month.get(
                month_ordinal, date(year, month, calendar.monthrange(year, month)[1])
            )
        )
    return months


def store_history(store: Store, series: MonthlySeries) -> PartitionedTable:
    """Write the series to the history table, overwriting the partitions for its months.

    Each write task sorts its rows by month. Tasks sized for the compact array rows would have to
    sort one row per ZIP and month, so the exploded rows are rebalanced by their actual size.
    """
    # Spark splits a skewed month only along map task boundaries, so don't coalesce those tasks.
    repartitioned_df = series.rows.repartition(
        get_shuffle_partitions(store.spark), F.xxhash64("zip")
    )
    exploded_df = series.exploded(repartitioned_df).select(
        "zip", "month_end", "home_value"
    )
    lineage_columns = {
        "in_release": F.lit(True),
        "published_at": F.lit(None),
        "update_id": F.lit(None),
    }
    history_table = store.partitioned(VALUE_HISTORY)
    history_table.replace_partitions(
        exploded_df.hint("rebalance", "month_end").withColumns(lineage_columns)
    )
    return history_table


def load_history(store: Store, data_dir: str) -> PartitionedTable:
    """Load every date column of the current release into the history table via `store_history`."""
    raw_df = read_input(store.spark, data_dir, "home_values")
    return store_history(store, MonthlySeries.of_every_date(raw_df))


def home_value_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return every ZIP's monthly values in long format."""
    history_table = load_history(Store.at(spark, root), data_dir)
    return history_table.read().select("zip", "month_end", "home_value")
