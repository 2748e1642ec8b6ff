"""Historical affordability scores and tiers from monthly home values and current rents and incomes."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homereach.functions.affordability import (
    TIER_EDGES,
    affordability_index,
    tier_from_cutoffs,
)
from homereach.functions.literals import constant_array
from homereach.history.series import MonthlySeries
from homereach.model.scoring import (
    INDEX,
    average_by_zip,
    join_areas,
    score_areas,
    with_ranks,
)
from homereach.model.tables import Table, Tables, load_current_tables
from homereach.operators.groups import split_by_group_size
from homereach.operators.joins import skew_join
from homereach.operators.means import ordered_array_mean
from homereach.operators.ranking import compute_percentile_boundaries
from homereach.sources.inputs import read_input
from homereach.store.catalog import Store
from homereach.store.partitioned import PartitionedTable
from homereach.workspace import materialize, get_shuffle_partitions

METRICS_HISTORY = Table(
    "metrics_history",
    "month_end date, zip string, affordability_index double, percentile double, "
    "affordability_tier int",
    ("month_end", "zip"),
    partitions=("month_end",),
)

UNSCORED = 0

_COSTS = ("fmr_2br", "median_household_income")
_MAX_AREAS_PER_ROW = 256


def compute_monthly_indexes(tables: Tables, series: MonthlySeries) -> MonthlySeries:
    """Replace each home value in the series with the ZIP's affordability index for that month.

    Each ZIP's rents and incomes are collected into an array so all months are scored in one row.
    ZIPs with too many areas to collect are exploded to one row per area and month instead. Both
    paths sum the same values in the same order, so their results are bitwise identical.
    """
    costs = materialize(join_areas(tables).select("zip", *_COSTS)).dropna()
    small_groups, large_groups = split_by_group_size(costs, ["zip"], _MAX_AREAS_PER_ROW)

    def compute_mean_index(home_value: Column) -> Column:
        def compute_area_index(area: Column) -> Column:
            return affordability_index(
                home_value, area.fmr_2br, area.median_household_income
            )

        single_area_index = F.when(
            F.size("costs") == 1, compute_area_index(F.get("costs", 0))
        )
        return single_area_index.otherwise(
            ordered_array_mean(F.transform("costs", compute_area_index))
        )

    costs_by_zip = small_groups.groupBy("zip").agg(
        F.collect_list(F.struct(*_COSTS)).alias("costs")
    )
    indexes = series.rows.join(costs_by_zip, "zip").select(
        "zip", F.transform("values", compute_mean_index).alias("values")
    )
    if large_groups is not None:
        # The join co-locates each ZIP's rows, so repartition before exploding to avoid skew.
        repartitioned = skew_join(large_groups, series.rows, ["zip"]).repartition(
            get_shuffle_partitions(large_groups.sparkSession)
        )
        area_months = series.exploded(repartitioned, name="median_home_value")
        grouped_scores = average_by_zip(score_areas(area_months), by=["slot"]).groupBy(
            "zip"
        )
        index_array = series.per_slot(f"max(if(slot = {{slot}}, {INDEX}, NULL))")
        indexes = indexes.unionByName(grouped_scores.agg(index_array.alias("values")))
    return replace(series, rows=materialize(indexes))


def current_monthly_indexes(
    spark: SparkSession, data_dir: str, months: Collection[date] | None = None
) -> MonthlySeries:
    """Run `compute_monthly_indexes` on the current release for ``months`` (default: all)."""
    series = MonthlySeries.from_wide(
        read_input(spark, data_dir, "home_values"), only=months
    )
    return compute_monthly_indexes(load_current_tables(spark, data_dir), series)


def store_monthly_tiers(store: Store, indexes: MonthlySeries) -> PartitionedTable:
    """Rank ZIPs within each month and overwrite those partitions of the metrics history."""
    zip_months = indexes.exploded(name=INDEX).select("month_end", "zip", INDEX)
    history = store.partitioned(METRICS_HISTORY)
    history.replace_partitions(with_ranks(zip_months, ["month_end"]))
    return history


def count_transitions(indexes: MonthlySeries, lag_months: int = 12) -> DataFrame:
    """Count ZIP tier transitions between scored months ``lag_months`` apart; tier 0 is unscored.

    Monthly tier cutoffs are computed first, so each ZIP's transitions can be derived from its row.
    """
    slots = range(len(indexes.months))
    percentiles = list(TIER_EDGES.values())
    boundaries = compute_percentile_boundaries(
        indexes.exploded(name=INDEX), INDEX, percentiles, by=["slot"]
    )
    cutoff_series = zip(
        *(boundaries.get((slot,), [0.0] * len(TIER_EDGES)) for slot in slots)
    )
    cutoffs_by_tier = {
        tier: constant_array(values, "double")
        for tier, values in zip(TIER_EDGES, cutoff_series)
    }

    def get_tier(slot: Column) -> Column:
        cutoffs = {
            tier: F.get(values, slot) for tier, values in cutoffs_by_tier.items()
        }
        return F.coalesce(
            tier_from_cutoffs(F.get("values", slot), cutoffs), F.lit(UNSCORED)
        )

    valid_slots = [
        slot
        for slot in slots
        if (slot,) in boundaries and (slot - lag_months,) in boundaries
    ]
    slot, zip_count = F.col("slot"), F.col("zips")
    transitions = (
        indexes.rows.withColumn(
            "slot", F.explode(F.lit(valid_slots).cast("array<int>"))
        )
        .withColumns(
            {"from_tier": get_tier(slot - lag_months), "to_tier": get_tier(slot)}
        )
        .groupBy(slot, "from_tier", "to_tier")
        .agg(F.count("*").alias("zips"))
        .filter((F.col("from_tier") != UNSCORED) | (F.col("to_tier") != UNSCORED))
    )
    share = zip_count / F.sum(zip_count).over(Window.partitionBy(slot, "from_tier"))
    month_end = indexes.month_at(slot).alias("month_end")
    return transitions.select(
        month_end, "from_tier", "to_tier", zip_count, share.alias("share")
    )


def monthly_tier_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Backfill index, percentile and tier for ``months`` (default: all) and return the history."""
    indexes = current_monthly_indexes(spark, data_dir, months)
    return store_monthly_tiers(Store.at(spark, root), indexes).read()


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year ZIP tier transitions for each month."""
    return count_transitions(current_monthly_indexes(spark, data_dir))
