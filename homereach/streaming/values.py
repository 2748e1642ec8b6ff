"""Streaming jobs over the home value update feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homereach.functions.affordability import affordability_index, tier_from_cutoffs
from homereach.model.scoring import (
    INDEX,
    TIER,
    join_areas,
    score_areas,
    compute_tier_upper_bounds,
    tier_zips,
)
from homereach.model.tables import Table, Tables, load_current_tables
from homereach.operators.joins import skew_join
from homereach.operators.means import compute_ordered_means
from homereach.sources.feeds import validate_updates, newest_updates, filter_valid
from homereach.store.catalog import Store
from homereach.store.layered import LayeredTable
from homereach.streaming import runner
from homereach.streaming.replay import replay
from homereach.streaming.runner import CATCH_UP, StreamOptions
from homereach.workspace import materialize

LATEST_VALUES = Table(
    "latest_home_values",
    "zip string, month_end date, home_value double, published_at timestamp_ntz, update_id bigint",
    ("zip",),
)
TIER_ALERTS = Table(
    "tier_alerts",
    "update_id bigint, zip string, month_end date, new_index double, stored_tier int, "
    "new_tier int, batch_id bigint",
    ("update_id",),
    partitions=(runner.BATCH_ID,),
)

_UPDATE_COLUMNS = ("zip", "home_value")
_RENT_INCOME_COLUMNS = ("fmr_2br", "median_household_income")


def get_latest_values_table(store: Store) -> LayeredTable:
    """Return the store's table of the latest update per ZIP."""
    return store.layered(LATEST_VALUES, newest_updates)


def keep_latest_values(
    store: Store, feed: DataFrame, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Maintain the latest home value per ZIP in the store.

    Each micro-batch writes only its own latest update per ZIP. Selecting the latest is
    order-independent, so no streaming state is needed.
    """
    updates = LATEST_VALUES.conform(filter_valid(validate_updates(feed)))
    return runner.start(
        updates, store, LATEST_VALUES.name, get_latest_values_table(store).add, options
    )


class TierChangeDetector:
    """Detects tier changes by comparing each update to a score snapshot, without re-ranking."""

    def __init__(self, tables: Tables):
        areas = materialize(
            join_areas(tables).select("zip", "median_home_value", *_RENT_INCOME_COLUMNS)
        )
        scores = tier_zips(score_areas(areas))
        area_counts = areas.groupBy("zip", *_RENT_INCOME_COLUMNS).agg(
            F.count("*").alias("areas")
        )
        tiers = scores.select("zip", F.col(TIER).alias("stored_tier"))
        self._costs = materialize(skew_join(area_counts, tiers, ["zip"]))
        self._scale = compute_tier_upper_bounds(scores)

    def area_indexes(self, updates: DataFrame) -> DataFrame:
        """Compute the index for each distinct combination of ZIP, home value, rent and income."""
        distinct_values = updates.select(*_UPDATE_COLUMNS).distinct()
        index = affordability_index(
            F.col("home_value"), *map(F.col, _RENT_INCOME_COLUMNS)
        ).alias(INDEX)
        enriched = skew_join(distinct_values, self._costs, ["zip"])
        return enriched.select(*_UPDATE_COLUMNS, "stored_tier", "areas", index)

    def alerts(self, updates: DataFrame) -> DataFrame:
        """Return updates that would change their ZIP's tier. Expects valid, deduplicated input."""
        # The mean needs one row per area. Explode after repartitioning to keep the shuffle small.
        repartitioned = self.area_indexes(updates).repartition(*_UPDATE_COLUMNS)
        exploded = repartitioned.select("*", F.explode(F.sequence(F.lit(1), "areas")))
        tier_changes = (
            compute_ordered_means(exploded, [*_UPDATE_COLUMNS, "stored_tier"], [INDEX])
            .withColumn("new_tier", tier_from_cutoffs(F.col(INDEX), self._scale))
            .filter(F.col("new_tier") != F.col("stored_tier"))
            .withColumnRenamed(INDEX, "new_index")
        )
        return skew_join(
            updates.select("update_id", "month_end", *_UPDATE_COLUMNS),
            tier_changes,
            _UPDATE_COLUMNS,
        )


def raise_tier_alerts(
    store: Store,
    watch: TierChangeDetector,
    feed: DataFrame,
    options: StreamOptions = CATCH_UP,
) -> StreamingQuery:
    """Append an alert to the store for each update that would change its ZIP's tier."""
    alerts = store.partitioned(TIER_ALERTS)
    updates = filter_valid(validate_updates(feed))
    return runner.start(
        runner.deduplicate_stream(updates, ["update_id"], "received_at", options),
        store,
        TIER_ALERTS.name,
        lambda batch, batch_id: runner.append_batch(
            alerts, watch.alerts(batch), batch_id
        ),
        options,
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return the latest home value per ZIP."""
    store = Store.at(spark)
    replay(store, data_dir, ["home_value_updates"], partial(keep_latest_values, store))
    return get_latest_values_table(store).read()


def stream_tier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return the tier change alerts relative to the current scores."""
    store = Store.at(spark)
    detector = TierChangeDetector(load_current_tables(spark, data_dir))
    replay(
        store,
        data_dir,
        ["home_value_updates"],
        partial(raise_tier_alerts, store, detector),
    )
    return store.partitioned(TIER_ALERTS).read().drop(runner.BATCH_ID)
