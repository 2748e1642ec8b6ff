"""Streaming ingestion of rent files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homereach.model.tables import RENT_AMOUNTS, Table
from homereach.operators.ordering import first_row_per_group
from homereach.sources.deliveries import REJECT_COLUMNS, RENTS, DeliveredLines
from homereach.sources.feeds import (
    missing_rent_key_reason,
    filter_invalid,
    filter_valid,
)
from homereach.store.catalog import Store
from homereach.store.layered import LayeredTable
from homereach.streaming import runner
from homereach.streaming.replay import replay
from homereach.streaming.runner import CATCH_UP, StreamOptions

YEARLY_RENTS = Table(
    "rents_by_year",
    "data_year int, hud_area_name string, fips string, fmr_1br double, fmr_2br double, "
    "fmr_3br double, file_id bigint, deliveries bigint, received_at timestamp_ntz",
    ("data_year", "hud_area_name", "fips"),
)

# Columns taken from each key's latest delivery. Their order defines the sort precedence.
_DELIVERY_COLUMNS = ("received_at", "file_id", *RENT_AMOUNTS)


def get_yearly_rents_table(store: Store) -> LayeredTable:
    """Return the store's table of rents by year."""
    return store.layered(YEARLY_RENTS, _get_latest_deliveries)


def ingest_rent_files(
    store: Store, deliveries: DataFrame, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Upsert yearly rents from the latest delivery per key, and quarantine invalid lines."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        store.quarantine(
            "rent_deliveries", filter_invalid(lines).select(*REJECT_COLUMNS), batch_id
        )
        deduped = first_row_per_group(
            filter_valid(lines), [*YEARLY_RENTS.key, "file_id"], [F.desc("line_no")]
        )
        delta = deduped.select(
            *YEARLY_RENTS.key, *_DELIVERY_COLUMNS, F.lit(1).alias("deliveries")
        )
        get_yearly_rents_table(store).add(delta, batch_id)

    rent_files = deliveries.filter(F.col("source_name") == RENTS)
    rent_lines = DeliveredLines.split(rent_files).rents_and_rejects()
    validated = rent_lines.withColumn(
        "reason", F.coalesce("reason", missing_rent_key_reason())
    )
    return runner.start(validated, store, YEARLY_RENTS.name, process_batch, options)


def _get_latest_deliveries(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_DELIVERY_COLUMNS))
    latest_cols = (latest[name].alias(name) for name in _DELIVERY_COLUMNS)
    return rows.groupBy(*YEARLY_RENTS.key).agg(
        *latest_cols, F.sum("deliveries").alias("deliveries")
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all file deliveries and return the rents by year."""
    store = Store.at(spark)
    replay(store, data_dir, ["source_files"], partial(ingest_rent_files, store))
    return get_yearly_rents_table(store).read().drop("received_at")
