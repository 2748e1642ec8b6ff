"""Entry point for running the streaming jobs on live feeds against a refreshed store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homereach.model.tables import SOURCE_TABLES
from homereach.plans.stages import score_stored_tables
from homereach.serving.view import first_answer_per_zip, read_view
from homereach.store.catalog import Store
from homereach.streaming.deliveries import ingest_rent_files
from homereach.streaming.outdated import flag_outdated_answers
from homereach.streaming.requests import count_demand, serve_lookups
from homereach.streaming.runner import CATCH_UP, StreamOptions, read_feed
from homereach.streaming.values import (
    TierChangeDetector,
    keep_latest_values,
    raise_tier_alerts,
)
from homereach.workspace import materialize

STREAMS = (
    "latest-values",
    "tier-alerts",
    "lookups",
    "demand",
    "outdated-answers",
    "rent-files",
)


def start_stream(
    name: str, store: Store, landing_dir: str, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Start one of `STREAMS` on the feeds in ``<landing_dir>/<input name>``.

    Jobs that need scores snapshot them at startup. Refreshing the store therefore doesn't
    affect those jobs until they are restarted.
    """

    def read_stream(input_name: str) -> DataFrame:
        return read_feed(store.spark, f"{landing_dir}/{input_name}", input_name)

    match name:
        case "latest-values":
            return keep_latest_values(
                store, read_stream("home_value_updates"), options=options
            )
        case "tier-alerts":
            detector = TierChangeDetector(
                {table: store.read(table) for table in SOURCE_TABLES}
            )
            return raise_tier_alerts(
                store, detector, read_stream("home_value_updates"), options
            )
        case "lookups":
            responses = materialize(first_answer_per_zip(read_view(store)))
            return serve_lookups(store, responses, read_stream("zip_requests"), options)
        case "demand":
            scores = score_stored_tables(store, ["state_name"])
            return count_demand(store, scores, read_stream("zip_requests"), options)
        case "outdated-answers":
            feeds = read_stream("zip_requests"), read_stream("home_value_updates")
            return flag_outdated_answers(store, *feeds, options)
        case "rent-files":
            return ingest_rent_files(store, read_stream("source_files"), options)
    raise ValueError(f"No stream is called {name}; choose from {', '.join(STREAMS)}")
