"""Command-line interface. Run with ``python -m homereach COMMAND`` or through spark-submit."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.history.series import load_history
from homereach.history.tiers import current_monthly_indexes, store_monthly_tiers
from homereach.model.tables import ALL_TABLES, load_current_tables
from homereach.plans import stages
from homereach.plans.ingest import ingest_release, refresh_year
from homereach.plans.publish import restore_tables
from homereach.plans.refresh import refresh
from homereach.quality.audit import audit_store
from homereach.quality.integrity import build_conflict_report
from homereach.reports import REPORTS
from homereach.serving import texts
from homereach.serving.exports import export_records, export_top_list
from homereach.serving.lookups import look_up_zip
from homereach.serving.top_lists import top_in_state
from homereach.serving.view import ANSWER_COLUMNS, publish_view, read_view
from homereach.session import build_session
from homereach.sources.cleaning import Sources
from homereach.sources.inputs import read_input
from homereach.store.catalog import Store
from homereach.streaming.live import STREAMS, start_stream
from homereach.streaming.runner import StreamOptions
from homereach.updates.values import merge_into_history, rescore
from homereach.workspace import materialize, temporary_scratch

_NEW_FOLDER_HELP = "a folder that doesn't exist yet"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input is invalid or nothing is found."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("homereach").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_scratch(spark):
            options.run(spark, options)
    except (ValueError, LookupError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the store from the current sources."""
    sources = _get_release_sources(spark, options)
    _print_counts(refresh(_open_store(spark, options), sources).tables)


def _refresh_year(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the store from one year's source files and saved income responses."""
    source_files_df = read_input(spark, options.data, "source_files")
    responses_df = read_input(spark, options.data, "income_responses")
    _print_counts(
        refresh_year(
            _open_store(spark, options), source_files_df, responses_df, options.year
        ).tables
    )


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Drop the seven tables and recreate them empty."""
    print(stages.reset(_open_store(spark, options)))


def _load_sources(spark: SparkSession, options: Namespace) -> None:
    """Validate and store the five source tables."""
    sources = _get_release_sources(spark, options)
    _print_counts(stages.store_sources(_open_store(spark, options), sources).tables)


def _load_metrics(spark: SparkSession, options: Namespace) -> None:
    """Compute and store metrics from the stored source tables."""
    _print_counts(stages.store_metrics(_open_store(spark, options)))


def _publish_view(spark: SparkSession, options: Namespace) -> None:
    """Create the serving view over the stored tables."""
    publish_view(_open_store(spark, options))


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the seven tables from their CSV snapshots."""
    store = _open_store(spark, options)
    for name, count in restore_tables(store, ALL_TABLES).items():
        print(f"{name}: {count} rows")
    publish_view(store)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Print a summary of the store's contents."""
    audit_store(_open_store(spark, options)).show(n=100, truncate=False)


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """Print the metrics for one ZIP."""
    result_df = look_up_zip(_open_store(spark, options), options.zip)
    if not _print_results(
        result_df,
        _as_json() if options.json else texts.render_template(texts.REPORT_TEMPLATE),
    ):
        raise LookupError(f"No metrics for ZIP {options.zip}")


def _top(spark: SparkSession, options: Namespace) -> None:
    """Print a state's most affordable ZIPs."""
    view_df = read_view(_open_store(spark, options))
    top_df = materialize(
        top_in_state(view_df, options.state, options.count, options.one_row_per_zip)
    )
    line_expr = (
        _as_json() if options.json else texts.render_template(texts.LIST_LINE_TEMPLATE)
    )
    if top_df.isEmpty():
        raise LookupError(f"No ZIPs to list for {options.state}")
    if not options.json:
        print(
            texts.LIST_HEADING_TEMPLATE.format(
                top_n=options.count, state=options.state.strip()
            )
        )
    _print_results(top_df.orderBy("position"), line_expr)
    if options.export:
        print(export_top_list(top_df, options.state, options.count, options.export))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the serving view as JSON Lines."""
    print(export_records(read_view(_open_store(spark, options)), options.folder))


def _rescore(spark: SparkSession, options: Namespace) -> None:
    """Apply home value updates and rent revisions to the store, then recompute scores."""
    updates_df = read_input(spark, options.data, "home_value_updates")
    revisions_df = read_input(spark, options.data, "rent_revisions")
    rescore(
        _open_store(spark, options),
        updates_df,
        revisions_df,
        options.base_month,
        options.batch,
    )


def _backfill_tiers(spark: SparkSession, options: Namespace) -> None:
    """Backfill indexes and tiers for every month."""
    store_monthly_tiers(
        _open_store(spark, options), current_monthly_indexes(spark, options.data)
    )


def _load_history(spark: SparkSession, options: Namespace) -> None:
    """Load a release's monthly values, overwriting all values and updates for those months."""
    load_history(_open_store(spark, options), options.data)


def _merge_history(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of value updates into the stored history."""
    updates_df = read_input(spark, options.data, "home_value_updates")
    merge_into_history(_open_store(spark, options), updates_df, options.batch)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on Parquet files arriving in a landing directory."""
    stream_options = StreamOptions(options.interval, options.max_lateness)
    start_stream(
        options.name, _open_store(spark, options), options.landing, stream_options
    ).awaitTermination()


def _conflicts(spark: SparkSession, options: Namespace) -> None:
    """Write a Parquet report of the key conflicts that would fail a refresh."""
    build_conflict_report(load_current_tables(spark, options.data)).write.parquet(
        options.output
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on the input tables and write it as Parquet."""
    REPORTS[options.name](spark, options.data).write.parquet(options.output)


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.store, options.database)


def _get_release_sources(spark: SparkSession, options: Namespace) -> Sources:
    if options.data:
        return Sources.current(spark, options.data)
    return ingest_release(_open_store(spark, options), *options.files)


def _as_json() -> Column:
    return F.to_json(F.struct(*ANSWER_COLUMNS), {"ignoreNullFields": "false"})


def _print_results(results_df: DataFrame, line_expr: Column) -> int:
    row_count = 0
    for row_count, (line,) in enumerate(
        results_df.select(line_expr).toLocalIterator(), start=1
    ):
        print(line)
    return row_count


def _print_counts(table_reports: dict[str, stages.TableReport]) -> None:
    for name, report in table_reports.items():
        print(f"{name}: {report.rows} rows")


def _build_parser() -> ArgumentParser:
    store_parser = ArgumentParser(add_help=False)
    store_parser.add_argument("--store", required=True, help="root folder of the store")
    store_parser.add_argument("--database", help="its name in Spark's catalog")

    data_parser = ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of Parquet input tables"
    )

    sources_parser = ArgumentParser(add_help=False)
    source_group = sources_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of Parquet input tables")
    source_group.add_argument(
        "--files", nargs=3, metavar=("HOME_VALUES_CSV", "RENTS_CSV", "INCOME_JSON")
    )

    format_parser = ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--json", action="store_true", help="print JSON records, not text"
    )

    parser = ArgumentParser(
        prog="homereach", description="Housing affordability by ZIP code."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, store_parser, sources_parser)
    add_command("refresh-year", _refresh_year, store_parser, data_parser).add_argument(
        "year", type=int
    )
    add_command("reset", _reset, store_parser)
    add_command("load-sources", _load_sources, store_parser, sources_parser)
    add_command("load-metrics", _load_metrics, store_parser)
    add_command("publish-view", _publish_view, store_parser)
    add_command("restore", _restore, store_parser)
    add_command("audit", _audit, store_parser)
    add_command("lookup", _lookup, store_parser, format_parser).add_argument("zip")

    top_parser = add_command("top", _top, store_parser, format_parser)
    top_parser.add_argument("state")
    top_parser.add_argument("count", type=int)
    top_parser.add_argument(
        "--one-row-per-zip", action="store_true", help="not one per rent area"
    )
    top_parser.add_argument(
        "--export", metavar="FOLDER", help="also save the list there as CSV"
    )

    add_command("export", _export, store_parser).add_argument("folder")
    rescore_parser = add_command("rescore", _rescore, store_parser, data_parser)
    rescore_parser.add_argument(
        "--batch", default="all", help="the name under which rejects are kept"
    )
    rescore_parser.add_argument(
        "base_month",
        type=date.fromisoformat,
        help="the stored release's month, as YYYY-MM-DD",
    )
    add_command("backfill-tiers", _backfill_tiers, store_parser, data_parser)
    add_command("load-history", _load_history, store_parser, data_parser)
    add_command(
        "merge-history", _merge_history, store_parser, data_parser
    ).add_argument("batch", type=int)

    stream_parser = add_command("stream", _stream, store_parser)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "landing", help="folder with a subfolder for each input, named after it"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; by default stop once caught up"
    )
    stream_parser.add_argument(
        "--max-lateness", help="such as '45 days'; by default no row is too late"
    )

    add_command("conflicts", _conflicts, data_parser).add_argument(
        "output", help=_NEW_FOLDER_HELP
    )
    report_parser = add_command("report", _report, data_parser)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report_parser.add_argument("output", help=_NEW_FOLDER_HELP)
    return parser
