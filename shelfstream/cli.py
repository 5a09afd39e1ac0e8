"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from shelfstream.jobs.publish import publish_job
from shelfstream.plans.registry import discover_queries
from shelfstream.session import build_session
from shelfstream.sources.writers import write_version
from shelfstream.streaming import (
    brands,
    change_feed,
    configured,
    consumers,
    ingest,
    metrics,
    publishing,
    replicas,
    sessions,
    subscriptions,
    timeouts,
    warehouse,
)
from shelfstream.streaming.deliveries import Consumers
from shelfstream.streaming.nacks import Backoff
from shelfstream.streaming.runner import MAX_BATCH_BYTES, Pace

JOBS = {
    "publish": publish_job,
    "publish-landed-files": publishing.publish_landed_files_job,
    "ingest": ingest.ingest_job,
    "raw-load": ingest.raw_load_job,
    "warehouse-events": ingest.warehouse_events_job,
    "subscribe": subscriptions.subscribe_job,
    "retry-nacked": subscriptions.retry_nacked_job,
    "relay": consumers.relay_job,
    "tail": consumers.tail_topic_job,
    "serve-subscriptions": subscriptions.serve_subscriptions_job,
    "route-by-type": consumers.route_by_type_job,
    "dedupe-events": consumers.dedupe_events_job,
    "cdc": change_feed.cdc_job,
    "snapshot-then-follow": change_feed.snapshot_then_follow_job,
    "follow-inserts": change_feed.follow_inserts_job,
    "request-to-change-feed": change_feed.request_to_change_feed_job,
    "change-feed-to-warehouse": warehouse.change_feed_to_warehouse_job,
    "configured": configured.configured_job,
    "replica": replicas.replica_job,
    "live-counts": replicas.live_counts_job,
    "current-brands": brands.current_brands_job,
    "status-alerts": brands.status_alerts_job,
    "hourly-events": metrics.hourly_events_job,
    "reject-rate": metrics.reject_rate_job,
    "edit-sessions": sessions.edit_sessions_job,
    "ack-timeouts": timeouts.ack_timeouts_job,
}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def backoff(text: str) -> Backoff:
    """Parse an initial retry delay and an optional maximum delay, given as comma-separated seconds."""
    return Backoff(*[timedelta(seconds=float(seconds)) for seconds in text.split(",")])


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": instant},
    datetime | None: {"type": instant},
    Consumers: {"nargs": "+"},
    Backoff | None: {"type": backoff, "metavar": "SECONDS[,LONGEST]"},
}


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.annotation is Pace:
            parser.add_argument(
                "--interval",
                help='keep running, with a batch this often, such as "10 seconds"',
            )
            parser.add_argument(
                "--max-files",
                type=int,
                help="the most input files to take into one batch",
            )
            parser.add_argument(
                "--max-bytes",
                type=int,
                default=MAX_BATCH_BYTES,
                help="or else the most bytes",
            )
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE or "Callable" not in str(
            parameter.annotation
        ):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with a subcommand per job and a `query` subcommand per named query."""
    parser = argparse.ArgumentParser(prog="shelfstream")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        command = _add_command(query_subparsers, name, query)
        command.add_argument(
            "--result",
            help="the table to write the result to; without it the first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    function = arguments.pop("function")
    is_query = "result" in arguments
    result_path = arguments.pop("result", None)
    if "interval" in arguments:
        arguments["pace"] = Pace(
            *map(arguments.pop, ["interval", "max_files", "max_bytes"])
        )
    result_df = function(build_session(f"shelfstream {function.__name__}"), **arguments)
    if result_path is not None:
        print(write_version(result_df, result_path))
    elif is_query:
        result_df.show(truncate=40)
