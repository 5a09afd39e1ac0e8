"""Test that job results do not depend on batch boundaries or failure points."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfstream.plans.registry import discover_queries
from shelfstream.sources.folders import Folder
from tests.builders import add_file
from tests.odd_tables import generate_edge_case_tables
from tests.parallel import computed_ahead
from tests.results import assert_matches_reference_sql, collect_rows

QUERIES = discover_queries()
APPEND_ONLY_TABLES = {
    "publish_requests",
    "inbound_messages",
    "deliveries",
    "change_log",
}

# These jobs are first-write-wins, so their batches follow arrival order. All other jobs receive unordered rows.
ARRIVAL_ORDER_JOBS = [
    "ingest_job",
    "ingest_batch_job",
    "stream_dedupe_events",
    "stream_status_alerts",
]
INCREMENTAL_JOBS = [
    *ARRIVAL_ORDER_JOBS,
    "publish_job",
    "request_to_change_feed_job",
    "read_topic_since",
    "read_subscriptions",
    "subscribe_job",
    "relay_job",
    "repair_wrapped_payloads",
    "stream_route_by_type",
    "stream_current_brands",
    "stream_hourly_events",
    "stream_reject_rate",
    "stream_edit_sessions",
    "stream_ack_timeouts",
    "warehouse_events",
    "cdc_job",
    "cdc_replica",
    "cdc_live_counts",
    "change_feed_to_warehouse_job",
    "fan_out",
    "write_topic",
]
RERUN_JOBS = [
    "dead_letter_topic",
    "redeliver_failed",
    "compact_topic_archive",
    "upsert_brands",
    "warehouse_locales",
]
OUTAGE = "simulated outage"


class OutageInjector:
    """Fails a job immediately after a given number of successful writes."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.writes_left: dict[str, int] = {}
        original_move_to = Folder.move_to

        def move_and_maybe_fail(folder: Folder, path: str) -> None:
            original_move_to(folder, path)
            for output in [
                output for output in list(self.writes_left) if path.startswith(output)
            ]:
                self.writes_left[output] -= 1
                if self.writes_left[output] == 0:
                    raise OSError(OUTAGE)

        monkeypatch.setattr(Folder, "move_to", move_and_maybe_fail)

    def run_through(self, run_job, output: str):
        """Retry a job until it succeeds, injecting the failure after more writes on each attempt."""
        for attempt in count():
            self.writes_left[output] = 2 * attempt * attempt + 1
            try:
                return run_job()
            except (OSError, StreamingQueryException) as error:
                assert OUTAGE in str(error)
            finally:
                del self.writes_left[output]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run_in_batches(name: str) -> list[dict]:
        data_dir = Path(root, name, "data")
        output = f"{root}/{name}/output"
        tables = generate_edge_case_tables()
        num_batches = 1 if name in RERUN_JOBS else 3
        if name in ARRIVAL_ORDER_JOBS:
            tables["inbound_messages"].sort(
                key=lambda row: (row["publish_time"], row["message_id"])
            )

        def run_job():
            return QUERIES[name](spark, str(data_dir), output)

        for batch_index in range(num_batches):
            for table, rows in tables.items():
                if table in APPEND_ONLY_TABLES:
                    add_file(
                        data_dir,
                        table,
                        rows[
                            len(rows)
                            * batch_index
                            // num_batches : len(rows)
                            * (batch_index + 1)
                            // num_batches
                        ],
                    )
                elif batch_index == 0:
                    add_file(data_dir, table, rows)
            result_df = (
                injector.run_through(run_job, output)
                if batch_index == num_batches // 2
                else run_job()
            )
        return collect_rows(result_df)

    with pytest.MonkeyPatch.context() as monkeypatch:
        injector = OutageInjector(monkeypatch)
        with computed_ahead(request, spark, run_in_batches) as futures:
            yield futures


@pytest.mark.parametrize("name", INCREMENTAL_JOBS + RERUN_JOBS)
def test_results_match_reference_across_batches_and_restarts(
    request, results, odd_dir, name
):
    assert_matches_reference_sql(
        results[request.node.name].result(), QUERIES[name], odd_dir
    )
