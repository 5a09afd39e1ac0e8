"""Test streaming rate limits, failure handling and configuration. The malformed inputs are synthetic."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfstream.cli import main
from shelfstream.sources import keyed_tables
from shelfstream.sources.readers import read_output
from shelfstream.streaming import (
    brands,
    change_feed,
    configured,
    consumers,
    ingest,
    subscriptions,
    warehouse,
)
from shelfstream.streaming.nacks import RetryQueue
from shelfstream.streaming.runner import Pace
from tests.builders import add_file, at, event, message, request
from tests.parallel import computed_ahead
from tests.test_restarts import OutageInjector

RATE_LIMITS = {
    "whole": Pace(),
    "one file": Pace(max_files=1),
    "two files": Pace(max_files=2),
    "bytes": Pace(max_bytes=9_000),
}
EXPECTED_FIRST_WRITE_WINS = {
    "ingest": [
        ("1", "stored"),
        ("2", "conflict"),
        ("3", "stored"),
        ("4", "conflict"),
        ("5", "conflict"),
    ],
    "dedupe": [("1", "e1"), ("3", "e2")],
    "alerts": [("1", "A"), ("2", "B"), ("3", "C"), ("5", "A")],
}


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def make_edit_message(number: int, key: str, status: str) -> dict:
    return message(
        str(number),
        number,
        event(_id=key, eventId=key, status=status, eventTimestamp=None),
    )


@pytest.fixture(scope="module")
def winners(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("backlogs")

    def process_backlog(job: str, pace: str) -> list[tuple]:
        data_dir = root / job / pace
        output = f"{root}/{job}/{pace}/output"
        trigger_policy = RATE_LIMITS[pace]
        files = [
            [(5, "e1", "A"), (4, "e2", "C")],
            [(2, "e1", "B"), (5, "e1", "A")],
            [(3, "e2", "C"), (1, "e1", "A")],
        ]
        topic = [
            add_file(
                data_dir, "inbound_messages", [make_edit_message(*row) for row in rows]
            )
            for rows in files
        ][0]
        registry = add_file(data_dir, "brand_registry", [])

        def run_job() -> list[tuple]:
            if job == "ingest":
                collection = ingest.ingest_job(
                    spark, topic, output, "db", "c", pace=trigger_policy
                )
                return collect_sorted_rows(
                    collection.outcomes(), "message_id", "outcome"
                )
            if job == "dedupe":
                consumers.dedupe_events_job(
                    spark, topic, f"{output}/out", output, trigger_policy
                )
                return collect_sorted_rows(
                    spark.read.parquet(f"{output}/out"), "message_id", "event_id"
                )
            brands.status_alerts_job(
                spark, topic, registry, f"{output}/out", output, trigger_policy
            )
            return collect_sorted_rows(
                spark.read.parquet(f"{output}/out"), "message_id", "new_status"
            )

        return (
            injector.run_through(run_job, output) if pace == "one file" else run_job()
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        injector = OutageInjector(monkeypatch)
        monkeypatch.setattr(keyed_tables, "MERGE_WIDTH", 2)
        with computed_ahead(request, spark, process_backlog) as futures:
            yield futures


@pytest.mark.parametrize("pace", RATE_LIMITS)
@pytest.mark.parametrize("job", EXPECTED_FIRST_WRITE_WINS)
def test_earliest_message_wins_in_unsorted_backlog_at_any_rate_limit(
    request, winners, job, pace
):
    assert winners[request.node.name].result() == EXPECTED_FIRST_WRITE_WINS[job]


def test_successful_nack_retry_delivers_exactly_once_per_feed(
    spark, tmp_path, monkeypatch
):
    output = f"{tmp_path}/output"
    job_args = ("feed", [f"{output}/one", f"{output}/two"], output)
    topic = add_file(
        tmp_path,
        "inbound_messages",
        [message("1", 0, {})] * 2 + [message("2", 0, "[]")],
    )

    def reject_all(df):
        return df.withColumn("is_accepted", F.lit(False))

    subscriptions.subscribe_job(spark, topic, *job_args, check=reject_all)
    injector = OutageInjector(monkeypatch)
    injector.writes_left[output] = 1
    with pytest.raises(OSError):
        subscriptions.retry_nacked_job(spark, *job_args)
    with mock.patch.object(RetryQueue, "end_retry", side_effect=OSError), pytest.raises(
        OSError
    ):
        subscriptions.retry_nacked_job(spark, *job_args)
    add_file(tmp_path, "inbound_messages", [message("3", 1, {})])
    subscriptions.subscribe_job(spark, topic, *job_args, check=reject_all)
    for expected_pending in ([("2", 2), ("3", 1)], [("2", 3)], [("2", 4)]):
        assert (
            collect_sorted_rows(
                subscriptions.retry_nacked_job(spark, *job_args).waiting(),
                "message_id",
                "attempt",
            )
            == expected_pending
        )
    for feed in job_args[1]:
        delivered_df = read_output(spark, feed, subscriptions.DELIVERED_MESSAGE_SCHEMA)
        assert collect_sorted_rows(
            delivered_df, "message_id", "attempt", "payload"
        ) == [("1", 2, "{}"), ("1", 2, "{}"), ("3", 2, "{}")]


def test_pipeline_stages_process_new_requests_and_propagate_failure(spark, tmp_path):
    requests_path = add_file(tmp_path, "publish_requests", [])
    output = f"{tmp_path}/output"
    pipeline = change_feed.running_architecture(
        spark, requests_path, output, "db", "c", Pace("100 milliseconds", 1)
    )
    with pytest.raises(StreamingQueryException), pipeline as stages:
        for number in (1, 2):
            add_file(tmp_path, "publish_requests", [request(number, event())])
            stages.catch_up()
            assert (
                change_feed.read_change_messages(spark, f"{output}/changes").count()
                == number
            )
        Path(tmp_path, "broken").write_text("no Parquet")
        Path(tmp_path, "broken").rename(f"{requests_path}/broken.parquet")
        stages.wait()
    assert not any(query.isActive for query in stages.queries)


def test_settings_file_configures_formats_and_options(spark, tmp_path):
    Path(tmp_path, "in").mkdir()
    record = {
        "message_id": "1",
        "publish_time": "03.03.2025 00:01",
        "message_data": "YQpi/w==",
    }
    Path(tmp_path, "in", "lot.json").write_text(json.dumps(record))
    topic = {
        "path": f"{tmp_path}/in",
        "format": "json",
        "options": {"timestampFormat": "dd.MM.yyyy HH:mm"},
    }
    out_topic = {
        "path": f"{tmp_path}/out",
        "format": "orc",
        "options": {"compression": "zlib"},
    }
    settings_path = Path(tmp_path, "settings.json")
    settings_path.write_text(
        json.dumps(
            {"relay": {"topic": topic, "subscription": "r", "out_topic": out_topic}}
        )
    )
    for _ in range(2):
        main(["configured", "--settings", str(settings_path)])
    [relayed_row] = spark.read.orc(out_topic["path"]).toArrow().to_pylist()
    assert (relayed_row["publish_time"], relayed_row["message_data"].decode()) == (
        at(1),
        "A\nB\ufffd",
    )
    assert list(Path(out_topic["path"]).rglob("*.zlib.orc"))
    with pytest.raises(ValueError, match="unknown job"):
        configured.run_configured(spark, {"rely": {}})


def test_markets_reflect_highest_change_sequence_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_change_message(
        seq: int | None, op: str, key: str, *countries: str
    ) -> dict:
        markets = [{"country": country} for country in countries]
        after = json.dumps(event(supportedMarkets=markets)) if countries else None
        return message(
            f"{key}{seq}",
            0,
            {"key": key, "op": op, "after": after, "ts_ms": 5},
            changeSeq=seq and str(seq),
        )

    def run_job(*messages: dict) -> tuple[list, list]:
        topic = add_file(tmp_path, "inbound_messages", list(messages))
        documents_df, markets_df = warehouse.change_feed_to_warehouse_job(
            spark, topic, f"{tmp_path}/tables"
        ).read()
        return collect_sorted_rows(documents_df, "doc_id", "op"), collect_sorted_rows(
            markets_df, "doc_id", "market_number", "country"
        )

    initial_result = run_job(
        make_change_message(1, "c", "a", "DE", "FR", "JP"),
        make_change_message(None, "r", "b", "US"),
        message("x", 0, "{"),
    )
    assert initial_result == (
        [("a", "c"), ("b", "r")],
        [("a", 1, "DE"), ("a", 2, "FR"), ("a", 3, "JP"), ("b", 1, "US")],
    )
    assert run_job(
        make_change_message(5, "u", "a", "JP"),
        make_change_message(4, "d", "b"),
        make_change_message(6, "u", "a"),
    ) == ([("a", "u")], [("a", 1, "JP")])
    assert run_job(
        make_change_message(None, "r", "a", "IT", "ES"),
        make_change_message(3, "u", "b", "US"),
    ) == ([("a", "u")], [("a", 1, "JP")])
    quarantined_df = warehouse.ChangeWarehouse(spark, f"{tmp_path}/tables").set_aside()
    assert collect_sorted_rows(quarantined_df, "message_id", "problem") == [
        ("a6", "no document"),
        ("x", "unreadable"),
    ]
