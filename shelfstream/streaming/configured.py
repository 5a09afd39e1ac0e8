"""Run jobs from a configuration that specifies each source and sink with its format and options.

The configuration has one section per job, whose keys are that job function's parameters. A location is either a
Parquet path or `{"path": ..., "format": ..., "options": {...}}`:

    {"relay": {"topic": {"path": "landing/inbound", "format": "json"}, "subscription": "relay",
               "out_topic": {"path": "topics/outbound", "format": "orc", "options": {"compression": "zlib"}}}}
"""

import inspect
import json
from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from shelfstream.streaming.change_feed import cdc_job
from shelfstream.streaming.consumers import relay_job
from shelfstream.streaming.ingest import ingest_job
from shelfstream.streaming.runner import AVAILABLE_NOW, Pace, running
from shelfstream.streaming.subscriptions import subscribe_job

JOBS = {
    "ingest": ingest_job,
    "subscribe": subscribe_job,
    "relay": relay_job,
    "cdc": cdc_job,
}


def run_configured(
    spark: SparkSession, settings: Mapping[str, Mapping], pace: Pace = AVAILABLE_NOW
) -> None:
    """Run the configured jobs concurrently. Each has its own checkpoint; if one fails, the others are stopped."""
    for name, kwargs in settings.items():
        if name not in JOBS:
            raise ValueError(
                f"the settings name an unknown job, {name!r}; known are {', '.join(JOBS)}"
            )
        inspect.signature(JOBS[name]).bind(spark, pace=pace, **kwargs)
    with running(
        pace,
        *[partial(JOBS[name], spark, **kwargs) for name, kwargs in settings.items()],
    ) as streams:
        streams.wait()


def configured_job(
    spark: SparkSession, settings: str, pace: Pace = AVAILABLE_NOW
) -> None:
    """Run the ingest, subscribe, relay and CDC jobs defined in a JSON configuration file."""
    run_configured(spark, json.loads(Path(settings).read_text(encoding="utf-8")), pace)
