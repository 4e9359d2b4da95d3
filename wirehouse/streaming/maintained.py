"""Streaming ingestion with daily maintenance in a background thread."""

import logging
import threading
from collections.abc import Callable
from datetime import datetime

from wirehouse import scratch
from wirehouse.functions.times import as_utc
from wirehouse.streaming.consumer import Consumer
from wirehouse.streaming.ingest import ingest

logger = logging.getLogger(__name__)

CHECK_INTERVAL_SECONDS = 300.0


def ingest_with_maintenance(
    consumer: Consumer,
    run_maintenance: Callable[[datetime], object],
    check_seconds: float = CHECK_INTERVAL_SECONDS,
) -> None:
    """Run ingestion, calling `run_maintenance` in the background at startup and each new UTC day.

    The two serialize their writes to each table. A failed maintenance run is logged and retried
    after `check_seconds` while ingestion continues. When ingestion ends, wait for any in-progress
    maintenance, then re-raise the last run's exception if it failed.
    """
    stop_event, pending_errors = threading.Event(), []

    def run_maintenance_loop() -> None:
        last_success_date = None
        while True:
            now = as_utc(consumer.clock())
            try:
                if now.date() != last_success_date:
                    with scratch.scope():
                        run_maintenance(now)
                    last_success_date, pending_errors[:] = now.date(), []
            except Exception as exc:
                logger.exception("The maintenance pass failed; the ingest goes on")
                pending_errors[:] = [exc]
            if stop_event.wait(check_seconds):
                return

    thread = threading.Thread(
        target=run_maintenance_loop, name="maintenance", daemon=True
    )
    thread.start()
    try:
        ingest(consumer)
    finally:
        stop_event.set()
        thread.join()
    if pending_errors:
        raise pending_errors[0]
