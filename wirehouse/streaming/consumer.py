"""Micro-batch stream processing that restarts without data loss or duplicates."""

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirehouse import files, scratch
from wirehouse.functions.times import as_utc, utc_now
from wirehouse.schemas import RECORD_METADATA
from wirehouse.settings import Settings
from wirehouse.sources.backfills import may_be_backfilled
from wirehouse.sources.stores import Stores
from wirehouse.sources.tables import Table
from wirehouse.sources.topics import open_topic

logger = logging.getLogger(__name__)

_ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 0.05

# Maps a batch's rows and processing time to a single row of counts, with the total row count first.
CountFunction = Callable[[DataFrame, datetime], DataFrame]


@dataclass(frozen=True)
class Batch:
    """A non-empty micro-batch. Retries reuse the same `rows`, `number` and `clock` timestamp.

    The first field of `counts` is the total row count.
    """

    rows: DataFrame
    number: int
    clock: datetime
    is_retry: bool
    counts: Row

    def append_once(self, table: Table, rows: DataFrame, *key_columns: str) -> None:
        """Append `rows` idempotently, skipping any written by a failed attempt or a backfill.

        Rows are matched on `key_columns`, which default to the record's position in the topic.
        """
        with table.writing():
            if self.is_retry or may_be_backfilled(table, rows):
                table.append_missing(
                    rows, F.struct(*key_columns or RECORD_METADATA.names)
                )
            else:
                table.append(rows)


def _count_rows(rows: DataFrame, _clock: datetime) -> DataFrame:
    return rows.groupBy().count()


@dataclass(frozen=True)
class Consumer:
    """A consumer group for the topic, with a separate checkpoint per job."""

    spark: SparkSession
    settings: Settings
    clock: Callable[[], datetime] = utc_now

    @property
    def stores(self) -> Stores:
        return Stores(self.spark, self.settings.storage)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for `job`."""
        return self.stores.folder(f"checkpoints/{self.settings.consumer.group}/{job}")

    def records(self, job: str) -> DataFrame:
        """Read the topic as a streaming DataFrame for `job`."""
        consumer_settings = self.settings.consumer
        topic = open_topic(self.spark, self.settings.topic)
        return topic.stream(
            consumer_settings.group, consumer_settings.start, self.checkpoint(job)
        )

    def run(
        self,
        job: str,
        rows: DataFrame,
        write_batch: Callable[[Batch], None],
        output_mode: str = "append",
        count: CountFunction = _count_rows,
    ) -> None:
        """Call `write_batch` on each non-empty micro-batch of `rows` until the query terminates.

        An exception in `write_batch` stops the query and propagates; the next run retries that
        batch. A KeyboardInterrupt is re-raised once the in-flight batch has been written.
        """
        interval = self.settings.consumer.batch_interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            rows.writeStream.queryName(self._query_name(job))
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint(job))
            .trigger(**trigger)
            .foreachBatch(
                lambda df, batch_id: self._deliver(
                    job, df, batch_id, write_batch, count
                )
            )
            .start()
        )
        try:
            _wait_while(lambda: query.isActive)
            query.awaitTermination()
        except KeyboardInterrupt:
            logger.info("%s: stopping after the batch in progress", job)
            _wait_for_current_batch(query)
            raise
        finally:
            query.stop()

    def _query_name(self, job: str) -> str:
        return f"{self.settings.storage.namespace}.{self.settings.consumer.group}.{job}"

    def _deliver(
        self,
        job: str,
        rows: DataFrame,
        batch_id: int,
        write_batch: Callable[[Batch], None],
        count: CountFunction,
    ) -> None:
        with scratch.scope(), self._batch_execution(rows.sparkSession):
            rows.persist()
            try:
                batch = self._begin(job, rows, batch_id, count)
                if batch.counts[0]:
                    write_batch(batch)
                else:
                    logger.info("%s: batch %d is empty", job, batch_id)
            finally:
                rows.unpersist()

    def _begin(
        self, job: str, rows: DataFrame, batch_id: int, count: CountFunction
    ) -> Batch:
        attempt_file = f"{self.checkpoint(job)}/attempt"
        attempt = json.loads(files.read_text(self.spark, attempt_file) or "{}")
        is_retry = attempt.get("number") == batch_id
        if not is_retry:
            attempt = {"number": batch_id, "clock": as_utc(self.clock()).isoformat()}
            files.write_text(self.spark, attempt_file, json.dumps(attempt))
        batch_time = datetime.fromisoformat(attempt["clock"])
        return Batch(
            rows, batch_id, batch_time, is_retry, count(rows, batch_time).first()
        )

    @contextmanager
    def _batch_execution(self, stream_session: SparkSession) -> Iterator[None]:
        # Stateful streams run with adaptive query execution (AQE) disabled, but batch writes need
        # it to split large partitions.
        original_aqe = stream_session.conf.get(_ADAPTIVE_EXECUTION)
        stream_session.conf.set(
            _ADAPTIVE_EXECUTION, self.spark.conf.get(_ADAPTIVE_EXECUTION)
        )
        try:
            yield
        finally:
            stream_session.conf.set(_ADAPTIVE_EXECUTION, original_aqe)


def _wait_while(condition: Callable[[], bool]) -> None:
    # Poll because, unlike a blocking Spark call, a sleep can be interrupted cleanly.
    while condition():
        time.sleep(_POLL_SECONDS)


def _wait_for_current_batch(query: StreamingQuery) -> None:
    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_ts = get_last_progress_ts()
    _wait_while(
        lambda: query.status["isTriggerActive"] and get_last_progress_ts() == initial_ts
    )
