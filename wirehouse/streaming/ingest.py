"""Streaming jobs that ingest records from the topic into the stores."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wirehouse.functions.times import timestamp_literal, iso_text
from wirehouse.operators import ages, quality
from wirehouse.operators.enrichment import Enricher
from wirehouse.operators.parsing import parse_records
from wirehouse.schemas import ARRIVAL_ORDER, ARTICLE, HOT_ARTICLE, RECORD_METADATA
from wirehouse.sources.copies import Snapshot, append_to_mirror, require_mirror_table
from wirehouse.sources.keyed import KeyedTable
from wirehouse.sources.tables import Table
from wirehouse.sources.user_tables import UserTable
from wirehouse.streaming.consumer import Batch, Consumer

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def parse_articles(records: DataFrame) -> DataFrame:
    """Parse records into articles, keeping each record's position in the topic."""
    return parse_records(records).select(*ARTICLE.names, *RECORD_METADATA.names)


def preview_articles(articles: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` articles in arrival order as a batch preview."""
    return articles.orderBy(*ARRIVAL_ORDER).limit(limit)


@dataclass(frozen=True)
class MetricsLog:
    """Appends one row to the metrics table for each batch written during a job run."""

    table: Table
    run_id: int = field(default_factory=time.time_ns)

    @contextmanager
    def storing(self, batch: Batch, counts: Row) -> Iterator[None]:
        """Time the enclosed write and, only on success, log `counts` from `count_batch_records`."""
        start_time = time.perf_counter()
        yield
        elapsed_ms = (time.perf_counter() - start_time) * 1000
        total, hot_count = counts
        metrics_df = self.table.spark.range(0, 1, 1, 1).withColumns(
            {
                "run_id": F.lit(self.run_id),
                "batch_id": F.lit(batch.number).cast("long"),
                "total_articles": F.lit(total),
                "cassandra_count": F.lit(hot_count),
                "iceberg_count": F.lit(total),
                "last_processed": timestamp_literal(batch.clock),
                "processing_time_ms": F.lit(elapsed_ms),
            }
        )
        batch.append_once(self.table, metrics_df, "batch_id", "last_processed")
        logger.info(
            "Batch %d: stored %d articles, %d of them hot",
            batch.number,
            total,
            hot_count,
        )


def ingest(consumer: Consumer) -> None:
    """Append every record, valid or not, to the analytical table, which must exist.

    Each batch also overwrites the `latest_batch` directory and appends a metrics row.
    """
    stores = consumer.stores
    settings = consumer.settings
    table = stores.articles.require()
    require_mirror_table(consumer.spark, settings.analytical_mirror)
    metrics = MetricsLog(stores.metrics.create())

    def write_batch(batch: Batch) -> None:
        articles = quality.fill_processing_timestamp(batch.rows, batch.clock)
        with metrics.storing(batch, batch.counts):
            batch.append_once(table, articles)
            append_to_mirror(
                articles.select(*ARTICLE.names), settings.analytical_mirror
            )
            stores.latest_batch.write(articles)
        _log_preview(batch, articles)

    count_fn = partial(ages.batch_counts, retention=settings.retention)
    consumer.run(
        "ingest",
        parse_articles(consumer.records("ingest")),
        write_batch,
        count=count_fn,
    )


def ingest_into_user_table(
    consumer: Consumer, after_write: Callable[[Batch], None] | None = None
) -> None:
    """Append every record to the catalog table set in `storage.user_table`, which must exist.

    `after_write` runs before the batch is committed; if it fails, the next run retries the batch.
    """
    table_name = consumer.settings.storage.user_table
    if not table_name:
        raise ValueError("storage.user_table names no table")
    job = f"into_{table_name}"
    table = UserTable(
        consumer.spark, table_name, f"{consumer.checkpoint(job)}/appends"
    ).require()

    def write_batch(batch: Batch) -> None:
        table.append_once(
            quality.fill_processing_timestamp(batch.rows, batch.clock), batch.number
        )
        if after_write:
            after_write(batch)

    consumer.run(job, parse_articles(consumer.records(job)), write_batch)


def append_parsed(
    consumer: Consumer,
    table: Table,
    after_write: Callable[[Batch], None] | None = None,
    **extra_columns: Column,
) -> None:
    """Append every parsed record to `table` as is, adding any `extra_columns`.

    `after_write` runs before the batch is committed; if it fails, the next run retries the batch.
    """

    def write_batch(batch: Batch) -> None:
        batch.append_once(table, batch.rows.withColumns(extra_columns))
        if after_write:
            after_write(batch)

    job = f"append_{table.require().short_name}"
    consumer.run(job, parse_articles(consumer.records(job)), write_batch)


def snapshot_latest_batch(consumer: Consumer, snapshot: Snapshot) -> None:
    """Overwrite the snapshot with each batch's articles."""

    def write_batch(batch: Batch) -> None:
        snapshot.write(quality.fill_processing_timestamp(batch.rows, batch.clock))

    consumer.run("snapshot", parse_articles(consumer.records("snapshot")), write_batch)


def ingest_hot(consumer: Consumer) -> None:
    """Upsert the hot records into the serving table, which must exist."""
    serving_writer = _ServingWriter.of(consumer, consumer.stores.hot.require())

    def write_batch(batch: Batch) -> None:
        serving_writer.write(batch, quality.apply_defaults(batch.rows, batch.clock))

    consumer.run("hot", parse_articles(consumer.records("hot")), write_batch)


def ingest_enriched(consumer: Consumer, enricher: Enricher) -> None:
    """Validate and enrich records, then write to both stores, the quarantine and the metrics."""
    stores = consumer.stores
    table = stores.enriched_articles.create()
    quarantine = stores.quarantine.create()
    serving_writer = _ServingWriter.of(consumer, stores.enriched_hot.create())
    metrics = MetricsLog(stores.enriched_metrics.create())

    def write_batch(batch: Batch) -> None:
        valid, rejected = quality.split_valid(batch.rows)
        enriched = enricher(
            quality.apply_defaults(valid.drop("value"), batch.clock)
        ).persist()
        try:
            counts = ages.batch_counts(
                valid, batch.clock, consumer.settings.retention
            ).first()
            with metrics.storing(batch, counts):
                batch.append_once(quarantine, rejected)
                batch.append_once(table, enriched)
                serving_writer.write(batch, enriched)
        finally:
            enriched.unpersist()

    parsed = quality.drop_valid_payloads(parse_records(consumer.records("enriched")))
    consumer.run("enriched", parsed, write_batch)


@dataclass(frozen=True)
class _ServingWriter:
    consumer: Consumer
    table: KeyedTable
    unservable: Table

    @classmethod
    def of(cls, consumer: Consumer, table: KeyedTable) -> "_ServingWriter":
        require_mirror_table(consumer.spark, consumer.settings.hot_mirror)
        return cls(consumer, table, consumer.stores.unservable(table).create())

    def write(self, batch: Batch, articles: DataFrame) -> None:
        settings = self.consumer.settings
        hot_articles = articles.filter(ages.is_hot(batch.clock, settings.retention))
        if hot_articles.isEmpty():
            logger.info("Batch %d has no hot articles", batch.number)
            return
        valid_articles = quality.select_valid_serving_rows(hot_articles)
        self.table.upsert(valid_articles)
        batch.append_once(
            self.unservable, quality.select_invalid_serving_rows(hot_articles)
        )
        latest_records = self.table.newest(valid_articles).select(*HOT_ARTICLE.names)
        append_to_mirror(latest_records, settings.hot_mirror)


def _log_preview(batch: Batch, articles: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        line_col = F.concat_ws(
            " | ", "key", "id", iso_text("published"), "category", "title"
        )
        lines = (
            row[0] for row in preview_articles(articles).select(line_col).collect()
        )
        logger.info("Batch %d begins with:\n%s", batch.number, "\n".join(lines))
