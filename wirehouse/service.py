"""Entry points for a store's streams, maintenance jobs and lookups, configured from its settings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wirehouse import schemas
from wirehouse.functions.times import utc_now
from wirehouse.jobs import (
    analytical,
    compaction,
    intake,
    migration,
    serving,
    summaries,
    tiers,
    upkeep,
)
from wirehouse.operators import audits
from wirehouse.operators.enrichment import Enricher
from wirehouse.operators.parsing import FIELD_ALIASES
from wirehouse.operators.serving import RECENT_LIMIT
from wirehouse.settings import Settings
from wirehouse.sources.folders import read_parquet_stream
from wirehouse.sources.stores import Stores, build_table_inventory
from wirehouse.sources.topics import open_topic
from wirehouse.streaming import aggregates, ingest, lookups, maintained, records
from wirehouse.streaming.consumer import Consumer

LIVE_TABLES = {
    "unique-articles": records.drop_resent,
    "article-versions": records.keep_last_versions,
    "recent-by-category": records.keep_recent_view,
    "hourly-counts": aggregates.count_by_hour_and_category,
    "late-days": aggregates.track_late_days,
    "tag-counts": aggregates.count_tags_in_windows,
    "feed-activity": aggregates.track_feed_activity,
}


@dataclass(frozen=True)
class Service:
    """Operations on a store. Each public method is exposed as a CLI command."""

    spark: SparkSession
    settings: Settings
    clock: Callable[[], datetime] = utc_now

    def create(self) -> None:
        """Create the analytical and serving tables if they do not exist."""
        self._stores.create_main_tables()

    def status(self) -> DataFrame:
        """Report whether the two main tables exist, and their sizes."""
        return build_table_inventory([self._stores.articles, self._stores.hot])

    def ingest(self) -> None:
        """Stream all topic records into the analytical table."""
        ingest.ingest(self._consumer)

    def serve(self) -> None:
        """Run streaming ingestion alongside a daily `maintain` job."""
        maintained.ingest_with_maintenance(self._consumer, lambda _now: self.maintain())

    def ingest_user_table(self) -> None:
        """Stream all topic records into the catalog table `storage.user_table`."""
        ingest.ingest_into_user_table(self._consumer)

    def ingest_hot(self) -> None:
        """Stream the topic's recent articles into the serving table."""
        ingest.ingest_hot(self._consumer)

    def ingest_enriched(
        self, lexicon: str | None = None, topic_terms: str | None = None
    ) -> None:
        """Stream valid records, enriched from two Parquet lexicons, and quarantine invalid ones."""
        enrichment_settings = self.settings.enrichment
        enricher = Enricher.of(
            enrichment_settings,
            self._read(lexicon, schemas.SENTIMENT_TERM) if lexicon else None,
            self._read(topic_terms, schemas.TOPIC_TERM) if topic_terms else None,
            (
                self._stores.articles.require().read()
                if enrichment_settings.is_on("keywords")
                else None
            ),
        )
        ingest.ingest_enriched(self._consumer, enricher)

    def follow(self, table: str) -> None:
        """Keep one of the live tables up to date from the topic."""
        if table not in LIVE_TABLES:
            raise ValueError(
                f"The live tables are {', '.join(LIVE_TABLES)}, not {table!r}"
            )
        LIVE_TABLES[table](self._consumer)

    def log_lookups(self, path: str) -> None:
        """Stream lookup requests from a Parquet directory into the lookup log."""
        lookups.log_lookups(
            self._consumer,
            read_parquet_stream(self.spark, path, schemas.LOOKUP_REQUEST),
        )

    def follow_lookups(self, path: str) -> None:
        """Track lookup requests from a directory whose results became stale within an hour."""
        requests_df = read_parquet_stream(self.spark, path, schemas.LOOKUP_REQUEST)
        lookups.track_outdated_lookups(self._consumer, requests_df)

    def maintain(self) -> None:
        """Run daily maintenance: compact the analytical table, then backfill yesterday."""
        analytical.run_daily_maintenance(
            self._stores.articles, self._records(), self.clock(), self._target_bytes
        )

    def upkeep(self) -> None:
        """Run daily maintenance on all tables: delete expired rows and compact files."""
        upkeep.maintain_all(self._stores, self.settings.retention, self.clock())

    def compact(self) -> None:
        """Compact small files in the analytical table."""
        compaction.compact(self._stores.articles, self._target_bytes)

    def backfill(self, start: datetime, end: datetime) -> None:
        """Backfill topic records published from start until end that the stream missed."""
        analytical.backfill(
            self._stores.articles, self._records(), start, end, self.clock()
        )

    def repair(self) -> None:
        """Remove exact duplicates from the analytical table."""
        analytical.deduplicate_table(self._stores.articles)

    def expire(self) -> None:
        """Delete rows past their retention period from all tables."""
        for policy in upkeep.build_retention_policies(
            self._stores, self.settings.retention
        ):
            upkeep.delete_expired(policy, self.clock())

    def withdraw(self, path: str) -> None:
        """Purge the articles listed in a Parquet table's id column from the entire store."""
        upkeep.purge_articles(self._stores, self.spark.read.parquet(path))

    def reprocess(self, alternatives: str | None = None) -> DataFrame:
        """Recover quarantined articles. Specify field aliases as id=ID,url=link."""
        aliases = FIELD_ALIASES
        if alternatives:
            aliases = dict(pair.split("=", 1) for pair in alternatives.split(","))
        stores = self._stores
        return intake.reprocess_quarantine(
            stores.valid_articles.create(), stores.quarantine, aliases
        )

    def tier(self) -> None:
        """Move aged articles to the next storage tier and sync new articles to their tiers."""
        now = self.clock()
        retention = self.settings.retention
        tiers.move_aged_rows(self._stores, now, retention)
        tiers.sync_changed_days(
            self._stores, self._stores.articles.require(), now, retention
        )

    def convert_tiers(self) -> None:
        """Rewrite the tiers whose configured format or compression has changed."""
        tiers.convert_tiers(self._stores)

    def summarize(self) -> None:
        """Update the daily sketches used by `distinct` and the id Bloom filter used by `screen`."""
        articles_df = self._stores.articles.require().read()
        summaries.update_daily_sketches(self._stores, articles_df)
        summaries.rebuild_id_bloom_filter(self._stores, articles_df)

    def back_up(self) -> None:
        """Back up the serving table, replacing the previous backup."""
        self._stores.backup.write(self._stores.hot.require().read())

    def restore(self) -> DataFrame:
        """Restore the serving table from its backup and return row counts by action."""
        return (
            serving.restore(self._stores.hot, self._stores.backup)
            .groupBy("action")
            .count()
        )

    def migrate_legacy(self, path: str) -> None:
        """Load a Parquet export of the legacy client's table into the analytical table."""
        legacy_df = self._read(path, schemas.LEGACY_ARTICLE)
        migration.migrate_legacy(self._stores.articles, legacy_df, self.clock())

    def migrate_cells(self, path: str) -> None:
        """Load a Parquet export of the legacy wide-column table into the analytical table."""
        migration.migrate_cells(self._stores.articles, self._read(path, schemas.CELL))

    def get(self, article_id: str, category: str | None = None) -> DataFrame:
        """Fetch an article from the serving table by id, optionally filtered by category."""
        return serving.get_article(self._stores.hot, article_id, category)

    def recent(self, limit: int = RECENT_LIMIT, page: int = 1) -> DataFrame:
        """List a page of the most recently published hot articles from the materialized view."""
        view = serving.get_recent_view(self._stores)
        view.refresh(self._stores.hot, self.settings.storage.view_max_lag_seconds)
        return view.page(page, limit)

    def distinct(self) -> DataFrame:
        """Estimate distinct article and author counts per day, per month and overall."""
        return summaries.estimate_distinct_counts(self._stores)

    def screen(self, path: str) -> DataFrame:
        """Check a Parquet table's id column for ids absent from the last `summarize` Bloom filter."""
        ids_df = self.spark.read.parquet(path).select("id").dropna().distinct()
        return summaries.probe_id_bloom_filter(self._stores, ids_df)

    def between(
        self, start: datetime, end: datetime, category: str | None = None
    ) -> DataFrame:
        """List stored articles published from start until end, optionally filtered by category."""
        return analytical.read_range(
            self._stores.articles.require(), start, end, category
        )

    def reconcile(self) -> DataFrame:
        """Compare hot articles between the analytical and serving tables."""
        analytical_df = self._stores.articles.require().read()
        hot_df = self._stores.hot.require().read()
        return audits.reconcile(
            analytical_df, hot_df, self.clock(), self.settings.retention
        )

    def unstored(self) -> DataFrame:
        """List topic records that are missing from the analytical table."""
        return audits.unstored_records(
            self._records(), self._stores.articles.require().read()
        )

    @property
    def _stores(self) -> Stores:
        return Stores(self.spark, self.settings.storage)

    @property
    def _consumer(self) -> Consumer:
        return Consumer(self.spark, self.settings, self.clock)

    @property
    def _target_bytes(self) -> int:
        return self.settings.storage.target_file_bytes

    def _records(self) -> DataFrame:
        return open_topic(self.spark, self.settings.topic).read()

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)
