"""Table and directory definitions for an article store."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirehouse import files, schemas
from wirehouse.functions.times import utc_day
from wirehouse.operators.versions import descending
from wirehouse.session import is_single_machine
from wirehouse.settings import WriteFormat, StorageSettings
from wirehouse.sources import layouts
from wirehouse.sources.copies import Snapshot
from wirehouse.sources.keyed import STAGING_COLUMNS, KeyedTable
from wirehouse.sources.summed import LAST_BATCH, PartialAggregateTable
from wirehouse.sources.tables import Table

# Uniquely identifies a row as it moves between tiers, even among exact duplicates.
ROW_ID = "row_id"

_EMPTY_SCHEMA = schemas.struct()


class Stores:
    """Defines the tables under a base path and namespace. Tables are only created on request."""

    def __init__(self, spark: SparkSession, settings: StorageSettings):
        self.spark = spark
        self.settings = settings
        self._base_path = files.qualify_path(spark, settings.base_path)
        is_node_local = self._base_path.startswith("file:") and not is_single_machine(
            spark
        )
        if is_node_local and not settings.base_path.startswith("file:"):
            raise ValueError(
                f"On this cluster, {settings.base_path} is on each machine's own disk. Give "
                "storage.base_path a scheme, which may be file: for a folder that all have mounted"
            )

    def folder(self, name: str) -> str:
        """Return the path of a directory under the base path."""
        return f"{self._base_path}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        layout: layouts.Layout,
        bookkeeping: StructType = _EMPTY_SCHEMA,
    ) -> Table:
        """Return a partitioned table in this store."""
        qualified_name = f"{self.settings.namespace}.{name}"
        return Table(
            self.spark, qualified_name, self.folder(name), schema, layout, bookkeeping
        )

    def article_table(self, name: str, schema: StructType = schemas.ARTICLE) -> Table:
        """Return a table partitioned by published day and category, with source record metadata."""
        return self.table(
            name,
            schema,
            layouts.partition_by_day_and_category(),
            schemas.RECORD_METADATA,
        )

    def daily_table(self, name: str) -> Table:
        """Return an article table partitioned by published day only."""
        return self.table(
            name,
            schemas.ARTICLE,
            layouts.partition_by_day("published", layouts.PUBLISHED_DAY),
        )

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[Column],
        max_versions: int = 1,
        bookkeeping: StructType = _EMPTY_SCHEMA,
    ) -> KeyedTable:
        """Return a keyed table, bucketed for lookups on the first column in `keys`."""
        num_buckets = self.settings.key_buckets
        bookkeeping = schemas.struct(bookkeeping, STAGING_COLUMNS)
        table = self.table(
            name, schema, layouts.bucket_by_key(keys[0], num_buckets), bookkeeping
        )
        return KeyedTable(table, keys, order_by, num_buckets, max_versions)

    def _last_write_by_id(self, name: str, schema: StructType) -> KeyedTable:
        latest_first = descending(schemas.ARRIVAL_ORDER)
        return self.keyed_table(
            name, schema, ["id"], latest_first, bookkeeping=schemas.RECORD_METADATA
        )

    def create_main_tables(self) -> None:
        """Create the analytical and serving tables if they do not exist."""
        self.articles.create()
        self.hot.create()

    @property
    def articles(self) -> Table:
        """The analytical table: all ingested records, without validation."""
        return self.article_table(self.settings.analytical_table)

    @property
    def hot(self) -> KeyedTable:
        """The serving table: recent articles keyed by id, with last-write-wins semantics."""
        return self._last_write_by_id(self.settings.hot_table, schemas.HOT_ARTICLE)

    @property
    def enriched_articles(self) -> Table:
        """Valid articles with their derived fields."""
        name = f"enriched_{self.settings.analytical_table}"
        return self.article_table(name, schemas.ENRICHED_ARTICLE)

    @property
    def enriched_hot(self) -> KeyedTable:
        """The serving table for the enrichment service."""
        name = f"enriched_{self.settings.hot_table}"
        return self._last_write_by_id(name, schemas.ENRICHED_HOT_ARTICLE)

    @property
    def valid_articles(self) -> Table:
        """Parsed records that passed validation."""
        return self.article_table("valid_articles")

    @property
    def current_articles(self) -> KeyedTable:
        """The latest version of each article."""
        return self._last_write_by_id("current_articles", schemas.ARTICLE)

    @property
    def quarantine(self) -> Table:
        """Records that failed validation, with the failure reason and raw payload."""
        layout = layouts.partition_by_day("arrived_at", "arrival_day")
        return self.table("quarantine", schemas.QUARANTINED_RECORD, layout)

    def unservable(self, serving_table: KeyedTable) -> Table:
        """Return the table of hot rows excluded from `serving_table` for having a non-UUID id."""
        name = f"{serving_table.table.short_name}_unservable"
        layout = layouts.partition_by_day("published", layouts.PUBLISHED_DAY)
        return self.table(name, schemas.HOT_ARTICLE, layout, schemas.RECORD_METADATA)

    def _metrics(self, name: str) -> Table:
        layout = layouts.partition_by_day("last_processed", "processed_day")
        return self.table(name, schemas.LOGGED_METRICS, layout)

    @property
    def metrics(self) -> Table:
        """Storage metrics for the basic ingestion job, one row per batch."""
        return self._metrics("storage_metrics")

    @property
    def enriched_metrics(self) -> Table:
        """Storage metrics for the enrichment service, one row per batch."""
        return self._metrics("enriched_storage_metrics")

    @property
    def cells(self) -> KeyedTable:
        """The latest versions of each field of each article."""
        keys = ["row_key", "qualifier"]
        latest_first = descending(["written_at"])
        return self.keyed_table(
            "article_cells",
            schemas.CELL,
            keys,
            latest_first,
            self.settings.max_versions,
        )

    @property
    def backup(self) -> Snapshot:
        """The backup of the serving table."""
        return Snapshot(self.spark, self.folder("backup"), schemas.HOT_ARTICLE)

    @property
    def latest_batch(self) -> Snapshot:
        """Articles from the most recent batch."""
        return Snapshot(self.spark, self.folder("latest_batch"), schemas.ARTICLE)

    @property
    def unique_articles(self) -> Table:
        """A deduplicated analytical table that excludes resent records."""
        layout = layouts.partition_by_day_and_category()
        digest_schema = schemas.struct(digest=schemas.STRING)
        return self.table(
            "unique_articles", schemas.ARTICLE_RECORD, layout, digest_schema
        )

    @property
    def article_versions(self) -> KeyedTable:
        """The latest `max_versions` records for each article."""
        latest_first = descending(schemas.ARRIVAL_ORDER)
        max_versions = self.settings.max_versions
        schema = schemas.ARTICLE_RECORD
        return self.keyed_table(
            "article_versions", schema, ["id"], latest_first, max_versions
        )

    @property
    def headlines(self) -> KeyedTable:
        """The category, title and timestamp from each article's latest record."""
        latest_first = descending(schemas.ARRIVAL_ORDER)
        return self.keyed_table("headlines", schemas.HEADLINE, ["id"], latest_first)

    @property
    def recent_by_category(self) -> Table:
        """The most recent articles in each category."""
        return self.table(
            "recent_by_category",
            schemas.RANKED_HEADLINE,
            layouts.partition_by_category(),
        )

    @property
    def recent_reserve(self) -> Table:
        """A longer version of `recent_by_category`. `is_cut` flags truncated categories."""
        schema = schemas.struct(schemas.RANKED_HEADLINE, is_cut=schemas.BOOLEAN)
        return self.table("recent_reserve", schema, layouts.partition_by_category())

    @property
    def hourly_counts(self) -> Table:
        """Record counts by publication hour and category."""
        layout = layouts.partition_by_month(utc_day("hour_start"), "published_month")
        return self.table("hourly_category_counts", schemas.HOURLY_COUNTS, layout)

    def _by_published_month(self, name: str, schema: StructType) -> Table:
        return self.table(
            name,
            schema,
            layouts.partition_by_month(F.col("published_day"), "published_month"),
        )

    @property
    def late_days(self) -> Table:
        """Publication days with articles that arrived after the day ended."""
        return self._by_published_month("late_days", schemas.LATE_DAYS)

    @property
    def daily_sketches(self) -> Table:
        """Daily distinct-count sketches of articles and authors."""
        return self._by_published_month("daily_sketches", schemas.DAILY_SKETCH)

    @property
    def id_filter(self) -> Snapshot:
        """A Bloom filter of the stored ids."""
        return Snapshot(self.spark, self.folder("id_filter"), schemas.BLOOM_FILTER_WORD)

    def _summed(
        self,
        name: str,
        schema: StructType,
        layout: layouts.Layout,
        **combiners: Callable[[str], Column],
    ) -> PartialAggregateTable:
        last_batch_schema = schemas.struct(**{LAST_BATCH: schemas.LONG})
        return PartialAggregateTable(
            self.table(name, schema, layout, last_batch_schema), combiners
        )

    @property
    def tag_counts(self) -> PartialAggregateTable:
        """Record counts by tag and arrival-time window."""
        layout = layouts.partition_by_day("window_start", "window_day")
        return self._summed(
            "sliding_tag_counts", schemas.TAG_COUNTS, layout, record_count=F.sum
        )

    @property
    def feed_activity(self) -> PartialAggregateTable:
        """Traffic per feed in 30-minute buckets."""
        return self._summed(
            "feed_activity",
            schemas.FEED_ACTIVITY,
            layouts.partition_by_day("slot_start", "arrival_day"),
            first_arrival=F.min,
            last_arrival=F.max,
            record_count=F.sum,
            value_bytes=F.sum,
        )

    @property
    def lookups(self) -> Table:
        """The lookup request log."""
        layout = layouts.partition_by_day("requested_at", "request_day")
        return self.table("lookups", schemas.LOOKUP_REQUEST, layout)

    @property
    def lookup_events(self) -> Table:
        """A combined event log of article lookups and record arrivals."""
        layout = layouts.partition_by_day("happened_at", "event_day")
        return self.table("lookup_events", schemas.LOOKUP_EVENT, layout)

    @property
    def outdated_lookups(self) -> KeyedTable:
        """Lookups whose result soon became stale, with the earliest superseding record."""
        keys = ["request_id"]
        earliest_first = [F.asc("next_arrival")]
        return self.keyed_table(
            "outdated_lookups", schemas.OUTDATED_LOOKUP, keys, earliest_first
        )

    def tier_encoding(self, tier: str) -> WriteFormat:
        """Return the file format and compression configured for a tier."""
        file_format, compression = layouts.DEFAULT_WRITE_FORMAT
        if tier == "archive":
            file_format = layouts.detect_archive_format(self.spark)
        return WriteFormat(
            self.settings.tier_format.get(tier, file_format),
            self.settings.tier_compression.get(tier, compression).lower(),
        )

    def tier(self, tier: str, write_format: WriteFormat | None = None) -> Table:
        """Return an age tier's table for `write_format`, defaulting to the configured format."""
        write_format = write_format or self.tier_encoding(tier)
        layout = layouts.partition_by_day(
            "published", layouts.PUBLISHED_DAY, write_format
        )
        row_id_schema = schemas.struct(**{ROW_ID: schemas.STRING})
        return self.table(
            "_".join(["tier", tier, *write_format]),
            schemas.ARTICLE,
            layout,
            row_id_schema,
        )

    def stored_tiers(self, tier: str) -> list[Table]:
        """List a tier's existing tables, including those written under earlier settings."""
        prefix = f"tier_{tier}_"
        base_path_exists = files.exists(self.spark, self._base_path)
        names = (
            files.list_subdirs(self.spark, self._base_path) if base_path_exists else []
        )
        suffixes = sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        tables = (
            self.tier(tier, WriteFormat(*suffix.split("_", 1))) for suffix in suffixes
        )
        return [table for table in tables if table.exists()]


def build_table_inventory(tables: Iterable[Table | KeyedTable]) -> DataFrame:
    """Return one row per table: whether it exists and, if so, its row count and column names."""

    def describe_table(store: Table | KeyedTable) -> DataFrame:
        table = store.table if isinstance(store, KeyedTable) else store
        name_col = F.lit(table.short_name).alias("table_name")
        if not table.exists():
            return table.spark.range(1).select(
                name_col,
                F.lit(False).alias("table_exists"),
                F.lit(None).cast(schemas.LONG).alias("row_count"),
                F.lit(None).cast(schemas.STRING_ARRAY).alias("column_names"),
            )
        return store.read().agg(
            name_col,
            F.lit(True).alias("table_exists"),
            F.count("*").alias("row_count"),
            F.lit(table.schema.names).alias("column_names"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))
