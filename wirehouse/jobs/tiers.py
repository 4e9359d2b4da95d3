"""Tiered storage with one table per tier. Rows move between tiers as they age."""

from datetime import datetime
from functools import reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.jobs.analytical import delete_before, published_range_filter
from wirehouse.operators import ages
from wirehouse.operators.joins import multiset_difference
from wirehouse.schemas import ARTICLE
from wirehouse.settings import Retention
from wirehouse.sources.layouts import PUBLISHED_DAY, validate_write_format
from wirehouse.sources.stores import ROW_ID, Stores
from wirehouse.sources.tables import (
    MAX_PARTITIONS_PER_OPERATION,
    MissingTableError,
    Table,
)

DAYS_PER_CONVERSION = 100


def _identity() -> Column:
    return F.struct(ROW_ID, "published")


def open_tier(stores: Stores, tier: str) -> Table:
    """Return the tier's table in the configured file format and compression, creating it if needed.

    Rows stored in another encoding are migrated first, in batches of day partitions. They are
    appended, unless their row id already exists, before they are dropped from the old table, so
    an interrupted conversion loses no data and a retry creates no duplicates.
    """
    table = stores.tier(tier)
    outdated_tables = [
        other for other in stores.stored_tiers(tier) if other.name != table.name
    ]
    if outdated_tables and not table.exists():
        validate_write_format(stores.spark, stores.tier_encoding(tier))
    table.create()
    for old_table in outdated_tables:
        with old_table.require().writing():
            for batch in batched(old_table.partitions(), DAYS_PER_CONVERSION):
                table.append_missing(
                    old_table.scan().filter(old_table.in_partitions(batch)), _identity()
                )
                old_table.drop_partitions(batch)
    return table


def convert_tiers(stores: Stores) -> None:
    """Convert all stored tiers to their configured encodings.

    Fails before making any changes if Spark does not support one of the encodings.
    """
    for encoding in {stores.tier_encoding(tier) for tier in ages.TIERS}:
        validate_write_format(stores.spark, encoding)
    for tier in filter(stores.stored_tiers, ages.TIERS):
        open_tier(stores, tier)


def fill_tier(
    stores: Stores, tier: str, articles: DataFrame, now: datetime, retention: Retention
) -> None:
    """Copy the articles that belong to `tier` as of `now` into its table.

    Duplicate rows are preserved, and only the copies missing from the table are appended.
    """
    table = open_tier(stores, tier)
    pending_df = articles.select(*ARTICLE.names).filter(
        ages.in_tier(tier, now, retention)
    )
    with table.writing():
        if table.partitions():
            pending_df = multiset_difference(
                pending_df,
                table.scan().filter(
                    table.in_partitions(table.partitions_for(pending_df))
                ),
            )
        table.append(pending_df.withColumn(ROW_ID, F.uuid()))


def fill_tiers(
    stores: Stores, articles: DataFrame, now: datetime, retention: Retention
) -> None:
    """Copy each article into the table for its tier."""
    for tier in ages.TIERS:
        fill_tier(stores, tier, articles, now, retention)


def sync_changed_days(
    stores: Stores, source: Table, now: datetime, retention: Retention
) -> None:
    """Run `fill_tiers` on only the day partitions of `source` that differ from the tiers.

    Days are compared by a checksum of ids and timestamps, so matching days are never read in full.
    """

    def compute_checksums(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64("id", "published", "processing_timestamp").cast(
            "decimal(38, 0)"
        )
        grouped_by_day = df.groupBy(F.col(PUBLISHED_DAY).cast("string"))
        return grouped_by_day.agg(F.count("*"), F.sum(row_hash))

    tiers_df = reduce(
        DataFrame.unionByName, (open_tier(stores, tier).scan() for tier in ages.TIERS)
    )
    changed_days = {
        row[0]
        for row in compute_checksums(source.scan())
        .subtract(compute_checksums(tiers_df))
        .collect()
    }
    partitions = (
        partition for partition in source.partitions() if partition[0] in changed_days
    )
    for batch in batched(partitions, MAX_PARTITIONS_PER_OPERATION):
        fill_tiers(
            stores, source.scan().filter(source.in_partitions(batch)), now, retention
        )


def move_aged_rows(stores: Stores, now: datetime, retention: Retention) -> None:
    """Move rows that have aged out of their tier as of `now` to the appropriate older tier.

    Rows are appended to the target tier, unless their row id already exists, before they are
    deleted from the source, so an interrupted run loses no data and a retry creates no duplicates.
    """
    tables = {tier: open_tier(stores, tier) for tier in ages.DATED_TIERS}
    for source_tier, target_tier in combinations(ages.DATED_TIERS, 2):
        aged_df = (
            tables[source_tier]
            .scan()
            .filter(
                published_range_filter(
                    *ages.tier_time_range(target_tier, now, retention)
                )
            )
        )
        if not aged_df.isEmpty():
            tables[target_tier].append_missing(aged_df, _identity())
    for tier in ages.DATED_TIERS[:-1]:
        start, _ = ages.tier_time_range(tier, now, retention)
        delete_before(tables[tier], start)


def scan_tier(stores: Stores, tier: str) -> DataFrame:
    """Read a tier with a `file_format` column, returning each row once even during a conversion."""
    tables = stores.stored_tiers(tier)
    if not tables:
        raise MissingTableError(f"Table {stores.tier(tier).name} does not exist")
    tables_to_scan = [
        table for table in tables if table.require().partitions()
    ] or tables[:1]
    dfs = (
        table.scan().withColumn("file_format", F.lit(table.layout.encoding.file_format))
        for table in tables_to_scan
    )
    return reduce(
        lambda acc, df: acc.unionByName(df.join(acc, ROW_ID, "left_anti")), dfs
    )


def read_tiers(
    stores: Stores, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Union all tiers with a `tier` column, optionally filtered by publication time range."""

    def read_tier(tier: str) -> DataFrame:
        df = scan_tier(stores, tier)
        if start or end:
            df = df.filter(published_range_filter(start, end))
        return df.select(*ARTICLE.names, F.lit(tier).alias("tier"))

    return reduce(DataFrame.unionByName, map(read_tier, ages.TIERS))
