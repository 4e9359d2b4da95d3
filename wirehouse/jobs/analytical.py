"""Range reads, backfill, deduplication and retention for tables partitioned by published day."""

from datetime import date, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.fields import normalized_category
from wirehouse.functions.times import (
    DAY,
    MICROSECOND,
    as_utc,
    timestamp_literal,
    start_of_day,
)
from wirehouse.jobs.compaction import TARGET_FILE_BYTES, compact
from wirehouse.operators import ages, quality, versions
from wirehouse.operators.joins import anti_join_by_identity
from wirehouse.operators.parsing import may_be_published_between, parse_records
from wirehouse.schemas import ARTICLE, RECORD_METADATA
from wirehouse.scratch import materialize, temporary_folder
from wirehouse.session import get_shuffle_partitions
from wirehouse.sources.backfills import record_backfill_offsets
from wirehouse.sources.layouts import CATEGORY_KEY, PUBLISHED_DAY
from wirehouse.sources.tables import MAX_PARTITIONS_PER_OPERATION, Table


def published_range_filter(start: datetime | None, end: datetime | None) -> Column:
    """Combine `ages.published_between` with day predicates that enable partition pruning."""
    condition = ages.published_between(start, end)
    if start:
        condition &= F.col(PUBLISHED_DAY) >= as_utc(start).date()
    if end:
        condition &= F.col(PUBLISHED_DAY) <= (as_utc(end) - MICROSECOND).date()
    return condition


def read_range(
    table: Table,
    start: datetime | None,
    end: datetime | None,
    category: str | None = None,
) -> DataFrame:
    """Read rows published in [`start`, `end`), optionally filtered by exact category."""
    df = table.scan().filter(published_range_filter(start, end))
    if category is not None:
        df = df.filter(F.col("category") == category)
        if CATEGORY_KEY in table.partition_columns:
            df = df.filter(F.col(CATEGORY_KEY) == normalized_category(F.lit(category)))
    return df.select(*table.schema.names)


def backfill(
    table: Table, records: DataFrame, start: datetime, end: datetime, now: datetime
) -> DataFrame:
    """Append and return the records published in [`start`, `end`) that are missing from the table.

    Records are matched to existing rows on everything except the processing timestamp. A stream
    that later consumes the backfilled records does not write them again.
    """
    table.require()
    # A day's records are clustered in the topic, so repartition to avoid skew when parsing them.
    candidates_df = records.filter(may_be_published_between(start, end))
    candidates_df = candidates_df.repartition(
        get_shuffle_partitions(table.spark), *RECORD_METADATA.names
    )
    in_range_df = parse_records(candidates_df, ["published"]).filter(
        ages.published_between(start, end)
    )
    parsed_df = parse_records(in_range_df.select(*records.columns))
    with temporary_folder(table.spark, "backfill") as folder:
        staged_df = materialize(
            parsed_df.select(*ARTICLE.names, *RECORD_METADATA.names), folder
        )
        with table.writing():
            existing_df = read_range(table, start, end)
            missing_df = anti_join_by_identity(
                staged_df,
                existing_df,
                versions.version_identity(),
                RECORD_METADATA.names,
            )
            added_df = materialize(quality.fill_processing_timestamp(missing_df, now))
            record_backfill_offsets(table, added_df)
            table.append(added_df)
    return added_df


def run_daily_maintenance(
    table: Table,
    records: DataFrame,
    now: datetime,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the table, backfill the previous UTC day, and return the added rows."""
    today = start_of_day(as_utc(now).date())
    compact(table, target_bytes)
    return backfill(table, records, today - DAY, today, now)


def deduplicate_table(table: Table) -> DataFrame:
    """Remove duplicate rows, rewriting only the partitions that contain duplicates.

    Returns the `row_identity` and the number of `copies` of each duplicated row.
    """

    def scan_with_identity() -> DataFrame:
        return table.scan().withColumn("row_identity", versions.row_identity())

    with table.require().writing():
        duplicates_df = materialize(
            scan_with_identity()
            .groupBy(*table.partition_columns, "row_identity")
            .agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        for batch in batched(
            table.partitions_in(duplicates_df), MAX_PARTITIONS_PER_OPERATION
        ):
            df = scan_with_identity().filter(table.in_partitions(batch))
            table.rewrite(batch, df.dropDuplicates(["row_identity"]))
    return duplicates_df.select("row_identity", "copies")


def delete_before(
    table: Table, cutoff: datetime, time_column: str = "published"
) -> None:
    """Delete rows whose `time_column` is before `cutoff`.

    The table must be partitioned by the day of `time_column`. Earlier days are dropped without a
    scan, and only the cutoff day is rewritten. Rows with a null timestamp are kept.
    """
    cutoff_day = as_utc(cutoff).date()
    with table.require().writing():
        dated_partitions = (
            partition for partition in table.partitions() if partition[0]
        )
        table.drop_partitions(
            [part for part in dated_partitions if _day_precedes(part[0], cutoff_day)]
        )
        if as_utc(cutoff) > start_of_day(cutoff_day):
            on_cutoff_day = F.col(table.partition_columns[0]) == cutoff_day
            table.delete_where(
                on_cutoff_day & (F.col(time_column) < timestamp_literal(cutoff))
            )


def _day_precedes(day: str, limit: date) -> bool:
    # ISO dates sort lexicographically, except that years beyond 9999 have a leading plus sign.
    return not day.startswith("+") and day < limit.isoformat()


def delete_expired(table: Table, now: datetime, days: int) -> None:
    """Delete the rows that were published more than `days` before `now`."""
    delete_before(table, ages.cutoff(now, days))
