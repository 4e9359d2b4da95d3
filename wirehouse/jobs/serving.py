"""Reads, upserts and maintenance for tables keyed by article id."""

import json
import time
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse import files
from wirehouse.functions.fields import row_fingerprint
from wirehouse.functions.times import floor_div, timestamp_literal
from wirehouse.operators import ages, quality, versions
from wirehouse.operators.parsing import parse_records
from wirehouse.operators.ranking import with_global_rank
from wirehouse.operators.serving import RECENT_LIMIT, find_article, newest_first
from wirehouse.schemas import ARTICLE, HOT_ARTICLE, LONG, struct
from wirehouse.scratch import materialize
from wirehouse.settings import Retention
from wirehouse.sources.copies import Snapshot
from wirehouse.sources.keyed import KeyedTable
from wirehouse.sources.leases import lease
from wirehouse.sources.stores import Stores
from wirehouse.sources.tables import Table

RANKED_ARTICLE = struct(struct(rank_no=LONG), HOT_ARTICLE)


def get_article(
    hot_table: KeyedTable, article_id: str, category: str | None = None
) -> DataFrame:
    """Look up an article by id, optionally within a category, reading only that id's bucket."""
    return find_article(hot_table.require().lookup(article_id), article_id, category)


def upsert_recent(
    hot_table: KeyedTable,
    rejected_table: Table,
    articles: DataFrame,
    now: datetime,
    retention: Retention,
) -> DataFrame:
    """Upsert the latest hot row per id into the serving table, overwriting any existing row.

    Hot rows whose id cannot be stored go to `rejected_table`. Returns each written `id` with its
    `action`: `inserted` or `replaced`.
    """
    recent_df = articles.filter(ages.is_hot(now, retention))
    batch_df = quality.with_tag_list(
        versions.current_articles(quality.select_valid_serving_rows(recent_df))
    )
    with hot_table.require().table.writing():
        # Any stored version shows that an id exists, so pending inbox writes need not be resolved.
        existing_ids_df = (
            hot_table.table.scan()
            .select("id", F.lit("replaced").alias("action"))
            .distinct()
        )
        upserts_df = materialize(
            batch_df.join(existing_ids_df, "id", "left").fillna({"action": "inserted"})
        )
        hot_table.overwrite_keys(upserts_df)
    rejected_df = quality.with_tag_list(quality.select_invalid_serving_rows(recent_df))
    rejected_table.append_missing(rejected_df, row_fingerprint(*HOT_ARTICLE.names))
    return upserts_df.select("id", "action")


def merge_records(target: KeyedTable, records: DataFrame, now: datetime) -> DataFrame:
    """Merge topic records into a table of current articles without overwriting newer versions.

    Returns each written `id` with its `action`: `inserted` or `updated`.
    """
    incoming_df = versions.get_latest_records(
        quality.fill_processing_timestamp(parse_records(records), now)
    )
    existing_version = F.struct(F.col("processing_timestamp").alias("time")).alias(
        "known"
    )
    is_newer = F.col("known.time").isNull() | (
        F.col("processing_timestamp") > F.col("known.time")
    )
    action = F.when(F.col("known").isNull(), "inserted").when(is_newer, "updated")
    with target.require().table.writing():
        upserts_df = materialize(
            incoming_df.join(target.read().select("id", existing_version), "id", "left")
            .select(*ARTICLE.names, action.alias("action"))
            .dropna(subset=["action"])
        )
        target.overwrite_keys(upserts_df)
    return upserts_df.select("id", "action")


def clean_up(
    hot_table: KeyedTable, now: datetime, days: int = Retention.serving_days
) -> None:
    """Delete articles published more than `days` before `now`. Undated articles are kept."""
    hot_table.require().delete_where(
        F.col("published") < timestamp_literal(ages.cutoff(now, days))
    )


def restore(hot_table: KeyedTable, backup: Snapshot) -> DataFrame:
    """Restore the serving table from `backup`, which must exist.

    Returns each `id` in the table or the backup with its `action`: `removed`, `recovered`,
    `reverted` or `unchanged`.
    """

    def fingerprint_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select("id", row_fingerprint(*backup.schema.names).alias(alias))

    backup_df = backup.require().read()
    action = (
        F.when(F.col("saved").isNull(), "removed")
        .when(F.col("drifted").isNull(), "recovered")
        .when(F.col("saved") != F.col("drifted"), "reverted")
        .otherwise("unchanged")
    )
    with hot_table.create().table.writing():
        joined_df = fingerprint_rows(backup_df, "saved").join(
            fingerprint_rows(hot_table.read(), "drifted"), "id", "full"
        )
        actions_df = materialize(joined_df.select("id", action.alias("action")))
        hot_table.replace_all(backup_df)
    return actions_df


@dataclass(frozen=True)
class RecentView:
    """Materialized view of all dated articles, ranked newest first and partitioned by rank for pagination."""

    spark: SparkSession
    path: str
    block_size: int = 100_000

    def exists(self) -> bool:
        """Return whether the view has been built."""
        return files.exists(self.spark, self._blocks)

    def rebuild(self, articles: DataFrame) -> None:
        """Rebuild the view from `articles`."""
        dated_df = articles.select(*HOT_ARTICLE.names).dropna(subset=["published"])
        ranked_df = with_global_rank(dated_df, newest_first()).withColumn(
            "block", floor_div(F.col("rank_no") - 1, self.block_size)
        )
        writer = ranked_df.sortWithinPartitions("block", "rank_no").write.partitionBy(
            "block"
        )
        files.write_text(self.spark, self._source_file, "{}")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._blocks
        )

    def refresh(self, hot_table: KeyedTable, max_lag_seconds: float = 0) -> None:
        """Rebuild the view if `hot_table` has changed, unless the view is under `max_lag_seconds` old."""
        with lease(self.spark, f"{self.path}/_writers"):
            current_state = {
                "version": hot_table.require().table.version(),
                "time": time.time(),
            }
            last_build = json.loads(
                files.read_text(self.spark, self._source_file) or "{}"
            )
            age_seconds = current_state["time"] - last_build.get("time", 0)
            if last_build and (
                last_build["version"] == current_state["version"]
                or 0 <= age_seconds < max_lag_seconds
            ):
                return
            self.rebuild(hot_table.read())
            files.write_text(self.spark, self._source_file, json.dumps(current_state))

    def read(self) -> DataFrame:
        """Read the entire view."""
        return self._read(self._blocks)

    def ranks(self, first_rank: int, count: int) -> DataFrame:
        """Return `count` articles starting at `first_rank`, listing and reading only their blocks."""
        rank_bounds = first_rank, first_rank + count - 1
        first_block, last_block = (
            (rank - 1) // self.block_size for rank in rank_bounds
        )
        folders = (
            f"{self._blocks}/block={block}"
            for block in range(first_block, last_block + 1)
        )
        existing_folders = takewhile(
            lambda folder: files.exists(self.spark, folder), folders
        )
        return (
            self._read(*existing_folders)
            .filter(F.col("rank_no").between(*rank_bounds))
            .orderBy("rank_no")
        )

    def page(self, page_no: int, size: int = RECENT_LIMIT) -> DataFrame:
        """Return the articles on page `page_no` (1-based). Pages past the end are empty."""
        if min(page_no, size) < 1:
            raise ValueError("Pages count from 1, and have at least one article")
        page_df = self.ranks((page_no - 1) * size + 1, size)
        return page_df.select(F.lit(page_no).cast(LONG).alias("page_no"), "*")

    @property
    def _blocks(self) -> str:
        return f"{self.path}/blocks"

    @property
    def _source_file(self) -> str:
        return f"{self.path}/_source"

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(RANKED_ARTICLE).parquet(*folders).drop("block")


def get_recent_view(stores: Stores) -> RecentView:
    """Return the recent articles view of the store's serving table."""
    return RecentView(stores.spark, stores.folder("recent_articles"))
