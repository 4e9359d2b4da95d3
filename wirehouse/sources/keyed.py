"""Tables that support key lookups and retain only the latest versions of each key."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirehouse import files
from wirehouse.operators.ranking import top_per_group
from wirehouse.schemas import BOOLEAN, LONG, struct
from wirehouse.sources.layouts import STAGING_BUCKET, KEY_BUCKET, WRITE_NO, key_bucket
from wirehouse.sources.tables import Table

VERSION_NO = "version_no"

# Staged row metadata: the write sequence number, and whether it supersedes the key's earlier writes.
STAGING_COLUMNS = struct(**{WRITE_NO: LONG, "replaces": BOOLEAN})

MAX_INBOX_SHARE = 0.25
MAX_INBOX_FILES = 500

_SMALL_FILE_BYTES = 16 << 20
_STAGING_PARTITION = (str(STAGING_BUCKET),)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with at most `versions` rows per key, bucketed by the first key column.

    Even a few random ids touch every hash bucket, so merging on write would rewrite the whole
    table every time. Writes are instead appended to a staging partition (the inbox), which daily
    maintenance merges into the buckets. Readers always see the merged result.
    """

    table: Table
    keys: Sequence[str]
    newest_first: Sequence[Column]
    buckets: int
    versions: int = 1

    def create(self) -> Self:
        self.table.create()
        return self

    def require(self) -> Self:
        self.table.require()
        return self

    def scan(self) -> DataFrame:
        """Return the retained rows with metadata columns. Only staged keys need to be ranked."""
        df = self.table.scan()
        if self._has_inbox():
            df = self._merged(df)
        return _drop_staging_columns(df.select(*self.table.stored_columns))

    def read(self) -> DataFrame:
        """Return the retained rows without metadata columns."""
        return self.scan().select(*self.table.schema.names)

    def read_versions(self) -> DataFrame:
        """Return the retained rows with `version_no`, where 1 is the latest version of a key."""
        return self._kept(self.table.scan()).select(
            *self.table.schema.names, VERSION_NO
        )

    def lookup(self, *values: str) -> DataFrame:
        """Return retained rows for a few values of the first key column, pruning other buckets."""
        key = F.col(self.keys[0])
        key_type = self.table.schema[self.keys[0]].dataType
        buckets = (
            key_bucket(F.lit(value).cast(key_type), self.buckets) for value in values
        )
        df = self.table.scan().filter(
            F.col(KEY_BUCKET).isin(STAGING_BUCKET, *buckets) & key.isin(*values)
        )
        return self._kept(df).select(*self.table.schema.names)

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest `versions` rows per key with `version_no`, dropping duplicate writes."""
        if self.versions == 1:
            return top_per_group(df, self.keys, self.newest_first, 1, VERSION_NO)
        version_no = F.dense_rank().over(
            Window.partitionBy(*self.keys).orderBy(*self.newest_first)
        )
        latest_df = df.withColumn(VERSION_NO, version_no).filter(
            F.col(VERSION_NO) <= self.versions
        )
        return latest_df.dropDuplicates([*self.keys, VERSION_NO])

    def upsert(self, df: DataFrame) -> None:
        """Idempotently upsert `df`, resolving conflicts with stored rows by `newest_first`.

        To keep streams fast without scheduled maintenance, the staging partition is compacted when
        it has too many small files, and merged when it grows to a large fraction of the table.
        """
        with self.table.writing():
            self._write(self.newest(df), replaces=False)
            staging_usage = self._usage(STAGING_BUCKET)
            # Hash buckets are evenly sized, so estimate the table size from one of them.
            if (
                staging_usage.size
                > MAX_INBOX_SHARE * self._usage(0).size * self.buckets
            ):
                self.merge_inbox()
            elif (
                staging_usage.files
                > MAX_INBOX_FILES + staging_usage.size // _SMALL_FILE_BYTES
            ):
                self.table.rewrite(
                    [_STAGING_PARTITION], _filter_staged_rows(self.table.scan())
                )

    def overwrite_keys(self, df: DataFrame) -> None:
        """Overwrite all stored rows for the keys in `df`, which must respect the version limit."""
        with self.table.writing():
            self._write(df, replaces=True)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which must respect the version limit."""
        with self.table.writing():
            bucket_partitions = [(str(bucket),) for bucket in range(self.buckets)]
            self.table.rewrite(
                [_STAGING_PARTITION, *bucket_partitions], _drop_staging_columns(df)
            )

    def delete_where(self, condition: Column) -> None:
        """Delete retained rows matching `condition` without resurrecting superseded versions.

        The staging partition is merged in the same pass.
        """
        with self.table.writing():
            if not self._has_inbox():
                self.table.delete_where(condition)
                return
            df = self.table.scan()
            affected_df = _filter_staged_rows(df).unionByName(df.filter(condition))
            partitions = [
                _STAGING_PARTITION,
                *self.table.partitions_for(_drop_staging_columns(affected_df)),
            ]
            merged_df = self._kept(df.filter(self.table.in_partitions(partitions)))
            self.table.rewrite(
                partitions,
                _drop_staging_columns(
                    merged_df.filter(~F.coalesce(condition, F.lit(False)))
                ),
            )

    def merge_inbox(self) -> None:
        """Merge the staging partition into the buckets, dropping superseded rows."""
        self.delete_where(F.lit(False))

    def _write(self, df: DataFrame, replaces: bool) -> None:
        if self.table.partitions():
            staging_cols = {
                WRITE_NO: F.lit(self._next_write_no()),
                "replaces": F.lit(replaces),
            }
            self.table.append(df.withColumns(staging_cols))
        else:
            self.table.append(_drop_staging_columns(df))

    def _next_write_no(self) -> int:
        # The clock preserves write order if the file is lost; the file guards against clock skew.
        spark = self.table.spark
        path = f"{self.table.location}/_last_write"
        write_no = max(time.time_ns(), int(files.read_text(spark, path) or 0) + 1)
        files.write_text(spark, path, str(write_no))
        return write_no

    def _kept(self, df: DataFrame) -> DataFrame:
        overwrite_no = F.when(F.col("replaces"), F.col(WRITE_NO))
        last_overwrite_no = F.max(overwrite_no).over(Window.partitionBy(*self.keys))
        is_live = F.zeroifnull(WRITE_NO) >= F.zeroifnull(last_overwrite_no)
        return self.newest(
            df.withColumn("_stands", is_live).filter("_stands").drop("_stands")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        staged_keys_df = _filter_staged_rows(df).select(*self.keys)
        unchanged_df = df.join(staged_keys_df, list(self.keys), "left_anti")
        affected_df = df.join(staged_keys_df, list(self.keys), "left_semi")
        return unchanged_df.unionByName(self._kept(affected_df).drop(VERSION_NO))

    def _has_inbox(self) -> bool:
        return _STAGING_PARTITION in self.table.partitions()

    def _usage(self, bucket: int) -> files.DiskUsage:
        return files.get_disk_usage(
            self.table.spark, self.table.folder_of((str(bucket),))
        )


def _filter_staged_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(KEY_BUCKET) == STAGING_BUCKET)


def _drop_staging_columns(df: DataFrame) -> DataFrame:
    return df.drop(*STAGING_COLUMNS.names)
