"""Append to user-owned catalog tables that also have external writers."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse import files
from wirehouse.operators.joins import multiset_difference
from wirehouse.schemas import ARTICLE
from wirehouse.scratch import materialize
from wirehouse.sources.copies import Snapshot
from wirehouse.sources.tables import MissingTableError

# Upper bound on how much file systems round modification times.
_CLOCK_SKEW_TOLERANCE_SECONDS = 2


@dataclass(frozen=True)
class UserTable:
    """A user-owned table with at least the article columns, in any order and layout.

    The table definition is never altered and has no offset columns, so a retry cannot look up
    its records. Instead, existing rows identical to those in a batch are snapshotted under `notes`
    before the append. Identical rows added since then are attributed to the failed attempt.
    """

    spark: SparkSession
    name: str
    notes: str

    def require(self) -> Self:
        """Validate that the table exists and has all article columns, then return it."""
        if not self.spark.catalog.tableExists(self.name):
            raise MissingTableError(f"Table {self.name} does not exist")
        types = {field.name.lower(): field.dataType for field in self.read().schema}
        if missing_fields := [
            field for field in ARTICLE if types.get(field.name) != field.dataType
        ]:
            column_list = ", ".join(field.simpleString() for field in missing_fields)
            raise ValueError(
                f"Table {self.name} lacks the article columns {column_list}"
            )
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up external writes."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, articles_df: DataFrame) -> None:
        """Append articles, matching columns by name and filling other table columns with null."""
        names = (name.lower() for name in self.spark.table(self.name).columns)
        columns = (
            F.col(name) if name in ARTICLE.names else F.lit(None) for name in names
        )
        articles_df.select(*columns).write.insertInto(self.name)
        # Streams write through a separate session, so refresh to make their changes visible here.
        self.spark.catalog.refreshTable(self.name)

    def append_once(self, articles_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping articles written by an earlier attempt."""
        articles_df = articles_df.select(*ARTICLE.names)
        attempt_file = f"{self.notes}/attempt"
        baseline = Snapshot(self.spark, f"{self.notes}/equal_before", ARTICLE)
        last_attempt = json.loads(files.read_text(self.spark, attempt_file) or "{}")
        if last_attempt.get("batch_no") == batch_id:
            # An empty insert commits completed task output left by a killed job.
            self.append(articles_df.limit(0))
            expected_df = articles_df.unionByName(baseline.read())
            self.append(
                materialize(
                    multiset_difference(
                        expected_df,
                        self._equal_rows(articles_df, last_attempt["since"]),
                    )
                )
            )
            return
        files.write_text(self.spark, attempt_file, "{}")
        since = (
            files.get_modification_times(self.spark, self.notes)["attempt"]
            - _CLOCK_SKEW_TOLERANCE_SECONDS
        )
        baseline.write(self._equal_rows(articles_df, since))
        files.write_text(
            self.spark, attempt_file, json.dumps({"batch_no": batch_id, "since": since})
        )
        self.append(articles_df)

    def _equal_rows(self, articles_df: DataFrame, since: float) -> DataFrame:
        """Return stored rows matching `articles_df`. For file-based tables, scan only new files."""
        df = self.read()
        modified_at = F.col("_metadata.file_modification_time")
        try:
            df = df.filter(modified_at >= F.timestamp_seconds(F.lit(since)))
        except AnalysisException:
            [min_published_micros] = articles_df.agg(
                F.min(F.unix_micros("published"))
            ).first()
            is_in_range = F.col("published") >= F.timestamp_micros(
                F.lit(min_published_micros)
            )
            df = df.filter(F.col("published").isNull() | is_in_range)
        hashes_df = articles_df.select(F.xxhash64(*ARTICLE.names).alias("_row_hash"))
        existing_df = df.select(*ARTICLE.names)
        return existing_df.join(
            hashes_df, F.xxhash64(*ARTICLE.names) == F.col("_row_hash"), "left_semi"
        )
