"""Snapshots and external mirrors: copies of data outside the store's own tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirehouse import files
from wirehouse.settings import Mirror
from wirehouse.sources.tables import MissingTableError


@dataclass(frozen=True)
class Snapshot:
    """A Parquet dataset that is fully overwritten on each write.

    All rows are in a single partition. Dynamic partition overwrite replaces it only after the new
    rows are written, so a failed write keeps the old data. The rest of the directory is untouched.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the snapshot has been written, even if it is empty."""
        return files.exists(self.spark, self._partition)

    def require(self) -> Self:
        """Return the snapshot, or raise `MissingTableError` if it was never written."""
        if not self.exists():
            raise MissingTableError(f"Nothing was written to {self.path}")
        return self

    def write(self, df: DataFrame) -> None:
        """Overwrite the snapshot, even if `df` is empty."""
        previous_files = self._file_names()
        snapshot_df = df.select(*self.schema.names, F.lit("latest").alias("copy"))
        writer = snapshot_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("copy")
        writer.mode("overwrite").parquet(self.path)
        # Dynamic partition overwrite is a no-op for empty input, so clear the partition explicitly.
        if self._file_names() == previous_files:
            snapshot_df.drop("copy").limit(0).write.mode("overwrite").parquet(
                self._partition
            )

    def read(self) -> DataFrame:
        """Read the snapshot, or return an empty DataFrame if it was never written."""
        return self.spark.read.schema(self.schema).parquet(
            *[self._partition] * self.exists()
        )

    @property
    def _partition(self) -> str:
        return f"{self.path}/copy=latest"

    def _file_names(self) -> set[str]:
        return set(
            files.get_modification_times(self.spark, self._partition)
            if self.exists()
            else ()
        )


def require_mirror_table(spark: SparkSession, mirror: Mirror) -> None:
    """Raise `MissingTableError` if the mirror is enabled and its configured table does not exist."""
    if mirror.format and mirror.table and not spark.catalog.tableExists(mirror.table):
        raise MissingTableError(f"Table {mirror.table} does not exist")


def append_to_mirror(df: DataFrame, mirror: Mirror) -> None:
    """Append `df` to the external sink by column name. A retried batch is appended again."""
    if not mirror.format:
        return
    writer = df.write.format(mirror.format).options(**mirror.options).mode("append")
    if mirror.table:
        writer.saveAsTable(mirror.table)
    else:
        writer.save()
