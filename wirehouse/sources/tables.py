"""Partitioned catalog tables with crash-safe writes.

All writes use native Spark commands: insert, dynamic partition overwrite and drop partition.
None of these is atomic on plain files, so each change is first recorded in a small write-ahead
journal. The next writer completes any pending change. Writers are serialized through a lease.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from operator import and_
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wirehouse import files
from wirehouse.operators.joins import anti_join_by_identity
from wirehouse.schemas import struct
from wirehouse.sources.layouts import Layout
from wirehouse.sources.leases import lease

# A partition's column values, as strings.
Partition = tuple[str | None, ...]

# When this column is present, each partition gets one output file per distinct value.
FILE_NO = "_file_no"

# Maximum number of partitions that a bulk operation modifies at a time.
MAX_PARTITIONS_PER_OPERATION = 1_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TABLE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    # Small row groups allow a file to be split across tasks and let lookups skip most of it.
    "parquet.block.size": str(16 << 20),
}


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


def _quote_sql_string(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Table:
    """A table with `schema` columns plus `bookkeeping` columns, which are optional on write."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    layout: Layout
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def partition_columns(self) -> list[str]:
        return [column.name for column in self.layout.partitions]

    @property
    def stored_columns(self) -> list[str]:
        return [*self.schema.names, *self.bookkeeping.names]

    def exists(self) -> bool:
        """Check whether the table exists, re-registering it if an in-memory catalog lacks it."""
        stored_definition = files.read_text(self.spark, self._definition_file)
        in_catalog = self.spark.catalog.tableExists(self.name)
        if stored_definition is None and not in_catalog:
            return False
        if stored_definition != self._definition:
            raise ValueError(
                f"Table {self.name} should be [{self._definition}], but {self.location} holds "
                f"[{stored_definition or 'no such table'}]"
            )
        if not in_catalog:
            self._register()
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def require(self) -> Self:
        """Return this table, or raise `MissingTableError` if it does not exist."""
        if not self.exists():
            raise MissingTableError(f"Table {self.name} does not exist")
        return self

    def create(self) -> Self:
        """Create the table and its namespace if they do not exist. Existing rows are kept.

        Rejects a location containing unrelated files, so that table writes cannot affect them.
        """
        if not self.exists():
            definition_usage = files.get_disk_usage(self.spark, self._definition_file)
            if (
                files.get_disk_usage(self.spark, self.location).files
                > definition_usage.files
            ):
                raise ValueError(
                    f"Cannot create {self.name} in {self.location}: it is not empty"
                )
            files.write_text(self.spark, self._definition_file, self._definition)
            self._register()
        return self

    def scan(self) -> DataFrame:
        """Read all rows with bookkeeping and partition columns, reflecting any pending rewrite."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        change = self._last_note()
        if "staged" not in change:
            return df
        unchanged_df = df.filter(~self.in_partitions(change["partitions"]))
        return unchanged_df.unionByName(self._staged_rows(change).drop(FILE_NO))

    def read(self) -> DataFrame:
        """Read all rows, selecting only the `schema` columns."""
        return self.scan().select(*self.schema.names)

    def partitions(self) -> list[Partition]:
        """List the partitions registered in the catalog."""
        specs = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (
            [part.partition("=")[2] for part in spec[0].split("/")] for spec in specs
        )
        return [
            tuple(None if value == _NULL_PARTITION else value for value in row)
            for row in values
        ]

    def folder_of(self, partition: Partition) -> str:
        """Return the directory for a partition, or for a prefix of its values."""
        pairs = zip(self.partition_columns, partition, strict=False)
        return "/".join(
            [
                self.location,
                *(f"{name}={value or _NULL_PARTITION}" for name, value in pairs),
            ]
        )

    def version(self) -> str | None:
        """Return a version token that changes with every write."""
        return self._last_note().get("version")

    def partition_value(self) -> Column:
        """Return a scanned row's partition values as an array of strings."""
        return F.array(*(F.col(name).cast("string") for name in self.partition_columns))

    def partitions_in(self, df: DataFrame) -> list[Partition]:
        """List the distinct partitions in `df`, which must include the partition columns."""
        partitions_df = df.select(*self.partition_columns).distinct()
        return [
            tuple(row[0])
            for row in partitions_df.select(self.partition_value()).collect()
        ]

    def partitions_for(self, df: DataFrame) -> list[Partition]:
        """List the partitions that `df` would be written to."""
        return self.partitions_in(self._completed(df).select(*self._partition_values()))

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that prunes a scan to `partitions` and never evaluates to null."""

        def null_safe_in(expr: str, values: set[str | None]) -> Column:
            in_list = ", ".join(
                _quote_sql_string(value) for value in sorted(values - {None})
            )
            predicate = (
                f"{expr} IS NOT NULL AND {expr} IN ({in_list})" if in_list else "FALSE"
            )
            return F.expr(
                f"{predicate} OR {expr} IS NULL" if None in values else predicate
            )

        cast_exprs = [f"CAST({name} AS STRING)" for name in self.partition_columns]
        conditions = [
            null_safe_in(cast_exprs[0], {partition[0] for partition in partitions})
        ]
        if len(cast_exprs) > 1:
            path_expr = " || '/' || ".join(
                f"coalesce({expr}, '')" for expr in cast_exprs
            )
            paths = {
                "/".join(value or "" for value in partition) for partition in partitions
            }
            conditions.append(null_safe_in(f"({path_expr})", paths))
        return reduce(and_, conditions)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the table's exclusive write lease for the block, waiting for earlier writers.

        Every write acquires the lease itself. Read-modify-write jobs should wrap both the read
        and the write. Any pending change left by a previous writer is recovered first.
        """
        with lease(self.spark, self._queue_folder):
            self._recover()
            yield

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._write(df, overwrite=False)

    def append_missing(self, df: DataFrame, identity: Column) -> None:
        """Append idempotently, skipping rows whose `identity` exists in the target partitions."""
        with self.writing():
            if self.partitions():
                existing_df = self.scan().filter(
                    self.in_partitions(self.partitions_for(df))
                )
                df = anti_join_by_identity(
                    df, existing_df, identity, spread_by=df.columns
                )
            self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that `df` maps to. Use only for data that can be recomputed."""
        self._write(df, overwrite=True)

    def replace_rows(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `updates_df` on `keys`, which must determine the partition."""
        with self.writing():
            partitions = self.partitions_for(updates_df)
            existing_df = self.scan().filter(self.in_partitions(partitions))
            unchanged_df = existing_df.join(updates_df, list(keys), "left_anti")
            self.rewrite(
                partitions,
                unchanged_df.unionByName(updates_df, allowMissingColumns=True),
            )

    def rewrite(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Replace the contents of `partitions` with `df`, which may read from this table.

        The data is fully staged before any partition changes. All rows must belong to `partitions`.
        """
        if not partitions:
            return
        with self.writing():
            staging = files.ManagedDirectory(self.spark, self.location, "_staged")
            try:
                change = self._stage(
                    self._conform(df), set(partitions), f"{staging.path}/rows"
                )
            except Exception:
                staging.remove()
                raise
            self._note(change)
            self._publish(change)
            staging.remove()

    def delete_where(self, condition: Column) -> None:
        """Delete rows where `condition` is true, rewriting only the affected partitions."""
        keep_condition = ~F.coalesce(condition, F.lit(False))
        with self.writing():
            partitions = self.partitions_in(self.scan().filter(condition))
            for batch in batched(partitions, MAX_PARTITIONS_PER_OPERATION):
                self.rewrite(
                    batch,
                    self.scan().filter(self.in_partitions(batch) & keep_condition),
                )

    def delete_matching(self, key: Column, keys_df: DataFrame) -> None:
        """Delete rows whose `key` appears in `keys_df`, a single-column DataFrame of any size."""
        keys_df = keys_df.toDF("_listed")
        join_condition = key == F.col("_listed")
        with self.writing():
            partitions = self.partitions_in(
                self.scan().join(keys_df, join_condition, "left_semi")
            )
            for batch in batched(partitions, MAX_PARTITIONS_PER_OPERATION):
                existing_df = self.scan().filter(self.in_partitions(batch))
                self.rewrite(
                    batch, existing_df.join(keys_df, join_condition, "left_anti")
                )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop `partitions` and their data without scanning them."""
        if partitions:
            with self.writing():
                self._note({})
                self._drop(partitions)

    def _recover(self) -> None:
        change = self._last_note()
        has_metastore = (
            self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        if not has_metastore and change.get("writer", self._writer) != self._writer:
            # The previous writer used a separate catalog, so our partition metadata is stale.
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        if "staged" in change:
            self._publish(change)
        elif "inserting" in change:
            # An empty insert commits completed task output left by a killed job, which would
            # otherwise appear with the next real insert.
            self._insert(self.spark.table(self.name).limit(0), overwrite=False)
            self.spark.catalog.recoverPartitions(self.name)
            self._note({})

    @property
    def _writer(self) -> str:
        return f"{self.spark.sparkContext.applicationId}/{self.name}"

    @property
    def _queue_folder(self) -> str:
        return f"{self.location}/_writers"

    @property
    def _definition_file(self) -> str:
        return f"{self.location}/_definition"

    @property
    def _change_file(self) -> str:
        return f"{self.location}/_change"

    @property
    def _definition(self) -> str:
        schema_string = struct(self.schema, self.bookkeeping).simpleString()
        return f"{self.layout.encoding.file_format} by {self.layout.label}: {schema_string}"

    def _register(self) -> None:
        # Use a managed table so that dropping a partition deletes its data. Spark only creates
        # managed tables in empty directories, so the location is set in a second step.
        namespace = self.name.rpartition(".")[0]
        namespace_path = f"{self.location.rpartition('/')[0]}/_namespace"
        partition_types = {
            column.name: column.data_type for column in self.layout.partitions
        }
        full_schema = struct(self.schema, self.bookkeeping, **partition_types)
        file_format, compression = self.layout.encoding
        options = (
            _TABLE_OPTIONS | {"compression": compression} | self.layout.options
        ).items()
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(namespace_path)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({full_schema.toDDL()}) USING {file_format} "
            f"OPTIONS ({', '.join(f'{_quote_sql_string(key)} {_quote_sql_string(value)}' for key, value in options)}) "
            f"PARTITIONED BY ({', '.join(self.partition_columns)})"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(self.location)}"
        )

    def _partition_values(self) -> list[Column]:
        return [column.value.alias(column.name) for column in self.layout.partitions]

    def _completed(self, df: DataFrame) -> DataFrame:
        missing_fields = (
            column for column in self.bookkeeping if column.name not in df.columns
        )
        return df.select(
            "*", *(F.lit(None).cast(c.dataType).alias(c.name) for c in missing_fields)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        layout_columns = *self._partition_values(), *{FILE_NO}.intersection(df.columns)
        return self._completed(df).select(*self.stored_columns, *layout_columns)

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        with self.writing():
            self._note({"inserting": True})
            self._insert(self._conform(df), overwrite)
            self._note({})

    def _stage(self, df: DataFrame, partitions: set[Partition], path: str) -> dict:
        change = {
            "staged": path,
            "schema": df.schema.jsonValue(),
            "partitions": list(partitions),
        }
        df.write.parquet(path)
        staged_partitions = set(self.partitions_in(self._staged_rows(change)))
        if not staged_partitions <= partitions:
            raise ValueError(
                f"Rows for {self.name} lie outside the partitions to rewrite"
            )
        return change | {"emptied": list(partitions - staged_partitions)}

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if FILE_NO in df.columns:
            partitioned_df = df.repartition(*self.partition_columns, FILE_NO).drop(
                FILE_NO
            )
        else:
            # Rebalance to write one file per small partition and split large ones across tasks.
            partitioned_df = df.hint("rebalance", *self.partition_columns)
        sorted_df = partitioned_df.sortWithinPartitions(
            *self.partition_columns, *self.layout.sort_by
        )
        sorted_df.write.insertInto(self.name, overwrite=overwrite)

    def _drop(self, partitions: Collection[Partition]) -> None:
        def format_partition_spec(partition: Partition) -> str:
            pairs = zip(self.partition_columns, partition, strict=True)
            return f"PARTITION ({', '.join(f'{name} = {_quote_sql_string(value)}' for name, value in pairs)})"

        for batch in batched(partitions, MAX_PARTITIONS_PER_OPERATION):
            specs = ", ".join(map(format_partition_spec, batch))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def _note(self, change: dict) -> None:
        journal_entry = change | {"writer": self._writer, "version": uuid4().hex}
        # Re-entering the lease fails if it has expired in the meantime.
        with lease(self.spark, self._queue_folder):
            files.write_text(self.spark, self._change_file, json.dumps(journal_entry))

    def _last_note(self) -> dict:
        return json.loads(files.read_text(self.spark, self._change_file) or "{}")

    def _staged_rows(self, change: dict) -> DataFrame:
        schema = StructType.fromJson(change["schema"])
        return self.spark.read.schema(schema).parquet(change["staged"])

    def _publish(self, change: dict) -> None:
        self._insert(self._staged_rows(change), overwrite=True)
        self._drop(change["emptied"])
        self._note({})
