"""Compaction of the small files produced by appends into fewer, larger files."""

from collections.abc import Callable, Collection, Iterator
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.functions.times import floor_div
from wirehouse.sources.tables import (
    FILE_NO,
    MAX_PARTITIONS_PER_OPERATION,
    Partition,
    Table,
)

TARGET_FILE_BYTES = 128 << 20
# Each rewrite processes about this many target-size files per cluster core.
FILES_PER_CORE = 4


def find_fragmented_partitions(
    table: Table, partitions: Collection[Partition], target_bytes: int
) -> dict[Partition, int]:
    """Return the size in bytes of each fragmented partition in `partitions`.

    A partition is fragmented if it has multiple files that average under half the target size.
    Files are only listed, never opened.
    """
    folders = sorted({table.folder_of(partition[:1]) for partition in partitions})
    files_df = table.spark.read.format("binaryFile").load(
        folders, basePath=table.location
    )
    partition_columns = (
        F.col(column.name).cast(column.data_type) for column in table.layout.partitions
    )
    file_count = F.col("file_count")
    size = F.col("size")
    fragmented_df = (
        files_df.select(*partition_columns, "length")
        .groupBy(table.partition_value().alias("partition"))
        .agg(F.count("*").alias("file_count"), F.sum("length").alias("size"))
        .filter((file_count > 1) & (2 * size < file_count * target_bytes))
    )
    sizes = {tuple(row.partition): row.size for row in fragmented_df.collect()}
    return {
        partition: sizes[partition] for partition in partitions if partition in sizes
    }


def _batch_partitions(
    sizes: dict[Partition, int], max_bytes: int
) -> Iterator[dict[Partition, int]]:
    batch, batch_bytes = {}, 0
    for partition, size in sizes.items():
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = {}, 0
        batch[partition] = size
        batch_bytes += size
    if batch:
        yield batch


def _assign_output_files(
    table: Table, sizes: dict[Partition, int], target_bytes: int
) -> DataFrame:
    """Read the given partitions and assign each row an output file number.

    In large partitions, whole input files are bin-packed into output files, so no group of rows
    spans more files than before. A group that the layout co-locates is written to a single file
    if its input files total less than the target size.
    """
    df = table.scan().filter(table.in_partitions(sizes))
    large_partitions = [
        partition for partition, size in sizes.items() if size > target_bytes
    ]
    if not large_partitions:
        return df.withColumn(FILE_NO, F.lit(0))
    df = df.withColumns(
        {
            "_path": F.col("_metadata.file_path"),
            "_size": F.col("_metadata.file_size"),
            "_set": F.xxhash64(*table.partition_columns, *table.layout.keeps_together),
        }
    )
    input_files_df = (
        df.filter(table.in_partitions(large_partitions))
        .groupBy(*table.partition_columns, "_path", "_size")
        .agg(F.collect_set("_set").alias("_sets"))
    )
    partition_window = Window.partitionBy(*table.partition_columns).orderBy("_path")
    packed_file_no = floor_div(
        F.sum("_size").over(partition_window) - F.col("_size"), target_bytes
    )
    group_window = Window.partitionBy("_set")
    colocated_file_no = F.when(
        F.sum("_size").over(group_window) < target_bytes,
        F.min(FILE_NO).over(group_window),
    )
    assignments_df = (
        input_files_df.withColumn(FILE_NO, packed_file_no)
        .withColumn("_set", F.explode("_sets"))
        .select("_path", "_set", F.coalesce(colocated_file_no, FILE_NO).alias(FILE_NO))
    )
    return df.join(assignments_df, ["_path", "_set"], "left")


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Compact fragmented partitions and return the number of partitions compacted.

    Partitions are rewritten in batches, so only one batch is staged at a time, completed batches
    survive an interruption, and other writers can run between batches. Merged files compress
    better, so partitions with several output files are checked again, making a later run a no-op.
    Rows are unchanged unless `transform` is given, in which case its output replaces them.
    """
    with table.require().writing():
        partitions = table.partitions()
    batches = batched(partitions, MAX_PARTITIONS_PER_OPERATION)
    return sum(
        _compact_partitions(table, batch, target_bytes, transform) for batch in batches
    )


def _compact_partitions(
    table: Table,
    partitions: Collection[Partition],
    target_bytes: int,
    transform: Callable[[DataFrame], DataFrame] | None,
) -> int:
    with table.writing():
        sizes = find_fragmented_partitions(table, partitions, target_bytes)
    max_batch_bytes = (
        FILES_PER_CORE * table.spark.sparkContext.defaultParallelism * target_bytes
    )
    for batch in _batch_partitions(sizes, max_batch_bytes):
        with table.writing():
            df = _assign_output_files(table, batch, target_bytes)
            table.rewrite(batch, transform(df) if transform else df)
    if large_partitions := [
        partition for partition, size in sizes.items() if 2 * size > target_bytes
    ]:
        _compact_partitions(table, large_partitions, target_bytes, None)
    return len(sizes)
