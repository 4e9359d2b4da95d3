"""Per-table backfill offset tracking, so that a stream can detect already backfilled records.

A backfill may write records that the stream has not consumed yet. It saves its maximum offsets
first, and the stream deduplicates a batch against the table only if it overlaps those offsets.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse import files
from wirehouse.sources.tables import Table

# Written sequentially, so that a crash leaves at least one marker intact.
_BACKFILL_MARKERS = ("_backfilled", "_backfilled_copy")


def _topic_partition_key() -> Column:
    return F.concat_ws("/", "topic", "partition_no")


def _read_max_offsets(table: Table) -> dict[str, int]:
    marker_contents = (
        files.read_text(table.spark, f"{table.location}/{name}")
        for name in _BACKFILL_MARKERS
    )
    return json.loads(next(filter(None, marker_contents), "{}"))


def record_backfill_offsets(table: Table, df: DataFrame) -> None:
    """Record the maximum offsets of `df` before it is written. Call inside `table.writing()`."""
    max_offsets = _read_max_offsets(table)
    # Collects only one row per topic partition.
    for partition, offset in (
        df.groupBy(_topic_partition_key()).agg(F.max("offset_no")).collect()
    ):
        max_offsets[partition] = max(offset, max_offsets.get(partition, offset))
    for name in _BACKFILL_MARKERS:
        files.write_text(
            table.spark, f"{table.location}/{name}", json.dumps(max_offsets)
        )


def may_be_backfilled(table: Table, df: DataFrame) -> bool:
    """Return whether a backfill may already have written any row of `df`."""
    max_offsets = _read_max_offsets(table)
    if not max_offsets:
        return False
    offset_map = F.from_json(F.lit(json.dumps(max_offsets)), "map<string, long>")
    in_backfill_range = F.col("offset_no") <= F.try_element_at(
        offset_map, _topic_partition_key()
    )
    return not df.filter(in_backfill_range).isEmpty()
