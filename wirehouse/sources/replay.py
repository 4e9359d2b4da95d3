"""Replay of captured topic records in batches, simulating their original arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse import files
from wirehouse.schemas import RECORD
from wirehouse.scratch import create_scratch_dir
from wirehouse.settings import TopicSettings

# Read each replay batch as a single micro-batch, regardless of its size.
_NO_BATCH_LIMIT = {"maxBytesPerTrigger": str(1 << 62)}


class Replay:
    """A directory-backed topic that starts empty and receives one numbered batch at a time."""

    def __init__(self, records_df: DataFrame, batch_no: Column):
        self._spark = records_df.sparkSession
        self._folder = create_scratch_dir(self._spark, "replay")
        self.topic = TopicSettings(
            "folder", f"{self._folder.path}/topic", options=_NO_BATCH_LIMIT
        )
        files.make_dirs(self._spark, self.topic.address)
        batched_df = records_df.select(
            *RECORD.names, batch_no.cast("long").alias("delivery")
        )
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder.path}/waiting")
        partition_dirs = files.list_subdirs(self._spark, f"{self._folder.path}/waiting")
        self.deliveries = sorted(
            int(name.removeprefix("delivery=")) for name in partition_dirs
        )

    def deliver(self, batch_no: int) -> None:
        """Publish the given batch to the topic, if it has any records."""
        if batch_no in self.deliveries:
            self._folder.move(f"waiting/delivery={batch_no}", f"topic/{batch_no}")


def create_two_batch_replay(records_df: DataFrame, split_condition: Column) -> Replay:
    """Create replay batches 0 and 1. Batch 1 starts at each partition's first `split_condition` match."""
    split_offsets_df = (
        records_df.filter(split_condition)
        .groupBy("partition_no")
        .agg(F.min("offset_no").alias("cut"))
    )
    # Safe to broadcast: at most one row per topic partition.
    joined_df = records_df.join(F.broadcast(split_offsets_df), "partition_no", "left")
    return Replay(
        joined_df, F.coalesce(F.col("offset_no") >= F.col("cut"), F.lit(False))
    )
