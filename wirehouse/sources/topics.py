"""News topic sources, backed by Kafka or by a Parquet directory with the same schema."""

import json
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirehouse import files
from wirehouse.functions.times import timestamp_literal
from wirehouse.schemas import RECORD
from wirehouse.session import get_shuffle_partitions
from wirehouse.settings import TopicSettings
from wirehouse.sources.folders import repartition_for_parallelism, read_parquet_stream

# Maximum number of Kafka records per core in each micro-batch.
BATCH_RECORDS_PER_CORE = 250_000


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the record schema."""
    return kafka_df.select(
        "key",
        "value",
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("arrived_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """One or more comma-separated Kafka topics. Requires the `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def source_options(
        self, starting_offsets: str, group_id: str | None = None
    ) -> dict[str, str]:
        """Build Kafka source options for a stream if `group_id` is set, or for a batch read.

        High-volume partitions are split across multiple tasks.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        batch_size = str(BATCH_RECORDS_PER_CORE * num_cores)
        stream_options = (
            {"groupIdPrefix": group_id, "maxOffsetsPerTrigger": batch_size}
            if group_id
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": str(num_cores),
            **stream_options,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all records currently retained in the topic."""
        reader = self.spark.read.format("kafka").options(
            **self.source_options("earliest")
        )
        return from_kafka_columns(reader.load())

    def stream(
        self, group_id: str, starting_offsets: str, checkpoint_dir: str
    ) -> DataFrame:
        """Stream records from `starting_offsets`. Spark checkpoints the initial offsets itself."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(starting_offsets, group_id)
        )
        return from_kafka_columns(reader.load())


@dataclass(frozen=True)
class FolderTopic:
    """A topic whose records arrive as Parquet files under `path`."""

    spark: SparkSession
    path: str
    name: str = TopicSettings.name
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all records in the directory."""
        return (
            self.spark.read.schema(RECORD)
            .options(recursiveFileLookup=True)
            .parquet(self.path)
        )

    def stream(
        self, group_id: str, starting_offsets: str, checkpoint_dir: str
    ) -> DataFrame:
        """Stream records from `starting_offsets`, or the checkpoint's initial offsets if saved."""
        records_df = read_parquet_stream(self.spark, self.path, RECORD, **self.options)
        skipped_offsets = self._skipped_offsets(
            starting_offsets, f"{checkpoint_dir}/start"
        )
        if skipped_offsets:
            offset_map = F.create_map(
                *(F.lit(n).cast("long") for pair in skipped_offsets for n in pair)
            )
            is_skipped = F.col("offset_no") <= F.try_element_at(
                offset_map, "partition_no"
            )
            records_df = records_df.filter(~F.coalesce(is_skipped, F.lit(False)))
        return repartition_for_parallelism(records_df, self.path)

    def publish(self, messages_df: DataFrame, now: datetime) -> None:
        """Append `key` and `value` rows as new records, hash-distributed across partitions."""
        files.make_dirs(self.spark, self.path)
        partition_no = F.pmod(
            F.xxhash64("key", "value"), F.lit(get_shuffle_partitions(self.spark))
        )
        row_num = F.row_number().over(
            Window.partitionBy("partition_no").orderBy("value", "key")
        )
        records_df = (
            messages_df.withColumn("partition_no", partition_no)
            .join(self._end_offsets(), "partition_no", "left")
            .select(
                F.col("key").cast("binary"),
                F.col("value").cast("binary"),
                F.lit(self.name).alias("topic"),
                "partition_no",
                (F.coalesce("end_offset", F.lit(-1)) + row_num).alias("offset_no"),
                timestamp_literal(now).alias("arrived_at"),
            )
        )
        records_df.write.mode("append").parquet(self.path)

    def _end_offsets(self) -> DataFrame:
        return (
            self.read()
            .groupBy("partition_no")
            .agg(F.max("offset_no").alias("end_offset"))
        )

    def _skipped_offsets(
        self, starting_offsets: str, offsets_file: str
    ) -> list[list[int]]:
        offsets_json = files.read_text(self.spark, offsets_file)
        if offsets_json is None:
            # Collects only one row per topic partition.
            end_offsets = (
                self._end_offsets().collect() if starting_offsets == "latest" else []
            )
            offsets_json = json.dumps(sorted(end_offsets))
            files.write_text(self.spark, offsets_file, offsets_json)
        return json.loads(offsets_json)


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, settings: TopicSettings) -> Topic:
    """Return the topic source configured by `settings`."""
    topic_cls = KafkaTopic if settings.kind == "kafka" else FolderTopic
    return topic_cls(spark, settings.address, settings.name, settings.options)
