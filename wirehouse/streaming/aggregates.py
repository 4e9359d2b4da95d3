"""Streaming aggregations over the topic, persisted to tables and updated for all late data.

No job uses a watermark, since that would drop late records. Aggregations with few keys per hour
or day use Spark's state store. Those with unbounded key cardinality, such as tags and feeds, are
stateless: each batch appends partial aggregates, which are merged on read and by daily maintenance.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.functions.fields import distinct_tags, normalized_category
from wirehouse.functions.json import decode_utf8
from wirehouse.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket_start,
    utc_day,
)
from wirehouse.operators import ages
from wirehouse.operators.parsing import parse_records
from wirehouse.schemas import TAG_COUNTS
from wirehouse.sources.summed import LAST_BATCH, PartialAggregateTable
from wirehouse.sources.tables import Table
from wirehouse.streaming.consumer import Batch, Consumer

TAG_WINDOW = "24 hours"
TAG_WINDOW_SLIDE = "6 hours"
BURST_GAP = timedelta(minutes=30)


def _append_partial_aggregates(
    target: PartialAggregateTable, batch: Batch, partials_df: DataFrame
) -> None:
    batch_partials_df = partials_df.withColumn(
        LAST_BATCH, F.lit(batch.number).cast("long")
    )
    batch.append_once(target.table, batch_partials_df, *target.keys, LAST_BATCH)


def count_by_hour_and_category(consumer: Consumer) -> Table:
    """Maintain record counts by publication hour and category."""
    job_name = "hourly_category_counts"
    table = consumer.stores.hourly_counts.create()
    counts_df = (
        parse_records(consumer.records(job_name), ["published", "category"])
        .dropna(subset=["published"])
        .groupBy(
            time_bucket_start("published", HOUR).alias("hour_start"),
            normalized_category(F.col("category")).alias("category"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    keys = ["hour_start", "category"]
    consumer.run(
        job_name,
        counts_df,
        lambda batch: table.replace_rows(batch.rows, keys),
        "update",
    )
    return table


def track_late_days(consumer: Consumer) -> Table:
    """Track publication days that need reprocessing because articles arrived after they ended."""
    job_name = "late_days"
    table = consumer.stores.late_days.create()
    late_days_df = (
        parse_records(consumer.records(job_name), ["published"])
        .filter(utc_day("arrived_at") > utc_day("published"))
        .groupBy(ages.published_day())
        .agg(
            F.count("*").alias("late_count"),
            F.count_if(ages.is_stale_on_arrival(consumer.settings.retention)).alias(
                "never_hot_count"
            ),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    keys = ["published_day"]
    consumer.run(
        job_name,
        late_days_df,
        lambda batch: table.replace_rows(batch.rows, keys),
        "update",
    )
    return table


def count_tags_in_windows(consumer: Consumer) -> PartialAggregateTable:
    """Maintain record counts per tag over 24-hour arrival-time windows sliding every 6 hours."""
    job_name = "sliding_tag_counts"
    table = consumer.stores.tag_counts.create()

    def write_batch(batch: Batch) -> None:
        partials_df = (
            batch.rows.select("arrived_at", F.explode("tags").alias("tag"))
            .groupBy(F.window("arrived_at", TAG_WINDOW, TAG_WINDOW_SLIDE), "tag")
            .count()
            .select("window.start", "window.end", "tag", "count")
            .toDF(*TAG_COUNTS.names)
        )
        _append_partial_aggregates(table, batch, partials_df)

    parsed_df = parse_records(consumer.records(job_name), ["tags"])
    tags = distinct_tags(F.col("tags")).alias("tags")
    consumer.run(job_name, parsed_df.select("arrived_at", tags), write_batch)
    return table


def track_feed_activity(consumer: Consumer) -> PartialAggregateTable:
    """Maintain traffic per feed in 30-minute buckets, the input to `sessionize_feed_activity`."""
    job_name = "feed_activity"
    table = consumer.stores.feed_activity.create()

    def write_batch(batch: Batch) -> None:
        bucket_start = time_bucket_start("arrived_at", BURST_GAP).alias("slot_start")
        partials_df = batch.rows.groupBy("key", bucket_start).agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.count("*").alias("record_count"),
            F.zeroifnull(F.sum("size")).alias("value_bytes"),
        )
        _append_partial_aggregates(table, batch, partials_df)

    keyed_df = consumer.records(job_name).dropna(subset=["key"])
    size = F.octet_length("value").alias("size")
    consumer.run(
        job_name,
        keyed_df.select(decode_utf8("key").alias("key"), "arrived_at", size),
        write_batch,
    )
    return table


def sessionize_feed_activity(activity_df: DataFrame) -> DataFrame:
    """Group each feed's activity into sessions (bursts), split on gaps longer than 30 minutes.

    Such a gap cannot occur within a time bucket, so the window only needs one row per bucket:
    at most 48 rows per feed per day, regardless of record volume.
    """
    feed_window = Window.partitionBy("key").orderBy("slot_start")
    gap_micros = micros_between(
        F.lag("last_arrival").over(feed_window), "first_arrival"
    )
    return (
        activity_df.withColumn("after_silence", gap_micros > to_micros(BURST_GAP))
        .withColumn("burst_no", F.count_if("after_silence").over(feed_window))
        .groupBy("key", "burst_no")
        .agg(
            F.min("first_arrival").alias("burst_start"),
            F.max("last_arrival").alias("burst_end"),
            F.sum("record_count").alias("record_count"),
            F.sum("value_bytes").alias("value_bytes"),
        )
        .drop("burst_no")
    )
