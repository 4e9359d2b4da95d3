"""Streaming jobs that join reader requests to article arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.times import to_micros, micros_between
from wirehouse.operators.joins import SkewedKeys, salted_join
from wirehouse.operators.parsing import parse_records
from wirehouse.operators.periods import build_time_range_filter
from wirehouse.operators.sequences import as_of_join
from wirehouse.schemas import LOOKUP_EVENT
from wirehouse.scratch import materialize
from wirehouse.sources.keyed import KeyedTable
from wirehouse.sources.tables import Table
from wirehouse.streaming.consumer import Batch, Consumer

OUTDATED_WITHIN = timedelta(hours=1)


def log_lookups(consumer: Consumer, requests: DataFrame) -> Table:
    """Append the `requests` stream to a table partitioned by day."""
    table = consumer.stores.lookups.create()
    consumer.run(
        "lookups",
        requests,
        lambda batch: batch.append_once(table, batch.rows, "request_id"),
    )
    return table


def outdated_lookups(events: DataFrame) -> DataFrame:
    """Return requests in deduplicated `events` whose article got a new record in the next hour."""
    is_request = F.col("request_id").isNotNull()
    requests = events.filter(is_request).withColumnRenamed(
        "happened_at", "requested_at"
    )
    arrivals = events.filter(~is_request).select(
        "article_id", F.col("happened_at").alias("next_arrival")
    )
    skewed_keys = SkewedKeys(events, ["article_id"])
    joined = as_of_join(
        requests,
        arrivals,
        "article_id",
        "requested_at",
        "next_arrival",
        skewed_keys,
        forward=True,
    )
    return joined.filter(
        micros_between("requested_at", "next_arrival") <= to_micros(OUTDATED_WITHIN)
    )


def track_outdated_lookups(consumer: Consumer, requests: DataFrame) -> KeyedTable:
    """Maintain a table of lookups in the `requests` stream whose result went stale within an hour.

    A stream-stream join would need a watermark, which drops late rows, and would fan out each
    request for a live report to all of its versions. Instead, both streams are appended to one
    events table partitioned by day. Each batch recomputes the join for its own article ids, over
    the hours around its events. A later batch can only find an earlier next arrival, so the upsert
    keeps the earliest one.
    """
    job = "outdated_lookups"
    events_table = consumer.stores.lookup_events.create()
    outdated_table = consumer.stores.outdated_lookups.create()

    def write_batch(batch: Batch) -> None:
        batch.append_once(events_table, batch.rows, *LOOKUP_EVENT.names)
        affected_events = salted_join(
            _filter_nearby_events(events_table, batch.rows),
            batch.rows.select("article_id").distinct(),
            ["article_id"],
            LOOKUP_EVENT.names,
            "left_semi",
        )
        distinct_events = materialize(
            affected_events.select(*LOOKUP_EVENT.names).distinct()
        )
        outdated_table.upsert(outdated_lookups(distinct_events))

    arrivals = parse_records(consumer.records(job), ["id"]).select(
        F.col("id").alias("article_id"), F.col("arrived_at").alias("happened_at")
    )
    events = requests.withColumnRenamed("requested_at", "happened_at").select(
        *LOOKUP_EVENT.names
    )
    events = events.unionByName(arrivals, allowMissingColumns=True)
    consumer.run(job, events.dropna(subset=["article_id"]), write_batch)
    return outdated_table


def _filter_nearby_events(table: Table, new_events: DataFrame) -> DataFrame:
    """Scan stored events, pruning partitions and files more than an hour from all `new_events`."""
    ts = F.unix_micros("happened_at")
    margin = to_micros(OUTDATED_WITHIN)
    bounds = F.array(F.timestamp_micros(ts - margin), F.timestamp_micros(ts + margin))
    boundary_times = new_events.select(F.explode(bounds).alias("happened_at"))
    partition_filter = table.in_partitions(table.partitions_for(boundary_times))
    return table.scan().filter(
        partition_filter
        & build_time_range_filter(new_events, "happened_at", OUTDATED_WITHIN)
    )
