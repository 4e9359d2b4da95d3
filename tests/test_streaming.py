"""Streaming tests for multiple batches, out-of-order data and failures. Bad records are synthetic."""

import logging
import threading
from _thread import interrupt_main
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    NOW,
    days_before_now,
    article,
    row_multiset,
    list_data_files,
    create_df,
    collect_sorted,
    collect_map,
    make_raw_record,
    record,
    make_uuid,
    write_parquet_file,
)
from tests.faults import Stopped, stopping_at
from wirehouse import cli
from wirehouse.jobs import analytical, upkeep
from wirehouse.operators.enrichment import Enricher
from wirehouse.plans.inputs import create_catch_up_consumer
from wirehouse.schemas import (
    ARTICLE,
    BINARY,
    INT,
    LONG,
    LOOKUP_REQUEST,
    RECORD,
    STRING,
    TIMESTAMP,
    struct,
)
from wirehouse.settings import EnrichmentSwitches, Mirror, Retention, TopicSettings
from wirehouse.sources import folders
from wirehouse.sources.keyed import KeyedTable
from wirehouse.sources.replay import Replay
from wirehouse.sources.tables import MissingTableError, Table
from wirehouse.sources.topics import KafkaTopic, from_kafka_columns
from wirehouse.sources.user_tables import UserTable
from wirehouse.streaming import aggregates, ingest, lookups, records
from wirehouse.streaming.consumer import Consumer
from wirehouse.streaming.maintained import ingest_with_maintenance


@dataclass
class Topic:
    """A file-backed topic and a consumer that processes all available records on each run."""

    folder: Path
    consumer: Consumer

    def send(self, *messages: dict) -> None:
        write_parquet_file(self.folder, messages)

    def run_with_retry(self, job):
        """Run `job` with a failure injected after the batch is written, then retry it."""
        with stopping_at(Consumer, "_deliver", after=True):
            with pytest.raises(StreamingQueryException, match=Stopped.__name__):
                job(self.consumer)
        return job(self.consumer)

    def play(self, job, first_batch: list[dict], second_batch: list[dict]):
        """Run `job` on two batches, delivering the second twice, and return the final result."""
        self.send(*first_batch)
        job(self.consumer)
        self.send(*second_batch)
        return self.run_with_retry(job)


@pytest.fixture
def topic(stores, tmp_path) -> Topic:
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    return Topic(
        topic_dir,
        create_catch_up_consumer(stores, TopicSettings("folder", str(topic_dir)), NOW),
    )


def test_ingest_fails_on_startup_when_table_is_missing(topic):
    with pytest.raises(MissingTableError):
        ingest.ingest(topic.consumer)


def test_ingest_writes_each_record_exactly_once_on_retry(topic, stores, caplog):
    caplog.set_level(logging.INFO, "wirehouse")
    table = stores.articles.create()
    resent = article("a", category="")
    old = article("old", published=days_before_now(9))
    topic.play(
        ingest.ingest,
        [record(0, resent)],
        [record(1, resent), record(2, old), make_raw_record(3, b"{bad")],
    )
    malformed = dict.fromkeys(resent) | {"key": "feed", "processing_timestamp": NOW}
    assert row_multiset(table.read()) == row_multiset([resent, resent, old, malformed])
    assert row_multiset(stores.latest_batch.read()) == row_multiset(
        [resent, old, malformed]
    )
    metric_columns = "batch_id", "total_articles", "iceberg_count", "cassandra_count"
    assert row_multiset(stores.metrics.read(), *metric_columns) == {
        (0, 1, 1, 1): 1,
        (1, 3, 3, 1): 1,
    }
    assert "Batch 1: stored 3 articles, 1 of them hot" in caplog.text
    assert "Title old" in caplog.text


def test_empty_batch_writes_nothing(topic, stores):
    table = stores.articles.create()
    topic.send(record(0, article("a")))
    ingest.ingest(topic.consumer)
    files_before = list_data_files(table) | list_data_files(stores.metrics)
    topic.send()
    ingest.ingest(topic.consumer)
    assert list_data_files(table) | list_data_files(stores.metrics) == files_before
    assert collect_sorted(stores.latest_batch.read(), "id") == ["a"]


def test_write_failure_propagates_and_retry_keeps_processing_timestamp(topic, stores):
    table = stores.articles.create()
    topic.send(record(0, article("a", processing_timestamp=None)))
    with stopping_at(Table, "_insert"), pytest.raises(StreamingQueryException):
        ingest.ingest(topic.consumer)
    assert table.read().isEmpty() and stores.metrics.read().isEmpty()
    ingest.ingest(replace(topic.consumer, clock=lambda: days_before_now(-1)))
    assert collect_map(table.read(), "id", "processing_timestamp") == {"a": NOW}


def test_interval_triggered_stream_finishes_current_batch_on_interrupt(
    spark, topic, stores
):
    table = stores.articles.create()
    consumer = create_catch_up_consumer(
        stores, topic.consumer.settings.topic, NOW, batch_interval="1 second"
    )

    def write_batch(batch) -> None:
        if batch.number == 0:
            topic.send(record(1, article("b")))
        else:
            interrupt_main()
        batch.append_once(table, batch.rows)

    topic.send(record(0, article("a")))
    with pytest.raises(SystemExit), cli._graceful_shutdown():
        consumer.run(
            "timed", ingest.parse_articles(consumer.records("timed")), write_batch
        )
    assert collect_sorted(table.read(), "id") == ["a", "b"] and not spark.streams.active
    topic.consumer.run(
        "timed", ingest.parse_articles(consumer.records("timed")), pytest.fail
    )


def test_ingest_skips_records_backfilled_while_paused(spark, topic, stores):
    table = stores.articles.create()
    topic.send(record(0, article("a")))
    ingest.ingest(topic.consumer)
    topic.send(
        record(1, article("b")), record(2, article("a")), record(3, article("b"))
    )
    backfilled_df = analytical.run_daily_maintenance(
        table, spark.read.parquet(str(topic.folder)), NOW
    )
    assert collect_sorted(backfilled_df, "offset_no") == [1, 3]
    ingest.ingest(topic.consumer)
    topic.send(record(4, article("b")))
    with stopping_at(Table, "append_missing"):
        ingest.ingest(topic.consumer)
    assert collect_sorted(table.scan(), "offset_no") == [0, 1, 2, 3, 4]


def test_failed_maintenance_is_reported_and_retried_while_ingest_continues(
    topic, stores, caplog, monkeypatch
):
    def fail(_now) -> None:
        raise Stopped("maintenance")

    table = stores.articles.create()
    topic.send(record(0, article("a")))
    with pytest.raises(Stopped):
        ingest_with_maintenance(topic.consumer, fail)
    assert (
        collect_sorted(table.read(), "id") == ["a"]
        and "maintenance pass failed" in caplog.text
    )

    succeeded = threading.Event()
    attempts = iter([fail, lambda _now: succeeded.set()])
    monkeypatch.setattr(
        "wirehouse.streaming.maintained.ingest", lambda _: succeeded.wait(30)
    )
    ingest_with_maintenance(
        topic.consumer, lambda now: next(attempts)(now), check_seconds=0.01
    )
    assert succeeded.is_set()


@pytest.mark.parametrize("after", [False, True])
def test_user_table_ingest_is_idempotent_on_retry(spark, topic, stores, after):
    stores.articles.create()
    table_name = f"{stores.settings.namespace}.own"
    duplicate = article("equal")
    settings = replace(
        topic.consumer.settings, storage=replace(stores.settings, user_table=table_name)
    )
    consumer = replace(topic.consumer, settings=settings)
    with pytest.raises(MissingTableError):
        ingest.ingest_into_user_table(consumer)
    initial_df = create_df(spark, [duplicate]).select(
        *sorted(ARTICLE.names), F.lit(1).alias("extra")
    )
    initial_df.write.partitionBy("language").saveAsTable(table_name)
    columns = spark.table(table_name).columns

    topic.send(record(0, duplicate), record(1, duplicate), record(2, article("b")))
    with stopping_at(UserTable, "append", after=after), pytest.raises(
        StreamingQueryException
    ):
        ingest.ingest_into_user_table(consumer)
    spark.sql(f"INSERT INTO {table_name} (id) VALUES ('manual')")
    ingest.ingest_into_user_table(consumer)
    stored_df = spark.table(table_name)
    assert collect_sorted(stored_df, "id") == ["b", "equal", "equal", "equal", "manual"]
    assert stored_df.columns == columns


def test_user_table_requires_all_article_columns(spark, stores):
    stores.articles.create()
    table_name = f"{stores.settings.namespace}.narrow"
    create_df(spark, []).drop("url").write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="url:string"):
        UserTable(spark, table_name, stores.folder("notes")).require()


def test_consumer_group_uses_starting_offsets_only_without_checkpoint(topic, stores):
    def consume(group: str, start: str) -> list[str]:
        table = stores.article_table(group).create()
        topic_settings = topic.consumer.settings.topic
        consumer = create_catch_up_consumer(
            stores, topic_settings, NOW, group=group, start=start
        )
        ingest.append_parsed(consumer, table)
        return collect_sorted(table.read(), "id")

    topic.send(record(7, article("before")))
    assert consume("late", "latest") == []
    topic.send(
        record(8, article("after")), record(1, article("new partition"), partition_no=1)
    )
    assert consume("late", "earliest") == ["after", "new partition"]
    assert consume("early", "earliest") == ["after", "before", "new partition"]


def test_batch_size_limit_splits_backlog_but_not_replay_delivery(
    spark, topic, stores, monkeypatch
):
    def collect_batch_sizes(consumer: Consumer) -> list[int]:
        sizes = []
        consumer.run(
            "sizes",
            consumer.records("sizes"),
            lambda batch: sizes.append(batch.rows.count()),
        )
        return sizes

    monkeypatch.setattr(folders, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(3):
        topic.send(make_raw_record(offset, b"{}"))
    assert collect_batch_sizes(topic.consumer) == [1, 1, 1]
    replay = Replay(spark.read.parquet(str(topic.folder)), F.lit(0))
    replay.deliver(0)
    assert collect_batch_sizes(
        create_catch_up_consumer(stores, replay.topic, NOW, group="replay")
    ) == [3]


def test_repartitions_only_when_input_size_is_within_thresholds(
    spark, topic, monkeypatch
):
    def count_partitions() -> int:
        df = spark.read.parquet(str(topic.folder))
        return folders.repartition_for_parallelism(
            df, str(topic.folder)
        ).rdd.getNumPartitions()

    topic.send(make_raw_record(0, b"{}"))
    assert count_partitions() == 1
    monkeypatch.setattr(folders, "MIN_SPREAD_BYTES_PER_TASK", 1)
    assert count_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(folders, "MAX_SPREAD_BYTES_PER_TASK", 1)
    assert count_partitions() == 1


def test_ingest_writes_each_batch_to_mirror(spark, topic, stores, tmp_path):
    stores.articles.create()
    mirror = Mirror("parquet", options={"path": str(tmp_path / "mirror")})
    settings = replace(topic.consumer.settings, analytical_mirror=mirror)
    topic.send(record(0, article("a")))
    ingest.ingest(replace(topic.consumer, settings=settings))
    assert row_multiset(spark.read.parquet(mirror.options["path"])) == row_multiset(
        [article("a")]
    )


def test_hot_table_keeps_latest_hot_record_regardless_of_batch_order(topic, stores):
    hot_table = stores.hot.create()
    topic.play(
        ingest.ingest_hot,
        [
            record(5, article(make_uuid(1), title="last")),
            record(6, article(make_uuid(2), author="Ana")),
        ],
        [
            record(1, article(make_uuid(1), title="overtaken")),
            record(7, article(make_uuid(2).upper(), title="revised")),
            record(
                8, article(make_uuid(1), title="not hot", published=days_before_now(8))
            ),
            record(9, article("no uuid")),
        ],
    )
    assert row_multiset(hot_table.read(), "id", "title", "author", "tags") == {
        (make_uuid(1), "last", None, ()): 1,
        (make_uuid(2), "revised", None, ()): 1,
    }
    assert collect_sorted(stores.unservable(hot_table).read(), "id") == ["no uuid"]


def test_enriched_ingest_is_idempotent_across_all_outputs(topic, stores):
    enricher = Enricher.of(
        EnrichmentSwitches(sentiment=False, topics=False, keywords=False)
    )
    topic.play(
        lambda consumer: ingest.ingest_enriched(consumer, enricher),
        [make_raw_record(0, b"")],
        [
            record(1, article(make_uuid(1), description="Ana Bel spoke.")),
            record(2, article(make_uuid(2), published=days_before_now(20))),
            record(3, article(make_uuid(3), language=None)),
        ],
    )
    entities = {make_uuid(1): ["Ana Bel"]}
    assert collect_map(
        stores.enriched_articles.read(), "id", "entities"
    ) == entities | {make_uuid(2): []}
    assert collect_map(stores.enriched_hot.read(), "id", "entities") == entities
    reasons = collect_map(stores.quarantine.read(), "offset_no", "reason")
    assert reasons == {0: "empty_value", 3: "missing_field"}
    assert collect_map(
        stores.enriched_metrics.read(), "batch_id", "total_articles"
    ) == {0: 0, 1: 2}


def test_deduplication_keeps_first_copy_of_resent_record(topic):
    first = article("a")
    second = article("b", published=days_before_now(300))
    table = topic.play(
        records.drop_resent,
        [
            record(5, first),
            record(6, second),
            record(7, second),
            make_raw_record(8, b"{bad", key=None),
        ],
        [
            record(1, first),
            record(10, second),
            record(11, second, key=b"other feed"),
            record(12, first | {"title": "revised"}),
            make_raw_record(13, b"{bad", key=None),
            make_raw_record(14, b""),
            make_raw_record(15, None),
        ],
    )
    assert collect_sorted(table.read(), "offset_no") == [1, 6, 8, 11, 12]


def test_keeps_latest_three_versions_across_batches(topic):
    table = topic.play(
        records.keep_last_versions,
        [record(offset, article("a")) for offset in (2, 4, 6)],
        [record(1, article("a")), record(5, article("a")), record(7, article("A"))],
    )
    versions = row_multiset(table.read_versions(), "id", "version_no", "offset_no")
    assert versions == dict.fromkeys(
        [("a", 1, 6), ("a", 2, 5), ("a", 3, 4), ("A", 1, 7)], 1
    )


@pytest.mark.parametrize(
    ("revision", "expected"),
    [
        (record(9, article("new", published=days_before_now(1.5))), ["a", "new"]),
        (record(9, article("a", category="SPORTS")), ["b", "c"]),
        (record(9, article("b", published=None)), ["a", "c"]),
        (record(0, article("c", published=NOW)), ["a", "b"]),
    ],
)
def test_recent_view_reflects_revisions(topic, revision, expected):
    view = topic.play(
        lambda consumer: records.keep_recent_view(consumer, limit=2),
        [
            record(days, article(article_id, published=days_before_now(days)))
            for days, article_id in enumerate("abc", 1)
        ],
        [revision],
    )
    politics_df = view.read().filter("category = 'politics'")
    assert collect_map(politics_df, "rank_no", "id") == dict(enumerate(expected, 1))


def test_recent_view_scans_all_headlines_only_when_reserve_is_exhausted(
    topic, monkeypatch
):
    def send_and_collect_ids(*messages: dict) -> list[str]:
        topic.send(*messages)
        view = records.keep_recent_view(topic.consumer, limit=1)
        return collect_sorted(view.read().filter("category = 'politics'"), "id")

    monkeypatch.setattr(records, "RESERVE_FACTOR", 2)
    first_batch = (
        record(days, article(article_id, published=days_before_now(days)))
        for days, article_id in enumerate("abc", 1)
    )
    assert send_and_collect_ids(*first_batch) == ["a"]
    with stopping_at(KeyedTable, "read"):
        backdated = record(4, article("a", published=days_before_now(9)))
        assert send_and_collect_ids(
            backdated, record(5, article("d", published=days_before_now(4)))
        ) == ["b"]
    assert send_and_collect_ids(record(6, article("b", category="sports"))) == ["c"]


def test_count_batches_are_append_only_and_idempotent_after_compaction(topic, stores):
    topic.send(record(0, article("a", tags="x")))
    counts = aggregates.count_tags_in_windows(topic.consumer)
    files_before = list_data_files(counts.table)
    topic.send(record(1, article("b", tags="x")))
    with stopping_at(Consumer, "_deliver", after=True), pytest.raises(
        StreamingQueryException
    ):
        aggregates.count_tags_in_windows(topic.consumer)
    assert files_before < list_data_files(counts.table)
    upkeep.maintain_all(stores, Retention(), NOW)
    aggregates.count_tags_in_windows(topic.consumer)
    assert collect_sorted(counts.table.read(), "record_count") == [2] * 4


def test_hourly_counts_include_arbitrarily_late_records(topic):
    old_article = article("old", published=days_before_now(400, minutes=-5))
    table = topic.play(
        aggregates.count_by_hour_and_category,
        [
            record(0, old_article),
            record(1, article("future", published=days_before_now(-6000))),
        ],
        [
            record(2, old_article | {"category": " Politics"}),
            record(3, article("a", published=None)),
        ],
    )
    assert collect_map(table.read(), "hour_start", "record_count") == {
        days_before_now(400): 2,
        days_before_now(-6000): 1,
    }


def test_daily_late_arrival_stats_accumulate_across_batches(topic):
    late_article = article("late", published=days_before_now(8))
    table = topic.play(
        aggregates.track_late_days,
        [
            record(0, late_article, arrived_at=days_before_now(1)),
            record(1, article("same day")),
        ],
        [record(2, late_article, arrived_at=days_before_now(1, microseconds=-1))],
    )
    assert row_multiset(table.read(), *table.schema.names) == {
        (
            days_before_now(8).date(),
            2,
            1,
            days_before_now(1),
            days_before_now(1, microseconds=-1),
        ): 1
    }


def test_tag_is_counted_once_per_record_in_four_sliding_windows(topic):
    table = topic.play(
        aggregates.count_tags_in_windows,
        [record(0, article("a", tags="X, x"), arrived_at=NOW)],
        [
            record(
                1, article("b", tags=["x"]), arrived_at=days_before_now(microseconds=1)
            )
        ],
    )
    counts_by_hours_ago = {0: 1, 6: 2, 12: 2, 18: 2, 24: 1}
    assert collect_map(table.read(), "window_start", "record_count") == {
        days_before_now(hours=hours): count
        for hours, count in counts_by_hours_ago.items()
    }


def test_late_record_merges_two_sessions(topic):
    def make_record_at(minutes_ago: float, value: bytes | None = b"ab") -> dict:
        return make_raw_record(
            int(minutes_ago), value, arrived_at=days_before_now(minutes=minutes_ago)
        )

    activity = topic.play(
        aggregates.track_feed_activity,
        [make_record_at(-30), make_record_at(30), make_record_at(60.001)],
        [make_record_at(0, None), make_record_at(45) | {"key": None}],
    )
    sessions_df = aggregates.sessionize_feed_activity(activity.read())
    assert row_multiset(
        sessions_df, "burst_start", "burst_end", "record_count", "value_bytes"
    ) == {
        (days_before_now(minutes=60.001), days_before_now(minutes=60.001), 1, 2): 1,
        (days_before_now(minutes=30), days_before_now(minutes=-30), 3, 4): 1,
    }


def test_detects_outdated_lookups_when_either_stream_is_late(spark, topic, tmp_path):
    def send_requests(*requests: tuple[int, str, float]) -> None:
        rows = (
            {
                "request_id": request_id,
                "article_id": article_id,
                "requested_at": days_before_now(minutes=minutes),
            }
            for request_id, article_id, minutes in requests
        )
        write_parquet_file(tmp_path / "requests", rows, LOOKUP_REQUEST)

    def run_job(consumer: Consumer):
        requests_df = folders.read_parquet_stream(
            spark, str(tmp_path / "requests"), LOOKUP_REQUEST
        )
        return lookups.track_outdated_lookups(consumer, requests_df)

    send_requests((1, "a", 30), (1, "a", 30), (2, "b", 10))
    topic.send(record(0, article("a"), arrived_at=days_before_now(minutes=-30)))
    run_job(topic.consumer)
    send_requests((3, "a", -10), (4, "a", -30), (5, "a", 50.001), (6, None, 0))
    topic.send(record(1, article("a"), arrived_at=days_before_now(minutes=-10)))
    outdated_df = topic.run_with_retry(run_job).read()
    assert collect_map(outdated_df, "request_id", "next_arrival") == {
        1: days_before_now(minutes=-10),
        3: days_before_now(minutes=-30),
    }


def test_converts_kafka_messages_to_record_schema(spark):
    kafka_schema = struct(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    message = dict(
        zip(
            kafka_schema.names, [b"feed", b"{}", "raw_news", 0, 2**33, NOW], strict=True
        )
    )
    converted_df = from_kafka_columns(create_df(spark, [message], kafka_schema))
    assert converted_df.schema == RECORD
    expected = [make_raw_record(0, b"{}", offset_no=2**33, arrived_at=NOW)]
    assert row_multiset(converted_df, *RECORD.names) == row_multiset(
        expected, *RECORD.names
    )


def test_kafka_max_offsets_per_trigger_has_overridable_default(spark):
    default_topic = KafkaTopic(spark, "broker.example:9092", "news")
    assert (
        int(default_topic.source_options("latest", "group")["maxOffsetsPerTrigger"]) > 0
    )
    assert "maxOffsetsPerTrigger" not in default_topic.source_options("earliest")
    custom_options = replace(
        default_topic, options={"maxOffsetsPerTrigger": "7"}
    ).source_options("latest", "group")
    assert (
        custom_options["maxOffsetsPerTrigger"],
        custom_options["startingOffsets"],
    ) == ("7", "latest")
