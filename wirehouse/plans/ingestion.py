"""Plans that run the ingest services over the exported topic, and drills of their recovery."""

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.functions.times import (
    DAY,
    EPOCH,
    timestamp_literal,
    time_bucket_index,
    utc_day,
)
from wirehouse.jobs import analytical
from wirehouse.operators import ages
from wirehouse.operators.joins import merge_counts
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.enrichment import enriched_sql, load_enricher
from wirehouse.plans.inputs import (
    EXPORTED_AT,
    RETENTION,
    create_catch_up_consumer,
    load,
    create_workspace,
    create_topic_consumer,
)
from wirehouse.schemas import ARTICLE, ENRICHED_ARTICLE, INT, struct
from wirehouse.scratch import materialize
from wirehouse.settings import START_POSITIONS
from wirehouse.sources.replay import Replay, create_two_batch_replay
from wirehouse.sources.topics import open_topic
from wirehouse.streaming import ingest
from wirehouse.streaming.consumer import Batch
from wirehouse.streaming.maintained import ingest_with_maintenance


def stream_ingest(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """The analytical table after the ingest service has stored the whole topic in it."""
    consumer = create_topic_consumer(spark, data_dir, now)
    table = consumer.stores.articles.create()
    ingest.ingest(consumer)
    return table.read()


INGESTED_ARTICLES_SQL = f"SELECT {sql.ARTICLE_COLUMNS} FROM {sql.TIMESTAMPED}"


def stream_hot_upsert(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """The serving table after the topic's hot records were streamed into it; the last one wins."""
    consumer = create_topic_consumer(spark, data_dir, now)
    hot = consumer.stores.hot.create()
    hot.overwrite_keys(load(spark, data_dir, "hot_store"))
    ingest.ingest_hot(consumer)
    return hot.read()


STREAMED_HOT_TABLE_SQL = f"""
    WITH written AS (
        SELECT * REPLACE (lower(id) AS id, {sql.parse_tag_list("tags")} AS tags)
        FROM {sql.TIMESTAMPED} WHERE {sql.IS_HOT} AND {sql.IS_UUID}
        QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY {sql.LAST_ARRIVAL_FIRST}) = 1)
    SELECT {sql.HOT_COLUMNS} FROM written
    UNION ALL SELECT {sql.HOT_COLUMNS} FROM hot_store ANTI JOIN written USING (id)"""


def stream_ingest_enriched(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """The enriched table after the full service has validated, enriched and stored the topic."""
    consumer = create_topic_consumer(spark, data_dir, now)
    ingest.ingest_enriched(consumer, load_enricher(spark, data_dir))
    is_hot = ages.is_hot(now, RETENTION).alias("is_hot")
    stored = consumer.stores.enriched_articles.scan()
    return stored.select("partition_no", "offset_no", *ENRICHED_ARTICLE.names, is_hot)


ENRICHED_RECORDS_SQL = f"""
    SELECT *, {sql.IS_HOT} AS is_hot FROM ({enriched_sql(
        f"(SELECT partition_no, offset_no, {sql.ARTICLE_COLUMNS} FROM {sql.PARSED})"
    )})"""


def _replay_by_day(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        load(spark, data_dir, "raw_news"), time_bucket_index("arrived_at", DAY)
    )


def _arrived_in_last(days: int, now: datetime) -> Column:
    return F.col("arrived_at") >= timestamp_literal(ages.cutoff(now, days))


def latest_batch_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """The latest-batch folder after the topic has come in one batch per day of arrival."""
    stores = create_workspace(spark)
    replay = _replay_by_day(spark, data_dir)
    snapshot = stores.latest_batch
    for day_no in replay.deliveries:
        replay.deliver(day_no)
        ingest.snapshot_latest_batch(
            create_catch_up_consumer(stores, replay.topic, now), snapshot
        )
    return snapshot.read()


LAST_DAYS_ARTICLES_SQL = f"""
    SELECT {sql.ARTICLE_COLUMNS} FROM {sql.TIMESTAMPED}
    WHERE {sql.utc_date("arrived_at")} = (SELECT max({sql.utc_date("arrived_at")}) FROM raw_news)"""


def storage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table after each day's records were ingested at the midnight that ends it."""
    stores = create_workspace(spark)
    replay = _replay_by_day(spark, data_dir)
    stores.articles.create()
    metrics = stores.metrics.create()
    for day_no in replay.deliveries:
        replay.deliver(day_no)
        ingest.ingest(
            create_catch_up_consumer(stores, replay.topic, EPOCH + (day_no + 1) * DAY)
        )
    batch_day = F.date_sub(utc_day("last_processed"), 1).alias("batch_day")
    return metrics.read().select(batch_day, "*").drop("run_id", "batch_id")


DAILY_BATCH_METRICS_SQL = f"""
    SELECT batch_day, count(*) AS total_articles,
        count(*) FILTER (epoch_us(clock) - epoch_us(published) <= {sql.days(7)}) AS cassandra_count,
        count(*) AS iceberg_count, clock AS last_processed
    FROM (SELECT published, {sql.utc_date("arrived_at")} AS batch_day,
              timezone('UTC', CAST(batch_day + 1 AS TIMESTAMP)) AS clock
          FROM {sql.PARSED})
    GROUP BY batch_day, clock"""


def stream_resume(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """A restart drill: which of three runs on one checkpoint stored each record.

    The last four days of records arrive while the job is down after its first run. The third run
    finds nothing new.
    """
    stores = create_workspace(spark)
    replay = Replay(
        load(spark, data_dir, "raw_news"), 1 + _arrived_in_last(4, now).cast("int")
    )
    consumer = create_catch_up_consumer(stores, replay.topic, now)
    table = stores.article_table(
        "articles_by_run", struct(ARTICLE, run_no=INT)
    ).create()
    for run_no in (1, 2, 3):
        replay.deliver(run_no)
        ingest.append_parsed(consumer, table, run_no=F.lit(run_no))
    return table.scan().select(
        "partition_no", "offset_no", "key", "id", "published", "category", "run_no"
    )


RECORDS_BY_RUN_SQL = f"""
    SELECT partition_no, offset_no, key, id, published, category,
        CASE WHEN arrived_at < {sql.at("2024-01-27")} THEN 1 ELSE 2 END AS run_no
    FROM {sql.PARSED}"""


class DrillFailure(RuntimeError):
    """The failure that a recovery drill causes on purpose."""


def fail_after_first_write(run: Callable[[Callable[[Batch], None]], None]) -> None:
    """Call `run` with an `after_write` step that ends it, and expect no other failure."""

    def fail(batch: Batch) -> None:
        raise DrillFailure(f"Stopped after writing batch {batch.number}")

    try:
        run(fail)
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise


def stream_replay_idempotent(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """A failure drill: the table's rows per day and category after a batch had to be retried.

    The run fails after the last day's records are written, but before the checkpoint says so.
    """
    stores = create_workspace(spark)
    table = stores.articles.create()
    table.append(load(spark, data_dir, "stored_articles"))
    replay = Replay(load(spark, data_dir, "raw_news"), _arrived_in_last(1, now))
    consumer = create_catch_up_consumer(stores, replay.topic, now)
    replay.deliver(0)
    ingest.append_parsed(consumer, table)
    replay.deliver(1)
    fail_after_first_write(lambda fail: ingest.append_parsed(consumer, table, fail))
    ingest.append_parsed(consumer, table)
    return (
        table.scan()
        .groupBy("published_day", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )


ROWS_AFTER_RETRY_SQL = f"""
    SELECT {sql.utc_date("published")} AS published_day, category, count(*) AS row_count,
        count(DISTINCT id) AS distinct_ids
    FROM (SELECT id, published, category FROM stored_articles
          UNION ALL SELECT id, published, category FROM {sql.PARSED})
    GROUP BY ALL"""


def ingest_during_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Each article's rows when the ingest pauses, after a maintenance pass, and at the end.

    The pause comes half a day before `now`, so the pass backfills records that the ingest has yet
    to read. The ingest then resumes with a second pass running beside it.
    """
    stores = create_workspace(spark)
    table = stores.articles.create()
    table.append(load(spark, data_dir, "stored_articles"))
    is_unread = F.col("arrived_at") >= timestamp_literal(now - DAY / 2)
    replay = create_two_batch_replay(load(spark, data_dir, "raw_news"), is_unread)
    consumer = create_catch_up_consumer(stores, replay.topic, now)

    def maintain(time: datetime) -> None:
        analytical.run_daily_maintenance(
            table, open_topic(spark, replay.topic).read(), time
        )

    def counted(name: str) -> DataFrame:
        return table.scan().groupBy("id", "published_day").agg(F.count("*").alias(name))

    replay.deliver(0)
    ingest.ingest(consumer)
    at_pause = materialize(counted("rows_at_pause"))
    replay.deliver(1)
    maintain(now)
    at_resume = materialize(counted("rows_at_resume"))
    ingest_with_maintenance(consumer, maintain)
    return merge_counts(
        ["id", "published_day"], at_pause, at_resume, counted("rows_at_end")
    )


ROWS_AROUND_MAINTENANCE_SQL = f"""
    WITH records AS (
        SELECT {sql.ARTICLE_COLUMNS}, coalesce(offset_no >= min(offset_no)
            FILTER (arrived_at >= {sql.at("2024-01-30 12:00")}) OVER (PARTITION BY partition_no),
            FALSE) AS is_unread
        FROM {sql.PARSED}),
    at_pause AS (SELECT *, FALSE FROM stored_articles UNION ALL FROM records WHERE NOT is_unread),
    staged AS (
        SELECT id, published, 0 AS stage FROM at_pause
        UNION ALL
        SELECT id, published, CASE WHEN {sql.utc_date("published")} = DATE '2024-01-30'
            AND NOT {sql.exists_in_table("at_pause")} THEN 1 ELSE 2 END
        FROM records AS parsed WHERE is_unread)
    SELECT id, {sql.utc_date("published")} AS published_day,
        count(*) FILTER (stage = 0) AS rows_at_pause,
        count(*) FILTER (stage <= 1) AS rows_at_resume, count(*) AS rows_at_end
    FROM staged GROUP BY ALL"""


def stream_from_offsets(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """What two consumers store that join two days before `now`, one at each start position."""
    stores = create_workspace(spark)
    replay = create_two_batch_replay(
        load(spark, data_dir, "raw_news"), _arrived_in_last(2, now)
    )
    tables = {
        start: stores.article_table(f"from_{start}").create()
        for start in START_POSITIONS
    }
    for delivery in (0, 1):
        replay.deliver(delivery)
        for start, table in tables.items():
            consumer = create_catch_up_consumer(
                stores, replay.topic, now, group=start, start=start
            )
            ingest.append_parsed(consumer, table)
    earliest, latest = (
        table.scan().withColumn("start_mode", F.lit(start))
        for start, table in tables.items()
    )
    return (
        earliest.unionByName(latest)
        .groupBy("start_mode", "partition_no")
        .agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.count("*").alias("record_count"),
            F.count("id").alias("article_count"),
        )
    )


CONSUMED_OFFSETS_SQL = f"""
    WITH placed AS (
        SELECT partition_no, offset_no, id, offset_no >= min(offset_no)
            FILTER (arrived_at >= {sql.at("2024-01-29")}) OVER (PARTITION BY partition_no) AS is_new
        FROM {sql.PARSED})
    SELECT start_mode, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
        count(*) AS record_count, count(id) AS article_count
    FROM (SELECT 'earliest' AS start_mode, * FROM placed
          UNION ALL SELECT 'latest', * FROM placed WHERE is_new)
    GROUP BY ALL"""
