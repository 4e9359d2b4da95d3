"""Plans that run streaming queries over the exported topic to maintain aggregates and views."""

from pyspark.sql import DataFrame, SparkSession

from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import table_path, create_topic_consumer
from wirehouse.schemas import LOOKUP_REQUEST
from wirehouse.sources.folders import read_parquet_stream
from wirehouse.streaming import aggregates, lookups, records

_POSITION_COLUMNS = ("partition_no", "offset_no", "arrived_at")


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records resent by a producer and return the stored rows."""
    table = records.drop_resent(create_topic_consumer(spark, data_dir))
    return table.read().select(*_POSITION_COLUMNS, "key", "id", "title", "published")


DEDUPLICATED_RECORDS_SQL = f"""
    SELECT partition_no, offset_no, arrived_at, key, id, title, published
    FROM {sql.PARSED} WHERE octet_length(value) > 0
    QUALIFY row_number() OVER (
        PARTITION BY key, value ORDER BY arrived_at, partition_no, offset_no) = 1"""


def stream_keep_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three versions of each article."""
    versions = records.keep_last_versions(
        create_topic_consumer(spark, data_dir)
    ).read_versions()
    return versions.select(
        "id", "version_no", *_POSITION_COLUMNS, "title", "description", "published"
    )


LAST_VERSIONS_SQL = f"""
    SELECT id,
        CAST(row_number() OVER (PARTITION BY id ORDER BY {sql.LAST_ARRIVAL_FIRST}) AS INTEGER)
            AS version_no,
        partition_no, offset_no, arrived_at, title, description, published
    FROM {sql.PARSED} WHERE id IS NOT NULL QUALIFY version_no <= 3"""


def stream_recent_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent articles per category, using the latest version of each."""
    view = records.keep_recent_view(create_topic_consumer(spark, data_dir))
    return view.read().select("category", "rank_no", "id", "title", "published")


RECENT_BY_CATEGORY_SQL = f"""
    SELECT category,
        CAST(row_number() OVER (PARTITION BY category ORDER BY published DESC, id) AS INTEGER)
            AS rank_no,
        id, title, published
    FROM (SELECT {sql.NORMALIZED_CATEGORY} AS category, id, title, published
          FROM {sql.PARSED} WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LAST_ARRIVAL_FIRST}) = 1)
    WHERE published IS NOT NULL QUALIFY rank_no <= 10"""


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by publication hour and category, including all late arrivals."""
    return aggregates.count_by_hour_and_category(
        create_topic_consumer(spark, data_dir)
    ).read()


HOURLY_CATEGORY_COUNTS_SQL = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', published))) AS hour_start,
        {sql.NORMALIZED_CATEGORY} AS category, count(*) AS record_count, max(arrived_at) AS last_arrival
    FROM {sql.PARSED} WHERE published IS NOT NULL GROUP BY ALL"""


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication days with late-arriving articles, which need compaction or reports rerun."""
    return aggregates.track_late_days(create_topic_consumer(spark, data_dir)).read()


LATE_ARRIVALS_SQL = f"""
    SELECT {sql.utc_date("published")} AS published_day, count(*) AS late_count,
        count(*) FILTER ({sql.IS_STALE}) AS never_hot_count,
        min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM {sql.PARSED} WHERE {sql.utc_date("arrived_at")} > {sql.utc_date("published")} GROUP BY ALL"""


def stream_sliding_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per tag in 24-hour windows that slide every six hours."""
    return aggregates.count_tags_in_windows(
        create_topic_consumer(spark, data_dir)
    ).read()


SLIDING_TAG_COUNTS_SQL = f"""
    SELECT timezone('UTC', step - to_hours(6 * back)) AS window_start,
        timezone('UTC', step + to_hours(24 - 6 * back)) AS window_end, tag, count(*) AS record_count
    FROM (SELECT time_bucket(INTERVAL 6 HOURS, timezone('UTC', arrived_at)) AS step,
              unnest({sql.LOWERCASE_TAGS}) AS tag
          FROM {sql.PARSED}), range(4) AS steps (back)
    GROUP BY ALL"""


def stream_feed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's records, splitting on inactivity gaps longer than 30 minutes."""
    activity = aggregates.track_feed_activity(create_topic_consumer(spark, data_dir))
    return aggregates.sessionize_feed_activity(activity.read())


FEED_BURSTS_SQL = """
    SELECT decode(key) AS key, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end,
        count(*) AS record_count,
        CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
    FROM (SELECT *, count(*) FILTER (silence > 1800000000)
              OVER (PARTITION BY key ORDER BY arrived_at) AS burst_no
          FROM (SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at))
                    OVER (PARTITION BY key ORDER BY arrived_at) AS silence
                FROM raw_news WHERE key IS NOT NULL))
    GROUP BY key, burst_no"""


def stream_outdated_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup requests whose article received a new record within the following hour."""
    requests = read_parquet_stream(
        spark, table_path(data_dir, "lookup_requests"), LOOKUP_REQUEST
    )
    return lookups.track_outdated_lookups(
        create_topic_consumer(spark, data_dir), requests
    ).read()


OUTDATED_LOOKUPS_SQL = f"""
    SELECT request_id, article_id, requested_at, min(arrived_at) AS next_arrival
    FROM lookup_requests JOIN {sql.PARSED} ON id = article_id
    WHERE epoch_us(arrived_at) - epoch_us(requested_at) BETWEEN 1 AND 3600000000
    GROUP BY ALL"""
