"""Plans for the serving table and its lookup request log."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.jobs import serving as serving_jobs
from wirehouse.operators import serving, versions
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import EXPORTED_AT, RETENTION, load, create_workspace
from wirehouse.schemas import CONTENT_FIELDS
from wirehouse.sources.stores import Stores

LIVE_REPORT_ID = "7c1e5a90-3b4d-4f62-9a18-d05e2c6b7f31"


def _create_stores_with_serving_table(spark: SparkSession, data_dir: str) -> Stores:
    stores = create_workspace(spark)
    stores.hot.create().overwrite_keys(load(spark, data_dir, "hot_store"))
    return stores


def upsert_hot_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert hot articles into the serving table and return each row with its merge action."""
    stores = _create_stores_with_serving_table(spark, data_dir)
    unservable_table = stores.unservable(stores.hot).create()
    articles_df = load(spark, data_dir, "stored_articles")
    actions_df = serving_jobs.upsert_recent(
        stores.hot, unservable_table, articles_df, now, RETENTION
    )
    return stores.hot.read().join(actions_df, "id", "left").fillna({"action": "kept"})


UPSERTED_HOT_TABLE_SQL = f"""
    WITH batch AS (SELECT * REPLACE ({sql.parse_tag_list("tags")} AS tags) FROM {sql.CURRENT_HOT})
    SELECT {sql.HOT_COLUMNS},
        CASE WHEN id IN (SELECT id FROM hot_store) THEN 'replaced' ELSE 'inserted' END AS action
    FROM batch
    UNION ALL SELECT {sql.HOT_COLUMNS}, 'kept' FROM hot_store ANTI JOIN batch USING (id)"""


def cleanup_old_articles(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    retention_days: int = RETENTION.serving_days,
) -> DataFrame:
    """Delete articles older than `retention_days` from the serving table and return the rest."""
    hot_table = _create_stores_with_serving_table(spark, data_dir).hot
    serving_jobs.clean_up(hot_table, now, retention_days)
    return hot_table.read()


CLEANED_HOT_TABLE_SQL = f"""
    SELECT * FROM hot_store WHERE published IS NULL OR published >= {sql.at("2024-01-01")}"""


def back_up_hot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full backup of the serving table to a directory and read it back."""
    backup = create_workspace(spark).backup
    backup.write(load(spark, data_dir, "hot_store"))
    return backup.read()


HOT_TABLE_SQL = "SELECT * FROM hot_store"


def restore_hot_table(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Back up the serving table, upsert and expire rows, then restore it and report each action."""
    stores = _create_stores_with_serving_table(spark, data_dir)
    hot_table = stores.hot
    articles_df = load(spark, data_dir, "stored_articles")
    stores.backup.write(hot_table.read())
    serving_jobs.upsert_recent(
        hot_table, stores.unservable(hot_table).create(), articles_df, now, RETENTION
    )
    serving_jobs.clean_up(hot_table, now, RETENTION.serving_days)
    actions_df = serving_jobs.restore(hot_table, stores.backup)
    return hot_table.read().join(actions_df, "id", "full")


RESTORED_HOT_TABLE_SQL = f"""
    WITH drifted AS (
        SELECT {sql.HOT_COLUMNS} FROM ({UPSERTED_HOT_TABLE_SQL})
        WHERE published IS NULL OR published >= {sql.at("2024-01-01")})
    SELECT *, CASE WHEN id NOT IN (SELECT id FROM drifted) THEN 'recovered'
        WHEN id IN (SELECT id FROM (FROM drifted EXCEPT FROM hot_store)) THEN 'reverted'
        ELSE 'unchanged' END AS action
    FROM hot_store
    UNION ALL BY NAME SELECT id, 'removed' AS action FROM drifted ANTI JOIN hot_store USING (id)"""


def get_article(
    spark: SparkSession,
    data_dir: str,
    article_id: str = LIVE_REPORT_ID,
    categories: Sequence[str | None] = (None, "politics", "sports"),
) -> DataFrame:
    """Look up an article in the serving table once per category. None matches any category."""
    hot_df = load(spark, data_dir, "hot_store")

    def find_in_category(category: str | None) -> DataFrame:
        requested_category = F.lit("any" if category is None else category).alias(
            "asked_category"
        )
        return serving.find_article(hot_df, article_id, category).select(
            requested_category, "*"
        )

    return reduce(DataFrame.unionByName, map(find_in_category, categories))


LIVE_REPORT_LOOKUPS_SQL = f"""
    SELECT asked_category, hot_store.*
    FROM (SELECT unnest(['any', 'politics', 'sports']) AS asked_category)
    JOIN hot_store ON asked_category IN ('any', category) WHERE id = '{LIVE_REPORT_ID}'"""


def get_recent_articles(
    spark: SparkSession, data_dir: str, limit: int = serving.RECENT_LIMIT
) -> DataFrame:
    """Return the most recently published articles in the serving table."""
    return serving.recent_articles(load(spark, data_dir, "hot_store"), limit)


RECENT_ARTICLES_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY published DESC, id) AS INTEGER) AS rank_no, *
    FROM hot_store WHERE published IS NOT NULL QUALIFY rank_no <= 10"""


def build_recent_articles_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a materialized view of dated serving table rows, ranked newest first for pagination."""
    view = serving_jobs.get_recent_view(create_workspace(spark))
    view.rebuild(load(spark, data_dir, "hot_store"))
    return view.read()


RECENT_VIEW_SQL = """
    SELECT row_number() OVER (ORDER BY published DESC, id) AS rank_no, *
    FROM hot_store WHERE published IS NOT NULL"""


def paginate_recent_articles(
    spark: SparkSession, data_dir: str, page_size: int = serving.RECENT_LIMIT
) -> DataFrame:
    """Return the view's first two, middle and last pages, plus the empty page past the end."""
    stores = _create_stores_with_serving_table(spark, data_dir)
    view = serving_jobs.get_recent_view(stores)
    view.refresh(stores.hot)
    last_page = ceil(view.read().count() / page_size)
    page_numbers = sorted({1, 2, ceil(last_page / 2), last_page, last_page + 1} - {0})
    return reduce(
        DataFrame.unionByName,
        (view.page(page_no, page_size) for page_no in page_numbers),
    )


RECENT_PAGES_SQL = f"""
    SELECT (rank_no + 9) // 10 AS page_no, * FROM ({RECENT_VIEW_SQL})
    QUALIFY page_no IN (1, 2, (max(page_no) OVER () + 1) // 2, max(page_no) OVER ())"""


def current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each article in the append-only analytical table."""
    return versions.current_articles(load(spark, data_dir, "stored_articles"))


CURRENT_ARTICLES_SQL = f"SELECT * FROM {sql.CURRENT}"


def get_recent_articles_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent articles per feed, deduplicated by article ID."""
    recent_df = serving.recent_per_group(current_articles(spark, data_dir), "key")
    return recent_df.select("key", "rank_no", "id", "title", "url", "published")


RECENT_BY_FEED_SQL = f"""
    SELECT key,
        CAST(row_number() OVER (PARTITION BY key ORDER BY published DESC, id) AS INTEGER)
            AS rank_no,
        id, title, url, published
    FROM {sql.CURRENT} WHERE published IS NOT NULL QUALIFY rank_no <= 10"""


def build_article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with each version's validity interval and changed fields."""
    return versions.revision_history(load(spark, data_dir, "stored_articles"))


_TIMESTAMPED_VERSIONS = sql.newest(
    "(FROM stored_articles WHERE processing_timestamp IS NOT NULL)",
    "id, processing_timestamp",
)
_CHANGE_CONDITIONS = {
    name: f"version_no > 1 AND {name} IS DISTINCT FROM lag({name}) OVER history"
    for name in CONTENT_FIELDS
}
REVISION_HISTORY_SQL = f"""
    SELECT id, processing_timestamp AS valid_from,
        lead(processing_timestamp) OVER history AS valid_to,
        CAST(row_number() OVER history AS INTEGER) AS version_no, title,
        {sql.matching_names(_CHANGE_CONDITIONS)} AS changed_fields
    FROM {_TIMESTAMPED_VERSIONS} WINDOW history AS (PARTITION BY id ORDER BY processing_timestamp)"""


def get_articles_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged lookup from the serving table, falling back to the analytical table."""
    return serving.resolve_lookups(
        load(spark, data_dir, "lookup_requests"),
        load(spark, data_dir, "hot_store"),
        load(spark, data_dir, "stored_articles"),
    )


_DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM lookup_requests)"
ANSWERED_LOOKUPS_SQL = f"""
    WITH candidates AS (
        SELECT request_id, 'hot' AS store, hot.category AS found_category, title, url, published
        FROM {_DISTINCT_REQUESTS} JOIN hot_store AS hot ON id = lower(article_id)
        UNION ALL
        SELECT request_id, 'analytical', stored.category, title, url, published
        FROM {_DISTINCT_REQUESTS} JOIN {sql.CURRENT} AS stored ON id = article_id
        WHERE lower(article_id) NOT IN (SELECT id FROM hot_store))
    SELECT asked.request_id, article_id, coalesce(store, 'none') AS served_from,
        title, url, published
    FROM {_DISTINCT_REQUESTS} AS asked LEFT JOIN candidates
        ON asked.request_id = candidates.request_id
        AND (category IS NULL OR category = found_category)"""


def article_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged lookup to the article version current at request time (as-of join)."""
    return serving.version_at_request_time(
        load(spark, data_dir, "lookup_requests"),
        load(spark, data_dir, "stored_articles"),
    )


VERSION_AT_REQUEST_SQL = f"""
    SELECT request_id, article_id, requested_at, processing_timestamp AS version_time, title,
        EXISTS (FROM stored_articles AS later
                WHERE later.id = article_id AND later.processing_timestamp > requested_at)
            AS has_later_version
    FROM {_DISTINCT_REQUESTS} ASOF LEFT JOIN {_TIMESTAMPED_VERSIONS}
        ON article_id = id AND requested_at >= processing_timestamp"""


def compute_lookup_demand_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily lookups by the article's tier at request time to evaluate retention limits."""
    requests_df = load(spark, data_dir, "lookup_requests")
    return serving.requests_by_tier(
        requests_df, load(spark, data_dir, "stored_articles"), RETENTION
    )


DEMAND_BY_TIER_SQL = f"""
    SELECT *, request_count / sum(request_count) OVER (PARTITION BY request_day) AS share
    FROM (SELECT {sql.utc_date("requested_at")} AS request_day, {sql.tier("requested_at")} AS tier,
              count(*) AS request_count, count(DISTINCT article_id) AS article_count
          FROM {_DISTINCT_REQUESTS}
          LEFT JOIN (SELECT id, min(published) AS published FROM stored_articles GROUP BY id)
              ON id = article_id
          GROUP BY ALL)"""
