"""Plans that create, load, maintain and migrate tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.functions.times import DAY
from wirehouse.jobs import analytical, compaction, migration, serving
from wirehouse.operators import ages, versions
from wirehouse.operators.joins import merge_counts
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import (
    EXPORTED_AT,
    RETENTION,
    append_in_parts,
    load,
    load_repartitioned,
    create_workspace,
)
from wirehouse.schemas import ARTICLE
from wirehouse.scratch import materialize
from wirehouse.sources.stores import build_table_inventory
from wirehouse.sources.tables import Table


def _create_populated_table(spark: SparkSession, data_dir: str) -> Table:
    table = create_workspace(spark).articles.create()
    table.append(load(spark, data_dir, "stored_articles"))
    return table


def _create_fragmented_table(spark: SparkSession, data_dir: str) -> Table:
    """Load all stored articles into a new table in several appends to simulate streaming writes."""
    table = create_workspace(spark).articles.create()
    append_in_parts(
        table, load(spark, data_dir, "stored_articles"), "id", "processing_timestamp"
    )
    return table


def create_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both stores, rerun table creation, and return the catalog inventory."""
    stores = create_workspace(spark)
    stores.create_main_tables()
    stores.articles.append(load(spark, data_dir, "stored_articles"))
    stores.hot.overwrite_keys(load(spark, data_dir, "hot_store"))
    stores.create_main_tables()
    return build_table_inventory(
        [stores.articles, stores.hot, stores.article_table("no_such_table")]
    )


def _table_entry_sql(table_name: str, source: str, columns: str) -> str:
    return f"""SELECT '{table_name}' AS table_name, TRUE AS table_exists, count(*) AS row_count,
        string_split('{columns}', ', ') AS column_names FROM {source}"""


TABLE_INVENTORY_SQL = f"""
    {_table_entry_sql("articles", "stored_articles", sql.ARTICLE_COLUMNS)}
    UNION ALL {_table_entry_sql("news_articles", "hot_store", sql.HOT_COLUMNS)}
    UNION ALL SELECT 'no_such_table', FALSE, NULL, NULL"""


def append_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all stored articles to an empty analytical table and read it back."""
    return _create_populated_table(spark, data_dir).read()


APPENDED_ARTICLES_SQL = "SELECT * FROM stored_articles"


def summarize_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and publication time range of each (day, category) partition."""
    return (
        _create_populated_table(spark, data_dir)
        .scan()
        .groupBy("published_day", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
    )


PARTITION_SUMMARY_SQL = f"""
    SELECT {sql.utc_date("published")} AS published_day, category, count(*) AS row_count,
        min(published) AS first_published, max(published) AS last_published
    FROM stored_articles GROUP BY ALL"""


def get_articles_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 10, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 17, 18, tzinfo=UTC),
) -> DataFrame:
    """Return articles published in [`start`, `end`), using partition pruning by day."""
    table = create_workspace(spark).daily_table("articles_by_day").create()
    table.append(load(spark, data_dir, "stored_articles"))
    return analytical.read_range(table, start, end)


ARTICLES_IN_RANGE_SQL = f"""
    SELECT * FROM stored_articles
    WHERE published >= {sql.at("2024-01-10 06:00")} AND published < {sql.at("2024-01-17 18:00")}"""


def compact_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a fragmented table and report rows and before/after file counts per partition."""
    table = _create_fragmented_table(spark, data_dir)
    partition_cols = ["published_day", "category"]

    def count_rows_per_file(is_after: bool) -> DataFrame:
        counts_df = table.scan().groupBy(*partition_cols, "_metadata.file_path").count()
        return counts_df.withColumn("is_after", F.lit(is_after))

    before_df = materialize(count_rows_per_file(is_after=False))
    compaction.compact(table)
    is_after = F.col("is_after")
    return (
        before_df.unionByName(count_rows_per_file(is_after=True))
        .groupBy(*partition_cols)
        .agg(
            F.sum(F.when(is_after, F.col("count"))).alias("row_count"),
            F.count_if(~is_after).alias("files_before"),
            F.count_if(is_after).alias("files_after"),
        )
    )


PARTITION_ROW_COUNTS_SQL = (
    f"SELECT published_day, category, row_count FROM ({PARTITION_SUMMARY_SQL})"
)


def backfill_day(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Backfill the previous day's missing records from the topic and return that day's rows."""
    table = _create_populated_table(spark, data_dir)
    analytical.backfill(
        table, load_repartitioned(spark, data_dir, "raw_news"), now - DAY, now, now
    )
    return analytical.read_range(table, now - DAY, now)


_IS_YESTERDAY = f"{sql.utc_date('published')} = DATE '2024-01-30'"
_BACKFILLED = f"""
    SELECT {sql.ARTICLE_COLUMNS} FROM {sql.TIMESTAMPED} AS parsed
    WHERE {_IS_YESTERDAY} AND NOT {sql.IS_STORED}"""
BACKFILLED_DAY_SQL = (
    f"SELECT * FROM stored_articles WHERE {_IS_YESTERDAY} UNION ALL {_BACKFILLED}"
)


def maintenance_pass(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Count rows per day before and after the daily job, which compacts and backfills yesterday."""
    table = _create_fragmented_table(spark, data_dir)

    def count_rows_per_day(df: DataFrame, count_alias: str) -> DataFrame:
        return df.groupBy(ages.published_day()).agg(F.count("*").alias(count_alias))

    before_df = materialize(count_rows_per_day(table.read(), "rows_before"))
    added_df = analytical.run_daily_maintenance(
        table, load_repartitioned(spark, data_dir, "raw_news"), now
    )
    after_df = count_rows_per_day(table.read(), "rows_after")
    return merge_counts(
        ["published_day"],
        before_df,
        count_rows_per_day(added_df, "rows_added"),
        after_df,
    )


MAINTAINED_DAYS_SQL = f"""
    SELECT {sql.utc_date("published")} AS published_day, count(*) FILTER (NOT is_added) AS rows_before,
        count(*) FILTER (is_added) AS rows_added, count(*) AS rows_after
    FROM (SELECT published, FALSE AS is_added FROM stored_articles
          UNION ALL SELECT published, TRUE FROM ({_BACKFILLED}))
    GROUP BY ALL"""


def deduplicate_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the analytical table and return each row with its copy count."""
    table = _create_populated_table(spark, data_dir)
    duplicate_counts_df = analytical.deduplicate_table(table)
    return (
        table.read()
        .withColumn("row_identity", versions.row_identity())
        .join(duplicate_counts_df, "row_identity", "left")
        .select(*ARTICLE.names, F.coalesce("copies", F.lit(1)).alias("copies"))
    )


DISTINCT_ROWS_SQL = "SELECT *, count(*) AS copies FROM stored_articles GROUP BY ALL"


def delete_expired_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Delete articles older than a year from the analytical table and return the rest."""
    table = _create_populated_table(spark, data_dir)
    analytical.delete_expired(table, now, RETENTION.analytical_days)
    return table.read()


UNEXPIRED_ARTICLES_SQL = f"""
    SELECT * FROM stored_articles WHERE published IS NULL OR published >= {sql.at("2023-01-31")}"""


def merge_current_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge topic records into the current articles table and return each row with its action."""
    current_table = create_workspace(spark).current_articles.create()
    current_table.overwrite_keys(
        versions.current_articles(load(spark, data_dir, "stored_articles"))
    )
    actions_df = serving.merge_records(
        current_table, load_repartitioned(spark, data_dir, "raw_news"), now
    )
    merged_df = (
        current_table.read().join(actions_df, "id", "left").fillna({"action": "kept"})
    )
    return merged_df.select(*ARTICLE.names, "action")


MERGED_ARTICLES_SQL = f"""
    WITH target AS {sql.CURRENT},
    offered AS (
        SELECT {sql.ARTICLE_COLUMNS} FROM {sql.TIMESTAMPED} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY processing_timestamp DESC, {sql.LAST_ARRIVAL_FIRST}) = 1),
    written AS (
        SELECT offered.*, CASE WHEN target.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM offered LEFT JOIN target ON offered.id = target.id
        WHERE target.processing_timestamp IS NULL
            OR offered.processing_timestamp > target.processing_timestamp)
    SELECT * FROM written UNION ALL SELECT *, 'kept' FROM target ANTI JOIN written USING (id)"""


def retain_latest_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest three cells per article field to the versioned table and read it back."""
    cells_table = create_workspace(spark).cells.create()
    cells_table.overwrite_keys(
        cells_table.newest(load(spark, data_dir, "article_cells"))
    )
    return cells_table.read_versions().select(
        "row_key", "qualifier", "version_no", "written_at", "cell_value"
    )


RETAINED_CELLS_SQL = """
    SELECT row_key, qualifier,
        CAST(row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC)
            AS INTEGER) AS version_no,
        written_at, cell_value
    FROM article_cells QUALIFY version_no <= 3"""


def migrate_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy wide-column table to article rows, using each field's latest version."""
    table = create_workspace(spark).articles.create()
    migration.migrate_cells(table, load(spark, data_dir, "article_cells"))
    return table.read().drop("key")


def _latest_cell_sql(qualifier: str) -> str:
    return f"arg_max(cell_value, written_at) FILTER (qualifier = '{qualifier}')"


ARTICLES_FROM_CELLS_SQL = f"""
    SELECT row_key AS id, {_latest_cell_sql("title")} AS title,
        {_latest_cell_sql("description")} AS description, {_latest_cell_sql("author")} AS author,
        {_latest_cell_sql("url")} AS url,
        {sql.parse_iso_timestamp(_latest_cell_sql("published"))} AS published,
        {_latest_cell_sql("category")} AS category, {_latest_cell_sql("language")} AS language,
        {_latest_cell_sql("tags")} AS tags, max(written_at) AS processing_timestamp
    FROM article_cells GROUP BY row_key"""


def generate_content_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic content ID for each legacy row and count the rows that share it."""
    return migration.compute_content_ids(load(spark, data_dir, "legacy_articles"))


def _length_prefixed_sql(text_expr: str) -> str:
    return f"coalesce(strlen({text_expr}) || ':' || {text_expr}, '-')"


CONTENT_IDS_SQL = f"""
    SELECT id, sha256({_length_prefixed_sql("url")} || {_length_prefixed_sql("title")}
            || {_length_prefixed_sql("CAST(epoch_us(published_at) AS VARCHAR)")}) AS content_id,
        count(*) OVER (PARTITION BY url, title, published_at) AS copies
    FROM legacy_articles"""


def migrate_legacy_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Migrate the legacy client's articles to the analytical table and return the inserted rows."""
    table = _create_populated_table(spark, data_dir)
    return migration.migrate_legacy(
        table, load(spark, data_dir, "legacy_articles"), now
    )


MIGRATED_ARTICLES_SQL = f"""
    SELECT source AS key, id, title, coalesce(summary, content) AS description, author, url,
        published_at AS published, category, language, coalesce(tags, []) AS tags,
        {sql.NOW} AS processing_timestamp, copies
    FROM (SELECT *, count(*) OVER article AS copies FROM legacy_articles
          WINDOW article AS (PARTITION BY url, title, published_at)
          QUALIFY id = min(id) OVER article) AS legacy
    WHERE NOT EXISTS (FROM stored_articles AS stored WHERE stored.id = legacy.id)
        AND NOT EXISTS (
            FROM stored_articles AS stored WHERE stored.url = legacy.url AND stored.url <> '')"""
