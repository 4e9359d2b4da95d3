"""Plans that assign articles to storage tiers by age and manage those tiers."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.functions.times import DAY, timestamp_literal
from wirehouse.jobs import tiers
from wirehouse.operators import ages
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import EXPORTED_AT, RETENTION, load, create_workspace
from wirehouse.schemas import ARTICLE
from wirehouse.sources.stores import Stores


def get_hot_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return stored rows published in the last seven days or dated in the future."""
    return load(spark, data_dir, "stored_articles").filter(ages.is_hot(now, RETENTION))


HOT_ARTICLES_SQL = f"SELECT * FROM stored_articles WHERE {sql.IS_HOT}"


def assign_tier(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Assign each stored row a tier: hot, warm, cold, archive, or unknown if undated."""
    tier_col = ages.tier_at(timestamp_literal(now), RETENTION).alias("tier")
    return load(spark, data_dir, "stored_articles").select("id", "published", tier_col)


ASSIGNED_TIERS_SQL = (
    f"SELECT id, published, {sql.tier(sql.NOW)} AS tier FROM stored_articles"
)


def compute_tier_sizes(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Count rows, distinct articles and text bytes per tier for capacity planning."""
    return ages.tier_sizes(load(spark, data_dir, "stored_articles"), now, RETENTION)


TIER_SIZES_SQL = f"""
    SELECT tier, count(bytes) AS row_count, count(DISTINCT id) AS distinct_ids,
        CAST(coalesce(sum(bytes), 0) AS BIGINT) AS text_bytes,
        min(published) AS oldest, max(published) AS newest
    FROM (SELECT unnest(['hot', 'warm', 'cold', 'archive', 'unknown']) AS tier)
    LEFT JOIN (SELECT id, published, {sql.tier(sql.NOW)} AS tier,
                   strlen(concat(title, description)) AS bytes
               FROM stored_articles) USING (tier)
    GROUP BY tier"""


def _write_and_read_tier(
    spark: SparkSession, data_dir: str, tier: str, now: datetime
) -> DataFrame:
    stores = create_workspace(spark)
    tiers.fill_tier(
        stores, tier, load(spark, data_dir, "stored_articles"), now, RETENTION
    )
    return stores.tier(tier).read()


def write_cold_tier(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Write articles between 30 and 365 days old to the cold tier and read it back."""
    return _write_and_read_tier(spark, data_dir, "cold", now)


COLD_ARTICLES_SQL = f"SELECT * FROM stored_articles WHERE {sql.tier(sql.NOW)} = 'cold'"


def write_archive_tier(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Write articles older than 365 days to the archive tier (Avro or ORC) and read it back."""
    return _write_and_read_tier(spark, data_dir, "archive", now)


ARCHIVED_ARTICLES_SQL = (
    f"SELECT * FROM stored_articles WHERE {sql.tier(sql.NOW)} = 'archive'"
)


def convert_tier_format(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Convert the cold tier to ORC and the archive tier to Parquet, and return their rows."""
    formats = {"cold": "orc", "archive": "parquet"}
    codecs = {"cold": "zlib", "archive": "zstd"}
    stores = create_workspace(spark)
    for tier in formats:
        tiers.fill_tier(
            stores, tier, load(spark, data_dir, "stored_articles"), now, RETENTION
        )
    stores = Stores(
        spark, replace(stores.settings, tier_format=formats, tier_compression=codecs)
    )
    tiers.convert_tiers(stores)
    cold_df, archive_df = (
        tiers.scan_tier(stores, tier).withColumn("tier", F.lit(tier))
        for tier in formats
    )
    return cold_df.unionByName(archive_df).select(*ARTICLE.names, "tier", "file_format")


CONVERTED_TIERS_SQL = f"""
    SELECT *, 'cold' AS tier, 'orc' AS file_format FROM ({COLD_ARTICLES_SQL})
    UNION ALL SELECT *, 'archive', 'parquet' FROM ({ARCHIVED_ARTICLES_SQL})"""


def roll_over_tiers(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Populate the tiers as of yesterday, move aged rows, and count rows by old and new tier."""
    stores = create_workspace(spark)
    tiers.fill_tiers(
        stores, load(spark, data_dir, "stored_articles"), now - DAY, RETENTION
    )
    tiers.move_aged_rows(stores, now, RETENTION)
    old_tier = ages.tier_at(timestamp_literal(now - DAY), RETENTION).alias("old_tier")
    return (
        tiers.read_tiers(stores)
        .groupBy(old_tier, F.col("tier").alias("new_tier"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("published").alias("oldest"),
            F.max("published").alias("newest"),
        )
    )


TIER_TRANSITIONS_SQL = f"""
    SELECT {sql.tier(sql.at("2024-01-30"))} AS old_tier, {sql.tier(sql.NOW)} AS new_tier,
        count(*) AS row_count, min(published) AS oldest, max(published) AS newest
    FROM stored_articles GROUP BY ALL"""


def read_across_tiers(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    category: str = "politics",
    start: datetime = datetime(2022, 12, 1, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Return articles in `category` published in [`start`, `end`) from the union of all tiers."""
    stores = create_workspace(spark)
    tiers.fill_tiers(stores, load(spark, data_dir, "stored_articles"), now, RETENTION)
    return tiers.read_tiers(stores, start, end).filter(F.col("category") == category)


POLITICS_ACROSS_TIERS_SQL = f"""
    SELECT *, {sql.tier(sql.NOW)} AS tier FROM stored_articles
    WHERE category = 'politics'
        AND published >= {sql.at("2022-12-01")} AND published < {sql.at("2024-01-27")}"""
