"""Plans for maintenance jobs that run across all tables in a store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.jobs import intake, tiers, upkeep
from wirehouse.operators import quality
from wirehouse.operators.joins import merge_counts
from wirehouse.operators.parsing import parse_records
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.enrichment import load_enricher
from wirehouse.plans.inputs import (
    EXPORTED_AT,
    RETENTION,
    append_in_parts,
    load,
    load_repartitioned,
    create_workspace,
)
from wirehouse.scratch import materialize


def maintain_all_tables(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Report row and file counts for six fragmented tables before and after daily maintenance."""
    stores = create_workspace(spark)
    articles_df = load_repartitioned(spark, data_dir, "stored_articles")
    enriched_df = intake.enrich_valid_articles(
        articles_df, load_enricher(spark, data_dir), now
    )
    _, rejected_df = quality.split_valid(
        parse_records(load_repartitioned(spark, data_dir, "raw_news"))
    )
    table_inputs = {
        "articles": (stores.articles, articles_df),
        "enriched": (stores.enriched_articles, materialize(enriched_df)),
        "hot": (stores.hot.table, load(spark, data_dir, "hot_store")),
        "metrics": (stores.metrics, load(spark, data_dir, "batch_metrics")),
        "quarantine": (stores.quarantine, materialize(rejected_df)),
        "lookups": (stores.lookups, load(spark, data_dir, "lookup_requests")),
    }
    for table, df in table_inputs.values():
        append_in_parts(table.create(), df, *df.columns)
    table_labels = {table.name: label for label, (table, _) in table_inputs.items()}

    def snapshot_table_stats(phase: str) -> DataFrame:
        stats_dfs = (
            policy.store.read().agg(
                F.lit(table_labels[policy.table.name]).alias("table_name"),
                F.count("*").alias(f"rows_{phase}"),
                F.min(policy.time).alias(f"oldest_{phase}"),
                F.lit(len(policy.table.scan().inputFiles()))
                .cast("long")
                .alias(f"files_{phase}"),
            )
            for policy in upkeep.build_retention_policies(stores, RETENTION)
        )
        return materialize(reduce(DataFrame.unionByName, stats_dfs))

    before_df = snapshot_table_stats("before")
    upkeep.maintain_all(stores, RETENTION, now)
    oldest_retained = F.col("oldest_after").alias("oldest_kept")
    return before_df.join(snapshot_table_stats("after"), "table_name").select(
        "table_name",
        "rows_before",
        "rows_after",
        oldest_retained,
        "files_before",
        "files_after",
    )


def _retention_summary_sql(
    table_name: str, source: str, time_col: str, cutoff: str
) -> str:
    is_retained = f"{time_col} IS NULL OR {time_col} >= {sql.at(cutoff)}"
    return f"""SELECT '{table_name}' AS table_name, count(*) AS rows_before,
        count(*) FILTER ({is_retained}) AS rows_after, min({time_col}) FILTER ({is_retained}) AS oldest_kept
        FROM {source}"""


_REJECTED = f"{sql.PARSED} WHERE NOT {sql.IS_VALID}"
RETENTION_SUMMARY_SQL = " UNION ALL ".join(
    [
        _retention_summary_sql(
            "articles", "stored_articles", "published", "2023-01-31"
        ),
        _retention_summary_sql(
            "enriched",
            f"stored_articles WHERE {sql.IS_VALID}",
            "published",
            "2023-01-31",
        ),
        _retention_summary_sql("hot", "hot_store", "published", "2024-01-01"),
        _retention_summary_sql(
            "metrics", "batch_metrics", "last_processed", "2024-01-01"
        ),
        _retention_summary_sql("quarantine", _REJECTED, "arrived_at", "2024-01-24"),
        _retention_summary_sql(
            "lookups", "lookup_requests", "requested_at", "2024-01-24"
        ),
    ]
)


def withdraw_articles(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Count rows per ID in five stores before and after purging the largest feed's articles."""
    stores = create_workspace(spark)
    articles_df = load(spark, data_dir, "stored_articles")
    hot_df = load(spark, data_dir, "hot_store")
    stores.articles.create().append(articles_df)
    stores.hot.create().overwrite_keys(hot_df)
    stores.cells.table.create().append(load(spark, data_dir, "article_cells"))
    tables = {
        "analytical": stores.articles,
        "hot": stores.hot.table,
        "versions": stores.cells.table,
    }
    for tier in ("cold", "archive"):
        tiers.fill_tier(stores, tier, articles_df, now, RETENTION)
        tables[tier] = stores.tier(tier)

    def count_rows_per_store_and_id(count_alias: str) -> DataFrame:
        id_dfs = (
            table.read()
            .withColumnRenamed("row_key", "id")
            .select(F.lit(store_name).alias("store_name"), "id")
            for store_name, table in tables.items()
        )
        stored_ids_df = reduce(DataFrame.union, id_dfs)
        return stored_ids_df.groupBy("store_name", "id").agg(
            F.count("*").alias(count_alias)
        )

    before_df = materialize(count_rows_per_store_and_id("rows_before"))
    feed_counts_df = articles_df.dropna(subset=["key"]).groupBy("key").count()
    largest_feed_df = F.broadcast(
        feed_counts_df.orderBy(F.desc("count"), "key").limit(1)
    )
    article_ids_df = articles_df.select("key", "id").union(hot_df.select("key", "id"))
    upkeep.purge_articles(
        stores, article_ids_df.join(largest_feed_df, "key", "left_semi")
    )
    return merge_counts(
        ["store_name", "id"], before_df, count_rows_per_store_and_id("rows_after")
    )


WITHDRAWN_ROWS_SQL = f"""
    WITH listed AS (
        SELECT lower(id)
        FROM (SELECT key, id FROM stored_articles UNION SELECT key, id FROM hot_store)
        WHERE key = (SELECT key FROM stored_articles WHERE key IS NOT NULL
                     GROUP BY key ORDER BY count(*) DESC, key LIMIT 1))
    SELECT store_name, id, count(*) AS rows_before,
        CASE WHEN lower(id) IN (FROM listed) THEN 0 ELSE count(*) END AS rows_after
    FROM (SELECT 'analytical' AS store_name, id FROM stored_articles
          UNION ALL SELECT 'hot', id FROM hot_store
          UNION ALL SELECT 'versions', row_key FROM article_cells
          UNION ALL SELECT {sql.tier(sql.NOW)} AS tier, id FROM stored_articles
              WHERE tier IN ('cold', 'archive'))
    GROUP BY store_name, id"""
