"""Plans that compute approximate results from sketches, within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.jobs import summaries
from wirehouse.operators import sketches
from wirehouse.operators.parsing import parse_records
from wirehouse.plans.inputs import load, load_repartitioned, create_workspace


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct articles and authors by day, month and overall from stored daily sketches."""
    stores = create_workspace(spark)
    summaries.update_daily_sketches(stores, load(spark, data_dir, "stored_articles"))
    return summaries.estimate_distinct_counts(stores)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's p50, p90 and p99 lag from publication to arrival in the topic."""
    return sketches.lag_quantiles(load_repartitioned(spark, data_dir, "raw_news"))


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for entities that account for roughly 0.2% or more of all mentions."""
    return sketches.frequent_entities(
        load_repartitioned(spark, data_dir, "stored_articles")
    )


def id_membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ID in the topic for a possible match in a persisted Bloom filter of stored IDs."""
    stores = create_workspace(spark)
    summaries.rebuild_id_bloom_filter(stores, load(spark, data_dir, "stored_articles"))
    incoming_id_counts = (
        parse_records(load_repartitioned(spark, data_dir, "raw_news"), ["id"])
        .dropna(subset=["id"])
        .groupBy("id")
        .agg(F.count("*").alias("record_count"))
    )
    return summaries.probe_id_bloom_filter(stores, incoming_id_counts)
