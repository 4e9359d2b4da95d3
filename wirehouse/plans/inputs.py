"""Helpers for loading exported input tables and creating temporary workspaces for plans."""

from dataclasses import replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse import files, schemas
from wirehouse.scratch import register_cleanup, create_scratch_dir
from wirehouse.session import get_shuffle_partitions, apply_default_conf
from wirehouse.settings import (
    ConsumerSettings,
    Retention,
    Settings,
    StorageSettings,
    TopicSettings,
)
from wirehouse.sources.folders import repartition_for_parallelism
from wirehouse.sources.stores import Stores
from wirehouse.sources.tables import Table
from wirehouse.streaming.consumer import Consumer

# Export timestamp of the input tables, and the default as-of time for plans.
EXPORTED_AT = datetime(2024, 1, 31, tzinfo=UTC)
RETENTION = Retention()

_APPENDED_PARTS = 3

TABLES = {
    "raw_news": schemas.RECORD,
    "stored_articles": schemas.ARTICLE,
    "hot_store": schemas.HOT_ARTICLE,
    "legacy_articles": schemas.LEGACY_ARTICLE,
    "article_cells": schemas.CELL,
    "lookup_requests": schemas.LOOKUP_REQUEST,
    "batch_metrics": schemas.LOGGED_METRICS,
    "sentiment_labels": schemas.SENTIMENT_LABEL,
    "entity_labels": schemas.ENTITY_LABEL,
    "sentiment_lexicon": schemas.SENTIMENT_TERM,
    "topic_terms": schemas.TOPIC_TERM,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an exported table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an exported table for expensive per-row work, repartitioning it if it has few files."""
    return repartition_for_parallelism(
        load(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def create_workspace(spark: SparkSession) -> Stores:
    """Create an empty workspace in a unique namespace that is dropped when the scratch scope ends."""
    settings = StorageSettings(
        base_path=files.qualify_path(
            spark, create_scratch_dir(apply_default_conf(spark), "workspace").path
        ),
        namespace=f"wirehouse_{uuid4().hex}",
        key_buckets=get_shuffle_partitions(spark),
    )
    register_cleanup(
        lambda: spark.sql(f"DROP NAMESPACE IF EXISTS {settings.namespace} CASCADE")
    )
    return Stores(spark, settings)


def append_in_parts(table: Table, df: DataFrame, *hash_columns: str) -> None:
    """Append `df` in several batches to simulate the small files left by streaming writes."""
    bucket = F.pmod(F.xxhash64(*hash_columns), F.lit(_APPENDED_PARTS))
    for bucket_no in range(_APPENDED_PARTS):
        table.append(df.filter(bucket == bucket_no))


def create_catch_up_consumer(
    stores: Stores, topic: TopicSettings, now: datetime, **overrides: str
) -> Consumer:
    """Create a consumer that reads all available records per run, with its clock fixed at `now`."""
    consumer_settings = replace(
        ConsumerSettings(start="earliest", batch_interval=None), **overrides
    )
    settings = Settings(
        topic=topic, consumer=consumer_settings, storage=stores.settings
    )
    return Consumer(stores.spark, settings, lambda: now)


def create_topic_consumer(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> Consumer:
    """Create a consumer that reads the exported topic and writes to a new workspace."""
    topic = TopicSettings("folder", table_path(data_dir, "raw_news"))
    return create_catch_up_consumer(create_workspace(spark), topic, now)
