"""Plans for record-level parsing, validation and default values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.functions.fields import normalized_category, tag_list
from wirehouse.jobs import intake
from wirehouse.operators import ages, parsing, quality
from wirehouse.plans import sql_parts as sql
from wirehouse.plans.inputs import (
    EXPORTED_AT,
    RETENTION,
    load,
    load_repartitioned,
    create_workspace,
)
from wirehouse.schemas import ARTICLE, HOT_ARTICLE
from wirehouse.sources.topics import FolderTopic
from wirehouse.streaming import ingest


def cast_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record's key and value to strings for inspecting producer payloads."""
    decoded_df = parsing.decode_envelope(load(spark, data_dir, "raw_news"))
    return decoded_df.select("partition_no", "offset_no", "key", "value")


def parse_article_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic records as articles. Malformed input yields nulls, not errors or dropped rows."""
    parsed_df = parsing.parse_records(load_repartitioned(spark, data_dir, "raw_news"))
    return parsed_df.select("partition_no", "offset_no", *ARTICLE.names)


PARSED_ARTICLES_SQL = (
    f"SELECT partition_no, offset_no, {sql.ARTICLE_COLUMNS} FROM {sql.PARSED}"
)


def add_processing_timestamp(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Parse topic records and fill missing processing timestamps, as the ingest job does."""
    parsed_df = parsing.parse_records(load_repartitioned(spark, data_dir, "raw_news"))
    return quality.fill_processing_timestamp(parsed_df, now).select(*ARTICLE.names)


TIMESTAMPED_ARTICLES_SQL = f"SELECT {sql.ARTICLE_COLUMNS} FROM {sql.TIMESTAMPED}"


def count_batch_records(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the topic's total and hot-tier record counts."""
    parsed_df = parsing.parse_records(
        load_repartitioned(spark, data_dir, "raw_news"), ["published"]
    )
    return ages.batch_counts(parsed_df, now, RETENTION)


BATCH_COUNTS_SQL = f"""
    SELECT count(*) AS total_count, count(*) FILTER ({sql.IS_HOT}) AS hot_count FROM {sql.PARSED}"""


def preview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records by arrival time, parsed as articles."""
    preview_df = ingest.preview_articles(load(spark, data_dir, "raw_news"))
    return parsing.parse_records(preview_df).select(
        "partition_no", "offset_no", *ARTICLE.names
    )


PREVIEW_SQL = (
    f"{PARSED_ARTICLES_SQL} ORDER BY arrived_at, partition_no, offset_no LIMIT 20"
)


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stored row as valid or invalid and list its missing required fields."""
    validated_df = quality.validate(load(spark, data_dir, "stored_articles"))
    return validated_df.select(
        "key", "id", "url", "published", "is_valid", "missing_fields"
    )


VALIDATED_ARTICLES_SQL = f"""
    SELECT key, id, url, published, {sql.IS_VALID} AS is_valid,
        {sql.MISSING_FIELDS} AS missing_fields
    FROM stored_articles"""


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records to the valid or quarantine table and return each reject with its reason."""
    stores = create_workspace(spark)
    quarantine_table = stores.quarantine.create()
    records_df = load_repartitioned(spark, data_dir, "raw_news")
    intake.route_records(stores.valid_articles.create(), quarantine_table, records_df)
    value_bytes = F.octet_length("value").cast("long").alias("value_bytes")
    return quarantine_table.read().select(
        "partition_no", "offset_no", "key", "reason", "missing_fields", value_bytes
    )


QUARANTINE_SQL = f"""
    SELECT partition_no, offset_no, key,
        CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty_value'
             WHEN body IS NULL THEN 'not_an_object'
             WHEN (body ->> 'published') IS NOT NULL AND published IS NULL THEN 'bad_published'
             ELSE 'missing_field' END AS reason,
        {sql.MISSING_FIELDS} AS missing_fields, octet_length(value) AS value_bytes
    FROM {sql.PARSED} WHERE NOT {sql.IS_VALID}"""


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined records with repair rules and flag those that were recovered."""
    stores = create_workspace(spark)
    valid_table = stores.valid_articles.create()
    quarantine_table = stores.quarantine.create()
    intake.route_records(
        valid_table, quarantine_table, load_repartitioned(spark, data_dir, "raw_news")
    )
    reprocessed_df = intake.reprocess_quarantine(valid_table, quarantine_table)
    return reprocessed_df.select(
        "partition_no", "offset_no", *ARTICLE.names, "recovered"
    )


REPAIRED_RECORDS_SQL = f"""
    WITH quarantined AS (
        SELECT partition_no, offset_no, key, CASE WHEN NOT json_valid(text) THEN NULL
            WHEN json_array_length(text) = 1 AND json_type(text, '$[0]') = 'OBJECT'
                THEN text ->> '$[0]'
            ELSE body END AS body
        FROM (SELECT *, TRY(decode(value)) AS text FROM {sql.PARSED} WHERE NOT {sql.IS_VALID}))
    SELECT *, {sql.IS_VALID} AS recovered FROM (
        SELECT partition_no, offset_no, key, coalesce(body ->> 'id', body ->> 'ID') AS id,
            body ->> 'title' AS title,
            coalesce(body ->> 'description', body ->> 'summary') AS description,
            body ->> 'author' AS author, body ->> 'url' AS url,
            CASE WHEN (body ->> 'published') IS NULL THEN {sql.parse_json_timestamp("published_at")}
                ELSE {sql.parse_json_timestamp("published")} END AS published,
            body ->> 'category' AS category, body ->> 'language' AS language,
            body ->> 'tags' AS tags,
            {sql.parse_json_timestamp("processing_timestamp")} AS processing_timestamp
        FROM quarantined)"""


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored row's tags into an array, regardless of the feed's tag format."""
    articles_df = load(spark, data_dir, "stored_articles")
    return articles_df.select("id", "tags", tag_list(F.col("tags")).alias("tag_list"))


TAG_LISTS_SQL = (
    f"SELECT id, tags, {sql.parse_tag_list('tags')} AS tag_list FROM stored_articles"
)


def apply_defaults(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Fill missing processing timestamps in stored rows and parse their tags into arrays."""
    return quality.apply_defaults(load(spark, data_dir, "stored_articles"), now)


DEFAULTED_ARTICLES_SQL = f"""
    SELECT * REPLACE ({sql.parse_tag_list("tags")} AS tags, {sql.PROCESSING_TIMESTAMP_OR_NOW}) FROM stored_articles"""


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored row's category to one of the nine canonical categories."""
    normalized_col = normalized_category(F.col("category")).alias("normalized_category")
    return load(spark, data_dir, "stored_articles").select(
        "id", "category", normalized_col
    )


NORMALIZED_CATEGORIES_SQL = f"""
    SELECT id, category, {sql.NORMALIZED_CATEGORY} AS normalized_category FROM stored_articles"""


def project_hot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stored rows eligible for the serving table and project them to its schema."""
    servable_df = quality.select_valid_serving_rows(
        load(spark, data_dir, "stored_articles")
    )
    return quality.with_tag_list(servable_df).select(*HOT_ARTICLE.names)


SERVABLE_ARTICLES_SQL = f"""
    SELECT * REPLACE (lower(id) AS id, {sql.parse_tag_list("tags")} AS tags)
    FROM (SELECT {sql.HOT_COLUMNS} FROM stored_articles WHERE {sql.IS_UUID})"""


def serialize_article_json(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Publish valid serving table articles as JSON to a folder topic and read the messages back."""
    export_topic = FolderTopic(spark, create_workspace(spark).folder("export"))
    export_topic.publish(
        parsing.to_messages(load(spark, data_dir, "hot_store"), now), now
    )
    json_fields = F.json_tuple("value", "id", "published").alias("id", "published_text")
    messages_df = parsing.decode_envelope(export_topic.read()).select(
        "key", "value", json_fields
    )
    return messages_df.select("id", "key", "published_text", "value")
