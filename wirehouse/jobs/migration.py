"""Migration of legacy client tables to article tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.arrays import array_or_empty
from wirehouse.functions.fields import content_id
from wirehouse.functions.times import timestamp_literal, parse_iso
from wirehouse.operators.joins import anti_join_by_identity, salted_join
from wirehouse.schemas import CONTENT_FIELDS, LEGACY_ARTICLE
from wirehouse.scratch import materialize
from wirehouse.sources.tables import Table


def _legacy_content_id() -> Column:
    return content_id(F.col("url"), F.col("title"), F.col("published_at")).alias(
        "content_id"
    )


def compute_content_ids(legacy_articles: DataFrame) -> DataFrame:
    """Return each legacy `id` with a deterministic `content_id` and the number of `copies` sharing it."""
    ids_df = legacy_articles.select("id", _legacy_content_id())
    counts_df = ids_df.groupBy("content_id").agg(F.count("*").alias("copies"))
    joined_df = salted_join(ids_df, counts_df, ["content_id"], ["id"])
    return joined_df.select("id", "content_id", "copies")


def legacy_to_articles(legacy_articles: DataFrame, now: datetime) -> DataFrame:
    """Deduplicate legacy rows and map them to the article schema.

    Each group of duplicates keeps the row with the smallest id and reports its size as `copies`.
    """
    deduplicated_df = legacy_articles.groupBy("url", "title", "published_at").agg(
        F.min_by(F.struct(*LEGACY_ARTICLE.names), "id").alias("kept"),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.select("kept.*", "copies").select(
        F.col("source").alias("key"),
        "id",
        "title",
        F.coalesce("summary", "content").alias("description"),
        "author",
        "url",
        F.col("published_at").alias("published"),
        "category",
        "language",
        array_or_empty("tags").alias("tags"),
        timestamp_literal(now).alias("processing_timestamp"),
        "copies",
    )


def migrate_legacy(
    table: Table, legacy_articles: DataFrame, now: datetime
) -> DataFrame:
    """Append and return the legacy articles whose id and url are both absent from the table."""
    articles_df = legacy_to_articles(legacy_articles, now)
    with table.require().writing():
        existing_df = table.read()
        candidates_df = articles_df.join(
            existing_df.select("id").distinct(), "id", "left_anti"
        )
        new_df = anti_join_by_identity(
            candidates_df, existing_df.filter(F.col("url") != ""), F.col("url"), ["id"]
        )
        migrated_df = materialize(new_df.select(*articles_df.columns))
        table.append(migrated_df.withColumn("tags", F.to_json("tags")))
    return migrated_df


def cells_to_articles(cells: DataFrame) -> DataFrame:
    """Pivot cells into one article per row key, using the latest value of each field."""

    def get_latest_value(qualifier: str) -> Column:
        version = F.when(F.col("qualifier") == qualifier, F.col("written_at"))
        return F.max_by("cell_value", version).alias(qualifier)

    return (
        cells.groupBy(F.col("row_key").alias("id"))
        .agg(
            *map(get_latest_value, CONTENT_FIELDS),
            F.max("written_at").alias("processing_timestamp")
        )
        .withColumn("published", parse_iso(F.col("published")))
    )


def migrate_cells(table: Table, cells: DataFrame) -> None:
    """Append missing articles from a wide-column export. It has no feed names, so `key` is null."""
    articles_df = cells_to_articles(cells).withColumn("key", F.lit(None).cast("string"))
    table.require().append_missing(articles_df, F.struct("id", "processing_timestamp"))
