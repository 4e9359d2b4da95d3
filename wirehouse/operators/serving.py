"""Serving queries: list recent articles and resolve logged lookup requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.functions.times import utc_day
from wirehouse.operators.ages import tier_at
from wirehouse.operators.joins import SkewedKeys, salted_join
from wirehouse.operators.ranking import top_n, top_per_group
from wirehouse.operators.sequences import as_of_join
from wirehouse.operators.versions import current_articles, deduplicate_versions
from wirehouse.settings import Retention

RECENT_LIMIT = 10


def newest_first() -> list[Column]:
    """Return the display order for articles: newest first, with ties broken by id."""
    return [F.desc("published"), F.asc("id")]


def find_article(
    articles: DataFrame, article_id: str, category: str | None = None
) -> DataFrame:
    """Look up an article by exact id, optionally filtering by category."""
    matches = articles.filter(F.col("id") == article_id)
    return (
        matches if category is None else matches.filter(F.col("category") == category)
    )


def recent_articles(articles: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Return the most recently published articles, numbered by `rank_no`."""
    return top_n(articles.dropna(subset=["published"]), newest_first(), limit)


def recent_per_group(
    articles: DataFrame, group_key: str, limit: int = RECENT_LIMIT
) -> DataFrame:
    """Return the most recently published articles per `group_key`, numbered by `rank_no`."""
    return top_per_group(
        articles.dropna(subset=["published"]), [group_key], newest_first(), limit
    )


def resolve_lookups(
    requests: DataFrame, hot: DataFrame, stored: DataFrame
) -> DataFrame:
    """Resolve each request from the serving table, falling back to the current analytical row.

    A request that specifies a category is a miss if the matched article has a different one.
    """

    def select_candidates(articles: DataFrame, store: str, join_key: str) -> DataFrame:
        fields = F.struct(
            F.lit(store).alias("store"), "category", "title", "url", "published"
        )
        return articles.select(
            F.col("id").alias(join_key), fields.alias(f"from_{store}")
        )

    unique_requests = requests.select("request_id", "article_id", "category").distinct()
    requested_ids = requests.select("article_id").dropna().distinct()
    analytical = select_candidates(current_articles(stored), "analytical", "article_id")
    candidates = (
        requested_ids.join(analytical, "article_id", "left")
        .withColumn("hot_id", F.lower("article_id"))
        .join(select_candidates(hot, "hot", "hot_id"), "hot_id", "left")
        .select(
            "article_id", F.coalesce("from_hot", "from_analytical").alias("candidate")
        )
    )
    matches_category = F.col("category").isNull() | (
        F.col("category") == F.col("candidate.category")
    )
    return (
        salted_join(
            unique_requests,
            candidates,
            ["article_id"],
            ["request_id"],
            "left",
            counted_in=requests,
        )
        .withColumn("answer", F.when(matches_category, F.col("candidate")))
        .select(
            "request_id",
            "article_id",
            F.coalesce("answer.store", F.lit("none")).alias("served_from"),
            "answer.title",
            "answer.url",
            "answer.published",
        )
    )


def version_at_request_time(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the article version as of each request's time, and whether a later one exists."""
    unique_requests = requests.select(
        "request_id", "article_id", "requested_at"
    ).distinct()
    versions = deduplicate_versions(stored, ["key", "title"]).select(
        F.col("id").alias("article_id"),
        F.col("processing_timestamp").alias("version_time"),
        "title",
    )
    skewed_keys = SkewedKeys(
        requests.select("article_id").union(stored.select("id")), ["article_id"]
    )
    has_later = F.coalesce(F.col("final_time") > F.col("requested_at"), F.lit(False))
    return as_of_join(
        unique_requests,
        versions,
        "article_id",
        "requested_at",
        "version_time",
        skewed_keys,
    ).select(
        *unique_requests.columns,
        "version_time",
        "title",
        has_later.alias("has_later_version"),
    )


def requests_by_tier(
    requests: DataFrame, stored: DataFrame, retention: Retention
) -> DataFrame:
    """Count daily requests by storage tier, based on the article's age at request time."""
    unique_requests = requests.select(
        "request_id", "article_id", "requested_at"
    ).distinct()
    first_published = stored.groupBy(F.col("id").alias("article_id")).agg(
        F.min("published").alias("published")
    )
    daily_total = F.sum("request_count").over(Window.partitionBy("request_day"))
    return (
        salted_join(
            unique_requests,
            first_published,
            ["article_id"],
            ["request_id"],
            "left",
            counted_in=requests,
        )
        .groupBy(
            utc_day("requested_at").alias("request_day"),
            tier_at(F.col("requested_at"), retention).alias("tier"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("article_id").alias("article_count"),
        )
        .withColumn("share", F.col("request_count") / daily_total)
    )
