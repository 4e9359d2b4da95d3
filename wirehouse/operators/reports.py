"""Reports on published content and ingestion performance."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.functions.fields import distinct_tags, normalized_category
from wirehouse.functions.text import entities
from wirehouse.functions.times import timestamp_literal, utc_day
from wirehouse.operators.ages import cutoff, published_between, published_day
from wirehouse.operators.dictionary import TermDictionary
from wirehouse.operators.enrichment import with_sentiment, with_topics
from wirehouse.operators.ranking import top_n, top_per_group
from wirehouse.operators.sequences import exact_percentile, find_streaks
from wirehouse.operators.versions import current_articles
from wirehouse.schemas import LOGGED_METRICS

TREND_DAYS = 7
BATCH_INTERVAL = timedelta(seconds=10)


def publishing_rollup(articles: DataFrame) -> DataFrame:
    """Count rows, articles and feeds by day, category and language, with subtotals and a total.

    `depth` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    dimensions = ["published_day", "category", "language"]
    depth = len(dimensions) - F.bit_count(F.grouping_id())

    def rollup_distinct_count(column: str) -> DataFrame:
        # Counting ids and feeds separately lets each be pre-aggregated before the shuffle,
        # instead of shuffling every row once per rollup level and distinct count.
        pre_aggregated = articles.groupBy(
            published_day(), "category", "language", column
        ).count()
        return pre_aggregated.rollup(*dimensions).agg(
            depth.alias("depth"),
            F.sum("count").alias("row_count"),
            F.count_distinct(column).alias(column),
        )

    empty_total = articles.sparkSession.range(1).select(F.lit(0).alias("depth"))
    return (
        rollup_distinct_count("id")
        .unionByName(rollup_distinct_count("key"), allowMissingColumns=True)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("depth", *dimensions)
        .agg(
            F.zeroifnull(F.max("row_count")).alias("row_count"),
            F.zeroifnull(F.max("id")).alias("article_count"),
            F.zeroifnull(F.max("key")).alias("feed_count"),
        )
    )


def top_tags(articles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top tags per category by article count, ignoring case."""
    article_tags = articles.dropna(subset=["id"]).select(
        "id",
        normalized_category(F.col("category")).alias("category"),
        F.explode(distinct_tags(F.col("tags"))).alias("tag"),
    )
    counts = article_tags.groupBy("category", "tag").agg(
        F.count_distinct("id").alias("article_count")
    )
    return top_per_group(counts, ["category"], [F.desc("article_count"), "tag"], limit)


def trending_entities(
    articles: DataFrame, now: datetime, days: int = TREND_DAYS, limit: int = 100
) -> DataFrame:
    """Rank entities by article count growth in the `days` before `now` versus the prior period."""
    is_recent = F.col("published") >= timestamp_literal(cutoff(now, days))
    mentions = (
        articles.filter(
            published_between(cutoff(now, 2 * days), now) & F.col("id").isNotNull()
        )
        .select(
            "id",
            is_recent.alias("is_recent"),
            F.explode(entities(F.col("description"))).alias("entity"),
        )
        .distinct()
    )
    entity_counts = (
        mentions.groupBy("entity")
        .agg(
            F.count_if("is_recent").alias("recent_articles"),
            F.count_if(~F.col("is_recent")).alias("earlier_articles"),
        )
        .filter(F.col("recent_articles") > 0)
        .withColumn(
            "growth", (F.col("recent_articles") + 1) / (F.col("earlier_articles") + 1)
        )
    )
    return top_n(
        entity_counts, [F.desc("growth"), F.desc("recent_articles"), "entity"], limit
    )


def daily_topic_sentiment(
    articles: DataFrame, sentiment_weights: TermDictionary, topic_votes: TermDictionary
) -> DataFrame:
    """Count positive and negative articles per topic and day, with rolling 7-day net sentiment."""
    dated = current_articles(articles).dropna(subset=["published"])
    enriched = with_topics(
        with_sentiment(dated.select("published", "description"), sentiment_weights),
        topic_votes,
    )
    daily_counts = (
        enriched.select(
            F.explode_outer("topics").alias("topic"), published_day(), "sentiment"
        )
        .dropna(subset=["topic"])
        .groupBy("topic", "published_day")
        .agg(
            F.count("*").alias("article_count"),
            F.count_if(F.col("sentiment") == "positive").alias("positive_count"),
            F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
        )
    )
    window_7d = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("published_day"))
        .rangeBetween(1 - TREND_DAYS, Window.currentRow)
    )
    net_sentiment = F.sum(F.col("positive_count") - F.col("negative_count")).over(
        window_7d
    )
    return daily_counts.withColumn(
        "tone_7d", net_sentiment / F.sum("article_count").over(window_7d)
    )


def daily_metrics(metrics: DataFrame) -> DataFrame:
    """Compute daily volume, unwritten row count, throughput and p95 batch duration.

    Duplicate log lines count once; each batch retry counts as a separate attempt.
    """
    attempts = metrics.select(*LOGGED_METRICS.names).distinct()
    attempts = attempts.withColumn("report_day", utc_day("last_processed"))
    article_count = F.sum("total_articles")
    totals = attempts.groupBy("report_day").agg(
        F.count("*").alias("attempt_count"),
        F.count_distinct("run_id").alias("run_count"),
        article_count.alias("article_count"),
        F.sum(F.col("total_articles") - F.col("iceberg_count")).alias(
            "unwritten_count"
        ),
        F.try_divide(F.sum("cassandra_count"), article_count).alias("hot_share"),
        F.try_divide(article_count, F.sum("processing_time_ms") / 1000).alias(
            "articles_per_second"
        ),
    )
    p95_durations = exact_percentile(
        attempts, ["report_day"], "processing_time_ms", 95, "p95_ms"
    )
    return totals.join(p95_durations, "report_day", "left")


def slow_streaks(metrics: DataFrame, interval: timedelta = BATCH_INTERVAL) -> DataFrame:
    """Find streaks of consecutive batches within a run that each took longer than `interval`."""
    overrun_ms = F.col("processing_time_ms") - interval / timedelta(milliseconds=1)
    slow_batches = (
        metrics.filter(overrun_ms > 0)
        .groupBy("run_id", "batch_id")
        .agg(F.max(overrun_ms).alias("ms"))
    )
    return find_streaks(slow_batches, ["run_id"], "batch_id", F.col("ms")).select(
        "run_id",
        F.col("first").alias("first_batch_id"),
        F.col("last").alias("last_batch_id"),
        (F.col("last") - F.col("first") + 1).alias("batch_count"),
        F.col("total").alias("overrun_ms"),
    )
