"""Age-based article filters and storage tier assignment."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.times import (
    DAY,
    as_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
)
from wirehouse.settings import DATED_TIERS, Retention

UNKNOWN_TIER = "unknown"
TIERS = (*DATED_TIERS, UNKNOWN_TIER)


def cutoff(now: datetime, days: int) -> datetime:
    """Return the UTC cutoff timestamp `days` days before `now`."""
    return as_utc(now) - timedelta(days=days)


def is_hot(now: datetime, retention: Retention) -> Column:
    """Check whether a row was published within the hot retention period or in the future."""
    return F.col("published") >= timestamp_literal(cutoff(now, retention.hot_days))


def is_stale_on_arrival(retention: Retention) -> Column:
    """Check whether a record was past the hot retention period when it reached the topic."""
    return micros_between("published", "arrived_at") > to_micros(
        retention.hot_days * DAY
    )


def published_between(start: datetime | None, end: datetime | None) -> Column:
    """Check whether a row was published in [`start`, `end`). None leaves that side unbounded."""
    condition = F.col("published").isNotNull()
    if start:
        condition &= F.col("published") >= timestamp_literal(start)
    if end:
        condition &= F.col("published") < timestamp_literal(end)
    return condition


def published_day() -> Column:
    """Return the UTC publication date, aliased as `published_day`."""
    return utc_day("published").alias("published_day")


def _day_limits(retention: Retention) -> tuple[int, int, int]:
    return retention.hot_days, retention.warm_days, retention.cold_days


def tier_time_range(
    tier: str, now: datetime, retention: Retention
) -> tuple[datetime | None, datetime | None]:
    """Return the start and end of a dated tier's publication time range as of `now`."""
    boundaries = [None, *(cutoff(now, days) for days in _day_limits(retention)), None]
    tier_index = DATED_TIERS.index(tier)
    return boundaries[tier_index + 1], boundaries[tier_index]


def in_tier(tier: str, now: datetime, retention: Retention) -> Column:
    """Check whether a row belongs to `tier` as of `now`. Supports predicate pushdown."""
    if tier == UNKNOWN_TIER:
        return F.col("published").isNull()
    return published_between(*tier_time_range(tier, now, retention))


def tier_at(as_of: Column, retention: Retention) -> Column:
    """Return a row's tier at `as_of`. A row exactly on a boundary belongs to the newer tier."""
    age = micros_between("published", as_of)
    tier = F.when(age.isNull(), UNKNOWN_TIER)
    for name, days in zip(DATED_TIERS[:-1], _day_limits(retention), strict=True):
        tier = tier.when(age <= to_micros(days * DAY), name)
    return tier.otherwise(DATED_TIERS[-1])


def batch_counts(articles: DataFrame, now: datetime, retention: Retention) -> DataFrame:
    """Aggregate articles into one row of `total_count` and `hot_count` in a single pass."""
    return articles.agg(
        F.count("*").alias("total_count"),
        F.count_if(is_hot(now, retention)).alias("hot_count"),
    )


def tier_sizes(articles: DataFrame, now: datetime, retention: Retention) -> DataFrame:
    """Return the row count, distinct article count, text bytes and time range for each tier.

    All five tiers are included, even if empty.
    """
    text_bytes = F.zeroifnull(F.octet_length("title").cast("long")) + F.zeroifnull(
        F.octet_length("description")
    )
    article_sizes = articles.select(
        tier_at(timestamp_literal(now), retention).alias("tier"),
        "id",
        "published",
        text_bytes.alias("bytes"),
    )
    placeholders = articles.sparkSession.range(1).select(
        F.explode(F.lit(list(TIERS))).alias("tier")
    )
    return (
        article_sizes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("tier")
        .agg(
            F.count("bytes").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.zeroifnull(F.sum("bytes")).alias("text_bytes"),
            F.min("published").alias("oldest"),
            F.max("published").alias("newest"),
        )
    )
