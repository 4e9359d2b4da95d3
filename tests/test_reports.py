"""Test reports and lookups against hand-computed results on small synthetic datasets."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOW,
    days_before_now,
    article,
    row_multiset,
    create_df,
    collect_sorted,
    collect_map,
    get_physical_plan,
)
from wirehouse import schemas
from wirehouse.functions.times import timestamp_literal
from wirehouse.operators import ages, enrichment, periods, reports, serving, versions
from wirehouse.plans.serving import article_at_request_time, get_articles_bulk
from wirehouse.settings import Retention

YESTERDAY = days_before_now(1).date()


def collect_row_set(df) -> set[tuple]:
    row_counts = row_multiset(df, *df.columns)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def create_lookup_requests(spark, *lookups: tuple[str | None, str | None]):
    rows = [
        {
            "request_id": request_id,
            "requested_at": days_before_now(hours=1),
            "article_id": article_id,
            "category": category,
        }
        for request_id, (article_id, category) in enumerate(lookups)
    ]
    return create_df(spark, [*rows, rows[0]], schemas.LOOKUP_REQUEST)


def test_rollup_distinguishes_subtotals_from_null_values(spark):
    rows = [
        article("a"),
        article("a"),
        article("b", key="other", language=None),
        article(None, category=None),
    ]
    assert collect_row_set(reports.publishing_rollup(create_df(spark, rows))) == {
        (3, YESTERDAY, "politics", "en", 2, 1, 1),
        (3, YESTERDAY, "politics", None, 1, 1, 1),
        (3, YESTERDAY, None, "en", 1, 0, 1),
        (2, YESTERDAY, "politics", None, 3, 2, 2),
        (2, YESTERDAY, None, None, 1, 0, 1),
        (1, YESTERDAY, None, None, 4, 2, 2),
        (0, None, None, None, 4, 2, 2),
    }


def test_top_tags_count_each_article_once_and_break_ties_by_name(spark):
    tags = [("a", "Z, y"), ("a", "y, x"), ("b", '["z"]'), (None, "y")]
    articles_df = create_df(
        spark, (article(article_id, tags=text) for article_id, text in tags)
    )
    assert collect_row_set(reports.top_tags(articles_df, limit=2)) == {
        ("politics", "z", 2, 1),
        ("politics", "x", 1, 2),
    }


def test_trending_entities_compare_week_over_week(spark):
    mentions = [
        ("a", 7, "Ana Bel"),
        ("a", 1, "Ana Bel"),
        ("b", 2, "Ana Bel and Cai Dor"),
    ]
    mentions += [
        ("c", 14, "Cai Dor and Eli Fen"),
        ("d", 0, "Cai Dor"),
        ("e", 15, "Ana Bel"),
    ]
    rows = (
        article(article_id, published=days_before_now(days), description=text)
        for article_id, days, text in mentions
    )
    assert collect_row_set(reports.trending_entities(create_df(spark, rows), NOW)) == {
        (1, "Ana Bel", 2, 0, 3.0),
        (2, "Cai Dor", 1, 1, 1.0),
    }


def test_topic_sentiment_uses_seven_day_rolling_window(spark):
    lexicon = [{"term": "good", "weight": 1}, {"term": "bad", "weight": -2}]
    topic_terms = [{"topic": "sport", "term": "goal", "weight": 1}]
    texts = [
        (9, "good goal"),
        (3, "good bad goal"),
        (3, "goal"),
        (2, "bad goal"),
        (2, "good"),
    ]
    rows = (
        article(text, published=days_before_now(days), description=text)
        for days, text in texts
    )
    sentiment_df = reports.daily_topic_sentiment(
        create_df(spark, rows),
        enrichment.sentiment_dictionary(
            create_df(spark, lexicon, schemas.SENTIMENT_TERM)
        ),
        enrichment.topic_dictionary(create_df(spark, topic_terms, schemas.TOPIC_TERM)),
    )
    assert collect_row_set(sentiment_df) == {
        ("sport", days_before_now(9).date(), 1, 1, 0, 1.0),
        ("sport", days_before_now(3).date(), 2, 0, 1, 0.0),
        ("sport", days_before_now(2).date(), 1, 0, 1, -2 / 3),
    }


def test_lookups_prefer_hot_store_and_filter_by_category(spark):
    hot_df = create_df(spark, [article("both", title="hot")], schemas.HOT_ARTICLE)
    analytical_df = create_df(
        spark, [article("both", category="sports"), article("cold", title="stored")]
    )
    lookups = [
        ("BOTH", None),
        ("both", "sports"),
        ("cold", "politics"),
        ("COLD", None),
        (None, None),
    ]
    resolved_df = serving.resolve_lookups(
        create_lookup_requests(spark, *lookups), hot_df, analytical_df
    )
    assert collect_row_set(
        resolved_df.select("request_id", "served_from", "title")
    ) == {
        (0, "hot", "hot"),
        (1, "none", None),
        (2, "analytical", "stored"),
        (3, "none", None),
        (4, "none", None),
    }


def test_requests_by_tier_uses_earliest_publication_time(spark):
    articles = [
        article("a", published=days_before_now(7, hours=1)),
        article("b"),
        article("b", published=days_before_now(40)),
    ]
    requests_df = create_lookup_requests(
        spark, ("a", None), ("a", None), ("b", None), ("unheard of", None)
    )
    assert collect_row_set(
        serving.requests_by_tier(requests_df, create_df(spark, articles), Retention())
    ) == {
        (YESTERDAY, "hot", 2, 1, 0.5),
        (YESTERDAY, "cold", 1, 1, 0.25),
        (YESTERDAY, "unknown", 1, 1, 0.25),
    }


def test_recent_per_group_returns_latest_per_feed_and_breaks_ties_by_id(spark):
    rows = [
        article("b"),
        article("a"),
        article("c", published=NOW),
        article("d", key=None),
    ]
    latest_df = serving.recent_per_group(
        create_df(spark, [*rows, article("e", published=None)]), "key", 2
    )
    assert collect_map(latest_df, "id", "rank_no") == {"c": 1, "a": 2, "d": 1}


def test_row_on_tier_boundary_is_assigned_to_newer_tier(spark):
    times = {
        "hot": days_before_now(7),
        "warm": days_before_now(7, microseconds=1),
        "cold": days_before_now(365),
        "unknown": None,
    }
    rows = [
        article(tier, published=time, title="é", description=None)
        for tier, time in times.items()
    ]
    articles_df = create_df(spark, [*rows, rows[0]])
    tiered_df = articles_df.distinct().withColumn(
        "tier", ages.tier_at(timestamp_literal(NOW), Retention())
    )
    assert collect_map(tiered_df, "id", "tier") == {tier: tier for tier in times}
    assert collect_row_set(ages.tier_sizes(articles_df, NOW, Retention())) == {
        ("hot", 2, 1, 4, times["hot"], times["hot"]),
        *(
            (tier, 1, 1, 2, times[tier], times[tier])
            for tier in ("warm", "cold", "unknown")
        ),
        ("archive", 0, 0, 0, None, None),
    }


def test_daily_metrics_count_retries_and_ignore_duplicate_log_entries(spark):
    log_entries = [
        (1, 0, 10, 4, 0, days_before_now(1), 1000.0),
        *[(1, 0, 10, 4, 10, days_before_now(0.5), 3000.0)] * 2,
    ]
    rows = (
        dict(zip(schemas.LOGGED_METRICS.names, entry, strict=True))
        for entry in log_entries
    )
    report_df = reports.daily_metrics(create_df(spark, rows, schemas.LOGGED_METRICS))
    assert collect_row_set(report_df) == {(YESTERDAY, 2, 1, 20, 10, 0.4, 5.0, 3000.0)}


def test_version_ties_are_broken_by_successive_columns_descending(spark):
    expected = [
        article("time"),
        article("key", key="z", title="a"),
        article("null", author=""),
    ]
    superseded = [
        article("time", processing_timestamp=None, key="z"),
        article("key", title="z"),
        article("null"),
    ]
    current_df = versions.current_articles(
        create_df(spark, [*superseded, *expected, article(None)])
    )
    assert row_multiset(current_df) == row_multiset(expected)


def test_late_row_adds_only_its_own_hour_to_time_range_filter(spark, monkeypatch):
    def get_matching_ids(margin: timedelta) -> list[int]:
        filtered_df = stored_df.filter(
            periods.build_time_range_filter(batch_df, "published", margin)
        )
        return collect_sorted(filtered_df.select(F.col("id").cast("int")), "id")

    stored_df = create_df(
        spark,
        (
            article(str(hours), published=days_before_now(hours=hours))
            for hours in range(12)
        ),
    )
    batch_df = stored_df.filter(F.col("id").isin("1", "2", "9"))
    assert get_matching_ids(timedelta()) == [1, 2, 9]
    assert get_matching_ids(timedelta(hours=1)) == [0, 1, 2, 3, 8, 9, 10]
    monkeypatch.setattr(periods, "MAX_LISTED_HOURS", 2)
    assert get_matching_ids(timedelta()) == list(range(1, 12))


@pytest.mark.parametrize(
    ("query", "most"), [(article_at_request_time, 3), (get_articles_bulk, 4)]
)
def test_lookup_plans_stay_within_table_scan_limit(
    spark, small_export, capsys, query, most
):
    assert (
        get_physical_plan(query(spark, small_export), capsys).count("ReadSchema")
        <= most
    )
