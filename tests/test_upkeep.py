"""Tests for maintenance jobs that run across all tables in a store."""

import pytest

from tests.builders import (
    NOW,
    days_before_now,
    article,
    row_multiset,
    list_data_files,
    create_df,
    collect_sorted,
)
from tests.faults import Stopped, stopping_at
from wirehouse.jobs import serving, tiers, upkeep
from wirehouse.schemas import CELL, HOT_ARTICLE, LOOKUP_EVENT
from wirehouse.settings import Retention
from wirehouse.sources.copies import Snapshot
from wirehouse.sources.stores import Stores
from wirehouse.sources.tables import Table


def test_every_table_has_retention_policy(stores):
    property_names = (
        name for name, member in vars(Stores).items() if isinstance(member, property)
    )
    all_stores = (getattr(stores, name) for name in property_names)
    tables = [
        upkeep.RetentionPolicy(store.create()).table
        for store in all_stores
        if not isinstance(store, Snapshot)
    ]
    policy_table_names = [
        policy.table.name
        for policy in upkeep.build_retention_policies(stores, Retention())
    ]
    assert sorted(policy_table_names) == sorted(table.name for table in tables)


def test_maintenance_expires_and_compacts_idempotently(spark, stores):
    retained_timestamps = [days_before_now(2), None, days_before_now(-400)]
    events_table = stores.lookup_events.create()
    hot_table = stores.hot.create()
    for version in range(2):
        timestamps = [*retained_timestamps, days_before_now(2, microseconds=1)]
        events_table.append(
            create_df(spark, ({"happened_at": ts} for ts in timestamps), LOOKUP_EVENT)
        )
        serving_rows = (
            article(f"{ts}", title=str(version), published=ts) for ts in timestamps
        )
        hot_table.overwrite_keys(create_df(spark, serving_rows, HOT_ARTICLE))
    retention = Retention(lookup_days=2, serving_days=2)

    with stopping_at(Table, "_publish"), pytest.raises(ExceptionGroup) as exc_info:
        upkeep.maintain_all(stores, retention, NOW)
    assert exc_info.group_contains(Stopped) and len(
        list_data_files(events_table)
    ) == len(retained_timestamps)
    upkeep.maintain_all(stores, retention, NOW)
    assert row_multiset(events_table.read(), "happened_at") == {
        (ts,): 2 for ts in retained_timestamps
    }
    assert row_multiset(hot_table.table.read(), "published", "title") == {
        (ts, "1"): 1 for ts in retained_timestamps
    }

    compacted_files = list_data_files(events_table) | list_data_files(hot_table.table)
    upkeep.maintain_all(stores, retention, NOW)
    assert (
        list_data_files(events_table) | list_data_files(hot_table.table)
        == compacted_files
    )


def test_purge_removes_only_withdrawn_articles_from_all_stores(spark, stores):
    retained_rows = [
        article("other"),
        article(None),
        article("far", published=days_before_now(50)),
    ]
    rows = [
        article("Gone"),
        article("GONE", published=days_before_now(400)),
        *retained_rows,
    ]
    stores.articles.create().append(create_df(spark, rows))
    tiers.fill_tier(stores, "archive", create_df(spark, rows), NOW, Retention())
    hot_table = stores.hot.create()
    view = serving.get_recent_view(stores)
    for title in ("settled", "in the inbox"):
        serving_rows = (
            article(article_id, title=title) for article_id in ("gone", "other")
        )
        hot_table.overwrite_keys(create_df(spark, serving_rows, HOT_ARTICLE))
    cells = (
        {"row_key": row_key, "qualifier": "title", "written_at": NOW}
        for row_key in ("gOne", "other")
    )
    stores.cells.create().overwrite_keys(create_df(spark, cells, CELL))
    stores.backup.write(hot_table.read())
    view.refresh(hot_table)
    unaffected_files = {
        path
        for path in list_data_files(stores.articles)
        if str(days_before_now(50).date()) in str(path)
    }

    withdrawn_df = create_df(spark, map(article, ["gonE", "gone", None, "unknown"]))
    with stopping_at(Table, "_publish", call_no=2), pytest.raises(Stopped):
        upkeep.purge_articles(stores, withdrawn_df)
    upkeep.purge_articles(stores, withdrawn_df)
    assert row_multiset(stores.articles.read()) == row_multiset(
        retained_rows
    ) and unaffected_files < list_data_files(stores.articles)
    assert not list_data_files(stores.tier("archive"))
    assert collect_sorted(hot_table.table.read(), "id") == ["other", "other"]
    assert collect_sorted(stores.cells.read(), "row_key") == ["other"]
    for store in (hot_table, stores.backup, view):
        assert row_multiset(store.read(), "id", "title") == {
            ("other", "in the inbox"): 1
        }
