"""Tests for table creation, lossless round trips and recovery from interrupted writes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOW,
    days_before_now,
    article,
    row_multiset,
    list_data_files,
    create_df,
    collect_sorted,
    collect_map,
    get_physical_plan,
)
from tests.faults import Stopped, stopping_at
from wirehouse.schemas import CELL, HOT_ARTICLE, RECORD_METADATA, struct
from wirehouse.sources import keyed, leases
from wirehouse.sources.stores import Stores
from wirehouse.sources.tables import MissingTableError, Table

EDGE_CASE_ROWS = [
    *(
        article("a", category=category)
        for category in ["", None, "arts/culture", "Sports", "x" * 400]
    ),
    article("undated", published=None),
    article("undated", published=None),
    article("ancient", published=datetime(1500, 3, 1, tzinfo=UTC)),
    article(
        None,
        title="",
        description="\x00\n\t😀",
        published=days_before_now(microseconds=1),
    ),
]


def create_serving_writes(spark, *versions: tuple[str, int]):
    """Create one serving table row per (id, offset) pair, using the offset as the title."""
    rows = (
        article(
            article_id,
            title=str(offset),
            partition_no=0,
            offset_no=offset,
            arrived_at=NOW,
        )
        for article_id, offset in versions
    )
    return create_df(spark, rows, struct(HOT_ARTICLE, RECORD_METADATA))


def test_missing_table_error_includes_table_name(stores):
    with pytest.raises(MissingTableError, match=r"\.articles does not exist"):
        stores.articles.require()


def test_edge_case_rows_round_trip_and_create_is_idempotent(spark, stores):
    df = create_df(spark, EDGE_CASE_ROWS)
    stores.articles.create().append(df.select(*reversed(df.columns)))
    assert row_multiset(stores.articles.create().read()) == row_multiset(EDGE_CASE_ROWS)


def test_unknown_categories_share_one_partition(spark, stores):
    table = stores.articles.create()
    table.append(
        create_df(spark, (article("a", category=f"junk {i}") for i in range(50)))
    )
    assert table.partitions() == [("2024-01-30", "other")]
    assert len(list_data_files(table)) == 1


def test_table_missing_from_catalog_is_discovered_on_disk(spark, stores):
    stores.articles.create().append(create_df(spark, EDGE_CASE_ROWS))
    other_settings = replace(
        stores.settings, namespace=f"{stores.settings.namespace}_again"
    )
    assert row_multiset(
        Stores(spark, other_settings).articles.require().read()
    ) == row_multiset(EDGE_CASE_ROWS)


def test_writer_sees_changes_made_through_another_catalog(spark, stores):
    table = stores.articles.create()
    table.append(create_df(spark, [article("dropped", published=days_before_now(9))]))
    other_settings = replace(
        stores.settings, namespace=f"{stores.settings.namespace}_again"
    )
    other_table = Stores(spark, other_settings).articles.require()
    other_table.drop_partitions(other_table.partitions())
    other_table.append(create_df(spark, [article("theirs")]))
    table.append_missing(
        create_df(spark, [article("theirs"), article("ours")]), F.col("id")
    )
    assert (
        collect_sorted(table.read(), "id") == ["ours", "theirs"]
        and len(table.partitions()) == 1
    )


def test_rejects_changed_bucket_count(spark, stores):
    stores.hot.create()
    with pytest.raises(ValueError, match="3 buckets of id"):
        Stores(spark, replace(stores.settings, key_buckets=3)).hot.require()


@pytest.mark.parametrize("step", ["_note", "_insert", "_drop"])
def test_interrupted_delete_is_atomic(spark, stores, step):
    rows_to_keep = [article("kept"), article("undated", published=None)]
    rows_to_delete = [
        article("doomed"),
        article("doomed", published=days_before_now(5)),
    ]
    table = stores.articles.create()
    table.append(create_df(spark, rows_to_keep + rows_to_delete))
    with stopping_at(Table, step), pytest.raises(Stopped):
        table.delete_where(F.col("id") == "doomed")
    assert row_multiset(table.read()) == row_multiset(
        rows_to_keep + rows_to_delete if step == "_note" else rows_to_keep
    )
    table.delete_where(F.col("id") == "doomed")
    assert row_multiset(spark.table(table.name)) == row_multiset(rows_to_keep)


def test_rewrite_rejects_rows_outside_target_partitions(spark, stores):
    table = stores.articles.create()
    table.append(create_df(spark, [article("a")]))
    with pytest.raises(ValueError, match="outside the partitions"):
        table.rewrite(
            table.partitions(),
            create_df(spark, [article("b", published=days_before_now(9))]),
        )
    assert collect_sorted(table.read(), "id") == ["a"]


def test_delete_can_empty_null_date_partition(spark, stores):
    table = stores.articles.create()
    table.append(create_df(spark, [article("a"), article("undated", published=None)]))
    table.delete_where(F.col("published").isNull())
    assert collect_sorted(table.read(), "id") == ["a"]


def test_small_upserts_are_visible_without_rewriting_buckets(
    spark, stores, monkeypatch
):
    hot_table = stores.hot.create()
    hot_table.overwrite_keys(
        create_serving_writes(spark, *((f"id{i}", 5) for i in range(80)))
    )
    bucket_files = list_data_files(hot_table.table)
    monkeypatch.setattr(keyed, "MAX_INBOX_SHARE", 10)
    for _attempt in range(2):
        hot_table.upsert(
            create_serving_writes(spark, ("id1", 9), ("id1", 8), ("id2", 1), ("new", 1))
        )
    assert bucket_files < list_data_files(hot_table.table)

    expected = {f"id{i}": "5" for i in range(80)} | {"id1": "9", "new": "1"}
    assert collect_map(hot_table.read(), "id", "title") == expected
    assert collect_map(hot_table.lookup("id1", "id2", "none"), "id", "title") == {
        "id1": "9",
        "id2": "5",
    }
    hot_table.merge_inbox()
    assert collect_map(hot_table.table.read(), "id", "title") == expected


def test_compacts_excess_inbox_files_without_rewriting_buckets(
    spark, stores, monkeypatch
):
    hot_table = stores.hot.create()
    hot_table.overwrite_keys(
        create_serving_writes(spark, *((f"id{i}", 0) for i in range(80)))
    )
    bucket_files = list_data_files(hot_table.table)
    monkeypatch.setattr(keyed, "MAX_INBOX_SHARE", 10)
    monkeypatch.setattr(keyed, "MAX_INBOX_FILES", 2)
    for offset in (1, 2, 3):
        hot_table.upsert(create_serving_writes(spark, ("id1", offset)))
    assert (
        bucket_files < list_data_files(hot_table.table)
        and len(list_data_files(hot_table.table) - bucket_files) == 1
    )
    assert collect_map(hot_table.lookup("id1"), "id", "title") == {"id1": "3"}


def test_overwrite_supersedes_only_earlier_writes(spark, stores, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_INBOX_SHARE", 10)
    hot_table = stores.hot.create()
    hot_table.overwrite_keys(
        create_serving_writes(spark, *((f"id{i}", 5) for i in range(80)))
    )
    hot_table.upsert(create_serving_writes(spark, ("id1", 9), ("id3", 9)))
    hot_table.overwrite_keys(create_serving_writes(spark, ("id1", 1), ("id2", 1)))
    hot_table.upsert(create_serving_writes(spark, ("id2", 2), ("id3", 2)))
    expected = {"id1": "1", "id2": "2", "id3": "9"}
    assert collect_map(hot_table.lookup(*expected), "id", "title") == expected
    hot_table.merge_inbox()
    assert collect_map(hot_table.table.read(), "id", "title").items() > expected.items()


def test_concurrent_append_blocks_during_rewrite_and_is_not_lost(spark, stores):
    table = stores.articles.create()
    original_publish = Table._publish
    futures = []
    table.append(create_df(spark, [article("kept"), article("doomed")]))
    with ThreadPoolExecutor(1) as pool:

        def publish_with_concurrent_append(self, change):
            futures.append(
                pool.submit(table.append, create_df(spark, [article("meanwhile")]))
            )
            with pytest.raises(TimeoutError):
                futures[0].result(timeout=2)
            original_publish(self, change)

        with patch.object(Table, "_publish", publish_with_concurrent_append):
            table.delete_where(F.col("id") == "doomed")
        futures[0].result()
    assert collect_sorted(table.read(), "id") == ["kept", "meanwhile"]


def test_lease_is_mutually_exclusive(spark, tmp_path):
    holders = []

    def hold_lease(worker_id: int) -> int:
        with leases.lease(spark, str(tmp_path)), leases.lease(spark, str(tmp_path)):
            holders.append(worker_id)
            time.sleep(0.02)
            holder_count = len(holders)
            holders.remove(worker_id)
            return holder_count

    with ThreadPoolExecutor(6) as pool:
        assert set(pool.map(hold_lease, range(18))) == {1}
    assert not list(tmp_path.iterdir())


def test_stale_lease_expires_and_stalled_writer_loses_lease(
    spark, tmp_path, monkeypatch
):
    stale_lease_file = tmp_path / f"{1:018}-killed"
    stale_lease_file.touch()
    os.utime(stale_lease_file, (0, 0))
    with leases.lease(spark, str(tmp_path)) as lease:
        monkeypatch.setattr(leases, "EXPIRY_SECONDS", 0)
        with pytest.raises(leases.LeaseLostError):
            lease.confirm()
    assert stale_lease_file.exists()


def test_rejects_local_base_path_on_cluster(spark, stores, monkeypatch):
    monkeypatch.setattr(
        "wirehouse.sources.stores.is_single_machine", lambda _spark: False
    )
    Stores(spark, replace(stores.settings, base_path="file:/mounted/news"))
    with pytest.raises(ValueError, match="own disk"):
        Stores(spark, replace(stores.settings, base_path="/data/news"))


def test_deleting_key_does_not_restore_older_version(spark, stores, monkeypatch):
    hot_table = stores.hot.create()
    hot_table.overwrite_keys(
        create_serving_writes(spark, *((f"id{i}", 1) for i in range(40)))
    )
    monkeypatch.setattr(keyed, "MAX_INBOX_SHARE", 10)
    hot_table.upsert(create_serving_writes(spark, ("id1", 2)))
    hot_table.delete_where(F.col("title") == "2")
    assert hot_table.read().count() == 39
    assert hot_table.lookup("id1").isEmpty()


def test_lookup_uses_bucket_pruning_and_predicate_pushdown(spark, stores, capsys):
    hot_table = stores.hot.create()
    hot_table.overwrite_keys(
        create_serving_writes(spark, *((f"id{i}", 1) for i in range(40)))
    )
    plan = get_physical_plan(hot_table.lookup("id7"), capsys)
    assert "EqualTo(id,id7)" in plan
    assert len(hot_table.lookup("id7").inputFiles()) == 1


def test_versioned_table_keeps_three_versions_per_field(spark, stores):
    def create_cells(*days_ago: int):
        rows = (
            {
                "row_key": "a",
                "qualifier": "title",
                "written_at": days_before_now(days),
                "cell_value": str(days),
            }
            for days in days_ago
        )
        return create_df(spark, rows, CELL)

    table = stores.cells.create()
    for batch in [(5, 3), (5, 3), (1, 9, 2)]:
        table.upsert(create_cells(*batch))
    assert collect_map(table.read_versions(), "version_no", "cell_value") == {
        1: "1",
        2: "2",
        3: "3",
    }
    table.merge_inbox()
    assert table.table.read().count() == 3
