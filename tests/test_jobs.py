"""Tests for batch jobs on stored tables: expected changes, unaffected data, and idempotency."""

from collections import Counter
from dataclasses import replace
from hashlib import sha256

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
    make_raw_record,
    record,
    make_uuid,
)
from tests.faults import Stopped, stopping_at
from wirehouse.jobs import analytical, compaction, intake, migration, serving, tiers
from wirehouse.jobs.compaction import compact
from wirehouse.schemas import CELL, HOT_ARTICLE, LEGACY_ARTICLE, RECORD
from wirehouse.settings import Retention
from wirehouse.sources.stores import Stores
from wirehouse.sources.tables import MissingTableError, Table


def create_populated_table(stores, *batches: list[dict]) -> Table:
    table = stores.articles.create()
    for rows in batches:
        table.append(create_df(stores.spark, rows))
    return table


def list_files_for_day(table: Table, days_ago: int) -> set:
    return {
        path
        for path in list_data_files(table)
        if str(days_before_now(days_ago).date()) in str(path)
    }


def test_compaction_merges_only_fragmented_partitions(stores):
    fragmented_rows = [article("a"), article("b", published=None, category="")]
    single_file_rows = [article("c", published=days_before_now(3))]
    table = create_populated_table(
        stores, fragmented_rows + single_file_rows, fragmented_rows, fragmented_rows
    )
    untouched_files = list_files_for_day(table, 3)

    assert compact(table) == 2
    assert row_multiset(table.read()) == row_multiset(
        fragmented_rows * 3 + single_file_rows
    )
    compacted_files = list_data_files(table)
    assert len(compacted_files) == 3 and untouched_files < compacted_files
    assert compact(table) == 0
    assert list_data_files(table) == compacted_files


def make_high_entropy_text(seed: int) -> str:
    return "".join(sha256(f"{seed}/{part}".encode()).hexdigest() for part in range(20))


def test_compaction_splits_partition_exceeding_target_size(stores):
    rows = [article(str(i), description=make_high_entropy_text(i)) for i in range(400)]
    table = create_populated_table(stores, *(rows[start::10] for start in range(10)))
    compact(table, target_bytes=200_000)
    assert 1 < len(list_data_files(table)) <= 4
    assert row_multiset(table.read()) == row_multiset(rows)
    assert compact(table, target_bytes=200_000) == 0


def test_compaction_writes_small_category_in_large_partition_to_one_file(stores):
    batches = [
        [
            article("a", description=make_high_entropy_text(100 * part + n))
            for n in range(60)
        ]
        for part in range(6)
    ]
    batches[0] += [article(str(i), category="Politics") for i in range(20)]
    for part in (1, 4):
        batches[part].append(article("b", category="POLITICS"))
    table = create_populated_table(stores, *batches)
    compact(table, target_bytes=200_000)
    files_by_category = row_multiset(
        table.scan().select("category", "_metadata.file_path").distinct(), "category"
    )
    assert files_by_category["Politics",] == files_by_category["POLITICS",] == 1
    assert 1 < files_by_category["politics",] < 6


def test_interrupted_compaction_keeps_completed_groups(stores, monkeypatch):
    rows = [article("a", published=days_before_now(days)) for days in (1, 2, 3)]
    table = create_populated_table(stores, rows, rows)
    monkeypatch.setattr(compaction, "FILES_PER_CORE", 0)
    with stopping_at(Table, "rewrite", call_no=3), pytest.raises(Stopped):
        compact(table)
    compacted_files = list_files_for_day(table, 3) | list_files_for_day(table, 2)
    assert len(compacted_files) == 2
    assert compact(table) == 1
    assert compacted_files < list_data_files(table) and row_multiset(
        table.read()
    ) == row_multiset(rows * 2)


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(stores, after):
    table = create_populated_table(stores, [article("a")], [article("a"), article("b")])
    with stopping_at(Table, "_insert", after=after), pytest.raises(Stopped):
        compact(table)
    assert collect_sorted(table.read(), "id") == ["a", "a", "b"]
    compact(table)
    assert collect_sorted(table.read(), "id") == ["a", "a", "b"]
    assert len(list_data_files(table)) == 1


def test_maintenance_backfills_only_yesterdays_missing_records(spark, stores):
    existing_rows = [
        article("stored", author=None),
        article("older", published=days_before_now(4)),
    ]
    day_start_row = article(
        "missed", published=days_before_now(1), processing_timestamp=None
    )
    day_end_row = article("stored", published=days_before_now(microseconds=1))
    source_rows = [
        article("stored", processing_timestamp=None),
        day_start_row,
        day_start_row,
        day_end_row,
        article("today", published=NOW),
        article("too early", published=days_before_now(1, microseconds=1)),
        article("undated", published=None),
    ]
    records_df = create_df(
        spark, (record(offset, row) for offset, row in enumerate(source_rows)), RECORD
    )
    table = create_populated_table(stores, existing_rows)
    untouched_files = list_files_for_day(table, 4)

    added_rows = [day_start_row | {"processing_timestamp": NOW}] * 2 + [day_end_row]
    assert row_multiset(
        analytical.run_daily_maintenance(table, records_df, NOW)
    ) == row_multiset(added_rows)
    assert analytical.run_daily_maintenance(table, records_df, NOW).isEmpty()
    assert row_multiset(table.read()) == row_multiset(existing_rows + added_rows)
    assert untouched_files < list_data_files(table)


def test_read_range_reads_only_matching_days_and_category(stores):
    start = days_before_now(5, hours=6)
    end = days_before_now(3)
    in_range = [
        article("start", published=start),
        article("last", published=days_before_now(3, microseconds=1)),
    ]
    out_of_range = [
        article("end", published=end),
        article("before", published=days_before_now(5, hours=7)),
        article("old", published=days_before_now(20)),
        article("undated", published=None),
    ]
    other_category_rows = [
        article(name, published=start, category=name) for name in ["Politics", "health"]
    ]
    table = create_populated_table(
        stores, in_range + out_of_range + other_category_rows
    )
    assert row_multiset(analytical.read_range(table, start, end)) == row_multiset(
        in_range + other_category_rows
    )
    politics_df = analytical.read_range(table, start, end, "politics")
    assert row_multiset(politics_df) == row_multiset(in_range)
    assert len(politics_df.inputFiles()) == 2


def test_deduplication_removes_only_exact_duplicates(stores):
    null_row = dict.fromkeys(article("a")) | {"key": "feed"}
    distinct_rows = [
        article("a"),
        article("a", author=""),
        null_row,
        article("clean", published=days_before_now(3)),
    ]
    table = create_populated_table(
        stores, distinct_rows, [article("a"), article("a"), null_row]
    )
    untouched_files = list_files_for_day(table, 3)
    assert collect_sorted(analytical.deduplicate_table(table), "copies") == [2, 3]
    assert row_multiset(table.read()) == row_multiset(distinct_rows)
    assert untouched_files < list_data_files(table)
    assert analytical.deduplicate_table(table).isEmpty()


def test_delete_expired_honors_intraday_cutoff(stores):
    retained_rows = [
        article("at the limit", published=days_before_now(10, hours=6)),
        article("young", published=days_before_now(2)),
        article("future", published=days_before_now(-5000)),
        article("undated", published=None),
    ]
    expired_rows = [
        article("just over", published=days_before_now(10, hours=6, microseconds=1)),
        article("young", published=days_before_now(19_000)),
    ]
    table = create_populated_table(stores, retained_rows + expired_rows)
    untouched_files = list_files_for_day(table, 2)
    analytical.delete_expired(table, days_before_now(hours=6), days=10)
    assert row_multiset(table.read()) == row_multiset(retained_rows)
    assert untouched_files < list_data_files(table) and len(
        list_data_files(table)
    ) == len(retained_rows)


def test_upsert_replaces_whole_rows_and_routes_invalid_ids_to_unservable(spark, stores):
    hot = stores.hot.create()
    unservable = stores.unservable(stores.hot).create()
    newer_stored_row = article(make_uuid(1), author="Ana", processing_timestamp=NOW)
    hot.overwrite_keys(
        create_df(spark, [newer_stored_row, article(make_uuid(2))], HOT_ARTICLE)
    )
    batch = [
        article(make_uuid(1).upper(), title="last", tags="x, y"),
        article(make_uuid(1), title="undated version", processing_timestamp=None),
        article(
            make_uuid(2), title="not hot", published=days_before_now(7, microseconds=1)
        ),
        article(make_uuid(3), title="new", published=days_before_now(7)),
        article("17"),
        article(None),
    ]

    def upsert():
        actions_df = serving.upsert_recent(
            hot, unservable, create_df(spark, batch), NOW, Retention()
        )
        return collect_map(actions_df, "id", "action")

    assert upsert() == {make_uuid(1): "replaced", make_uuid(3): "inserted"}
    assert upsert() == {make_uuid(1): "replaced", make_uuid(3): "replaced"}
    assert row_multiset(hot.read(), "id", "title", "author", "tags") == {
        (make_uuid(1), "last", None, ("x", "y")): 1,
        (make_uuid(2), f"Title {make_uuid(2)}", None, None): 1,
        (make_uuid(3), "new", None, ()): 1,
    }
    assert collect_sorted(unservable.read(), "id") == [None, "17"]
    assert serving.get_article(hot, make_uuid(3), "politics").count() == 1
    assert serving.get_article(hot, make_uuid(3), "Politics").isEmpty()


def test_merge_does_not_overwrite_newer_versions(spark, stores):
    current = stores.current_articles.create()
    stored_times = {
        "same": days_before_now(2),
        "newer": days_before_now(1),
        "older": days_before_now(3),
        "undated": None,
    }
    current.overwrite_keys(
        create_df(
            spark,
            (
                article(article_id, processing_timestamp=ts)
                for article_id, ts in stored_times.items()
            ),
        )
    )
    source_records = (
        record(
            offset,
            article(
                article_id, category="sports", processing_timestamp=days_before_now(2)
            ),
        )
        for offset, article_id in enumerate([*stored_times, "new", None])
    )
    records_df = create_df(spark, source_records, RECORD)
    actions = collect_map(
        serving.merge_records(current, records_df, NOW), "id", "action"
    )
    assert actions == {"older": "updated", "undated": "updated", "new": "inserted"}
    assert collect_map(current.read(), "id", "category") == {
        **dict.fromkeys(["same", "newer"], "politics"),
        **dict.fromkeys(actions, "sports"),
    }
    assert serving.merge_records(current, records_df, NOW).isEmpty()


def test_batch_upsert_and_merge_do_not_rewrite_buckets(spark, stores):
    hot = stores.hot.create()
    current = stores.current_articles.create()
    old_rows = [article(make_uuid(i), title="old") for i in range(200)]
    new_rows = [
        article(make_uuid(i), title="new", processing_timestamp=NOW)
        for i in range(150, 250)
    ]
    hot.overwrite_keys(create_df(spark, old_rows, HOT_ARTICLE))
    current.overwrite_keys(create_df(spark, old_rows))
    initial_files = [list_data_files(table.table) for table in (hot, current)]

    serving.upsert_recent(
        hot,
        stores.unservable(hot).create(),
        create_df(spark, new_rows),
        NOW,
        Retention(),
    )
    serving.merge_records(
        current, create_df(spark, map(record, range(100), new_rows), RECORD), NOW
    )
    for table, files_before in zip((hot, current), initial_files, strict=True):
        assert {
            path.parent.name for path in list_data_files(table.table) ^ files_before
        } == {"key_bucket=-1"}
        assert row_multiset(table.read(), "title") == {("old",): 150, ("new",): 100}


def test_restore_reverts_inserts_updates_and_deletes(spark, stores):
    hot, backup = stores.hot.create(), stores.backup
    original_rows = [article("same"), article("edited", tags=[]), article("deleted")]
    hot.overwrite_keys(create_df(spark, original_rows, HOT_ARTICLE))
    with pytest.raises(MissingTableError):
        serving.restore(hot, backup)
    backup.write(hot.read())
    hot.delete_where(F.col("id") == "deleted")
    hot.overwrite_keys(
        create_df(spark, [article("edited", tags=None), article("added")], HOT_ARTICLE)
    )
    assert collect_map(serving.restore(hot, backup), "id", "action") == {
        "same": "unchanged",
        "edited": "reverted",
        "deleted": "recovered",
        "added": "removed",
    }
    with stopping_at(Table, "_drop"), pytest.raises(Stopped):
        serving.restore(hot, backup)
    assert collect_sorted(serving.restore(hot, backup), "action") == ["unchanged"] * 3
    assert row_multiset(hot.read()) == row_multiset(original_rows)


def test_backup_of_empty_table_overwrites_previous_backup(spark, stores):
    hot = stores.hot.create()
    articles_df = create_df(spark, [article("a")], HOT_ARTICLE)
    stores.backup.write(articles_df)
    stores.backup.write(hot.read())
    hot.overwrite_keys(articles_df)
    serving.restore(hot, stores.backup)
    assert stores.backup.read().isEmpty() and hot.read().isEmpty()


def test_recent_view_is_rebuilt_only_after_source_changes(spark, stores):
    hot = stores.hot.create()
    view = serving.get_recent_view(stores)

    def refresh_and_get_ids(max_lag_seconds: int = 0) -> list[str]:
        view.refresh(hot, max_lag_seconds)
        return [row.id for row in view.page(1).collect()]

    assert refresh_and_get_ids() == []
    hot.overwrite_keys(
        create_df(
            spark,
            [article("old", published=days_before_now(40)), article("new")],
            HOT_ARTICLE,
        )
    )
    assert refresh_and_get_ids(max_lag_seconds=3600) == []
    assert refresh_and_get_ids() == ["new", "old"]
    serving.clean_up(hot, NOW)
    assert refresh_and_get_ids() == ["new"]
    with stopping_at(serving.RecentView, "rebuild"):
        assert refresh_and_get_ids() == ["new"]


def test_reprocessing_recovers_parseable_quarantined_records(spark, stores):
    def make_article_without(field: str, **extra_fields) -> dict:
        return {
            name: value for name, value in article("a").items() if name != field
        } | extra_fields

    # Synthetic examples of malformed records.
    valid_payload = record(0, article("wrapped"))["value"]
    malformed_records = [
        record(0, make_article_without("id", ID="renamed")),
        record(1, article("epoch", published=None, published_at=1704103200)),
        make_raw_record(2, b" [" + valid_payload + b"]"),
        make_raw_record(3, b"[" + valid_payload + b"," + valid_payload + b"]"),
        record(4, article("unreadable", published="soon", published_at="2024-01-01")),
        record(5, make_article_without("url", link="https://news.example/a")),
        make_raw_record(6, None),
    ]
    valid = stores.valid_articles.create()
    quarantine = stores.quarantine.create()
    intake.route_records(valid, quarantine, create_df(spark, malformed_records, RECORD))
    with stopping_at(Table, "delete_matching"), pytest.raises(Stopped):
        intake.reprocess_quarantine(valid, quarantine)
    intake.reprocess_quarantine(valid, quarantine)
    assert collect_sorted(valid.read(), "id") == ["epoch", "renamed", "wrapped"]
    reprocessed_df = intake.reprocess_quarantine(valid, quarantine, {"url": "link"})
    assert collect_map(reprocessed_df, "offset_no", "recovered") == {
        3: False,
        4: False,
        5: True,
        6: False,
    }
    intake.route_records(valid, quarantine, create_df(spark, malformed_records, RECORD))
    assert collect_map(quarantine.read(), "offset_no", "value") == {
        n: malformed_records[n]["value"] for n in (3, 4, 6)
    }


def test_clean_up_keeps_undated_articles_and_those_at_cutoff(spark, stores):
    times = {
        "limit": days_before_now(30),
        "over": days_before_now(30, microseconds=1),
        "undated": None,
        "future": days_before_now(-9),
    }
    hot = stores.hot.create()
    rows = (article(article_id, published=ts) for article_id, ts in times.items())
    hot.overwrite_keys(create_df(spark, rows, HOT_ARTICLE))
    serving.clean_up(hot, NOW)
    assert collect_sorted(hot.read(), "id") == ["future", "limit", "undated"]


def test_recent_view_paginates_without_gaps(spark, stores):
    rows = [article(f"{i:03}", published=days_before_now(i // 3)) for i in range(100)]
    view = serving.RecentView(spark, stores.folder("view"), block_size=16)
    view.rebuild(
        create_df(
            spark, [*reversed(rows), article("undated", published=None)], HOT_ARTICLE
        )
    )
    assert collect_map(view.read(), "rank_no", "id") == {
        n + 1: f"{n:03}" for n in range(100)
    }
    assert [row.id for row in view.ranks(15, 4).collect()] == [
        "014",
        "015",
        "016",
        "017",
    ]
    assert (
        collect_sorted(view.page(15, size=7), "id") == ["098", "099"]
        and view.page(16, 7).isEmpty()
    )
    assert {path.split("/")[-2] for path in view.page(5).inputFiles()} == {
        "block=2",
        "block=3",
    }
    view.rebuild(create_df(spark, rows[:2], HOT_ARTICLE))
    assert collect_sorted(view.read(), "rank_no") == [1, 2]


AGE_DAYS_BY_ID = {
    "stays hot": 2,
    "to warm": 7.5,
    "to cold": 30.5,
    "to archive": 365.5,
    "archived": 500,
}
AGING_ROWS = [
    *(
        article(article_id, published=days_before_now(days))
        for article_id, days in AGE_DAYS_BY_ID.items()
    ),
    article("to warm", published=days_before_now(7.5)),
    article("undated", published=None),
]


@pytest.mark.parametrize("stop", [(Table, "append", 2), (tiers, "delete_before", 2)])
def test_interrupted_tier_rollover_can_be_retried(spark, stores, stop):
    tiers.fill_tiers(
        stores, create_df(spark, AGING_ROWS), days_before_now(1), Retention()
    )
    untouched_files = list_files_for_day(stores.tier("hot"), 2)
    with stopping_at(*stop), pytest.raises(Stopped):
        tiers.move_aged_rows(stores, NOW, Retention())
    tiers.move_aged_rows(stores, NOW, Retention())
    assert row_multiset(tiers.read_tiers(stores), "id", "tier") == {
        ("stays hot", "hot"): 1,
        ("to warm", "warm"): 2,
        ("to cold", "cold"): 1,
        ("to archive", "archive"): 1,
        ("archived", "archive"): 1,
        ("undated", "unknown"): 1,
    }
    assert untouched_files == list_data_files(stores.tier("hot"))


def test_filling_archive_tier_is_idempotent(spark, stores):
    old_rows = [
        article("old", published=days_before_now(400, microseconds=1), author=author)
        for author in ["", None]
    ]
    articles_df = create_df(spark, [*old_rows, *old_rows, article("young")])
    for _attempt in range(2):
        tiers.fill_tier(stores, "archive", articles_df, NOW, Retention())
    archive = stores.tier("archive")
    assert row_multiset(archive.read()) == row_multiset(old_rows * 2)
    assert {path.suffix for path in list_data_files(archive)} <= {".avro", ".orc"}


def test_fill_tier_appends_only_missing_copies(spark, stores):
    old_row = article("old", published=days_before_now(100))
    for copies in (1, 3, 2):
        tiers.fill_tier(
            stores, "cold", create_df(spark, [old_row] * copies), NOW, Retention()
        )
    assert row_multiset(stores.tier("cold").read()) == row_multiset([old_row] * 3)


def test_tier_sync_copies_only_changed_days(stores):
    table = create_populated_table(stores, AGING_ROWS)
    tiers.sync_changed_days(stores, table, NOW, Retention())
    with stopping_at(tiers, "fill_tiers"):
        tiers.sync_changed_days(stores, table, NOW, Retention())
    create_populated_table(stores, AGING_ROWS[-2:])
    tiers.sync_changed_days(stores, table, NOW, Retention())
    assert row_multiset(tiers.read_tiers(stores)) == row_multiset(
        AGING_ROWS + AGING_ROWS[-2:]
    )


def test_interrupted_tier_conversion_does_not_lose_rows(spark, stores):
    def with_encoding(file_format: str, compression: str) -> Stores:
        overrides = {
            "tier_format": {"cold": file_format},
            "tier_compression": {"cold": compression},
        }
        return Stores(spark, replace(stores.settings, **overrides))

    def get_file_extensions() -> set[str]:
        paths = (
            path
            for table in stores.stored_tiers("cold")
            for path in list_data_files(table)
        )
        return {"".join(path.suffixes[-2:]) for path in paths}

    rows = [
        article("a", published=days_before_now(40, microseconds=1), author=author)
        for author in ("", "", None)
    ]
    tiers.fill_tier(stores, "cold", create_df(spark, rows), NOW, Retention())
    with pytest.raises(ValueError, match="cannot write orc with squeeze"):
        tiers.convert_tiers(with_encoding("orc", "squeeze"))
    assert len(stores.stored_tiers("cold")) == 1 and get_file_extensions() == {
        ".snappy.parquet"
    }

    orc_stores = with_encoding("orc", "zlib")
    with stopping_at(Table, "drop_partitions"), pytest.raises(Stopped):
        tiers.convert_tiers(orc_stores)
    assert row_multiset(tiers.scan_tier(orc_stores, "cold")) == row_multiset(rows)
    tiers.convert_tiers(orc_stores)
    converted_files = list_data_files(orc_stores.tier("cold"))
    tiers.convert_tiers(orc_stores)
    assert list_data_files(
        orc_stores.tier("cold")
    ) == converted_files and get_file_extensions() == {".zlib.orc"}
    assert row_multiset(orc_stores.tier("cold").read()) == row_multiset(rows)


def test_legacy_migration_deduplicates_and_is_idempotent(spark, stores):
    def make_legacy_article(article_id: str, url: str | None, **fields) -> dict:
        defaults = {
            "title": "T",
            "content": "long",
            "source": "old",
            "published_at": days_before_now(90),
        }
        return {"id": article_id, "url": url, **defaults, **fields}

    rows = [
        make_legacy_article("b", "twice", category="health"),
        make_legacy_article("a", "twice", summary="short", tags=["x", "y"]),
        make_legacy_article("c", "stored url"),
        make_legacy_article("stored", "other url"),
        make_legacy_article("d", ""),
        make_legacy_article("e", None),
    ]
    existing_rows = [article("stored", url=url) for url in ["stored url", "", None]]
    table = create_populated_table(stores, existing_rows)
    migrated_df = migration.migrate_legacy(
        table, create_df(spark, rows, LEGACY_ARTICLE), NOW
    )
    assert collect_map(migrated_df, "id", "copies") == {"a": 2, "d": 1, "e": 1}
    assert migration.migrate_legacy(
        table, create_df(spark, rows, LEGACY_ARTICLE), NOW
    ).isEmpty()
    columns = "id", "description", "tags"
    added_rows = Counter(
        [("a", "short", '["x","y"]'), ("d", "long", "[]"), ("e", "long", "[]")]
    )
    assert (
        row_multiset(table.read(), *columns)
        == row_multiset(existing_rows, *columns) + added_rows
    )


def test_cell_migration_builds_articles_from_latest_versions(spark, stores):
    cell_versions = [
        ("title", 3, "old"),
        ("title", 2, ""),
        ("published", 4, "2024-01-01T10:00:00"),
        ("published", 3, "unreadable"),
        ("unknown", 1, "x"),
    ]
    cells = [
        {
            "row_key": "a",
            "qualifier": qualifier,
            "written_at": days_before_now(days),
            "cell_value": value,
        }
        for qualifier, days, value in cell_versions
    ]
    table = create_populated_table(stores)
    for _attempt in range(2):
        migration.migrate_cells(table, create_df(spark, cells, CELL))
    non_null_fields = {
        "id": "a",
        "title": "",
        "processing_timestamp": days_before_now(1),
    }
    assert row_multiset(table.read()) == row_multiset(
        [dict.fromkeys(article("a")) | non_null_fields]
    )
