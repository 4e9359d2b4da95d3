"""Test every plan that has a SQL equivalent against that query, using the smallest export."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC

import pytest

from tests.builders import NOW, row_multiset, collect_dicts
from tests.compare import assert_matches_sql
from wirehouse import scratch
from wirehouse.plans import (
    enrichment,
    ingestion,
    records,
    retention,
    storage,
    upkeep,
)
from wirehouse.plans.inputs import load
from wirehouse.schemas import PAYLOAD, REQUIRED_FIELDS


@pytest.fixture(scope="module")
def results(request, spark, small_export):
    """Map each selected plan to a future. Small plans mostly wait, so they run concurrently."""

    def run_plan(plan):
        with scratch.scope():
            return plan(spark, small_export).toArrow()

    tests = (test for test in request.session.items if "plan" in test.fixturenames)
    plans = (test.callspec.params["plan"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {plan: pool.submit(run_plan, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


def test_storage_metrics_report_counts_and_duration_per_daily_batch(
    spark, small_export
):
    metrics_df = ingestion.storage_metrics(spark, small_export)
    reference_sql = ingestion.DAILY_BATCH_METRICS_SQL
    assert_matches_sql(
        metrics_df, small_export, reference_sql, open_columns=["processing_time_ms"]
    )
    assert all(row["processing_time_ms"] > 0 for row in collect_dicts(metrics_df))


def test_compaction_leaves_one_file_per_small_partition(spark, small_export):
    report_df = storage.compact_articles(spark, small_export)
    file_count_columns = ["files_before", "files_after"]
    assert_matches_sql(
        report_df,
        small_export,
        storage.PARTITION_ROW_COUNTS_SQL,
        open_columns=file_count_columns,
    )
    assert set(row_multiset(report_df, *file_count_columns)) == {(1, 1), (2, 1), (3, 1)}


def test_maintenance_applies_retention_and_compaction_to_all_six_tables(
    spark, small_export
):
    report_df = upkeep.maintain_all_tables(spark, small_export)
    file_count_columns = ["files_before", "files_after"]
    assert_matches_sql(
        report_df,
        small_export,
        upkeep.RETENTION_SUMMARY_SQL,
        open_columns=file_count_columns,
    )
    assert all(
        before > after > 0
        for before, after in row_multiset(report_df, *file_count_columns)
    )


def test_cast_envelope_matches_python_decoding(spark, small_export):
    def decode_row(row: dict) -> dict:
        non_null_fields = (name for name in ("key", "value") if row[name] is not None)
        return row | {
            name: row[name].decode(errors="replace") for name in non_null_fields
        }

    result_df = records.cast_envelope(spark, small_export)
    expected = map(decode_row, collect_dicts(load(spark, small_export, "raw_news")))
    assert row_multiset(result_df, *result_df.columns) == row_multiset(
        expected, *result_df.columns
    )


def test_exported_messages_deserialize_to_valid_hot_store_articles(spark, small_export):
    def build_expected_payload(row: dict) -> dict:
        processed_at = row["processing_timestamp"] or NOW
        return {name: row[name] for name in PAYLOAD.names} | {
            "published": row["published"].astimezone(UTC).isoformat(),
            "tags": row["tags"] or [],
            "processing_timestamp": processed_at.astimezone(UTC).isoformat(),
        }

    valid_rows = collect_dicts(
        load(spark, small_export, "hot_store").dropna(subset=REQUIRED_FIELDS)
    )
    expected = {row["id"]: build_expected_payload(row) for row in valid_rows}
    messages = collect_dicts(records.serialize_article_json(spark, small_export))
    assert len(messages) == len(expected)
    assert {row["id"]: json.loads(row["value"]) for row in messages} == expected
    assert all(
        row["published_text"] == expected[row["id"]]["published"] for row in messages
    )
