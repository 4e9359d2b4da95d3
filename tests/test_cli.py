"""Tests for settings files and the command-line interface."""

from pathlib import Path

import pytest

from tests.builders import (
    days_before_now,
    article,
    collect_sorted,
    collect_map,
    record,
    make_uuid,
    write_parquet_file,
)
from wirehouse import cli
from wirehouse.schemas import LOOKUP_REQUEST
from wirehouse.settings import Settings

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


def test_example_settings_match_defaults():
    assert Settings.load(EXAMPLE_SETTINGS_PATH) == Settings()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[storge]", r"Unknown section \[storge\]"),
        ("[retention]\nhot_dais = 3", "Unknown setting retention.hot_dais"),
        ("[retention]\nhot_days = 40", "hot_days <= warm_days"),
        ("[retention]\nserving_days = -1", "negative"),
        ('[consumer]\nstart = "middle"', "consumer.start must be one of"),
    ],
)
def test_invalid_settings_raise_value_error(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Settings.load(tmp_path / "settings.toml")


def test_cli_runs_end_to_end_from_settings_file(spark, stores, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _settings: spark)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        topic = {{ kind = "folder", address = "{tmp_path / "topic"}" }}
        consumer = {{ start = "earliest", batch_interval = "" }}
        retention = {{ hot_days = 3, serving_days = 1, analytical_days = 100 }}
        [storage]
        base_path = "{stores.settings.base_path}"
        namespace = "{stores.settings.namespace}"
        key_buckets = {stores.settings.key_buckets}
    """)

    def run_cli(*args: str) -> None:
        cli.main(["--settings", str(settings_path), "--now", "2024-01-31", *args])

    def run_and_read_output(*args: str):
        run_cli("--output", str(tmp_path / args[0]), *args)
        return spark.read.parquet(str(tmp_path / args[0]))

    def publish_articles(*ages_in_days: int) -> None:
        records = (
            record(days, article(make_uuid(days), published=days_before_now(days)))
            for days in ages_in_days
        )
        write_parquet_file(tmp_path / "topic", records)

    publish_articles(0, 2, 5, 200)
    for command in ("create", "ingest", "ingest-hot", "back-up"):
        run_cli(command)
    publish_articles(1)
    assert collect_sorted(run_and_read_output("unstored"), "id") == [make_uuid(1)]
    for command in (
        "maintain",
        "serve",
        "tier",
        "convert-tiers",
        "expire",
        "upkeep",
        "summarize",
    ):
        run_cli(command)
    assert collect_map(run_and_read_output("status"), "table_name", "row_count") == {
        "articles": 4,
        "news_articles": 1,
    }
    assert collect_sorted(stores.tier("cold").read(), "id") == [make_uuid(200)]
    run_cli("restore")
    assert collect_sorted(
        run_and_read_output("get", make_uuid(2), "--category", "politics"), "id"
    ) == [make_uuid(2)]
    assert collect_sorted(run_and_read_output("recent", "--limit", "1"), "id") == [
        make_uuid(0)
    ]
    assert collect_sorted(
        run_and_read_output("between", "2024-01-26", "2024-01-30"), "id"
    ) == [make_uuid(2), make_uuid(5)]
    assert (
        collect_map(run_and_read_output("reconcile"), "id", "status")[make_uuid(1)]
        == "only_analytical"
    )
    assert collect_sorted(
        run_and_read_output("screen", str(tmp_path / "get")), "maybe_stored"
    ) == [True]
    assert max(collect_sorted(run_and_read_output("distinct"), "approx_articles")) == 4
    run_cli("withdraw", str(tmp_path / "get"))
    assert collect_sorted(stores.hot.read(), "id") == [make_uuid(0)]
    write_parquet_file(
        tmp_path / "requests",
        [{"request_id": 7, "requested_at": days_before_now(1)}],
        LOOKUP_REQUEST,
    )
    run_cli("log-lookups", str(tmp_path / "requests"))
    assert collect_sorted(stores.lookups.read(), "request_id") == [7]
    with pytest.raises(ValueError, match="hourly-counts"):
        run_cli("follow", "nothing")
