"""Test intermediate table locations and that cleanup removes only files the library created."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import article, create_df, collect_sorted
from wirehouse import scratch
from wirehouse.schemas import ARTICLE
from wirehouse.sources.copies import Snapshot


def test_scope_removes_only_its_own_tables_from_shared_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: str(tmp_path))
    (tmp_path / "foreign").touch()
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        assert scratch.materialize(spark.range(5)).count() == 5
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2
    assert outer_scope_df.count() == 3


def test_cluster_requires_configured_shared_directory():
    mock_spark = Mock(conf={scratch.SHARED_DIR_CONF_KEY: "hdfs:///shared"})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert scratch.shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.clear()
    with pytest.raises(ValueError, match=scratch.SHARED_DIR_CONF_KEY):
        scratch.shared_folder(mock_spark)


def test_table_creation_rejects_directory_with_unrelated_files(stores):
    table_dir = Path(stores.articles.location.removeprefix("file:"))
    table_dir.mkdir()
    (table_dir / "notes.txt").touch()
    with pytest.raises(ValueError, match="not empty"):
        stores.articles.create()


def test_snapshot_survives_failed_write_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    snapshot = Snapshot(spark, str(tmp_path), ARTICLE)
    assert snapshot.read().isEmpty()
    for article_id in ("first", "second"):
        snapshot.write(create_df(spark, [article(article_id)]))
    failing_df = create_df(spark, [article("third")]).repartition(2)
    with pytest.raises(PySparkException):
        snapshot.write(
            failing_df.withColumn("title", F.raise_error(F.col("id")).cast("string"))
        )
    assert collect_sorted(snapshot.read(), "id") == ["second"]
    assert (tmp_path / "notes.txt").exists()
