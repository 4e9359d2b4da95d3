"""Test data builders and DataFrame helpers. All articles, feeds and names are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import UUID, uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from wirehouse.schemas import ARTICLE, LONG, RECORD, STRING, struct
from wirehouse.sources.tables import Table

NOW = datetime(2024, 1, 31, tzinfo=UTC)


def days_before_now(days: float = 0, **kwargs: float) -> datetime:
    return NOW - timedelta(days=days, **kwargs)


def make_uuid(number: int) -> str:
    return str(UUID(int=0xABC << 100 | number))


def article(article_id: str | None, **fields: object) -> dict:
    """Build a valid article published the day before `NOW`, with overrides from `fields`."""
    return {
        "key": "feed",
        "id": article_id,
        "title": f"Title {article_id}",
        "description": "Something happened.",
        "author": None,
        "url": f"https://news.example/{article_id}",
        "published": days_before_now(hours=12),
        "category": "politics",
        "language": "en",
        "tags": None,
        "processing_timestamp": days_before_now(hours=11),
    } | fields


def make_raw_record(offset: int, value: bytes | None, **fields: object) -> dict:
    """Build a topic record. Arrival time increases with `offset` unless set in `fields`."""
    return {
        "key": b"feed",
        "value": value,
        "topic": "raw_news",
        "partition_no": 0,
        "offset_no": offset,
        "arrived_at": days_before_now(hours=10, seconds=-offset),
    } | fields


def record(offset: int, sent: dict, **fields: object) -> dict:
    """Build a topic record with the article `sent` as its JSON payload."""
    payload = {name: value for name, value in sent.items() if name != "key"}
    return make_raw_record(
        offset, json.dumps(payload, default=datetime.isoformat).encode(), **fields
    )


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = ARTICLE
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(
    directory: Path, rows: Iterable[dict], schema: StructType = RECORD
) -> None:
    """Write `rows` to a new Parquet file in `directory`."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), directory / f"{uuid4().hex}.parquet")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def _to_hashable(values: Iterable) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in values)


def row_multiset(data: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Count each combination of values in `columns`, which default to the article columns."""
    columns = columns or tuple(ARTICLE.names)
    rows = collect_dicts(data.select(*columns)) if isinstance(data, DataFrame) else data
    return Counter(_to_hashable(row[name] for name in columns) for row in rows)


def collect_sorted(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[column] for row in collect_dicts(df.select(column).orderBy(column))]


def collect_map(df: DataFrame, key: str, value: str) -> dict:
    """Collect the `key` and `value` columns into a dict. Keys must be unique."""
    pairs = [(row[key], row[value]) for row in collect_dicts(df.select(key, value))]
    assert len(dict(pairs)) == len(pairs), f"{key} is repeated in {pairs}"
    return dict(pairs)


def apply_column_function(
    spark: SparkSession, column_fn, values: Iterable, data_type: DataType = STRING
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    rows = ({"place": index, "value": value} for index, value in enumerate(values))
    result_col: Column = column_fn(F.col("value")).alias("result")
    result_df = create_df(spark, rows, struct(place=LONG, value=data_type)).select(
        "place", result_col
    )
    return [
        value
        for _index, value in sorted(collect_map(result_df, "place", "result").items())
    ]


def list_data_files(table: Table) -> set[Path]:
    """Return the paths of a table's data files, relative to the table root."""
    root = Path(table.location.removeprefix("file:"))
    return {path.relative_to(root) for path in root.glob("*=*/**/part-*")}


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
