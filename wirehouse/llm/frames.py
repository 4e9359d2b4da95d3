"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.llm import ragged

# Broadcast threshold. With a few numeric columns, this many rows take tens of MB.
MAX_BROADCAST_ROWS = 500_000

TextFunction = Callable[[pa.Array], pa.Array]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB, unless the user has configured a size.

    The JVM and Python both hold several copies of a batch, outside the configured executor heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "4m")


def iter_with_memory_release[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's `batches`, releasing unused memory to the OS after each one.

    Workers outlive their tasks and would otherwise retain the peak memory of both Arrow and NumPy.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    for batch in batches:
        yield batch
        pool.release_unused()


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in `text` with the empty string."""
    return F.coalesce(text, F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Hash a document's id and text into a key that identifies it despite duplicate or null ids."""
    content = F.concat_ws(
        ":", text_or_empty(F.col(id_column).cast("string")), text_column
    )
    return F.unhex(F.md5(content))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only the `key` (see `row_key`), `doc_id` and `text` of each document."""
    columns = row_key(id_column, text_column), id_column, text_column
    return docs.select(*columns).toDF("key", "doc_id", "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def map_texts(
    text: Column | str, fn_factory: Callable[[], TextFunction], result_type: str
) -> Column:
    """Apply a function to whole texts as an Arrow UDF, treating null as the empty string.

    Each task calls `fn_factory` once and applies the returned function to size-bounded Arrow
    arrays of texts.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = fn_factory()
        for texts in iter_with_memory_release(batches):
            for row_slice in ragged.slice_bounds(texts):
                yield text_fn(texts[row_slice].fill_null(""))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if within `max_rows`."""
    return F.broadcast(df) if df.count() <= max_rows else df


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so that it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
