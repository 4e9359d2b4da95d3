"""Physical table layouts: partitioning, sort order and file format."""

from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wirehouse.functions.fields import normalized_category
from wirehouse.functions.times import utc_day
from wirehouse.schemas import DATE, INT, STRING
from wirehouse.scratch import temporary_folder
from wirehouse.settings import WriteFormat

PUBLISHED_DAY = "published_day"
CATEGORY_KEY = "category_key"
KEY_BUCKET = "key_bucket"

# In a keyed table, rows where this column is non-null are staged in `STAGING_BUCKET`.
WRITE_NO = "write_no"
STAGING_BUCKET = -1

DEFAULT_WRITE_FORMAT = WriteFormat()


class PartitionColumn(NamedTuple):
    """A derived column used only for partitioning."""

    name: str
    data_type: DataType
    value: Column


@dataclass(frozen=True)
class Layout:
    """Partitioning, sort order and write format. `label` is recorded when a table is created.

    Compaction treats rows with the same values in the `keeps_together` columns as a separate
    partition, even though they share a directory with other rows.
    """

    label: str
    partitions: tuple[PartitionColumn, ...]
    sort_by: tuple[str, ...] = ()
    encoding: WriteFormat = DEFAULT_WRITE_FORMAT
    options: dict[str, str] = field(default_factory=dict)
    keeps_together: tuple[str, ...] = ()


def key_bucket(key: Column, num_buckets: int) -> Column:
    """Return the hash bucket for `key`."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def partition_by_day(
    time_col: str, partition_col: str, write_format: WriteFormat = DEFAULT_WRITE_FORMAT
) -> Layout:
    """Partition by the UTC day of `time_col`, stored as `partition_col`."""
    day = PartitionColumn(partition_col, DATE, utc_day(time_col))
    return Layout(f"day of {time_col}", (day,), (time_col,), write_format)


def partition_by_month(day: Column, partition_col: str) -> Layout:
    """Partition by month, stored as `partition_col`. Suits summaries with few rows per day."""
    return Layout(
        partition_col, (PartitionColumn(partition_col, DATE, F.trunc(day, "month")),)
    )


def partition_by_category() -> Layout:
    """Partition by normalized category, keeping the raw category in the data files.

    Feeds can send arbitrary text. Partitioning on the raw value would let one broken feed create
    unbounded partitions, and could not distinguish an empty string from null.
    """
    category = PartitionColumn(
        CATEGORY_KEY, STRING, normalized_category(F.col("category"))
    )
    return Layout("category", (category,))


def partition_by_day_and_category() -> Layout:
    """Partition by UTC publication day and category."""
    partitions = (
        partition_by_day("published", PUBLISHED_DAY).partitions
        + partition_by_category().partitions
    )
    label = "day of published and category"
    return Layout(label, partitions, ("published",), keeps_together=("category",))


def bucket_by_key(key: str, num_buckets: int) -> Layout:
    """Hash-bucket by `key`, with sorted files and Bloom filters so lookups avoid a full scan."""
    bucket_expr = F.when(
        F.col(WRITE_NO).isNull(), key_bucket(F.col(key), num_buckets)
    ).otherwise(STAGING_BUCKET)
    bucket = PartitionColumn(KEY_BUCKET, INT, bucket_expr)
    options = {
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return Layout(f"{num_buckets} buckets of {key}", (bucket,), (key,), options=options)


def detect_archive_format(spark: SparkSession) -> str:
    """Return "avro" if Spark's Avro module is installed, otherwise "orc"."""
    try:
        spark.read.format("avro").schema("probe string").load([])
    except AnalysisException:
        return "orc"
    return "avro"


def validate_write_format(spark: SparkSession, write_format: WriteFormat) -> None:
    """Raise `ValueError` if Spark cannot write this format and codec. Only a test write can tell."""
    with temporary_folder(spark, "trial") as temp_dir:
        writer = spark.range(0, 1, 1, 1).write.option(
            "compression", write_format.compression
        )
        try:
            writer.save(f"{temp_dir.path}/rows", write_format.file_format)
        except (PySparkException, Py4JJavaError) as error:
            raise ValueError(
                f"Spark cannot write {' with '.join(write_format)} here"
            ) from error
