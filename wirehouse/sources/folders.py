"""Helpers for reading Parquet directories with balanced tasks and bounded batch sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wirehouse import files

# Approximate micro-batch size per core when a stream has a backlog.
BATCH_BYTES_PER_CORE = 128 << 20

MIN_SPREAD_BYTES_PER_TASK = 512 << 10
MAX_SPREAD_BYTES_PER_TASK = 64 << 20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file, or all files arriving under a directory, as a stream."""
    if "maxFilesPerTrigger" not in options:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", str(batch_bytes))
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df`, read from `path`, if needed to parallelize expensive per-row work.

    Each row group is read by one task, so input with few files would leave most cores idle.
    Tiny input is not worth the shuffle, and large input already has enough partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = files.sizes(df.sparkSession, path, limit=num_cores)
    num_tasks = min(num_cores, sum(file_sizes) // MIN_SPREAD_BYTES_PER_TASK)
    needs_repartition = (
        len(file_sizes) < num_tasks
        and sum(file_sizes) < num_cores * MAX_SPREAD_BYTES_PER_TASK
    )
    return df.repartition(num_tasks) if needs_repartition else df
