"""Top-N selection and ranking that scale to skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `rank_col`.

    For limits up to 1,000, Spark also applies the limit in each task before the shuffle, so a
    skewed group shuffles at most `limit` rows per task instead of all its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows overall, with a 1-based `rank_no` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("rank_no"), "*")


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global `rank_no` as the first column, without a single-partition sort.

    Rows are range-partitioned, then sorted and indexed within each partition. An offset per
    partition, the total row count of the preceding ones, converts local indices to global ranks.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_local_no": local_index})
    )
    preceding_row_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_row_count.alias("_before"))
    )
    global_rank = F.col("_before") + F.col("_local_no") + 1
    return partitioned.join(F.broadcast(offsets), "_range").select(
        global_rank.alias("rank_no"), *df.columns
    )
