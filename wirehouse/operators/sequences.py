"""Window operations on groups that are too large for a single task.

A standard window sorts a whole group in one task. Here a large group is range-partitioned into
blocks. Blocks are processed independently, and one summary row per block carries values across
block boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wirehouse.functions.times import floor_div
from wirehouse.operators.joins import SkewedKeys
from wirehouse.session import get_shuffle_partitions

POSITIONS_PER_BLOCK = 1 << 16


class BlockWindowFunction(NamedTuple):
    """A window function split into three steps so it can be evaluated across blocks."""

    summarize: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    within_block: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column) -> BlockWindowFunction:
    """Build a window function for the last non-null `value` before the current row."""

    def last_preceding(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_preceding_frame(window))

    return BlockWindowFunction(
        lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        last_preceding,
        lambda carry, window: F.coalesce(last_preceding(value, window), carry),
    )


def next_value(value: Column) -> BlockWindowFunction:
    """Build a window function for the next row's `value`, which must not be null."""
    return BlockWindowFunction(
        lambda position: F.min_by(value, position),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


def running_sum(value: Column) -> BlockWindowFunction:
    """Build a window function for the cumulative sum of `value`, including the current row."""

    def sum_within_block(carry: Column, window: WindowSpec) -> Column:
        cumulative_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(cumulative_frame) + F.coalesce(carry, F.lit(0))

    return BlockWindowFunction(
        lambda _position: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        sum_within_block,
    )


def group_max(value: Column) -> BlockWindowFunction:
    """Build a window function for the maximum `value` in the whole group."""

    def max_over_partition(column: Column, window: WindowSpec) -> Column:
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.max(column).over(unbounded_frame)

    return BlockWindowFunction(
        lambda _position: F.max(value),
        max_over_partition,
        lambda carry, window: F.coalesce(carry, max_over_partition(value, window)),
    )


def quantile_blocks(df: DataFrame, should_split: Column, position: Column) -> Column:
    """Build a `block` column for `apply_blocked_window` from an integer `position`.

    Rows matching `should_split` are divided evenly. Block boundaries are approximate quantiles,
    so even a burst within one minute is spread across blocks.
    """
    levels = (2 * get_shuffle_partitions(df.sparkSession)).bit_length()
    block_count = 1 << levels
    fractions = F.expr(
        f"array({', '.join(f'{i / block_count}D' for i in range(1, block_count))})"
    )
    quantiles = F.percentile_approx(position, fractions, 4 * block_count)
    [boundaries_json] = df.filter(should_split).agg(F.to_json(quantiles)).first()
    if boundaries_json is None:
        return F.lit(None).cast("int")
    boundaries = F.from_json(F.lit(boundaries_json), "array<long>")

    def bisect(block: Column, step: Column) -> Column:
        return F.when(boundaries[block + step - 1] <= position, block + step).otherwise(
            block
        )

    steps = F.lit([1 << level for level in reversed(range(levels))])
    return F.when(should_split, F.aggregate(steps, F.lit(0), bisect))


def apply_blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **outputs: BlockWindowFunction,
) -> DataFrame:
    """Add `outputs` as if computed over a window partitioned by `keys` and sorted by `order`.

    `block` must be non-decreasing in that order. It may be null for an entire group, which is then
    not split and costs no more than a standard window. Keys must not be null.
    """
    blocked = df.withColumn("_block", F.coalesce(block, F.lit(0)))
    block_keys = [*keys, "_block"]
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    carry_funcs = {f"_carried_{name}": func for name, func in outputs.items()}

    summaries = (
        blocked.filter(block.isNotNull())
        .groupBy(*block_keys)
        .agg(
            *(
                func.summarize(F.struct(*order)).alias(name)
                for name, func in carry_funcs.items()
            )
        )
    )
    carry_values = summaries.withColumns(
        {
            name: func.across_blocks(F.col(name), summary_window)
            for name, func in carry_funcs.items()
        }
    ).dropna(how="all", subset=list(carry_funcs))
    return blocked.join(carry_values, block_keys, "left").select(
        *df.columns,
        *(
            func.within_block(F.col(f"_carried_{name}"), block_window).alias(name)
            for name, func in outputs.items()
        ),
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_key: str,
    probe_time: str,
    event_time: str,
    skewed_keys: SkewedKeys,
    forward: bool = False,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before the probe time.

    With `forward`, match the first event strictly after that time. Events must be unique by key
    and time; unmatched probes get nulls. `final_time` is the time of the key's latest event.

    Both sides are unioned into one timeline per key, which avoids pairing a probe with every
    event for its key. Timelines of `skewed_keys` are split into blocks.
    """
    event_cols = [name for name in events.columns if name != join_key]
    direction = -1 if forward else 1

    def to_timeline(
        df: DataFrame, time_col: str, payload: Column, last_on_tie: bool
    ) -> DataFrame:
        position = (direction * F.unix_micros(time_col)).alias("_position")
        return df.dropna(subset=[join_key, time_col]).select(
            join_key, position, F.lit(last_on_tie).alias("_second"), payload
        )

    timeline = to_timeline(
        probes,
        probe_time,
        F.struct(*probes.columns).alias("_probe"),
        last_on_tie=not forward,
    ).unionByName(
        to_timeline(
            events,
            event_time,
            F.struct(*event_cols).alias("_event"),
            last_on_tie=forward,
        ),
        allowMissingColumns=True,
    )
    marked = skewed_keys.mark(timeline, "_rows")
    matched = apply_blocked_window(
        marked,
        keys=[join_key],
        order=["_position", "_second"],
        block=quantile_blocks(marked, F.col("_rows").isNotNull(), F.col("_position")),
        _match=previous_non_null(F.col("_event")),
        final_time=group_max(F.col("_event")[event_time]),
    )
    unmatchable = probes.filter(F.col(join_key).isNull() | F.col(probe_time).isNull())
    return (
        matched.filter(F.col("_probe").isNotNull())
        .select("_probe.*", "_match.*", "final_time")
        .unionByName(unmatchable, allowMissingColumns=True)
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    amount: Column,
    block_size: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Return `first`, `last` and the `total` amount for each maximal run of consecutive positions.

    Positions must be integers, unique within a group. Gaps-and-islands detection runs per block;
    only runs that touch a block boundary, at most two per block, are then merged across the group.
    """

    def merge_adjacent(ranges: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("first")
        cumulative_length = F.sum(F.col("last") - F.col("first") + 1).over(window)
        return (
            ranges.withColumn("_uncovered", F.col("last") - cumulative_length)
            .groupBy(*partition_keys, "_uncovered")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("total").alias("total"),
            )
            .select(*keys, "first", "last", "total")
        )

    unit_ranges = df.select(
        *keys,
        floor_div(F.col(position_col), block_size).alias("_block"),
        F.col(position_col).alias("first"),
        F.col(position_col).alias("last"),
        amount.alias("total"),
    )
    ranges = merge_adjacent(unit_ranges, [*keys, "_block"])
    at_boundary = (F.col("first") % block_size == 0) | (
        (F.col("last") + 1) % block_size == 0
    )
    return ranges.filter(~at_boundary).unionByName(
        merge_adjacent(ranges.filter(at_boundary), keys)
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Compute the exact nearest-rank percentile of `value_col` per group, ignoring nulls.

    Spark's exact percentile collects a group's values in one task. This builds a histogram with
    bins about 0.1% wide, then sorts only the distinct values in the bin containing the target rank.
    """
    bin_index = F.rint(F.signum(value_col) * F.log1p(F.abs(value_col)) * 1024)
    binned = df.dropna(subset=[value_col]).select(
        *keys, value_col, bin_index.alias("_bin")
    )
    window = Window.partitionBy(*keys)
    target_rank = floor_div(F.sum("count").over(window) * percent + 99, 100)
    preceding_count = F.sum("count").over(window.orderBy("_bin")) - F.col("count")
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumn("_place", target_rank - preceding_count)
        .filter(F.col("_place").between(1, F.col("count")))
        .drop("count")
    )
    return (
        binned.groupBy(*keys, "_bin", value_col)
        .count()
        .join(target_bins, [*keys, "_bin"])
        .withColumn("_reached", F.sum("count").over(window.orderBy(value_col)))
        .filter(F.col("_reached") >= F.col("_place"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
