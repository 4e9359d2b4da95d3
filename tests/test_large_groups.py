"""Test skew-handling operators with small thresholds against plain Python reference results."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    days_before_now,
    article,
    row_multiset,
    create_df,
    collect_map,
)
from wirehouse.operators import ranking, sequences, versions
from wirehouse.operators.joins import SkewedKeys, salted_join, multiset_difference
from wirehouse.schemas import DOUBLE, LONG, RECORD, STRING, TIMESTAMP, struct


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def random_skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.5 else f"k{rng.randrange(30)}"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, dice, how):
    keys = [random_skewed_key(dice) for _ in range(300)] + [None] * 40
    left_df = create_df(
        spark,
        ({"k": key, "n": n} for n, key in enumerate(keys)),
        struct(k=STRING, n=LONG),
    )
    right_entries = enumerate(["hot", "hot", None, "k1", "k2", "unused"])
    right_df = create_df(
        spark,
        ({"k": key, "v": v} for v, key in right_entries),
        struct(k=STRING, v=LONG),
    )
    expected_df = left_df.join(right_df, "k", how)
    salted_df = salted_join(left_df, right_df, ["k"], ["n"], how, rows_per_salt=10)
    assert row_multiset(salted_df, *expected_df.columns) == row_multiset(
        expected_df, *expected_df.columns
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    id_col = F.col("id")
    left_df = spark.range(300_000).withColumn(
        "k", F.when(id_col % 2 == 0, 0).otherwise(id_col)
    )
    right_df = spark.range(300_000).toDF("k").hint("merge")
    joined_df = salted_join(left_df, right_df, ["k"], ["id"], rows_per_salt=1_000)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 1 / 3


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event_across_block_boundaries(spark, dice, forward):
    def random_timestamp():
        return days_before_now(seconds=20 * dice.randrange(200))

    events = {(random_skewed_key(dice), random_timestamp()) for _ in range(80)}
    probes = [(random_skewed_key(dice), random_timestamp()) for _ in range(300)] + [
        (None, random_timestamp()),
        ("hot", None),
    ]

    def find_nearest(key, ts):
        event_times = [
            event_ts for event_key, event_ts in events if event_key == key and ts
        ]
        if forward:
            return min(
                (event_ts for event_ts in event_times if event_ts > ts), default=None
            )
        return max(
            (event_ts for event_ts in event_times if event_ts <= ts), default=None
        )

    def create_timestamp_df(pairs, time_col):
        rows = ({"k": key, time_col: ts} for key, ts in pairs)
        return create_df(spark, rows, struct(k=STRING, **{time_col: TIMESTAMP}))

    probes_df = create_timestamp_df(probes, "asked")
    skewed_keys = SkewedKeys(probes_df, ["k"], min_rows=20)
    joined_df = sequences.as_of_join(
        probes_df,
        create_timestamp_df(events, "at"),
        "k",
        "asked",
        "at",
        skewed_keys,
        forward,
    )
    assert row_multiset(joined_df, "k", "asked", "at") == Counter(
        (*probe, find_nearest(*probe)) for probe in probes
    )
    final_times = dict(sorted(events))
    assert row_multiset(
        joined_df.dropna(subset=["asked"]), "k", "final_time"
    ) == Counter((key, final_times.get(key)) for key, ts in probes if ts)


def test_split_revision_history_matches_unsplit_reference(spark, dice):
    rows = [
        article(
            random_skewed_key(dice),
            title=dice.choice("ab"),
            author=dice.choice([None, "", "Ana"]),
            processing_timestamp=days_before_now(seconds=25 * dice.randrange(60)),
        )
        for _ in range(200)
    ]
    ranked_rows = sorted(
        rows, key=lambda row: (row["title"], row["author"] is not None, row["author"])
    )
    deduplicated = {
        (row["id"], row["processing_timestamp"]): row for row in ranked_rows
    }
    expected = Counter()
    for article_id, version_keys in groupby(
        sorted(deduplicated), key=lambda version_key: version_key[0]
    ):
        history = [deduplicated[version_key] for version_key in version_keys]
        times = [row["processing_timestamp"] for row in history] + [None]
        for i, row in enumerate(history):
            previous_row = history[max(i - 1, 0)]
            changed_fields = tuple(
                field
                for field in ("title", "author")
                if previous_row[field] != row[field]
            )
            expected[
                article_id, times[i], times[i + 1], i + 1, row["title"], changed_fields
            ] += 1
    null_key_rows = [article(None), article("hot", processing_timestamp=None)]
    history_df = versions.revision_history(
        create_df(spark, rows + null_key_rows), long_history=20
    )
    assert row_multiset(history_df, *history_df.columns) == expected


def test_quantile_blocks_split_subsecond_burst_evenly(spark):
    position = F.when(F.col("id") < 90_000, F.col("id")).otherwise(F.col("id") * 10**9)
    df = spark.range(100_000)
    block_sizes_df = df.groupBy(
        sequences.quantile_blocks(df, F.lit(True), position)
    ).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 100_000 / 16


def test_streaks_are_merged_across_blocks(spark, dice):
    positions = sorted({*dice.sample(range(-40, 90), 80), *range(100, 130)})
    consecutive_groups = groupby(
        enumerate(positions), key=lambda pair: pair[1] - pair[0]
    )
    runs = [
        [position for _index, position in run] for _offset, run in consecutive_groups
    ]
    df = create_df(
        spark,
        ({"k": "run", "at": position} for position in positions),
        struct(k=STRING, at=LONG),
    )
    streaks_df = sequences.find_streaks(df, ["k"], "at", F.col("at"), block_size=4)
    assert row_multiset(streaks_df, "first", "last", "total") == Counter(
        (r[0], r[-1], sum(r)) for r in runs
    )


def test_percentile_is_exact_within_dense_bin(spark, dice):
    groups = {
        "crowded": [1000 + dice.random() / 10 for _ in range(200)],
        "signed": [float(dice.randrange(-50, 5)) for _ in range(101)],
        "twenty": [float(i) for i in range(20)],
        "single": [0.0],
    }
    rows = (
        {"k": key, "v": value}
        for key, values in groups.items()
        for value in [*values, None]
    )
    values_df = create_df(spark, rows, struct(k=STRING, v=DOUBLE))
    percentiles_df = sequences.exact_percentile(values_df, ["k"], "v", 95, "p")
    assert collect_map(percentiles_df, "k", "p") == {
        key: sorted(values)[math.ceil(95 * len(values) / 100) - 1]
        for key, values in groups.items()
    }


def test_global_rank_is_consecutive_across_range_partitions(spark):
    ranked_df = ranking.with_global_rank(spark.range(100_000), [F.desc("id")])
    assert (
        ranked_df.filter(F.col("rank_no") == 100_000 - F.col("id")).count() == 100_000
    )


def test_multiset_difference_is_exact_with_many_duplicates(spark):
    left_df = spark.range(200_000).select(F.when(F.col("id") < 3, "few").alias("name"))
    right_df = spark.range(10).select(F.when(F.col("id") < 5, "few").alias("name"))
    assert multiset_difference(left_df, right_df).groupBy("name").count().collect() == [
        (None, 199_992)
    ]
