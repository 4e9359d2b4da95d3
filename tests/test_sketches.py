"""Test sketch estimates against exact counts on tables large enough to force approximation."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC

from tests.builders import (
    NOW,
    days_before_now,
    article,
    collect_dicts,
    create_df,
    collect_map,
    make_raw_record,
    record,
)
from wirehouse.jobs import summaries
from wirehouse.operators import sketches
from wirehouse.schemas import RECORD
from wirehouse.sources.stores import Stores


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark):
    rng = random.Random(1)
    rows = [
        article(
            str(rng.randrange(40_000)),
            published=days_before_now(20 * (n % 4)),
            author=str(n % 5_000),
        )
        for n in range(60_000)
    ]
    rows += [
        article(None, published=days_before_now(400)),
        article("", published=days_before_now(500), author=""),
    ]
    rows_by_period = defaultdict(list)
    for row in rows:
        day = row["published"].astimezone(UTC).date()
        for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
            rows_by_period[period].append(row)

    sketches_df = sketches.build_daily_sketches(
        create_df(spark, [*rows, article("a", published=None)])
    )
    estimates = collect_dicts(sketches.distinct_per_period(sketches_df))
    assert len(estimates) == len(rows_by_period)
    for estimate in estimates:
        period_rows = rows_by_period[estimate["period_type"], estimate["period_start"]]
        assert estimate["row_count"] == len(period_rows)
        for field, column in [("id", "approx_articles"), ("author", "approx_authors")]:
            exact_count = len({row[field] for row in period_rows} - {None})
            assert abs(estimate[column] - exact_count) <= 0.05 * exact_count


def test_lag_quantiles_are_within_one_percent_rank_error(spark):
    rng = random.Random(2)
    lags = {
        b"big": [rng.randrange(-100, 10**6) / 4 for _ in range(20_000)],
        None: [0.5],
    }
    records = [
        record(0, {"published": days_before_now(seconds=lag)}, key=key, arrived_at=NOW)
        for key in lags
        for lag in lags[key]
    ]
    undated_record = make_raw_record(1, b"{}", key=b"undated")
    estimates = collect_dicts(
        sketches.lag_quantiles(create_df(spark, [*records, undated_record], RECORD))
    )
    assert {row["key"]: row["record_count"] for row in estimates} == {
        "big": 20_000,
        None: 1,
    }
    for row in estimates:
        sorted_lags = sorted(lags[row["key"] and row["key"].encode()])
        for column, quantile in sketches.LAG_QUANTILES.items():
            low, high = (
                math.ceil(len(sorted_lags) * (quantile + error)) - 1
                for error in (-0.01, 0.01)
            )
            assert sorted_lags[low] <= row[column] <= sorted_lags[high]


def test_frequent_entities_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    def make_name(number: int) -> str:
        return "Ana B" + "".join(chr(ord("a") + int(digit)) for digit in str(number))

    mentions = [
        make_name(n) for n in range(1, 40_000) for _ in range(max(3_000 // n, 1))
    ]
    random.Random(3).shuffle(mentions)
    rows = [article("a", description=f"{text}, {text}") for text in mentions]
    frequent_df = sketches.frequent_entities(
        create_df(spark, [*rows, article("b", description=None)])
    )
    estimates = collect_dicts(frequent_df)
    exact_counts = Counter(mentions)
    total = len(mentions)
    assert {row["entity"] for row in estimates} >= {
        name for name in exact_counts if exact_counts[name] >= 0.002 * total
    }
    for row in estimates:
        assert exact_counts[row["entity"]] >= 0.001 * total
        assert (
            abs(row["approx_mentions"] - exact_counts[row["entity"]]) <= 0.001 * total
        )
        assert row["total_mentions"] == total


def test_frequent_entities_is_empty_without_mentions(spark):
    assert sketches.frequent_entities(create_df(spark, [article("a")])).isEmpty()


def test_id_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    stored_ids = [*map(str, range(20_000)), "", "7"]
    unknown_ids = [f"new {i}" for i in range(20_000)]
    bloom_filter_df = sketches.id_filter(
        create_df(spark, map(article, [*stored_ids, None]))
    )
    probe_df = create_df(spark, map(article, {*stored_ids, *unknown_ids})).select("id")
    maybe_stored = collect_map(
        sketches.with_maybe_stored(probe_df, bloom_filter_df), "id", "maybe_stored"
    )
    assert all(maybe_stored[article_id] for article_id in stored_ids)
    assert sum(maybe_stored[article_id] for article_id in unknown_ids) <= 0.02 * len(
        unknown_ids
    )
    assert bloom_filter_df.count() < len(stored_ids) / 3


def test_frequent_entities_is_not_truncated_with_low_min_share(spark):
    suffix_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    articles_df = spark.range(12_000).selectExpr(
        f"'Ana B' || {suffix_expr} AS description"
    )
    assert sketches.frequent_entities(articles_df, min_share=0.00008).count() == 12_000


def test_subsequent_run_reads_only_persisted_sketches(spark, stores):
    first_batch_df = create_df(
        spark, [article("a", published=days_before_now(2)), article("b")]
    )
    summaries.update_daily_sketches(stores, first_batch_df)
    summaries.update_daily_sketches(stores, create_df(spark, map(article, "abc")))
    summaries.rebuild_id_bloom_filter(stores, first_batch_df)

    reopened_stores = Stores(spark, stores.settings)
    counts_df = summaries.estimate_distinct_counts(reopened_stores)
    membership_df = summaries.probe_id_bloom_filter(
        reopened_stores, create_df(spark, map(article, "az")).select("id")
    )
    overall = counts_df.filter("period_type = 'all'").first()
    assert (overall.row_count, overall.approx_articles) == (4, 3)
    assert collect_map(membership_df, "id", "maybe_stored") == {"a": True, "z": False}
    assert {
        path.split("/")[-3]
        for path in counts_df.inputFiles() + membership_df.inputFiles()
    } == {
        "daily_sketches",
        "id_filter",
    }
