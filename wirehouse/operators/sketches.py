"""Approximate aggregations and membership tests using compact, mergeable sketches."""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.text import entities
from wirehouse.functions.times import SECOND, to_micros, micros_between
from wirehouse.operators.ages import published_day
from wirehouse.operators.parsing import parse_records

# 2^15 HyperLogLog registers: a standard error near 0.6%, in at most 32 kB.
HLL_LOG_REGISTERS = 15

LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Tracking this multiple of the maximum number of frequent entities keeps each count's error
# within `min_share` / 7 of all mentions.
SKETCH_CAPACITY_FACTOR = 20
_SKETCH_MERGE_PARTITIONS = 64

# Sixteen bits per id, six of them set, give a false positive rate of about 0.4%.
FILTER_IDS_PER_WORD = 4
FILTER_BITS_PER_ID = 6


def build_daily_sketches(articles: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of ids and authors per publication day."""

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so add a prefix to count them like any other value.
        return F.hll_sketch_agg(F.concat(F.lit("="), column), HLL_LOG_REGISTERS)

    return (
        articles.dropna(subset=["published"])
        .groupBy(published_day())
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("id").alias("ids"),
            build_sketch("author").alias("authors"),
        )
    )


def distinct_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct article and author counts per day, per month and overall."""
    period_starts = {
        "day": F.col("published_day"),
        "month": F.trunc("published_day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period_type"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    empty_total = daily_sketches.sparkSession.range(1).select(
        F.lit("all").alias("period_type")
    )
    return (
        daily_sketches.select(
            F.inline(F.array(*periods)), "row_count", "ids", "authors"
        )
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("period_type", "period_start")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids", True)).alias(
                "approx_articles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("authors", True)).alias(
                "approx_authors"
            ),
        )
    )


def lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate per-feed quantiles of the lag between publication and arrival in the topic."""
    lag_seconds = micros_between("published", "arrived_at") / to_micros(SECOND)
    quantiles = F.percentile_approx(
        lag_seconds, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        parse_records(records, ["published"])
        .dropna(subset=["published"])
        .groupBy("key")
        .agg(
            F.count("*").alias("record_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def frequent_entities(articles: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every entity with at least `min_share` of all mentions, and none below half of that.

    Each task aggregates its mentions into one frequent-items sketch, so distinct entities are
    never shuffled. The sketches are merged in two stages. They are sized from `min_share`; values
    below 0.00002 exceed Spark's sketch size limit and are rejected.
    """
    mentions = articles.select(
        F.explode(entities(F.col("description"))).alias("entity")
    )
    capacity = F.lit(ceil(SKETCH_CAPACITY_FACTOR / min_share))
    partial_sketches = mentions.groupBy(
        F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col("entity"), capacity).alias(
            "sketch"
        ),
        F.count("*").alias("mentions"),
    )
    # Group by a constant: a global aggregation would try to merge even with no sketches, and fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
            "sketch"
        ),
        F.sum("mentions").alias("total_mentions"),
    )
    top_k = F.lit(ceil(2 / min_share))
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged.select(
        F.inline(estimates).alias("entity", "approx_mentions"), "total_mentions"
    ).filter(F.col("approx_mentions") >= 0.75 * min_share * F.col("total_mentions"))


def _bloom_word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(word_count))


def _bloom_bit_mask() -> Column:
    id_hash = F.xxhash64("id", F.lit("bits"))

    def build_mask(index: int) -> Column:
        position = F.shiftrightunsigned(id_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        map(build_mask, range(FILTER_BITS_PER_ID)),
    )


def id_filter(articles: DataFrame, max_words: int | None = None) -> DataFrame:
    """Build a blocked Bloom filter of article ids as a table of 64-bit words.

    All bits for an id fall in one word, so the filter is built by aggregation and probed by a
    join, and never has to fit on one machine. Capping it at `max_words` increases the false
    positive rate.
    """
    ids = articles.select("id").dropna()
    id_count = ids.agg(F.approx_count_distinct("id")).first()[0]
    target_words = id_count // FILTER_IDS_PER_WORD + 1
    word_count = min(target_words, max_words or target_words)
    return (
        ids.groupBy(_bloom_word_index(word_count).alias("word_no"))
        .agg(F.bit_or(_bloom_bit_mask()).alias("bits"))
        .withColumn("word_count", F.lit(word_count).cast("long"))
    )


def with_maybe_stored(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_stored` to rows with distinct ids; false only for ids not in the Bloom filter."""
    first_row = bloom_filter.select("word_count").first()
    probes = ids.withColumn(
        "word_no", _bloom_word_index(first_row[0] if first_row else 1)
    )
    # Compute the mask before the join, since a filter after it would rehash the id for every bit.
    probes = probes.withColumn("_id_bits", _bloom_bit_mask())
    all_bits_set = (
        F.col("bits").bitwiseAND(F.col("_id_bits")).eqNullSafe(F.col("_id_bits"))
    )
    joined = probes.join(bloom_filter, "word_no", "left")
    return joined.select(*ids.columns, all_bits_set.alias("maybe_stored"))
