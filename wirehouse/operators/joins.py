"""Joins that keep partitions balanced when join keys are skewed."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.session import get_shuffle_partitions

SKEW_THRESHOLD_ROWS = 20_000
MAX_SKEWED_KEYS = 10_000

_COPIES_PER_BLOCK = 1 << 16


class SkewedKeys:
    """The keys, including null, that have more than `min_rows` rows.

    Keys are counted once, at construction, so later query plans do not rescan `df` to find them.
    The key list is inlined into those plans, so its size is capped: any key beyond the cap holds
    less than 0.01% of the rows. Marking a key as skewed affects only partitioning, never results.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], min_rows: int = SKEW_THRESHOLD_ROWS
    ):
        self._key_hash = F.xxhash64(*keys)
        counts = (
            df.groupBy(self._key_hash.alias("hash"))
            .count()
            .filter(F.col("count") > min_rows)
        )
        self._hashes_by_size = defaultdict(list)
        for key_hash, size in counts.orderBy(F.desc("count"), "hash").take(
            MAX_SKEWED_KEYS
        ):
            self._hashes_by_size[1 << size.bit_length()].append(f"{key_hash}L")

    def __bool__(self) -> bool:
        return bool(self._hashes_by_size)

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`: the next power of two above a skewed key's row count, otherwise null."""
        size_cases = (
            F.when(F.expr(f"_key_hash IN ({', '.join(hashes)})"), size)
            for size, hashes in self._hashes_by_size.items()
        )
        size = F.coalesce(*size_cases, F.lit(None).cast("long"))
        return (
            df.withColumn("_key_hash", self._key_hash)
            .withColumn(output_col, size)
            .drop("_key_hash")
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    rows_per_salt: int = SKEW_THRESHOLD_ROWS,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key, using an inner, left, semi or anti join.

    Adaptive query execution cannot split a skewed join whose other side is aggregated by the join
    key, as lookup tables usually are. Instead, rows with skewed keys are salted with a hash of
    `spread_by`, and only the lookup rows for those keys are replicated. Salts are deterministic, so
    a retried task sends every row to the same partition. Skew is measured on `df`, or on
    `counted_in` if given, which should have a similar key distribution and be cheaper to scan.
    """
    skewed_keys = SkewedKeys(
        df if counted_in is None else counted_in, keys, rows_per_salt
    )
    if not skewed_keys:
        return df.join(lookup_df, list(keys), how)
    target_salt_count = F.ceil(F.coalesce("_rows", F.lit(1)) / rows_per_salt)
    salt_count = F.least(
        target_salt_count, F.lit(4 * get_shuffle_partitions(df.sparkSession))
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return skewed_keys.mark(side, "_rows").select(
            *side.columns, salt.alias("_salt")
        )

    salted = with_salt(df, F.pmod(F.xxhash64(*spread_by), salt_count))
    replicated = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def anti_join_by_identity(
    df: DataFrame,
    other_df: DataFrame,
    join_key: Column,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Return the rows of `df` whose `join_key` has no match in `other_df`."""
    existing_keys = other_df.select(join_key.alias("_identity")).distinct()
    keyed = df.withColumn("_identity", join_key)
    return salted_join(
        keyed, existing_keys, ["_identity"], spread_by, "left_anti"
    ).drop("_identity")


def multiset_difference(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return `df` with one occurrence of a row removed for each occurrence in `other_df`.

    Unlike `exceptAll`, this never holds all duplicates of a row in memory.
    """
    signed_counts = df.withColumn("_copies", F.lit(1)).union(
        other_df.select(*df.columns, F.lit(-1))
    )
    remaining_counts = F.sequence("_copies", F.lit(1), F.lit(-_COPIES_PER_BLOCK))
    block_indices = F.sequence(F.lit(1), F.least("_copies", F.lit(_COPIES_PER_BLOCK)))
    return (
        signed_counts.groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter(F.col("_copies") > 0)
        .withColumn("_copies", F.explode(remaining_counts))
        .withColumn("_copies", F.explode(block_indices))
        .drop("_copies")
    )


def merge_counts(keys: Sequence[str], *counts: DataFrame) -> DataFrame:
    """Merge count tables by summing over `keys`. Null keys are kept, and missing counts are 0."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    count_cols = unioned.drop(*keys).columns
    return unioned.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
