"""Bloom filter anti join that excludes keys from a large table without a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirehouse.operators.sketches import id_filter, with_maybe_stored
from wirehouse.scratch import materialize

# Size limit, in 64-bit words, for the broadcast Bloom filter of excluded keys.
MAX_FILTER_WORDS = 1 << 19


class BloomAntiJoin:
    """An anti join on `key` against the `excluded` rows. Null keys never match.

    A Bloom filter rules out most rows map-side, so only possible matches are shuffled and joined.
    An undersized filter sends more false positives to the join, but never changes the result.
    """

    def __init__(
        self, excluded: DataFrame, key: str, max_words: int = MAX_FILTER_WORDS
    ):
        self._key = key
        self._keys = excluded.select(key)
        self._filter = materialize(id_filter(self._keys.toDF("id"), max_words))

    def remaining(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not excluded. Scans `df` twice."""
        keyed = df.select(F.col(self._key).alias("id"), F.struct("*").alias("row"))
        probed = with_maybe_stored(keyed, F.broadcast(self._filter))
        may_match = F.col("maybe_stored") & F.col("id").isNotNull()
        unmatched, candidates = (
            probed.filter(condition).select("row.*")
            for condition in (~may_match, may_match)
        )
        return unmatched.unionByName(
            candidates.join(self._keys, self._key, "left_anti")
        )
