"""Term lookups for text columns, against a dictionary of any size."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from wirehouse.operators import tallies
from wirehouse.operators.joins import salted_join
from wirehouse.operators.sketches import id_filter, with_maybe_stored
from wirehouse.schemas import DOUBLE, STRING, struct
from wirehouse.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
# Size limit, in 64-bit words, for the Bloom filter of rare terms, which is also broadcast.
_MAX_FILTER_WORDS = 1 << 19

# Return type of `tallies.best_labels` and `tallies.best_terms`: by descending weight, then label.
VOTES_TYPE = ArrayType(struct(label=STRING, weight=DOUBLE))


@dataclass(frozen=True)
class TermDictionary:
    """A mapping from terms to values.

    Exploding texts into words, joining and regrouping would shuffle several times the size of the
    corpus. Instead, the most frequent terms are broadcast, up to a size limit in bytes, and looked
    up map-side. Only the entries for rare terms are fetched with a join. A Bloom filter of the rare
    terms prunes terms that have no entry before that join.
    """

    shipped: Broadcast[tuple[pd.Index, pa.Array]]
    common: DataFrame
    rare: DataFrame | None
    rare_filter: DataFrame | None

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        frequency: Column | None = None,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> Self:
        """Build a dictionary from `entries`, which have a unique `term` and a `value`.

        `frequency` determines which terms are broadcast. Without it, either all are or none are.
        """
        entries = entries.dropna(subset=["term"])
        entry = F.struct("term", "value")
        band = F.lit(0) if frequency is None else F.floor(F.log2(frequency + 1))
        # One row per power-of-two frequency band.
        band_sizes = entries.groupBy(band.alias("band")).agg(
            F.sum(F.octet_length(F.to_json(entry)))
        )
        bytes_by_band = dict(sorted(band_sizes.collect(), reverse=True))
        cumulative_bytes = zip(
            bytes_by_band, accumulate(bytes_by_band.values()), strict=True
        )
        broadcast_bands = [
            band_id for band_id, size in cumulative_bytes if size <= max_bytes
        ]
        common = entries.where(band.isin(broadcast_bands))
        rare = (
            entries.where(~band.isin(broadcast_bands))
            if len(broadcast_bands) < len(bytes_by_band)
            else None
        )
        terms, values = common.select("term", "value").toArrow().columns
        lookup_table = pd.Index(terms.to_numpy(), object), values.combine_chunks()
        rare_filter = None
        if rare is not None:
            rare_filter = materialize(
                id_filter(rare.select("term").toDF("id"), _MAX_FILTER_WORDS)
            )
        return cls(
            entries.sparkSession.sparkContext.broadcast(lookup_table),
            common,
            rare,
            rare_filter,
        )

    @property
    def value_type(self) -> DataType:
        return self.common.schema["value"].dataType

    def summarize(
        self,
        df: DataFrame,
        source: str,
        terms: Callable[[Column], Column],
        summary: Callable[[tallies.TermMatches], pa.Array],
        output_col: str,
        data_type: DataType,
    ) -> DataFrame:
        """Add `output_col` by aggregating the `terms` in `source` with a `summary` from `tallies`."""

        def summarize_batch(
            term_lists: pa.Array, lookup: tallies.TermLookup
        ) -> pa.Array:
            return summary(tallies.lookup_terms(term_lists, lookup))

        return self.consult(
            df, F.col(source), terms, terms, summarize_batch, output_col, data_type
        )

    def consult(
        self,
        df: DataFrame,
        source: Column,
        terms: Callable[[Column], Column],
        prepare_input: Callable[[Column], Column],
        process_batch: Callable[[pa.Array, tallies.TermLookup], pa.Array],
        output_col: str,
        data_type: DataType,
    ) -> DataFrame:
        """Add `output_col` by applying `process_batch` to Arrow batches of `prepare_input(source)`.

        `process_batch` may look up any of the `terms` extracted from `source`.
        """
        broadcast_table = self.shipped

        @F.arrow_udf(data_type)
        def lookup_udf(batch: pa.Array, *rare_entries: pa.Array) -> pa.Array:
            return process_batch(
                batch,
                lambda keys: tallies.lookup_values(
                    keys, *broadcast_table.value, *rare_entries
                ),
            )

        if self.rare is None:
            return df.withColumn(output_col, lookup_udf(prepare_input(source)))
        with_entries = self._with_rare_entries(df, source, terms(source))
        return with_entries.select(
            *df.columns, lookup_udf(prepare_input(source), "_entries").alias(output_col)
        )

    def _with_rare_entries(
        self, df: DataFrame, source: Column, terms: Column
    ) -> DataFrame:
        # Duplicate texts share one lookup. A hash collision only fetches extra, unused entries.
        hashed = df.withColumn("_text", F.xxhash64(source))
        exploded_terms = hashed.select("_text", F.explode(terms).alias("id"))
        candidate_terms = materialize(
            with_maybe_stored(exploded_terms, F.broadcast(self.rare_filter))
            .where("maybe_stored")
            .select("_text", F.col("id").alias("term"))
            .join(F.broadcast(self.common.select("term")), "term", "left_anti")
            .distinct()
        )
        entries_by_text = (
            salted_join(
                candidate_terms, self.rare.select("term", "value"), ["term"], ["_text"]
            )
            .groupBy("_text")
            .agg(F.collect_list(F.struct("term", "value")).alias("_entries"))
        )
        # Materialize so Spark knows the table's size and can broadcast it or split skewed partitions.
        return hashed.join(materialize(entries_by_text), "_text", "left")
