"""Running aggregate tables, where each micro-batch appends only its own partial aggregates."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.sources.tables import Table

# ID of the latest batch included in a row.
LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class PartialAggregateTable:
    """Partial aggregates, merged on read and compacted to one row per key by daily maintenance.

    `combiners` maps each non-key column to its aggregate function.
    """

    table: Table
    combiners: dict[str, Callable[[str], Column]]

    @property
    def keys(self) -> list[str]:
        return [name for name in self.table.schema.names if name not in self.combiners]

    def create(self) -> Self:
        self.table.create()
        return self

    def read(self) -> DataFrame:
        """Return the merged aggregates."""
        return self.folded(self.table.scan()).select(*self.table.schema.names)

    def folded(self, partials_df: DataFrame) -> DataFrame:
        """Merge to one row per key, keeping the latest batch ID so retries do not double count."""
        combiners = self.combiners | {LAST_BATCH: F.max}
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in combiners.items())
        return partials_df.groupBy(*self.keys).agg(*agg_exprs)
