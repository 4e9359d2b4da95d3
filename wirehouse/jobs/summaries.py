"""Persisted sketches and Bloom filters for approximate queries that avoid scanning articles."""

from pyspark.sql import DataFrame

from wirehouse.operators import sketches
from wirehouse.scratch import materialize
from wirehouse.sources.stores import Stores


def update_daily_sketches(stores: Stores, articles: DataFrame) -> None:
    """Replace the sketches for only the days in `articles`, which must contain complete days."""
    sketches_df = materialize(sketches.build_daily_sketches(articles))
    stores.daily_sketches.create().replace_rows(sketches_df, ["published_day"])


def estimate_distinct_counts(stores: Stores) -> DataFrame:
    """Estimate distinct articles and authors per day, per month and overall from the sketches alone."""
    return sketches.distinct_per_period(stores.daily_sketches.require().read())


def rebuild_id_bloom_filter(stores: Stores, articles: DataFrame) -> None:
    """Rebuild the stored Bloom filter from the ids in `articles`."""
    stores.id_filter.write(sketches.id_filter(articles))


def probe_id_bloom_filter(stores: Stores, ids: DataFrame) -> DataFrame:
    """Add a `maybe_stored` column using only the stored Bloom filter. Each `id` must be unique."""
    return sketches.with_maybe_stored(ids, stores.id_filter.require().read())
