"""Store-wide maintenance jobs: retention, compaction and article purges."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.times import timestamp_literal
from wirehouse.jobs.analytical import delete_before
from wirehouse.jobs.compaction import compact
from wirehouse.jobs.serving import get_recent_view
from wirehouse.operators import ages
from wirehouse.scratch import materialize, scope
from wirehouse.settings import Retention
from wirehouse.sources.keyed import KeyedTable
from wirehouse.sources.stores import Stores
from wirehouse.sources.summed import PartialAggregateTable
from wirehouse.sources.tables import Table

# Columns that hold the article id in tables that store article content.
_ID_COLUMNS = ("id", "row_key")


class RetentionPolicy(NamedTuple):
    """Retains a store's rows for `days` based on the column named by `time`, or indefinitely if unset."""

    store: Table | KeyedTable | PartialAggregateTable
    time: str | None = None
    days: int | None = None

    @property
    def table(self) -> Table:
        return self.store if isinstance(self.store, Table) else self.store.table


def build_retention_policies(
    stores: Stores, retention: Retention
) -> list[RetentionPolicy]:
    """Return a retention policy for each existing table in the store."""
    analytical_tables = stores.articles, stores.valid_articles, stores.unique_articles
    serving_tables = [stores.hot, stores.enriched_hot]
    serving_tables += [stores.unservable(table) for table in serving_tables]
    non_expiring_tables = (
        stores.current_articles,
        stores.cells,
        stores.article_versions,
        stores.headlines,
        stores.recent_by_category,
        stores.recent_reserve,
        stores.hourly_counts,
        stores.late_days,
        stores.tag_counts,
        stores.feed_activity,
        stores.daily_sketches,
        *(table for tier in ages.TIERS for table in stores.stored_tiers(tier)),
    )
    policies = [
        *(
            RetentionPolicy(table, "published", retention.analytical_days)
            for table in analytical_tables
        ),
        RetentionPolicy(stores.enriched_articles, "published", retention.enriched_days),
        *(
            RetentionPolicy(table, "published", retention.serving_days)
            for table in serving_tables
        ),
        RetentionPolicy(stores.metrics, "last_processed", retention.metrics_days),
        RetentionPolicy(
            stores.enriched_metrics, "last_processed", retention.metrics_days
        ),
        RetentionPolicy(stores.quarantine, "arrived_at", retention.quarantine_days),
        RetentionPolicy(stores.lookups, "requested_at", retention.lookup_days),
        RetentionPolicy(stores.lookup_events, "happened_at", retention.lookup_days),
        RetentionPolicy(stores.outdated_lookups, "requested_at", retention.lookup_days),
        *map(RetentionPolicy, non_expiring_tables),
    ]
    return [policy for policy in policies if policy.table.exists()]


def delete_expired(policy: RetentionPolicy, now: datetime) -> None:
    """Delete rows older than the retention period. Rows with a null timestamp are kept."""
    if policy.days is None:
        return
    cutoff = ages.cutoff(now, policy.days)
    if isinstance(policy.store, KeyedTable):
        policy.store.delete_where(F.col(policy.time) < timestamp_literal(cutoff))
    else:
        delete_before(policy.table, cutoff, policy.time)


def maintain(policy: RetentionPolicy, now: datetime, target_bytes: int) -> None:
    """Delete a table's expired rows, merge its pending streaming writes, and compact it."""
    store = policy.store
    delete_expired(policy, now)
    if isinstance(store, KeyedTable):
        store.merge_inbox()
    compact(
        policy.table,
        target_bytes,
        store.folded if isinstance(store, PartialAggregateTable) else None,
    )


def maintain_all(stores: Stores, retention: Retention, now: datetime) -> None:
    """Run `maintain` on every table, continuing after failures and raising them together at the end."""
    failures = []
    for policy in build_retention_policies(stores, retention):
        try:
            with scope():
                maintain(policy, now, stores.settings.target_file_bytes)
        except Exception as exc:
            exc.add_note(f"in the upkeep of {policy.table.name}")
            failures.append(exc)
    if failures:
        raise ExceptionGroup("The upkeep of some tables failed", failures)


def purge_articles(stores: Stores, articles: DataFrame) -> None:
    """Delete every version and copy of the given articles, matching `id` case-insensitively.

    `articles` may be of any size. Only partitions containing a match are rewritten. The articles
    are also removed from the backup, the latest batch and the recent view. Records in the topic
    and the quarantine are raw bytes and remain until their retention period expires.
    """
    ids_df = materialize(
        articles.select(F.lower("id").alias("withdrawn")).dropna().distinct()
    )
    for policy in build_retention_policies(stores, Retention()):
        for column in set(_ID_COLUMNS).intersection(policy.table.schema.names):
            policy.table.delete_matching(F.lower(column), ids_df)
    if (reserve_table := stores.recent_reserve).exists():
        # Clear the reserve so its stream rebuilds the lists, however many articles were purged.
        reserve_table.drop_partitions(reserve_table.partitions())
    join_condition = F.lower("id") == F.col("withdrawn")
    for snapshot in (stores.backup, stores.latest_batch):
        if (
            snapshot.exists()
            and not snapshot.read().join(ids_df, join_condition, "left_semi").isEmpty()
        ):
            snapshot.write(
                materialize(snapshot.read().join(ids_df, join_condition, "left_anti"))
            )
    if (view := get_recent_view(stores)).exists():
        view.refresh(stores.hot)
