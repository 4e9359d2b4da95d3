"""Streaming jobs that deduplicate records and track latest versions and most recent articles.

The state these jobs need grows with the topic, so it is kept in tables rather than the streaming
state store. Precedence depends on record arrival order, never on the order batches are read in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.functions.fields import fingerprint, normalized_category
from wirehouse.operators import quality
from wirehouse.operators.parsing import parse_records
from wirehouse.operators.periods import build_time_range_filter
from wirehouse.operators.ranking import first_per_group
from wirehouse.operators.serving import RECENT_LIMIT, recent_per_group
from wirehouse.schemas import ARRIVAL_ORDER, HEADLINE
from wirehouse.scratch import materialize
from wirehouse.sources.keyed import KeyedTable
from wirehouse.sources.tables import Table
from wirehouse.streaming.consumer import Batch, Consumer
from wirehouse.streaming.ingest import parse_articles

# Articles kept per category in the reserve table, as a multiple of the view's limit.
RESERVE_FACTOR = 10


def drop_resent(consumer: Consumer) -> Table:
    """Deduplicate byte-identical records into an analytical table, keeping the earliest arrival.

    Records with a null or empty value are dropped. Duplicates parse to the same category and
    timestamp, so a batch is checked only against the hours it would be written to, no matter how
    long ago the originals arrived.
    """
    job = "unique_articles"
    table = consumer.stores.unique_articles.create()
    arrival_key = F.struct(*ARRIVAL_ORDER)

    @table.writing()
    def write_batch(batch: Batch) -> None:
        articles = quality.fill_processing_timestamp(batch.rows, batch.clock)
        partition_filter = table.in_partitions(table.partitions_for(articles))
        existing = table.scan().filter(
            partition_filter & build_time_range_filter(articles, "published")
        )
        # Spark broadcasts a small batch's digests, which avoids shuffling the existing rows.
        matches = existing.join(
            articles.select("digest").distinct(), "digest", "left_semi"
        )
        earliest_records = (
            first_per_group(articles, ["digest"], ARRIVAL_ORDER)
            .join(
                matches.select("digest", arrival_key.alias("rival")), "digest", "left"
            )
            .filter(F.col("rival").isNull() | (arrival_key < F.col("rival")))
        )
        upserts = materialize(earliest_records)
        table.replace_rows(upserts.filter(F.col("rival").isNotNull()), ["digest"])
        table.append(upserts.filter(F.col("rival").isNull()))

    records = consumer.records(job).filter(F.octet_length("value") > 0)
    parsed = parse_records(
        records.withColumn("digest", fingerprint(F.col("key"), F.col("value")))
    )
    consumer.run(job, parsed.select(*table.stored_columns), write_batch)
    return table


def keep_last_versions(consumer: Consumer) -> KeyedTable:
    """Maintain a table of the last few versions of each article id."""
    job = "article_versions"
    table = consumer.stores.article_versions.create()
    articles = parse_articles(consumer.records(job)).dropna(subset=["id"])
    consumer.run(job, articles, lambda batch: table.upsert(batch.rows))
    return table


def keep_recent_view(consumer: Consumer, limit: int = RECENT_LIMIT) -> Table:
    """Maintain a table of the most recent articles per category, using their latest versions.

    A reserve table buffers lower-ranked articles, which are promoted when a revision removes an
    article from the ranking. A full scan of the headlines is therefore needed only for the initial
    build, or if revisions exhaust a category's reserve before it is refilled.
    """
    job = "recent_by_category"
    stores = consumer.stores
    reserve_size = RESERVE_FACTOR * limit
    headlines = stores.headlines.create()
    view = stores.recent_by_category.create()
    reserve = stores.recent_reserve.create()

    @reserve.writing()
    def write_batch(batch: Batch) -> None:
        headlines.upsert(batch.rows)
        ranked = None
        if reserve.partitions():
            ranked = _update_recent_lists(
                reserve.read(), batch.rows, headlines, limit, reserve_size
            )
        if ranked is None:
            ranked = materialize(
                _build_recent_lists(headlines.read(), reserve_size, F.lit(False))
            )
        partitions = {
            *reserve.partitions(),
            *view.partitions(),
            *view.partitions_for(ranked),
        }
        reserve.rewrite(partitions, ranked)
        view.rewrite(partitions, ranked.filter(F.col("rank_no") <= limit))

    parsed = parse_records(
        consumer.records(job), ["id", "category", "title", "published"]
    )
    records = parsed.withColumn("category", normalized_category(F.col("category")))
    consumer.run(
        job, records.dropna(subset=["id"]).select(*HEADLINE.names), write_batch
    )
    return view


def _build_recent_lists(
    df: DataFrame, reserve_size: int, was_truncated: Column
) -> DataFrame:
    is_full = F.count("*").over(Window.partitionBy("category")) == reserve_size
    return recent_per_group(df, "category", reserve_size).withColumn(
        "is_cut", was_truncated | is_full
    )


def _update_recent_lists(
    old: DataFrame,
    new_records: DataFrame,
    headlines: KeyedTable,
    limit: int,
    reserve_size: int,
) -> DataFrame | None:
    """Merge a batch into the rankings, or return None if any top `limit` may be incomplete.

    A truncated ranking is complete down to its previous cutoff and holds nothing below it.
    """
    sort_key = F.struct((-F.unix_micros("published")).alias("age"), "id")
    cutoffs = old.filter("is_cut").groupBy("category").agg(F.max(sort_key).alias("end"))
    candidates = headlines.newest(old.select(*HEADLINE.names).unionByName(new_records))
    is_within_cutoff = F.col("end").isNull() | (sort_key <= F.col("end"))
    eligible = candidates.join(cutoffs, "category", "left").filter(is_within_cutoff)
    provisional = materialize(
        _build_recent_lists(eligible, reserve_size, F.col("end").isNotNull())
    )

    # Drop out-of-order records that a later version supersedes. The lookup is bounded by
    # `reserve_size` ids for each of the nine categories.
    join_keys = ["id", *ARRIVAL_ORDER]
    new_entries = provisional.join(old, join_keys, "left_anti")
    latest_records = headlines.lookup(
        *(row.id for row in new_entries.select("id").collect())
    )
    superseded = new_entries.join(latest_records, join_keys, "left_anti")
    confirmed = provisional.join(superseded, "id", "left_anti")
    ranked = materialize(recent_per_group(confirmed, "category", reserve_size))

    truncated = cutoffs.select("category").union(
        provisional.filter("is_cut").select("category")
    )
    incomplete = truncated.join(
        ranked.filter(F.col("rank_no") == limit), "category", "left_anti"
    )
    return ranked if incomplete.isEmpty() else None
