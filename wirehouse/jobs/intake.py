"""Batch validation and enrichment, using the same operators as the streaming pipeline."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.operators import quality
from wirehouse.operators.enrichment import Enricher
from wirehouse.operators.parsing import (
    FIELD_ALIASES,
    parse_records,
    parse_and_repair_records,
)
from wirehouse.schemas import ARTICLE, RECORD_METADATA, RECORD
from wirehouse.scratch import materialize, temporary_folder
from wirehouse.sources.tables import Table


def _record_position() -> Column:
    return F.struct(*RECORD_METADATA.names)


def route_records(valid_table: Table, quarantine: Table, records: DataFrame) -> None:
    """Idempotently write valid records to `valid_table` and invalid records to `quarantine`."""
    with (
        temporary_folder(records.sparkSession, "parsed") as folder,
        quarantine.require().writing(),
        valid_table.require().writing(),
    ):
        parsed_df = materialize(
            quality.drop_valid_payloads(parse_records(records)), folder
        )
        valid_df, rejected_df = quality.split_valid(parsed_df)
        if valid_table.partitions():
            # A rejected record may have been recovered since an earlier run.
            rejected_df = rejected_df.join(
                valid_table.scan(), RECORD_METADATA.names, "left_anti"
            )
        quarantine.append_missing(rejected_df, _record_position())
        valid_table.append_missing(valid_df.drop("value"), _record_position())


def reprocess_quarantine(
    valid_table: Table,
    quarantine: Table,
    field_aliases: Mapping[str, str] = FIELD_ALIASES,
) -> DataFrame:
    """Reparse quarantined records with `parse_and_repair_records` and move those that are now valid.

    Returns every reparsed record with a `recovered` flag. Recovered records are appended to the
    valid table, if missing, before they are deleted from the quarantine, so an interrupted run
    loses no data and a retry creates no duplicates.
    """
    with quarantine.require().writing():
        repaired_df = parse_and_repair_records(
            quarantine.read().select(*RECORD.names), field_aliases
        )
        is_recovered = quality.is_valid().alias("recovered")
        results_df = materialize(
            repaired_df.select(*RECORD_METADATA.names, *ARTICLE.names, is_recovered)
        )
        recovered_df = results_df.filter("recovered")
        valid_table.require().append_missing(recovered_df, _record_position())
        quarantine.delete_matching(
            _record_position(), recovered_df.select(_record_position())
        )
    return results_df


def enrich_valid_articles(
    articles: DataFrame, enricher: Enricher, now: datetime
) -> DataFrame:
    """Filter to valid articles, apply defaults and add derived fields."""
    return enricher(quality.apply_defaults(articles.filter(quality.is_valid()), now))


def enrich_and_store(
    target: Table, articles: DataFrame, enricher: Enricher, now: datetime
) -> None:
    """Enrich the valid articles and write them to `target`, overwriting the affected partitions."""
    target.require().overwrite(enrich_valid_articles(articles, enricher, now))
