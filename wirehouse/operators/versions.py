"""Article versioning: latest-version selection, deduplication and revision history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.arrays import names_where
from wirehouse.functions.fields import fingerprint
from wirehouse.operators.joins import SKEW_THRESHOLD_ROWS, SkewedKeys
from wirehouse.operators.ranking import first_per_group
from wirehouse.operators.sequences import (
    quantile_blocks,
    next_value,
    apply_blocked_window,
    previous_non_null,
    running_sum,
)
from wirehouse.schemas import ARRIVAL_ORDER, ARTICLE, CONTENT_FIELDS, TIMESTAMP

# Sort key for the versions of an id. The fields after the first are only tie-breakers.
VERSION_ORDER = ("processing_timestamp", "key", *CONTENT_FIELDS)


def descending(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def _digest(columns: Sequence[str]) -> Column:
    def to_string(name: str) -> Column:
        return (
            F.unix_micros(name).cast("string")
            if ARTICLE[name].dataType == TIMESTAMP
            else F.col(name)
        )

    return fingerprint(*map(to_string, columns))


def row_identity() -> Column:
    """Return a hash of all article columns."""
    return _digest(ARTICLE.names)


def version_identity() -> Column:
    """Return a hash of all article columns except the processing timestamp."""
    return _digest(["key", "id", *CONTENT_FIELDS])


def current_articles(articles: DataFrame) -> DataFrame:
    """Return the latest row for each non-null id, without mixing fields across versions."""
    return first_per_group(
        articles.dropna(subset=["id"]), ["id"], descending(VERSION_ORDER)
    )


def get_latest_records(parsed: DataFrame) -> DataFrame:
    """Return the latest record for each id by processing time, breaking ties by latest arrival."""
    order = descending(["processing_timestamp", *ARRIVAL_ORDER])
    return first_per_group(parsed.dropna(subset=["id"]), ["id"], order)


def deduplicate_versions(
    articles: DataFrame, fields: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Deduplicate by id and processing time, dropping rows where either is null.

    Keeps the row with the greatest `fields`. Pass a prefix of the tie-breakers to read only those.
    `passthrough_cols` must be constant per id and are also kept; filters on them are pushed down
    before the shuffle.
    """
    valid_rows = articles.dropna(subset=["id", "processing_timestamp"])
    keys = ["id", "processing_timestamp", *passthrough_cols]
    return first_per_group(valid_rows.select(*keys, *fields), keys, descending(fields))


def revision_history(
    articles: DataFrame, long_history: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return each article's numbered versions with their validity period and changed fields.

    A live report can account for a large share of all versions, so histories are split into blocks
    using `long_history` as the skew threshold.
    """
    marked = SkewedKeys(articles, ["id"], long_history).mark(articles, "rows")
    history = apply_blocked_window(
        deduplicate_versions(marked, VERSION_ORDER[1:], "rows"),
        keys=["id"],
        order=["processing_timestamp"],
        block=quantile_blocks(
            marked, F.col("rows").isNotNull(), F.unix_micros("processing_timestamp")
        ),
        before=previous_non_null(F.struct(*CONTENT_FIELDS)),
        valid_to=next_value(F.col("processing_timestamp")),
        version_no=running_sum(F.lit(1)),
    )
    previous = F.col("before")
    change_flags = {
        name: previous.isNotNull() & ~previous[name].eqNullSafe(F.col(name))
        for name in CONTENT_FIELDS
    }
    return history.select(
        "id",
        F.col("processing_timestamp").alias("valid_from"),
        "valid_to",
        F.col("version_no").cast("int"),
        "title",
        names_where(change_flags).alias("changed_fields"),
    )
