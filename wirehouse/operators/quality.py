"""Data quality rules for articles: required fields, defaults and serving table constraints."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.arrays import names_where
from wirehouse.functions.fields import is_uuid, tag_list
from wirehouse.functions.times import timestamp_literal
from wirehouse.schemas import QUARANTINED_RECORD, REQUIRED_FIELDS, STRING


def is_valid() -> Column:
    """Return whether every required field is non-null. Empty strings count as present."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_FIELDS))


def missing_fields() -> Column:
    """Return the names of the required fields that are null in a row."""
    return names_where({name: F.col(name).isNull() for name in REQUIRED_FIELDS})


def validate(articles: DataFrame) -> DataFrame:
    """Add the `is_valid` flag and the `missing_fields` array."""
    return articles.withColumns(
        {"is_valid": is_valid(), "missing_fields": missing_fields()}
    )


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Set the raw `value` to null for valid records, since only quarantined records need it."""
    return parsed.withColumn("value", F.when(~is_valid(), F.col("value")))


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed records into valid articles and quarantine rows with a reason and raw payload."""
    reason = F.coalesce("payload_fault", F.lit("missing_field"))
    rejected = parsed.filter(~is_valid()).withColumns(
        {"reason": reason, "missing_fields": missing_fields()}
    )
    return parsed.filter(is_valid()), rejected.select(*QUARANTINED_RECORD.names)


def fill_processing_timestamp(articles: DataFrame, now: datetime) -> DataFrame:
    """Fill null `processing_timestamp` values with `now`."""
    return articles.withColumn(
        "processing_timestamp",
        F.coalesce("processing_timestamp", timestamp_literal(now)),
    )


def with_tag_list(articles: DataFrame) -> DataFrame:
    """Parse `tags` into an array if it is a string column."""
    if articles.schema["tags"].dataType != STRING:
        return articles
    return articles.withColumn("tags", tag_list(F.col("tags")))


def apply_defaults(articles: DataFrame, now: datetime) -> DataFrame:
    """Fill in the processing timestamp and make `tags` an array. Author and category may stay null."""
    return with_tag_list(fill_processing_timestamp(articles, now))


def select_valid_serving_rows(articles: DataFrame) -> DataFrame:
    """Keep rows whose `id` is a UUID, as the serving table's key requires, and lowercase the id."""
    return articles.filter(is_uuid(F.col("id"))).withColumn("id", F.lower("id"))


def select_invalid_serving_rows(articles: DataFrame) -> DataFrame:
    """Return the rows that `select_valid_serving_rows` filters out."""
    return articles.filter(F.col("id").isNull() | ~is_uuid(F.col("id")))
