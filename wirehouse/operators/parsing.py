"""Parse topic records into articles, and serialize articles into messages."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.arrays import array_or_empty
from wirehouse.functions.json import parse_strict_json, decode_utf8
from wirehouse.functions.times import (
    MICROSECOND,
    as_utc,
    from_epoch_seconds,
    iso_text,
    parse_iso,
)
from wirehouse.operators import quality
from wirehouse.schemas import LONG, PAYLOAD, STRING, TIMESTAMP, struct

# Alternative JSON keys that some feeds use for article fields.
FIELD_ALIASES = {"id": "ID", "description": "summary", "published": "published_at"}

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"
_TIME_FIELDS = tuple(field.name for field in PAYLOAD if field.dataType == TIMESTAMP)
# Beyond this many dates, the regex prefilter saves little over parsing the record.
_MAX_PREFILTER_DAYS = 31


def decode_envelope(records: DataFrame) -> DataFrame:
    """Decode each record's `key` and `value` as UTF-8 strings."""
    return records.withColumns(
        {"key": decode_utf8("key"), "value": decode_utf8("value")}
    )


def parse_records(
    records: DataFrame, fields: Sequence[str] = tuple(PAYLOAD.names)
) -> DataFrame:
    """Parse the article `fields` from each record's JSON value, and decode its `key` as a string.

    Works on batch and streaming DataFrames and never drops a record. If the value is not a JSON
    object, all fields are null; an unparseable timestamp makes only that field null. The added
    `payload_fault` column distinguishes these cases. JSON keys outside `fields` are not parsed.
    """
    decoded = _with_json_members(records, decode_utf8("value"), fields, "_members")
    parsed = {
        name: _parse_field(name, decode_utf8("value"), "_members", name)
        for name in fields
    }
    return (
        decoded.withColumns({"key": decode_utf8("key"), **parsed})
        .withColumn("payload_fault", _payload_error(fields))
        .drop("_members")
    )


def may_be_published_between(start: datetime | None, end: datetime | None) -> Column:
    """Build a prefilter on the raw value that keeps every record published in [`start`, `end`).

    A timestamp in that range is written with an in-range date, with an adjacent date and a UTC
    offset, with an escaped character, or as a number. False positives are possible.
    """

    def build_date_pattern(first_day: int, last_day: int) -> str:
        ordinals = range(max(first_day, 1), min(last_day, date.max.toordinal()) + 1)
        return "|".join(date.fromordinal(ordinal).isoformat() for ordinal in ordinals)

    if not (start and end):
        return F.lit(True)
    first_day = as_utc(start).toordinal()
    last_day = (as_utc(end) - MICROSECOND).toordinal()
    if not 0 <= last_day - first_day < _MAX_PREFILTER_DAYS:
        return F.lit(True)
    patterns_after_quote = (
        build_date_pattern(first_day, last_day),
        rf"(?:{build_date_pattern(first_day - 1, last_day + 1)})T[\d:.]*+[+-]",
        r"[\dT:.-]*+\\u00[2-5]",
        r"\s*+:\s*+[\d-]",
    )
    return F.col("value").cast("string").rlike(f'"(?:{"|".join(patterns_after_quote)})')


def parse_and_repair_records(
    records: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Parse records like `parse_records`, repairing two common feed errors.

    An array containing a single object is unwrapped. A field whose JSON key is missing or null
    falls back to the key given for it in `aliases`.
    """
    if unknown_fields := aliases.keys() - set(PAYLOAD.names):
        raise ValueError(f"An article has no field {min(unknown_fields)}")
    json_text = F.col("_text")
    decoded = records.withColumn(
        "_text", F.regexp_replace(decode_utf8("value"), _JSON_ARRAY_PATTERN, "$1")
    )
    decoded = _with_json_members(decoded, json_text, PAYLOAD.names, "_members")
    parsed = {
        name: _parse_field(name, json_text, "_members", name) for name in PAYLOAD.names
    }
    # Parse each alias separately, since a single struct cannot distinguish `id` from `ID`.
    for name, alias in aliases.items():
        decoded = _with_json_members(decoded, json_text, [alias], f"_for_{name}")
        fallback = _parse_field(name, json_text, f"_for_{name}", alias)
        parsed[name] = F.when(F.col("_members")[name].isNull(), fallback).otherwise(
            parsed[name]
        )
    articles = decoded.withColumns({"key": decode_utf8("key"), **parsed})
    return articles.select(*records.columns, *parsed)


def _with_json_members(
    df: DataFrame, json_text: Column, json_keys: Sequence[str], output_col: str
) -> DataFrame:
    parsed_struct = parse_strict_json(
        json_text, struct(**dict.fromkeys(json_keys, STRING))
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    return df.withColumn(output_col, F.explode(F.array(parsed_struct)))


def _parse_field(
    name: str, json_text: Column, struct_col: str, json_key: str
) -> Column:
    """Parse the field `name` from `json_key` in `struct_col`, the struct parsed from `json_text`."""
    value = F.col(struct_col)[json_key]
    if name not in _TIME_FIELDS:
        return value
    # Reparse as a long: the number 1704103200 is a valid timestamp, the string "1704103200" is not.
    epoch_seconds = F.from_json(json_text, struct(**{json_key: LONG}))[json_key]
    return F.when(
        value.rlike(r"\A-?\d+\z"), from_epoch_seconds(epoch_seconds)
    ).otherwise(parse_iso(value))


def _payload_error(fields: Sequence[str]) -> Column:
    parsed_struct = F.col("_members")
    is_empty = F.coalesce(F.octet_length("value"), F.lit(0)) == 0
    error = F.when(is_empty, "empty_value").when(
        parsed_struct.isNull(), "not_an_object"
    )
    if "published" in fields:
        is_unparseable = (
            parsed_struct["published"].isNotNull() & F.col("published").isNull()
        )
        error = error.when(is_unparseable, "bad_published")
    return error


def to_messages(articles: DataFrame, now: datetime) -> DataFrame:
    """Serialize valid articles to `key` and JSON `value`, with defaults and ISO 8601 timestamps.

    `tags` must be an array. Every field round-trips losslessly, including microseconds.
    """
    prepared = quality.fill_processing_timestamp(
        articles.filter(quality.is_valid()), now
    ).withColumns(
        {
            "tags": array_or_empty("tags"),
            **{name: iso_text(name) for name in _TIME_FIELDS},
        }
    )
    value = F.to_json(F.struct(*PAYLOAD.names), {"ignoreNullFields": "false"})
    return prepared.select("key", value.alias("value"))
