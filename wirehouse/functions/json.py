"""Strict JSON decoding."""

import json
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from wirehouse.functions.arrays import let
from wirehouse.schemas import STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Random tokens prevent producers from spoofing the envelope. Results do not depend on their values.
_END_SENTINEL = f"seal_{token_hex(12)}"
_NUMBER_MARKER = f"number_{token_hex(12)}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_END = r"(?=\s*+[,\]}])"
_FRACTION = rf"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+{_VALUE_END}"
_BEFORE_FRACTION = rf'(?:{_STRING}|[^":,\[]++|[:,\[](?!\s*+{_FRACTION}))*+[:,\[]\s*+'
_MAYBE_FRACTION = rf"\d[.eE][+-]?\d++{_VALUE_END}"


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    column = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(column.cast("string"))


def _quote_floats(text: Column) -> Column:
    """Wrap JSON floats in marker-prefixed strings so Spark does not round or reformat them."""
    next_float_pattern = rf"\G({_BEFORE_FRACTION})({_FRACTION})"
    quoted = F.regexp_replace(text, next_float_pattern, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(_MAYBE_FRACTION), quoted).otherwise(text)


def _restore_floats(
    container: Column, data_type: ArrayType | MapType | StructType
) -> Column:
    def strip_markers(text: Column) -> Column:
        unquoted = F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
        return F.when(text.contains(_NUMBER_MARKER), unquoted).otherwise(text)

    if isinstance(data_type, ArrayType):
        return F.transform(container, strip_markers)
    if isinstance(data_type, MapType):
        return F.transform_values(container, lambda _key, text: strip_markers(text))
    fields = (strip_markers(container[name]).alias(name) for name in data_type.names)
    return F.when(container.isNotNull(), F.struct(*fields))


def parse_strict_json(
    text: Column, data_type: ArrayType | MapType | StructType
) -> Column:
    """Parse `text` as a container of strings, or return null unless it is exactly one such JSON value.

    `from_json` ignores content after the first value and returns partial results for malformed
    input. To detect both, the text is wrapped in an envelope as the first of two array elements.
    The envelope must parse without error and have the end sentinel as its second element. Input
    that closes the array early leaves the sentinel outside it and is rejected. Numbers with a
    fraction or an exponent keep their original digits.
    """
    sentinel_key = data_type.names[0] if isinstance(data_type, StructType) else "seal"
    sentinel_json = json.dumps(
        [_END_SENTINEL]
        if isinstance(data_type, ArrayType)
        else {sentinel_key: _END_SENTINEL}
    )
    content = _quote_floats(text)
    envelope = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), content, F.lit(f",{sentinel_json}]}}")
    )
    envelope_schema = struct(**{_END_SENTINEL: ArrayType(data_type)}, unreadable=STRING)

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed[_END_SENTINEL]
        has_sentinel = F.get(items, 1).cast("string").contains(_END_SENTINEL)
        value = _restore_floats(F.get(items, 0), data_type)
        return F.when(parsed["unreadable"].isNull() & has_sentinel, value)

    return let(
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_envelope
    )
