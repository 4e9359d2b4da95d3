"""Column expressions for individual article fields: tags, categories and IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirehouse.functions.arrays import array_or_empty
from wirehouse.functions.json import parse_strict_json
from wirehouse.schemas import STRING_ARRAY

# Categories supported by the article model.
CATEGORIES = (
    "politics",
    "sports",
    "technology",
    "business",
    "entertainment",
    "health",
    "science",
    "general",
    "other",
)
FALLBACK_CATEGORY = "other"

_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def tag_list(tags: Column) -> Column:
    """Parse a JSON array or comma-separated string into trimmed, non-empty tags. Never null."""
    elements = F.when(
        tags.startswith("["), parse_strict_json(tags, STRING_ARRAY)
    ).otherwise(F.split(tags, ","))
    trimmed = F.transform(elements, lambda tag: F.trim(tag))
    return array_or_empty(F.filter(trimmed, lambda tag: tag != ""))


def distinct_tags(tags: Column) -> Column:
    """Parse tags with `tag_list`, then lowercase and deduplicate them."""
    return F.array_distinct(F.transform(tag_list(tags), lambda tag: F.lower(tag)))


def normalized_category(category: Column) -> Column:
    """Trim and lowercase `category`, mapping null or unknown values to `other`."""
    cleaned = F.lower(F.trim(category))
    return F.when(cleaned.isin(*CATEGORIES), cleaned).otherwise(FALLBACK_CATEGORY)


def known_category(category: Column) -> Column:
    """Apply `normalized_category`, returning null instead of the uninformative `other`."""
    return F.nullif(normalized_category(category), F.lit(FALLBACK_CATEGORY))


def is_uuid(text: Column) -> Column:
    """Check whether `text` is a UUID in 8-4-4-4-12 hex format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def fingerprint(*columns: Column) -> Column:
    """Compute a SHA-256 hex digest of a sequence of string or binary columns.

    Each value is length-prefixed, so null and empty values hash differently, and moving content
    between adjacent columns changes the digest.
    """

    def add_length_prefix(column: Column) -> Column:
        prefix = F.concat(F.octet_length(column).cast("string"), F.lit(":"))
        return F.coalesce(
            F.concat(prefix.cast("binary"), column.cast("binary")), F.lit(b"-")
        )

    return F.sha2(F.concat(*map(add_length_prefix, columns)), 256)


def content_id(url: Column, title: Column, published: Column) -> Column:
    """Generate a deterministic article ID from only the URL, title and publication time."""
    return fingerprint(url, title, F.unix_micros(published).cast("string"))


def row_fingerprint(*columns: str) -> Column:
    """Compute a SHA-256 hex digest of columns of any type, with microsecond timestamp precision."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.sha2(F.to_json(F.struct(*columns), json_options), 256)
