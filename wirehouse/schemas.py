"""Schemas for topic records, articles and related tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from `bases`, then `columns`. A repeated name overrides the type in place."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# A record's position in the topic and its arrival time.
RECORD_METADATA = struct(
    topic=STRING, partition_no=LONG, offset_no=LONG, arrived_at=TIMESTAMP
)
RECORD = struct(struct(key=BINARY, value=BINARY), RECORD_METADATA)
ARRIVAL_ORDER = ("arrived_at", "partition_no", "offset_no")

# Fields of a record's JSON payload.
PAYLOAD = struct(
    id=STRING,
    title=STRING,
    description=STRING,
    author=STRING,
    url=STRING,
    published=TIMESTAMP,
    category=STRING,
    language=STRING,
    tags=STRING,
    processing_timestamp=TIMESTAMP,
)
REQUIRED_FIELDS = ("id", "title", "description", "url", "published", "language")
CONTENT_FIELDS = tuple(
    name for name in PAYLOAD.names if name not in ("id", "processing_timestamp")
)

# `key` identifies the article's source feed.
ARTICLE = struct(struct(key=STRING), PAYLOAD)

HOT_ARTICLE = struct(
    id=STRING,
    key=STRING,
    title=STRING,
    description=STRING,
    author=STRING,
    url=STRING,
    published=TIMESTAMP,
    category=STRING,
    processing_timestamp=TIMESTAMP,
    language=STRING,
    tags=STRING_ARRAY,
)

ENRICHMENT = struct(
    entities=STRING_ARRAY,
    sentiment=STRING,
    topics=STRING_ARRAY,
    keywords=STRING_ARRAY,
    readability_score=DOUBLE,
)
ENRICHED_ARTICLE = struct(ARTICLE, ENRICHMENT, tags=STRING_ARRAY)
ENRICHED_HOT_ARTICLE = struct(HOT_ARTICLE, ENRICHMENT)

QUARANTINED_RECORD = struct(
    RECORD_METADATA,
    key=STRING,
    value=BINARY,
    reason=STRING,
    missing_fields=STRING_ARRAY,
)

# `cassandra_count` counts hot rows and `iceberg_count` analytical rows, matching existing logs.
STORAGE_METRICS = struct(
    total_articles=LONG,
    cassandra_count=LONG,
    iceberg_count=LONG,
    last_processed=TIMESTAMP,
    processing_time_ms=DOUBLE,
)
LOGGED_METRICS = struct(struct(run_id=LONG, batch_id=LONG), STORAGE_METRICS)

LEGACY_ARTICLE = struct(
    id=STRING,
    title=STRING,
    content=STRING,
    summary=STRING,
    source=STRING,
    author=STRING,
    url=STRING,
    published_at=TIMESTAMP,
    category=STRING,
    language=STRING,
    tags=STRING_ARRAY,
)
CELL = struct(row_key=STRING, qualifier=STRING, written_at=TIMESTAMP, cell_value=STRING)
LOOKUP_REQUEST = struct(
    request_id=LONG, requested_at=TIMESTAMP, article_id=STRING, category=STRING
)
SENTIMENT_LABEL = struct(label_id=LONG, article_id=STRING, sentiment=STRING)
ENTITY_LABEL = struct(
    label_id=LONG,
    article_id=STRING,
    description=STRING,
    names=STRING_ARRAY,
    labelled_at=TIMESTAMP,
)
SENTIMENT_TERM = struct(term=STRING, weight=INT)
TOPIC_TERM = struct(topic=STRING, term=STRING, weight=INT)

# Tables maintained by streaming queries.
ARTICLE_RECORD = struct(ARTICLE, RECORD_METADATA)
HEADLINE = struct(
    struct(id=STRING, category=STRING, title=STRING, published=TIMESTAMP),
    RECORD_METADATA,
)
RANKED_HEADLINE = struct(HEADLINE, rank_no=INT)
HOURLY_COUNTS = struct(
    hour_start=TIMESTAMP, category=STRING, record_count=LONG, last_arrival=TIMESTAMP
)
LATE_DAYS = struct(
    published_day=DATE,
    late_count=LONG,
    never_hot_count=LONG,
    first_arrival=TIMESTAMP,
    last_arrival=TIMESTAMP,
)
TAG_COUNTS = struct(
    window_start=TIMESTAMP, window_end=TIMESTAMP, tag=STRING, record_count=LONG
)
FEED_ACTIVITY = struct(
    key=STRING,
    slot_start=TIMESTAMP,
    first_arrival=TIMESTAMP,
    last_arrival=TIMESTAMP,
    record_count=LONG,
    value_bytes=LONG,
)
# An article lookup request, or a record arrival for that article if `request_id` is null.
LOOKUP_EVENT = struct(article_id=STRING, happened_at=TIMESTAMP, request_id=LONG)
OUTDATED_LOOKUP = struct(
    request_id=LONG, article_id=STRING, requested_at=TIMESTAMP, next_arrival=TIMESTAMP
)

# Persisted summaries.
DAILY_SKETCH = struct(published_day=DATE, row_count=LONG, ids=BINARY, authors=BINARY)
BLOOM_FILTER_WORD = struct(word_no=LONG, bits=LONG, word_count=LONG)
