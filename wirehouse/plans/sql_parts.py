"""DuckDB SQL fragments shared by the plans' queries."""

ARTICLE_COLUMNS = (
    "key, id, title, description, author, url, published, category, language, tags, "
    "processing_timestamp"
)
HOT_COLUMNS = (
    "id, key, title, description, author, url, published, category, processing_timestamp, "
    "language, tags"
)


def at(timestamp: str) -> str:
    """Return a UTC timestamp literal for a date or datetime string."""
    return f"timezone('UTC', TIMESTAMP '{timestamp}')"


def utc_date(timestamp_expr: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"CAST(timezone('UTC', {timestamp_expr}) AS DATE)"


def days(num_days: int) -> str:
    """Return a SQL literal for `num_days` days in microseconds."""
    return str(num_days * 86_400_000_000)


def matching_names(conditions: dict[str, str]) -> str:
    """Return SQL that lists the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def parse_tag_list(tags_expr: str) -> str:
    """Return SQL that parses a JSON array or comma-separated string into a list of tags."""
    return f"""coalesce(list_filter(list_transform(
        CASE WHEN NOT starts_with({tags_expr}, '[') THEN string_split({tags_expr}, ',')
             WHEN json_valid({tags_expr}) THEN json_extract_string({tags_expr}, '$[*]') END,
        lambda tag: trim(tag, ' ')), lambda tag: tag <> ''), [])"""


def parse_iso_timestamp(text_expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, or null if invalid."""
    local_datetime_pattern = r"\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?)?"
    return rf"""CASE
        WHEN regexp_full_match({text_expr}, '{local_datetime_pattern}')
            THEN timezone('UTC', TRY_CAST({text_expr} AS TIMESTAMP))
        WHEN regexp_full_match({text_expr}, '{local_datetime_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN TRY_CAST({text_expr} AS TIMESTAMPTZ) END"""


def parse_json_timestamp(field_name: str) -> str:
    """Return SQL that parses a JSON field of `body` as a timestamp, or null if invalid."""
    text_expr = f"(body ->> '{field_name}')"
    return f"""CASE WHEN json_type(body, '{field_name}') IN ('BIGINT', 'UBIGINT')
        THEN to_timestamp(TRY_CAST({text_expr} AS BIGINT)) ELSE {parse_iso_timestamp(text_expr)} END"""


def newest(relation: str, keys: str = "id") -> str:
    """Return a subquery for the latest row per `keys` in `relation`, excluding null IDs."""
    return f"""(SELECT * FROM {relation} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}) = 1)"""


def exists_in_table(table: str) -> str:
    """Return SQL that checks if the `parsed` row is in `table`, ignoring processing timestamps."""
    match_conditions = (
        f"stored.{name} IS NOT DISTINCT FROM parsed.{name}"
        for name in _TIEBREAK_COLUMNS
    )
    return f"EXISTS (FROM {table} AS stored WHERE {' AND '.join(match_conditions)})"


def tier(as_of: str) -> str:
    """Return SQL that computes a row's storage tier at the `as_of` timestamp."""
    age = f"epoch_us({as_of}) - epoch_us(published)"
    return f"""CASE WHEN published IS NULL THEN 'unknown' WHEN {age} <= {days(7)} THEN 'hot'
        WHEN {age} <= {days(30)} THEN 'warm' WHEN {age} <= {days(365)} THEN 'cold'
        ELSE 'archive' END"""


NOW = at("2024-01-31")
IS_HOT = f"published >= {at('2024-01-24')}"
IS_STALE = f"epoch_us(arrived_at) - epoch_us(published) > {days(7)}"
IS_UUID = "regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')"
PROCESSING_TIMESTAMP_OR_NOW = (
    f"coalesce(processing_timestamp, {NOW}) AS processing_timestamp"
)

_REQUIRED_FIELDS = ("id", "title", "description", "url", "published", "language")
MISSING_FIELDS = matching_names({name: f"{name} IS NULL" for name in _REQUIRED_FIELDS})
IS_VALID = "(" + " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_FIELDS) + ")"

_TIEBREAK_COLUMNS = (
    "key id title description author url published category language tags".split()
)
NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["processing_timestamp", *_TIEBREAK_COLUMNS]
)
LAST_ARRIVAL_FIRST = "arrived_at DESC, partition_no DESC, offset_no DESC"
IS_STORED = exists_in_table("stored_articles")

NORMALIZED_CATEGORY = """CASE WHEN lower(trim(category, ' ')) IN ('politics', 'sports', 'technology',
        'business', 'entertainment', 'health', 'science', 'general')
    THEN lower(trim(category, ' ')) ELSE 'other' END"""
LOWERCASE_TAGS = (
    f"list_distinct(list_transform({parse_tag_list('tags')}, lambda tag: lower(tag)))"
)
WORDS = r"list_transform(regexp_extract_all(description, '\p{L}+'), lambda word: lower(word))"

_ENTITY_MATCHES = r"regexp_extract_all(description, '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)+')"
ENTITIES = f"""coalesce(
    list_filter({_ENTITY_MATCHES}, lambda name, place: list_position({_ENTITY_MATCHES}, name) = place), [])"""

# Topic records with a `body` column: the decoded value if it is a JSON object, otherwise null.
DECODED = """(
    SELECT *, CASE WHEN NOT json_valid(text) THEN NULL
                   WHEN json_type(text) = 'OBJECT' THEN text END AS body
    FROM (SELECT * REPLACE (decode(key) AS key), TRY(decode(value)) AS text FROM raw_news))"""

PARSED = f"""(
    SELECT partition_no, offset_no, arrived_at, value, body, key,
        body ->> 'id' AS id, body ->> 'title' AS title, body ->> 'description' AS description,
        body ->> 'author' AS author, body ->> 'url' AS url,
        {parse_json_timestamp("published")} AS published,
        body ->> 'category' AS category, body ->> 'language' AS language, body ->> 'tags' AS tags,
        {parse_json_timestamp("processing_timestamp")} AS processing_timestamp
    FROM {DECODED})"""

TIMESTAMPED = f"(SELECT * REPLACE ({PROCESSING_TIMESTAMP_OR_NOW}) FROM {PARSED})"
CURRENT = newest("stored_articles")
CURRENT_HOT = newest(
    f"(SELECT * REPLACE (lower(id) AS id) FROM stored_articles WHERE {IS_HOT} AND {IS_UUID})"
)
