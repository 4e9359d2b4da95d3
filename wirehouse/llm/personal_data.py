"""Detect personal data (PII) with rules, then bootstrap more matches from their contexts.

Values that match a rule are seeds. The words before and after each candidate identifier are lexical
patterns, which form a bipartite graph with the distinct values. Each iteration scores every pattern
by the known values it matches, then every unknown value by the high-confidence patterns that match
it. Accepted values are treated as known in the next iteration, at their lower confidence
(Agichtein and Gravano, "Snowball", 2000).

Uses only built-in Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.files import ManagedDirectory
from wirehouse.llm import identifiers
from wirehouse.llm.frames import row_key, unique_column_name
from wirehouse.llm.identifiers import LOOK_ALIKE
from wirehouse.scratch import materialize, temporary_folder

ITERATIONS = 3
MIN_CONFIDENCE = 0.7

# Negative pseudo-count added to each pattern, so a few seeds alone cannot give high confidence.
_PRIOR_NEGATIVES = 2.0
# Weight of an unknown value as evidence against a pattern. A value of another kind counts as 1.
_UNKNOWN_WEIGHT = 0.25

_SPANS = (
    "array<struct<start int, end int, kind string, by_rule boolean, confidence double>>"
)
_MAX_BROADCAST_SPANS = 250_000


def _extract_mentions(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Extract all identifiers, look-alikes and candidates (null `kind`) with their `patterns`."""
    text, value = F.col(text_column), F.col("value")
    is_candidate = F.col("rule").isNull() & ~identifiers.is_covered_by_rules(value)
    return (
        docs.filter(text.rlike(identifiers.PREFILTER_PATTERN))
        .select(row_key(id_column, text_column).alias("key"), text.alias("text"))
        .select("key", F.inline(identifiers.find_matches(F.col("text"))))
        .withColumn("kind", identifiers.classify_match(F.col("rule"), value))
        .filter(F.col("kind").isNotNull() | is_candidate)
        .select(
            "key",
            "start",
            "end",
            "value",
            "kind",
            _context_patterns().alias("patterns"),
        )
    )


def _context_patterns() -> Column:
    """Build a mention's patterns, e.g. `call <number>`, `call me <number>` and `<address> for`."""

    def extract_words(context_column: str, pattern: str) -> Column:
        normalized = F.trim(
            F.regexp_replace(F.lower(context_column), r"[^\p{L}\p{N}]+", " ")
        )
        return F.nullif(F.regexp_extract(normalized, pattern, 0), F.lit(""))

    placeholder = (
        F.when(F.col("value").rlike(r"@|[\[(]at[\])]"), "<address>")
        .when(F.col("value").rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    space = F.lit(" ")
    left_patterns = (
        F.concat(extract_words("before", regex), space, placeholder)
        for regex in (r"\S+$", r"\S+ \S+$")
    )
    right_patterns = (
        F.concat(placeholder, space, extract_words("after", regex))
        for regex in (r"^\S+", r"^\S+ \S+")
    )
    return F.array_compact(F.array(*left_patterns, *right_patterns))


def _select_confident_patterns(
    edges: DataFrame, known_values: DataFrame, min_confidence: float
) -> DataFrame:
    """Return `pattern`, `kind` and `confidence` for confident patterns, counting each value once."""
    weight = F.sum(
        F.coalesce("confidence", F.lit(_UNKNOWN_WEIGHT)).cast("decimal(18, 6)")
    )
    best_kind = F.max(F.when(F.col("kind") != LOOK_ALIKE, F.struct("weight", "kind")))
    confidence = F.col("best.weight") / (F.col("weight") + _PRIOR_NEGATIVES)
    return (
        edges.join(known_values, "value", "left")
        .groupBy("pattern", "kind")
        .agg(weight.alias("weight"))
        .groupBy("pattern")
        .agg(best_kind.alias("best"), F.sum("weight").alias("weight"))
        .select("pattern", "best.kind", confidence.alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
    )


def _bootstrap(
    edges: DataFrame,
    known_values: DataFrame,
    iterations: int,
    min_confidence: float,
    temp_dir: ManagedDirectory,
) -> DataFrame:
    """Iteratively expand `known_values`. Each new value gets its best pattern's confidence."""
    for _ in range(iterations):
        patterns = materialize(
            _select_confident_patterns(edges, known_values, min_confidence), temp_dir
        )
        new_values = materialize(
            edges.join(patterns, "pattern")
            .join(known_values, "value", "left_anti")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("value", "best.*"),
            temp_dir,
        )
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Detect personal data and return one row per span.

    The columns are `key` (see `row_key`), `start`, `end`, `kind`, `by_rule` and `confidence`.
    Matches of `identifiers.RULES` are always included. `seeds` can supply additional known
    identifiers (`value`, `kind`), such as customer numbers, to learn others of the same kind.
    Look-alikes, such as card numbers with an invalid check digit, are never added. Null and empty
    texts yield no spans, and duplicate rows count once.
    """
    with temporary_folder(docs.sparkSession, "personal-data") as temp_dir:
        mentions = materialize(
            _extract_mentions(docs, id_column, text_column), temp_dir
        )
        edges = mentions.select(
            "value", F.explode("patterns").alias("pattern")
        ).distinct()
        initial_values = mentions.select("value", "kind")
        if seeds is not None:
            initial_values = initial_values.unionByName(seeds.select("value", "kind"))
        full_confidence = F.lit(1.0).alias("confidence")
        known_values = (
            initial_values.dropna()
            .groupBy("value")
            .agg(F.max("kind").alias("kind"), full_confidence)
        )
        known_values = materialize(known_values, temp_dir)
        known_values = _bootstrap(
            materialize(edges, temp_dir),
            known_values,
            iterations,
            min_confidence,
            temp_dir,
        )

        rule_matches = mentions.select(
            "*", full_confidence, F.lit(True).alias("by_rule")
        )
        learned_matches = (
            mentions.filter(F.col("kind").isNull())
            .drop("kind")
            .join(known_values, "value")
        )
        return materialize(
            rule_matches.unionByName(
                learned_matches.withColumn("by_rule", F.lit(False))
            )
            .filter(F.col("kind") != LOOK_ALIKE)
            .select("key", "start", "end", "kind", "by_rule", "confidence")
            .distinct()
        )


def with_spans(
    docs: DataFrame,
    spans: DataFrame,
    output_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `output_column` to `docs`: a possibly empty array of spans, sorted by position."""
    join_key = unique_column_name(docs, "span_key")
    spans_column = unique_column_name(docs, "found_spans")
    span = F.struct("start", "end", "kind", "by_rule", "confidence")
    sorted_spans = F.sort_array(F.collect_list(span)).alias(spans_column)
    spans_by_key = materialize(
        spans.groupBy(F.col("key").alias(join_key)).agg(sorted_spans)
    )
    if spans.count() <= _MAX_BROADCAST_SPANS:
        spans_by_key = F.broadcast(spans_by_key)
    joined = docs.withColumn(join_key, row_key(id_column, text_column)).join(
        spans_by_key, join_key, "left"
    )
    return joined.withColumn(
        output_column, F.coalesce(spans_column, F.array().cast(_SPANS))
    ).drop(join_key, spans_column)


def redact(
    docs: DataFrame,
    spans: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span in `docs` with a mask such as `[EMAIL]`, leaving the rest unchanged."""
    spans_column = unique_column_name(docs, "spans")
    docs_with_spans = with_spans(docs, spans, spans_column, id_column, text_column)
    masked_text = identifiers.mask_spans(F.col(text_column), F.col(spans_column))
    return docs_with_spans.withColumn(text_column, masked_text).drop(spans_column)
