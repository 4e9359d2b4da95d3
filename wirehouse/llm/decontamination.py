"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Texts are normalized to templates that replace those words with typed placeholders. Sliding windows
of each document's template are hash-joined to those of the benchmark to find where an item aligns
with the document. The slots of all matching windows in an alignment are then checked: each name or
unit in the item must be substituted consistently. Windows are also joined verbatim, which catches
copies whose capitalization no longer identifies the names.

This module uses only built-in Spark SQL functions.
"""

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.llm.frames import (
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    text_or_empty,
    unique_column_name,
)
from wirehouse.scratch import materialize

WINDOW_WORDS = 8
MIN_MATCHED_WORDS = 13
MIN_MATCHED_SHARE = 0.7
# Matches with fewer non-placeholder words would produce too many false positives.
MIN_LITERAL_WORDS = 4

# Spelled-out numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Singular forms of the words treated as units when they follow a number.
UNITS = """mm cm m km millimeter centimeter meter metre kilometer kilometre inch foot feet ft yard
    mile mph kph mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon pint cup
    second minute min hour hr day week month year dollar cent euro yen rupee percent
    degree""".split()
# Words that often start a sentence or question, so their capitalization does not imply a name.
COMMON_WORDS = (
    """A An The This That These Those There It We You I If When While After Before Then
    And But Or So In On At Of To For From By With As How What Which Who Where Why Is Are Was Were Do
    Does Did Each Every Find Calculate Compute Let Given Suppose""".split()
)
# Pronouns that may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a regex matching any of `words`, structured as a trie so that mismatches fail fast."""
    by_letter = groupby(sorted(filter(None, words)), key=lambda word: word[0])
    branches = [
        letter + _build_trie_regex([word[1:] for word in group])
        for letter, group in by_letter
    ]
    branches += [""] * ("" in words)
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[%\p{Sc}]"
# The pattern for each placeholder. Applied in order, to text with one space before every word.
_PLACEHOLDERS = {
    "<number>": rf" (?:\p{{N}}[^ ]*+|(?i:{_build_trie_regex(NUMBER_WORDS)})(?= ))",
    "<unit>": rf" (?:[%\p{{Sc}}]|(?<=<number> )(?i:{_build_trie_regex(UNITS)}(?:e?s)?)(?= ))",
    "<pronoun>": rf" (?i:{_build_trie_regex(PRONOUNS)})(?= )",
    "<name>": rf" (?=\p{{Lu}}\p{{Ll}})(?!{_build_trie_regex(COMMON_WORDS)} )[^ ]++",
}
_VIEWS = ("words", "template")
# Equal numbers in an item are often unrelated, so only these slots must be filled consistently.
_BOUND_SLOTS = ("<name>", "<unit>")
_SEGMENT_WORDS = 4096
_MAX_BROADCAST_WINDOWS = 100_000


def _with_templates(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Tokenize `text` into lowercase `words` and a `template` array of the same length."""

    def tokenize(spaced_text: Column) -> Column:
        return F.split(F.lower(F.trim(spaced_text)), " ")

    words = F.regexp_extract_all(text_or_empty("text"), F.lit(_WORD_PATTERN), 0)
    spaced_df = df.select(
        *keep_columns, F.concat_ws(" ", F.lit(""), words, F.lit("")).alias("spaced")
    )
    template = F.col("spaced")
    for placeholder, pattern in _PLACEHOLDERS.items():
        template = F.regexp_replace(template, pattern, f" {placeholder}")
    lowercase_words = tokenize(F.col("spaced")).alias("words")
    return spaced_df.select(
        *keep_columns, lowercase_words, tokenize(template).alias("template")
    )


def _window_starts(width: Column, stride: int = 1) -> Column:
    last_start = F.size("words") - width + 1
    return F.when(
        last_start >= 1, F.sequence(F.lit(1), last_start, F.lit(stride))
    ).otherwise(F.array())


def _hash_windows(width: Column, **extra_fields: Callable[[Column], Column]) -> Column:
    """Build two structs per window: the `hash` of its words (`verbatim`) and of its template.

    Each struct also has the window's `start` and the `extra_fields`. The array is built within the
    text's row, so that exploded window rows do not have to carry the full token arrays.
    """

    def make_hasher(view: str) -> Callable[[Column], Column]:
        verbatim = F.lit(view == "words")
        return lambda start: F.struct(
            F.xxhash64(verbatim, F.slice(view, start, width)).alias("hash"),
            verbatim.alias("verbatim"),
            start.alias("start"),
            *(field_fn(start).alias(name) for name, field_fn in extra_fields.items()),
        )

    return F.concat(
        *(F.transform(_window_starts(width), make_hasher(view)) for view in _VIEWS)
    )


def _probe_hashes(starts: Column, width: int) -> Column:
    """Explode to one `hash` of the words and one of the template for each of `starts`."""

    def hash_ngrams(tokens: Column) -> Column:
        offsets = range(-1, width - 1)
        return F.transform(
            starts, lambda start: F.xxhash64(*(tokens[start + n] for n in offsets))
        )

    return F.explode(F.concat(*(hash_ngrams(F.col(view)) for view in _VIEWS))).alias(
        "hash"
    )


def _slot_filler_hashes(width: Column) -> Callable[[Column], Column]:
    return lambda start: F.transform(
        F.slice("words", start, width), lambda word: F.xxhash64(word)
    )


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return all item windows, with their bound `slots` and the positions of their `literals`."""

    def is_literal(token: Column) -> Column:
        return ~token.isin(*_PLACEHOLDERS)

    width = F.least(F.size("words"), F.lit(window_words))
    windows = _hash_windows(
        width,
        item_fillers=_slot_filler_hashes(width),
        entries=lambda start: F.slice("template", start, width),
    )
    indexed_tokens = F.transform(
        "entries", lambda token, i: F.struct(token.alias("type"), i.alias("place"))
    )
    slots = F.filter(indexed_tokens, lambda slot: slot["type"].isin(*_BOUND_SLOTS))
    literals = F.filter(indexed_tokens, lambda token: is_literal(token["type"]))
    count_columns = (
        F.size("words").alias("item_words"),
        F.size(F.filter("template", is_literal)).alias("item_literals"),
    )
    literal_count = F.when(F.col("verbatim"), F.col("item_words")).otherwise(
        F.col("item_literals")
    )
    return (
        items.select("*", *count_columns)
        .select("item_key", "item_id", "item_words", "item_literals", F.inline(windows))
        .filter(literal_count >= MIN_LITERAL_WORDS)
        .withColumn(
            "literals",
            F.transform(literals, lambda word: F.col("start") + word["place"]),
        )
        .withColumn("slots", slots)
        .withColumnRenamed("start", "item_start")
        .withColumn("is_anchor", F.col("verbatim") | (F.size("literals") > 0))
        .drop("verbatim", "entries", "item_literals")
        .distinct()
    )


def _find_candidate_docs(
    texts: DataFrame, items: DataFrame, windows: DataFrame, width: int
) -> DataFrame:
    """Return the `key` of every document that could match a window of at least `width` words.

    Any such window contains a shorter one that starts at a multiple of the stride, so probing only
    those gives no false negatives at a fraction of the cost.
    """
    stride = max(1, width - MIN_LITERAL_WORDS - 1)
    probe_width = width - stride + 1
    inner_starts = F.sequence("item_start", F.col("item_start") + stride - 1)
    starts = windows.groupBy("item_key").agg(
        _collect_union(inner_starts).alias("starts")
    )
    item_hashes = items.join(starts, "item_key").select(
        _probe_hashes(F.col("starts"), probe_width)
    )
    distinct_hashes = materialize(item_hashes.distinct())
    return (
        _with_templates(texts, "key")
        .select(
            "key",
            _probe_hashes(_window_starts(F.lit(probe_width), stride), probe_width),
        )
        .join(broadcast_if_small(distinct_hashes), "hash", "left_semi")
        .select("key")
        .distinct()
    )


def _collect_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _split_into_segments(overlap: int) -> Column:
    """Split the token arrays into overlapping segments so each segment's windows fit in memory."""

    def build_segment(start: Column) -> Column:
        slices = (
            F.slice(view, start, _SEGMENT_WORDS + overlap).alias(view)
            for view in _VIEWS
        )
        return F.struct((start - 1).alias("offset"), *slices)

    return F.transform(_window_starts(F.lit(1), _SEGMENT_WORDS), build_segment)


def _join_windows(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Join document and item windows on their hash, adding the `shift` between their starts.

    A placeholder-only window would match everywhere in a table of numbers, so it is compared only
    at shifts where an anchor window of the same item matches.
    """
    anchors = windows.filter("is_anchor")
    non_anchors = windows.filter(~F.col("is_anchor"))
    anchor_matches = probes.join(
        broadcast_if_small(anchors, _MAX_BROADCAST_WINDOWS), "hash"
    )
    anchor_matches = anchor_matches.withColumn(
        "shift", F.col("start") - F.col("item_start")
    )
    if non_anchors.isEmpty():
        return anchor_matches
    anchor_matches = materialize(anchor_matches)
    candidates = materialize(
        anchor_matches.select("key", "item_key", "shift")
        .distinct()
        .join(broadcast_if_small(non_anchors, _MAX_BROADCAST_WINDOWS), "item_key")
        .withColumn("start", F.col("item_start") + F.col("shift"))
    )
    candidates = broadcast_if_small(candidates, _MAX_BROADCAST_WINDOWS)
    return anchor_matches.unionByName(probes.join(candidates, ["key", "start", "hash"]))


def _is_one_to_one(bindings: str) -> Column:
    originals, fillers = (
        F.array_distinct(f"{bindings}.{field}") for field in ("original", "filler")
    )
    return (F.size(originals) == F.size(bindings)) & (
        F.size(fillers) == F.size(bindings)
    )


def _compute_alignments(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute the item's matched word positions for each alignment of an item with a document."""
    doc_windows = F.concat(
        *(
            _hash_windows(width, fillers=_slot_filler_hashes(width))
            for width in map(F.lit, widths)
        )
    )
    probes = (
        _with_templates(texts, "key", "doc_id")
        .select(
            "key", "doc_id", F.inline(_split_into_segments(overlap=max(widths) - 1))
        )
        .select("key", "doc_id", "offset", F.inline(doc_windows))
        .withColumn("start", F.col("offset") + F.col("start"))
    )
    covered_positions = F.sequence(
        "item_start", F.col("item_start") + F.size("fillers") - 1
    )
    bindings = F.transform(
        "slots",
        lambda slot: F.struct(
            F.xxhash64(slot["type"], F.col("item_fillers")[slot["place"]]).alias(
                "original"
            ),
            F.xxhash64(slot["type"], F.col("fillers")[slot["place"]]).alias("filler"),
        ),
    )
    # Strong matches are evidence on their own, regardless of the slot values in other windows.
    is_strong_match = F.col("verbatim") | (F.size("literals") >= MIN_LITERAL_WORDS)
    all_windows_valid = (F.col("literal_words") >= MIN_LITERAL_WORDS) & _is_one_to_one(
        "bindings"
    )
    matched_positions = (
        F.when(all_windows_valid, F.col("fitting"))
        .when(_is_one_to_one("telling_bindings"), F.col("telling"))
        .otherwise(F.col("copied"))
    )
    return (
        _join_windows(probes, windows)
        .groupBy("key", "doc_id", "item_key", "item_id", "item_words", "shift")
        .agg(
            _collect_union(covered_positions).alias("fitting"),
            _collect_union(F.when(F.col("verbatim"), covered_positions)).alias(
                "copied"
            ),
            _collect_union(bindings).alias("bindings"),
            _collect_union(F.when(is_strong_match, covered_positions)).alias("telling"),
            _collect_union(F.when(is_strong_match, bindings)).alias("telling_bindings"),
            F.size(_collect_union(F.col("literals"))).alias("literal_words"),
        )
        .withColumn("matched", matched_positions)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    min_matched_words: int = MIN_MATCHED_WORDS,
    min_matched_share: float = MIN_MATCHED_SHARE,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    The columns are `key` (see `row_key`), `doc_id`, `item_id`, `item_words`, `matched_words` and
    `copied_words` (those matched verbatim). A document contains an item if matching windows cover
    at least `min_matched_words` or `min_matched_share` of the item's words. Case, punctuation and
    whitespace are ignored. An item shorter than a window must match in full. Items with fewer than
    `MIN_LITERAL_WORDS` words never match, nor do null or empty texts. A reworded item must retain
    that many non-placeholder words, which need not be adjacent. Duplicate rows count once.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    keyed_items = select_keyed_texts(benchmark, "item_id", "text").toDF(
        "item_key", "item_id", "text"
    )
    items = materialize(_with_templates(keyed_items, "item_key", "item_id"))
    windows = materialize(_item_windows(items, window_words))
    widths = [
        row[0] for row in windows.select(F.size("item_fillers")).distinct().collect()
    ]
    widths = widths or [window_words]
    candidate_keys = materialize(
        _find_candidate_docs(texts, items, windows, min(widths))
    )
    match_threshold = F.least(
        F.lit(min_matched_words), F.col("item_words") * min_matched_share
    )
    return materialize(
        _compute_alignments(
            texts.join(broadcast_if_small(candidate_keys), "key", "left_semi"),
            windows,
            widths,
        )
        .groupBy("key", "doc_id", "item_key", "item_id", "item_words")
        .agg(
            *(
                F.size(_collect_union(F.col(c))).alias(f"{c}_words")
                for c in ("matched", "copied")
            )
        )
        .filter(F.col("matched_words") >= match_threshold)
        .drop("item_key")
    )


def contamination_report(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report `doc_id`, a `contaminated` flag and the leak count `n_items` for each row of `docs`.

    `item_id` is the item with the most `matched_words`, with ties broken by the lowest id.
    `reworded` is true if some of those words match only through the template.
    """
    sort_key = F.struct(
        -F.col("matched_words"), "item_id", "matched_words", "copied_words"
    )
    summary = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    keyed_docs = select_keyed_texts(docs, id_column, text_column)
    matched, copied = (
        F.coalesce(f"best.{name}_words", F.lit(0)) for name in ("matched", "copied")
    )
    return keyed_docs.join(materialize(summary), "key", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        matched.alias("matched_words"),
        (copied < matched).alias("reworded"),
    )


def drop_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks`, returning the rest unchanged."""
    key_column = unique_column_name(docs, "key")
    contaminated_keys = broadcast_if_small(
        materialize(leaks.select(F.col("key").alias(key_column)).distinct())
    )
    return docs.join(
        contaminated_keys,
        row_key(id_column, text_column) == F.col(key_column),
        "left_anti",
    )
