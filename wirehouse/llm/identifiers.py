"""Column expressions that detect, locate and mask personal identifiers (PII) in text.

Offsets are zero-based and count code points, and span ends are exclusive. The patterns use
possessive quantifiers and lookbehinds so that very long runs of letters or digits take linear time
and cannot overflow the stack. This does not change what they match.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirehouse.functions.arrays import let, total

# Every pattern below requires one of these, so a text without any cannot match.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

# The kind assigned to a value that has an identifier's format but fails validation.
LOOK_ALIKE = "look-alike"

_CONTEXT_CHARACTERS = 48
_SCAN_BLOCK = 128
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Potential identifiers: an obfuscated email address, a token mixing letters with digits or an at
# sign, or seven or more digits.
_CANDIDATE_PATTERN = (
    r"(?<![\w.%+@-])(?:"
    r"\w[\w.]*+ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
    r"|(?=[A-Za-z_.%+-]*+[0-9@])(?=[0-9_.%+@-]*+[A-Za-z])\w[\w.%+@-]{4,}\w"
    r"|[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+)"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.try_cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        total(F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit))
        % 10
        == 0
    )


class IdentifierRule(NamedTuple):
    """A detection rule: a regex `pattern`, a format check (`fits`) and a validator (`passes`).

    A match with the right format is an identifier if it is valid, and a look-alike otherwise.
    """

    pattern: str
    fits: Callable[[Column], Column] = lambda value: F.lit(True)
    passes: Callable[[Column], Column] = lambda value: F.lit(True)


RULES = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        passes=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": IdentifierRule(
        r"[0-9](?:[ -]?[0-9])++",
        fits=lambda value: F.length(_extract_digits(value)).between(13, 19),
        passes=_passes_luhn,
    ),
    "phone": IdentifierRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        fits=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return 0, then each running result of `combine`. Uses blocks to avoid quadratic copying."""

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial).cast("array<int>"), append_next)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, item: combine(acc, item))

    def scan_blocks(blocks: Column) -> Column:
        prefixes = F.slice(
            scan(F.transform(blocks, reduce_block), F.lit(0)), 1, F.size(blocks)
        )
        return F.zip_with(
            blocks, prefixes, lambda b, prefix: F.slice(scan(b, prefix), 1, _SCAN_BLOCK)
        )

    return F.flatten(let(let(numbers, split_into_blocks), scan_blocks))


def _extract_values(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _locate_matches(found: Column) -> Column:
    """Locate one pattern's matches from the lengths of its `values` and the `gaps` between them."""
    values, gaps = found["values"], found["gaps"]

    def build_matches(ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                found["rule"].alias("rule"),
                value.alias("value"),
                (ends[index + 1] - F.length(value)).alias("start"),
                ends[index + 1].alias("end"),
                F.substring(
                    gaps[index], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS
                ).alias("before"),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    offset_deltas = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return let(_prefix_scan(offset_deltas, add), build_matches)


def find_matches(text: Column) -> Column:
    """Find the leftmost non-overlapping matches of each rule, plus candidates with a null `rule`.

    Each match has its `value`, `start` and `end`, and the context just `before` and `after` it.
    """

    def search(rule: str | None, pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            rule_name = F.lit(rule).cast("string").alias("rule")
            result = F.struct(
                rule_name, values.alias("values"), F.split(text, pattern).alias("gaps")
            )
            return F.when(F.size(values) > 0, result)

        return let(_extract_values(text, pattern), with_gaps)

    patterns = {name: rule.pattern for name, rule in RULES.items()} | {
        None: _CANDIDATE_PATTERN
    }
    search_results = F.array(
        *(search(rule, pattern) for rule, pattern in patterns.items())
    )
    return F.flatten(F.transform(F.array_compact(search_results), _locate_matches))


def classify_match(rule_name: Column, value: Column) -> Column:
    """Classify a match as its rule's kind, `LOOK_ALIKE`, or null if no rule applies."""
    classifications = (
        F.when(
            (rule_name == name) & rule.fits(value),
            F.when(rule.passes(value), name).otherwise(LOOK_ALIKE),
        )
        for name, rule in RULES.items()
    )
    return F.coalesce(*classifications)


def is_covered_by_rules(value: Column) -> Column:
    """Check whether a candidate contains a rule match that satisfies that rule's format check."""
    covered = (
        F.exists(_extract_values(value, rule.pattern), rule.fits)
        for rule in RULES.values()
    )
    return F.array_contains(F.array(*covered), True)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span (`start`, `end`, `kind`) of `text` with `[KIND]`, merging overlaps."""

    def build_masked_text(inputs: Column) -> Column:
        utf32_text = inputs["characters"]
        sorted_spans = inputs["spans"]

        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded_slice), "UTF-32")

        def concat_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                is_disjoint = span["start"] >= max_ends[index]
                return F.when(
                    is_disjoint,
                    F.concat(slice_text(max_ends[index], span["start"]), mask),
                )

            suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

        return let(_prefix_scan(sorted_spans["end"], F.greatest), concat_segments)

    # UTF-32 uses four bytes per character, which allows random access by offset.
    utf32_text = F.encode(text, "UTF-32").alias("characters")
    inputs = F.struct(utf32_text, F.sort_array(spans).alias("spans"))
    return F.when(F.size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)
