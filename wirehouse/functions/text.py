"""Tokenization, entity extraction and readability scoring. Text is not truncated or normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirehouse.functions.arrays import array_or_empty

WORD_PATTERN = r"\p{L}+"
# Possessive quantifiers keep the regex engine from recursing on very long runs of capitalized words.
ENTITY_PATTERN = r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++"
SENTENCE_END_PATTERN = r"[.!?]+"
SYLLABLE_PATTERN = r"[aeiouyAEIOUY]+"


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern`, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase runs of letters. Returns null for null input."""
    # Lowercasing the whole text is faster than lowercasing each token, and equivalent except for
    # U+0130 (expands to a letter and a combining mark) and U+03A3 (depends on what follows the word).
    has_special_casing = text.contains("İ") | text.contains("Σ")
    lowercased_tokens = F.transform(
        extract_matches(text, WORD_PATTERN), lambda word: F.lower(word)
    )
    return F.when(has_special_casing, lowercased_tokens).otherwise(
        extract_matches(F.lower(text), WORD_PATTERN)
    )


def entities(text: Column) -> Column:
    """Extract distinct runs of two or more capitalized words, in order of appearance. Never null."""
    return array_or_empty(F.array_distinct(extract_matches(text, ENTITY_PATTERN)))


def readability_counts(text: Column) -> dict[str, Column]:
    """Return word, sentence and syllable counts as keyword arguments for `flesch_reading_ease`."""
    patterns = {
        "word_count": WORD_PATTERN,
        "sentence_count": SENTENCE_END_PATTERN,
        "syllable_count": SYLLABLE_PATTERN,
    }
    return {
        name: F.regexp_count(text, F.lit(pattern)) for name, pattern in patterns.items()
    }


def flesch_reading_ease(
    word_count: Column, sentence_count: Column, syllable_count: Column
) -> Column:
    """Return the Flesch reading ease score, or null if there are no words or no sentences."""
    return (
        206.835
        - F.try_divide(1.015 * word_count, sentence_count)
        - F.try_divide(84.6 * syllable_count, word_count)
    )
