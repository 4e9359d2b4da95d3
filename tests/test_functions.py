"""Tests for column functions, with a focus on edge cases."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import NOW, days_before_now, apply_column_function, make_uuid
from wirehouse.functions import fields, text, times
from wirehouse.schemas import STRING_ARRAY, TIMESTAMP


def assert_maps(spark, column_fn, cases: dict, *data_type) -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, column_fn, cases, *data_type),
                strict=True,
            )
        )
        == cases
    )


def test_tag_list_parses_json_and_comma_separated_tags(spark):
    cases = {
        '["x","y"]': ["x", "y"],
        "x, y": ["x", "y"],
        " B ,, b,B": ["B", "b", "B"],
        '[" x ", null, "", 3, true, {"k": 1}, [1, 2]]': [
            "x",
            "3",
            "true",
            '{"k":1}',
            "[1,2]",
        ],
        '["a,b"]': ["a,b"],
        ' ["x"]': ['["x"]'],
        '{"k": 1, "l": 2}': ['{"k": 1', '"l": 2}'],
        "\tx ": ["\tx "],
        '["x", "y"': [],
        '["x"] and more': [],
        "['x']": [],
        "[]": [],
        "  ": [],
        "": [],
        None: [],
    }
    assert_maps(spark, fields.tag_list, cases)


def test_tag_list_rejects_json_injection(spark):
    malformed_tags = ['["a"]],"z":[1', '["a"],["b"]', '["a"],["b"]]} junk']
    assert apply_column_function(spark, fields.tag_list, malformed_tags) == [[], [], []]


def test_categories_are_normalized_to_known_values(spark):
    unknown_cases = dict.fromkeys(
        ["weather", "\tsports", "arts/culture", "", None], "other"
    )
    cases = {
        "sports": "sports",
        " BUSINESS ": "business",
        "Other": "other",
        **unknown_cases,
    }
    assert_maps(spark, fields.normalized_category, cases)


def test_is_uuid_requires_full_match(spark):
    cases = {
        make_uuid(1): True,
        make_uuid(1).upper(): True,
        make_uuid(1) + "\n": False,
        "123": False,
        "": False,
    }
    assert_maps(spark, fields.is_uuid, cases)


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ["ab", "c"],
        ["a", "bc"],
        ["abc", ""],
        ["abc", None],
        [None, "abc"],
        ["-", "abc"],
    ]
    digests = apply_column_function(
        spark,
        lambda pair: fields.fingerprint(pair[0], pair[1]),
        pairs * 2,
        STRING_ARRAY,
    )
    assert len(set(digests)) == len(pairs)
    assert digests[: len(pairs)] == digests[len(pairs) :]


def test_iso_timestamps_are_parsed_to_utc(spark):
    ten_am_utc = datetime(2024, 1, 1, 10, tzinfo=UTC)
    invalid_inputs = [
        "2024",
        "2024-02-30",
        "2024-01-01T25:00:00",
        "now",
        "01/02/2024",
        "",
        None,
    ]
    cases = {
        "2024-01-01T10:00:00": ten_am_utc,
        "2024-01-01T10:00": ten_am_utc,
        "2024-01-01T10:00:00Z": ten_am_utc,
        "2024-01-01T12:00+02:00": ten_am_utc,
        "2024-01-01T05:00:00-0500": ten_am_utc,
        "2024-01-01T12:00:00.123456+02:00": ten_am_utc.replace(microsecond=123456),
        "2024-01-01": ten_am_utc.replace(hour=0),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, times.parse_iso, cases)


def test_iso_text_omits_zero_fractional_seconds(spark):
    timestamps = [
        NOW,
        days_before_now(microseconds=880_000),
        datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
    ]
    assert_maps(
        spark, times.iso_text, {ts: ts.isoformat() for ts in timestamps}, TIMESTAMP
    )


def test_days_start_at_midnight_utc(spark):
    cases = {
        NOW: date(2024, 1, 31),
        days_before_now(microseconds=1): date(2024, 1, 30),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
        None: None,
    }
    assert_maps(spark, times.utc_day, cases, TIMESTAMP)


def test_words_are_unicode_letter_sequences(spark):
    cases = {
        "It's 5 o'clock, ÉTÉ!": ["it", "s", "o", "clock", "été"],
        "Новый год": ["новый", "год"],
        "éte": ["e", "te"],
        "İzmir": ["i̇zmir"],
        "42": [],
        None: None,
    }
    assert_maps(spark, text.words, cases)


def test_entities_are_capitalized_word_sequences(spark):
    cases = {
        "Ana Bel met Иван Орлов and Ana Bel.": ["Ana Bel", "Иван Орлов"],
        "the McAdam Road Trust": ["Adam Road Trust"],
        "Ana\tBel, Ana Bel, Ana  Bel, ANA BEL": [],
        "Aa " * 20_000: [("Aa " * 20_000).strip()],
        None: [],
    }
    assert_maps(spark, text.entities, cases)


def test_reading_ease_is_null_without_words_or_sentences(spark):
    scores = apply_column_function(
        spark,
        lambda text_col: text.flesch_reading_ease(**text.readability_counts(text_col)),
        ["The cat sat. Really?!", "no end", "...", "", None],
    )
    assert scores == [
        pytest.approx(206.835 - 1.015 * 4 / 2 - 84.6 * 5 / 4),
        None,
        None,
        None,
        None,
    ]


def test_floor_division_rounds_negative_numbers_down(spark):
    quotients = spark.range(-4, 4).select(times.floor_div(F.col("id"), 3)).collect()
    assert [row[0] for row in quotients] == [number // 3 for number in range(-4, 4)]
