"""Test record parsing and article serialization. The malformed records are synthetic."""

import json
from datetime import UTC, datetime

from tests.builders import (
    NOW,
    days_before_now,
    article,
    row_multiset,
    collect_dicts,
    create_df,
    collect_map,
    make_raw_record,
    record,
)
from wirehouse.jobs.intake import route_records
from wirehouse.operators import ages, quality
from wirehouse.operators.parsing import (
    decode_envelope,
    may_be_published_between,
    parse_records,
    to_messages,
)
from wirehouse.schemas import HOT_ARTICLE, PAYLOAD, RECORD, REQUIRED_FIELDS
from wirehouse.sources.topics import FolderTopic

TEN_AM_UTC = datetime(2024, 1, 1, 10, tzinfo=UTC)

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{bad",
    b"null",
    b'"text"',
    b"\xff\xfe",
    b'[{"id":"7"},{"id":"8"}]',
    b'[{"id":"7"}]',
    b'{"id":"7","title":"cut o',
    b'{"id":"7"} trailing',
    b'{"id":"7"},{"id":"8"}',
    b"{'id':'7'}",
    b'{"id":"x"}],"z":[1',
    b'{"id":"x"}],"closed":true} junk',
    b'{"id":"x"},{"id":"y"}]} junk',
    b'{"id":"x"},{"id":[1',
    b'1],"items":[{"id":"x"}',
    b'{"id":"x"},{"id":1.5}',
    b'{"id":"x",1.5:2}',
    b'{"id":01.5}',
    b'{"id":1.,"url":1.5}',
    b'{"id":1.5e,"url":1.5}',
]
EXPECTED_FIELDS_BY_PAYLOAD = {
    b'{"id":"1","published":"2024-01-01T10:00:00","tags":[ "x", "y" ],"extra":1}': {
        "id": "1",
        "published": TEN_AM_UTC,
        "tags": '["x","y"]',
    },
    b'{"id":5,"published":"not a date","title":" t "}': {"id": "5", "title": " t "},
    b'{"published":"2024-01-01T12:00:00.123456+02:00"}': {
        "published": TEN_AM_UTC.replace(microsecond=123456)
    },
    b'{"published":1704103200,"processing_timestamp":"1704103200"}': {
        "published": TEN_AM_UTC
    },
    b'{"published":1704103200.5,"processing_timestamp":true,"id":"f"}': {"id": "f"},
    b'{"published":99999999999999999999,"id":"huge"}': {"id": "huge"},
    b'{"published":"2024-01-01","author":null}': {
        "published": TEN_AM_UTC.replace(hour=0)
    },
    b'{"title":{"n": 1},"language":false}': {"title": '{"n":1}', "language": "false"},
    b'{"id":"first","id":"last","url":"u","url":null}': {"id": "last"},
    b'{"title":"caf\xe9 \\u00e9\\n"}': {"title": "caf� é\n"},
    b'{"id":12345678901234567890.5,"url": -1e999 ,"tags":[1.50, {"n":2E-7}, 3]}': {
        "id": "12345678901234567890.5",
        "url": "-1e999",
        "tags": '[1.50,{"n":2E-7},3]',
    },
    b'{"title":"\\":1.50, [2.50]\\\\","id":0.10}': {
        "title": '":1.50, [2.50]\\',
        "id": "0.10",
    },
    b'{"ID":"8"}': {},
    b"{}": {},
    **{value: {} for value in NON_OBJECT_PAYLOADS},
}


def topic(spark, values):
    return create_df(
        spark,
        (make_raw_record(offset, value) for offset, value in enumerate(values)),
        RECORD,
    )


def test_parse_records_returns_one_row_per_record_with_parseable_fields(spark):
    rows = collect_dicts(
        parse_records(topic(spark, EXPECTED_FIELDS_BY_PAYLOAD)).orderBy("offset_no")
    )
    parsed = {
        row["value"]: {
            name: row[name] for name in PAYLOAD.names if row[name] is not None
        }
        for row in rows
    }
    assert parsed == EXPECTED_FIELDS_BY_PAYLOAD
    assert [row["key"] for row in rows] == ["feed"] * len(EXPECTED_FIELDS_BY_PAYLOAD)


def test_decode_envelope_replaces_invalid_utf8(spark):
    records_df = create_df(
        spark,
        [make_raw_record(0, b"a\xffb", key=b"\xc3"), make_raw_record(1, None)],
        RECORD,
    )
    assert row_multiset(decode_envelope(records_df), "key", "value") == {
        ("�", "a�b"): 1,
        ("feed", None): 1,
    }


def test_records_are_routed_idempotently_to_valid_or_quarantine_table(spark, stores):
    records = [
        record(0, article("fine", title="")),
        make_raw_record(1, None),
        make_raw_record(2, b""),
        make_raw_record(3, b"[1]"),
        record(4, article("a", published="soon", url=None)),
        record(5, article("b", published=None)),
        make_raw_record(6, b"{}"),
    ]
    valid_table = stores.valid_articles.create()
    quarantine_table = stores.quarantine.create()
    for _attempt in range(2):
        route_records(valid_table, quarantine_table, create_df(spark, records, RECORD))
    assert row_multiset(valid_table.read()) == row_multiset([article("fine", title="")])
    assert row_multiset(quarantine_table.read(), "offset_no", "value") == row_multiset(
        records[1:], "offset_no", "value"
    )
    assert set(
        row_multiset(quarantine_table.read(), "offset_no", "reason", "missing_fields")
    ) == {
        (1, "empty_value", REQUIRED_FIELDS),
        (2, "empty_value", REQUIRED_FIELDS),
        (3, "not_an_object", REQUIRED_FIELDS),
        (4, "bad_published", ("url", "published")),
        (5, "missing_field", ("published",)),
        (6, "missing_field", REQUIRED_FIELDS),
    }


def test_published_messages_round_trip(spark, tmp_path):
    edge_case_article = article(
        "a",
        title='"q"\n\\ 😀',
        published=days_before_now(microseconds=1),
        tags=["x", "x", "a,b"],
    )
    sparse_article = article("b", key=None, category=None, processing_timestamp=None)
    hot_df = create_df(
        spark,
        [edge_case_article, sparse_article, article("invalid", url=None)],
        HOT_ARTICLE,
    )
    export_topic = FolderTopic(spark, str(tmp_path / "export"))
    for _attempt in range(2):
        export_topic.publish(to_messages(hot_df, NOW), NOW)

    sparse_with_defaults = sparse_article | {"tags": [], "processing_timestamp": NOW}
    assert row_multiset(
        quality.with_tag_list(parse_records(export_topic.read()))
    ) == row_multiset([edge_case_article, sparse_with_defaults] * 2)
    assert set(
        row_multiset(export_topic.read(), "partition_no", "offset_no").values()
    ) == {1}
    payload = json.loads(collect_map(to_messages(hot_df, NOW), "key", "value")[None])
    assert list(payload) == PAYLOAD.names
    assert payload["processing_timestamp"] == "2024-01-31T00:00:00+00:00"


def test_prefilter_excludes_out_of_range_records_without_parsing(spark):
    in_range = [
        b'"2024-01-01"',
        b'"2024-01-01T23:59:59.999999Z"',
        b'"2023-12-31T23:30-01"',
        b'"2024-01-02T00:30:00.5+01:00"',
        rb'"2024-01-0\u0031T10:00:00"',
        rb'"2024-01-02T00:30:00\u002B01:00"',
        b"\n1704103200",
    ]
    out_of_range = [
        b'"2023-12-31T23:59:59Z"',
        b'"2024-01-02"',
        b'"2024-01-05T00:30+01:00"',
        b"null",
    ]
    values = (
        b'{"title": "\xff", "published" :%s}' % timestamp
        for timestamp in in_range + out_of_range
    )
    records_df = create_df(
        spark,
        (make_raw_record(*offset_and_value) for offset_and_value in enumerate(values)),
        RECORD,
    )
    day_bounds = datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 2, tzinfo=UTC)
    matching_offsets = row_multiset(
        parse_records(records_df).filter(ages.published_between(*day_bounds)),
        "offset_no",
    )
    assert matching_offsets == {(offset,): 1 for offset in range(len(in_range))}
    assert (
        row_multiset(
            records_df.filter(may_be_published_between(*day_bounds)), "offset_no"
        )
        == matching_offsets
    )
