"""Tests for PII detection and masking. All addresses, numbers and codes are synthetic."""

import random
import re

from tests.builders import row_multiset, collect_dicts, create_df
from tests.llm.corpora import CONFLICTING_COLUMNS, create_documents_df
from wirehouse.llm import personal_data
from wirehouse.schemas import STRING, struct

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def spans_by_text(spark, texts: list[str | None], by_rule: bool, **options) -> dict:
    docs = create_documents_df(spark, enumerate(texts))
    annotated_df = personal_data.with_spans(
        docs, personal_data.find_personal_data(docs, **options), "found"
    )
    return {
        row["text"]: {
            (s["kind"], s["start"], s["end"])
            for s in row["found"]
            if s["by_rule"] == by_rule
        }
        for row in collect_dicts(annotated_df)
    }


def detect_with_model(spark, texts: list[str], **options) -> dict[str, str]:
    spans = spans_by_text(spark, texts, by_rule=False, **options)
    return {text[start:end]: kind for text in texts for kind, start, end in spans[text]}


def test_rule_based_detection_matches_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "4111 1111-1111 1111",
        "4111111111111112",
        "1.2.3.4",
        "0255.",
        "256",
    ]
    fragments += ["+1 (555) 010-9999", "+4", "é", "😀", *" .-@\n", "  ", "x"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(500)]
    texts += [None, "", "é a@b.c, " * 127, "a@b.c " * 128, "😀 1.2.3.4 x" * 3_000]
    assert spans_by_text(spark, texts, by_rule=True) == {
        text: set(plain_spans(text)) for text in texts
    }


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    prefixes = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "a." * 100_000,
        "+1(" * 60_000,
    ]
    texts = [f"{prefix}, a@b.c" for prefix in prefixes]
    spans = spans_by_text(spark, texts, by_rule=True)
    assert all(spans[text] == {("email", len(text) - 5, len(text))} for text in texts)


def test_bootstrapping_finds_unseen_identifiers_from_seed_contexts(spark):
    local_numbers = [f"555-010-{number:04}" for number in range(12)]
    texts = [f"Please call me at +1 555 020 {number:04}" for number in range(60)]
    texts += [
        f"{prefix} {number}"
        for number in local_numbers
        for prefix in ("Call me at", "Hotline:")
    ]
    texts += [
        "Hotline: 030/1234567",
        "Call me at 4111111111111112",
        "It costs 1234567 in 2024.",
    ]
    assert detect_with_model(spark, texts, iterations=1) == dict.fromkeys(
        local_numbers, "phone"
    )
    assert detect_with_model(spark, texts) == dict.fromkeys(
        [*local_numbers, "030/1234567"], "phone"
    )


def test_ignores_contexts_dominated_by_duplicates_or_non_seed_values(spark):
    texts = ["dial +1 555 020 0000"] * 50 + ["dial 7654321"]
    texts += [f"see +1 555 030 {n:04}" for n in range(10)] + [
        f"see 9000{n:04}" for n in range(50)
    ]
    assert detect_with_model(spark, texts) == {}


def test_learns_new_pii_kind_from_custom_seeds(spark):
    codes = [f"KD{number:05}" for number in range(11)]
    seeds = create_df(
        spark,
        ({"value": c, "kind": "customer"} for c in codes[:10]),
        struct(value=STRING, kind=STRING),
    )
    texts = [
        *(f"Customer no. {code}" for code in codes),
        "Part no XY12345 is out of stock",
    ]
    detected = detect_with_model(
        spark, [*texts, *(f"Item no ZZ{n:05}" for n in range(40))], seeds=seeds
    )
    assert detected == dict.fromkeys(codes, "customer")


def test_masking_changes_only_detected_spans(spark):
    expected_by_text = {
        "😀 ana@mail.example, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "+4111111111111111@mail.example": "[EMAIL]",
        "a@b.c " * 300: "[EMAIL] " * 300,
        "\ufeffa@b.c\ufeff\ufffe": "\ufeff[EMAIL]\ufeff\ufffe",
        "Version 2.0 of 2024": "Version 2.0 of 2024",
        "": "",
        None: None,
    }
    docs = create_documents_df(
        spark, [(doc_id, text) for text in expected_by_text for doc_id in (1, 1, None)]
    )
    masked_df = personal_data.redact(docs, personal_data.find_personal_data(docs))
    assert masked_df.columns == docs.columns and row_multiset(
        masked_df, *CONFLICTING_COLUMNS
    ) == row_multiset(docs, *CONFLICTING_COLUMNS)
    assert row_multiset(masked_df, "text") == {
        (text,): 3 for text in expected_by_text.values()
    }
