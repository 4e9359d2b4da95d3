"""Tests for benchmark contamination detection. All questions are synthetic."""

import random
from collections import Counter

from tests.builders import row_multiset, collect_dicts, create_df, collect_sorted
from tests.llm.corpora import create_documents_df, random_text
from wirehouse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from wirehouse.schemas import LONG, STRING, struct

QUESTION_TEMPLATE = (
    "{} carries {} of flour to the old mill where {} waits, and {} then hands a quarter to {}. "
    "How much flour remains?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", "12 kg", "Tobin", "Mara", "Tobin")
SHORT_QUESTION = "Why do wet stones look darker?"


def create_benchmark_df(spark, texts):
    rows = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return create_df(spark, rows + rows[:1], struct(item_id=LONG, text=STRING))


def test_detects_copies_and_consistent_rewordings(spark):
    rng = random.Random(1)
    expected_by_text = {
        f"{random_text(rng, 100_000)} {ORIGINAL_QUESTION}": (0, False),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (0, False),
        ORIGINAL_QUESTION.title(): (0, False),
        QUESTION_TEMPLATE.format("Élise", "3.5 pounds", "Kato", "Élise", "Kato"): (
            0,
            True,
        ),
        QUESTION_TEMPLATE.format("Tobin", "seven ounces", "Mara", "Tobin", "Mara"): (
            0,
            True,
        ),
        f"So: {SHORT_QUESTION.lower()}": (1, False),
        QUESTION_TEMPLATE.format("Ana", "3 pounds", "Bo", "Cai", "Dov"): (None, False),
        QUESTION_TEMPLATE.format("Ana", "3 pounds", "Ana", "Ana", "Ana"): (None, False),
        "They took flour to the old mill where Tobin waits, and left.": (None, False),
        "Yes or no? Why do wet stones look so?": (None, False),
        "": (None, False),
        None: (None, False),
    }
    docs = create_documents_df(
        spark, [(doc_id, text) for text in expected_by_text for doc_id in (1, 1, None)]
    )
    leaks = find_leaks(
        docs,
        create_benchmark_df(
            spark, [ORIGINAL_QUESTION, SHORT_QUESTION, "Yes or no?", "", None]
        ),
    )
    report = contamination_report(docs, leaks)
    assert row_multiset(report, "item_id", "reworded") == Counter(
        3 * list(expected_by_text.values())
    )
    assert row_multiset(report, "contaminated", "n_items") == {
        (True, 1): 18,
        (False, 0): 18,
    }
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df, "text") == {
        (text,): 3 for text, (item_id, _) in expected_by_text.items() if item_id is None
    }


def test_detects_passage_at_any_offset_with_exact_match_length(spark, monkeypatch):
    monkeypatch.setattr("wirehouse.llm.decontamination._SEGMENT_WORDS", 3)
    rng = random.Random(2)
    item_words = [f"{word}x" for word in random_text(rng, 40).split()]
    cases = [
        (offset, start, size)
        for offset in range(7)
        for start in (0, 1, 2, 32)
        for size in (7, 8)
    ]
    texts = (
        " ".join([random_text(rng, offset), *item_words[start : start + size]])
        for offset, start, size in cases
    )
    docs = create_documents_df(spark, enumerate(texts))
    leaks = find_leaks(
        docs, create_benchmark_df(spark, [" ".join(item_words)]), min_matched_words=1
    )
    assert collect_sorted(leaks, "doc_id") == [
        doc_id for doc_id, case in enumerate(cases) if case[2] == 8
    ]
    assert {row["matched_words"] for row in collect_dicts(leaks)} == {8}


def test_detects_reworded_items_with_many_numbers_and_names(spark, monkeypatch):
    monkeypatch.setattr("wirehouse.llm.decontamination._SEGMENT_WORDS", 5)

    def format_numbers(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    arithmetic_template = "add {} subtract {} add {} subtract {}"
    items = [
        race_template.format("Tom", 5, 20, "Ann", 8, 30),
        arithmetic_template.format(*[format_numbers(1, 4)] * 4),
        f"Find the median of {format_numbers(1, 20)}",
    ]
    expected_by_text = {
        race_template.format("Tom", 6, 25, "Ann", 9, 40): (0, 17),
        f"{random_text(random.Random(3), 50)} {race_template.format('Bo', 1, 7, 'Cai', 2, 9)}": (
            0,
            17,
        ),
        arithmetic_template.format(*[format_numbers(50, 4)] * 4): (1, 20),
        f"so find the median of {format_numbers(50, 30)}": (2, 24),
        race_template.format("Bo", 6, 25, "Bo", 9, 40): (None, 0),
        "Bo runs 1 km in 7 minutes. Cai walks home.": (None, 0),
        f"a table of {format_numbers(100, 500)}": (None, 0),
    }
    docs = create_documents_df(spark, enumerate(expected_by_text))
    report = contamination_report(
        docs, find_leaks(docs, create_benchmark_df(spark, items))
    )
    expected = Counter(
        (doc_id, *match) for doc_id, match in enumerate(expected_by_text.values())
    )
    assert row_multiset(report, "doc_id", "item_id", "matched_words") == expected


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
        create_benchmark_df(spark, []),
    ).isEmpty()
