"""Tests for token counting and packing, using the tokenizers library as the reference."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_dicts, apply_column_function, collect_sorted
from tests.llm.corpora import create_documents_df, random_text
from wirehouse.llm import packing, word_encoder
from wirehouse.llm.plans import COUNTING_TOKENIZER, PACKING_TOKENIZER
from wirehouse.llm.token_counts import load_counter, token_count
from wirehouse.llm.vocabularies import read_tokenizer

FRAGMENTS = [
    *"' s t re ve m ll d S a aa 1 ½ . , ǅ ª é é ́ Σ İ 中 😀 \x00 \x1c".split(" "),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\x85",
        " ",
        " ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
    ],
]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    mixed_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(200)]
    long_texts = [
        random_text(rng, 9_000),
        random_text(rng, 9_000).replace(" ", ""),
        "a" * 50_001,
        " " * 9_000,
    ]
    return [None, "", " ", *mixed_texts, *long_texts]


@pytest.fixture(scope="module")
def counters():
    tokenizer_json = read_tokenizer(COUNTING_TOKENIZER)
    counter = load_counter(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    return (
        lambda texts: counter.count(pa.array(texts, pa.string())).to_pylist(),
        lambda texts: [
            len(encoding.ids) for encoding in reference.encode_batch_fast(texts)
        ],
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_token_counts_match_reference_for_any_batch(counters, texts):
    count_tokens, reference_count_tokens = counters
    assert count_tokens(texts) == reference_count_tokens(texts)


def test_token_counts_match_reference_across_unicode_blocks(counters):
    count_tokens, reference_count_tokens = counters
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x32400, 7),
    ]
    texts = [f"a{chr(code)}'s {chr(code)}1" for code in code_points]
    assert count_tokens(texts) == reference_count_tokens(texts)


def test_spark_token_count_matches_reference(spark, counters):
    texts = make_edge_case_texts()
    tokenizer_json = read_tokenizer(COUNTING_TOKENIZER)
    counts = apply_column_function(
        spark, lambda text: token_count(text, tokenizer_json), texts
    )
    assert counts == counters[1]([text or "" for text in texts])


def test_load_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_counter(read_tokenizer(PACKING_TOKENIZER))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_written_buckets_round_trip_every_document(spark, tmp_path, name):
    texts = make_edge_case_texts()
    tokenizer_json = read_tokenizer(name)
    chunks_df = packing.tokenize_and_split(
        create_documents_df(spark, enumerate(texts)).coalesce(2),
        tokenizer_json,
        end_id=2,
    )
    packing.write_buckets(
        packing.assign_sequence_ids(chunks_df), str(tmp_path / "packed")
    )
    written_chunks = collect_dicts(
        spark.read.parquet(str(tmp_path / "packed")).orderBy("sequence_id")
    )

    assert [chunk["sequence_id"] for chunk in written_chunks] == list(
        range(len(written_chunks))
    )
    lengths = [chunk["length"] for chunk in written_chunks]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) <= {
        1 << n for n in range(13)
    }
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(written_chunks, key=lambda chunk: chunk["start"]):
        chunks_by_doc[chunk["doc_id"]].append(chunk)
    reference = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in enumerate(texts):
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        token_ids = []
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk["start"], chunk["offset"]) == (len(token_ids), 0)
            assert chunk["doc_tokens"] == len(expected)
            token_ids += np.frombuffer(chunk["ids"], "<u4", chunk["length"]).tolist()
        assert token_ids == expected
        assert (
            len(chunks_by_doc[doc_id])
            == len(token_ids) // 4096 + (len(token_ids) % 4096).bit_count()
        )


def test_word_encoder_matches_reference_across_cache_evictions(monkeypatch):
    tokenizer_json = read_tokenizer(PACKING_TOKENIZER)
    rng = random.Random(2)
    encoder = word_encoder.WordEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED_BYTES", 10_000)
    assert encoder.goes_by_word
    latin_text = " ".join(
        f"{chr(code)} a{chr(code)}b, {chr(code) * 2}." for code in range(0x400)
    )
    for text in [
        *(random_text(rng, 300) for _ in range(10)),
        latin_text,
        *make_edge_case_texts()[1:],
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == reference.encode(text).ids
        )


def test_duplicate_rows_and_null_ids_get_unique_sequence_ids(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")]).coalesce(1)
    chunks_df = packing.tokenize_and_split(
        docs_df, read_tokenizer(PACKING_TOKENIZER), end_id=2
    )
    assert collect_sorted(packing.assign_sequence_ids(chunks_df), "sequence_id") == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="power of two"):
        packing.tokenize_and_split(docs_df, "{}", end_id=2, max_length=1000)
