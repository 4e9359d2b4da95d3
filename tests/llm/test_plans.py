"""Tests for the predefined corpus queries and the pipeline, using sample and empty corpora."""

from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import row_multiset, collect_dicts, collect_sorted, collect_map
from tests.compare import assert_matches_sql
from tests.llm.test_personal_data import REFERENCE_PATTERNS, plain_spans
from wirehouse.llm import plans
from wirehouse.scratch import materialize


@pytest.fixture(scope="module")
def empty_corpus(small_export, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(Path(small_export, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (plans.similar_documents, plans.SIMILAR_DOCUMENTS_SQL),
        (plans.nearest_vectors, plans.NEAREST_VECTORS_SQL),
    ],
    ids=["documents", "vectors"],
)
def test_query_matches_reference_sql(spark, small_export, query, statement):
    assert_matches_sql(query(spark, small_export), small_export, statement)


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(plans.toxicity_scores, "toxic", 1), (plans.quality_scores, "quality", 0)],
)
def test_minority_class_recall_and_precision_on_holdout(
    spark, large_export, query, label, rare
):
    holdout_df = query(spark, large_export).filter("held_out")
    confusion = row_multiset(
        holdout_df.join(plans.load(spark, large_export, "labels"), "doc_id"),
        label,
        "predicted",
    )
    assert confusion[rare, rare] >= 0.9 * (
        confusion[rare, rare] + confusion[rare, 1 - rare]
    )
    assert confusion[rare, rare] >= 0.9 * (
        confusion[rare, rare] + confusion[1 - rare, rare]
    )


def test_personal_data_report_lists_spans_and_counts_by_type(spark, small_export):
    texts = collect_map(plans.load(spark, small_export, "documents"), "doc_id", "text")
    report = collect_dicts(plans.personal_data_spans(spark, small_export))
    assert len(report) == len(texts)
    for row in report:
        spans = plain_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["base_sha256"], row["spans"]) == (
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
        assert all(
            row[f"n_{pii_type}"] == serialized.count(pii_type)
            for pii_type in REFERENCE_PATTERNS
        )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        plans.stated_licenses,
        plans.personal_data_spans,
        plans.quality_scores,
        plans.token_counts,
        plans.benchmark_leaks,
        plans.nearest_vectors,
        plans.main_texts,
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_applies_its_transformation(spark, small_export):
    docs_df = plans.load(spark, small_export, "documents").withColumn(
        "key", F.lit("mine")
    )
    docs_df = docs_df.withColumn("text", F.when(F.col("doc_id") != 3, F.col("text")))
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_export)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    original, non_toxic, deduped, decontaminated, masked = (
        collect_map(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    scores_df = plans.toxicity_scores(spark, small_export)
    toxic_ids = set(collect_sorted(scores_df.filter("predicted = 1"), "doc_id"))
    assert toxic_ids and original.keys() - non_toxic.keys() == toxic_ids - {3}
    assert non_toxic.items() < original.items()
    assert deduped.items() < non_toxic.items() and len(set(deduped.values())) == len(
        deduped
    )
    benchmark_items = [
        text.lower()
        for text in collect_sorted(plans.load(spark, small_export, "benchmark"), "text")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduped.items()
        if any(item in (text or "").lower() for item in benchmark_items)
    }
    assert (
        contaminated_ids and deduped.keys() - decontaminated.keys() == contaminated_ids
    )
    changed_ids = {
        doc_id for doc_id in decontaminated if masked[doc_id] != decontaminated[doc_id]
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, text in decontaminated.items() if plain_spans(text)
    }
    assert not any(map(plain_spans, masked.values())) and masked[3] is None
    assert stage_dfs[-2].filter("n_chars <> length(text)").isEmpty()
    assert set(collect_sorted(stage_dfs[-1], "doc_id")) == masked.keys()
