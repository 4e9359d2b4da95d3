"""Corpus pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory described in
`wirehouse.llm.plans`. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.llm import decontamination, jaccard_join, packing, personal_data, plans
from wirehouse.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text is scored as empty."""
    return docs.filter(
        plans.toxicity_model(spark, sf_dir).score("text") < plans.DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Texts with no words are all kept."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    leaks = decontamination.find_leaks(docs, plans.load(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and adjust `n_chars`. No rows are dropped, and rows without PII are unchanged."""
    adjusted_df = docs.withColumn(
        "n_chars", F.col("n_chars") - F.zeroifnull(F.length("text"))
    )
    masked_df = personal_data.redact(
        adjusted_df, personal_data.find_personal_data(docs)
    )
    return masked_df.withColumn(
        "n_chars", F.col("n_chars") + F.zeroifnull(F.length("text"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into sequences. Null or empty text yields one end-of-document token."""
    return packing.assign_sequence_ids(plans.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = plans.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
