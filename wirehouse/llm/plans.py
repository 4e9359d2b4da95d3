"""Predefined queries that take `(spark, data_dir)` and run over a corpus directory.

The directory contains these Parquet tables:

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `quality`, `toxic`, for a subset of the documents
- `benchmark`: `item_id`, `text`
- `pages`: `page_id`, `url`, `html`
- `embeddings`: `vec_id`, `embedding`
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirehouse.llm import decontamination, licenses, packing, personal_data
from wirehouse.llm.frames import configure_arrow_batch_size
from wirehouse.llm.html_extraction import fit_extractor, label_by_markup
from wirehouse.llm.identifiers import RULES
from wirehouse.llm.jaccard_join import jaccard_classes
from wirehouse.llm.quality import fit_quality
from wirehouse.llm.token_counts import token_count
from wirehouse.llm.toxicity import ToxicityModel, fit_toxicity
from wirehouse.llm.training import fold
from wirehouse.llm.vector_search import quantize, top_inner_products
from wirehouse.llm.vocabularies import read_tokenizer
from wirehouse.sources.folders import repartition_for_parallelism

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning for parallelism if it has only a few small files."""
    configure_arrow_batch_size(spark)
    path = f"{data_dir}/{table_name}.parquet"
    return repartition_for_parallelism(spark.read.parquet(path), path)


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), held AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN held USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS size
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 90 * (a.size + b.size - shared.size)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_classes(
        load(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def _predict_held_out(docs: DataFrame, is_holdout: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _is_toxicity_holdout() -> Column:
    return fold("doc_id", 4) == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    labels = load(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    score = toxicity_model(spark, data_dir).score("text")
    return _predict_held_out(
        load(spark, data_dir, "documents"), _is_toxicity_holdout(), score
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. 20% are held out of training."""
    docs = load(spark, data_dir, "documents")
    is_holdout = fold("doc_id", 5) == 0
    model = fit_quality(docs, load(spark, data_dir, "labels").filter(~is_holdout))
    return _predict_held_out(docs, is_holdout, model.score("text"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families declared in each document."""
    docs = load(spark, data_dir, "documents")
    notices = licenses.find_notices(docs, licenses.fit_license_model(docs))
    return licenses.license_report(docs, notices)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        spans_by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in RULES))
        entries = F.transform(
            spans_by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = load(spark, data_dir, "documents")
    docs_with_spans = personal_data.with_spans(
        docs, personal_data.find_personal_data(docs), "spans"
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    num_tokens = token_count("text", read_tokenizer(COUNTING_TOKENIZER, tokenizer_dir))
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        load(spark, data_dir, "documents")
        .select("doc_id", num_bytes.alias("n_bytes"), num_tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs = load(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, load(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding, ranked by quantized inner product."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 64)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = load(spark, data_dir, "pages")
    text = fit_extractor(label_by_markup(pages)).main_text("html")
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into one chunk per sequence, with token `ids` and their checksum."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of power-of-two lengths and return the manifest."""
    chunks = token_pieces(load(spark, data_dir, "documents"), tokenizer_dir)
    return packing.assign_sequence_ids(chunks.drop("ids"))
