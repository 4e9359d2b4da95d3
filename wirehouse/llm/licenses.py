"""Paragraph-level licence detection for documents.

A multinomial logistic regression over sparse word n-grams predicts a paragraph's licence family. It
is trained on augmented variants of known notices mixed with corpus text, with an `unknown` class
for other text. Probabilities are calibrated on held-out examples. A prediction is accepted only if
the paragraph also contains most of the n-grams of one of that family's notices.

Feature extraction and verification use built-in Spark SQL functions and the model uses Spark ML,
so no Python runs on the executors.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.arrays import let, array_or_empty, total
from wirehouse.llm.frames import create_literal_df, select_keyed_texts
from wirehouse.llm.license_notices import (
    NOTICE_PREFIXES,
    LICENSE_KEYWORD_PATTERN,
    NOTICES,
    UNKNOWN_LICENSE_NOTICES,
    ALL_RIGHTS_RESERVED,
)
from wirehouse.llm.training import sample_by_id
from wirehouse.scratch import materialize

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)

MAX_BACKGROUND_ROWS = 500
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

_VARIANTS_PER_NOTICE = 40
_BACKGROUND_CHARACTERS = 300
_HOLDOUT_INTERVAL = 5
# In about half of the variants, each word is dropped with probability 1 / this value.
_WORD_DROPOUT_INTERVAL = 12
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

# A paragraph ends at an empty line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


def _words(text: Column | str) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column) -> Column:
    """Return the distinct word unigrams, bigrams and trigrams."""

    def build_ngrams(tokens: Column, n: int) -> Column:
        joined = F.transform(
            tokens, lambda _, i: F.array_join(F.slice(tokens, i + 1, n), " ")
        )
        return F.slice(joined, 1, F.greatest(F.size(tokens) - n + 1, F.lit(0)))

    return F.array_distinct(
        let(words, lambda w: F.concat(w, build_ngrams(w, 2), build_ngrams(w, 3)))
    )


def _calibrated_softmax(
    temperature: Column | float, unknown_shift: Column | float
) -> Column:
    """Return the calibrated softmax of the `logits` column."""

    def exponentiate(logit: Column, label: Column) -> Column:
        shift = F.when(label == 0, unknown_shift).otherwise(0)
        return F.exp((logit - F.array_max("logits")) / temperature + shift)

    def normalize(values: Column) -> Column:
        return let(
            total(values, "double"),
            lambda denom: F.transform(values, lambda x: x / denom),
        )

    return let(F.transform("logits", exponentiate), normalize)


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier with its calibration parameters and each family's notice n-grams."""

    vectorizer: CountVectorizerModel
    regression: LogisticRegressionModel
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, df: DataFrame) -> DataFrame:
        """Score the `ngrams` column and add `logits`, with one value per entry in `FAMILIES`."""
        scored = self.regression.transform(self.vectorizer.transform(df))
        return scored.select(
            *df.columns, vector_to_array(F.col("rawPrediction")).alias("logits")
        )

    def classify(
        self, paragraphs: DataFrame, min_probability: float, min_similarity: float
    ) -> DataFrame:
        """Classify each `paragraph`, adding `family`, `probability` and `similarity` columns.

        `similarity` is the highest fraction of a notice's n-grams found in the paragraph, over the
        predicted family's notices. The family is `unknown` if either score is below its threshold.
        """
        containment = F.transform(
            "templates",
            lambda notice: F.size(F.array_intersect("ngrams", notice)) / F.size(notice),
        )
        predicted = F.lit(list(FAMILIES))[F.col("label")]
        is_confirmed = (F.col("probability") >= min_probability) & (
            F.col("similarity") >= min_similarity
        )
        return (
            self.logits(paragraphs.withColumn("ngrams", _ngrams(_words("paragraph"))))
            .withColumn(
                "chances", _calibrated_softmax(self.temperature, self.unknown_shift)
            )
            .withColumn("probability", F.array_max("chances"))
            .withColumn("label", F.array_position("chances", F.col("probability")) - 1)
            .join(F.broadcast(self.templates), "label", "left")
            .withColumn("similarity", F.coalesce(F.array_max(containment), F.lit(0.0)))
            .withColumn("family", F.when(is_confirmed, predicted).otherwise(UNKNOWN))
            .select(*paragraphs.columns, "family", "probability", "similarity")
        )


def _sample_background_texts(
    docs: DataFrame, id_column: str, text_column: str, max_rows: int
) -> list[str]:
    """Return the empty string plus up to `max_rows` corpus snippets with no licence keywords."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sampled = texts.join(
        F.broadcast(sample_by_id(texts.select("id"), max_rows)), "id", "left_semi"
    )
    snippets = sampled.select(
        F.substring("text", 1, _BACKGROUND_CHARACTERS).alias("bit")
    )
    background = (
        snippets.filter(~F.lower("bit").rlike(LICENSE_KEYWORD_PATTERN))
        .orderBy("bit")
        .limit(max_rows)
    )
    return ["", *(row.bit for row in background.collect())]


def _build_training_examples(notices: DataFrame, background: list[str]) -> DataFrame:
    """Generate variants of each notice using prefixes, background text and word dropout."""

    def hash_bucket(salt: str, num_buckets: int, *keys: Column) -> Column:
        return F.pmod(
            F.xxhash64("wording", "variant", F.lit(salt), *keys), F.lit(num_buckets)
        )

    snippet_rows = [{"no": i, "bit": snippet} for i, snippet in enumerate(background)]
    snippets = create_literal_df(
        notices.sparkSession, snippet_rows, "no long, bit string"
    )
    is_held_out = F.col("variant") % _HOLDOUT_INTERVAL == 0
    is_reserved = F.col("label") == FAMILIES.index(ALL_RIGHTS_RESERVED)
    prefix = F.lit(list(NOTICE_PREFIXES))[hash_bucket("lead-in", len(NOTICE_PREFIXES))]
    # "All rights reserved" alone is its own family, but an accompanying grant takes precedence.
    prefix = F.when(
        ~is_reserved & ((F.col("label") > 0) | ~prefix.contains("reserved")), prefix
    )
    skip_dropout = (hash_bucket("whole", 2) == 0) | (
        F.size(_words("wording")) < _WORD_DROPOUT_INTERVAL
    )
    tokens = F.filter(
        _words("wording"),
        lambda _, i: skip_dropout
        | (hash_bucket("drop", _WORD_DROPOUT_INTERVAL, i) > 0),
    )
    text = F.concat_ws(
        " ", F.when(hash_bucket("among", 2) == 0, F.col("bit")), prefix, tokens
    )
    return (
        notices.withColumn(
            "variant", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS_PER_NOTICE)))
        )
        .join(F.broadcast(snippets), hash_bucket("bit", len(background)) == F.col("no"))
        .select(
            "label",
            _ngrams(_words(text)).alias("ngrams"),
            is_held_out.alias("held_out"),
        )
    )


def _fit_calibration(logits: DataFrame) -> tuple[float, float]:
    """Grid-search for the temperature and unknown-class shift that minimize log loss."""
    grid = F.lit([list(pair) for pair in product(_TEMPERATURES, _UNKNOWN_SHIFTS)])
    probabilities = _calibrated_softmax(F.col("setting")[0], F.col("setting")[1])
    loss = F.round(F.sum(-F.log(probabilities[F.col("label")] + 1e-12)), 6)
    grid_logits = logits.withColumn("setting", F.explode(grid))
    losses = grid_logits.groupBy("setting").agg(loss.alias("loss"))
    return tuple(losses.orderBy("loss", "setting").first().setting)


def fit_license_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_background_rows: int = MAX_BACKGROUND_ROWS,
) -> LicenseModel:
    """Train on the known notices, with up to `max_background_rows` of `docs` as background text."""
    texts = {UNKNOWN: ("", *UNKNOWN_LICENSE_NOTICES), **NOTICES}
    rows = [
        {"label": FAMILIES.index(name), "wording": t}
        for name in texts
        for t in texts[name]
    ]
    notices = create_literal_df(docs.sparkSession, rows, "label int, wording string")
    notice_ngrams = notices.select("label", _ngrams(_words("wording")).alias("ngrams"))
    vocabulary = sorted(
        {ngram for row in notice_ngrams.collect() for ngram in row.ngrams}
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    by_family = notice_ngrams.filter(F.col("label") > 0).groupBy("label")
    templates = by_family.agg(F.collect_list("ngrams").alias("templates"))

    background = _sample_background_texts(
        docs, id_column, text_column, max_background_rows
    )
    examples = materialize(_build_training_examples(notices, background))
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    regression = estimator.fit(
        vectorizer.transform(examples.filter(~F.col("held_out")))
    )
    held_out = LicenseModel(vectorizer, regression, templates).logits(
        examples.filter("held_out")
    )
    return LicenseModel(vectorizer, regression, templates, *_fit_calibration(held_out))


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one classified row per paragraph that mentions licences or rights.

    Rows are identified by `key` (see `row_key`), `doc_id` and the zero-based `paragraph_no`.
    """
    exploded = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph_no", "paragraph"
    )
    paragraphs = (
        select_keyed_texts(docs, id_column, text_column)
        .filter(F.lower("text").rlike(LICENSE_KEYWORD_PATTERN))
        .select("key", "doc_id", exploded)
        .filter(F.lower("paragraph").rlike(LICENSE_KEYWORD_PATTERN))
    )
    return model.classify(paragraphs, min_probability, min_similarity)


def license_report(
    docs: DataFrame,
    notices: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `license`, `probability`, `similarity` and `licenses` per row of `docs`.

    `licenses` lists all confirmed families, sorted by name. `license` is the most probable one,
    with ties broken by name, and any licence grant takes precedence over "all rights reserved". It
    is `unknown` if the text mentions licences but none is confirmed, and null if the text mentions
    none (including null or empty text).
    """
    family = F.col("family")
    priority = (
        F.when(family == UNKNOWN, 2).when(family == ALL_RIGHTS_RESERVED, 1).otherwise(0)
    )
    sort_key = F.struct(
        priority, -F.col("probability"), "family", "probability", "similarity"
    )
    summary = notices.groupBy("key").agg(
        F.min(sort_key).alias("best"),
        F.sort_array(F.collect_set(F.nullif(family, F.lit(UNKNOWN)))).alias("licenses"),
    )
    keyed_docs = select_keyed_texts(docs, id_column, text_column)
    return keyed_docs.join(materialize(summary), "key", "left").select(
        "doc_id",
        F.col("best.family").alias("license"),
        "best.probability",
        "best.similarity",
        array_or_empty("licenses").alias("licenses"),
    )
