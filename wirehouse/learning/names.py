"""Named entity recognition with a language model trained on the articles themselves.

Training is self-supervised: a word capitalized mid-sentence is labelled as a name. From these
labels the model counts, case-insensitively, how often each unigram and bigram is a name, and how
often a word starts, ends or precedes one. It can then detect names where case is uninformative: at
the start of a sentence, in lowercase and in all caps. It also detects single-word names and splits
adjacent names. The approach is based on statistical truecasing (Lita et al., 2003). In languages
that capitalize all nouns, common nouns are also treated as names.

Human-annotated texts are counted the same way, using the annotations instead of capitalization.
This lets the model learn names that are never capitalized.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wirehouse.functions.arrays import let, names_where
from wirehouse.functions.text import extract_matches
from wirehouse.learning import casing
from wirehouse.operators.dictionary import TermDictionary
from wirehouse.schemas import LONG, STRING, struct
from wirehouse.scratch import materialize

# Matches a word, including its combining marks.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"

_USAGE_SCHEMA = struct(term=STRING, **dict.fromkeys(casing.USAGE_TYPES, LONG))

# Spark sizes tasks for I/O, but tokenizing the same bytes takes many times longer.
_TEXT_BYTES_PER_TASK = 16 << 20


def _surface_forms(text: Column) -> Column:
    return F.array_join(extract_matches(text, _WORD_PATTERN), " ")


def _normalize_terms(text: Column) -> Column:
    return F.replace(F.lower(_surface_forms(text)), F.lit("ß"), F.lit("ss"))


def _tokenize(text: Column, names: Column | None = None) -> Column:
    """Build the input struct for `casing`, including the terms of any annotated `names`.

    Each field is computed from the whole string, because Spark interprets higher-order array
    functions element by element, which is many times slower.
    """
    annotated_terms = (
        F.lit(None).cast(STRING)
        if names is None
        else _normalize_terms(F.array_join(names, " "))
    )
    return F.struct(
        _surface_forms(text).alias("written"),
        _normalize_terms(text).alias("terms"),
        F.regexp_replace(text, _WORD_PATTERN, casing.WORD_MARKER).alias("shape"),
        (text.rlike(r"\p{Lu}") & text.rlike(r"(?<![\p{L}\p{M}])\p{Ll}")).alias(
            "is_cased"
        ),
        annotated_terms.alias("marked"),
    )


def _unigrams_and_bigrams(text: Column) -> Column:
    def make_bigram(first: Column, second: Column) -> Column:
        return F.concat_ws(" ", first, second)

    def append_bigrams(terms: Column) -> Column:
        return F.concat(
            terms,
            F.zip_with(terms, F.slice(terms, 2, F.array_size(terms)), make_bigram),
        )

    return let(F.split(_normalize_terms(text), " "), append_bigrams)


def _estimate_num_tasks(df: DataFrame, text: str) -> int:
    """Return a task count that uses every core and bounds the bytes of column `text` per task."""
    total_bytes = df.agg(F.zeroifnull(F.sum(F.octet_length(text)))).first()[0]
    return max(
        total_bytes // _TEXT_BYTES_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class NameModel:
    """A name recognizer based on unigram and bigram name counts and unigram non-name counts."""

    counts: TermDictionary
    plain_total: int
    usual_lead: float

    @classmethod
    def train(
        cls, articles: DataFrame, text: Column, annotations: DataFrame | None = None
    ) -> Self:
        """Train on the deduplicated `text` of the articles.

        Each row of `annotations` has a `description` and its annotated `names` (null if skipped).
        """

        def smoothed_rate(usage: str, complement: str) -> Column:
            return (
                (F.sum(usage) + 0.5) / (F.sum(usage) + F.sum(complement) + 1)
            ).alias(usage)

        term_stats = F.struct(
            F.sum("named").alias("named"),
            F.sum("plain").alias("plain"),
            smoothed_rate("opens", "continues"),
            smoothed_rate("closes", "goes_on"),
            F.sum("leads").alias("leads"),
            F.sum("followed").alias("followed"),
        )
        null_names = F.lit(None).cast(ArrayType(STRING))
        unannotated = articles.select(text.alias("text"), null_names.alias("names"))
        annotated = unannotated.limit(0)
        if annotations is not None:
            annotated = annotations.dropna(subset=["names"]).select(
                "description", "names"
            )
        texts = (
            unannotated.distinct()
            .union(annotated)
            .repartition(_estimate_num_tasks(unannotated.union(annotated), "text"))
        )
        texts = texts.select(_tokenize(F.col("text"), F.col("names")).alias("text"))
        partial_counts = texts.mapInArrow(casing.count_uses, _USAGE_SCHEMA)
        counts = materialize(
            partial_counts.groupBy("term").agg(term_stats.alias("value"))
        )
        sums = (
            F.zeroifnull(F.sum(f"value.{name}"))
            for name in ("plain", "leads", "followed")
        )
        plain_total, before_name, before_any = counts.agg(*sums).first()
        frequency = F.col("value.named") + F.col("value.plain")
        return cls(
            TermDictionary.of(counts, frequency),
            plain_total or 1,
            (before_name + 1) / (before_any + 2),
        )

    def with_names(self, articles: DataFrame, text: Column) -> DataFrame:
        """Add `names`: the distinct names in `text`, as written and in order of appearance."""
        find_names = partial(
            casing.find_names, plain_total=self.plain_total, usual_lead=self.usual_lead
        )
        predictions = self.counts.consult(
            articles,
            text,
            _unigrams_and_bigrams,
            _tokenize,
            find_names,
            "_names",
            ArrayType(STRING),
        )
        return predictions.select(
            *articles.columns, F.array_distinct("_names").alias("names")
        )


def accuracy_by_form(model: NameModel, annotations: DataFrame) -> DataFrame:
    """Compute precision and recall against the annotated `names` in each `description`.

    Returns a row for `any` name and for each form that a capitalization heuristic misses:
    `one word`, `lower case` and `all capitals`. Only exact matches count as correct.
    """

    def build_outcome(names: Column, annotated: bool, predicted: bool) -> Column:
        flags = F.lit(annotated).alias("is_marked"), F.lit(predicted).alias("is_found")
        return F.struct(names.alias("names"), *flags)

    eval_df = annotations.dropna(subset=["names"]).select(
        "description", F.col("names").alias("marked")
    )
    # Repartition because the annotations for one period are concentrated in a few files.
    eval_df = eval_df.repartition(_estimate_num_tasks(eval_df, "description"))
    name = F.col("name")
    forms = {
        "any": F.lit(True),
        "one word": ~name.contains(" "),
        "lower case": name == F.lower(name),
        "all capitals": name == F.upper(name),
    }
    # Use set operations, since searching both arrays for each name is quadratic in names per text.
    outcomes = F.array(
        build_outcome(
            F.array_intersect("marked", "names"), annotated=True, predicted=True
        ),
        build_outcome(
            F.array_except("marked", "names"), annotated=True, predicted=False
        ),
        build_outcome(
            F.array_except("names", "marked"), annotated=False, predicted=True
        ),
    )
    is_annotated = F.col("is_marked") & name.isNotNull()
    is_predicted = F.col("is_found")
    return (
        model.with_names(eval_df, F.col("description"))
        .select(F.inline(outcomes))
        .select("is_marked", "is_found", F.explode("names").alias("name"))
        .withColumn("form", F.explode(names_where(forms)))
        .groupBy("form")
        .agg(
            F.count_if(is_annotated).alias("marked_count"),
            F.count_if(is_predicted).alias("found_count"),
            F.try_divide(
                F.count_if(is_annotated & is_predicted), F.count_if(is_predicted)
            ).alias("precision"),
            F.try_divide(
                F.count_if(is_annotated & is_predicted), F.count_if(is_annotated)
            ).alias("recall"),
        )
    )
