"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each block's features come from the tags and names of its ancestors and from its own text. The CRF
is trained on a bounded sample of labelled pages. Spark then runs Viterbi decoding on every page.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from wirehouse.llm import crf, html_blocks, ragged
from wirehouse.llm.frames import map_texts, text_or_empty
from wirehouse.llm.page_layouts import Layout
from wirehouse.llm.training import sample_by_id
from wirehouse.schemas import INT, STRING_ARRAY, struct

MAX_SOURCE_PAGES = 200
LAYOUTS_PER_PAGE = 3
MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_BLOCKS = 150

_MAX_LINES_PER_LAYOUT = 20
_MAX_CACHED_SCORES = 50_000


class _ScoreCache(dict):
    """A cache of summed weights per feature group, since pages reuse the same few groups."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, features: frozenset[str] | tuple[str, ...]) -> float:
        if len(self) > _MAX_CACHED_SCORES:
            self.clear()
        self[features] = sum(self._weights.get(name, 0.0) for name in sorted(features))
        return self[features]


@dataclass(frozen=True)
class Extractor:
    """The weights of a trained CRF, in which label 1 marks main text."""

    weights: dict[str, float]
    transitions: list

    def main_text(self, html: Column | str) -> Column:
        """Extract the article's blocks in document order, one per line.

        The result is empty for null or empty pages and for pages without an article. See
        `html_blocks.parse` for how malformed markup is handled.
        """

        def make_extract_fn():
            score_cache = _ScoreCache(self.weights)
            return lambda pages: pa.array(
                [self._extract(p, score_cache) for p in pages.to_pylist()]
            )

        return map_texts(html, make_extract_fn, "string")

    def _extract(self, html: str, score_cache: _ScoreCache) -> str:
        blocks, elements = html_blocks.parse(html)
        block_features = html_blocks.extract_features(blocks, elements)
        block_scores = [
            score_cache[inherited] + score_cache[own]
            for inherited, own in block_features
        ]
        labels = crf.viterbi(block_scores, html_blocks.joints(blocks), self.transitions)
        return "\n".join(block.text for block in compress(blocks, labels))


def _generate_labelled_pages(
    html: str, num_layouts: int
) -> Iterator[tuple[str, list[str]]]:
    blocks, elements = html_blocks.parse(html)
    inherited_features = [
        inherited for inherited, _ in html_blocks.extract_features(blocks, elements)
    ]
    article_mask = (
        "hint:clutter" not in features
        and not features.isdisjoint(("in:article", "in:main"))
        for features in inherited_features
    )
    lines = [block.text for block in compress(blocks, article_mask)]
    if lines:
        yield html, lines
    source_lines = lines or [block.text for block in blocks if not block.linked]
    rng = Random(html)
    for _ in range(num_layouts if source_lines else 0):
        article = source_lines[: rng.randint(2, _MAX_LINES_PER_LAYOUT)]
        yield Layout(rng, source_lines).page(article), article


def label_by_markup(
    pages: DataFrame,
    id_column: str = "page_id",
    html_column: str = "html",
    max_pages: int = MAX_SOURCE_PAGES,
    layouts_per_page: int = LAYOUTS_PER_PAGE,
) -> DataFrame:
    """Generate training rows (`html`, `main_text`) from at most `max_pages` of an unlabelled crawl.

    Pages that use `<article>` or `<main>` are labelled from that markup. Each page's text is also
    rendered into `layouts_per_page` synthetic layouts, for which the labels are known.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch["html"].to_pylist():
                for html, lines in _generate_labelled_pages(page, layouts_per_page):
                    yield pa.record_batch(
                        {"html": [html], "main_text": ["\n".join(lines)]}
                    )

    html_df = pages.select(
        F.col(id_column).alias("id"), text_or_empty(html_column).alias("html")
    )
    sampled_ids = F.broadcast(
        sample_by_id(html_df.select("id"), max_pages).toDF("chosen")
    )
    sample = html_df.join(
        sampled_ids, F.col("id").eqNullSafe(F.col("chosen")), "left_semi"
    )
    return sample.mapInArrow(label_batches, "html string, main_text string")


def _build_training_sequence(html: str, main_text: str) -> dict:
    blocks, elements = html_blocks.parse(html)
    # Boilerplate may quote the article, so match the longest runs of identical lines first.
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], main_text.split("\n")
    )
    labels = [0] * len(blocks)
    for start, _, count in matcher.get_matching_blocks():
        labels[start : start + count] = [1] * count
    block_features = html_blocks.extract_features(blocks, elements)
    features = [sorted([*inherited, *own]) for inherited, own in block_features]
    return {
        "labels": labels,
        "joints": html_blocks.joints(blocks),
        "features": features,
    }


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> Extractor:
    """Train an extractor on rows of `html` and `main_text` (one article block per line).

    Training samples at most `max_pages` pages, skipping those with more than `max_blocks` blocks
    and rows with nulls. If no training pages remain, the extractor always returns empty text.
    """
    int_array_type = ArrayType(INT)
    sequence_schema = struct(
        labels=int_array_type, joints=int_array_type, features=ArrayType(STRING_ARRAY)
    )
    arrow_schema = to_arrow_schema(sequence_schema)

    def to_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_build_training_sequence(**page) for page in batch.to_pylist()],
                arrow_schema,
            )

    sample = (
        labelled_df.select("html", "main_text")
        .dropna()
        .mapInArrow(to_sequences, sequence_schema)
        .where(F.size("labels").between(1, max_blocks))
        .orderBy(F.xxhash64("labels", "joints", "features"))
        .limit(max_pages)
        .toArrow()
    )
    if not sample.num_rows:
        return Extractor({}, np.zeros((crf.NUM_BOUNDARY_TYPES, 2, 2)).tolist())
    labels, offsets = ragged.from_lists(sample["labels"].combine_chunks())
    boundary_types, _ = ragged.from_lists(sample["joints"].combine_chunks())
    block_features = sample["features"].combine_chunks().flatten()
    encoded_features = block_features.flatten().dictionary_encode()
    block_indices = block_features.value_parent_indices().to_numpy()
    feature_ids = encoded_features.indices.to_numpy().astype(int)
    sequences = crf.LabelledSequences(
        np.diff(offsets), labels, boundary_types, block_indices, feature_ids
    )
    weights, transitions = crf.fit(sequences, len(encoded_features.dictionary))
    weights_by_name = dict(
        zip(encoded_features.dictionary.to_pylist(), weights.tolist(), strict=True)
    )
    return Extractor(weights_by_name, transitions.tolist())
