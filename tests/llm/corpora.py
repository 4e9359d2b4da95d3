"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df
from wirehouse.schemas import INT, LONG, STRING, struct

DOCUMENT_SCHEMA = struct(doc_id=LONG, text=STRING)
LABEL_SCHEMA = struct(doc_id=LONG, quality=INT, toxic=INT)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key id label size spans span_key hash start length score value shard family".split()

_SYLLABLES = "ba do fi gu ka le mi no pu ra se ti vo wu".split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (doc_id, text) pairs, with extra columns to expose name collisions."""
    docs = create_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        DOCUMENT_SCHEMA,
    )
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` random lowercase pseudo-words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
