"""Pack documents into training sequences using power-of-two decomposition.

Each document is split according to the binary representation of its token count, e.g. 8712 becomes
4096 + 4096 + 512 + 8. Each chunk is its own sequence, and chunks of equal length form a bucket from
which batches are sampled. No sequence needs padding or crosses a document boundary (Pouransari et
al., "Dataset Decomposition", 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirehouse.llm import ragged
from wirehouse.llm.frames import (
    iter_with_memory_release,
    text_or_empty,
    unique_column_name,
)
from wirehouse.llm.word_encoder import WordEncoder
from wirehouse.scratch import materialize

MAX_LENGTH = 4096

# Larger than the default, because each slice searches the encoder's entire word cache.
_SLICE_BYTES = 1_200_000
_PIECES_PER_SHARD = 1_000_000
_MIN_SHARDS, _MAX_SHARDS = 256, 16_384


def _split_into_powers_of_two(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, ordered by document, then longest first."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = token_counts[:, None] // powers
    counts[:, 1:] %= 2
    return ragged.segment_ids(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(token_counts)), counts.ravel()
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    max_length: int = MAX_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks without a shuffle.

    Each chunk has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and
    `ids` (token IDs as little-endian uint32). Null or empty text yields a single chunk containing
    `end_id`. Rows with null or duplicate IDs are processed like any other row.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_length}"
        )

    # Workers reuse broadcast values across tasks, so an encoder cached there is reused too.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = WordEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in iter_with_memory_release(batches):
            for row_slice in ragged.slice_bounds(batch["text"], _SLICE_BYTES):
                ids, offsets = tokenizer_bc.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                ids = np.insert(ids, offsets[1:], end_id)
                token_counts = np.diff(offsets) + 1
                doc_indices, lengths = _split_into_powers_of_two(
                    token_counts, max_length
                )
                chunk_offsets = ragged.lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": chunk_offsets[:-1]
                        - ragged.lengths_to_offsets(token_counts)[doc_indices],
                        "length": lengths,
                        "doc_tokens": token_counts[doc_indices],
                        "ids": ragged.to_binary(
                            ids.astype("<u4", copy=False), chunk_offsets
                        ),
                    }
                )

    texts = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence (always 0).

    IDs are consecutive from 0. Each length bucket gets a contiguous range, longest first, with its
    chunks in a deterministic pseudorandom order. Rows are numbered per shard, so large buckets do
    not cause skew. A bounded table of shard counts converts local row numbers to global IDs.
    """
    chunks = materialize(chunks)
    num_shards = min(max(_MIN_SHARDS, chunks.count() // _PIECES_PER_SHARD), _MAX_SHARDS)
    shard_column = unique_column_name(chunks, "shard")
    base_id_column = unique_column_name(chunks, "before")
    sharded = chunks.withColumn(
        shard_column, F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_shards))
    )
    base_id = F.sum("count").over(
        Window.orderBy(F.desc("length"), shard_column)
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", shard_column)
        .count()
        .select("length", shard_column, base_id.alias(base_id_column))
    )
    shard_window = Window.partitionBy("length", shard_column).orderBy(
        F.hash("doc_id"), "doc_id", "start"
    )
    sequence_columns = {
        "sequence_id": F.col(base_id_column) + F.row_number().over(shard_window) - 1,
        "offset": F.lit(0).cast("long"),
    }
    numbered = sharded.join(
        F.broadcast(shard_offsets), ["length", shard_column]
    ).withColumns(sequence_columns)
    return numbered.select(*dict.fromkeys([*chunks.columns, *sequence_columns]))


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write chunks as Parquet, partitioned by `length`. `path` must not already exist."""
    chunks.write.partitionBy("length").parquet(path)
