"""Pack documents into training sequences that need no padding and never cross document boundaries.

Each document is split into full-length sequences, and the remainder by binary decomposition: 4,109
tokens become 4,096 + 8 + 4 + 1. Equal-length sequences form a bucket, from which a trainer samples
batches with a constant token count. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from starloom.llm.batches import Batches, sizes_to_offsets, map_batches, unflatten
from starloom.llm.documents import select_texts
from starloom.llm.ordering import sort_globally, with_partition_offset
from starloom.llm.tokens import DocumentEncoder
from starloom.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, place long, ids binary"
)


def pack(
    documents: DataFrame, encoder: DocumentEncoder, max_length: int = 4096
) -> DataFrame:
    """Tokenize the documents and return one row per training sequence.

    The columns are `sequence_id`, `length`, `ids`, `doc_id`, `start` (the token offset within the
    document) and `doc_tokens` (the document's token count). Sequence ids are consecutive, ordered
    by length, `doc_id` and `start`, so each bucket is a contiguous id range. A null or empty text
    yields one sequence containing only the EOS token. Rows with a null or duplicate `doc_id` are
    each packed in full, and an empty input yields an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    sorted_df = sort_globally(select_texts(documents), ["doc_id"])
    chunks_df = map_batches(
        sorted_df, partial(_split_documents, encoder, max_length), _PIECE_SCHEMA
    )
    materialized_df = materialize(chunks_df.withColumn("part", spark_partition_id()))
    return with_partition_offset(
        materialized_df, ["length", "part"], lit(1)
    ).selectExpr(
        "part_start + place AS sequence_id",
        "length",
        "ids",
        "doc_id",
        "start",
        "doc_tokens",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new directory as Parquet, one `length=N` partition per bucket."""
    sorted_df = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_df.write.parquet(path, partitionBy="length", compression="zstd")


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, ordered by document, then longest first."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())


def _split_documents(
    encoder: DocumentEncoder, max_length: int, batches: Batches
) -> Iterator[list]:
    """Tokenize and chunk documents. `place` is a chunk's index within its partition and bucket."""
    bucket_sizes = Counter()
    for doc_ids, ids, doc_offsets in encoder.encode(batches):
        doc_lengths = np.diff(doc_offsets)
        doc_indices, lengths = decompose_lengths(doc_lengths, max_length)
        positions = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            positions[lengths == length] = bucket_sizes[length] + np.arange(count)
            bucket_sizes[length] += count
        chunk_offsets = sizes_to_offsets(lengths)
        starts = chunk_offsets[:-1] - doc_offsets[doc_indices]
        yield [
            doc_ids.take(doc_indices),
            doc_lengths[doc_indices],
            starts,
            lengths,
            positions,
            unflatten(ids, chunk_offsets),
        ]
