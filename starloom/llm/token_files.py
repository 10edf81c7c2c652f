"""Read and write a tokenised corpus, range-coded to about a quarter of its 32-bit size.

The corpus is a directory of Parquet files, sorted by ascending `doc_id` across files in name order.
Each row is a frame: a sequence of complete documents, indexed by their ids and lengths, with their
token ids split into checksummed `range_coder` blocks. Frames can be decoded independently, and a
document's offset in the corpus can be computed from the indexes alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from starloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    map_batches,
    chunk_offsets,
    unflatten,
)
from starloom.llm.documents import select_texts
from starloom.llm.ordering import sort_globally, with_partition_offset
from starloom.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from starloom.llm.tokens import DocumentEncoder

FRAME_IDS = 128 * BLOCK_IDS

# Approximate number of blocks per vectorised coding batch, which bounds memory use per task.
_LANES = 2048
_ROW_GROUP_BYTES = 16 << 20

# `start` is the frame's token offset within its partition (`part`), which one task writes.
_FRAME_SCHEMA = "start long, size long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


class _Frame(NamedTuple):
    """Consecutive documents. `blocks` holds token id arrays before encoding and bytes after."""

    start: int
    size: int
    doc_ids: list[int | None]
    lengths: list[int]
    blocks: list


def write_tokens(documents: DataFrame, encoder: DocumentEncoder, path: str) -> None:
    """Tokenise each document's full text and write the token ids to a new directory.

    A null or empty text yields only the end token. Rows with a null `doc_id` sort first, and rows
    with a duplicate `doc_id` are all written. Empty input produces an empty corpus.
    """
    sorted_df = sort_globally(select_texts(documents), ["doc_id"])
    frames = map_batches(
        sorted_df, partial(_encode_frames, encoder, FRAME_IDS), _FRAME_SCHEMA
    )
    writer = frames.withColumn("part", spark_partition_id()).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="none"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids` and global token offset (`start`).

    A corrupt block fails the job that reads it.
    """
    raw_df = spark.read.schema(f"{_FRAME_SCHEMA}, part int").parquet(path)
    offset_df = with_partition_offset(raw_df, ["part"], col("size"))
    frames = offset_df.withColumn("start", expr("part_start + start")).select(
        *_Frame._fields
    )
    return map_batches(frames, _decode_frames, "doc_id long, start long, ids binary")


def _encode_frames(
    encoder: DocumentEncoder, frame_ids: int, batches: Batches
) -> Iterator[list]:
    for group in _batch_frames(_build_frames(encoder, frame_ids, batches)):
        encoded = iter(
            encode_blocks([block for frame in group for block in frame.blocks])
        )
        frames = [
            frame._replace(blocks=list(islice(encoded, len(frame.blocks))))
            for frame in group
        ]
        yield [list(column) for column in zip(*frames)]


def _build_frames(
    encoder: DocumentEncoder, frame_ids: int, batches: Batches
) -> Iterator[_Frame]:
    frame_offset = 0
    for doc_ids, token_ids, offsets in encoder.encode(batches):
        lengths = np.diff(offsets)
        for start, end in pairwise(chunk_offsets(lengths, frame_ids)):
            frame_tokens = token_ids[offsets[start] : offsets[end]]
            index = doc_ids[start:end].to_pylist(), lengths[start:end].tolist()
            blocks = np.split(
                frame_tokens, range(BLOCK_IDS, len(frame_tokens), BLOCK_IDS)
            )
            yield _Frame(frame_offset, len(frame_tokens), *index, blocks)
            frame_offset += len(frame_tokens)


def _decode_frames(batches: Batches) -> Iterator[list]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for group in _batch_frames(_Frame(**row) for row in rows):
        decoded = iter(
            decode_blocks([block for frame in group for block in frame.blocks])
        )
        for frame in group:
            token_ids = np.concatenate(list(islice(decoded, len(frame.blocks))))
            offsets = sizes_to_offsets(frame.lengths)
            if not len(token_ids) == offsets[-1] == frame.size:
                raise CorruptBlockError("a frame's blocks do not match its index")
            doc_ids = pa.array(frame.doc_ids, pa.int64())
            yield [doc_ids, frame.start + offsets[:-1], unflatten(token_ids, offsets)]


def _batch_frames(frames: Iterable[_Frame]) -> Iterator[list[_Frame]]:
    group, block_count = [], 0
    for frame in frames:
        group.append(frame)
        block_count += len(frame.blocks)
        if block_count >= _LANES:
            yield group
            group, block_count = [], 0
    if group:
        yield group
