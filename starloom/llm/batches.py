"""Utilities for running Python functions over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.session import ship_package

Batches = Iterable[pa.RecordBatch]

# Maps one partition's batches to output batches, each a list of columns in schema order.
PartitionFunction = Callable[[Batches], Iterable[list]]


def map_batches(df: DataFrame, func: PartitionFunction, schema_ddl: str) -> DataFrame:
    """Apply `func` to each partition and convert its output to the schema in `schema_ddl`."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for output in func(batches):
            yield pa.record_batch(output, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(chunk_offsets(sizes, max_bytes)):
            yield batch.slice(start, end - start)


def chunk_offsets(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Return offsets that split items into chunks of total size at most `limit`, plus one item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    return np.append(np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten(
    values: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a flat array and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def unflatten(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a contiguous array and value offsets."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
