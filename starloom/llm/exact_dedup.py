"""Exact deduplication using content-defined chunking.

A rolling hash splits each text into chunks of about 1 KB, so identical passages produce identical
chunks regardless of offset. Chunk fingerprints are counted first, since a unique fingerprint needs
no collision check. The remaining chunks are shuffled once and compared byte by byte within each
fingerprint, and colliding chunks are assigned variant numbers. A (fingerprint, variant) pair thus
uniquely identifies a chunk, and two texts are equal if and only if their chunk recipes (the ordered
lists of these pairs) are equal. Later stages shuffle only the recipes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starloom.functions.opaque import with_opaque_column
from starloom.llm.batches import (
    Batches,
    split_batches_by_bytes,
    flatten,
    map_batches,
    unflatten,
)
from starloom.llm.documents import deduplicate_documents, select_texts, text_or_empty
from starloom.operators.joins import skew_join
from starloom.operators.prefilter import packed_prefilter
from starloom.sources.scratch import materialize

MIN_CHUNK, MAX_CHUNK = 256, 8192

# Beyond the minimum chunk size, each position is a boundary with probability 1/1024.
_BOUNDARY_THRESHOLD = 1 << 22
_WINDOW_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B1
_BATCH_BYTES = 1 << 20


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared without normalization, and null is treated as empty. Exactly one row in each
    group of identical texts is marked `kept`: the one with the largest `doc_id` (nulls sort lowest),
    or a single copy if that row is duplicated. Empty input produces an empty result.
    """
    recipes = build_chunk_recipes(documents)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    members = skew_join(recipes, groups, "recipe").drop("recipe")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 0)
    return _explode_repeats(members).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents marked `kept` by `find_exact_duplicates`, preserving all columns."""
    keep_keys = (
        find_exact_duplicates(documents)
        .where("kept")
        .withColumnRenamed("text_sha256", "identity")
    )
    return deduplicate_documents(documents, sha2(text_or_empty(), 256), keep_keys)


def build_chunk_recipes(documents: DataFrame) -> DataFrame:
    """Compute `text_sha256`, `recipe` and row count (`repeats`) per distinct `doc_id` and text."""
    text = array_join(col("chunks").cast("array<string>"), "")
    chunked = split_into_chunks(documents)
    digest = sha2(text, 256)
    recipes = materialize(_recipes_without_variants(chunked, digest))
    # Materialize the small variants table so Spark knows its size and can broadcast it.
    variants = materialize(
        _rank_colliding_chunks(_find_collision_candidates(documents, recipes))
    )
    if variants.isEmpty():
        return recipes
    return materialize(_recipes_with_variants(chunked, digest, variants))


def split_into_chunks(documents: DataFrame) -> DataFrame:
    """Return each `doc_id` with its UTF-8 text as `chunks`. Empty text yields one empty chunk."""
    return map_batches(
        select_texts(documents), _chunk_batches, "doc_id long, chunks array<binary>"
    )


def _fingerprint(chunk: Column) -> Column:
    return xxhash64(chunk)


def _recipe_entry(place: Column, fingerprint: Column, variant: Column) -> Column:
    return struct(
        place.alias("place"), fingerprint.alias("fingerprint"), variant.alias("variant")
    )


def _recipes_without_variants(chunked: DataFrame, digest: Column) -> DataFrame:
    """Build chunk recipes assuming there are no fingerprint collisions."""
    recipe = transform(
        "chunks", lambda chunk, place: _recipe_entry(place, _fingerprint(chunk), lit(0))
    )
    return (
        chunked.select("doc_id", digest.alias("text_sha256"), recipe.alias("recipe"))
        .groupBy("doc_id", "text_sha256", "recipe")
        .agg(count("*").alias("repeats"))
    )


def _recipes_with_variants(
    chunked: DataFrame, digest: Column, variants: DataFrame
) -> DataFrame:
    occurrences = (
        with_opaque_column(chunked, "text_sha256", digest)
        .select("doc_id", "text_sha256", posexplode("chunks").alias("place", "chunk"))
        .withColumn("fingerprint", _fingerprint(col("chunk")))
    )
    resolved_chunks = skew_join(occurrences, variants, ["fingerprint", "chunk"], "left")
    entry = _recipe_entry(col("place"), col("fingerprint"), coalesce("variant", lit(0)))
    return resolved_chunks.groupBy("doc_id", "text_sha256").agg(
        sort_array(collect_set(entry)).alias("recipe"),
        count_if(col("place") == 0).alias("repeats"),
    )


def _find_collision_candidates(documents: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return every `chunk` whose `fingerprint` repeats in the recipes, plus a few false positives.

    Only texts containing such a chunk are re-chunked, and they are selected without a shuffle.
    """
    occurrences = recipes.select(
        "doc_id", explode("recipe.fingerprint").alias("fingerprint")
    )
    duplicate_fingerprints = materialize(
        occurrences.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidate_ids = packed_prefilter(occurrences, duplicate_fingerprints, "fingerprint")
    texts = packed_prefilter(select_texts(documents), candidate_ids, "doc_id")
    chunks = split_into_chunks(texts).select(explode("chunks").alias("chunk"))
    chunks = with_opaque_column(chunks, "fingerprint", _fingerprint(col("chunk")))
    return packed_prefilter(chunks, duplicate_fingerprints, "fingerprint")


def _rank_colliding_chunks(chunks: DataFrame) -> DataFrame:
    """Rank distinct chunks per `fingerprint` in byte order as `variant`, omitting rank 0."""
    return (
        chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("contents"))
        .where(size("contents") > 1)
        .select(
            "fingerprint", posexplode(sort_array("contents")).alias("variant", "chunk")
        )
        .where(col("variant") > 0)
    )


def _explode_repeats(df: DataFrame, step: int = 1 << 16) -> DataFrame:
    """Emit each row `repeats` times with a zero-based `repeat` index.

    Exploding in two stages keeps the intermediate arrays small.
    """
    last_index = col("repeats") - 1
    ranges = df.withColumn("run", explode(sequence(lit(0), last_index, lit(step))))
    range_end = least(col("run") + step - 1, last_index)
    return ranges.withColumn("repeat", explode(sequence("run", range_end)))


def _chunk_batches(batches: Batches) -> Iterator[list]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        content, text_offsets = flatten(batch["text"])
        boundaries = iter(
            [*_find_chunk_boundaries(content).tolist(), len(content) + MAX_CHUNK]
        )
        boundary, byte_offsets, list_offsets = 0, [0], [0]
        for start, end in pairwise(text_offsets.tolist()):
            if start == end:
                byte_offsets.append(end)
            while byte_offsets[-1] < end:
                while boundary < byte_offsets[-1] + MIN_CHUNK:
                    boundary = next(boundaries)
                byte_offsets.append(min(boundary, byte_offsets[-1] + MAX_CHUNK, end))
            list_offsets.append(len(byte_offsets) - 1)
        chunks = unflatten(content, np.array(byte_offsets)).cast(pa.binary())
        yield [batch["doc_id"], pa.ListArray.from_arrays(list_offsets, chunks)]


def _find_chunk_boundaries(content: np.ndarray) -> np.ndarray:
    """Return offsets where the polynomial hash of the preceding window is below the threshold.

    The window is shorter than `MIN_CHUNK`, so no selected boundary depends on an adjacent text.
    """
    hashes = content * np.uint32(_HASH_MULTIPLIER)
    width = 1
    while width < _WINDOW_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_MULTIPLIER, width, 1 << 32))
            + hashes[width:]
        )
        width *= 2
    return np.flatnonzero(hashes < _BOUNDARY_THRESHOLD) + _WINDOW_BYTES
