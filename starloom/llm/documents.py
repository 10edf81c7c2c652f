"""Shared conventions and helpers for document operators.

A document table has an integer `doc_id` and a `text` column. Operators read only these two, so
extra columns never cause name collisions. Null text is treated as empty. IDs may be null or
duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from starloom.operators.conform import quoted
from starloom.operators.joins import JoinKind, skew_join
from starloom.operators.selection import top_per_group
from starloom.operators.sizes import broadcast_if_small
from starloom.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def boxed(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def content_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return xxhash64(*[col(quoted(name)).cast("string") for name in df.columns])


def deduplicate_documents(
    documents: DataFrame, identity: Column, keep_keys: DataFrame
) -> DataFrame:
    """Return one full document row for each (`doc_id`, `identity`) pair in `keep_keys`.

    Documents with a unique ID are filtered by ID alone, so their text is shuffled only if the IDs
    to drop are too many to broadcast. `identity` distinguishes texts that share an ID.
    """
    doc_id = col("doc_id").cast("long")
    keep_keys = materialize(keep_keys.select("doc_id", "identity"))
    input_ids = documents.select(doc_id, lit(False).alias("stays"))
    flagged_ids = materialize(
        input_ids.union(keep_keys.select("doc_id", lit(True)))
        .groupBy("doc_id")
        .agg(
            count_if(~col("stays")).alias("documents"), bool_or("stays").alias("stays")
        )
        .where("documents > 1 OR NOT stays")
    )
    flagged_count, duplicate_id_count = flagged_ids.agg(
        F.count("*"), count_if("stays")
    ).first()

    def filter_by_id(ids: DataFrame, count: int, how: JoinKind) -> DataFrame:
        keyed = documents.select(doc_id, boxed(documents))
        ids = broadcast_if_small(ids.select("doc_id"), count)
        return skew_join(keyed, ids, "doc_id", how, null_safe=True).select("row.*")

    unique_id_docs = filter_by_id(flagged_ids, flagged_count, "left_anti")
    if not duplicate_id_count:
        return unique_id_docs
    duplicate_id_docs = filter_by_id(
        flagged_ids.where("stays"), duplicate_id_count, "left_semi"
    )
    return unique_id_docs.union(
        _deduplicate_by_identity(duplicate_id_docs, identity, keep_keys)
    )


def _deduplicate_by_identity(
    documents: DataFrame, identity: Column, keep_keys: DataFrame
) -> DataFrame:
    """Keep one document per key in `keep_keys`, shuffling once after map-side deduplication."""

    def build_key(identity: Column) -> Column:
        doc_id = col("doc_id").cast("long")
        return to_json(struct(doc_id.alias("id"), identity.alias("text"))).alias("key")

    keyed = documents.select(
        build_key(identity), content_hash(documents).alias("tie"), boxed(documents)
    )
    deduplicated = top_per_group(keyed, ["key"], ["tie"], 1, "copy")
    return deduplicated.join(
        keep_keys.select(build_key(col("identity"))), "key", "left_semi"
    ).select("row.*")
