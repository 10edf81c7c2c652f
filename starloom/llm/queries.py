"""Predefined queries that run the corpus operators on a data directory with production parameters.

They return checksums instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from starloom.llm import (
    exact_dedup,
    packing,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
)
from starloom.llm.documents import read_table, text_or_empty
from starloom.llm.main_text import BlockLabeller
from starloom.llm.neighbours import find_nearest_neighbours
from starloom.llm.tokens import DocumentEncoder, count_ids, vocabulary_path
from starloom.llm.toxicity import ToxicityModel
from starloom.llm.urls import Rule, UrlModel, apply_rules, build_seed_labels
from starloom.sources.scratch import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

NEIGHBOUR_COUNT = 20
QUERY_STRIDE = 20
SHARD_COUNT = 24
SEQUENCE_LENGTH = 4096
SEQUENCE_END_ID = 2
FILE_END_ID = 1
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, NEIGHBOUR_COUNT)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    Shards are balanced by `rows`, so `grown_shard` is null: adding a shard can reassign any row.
    """
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_COUNT
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence packing layout for all documents, without the token ids."""
    return training_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def training_sequences(documents: DataFrame) -> DataFrame:
    """Return document chunks with their `ids`. Each fills a whole sequence, so `offset` is 0."""
    spark = documents.sparkSession
    path = vocabulary_path(WORD_VOCABULARY)
    encoder = DocumentEncoder.from_file(spark, path, SEQUENCE_END_ID)
    return packing.pack(documents, encoder, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = BlockLabeller.fit(pages).extract(pages)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    encoder = DocumentEncoder.from_file(
        spark, vocabulary_path(WORD_VOCABULARY), FILE_END_ID
    )
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), encoder, path)
    return token_files.read_tokens(spark, path).select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a quarter as a test set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(
        documents, vocabulary_path(PIECE_VOCABULARY)
    ).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by `URL_RULES`, falling back to a tree model fit on seed labels."""
    rule_results_df = apply_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return (
        UrlModel.fit(build_seed_labels(rule_results_df), rule_results_df)
        .judge(rule_results_df)
        .drop("url")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    return simhash.find_near_duplicates(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
