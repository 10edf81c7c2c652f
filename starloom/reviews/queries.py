"""Predefined review jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starloom.reviews import cleaning, words
from starloom.sources.json_files import profile_fields, infer_table
from starloom.sources.operational import read_source
from starloom.sources.scratch import scratch_path
from starloom.sources.table import save


def clean_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole-file review exports and return the saved table."""
    files = read_source(spark, data_dir, "review_files")
    return cleaning.load_files(files, scratch_path(spark, "reviews")).reviews


def json_clean_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the JSON Lines review feed and return the saved table."""
    lines = read_source(spark, data_dir, "review_lines")
    return cleaning.load_lines(lines, scratch_path(spark, "reviews")).reviews


def quarantine_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the quarantine table of invalid feed lines, with rejection reasons."""
    lines = read_source(spark, data_dir, "review_lines")
    return cleaning.quarantine_lines(lines, scratch_path(spark, "reviews"))


def flatten_review_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed's nested replies and return the saved child table."""
    replies = cleaning.replies(read_source(spark, data_dir, "review_lines"))
    return save(replies, scratch_path(spark, "review-replies"))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the review exports' fields and JSON types, with frequency and first occurrence."""
    return profile_fields(read_source(spark, data_dir, "review_files"))


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review export records into a table with an inferred schema."""
    return infer_table(read_source(spark, data_dir, "review_files"))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token in each review, with its position."""
    return words.explode_tokens(read_source(spark, data_dir, "reviews"))


def text_remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove language-specific stop words from each review."""
    return words.without_stop_words(read_source(spark, data_dir, "reviews"))


def review_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean ratings per language and review term."""
    return words.term_frequencies(read_source(spark, data_dir, "reviews"))


def review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams found in at least three reviews, with their lift."""
    return words.phrases(read_source(spark, data_dir, "reviews"))


def review_keywords_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five review keywords by TF-IDF."""
    return words.product_keywords(read_source(spark, data_dir, "reviews"))


def review_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize star ratings by review tag and source channel."""
    return words.tag_summary(read_source(spark, data_dir, "reviews"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms across all reviews, with approximate counts."""
    return words.frequent_terms(read_source(spark, data_dir, "reviews"))
