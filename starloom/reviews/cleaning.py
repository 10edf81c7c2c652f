"""Parse raw JSON reviews into flat, typed tables with cleaned text.

Invalid input never fails a load. Unparseable lines and files are quarantined with a reason, and
missing or mistyped fields become null.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    is_variant_null,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starloom.functions import json_values as js
from starloom.functions.text import STOP_WORDS, remove_stop_words, tokenize
from starloom.operators.concurrency import run_concurrently
from starloom.operators.sizes import repartition_if_small
from starloom.schemas import BIGINT, INT, STRING, TIMESTAMP, schema_of
from starloom.sources.json_files import explode_file_records, records_and_rejects
from starloom.sources.scratch import cached
from starloom.sources.table import save

LINE_RECORD = schema_of(
    id=BIGINT,
    product_id=BIGINT,
    rating=INT,
    meta=schema_of(lang=STRING, source=STRING),
    posted_at=TIMESTAMP,
    text=STRING,
)
FILE_RECORD = schema_of(id=BIGINT, rating=INT, meta=schema_of(lang=STRING), text=STRING)
REPLY = schema_of(author=STRING, text=STRING)


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned review and quarantine tables saved by a cleaning job."""

    reviews: DataFrame
    quarantine: DataFrame


def clean_lines(
    lines: DataFrame,
    schema: StructType = LINE_RECORD,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `line_id`, the schema's fields, `clean_text` and `kept_words` for each valid line.

    A line is valid if `raw` is a single JSON object with a 64-bit integer `id`. The schema must
    have a string field `text`.
    """
    return _clean_records(
        _filter_accepted(_parse_lines(lines)), ["line_id"], schema, stop_words
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, each with a `reason`.

    The first matching reason is used: empty, too_large, malformed, not_object, missing_id, bad_id.
    """
    return _validate_lines(lines).where("rejected IS NOT NULL").select("rejected.*")


@contextmanager
def clean_and_rejected_lines(
    lines: DataFrame,
    schema: StructType = LINE_RECORD,
    stop_words: Collection[str] = STOP_WORDS,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of `clean_lines` and `rejected_lines`, parsing each line only once.

    The parsed lines stay cached until the context exits.
    """
    with cached(_validate_lines(lines, "line_id")) as validated:
        rejected = validated.where("rejected IS NOT NULL").select("rejected.*")
        yield _clean_records(
            _filter_accepted(validated), ["line_id"], schema, stop_words
        ), rejected


def replies(lines: DataFrame) -> DataFrame:
    """Explode each valid line's `replies` into one row per object, with its zero-based position.

    This function has no quarantine, so a line that is too large to parse fails the job.
    """
    exploded = posexplode(
        js.get_array_elements(js.get_json_path("record", "$.replies"))
    )
    return (
        _filter_accepted(_parse_lines(lines, strict=True))
        .select(
            "line_id",
            _review_id().alias("review_id"),
            exploded.alias("reply_no", "reply"),
        )
        .where(js.is_object("reply"))
        .select(
            "line_id", "reply_no", "review_id", *js.flatten_fields(col("reply"), REPLY)
        )
    )


def clean_files(
    files: DataFrame,
    schema: StructType = FILE_RECORD,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `file_id`, `row_label`, schema fields, `clean_text` and `kept_words` per record."""
    records = explode_file_records(files, "file_id", strict=False)
    return _clean_records(records, ["file_id", "row_label"], schema, stop_words)


def load_lines(
    lines: DataFrame,
    location: str,
    schema: StructType = LINE_RECORD,
    stop_words: Collection[str] = STOP_WORDS,
) -> CleaningResult:
    """Store a JSON Lines feed as `clean_review_lines` and `rejected_review_lines`.

    Every line lands in exactly one of the two, and a rerun replaces both.
    """
    with clean_and_rejected_lines(lines, schema, stop_words) as (reviews, rejected):
        return _stored(reviews, rejected, location, "review_lines")


def quarantine_lines(lines: DataFrame, location: str) -> DataFrame:
    """Save and return only the `rejected_review_lines` table."""
    return save(rejected_lines(lines), f"{location}/rejected_review_lines")


def load_files(
    files: DataFrame,
    location: str,
    schema: StructType = FILE_RECORD,
    stop_words: Collection[str] = STOP_WORDS,
) -> CleaningResult:
    """Load whole-file exports into `clean_review_files` and `rejected_review_files`."""
    with records_and_rejects(files, "file_id") as (records, rejected):
        reviews = _clean_records(records, ["file_id", "row_label"], schema, stop_words)
        return _stored(reviews, rejected, location, "review_files")


def _stored(
    reviews: DataFrame, rejected: DataFrame, location: str, name: str
) -> CleaningResult:
    saved_tables = run_concurrently(
        reviews.sparkSession,
        lambda: save(reviews, f"{location}/clean_{name}"),
        lambda: save(rejected, f"{location}/rejected_{name}"),
    )
    return CleaningResult(*saved_tables)


def _parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    return js.with_parsed_json(
        repartition_if_small(lines), col("raw"), "record", strict
    )


def _validate_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, the parsed `record` and a `rejected` struct for each line.

    `rejected` holds the original columns and the rejection reason, or null if the line is valid.
    """
    review_id = js.get_json_path("record", "$.id")
    reason = (
        when(js.is_blank(col("raw")), "empty")
        .when(col("is_too_large"), "too_large")
        .when(col("record").isNull(), "malformed")
        .when(~js.is_object("record"), "not_object")
        .when(review_id.isNull() | is_variant_null(review_id), "missing_id")
        .otherwise("bad_id")
    )
    rejected = when(
        _review_id().isNull(), struct(*lines.columns, reason.alias("reason"))
    )
    return _parse_lines(lines).select(
        *passthrough_cols, "record", rejected.alias("rejected")
    )


def _review_id() -> Column:
    return js.typed(js.get_json_path("record", "$.id"), BIGINT)


def _filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(_review_id().isNotNull())


def _clean_records(
    records: DataFrame,
    lineage_cols: list[str],
    schema: StructType,
    stop_words: Collection[str],
) -> DataFrame:
    flattened = records.select(*lineage_cols, *js.flatten_fields(col("record"), schema))
    return flattened.withColumn("_tokens", tokenize("text")).select(
        *flattened.columns,
        array_join("_tokens", " ").alias("clean_text"),
        array_join(remove_stop_words("_tokens", stop_words), " ").alias("kept_words"),
    )
