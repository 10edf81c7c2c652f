"""Readers for JSON exports: whole-file JSON in two layouts, and JSON Lines.

A whole file is either an array of records or a column-oriented object (field, row label, value):

    [{"id": 7}, {"id": 8, "text": "ok"}]
    {"id": {"0": 7, "3": 8}, "text": {"3": "ok"}}

Each file is parsed by a single task, so it must fit Spark's limit for a JSON value (128 MiB).
Larger files are rejected as `too_large` or fail the job; export them as JSON Lines instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    forall,
    inline,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_variant_object,
    transform,
    try_element_at,
    try_variant_get,
    url_decode,
    when,
    xxhash64,
)

from starloom.functions import json_values as js
from starloom.operators.conform import significant_digits
from starloom.operators.frames import union_by_name
from starloom.operators.sizes import repartition_if_small
from starloom.sources.scratch import cached, materialize

# Up to this many of the most frequent fields get their own column. The rest go into one map.
MAX_INFERRED_COLUMNS = 1000

_ORIGIN_COLUMNS = ("_file_id", "_row_label")
_OTHER_FIELDS = "_other_fields"


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one unparsed row per file: `file_id`, `file_name`, `received_at` and `content`.

    The ID is a hash of the file path. Spark lists zero-byte files but does not read them, so they
    are added back with empty content and a null timestamp.
    """
    text_df = spark.read.text(path, wholetext=True)
    content_df = text_df.select(
        _file_path(), _modified_at(), col("value").alias("content")
    )
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(text_df.inputFiles(), pa.string())})
    )
    non_empty_df = spark.read.format("binaryFile").load(path).where("length > 0")
    empty_df = uris_df.select(_file_path("uri")).subtract(
        non_empty_df.select(_file_path())
    )
    return union_by_name([content_df, empty_df.withColumn("content", lit(""))]).select(
        xxhash64("file_path").alias("file_id"),
        substring_index("file_path", "/", -1).alias("file_name"),
        "received_at",
        "content",
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one unparsed row per line: `line_id`, `received_at`, `raw` and `file_path`.

    IDs are unique within this read. The result is materialized to keep them stable across actions.
    """
    df = spark.read.text(path).select(
        _modified_at(), col("value").alias("raw"), _file_path()
    )
    return materialize(df.select(monotonically_increasing_id().alias("line_id"), "*"))


def explode_file_records(
    files: DataFrame, *keep: str, strict: bool = True
) -> DataFrame:
    """Explode valid files into one row per record: `keep` columns, `row_label` and parsed `record`.

    For arrays, the label is the index and non-object elements are skipped. `keep` must uniquely
    identify the file. An oversized file fails the job if `strict`, and is skipped otherwise.
    """
    arrays_df, objects_df = (
        _parse_files(files.where(_starts_with(char)), strict) for char in "[{"
    )
    return _extract_records(arrays_df, objects_df, keep)


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the invalid files with a `reason`: empty, too_large, malformed or unknown_layout."""
    return _validate_files(files).where("rejected IS NOT NULL").select("rejected.*")


@contextmanager
def records_and_rejects(
    files: DataFrame, *keep: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of `explode_file_records` and `rejected_files`, parsing each file once."""
    with cached(_validate_files(files, *keep)) as validated_df:
        rejected_df = validated_df.where("rejected IS NOT NULL").select("rejected.*")
        yield _extract_records(validated_df, validated_df, keep), rejected_df


def profile_fields(files: DataFrame) -> DataFrame:
    """Return record and file counts and first and last seen times per field and JSON type.

    Members of nested objects are included, as in `meta.lang`; arrays are not traversed.
    """
    file_cols = ["file_id", "received_at"]
    field = col("field")
    nested_types = transform(
        map_entries(js.members("value")),
        lambda entry: _field_type_struct(
            concat(field, lit("."), entry["key"]), entry["value"]
        ),
    )
    all_types = array_append(
        coalesce(nested_types, array()), _field_type_struct(field, col("value"))
    )
    return (
        _field_values(
            files.withColumn("content", js.truncate_long_numbers(col("content"))),
            *file_cols,
        )
        .select(*file_cols, "row_label", inline(all_types))
        .groupBy(*file_cols, "field_path", "json_type")
        .agg(count_distinct("row_label").alias("records"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("file_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def infer_table(files: DataFrame) -> DataFrame:
    """Infer a schema for the files and return their records with one column per field.

    A field is boolean, bigint, double or decimal if all of its values fit that type without loss of
    precision; otherwise it is a string, with objects and arrays as JSON text. `_file_id` and
    `_row_label` identify each record's source. A name that differs from an earlier one only in case
    gets a suffix, as in `id_2`. Beyond `MAX_INFERRED_COLUMNS`, the least frequent fields are stored
    as strings in the `_other_fields` map.
    """
    quoted_df = files.withColumn("content", js.quote_long_numbers(col("content")))
    df = explode_file_records(quoted_df, "file_id").select(
        "file_id", "row_label", js.members("record")
    )
    df = materialize(df.toDF(*_ORIGIN_COLUMNS, "fields"))
    stats = (
        _field_types(df).orderBy(desc("uses"), "field").take(MAX_INFERRED_COLUMNS + 1)
    )
    dtypes = dict(
        sorted((row.field, _common_type(row)) for row in stats[:MAX_INFERRED_COLUMNS])
    )
    columns = [
        try_variant_get(try_element_at("fields", lit(field)), "$", dtypes[field]).alias(
            name
        )
        for field, name in _unique_column_names(list(dtypes)).items()
    ]
    if len(stats) > len(dtypes):
        other_fields = map_filter("fields", lambda field, _: ~field.isin(list(dtypes)))
        columns.append(other_fields.cast("map<string, string>").alias(_OTHER_FIELDS))
    return df.select(*_ORIGIN_COLUMNS, *columns)


def _file_path(uri: str = "_metadata.file_path") -> Column:
    """Decode and normalize a URI so that paths from file listings and file metadata match."""
    normalized = regexp_replace(
        replace(uri, lit("+"), lit("%2B")), r"^(\w+):///", "$1:/"
    )
    return url_decode(normalized).alias("file_path")


def _modified_at() -> Column:
    return (
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at")
    )


def _parse_files(files: DataFrame, strict: bool) -> DataFrame:
    return js.with_parsed_json(
        repartition_if_small(files), col("content"), "document", strict
    )


def _validate_files(files: DataFrame, *keep: str) -> DataFrame:
    """Return the `keep` columns, the parsed `document` and a `rejected` struct.

    `rejected` holds an invalid file's columns and rejection reason, and is null for valid files.
    """
    is_valid = js.get_array_elements("document").isNotNull() | _holds_only_objects(
        "document"
    )
    reason = (
        when(js.is_blank(col("content")), "empty")
        .when(col("is_too_large"), "too_large")
        .when(col("document").isNull(), "malformed")
        .otherwise("unknown_layout")
    )
    rejected = when(~is_valid, struct(*files.columns, reason.alias("reason")))
    return _parse_files(files, strict=False).select(
        *keep, "document", rejected.alias("rejected")
    )


def _extract_records(
    arrays_df: DataFrame, objects_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Union the records of parsed array and column-oriented files, skipping other layouts in each."""
    array_records_df = (
        arrays_df.select(
            *keep,
            posexplode(js.get_array_elements("document")).alias("position", "record"),
        )
        .where(js.is_object("record"))
        .select(*keep, col("position").cast("string").alias("row_label"), "record")
    )
    record = to_variant_object(map_from_entries(collect_list(struct("field", "value"))))
    columnar_records_df = (
        objects_df.where(_holds_only_objects("document"))
        .select(*keep, explode(js.members("document")).alias("field", "values"))
        .select(
            *keep, "field", explode(js.members("values")).alias("row_label", "value")
        )
        .groupBy(*keep, "row_label")
        .agg(record.alias("record"))
    )
    return union_by_name([array_records_df, columnar_records_df])


def _starts_with(bracket: str) -> Column:
    """Detect the layout cheaply from the opening bracket, so only one branch parses each file."""
    return col("content").rlike(rf"\A{js.JSON_WHITESPACE}*+\{bracket}")


def _holds_only_objects(document: str) -> Column:
    return coalesce(forall(map_values(js.members(document)), js.is_object), lit(False))


def _field_values(files: DataFrame, *keep: str) -> DataFrame:
    fields = explode(js.members("record")).alias("field", "value")
    return explode_file_records(files, *keep).select(*keep, "row_label", fields)


def _field_type_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("field_path"), js.json_type(value).alias("json_type"))


def _field_types(records_df: DataFrame) -> DataFrame:
    """Return each field's occurrence count (`uses`), JSON `types` and numeric precision stats."""
    text = col("value").cast("string")
    number = when(col("type").isin("integer", "float"), text)
    int_digits, scale = (
        length(regexp_extract(number, r"(\d+)\.?(\d*)", n)) for n in (1, 2)
    )
    fits_double = significant_digits(number.try_cast("double")) == significant_digits(
        number
    )
    return (
        records_df.select(explode("fields").alias("field", "value"))
        .withColumn("type", js.json_type("value"))
        .groupBy("field")
        .agg(
            F.count("*").alias("uses"),
            collect_set("type").alias("types"),
            bool_and(fits_double).alias("fits_double"),
            bool_or(schema_of_variant("value") == "DOUBLE").alias("has_exponent"),
            F.max(int_digits).alias("whole_digits"),
            F.max(scale).alias("decimals"),
        )
    )


def _common_type(field_stats: Row) -> str:
    json_types = set(field_stats.types) - {"null"}
    if json_types == {"integer"}:
        return "bigint"
    if json_types == {"boolean"}:
        return "boolean"
    if json_types and json_types <= {"integer", "float"}:
        if field_stats.fits_double:
            return "double"
        if (
            not field_stats.has_exponent
            and field_stats.whole_digits + field_stats.decimals <= 38
        ):
            return f"decimal(38, {field_stats.decimals})"
    return "string"


def _unique_column_names(fields: list[str]) -> dict[str, str]:
    """Map each field to a column name that is unique even for case-insensitive readers."""
    used = {*_ORIGIN_COLUMNS, _OTHER_FIELDS}
    reserved = set(map(str.lower, fields))
    names = {}
    for field in fields:
        suffixed = (f"{field}_{suffix}" for suffix in count(2))
        candidates = chain(
            [field], (name for name in suffixed if name.lower() not in reserved)
        )
        names[field] = next(name for name in candidates if name.lower() not in used)
        used.add(names[field].lower())
    return names
