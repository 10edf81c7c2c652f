"""Strict JSON parsing and typed access to parsed values, using Spark's VARIANT type.

`from_json` is too permissive for a dirty feed: it ignores trailing content and coerces the number 7
to the string "7". Here a value is accepted only if its JSON type matches the requested type.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from starloom.functions.large_json import MIN_OVERSIZED_LENGTH, parse_large_json
from starloom.functions.opaque import with_opaque_column
from starloom.session import ship_package

JSON_WHITESPACE = r"[ \t\r\n]"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TEXT_FORMATS = {
    DateType(): rf"\A{_DATE_PATTERN}\z",
    TimestampNTZType(): rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d\z",
}


def with_parsed_json(
    df: DataFrame, text: Column, output_col: str, strict: bool = True
) -> DataFrame:
    """Add `output_col` with `text` parsed as exactly one strict JSON value, or null if malformed.

    Valid JSON that exceeds the VARIANT limits fails the job if `strict`. Otherwise it also becomes
    null and is flagged in the added column `is_too_large`.

    For duplicate object keys, the last value is kept. Spark only supports that through the session
    config `spark.sql.variant.allowDuplicateKeys`. This function enables it and leaves it enabled,
    since Spark reads it when the DataFrame is evaluated.
    """
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after one value. To detect trailing content, wrap the text in an array whose
    # second element must be a sentinel: the text's own digest, which the text cannot contain.
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    is_single_value = try_variant_get("_wrapped", "$[1]", "string") == digest
    df = with_opaque_column(df, "_wrapped", wrapped)

    may_exceed_limit = col("_wrapped").isNull() & (
        octet_length(text) >= MIN_OVERSIZED_LENGTH
    )
    df = df.withColumn("_retried", parse_large_json(when(may_exceed_limit, text)))
    fallback = get_json_path("_retried", "$[0]")
    is_too_large = col("_retried").isNotNull() & fallback.isNull()
    parsed = when(is_single_value, get_json_path("_wrapped", "$[0]"))
    if strict:
        error_message = concat(
            lit("JSON too large or deep to read: "), left(text, lit(60))
        )
        parsed = parsed.when(is_too_large, raise_error(error_message))
    df = df.withColumn("is_too_large", is_too_large)
    return with_opaque_column(df, output_col, parsed.otherwise(fallback)).drop(
        "_wrapped", "_retried"
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(rf"\A{JSON_WHITESPACE}*+\z")


def get_json_path(value: Column | str, path: str) -> Column:
    """Return the value at a path such as `$.meta.lang`, or SQL null if the path is missing."""
    return try_variant_get(value, path, "variant")


def members(value: Column | str) -> Column:
    """Return a JSON object's members as a map, or null for any other value."""
    return try_variant_get(value, "$", "map<string, variant>")


def get_array_elements(value: Column | str) -> Column:
    """Return a JSON array's elements, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column | str) -> Column:
    """Check whether the value is an object. Only objects cast to a struct, whatever its fields."""
    return try_variant_get(value, "$", "struct<_: variant>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: null, boolean, integer, float, string, array or object.

    An integer has no fraction or exponent and fits in 64 bits.
    """
    variant_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "float")
    )


def truncate_long_numbers(text: Column) -> Column:
    """Truncate digit runs outside strings to 18 digits, so integers of any length parse as BIGINT.

    This changes their values, so use it only for type inspection.
    """
    string_or_long_digits = r'("(?:[^"\\]++|\\.)*+")|(\d{18})\d++'
    truncated = regexp_replace(text, string_or_long_digits, "$1$2")
    return when(text.rlike(r"\d{19}"), truncated).otherwise(text)


def quote_long_numbers(text: Column) -> Column:
    """Quote numbers that exceed the maximum decimal precision, so no digits are lost."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    number_pattern = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    long_number_pattern = r"-?(?:\d\.?){39}"
    skip_pattern = (
        rf'(?:{string_pattern}|[^"\d-]++|(?!{long_number_pattern}){number_pattern})*+'
    )
    quoted = regexp_replace(
        text, rf"\G({skip_pattern})({number_pattern})(?!{JSON_WHITESPACE}*:)", '$1"$2"'
    )
    return when(text.rlike(long_number_pattern), quoted).otherwise(text)


def typed(value: Column, data_type: DataType) -> Column:
    """Cast the value to `data_type`, returning null on a JSON type mismatch or overflow.

    Dates and timestamps must be strings such as 2022-02-25 and 2022-02-25T23:13:31.
    """
    if isinstance(data_type, ArrayType):
        return transform(
            get_array_elements(value),
            lambda element: typed(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        fields = [
            typed(_get_field(value, f.name), f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(is_object(value), struct(*fields))
    if data_type in _TEXT_FORMATS:
        text = typed(value, StringType())
        return when(text.rlike(_TEXT_FORMATS[data_type]), text.try_cast(data_type))
    return when(
        _has_type(value, data_type),
        try_variant_get(value, "$", data_type.simpleString()),
    )


def flatten_fields(record: Column, schema: StructType) -> Iterator[Column]:
    """Yield one `typed` column per schema field, flattening nested structs to their leaf names."""
    for field in schema:
        value = _get_field(record, field.name)
        if isinstance(field.dataType, StructType):
            yield from flatten_fields(value, field.dataType)
        else:
            yield typed(value, field.dataType).alias(field.name)


def _get_field(value: Column, name: str) -> Column:
    return get_json_path(value, f'$["{name}"]')


def _has_type(value: Column, data_type: DataType) -> Column:
    variant_type = schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        return variant_type == "BIGINT"
    if isinstance(data_type, FractionalType):
        return variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    if isinstance(data_type, StringType):
        return variant_type == "STRING"
    if isinstance(data_type, BooleanType):
        return variant_type == "BOOLEAN"
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
