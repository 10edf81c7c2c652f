"""Schema validation and casting of DataFrames to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StructField,
    StructType,
)


class SchemaMismatch(ValueError):
    """Raised when columns or their types differ from the declared schema."""


def check_schema(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise `SchemaMismatch` unless `df` has every declared column with its exact type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    A missing column raises `SchemaMismatch`. A value that would overflow or be rounded fails the
    job that reads it, whether or not ANSI mode is enabled.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; found {df.columns}")
    return df.select(
        [_cast_column(field, actual_types[field.name]) for field in schema]
    )


def quoted(name: str) -> str:
    """Quote a column name so it resolves literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _cast_column(target: StructField, source_type: DataType) -> Column | str:
    target_type = target.dataType.simpleString()
    if source_type.simpleString() == target_type:
        return quoted(target.name)
    value = col(quoted(target.name))
    converted = value.try_cast(target.dataType)
    is_rounded = _is_rounded(value, source_type, converted, target.dataType)
    is_invalid = value.isNotNull() & (converted.isNull() | is_rounded)
    message = concat(
        value.cast("string"), lit(f" does not fit {target.name} {target_type}")
    )
    return (
        when(is_invalid, raise_error(message)).otherwise(converted).alias(target.name)
    )


def _is_rounded(
    value: Column, source: DataType, converted: Column, target: DataType
) -> Column:
    """Check whether a cast to a numeric type lost precision."""
    if not isinstance(target, NumericType) or isinstance(
        source, (NullType, BooleanType)
    ):
        return lit(False)
    if isinstance(source, (FloatType, DoubleType)):
        return converted != value
    return significant_digits(converted) != significant_digits(value)


def significant_digits(number: Column) -> Column:
    """Return a number's digits without sign, decimal point, exponent or leading/trailing zeros."""
    digits = regexp_replace(number.cast("string"), r"[eE].*|\D", "")
    return btrim(digits, lit("0"))
