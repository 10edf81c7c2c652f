"""Fallback parser for valid JSON that Spark's built-in parser rejects.

Spark limits numbers to 1,000 digits, nesting to 1,000 levels, keys to 50,000 characters and strings
to 20 million. The fallback runs only on documents that Spark rejected and that are long enough to
have hit one of those limits.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.errors import PySparkValueError
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import VariantType, VariantVal
from pyspark.sql.variant_utils import VariantBuilder, VariantUtils

MIN_OVERSIZED_LENGTH = 1000

# VARIANT size and depth limits. Deeper nesting would overflow the stack in Spark's functions.
MAX_BYTES = 128 << 20
MAX_DEPTH = 2500


def parse_large_json(text: Column) -> Column:
    """Parse JSON into a one-element array. Return an empty array if too large, null if malformed."""

    @pandas_udf(VariantType())
    def parse(texts: pd.Series) -> pd.Series:
        return texts.map(_parse_variant, na_action="ignore")

    return parse(text)


class _LargeVariantBuilder(VariantBuilder):
    """PySpark's VARIANT encoder, extended to support the sizes and strings that the JVM accepts."""

    def _get_integer_size(self, value: int) -> int:
        return 4 if value > VariantUtils.U24_MAX else super()._get_integer_size(value)

    def _append_string(self, s: str) -> None:
        super()._append_string(s.encode(errors="replace").decode())

    def _add_key(self, key: str) -> int:
        return super()._add_key(key.encode(errors="replace").decode())


def _parse_variant(text: str) -> VariantVal | None:
    prev_recursion_limit = sys.getrecursionlimit()
    prev_max_digits = sys.get_int_max_str_digits()
    sys.setrecursionlimit(MAX_DEPTH)
    sys.set_int_max_str_digits(0)
    try:
        # `parse_constant=int` rejects NaN and Infinity, which are not valid JSON.
        json.loads(text, parse_int=len, parse_float=len, parse_constant=int)
        return VariantVal(*_LargeVariantBuilder(MAX_BYTES).build(f"[{text}]"))
    except (RecursionError, PySparkValueError):
        return VariantVal.parseJson("[]")
    except ValueError:
        return None
    finally:
        sys.setrecursionlimit(prev_recursion_limit)
        sys.set_int_max_str_digits(prev_max_digits)
