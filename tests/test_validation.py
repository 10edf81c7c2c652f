"""Test source validation outputs and schema errors. Counts are checked against SQL elsewhere."""

import json

import pytest
from pyspark.sql.functions import lit

from starloom.operators.conform import SchemaMismatch
from starloom.quality.validation import CHECKED_TABLES, validate
from starloom.sources.operational import read_raw
from tests.support import assert_rows_equal


@pytest.fixture
def tables(spark, odd_dir):
    return {name: read_raw(spark, odd_dir, name) for name in CHECKED_TABLES}


def test_invalid_rows_are_quarantined_with_rule_name(spark, tables, tmp_path):
    report = validate(tables, str(tmp_path))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/source_report"), report)

    quarantine_df = spark.read.parquet(f"{tmp_path}/source_quarantine")
    null_date_failures = quarantine_df.where(
        "table_name = 'payments' AND rule_name = 'null_date'"
    ).collect()
    assert_rows_equal(
        tables["payments"].where("payment_date IS NULL").select("payment_number"),
        [
            (json.loads(failure.row)["payment_number"],)
            for failure in null_date_failures
        ],
    )


def test_wrong_column_type_raises_schema_mismatch(tables, tmp_path):
    tables["order_lines"] = tables["order_lines"].withColumn("usd_amount", lit(1.5))
    with pytest.raises(
        SchemaMismatch, match=r"usd_amount should be decimal\(18,2\) but is double"
    ):
        validate(tables, str(tmp_path))
