"""Partitioning schemes that assign a stored table's rows to Parquet partition folders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count_if, expr

from starloom.operators.conform import quoted
from starloom.sources.files import Folder

# Keys that differ only in this many trailing characters belong to the same range.
RANGE_DIGITS = 5

# Hash ranges into at most this many folders, so non-sequential keys cannot over-partition a table.
RANGE_FOLDERS = 1024


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec.

    `columns` maps each partition column to a SQL expression for a non-null number or boolean.
    `source` is the single column they are derived from, if any. `first_folder` holds the only file
    of an empty table. By default there is a single partition, the table's root folder.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None
    first_folder: str = ""

    def folder(self) -> Column:
        """The row's folder within the table, such as `is_open=true/order_month=202208`."""
        parts = [
            expr(f"concat('{name}=', string({sql}))")
            for name, sql in self.columns.items()
        ]
        return concat_ws("/", *parts).alias("_folder")

    def folders_in(self, table_folder: Folder) -> list[str]:
        """List the partition folders under a table's root folder."""
        pattern = "/".join(f"{name}=*" for name in self.columns)
        return table_folder.matches(pattern) if pattern else [""]

    def row_counts(self, df: DataFrame, condition: str = "true") -> dict[str, int]:
        """Count the rows that satisfy `condition` for every partition present in `df`."""
        return dict(df.groupBy(self.folder()).agg(count_if(expr(condition))).collect())

    def with_columns(self, df: DataFrame) -> DataFrame:
        """Add the partition columns to `df`."""
        return df.withColumns({name: expr(sql) for name, sql in self.columns.items()})


def by_key_range(column: str) -> Partitioning:
    """Partition by ranges of IDs or document numbers, so recent keys span few partitions."""
    key_sql = f"upper(trim(string({quoted(column)})))"
    range_sql = f"pmod(hash(left({key_sql}, length({key_sql}) - {RANGE_DIGITS})), {RANGE_FOLDERS})"
    return Partitioning({"key_range": range_sql}, column, "key_range=0")


def by_year(column: str) -> Partitioning:
    """Partition by the year of a date column. Null dates go to `year=0`."""
    return Partitioning(
        {"year": f"coalesce(year({quoted(column)}), 0)"}, column, "year=0"
    )
