"""Test keyed table writes and crash recovery, as seen by a plain Parquet reader."""

import random
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from starloom.operators import sizes
from starloom.operators.conform import SchemaMismatch
from starloom.schemas import BIGINT, STRING, schema_of
from starloom.sources.files import Folder
from starloom.sources.loads import (
    append_new_rows,
    delete_by_keys,
    upsert_latest,
    find_stored_matches,
)
from starloom.sources.partitions import Partitioning, by_key_range
from starloom.sources.table import Table, save
from tests.support import assert_rows_equal, list_parquet_files, make_df, settings

SCHEMA = schema_of(key=STRING, value=BIGINT)
KEY_PARTITIONING = Partitioning(
    {"part": "coalesce(ascii(key) % 3, 0)"}, "key", "part=0"
)
VALUE_PARTITIONING = Partitioning(
    {"part": "coalesce(pmod(value, 3), 0)"}, "value", "part=0"
)


def assert_stored(table, expected):
    """Assert that reading the Parquet files directly, bypassing `Table`, returns exactly `expected`."""
    assert_rows_equal(
        table.spark.read.parquet(table.path).select(SCHEMA.names), expected
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["key"], KEY_PARTITIONING)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_create_preserves_existing_table(table, rows):
    assert not table.exists()
    assert_stored(table.create(), [])
    table.append(rows(("a", 1)))
    assert_stored(table.create(), [("a", 1)])


def test_rejects_schema_mismatch_and_unmanaged_directory(spark, table, rows, tmp_path):
    table.create()
    with pytest.raises(SchemaMismatch):
        Table(spark, table.path, schema_of(key=BIGINT), ["key"]).read()
    rows(("a", 1)).write.parquet(str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError):
        save(rows(), str(tmp_path / "foreign"))
    assert spark.read.parquet(str(tmp_path / "foreign")).count() == 1


def test_upsert_replaces_all_matching_rows_including_null_keys(table, rows):
    table.append(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    assert (
        table.upsert(rows(("a", 9), (None, 8), ("c", 0)), delete_when=col("value") == 0)
        == 2
    )
    assert_stored(table, [("a", 9), ("b", 3), (None, 8)])
    assert not list(Path(table.path).parent.glob("_work/*/staged*"))


def test_small_upsert_reads_and_rewrites_one_partition(
    spark, rows, tmp_path, as_if_large
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["key"], by_key_range("key"))
    table.append(spark.range(0, 2_000_000, 1000).selectExpr("id AS key", "id AS value"))
    files_before = list_parquet_files(table.path)
    update_df = rows(("700000", -1))
    assert len(files_before) == 20 and len(table.read_near(update_df).inputFiles()) == 1
    table.upsert(update_df)
    assert len(files_before - list_parquet_files(table.path)) == 1
    assert spark.read.parquet(table.path).count() == 2000


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        table.append(
            spark.range(10_000, numPartitions=4).selectExpr("'a' AS key", "id AS value")
        )
    assert len(list_parquet_files(table.path)) >= 4


def test_append_casts_columns_by_name(spark, table):
    table.append(
        make_df(spark, "value decimal(9,2), extra int, key int", [(Decimal(3), 0, 1)])
    )
    assert_rows_equal(table.read(), [("1", 3)])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows(("a", 1)))
    invalid_df = make_df(
        spark, "key string, value string", [("a", "2"), ("b", "two")]
    ).repartition(2)
    with pytest.raises(Exception, match="two does not fit value bigint"):
        table.upsert(invalid_df, {"batch": 1})
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.marks == {}


@pytest.mark.parametrize("finished_writes", [0, 1, 2])
def test_recovers_from_failure_at_any_write_step(
    table, rows, monkeypatch, finished_writes
):
    """The upsert appends to one partition, overwrites a second and empties a third."""
    table.append(rows(("a", 1), ("d", 2), ("b", 3)))
    original_move = Folder.move_files
    original_write = DataFrameWriter.parquet
    write_counter = count()

    def move_with_failure(*args):
        original_move(*args)
        if next(write_counter) == finished_writes:
            raise InterruptedError

    def write_with_failure(writer, path, mode=None):
        files_before = list_parquet_files(table.path)
        original_write(writer, path, mode)
        if mode == "overwrite" and next(write_counter) == finished_writes:
            for file in list_parquet_files(table.path) - files_before:
                file.unlink()
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_files", move_with_failure)
        patch.setattr(DataFrameWriter, "parquet", write_with_failure)
        table.upsert(
            rows(("a", 9), ("b", 0), ("c", 4)), {"batch": 7}, col("value") == 0
        )

    recovered_table = Table(table.spark, table.path, SCHEMA, ["key"], KEY_PARTITIONING)
    assert recovered_table.marks == {"batch": 7}
    assert_stored(recovered_table, [("a", 9), ("d", 2), ("c", 4)])


def test_truncated_json_metadata_falls_back_to_backup(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.read_json("note") is None
    folder.write_json("note", {"batch": 1})
    (tmp_path / "note.json").write_text("")
    assert folder.read_json("note") == {"batch": 1}


def test_delete_by_keys(table, rows):
    table.append(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    delete_keys_df = rows(("a", 0), ("a", 0), ("unknown", 0), (None, 0))
    assert delete_by_keys(table, delete_keys_df) == 2
    files_before = list_parquet_files(table.path)
    assert delete_by_keys(table, delete_keys_df) == delete_by_keys(table, rows()) == 0
    assert list_parquet_files(table.path) == files_before
    assert_stored(table, [("b", 3), (None, 4)])


def test_keyed_loads_are_idempotent(table, rows):
    assert [append_new_rows(table, rows(("a", 5), (None, 5))) for _ in range(2)] == [
        2,
        0,
    ]
    batch_df = rows(("a", 4), (None, 6), ("b", 1), ("b", 2))
    assert [upsert_latest(table, batch_df, "value") for _ in range(2)] == [2, 0]
    assert_rows_equal(table.read(), [("a", 5), (None, 6), ("b", 2)])


def test_small_batch_does_not_shuffle_large_table(spark, table, rows, monkeypatch):
    table.append(spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS value"))
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 10_000)
    batch_df = rows(("7", 6), ("8", 9), (None, 1), ("new", 0))
    assert_rows_equal(
        find_stored_matches(table, batch_df, ["key"]), [("7", 7), ("8", 8), (None, 0)]
    )
    assert append_new_rows(table, batch_df) == 1
    assert upsert_latest(table, batch_df, "value") == 2


@pytest.mark.parametrize(
    "partitioning",
    [None, KEY_PARTITIONING, VALUE_PARTITIONING],
    ids=["whole", "key", "value"],
)
def test_random_operations_match_in_memory_model(spark, rows, tmp_path, partitioning):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["key"], partitioning)
    rng = random.Random(4)
    keys = [None, *"abcdefg"]
    expected = [(rng.choice(keys), -n) for n in range(16)]
    table.append(rows(*expected))
    for step in range(10):
        batch = [(rng.choice(keys), step) for _ in range(rng.randrange(6))]
        operation = rng.choice([table.append, table.upsert, table.upsert, table.delete])
        operation(rows(*batch), {"step": step})
        if operation != table.append:
            expected = [row for row in expected if row[0] not in dict(batch)]
        if operation != table.delete:
            expected += batch
        assert_stored(table, expected)
    table.delete(rows(*expected))
    assert_stored(table, [])
    assert table.marks == {"step": 9}


def test_partition_overwrite_preserves_files_in_other_partitions(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["key"], VALUE_PARTITIONING)
    table.append(rows(("a", 1), ("b", 2), ("c", 2)))
    other_partition_files = list_parquet_files(f"{table.path}/part=2")
    assert table.replace_folders("part=1", rows(("a", 2), ("d", 1))) == 2
    assert_rows_equal(table.read("part=1"), [("d", 1)])
    table.replace_folders("part=1", rows())
    assert_stored(table, [("a", 2), ("b", 2), ("c", 2)])
    assert other_partition_files < list_parquet_files(table.path)


def test_save_overwrites_table_with_rows_read_from_same_path(spark, rows, tmp_path):
    path = str(tmp_path / "table")
    save(save(rows(("a", 1), ("b", 2)), path).where("value = 2"), path)
    assert_rows_equal(spark.read.parquet(path), [("b", 2)])
