"""Tests for shuffling and sharding with a Feistel permutation."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starloom.llm.ordering import sort_globally
from starloom.llm.queries import shuffled_shards
from starloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    read_source_records,
)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 1000, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(col("id")))
    rows = permuted_df.withColumn("back", permutation.invert(col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutes_subset_of_trillion_row_range_independently(spark):
    permutation = FeistelPermutation(10**12 + 7)
    permuted_df = spark.range(10**12 - 2000, 10**12).withColumn(
        "to", permutation.apply(col("id"))
    )
    assert permuted_df.where(permutation.invert(col("to")) != col("id")).isEmpty()
    assert abs(permuted_df.corr("id", "to")) < 0.1


def test_assigns_unique_slots_to_edge_case_rows_and_preserves_columns(spark):
    df = documents(spark, make_edge_case_rows())
    sharded_df = assign_shards(df.withColumn("SLOT", lit("old")), 7)
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    assert_rows_equal(sharded_df.drop("shard", "slot"), df)
    expected = [
        (position % 7, position // 7) for position in range(len(make_edge_case_rows()))
    ]
    assert_rows_equal(sharded_df.select("shard", "slot"), expected)


def test_shard_assignment_depends_on_seed_not_input_order(spark):
    def collect_assignments(df, seed):
        return set(
            assign_shards(df, 5, seed=seed)["doc_id", "text", "shard", "slot"].collect()
        )

    baseline = collect_assignments(documents(spark, make_edge_case_rows()), 1)
    assert baseline == collect_assignments(
        documents(spark, make_edge_case_rows()[::-1]).repartition(5), 1
    )
    assert (
        len(baseline & collect_assignments(documents(spark, make_edge_case_rows()), 2))
        < 10
    )


def test_global_sort_spreads_hot_key_across_partitions(spark):
    df = spark.range(300_000).selectExpr("7 AS doc_id", "sha2(string(id), 256) AS text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            sort_globally(df, ["doc_id"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 100_000


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard, count in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_shards_sample_data_without_python_udfs(spark, sample_dir):
    result_df = shuffled_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_source_records(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(result_df.select("doc_id", "size", "text_crc32"), expected)
    counts = Counter(row.shard for row in result_df.collect())
    assert (
        set(counts) == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
