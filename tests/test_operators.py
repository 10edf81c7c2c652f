"""Test the generic operators against reference implementations and under data skew."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lit,
    md5,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from starloom.functions import dates
from starloom.operators import sizes
from starloom.operators.concurrency import run_concurrently
from starloom.operators.conform import conform
from starloom.operators.frames import date_series
from starloom.operators.graph import connected_components, find_terminal_nodes
from starloom.operators.hot_keys import find_hot_keys
from starloom.operators.joins import left_join_children, lookup_join, skew_join
from starloom.operators.prefilter import packed_prefilter, prefilter
from starloom.operators.selection import top_per_group
from starloom.operators.sequences import Lead, Lag, RunningMax, RunningSum, Sequences
from tests.support import assert_rows_equal, get_executed_plan, make_df, settings

# Simulate terabyte-scale input with a few megabytes: disable broadcasts and lower AQE thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    payload = md5(col("id").cast("string"))
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), payload.alias("payload")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), "key", "left")
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key", "count").agg(F.max("payload"))
        )


def get_max_partition_row_count(df):
    """Return the row count of the largest partition, with AQE partition coalescing disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return max(df.rdd.glom().map(len).collect())


def test_sampling_detects_hot_keys_only_for_large_input(spark, monkeypatch):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert find_hot_keys(df, "key") == {}
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 1 << 20)
    assert set(find_hot_keys(df, "key")) == {-1, None}


def test_salt_count_is_proportional_to_key_frequency(spark, as_if_large):
    key_expr = (
        "CASE WHEN id < 3000 THEN -1 WHEN id < 3350 THEN -2 ELSE id % 100 END AS key"
    )
    assert find_hot_keys(spark.range(6400).selectExpr(key_expr), "key") == {
        -1: 32,
        -2: 4,
    }


@pytest.mark.parametrize("payload", ["payload", "'the same in every row'"])
def test_left_join_children_splits_hot_parent_key(spark, skewed, as_if_large, payload):
    parents = spark.range(-5, 60_000).selectExpr("nullif(id, -5) AS key")
    children = skewed.withColumn("payload", expr(payload))
    with settings(spark, LARGE_DATA_CONF):
        joined_df = left_join_children(parents, children, "key")
        baseline_df = parents.join(children, "key", "left")
        assert (
            get_max_partition_row_count(joined_df)
            < 10_000
            < get_max_partition_row_count(baseline_df)
        )
    assert_rows_equal(joined_df, baseline_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "-1", "NULL"])
def test_lookup_join_distributes_matched_unmatched_or_null_hot_key(
    spark, skewed, as_if_large, how, hot_key
):
    df = skewed.withColumn("key", expr(f"if(key = 0, {hot_key}, key)"))
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS attribute")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(df, lookup_df, "key", how)
        assert get_max_partition_row_count(joined_df) < 4_000
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


def test_child_flag_propagates_to_all_rows_of_parent_across_partitions(spark):
    children = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id < 20000, id % 2, id DIV 2) key", "id"
    )
    parents = children.select("key").distinct()
    condition = col("id").isin(7, 25_000)
    with settings(spark, LARGE_DATA_CONF):
        flagged_df = left_join_children(
            parents, children, "key", hot={0: 256, 1: 512}, flag=condition
        )
        assert get_max_partition_row_count(flagged_df) < 2_000
    assert_rows_equal(
        flagged_df, children.withColumn("flag", col("key").isin(1, 12_500))
    )


def test_prefilter_does_not_shuffle_probe_side(spark, skewed):
    filtered_df = prefilter(
        skewed, make_df(spark, "key long", [(1,), (2,), (2,), (None,)]), "key"
    )
    probe_plan, _ = get_executed_plan(filtered_df).split("BroadcastExchange")
    assert "Range" in probe_plan and "Exchange" not in probe_plan
    assert_rows_equal(filtered_df.select("key"), [(1,), (2,)])


def test_prefilter_at_capacity_keeps_all_matches_with_about_10_percent_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("starloom.operators.prefilter.FILTER_WORDS", 1000)
    filtered_df = prefilter(spark.range(112_000), spark.range(12_000), "id")
    assert filtered_df.where("id < 12000").count() == 12_000
    assert filtered_df.where("id >= 12000").count() == pytest.approx(10_000, rel=0.15)


@pytest.mark.parametrize("keys", [0, 3, 12_000])
def test_packed_prefilter_matches_prefilter(spark, monkeypatch, keys):
    monkeypatch.setattr("starloom.operators.prefilter.FILTER_WORDS", 1000)
    df, keys_df = (
        spark.range(end).selectExpr("nullif(id, 0) AS id") for end in (30_000, keys)
    )
    assert_rows_equal(packed_prefilter(df, keys_df, "id"), prefilter(df, keys_df, "id"))


def test_concurrent_actions_inherit_job_group_and_finish_before_raising(spark):
    sc, completed = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_join(make_df(spark, "key int", []), make_df(spark, "key long", []), "key")


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["key"], ["payload"], 3, "rank"))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_hot_key_sequence_is_distributed_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        sequences = Sequences.of(skewed, ["key"], ["payload"], slice_rows=500)
        numbered_df = sequences.annotate(n=RunningSum(lit(1))).rows()
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(F.count("n"), F.max("n"))
            .collect()
        )
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 20_000
    assert max(row_count for _, row_count, _ in partition_stats) < 4_000


@pytest.mark.parametrize("count", [1_000, 300_000])
def test_sequence_handles_many_slices(spark, count):
    df = spark.range(count).selectExpr(
        "'hot' AS key", "format_string('%09d', id) AS place", "id"
    )
    sequences = Sequences.of(df, ["key"], ["place"], slice_rows=10)
    even_rows = sequences.annotate(n=RunningSum(lit(1))).where(col("n") % 2 == 0)
    result_df = even_rows.annotate(before=Lag(col("id"))).rows()
    gaps_df = result_df.groupBy(col("n") - col("id"), col("id") - col("before")).count()
    assert_rows_equal(gaps_df, [(1, None, 1), (1, 2, count // 2 - 1)])


@pytest.mark.parametrize("slice_rows", [10, 40, 10**6])
def test_sequences_match_window_functions_regardless_of_slice_size(spark, slice_rows):
    choice = random.Random(5).choice
    df = make_df(
        spark,
        "key string, day int, n int, value int",
        [
            (
                choice([None, "hot", f"k{n % 40}"]),
                choice([None, 1, 2]),
                n,
                choice([None, n % 9]),
            )
            for n in range(900)
        ],
    )
    value = col("value")
    predicate = col("total") % 23 == 0
    sequences = (
        Sequences.of(df, ["key"], ["day", "n"], slice_rows)
        .annotate(total=RunningSum(col("n")), top=RunningMax(value), before=Lag(value))
        .where(predicate)
        .annotate(after=Lead(value))
    )
    window = Window.partitionBy("key").orderBy("day", "n")
    window_exprs = {"total": F.sum("n"), "top": F.max(value), "before": lag(value)}
    expected_df = df.withColumns(
        {name: column.over(window) for name, column in window_exprs.items()}
    )
    assert_rows_equal(
        sequences.rows(),
        expected_df.where(predicate).withColumn("after", lead(value).over(window)),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_find_terminal_nodes_handles_chains_and_cycles(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(-50, 1000), 400)
    links = dict(zip(nodes[:200], nodes[1:201]))
    links[nodes[90]] = nodes[rng.randrange(20, 60)]
    links |= {node: rng.choice([node, *nodes[150:]]) for node in nodes[210:]}

    def traverse(node):
        path = [node]
        while path[-1] in links:
            if (next_node := links[path[-1]]) in path:
                return node, min(path[path.index(next_node) :]), None
            path.append(next_node)
        return node, path[-1], len(path) - 1

    assert_rows_equal(
        find_terminal_nodes(make_df(spark, "node long, link long", links.items())),
        map(traverse, links),
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(400, 450)),
        (7, 7),
        (-1, -1),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "value", "target"),
    [
        ("long", 2**31, "int"),
        ("string", "soon", "int"),
        ("double", 2.5, "int"),
        ("double", float("nan"), "int"),
        ("decimal(38,18)", Decimal("1.005"), "decimal(18,2)"),
        ("decimal(38,5)", Decimal("0.00125"), "decimal(38,2)"),
        ("string", "1.005", "decimal(18,2)"),
        ("long", 2**53 + 1, "double"),
    ],
)
def test_conform_rejects_invalid_or_lossy_casts(spark, ansi, kind, value, target):
    df = make_df(spark, f"n {kind}", [(value,)])
    schema = StructType.fromDDL(f"n {target}")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="not fit"):
            conform(df, schema).collect()


def test_conform_casts_string_keys_and_whole_floats_to_integers(spark):
    df = make_df(
        spark, "lag double, key string, usd int", [(-2.0, "20220811", 3), (None,) * 3]
    )
    converted_df = conform(
        df, StructType.fromDDL("key int, lag int, usd decimal(38,2)")
    )
    assert_rows_equal(converted_df, [(20220811, -2, Decimal("3.00")), (None,) * 3])


def test_conform_allows_lossless_casts_regardless_of_number_format(spark):
    values = [(" +01.500", 2**53), ("1.5e2", 10**18), ("0", 0)]
    df = make_df(spark, "usd string, weight long", values)
    converted_df = conform(df, StructType.fromDDL("usd decimal(18,2), weight double"))
    assert_rows_equal(
        converted_df, [(Decimal(usd), float(weight)) for usd, weight in values]
    )


def test_calendar_days_differ_from_full_elapsed_days(spark):
    start = dates.timestamp_literal(datetime(2022, 3, 12, 23))
    end = dates.timestamp_literal(datetime(2022, 3, 14, 1))
    day_diffs = [
        dates.lag_days(start, end),
        dates.full_days_between(start, end),
        dates.full_days_between(end, start),
    ]
    assert_rows_equal(spark.range(1).select(day_diffs), [(2, 1, -1)])


def test_date_series_is_inclusive_and_empty_for_reversed_range(spark):
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    assert_rows_equal(
        date_series(spark, start, end), [(start,), (date(2024, 2, 29),), (end,)]
    )
    assert date_series(spark, end, start).isEmpty()
