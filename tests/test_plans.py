"""Test the physical plans of the main queries with automatic broadcast joins disabled."""

import re

import pytest

from starloom.periods import FIRST_RUN
from starloom.plans.fact import build_fact_with_state, build_order_fact
from starloom.reviews import cleaning, words
from starloom.sources.operational import OrderSources, read_source
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_formatted_plan


def steps(plan, operator_name):
    """Return the description of each plan node with the given operator name."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator_name}\b", node)
    ]


def test_fact_pushes_down_filters_and_prunes_columns_in_all_five_scans(
    spark, sample_dir, plan_of
):
    sources = OrderSources.from_parquet(spark, sample_dir).entered_by(FIRST_RUN)
    scans = steps(plan_of(build_order_fact(sources)), "Scan")
    assert len(scans) == 5
    assert all("LessThanOrEqual(entered_at" in scan for scan in scans)
    assert not any("product_id" in scan or "name:" in scan for scan in scans)


def test_lines_use_partial_aggregation_and_open_flag_adds_no_shuffle(
    spark, sample_dir, plan_of
):
    sources = OrderSources.from_parquet(spark, sample_dir)
    base_plan = plan_of(build_order_fact(sources))
    flagged_plan = plan_of(build_fact_with_state(sources))
    assert "partial_sum(quantity" in base_plan
    assert (
        len(steps(base_plan, "Exchange")) == len(steps(flagged_plan, "Exchange")) == 8
    )
    assert (len(steps(base_plan, "Window")), len(steps(flagged_plan, "Window"))) == (
        0,
        1,
    )


def test_large_feed_is_parsed_once_without_shuffle(
    spark, large_dir, plan_of, as_if_large
):
    plan = plan_of(cleaning.clean_lines(read_source(spark, large_dir, "review_lines")))
    assert plan.count("parseJson") == 1
    assert not steps(plan, "Exchange")


def test_small_single_file_feed_is_repartitioned_before_parsing(
    spark, large_dir, plan_of
):
    plan = plan_of(cleaning.clean_lines(read_source(spark, large_dir, "review_lines")))
    assert plan.index("RoundRobinPartitioning") < plan.index("parseJson")


def test_term_frequencies_does_not_shuffle_individual_tokens(
    spark, sample_dir, plan_of
):
    plan = plan_of(words.term_frequencies(read_source(spark, sample_dir, "reviews")))
    review_exchange, term_exchange = steps(plan, "Exchange")
    assert "term#" not in review_exchange and "id#" not in term_exchange
