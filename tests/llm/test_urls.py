"""Tests for URL filtering rules and the boosted-tree classifier. All URLs are synthetic."""

import random
from importlib.resources import files

import duckdb
import pytest

from starloom.llm.queries import URL_RULES, url_verdicts
from starloom.llm.urls import UrlModel, apply_rules, lexical_features, build_seed_labels
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

_CASES = [
    (
        "ftp://WWW.Example.COM/en/A?x#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("x://net/es/://a.com/\n", "net", "/es/://a.com/\n", "net/es/", "block"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    ("http://a.org/" + "x/" * 50_000, "a.org", "/" + "x/" * 50_000, None, None),
]


def apply_rules_to_urls(spark, urls, rules=URL_RULES):
    pages_df = make_df(spark, "page_id long, url string", [(None, url) for url in urls])
    return apply_rules(with_conflicting_columns(pages_df), rules)


def make_labelled_urls(seed, count):
    """Yield (url, blocked) pairs; blocked URLs have random-character hosts and tend to have more parameters."""
    rng = random.Random(seed)
    for _ in range(count):
        is_blocked = rng.random() < 0.3
        vocabulary = (
            list("qxzk0123456789")
            if is_blocked
            else "news shop wiki mail my the 24".split()
        )
        host_parts = rng.choices(
            vocabulary, k=rng.randint(6, 12) if is_blocked else rng.randint(2, 3)
        )
        host = "".join(host_parts) + rng.choice([".test", ".example"])
        query = "&".join(["p=1"] * rng.randint(0, 5 if is_blocked else 1))
        yield f"http://{host}/{rng.randrange(99)}?{query}", is_blocked


def fit(spark, examples):
    labelled_df = make_df(spark, "url string, blocked boolean", examples)
    return UrlModel.fit(labelled_df, labelled_df)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark, [*make_labelled_urls(0, 600), (None, True), ("http://a.test", None)]
    )


def test_longest_matching_rule_takes_precedence(spark):
    actual_df = apply_rules_to_urls(spark, [url for url, *_ in _CASES]).select(
        "host", "path", "rule", "verdict"
    )
    assert_rows_equal(actual_df, [expected for _, *expected in _CASES])


def test_lexical_features_match_hand_computed_values(spark):
    row = (
        apply_rules_to_urls(spark, ["x://a-1./b/c?d=%20&e#f&g"])
        .withColumns(lexical_features())
        .first()
    )
    assert (row.host_depth, row.path_depth, row.parameters, row.escapes) == (1, 2, 2, 1)
    assert (row.host_entropy, row.host_digit_ratio, row.digit_ratio) == (
        2,
        0.25,
        3 / 24,
    )


def test_classifies_unseen_urls_accurately(spark, model):
    held_out = dict(make_labelled_urls(1, 400))
    predictions = model.judge(apply_rules_to_urls(spark, held_out, rules=[])).collect()
    assert sum(
        (row.verdict == "block") == held_out[row.url] for row in predictions
    ) > 0.95 * len(predictions)


def test_classifies_edge_case_and_duplicate_urls_with_rules_taking_precedence(
    spark, model
):
    predictions = model.judge(
        apply_rules_to_urls(spark, [url for url, *_ in _CASES] * 2)
    ).collect()
    verdicts_by_rule = {rule: {verdict} for *_, rule, verdict in _CASES} | {
        None: {"allow", "block"}
    }
    assert len(predictions) == 2 * len(_CASES)
    assert all(
        row.verdict in verdicts_by_rule[row.rule] and 0 <= row.block_score <= 1
        for row in predictions
    )
    assert model.judge(apply_rules_to_urls(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("x://a", True)], "block")]
)
def test_verdict_is_constant_with_fewer_than_two_classes(spark, examples, verdict):
    assert (
        fit(spark, examples)
        .judge(apply_rules_to_urls(spark, ["http://b.org/"]))
        .first()
        .verdict
        == verdict
    )


def test_seed_labels_require_whole_word_match_or_allow_rule(spark):
    urls = ["x://big-casino7.com/", "x://roads.com/", "x://roads.org/", "x://a.net/es/"]
    assert_rows_equal(
        build_seed_labels(apply_rules_to_urls(spark, urls)),
        [(urls[0], True), (urls[1], False)],
    )


def test_sample_rule_results_match_reference_sql(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/pages.parquet").create_view("pages")
        sql = files("starloom.llm").joinpath("sql/url_rule_matches.sql").read_text()
        expected = connection.sql(sql).fetchall()
    actual_df = url_verdicts(spark, large_dir)
    rule_verdict_expr = "if(rule IS NULL, NULL, verdict)"
    assert_rows_equal(
        actual_df.selectExpr("page_id", "host", "path", "rule", rule_verdict_expr),
        expected,
    )
    model_verdicts = [row.verdict for row in actual_df.where("rule IS NULL").collect()]
    assert 0 < model_verdicts.count("block") < 0.1 * model_verdicts.count("allow")
