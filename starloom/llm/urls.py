"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The classifier uses only lexical features and domain suffix statistics, so it generalises from
labelled URLs to unseen hosts. All processing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from starloom.llm.sampling import bounded_sample
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join
from starloom.sources.scratch import materialize

# Hostname keywords that indicate gambling, drug sales, pornography, spam or advertising.
ABUSE_WORDS = (
    "ads adult bets betting casino pills poker porn spam tracker viagra xxx".split()
)

# Suffix lengths (in DNS labels) to compute statistics for: top-level and second-level domains.
_SUFFIX_LABELS = (1, 2)

# Pseudocount used to smooth each suffix's block rate towards the global rate.
_PRIOR_URL_COUNT = 20

# Hosts are hashed into folds, and each URL gets an out-of-fold block rate to avoid target leakage.
# Otherwise the model would infer an example's label from its suffix and ignore lexical features.
_FOLDS = 5


class Rule(NamedTuple):
    """Assigns `verdict` to a host and its subdomains for all paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path as they are written in a URL."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the longest matching `rule` and its `verdict`.

    The host follows the first `://`, with A-Z lowercased. The path excludes the query and fragment.
    Both are empty if the URL is null or has no `://`. Rule and verdict are null if no rule matches.
    """
    host, path = col("host"), col("path")
    match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host)), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match = match.when(is_match, outcome)
    parsed_df = _parse_urls(pages.select("page_id", "url"))
    return parsed_df.withColumn("match", match).select(*parsed_df.columns, "match.*")


def build_seed_labels(
    df: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Derive weak labels (`url`, `blocked`) from `apply_rules` output for an unreviewed crawl.

    URLs whose host contains one of `abuse_words` are labelled blocked. Other URLs that match an
    allow rule are labelled not blocked. Block rules are ignored because they may target site
    sections that are lexically indistinguishable from allowed ones.
    """
    is_abusive = arrays_overlap(split("host", "[^a-z]+"), lit(list(abuse_words)))
    labelled_df = df.where(is_abusive | (col("verdict") == "allow"))
    return labelled_df.select("url", is_abusive.alias("blocked"))


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and a GBT classifier. `trees` is None unless both classes have examples."""

    suffixes: DataFrame
    blocked_share: float
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        crawl_df: DataFrame,
        max_examples: int = 100_000,
        num_trees: int = 20,
        max_depth: int = 3,
    ) -> UrlModel:
        """Train on the `url` and `blocked` columns of `labelled_df`, ignoring null labels.

        `crawl_df` holds the `url`s to classify. Suffix statistics use all rows of both inputs,
        while the classifier trains on at most `max_examples`.
        """
        label = col("blocked").cast("boolean").cast("int").alias("label")
        labels = materialize(
            labelled_df.select("url", label).dropna(subset="label").distinct()
        )
        prior = labels.agg(avg("label")).first()[0] or 0.0
        suffix_stats = materialize(_compute_suffix_statistics(labels, crawl_df, prior))
        if prior in (0, 1):
            return cls(suffix_stats, prior, None)
        sample_df = _parse_urls(bounded_sample(labels, max_examples, "url", "label"))
        examples = _with_features(sample_df, suffix_stats, prior)
        # Tree splits depend on partitioning, so use one sorted partition for deterministic results.
        train_df = examples.repartition(1).sortWithinPartitions("url", "label")
        gbt = GBTClassifier(maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=1)
        return cls(
            suffix_stats,
            prior,
            gbt.fit(materialize(train_df.select("features", "label"))),
        )

    def judge(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `block_score` to `apply_rules` output and use it to fill in null verdicts.

        Null, malformed and duplicate URLs are scored normally. Empty input returns an empty
        DataFrame.
        """
        scored_df, score = df, lit(self.blocked_share)
        if self.trees is not None:
            scored_df = self.trees.transform(
                _with_features(df, self.suffixes, self.blocked_share)
            )
            score = vector_to_array(col("probability"))[1]
        predicted_verdict = when(col("block_score") >= threshold, "block").otherwise(
            "allow"
        )
        result_df = scored_df.select(*df.columns, score.alias("block_score"))
        return result_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over `url`, `host` and `path`, keyed by feature name."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lower_host = translate(host, ascii_uppercase, ascii_lowercase)
    return df.withColumns({"url": url, "host": lower_host, "path": path})


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    return coalesce(when(text != "", entropy), lit(0.0))


def _host_suffix(labels: int) -> Column:
    return substring_index("host", ".", -labels)


def _host_fold() -> Column:
    return pmod(F.hash("host"), _FOLDS)


def _compute_suffix_statistics(
    labels: DataFrame, crawl_df: DataFrame, prior: float
) -> DataFrame:
    """Compute the crawl share and smoothed out-of-fold block rates per `level` and `suffix`."""

    def compute_block_rate(fold: int) -> Column:
        label = when(_host_fold() != fold, col("label"))
        return (count_if(label == 1) + _PRIOR_URL_COUNT * prior) / (
            count(label) + _PRIOR_URL_COUNT
        )

    suffixes = posexplode(array(*map(_host_suffix, _SUFFIX_LABELS))).alias(
        "level", "suffix"
    )
    return (
        _parse_urls(union_by_name([labels, crawl_df.select("url")]))
        .select(suffixes, "host", "label")
        .groupBy("level", "suffix")
        .agg(
            (count_if(col("label").isNull()) / max(crawl_df.count(), 1)).alias(
                "popularity"
            ),
            array(*map(compute_block_rate, range(_FOLDS))).alias("risk"),
        )
    )


def _with_features(df: DataFrame, suffix_stats: DataFrame, prior: float) -> DataFrame:
    features = list(lexical_features().values())
    for level, num_labels in enumerate(_SUFFIX_LABELS):
        popularity_column = f"popularity_{level}"
        risk_column = f"risk_{level}"
        stats = suffix_stats.where(col("level") == level).drop("level")
        stats = stats.toDF("suffix", popularity_column, risk_column)
        df = skew_join(
            df.withColumn("suffix", _host_suffix(num_labels)), stats, "suffix", "left"
        )
        features.append(coalesce(popularity_column, lit(0)))
        features.append(coalesce(get(risk_column, _host_fold()), lit(prior)))
    return df.withColumn(
        "features", array_to_vector(array(features).cast("array<double>"))
    )
