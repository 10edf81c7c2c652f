"""Toxicity scoring with Kneser-Ney language models trained on toxic and non-toxic documents.

A text's margin is its mean log-likelihood under the toxic model minus that under the non-toxic one.
One margin uses word bigrams. The other uses character n-grams within words, which generalises to
word forms unseen in training. A logistic calibration curve converts the margins to a probability.
It is fitted on the out-of-fold margins of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.llm.batches import Batches, split_batches_by_bytes, map_batches
from starloom.llm.documents import boxed, text_or_empty
from starloom.llm.kneser_ney import NgramCounts, ModelSpec
from starloom.llm.ngrams import WORD_BITS, Words
from starloom.llm.originals import deduplicate_sample
from starloom.llm.sampling import bounded_sample
from starloom.llm.sharded_models import ShardGroup, ShardedModels
from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join
from starloom.operators.selection import top_per_group
from starloom.operators.sizes import broadcast_if_small
from starloom.sources.scratch import materialize

WORD_BIGRAM_SPEC = ModelSpec(
    WORD_BITS, order=2, vocabulary=1 << 20, min_ratio=16, min_g=16
)
SPELLING_SPEC = ModelSpec(8, order=6, vocabulary=256, min_ratio=8, min_g=24)

_VIEW_SPECS = (WORD_BIGRAM_SPEC, SPELLING_SPEC)
_MARGIN_COLUMNS = ("word_margin", "spelling_margin")
_FOLDS = 3
_BATCH_BYTES = 1 << 20
_TEXT_BYTES_PER_SHARD = 4 << 20
_TEXT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class ToxicityModel:
    """Language models and the logistic calibration that maps their margins to a probability."""

    models: ShardedModels
    slopes: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, examples_per_class: int = 25_000
    ) -> ToxicityModel:
        """Train on `documents` joined by `doc_id` to the binary `toxic` column of `labels`.

        At most `examples_per_class` ids are sampled per class, and near-duplicate texts count once.
        The models keep every n-gram in those texts, regardless of frequency. Null labels and ids
        are ignored, and an id with conflicting labels is treated as toxic. With no toxic examples,
        every text scores 0. With only toxic examples, every text that contains words scores 1.
        """
        examples = _build_training_examples(documents, labels, examples_per_class)
        text_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
        shard_count = text_bytes // _TEXT_BYTES_PER_SHARD + 1
        models = ShardedModels(examples, _count_ngrams, _VIEW_SPECS, shard_count)
        margins = _with_margins(examples, models).toArrow().to_pandas()
        *slopes, intercept = _fit_calibration_curve(
            margins.sort_values([*_MARGIN_COLUMNS, "label"])
        ).tolist()
        return cls(models, slopes, intercept)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each document for toxicity.

        Returns `doc_id`, `text_hash`, `words`, `word_margin`, `spelling_margin` and `score`. The
        score ranges from 0 to 1 and depends only on the document's full text. Text that is null,
        empty or has no words scores 0. Empty input returns an empty DataFrame.
        """
        texts = _sanitise_texts(documents).withColumn("fold", lit(_FOLDS))
        logit = sum(
            slope * col(name) for slope, name in zip(self.slopes, _MARGIN_COLUMNS)
        )
        score = when(
            col("words") > 0, 1 / (1 + exp(-logit - self.intercept))
        ).otherwise(0.0)
        return _with_margins(texts, self.models).drop("fold").withColumn("score", score)

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, with all their columns.

        The documents are shuffled only if the set of rejected keys is too large to broadcast.
        """
        toxic_df = self.score(documents).where(col("score") >= threshold)
        rejected = materialize(toxic_df.select(_TEXT_KEY).distinct())
        rejected = broadcast_if_small(rejected, rejected.count())
        keyed_df = _sanitise_texts(documents, boxed(documents)).drop("text")
        return skew_join(
            keyed_df, rejected, _TEXT_KEY, "left_anti", null_safe=True
        ).select("row.*")


def _sanitise_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        make_valid_utf8(text_or_empty()).alias("text"),
        *extra_columns,
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a deduplicated training sample with `doc_id`, `text`, `label`, `weight` and `fold`.

    Without near-duplicate removal, every rare word in a heavily duplicated toxic page would count
    as toxic. The remaining documents are reweighted to preserve the class proportions.
    """
    labelled = _sanitise_texts(documents).join(
        broadcast(_sample_labels(labels, limit)), "doc_id"
    )
    unique_by_id = top_per_group(labelled, ["doc_id"], ["text_hash"], 1, "copy")
    sample_df = materialize(unique_by_id.select(*_TEXT_KEY, "text", "label", "weight"))
    deduplicated_df = deduplicate_sample(sample_df)
    class_weights = dict(
        sample_df.groupBy("label").agg(count("*") * F.max("weight")).collect()
    )
    class_counts = dict(deduplicated_df.groupBy("label").count().collect())
    weights = lit(
        [class_weights.get(label, 0) / class_counts.get(label, 1) for label in (0, 1)]
    )
    fold = pmod(F.hash("text"), _FOLDS)
    return deduplicated_df.withColumns({"weight": get(weights, "label"), "fold": fold})


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` ids per class, with the inverse sampling rate as `weight`."""
    labels_by_id = materialize(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(boolean(toxic)) AS label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    counts = dict(labels_by_id.groupBy("label").count().collect())
    samples = []
    for label in (0, 1):
        sample = bounded_sample(
            labels_by_id.where(col("label") == label), limit, "doc_id"
        )
        samples.append(
            sample.withColumn("weight", lit(max(counts.get(label, 0) / limit, 1.0)))
        )
    return union_by_name(samples)


def _extract_ngrams_by_view(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    return [words.pairs(), words.spellings(SPELLING_SPEC.order)]


def _count_ngrams(batches: Batches) -> Iterator[list[NgramCounts]]:
    """Count n-grams by view and label, first with each fold held out and then over all examples.

    Each word bigram is counted once per document, so repeated lines do not inflate the counts.
    """
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words = Words(batch["text"])
        doc_indices = np.arange(len(batch)).repeat(np.diff(words.bounds))
        is_first_occurrence = ~pd.Index(words.shingles(2) + doc_indices).duplicated()
        fold_label_codes = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
            doc_indices
        ]
        tables = []
        for (ngrams, _), ngrams_per_word in zip(
            _extract_ngrams_by_view(words), (1, words.sizes)
        ):
            is_counted = is_first_occurrence.repeat(ngrams_per_word)
            codes, uniques = pd.factorize(ngrams[is_counted], size_hint=1 << 16)
            bins = (
                codes * 2 * _FOLDS
                + fold_label_codes.repeat(ngrams_per_word)[is_counted]
            )
            freqs = np.bincount(bins, minlength=len(uniques) * 2 * _FOLDS).reshape(
                -1, _FOLDS, 2
            )
            total = freqs.sum(axis=1, keepdims=True)
            counts = np.hstack([total - freqs, total]).reshape(-1, 2 * (_FOLDS + 1))
            tables.append(NgramCounts(uniques, counts.astype(np.uint32)))
        yield tables


def _with_margins(texts: DataFrame, models: ShardedModels) -> DataFrame:
    """Replace `text` with margins from the models trained with the row's `fold` held out."""
    df = _score_shard_group(texts, models.first_load)
    for group in models.later_loads():
        partials = _score_shard_group(texts, group).select(
            *_TEXT_KEY, struct(*_MARGIN_COLUMNS).alias("more")
        )
        partials = materialize(partials.dropDuplicates(_TEXT_KEY))
        sums = {name: col(name) + col("more")[name] for name in _MARGIN_COLUMNS}
        df = (
            skew_join(df, partials, _TEXT_KEY, null_safe=True)
            .withColumns(sums)
            .drop("more")
        )
    return df


def _score_shard_group(
    texts: DataFrame, shard_group: Broadcast[ShardGroup]
) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                words = Words(fold_batch["text"])
                views = enumerate(_extract_ngrams_by_view(words))
                margins = [
                    shard_group.value.margins(view, fold, *ngrams)
                    for view, ngrams in views
                ]
                yield [
                    *fold_batch.drop_columns("text").columns,
                    np.diff(words.bounds),
                    *margins,
                ]

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    ]
    score_fields = ["words long", *(f"{name} double" for name in _MARGIN_COLUMNS)]
    return map_batches(
        texts, score_batches, ", ".join(passthrough_fields + score_fields)
    )


def _fit_calibration_curve(examples: pd.DataFrame) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return its slopes and intercept.

    A ridge penalty keeps the coefficients finite if the classes are perfectly separable.
    """
    margins = examples[list(_MARGIN_COLUMNS)].to_numpy()
    is_toxic = examples["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return np.append(
            np.zeros(len(_MARGIN_COLUMNS)), np.inf if is_toxic.any() else -np.inf
        )
    features = np.column_stack([margins, np.ones(len(margins))])
    scales = np.maximum(np.abs(features[is_toxic]).mean(axis=0), 1e-6)
    features = features / scales
    weights = examples["weight"].to_numpy()
    coefficients = np.zeros(len(scales))
    ridge = 0.01 * np.eye(len(scales))
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = (
            features.T @ (weights * (probabilities - is_toxic)) + ridge @ coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return coefficients / scales
