"""Tests for Kneser-Ney models and the toxicity scores built on them. Toxic terms are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import toxicity
from starloom.llm.kneser_ney import DISCOUNT, ClassModels, NgramCounts, ModelSpec
from starloom.llm.ngrams import Words
from starloom.llm.queries import toxicity_scores
from starloom.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    documents,
    make_labelled_rows,
    make_edge_case_rows,
    prose,
    rude_prose,
)
from tests.support import assert_rows_equal, make_df, read_source_records

_TRIGRAM_SHAPE = ModelSpec(symbol_bits=3, order=3, vocabulary=8, min_ratio=8, min_g=10)

# Non-toxic words that occur only in one heavily duplicated toxic document.
_NEUTRAL_TEXT = "quick wombats jump by the dock"


def fit(spark, rows, extra_labels=(), **fit_kwargs):
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [*((doc_id, label) for doc_id, _, label in rows), *extra_labels],
    )
    return ToxicityModel.fit(
        documents(spark, [row[:2] for row in rows]), labels_df, **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (1000 + n, f"{rude_prose(1000, 300)} wombat{n} " + _NEUTRAL_TEXT, 1)
        for n in range(80)
    ]
    rows_with_nulls = [
        (None, rude_prose(1, 50), 0),
        (2000, None, 0),
        (2001, prose(1, 9), None),
    ]
    return fit(
        spark,
        [*make_labelled_rows(300), *near_duplicates, *rows_with_nulls],
        [(0, 0), (5000, 1)],
    )


def reference_kneser_ney(class_counts, ngram):
    """Compute the standard recursive Kneser-Ney probability, pooling class counts at each order."""
    if not ngram:
        return 1 / 8
    lower_order_prob = reference_kneser_ney(
        [Counter(seen[1:] for seen in counter) for counter in class_counts], ngram[1:]
    )
    counts = sum(class_counts, Counter())
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    discounted_count = max(counts[ngram] - DISCOUNT, 0)
    return (
        (discounted_count + DISCOUNT * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_classes_with_proportional_counts_match_reference_model():
    ngrams, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, 150) % 400, return_counts=True
    )
    models = ClassModels(
        _TRIGRAM_SHAPE, [NgramCounts(ngrams, np.column_stack([counts, 2 * counts]))]
    )
    class_counts = [
        Counter(dict(zip(map("{:03o}".format, ngrams), counts * scale)))
        for scale in (1, 2)
    ]
    expected = [
        reference_kneser_ney(class_counts, f"{ngram:03o}") for ngram in range(512)
    ]
    assert np.allclose(models.probabilities(np.arange(512)).T, expected)


def test_classes_differ_only_on_discriminative_ngrams_and_stay_normalized():
    ngrams = np.array([0o123, 0o124, 0o345, 0o346])
    counts = np.array([[900, 90], [0, 30], [50, 5], [0, 1]])
    models = ClassModels(_TRIGRAM_SHAPE, [NgramCounts(ngrams, counts)])
    probabilities = models.probabilities(np.arange(512))
    assert np.allclose(probabilities.reshape(64, 8, 2).sum(axis=1), 1)
    assert probabilities[0o124, 1] > 100 * probabilities[0o124, 0]
    assert probabilities[0o346, 1] == probabilities[0o346, 0]


def test_ngrams_respect_word_and_document_boundaries():
    words = Words(pa.array(["Ab, c", "", "?!", " C"]))
    ngrams, offsets = words.spellings(2)
    decoded = [int(ngram).to_bytes(2, "big").lstrip(b"\0") for ngram in ngrams]
    assert decoded == [b"a", b"ab", b"b ", b"c", b"c ", b"c", b"c "]
    assert offsets.tolist() == [0, 5, 5, 5, 7]
    assert (
        words.pairs()[0][2]
        == Words(pa.array(["c"])).pairs()[0][0]
        != words.pairs()[0][1]
    )


def compute_unsharded_margins(rows, texts):
    """Fit an unsharded bigram model; return its distinct bigram count and each text's word margin."""

    def extract_bigrams(text):
        return Words(pa.array([text])).pairs()[0]

    doc_frequencies = [Counter(), Counter()]
    for _, text, label in rows:
        doc_frequencies[label].update(set(extract_bigrams(text).tolist()))
    bigrams = list(doc_frequencies[0].keys() | doc_frequencies[1].keys())
    counts = np.array(
        [[counter[bigram] for counter in doc_frequencies] for bigram in bigrams]
    )
    models = ClassModels(
        toxicity.WORD_BIGRAM_SPEC, [NgramCounts(np.array(bigrams), counts)]
    )
    return len(bigrams), [
        np.diff(np.log(models.probabilities(extract_bigrams(text)))).mean()
        for text in texts
    ]


def test_singleton_bigrams_are_counted_in_large_corpus(spark):
    rng = np.random.default_rng(0)

    def make_text(is_toxic):
        words = [f"w{n}" for n in rng.integers(5000, size=3000)]
        return " ".join(
            "grawlix" if is_toxic and n % 50 == 9 else w for n, w in enumerate(words)
        )

    rows = [(n, make_text(n % 4 == 0), int(n % 4 == 0)) for n in range(100)]
    texts = [rows[0][1], rows[1][1], make_text(True), make_text(False)]
    bigram_count, expected = compute_unsharded_margins(rows, texts)
    scores = sorted(
        fit(spark, rows).score(documents(spark, list(enumerate(texts)))).collect()
    )
    assert bigram_count > 250_000
    assert [row.word_margin for row in scores] == pytest.approx(expected)


def test_sharded_multi_pass_scoring_matches_default_scores(spark, monkeypatch):
    def collect_scores(model):
        scores_df = model.score(
            documents(spark, [*make_edge_case_rows(), (1, rude_prose(1, 90))])
        )
        scores_df = scores_df.orderBy("doc_id", "text_hash").drop("doc_id", "text_hash")
        return np.array(scores_df.collect())

    expected = collect_scores(fit(spark, make_labelled_rows(100)))
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_SHARD", 2000)
    monkeypatch.setattr("starloom.llm.sharded_models.LOAD_BYTES", 600_000)
    sharded_model = fit(spark, make_labelled_rows(100))
    assert list(sharded_model.models.later_loads())
    assert collect_scores(sharded_model) == pytest.approx(expected)


def collect_example_weights(spark, rows):
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(doc_id, label) for doc_id, _, label in rows]
    )
    examples_df = toxicity._build_training_examples(
        documents(spark, [row[:2] for row in rows]), labels_df, 100
    )
    return dict(examples_df.select("doc_id", "weight").collect())


def test_drops_only_near_duplicates_of_retained_examples(spark):
    overlapping_rows = [(n, prose(500, 100) + prose(n, 60), 0) for n in range(20)]
    duplicate_rows = [
        (20, overlapping_rows[19][1] + "end", 0),
        (21, overlapping_rows[19][1], 1),
    ]
    # Adjacent documents share exactly 80 of 100 shingles; the first and last share 70 of 110.
    chained_rows = [
        (30 + n, " ".join(f"w{10 * n + i}" for i in range(94)), 0) for n in range(3)
    ]
    short_rows = [
        (40, "", 0),
        (41, "?", 0),
        (42, "a b", 0),
        (43, "A, b", 0),
        (44, "a c", 0),
    ]
    weights_by_doc_id = collect_example_weights(
        spark, overlapping_rows + duplicate_rows + chained_rows + short_rows
    )
    assert sorted(weights_by_doc_id) == [*range(20), 21, 30, 32, 40, 42, 44]


def test_deduplication_preserves_total_class_weight(spark):
    rows = [
        *make_labelled_rows(8),
        *[(n, rude_prose(0, 100), 1) for n in range(10, 14)],
    ]
    assert collect_example_weights(spark, rows) == {
        n: 1 if n % 4 else 3 for n in range(8)
    }


def test_classifies_unseen_documents_accurately(spark, model):
    rows = [
        (n, (rude_prose if n % 2 else prose)(n, 60 + n % 500))
        for n in range(7000, 7200)
    ]
    scores = model.score(documents(spark, rows)).collect()
    assert sum((row.score >= 0.3) == row.doc_id % 2 for row in scores) >= 196


def test_scores_end_of_long_text_and_ignores_duplicated_neutral_words(spark, model):
    rows = [
        (0, prose(1, 60) + _NEUTRAL_TEXT),
        (1, prose(2, 20_000) + rude_prose(3, 60_000)),
    ]
    assert_rows_equal(
        model.drop_toxic(documents(spark, rows), 0.3).select("doc_id"), [(0,)]
    )


def test_scores_edge_cases_and_preserves_non_toxic_rows(spark, model):
    clean_rows = [row for row in make_edge_case_rows() if row[0] not in range(103, 109)]
    toxic_rows = [(201, rude_prose(1, 90)), (None, rude_prose(2, 90))]
    scores = model.score(documents(spark, make_edge_case_rows())).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert_rows_equal(
        model.drop_toxic(documents(spark, clean_rows + toxic_rows), 0.3),
        documents(spark, clean_rows),
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0), ([(1, "a b", 0)], 0), ([(1, "a b", 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    assert fit(spark, rows).score(documents(spark, [(1, "b c")])).first().score == score


def test_held_out_sample_meets_recall_and_precision_thresholds(spark, large_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()
    }
    assert len(rows_by_doc_id) == len(read_source_records(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_doc_id.items()
    )
    confusion_matrix = Counter(
        (label["toxic"], rows_by_doc_id[label["doc_id"]].predicted)
        for label in read_source_records(large_dir, "labels")
        if rows_by_doc_id[label["doc_id"]].held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    ), confusion_matrix
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    ), confusion_matrix
