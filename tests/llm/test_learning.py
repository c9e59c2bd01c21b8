"""Tests for components shared by the three classifiers: features, sampling, the optimiser and calibration."""

import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leashline.llm import features
from leashline.llm.calibration import fit_sigmoid, fit_temperature, sigmoid, softmax
from leashline.llm.examples import SampleLimits, draw_balanced_sample, fit_on_sample
from leashline.llm.features import SparseRows
from leashline.llm.ftrl import FtrlSettings, fit_ftrl
from leashline.llm.language import train_language_model
from leashline.llm.quality_rules import train_ngram_quality_model
from leashline.llm.tasks import MAX_SLICE_ROWS, normalize_text_array, iter_slices
from leashline.sources.formats import create_local_table
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    generate_text,
    split_words,
)

TEXTS = normalize_text_array(pa.array(["left out", *EDGE_CASE_TEXTS]))[1:]


def split_by_text(symbols) -> list[np.ndarray]:
    return np.split(symbols.values, symbols.offsets[1:-1])


def test_word_and_letter_tokenization_match_python_reference():
    word_ids, vocabulary = features.words(TEXTS)
    assert [vocabulary.take(row).to_pylist() for row in split_by_text(word_ids)] == [
        split_words(text) for text in EDGE_CASE_TEXTS
    ]
    for row, text in zip(
        split_by_text(features.normalize_letters(TEXTS)), TEXTS.to_pylist(), strict=True
    ):
        letter_runs = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split()
        assert "".join(map(chr, row)) == " ".join(["", *letter_runs, ""])


@pytest.mark.parametrize("at_once", [3, 1 << 20])
def test_ngrams_are_counted_per_text_for_any_chunk_size(at_once, monkeypatch):
    monkeypatch.setattr(features, "_SYMBOLS_AT_ONCE", at_once)
    ngram_counts = features.count_ngrams((features.to_code_points(TEXTS), (1, 3)))
    for index, text in enumerate(TEXTS.to_pylist()):
        expected_counts = Counter(
            text[start : start + n]
            for n in (1, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(ngram_counts.row(index)[1]) == sorted(expected_counts.values())
        assert np.linalg.norm(ngram_counts.damped().row(index)[1]) == pytest.approx(
            bool(text) * 1.0, abs=1e-6
        )


def test_slices_are_bounded_and_cover_every_row():
    texts = pa.array(["x" * 60, "x" * 60, "x" * 500, None, *[""] * MAX_SLICE_ROWS])
    bounds = [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 100)
    ]
    assert bounds == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 3 + MAX_SLICE_ROWS),
        (3 + MAX_SLICE_ROWS, 4 + MAX_SLICE_ROWS),
    ]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rng = random.Random(2)
    rows = [(generate_text(rng, 10), "common") for _ in range(900)] + [
        (generate_text(rng, 10), "rare") for _ in range(10)
    ]
    docs = create_local_table(
        spark,
        rows + [rows[0]] * 500 + [("unlabelled", None)],
        "text string, label string",
    )

    sample = draw_balanced_sample(docs, SampleLimits(rows=60))
    sampled_rows = sorted(sample.rows.select("text", "label").collect())
    assert sample.class_sizes == {"common": 900, "rare": 10}
    assert Counter(label for _, label in set(sampled_rows)) == {
        "common": 50,
        "rare": 10,
    }
    repartitioned_sample = draw_balanced_sample(
        docs.repartition(3), SampleLimits(rows=60)
    )
    assert (
        sorted(repartitioned_sample.rows.select("text", "label").collect())
        == sampled_rows
    )

    byte_limited_rows = (
        draw_balanced_sample(docs, SampleLimits(rows=60, text_bytes=1_000))
        .rows.select("text", "label")
        .collect()
    )
    assert (
        set(byte_limited_rows) < set(rows)
        and 900 < sum(len(text.encode()) for text, _ in byte_limited_rows) <= 1_000
    )


@pytest.mark.parametrize("count", [0, 1_200])
def test_fit_receives_full_sample_sorted_by_key(spark, count):
    rows = [(str(i), "ab"[i % 2]) for i in range(count)]
    sample = draw_balanced_sample(
        create_local_table(spark, rows, "text string, label string"), SampleLimits()
    )
    received = fit_on_sample(
        sample, lambda texts: {"copy": texts}, "copy string", lambda examples: examples
    )
    labels = [received.classes[target] for target in received.targets]
    assert sorted(
        zip(received.features["copy"].to_pylist(), labels, strict=True)
    ) == sorted(rows)
    assert received.features["key"].to_pylist() == sorted(
        row.key for row in sample.rows.collect()
    )


@pytest.mark.parametrize(
    "train",
    [
        train_language_model,
        lambda docs: train_ngram_quality_model(
            docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
        ),
    ],
    ids=["language", "quality"],
)
def test_training_does_not_collect_features_to_driver(spark, train):
    # Synthetic data: random letters whose n-grams produce about 30 MB of features.
    rng = random.Random(5)
    texts = (
        "".join(rng.choices(string.ascii_lowercase, k=3_500)) for _ in range(1_000)
    )
    docs = documents(
        spark, [make_document(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    )
    tracemalloc.start()
    try:
        train(docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 << 20


def test_l1_penalty_keeps_only_informative_features():
    rng = np.random.default_rng(3)
    targets = rng.integers(3, size=600)
    buckets = np.column_stack([targets, 10 + rng.integers(2_000, size=600)]).ravel()
    vectors = SparseRows(buckets, np.ones(1_200, np.float32), np.arange(0, 1_201, 2))
    dense, sparse = (
        fit_ftrl(vectors, targets, np.arange(600), 3, FtrlSettings(l1=l1))
        for l1 in (0.0, 2.0)
    )
    assert np.count_nonzero(dense.slots) > 400 and np.flatnonzero(
        sparse.slots
    ).tolist() == [0, 1, 2]
    assert np.array_equal(sparse.logits(vectors).argmax(axis=1), targets)


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(4)
    logits = rng.normal(0, 2, (200_000, 3))
    targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(logits * 4, targets) == pytest.approx(4, 0.05)
    outcomes = (rng.random(200_000) < sigmoid(0.5 * logits[:, 0] - 1)).astype(int)
    assert fit_sigmoid(logits[:, 0], outcomes) == pytest.approx((0.5, -1), abs=0.05)


def test_calibration_is_not_overconfident_on_separable_data():
    logits = np.array([[3.0, 0], [0, 3.0]] * 10)
    targets = np.array([0, 1] * 10)
    assert 0.9 < softmax(logits / fit_temperature(logits, targets)).max() < 0.99
