import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from leashline.llm.corpus import SCHEMAS, in_fold, read_corpus
from leashline.llm.quality_classifier import (
    NetworkSettings,
    fit_network,
    score_quality,
    train_quality_classifier,
)
from leashline.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    train_ngram_quality_model,
)
from leashline.llm.queries import quality_scores, quality_verdicts
from leashline.llm.word_vectors import (
    DIMENSIONS,
    compute_context_sums,
    train_word_vectors,
)
from leashline.sources.formats import create_local_table
from tests.compare import assert_same_rows
from tests.llm.builders import (
    assert_extra_columns_preserved,
    make_document,
    documents,
    with_conflicting_columns,
    split_words,
)

REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "a ", "a ", "a\n", "b\n", " ", "é|"]), max_size=25
).map("".join)


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    non_blank_lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(non_blank_lines) - len(set(non_blank_lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def rule_model(spark, sample_corpus):
    labels = read_corpus(spark, sample_corpus, "labels").where(~in_fold(0, 3))
    return train_ngram_quality_model(read_corpus(spark, sample_corpus), labels)


@pytest.fixture(scope="module")
def scores(spark, sample_corpus):
    return quality_scores(spark, sample_corpus).collect()


def test_base_metrics_match_reference(spark, corpus):
    verdicts = quality_verdicts(spark, corpus).collect()
    expected = [
        (row.doc_id, *reference_base_metrics(row.text))
        for row in read_corpus(spark, corpus).collect()
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert all(
        row.kept == (not row.base_failed and row.quality >= 0.5) for row in verdicts
    )


@given(st.lists(REPETITIVE_TEXTS, min_size=1))
def test_metrics_are_independent_of_other_texts_in_batch(rule_model, texts):
    columns = list(rule_model.judge(pa.array(texts), QualityThresholds()).values())
    assert list(zip(*columns[:6])) == [reference_base_metrics(text) for text in texts]


def test_rules_reject_low_quality_held_out_documents(spark, sample_corpus, rule_model):
    docs = with_conflicting_columns(
        read_corpus(spark, sample_corpus), "kept", "n_words", "quality"
    )
    verdicts = apply_quality_rules(docs, rule_model)
    assert_extra_columns_preserved(verdicts)
    true_labels = dict(
        read_corpus(spark, sample_corpus, "labels")
        .where(in_fold(0, 3))
        .select("doc_id", "quality")
        .collect()
    )
    eval_rows = [
        row
        for row in verdicts.where("NOT base_failed").collect()
        if row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in eval_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.95
        )
    assert (
        np.mean([(row.quality - true_labels[row.doc_id]) ** 2 for row in eval_rows])
        < 0.02
    )


def test_classifier_meets_held_out_auc_and_accuracy_thresholds(
    spark, sample_corpus, scores
):
    true_labels = dict(
        read_corpus(spark, sample_corpus, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    eval_rows = [row for row in scores if row.held_out and row.doc_id in true_labels]
    negative_scores, positive_scores = (
        [row.score for row in eval_rows if true_labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.less.outer(negative_scores, positive_scores).mean() >= 0.98
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_corpus, scores, out_dir
):
    flipped = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    labels = read_corpus(spark, sample_corpus, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{out_dir}/labels.parquet")
    read_corpus(spark, sample_corpus).repartition(3).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, out_dir).collect(), scores)


def test_scores_all_edge_case_rows_and_identical_texts_equally(spark, odd_corpus):
    docs = with_conflicting_columns(read_corpus(spark, odd_corpus), "score")
    scored = score_quality(
        docs, train_quality_classifier(docs, read_corpus(spark, odd_corpus, "labels"))
    )
    assert_extra_columns_preserved(scored)
    rows = [
        (text or "", score) for text, score in scored.select("text", "score").collect()
    ]
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert len(set(rows)) == len(dict(rows))


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [make_document(1, "a few words")])
    labels = create_local_table(spark, [], SCHEMAS["labels"])
    assert (
        score_quality(docs, train_quality_classifier(docs, labels)).first().score == 0.5
    )
    assert (
        apply_quality_rules(docs, train_ngram_quality_model(docs, labels))
        .first()
        .quality
        == 0.5
    )


def test_context_sums_are_additive_and_respect_document_boundaries(spark):
    rows = [
        make_document(1, "red fox runs far away"),
        make_document(2, "alone"),
        make_document(3, "Blue 42 fox!"),
    ]
    combined = compute_context_sums(documents(spark, rows).coalesce(1))
    first, single_word, last = (
        compute_context_sums(documents(spark, [row])) for row in rows
    )
    assert (
        first.any() and not single_word.any() and np.array_equal(combined, first + last)
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    rng = random.Random(6)
    templates = {
        "we feed {} some meat": ["cat", "dog"],
        "they drive {} too fast": ["car", "van"],
    }
    texts = [
        template.format(rng.choice(templates[template]))
        for template in list(templates) * 50
    ]
    vectors = train_word_vectors(
        documents(spark, [make_document(*row) for row in enumerate(texts)])
    )
    cat, dog, car = vectors.pool(pa.array(["cat", "dog", "car"]))[:, :DIMENSIONS]
    assert np.linalg.norm(cat - dog) < 0.1 * np.linalg.norm(cat - car)


def test_network_learns_nonlinear_xor_boundary():
    inputs = np.random.default_rng(7).normal(50, 10, (1_000, 2))
    targets = ((inputs[:, 0] > 50) ^ (inputs[:, 1] > 50)).astype(int)
    network = fit_network(inputs[:700], targets[:700], NetworkSettings())
    assert np.mean(network.logits(inputs[700:]).argmax(axis=1) == targets[700:]) > 0.93
