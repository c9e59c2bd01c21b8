import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from leashline.llm.corpus import in_fold, read_corpus
from leashline.llm.language import identify_language, compute_idf, train_language_model
from leashline.llm.queries import language_predictions
from tests.compare import assert_same_rows, physical_plan
from tests.llm.builders import (
    assert_extra_columns_preserved,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def predictions(spark, sample_corpus):
    return language_predictions(spark, sample_corpus).collect()


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return train_language_model(read_corpus(spark, odd_corpus))


def test_held_out_predictions_are_accurate_and_calibrated(
    spark, sample_corpus, predictions
):
    true_labels = dict(
        read_corpus(spark, sample_corpus).select("doc_id", "lang").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.99
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_corpus, predictions, out_dir
):
    mislabelled = when(in_fold(2, 4), "wrong").otherwise(col("lang"))
    docs = read_corpus(spark, sample_corpus).withColumn("lang", mislabelled)
    docs.repartition(3).write.parquet(f"{out_dir}/documents.parquet")
    assert_same_rows(language_predictions(spark, out_dir).collect(), predictions)


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, model):
    docs = read_corpus(spark, odd_corpus)
    result = identify_language(
        with_conflicting_columns(docs, "lang_pred", "SCORE"), model
    )
    assert_extra_columns_preserved(result)
    rows = result.select("text", "lang_pred", "score").collect()
    assert len(rows) == docs.count() and "Exchange" not in physical_plan(result)
    for text, language, score in rows:
        if any(char.isalpha() for char in text or ""):
            assert language in ("north", "south") and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_prediction_uses_full_text_without_truncation(spark, model):
    rng = random.Random(5)
    text = "123 " * 500_000 + generate_text(rng, 30, "south")
    assert (
        identify_language(documents(spark, [make_document(1, text)]), model)
        .first()
        .lang_pred
        == "south"
    )


def test_unknown_script_has_low_coverage(spark, model):
    texts = [
        generate_text(random.Random(5), 30),
        "Собака гуляет в парке каждое утро",
        "犬は毎朝公園を散歩します",
    ]
    known, *unknown = identify_language(
        documents(spark, [make_document(*row) for row in enumerate(texts)]), model
    ).collect()
    assert known.coverage > 0.9 and all(row.coverage < 0.1 for row in unknown)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("north", ("north", 1.0))]
)
def test_handles_unlabelled_or_single_language_corpus(spark, lang, expected):
    docs = documents(spark, [make_document(1, "sole text", lang)])
    assert (
        identify_language(docs, train_language_model(docs))
        .select("lang_pred", "score")
        .first()
        == expected
    )


def test_document_frequencies_count_every_row(spark):
    docs = documents(
        spark, [make_document(1, "a"), make_document(2, "a"), make_document(3, "b")]
    ).repartition(3)
    idf = compute_idf(docs)
    assert sorted((4 / np.exp(idf[idf > 0] - 1) - 1).round()) == [1] * 4 + [2] * 4 + [3]
