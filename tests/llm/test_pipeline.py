import random
from collections import Counter

import pytest

import corpus_pipeline
from leashline.llm import queries
from leashline.llm.__main__ import main
from leashline.llm.corpus import read_corpus
from leashline.sources.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.builders import (
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = read_corpus(spark, corpus)
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs.dtypes
        stage_dfs.append(
            materialize(
                stage(
                    spark,
                    with_conflicting_columns(stage_dfs[-1], "score", "length"),
                    corpus,
                )
            )
        )
    raw, lang_filtered, line_deduped, doc_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    clean = {row for row in raw if row.lang and len(split_words(row.text)) >= 20}
    assert clean <= set(lang_filtered) and all(
        row.lang and any(map(str.isalpha, row.text)) for row in lang_filtered
    )

    assert len(line_deduped) < len(lang_filtered) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert {line for row in line_deduped for line in row.text.split("\n")} == {
        x for row in lang_filtered for x in row.text.split("\n")
    }

    assert set(doc_deduped) <= set(line_deduped) and len(
        {row.text for row in doc_deduped}
    ) == len(doc_deduped) < len(line_deduped)
    assert len(doc_deduped) > 0.95 * len({row.text for row in line_deduped})

    repeat_counts = Counter(mixed)
    assert (
        repeat_counts.keys() <= set(doc_deduped)
        and 1 < max(repeat_counts.values()) <= 3
    )

    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert_same_rows(
        [row[:5] for row in corpus_pipeline.run(spark, corpus).collect()],
        [row[:5] for row in packed],
    )


def test_keeps_rare_labelled_language_with_distinct_script(spark):
    # All texts are synthetic test data.
    rng = random.Random(15)
    common = [
        (generate_text(rng, 8, lang), lang) for lang in ("north", "south") * 50
    ] * 310
    rare = [
        "Собака гуляет в парке каждое утро",
        "Каждое утро кошка спит дома",
        "Вечером собака спит в парке",
    ]
    unlabelled = "Кошка гуляет в парке каждое утро"
    unknown = "犬は毎朝公園を散歩します"
    texts = [
        *((text, "ru") for text in rare),
        (unlabelled, None),
        (unknown, None),
        *common,
    ]
    docs = documents(
        spark, [make_document(doc_id, *row) for doc_id, row in enumerate(texts)]
    ).repartition(5)
    result = (
        corpus_pipeline.keep_known_languages(spark, docs, "")
        .select("text", "lang")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(
        [*((text, "ru") for text in (*rare, unlabelled)), *common]
    )


@pytest.mark.parametrize("query", [*queries.ALL_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_complete_result(spark, sample_corpus, out_dir):
    main(["deduplicated_lines", "--input", sample_corpus, "--output", out_dir])
    assert (
        spark.read.parquet(f"{out_dir}/deduplicated_lines").count()
        == read_corpus(spark, sample_corpus).count()
    )
