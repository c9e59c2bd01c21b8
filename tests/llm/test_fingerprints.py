import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, concat_ws

from leashline.llm.corpus import document_key, read_corpus, text_or_empty
from leashline.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
    with_fingerprint,
)
from leashline.llm.neighbours import with_next_document
from leashline.llm.queries import edit_fingerprints
from leashline.sources.formats import create_local_table
from tests.compare import assert_same_rows, physical_plan
from tests.llm.builders import (
    assert_extra_columns_preserved,
    assert_native_plan,
    make_document,
    documents,
    lines,
    with_conflicting_columns,
)

LANE_SEEDS = [
    xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(64)
]


def reference_fingerprint(text: str) -> str:
    digests = [
        hashlib.sha256(line.encode()).digest() for line in text.split("\n") if line
    ]
    lanes = (
        sum(
            (xxhash.xxh64_intdigest(digest, seed) & 0xFFFF0002) - 1
            for digest in digests
        )
        for seed in LANE_SEEDS
    )
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def test_edits_and_fingerprints_match_python_reference(spark, corpus, many_partitions):
    docs = read_corpus(spark, corpus).select("doc_id", text_or_empty().alias("text"))
    ordered_docs = docs.orderBy(document_key(docs).desc()).collect()
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        ordered_docs, ordered_docs[1:] + ordered_docs[:1]
    ):
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                reference_fingerprint(text),
                reference_fingerprint(edited),
            )
        )

    result = edit_fingerprints(spark, corpus)
    rows = result.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= similarity <= 1 for row in rows for similarity in row[5:])
    assert (
        np.median([row.near_edited for row in rows])
        > 0.15
        > np.median([row.near_next for row in rows])
    )
    assert_native_plan(result)
    assert "SinglePartition" not in physical_plan(result)


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb\nc\nc\nc",
        "a b\nc",
        "",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, [make_document(*row) for row in enumerate(texts)]),
        "fingerprint",
    )
    assert_extra_columns_preserved(with_fingerprint(docs))
    first, reordered, *others, empty, null = (
        row.fingerprint for row in with_fingerprint(docs).collect()
    )
    assert (
        first == reordered
        and empty == null == "0" * 512
        and len({first, *others, empty}) == 5
    )


def test_incremental_insert_and_delete_match_recomputed_fingerprint(spark):
    df = create_local_table(
        spark,
        [("a\nb\nb", "c\nb"), ("", "x"), ("x", None)],
        "text string, added string",
    )
    before = fingerprint(col("text"))
    after = fingerprint(concat_ws("\n", "added", "text"))
    matches = df.select(
        insert_paragraphs(before, col("added")) == after,
        delete_paragraphs(after, col("added")) == before,
    )
    assert matches.collect() == [(True, True)] * 3


@pytest.mark.parametrize("size", [4, 400])
def test_similarity_approximates_paragraph_jaccard_index(spark, size):
    rng, pairs = random.Random(11), []
    for num_shared in [0, size // 2, size * 3 // 4, size] * 25:
        shared_lines = lines(rng, num_shared)
        pairs.append(
            (
                *(
                    "\n".join(shared_lines + lines(rng, size - num_shared))
                    for _ in "ab"
                ),
                num_shared / (2 * size - num_shared),
            )
        )
    df = create_local_table(spark, pairs, "a string, b string, truth double")
    estimate = estimate_similarity(fingerprint(col("a")), fingerprint(col("b")))
    errors = df.select("truth", (estimate - col("truth")).alias("error")).collect()
    assert np.mean([abs(row.error) for row in errors]) < 0.06
    assert all(row.error == 0 for row in errors if row.truth == 1)


@pytest.mark.parametrize("count", [1, 2, 9, 50])
def test_next_document_wraps_around_for_any_corpus_size(spark, count):
    docs = documents(spark, [make_document(i**3, str(i)) for i in range(count)])
    paired = with_next_document(with_conflicting_columns(docs, "next"), "text")
    assert_extra_columns_preserved(paired)
    assert dict(paired.select("text", "next.text").collect()) == {
        str(n): str((n - 1) % count) for n in range(count)
    }
