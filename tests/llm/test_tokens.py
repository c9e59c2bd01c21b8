import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from leashline.llm.corpus import read_corpus
from leashline.llm.queries import byte_vocabulary, token_matrices, word_vocabulary
from leashline.llm.token_shards import (
    to_training_batch,
    best_fit_decreasing,
    build_packed_sequences,
    write_token_shards,
)
from leashline.llm.tokens import CachingWordEncoder
from tests.compare import physical_plan
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'sé\u0301ΣİA1.!|<>日🐕",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def forgetful_encoder(vocabulary) -> tuple[CachingWordEncoder, Tokenizer]:
    tokenizer = vocabulary().load()
    return CachingWordEncoder(tokenizer, capacity=20), tokenizer


@pytest.mark.parametrize("vocabulary", [word_vocabulary, byte_vocabulary])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder, tokenizer = forgetful_encoder(vocabulary)
    ids = [
        row for batch in encoder.encode(pa.array(texts)) for row in batch.to_pylist()
    ]
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rejects_tokenizer_that_merges_across_word_boundaries():
    with pytest.raises(ValueError, match="merges across"):
        CachingWordEncoder(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")))


@given(st.lists(st.integers(1, 16), max_size=60))
def test_segment_tree_best_fit_matches_linear_scan(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=None,
        )
        if best_fit:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 16) - length)
    sequences = best_fit_decreasing(lengths, 16)
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(len(lengths))
    )
    assert sorted(
        16 - sum(lengths[index] for index in sequence) for sequence in sequences
    ) == sorted(free_capacities)


def test_writes_each_token_once_and_splits_only_long_documents(spark, corpus):
    vocabulary, actual = byte_vocabulary(), []
    rows = token_matrices(spark, corpus).collect()
    for row in rows:
        *segments, padding = np.split(
            np.frombuffer(row.input_ids, "<u2"), row.cu_seqlens[1:]
        )
        positions = [
            position
            for segment in (*segments, padding)
            for position in range(len(segment))
        ]
        assert (
            np.frombuffer(row.position_ids, "<u2").tolist() == positions
            and len(positions) == 2_048
        )
        assert row.n_tokens == row.cu_seqlens[-1] and set(padding) <= {
            vocabulary.end_id
        }
        actual += zip(
            map(str, row.doc_ids),
            row.doc_starts,
            (segment.tolist() for segment in segments),
            strict=True,
        )

    tokenizer, expected = vocabulary.load(), []
    for doc in read_corpus(spark, corpus).collect():
        ids = [
            *tokenizer.encode(doc.text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        expected += [
            (str(doc.doc_id), start, ids[start : start + 2_048])
            for start in range(0, len(ids), 2_048)
        ]
    assert sorted(actual) == sorted(expected)
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        <= 1 + 1.01 * sum(row.n_tokens for row in rows) / 2_048
    )


def test_texts_round_trip_through_shards_read_without_spark(spark, out_dir):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(12), 500)]
    vocabulary = byte_vocabulary()
    docs = with_conflicting_columns(
        documents(spark, [make_document(*row) for row in enumerate(texts)]),
        "shard",
        "input_ids",
    )
    assert "Exchange" not in physical_plan(build_packed_sequences(docs, vocabulary))
    write_token_shards(docs, out_dir, vocabulary, capacity=32, shard_tokens=1)

    table = pq.read_table(out_dir)
    segments_by_doc = defaultdict(dict)
    input_ids, position_ids, cu_seqlens = to_training_batch(table)
    assert input_ids.shape == position_ids.shape == (len(table), 32)
    assert np.array_equal(
        position_ids.ravel()[cu_seqlens[1:] - 1] + 1, np.diff(cu_seqlens)
    )
    for ids, row in zip(input_ids, table.to_pylist()):
        for doc_id, start, segment in zip(
            row["doc_ids"], row["doc_starts"], np.split(ids, row["cu_seqlens"][1:])
        ):
            segments_by_doc[doc_id][start] = segment
    doc_tokens = [
        np.concatenate(
            [segment for _, segment in sorted(segments_by_doc[doc_id].items())]
        )
        for doc_id in range(len(texts))
    ]
    assert vocabulary.load().decode_batch(
        [ids[:-1].tolist() for ids in doc_tokens]
    ) == [text or "" for text in texts]
