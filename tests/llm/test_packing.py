import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leashline.llm.configuration_lp import (
    backtrack_best_configuration,
    solve_lp_relaxation,
    build_knapsack_table,
    pack_histogram,
)
from leashline.llm.corpus import read_corpus
from leashline.llm.packing import assemble_sequences, pack_pieces
from leashline.llm.queries import packed_pieces, word_vocabulary
from leashline.llm.token_shards import best_fit_decreasing
from leashline.llm.tokens import tokenize_documents
from leashline.sources.formats import create_local_table
from tests.compare import assert_same_rows, assert_scalable_plan
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_document,
    documents,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_coverage(usage) -> Counter:
    coverage = Counter()
    for configuration, amount in usage.items():
        for length in configuration:
            coverage[length] += amount
    return coverage


def count_gapless_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9) | st.integers(1, 10**12)))
def test_lp_relaxation_and_rounded_plan_cover_demand_exactly(demand):
    assert compute_coverage(solve_lp_relaxation(demand, 30)) == pytest.approx(
        demand, rel=1e-5
    )
    plan = pack_histogram(demand, 30)
    assert compute_coverage(plan) == demand and all(
        sum(configuration) <= 30 for configuration in plan
    )


@given(st.lists(st.integers(0, 50), min_size=7, max_size=7))
def test_knapsack_matches_brute_force(values):
    prices = np.array([0, *values], float)
    feasible = (
        x
        for size in range(8)
        for x in combinations_with_replacement(range(1, 8), size)
        if sum(x) <= 7
    )
    best = backtrack_best_configuration(prices, build_knapsack_table(prices))
    assert sum(best) <= 7 and prices[list(best)].sum() == max(
        prices[list(x)].sum() for x in feasible
    )


def test_lp_packing_outperforms_best_fit_on_adversarial_input():
    # The optimal packing is 600 x (51, 26, 23) and 300 x (27, 27, 23, 23), which best-fit decreasing misses.
    demand = Counter({51: 600, 27: 600, 26: 600, 23: 1_200})
    assert len(best_fit_decreasing(list(demand.elements()), 100)) == 1_100
    assert pack_histogram(demand, 100).total() <= 910


def test_pieces_match_tokenizer_output_and_pack_near_optimally(
    spark, corpus, many_partitions
):
    tokenizer, expected = word_vocabulary().load(), []
    for doc in read_corpus(spark, corpus).collect():
        ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(2_048, len(ids), 2_048))
        ):
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    piece_index * 2_048,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                )
            )
    result = packed_pieces(spark, corpus)
    rows = result.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        count_gapless_sequences(rows, 2_048)
        <= math.ceil(sum(row.length for row in rows) / 2_048) + 1
    )
    assert_scalable_plan(result)


def test_packs_skewed_input_with_duplicate_rows(spark, many_partitions):
    rng = random.Random(13)
    rows = [(doc_id, 0, rng.randint(1, 64)) for doc_id in range(4_000)] + [
        (None, None, 20)
    ] * 2_000
    packed = pack_pieces(
        with_conflicting_columns(
            create_local_table(spark, rows, PIECES_SCHEMA), "offset", "row_index"
        ),
        64,
    )
    assert_extra_columns_preserved(packed)
    assert_same_rows(packed.select("doc_id", "piece", "length").collect(), rows)
    assert (
        count_gapless_sequences(packed.collect(), 64)
        <= 1.02 * sum(row[2] for row in rows) / 64
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack_pieces(create_local_table(spark, [(1, 0, length)], PIECES_SCHEMA), 64)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = with_conflicting_columns(
        documents(spark, [make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)]),
        "ids",
        "length",
    )
    packed = pack_pieces(tokenize_documents(docs, word_vocabulary(), 16), 16)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
