import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id, when

from leashline.llm.anchors import (
    CoveringCode,
    find_near_duplicate_edges,
    select_cheapest_codes,
    build_covering_codes,
)
from leashline.llm.components import EDGE_SCHEMA, connected_components
from leashline.llm.corpus import read_corpus
from leashline.llm.queries import simhash_components
from leashline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from leashline.sources.formats import create_local_table
from tests.compare import assert_same_rows, assert_scalable_plan
from tests.llm.builders import (
    assert_extra_columns_preserved,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints: set[int], max_distance: int) -> list[list[int]]:
    components, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(component)
    return components


def flip_random_bits(rng: random.Random, fingerprint: int, num_bits: int) -> int:
    return (
        (fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))) + 2**63
    ) % 2**64 - 2**63


def test_fingerprints_and_components_match_brute_force(spark, corpus, many_partitions):
    docs = [
        (row.doc_id, reference_simhash(row.text))
        for row in read_corpus(spark, corpus).collect()
    ]
    expected = []
    for component in reference_components({fingerprint for _, fingerprint in docs}, 4):
        members = [doc for doc in docs if doc[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    result = simhash_components(spark, corpus)
    assert_same_rows(result.collect(), expected)
    assert_scalable_plan(result)


@pytest.mark.parametrize(
    ("distance", "parts", "tile_rows"),
    [(4, 2, 2_048), (4, 3, 16), (4, 4, 100), (0, 2, 5), (7, 4, 50)],
)
def test_anchor_search_has_no_false_negatives_or_positives(
    spark, configure, distance, parts, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(14)
    centres = [flip_random_bits(rng, 0, 32) for _ in range(400)]
    boundary_cases = [
        flip_random_bits(rng, centre, distance + extra_bits)
        for centre in centres
        for extra_bits in (0, 1)
    ]
    dense_cluster = [
        flip_random_bits(rng, centres[0], rng.randint(1, 6)) for _ in range(400)
    ]
    fingerprints = {0, -1, *centres, *boundary_cases, *dense_cluster}

    fingerprints_df = create_local_table(
        spark, [[fingerprint] for fingerprint in fingerprints], "fingerprint bigint"
    )
    roots = connected_components(
        find_near_duplicate_edges(
            fingerprints_df, distance, build_covering_codes(distance, parts), tile_rows
        )
    )
    groups = map(sorted, reference_components(fingerprints, distance))
    assert_same_rows(
        roots.collect(), [(node, root) for root, *others in groups for node in others]
    )


@pytest.mark.parametrize("width", [7, 16, 21, 22, 32])
def test_every_bit_string_is_within_one_bit_of_a_codeword(width):
    assert all(
        masks[0].bit_count() <= 1
        for masks in CoveringCode(0, width, 1).flips_by_syndrome()
    )


def test_selects_longer_codes_for_larger_corpus():
    assert [
        len(select_cheapest_codes(4, count)) for count in (10**3, 10**7, 10**10)
    ] == [3, 3, 2]


def test_connected_components_resolves_chain_and_star_graphs_across_partitions(
    spark, many_partitions
):
    nodes = random.Random(15).sample(range(-1_000, 1_000), 1_500)
    chain, star = nodes[:300], nodes[300:]
    edges = [*pairwise(chain), *((max(star), node) for node in star), (5_000, 5_000)]
    roots = connected_components(
        create_local_table(spark, edges * 2, EDGE_SCHEMA), links_at_once=50
    )
    expected = [
        (node, root) for root, *others in map(sorted, (chain, star)) for node in others
    ]
    assert_same_rows(roots.collect(), expected)


def test_skewed_group_is_spread_across_partitions(spark, many_partitions, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    text = when(col("id") % 3 == 1, "one text many times").otherwise(
        col("id").cast("string")
    )
    groups = find_near_duplicate_groups(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    rows = groups.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 30_000 and all(
        row.component_id == (1 if row.doc_id % 3 == 1 else row.doc_id) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 3_000


def test_keeps_only_first_row_of_each_group(spark):
    rng = random.Random(16)
    text = generate_text(rng, 3_000)
    other_text = generate_text(rng, 3_000)
    near_duplicate = f"{text} more"
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (9, other_text),
        (4, ""),
        (2, None),
        (9, "lone"),
    ]
    docs = documents(spark, [make_document(*row) for row in rows])
    deduplicated = drop_near_duplicates(with_conflicting_columns(docs, "fingerprint"))
    assert_extra_columns_preserved(deduplicated)
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(),
        [(3, near_duplicate), (9, other_text), (2, None), (9, "lone")],
    )
