import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from leashline.llm import mixing
from leashline.llm.corpus import read_corpus
from leashline.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from leashline.llm.mixing import MixSettings
from leashline.llm.queries import source_mix
from leashline.sources.formats import create_local_table
from tests.compare import assert_same_rows, physical_plan
from tests.llm.builders import (
    assert_extra_columns_preserved,
    assert_native_plan,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SMALL_SHARD_SETTINGS = MixSettings(block_words=200, shard_words=5_000)


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def build_mix_plan(docs, settings=SMALL_SHARD_SETTINGS):
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), settings
    )


@pytest.fixture
def uneven(spark):
    """Return a skewed corpus with a tiny source that has the highest weight, a hot source, and one-third duplicates of one row."""
    rng = random.Random(10)
    sources = ["a"] * 5 + ["b"] * 250 + ["c"] * 100 + [None] * 45
    rows = [
        make_document(doc_id, generate_text(rng, rng.randint(5, 120)), source=source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows + [rows[9]] * 200)


def test_sampled_word_counts_approximate_source_targets(spark, corpus, many_partitions):
    result = source_mix(spark, corpus)
    assert_native_plan(result)
    rows = result.collect()
    docs = read_corpus(spark, corpus).collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    targets = reference_targets(sizes)
    expected = [
        (doc.doc_id, len(split_words(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        repeat_counts = {row.taken / row.size for row in source_rows}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mix_plan_is_independent_of_row_order_partitioning_and_join_strategy(
    uneven, configure, monkeypatch
):
    expected = build_mix_plan(uneven).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert_same_rows(build_mix_plan(uneven.orderBy("text")).collect(), expected)


def test_physical_plan_size_does_not_grow_with_shard_count(spark, uneven):
    single_shard_plan, multi_shard_plan = (
        physical_plan(build_mix_plan(uneven, settings))
        for settings in (MixSettings(), SMALL_SHARD_SETTINGS)
    )
    assert len(multi_shard_plan) == pytest.approx(len(single_shard_plan), rel=0.1)
    assert_native_plan(
        mixing.assign_blocks_to_shards(
            create_local_table(spark, [("a", 9)], "origin string, quota bigint"),
            1,
            5,
            seed=1,
        )
    )


def test_mix_contains_all_planned_samples_in_balanced_shuffled_shards(uneven):
    docs = with_conflicting_columns(uneven, "shard", "place", "origin")
    plan = build_mix_plan(docs)
    mix = mixing.apply_mix_plan(docs, plan)
    assert_native_plan(mix)
    assert_extra_columns_preserved(mix)
    rows = mix.collect()
    expected = [(row.doc_id, *draw) for row in plan.collect() for draw in row.draws]
    assert_same_rows([(row.doc_id, row.shard, row.place) for row in rows], expected)

    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert len(shards) > 4
    for shard in shards.values():
        assert sum(len(split_words(row.text)) for row in shard) == pytest.approx(
            SMALL_SHARD_SETTINGS.shard_words, rel=0.25
        )
        assert [row.place for row in shard] == sorted(row.place for row in shard)
        assert len({row.source for row in shard[:25]}) > 1


def test_excludes_sources_with_missing_or_zero_weight(spark, uneven):
    weights = create_local_table(
        spark, [("b", 1.0), ("c", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(uneven), weights, MixSettings(share=0.5)
    ).collect()
    assert {row.source for row in plan if row.draws} == {"b"}
    assert sum(row.size * len(row.draws) for row in plan) == pytest.approx(
        sum(row.size for row in plan) / 2, abs=60
    )


@pytest.mark.parametrize(("sources", "shards"), [(3, 1), (3, 70), (600, 5)])
def test_assigns_each_block_once_and_balances_shards(spark, sources, shards):
    quotas = {f"s{i}": (i * 467) % (3_000 // sources) for i in range(sources)}
    quotas_df = create_local_table(spark, quotas.items(), "origin string, quota bigint")
    assignments = mixing.assign_blocks_to_shards(
        quotas_df, sources, shards, seed=1
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (name, block) for name in quotas for block in range(quotas[name])
    )
    shard_sizes = Counter(row.shard for row in assignments)
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= math.ceil(
        sources / 256
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample_col = sample_multivariate_hypergeometric(
        lit([5, 0, 3, 4]).cast("array<bigint>"), lit(6), col("id")
    )
    outcomes = Counter(
        tuple(row[0]) for row in spark.range(20_000).select(sample_col).collect()
    )
    for outcome, count in outcomes.items():
        probability = math.prod(map(math.comb, (5, 0, 3, 4), outcome)) / math.comb(
            12, 6
        )
        assert sum(outcome) == 6 and abs(count - 20_000 * probability) < 4 * math.sqrt(
            20_000 * probability
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (10**11, 10**5, 5 * 10**10)), col("id")
    )
    outcomes = [row[0] for row in spark.range(300).select(sample_col).collect()]
    assert np.mean(outcomes) == pytest.approx(50_000, abs=40) and np.std(
        outcomes
    ) == pytest.approx(158, rel=0.15)
