"""Mix sources to target weights and distribute the result across shards, using DataFrame operations only.

Each source is a stream of whole documents in random order, repeated until it reaches its target word
count. The stream is split into blocks. A binary tree over the shards divides each source's exact block
count by multivariate hypergeometric sampling, so shards are equal in size and have the same composition
as after a global shuffle (Sanders, 1998). Each shard then takes a disjoint range from a permutation of
the blocks and shuffles its documents locally.

Planning uses document sizes only. The texts are not moved until `apply_mix_plan`.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from leashline.functions.numeric import literal_array, total
from leashline.llm.corpus import (
    document_key,
    let,
    get_unused_column_name,
    text_or_empty,
    word_count,
)
from leashline.llm.hypergeometric import array_sum, sample_multivariate_hypergeometric
from leashline.operators.joins import splittable
from leashline.operators.ordering import number_rows, with_prefix_sums
from leashline.session import shuffle_partitions
from leashline.sources.workspace import materialize

MAX_BROADCAST_SOURCES = 100_000

# A tree node stores all its sources in one row. Above this count, sources are split across multiple trees.
_SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 6
# A prime larger than any block count, so using it as a stride visits each block exactly once.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """`share` is the size of the mix relative to the corpus. Each document is sampled at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4_096
    shard_words: int = 4_000_000
    seed: int = 42


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialised table of each row's `key`, `doc_id`, `source` and `size` in words (0 for a null text)."""
    size = word_count(text_or_empty())
    return materialize(
        docs.select(
            document_key(docs).alias("key"), "doc_id", "source", size.alias("size")
        )
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code point order with nulls last."""
    sources_df = number_rows(
        sizes_df.select("source").distinct(), [col("source").asc_nulls_last()]
    ).rows
    weight = literal_array(list(weight_cycle), "double")[
        (col("row_index") % len(weight_cycle)).cast("int")
    ]
    return sources_df.select("source", weight.alias("weight"))


def plan_mix(
    sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add `source_size`, the source's `target` in words, and `draws` to the output of `compute_document_sizes`.

    A draw is one position in the mix: a `shard` and a sort key `place` within it. `weights_df` has one row
    per `source`. Null is treated as a regular source, and sources without a positive weight are not sampled.

    Documents are sampled whole, and draw counts within a source differ by at most one. A source deviates
    from its target by at most half the size of one of its documents. Documents with no words are never
    sampled. Duplicate rows and rows with null or reused ids each count as a separate document. The result
    is independent of row order and partitioning. Empty input produces empty output.
    """
    targets_df = _compute_source_targets(sizes_df, weights_df, settings)
    num_sources, total_words = targets_df.agg(count("*"), total("target")).first()
    join_strategy = broadcast if num_sources <= MAX_BROADCAST_SOURCES else splittable

    shuffle_order = [col("origin"), xxhash64(lit(settings.seed), "key"), col("key")]
    streams_df = with_prefix_sums(
        _with_source_key(sizes_df), shuffle_order, {"words": col("size"), "row": lit(1)}
    )
    offsets_df = streams_df.join(join_strategy(targets_df), "origin").withColumn(
        "start", col("words") - col("source_start")
    )
    with_blocks_df = _with_blocks(materialize(offsets_df), join_strategy, settings)

    doc_blocks_df = with_blocks_df.select(
        "row", "origin", posexplode("blocks").alias("epoch", "block")
    )
    # Materialise, or Spark would re-plan the tree's huge expressions and rebuild their plan description after each later shuffle.
    block_shards_df = materialize(
        assign_blocks_to_shards(
            targets_df,
            num_sources,
            max(1, math.ceil(total_words / settings.shard_words)),
            settings.seed,
        )
    )
    draw = struct("shard", xxhash64(lit(settings.seed), "row", "epoch").alias("place"))
    # Force a sort-merge join: the blocks compress so well on disk that Spark's size estimate would broadcast too many.
    doc_shards_df = doc_blocks_df.join(
        block_shards_df.hint("merge"), ["origin", "block"]
    )
    draws_df = doc_shards_df.groupBy("row").agg(collect_list(draw).alias("draws"))
    sorted_draws = coalesce(sort_array("draws"), array()).alias("draws")
    return with_blocks_df.join(draws_df, "row", "left").select(
        *sizes_df.columns, "source_size", "target", sorted_draws
    )


def apply_mix_plan(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return one document row per draw, with `shard` and `place`, partitioned by shard and sorted by both.

    Other columns pass through unchanged; existing `shard` and `place` columns are overwritten. Rows that
    are equal in all document columns are deduplicated, and the remaining row is used for all their draws.
    """
    key_col = get_unused_column_name(docs, "key")
    places_col = get_unused_column_name(docs, "places")
    # Group the draws so that each text is shuffled to a shard only once, however often it is drawn there.
    draws_df = plan_df.select(col("key").alias(key_col), inline("draws"))
    shard_draws_df = draws_df.groupBy(key_col, "shard").agg(
        collect_list("place").alias(places_col)
    )
    sampled_df = (
        docs.withColumn(key_col, document_key(docs))
        .drop("shard")
        .dropDuplicates([key_col])
        .join(shard_draws_df, key_col)
    )
    partitioned_df = sampled_df.repartitionById(
        shuffle_partitions(docs.sparkSession), "shard"
    )
    return (
        partitioned_df.withColumn("place", explode(places_col))
        .drop(key_col, places_col)
        .sortWithinPartitions("shard", "place")
    )


def assign_blocks_to_shards(
    quotas_df: DataFrame, num_sources: int, num_shards: int, seed: int
) -> DataFrame:
    """Assign each `block` of each `origin`, numbered 0 to `quota - 1`, to exactly one `shard`."""
    num_trees = max(1, math.ceil(num_sources / _SOURCES_PER_TREE))
    full_range = struct(
        "origin",
        "quota",
        lit(0).cast("long").alias("first"),
        col("quota").alias("count"),
    )
    nodes_df = (
        quotas_df.where("quota > 0")
        .groupBy(pmod(xxhash64("origin"), num_trees).alias("tree"))
        .agg(sort_array(collect_list(full_range)).alias("ranges"))
        .withColumns({"low": lit(0), "high": lit(num_shards)})
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.select("tree", inline(_split_node(seed)))
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(shuffle_partitions(quotas_df.sparkSession))

    # Offset the shard by the tree index, so the trees' remainder blocks do not all land on the same shards.
    shard = ((col("low") + col("tree")) % num_shards).cast("int").alias("shard")
    ranges_df = nodes_df.select(shard, inline("ranges"))
    positions_df = ranges_df.select(
        "*", explode(sequence("first", col("first") + col("count") - 1)).alias("turn")
    )
    strided_position = col("turn").cast("decimal(18,0)") * (
        _STRIDE % col("quota")
    ) + xxhash64(lit(seed), "origin")
    return positions_df.select(
        "origin",
        pmod(strided_position, col("quota")).cast("long").alias("block"),
        "shard",
    )


def _split_node(seed: int) -> Column:
    """Split a node into two children. The lower samples its proportional share of the blocks; the upper gets the rest."""
    low = col("low")
    high = col("high")
    ranges = col("ranges")
    middle = shiftright(low + high, 1)
    num_lower_blocks = floor(array_sum(ranges["count"]) * (middle - low) / (high - low))

    def make_node(
        start_shard: Column, end_shard: Column, block_ranges: Column
    ) -> Column:
        non_empty_ranges = F.filter(
            block_ranges, lambda block_range: block_range["count"] > 0
        )
        return struct(
            start_shard.alias("low"),
            end_shard.alias("high"),
            non_empty_ranges.alias("ranges"),
        )

    def advance_range(block_range: Column, offset: Column) -> Column:
        return block_range.withField("first", block_range["first"] + offset).withField(
            "count", block_range["count"] - offset
        )

    def make_children(lower_counts: Column) -> Column:
        lower_ranges = zip_with(
            ranges,
            lower_counts,
            lambda block_range, n: block_range.withField("count", n),
        )
        return array(
            make_node(low, middle, lower_ranges),
            make_node(middle, high, zip_with(ranges, lower_counts, advance_range)),
        )

    lower_counts = sample_multivariate_hypergeometric(
        ranges["count"], num_lower_blocks, xxhash64(lit(seed), "tree", low, high)
    )
    return F.filter(
        let(lower_counts, make_children), lambda child: F.size(child["ranges"]) > 0
    )


def _with_source_key(rows: DataFrame) -> DataFrame:
    """Add `origin`, a non-null string join key derived from `source`."""
    return rows.withColumn("origin", coalesce(concat(lit("="), col("source")), lit("")))


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity until all targets fit."""
    source_sizes_df = (
        _with_source_key(sizes_df)
        .groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
    )
    sources_df = materialize(
        source_sizes_df.join(
            _with_source_key(weights_df).select("origin", "weight"), "origin", "left"
        )
    )
    weight = greatest(col("weight"), lit(0.0))
    capacity = col("source_size") * settings.max_epochs

    words_per_weight = 0.0
    while True:
        is_capped = capacity < weight * words_per_weight
        remaining_budget = total("source_size") * settings.share - total(
            when(is_capped, capacity)
        )
        (next_words_per_weight,) = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight

    target = least(capacity.cast("double"), weight * words_per_weight)
    source_offsets_df = with_prefix_sums(
        sources_df, ["origin"], {"source_start": col("source_size")}
    )
    return materialize(
        source_offsets_df.withColumns(
            {"target": target, "quota": ceil(target / settings.block_words)}
        )
    )


def _with_blocks(
    offsets_df: DataFrame,
    join_strategy: Callable[[DataFrame], DataFrame],
    settings: MixSettings,
) -> DataFrame:
    """Add `blocks`: for each draw of a document, the index of the stream block in which it starts.

    The final, partial epoch includes the documents that end within the target. The remaining gap is filled
    by the leftover document closest to it in size, unless adding none comes closer to the target.
    """
    size = col("size")
    start = col("start")
    source_size = col("source_size")
    full_epochs = floor(try_divide("target", source_size))
    remainder = col("target") - full_epochs * source_size
    fits_remainder = start + size <= remainder

    gaps_df = offsets_df.where((start <= remainder) & ~fits_remainder).select(
        "origin", (remainder - start).alias("gap")
    )
    candidates_df = (
        offsets_df.where(~fits_remainder & (size > 0))
        .join(join_strategy(gaps_df), "origin")
        .where(size < 2 * col("gap"))
    )
    fillers_df = candidates_df.groupBy("origin").agg(
        F.min(struct(F.abs(size - col("gap")), "row"))["row"].alias("filler")
    )

    def get_block_index(word_offset: Column) -> Column:
        return least(floor(word_offset / settings.block_words), col("quota") - 1)

    num_draws = (
        when(size > 0, full_epochs + fits_remainder.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    base_blocks = transform(
        array_repeat(start, num_draws),
        lambda word_offset, epoch: get_block_index(word_offset + epoch * source_size),
    )
    blocks = when(
        col("row") == col("filler"), array_append(base_blocks, col("quota") - 1)
    ).otherwise(base_blocks)
    return offsets_df.join(join_strategy(fillers_df), "origin", "left").withColumn(
        "blocks", blocks
    )
