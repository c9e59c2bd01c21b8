"""Join and union helpers that handle skewed keys and only broadcast tables known to be small."""

import math
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from leashline.sources.workspace import materialize

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_GROUPS = 200_000
HOT_KEY_MIN_ROWS = 20_000
MAX_PUSHED_RANGES = 32
BLOOM_FILTER_WORDS = 2**18


def splittable(summary: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that skew join optimization applies when it is joined back to its source.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's own
    shuffles. An aggregate on the join key would reuse its partitioning and prevent that.
    """
    return summary.hint("rebalance")


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow table if it has at most `max_rows` rows; otherwise prepare it for a shuffle join.

    Spark overestimates the size of an aggregate of a large table and would start shuffling the other side
    before runtime statistics are available. The broadcast copy no longer depends on its source files.
    """
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return splittable(summary)
    return broadcast(summary.sparkSession.createDataFrame(arrow_table, summary.schema))


def with_group_size(
    df: DataFrame,
    keys: list[str],
    output_col: str,
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Add the number of rows that share each row's keys. Rows with a null key get size 1.

    A window would send each group to a single task. Instead, sizes are aggregated and only those above 1
    are joined back. Rows with hot keys use a small broadcast lookup and avoid the shuffle entirely.
    A hot key that does not fit in that lookup has under 0.01% of all rows and uses the regular join.
    """
    size = col(output_col)
    sizes_df = materialize(
        df.dropna(subset=keys)
        .groupBy(keys)
        .agg(count("*").alias(output_col))
        .where(size > 1)
    )
    num_groups, num_hot_keys = sizes_df.agg(
        count("*"), count_if(size >= hot_key_min_rows)
    ).first()
    # Counts compress so well on disk that Spark's size-based threshold would broadcast too many rows.
    lookup_df = (
        broadcast(sizes_df)
        if num_groups <= MAX_BROADCAST_GROUPS
        else sizes_df.hint("merge")
    )
    if num_hot_keys:
        hot_keys_df = broadcast(
            sizes_df.where(size >= hot_key_min_rows)
            .orderBy(size.desc(), *keys)
            .limit(MAX_BROADCAST_ROWS)
        )
        joined_df = (
            df.join(hot_keys_df, keys, "left_anti")
            .join(lookup_df, keys, "left")
            .unionByName(df.join(hot_keys_df, keys))
        )
    else:
        joined_df = df.join(lookup_df, keys, "left")
    return joined_df.select(*df.columns, coalesce(size, lit(1)).alias(output_col))


def mentioned_in(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose `key` occurs in a smaller, materialized batch.

    A few narrow range predicates covering the batch's keys are pushed down to the scan. If the files are
    sorted, pages between the ranges are skipped. The remaining semi join needs no shuffle if the batch is small.
    """
    batch_keys_df = batch_df.select(key).dropna().distinct()
    keys = [row[0] for row in batch_keys_df.take(MAX_BROADCAST_ROWS + 1)]
    if len(keys) <= MAX_BROADCAST_ROWS:
        range_filter = key_range_filter(key, keys)
    else:
        range_filter = col(key).between(
            *batch_keys_df.agg(F.min(key), F.max(key)).first()
        )
    return stored_df.where(range_filter).join(
        splittable(batch_keys_df), key, "left_semi"
    )


def key_range_filter(column: str, keys: Collection) -> Column:
    """Build a data-skipping predicate that covers all `keys` with at most `MAX_PUSHED_RANGES` ranges."""
    chunks = batched(sorted(keys), max(1, math.ceil(len(keys) / MAX_PUSHED_RANGES)))
    return _any_of([col(column).between(chunk[0], chunk[-1]) for chunk in chunks])


def split_by_bloom_filter(
    df: DataFrame, values_by_column: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, without shuffling it.

    `values_by_column` maps each column to check to a single-column DataFrame of the same type. Null counts
    as a value. Each DataFrame is broadcast as a Bloom filter of bounded size, regardless of its row count.
    More values only raise the false positive rate, which is about 2% at 1.5 million values.
    """
    joined_df, match_conditions = df, []
    for column, values_df in values_by_column.items():
        word_index_col = f"_word_of_{column}"
        bitmask_col = f"_bits_of_{column}"
        word_index, bitmask = _bloom_bits(values_df.columns[0])
        bloom_filter_df = values_df.groupBy(word_index.alias(word_index_col)).agg(
            bit_or(bitmask).alias(bitmask_col)
        )
        word_index, bitmask = _bloom_bits(column)
        joined_df = joined_df.join(
            broadcast(bloom_filter_df), word_index == col(word_index_col), "left"
        )
        match_conditions.append(
            col(bitmask_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
        )
    is_candidate = _any_of(match_conditions)
    return joined_df.where(is_candidate).select(*df.columns), joined_df.where(
        ~is_candidate
    ).select(*df.columns)


def join_service_catalog(
    df: DataFrame, catalog_df: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join catalog columns on exact `service_type`. Spark auto-broadcasts the catalog based on its size on disk."""
    return df.join(catalog_df.select("service_type", *columns), "service_type", how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, evaluating them in parallel."""
    unioned_df = union_by_name(dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def _bloom_bits(column: str) -> tuple[Column, Column]:
    """Return the index of a value's 64-bit Bloom filter word and its bitmask, which has up to four bits set."""
    hash_value = xxhash64(column)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    return pmod(hash_value, lit(BLOOM_FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which Spark plans much faster than a chain."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
