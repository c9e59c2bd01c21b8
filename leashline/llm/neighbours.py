"""Pair each document with the next one in circular order, using DataFrame operations and one shuffle of the texts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    get,
    lag,
    lit,
    struct,
    when,
)

from leashline.functions.numeric import literal_array
from leashline.llm.corpus import KEY_TYPE, document_key, let, get_unused_column_name
from leashline.operators.ordering import number_rows
from leashline.session import shuffle_partitions
from leashline.sources.workspace import temporary_table


def with_next_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Add a `next` struct with the given columns of the next document by descending `doc_id`, wrapping around.

    Null ids come first, and ties are broken by a content hash. Duplicate rows are adjacent, and a
    single row is paired with itself. The documents are range-partitioned into equal row counts, and
    each partition gets a copy of the adjacent partition's boundary document. Only exact duplicates
    (same id and content) are never split across partitions.
    """
    bounds = _compute_range_bounds(docs)
    upper_bounds = literal_array(bounds, KEY_TYPE)
    num_ranges = max(len(bounds), 1)
    key = document_key(docs)

    def assign_ranges(doc_key: Column) -> Column:
        def build_sort_keys(index: Column) -> Column:
            primary = _build_sort_key(index, True, doc_key)
            replica = _build_sort_key((index + 1) % num_ranges, False, doc_key)
            return when(
                get(upper_bounds, index) == doc_key, array(primary, replica)
            ).otherwise(array(primary))

        return let(_bisect_left(upper_bounds, len(bounds), doc_key), build_sort_keys)

    sort_col = get_unused_column_name(docs, "seat")
    partition_col = get_unused_column_name(docs, "part")
    assigned_df = docs.select(
        "*", explode(let(key, assign_ranges)).alias(sort_col)
    ).withColumn(partition_col, col(sort_col)["range"])
    window = Window.partitionBy(partition_col).orderBy(
        col(sort_col)["home"], col(sort_col)["key"]
    )
    paired_df = assigned_df.repartitionById(num_ranges, partition_col).withColumn(
        "next", lag(struct(*columns)).over(window)
    )
    return paired_df.where(col(sort_col)["home"]).drop(sort_col, partition_col)


def _compute_range_bounds(docs: DataFrame) -> list[dict]:
    """Return the inclusive upper bound of each key range in ascending order, at most one per shuffle partition."""
    spark = docs.sparkSession
    with temporary_table(
        spark, docs.select(document_key(docs).alias("key")).select("key.*")
    ) as keys_df:
        ranked_df, row_count = number_rows(keys_df, keys_df.columns)
    stride = max(1, math.ceil(row_count / shuffle_partitions(spark)))
    bounds = (
        ranked_df.where((row_count - 1 - col("row_index")) % stride == 0)
        .drop("row_index")
        .collect()
    )
    return [bound.asDict() for bound in sorted(set(bounds))]


def _bisect_left(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search a sorted array of length `size` for the leftmost insertion point of `value`."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(size.bit_length() + 1))]),
        lit(0),
        advance,
    )


def _build_sort_key(range_index: Column, is_primary: bool, key: Column) -> Column:
    return struct(
        range_index.alias("range"), lit(is_primary).alias("home"), key.alias("key")
    )
