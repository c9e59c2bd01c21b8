"""Exact global row numbers and prefix sums, without moving the table to a single partition.

The table is range-partitioned, sorted and materialized, which freezes the sampled range boundaries.
A row's global index is then its index within its partition plus the sizes of all earlier partitions.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    to_date,
)

from leashline.functions.numeric import bucket_index, literal_array
from leashline.session import shuffle_partitions
from leashline.sources.workspace import materialize

# Small tables use fewer partitions than the session's shuffle setting, to avoid writing many tiny files.
MIN_INPUT_BYTES_PER_RUN = 256 * 1024


class IndexedTable(NamedTuple):
    """A table whose `row_index` ranges from 0 to `size` - 1."""

    rows: DataFrame
    size: int


def number_rows(rows: DataFrame, order_by: Sequence[Column | str]) -> IndexedTable:
    """Add a zero-based `row_index` in the given order. Tied rows get consecutive indexes."""
    sorted_df = _materialize_sorted_partitions(
        rows, order_by, _estimate_partition_count(rows)
    )
    partition_stats = (
        sorted_df.groupBy("_run").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, row_count = {}, 0
    for partition_id, min_row_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = row_count - min_row_id
        row_count += partition_size
    return IndexedTable(
        sorted_df.select(
            (col("_place") + _lookup_by_partition(offsets)).alias("row_index"),
            *rows.columns
        ),
        row_count,
    )


def index_rows_by_period(
    rows: DataFrame,
    order_by: Sequence[str],
    get_boundaries: Callable[[int], Iterable[int]],
) -> IndexedTable:
    """Index rows like `number_rows`, but round `row_index` down to the start of its period.

    The first `order_by` column must be a date or timestamp. `get_boundaries` maps a row count to the few
    row indexes at which periods start. Daily counts locate the dates that contain a boundary, and only
    the rows on those dates are sorted.
    """
    materialized_df = materialize(rows)
    date = to_date(order_by[0])
    daily_counts = sorted(materialized_df.groupBy(date).count().collect())
    *day_offsets, row_count = accumulate(
        (count for _, count in daily_counts), initial=0
    )
    boundaries = sorted(
        {boundary for boundary in get_boundaries(row_count) if 0 < boundary < row_count}
    )
    boundary_days = [bisect_right(day_offsets, boundary) - 1 for boundary in boundaries]
    boundary_dates = [daily_counts[day][0] for day in boundary_days]

    # Index of each boundary when counting only the rows on boundary dates.
    local_boundaries = [
        boundary
        - day_offsets[day]
        + sum(
            daily_counts[other_day][1]
            for other_day in set(boundary_days)
            if other_day < day
        )
        for boundary, day in zip(boundaries, boundary_days)
    ]
    period_starts = literal_array([0, *boundaries], "bigint")
    is_boundary_date = date.isin(boundary_dates)
    indexed_df = number_rows(materialized_df.where(is_boundary_date), order_by).rows
    boundary_df = indexed_df.withColumn(
        "row_index", period_starts[bucket_index(col("row_index"), local_boundaries)]
    )
    non_boundary_df = materialized_df.where(~is_boundary_date).withColumn(
        "row_index", period_starts[bucket_index(date, boundary_dates)]
    )
    return IndexedTable(boundary_df.unionByName(non_boundary_df), row_count)


def with_position(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a one-based `position` in the given order. Scales to tables of any size."""
    indexed_df = number_rows(rows, order_by).rows
    return indexed_df.select(*rows.columns, (col("row_index") + 1).alias("position"))


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum (the total over all earlier rows) for each integer expression in `amounts`."""
    num_partitions = _estimate_partition_count(rows)
    sorted_df = _materialize_sorted_partitions(rows, order_by, num_partitions)
    totals_df = sorted_df.groupBy("_run").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    partition_totals = sorted(totals_df.collect())
    cumulative_window = (
        Window.partitionBy("_run")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum_cols = []
    for name, amount in amounts.items():
        offsets, running_total = {}, 0
        for totals in partition_totals:
            offsets[totals["_run"]] = running_total
            running_total += totals[name]
        prefix_sum_cols.append(
            (
                _lookup_by_partition(offsets)
                + F.sum(amount).over(cumulative_window)
                - amount
            ).alias(name)
        )
    return sorted_df.repartitionById(num_partitions, "_run").select(
        *rows.columns, *prefix_sum_cols
    )


def report_row_number(*order_by: Column | str) -> Column:
    """Return a one-based row number over an unpartitioned window.

    Use only for small reports, such as those with one row per month or feature.
    """
    return row_number().over(Window.orderBy(*order_by))


def report_window_agg(agg_expr: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window, repeating it on every row. Use only for small reports."""
    return agg_expr.over(Window.partitionBy())


def _estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count from the input size.

    Duplicate rows compress so well that sizing by shuffle bytes would coalesce their partitions again.
    """
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )
    return min(
        shuffle_partitions(rows.sparkSession),
        2 + input_bytes // MIN_INPUT_BYTES_PER_RUN,
    )


def _materialize_sorted_partitions(
    rows: DataFrame, order_by: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    # Use the source partition ID as the last range key. It lets a large group of tied rows span
    # several partitions and, unlike a random salt, is deterministic across task retries.
    partitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(num_partitions, *order_by, "_origin")
    id_cols = [
        spark_partition_id().alias("_run"),
        monotonically_increasing_id().alias("_place"),
    ]
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by).select(*rows.columns, *id_cols)
    )


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    dense_values = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return literal_array(dense_values, "bigint")[col("_run")]
