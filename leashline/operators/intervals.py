"""Count overlapping time intervals and merge nearby ones per key, without self-joins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, make_dt_interval, when

from leashline.operators.ordering import with_prefix_sums


def with_overlap_counts(
    intervals_df: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Add `overlap_count`, the number of other intervals with the same key that overlap each row.

    Rows must be distinct, and intervals half-open and non-empty. This is a sweep-line algorithm: an
    interval overlaps all that start before it ends, except those that have ended by the time it starts.
    Both counts are prefix sums over the sorted endpoints; earlier keys add equally to each and cancel out.
    """
    endpoints_df = intervals_df.withColumn("_opens", explode(lit([1, 0])))
    is_start = col("_opens")
    event_time = when(is_start == 1, col(start)).otherwise(col(end))
    cumulative_df = with_prefix_sums(
        endpoints_df,
        [key, event_time, is_start],
        {"_started": is_start, "_ended": 1 - is_start},
    )
    signed_count = when(is_start == 1, -col("_ended")).otherwise(col("_started"))
    return cumulative_df.groupBy(*intervals_df.columns).agg(
        (F.sum(signed_count) - 1).alias("overlap_count")
    )


def merge_nearby_intervals(
    intervals_df: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap_seconds: int,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap_seconds` apart, computing `aggs` per merged interval.

    All intervals for a key are processed in one task, so pre-aggregate raw events into time buckets.
    """
    time_window = Window.partitionBy(key).orderBy(start, end)
    prev_max_end = F.max(end).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = col(start) > prev_max_end + make_dt_interval(
        secs=lit(max_gap_seconds)
    )
    group_id = count_if("_after_gap").over(time_window)
    return (
        intervals_df.withColumn("_after_gap", is_after_gap)
        .withColumn("_stretch", group_id)
        .groupBy(key, "_stretch")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(agg_expr.alias(name) for name, agg_expr in aggs.items()),
        )
        .drop("_stretch")
    )
