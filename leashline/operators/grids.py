"""Dense grids of dates, weekdays and hours, built with explode rather than cross joins."""

import datetime
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lag,
    lead,
    lit,
    nvl2,
    sequence,
    when,
)

from leashline import rules
from leashline.session import shuffle_partitions


class DateSpan(NamedTuple):
    """A range of `days` consecutive dates starting at `first`."""

    first: datetime.date
    days: int

    @classmethod
    def of(cls, rows: DataFrame) -> "DateSpan":
        """Return the span from the earliest to the latest `slot_date`, or an empty span if `rows` is empty."""
        min_date, max_date = rows.agg(F.min("slot_date"), F.max("slot_date")).first()
        return (
            cls(min_date, (max_date - min_date).days + 1)
            if min_date
            else cls(datetime.date(1970, 1, 1), 0)
        )

    def date(self, day_index: int) -> datetime.date:
        return self.first + datetime.timedelta(days=day_index)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` so that a subsequent explode runs in parallel.

    Adaptive query execution sizes tasks by their input and would coalesce a small table into one partition.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def explode_values(rows: DataFrame, output_col: str, values: Iterable) -> DataFrame:
    """Repeat each row once per value, storing the value in `output_col`."""
    return rows.withColumn(output_col, explode(lit(list(values))))


def fill_missing_dates(daily_df: DataFrame, key: str, span: DateSpan) -> DataFrame:
    """Return a row per key for every `slot_date` in the span. Added rows are null in all other columns.

    Each row generates the missing dates before it; a key's last row also generates those after it.
    """
    date = col("slot_date")
    date_window = Window.partitionBy(key).orderBy("slot_date")
    range_start = coalesce(date_add(lag(date).over(date_window), 1), lit(span.first))
    range_end = nvl2(lead(date).over(date_window), date, lit(span.date(span.days - 1)))
    ranges_df = repartition_by_keys(daily_df, key).withColumns(
        {"_since": range_start, "_until": range_end}
    )
    filled_df = ranges_df.withColumn("_date", explode(sequence("_since", "_until")))
    value_cols = [name for name in daily_df.columns if name not in (key, "slot_date")]
    return filled_df.select(
        key,
        col("_date").alias("slot_date"),
        *(when(col("_date") == date, col(name)).alias(name) for name in value_cols),
    )


def explode_operating_hours(rows: DataFrame) -> DataFrame:
    """Repeat each row once per operating `hour_of_day`."""
    return explode_values(rows, "hour_of_day", rules.OPERATING_HOURS)


def slot_grid(spark: SparkSession, span: DateSpan) -> DataFrame:
    """Build a grid with one row per `slot_date` in the span and operating `hour_of_day`."""
    dates_df = spark.range(span.days).select(
        date_add(lit(span.first), col("id").cast("int")).alias("slot_date")
    )
    return explode_operating_hours(dates_df)


def explode_weekly_grid(rows: DataFrame, month: int) -> DataFrame:
    """Repeat each row for the 105 operating hours of a week in the given `month`."""
    if month not in range(1, 13):
        raise ValueError(f"month must be from 1 to 12, got {month}")
    return explode_operating_hours(
        explode_values(rows.withColumn("month", lit(month)), "day_of_week", rules.DAYS)
    )


def join_counts_to_grid(
    grid_df: DataFrame, counts_df: DataFrame, count_col: str
) -> DataFrame:
    """Left-join counts to the grid, filling missing counts with 0. Counts outside the grid are dropped."""
    return grid_df.join(counts_df, grid_df.columns, "left").fillna(0, [count_col])
