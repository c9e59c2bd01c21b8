"""Regular time series of completed bookings, zero-filled for hours with no bookings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, hour, to_date

from leashline.operators.grids import DateSpan, slot_grid, join_counts_to_grid
from leashline.operators.selection import completed
from leashline.sources.workspace import materialize


class HourlySeries(NamedTuple):
    slots: DataFrame
    span: DateSpan


def slot_counts(bookings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count completed bookings by date and hour of `scheduled_at`, plus any extra grouping keys such as zip."""
    slot_cols = [
        to_date("scheduled_at").alias("slot_date"),
        hour("scheduled_at").alias("hour_of_day"),
    ]
    return (
        completed(bookings)
        .groupBy(*keys, *slot_cols)
        .agg(count("*").alias("booking_count"))
    )


def build_hourly_series(bookings: DataFrame) -> HourlySeries:
    """Build a count for every operating hour from the first to the last date with a completed booking.

    This is the forecast's only scan of the bookings table. The output has 15 rows per day regardless of input size.
    """
    counts = materialize(slot_counts(bookings))
    span = DateSpan.of(counts)
    return HourlySeries(
        join_counts_to_grid(
            slot_grid(bookings.sparkSession, span), counts, "booking_count"
        ),
        span,
    )
