"""Additive booking measures that let a report run on raw rows or on a shared pre-aggregated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leashline.functions.calendar import month_start

_DIMENSIONS = ("status", "service_type", "day_of_week", "hour_of_day", "is_peak_hour")
_MEASURES = ("n_bookings", "n_prices", "price_total", "n_surges", "surge_total")


def with_tally_measures(bookings: DataFrame) -> DataFrame:
    """Add the additive measure columns to each row. Input that already has them is returned unchanged."""
    if set(_MEASURES) <= set(bookings.columns):
        return bookings
    price = col("final_price")
    surge = col("surge_multiplier")
    measure_exprs = (
        lit(1),
        price.isNotNull().cast("int"),
        price,
        surge.isNotNull().cast("int"),
        surge,
    )
    return bookings.withColumns(dict(zip(_MEASURES, measure_exprs)))


def monthly_tally(bookings: DataFrame) -> DataFrame:
    """Sum the measures by month, status, service, day of week and hour. `scheduled_at` is truncated to the month.

    The weekly, revenue and peak reports return the same results on this small aggregate as on the raw bookings.
    """
    grouped = with_tally_measures(bookings).groupBy(
        month_start("scheduled_at").alias("scheduled_at"), *_DIMENSIONS
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _MEASURES))
